"""The warehouse built from the operators: feeds, star schema, marts, reports, models and the pipeline."""
