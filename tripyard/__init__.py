"""Spark jobs for a taxi and for-hire trip warehouse.

Subpackages: ``functions`` (column expressions), ``operators`` (merges,
rankings, joins, checks, graph algorithms), ``sources`` (readers, the
versioned warehouse, JDBC), ``plans`` (feeds, star schema, marts, reports,
models, the pipeline) and ``streaming`` (Structured Streaming jobs).
``tripyard.jobs`` has one function per job, each taking a session and the
folder of raw tables.
"""
