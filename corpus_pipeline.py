"""From raw documents to token files: drop, deduplicate, decontaminate, mix and tokenize, one stage after another.

Every stage takes ``(spark, docs, source_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame. ``run`` stores each stage's
result in the session's shared folder and hands on what it reads back, so a
lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import jobs
from tripyard.llm.decontaminate import with_benchmark_overlap
from tripyard.llm.mixture import mix_sources
from tripyard.llm.simhash import keep_one_of_each_group
from tripyard.llm.text import free_name, word_count
from tripyard.llm.toxicity import toxicity, train_toxicity
from tripyard.session import shared_folder
from tripyard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that are likelier not toxic."""
    model = train_toxicity(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that share no ten-word window with the benchmark."""
    found = free_name(docs, "overlap")
    checked = with_benchmark_overlap(docs, read_table(spark, source_dir, "benchmark"), found)
    return checked.where(F.size(F.col(found)["hits"]) == 0).drop(found)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw a mixture as large as the documents; one that is drawn several times is as many rows."""
    copies = free_name(docs, "copies")
    drawn = mix_sources(docs, jobs.mixture_levels(), jobs.MIXTURE_WEIGHTS, copies, tokens=word_count(F.col("text")))
    return drawn.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the token files and return each document's place, number of ids and checksum as read from them."""
    return jobs.written_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
