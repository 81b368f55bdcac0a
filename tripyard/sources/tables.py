"""Readers for the raw inputs: Parquet trip feeds and the zone lookup.

A source folder holds one Parquet file (or folder) per raw table, named after
the table: ``green_trips``, ``yellow_trips``, ``yellow_reissue``, ``fhv_trips``,
``fhvhv_trips``, ``taxi_zone`` and ``zone_revision``. Readers never infer or
cast; the loaders map columns themselves, so filters and column pruning reach
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIP_FEEDS = ("green_trips", "yellow_trips", "fhv_trips", "fhvhv_trips")
ZONE_TABLES = ("taxi_zone", "zone_revision")


def table_path(source_dir: str, name: str) -> str:
    """Path of a raw table inside a source folder (``<dir>/<name>.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir \
        else f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(source_dir, name))


class Sources:
    """The raw tables of one source folder, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup as it arrives: a CSV with a header and double-quoted fields.

    Only an empty field is NULL. Text such as ``'N/A'`` (with its single
    quotes), ``NA`` or ``null`` stays a value, and case, blanks and accents are
    kept exactly. The column types are declared, not inferred, so a reload
    cannot change them.
    """
    return (
        spark.read
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .schema("LocationID bigint, Borough string, Zone string, service_zone string")
        .csv(path)
    )


def write_zone_csv(df: DataFrame, path: str) -> None:
    """Write a zone lookup in the CSV layout that ``read_zone_csv`` accepts."""
    (df.coalesce(1).write
     .option("header", True)
     .option("quoteAll", True)
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .mode("errorifexists")
     .csv(path))


def preview_rows(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of an input for a person to read, in ``order`` when given.

    With an order the rows are repeatable (``TakeOrderedAndProject`` keeps n
    rows per task); without one they are whichever rows come first.
    """
    return (df.orderBy(*order) if order else df).limit(n)
