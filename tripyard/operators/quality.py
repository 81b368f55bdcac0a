"""Data-quality checks that run as queries before a table is published.

Parquet tables enforce no keys, NOT NULL or lengths, so each constraint is a
query whose result is empty (or all zero) when the table is sound. Every
check is a single aggregation or an anti join, computed on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityError(RuntimeError):
    """A table failed a check and must not be published."""


class DuplicateKeyError(QualityError):
    """A key that must be unique is held by several rows."""


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_rows — all in one pass."""
    if not columns:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, null_rows bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"n{i}").cast("bigint").alias("null_rows"))
                     for i, c in enumerate(columns)])
    return agg.select(F.inline(rows))


def length_report(df: DataFrame, table: str, limits: Mapping[str, int]) -> DataFrame:
    """One row per limited column: declared limit, longest value (characters) and rows over it."""
    items = list(limits.items())
    agg = df.agg(*[x for i, (c, n) in enumerate(items) for x in (
        F.coalesce(F.max(F.char_length(c)), F.lit(0)).alias(f"l{i}"),
        F.count_if(F.char_length(c) > n).alias(f"o{i}"))])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.lit(n).cast("int").alias("max_length"),
                              F.col(f"l{i}").cast("int").alias("longest"),
                              F.col(f"o{i}").cast("bigint").alias("over_rows"))
                     for i, (c, n) in enumerate(items)])
    return agg.select(F.inline(rows))


def key_profile(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """total_rows, null_key_rows, distinct_keys and repeated_keys of a key over a table.

    Two aggregations: per key value (partial, on the map side) and then a
    global one over the per-key counts.
    """
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    tagged = df.select(*key, any_null.alias("_null"))
    per_key = tagged.groupBy(*key, "_null").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(~F.col("_null")).cast("bigint").alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).cast("bigint").alias("repeated_keys"),
    )
