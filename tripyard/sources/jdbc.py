"""Relational database tables over JDBC: stage feeds, refill marts, read tables back.

Connection details (URL, user, password, driver) are always supplied by the
caller; nothing here stores credentials.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schemas import table_schema


def write_if_absent(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                    batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Create and fill ``table`` unless it exists (Spark's ``ignore`` mode)."""
    writer = df.write.option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, mode="ignore", properties=dict(properties))


def refill(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
           batch_size: int = 10_000) -> None:
    """Empty ``table`` and insert ``df`` into it, keeping the table's definition.

    ``truncate`` keeps the declared columns and keys instead of dropping and
    recreating the table.
    """
    (df.write.option("truncate", True).option("batchsize", batch_size)
     .jdbc(url, table, mode="overwrite", properties=dict(properties)))


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a table, in parallel ranges of ``partition_column`` when one is given.

    ``preferTimestampNTZ`` keeps database datetimes as wall-clock timestamps.
    """
    props = {**properties, "preferTimestampNTZ": "true"}
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def as_declared(df: DataFrame, name: str) -> DataFrame:
    """A mart matched to its declared table by column position, each column cast to its declared type."""
    schema = table_schema(name)
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def publish_marts(spark: SparkSession, marts: Mapping[str, DataFrame], url: str,
                  properties: Mapping[str, str]) -> DataFrame:
    """Refill each mart's database table, read it back and compare.

    Returns table_name, rows_written, rows_read and matches (equal counts and
    equal rows as a multiset, compared with ``exceptAll`` both ways on the
    executors).
    """
    reports = []
    for name, df in marts.items():
        rows = as_declared(df, name)
        refill(rows, url, name, properties)
        back = read_table(spark, url, name, properties).select(*rows.columns)
        written, read = rows.count(), back.count()
        same = written == read and rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()
        reports.append((name, written, read, same))
    return spark.createDataFrame(reports, "table_name string, rows_written bigint, rows_read bigint, "
                                          "matches boolean")
