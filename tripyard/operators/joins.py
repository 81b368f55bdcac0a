"""Join helpers: size-checked broadcast and chunked row repetition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Dimension tables are small today, but nothing in their schema bounds
    them; counting first means a grown dimension falls back to a shuffle join
    instead of exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Emit each row ``count_col`` times (rows with a count of 0 or less vanish).

    Every row is first cut into chunks of at most ``chunk`` copies, which are
    spread over the cluster by row and chunk number and only then expanded, so
    no single task has to generate a large group. The number of partitions is
    stated, because adaptive execution would merge the still tiny ones.
    """
    n = F.col(count_col)
    others = [c for c in df.columns if c != count_col]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.where(n > 0)
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))))
            .withColumn("_size", F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int"))
            .repartition(partitions, *others, "_chunk")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size"))))
            .select(*others))
