"""Top-k selections over grouped results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; ties must be broken by ``order`` itself.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own k best rows and only those reach the final merge, so the
    input is never fully sorted. With ``rank_col`` the rows are numbered
    1..k in that order (the numbering runs over at most k rows).
    """
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "_rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``.

    Spark pushes the rank limit below the shuffle (``WindowGroupLimit``), so
    each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
