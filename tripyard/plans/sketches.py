"""Estimates from small summaries of the trips that add up: distinct trips of any period, and shifts in a delivery's values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tripyard.functions.columns import all_not_null
from tripyard.operators.joins import broadcast_if_small
from tripyard.plans.feeds import FeedSpec, key_columns
from tripyard.schemas import TRIP_KEY
from tripyard.sources.warehouse import Warehouse

# A summary of distinct trips keeps up to 2 to this power hashes; its standard error is 0.4%.
LOG_ENTRIES = 16
# Size of the summary of a column's values, and the shares at which two of them are compared; each is off by under 0.003.
VALUES_KEPT = 1024
STEPS = 500


def daily_trip_summaries(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per feed and pickup date, a theta sketch of the distinct trip keys."""
    parts = [raw.select(*key_columns(spec)).where(all_not_null(*TRIP_KEY))
             .groupBy(F.lit(spec.table).alias("feed"), F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.theta_sketch_agg(F.xxhash64(*TRIP_KEY), F.lit(LOG_ENTRIES)).alias("trips")) for spec, raw in feeds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def store_trip_summaries(warehouse: Warehouse, feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Publish the summaries of ``feeds`` as ``trip_summaries`` and return them as published."""
    return warehouse.write_and_read("trip_summaries", daily_trip_summaries(feeds))


def distinct_trips(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct trips of each feed, and trips that two feeds share, in any periods, from the stored summaries alone.

    ``periods`` has ``first_day`` and ``last_day``, both included. ``other_feed``
    is null for a feed's own trips. An estimate of shared trips is off by as
    much as one of all trips of both feeds may be.
    """
    feeds = sorted(r.feed for r in summaries.select("feed").distinct().collect())
    if not feeds:
        return periods.where("false").selectExpr("first_day", "last_day", "'' AS feed", "'' AS other_feed", "0L AS trips")
    merged = (summaries.join(broadcast_if_small(periods), F.col("pickup_date").between(F.col("first_day"), F.col("last_day")))
              .groupBy("first_day", "last_day")
              .agg(*[F.theta_union_agg(F.when(F.col("feed") == feed, F.col("trips")), F.lit(LOG_ENTRIES)).alias(feed) for feed in feeds]))

    def row(feed: str, other: str | None, sketch: Column) -> Column:
        return F.struct(F.lit(feed).alias("feed"), F.lit(other).cast("string").alias("other_feed"),
                        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("trips"))

    rows = [row(f, None, F.col(f)) for f in feeds] + [row(a, b, F.theta_intersection(a, b)) for a, b in combinations(feeds, 2)]
    return merged.select("first_day", "last_day", F.inline(F.array(*rows)))


def value_shifts(delivery: DataFrame, feed: DataFrame, name: str) -> DataFrame:
    """How far the values of each numeric column of a delivery lie from those of its feed.

    ``distance`` is the largest difference between the shares of both sides that
    are at most some number (Kolmogorov-Smirnov), within 0.02, or null if a side
    has no values. Nulls and NaN count as missing. Each side is read once.
    """
    def numeric(df: DataFrame) -> dict[str, str]:
        return {f.name.lower(): f.name for f in df.schema.fields if isinstance(f.dataType, (IntegralType, FloatType, DoubleType))}

    sides = numeric(delivery), numeric(feed)
    columns = sorted(sides[0].keys() & sides[1].keys())

    def summed(df: DataFrame, names: dict[str, str]) -> DataFrame:
        values = [F.nanvl(F.col(f"`{names[c]}`").cast("double"), F.lit(None).cast("double")) for c in columns]
        return df.agg(F.array(*[F.struct(F.count(v).alias("n"), F.count(F.lit(1)).alias("rows"),
                                         F.kll_sketch_agg_double(v, F.lit(VALUES_KEPT)).alias("values")) for v in values]).alias("s"))

    rows = (summed(delivery, sides[0]).select(F.posexplode("s").alias("i", "d")).join(
        summed(feed, sides[1]).select(F.posexplode("s").alias("i", "f")), "i"))
    # The numbers that each share of a side's values doesn't exceed; at any number, the largest share reached so far.
    shares = f"array({', '.join(f'{i / STEPS}D' for i in range(STEPS + 1))})"
    reached = [rows.where("d.n > 0 AND f.n > 0").select("i", F.posexplode(F.expr(f"kll_sketch_get_quantile_double({side}.values, {shares})")).alias("step", "at"),
                                                        F.lit(side).alias("side")) for side in "df"]
    so_far = Window.partitionBy("i").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    share = {side: F.coalesce(F.max(F.when(F.col("side") == side, F.col("step"))).over(so_far), F.lit(0)) / STEPS for side in "df"}
    distances = (reached[0].unionByName(reached[1]).select("i", F.abs(share["d"] - share["f"]).alias("apart"))
                 .groupBy("i").agg(F.max("apart").alias("distance")))
    missing = [F.when(F.col(f"{side}.rows") > 0, 1 - F.col(f"{side}.n") / F.col(f"{side}.rows")) for side in "df"]
    return rows.join(distances, "i", "left").select(
        F.lit(name).alias("delivery"), F.array(*map(F.lit, columns))[F.col("i")].alias("column_name"),
        F.col("d.n").alias("delivered_values"), F.col("f.n").alias("feed_values"),
        missing[0].alias("delivered_missing"), missing[1].alias("feed_missing"), "distance")
