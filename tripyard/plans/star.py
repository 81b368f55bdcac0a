"""The star schema: calendar and location dimensions and the trips fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import trip_id_sql, weekday_name
from tripyard.operators.merge import MergeResult, MergeSource, merge_audit, ordered_merge, upsert_dimension
from tripyard.operators.quality import DuplicateKeyError, repeated_keys
from tripyard.plans.feeds import FACT_FEEDS, MEASURES, FeedSpec, merge_source
from tripyard.schemas import TRIP_KEY

# Default calendar of the warehouse: January 2023 plus 1 February, both ends included.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2023, 2, 1)

FACT_COLUMNS = ["trip_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
                "pickup_location_id", "dropoff_location_id", "fare_amount", "tip_amount", "total_amount"]

LOCATION_COLUMNS = {"borough": "string", "zone": "string", "service_zone": "string"}

# The stored fact is laid out by wall-clock pickup date, so a reload rewrites only the dates it touches.
FACT_PARTITION = "pickup_date"


def with_fact_partition(fact: DataFrame) -> DataFrame:
    """The fact with its storage partition column (pickup date) added."""
    return fact.withColumn(FACT_PARTITION, F.to_date("pickup_datetime").cast("string"))


def build_date_dim(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, numbered 1..n by date."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        (F.datediff("date", F.lit(start)) + 1).cast("int").alias("date_id"),
        F.col("date"),
        F.year("date").cast("int").alias("year"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        weekday_name("date").alias("weekday"),
    )


def zone_rows(zones: DataFrame) -> DataFrame:
    """A zone lookup in the dimension's terms: location_id (int), borough, zone, service_zone."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def merge_location_dim(target: DataFrame | None, zones: DataFrame, check: str = "now") -> MergeResult:
    """Upsert a zone lookup into the location dimension, keyed by location id.

    A source id overwrites borough, zone and service_zone, NULLs included; a
    new id is inserted; a target id the source leaves out keeps its row.
    The merge is refused when the source repeats an id: with ``check='now'``
    the ids are looked up first and ``DuplicateKeyError`` names them; with
    ``check='lazy'`` no separate job runs and the merge fails while it
    executes, naming a repeated id.
    """
    source = zone_rows(zones)
    if check == "now":
        dupes = repeated_keys(source, ["location_id"])
        if dupes.limit(1).count():
            ids = [r["location_id"] for r in dupes.orderBy("location_id").collect()]
            raise DuplicateKeyError(f"zone lookup repeats location ids {ids}; merge refused")
    old = target.select("location_id", *LOCATION_COLUMNS) if target is not None else None
    error = "zone lookup repeats location id; merge refused" if check == "lazy" else None
    return upsert_dimension(old, source, "location_id", LOCATION_COLUMNS, repeated_key_error=error)


def fact_merge(feeds: Sequence[tuple[FeedSpec, DataFrame]], target: DataFrame | None = None,
               extras: Mapping[str, str] | None = None, keep_picks: bool = False) -> MergeResult:
    """Merge cleaned feeds, in the given order, into ``target`` (or an empty fact).

    Per trip key each measure takes the value of the last feed holding the
    key, even a NULL; a feed that does not write a measure leaves the earlier
    value. All feeds are reduced in one aggregation on the trip key.
    """
    sources = []
    if target is not None:
        sources.append(MergeSource("target", target.select(*TRIP_KEY, *MEASURES), writes=tuple(MEASURES)))
    with_extras = extras is not None
    for spec, raw in feeds:
        sources.append(merge_source(spec, raw, extras=with_extras))
    columns = dict(MEASURES)
    if extras:
        columns.update(extras)
    return ordered_merge(sources, TRIP_KEY, columns, keep_picks=keep_picks)


def fact_rows(result: MergeResult, keep: Sequence[str] = ()) -> DataFrame:
    """Merged trips in the fact's column order, each with its repeatable trip id; ``keep`` adds columns of the merge."""
    return result.frame.selectExpr(f"{trip_id_sql()} AS trip_id", *FACT_COLUMNS[1:], *keep)


def build_trips_fact(feeds: Sequence[tuple[FeedSpec, DataFrame]],
                     target: DataFrame | None = None) -> DataFrame:
    """The trips fact after merging ``feeds`` in order into ``target``."""
    return fact_rows(fact_merge(feeds, target))


def fact_feeds(raw: Mapping[str, DataFrame]) -> list[tuple[FeedSpec, DataFrame]]:
    """The four feeds of the fact load in merge order, from raw tables by name."""
    return [(spec, raw[spec.table]) for spec in FACT_FEEDS]


def fact_merge_audit(result: MergeResult, totals: DataFrame | None = None) -> DataFrame:
    """Clean rows, inserted and updated keys per feed of a fact merge."""
    return merge_audit(result, first_order=1, skip=("target",), totals=totals)
