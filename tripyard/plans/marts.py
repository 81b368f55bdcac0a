"""The five summary marts built from the star schema.

Each mart first aggregates the fact by location id or day (a partial
aggregation, so only a few rows per task are shuffled) and only then meets
the small dimension, instead of joining every trip to it. Zone and borough
names are grouped ignoring case and trailing blanks but not accents; ids that
share a name pool, and a group is labelled with its smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import name_key
from tripyard.operators.joins import broadcast_if_small
from tripyard.operators.ranking import top_k, top_k_per_group

# Pickup ids left out of the distance mart: unknown location and outside the area.
UNKNOWN_LOCATION_IDS = (264, 265)


def _by_name(per_id: DataFrame, locations: DataFrame, id_col: str, name_col: str,
             group: tuple[str, ...] = ()) -> DataFrame:
    """Attach the dimension's name to per-id rows, with the name's grouping key."""
    dim = broadcast_if_small(locations.select(F.col("location_id").alias(id_col), name_col))
    return (per_id.join(dim, id_col, "left")
            .withColumn("_name_key", name_key(name_col)))


def daily_trip_totals(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per calendar day by wall-clock pickup date; 0 for days without trips.

    Trips outside the calendar count in no row.
    """
    return _daily_totals(fact.groupBy(F.to_date("pickup_datetime").alias("date")).agg(F.count(F.lit(1)).alias("_n")), dates)


def _daily_totals(per_day: DataFrame, dates: DataFrame) -> DataFrame:
    return (dates.select("date").join(per_day, "date", "left")
            .select("date", F.coalesce("_n", F.lit(0)).cast("int").alias("total_trips")))


def top_zone_fare(fact: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with the largest total fare; ties by name."""
    return _top_fares(fact.groupBy("pickup_location_id").agg(F.sum("fare_amount").alias("_fare")), locations, k)


def _top_fares(per_id: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    named = _by_name(per_id, locations, "pickup_location_id", "zone")
    grouped = named.groupBy("_name_key").agg(F.min("zone").alias("zone"),
                                            F.sum("_fare").alias("total_fare"))
    return top_k(grouped.select("zone", "total_fare"),
                 [F.col("total_fare").desc_nulls_last(), F.col("zone").asc_nulls_last()], k)


def avg_trip_dist(fact: DataFrame, locations: DataFrame,
                  excluded_ids: tuple[int, ...] = UNKNOWN_LOCATION_IDS) -> DataFrame:
    """Mean trip distance per pickup borough, without NULL distances or the excluded ids."""
    kept = fact.where(F.col("trip_distance").isNotNull()
                      & ~F.col("pickup_location_id").isin(*excluded_ids))
    return _mean_distances(kept.groupBy("pickup_location_id").agg(F.sum("trip_distance").alias("_sum"),
                                                                  F.count("trip_distance").alias("_n")), locations)


def _mean_distances(per_id: DataFrame, locations: DataFrame) -> DataFrame:
    named = _by_name(per_id, locations, "pickup_location_id", "borough")
    return (named.groupBy("_name_key")
            .agg(F.min("borough").alias("borough"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_trip_distance"))
            .select("borough", "avg_trip_distance"))


def common_locations(fact: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zone names and the ``k`` busiest dropoff zone names.

    Both roles come from one scan of the fact: each trip yields a pickup and
    a dropoff row, counted per role and id before names are attached.
    """
    roles = fact.select(F.inline(F.array(
        F.struct(F.lit("pickup").alias("location_type"), F.col("pickup_location_id").alias("_id")),
        F.struct(F.lit("dropoff").alias("location_type"), F.col("dropoff_location_id").alias("_id")))))
    return _busiest(roles.groupBy("location_type", "_id").agg(F.count(F.lit(1)).alias("_n")), locations, k)


def _busiest(per_id: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    named = _by_name(per_id, locations, "_id", "zone")
    grouped = (named.groupBy("location_type", "_name_key")
               .agg(F.min("zone").alias("zone"), F.sum("_n").cast("bigint").alias("trip_count")))
    ranked = top_k_per_group(grouped, ["location_type"],
                             [F.col("trip_count").desc(), F.col("zone").asc_nulls_last()], k)
    return ranked.select("location_type", "zone", "trip_count")


def total_tip_passenger(fact: DataFrame) -> DataFrame:
    """Total tips per positive passenger count (NULL and 0 are left out)."""
    return (fact.where(F.col("passenger_count") > 0)
            .groupBy("passenger_count").agg(F.sum("tip_amount").alias("total_tip"))
            .select(F.col("passenger_count").cast("int").alias("passenger_count"), "total_tip"))


def build_marts(fact: DataFrame, locations: DataFrame, dates: DataFrame) -> dict[str, DataFrame]:
    """All five marts from one version of the fact and dimensions."""
    return {
        "daily_trip_totals": daily_trip_totals(fact, dates),
        "top_zone_fare": top_zone_fare(fact, locations),
        "avg_trip_dist": avg_trip_dist(fact, locations),
        "common_locations": common_locations(fact, locations),
        "total_tip_passenger": total_tip_passenger(fact),
    }


def daily_sums(fact: DataFrame) -> DataFrame:
    """What the five marts are made of, per day: sums by pickup location, by dropoff location and by passenger count.

    ``pickup_datetime`` is the day at 00:00, ``role`` is pickup, dropoff or
    passengers, and ``id`` the location id or passenger count. One scan and one shuffle.
    """
    keys = {"pickup": "pickup_location_id", "dropoff": "dropoff_location_id", "passengers": "passenger_count"}
    days = fact.withColumn("day", F.to_date("pickup_datetime").cast("timestamp_ntz"))
    sums = days.groupingSets([["day", key] for key in keys.values()], "day", *keys.values()).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare"), F.sum("tip_amount").alias("tip"),
        F.sum("trip_distance").alias("distance"), F.count("trip_distance").alias("distances"),
        *[F.grouping(key).alias(f"_{role}") for role, key in keys.items()])
    return sums.select(F.col("day").alias("pickup_datetime"), F.coalesce(*[F.when(F.col(f"_{role}") == 0, role) for role in keys]).alias("role"),
                       F.coalesce(*keys.values()).cast("int").alias("id"), "trips", "fare", "tip", "distance", "distances")


def marts_from_sums(sums: DataFrame, locations: DataFrame, dates: DataFrame,
                    excluded_ids: tuple[int, ...] = UNKNOWN_LOCATION_IDS) -> dict[str, DataFrame]:
    """All five marts from the sums of :func:`daily_sums`, without the trips."""
    pickups = sums.where("role = 'pickup'")
    by_id = pickups.groupBy(F.col("id").alias("pickup_location_id"))
    with_distance = pickups.where((F.col("distances") > 0) & ~F.col("id").isin(*excluded_ids))
    return {
        "daily_trip_totals": _daily_totals(pickups.groupBy(F.to_date("pickup_datetime").alias("date")).agg(F.sum("trips").alias("_n")), dates),
        "top_zone_fare": _top_fares(by_id.agg(F.sum("fare").alias("_fare")), locations),
        "avg_trip_dist": _mean_distances(with_distance.groupBy(F.col("id").alias("pickup_location_id")).agg(
            F.sum("distance").alias("_sum"), F.sum("distances").alias("_n")), locations),
        "common_locations": _busiest(sums.where("role <> 'passengers'").groupBy(F.col("role").alias("location_type"), F.col("id").alias("_id"))
                                     .agg(F.sum("trips").alias("_n")), locations),
        "total_tip_passenger": sums.where("role = 'passengers' AND id > 0").groupBy(F.col("id").alias("passenger_count")).agg(F.sum("tip").alias("total_tip")),
    }


def marts_long(marts: dict[str, DataFrame]) -> DataFrame:
    """Every mart row in one table: mart, group_1, group_2, value (double)."""
    null = F.lit(None).cast("string")
    parts = [
        marts["daily_trip_totals"].select(F.lit("daily_trip_totals").alias("mart"),
                                          F.date_format("date", "yyyy-MM-dd").alias("group_1"),
                                          null.alias("group_2"),
                                          F.col("total_trips").cast("double").alias("value")),
        marts["top_zone_fare"].select(F.lit("top_zone_fare").alias("mart"), F.col("zone").alias("group_1"),
                                      null.alias("group_2"), F.col("total_fare").cast("double").alias("value")),
        marts["avg_trip_dist"].select(F.lit("avg_trip_dist").alias("mart"), F.col("borough").alias("group_1"),
                                      null.alias("group_2"),
                                      F.col("avg_trip_distance").cast("double").alias("value")),
        marts["common_locations"].select(F.lit("common_locations").alias("mart"),
                                         F.col("location_type").alias("group_1"), F.col("zone").alias("group_2"),
                                         F.col("trip_count").cast("double").alias("value")),
        marts["total_tip_passenger"].select(F.lit("total_tip_passenger").alias("mart"),
                                            F.col("passenger_count").cast("string").alias("group_1"),
                                            null.alias("group_2"),
                                            F.col("total_tip").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
