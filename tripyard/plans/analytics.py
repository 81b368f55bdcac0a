"""Analyses of the trips fact beyond the five marts.

As in the marts, trips are aggregated by location id (and hour or day)
before the small location dimension is joined, and names are grouped
ignoring case and trailing blanks, labelled with their smallest spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import hour_start, minutes_between, name_key, wall_clock_micros_sql
from tripyard.operators.joins import broadcast_if_small
from tripyard.operators.ranking import top_k
from tripyard.schemas import TRIP_KEY
from tripyard.session import stored


def _count() -> F.Column:
    return F.count(F.lit(1))


def _with_borough(per_id: DataFrame, locations: DataFrame) -> DataFrame:
    dim = broadcast_if_small(locations.select(F.col("location_id").alias("pickup_location_id"), "borough"))
    return per_id.join(dim, "pickup_location_id", "left").withColumn("_b", name_key("borough"))


def hourly_pickups_by_borough(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per wall-clock pickup hour and pickup borough."""
    per_id = (fact.groupBy(hour_start("pickup_datetime").alias("pickup_hour"), "pickup_location_id")
              .agg(_count().alias("_n")))
    return (_with_borough(per_id, locations).groupBy("pickup_hour", "_b")
            .agg(F.min("borough").alias("borough"), F.sum("_n").cast("bigint").alias("trips"))
            .select("pickup_hour", "borough", "trips"))


def zone_pair_trip_counts(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, fare and mean distance per location id pair."""
    return (fact.groupBy("pickup_location_id", "dropoff_location_id")
            .agg(_count().alias("trips"), F.sum("fare_amount").alias("total_fare"),
                 F.avg("trip_distance").alias("avg_trip_distance")))


def top_zone_pairs(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup-to-dropoff pairs, ranked 1..k."""
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(_count().alias("trips"))
    order = [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()]
    return top_k(pairs, order, k, rank_col="rank").select(
        "rank", "pickup_location_id", "dropoff_location_id", "trips")


def weekday_trip_profile(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips per weekday over the calendar, with the mean per calendar day of that weekday."""
    per_day = fact.groupBy(F.to_date("pickup_datetime").alias("date")).agg(_count().alias("_n"))
    days = dates.select("date", "weekday").join(per_day, "date", "left")
    return (days.groupBy("weekday")
            .agg(_count().cast("int").alias("days"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("trips"))
            .withColumn("avg_trips_per_day", F.col("trips") / F.col("days")))


def daily_fare_by_borough(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips, fare and tips per pickup date and pickup borough."""
    per_id = (fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_location_id")
              .agg(_count().alias("_n"), F.sum("fare_amount").alias("_fare"), F.sum("tip_amount").alias("_tip")))
    return (_with_borough(per_id, locations).groupBy("pickup_date", "_b")
            .agg(F.min("borough").alias("borough"), F.sum("_n").cast("bigint").alias("trips"),
                 F.sum("_fare").alias("total_fare"), F.sum("_tip").alias("total_tip"))
            .select("pickup_date", "borough", "trips", "total_fare", "total_tip"))


def fare_per_mile_by_borough(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Fare per mile per pickup borough over trips with a positive distance."""
    per_id = (fact.where(F.col("trip_distance") > 0).groupBy("pickup_location_id")
              .agg(_count().alias("_n"), F.sum("trip_distance").alias("_miles"), F.sum("fare_amount").alias("_fare")))
    return (_with_borough(per_id, locations).groupBy("_b")
            .agg(F.min("borough").alias("borough"), F.sum("_n").cast("bigint").alias("trips"),
                 F.sum("_miles").alias("total_miles"), F.sum("_fare").alias("_fare"))
            .select("borough", "trips", "total_miles", (F.col("_fare") / F.col("total_miles")).alias("fare_per_mile")))


def avg_trip_duration_by_borough(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean and longest trip duration in minutes per pickup borough (dropoff not before pickup)."""
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    per_id = (fact.where(F.col("dropoff_datetime") >= F.col("pickup_datetime")).groupBy("pickup_location_id")
              .agg(_count().alias("_n"), F.sum(minutes).alias("_sum"), F.max(minutes).alias("_max")))
    return (_with_borough(per_id, locations).groupBy("_b")
            .agg(F.min("borough").alias("borough"), F.sum("_n").cast("bigint").alias("trips"),
                 (F.sum("_sum") / F.sum("_n")).alias("avg_minutes"), F.max("_max").alias("max_minutes"))
            .select("borough", "trips", "avg_minutes", "max_minutes"))


def airport_trip_totals(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Daily trips starting or ending in an airport service zone."""
    airports = broadcast_if_small(
        locations.where(F.upper(F.trim("service_zone")) == F.lit("AIRPORTS")).select("location_id").distinct())
    flagged = (fact.select("pickup_datetime", "pickup_location_id", "dropoff_location_id")
               .join(airports.select(F.col("location_id").alias("pickup_location_id"),
                                     F.lit(True).alias("_pu")), "pickup_location_id", "left")
               .join(airports.select(F.col("location_id").alias("dropoff_location_id"),
                                     F.lit(True).alias("_do")), "dropoff_location_id", "left"))
    pu = F.coalesce(F.col("_pu"), F.lit(False))
    do = F.coalesce(F.col("_do"), F.lit(False))
    return (flagged.where(pu | do).groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count_if(pu).cast("bigint").alias("airport_pickups"),
                 F.count_if(do).cast("bigint").alias("airport_dropoffs"),
                 _count().cast("bigint").alias("airport_trips")))


def approx_fare_quantiles_by_borough(fact: DataFrame, locations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup borough.

    ``percentile_approx`` keeps a bounded sketch per group (its rank error is
    at most 1/accuracy of the group size), so no group is ever sorted whole.
    """
    dim = broadcast_if_small(locations.select(F.col("location_id").alias("pickup_location_id"), "borough"))
    trips = fact.select("pickup_location_id", "fare_amount").join(dim, "pickup_location_id", "left")
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (trips.groupBy(name_key("borough").alias("_b"))
            .agg(F.min("borough").alias("borough"), _count().cast("bigint").alias("trips"), q.alias("_q"))
            .select("borough", "trips", F.col("_q")[0].alias("fare_p50"), F.col("_q")[1].alias("fare_p90")))


def peak_trips_under_way(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Per day and pickup borough: the most trips under way at one moment, and the earliest such moment.

    Trips become steps of +1 and -1, cut at midnight. Steps of one moment are
    summed up before the running total, so a busy borough's day has at most one row per second.
    """
    days = (fact.where("dropoff_datetime > pickup_datetime")
            .select("pickup_location_id", "pickup_datetime", "dropoff_datetime",
                    F.expr("explode(sequence(to_date(pickup_datetime), to_date(dropoff_datetime - INTERVAL '0.000001' SECOND)))").alias("day")))
    steps = (days.selectExpr("pickup_location_id", "day", "inline(array("
                             "named_struct('at', greatest(pickup_datetime, CAST(day AS TIMESTAMP_NTZ)), 'step', 1), "
                             "named_struct('at', dropoff_datetime, 'step', -1)))")
             .where("at < CAST(date_add(day, 1) AS TIMESTAMP_NTZ)")
             .groupBy("pickup_location_id", "day", "at").agg(F.sum("step").alias("step")))
    spelled = locations.withColumn("borough", F.min("borough").over(Window.partitionBy(name_key("borough"))))
    running = Window.partitionBy("_b", "day").orderBy("at")
    return (_with_borough(steps, spelled).groupBy("_b", "day", "at").agg(F.min("borough").alias("borough"), F.sum("step").alias("step"))
            .withColumn("trips", F.sum("step").over(running)).groupBy("_b", "day")
            .agg(F.min("borough").alias("borough"), F.min(F.struct((-F.col("trips")).alias("n"), "at")).alias("peak"))
            .select("day", "borough", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.at").alias("peak_at")))


def double_recorded_trips(trips: DataFrame, others: DataFrame, seconds: int = 300) -> DataFrame:
    """Trips that another cleaned feed records too: same locations, both times at most ``seconds`` apart."""
    nearest = F.min(F.struct("apart", "other_pickup_datetime", "other_dropoff_datetime", "other_total_amount"))
    return (_double_records(trips, others, seconds).groupBy(*TRIP_KEY).agg(_count().alias("matches"), nearest.alias("_o"))
            .select(*TRIP_KEY, "matches", "_o.other_pickup_datetime", "_o.other_dropoff_datetime", "_o.other_total_amount"))


def pair_double_records(trips: DataFrame, others: DataFrame, seconds: int = 300) -> DataFrame:
    """Double records paired one to one, the closest in time first.

    ``gap_seconds`` adds up how far apart the pickups and the dropoffs are. Taking
    the closest match left, again and again, pairs exactly the trips that are each
    other's closest, so each round forms all such pairs at once; matches of paired
    trips go, and the next round looks at what is left. Ties go to the earliest
    pickup, then dropoff, of the first feed's trip, then of the other.
    """
    places = ["pickup_location_id", "dropoff_location_id"]
    ends = [Window.partitionBy(*places, "pickup_datetime", "dropoff_datetime"),
            Window.partitionBy(*places, "other_pickup_datetime", "other_dropoff_datetime")]
    rank = F.struct("apart", "pickup_datetime", "dropoff_datetime", "other_pickup_datetime", "other_dropoff_datetime")
    left, pairs = stored(_double_records(trips, others, seconds), "double-records"), []
    while not pairs or not left.isEmpty():
        closest = (left.withColumn("_best0", F.min(rank).over(ends[0])).withColumn("_best1", F.min(rank).over(ends[1]))
                   .withColumn("_pair", (F.col("_best0") == rank) & (F.col("_best1") == rank)).drop("_best0", "_best1"))
        judged = stored(closest.withColumn("_taken1", F.max("_pair").over(ends[1])).withColumn("_taken0", F.max("_pair").over(ends[0])),
                        "paired-records")
        pairs.append(judged.where("_pair"))
        left = judged.where("NOT _taken0 AND NOT _taken1").drop("_pair", "_taken0", "_taken1")
    return reduce(DataFrame.unionByName, pairs).select(
        *TRIP_KEY, "total_amount", "other_pickup_datetime", "other_dropoff_datetime", "other_total_amount",
        (F.col("apart") / 1e6).alias("gap_seconds"))


def _double_records(trips: DataFrame, others: DataFrame, seconds: int) -> DataFrame:
    """Every match of a trip with one of the other feed, and how many microseconds they are ``apart`` at both ends.

    Pickup times are cut into slots of that length; a trip meets the others of
    its own slot and the two beside it, so the join is by equality on locations and slot.
    """
    def timed(df: DataFrame, *more: str) -> DataFrame:
        return df.selectExpr(*TRIP_KEY, *more, f"{wall_clock_micros_sql('pickup_datetime')} AS _from",
                             f"{wall_clock_micros_sql('dropoff_datetime')} AS _to")

    limit = int(seconds) * 1_000_000
    slot = F.floor(F.col("_from") / max(limit, 1))
    places = ["pickup_location_id", "dropoff_location_id"]
    mine = timed(trips, "total_amount").withColumn("_slot", F.explode(F.array(slot - 1, slot, slot + 1)))
    theirs = timed(others, "total_amount").select(
        *places, slot.alias("_slot"), F.col("_from").alias("_from2"), F.col("_to").alias("_to2"),
        F.col("pickup_datetime").alias("other_pickup_datetime"), F.col("dropoff_datetime").alias("other_dropoff_datetime"),
        F.col("total_amount").alias("other_total_amount"))
    apart = [F.abs(F.col("_from") - F.col("_from2")), F.abs(F.col("_to") - F.col("_to2"))]
    return (mine.join(theirs, [*places, "_slot"]).where((apart[0] <= limit) & (apart[1] <= limit))
            .select(*TRIP_KEY, "total_amount", "other_pickup_datetime", "other_dropoff_datetime", "other_total_amount",
                    (apart[0] + apart[1]).alias("apart")))
