"""Learned and statistical views of the trips: tip and duration models, demand
profiles and level changes, a next-day forecast and fare anomaly flags.

Models are Spark ML pipelines: features are assembled with built-in column
expressions and the fits run as distributed aggregations (normal equations
for linear regression, Lloyd iterations for k-means), so training data never
passes through the driver. Every held-out score is a plain DataFrame join or
projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import minutes_between
from tripyard.operators.joins import broadcast_if_small
from tripyard.schemas import TRIP_KEY
from tripyard.session import stored

# Trips picked up from this day on form the held-out week; earlier trips train the models.
HOLDOUT_START = dt.date(2023, 1, 25)
HOLDOUT_END = dt.date(2023, 1, 31)


def _split(rows: DataFrame, start: dt.date = HOLDOUT_START, end: dt.date = HOLDOUT_END):
    day = F.to_date("pickup_datetime")
    return rows.where(day < F.lit(start)), rows.where((day >= F.lit(start)) & (day <= F.lit(end)))


def _time_features(df: DataFrame) -> DataFrame:
    return (df.withColumn("_hour", F.hour("pickup_datetime").cast("double"))
            .withColumn("_weekday", (F.dayofweek("pickup_datetime") - 1).cast("double")))


def _linear_pipeline(numeric: list[str], label: str) -> Pipeline:
    encoder = OneHotEncoder(inputCols=["_hour", "_weekday"], outputCols=["_hour_vec", "_weekday_vec"],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*numeric, "_hour_vec", "_weekday_vec"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=label, predictionCol="_prediction",
                             regParam=0.01, elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[encoder, assembler, model])


def tip_amount_model(card_trips: DataFrame) -> DataFrame:
    """Predict the tip of card-paid metered trips from fare, distance, passengers, hour and weekday.

    Trains on pickups before the held-out week and scores the held-out week.
    Missing passenger counts and distances become 0 with a flag beside them.
    Returns the held-out trips with ``tip_amount`` and ``predicted_tip``.
    """
    rows = _time_features(card_trips.select(*TRIP_KEY, "fare_amount", "trip_distance", "passenger_count",
                                            "tip_amount")
                          .where(F.col("tip_amount").isNotNull() & ~F.isnan("tip_amount")))
    rows = rows.select(*TRIP_KEY, "tip_amount", "_hour", "_weekday",
                       F.coalesce(F.nanvl("fare_amount", F.lit(0.0)), F.lit(0.0)).alias("_fare"),
                       F.coalesce(F.nanvl("trip_distance", F.lit(0.0)), F.lit(0.0)).alias("_dist"),
                       F.coalesce(F.col("passenger_count").cast("double"), F.lit(0.0)).alias("_pax"),
                       F.col("passenger_count").isNull().cast("double").alias("_pax_missing"))
    train, held_out = _split(stored(rows, "card-trips"))
    model = _linear_pipeline(["_fare", "_dist", "_pax", "_pax_missing"], "tip_amount").fit(train)
    return (model.transform(held_out)
            .select(*TRIP_KEY, "tip_amount", F.col("_prediction").alias("predicted_tip")))


def trip_duration_model(fact: DataFrame, max_minutes: float = 240.0) -> DataFrame:
    """Predict trip minutes from distance, route and time of day; score the held-out week.

    Uses fact trips whose dropoff follows the pickup within ``max_minutes``.
    Routes enter as the mean training duration of their pickup and dropoff
    locations (computed with two grouped aggregations and joined back), so
    the model never sees the dropoff time of a trip it scores.
    """
    minutes = minutes_between("pickup_datetime", "dropoff_datetime")
    rows = _time_features(fact.select(*TRIP_KEY, "trip_distance", minutes.alias("minutes"))
                          .where((F.col("minutes") > 0) & (F.col("minutes") <= max_minutes)))
    rows = stored(rows, "trip-minutes")
    train, held_out = _split(rows)
    pu_mean = stored(train.groupBy("pickup_location_id").agg(F.avg("minutes").alias("_pu_mean")), "pickup-minutes")
    do_mean = stored(train.groupBy("dropoff_location_id").agg(F.avg("minutes").alias("_do_mean")), "dropoff-minutes")
    overall = train.agg(F.avg("minutes")).scalar()

    def features(df: DataFrame) -> DataFrame:
        return (df.join(broadcast_if_small(pu_mean), "pickup_location_id", "left")
                .join(broadcast_if_small(do_mean), "dropoff_location_id", "left")
                .select(*TRIP_KEY, "minutes", "_hour", "_weekday",
                        F.coalesce(F.nanvl("trip_distance", F.lit(0.0)), F.lit(0.0)).alias("_dist"),
                        F.col("trip_distance").isNull().cast("double").alias("_dist_missing"),
                        F.coalesce("_pu_mean", overall).alias("_pu_mean"),
                        F.coalesce("_do_mean", overall).alias("_do_mean")))

    model = _linear_pipeline(["_dist", "_dist_missing", "_pu_mean", "_do_mean"], "minutes").fit(features(train))
    return (model.transform(features(held_out))
            .select(*TRIP_KEY, "minutes", F.col("_prediction").alias("predicted_minutes")))


def zone_demand_clusters(fact: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group pickup locations into demand profiles by their share of trips in each hour of day.

    Each location gets a 24-value profile (share of its trips per pickup
    hour); k-means on the standardised profiles assigns a cluster. Returns
    pickup_location_id, cluster, trips and the location's peak hour.
    """
    per_hour = (fact.groupBy("pickup_location_id", F.hour("pickup_datetime").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n")))
    profile = (per_hour.groupBy("pickup_location_id")
               .agg(F.sum("n").alias("trips"),
                    F.max(F.struct("n", F.col("hour"))).alias("_peak"),
                    *[F.sum(F.when(F.col("hour") == h, F.col("n")).otherwise(0)).alias(f"h{h}") for h in range(24)]))
    shares = profile.select("pickup_location_id", "trips", F.col("_peak.hour").alias("peak_hour"),
                            *[(F.col(f"h{h}") / F.col("trips")).alias(f"s{h}") for h in range(24)])
    shares = stored(shares, "hour-shares")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"s{h}" for h in range(24)], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(shares)
    return model.transform(shares).select(F.col("pickup_location_id").cast("int"),
                                          F.col("cluster").cast("int"), F.col("trips").cast("bigint"),
                                          F.col("peak_hour").cast("int"))


def daily_zone_demand_forecast(fact: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast each pickup location's trips for the next day from the days before.

    A forecast is made for every day with a trip in the ``history_days`` before
    it. It is the mean of those days, days without trips counting 0, adjusted
    by the location's ratio for that weekday (its mean on that weekday over
    its mean on all days, both since its first trip). Returns
    pickup_location_id, forecast_date, forecast_trips and actual_trips (NULL
    after the last day that has any trip).
    """
    daily = stored(fact.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("day"))
                   .agg(F.count("*").alias("n")), "daily-pickups")
    # Each day with trips, and the days it helps to forecast.
    days = (daily.select("pickup_location_id", "n", F.posexplode(F.expr(f"sequence(day, date_add(day, {history_days}))")).alias("_ahead", "day"))
            .groupBy("pickup_location_id", "day").agg(F.sum(F.when(F.col("_ahead") == 0, F.col("n")).otherwise(0)).alias("n"))
            .withColumn("_number", F.unix_date("day")).withColumn("_wd", F.dayofweek("day")))
    location = Window.partitionBy("pickup_location_id").orderBy("_number")
    weekday = Window.partitionBy("pickup_location_id", "_wd").orderBy("_number")
    past = (Window.unboundedPreceding, -1)
    age = F.col("_number") - F.min("_number").over(location)
    scored = (days.withColumn("_age", age)
              .withColumn("_recent", F.sum("n").over(location.rangeBetween(-history_days, -1)) / F.least("_age", F.lit(history_days)))
              .withColumn("_all", F.sum("n").over(location.rangeBetween(*past)) / F.col("_age"))
              .withColumn("_same", F.sum("n").over(weekday.rangeBetween(*past)) / F.nullif(F.floor(F.col("_age") / 7), F.lit(0)))
              .where("_recent > 0"))
    last = daily.agg(F.max("day")).scalar()
    return scored.select(F.col("pickup_location_id").cast("int"), F.col("day").alias("forecast_date"),
                         (F.col("_recent") * F.when(F.col("_age") < 7, 1.0).otherwise(F.coalesce("_same", F.lit(0.0)) / F.col("_all")))
                         .alias("forecast_trips"),
                         F.when(F.col("day") <= last, F.col("n")).alias("actual_trips"))


def zone_demand_changes(fact: DataFrame, dates: DataFrame, min_days: int = 7, threshold: float = 20.0) -> DataFrame:
    """Days on which a pickup location's daily trips moved to another level and stayed there.

    A location's calendar days, those without trips counting 0, are split where two means fit
    them best by least squares. A split stands if it explains over ``threshold`` times the
    variance of a day, taken from the differences between neighbouring days, which other changes of level
    hardly touch; its two sides are then split in the same way. A level lasts at least
    ``min_days``, a week by default, so that weekends are no change. Returns
    pickup_location_id, changed_on (first day of the new level) and the mean trips per day of the
    levels before and after.

    Trips are counted by location and day first; all that follows works on these counts.
    """
    place, day = "pickup_location_id", "date"
    first, last = (dates.agg(bound("date")).scalar() for bound in (F.min, F.max))
    counted = stored(fact.groupBy(place, F.to_date("pickup_datetime").alias(day)).agg(F.count("*").alias("trips")), "zone-days")
    idle = counted.select(place).distinct().select(place, F.explode(F.sequence(first, last)).alias(day), F.lit(0).cast("bigint").alias("trips"))
    days = stored(counted.where(F.col(day).between(first, last)).unionByName(idle).groupBy(place, day).agg(F.sum("trips").alias("trips"))
                  .withColumn("since", first), "demand-levels")
    level = Window.partitionBy(place, "since")
    before = level.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    while True:
        moves = days.withColumn("move", F.col("trips") - F.lag("trips").over(level.orderBy(day)))
        sums = moves.select(place, "since", day, F.count("*").over(before).alias("i"), F.sum("trips").over(before).alias("part"),
                           F.count("*").over(level).alias("n"), F.sum("trips").over(level).alias("total"),
                           (F.avg(F.col("move") * F.col("move")).over(level) / 2).alias("noise"))
        gains = sums.where(f"i >= {min_days} AND n - i >= {min_days}").selectExpr(
            place, "since", "noise",
            f"struct(pow(n * part - i * total, 2) / (n * i * (n - i)) AS gain, {day} AS split) AS cut")
        splits = stored(gains.groupBy(place, "since").agg(F.max("cut").alias("cut"), F.first("noise").alias("noise"))
                        .where(f"cut.gain > {threshold} * noise").select(place, "since", "cut.split"),
                        "demand-splits")
        if splits.isEmpty():
            break
        days = stored(days.join(splits, [place, "since"], "left").withColumn(
            "since", F.when(F.col(day) >= F.col("split"), F.col("split")).otherwise(F.col("since"))).drop("split"), "demand-levels")
    means = days.groupBy(place, "since").agg(F.avg("trips").alias("trips_after"))
    earlier = F.lag("trips_after").over(Window.partitionBy(place).orderBy("since"))
    return (means.withColumn("trips_before", earlier).where("trips_before IS NOT NULL")
            .select(place, F.col("since").alias("changed_on"), "trips_before", "trips_after"))


# What a fare is compared with: the first of these groups that holds enough trips.
FARE_GROUPS = (("pickup_location_id", "dropoff_location_id", "distance_band", "pickup_hour"),
               ("pickup_location_id", "dropoff_location_id", "distance_band"),
               ("distance_band", "pickup_hour"), ("distance_band",), ())


def fare_anomaly_flags(fact: DataFrame, fence: float = 3.0, accuracy: int = 1000, min_group: int = 20) -> DataFrame:
    """Trips whose fare is unusual for their route, distance and hour of day.

    Fares per mile are compared among trips of the same route, distance (in
    whole miles) and pickup hour. Where fewer than ``min_group`` trips agree in
    all of these, quartiles would mean little, so the trip is compared with
    the next wider group of ``FARE_GROUPS``, in the end with all trips. It is
    flagged if its fare lies more than ``fence`` interquartile ranges outside
    the group's quartiles. Returns the flagged trips with the fare that the
    group's median and bounds give for their distance.
    """
    trips = stored(fact.where("trip_distance > 0 and not isnan(trip_distance) and fare_amount is not null")
                   .select(*TRIP_KEY, "trip_distance", "fare_amount", F.floor("trip_distance").cast("int").alias("distance_band"),
                           F.hour("pickup_datetime").alias("pickup_hour")), "fares")
    judged = trips.withColumn("_q", F.lit(None).cast("array<double>"))
    for group in FARE_GROUPS:
        quartiles = (trips.groupBy(*group).agg(F.count("*").alias("_n"), F.percentile_approx(
            F.col("fare_amount") / F.col("trip_distance"), [0.25, 0.5, 0.75], accuracy).alias("_wider")))
        if group:
            quartiles = stored(quartiles.where(F.col("_n") >= min_group).drop("_n"), "fare-quartiles")
            judged = judged.join(broadcast_if_small(quartiles), list(group), "left")
        else:
            judged = judged.withColumn("_wider", quartiles.select("_wider").scalar())
        judged = judged.withColumn("_q", F.coalesce("_q", "_wider")).drop("_wider")
    low, median, high = (F.col("_q")[i] * F.col("trip_distance") for i in range(3))
    flag = (F.when(F.col("fare_amount") > F.col("high_fence"), "high")
            .when(F.col("fare_amount") < F.col("low_fence"), "low"))
    return (judged.withColumn("median_fare", median).withColumn("low_fence", low - fence * (high - low))
            .withColumn("high_fence", high + fence * (high - low)).withColumn("flag", flag).where("flag is not null")
            .select(*TRIP_KEY, "trip_distance", "fare_amount", "distance_band", "pickup_hour", "median_fare",
                    "low_fence", "high_fence", "flag"))
