"""Reports over the raw and cleaned trip feeds (before anything is merged).

Every report is a single grouped aggregation with map-side partial
aggregation: a hot base, licence or day is combined inside each task before
the shuffle, so skew in the feeds never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import all_not_null, flag_is_yes, minutes_between, nan_as_null, normalised_base
from tripyard.operators.merge import ordered_merge
from tripyard.operators.ranking import top_k
from tripyard.plans.feeds import EXTRAS, GREEN, MEASURES, YELLOW, FeedSpec, key_columns, merge_source
from tripyard.schemas import TRIP_KEY


def _count() -> F.Column:
    return F.count(F.lit(1))


# ---- high-volume feed ---------------------------------------------------------

def license_daily_trips(fhvhv: DataFrame) -> DataFrame:
    """Raw trip records and base fares per company licence and pickup date."""
    return (fhvhv.where(F.col("pickup_datetime").isNotNull())
            .groupBy("hvfhs_license_num", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(_count().alias("trips"), F.sum("base_passenger_fare").alias("total_base_fare")))


def driver_pay_share_by_license(fhvhv: DataFrame) -> DataFrame:
    """Share of passenger fare paid to drivers, and tips, per licence (fares above 0)."""
    return (fhvhv.where(F.col("base_passenger_fare") > 0)
            .groupBy("hvfhs_license_num")
            .agg(_count().alias("trips"), F.sum("base_passenger_fare").alias("total_base_fare"),
                 F.sum("driver_pay").alias("total_driver_pay"), F.sum("tips").alias("total_tips"))
            .withColumn("pay_share", F.col("total_driver_pay") / F.col("total_base_fare")))


def pickup_wait_by_zone(fhvhv: DataFrame) -> DataFrame:
    """Mean and longest wait from request to pickup, in minutes, per pickup location."""
    rows = fhvhv.where(F.col("request_datetime").isNotNull() & F.col("pickup_datetime").isNotNull()
                       & F.col("PULocationID").isNotNull()
                       & (F.col("pickup_datetime") >= F.col("request_datetime")))
    wait = minutes_between("request_datetime", "pickup_datetime")
    return (rows.groupBy(F.col("PULocationID").cast("int").alias("pickup_location_id"))
            .agg(_count().alias("trips"), F.avg(wait).alias("avg_wait_minutes"),
                 F.max(wait).alias("max_wait_minutes"),
                 F.count("on_scene_datetime").alias("scene_known")))


def shared_ride_match_rate(fhvhv: DataFrame) -> DataFrame:
    """Shared-ride requests and matches per licence; rate NULL without requests."""
    req = flag_is_yes("shared_request_flag")
    both = req & flag_is_yes("shared_match_flag")
    out = fhvhv.groupBy("hvfhs_license_num").agg(
        _count().alias("trips"), F.count_if(req).alias("shared_requests"),
        F.count_if(both).alias("shared_matches"))
    return out.withColumn("match_rate", F.when(F.col("shared_requests") > 0,
                                               F.col("shared_matches") / F.col("shared_requests")))


def wav_request_match_rate(fhvhv: DataFrame) -> DataFrame:
    """Wheelchair-accessible requests, how many a WAV served, and unrequested WAV trips, per licence."""
    req = flag_is_yes("wav_request_flag")
    match = flag_is_yes("wav_match_flag")
    out = fhvhv.groupBy("hvfhs_license_num").agg(
        _count().alias("trips"), F.count_if(req).alias("wav_requests"),
        F.count_if(req & match).alias("wav_served"), F.count_if(~req & match).alias("wav_unrequested"))
    return out.withColumn("served_rate", F.when(F.col("wav_requests") > 0,
                                                F.col("wav_served") / F.col("wav_requests")))


def base_daily_trips(fhvhv: DataFrame) -> DataFrame:
    """Raw trip records, miles and driver pay per dispatching base (as stored) and pickup date."""
    return (fhvhv.where(F.col("pickup_datetime").isNotNull())
            .groupBy("dispatching_base_num", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(_count().alias("trips"), F.sum("trip_miles").alias("total_miles"),
                 F.sum("driver_pay").alias("total_driver_pay")))


# ---- for-hire feed --------------------------------------------------------------

def base_trip_ranking(fhv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dispatching bases with the most raw records, with their share of based rows."""
    based = fhv.select(normalised_base("dispatching_base_num").alias("base")).where(F.col("base").isNotNull())
    total = based.agg(_count()).scalar()
    per_base = based.groupBy("base").agg(_count().alias("trips"))
    ranked = top_k(per_base, [F.col("trips").desc(), F.col("base").asc()], k, rank_col="rank")
    return ranked.select("rank", "base", "trips", (F.col("trips") / total).alias("share"))


def affiliated_base_mismatch(fhv: DataFrame) -> DataFrame:
    """Per dispatching base: trips, trips naming no affiliated base, and trips naming another one."""
    base = normalised_base("dispatching_base_num")
    aff = normalised_base("Affiliated_base_number")
    return (fhv.select(base.alias("base"), aff.alias("_aff")).where(F.col("base").isNotNull())
            .groupBy("base")
            .agg(_count().alias("trips"), F.count_if(F.col("_aff").isNull()).alias("missing_affiliation"),
                 F.count_if(F.col("_aff").isNotNull() & (F.col("_aff") != F.col("base")))
                 .alias("other_affiliation")))


# ---- metered feeds ----------------------------------------------------------------

def vendor_daily_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw records and takings per feed, vendor and pickup date (NaN totals skipped)."""
    parts = []
    for spec, df in ((GREEN, green), (YELLOW, yellow)):
        parts.append(df.where(F.col(spec.pickup).isNotNull()).select(
            F.lit(spec.table).alias("feed"), F.col("VendorID").cast("bigint").alias("vendor_id"),
            F.to_date(spec.pickup).alias("pickup_date"), nan_as_null("total_amount").alias("_total")))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("feed", "vendor_id", "pickup_date").agg(
        _count().alias("trips"), F.sum("_total").alias("total_amount"))


def cleaned_feed(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """One feed after cleaning and deduplication, with the surviving row's extra columns."""
    columns = dict(MEASURES)
    columns.update(EXTRAS[spec.kind])
    return ordered_merge([merge_source(spec, raw, extras=True)], TRIP_KEY, columns).rows()


def _cleaned_union(feeds: Mapping[str, tuple[FeedSpec, DataFrame]], columns: list[str]) -> DataFrame:
    parts = [cleaned_feed(spec, raw).select(F.lit(name).alias("feed"), *TRIP_KEY, *columns)
             for name, (spec, raw) in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ratecode_trip_counts(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Cleaned trips and mean fare per feed and rate code (NULL is its own code)."""
    rows = _cleaned_union({GREEN.table: (GREEN, green), YELLOW.table: (YELLOW, yellow)},
                          ["RatecodeID", "fare_amount"])
    return (rows.groupBy("feed", F.col("RatecodeID").try_cast("int").alias("ratecode_id"))
            .agg(_count().alias("trips"), F.avg("fare_amount").alias("avg_fare")))


def tips_by_payment_type(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Cleaned trips, fares, tips and tip share per feed and payment type."""
    rows = _cleaned_union({GREEN.table: (GREEN, green), YELLOW.table: (YELLOW, yellow)},
                          ["payment_type", "fare_amount", "tip_amount"])
    out = (rows.groupBy("feed", F.col("payment_type").try_cast("int").alias("payment_type"))
           .agg(_count().alias("trips"), F.sum("fare_amount").alias("total_fare"),
                F.sum("tip_amount").alias("total_tip")))
    return out.withColumn("tip_share", F.when(F.col("total_fare") != 0,
                                              F.col("total_tip") / F.col("total_fare")))


def congestion_surcharge_by_day(feeds: Mapping[str, tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Congestion surcharge per pickup date and feed over the cleaned feeds."""
    rows = _cleaned_union(feeds, ["congestion_surcharge"])
    return (rows.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "feed")
            .agg(_count().alias("trips"), F.sum("congestion_surcharge").alias("total_surcharge"),
                 F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips")))


# ---- estimates ------------------------------------------------------------------------

def approx_distinct_trip_keys(feeds: Sequence[tuple[FeedSpec, DataFrame]], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trip keys per raw feed (rows with a full key, fhv ids truncated).

    HyperLogLog++ with a relative standard deviation of ``rsd`` (1% keeps the
    estimate within 5% of the exact count with wide margin); each task keeps
    one fixed-size sketch, so the cost does not grow with the number of keys.
    """
    parts = []
    for spec, raw in feeds:
        keys = raw.select(*key_columns(spec)).where(all_not_null(*TRIP_KEY))
        parts.append(keys.agg(F.lit(spec.table).alias("feed"),
                              F.approx_count_distinct(F.struct(*TRIP_KEY), rsd).cast("double")
                              .alias("distinct_keys_estimate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_top_pickup_zones(fhvhv: DataFrame, share: float = 0.02) -> DataFrame:
    """Pickup locations holding at least ``share`` of high-volume rows, with their counts.

    Location ids come from a small, fixed set of zones, so an exact grouped
    count (combined inside each task before the shuffle) costs no more than a
    frequency sketch and carries no error; the total is a scalar subquery.
    """
    rows = fhvhv.where(F.col("PULocationID").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(F.col("PULocationID").cast("int").alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(share) * total)
            .select("pickup_location_id", F.col("_n").cast("double").alias("trips_estimate")))


def approx_daily_zone_pairs(fhvhv: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup-dropoff location pairs per pickup date (HyperLogLog++)."""
    rows = fhvhv.where(F.col("pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()
                       & F.col("DOLocationID").isNotNull())
    return (rows.groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).cast("double")
                 .alias("distinct_pairs_estimate")))
