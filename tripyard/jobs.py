"""Runnable jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw tables
(``green_trips``, ``yellow_trips``, ``yellow_reissue``, ``fhv_trips``,
``fhvhv_trips``, ``taxi_zone``, ``zone_revision`` as Parquet) and returns a
DataFrame. Jobs that publish tables write them to a fresh warehouse under
the session's shared folder (``spark.checkpoint.dir``) and return what they
read back from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.plans import (analytics, deliveries, feed_reports, key_extensions, location_history, models, network,
                            pipeline, quality_reports, sketches)
from tripyard.plans import marts as mart_plans
from tripyard.plans import star
from tripyard.schemas import MARTS, TRIP_KEY
from tripyard.session import shared_folder, stored
from tripyard.sources.warehouse import Warehouse
from tripyard.plans.feeds import FACT_FEEDS, FHV, FHVHV, GREEN, YELLOW, YELLOW_REISSUE, FeedSpec
from tripyard.sources.tables import TRIP_FEEDS, ZONE_TABLES, Sources


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_trips_fact(star.fact_feeds(_sources(spark, source_dir)))


def _location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    # A repeated zone id fails the query that reads the dimension, without a separate check job.
    return star.merge_location_dim(None, _sources(spark, source_dir)["taxi_zone"], check="lazy").rows()


def _new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, shared_folder(spark, purpose))


def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Write one table, check it, publish it and return it as published."""
    return pipeline.publish_tables(_new_warehouse(spark, name), {name: rows})[name]


# ---- loads -------------------------------------------------------------------

def _loaded(spark: SparkSession, source_dir: str, *specs: FeedSpec) -> Warehouse:
    """A new warehouse with a fact of the given feeds, checked and published.

    The whole fact is loaded after the location dimension, which must hold every location id; a single feed stands alone.
    """
    src, wh = _sources(spark, source_dir), _new_warehouse(spark, "trips-fact")
    if len(specs) > 1:
        pipeline.load_locations(wh, src["taxi_zone"])
    pipeline.load_feeds(spark, wh, [(spec, src[spec.table]) for spec in specs])
    return wh


def load_green_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The street-hail feed, cleaned, merged into an empty trips fact and published."""
    return _loaded(spark, source_dir, GREEN).read("trips_fact")


def load_yellow_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The medallion feed, cleaned, merged into an empty trips fact and published."""
    return _loaded(spark, source_dir, YELLOW).read("trips_fact")


def load_fhv_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The for-hire feed, cleaned, merged into an empty trips fact (no money or distance) and published."""
    return _loaded(spark, source_dir, FHV).read("trips_fact")


def load_fhvhv_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The high-volume feed with derived fares, cleaned, merged into an empty trips fact and published."""
    return _loaded(spark, source_dir, FHVHV).read("trips_fact")


def load_trips_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published trips fact: green, yellow, fhv and fhvhv merged in that order."""
    return _loaded(spark, source_dir, *FACT_FEEDS).read("trips_fact")


def merge_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed of the fact load: clean rows, trip keys inserted and trip keys updated."""
    result = star.fact_merge(star.fact_feeds(_sources(spark, source_dir)))
    return star.fact_merge_audit(result)


def reload_reissued_yellow(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published fact after merging the corrected, later medallion delivery into the loaded one."""
    wh = _loaded(spark, source_dir, *FACT_FEEDS)
    pipeline.reload_feed(spark, wh, YELLOW_REISSUE, _sources(spark, source_dir)[YELLOW_REISSUE.table])
    return wh.read("trips_fact")


def load_location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published location dimension after merging the zone lookup into an empty one."""
    return pipeline.load_locations(_new_warehouse(spark, "location-dim"), _sources(spark, source_dir)["taxi_zone"])


def reload_location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published location dimension after applying the later zone edition on top of the first."""
    src, wh = _sources(spark, source_dir), _new_warehouse(spark, "location-dim")
    pipeline.load_locations(wh, src["taxi_zone"])
    return pipeline.load_locations(wh, src["zone_revision"])


# From when on the later zone edition holds.
REVISION_DATE = dt.date(2023, 1, 16)


def load_location_history(spark: SparkSession, source_dir: str, since: dt.date = REVISION_DATE) -> DataFrame:
    """The published names of every location with the dates they were valid, from both editions of the zone lookup."""
    src, wh = _sources(spark, source_dir), _new_warehouse(spark, "location-history")
    location_history.load_edition(wh, src["taxi_zone"], None)
    return location_history.load_edition(wh, src["zone_revision"], since)


def date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default calendar, 2023-01-01 to 2023-02-01."""
    return star.build_date_dim(spark)


# ---- marts -------------------------------------------------------------------

def daily_trip_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per calendar day, 0 on days without trips."""
    return _published(spark, "daily_trip_totals", mart_plans.daily_trip_totals(_fact(spark, source_dir), star.build_date_dim(spark)))


def top_zone_fare(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five pickup zone names with the largest total fare."""
    return _published(spark, "top_zone_fare", mart_plans.top_zone_fare(_fact(spark, source_dir), _location_dim(spark, source_dir)))


def avg_trip_dist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean trip distance per pickup borough, without unknown locations or missing distances."""
    return _published(spark, "avg_trip_dist", mart_plans.avg_trip_dist(_fact(spark, source_dir), _location_dim(spark, source_dir)))


def common_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest pickup and ten busiest dropoff zone names."""
    return _published(spark, "common_locations", mart_plans.common_locations(_fact(spark, source_dir), _location_dim(spark, source_dir)))


def total_tip_passenger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total tips per positive passenger count."""
    return _published(spark, "total_tip_passenger", mart_plans.total_tip_passenger(_fact(spark, source_dir)))



# ---- fact analyses -----------------------------------------------------------------

def hourly_pickups_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup hour and pickup borough."""
    return analytics.hourly_pickups_by_borough(_fact(spark, source_dir), _location_dim(spark, source_dir))


def zone_pair_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Origin-destination matrix of the fact by location id pair."""
    return analytics.zone_pair_trip_counts(_fact(spark, source_dir))


def top_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-dropoff location pairs."""
    return analytics.top_zone_pairs(_fact(spark, source_dir))


def weekday_trip_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per weekday over the calendar and the mean per calendar day."""
    return analytics.weekday_trip_profile(_fact(spark, source_dir), star.build_date_dim(spark))


def daily_fare_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips, fare and tips per pickup borough."""
    return analytics.daily_fare_by_borough(_fact(spark, source_dir), _location_dim(spark, source_dir))


def fare_per_mile_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile per pickup borough over trips with a positive distance."""
    return analytics.fare_per_mile_by_borough(_fact(spark, source_dir), _location_dim(spark, source_dir))


def avg_trip_duration_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest trip duration per pickup borough."""
    return analytics.avg_trip_duration_by_borough(_fact(spark, source_dir), _location_dim(spark, source_dir))


def airport_trip_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips starting or ending at an airport."""
    return analytics.airport_trip_totals(_fact(spark, source_dir), _location_dim(spark, source_dir))


def approx_fare_quantiles_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup borough."""
    return analytics.approx_fare_quantiles_by_borough(_fact(spark, source_dir), _location_dim(spark, source_dir))


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most trips under way at one moment, per day and pickup borough: the vehicles that demand needed."""
    return analytics.peak_trips_under_way(_fact(spark, source_dir), _location_dim(spark, source_dir))


def takings_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, fares and tips from the whole fact down to day and zone, under the names of the time."""
    return location_history.takings_by_level(_fact(spark, source_dir), load_location_history(spark, source_dir))


def pair_double_records(spark: SparkSession, source_dir: str, seconds: int = 300) -> DataFrame:
    """Medallion trips paired one to one with the high-volume trips that record them again: the takings counted twice."""
    src = _sources(spark, source_dir)
    return analytics.pair_double_records(*[feed_reports.cleaned_feed(spec, src[spec.table]) for spec in (YELLOW, FHVHV)], seconds)


def double_recorded_trips(spark: SparkSession, source_dir: str, seconds: int = 300) -> DataFrame:
    """Medallion trips that the high-volume feed records too, so that takings may be counted twice."""
    src = _sources(spark, source_dir)
    return analytics.double_recorded_trips(*[feed_reports.cleaned_feed(spec, src[spec.table]) for spec in (YELLOW, FHVHV)], seconds)


# ---- feed reports -------------------------------------------------------------------

def license_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw high-volume records per licence and pickup date."""
    return feed_reports.license_daily_trips(_sources(spark, source_dir)["fhvhv_trips"])


def driver_pay_share_by_license(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of passenger fare paid to drivers, per high-volume licence."""
    return feed_reports.driver_pay_share_by_license(_sources(spark, source_dir)["fhvhv_trips"])


def pickup_wait_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wait from request to pickup per pickup location, high-volume trips."""
    return feed_reports.pickup_wait_by_zone(_sources(spark, source_dir)["fhvhv_trips"])


def shared_ride_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared-ride match rate per high-volume licence."""
    return feed_reports.shared_ride_match_rate(_sources(spark, source_dir)["fhvhv_trips"])


def wav_request_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wheelchair-accessible request service rate per high-volume licence."""
    return feed_reports.wav_request_match_rate(_sources(spark, source_dir)["fhvhv_trips"])


def base_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw high-volume records per dispatching base and pickup date."""
    return feed_reports.base_daily_trips(_sources(spark, source_dir)["fhvhv_trips"])


def base_trip_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten for-hire bases with the most raw records."""
    return feed_reports.base_trip_ranking(_sources(spark, source_dir)["fhv_trips"])


def affiliated_base_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per for-hire base: trips naming no or another affiliated base."""
    return feed_reports.affiliated_base_mismatch(_sources(spark, source_dir)["fhv_trips"])


def vendor_daily_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw metered records and takings per feed, vendor and pickup date."""
    src = _sources(spark, source_dir)
    return feed_reports.vendor_daily_trips(src["green_trips"], src["yellow_trips"])


def ratecode_trip_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned metered trips and mean fare per rate code."""
    src = _sources(spark, source_dir)
    return feed_reports.ratecode_trip_counts(src["green_trips"], src["yellow_trips"])


def tips_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned metered trips, tips and tip share per payment type."""
    src = _sources(spark, source_dir)
    return feed_reports.tips_by_payment_type(src["green_trips"], src["yellow_trips"])


def congestion_surcharge_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Congestion surcharge per pickup date over the cleaned green, yellow and high-volume feeds."""
    src = _sources(spark, source_dir)
    return feed_reports.congestion_surcharge_by_day(
        {spec.table: (spec, src[spec.table]) for spec in (GREEN, YELLOW, FHVHV)})


# ---- data quality --------------------------------------------------------------------

def feed_clean_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: raw rows, rows with a full trip key and clean trip keys."""
    feeds = star.fact_feeds(_sources(spark, source_dir))
    return quality_reports.feed_clean_counts(feeds, star.fact_merge(feeds))


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw trip row the fact load drops, with feed and reason."""
    rows = quality_reports.quarantine_rejected_rows(star.fact_feeds(_sources(spark, source_dir)))
    return _new_warehouse(spark, "quarantine").write_and_read("trips_quarantine", rows)


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed: exact repeats and trip keys carrying differing rows."""
    return quality_reports.duplicate_trip_report(star.fact_feeds(_sources(spark, source_dir)))


def fact_feed_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed, the fact trips whose values it wrote last."""
    feeds = star.fact_feeds(_sources(spark, source_dir))
    return quality_reports.fact_feed_attribution(FACT_FEEDS, star.fact_merge(feeds))


def cross_feed_key_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip keys shared by each pair of cleaned feeds."""
    feeds = star.fact_feeds(_sources(spark, source_dir))
    return quality_reports.cross_feed_key_overlap(FACT_FEEDS, star.fact_merge(feeds))


def key_uniqueness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key uniqueness of every raw input and of the loaded fact."""
    src = _sources(spark, source_dir)
    feeds = star.fact_feeds(src)
    return quality_reports.key_uniqueness_report(feeds, {z: src[z] for z in ZONE_TABLES},
                                                 stored(star.build_trips_fact(feeds).select("trip_id", *TRIP_KEY), "fact-keys"))


def orphan_location_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location ids used by the feeds or the fact that the location dimension lacks."""
    src = _sources(spark, source_dir)
    feeds = star.fact_feeds(src)
    return quality_reports.orphan_location_ids(feeds, star.build_trips_fact(feeds),
                                               _location_dim(spark, source_dir))


def out_of_calendar_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips per pickup date outside the calendar."""
    return quality_reports.out_of_calendar_trips(_fact(spark, source_dir), star.build_date_dim(spark))


def implausible_trip_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows whose dropoff precedes or equals the pickup."""
    src = _sources(spark, source_dir)
    tables = [(spec, src[spec.table]) for spec in (*FACT_FEEDS, YELLOW_REISSUE)]
    return quality_reports.implausible_trip_times(tables)


def zone_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone names shared by several location ids once compared as the marts compare them."""
    return quality_reports.zone_name_collisions(_sources(spark, source_dir)["taxi_zone"])


def profile_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw input and column: type, rows, NULLs and distinct values."""
    src = _sources(spark, source_dir)
    return quality_reports.profile_raw_feeds({t: src[t] for t in (*TRIP_FEEDS, "taxi_zone")})


def schema_conformance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns against the declared staging schemas."""
    src = _sources(spark, source_dir)
    return quality_reports.schema_conformance(spark, {t: src[t].schema for t in (*TRIP_FEEDS, "taxi_zone")})


# ---- pipeline: staging, publishing, checks ----------------------------------------------

def ingest_trip_feed(spark: SparkSession, source_dir: str, feed: str = "yellow_trips") -> DataFrame:
    """Stage one raw feed (default yellow_trips) into an empty warehouse and reconcile its rows."""
    wh = _new_warehouse(spark, "ingest-feed")
    return pipeline.ingest_trip_feed(spark, wh, _sources(spark, source_dir)[feed], feed)


def ingest_zone_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the zone lookup (replacing any staged copy) and reconcile its rows."""
    wh = _new_warehouse(spark, "ingest-zones")
    return pipeline.ingest_zone_lookup(spark, wh, _sources(spark, source_dir)["taxi_zone"])


def ingest_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the four feeds and the zone lookup; one reconciliation row per source."""
    src = _sources(spark, source_dir)
    wh = _new_warehouse(spark, "ingest-all")
    return pipeline.ingest_all_sources(spark, wh, src)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, check and publish date_dim, location_dim and trips_fact; rows per published table."""
    src = _sources(spark, source_dir)
    wh = _new_warehouse(spark, "warehouse")
    pipeline.load_warehouse(spark, wh, src, src["taxi_zone"])
    return pipeline.published_counts(wh, ["date_dim", "location_dim", "trips_fact"])


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, rebuild and publish the five marts together; every mart row."""
    src = _sources(spark, source_dir)
    wh = _new_warehouse(spark, "marts")
    pipeline.load_warehouse(spark, wh, src, src["taxi_zone"])
    pipeline.refresh_marts(spark, wh)
    return pipeline.published_marts_long(wh)


def warehouse_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw files to marts: stage, load and check, publish the marts; rows per published table."""
    src = _sources(spark, source_dir)
    wh = _new_warehouse(spark, "end-to-end")
    report = pipeline.ingest_all_sources(spark, wh, src)
    pipeline.require_reconciled(report)
    pipeline.load_warehouse(spark, wh, pipeline.staged_feeds(wh), wh.read("taxi_zone"))
    pipeline.refresh_marts(spark, wh)
    loaded = ["date_dim", "location_dim", "trips_fact", *MARTS]
    return pipeline.published_counts(wh, {**pipeline.STAGING_TABLES, **{name: name for name in loaded}})


def reconcile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected against actual rows for the five staged sources, date_dim and location_dim."""
    src = _sources(spark, source_dir)
    wh = _new_warehouse(spark, "reconcile")
    report = pipeline.ingest_all_sources(spark, wh, src)
    pipeline.require_reconciled(report)
    staged = report.select(F.col("source").alias("check_name"), F.col("source_rows").alias("expected_rows"),
                           F.col("staged_rows").alias("actual_rows"))
    loc = star.merge_location_dim(None, wh.read("taxi_zone"))
    audit = star.merge_audit(loc, skip=()).where(F.col("feed") == "source")
    pipeline.load_warehouse(spark, wh, pipeline.staged_feeds(wh), wh.read("taxi_zone"))
    expected_days = (star.CALENDAR_END - star.CALENDAR_START).days + 1
    dims = (wh.read("date_dim").agg(F.lit("date_dim").alias("check_name"),
                                    F.lit(expected_days).cast("bigint").alias("expected_rows"),
                                    F.count(F.lit(1)).alias("actual_rows"))
            .unionByName(audit.select(F.lit("location_dim").alias("check_name"),
                                      (F.col("inserted_rows") + F.col("updated_rows")).alias("expected_rows"),
                                      wh.read("location_dim").agg(F.count(F.lit(1))).scalar()
                                      .alias("actual_rows"))))
    return (staged.unionByName(dims)
            .withColumn("matches", F.coalesce(F.col("expected_rows") == F.col("actual_rows"), F.lit(False))))


def _built_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    fact = stored(_fact(spark, source_dir), "built-fact")
    locations = _location_dim(spark, source_dir)
    dates = star.build_date_dim(spark)
    return {"date_dim": dates, "location_dim": locations, "trips_fact": fact,
            **mart_plans.build_marts(fact, locations, dates)}


def null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in each required column of the warehouse and mart tables."""
    return quality_reports.null_violations(_built_tables(spark, source_dir))


def length_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value and rows over the limit of every length-limited column."""
    return quality_reports.length_violations(_built_tables(spark, source_dir))


def resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published fact after a fact load that stopped after its write was started again."""
    src = _sources(spark, source_dir)
    wh = _new_warehouse(spark, "resume")
    pipeline.load_locations(wh, src["taxi_zone"])
    first = pipeline.FactLoad(spark, wh)
    first.run(src, until="write")
    pipeline.FactLoad(spark, wh, run_id=first.run_id).run(src)
    return wh.read("trips_fact")


def fact_snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip keys the reissued medallion file inserts or changes, with old and new totals."""
    src = _sources(spark, source_dir)
    before = star.build_trips_fact(star.fact_feeds(src))
    return pipeline.fact_snapshot_diff(before, YELLOW_REISSUE, src[YELLOW_REISSUE.table])


# What the source folder's tables are delivered as, one of them as the wrong feed.
DELIVERIES = (*((name, name) for name in (*TRIP_FEEDS, "taxi_zone")), ("yellow_reissue", "yellow_trips"),
              ("zone_revision", "taxi_zone"), ("fhvhv_landed", "fhvhv_trips"), ("green_trips", "yellow_trips"))


def ingest_with_schema_gate(spark: SparkSession, source_dir: str,
                            delivered: Sequence[tuple[str, str]] = DELIVERIES) -> DataFrame:
    """Stage the deliveries whose columns match their feed's declared schema, and say why others are refused."""
    return deliveries.stage_matching_deliveries(_new_warehouse(spark, "gate"), _sources(spark, source_dir), delivered)


def delivery_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric column, how far the values of the later deliveries have shifted from those of their feeds."""
    src = _sources(spark, source_dir)
    return sketches.value_shifts(src["yellow_reissue"], src["yellow_trips"], "yellow_reissue").unionByName(
        sketches.value_shifts(src["fhvhv_landed"], src["fhvhv_trips"], "fhvhv_landed"))


def trip_key_extensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest sets of further columns that keep apart the different records sharing a trip key, per feed."""
    return key_extensions.trip_key_extensions(star.fact_feeds(_sources(spark, source_dir)))


def merge_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each landed file of the high-volume feed inserted into and updated in the stored fact."""
    return deliveries.merge_landed_files(_new_warehouse(spark, "landed"), _sources(spark, source_dir)["fhvhv_landed"])


# The week whose high-volume files are taken back.
WITHDRAWN_WEEK = (dt.datetime(2023, 1, 16), dt.datetime(2023, 1, 23))


def withdraw_landed_files(spark: SparkSession, source_dir: str, period: tuple[dt.datetime, dt.datetime] = WITHDRAWN_WEEK) -> DataFrame:
    """The trips that change once the high-volume files landed in a period are taken back out of the stored fact."""
    landed, wh = _sources(spark, source_dir)["fhvhv_landed"], _new_warehouse(spark, "withdrawn")
    deliveries.merge_landed_files(wh, landed)
    return deliveries.withdraw_landed_files(wh, landed, *period)


def weekly_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five marts as they stood after each week's high-volume files were merged."""
    src, wh = _sources(spark, source_dir), _new_warehouse(spark, "weekly")
    pipeline.load_warehouse(spark, wh, src, src["taxi_zone"], feeds=(GREEN, YELLOW, FHV))
    return deliveries.refresh_marts_weekly(wh, src["fhvhv_landed"])


def republish_after_reissue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mart value that changes once the reissued medallion file is merged and the marts are replaced."""
    src, wh = _sources(spark, source_dir), _new_warehouse(spark, "republish")
    pipeline.load_warehouse(spark, wh, src, src["taxi_zone"])
    pipeline.refresh_marts(spark, wh)
    return deliveries.republish_after(spark, wh, YELLOW_REISSUE, src[YELLOW_REISSUE.table])


# ---- the trip graph ------------------------------------------------------------------------

def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted PageRank of locations over the fact's pickup-to-dropoff graph."""
    return network.zone_flow_rank(_fact(spark, source_dir))


def hops_from_airport(spark: SparkSession, source_dir: str, source: int = network.DEFAULT_SOURCE_LOCATION) -> DataFrame:
    """Fewest trip hops from the airport location to every location it reaches."""
    return network.hops_from_location(_fact(spark, source_dir), source)


# ---- estimates ----------------------------------------------------------------------------

def approx_distinct_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct trip keys per raw feed."""
    return feed_reports.approx_distinct_trip_keys(star.fact_feeds(_sources(spark, source_dir)))


def distinct_trips_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct trips per feed, and shared between feeds, for every week of the calendar and all of it."""
    summaries = sketches.store_trip_summaries(_new_warehouse(spark, "trip-summaries"), star.fact_feeds(_sources(spark, source_dir)))
    days = star.build_date_dim(spark)
    bounds = (F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    periods = days.groupBy(F.date_sub("date", F.weekday("date"))).agg(*bounds).select("first_day", "last_day").unionByName(days.agg(*bounds))
    return sketches.distinct_trips(summaries, periods)


def approx_top_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup locations with at least 2% of high-volume rows."""
    return feed_reports.approx_top_pickup_zones(_sources(spark, source_dir)["fhvhv_trips"])


def approx_daily_zone_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct high-volume location pairs per pickup date."""
    return feed_reports.approx_daily_zone_pairs(_sources(spark, source_dir)["fhvhv_trips"])


# ---- models -------------------------------------------------------------------------------

def tip_amount_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips of card-paid medallion trips predicted for the held-out week."""
    cleaned = feed_reports.cleaned_feed(YELLOW, _sources(spark, source_dir)[YELLOW.table])
    return models.tip_amount_model(cleaned.where(F.col("payment_type") == 1))


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip durations predicted for the held-out week from route, distance and time."""
    return models.trip_duration_model(_fact(spark, source_dir))


def zone_demand_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup locations grouped by their hour-of-day demand profile."""
    return models.zone_demand_clusters(_fact(spark, source_dir))


def daily_zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-day trips forecast per pickup location from the days before."""
    return models.daily_zone_demand_forecast(_fact(spark, source_dir))


def zone_demand_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a pickup location's daily trips moved to another level and stayed there."""
    return models.zone_demand_changes(_fact(spark, source_dir), star.build_date_dim(spark))


def fare_anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact trips whose fare is unusual for their distance and hour."""
    return models.fare_anomaly_flags(_fact(spark, source_dir))
