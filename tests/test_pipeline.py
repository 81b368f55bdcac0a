"""The warehouse pipeline: staging modes, checked publishing, reloads and restarts.

Small feeds are built in the tests; the golden zone lookup keeps the quoted
'N/A' names and a name shared by two ids.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import raw_frame, ts
from tripyard.operators.quality import DuplicateKeyError, QualityError
from tripyard.plans import pipeline, star
from tripyard.plans.feeds import YELLOW
from tripyard.schemas import staging_schema
from tripyard.sources.tables import read_zone_csv, write_zone_csv
from tripyard.sources.warehouse import Warehouse

TEN = dt.timedelta(minutes=10)


def _zones(spark, extra=()):
    rows = [
        {"LocationID": 4, "Borough": "North", "Zone": "Harbor", "service_zone": "Core"},
        {"LocationID": 56, "Borough": "South", "Zone": "Market", "service_zone": "Outer"},
        {"LocationID": 57, "Borough": "South", "Zone": "Market", "service_zone": "Outer"},
        {"LocationID": 264, "Borough": "Unknown", "Zone": "'N/A'", "service_zone": "'N/A'"},
        {"LocationID": 265, "Borough": "'N/A'", "Zone": "Outside", "service_zone": None},
        *extra,
    ]
    return raw_frame(spark, "taxi_zone", rows)


def _yellow(spark, rows):
    out = []
    for pickup, pu, do, total in rows:
        t = ts(pickup)
        out.append({"tpep_pickup_datetime": t, "tpep_dropoff_datetime": t + TEN, "PULocationID": pu,
                    "DOLocationID": do, "passenger_count": 1.0, "trip_distance": 1.0, "fare_amount": total - 1,
                    "tip_amount": 1.0, "total_amount": total, "VendorID": 1, "payment_type": 1})
    return raw_frame(spark, "yellow", out)


def _empty_feeds(spark):
    return {"green_trips": raw_frame(spark, "green", []), "fhv_trips": raw_frame(spark, "fhv", []),
            "fhvhv_trips": raw_frame(spark, "fhvhv", [])}


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="tripyard-test-"))


def _fact_rows(df):
    return sorted((r.pickup_datetime, r.pickup_location_id, r.total_amount) for r in df.collect())


def test_publish_switches_all_tables_together(spark, warehouse):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    warehouse.write_and_publish({"a": a, "b": b})
    pending = warehouse.write_version("a", spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in warehouse.read("a").collect()] == [1]
    warehouse.publish({"a": pending})
    assert [r.x for r in warehouse.read("a").collect()] == [3]
    assert [r.x for r in warehouse.read("b").collect()] == [2]


def test_ingest_ignore_mode_keeps_existing_table(spark, warehouse):
    feed = _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0)])
    first = pipeline.ingest_trip_feed(spark, warehouse, feed, "yellow_trips").first()
    assert (first.source_rows, first.staged_rows, first.matches) == (1, 1, True)
    bigger = _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0), ("2023-01-03 10:00", 4, 56, 20.0)])
    second = pipeline.ingest_trip_feed(spark, warehouse, bigger, "yellow_trips").first()
    assert (second.source_rows, second.staged_rows, second.matches) == (2, 1, False)
    assert first.columns == list(feed.columns)


def test_zone_csv_round_trip_keeps_quotes_and_nulls(spark):
    folder = f"{tempfile.mkdtemp(prefix='tripyard-csv-')}/zones"
    # Made-up lookup rows: quoted N/A, the text NA and null, a trailing blank, a NULL service zone.
    zones = _zones(spark, extra=[
        {"LocationID": 7, "Borough": "NA", "Zone": "null", "service_zone": "Core"},
        {"LocationID": 8, "Borough": "East", "Zone": "Wharf Landing ", "service_zone": "Core"},
    ])
    write_zone_csv(zones, folder)
    back = read_zone_csv(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, zones.collect()))
    report = pipeline.ingest_zone_lookup(spark, Warehouse(spark, f"{folder}-wh"), folder).first()
    assert (report.source_rows, report.staged_rows, report.matches) == (7, 7, True)


def test_failed_check_publishes_nothing(spark, warehouse):
    zones = _zones(spark)
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0)])}
    pipeline.load_warehouse(spark, warehouse, feeds, zones)
    before = warehouse.tables()
    bad = {**feeds, "yellow_trips": _yellow(spark, [("2023-01-05 10:00", 999, 56, 30.0)])}
    with pytest.raises(QualityError, match="999"):
        pipeline.load_warehouse(spark, warehouse, bad, zones)
    assert warehouse.tables() == before


def test_every_fault_planted_in_a_fact_is_reported(spark):
    zones = _zones(spark)
    fact = star.build_trips_fact([(YELLOW, _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0), ("2023-01-02 11:00", 56, 4, 9.0)]))])
    locations = star.zone_rows(zones)
    assert pipeline.violations({"trips_fact": fact}, locations) == []
    first = fact.where("total_amount = 30")
    other = F.lit("another")
    for rows, problem in ((fact.unionByName(first), "trips_fact: key (trip_id) is not unique"),
                          (fact.unionByName(first.withColumn("trip_id", other)), "trips_fact.trip_id: 1 ids that do not follow"),
                          (fact.withColumn("trip_id", F.lit(None).cast("string")), "trips_fact.trip_id: 2 NULL values"),
                          (fact.withColumn("dropoff_location_id", F.lit(998)), "trips_fact.dropoff_location_id: 2 rows with unknown")):
        assert any(found.startswith(problem) for found in pipeline.violations({"trips_fact": rows}, locations))


def test_repeated_zone_id_refuses_merge(spark):
    zones = _zones(spark, extra=[{"LocationID": 4, "Borough": "North", "Zone": "Harbor 2", "service_zone": "Core"}])
    with pytest.raises(DuplicateKeyError):
        star.merge_location_dim(None, zones)


def test_location_reload_updates_inserts_and_keeps(spark):
    first = star.merge_location_dim(None, _zones(spark)).rows()
    revision = raw_frame(spark, "taxi_zone", [
        {"LocationID": 4, "Borough": "North", "Zone": "Harbor Renamed", "service_zone": "Core"},
        {"LocationID": 5, "Borough": "North", "Zone": "New", "service_zone": "Core"},
        {"LocationID": 56},
    ])
    result = star.merge_location_dim(first, revision)
    rows = {r.location_id: (r.borough, r.zone, r.service_zone) for r in result.rows().collect()}
    assert rows[4] == ("North", "Harbor Renamed", "Core")
    assert rows[5] == ("North", "New", "Core")
    assert rows[56] == (None, None, None)
    assert rows[57] == ("South", "Market", "Outer")
    again = star.merge_location_dim(result.rows(), revision).rows()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.rows().collect()))


def test_reload_rewrites_only_touched_dates_and_is_idempotent(spark, warehouse):
    zones = _zones(spark)
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [
        ("2023-01-02 10:00", 4, 56, 30.0), ("2023-01-03 10:00", 4, 56, 20.0)])}
    pipeline.load_warehouse(spark, warehouse, feeds, zones)
    old_parts = warehouse.tables()["trips_fact"]["partitions"]
    reissue = _yellow(spark, [("2023-01-03 10:00", 4, 56, 25.0), ("2023-01-09 10:00", 56, 4, 12.0)])
    audit = {r.feed: r for r in pipeline.reload_feed(spark, warehouse, YELLOW, reissue).collect()}
    assert (audit["yellow_trips"].inserted_rows, audit["yellow_trips"].updated_rows) == (1, 1)
    parts = warehouse.tables()["trips_fact"]["partitions"]
    assert parts["2023-01-02"] == old_parts["2023-01-02"]
    assert parts["2023-01-03"] != old_parts["2023-01-03"]
    once = _fact_rows(warehouse.read("trips_fact"))
    assert once == [(ts("2023-01-02 10:00"), 4, 30.0), (ts("2023-01-03 10:00"), 4, 25.0),
                    (ts("2023-01-09 10:00"), 56, 12.0)]
    pipeline.reload_feed(spark, warehouse, YELLOW, reissue)
    assert _fact_rows(warehouse.read("trips_fact")) == once


def test_resume_ignores_partial_output_and_reuses_finished_write(spark, warehouse):
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0)])}
    run_id = uuid.uuid4().hex[:8]
    # A half-written version folder, as a stopped write would leave behind (made up for the test).
    spark.createDataFrame([(1,)], "junk int").write.parquet(f"{warehouse.root}/_versions/trips_fact/partial")
    pipeline.load_locations(warehouse, _zones(spark))
    first = pipeline.FactLoad(spark, warehouse, run_id)
    first.run(feeds, until="write")
    assert not warehouse.exists("trips_fact")
    written = first.finished_version()
    second = pipeline.FactLoad(spark, warehouse, run_id)
    second.run(feeds)
    assert warehouse.tables()["trips_fact"] == written["entry"]
    assert _fact_rows(warehouse.read("trips_fact")) == [(ts("2023-01-02 10:00"), 4, 30.0)]


def test_refresh_marts_publishes_all_five(spark, warehouse):
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [
        ("2023-01-02 10:00", 4, 56, 30.0), ("2023-01-03 10:00", 57, 4, 20.0)])}
    pipeline.load_warehouse(spark, warehouse, feeds, _zones(spark))
    pipeline.refresh_marts(spark, warehouse)
    long = pipeline.published_marts_long(warehouse)
    marts = {r.mart for r in long.select("mart").distinct().collect()}
    assert marts == {"daily_trip_totals", "top_zone_fare", "avg_trip_dist", "common_locations",
                     "total_tip_passenger"}
    fare = {r.group_1: r.value for r in long.where(F.col("mart") == "top_zone_fare").collect()}
    assert fare == {"Harbor": 29.0, "Market": 19.0}


def test_null_zone_name_blocks_mart_publish(spark, warehouse):
    zones = _zones(spark, extra=[{"LocationID": 9, "Borough": "East", "Zone": None, "service_zone": "Core"}])
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [("2023-01-02 10:00", 9, 56, 30.0)])}
    pipeline.load_warehouse(spark, warehouse, feeds, zones)
    with pytest.raises(QualityError, match="top_zone_fare.zone"):
        pipeline.refresh_marts(spark, warehouse)
    assert not warehouse.exists("top_zone_fare")


def test_long_borough_is_reported(spark):
    zones = _zones(spark, extra=[{"LocationID": 9, "Borough": "B" * 51, "Zone": "Z", "service_zone": "Core"}])
    problems = pipeline.violations({"location_dim": star.merge_location_dim(None, zones).rows()})
    assert any("borough" in p and "50" in p for p in problems)


def test_ingest_into_existing_empty_staging_table_writes_nothing(spark, warehouse):
    from tripyard.schemas import staging_schema
    warehouse.create_if_absent("yellow", spark.createDataFrame([], staging_schema("yellow")))
    feed = _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0)])
    report = pipeline.ingest_trip_feed(spark, warehouse, feed, "yellow_trips").first()
    assert (report.source_rows, report.staged_rows, report.matches) == (1, 0, False)


def test_create_tables_makes_typed_empty_tables_once(spark, warehouse):
    from tripyard.schemas import TABLE_DDL, table_schema
    created = pipeline.create_tables(spark, warehouse)
    assert sorted(created) == sorted(TABLE_DDL)
    assert pipeline.create_tables(spark, warehouse) == []
    fact = warehouse.read("trips_fact")
    assert fact.count() == 0
    assert [f.name for f in fact.schema.fields] == [f.name for f in table_schema("trips_fact").fields]


def test_preview_rows_is_ordered_and_bounded(spark):
    from tripyard.sources.tables import preview_rows
    df = spark.range(100).selectExpr("id * 7 % 100 AS x")
    assert [r.x for r in preview_rows(df, 5, ["x"]).collect()] == [0, 1, 2, 3, 4]


def test_quarantine_is_published_beside_the_fact(spark, warehouse):
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [
        ("2023-01-02 10:00", 4, 56, 30.0), ("2023-01-02 10:00", 4, 56, 20.0), ("2023-01-03 10:00", None, 56, 5.0)])}
    pipeline.load_warehouse(spark, warehouse, feeds, _zones(spark), with_quarantine=True)
    reasons = sorted(r.reason for r in warehouse.read("trips_quarantine").collect())
    assert reasons == ["duplicate", "null_key"]
    assert warehouse.read("trips_fact").count() + len(reasons) == 3


def test_repeated_zone_id_fails_the_query_when_checked_in_the_plan(spark):
    zones = _zones(spark, extra=[{"LocationID": 4, "Borough": "North", "Zone": "Harbor 2", "service_zone": "Core"}])
    dim = star.merge_location_dim(None, zones, check="lazy").rows()
    with pytest.raises(Exception, match="repeats location id"):
        dim.collect()
    clean = star.merge_location_dim(None, _zones(spark), check="lazy").rows()
    assert clean.count() == 5


def test_overlapping_reloads_keep_every_trip(spark, warehouse, monkeypatch):
    pipeline.load_locations(warehouse, _zones(spark))
    first, second = (_yellow(spark, [(f"2023-01-02 {hour}:00", 4, 56, 30.0)]) for hour in (10, 11))
    merge, overtaken = pipeline.merge_into_fact, []

    def merge_while_another_publishes(*args):
        merged = merge(*args)
        if not overtaken:
            overtaken.append(True)
            pipeline.reload_feed(spark, warehouse, YELLOW, second)
        return merged

    monkeypatch.setattr(pipeline, "merge_into_fact", merge_while_another_publishes)
    pipeline.reload_feed(spark, warehouse, YELLOW, first)
    assert [r[0] for r in _fact_rows(warehouse.read("trips_fact"))] == [ts("2023-01-02 10:00"), ts("2023-01-02 11:00")]
    audit = warehouse.read("trips_fact_audit").first()
    assert (audit.clean_rows, audit.inserted_rows, audit.updated_rows) == (1, 1, 0)


def test_a_resumed_load_keeps_what_was_published_meanwhile(spark, warehouse):
    pipeline.load_locations(warehouse, _zones(spark))
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, [("2023-01-02 10:00", 4, 56, 30.0)])}
    stopped = pipeline.FactLoad(spark, warehouse)
    stopped.run(feeds, until="write")
    pipeline.reload_feed(spark, warehouse, YELLOW, _yellow(spark, [("2023-01-02 11:00", 4, 56, 30.0)]))
    pipeline.FactLoad(spark, warehouse, stopped.run_id).run(feeds)
    assert [r[0] for r in _fact_rows(warehouse.read("trips_fact"))] == [ts("2023-01-02 10:00"), ts("2023-01-02 11:00")]


def test_ingest_reports_missing_and_mistyped_feeds_and_stages_the_others(spark, warehouse):
    feeds = {**_empty_feeds(spark), "yellow_trips": _yellow(spark, []), "taxi_zone": spark.createDataFrame([], staging_schema("taxi_zone"))}
    feeds["green_trips"] = feeds["green_trips"].withColumn("VendorID", F.col("VendorID").cast("string"))
    del feeds["fhv_trips"]
    report = pipeline.ingest_all_sources(spark, warehouse, feeds)
    assert {r.source: r.matches for r in report.collect()} == {
        "fhv_trips": False, "fhvhv_trips": True, "green_trips": False, "yellow_trips": True, "taxi_zone": True}
    with pytest.raises(pipeline.ReconciliationError, match="fhv_trips"):
        pipeline.require_reconciled(report)


def test_a_trip_without_a_zone_name_keeps_the_mart_from_being_replaced(spark, warehouse):
    old = spark.createDataFrame([("Harbor", 1.0)], "zone string, total_fare double")
    pipeline.publish_tables(warehouse, {"top_zone_fare": old})
    with pytest.raises(QualityError):
        pipeline.publish_tables(warehouse, {"top_zone_fare": old.select(F.lit(None).cast("string").alias("zone"), "total_fare")})
    assert warehouse.read("top_zone_fare").first().zone == "Harbor"
