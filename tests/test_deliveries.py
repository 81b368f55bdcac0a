"""Later deliveries: files merged as they land equal merging them in turn; the gate refuses other columns; marts change as listed."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.operators.quality import QualityError
from tripyard.plans import deliveries, pipeline
from tripyard.plans.feed_reports import cleaned_feed
from tripyard.plans.feeds import FHVHV, GREEN, YELLOW_REISSUE
from tripyard.schemas import TRIP_KEY
from tripyard.sources.tables import Sources
from tripyard.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def source(spark, data_root):
    return Sources(spark, str(data_root / "sf0.001"))


def test_landed_files_merged_in_parts_equal_merging_each_in_turn(spark, source, tmp_path):
    landed = source["fhvhv_landed"]
    times = sorted(r[0] for r in landed.select("landed_at").distinct().collect())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    deliveries.merge_landed_files(wh, landed.where(F.col("landed_at") <= F.lit(times[len(times) // 2])))
    for _ in range(2):
        log = {r.landed_at: tuple(r)[1:] for r in deliveries.merge_landed_files(wh, landed).collect()}

    fact, expected = {}, {}
    rows = landed.groupBy("landed_at").count().collect()
    # Files are cleaned together under keys made distinct by their time, then applied in order.
    shifted = landed.withColumn("PULocationID", F.col("PULocationID") + 1000 * F.dense_rank().over(
        Window.orderBy("landed_at")))
    clean = sorted(cleaned_feed(FHVHV, shifted).collect(), key=lambda r: r.pickup_location_id // 1000)
    for time in times:
        expected[time] = [next(r["count"] for r in rows if r.landed_at == time), 0, 0, 0]
    for r in clean:
        place, key = r.pickup_location_id // 1000 - 1, (r.pickup_datetime, r.pickup_location_id % 1000, r.dropoff_datetime, r.dropoff_location_id)
        counts = expected[times[place]]
        counts[1] += 1
        counts[3 if key in fact else 2] += 1
        fact[key] = r.total_amount
    assert log == {t: tuple(c) for t, c in expected.items()}
    assert {tuple(r[k] for k in TRIP_KEY): r.total_amount for r in wh.read("trips_fact").collect()} == fact


def test_late_trips_leave_the_stored_files_of_their_dates_as_they_are(spark, source, tmp_path, monkeypatch):
    landed = source["fhvhv_landed"].where("landed_at < '2023-01-14'")
    # Made-up repeats: stored trips sent again twice, each time with a higher tip.
    repeated = source["fhvhv_landed"].where(F.to_date("landed_at") == "2023-01-04").orderBy("pickup_datetime").limit(9)
    for time, more in (("2023-01-11 03:00:00", 7), ("2023-01-13 03:00:00", 9)):
        landed = landed.unionByName(repeated.withColumn("landed_at", F.lit(time).cast("timestamp_ntz")).withColumn("tips", F.col("tips") + more))

    def state(wh):
        return sorted(map(tuple, wh.read("trips_fact").collect())), sorted(map(tuple, wh.read("landed_files").collect()))

    wh, at_once = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "at_once"))
    deliveries.merge_landed_files(at_once, landed)
    before = {}
    for until, late in (("2023-01-09", 400_000), ("2023-01-12", 400_000), ("2023-01-14", 20)):
        monkeypatch.setattr(deliveries, "LATE_TRIPS", late)
        deliveries.merge_landed_files(wh, landed.where(F.col("landed_at") < until))
        after = wh.tables()["trips_fact"]["partitions"]
        for date, part in before.items():
            assert after[date] == part or set(part["rows"] if isinstance(part, dict) else [part]) <= set(after[date]["rows"])
        before = after
    assert before["2023-01-04"]["changed"]
    assert state(wh) == state(at_once)


def test_withdrawn_files_leave_the_fact_as_if_never_merged(spark, source, tmp_path):
    since, until = jobs.WITHDRAWN_WEEK
    landed = source["fhvhv_landed"]
    # Made-up repeats: trips of the withdrawn week sent again after it, and earlier ones sent again within it.
    for day, again in (("2023-01-17", "2023-01-25 03:00:00"), ("2023-01-10", "2023-01-18 03:00:00")):
        repeats = source["fhvhv_landed"].where(F.to_date("landed_at") == day).orderBy("pickup_datetime").limit(9)
        landed = landed.unionByName(repeats.withColumn("landed_at", F.lit(again).cast("timestamp_ntz")).withColumn("tips", F.col("tips") + 7))
    others = landed.where("landed_at < TIMESTAMP_NTZ'2023-01-16' OR landed_at >= TIMESTAMP_NTZ'2023-01-23'")

    def state(wh):
        return ({tuple(r[k] for k in TRIP_KEY): tuple(r) for r in wh.read("trips_fact").collect()},
                {tuple(r) for r in wh.read("landed_files").collect()})

    wh, expected = Warehouse(spark, str(tmp_path / "wh")), Warehouse(spark, str(tmp_path / "expected"))
    deliveries.merge_landed_files(wh, landed)
    deliveries.merge_landed_files(expected, others)
    before, after = state(wh), state(expected)
    changes = {tuple(r)[:4]: tuple(r)[4:] for r in deliveries.withdraw_landed_files(wh, landed, since, until).collect()}
    assert state(wh) == after
    total = list(wh.read("trips_fact").columns).index("total_amount")
    assert changes == {k: ("restored" if k in after[0] else "removed", row[total], after[0][k][total] if k in after[0] else None)
                       for k, row in before[0].items() if after[0].get(k) != row}
    assert {c[0] for c in changes.values()} == {"removed", "restored"}

    assert deliveries.withdraw_landed_files(wh, landed, since, until).count() == 0
    deliveries.merge_landed_files(wh, landed)
    assert state(wh) == after


def test_files_are_not_withdrawn_from_a_fact_of_other_feeds(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.load_feeds(spark, wh, [(GREEN, source[GREEN.table])])
    deliveries.merge_landed_files(wh, source["fhvhv_landed"].where("landed_at < '2023-01-09'"))
    with pytest.raises(QualityError):
        deliveries.withdraw_landed_files(wh, source["fhvhv_landed"], *jobs.WITHDRAWN_WEEK)


def test_the_gate_stages_matching_deliveries_only(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = {(r.delivery, r.feed): r for r in deliveries.stage_matching_deliveries(wh, source, jobs.DELIVERIES).collect()}
    assert len(report) == 9
    assert {k for k, r in report.items() if not r.accepted} == {("fhvhv_landed", "fhvhv_trips"), ("green_trips", "yellow_trips")}
    assert report["fhvhv_landed", "fhvhv_trips"].extra_columns == ["landed_at"]
    assert "tpep_pickup_datetime" in report["green_trips", "yellow_trips"].missing_columns
    for (delivery, feed), r in report.items():
        assert wh.exists(f"{delivery}_as_{feed}") == r.accepted
        assert r.staged_rows == (source[delivery].count() if r.accepted else 0)


def test_listed_changes_turn_the_old_marts_into_the_new(spark, source, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.load_warehouse(spark, wh, source, source["taxi_zone"])
    pipeline.refresh_marts(spark, wh)
    marts = {tuple(r)[:3]: r.value for r in pipeline.published_marts_long(wh).collect()}
    changes = deliveries.republish_after(spark, wh, YELLOW_REISSUE, source[YELLOW_REISSUE.table]).collect()
    assert changes
    for r in changes:
        assert marts.pop(tuple(r)[:3], None) == r.old_value
        if r.new_value is not None:
            marts[tuple(r)[:3]] = r.new_value
    assert marts == pytest.approx({tuple(r)[:3]: r.value for r in pipeline.published_marts_long(wh).collect()})
