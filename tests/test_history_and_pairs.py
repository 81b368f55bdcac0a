"""Marts kept up to date by date, names with the dates they were valid, takings by level, and double records in pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import analytics, deliveries, location_history, pipeline
from tripyard.plans.feeds import FHV, GREEN, YELLOW, YELLOW_REISSUE
from tripyard.sources.tables import Sources
from tripyard.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def source(spark, folder):
    return Sources(spark, folder)


def marts(warehouse) -> dict:
    return {tuple(r)[:3]: r.value for r in pipeline.published_marts_long(warehouse).collect()}


def test_marts_from_changed_dates_equal_marts_from_all_trips(spark, source, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.load_warehouse(spark, wh, source, source["taxi_zone"], feeds=(GREEN, YELLOW, FHV))
    assert pipeline.refresh_changed_marts(wh) == set(wh.tables()["trips_fact"]["partitions"])
    assert pipeline.refresh_changed_marts(wh) == set()
    late = source["yellow_reissue"].where("tpep_pickup_datetime >= '2023-01-30'")
    pipeline.reload_feed(spark, wh, YELLOW_REISSUE, late)

    read, fact = [], wh.tables()["trips_fact"]
    whole = Warehouse.read_entry
    monkeypatch.setattr(Warehouse, "read_entry", lambda self, entry, partitions=None: (
        read.append(partitions) if entry == fact else None, whole(self, entry, partitions))[1])
    changed = pipeline.refresh_changed_marts(wh)
    assert read == [changed] and changed and min(changed) >= "2023-01-30"
    kept = marts(wh)
    pipeline.refresh_marts(spark, wh)
    assert kept == pytest.approx(marts(wh))


def test_weekly_marts_go_on_after_a_stop(spark, source, tmp_path):
    landed, wh = source["fhvhv_landed"].where("landed_at < '2023-01-09'"), Warehouse(spark, str(tmp_path / "wh"))
    pipeline.load_warehouse(spark, wh, source, source["taxi_zone"], feeds=(GREEN,))
    first = deliveries.refresh_marts_weekly(wh, landed.where("landed_at < '2023-01-02'")).collect()
    assert {tuple(r)[1:4]: r.value for r in first} == marts(wh)
    # Stopped after the next week's merge, before its marts.
    deliveries.merge_landed_files(wh, landed)
    rows = {tuple(r)[:4]: r.value for r in deliveries.refresh_marts_weekly(wh, landed).collect()}
    assert {k: v for k, v in rows.items() if k[0] == dt.date(2022, 12, 26)} == {tuple(r)[:4]: r.value for r in first}
    pipeline.refresh_marts(spark, wh)
    assert {k[1:]: v for k, v in rows.items() if k[0] == dt.date(2023, 1, 2)} == pytest.approx(marts(wh))
    assert {k[0] for k in rows} == {dt.date(2022, 12, 26), dt.date(2023, 1, 2)}


def test_names_are_valid_in_their_time(spark, folder, source):
    history = jobs.load_location_history(spark, folder)
    rows = sorted(map(tuple, history.collect()), key=str)
    day = jobs.REVISION_DATE
    before = {r[:4] for r in rows if r[4] is None}
    after = {r[:4] for r in rows if r[5] is None}
    assert before == {tuple(r)[:4] for r in jobs.load_location_dim(spark, folder).collect()}
    assert after == {tuple(r)[:4] for r in jobs.reload_location_dim(spark, folder).collect()}
    assert {r[4] for r in rows} == {None, day} == {r[5] for r in rows} and len(rows) == len({(r[0], r[4]) for r in rows})
    assert sorted(map(tuple, location_history.apply_edition(history, source["zone_revision"], day).collect()), key=str) == rows
    again = location_history.apply_edition(history, source["taxi_zone"].where("LocationID = 1").withColumn("Zone", F.lit("New")), dt.date(2023, 2, 1))
    assert [(r.zone, r.valid_to) for r in again.where("location_id = 1").orderBy(F.col("valid_to").desc()).collect()][-1] == ("New", None)


def test_takings_add_up_at_every_level(spark, folder):
    names = defaultdict(list)
    for r in jobs.load_location_history(spark, folder).collect():
        names[r.location_id].append(r)

    def key(name):
        return None if name is None else name.rstrip(" ").lower()

    spelled = {}
    for r in (r for own in names.values() for r in own):
        for column in ("borough", "zone"):
            if r[column] is not None:
                k = column, key(r[column])
                spelled[k] = min(spelled.get(k, r[column]), r[column])
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for t in jobs.load_trips_fact(spark, folder).collect():
        day = t.pickup_datetime.date()
        valid = [r for r in names[t.pickup_location_id] if (r.valid_from or day) <= day and (r.valid_to is None or day < r.valid_to)]
        borough, zone = (spelled.get((c, key(valid[0][c]))) if valid else None for c in ("borough", "zone"))
        for group in (("total", None, None, None), ("borough", None, borough, None), ("zone", None, borough, zone), ("day", day, None, None),
                      ("day_borough", day, borough, None), ("day_zone", day, borough, zone)):
            sums = expected[group]
            sums[0] += 1
            sums[1] += t.fare_amount or 0
            sums[2] += t.tip_amount or 0
    found = {tuple(r)[:4]: [r.trips, r.total_fare or 0, r.total_tip or 0] for r in jobs.takings_by_level(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_pairs_equal_taking_the_closest_match_again_and_again(spark):
    # Made-up trips that crowd within a few minutes, so that most have several matches.
    rng = random.Random(4)

    def trips(n):
        keys = {(dt.datetime(2023, 1, 1, 8) + dt.timedelta(seconds=rng.randrange(0, 1500, 30)), rng.randint(1, 2)) for _ in range(n)}
        return [(a, p, a + dt.timedelta(seconds=600 + rng.randrange(0, 300, 60)), 7, float(i)) for i, (a, p) in enumerate(sorted(keys))]

    schema = ("pickup_datetime timestamp_ntz, pickup_location_id int, dropoff_datetime timestamp_ntz, dropoff_location_id int, "
              "total_amount double")
    ours, theirs = trips(60), trips(50)
    matches = sorted((abs((a[0] - b[0]).total_seconds()) + abs((a[2] - b[2]).total_seconds()), a[0], a[2], b[0], b[2], a, b)
                     for a in ours for b in theirs if a[1] == b[1] and max(abs(a[0] - b[0]), abs(a[2] - b[2])).total_seconds() <= 300)
    expected, taken = set(), set()
    for gap, *_, a, b in matches:
        if ("a", a) not in taken and ("b", b) not in taken:
            taken |= {("a", a), ("b", b)}
            expected.add((*a, b[0], b[2], b[4], gap))
    frames = [spark.createDataFrame(rows, schema) for rows in (ours, theirs)]
    found = analytics.pair_double_records(*frames).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20
    assert analytics.pair_double_records(frames[0], frames[1].where("false")).count() == 0
