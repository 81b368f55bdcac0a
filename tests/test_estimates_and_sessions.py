"""Distinct trips from stored summaries, shifts of values, key extensions and sessions, each against an exact count."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import raw_frame, ts
from tripyard import jobs
from tripyard.plans import key_extensions, sketches
from tripyard.plans.feeds import FACT_FEEDS, GREEN, key_columns
from tripyard.plans.quality_reports import profile_table
from tripyard.schemas import TRIP_KEY
from tripyard.sources.tables import Sources


def test_distinct_trips_of_any_period_come_from_the_summaries(spark, data_root):
    source = Sources(spark, str(data_root / "sf0.01"))
    exact = {spec.table: {tuple(r) for r in source[spec.table].select(*key_columns(spec)).dropna().collect()} for spec in FACT_FEEDS}
    found = jobs.distinct_trips_by_period(spark, str(data_root / "sf0.01")).collect()
    assert len(found) == 7 * 10 and {(r.first_day, r.last_day) for r in found} >= {(dt.date(2023, 1, 1), dt.date(2023, 2, 1))}
    for r in found:
        own, other = ({k for k in exact[f] if r.first_day <= k[0].date() <= r.last_day} for f in (r.feed, r.other_feed or r.feed))
        assert abs(r.trips - len(own & other)) <= 0.05 * len(own | other)
        assert r.other_feed or r.trips


def test_distances_equal_the_largest_difference_of_shares(spark):
    rng = np.random.default_rng(5)
    sides = []
    for shift, n in ((0.0, 30_000), (0.5, 20_000)):
        values = {"same": rng.exponential(3, n), "moved": rng.normal(shift, 1, n), "few": rng.integers(0, 3 + int(4 * shift), n).astype(float)}
        values["few"][:n // 10] = np.nan
        sides.append(values)
    frames = [spark.createDataFrame(list(zip(*(v.tolist() for v in side.values()), [None] * len(side["same"]), strict=True)),
                                    "same double, Moved double, few double, none int") for side in sides]
    found = {r.column_name: r for r in sketches.value_shifts(*frames, "later").collect()}
    assert found.keys() == {"same", "moved", "few", "none"} and found["none"].distance is None
    for name in ("same", "moved", "few"):
        a, b = (np.sort(side[name][~np.isnan(side[name])]) for side in sides)
        at = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert abs(found[name].distance - exact) <= 0.02
    assert found["moved"].distance > 0.15 and found["few"].delivered_missing == pytest.approx(0.1)


def test_key_extensions_equal_a_search_of_all_sets(spark):
    # Made-up records of few trips and few values, so that many share their trip key.
    rng = random.Random(6)
    rows = [{"lpep_pickup_datetime": ts("2023-01-01 10:00"), "lpep_dropoff_datetime": ts("2023-01-01 11:00"), "PULocationID": rng.randint(1, 9),
             "DOLocationID": None if rng.random() < 0.1 else 1, "VendorID": rng.randint(1, 3), "fare_amount": rng.choice([1.0, 2.0, float("nan")]),
             "extra": rng.choice([0.0, -0.0, 1.0, None]), "tip_amount": rng.choice([1.0, 2.0]), "tolls_amount": float(rng.randint(1, 9))} for _ in range(60)]
    raw = raw_frame(spark, "green_trips", rows)
    columns = ["VendorID", "fare_amount", "extra", "tip_amount", "tolls_amount"]

    def value(x):
        return "nan" if x != x else x or (0 if x is not None else None)

    records = {(r["PULocationID"], *(value(r[c]) for c in columns)) for r in rows if r["DOLocationID"]}
    enough = [frozenset(s) for n in range(6) for s in combinations(range(5), n)
              if len({(r[0], *(r[1 + i] for i in s)) for r in records}) == len(records)]
    expected = {",".join(sorted(columns[i].lower() for i in s)) for s in enough if not any(t < s for t in enough)}
    assert {r.added_columns for r in key_extensions.trip_key_extensions([(GREEN, raw)]).collect()} == expected != {""}
    single = raw.where("DOLocationID = 1").limit(1)
    assert [tuple(r) for r in key_extensions.trip_key_extensions([(GREEN, single)]).collect()] == [("green_trips", "")]


def test_a_profile_counts_values_per_column(spark):
    df = spark.createDataFrame([(1, 0.0, "a"), (1, float("nan"), None), (2, -0.0, "A")], "i int, d double, s string")
    assert [tuple(r)[1:] for r in profile_table(df, "t").orderBy("ordinal").collect()] == [
        ("i", 1, "int", 3, 0, 2), ("d", 2, "double", 3, 1, 1), ("s", 3, "string", 3, 1, 2)]
    assert [r.row_count for r in profile_table(df.where("false"), "t").collect()] == [0, 0, 0]


def test_a_single_feed_loads_without_a_zone_lookup(spark, tmp_path):
    trip = {"lpep_pickup_datetime": ts("2023-01-05 10:00"), "lpep_dropoff_datetime": ts("2023-01-05 10:10"), "PULocationID": 999, "DOLocationID": 1,
            "fare_amount": 5.0, "tip_amount": 1.0, "total_amount": 6.0, "trip_distance": 1.0}
    raw_frame(spark, "green_trips", [trip]).write.parquet(str(tmp_path / "green_trips.parquet"))
    assert [tuple(r[k] for k in TRIP_KEY)[1] for r in jobs.load_green_trips(spark, str(tmp_path)).collect()] == [999]
