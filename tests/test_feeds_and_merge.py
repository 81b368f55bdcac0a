"""Feed cleaning edge cases and properties of the ordered merge."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import raw_frame, ts
from tripyard.operators.joins import repeat_rows
from tripyard.plans import quality_reports, star
from tripyard.plans.feeds import FHV, FHVHV, GREEN, YELLOW

TEN = dt.timedelta(minutes=10)


def _metered(prefix, pickup, pu, do, fare, total, tip=0.0, dist=1.0, pax=1.0):
    t = ts(pickup)
    return {f"{prefix}_pickup_datetime": t, f"{prefix}_dropoff_datetime": t + TEN, "PULocationID": pu,
            "DOLocationID": do, "fare_amount": fare, "total_amount": total, "tip_amount": tip,
            "trip_distance": dist, "passenger_count": pax}


def test_nan_total_is_dropped(spark):
    yellow = raw_frame(spark, "yellow", [_metered("tpep", "2023-01-02 10:00", 4, 5, 10.0, math.nan),
                                         _metered("tpep", "2023-01-02 11:00", 4, 5, 10.0, 12.0)])
    fact = star.build_trips_fact([(YELLOW, yellow)]).collect()
    assert [r.total_amount for r in fact] == [12.0]


def test_equal_totals_keep_larger_fare(spark):
    for order in (1, -1):
        rows = [_metered("lpep", "2023-01-02 10:00", 4, 5, 10.0, 20.0), _metered("lpep", "2023-01-02 10:00", 4, 5, 15.0, 20.0)]
        fact = star.build_trips_fact([(GREEN, raw_frame(spark, "green", rows[::order]))]).collect()
        assert [(r.fare_amount, r.total_amount) for r in fact] == [(15.0, 20.0)]


def test_fhv_fractional_ids_truncate_to_one_trip(spark):
    t = ts("2023-01-02 10:00")
    fhv = raw_frame(spark, "fhv", [
        {"dispatching_base_num": "B1", "pickup_datetime": t, "dropOff_datetime": t + TEN, "PUlocationID": 4.2,
         "DOlocationID": 5.0},
        {"dispatching_base_num": "B2", "pickup_datetime": t, "dropOff_datetime": t + TEN, "PUlocationID": 4.7,
         "DOlocationID": 5.0},
    ])
    fact = star.build_trips_fact([(FHV, fhv)]).collect()
    assert [(r.pickup_location_id, r.trip_distance, r.total_amount) for r in fact] == [(4, None, 0.0)]


def test_fhvhv_base_ranking_ignores_case_and_trailing_blanks(spark):
    t = ts("2023-01-04 08:00")

    def hv(base, fare):
        return {"dispatching_base_num": base, "pickup_datetime": t, "dropoff_datetime": t + TEN,
                "PULocationID": 4, "DOLocationID": 5, "trip_miles": 1.0, "base_passenger_fare": fare,
                "tolls": 0.0, "bcf": 0.0, "sales_tax": 0.0, "congestion_surcharge": 0.0, "airport_fee": 0.0,
                "tips": 0.0}
    rows = [hv("b2", 30.0), hv("B1 ", 10.0), hv("b1", 20.0)]
    fact = star.build_trips_fact([(FHVHV, raw_frame(spark, "fhvhv", rows))]).collect()
    assert [r.fare_amount for r in fact] == [20.0]


def test_pickup_day_does_not_depend_on_session_time_zone(spark):
    from tripyard.plans import marts
    yellow = raw_frame(spark, "yellow", [_metered("tpep", "2023-01-03 23:30", 4, 5, 10.0, 12.0)])
    dates = star.build_date_dim(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            fact = star.build_trips_fact([(YELLOW, yellow)])
            rows = marts.daily_trip_totals(fact, dates).where("total_trips > 0").collect()
            seen.append(([(r.date, r.total_trips) for r in rows], fact.first().trip_id))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0][0] == [(dt.date(2023, 1, 3), 1)]
    assert all(s == seen[0] for s in seen)


def test_quarantine_law_and_reasons(spark):
    rows = [_metered("lpep", "2023-01-02 10:00", 4, 5, 10.0, 12.0),
            _metered("lpep", "2023-01-02 10:00", 4, 5, 10.0, 12.0),      # exact repeat
            _metered("lpep", "2023-01-02 10:00", 4, 5, 8.0, 9.0),        # loses the ranking
            _metered("lpep", "2023-01-02 11:00", None, 5, 8.0, 9.0),     # NULL key
            _metered("lpep", "2023-01-02 12:00", 4, 5, -1.0, 9.0)]       # bad amount
    green = raw_frame(spark, "green", rows)
    q = quality_reports.quarantined_rows(GREEN, green).collect()
    reasons = sorted(r.reason for r in q)
    assert reasons == ["bad_amount", "duplicate", "duplicate", "null_key"]
    clean = star.build_trips_fact([(GREEN, green)]).count()
    assert clean + len(q) == len(rows)


def test_repeat_rows_expands_large_groups_in_chunks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 25)], "k string, n bigint")
    out = repeat_rows(df, "n", chunk=10)
    counts = {r.k: r["count"] for r in out.groupBy("k").count().collect()}
    assert counts == {"a": 3, "c": 25}


_row = st.tuples(
    st.sampled_from(["2023-01-02 10:00", "2023-01-02 11:00", "2023-01-03 09:00"]),
    st.sampled_from([4, 5]),
    st.sampled_from([0.0, 5.0, 10.0, -2.0]),
    st.sampled_from([0.0, 6.0, 12.0, 20.0]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(green=st.lists(_row, max_size=6), yellow=st.lists(_row, max_size=6), fhv=st.lists(_row, max_size=4))
def test_fused_merge_equals_merges_in_turn(spark, green, yellow, fhv):
    g = raw_frame(spark, "green", [_metered("lpep", p, pu, 4, f, t) for p, pu, f, t in green])
    y = raw_frame(spark, "yellow", [_metered("tpep", p, pu, 4, f, t) for p, pu, f, t in yellow])
    h = raw_frame(spark, "fhv", [{"dispatching_base_num": "B1", "pickup_datetime": ts(p),
                                   "dropOff_datetime": ts(p) + TEN, "PUlocationID": float(pu),
                                   "DOlocationID": 4.0} for p, pu, _, _ in fhv])
    fused = star.build_trips_fact([(GREEN, g), (YELLOW, y), (FHV, h)])
    step = star.build_trips_fact([(GREEN, g)])
    step = star.build_trips_fact([(YELLOW, y)], target=step)
    step = star.build_trips_fact([(FHV, h)], target=step)
    assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, step.collect()))
    twice = star.build_trips_fact([(GREEN, g), (YELLOW, y), (FHV, h)], target=fused)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, fused.collect()))


def test_merge_ignores_row_order_and_partitioning(spark, data_root):
    from tripyard.sources.tables import Sources
    src = Sources(spark, str(data_root / "sf0.001"))
    feeds = star.fact_feeds(src)
    shuffled = [(spec, raw.repartition(7).orderBy(F.rand(3))) for spec, raw in feeds]
    a = star.build_trips_fact(feeds)
    b = star.build_trips_fact(shuffled)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_hot_trip_key_with_a_third_of_the_rows(spark):
    t = ts("2023-01-02 10:00")
    hot = spark.range(30_000).selectExpr(
        "CAST(NULL AS BIGINT) AS VendorID", f"TIMESTAMP_NTZ'{t}' AS lpep_pickup_datetime",
        f"TIMESTAMP_NTZ'{t + TEN}' AS lpep_dropoff_datetime", "4L AS PULocationID", "5L AS DOLocationID",
        "1.0D AS passenger_count", "1.0D AS trip_distance",
        "CASE WHEN id = 12345 THEN 99.0D ELSE CAST(id % 50 AS DOUBLE) END AS fare_amount",
        "0.0D AS tip_amount", "CASE WHEN id = 12345 THEN 100.0D ELSE CAST(id % 50 + 1 AS DOUBLE) END AS total_amount")
    cold = spark.range(60_000).selectExpr(
        "CAST(NULL AS BIGINT) AS VendorID", f"TIMESTAMP_NTZ'{t}' + make_interval(0, 0, 0, 0, 0, 0, id) AS lpep_pickup_datetime",
        f"TIMESTAMP_NTZ'{t + TEN}' + make_interval(0, 0, 0, 0, 0, 0, id) AS lpep_dropoff_datetime",
        "6L AS PULocationID", "7L AS DOLocationID", "1.0D AS passenger_count", "1.0D AS trip_distance",
        "10.0D AS fare_amount", "0.0D AS tip_amount", "11.0D AS total_amount")
    green = raw_frame(spark, "green", []).unionByName(hot.unionByName(cold), allowMissingColumns=True).repartition(8)
    fact = star.build_trips_fact([(GREEN, green)])
    assert fact.count() == 60_001
    best = fact.where("pickup_location_id = 4").first()
    assert (best.fare_amount, best.total_amount) == (99.0, 100.0)
    quarantined = quality_reports.quarantined_rows(GREEN, green)
    assert quarantined.count() == 30_000 - 1
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} == {"duplicate"}
