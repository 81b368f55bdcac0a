"""Trip graph, estimates, models and streams, each against a brute-force or batch answer."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import feed_reports, network
from tripyard.plans.feeds import YELLOW


@pytest.fixture(scope="module")
def sf001(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def sf01(data_root):
    return str(data_root / "sf0.01")


def _edges(spark, folder):
    fact = jobs.load_trips_fact(spark, folder)
    return [(r.src, r.dst, r.weight) for r in network.trip_edges(fact).collect()]


def test_pagerank_matches_power_iteration(spark, sf001):
    got = {r.location_id: r.rank for r in jobs.zone_flow_rank(spark, sf001).collect()}
    edges = _edges(spark, sf001)
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    p = np.full((n, n), 1.0 / n)
    p[out > 0] = w[out > 0] / out[out > 0, None]
    g = 0.85 * p.T + 0.15 / n
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = g @ r
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-10


def test_hops_match_breadth_first_search(spark, sf001):
    got = {r.location_id: r.hops for r in jobs.hops_from_airport(spark, sf001).collect()}
    adjacency = {}
    for a, b, _ in _edges(spark, sf001):
        if a != b:
            adjacency.setdefault(a, set()).add(b)
    dist, frontier = {132: 0}, [132]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adjacency.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert got == dist


def _mae_ratio(pred, actual_col, pred_col, baseline):
    row = pred.agg(F.avg(F.abs(F.col(actual_col) - F.col(pred_col))),
                   F.avg(F.abs(F.col(actual_col) - F.lit(baseline))), F.count(F.lit(1)),
                   F.count(pred_col)).first()
    assert row[2] > 0 and row[2] == row[3]
    return row[0] / row[1]


def test_tip_model_beats_mean_on_held_out_week(spark, sf01):
    pred = jobs.tip_amount_model(spark, sf01)
    cleaned = feed_reports.cleaned_feed(YELLOW, spark.read.parquet(f"{sf01}/yellow_trips.parquet"))
    train_mean = (cleaned.where((F.col("payment_type") == 1) & (F.to_date("pickup_datetime") < "2023-01-25"))
                  .agg(F.avg("tip_amount")).first()[0])
    assert _mae_ratio(pred, "tip_amount", "predicted_tip", train_mean) <= 0.8


def test_duration_model_beats_mean_on_held_out_week(spark, sf01):
    pred = jobs.trip_duration_model(spark, sf01)
    fact = jobs.load_trips_fact(spark, sf01)
    minutes = F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime") / 6e7
    train_mean = (fact.withColumn("m", minutes).where((F.col("m") > 0) & (F.col("m") <= 240)
                                                      & (F.to_date("pickup_datetime") < "2023-01-25"))
                  .agg(F.avg("m")).first()[0])
    assert _mae_ratio(pred, "minutes", "predicted_minutes", train_mean) <= 0.8


def test_distinct_key_estimates_within_five_percent(spark, sf01):
    est = {r.feed: r.distinct_keys_estimate for r in jobs.approx_distinct_trip_keys(spark, sf01).collect()}
    exact = {r.table_name: r.distinct_keys for r in jobs.key_uniqueness_report(spark, sf01).collect()
             if r.key_name == "trip_key" and r.table_name != "trips_fact"}
    for feed, value in est.items():
        assert abs(value - exact[feed]) <= 0.05 * exact[feed]


def test_fare_quantiles_close_to_exact_rank(spark, sf001):
    approx = {r.borough: r for r in jobs.approx_fare_quantiles_by_borough(spark, sf001).collect()}
    fact = jobs.load_trips_fact(spark, sf001)
    dim = jobs.load_location_dim(spark, sf001)
    fares = {}
    for r in fact.join(dim, fact.pickup_location_id == dim.location_id, "left").select("borough", "fare_amount").collect():
        fares.setdefault(r.borough, []).append(r.fare_amount)
    for borough, values in fares.items():
        values.sort()
        n = len(values)
        got = approx[min(b for b in approx if (b or "").lower().rstrip(" ") == (borough or "").lower().rstrip(" "))]
        for q, v in ((0.5, got.fare_p50), (0.9, got.fare_p90)):
            lo = values.index(v) if v in values else None
            assert lo is not None
            hi = n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_forecast_matches_brute_force(spark):
    import datetime as dt

    from tripyard.plans import models
    # Made-up trips: location 1 busy every day, location 2 only on a few days, with a stray old pickup and one in March.
    busy = [(dt.date(2023, 1, 1) + dt.timedelta(days=i), 1) for i in range(20)]
    rows = [(day, loc) for day, loc in busy for _ in range(1 + day.day % 3)]
    rows += [(dt.date(2023, 1, 3), 2), (dt.date(2023, 1, 7), 2), (dt.date(2019, 5, 1), 2), (dt.date(2023, 3, 4), 2)]
    fact = spark.createDataFrame([(dt.datetime.combine(d, dt.time(8)), loc) for d, loc in rows],
                                 "pickup_datetime timestamp_ntz, pickup_location_id int")
    got = {(r.pickup_location_id, r.forecast_date): (r.forecast_trips, r.actual_trips)
           for r in models.daily_zone_demand_forecast(fact, history_days=3).collect()}
    expected = {}
    for loc in (1, 2):
        first = min(d for d, own in rows if own == loc)
        series = [(first + dt.timedelta(days=i), 0) for i in range((dt.date(2023, 3, 8) - first).days)]
        series = [(d, rows.count((d, loc))) for d, _ in series]
        for i in range(1, len(series)):
            day, recent = series[i][0], [n for _, n in series[max(0, i - 3):i]]
            same = [n for d, n in series[:i] if d.weekday() == day.weekday()]
            ratio = sum(same) / len(same) / (sum(n for _, n in series[:i]) / i) if same else 1.0
            if sum(recent):
                expected[(loc, day)] = (sum(recent) / len(recent) * ratio, series[i][1] if day <= dt.date(2023, 3, 4) else None)
    assert set(got) == set(expected)
    for key, (forecast, actual) in expected.items():
        assert abs(got[key][0] - forecast) < 1e-9 and got[key][1] == actual


def test_fares_are_judged_by_route_and_in_small_groups_too(spark):
    import datetime as dt

    from tripyard.plans import models
    # Made-up fares: route 1-2 costs 10 to 12 dollars, route 3-4 five times as much; route 5-6 has five trips, one absurd.
    start = dt.datetime(2023, 3, 4, 8)
    rows = [(1, 2, 10.0 + i % 3) for i in range(40)] + [(3, 4, 50.0 + i % 3) for i in range(40)]
    rows += [(1, 2, 51.0), (5, 6, 11.0), (5, 6, 12.0), (5, 6, 50.0), (5, 6, 51.0), (5, 6, 900.0)]
    fact = spark.createDataFrame(
        [(start + dt.timedelta(seconds=i), start + dt.timedelta(minutes=30), pu, do, 2.5, fare) for i, (pu, do, fare) in enumerate(rows)],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, "
        "trip_distance double, fare_amount double")
    flagged = {(r.pickup_location_id, r.fare_amount, r.flag) for r in models.fare_anomaly_flags(fact).collect()}
    assert flagged == {(1, 51.0, "high"), (5, 900.0, "high")}


def test_a_large_group_of_repeated_rows_is_shared_by_several_tasks(spark):
    from tripyard.operators.joins import repeat_rows
    rows = spark.createDataFrame([("a", 400_000), ("b", 1), ("c", 0)], "x string, n long")
    per_task = repeat_rows(rows, "n").groupBy("x", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 400_001
    assert sum(r.x == "a" for r in per_task) > 2
