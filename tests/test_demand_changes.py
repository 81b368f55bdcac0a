"""Level changes of a zone's demand: planted steps are found, flat zones have none, and the splits are those of a plain search."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripyard import jobs
from tripyard.plans import models, star

FIRST = dt.date(2023, 1, 1)


def trips_of(spark, daily: dict[int, list[int]]):
    rows = [(zone, FIRST + dt.timedelta(days=i), int(n)) for zone, counts in daily.items() for i, n in enumerate(counts)]
    return (spark.createDataFrame(rows, "pickup_location_id int, day date, n int")
            .select("pickup_location_id", F.expr("explode(array_repeat(CAST(day AS TIMESTAMP_NTZ), n))").alias("pickup_datetime")))


def plain_search(counts: np.ndarray, start: int = 0, min_days: int = 7, threshold: float = 20.0) -> list[int]:
    def spread(x):
        return float(((x - x.mean()) ** 2).sum())
    cuts = [(spread(counts) - spread(counts[:i]) - spread(counts[i:]), i) for i in range(min_days, len(counts) - min_days + 1)]
    if not cuts:
        return []
    gain, i = max(cuts)
    if gain <= 1e-9 or gain <= threshold * (np.diff(counts) ** 2).mean() / 2:
        return []
    return plain_search(counts[:i], start) + [start + i] + plain_search(counts[i:], start + i)


def test_planted_steps_are_found_and_flat_zones_have_none(spark):
    rng = np.random.default_rng(3)
    # Made-up demand over the 32 calendar days.
    daily = {1: rng.poisson(40, 32), 2: np.r_[rng.poisson(40, 12), rng.poisson(90, 20)], 3: np.r_[[5] * 10, [50] * 12, [0] * 10],
             4: np.full(32, 3), 5: np.r_[np.full(20, 0), [9], np.full(11, 0)]}
    found = models.zone_demand_changes(trips_of(spark, daily), star.build_date_dim(spark)).collect()
    steps = {(r.pickup_location_id, (r.changed_on - FIRST).days): (r.trips_before, r.trips_after) for r in found}
    assert steps.keys() == {(2, 12), (3, 10), (3, 22)}
    assert steps[3, 10] == (5, 50) and steps[3, 22] == (50, 0)


def test_changes_equal_a_plain_search(spark, data_root):
    folder, daily = str(data_root / "sf0.01"), {}
    fact = jobs.load_trips_fact(spark, folder)
    for r in fact.groupBy("pickup_location_id", F.to_date("pickup_datetime").alias("d")).count().collect():
        counts = daily.setdefault(r.pickup_location_id, np.zeros(32))
        if 0 <= (r.d - FIRST).days < 32:
            counts[(r.d - FIRST).days] = r["count"]
    expected = {(zone, FIRST + dt.timedelta(days=i)) for zone, counts in daily.items() for i in plain_search(counts)}
    assert {tuple(r)[:2] for r in models.zone_demand_changes(fact, star.build_date_dim(spark)).collect()} == expected
