"""Physical plans: one shuffle for the fact load, broadcast dimensions, pushed filters, no Python."""

from __future__ import annotations

import pytest

from tripyard import jobs
from tripyard.plans import marts, star
from tripyard.sources.tables import Sources


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def test_fact_load_shuffles_once_on_the_trip_key(spark, folder):
    plan = _plan(star.build_trips_fact(star.fact_feeds(Sources(spark, folder))))
    assert plan.count("Exchange hashpartitioning(pickup_datetime") == 1
    assert "IsNotNull(PULocationID)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_marts_broadcast_the_dimension_after_aggregating(spark, folder):
    raw = Sources(spark, folder)
    fact = star.build_trips_fact(star.fact_feeds(raw))
    locations = star.merge_location_dim(None, raw["taxi_zone"], check="lazy").rows()
    for name in ("top_zone_fare", "avg_trip_dist", "common_locations"):
        plan = _plan(getattr(marts, name)(fact, locations))
        assert "BroadcastHashJoin" in plan, name
        assert "SortMergeJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_top_k_does_not_sort_everything(spark, folder):
    plan = _plan(jobs.top_zone_pairs(spark, folder))
    assert "TakeOrderedAndProject" in plan
