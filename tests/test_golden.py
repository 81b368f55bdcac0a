"""A small, hand-worked warehouse load: every cleaning and merge rule on a few trips.

Each row carries the rule it exercises. Every dropoff is ten minutes after its
pickup. The expected fact and marts were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tests.conftest import raw_frame, ts
from tripyard.plans import marts, star
from tripyard.plans.feeds import FHV, FHVHV, GREEN, YELLOW

TEN = dt.timedelta(minutes=10)


def _metered(feed: str, pickup: str, pu, do, pax, dist, fare, tip, total) -> dict:
    p = "lpep" if feed == "green" else "tpep"
    t = ts(pickup)
    return {f"{p}_pickup_datetime": t, f"{p}_dropoff_datetime": t + TEN, "PULocationID": pu,
            "DOLocationID": do, "passenger_count": pax, "trip_distance": dist, "fare_amount": fare,
            "tip_amount": tip, "total_amount": total}


@pytest.fixture(scope="module")
def golden(spark):
    zones = raw_frame(spark, "taxi_zone", [
        {"LocationID": 4, "Borough": "North", "Zone": "Harbor", "service_zone": "Core"},
        {"LocationID": 56, "Borough": "South", "Zone": "Market", "service_zone": "Outer"},
        {"LocationID": 57, "Borough": "South", "Zone": "Market", "service_zone": "Outer"},
        {"LocationID": 264, "Borough": "Unknown", "Zone": "'N/A'", "service_zone": "'N/A'"},
        {"LocationID": 265, "Borough": "'N/A'", "Zone": "Outside", "service_zone": "'N/A'"},
    ])
    green = raw_frame(spark, "green", [
        _metered("green", "2023-01-01 08:00", 56, 4, 1.0, 2.0, 10.0, 1.0, 11.0),   # loses to the larger total
        _metered("green", "2023-01-01 08:00", 56, 4, 2.0, 3.0, 12.0, 2.0, 14.0),   # kept
        _metered("green", "2023-01-01 09:00", 57, 4, 1.0, 1.0, -5.0, 50.0, 45.0),  # dropped before ranking
        _metered("green", "2023-01-01 09:00", 57, 4, 1.9, 1.0, 0.0, 3.0, 3.0),     # zero fare kept; 1.9 -> 1
        _metered("green", "2023-01-02 10:00", 4, 56, 1.0, 5.0, 20.0, 0.0, 20.0),   # overwritten by yellow
    ])
    yellow = raw_frame(spark, "yellow", [
        _metered("yellow", "2023-01-02 10:00", 4, 56, 3.0, None, 25.0, 5.0, 30.0),  # its NULL distance wins
        _metered("yellow", "2023-01-02 11:00", 4, 57, 2.0, 6.0, 30.0, 6.0, 36.0),   # zeroed by fhv but distance
        _metered("yellow", "2022-12-31 23:00", 264, 4, None, 9.0, 40.0, 4.0, 44.0),  # outside the calendar
        _metered("yellow", "2023-01-03 08:00", None, 4, 1.0, 1.0, 5.0, 0.0, 5.0),   # null key
        _metered("yellow", "2023-01-03 09:00", 4, 4, 1.0, 1.0, 0.0, 0.0, 0.0),      # zero total
    ])

    def hire(base, pickup, pu, do):
        t = ts(pickup)
        return {"dispatching_base_num": base, "pickup_datetime": t, "dropOff_datetime": t + TEN,
                "PUlocationID": float(pu), "DOlocationID": float(do)}

    fhv = raw_frame(spark, "fhv", [
        hire("B1", "2023-01-02 11:00", 4, 57),    # matches a yellow trip
        hire("B1", "2023-01-03 10:00", 265, 56),  # inserted with a NULL distance
    ])

    def hv(base, pickup, pu, do, miles, fare, tolls, bcf, tax, cong, airport, tips):
        t = ts(pickup)
        return {"dispatching_base_num": base, "pickup_datetime": t, "dropoff_datetime": t + TEN,
                "PULocationID": pu, "DOLocationID": do, "trip_miles": miles, "base_passenger_fare": fare,
                "tolls": tolls, "bcf": bcf, "sales_tax": tax, "congestion_surcharge": cong,
                "airport_fee": airport, "tips": tips}

    fhvhv = raw_frame(spark, "fhvhv", [
        hv("B1", "2023-01-04 08:00", 4, 56, 4.0, 8.0, 1.0, 0.25, 0.5, 0.25, 2.0, 2.0),  # kept, parts sum to 12
        hv("B2", "2023-01-04 08:00", 4, 56, 8.0, 90.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),   # loses despite total
        hv("B1", "2023-01-04 09:00", 56, 4, 1.0, 10.0, 0.0, 0.0, 0.0, 0.0, None, 0.0),  # first, then dropped
        hv("B2", "2023-01-04 09:00", 56, 4, 1.0, 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),   # valid, lost with it
        hv(None, "2023-01-04 10:00", 57, 265, 2.0, 8.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),  # NULL base ranks first
        hv("B1", "2023-01-04 10:00", 57, 265, 7.0, 70.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), # loses
    ])
    feeds = [(GREEN, green), (YELLOW, yellow), (FHV, fhv), (FHVHV, fhvhv)]
    fact = star.build_trips_fact(feeds)
    locations = star.merge_location_dim(None, zones).rows()
    dates = star.build_date_dim(spark)
    return {"feeds": feeds, "fact": fact, "locations": locations, "dates": dates}


def test_fact_rows(golden):
    got = sorted((r.pickup_datetime, r.pickup_location_id, r.dropoff_location_id, r.passenger_count,
                  r.trip_distance, r.fare_amount, r.tip_amount, r.total_amount)
                 for r in golden["fact"].collect())
    expected = sorted([
        (ts("2022-12-31 23:00"), 264, 4, None, 9.0, 40.0, 4.0, 44.0),
        (ts("2023-01-01 08:00"), 56, 4, 2, 3.0, 12.0, 2.0, 14.0),
        (ts("2023-01-01 09:00"), 57, 4, 1, 1.0, 0.0, 3.0, 3.0),
        (ts("2023-01-02 10:00"), 4, 56, 3, None, 25.0, 5.0, 30.0),
        (ts("2023-01-02 11:00"), 4, 57, 0, 6.0, 0.0, 0.0, 0.0),
        (ts("2023-01-03 10:00"), 265, 56, 0, None, 0.0, 0.0, 0.0),
        (ts("2023-01-04 08:00"), 4, 56, 0, 4.0, 12.0, 2.0, 14.0),
        (ts("2023-01-04 10:00"), 57, 265, 0, 2.0, 8.0, 0.0, 8.0),
    ], key=repr)
    assert sorted(got, key=repr) == expected


def test_fact_trip_ids_are_unique_and_repeatable(golden):
    ids = [r.trip_id for r in golden["fact"].collect()]
    again = [r.trip_id for r in star.build_trips_fact(golden["feeds"]).collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    assert sorted(ids) == sorted(again)


def test_daily_trip_totals(golden):
    rows = {r.date: r.total_trips for r in marts.daily_trip_totals(golden["fact"], golden["dates"]).collect()}
    assert len(rows) == 32
    assert [rows[dt.date(2023, 1, d)] for d in (1, 2, 3, 4)] == [2, 2, 1, 2]
    assert sum(rows.values()) == 7


def test_top_zone_fare(golden):
    rows = [tuple(r) for r in marts.top_zone_fare(golden["fact"], golden["locations"]).collect()]
    assert sorted(rows, key=lambda r: (-r[1], r[0])) == [("'N/A'", 40.0), ("Harbor", 37.0), ("Market", 20.0),
                                                         ("Outside", 0.0)]


def test_avg_trip_dist(golden):
    rows = dict(tuple(r) for r in marts.avg_trip_dist(golden["fact"], golden["locations"]).collect())
    assert rows == {"North": 5.0, "South": 2.0}


def test_common_locations(golden):
    rows = {(r.location_type, r.zone): r.trip_count
            for r in marts.common_locations(golden["fact"], golden["locations"]).collect()}
    assert rows == {("pickup", "Harbor"): 3, ("pickup", "Market"): 3, ("pickup", "'N/A'"): 1,
                    ("pickup", "Outside"): 1, ("dropoff", "Market"): 4, ("dropoff", "Harbor"): 3,
                    ("dropoff", "Outside"): 1}


def test_total_tip_passenger(golden):
    rows = dict(tuple(r) for r in marts.total_tip_passenger(golden["fact"]).collect())
    assert rows == {3: 5.0, 1: 3.0, 2: 2.0}


def test_merge_audit_law(golden):
    result = star.fact_merge(golden["feeds"])
    audit = {r.feed: r for r in star.fact_merge_audit(result).collect()}
    assert audit["green_trips"].updated_rows == 0
    for r in audit.values():
        assert r.clean_rows == r.inserted_rows + r.updated_rows
    assert sum(r.inserted_rows for r in audit.values()) == golden["fact"].count()
    assert audit["yellow_trips"] == Row(feed="yellow_trips", merge_order=2, clean_rows=3, inserted_rows=2,
                                        updated_rows=1)


def test_daily_totals_sum_to_trips_inside_calendar(golden):
    totals = marts.daily_trip_totals(golden["fact"], golden["dates"]).groupBy().sum("total_trips").first()[0]
    inside = golden["fact"].where("to_date(pickup_datetime) BETWEEN DATE'2023-01-01' AND DATE'2023-02-01'").count()
    assert totals == inside


def test_reload_with_empty_feeds_changes_nothing(golden, spark):
    empty = [(spec, raw.limit(0)) for spec, raw in golden["feeds"]]
    again = star.build_trips_fact(empty, target=golden["fact"].drop("trip_id"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, golden["fact"].collect()))


def test_equal_fares_keep_first_five_names(spark):
    zones = raw_frame(spark, "taxi_zone", [
        {"LocationID": i, "Borough": "North", "Zone": name, "service_zone": "Core"}
        for i, name in enumerate(["Fig", "Apple", "Elm", "Cedar", "Birch", "Dune"], start=1)])
    rows = []
    for i in range(1, 7):
        t = ts("2023-01-02 10:00") + dt.timedelta(minutes=i)
        rows.append({"lpep_pickup_datetime": t, "lpep_dropoff_datetime": t + TEN, "PULocationID": i,
                     "DOLocationID": 1, "fare_amount": 10.0, "total_amount": 10.0, "tip_amount": 0.0})
    fact = star.build_trips_fact([(GREEN, raw_frame(spark, "green", rows))])
    top = marts.top_zone_fare(fact, star.merge_location_dim(None, zones).rows()).collect()
    assert sorted(r.zone for r in top) == ["Apple", "Birch", "Cedar", "Dune", "Elm"]


def test_names_differing_by_case_pool(spark):
    zones = raw_frame(spark, "taxi_zone", [
        {"LocationID": 56, "Borough": "South", "Zone": "Market", "service_zone": "Outer"},
        {"LocationID": 57, "Borough": "South", "Zone": "market ", "service_zone": "Outer"},
        {"LocationID": 58, "Borough": "South", "Zone": "Márket", "service_zone": "Outer"}])
    rows = []
    for i, loc in enumerate([56, 57, 58]):
        t = ts("2023-01-02 10:00") + dt.timedelta(minutes=i)
        rows.append({"lpep_pickup_datetime": t, "lpep_dropoff_datetime": t + TEN, "PULocationID": loc,
                     "DOLocationID": 56, "fare_amount": 10.0, "total_amount": 10.0, "tip_amount": 0.0})
    fact = star.build_trips_fact([(GREEN, raw_frame(spark, "green", rows))])
    top = {r.zone: r.total_fare for r in marts.top_zone_fare(fact, star.merge_location_dim(None, zones).rows()).collect()}
    assert top == {"Market": 20.0, "Márket": 10.0}
