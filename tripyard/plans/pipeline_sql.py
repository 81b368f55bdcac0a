"""Reference SQL (DuckDB dialect) for the pipeline jobs' reports over the raw tables."""

from tripyard.plans.marts_sql import (AVG_TRIP_DIST_SQL, COMMON_LOCATIONS_SQL, DAILY_TRIP_TOTALS_SQL,
                                      TOP_ZONE_FARE_SQL, TOTAL_TIP_PASSENGER_SQL)
from tripyard.plans.star_sql import (DATE_DIM_SQL, FACT_ROWS_SQL, LOCATION_DIM_SQL, RELOAD_REISSUED_YELLOW_SQL,
                                     TRIPS_FACT_SQL)
from tripyard.schemas import STAGING_DDL

_SOURCES = {"fhv_trips": "fhv", "fhvhv_trips": "fhvhv", "green_trips": "green", "yellow_trips": "yellow",
            "taxi_zone": "taxi_zone"}


def _column_list(staging: str) -> str:
    names = [item.strip().split(" ")[0] for item in STAGING_DDL[staging].split(",")]
    return "[" + ", ".join(f"'{n}'" for n in names) + "]"


def _staging_report(source: str) -> str:
    return (f"SELECT '{source}' AS source, count(*) AS source_rows, count(*) AS staged_rows, "
            f"{_column_list(_SOURCES[source])} AS columns, true AS matches FROM {source}")


# Staging the medallion feed into an empty warehouse: every row staged, columns in file order.
INGEST_TRIP_FEED_SQL = _staging_report("yellow_trips")

# Staging the zone lookup: every row staged.
INGEST_ZONE_LOOKUP_SQL = _staging_report("taxi_zone")

# Staging all five sources into an empty warehouse.
INGEST_ALL_SOURCES_SQL = " UNION ALL ".join(_staging_report(s) for s in _SOURCES)

# Rows of the three published warehouse tables.
LOAD_WAREHOUSE_SQL = (
    "SELECT 'date_dim' AS table_name, count(*) AS row_count FROM (" + DATE_DIM_SQL + ") d "
    "UNION ALL SELECT 'location_dim', count(*) FROM (" + LOCATION_DIM_SQL + ") l "
    "UNION ALL SELECT 'trips_fact', count(*) FROM (" + FACT_ROWS_SQL + ") f"
)

# Rows of every table a full run publishes: staging, warehouse and marts.
WAREHOUSE_END_TO_END_SQL = (
    " UNION ALL ".join(f"SELECT '{s}' AS table_name, count(*) AS row_count FROM {s}"
                       for s in _SOURCES)
    + " UNION ALL " + LOAD_WAREHOUSE_SQL
    + " UNION ALL SELECT 'daily_trip_totals', count(*) FROM (" + DAILY_TRIP_TOTALS_SQL + ") a"
    + " UNION ALL SELECT 'top_zone_fare', count(*) FROM (" + TOP_ZONE_FARE_SQL + ") b"
    + " UNION ALL SELECT 'avg_trip_dist', count(*) FROM (" + AVG_TRIP_DIST_SQL + ") c"
    + " UNION ALL SELECT 'common_locations', count(*) FROM (" + COMMON_LOCATIONS_SQL + ") d"
    + " UNION ALL SELECT 'total_tip_passenger', count(*) FROM (" + TOTAL_TIP_PASSENGER_SQL + ") e"
)

# Expected against actual rows of one load from empty tables.
RECONCILE_COUNTS_SQL = (
    " UNION ALL ".join(f"SELECT '{s}' AS check_name, count(*) AS expected_rows, count(*) AS actual_rows, "
                       f"true AS matches FROM {s}" for s in _SOURCES)
    + " UNION ALL SELECT 'date_dim', 32, count(*), count(*) = 32 FROM (" + DATE_DIM_SQL + ") d"
    + " UNION ALL SELECT 'location_dim', count(*), count(*), true FROM (" + LOCATION_DIM_SQL + ") l"
)

# Trip keys the reissued medallion file inserts or changes, with old and new totals.
FACT_SNAPSHOT_DIFF_SQL = (
    "WITH before AS (" + TRIPS_FACT_SQL + "), after AS (" + RELOAD_REISSUED_YELLOW_SQL + ") "
    "SELECT a.pickup_datetime, a.pickup_location_id, a.dropoff_datetime, a.dropoff_location_id, "
    "CASE WHEN b.trip_id IS NULL THEN 'inserted' ELSE 'updated' END AS change, "
    "b.total_amount AS old_total_amount, a.total_amount AS new_total_amount "
    "FROM after a LEFT JOIN before b USING (pickup_datetime, pickup_location_id, dropoff_datetime, "
    "dropoff_location_id) "
    "WHERE b.trip_id IS NULL OR a.passenger_count IS DISTINCT FROM b.passenger_count "
    "OR a.trip_distance IS DISTINCT FROM b.trip_distance OR a.fare_amount IS DISTINCT FROM b.fare_amount "
    "OR a.tip_amount IS DISTINCT FROM b.tip_amount OR a.total_amount IS DISTINCT FROM b.total_amount"
)

_BUILT = ("WITH dates AS (" + DATE_DIM_SQL + "), loc AS (" + LOCATION_DIM_SQL + "), fact AS (" + TRIPS_FACT_SQL
          + "), m1 AS (" + DAILY_TRIP_TOTALS_SQL + "), m2 AS (" + TOP_ZONE_FARE_SQL + "), m3 AS ("
          + AVG_TRIP_DIST_SQL + "), m4 AS (" + COMMON_LOCATIONS_SQL + "), m5 AS (" + TOTAL_TIP_PASSENGER_SQL + ") ")

_REQUIRED = [("date_dim", "dates", c) for c in ("date_id", "date", "year", "month", "day", "weekday")] + [
    ("location_dim", "loc", "location_id"), ("trips_fact", "fact", "trip_id"),
    ("trips_fact", "fact", "pickup_datetime"), ("trips_fact", "fact", "dropoff_datetime"),
    ("daily_trip_totals", "m1", "date"), ("top_zone_fare", "m2", "zone"), ("avg_trip_dist", "m3", "borough"),
    ("common_locations", "m4", "location_type"), ("common_locations", "m4", "zone"),
    ("total_tip_passenger", "m5", "passenger_count")]

# NULLs in each required column of the warehouse and mart tables.
NULL_VIOLATIONS_SQL = _BUILT + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {v}"
    for t, v, c in _REQUIRED)

_LIMITED = [("date_dim", "dates", "weekday", 10), ("location_dim", "loc", "borough", 50),
            ("location_dim", "loc", "zone", 100), ("location_dim", "loc", "service_zone", 100),
            ("top_zone_fare", "m2", "zone", 100), ("avg_trip_dist", "m3", "borough", 50),
            ("common_locations", "m4", "location_type", 10), ("common_locations", "m4", "zone", 100)]

# Longest value and rows over the declared length of each limited column.
LENGTH_VIOLATIONS_SQL = _BUILT + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"CAST(coalesce(max(length({c})), 0) AS INTEGER) AS longest, "
    f"count(*) FILTER (WHERE length({c}) > {n}) AS over_rows FROM {v}"
    for t, v, c, n in _LIMITED)
