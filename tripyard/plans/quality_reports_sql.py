"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from tripyard.plans.marts_sql import STAR_CTES_SQL
from tripyard.plans.star_sql import (CLEANED_FEEDS_SQL, FHV_CLEAN_SQL, FHVHV_CLEAN_SQL, GREEN_CLEAN_SQL,
                                     YELLOW_CLEAN_SQL)

# Raw, keyed and clean rows per feed.
FEED_CLEAN_COUNTS_SQL = (
    "SELECT 'green_trips' AS feed, (SELECT count(*) FROM green_trips) AS raw_rows, "
    "(SELECT count(*) FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL "
    "AND lpep_dropoff_datetime IS NOT NULL AND DOLocationID IS NOT NULL) AS keyed_rows, "
    "(SELECT count(*) FROM (" + GREEN_CLEAN_SQL + ") c) AS clean_rows "
    "UNION ALL SELECT 'yellow_trips', (SELECT count(*) FROM yellow_trips), "
    "(SELECT count(*) FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL "
    "AND tpep_dropoff_datetime IS NOT NULL AND DOLocationID IS NOT NULL), "
    "(SELECT count(*) FROM (" + YELLOW_CLEAN_SQL + ") c) "
    "UNION ALL SELECT 'fhv_trips', (SELECT count(*) FROM fhv_trips), "
    "(SELECT count(*) FROM fhv_trips WHERE pickup_datetime IS NOT NULL "
    "AND TRY_CAST(trunc(PUlocationID) AS INTEGER) IS NOT NULL "
    "AND dropOff_datetime IS NOT NULL AND TRY_CAST(trunc(DOlocationID) AS INTEGER) IS NOT NULL), "
    "(SELECT count(*) FROM (" + FHV_CLEAN_SQL + ") c) "
    "UNION ALL SELECT 'fhvhv_trips', (SELECT count(*) FROM fhvhv_trips), "
    "(SELECT count(*) FROM fhvhv_trips WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL "
    "AND dropoff_datetime IS NOT NULL AND DOLocationID IS NOT NULL), "
    "(SELECT count(*) FROM (" + FHVHV_CLEAN_SQL + ") c)"
)

_METERED_QUARANTINE = """
SELECT '{table}' AS feed,
       CASE WHEN NOT keyed THEN 'null_key' WHEN NOT amount_ok THEN 'bad_amount' ELSE 'duplicate' END AS reason,
       pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY keyed AND amount_ok, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id
      ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
               trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
  FROM (SELECT {pickup} AS pickup_datetime, CAST(PULocationID AS INTEGER) AS pickup_location_id,
               {dropoff} AS dropoff_datetime, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
               passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
               {pickup} IS NOT NULL AND PULocationID IS NOT NULL AND {dropoff} IS NOT NULL
                 AND DOLocationID IS NOT NULL AS keyed,
               coalesce(total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))
                 AND fare_amount >= 0 AND (isfinite(fare_amount) OR isinf(fare_amount)), false) AS amount_ok
        FROM {table}) m
) r
WHERE NOT (keyed AND amount_ok AND rn = 1)
"""

# Every raw row the fact load drops, with feed and reason.
QUARANTINE_REJECTED_ROWS_SQL = (
    _METERED_QUARANTINE.format(table="green_trips", pickup="lpep_pickup_datetime", dropoff="lpep_dropoff_datetime")
    + " UNION ALL "
    + _METERED_QUARANTINE.format(table="yellow_trips", pickup="tpep_pickup_datetime",
                                 dropoff="tpep_dropoff_datetime")
    + """ UNION ALL
SELECT 'fhv_trips', CASE WHEN NOT keyed THEN 'null_key' ELSE 'duplicate' END,
       pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM (
  SELECT *, row_number() OVER (PARTITION BY keyed, pickup_datetime, pickup_location_id, dropoff_datetime,
                                            dropoff_location_id) AS rn
  FROM (SELECT pickup_datetime, TRY_CAST(trunc(PUlocationID) AS INTEGER) AS pickup_location_id,
               dropOff_datetime AS dropoff_datetime, TRY_CAST(trunc(DOlocationID) AS INTEGER) AS dropoff_location_id,
               pickup_datetime IS NOT NULL AND TRY_CAST(trunc(PUlocationID) AS INTEGER) IS NOT NULL
                 AND dropOff_datetime IS NOT NULL AND TRY_CAST(trunc(DOlocationID) AS INTEGER) IS NOT NULL AS keyed
        FROM fhv_trips) m
) r
WHERE NOT (keyed AND rn = 1)
UNION ALL
SELECT 'fhvhv_trips',
       CASE WHEN NOT keyed THEN 'null_key' WHEN rn = 1 THEN 'bad_amount' ELSE 'duplicate' END,
       pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount, total_amount
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY keyed, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id
      ORDER BY lower(rtrim(dispatching_base_num, ' ')) ASC NULLS FIRST, total_amount DESC NULLS LAST,
               fare_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, trip_distance DESC NULLS LAST) AS rn
  FROM (SELECT pickup_datetime, CAST(PULocationID AS INTEGER) AS pickup_location_id, dropoff_datetime,
               CAST(DOLocationID AS INTEGER) AS dropoff_location_id, dispatching_base_num,
               f AS fare_amount, f + tips AS total_amount, tips AS tip_amount, trip_miles AS trip_distance,
               pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND dropoff_datetime IS NOT NULL
                 AND DOLocationID IS NOT NULL AS keyed
        FROM (SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee AS f
              FROM fhvhv_trips) p) m
) r
WHERE NOT keyed OR rn > 1
   OR NOT coalesce(total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))
                   AND fare_amount >= 0 AND (isfinite(fare_amount) OR isinf(fare_amount)), false)
"""
)

_DUPLICATES = """
SELECT '{table}' AS feed, CAST(sum(n) AS BIGINT) AS keyed_rows, count(*) AS distinct_keys,
       CAST(sum(repeats) AS BIGINT) AS exact_repeat_rows, count(*) FILTER (WHERE variants > 1) AS conflicting_keys
FROM (SELECT {key}, count(*) AS variants, sum(n) AS n, sum(n - 1) AS repeats
      FROM (SELECT *, count(*) AS n FROM {table} WHERE {key_not_null} GROUP BY ALL) rows
      GROUP BY {key}) keys
"""


def _dup(table: str, key: list[str]) -> str:
    return _DUPLICATES.format(table=table, key=", ".join(key),
                              key_not_null=" AND ".join(f"{c} IS NOT NULL" for c in key))


# Exact repeats and trip keys with differing rows, per raw feed.
DUPLICATE_TRIP_REPORT_SQL = " UNION ALL ".join([
    _dup("green_trips", ["lpep_pickup_datetime", "PULocationID", "lpep_dropoff_datetime", "DOLocationID"]),
    _dup("yellow_trips", ["tpep_pickup_datetime", "PULocationID", "tpep_dropoff_datetime", "DOLocationID"]),
    _dup("fhv_trips", ["pickup_datetime", "PUlocationID", "dropOff_datetime", "DOlocationID"]),
    _dup("fhvhv_trips", ["pickup_datetime", "PULocationID", "dropoff_datetime", "DOLocationID"]),
])

# Trip keys shared by each pair of cleaned feeds.
CROSS_FEED_KEY_OVERLAP_SQL = (
    "WITH u AS (" + CLEANED_FEEDS_SQL + "), "
    "k AS (SELECT DISTINCT feed, prio, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id "
    "FROM u), feeds AS (SELECT DISTINCT feed, prio FROM (VALUES ('green_trips', 1), ('yellow_trips', 2), "
    "('fhv_trips', 3), ('fhvhv_trips', 4)) t(feed, prio)) "
    "SELECT a.feed AS feed_a, b.feed AS feed_b, (SELECT count(*) FROM k ka JOIN k kb USING "
    "(pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id) "
    "WHERE ka.feed = a.feed AND kb.feed = b.feed) AS shared_keys "
    "FROM feeds a JOIN feeds b ON a.prio < b.prio"
)

_KEY_PROFILE = """
SELECT '{table}' AS table_name, '{key_name}' AS key_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {any_null}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {key} FROM ({rows}) r WHERE NOT ({any_null})) d) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM ({rows}) r WHERE NOT ({any_null}) GROUP BY ALL
                              HAVING count(*) > 1) d) AS repeated_keys
FROM ({rows}) r
"""


def _profile(table: str, key_name: str, key: list[str], rows: str) -> str:
    return _KEY_PROFILE.format(table=table, key_name=key_name, key=", ".join(key), rows=rows,
                               any_null=" OR ".join(f"{c} IS NULL" for c in key))


_TRIP_KEY = ["pickup_datetime", "pickup_location_id", "dropoff_datetime", "dropoff_location_id"]

# Key uniqueness of every raw input and of the fact.
KEY_UNIQUENESS_REPORT_SQL = " UNION ALL ".join([
    _profile("green_trips", "trip_key", _TRIP_KEY,
             "SELECT lpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id, "
             "lpep_dropoff_datetime AS dropoff_datetime, DOLocationID AS dropoff_location_id FROM green_trips"),
    _profile("yellow_trips", "trip_key", _TRIP_KEY,
             "SELECT tpep_pickup_datetime AS pickup_datetime, PULocationID AS pickup_location_id, "
             "tpep_dropoff_datetime AS dropoff_datetime, DOLocationID AS dropoff_location_id FROM yellow_trips"),
    _profile("fhv_trips", "trip_key", _TRIP_KEY,
             "SELECT pickup_datetime, TRY_CAST(trunc(PUlocationID) AS INTEGER) AS pickup_location_id, "
             "dropOff_datetime AS dropoff_datetime, TRY_CAST(trunc(DOlocationID) AS INTEGER) AS dropoff_location_id "
             "FROM fhv_trips"),
    _profile("fhvhv_trips", "trip_key", _TRIP_KEY,
             "SELECT pickup_datetime, PULocationID AS pickup_location_id, dropoff_datetime, "
             "DOLocationID AS dropoff_location_id FROM fhvhv_trips"),
    _profile("taxi_zone", "LocationID", ["LocationID"], "SELECT LocationID FROM taxi_zone"),
    _profile("zone_revision", "LocationID", ["LocationID"], "SELECT LocationID FROM zone_revision"),
    "SELECT * FROM (" + STAR_CTES_SQL + _profile("trips_fact", "trip_key", _TRIP_KEY, "SELECT * FROM fact") + ")",
    "SELECT * FROM (" + STAR_CTES_SQL + _profile("trips_fact", "trip_id", ["trip_id"], "SELECT * FROM fact") + ")",
])

_ORPHANS = """
SELECT '{source}' AS source, '{role}' AS role, CAST({col} AS INTEGER) AS location_id, count(*) AS rows
FROM ({rows}) r WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT location_id FROM loc) GROUP BY ALL
"""

_FEED_IDS = {
    "green_trips": "SELECT PULocationID AS pu, DOLocationID AS dro FROM green_trips",
    "yellow_trips": "SELECT PULocationID AS pu, DOLocationID AS dro FROM yellow_trips",
    "fhv_trips": "SELECT TRY_CAST(trunc(PUlocationID) AS INTEGER) AS pu, "
                 "TRY_CAST(trunc(DOlocationID) AS INTEGER) AS dro FROM fhv_trips",
    "fhvhv_trips": "SELECT PULocationID AS pu, DOLocationID AS dro FROM fhvhv_trips",
    "trips_fact": "SELECT pickup_location_id AS pu, dropoff_location_id AS dro FROM fact",
}

# Location ids used by a feed or the fact that location_dim lacks.
ORPHAN_LOCATION_IDS_SQL = STAR_CTES_SQL + " UNION ALL ".join(
    _ORPHANS.format(source=s, role=role, col=col, rows=rows)
    for s, rows in _FEED_IDS.items() for role, col in (("pickup", "pu"), ("dropoff", "dro")))

# Fact trips per pickup date outside the calendar.
OUT_OF_CALENDAR_TRIPS_SQL = STAR_CTES_SQL + (
    "SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM fact "
    "WHERE CAST(pickup_datetime AS DATE) NOT IN (SELECT date FROM dates) GROUP BY 1"
)

_TIMES = ("SELECT '{table}' AS table_name, count(*) AS rows_checked, "
          "count(*) FILTER (WHERE {do} < {pu}) AS dropoff_before_pickup, "
          "count(*) FILTER (WHERE {do} = {pu}) AS dropoff_equals_pickup "
          "FROM {table} WHERE {pu} IS NOT NULL AND {do} IS NOT NULL")

# Rows whose dropoff precedes or equals the pickup, per raw table.
IMPLAUSIBLE_TRIP_TIMES_SQL = " UNION ALL ".join([
    _TIMES.format(table="green_trips", pu="lpep_pickup_datetime", do="lpep_dropoff_datetime"),
    _TIMES.format(table="yellow_trips", pu="tpep_pickup_datetime", do="tpep_dropoff_datetime"),
    _TIMES.format(table="fhv_trips", pu="pickup_datetime", do="dropOff_datetime"),
    _TIMES.format(table="fhvhv_trips", pu="pickup_datetime", do="dropoff_datetime"),
    _TIMES.format(table="yellow_reissue", pu="tpep_pickup_datetime", do="tpep_dropoff_datetime"),
])

# Zone names shared by several ids once compared ignoring case and trailing blanks.
ZONE_NAME_COLLISIONS_SQL = """
SELECT min(Zone) AS zone, list_sort(list(DISTINCT CAST(LocationID AS INTEGER))) AS location_ids,
       list_sort(list(DISTINCT Zone)) AS spellings
FROM taxi_zone WHERE Zone IS NOT NULL GROUP BY lower(rtrim(Zone, ' '))
HAVING count(DISTINCT LocationID) > 1
"""


def _profile_columns(table: str, staging: str) -> list[str]:
    from tripyard.schemas import STAGING_DDL
    parts = []
    for ordinal, item in enumerate(STAGING_DDL[staging].split(","), start=1):
        name, dtype = item.strip().split(" ")[:2]
        if dtype == "double":
            value = f"CASE WHEN isfinite({name}) OR isinf({name}) THEN {name} END"
        else:
            value = name
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, CAST({ordinal} AS INTEGER) AS ordinal, "
                     f"'{dtype}' AS data_type, count(*) AS row_count, count(*) - count({value}) AS null_count, "
                     f"count(DISTINCT {value}) AS distinct_count FROM {table}")
    return parts


# Per raw input and column: declared type, rows, NULLs (NaN counts as NULL) and exact distinct values.
PROFILE_RAW_FEEDS_SQL = " UNION ALL ".join(
    part for table, staging in (("green_trips", "green"), ("yellow_trips", "yellow"), ("fhv_trips", "fhv"),
                                ("fhvhv_trips", "fhvhv"), ("taxi_zone", "taxi_zone"))
    for part in _profile_columns(table, staging))

# Per feed: fact trips whose values it wrote last (the latest feed holding the key).
FACT_FEED_ATTRIBUTION_SQL = (
    "WITH u AS (" + CLEANED_FEEDS_SQL + "), last AS (SELECT max(prio) AS prio FROM u "
    "GROUP BY pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id) "
    "SELECT f.feed, CAST(f.prio AS INTEGER) AS merge_order, count(l.prio) AS fact_trips "
    "FROM (VALUES ('green_trips', 1), ('yellow_trips', 2), ('fhv_trips', 3), ('fhvhv_trips', 4)) f(feed, prio) "
    "LEFT JOIN last l ON l.prio = f.prio GROUP BY f.feed, f.prio"
)
