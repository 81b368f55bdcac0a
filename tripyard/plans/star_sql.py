"""Reference SQL (DuckDB dialect) for the cleaned feeds, the trips fact and the dimensions.

Tests run these over the raw tables, registered as views under their own
names, and compare the results with the Spark jobs. They state the rules in
the most literal form — one window per feed, one merge over a union — which
is exactly the shape the Spark plans avoid for scale.
"""

# Repeatable trip id: md5 of the trip key with times as wall-clock microseconds since 1970.
TRIP_ID_SQL = (
    "md5(concat_ws('|', CAST(epoch_us(pickup_datetime) AS VARCHAR), CAST(pickup_location_id AS VARCHAR), "
    "CAST(epoch_us(dropoff_datetime) AS VARCHAR), CAST(dropoff_location_id AS VARCHAR)))"
)

# In the filters a value is not NaN when it is finite or infinite: isnan misses some NaN encodings.
_METERED_CLEAN = """
SELECT pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount,
       VendorID, RatecodeID, payment_type, congestion_surcharge
FROM (
  SELECT {pickup} AS pickup_datetime, CAST(PULocationID AS INTEGER) AS pickup_location_id,
         {dropoff} AS dropoff_datetime, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance,
         fare_amount, tip_amount, total_amount, VendorID, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
         CAST(payment_type AS DOUBLE) AS payment_type, congestion_surcharge,
         row_number() OVER (
           PARTITION BY {pickup}, PULocationID, {dropoff}, DOLocationID
           ORDER BY total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST,
                    tip_amount DESC NULLS LAST, trip_distance DESC NULLS LAST,
                    passenger_count DESC NULLS LAST) AS rn
  FROM {table}
  WHERE {pickup} IS NOT NULL AND PULocationID IS NOT NULL
    AND {dropoff} IS NOT NULL AND DOLocationID IS NOT NULL
    AND total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))
    AND fare_amount >= 0 AND (isfinite(fare_amount) OR isinf(fare_amount))
) ranked
WHERE rn = 1
"""

# Street-hail feed after cleaning: one row per trip key, largest total kept.
GREEN_CLEAN_SQL = _METERED_CLEAN.format(table="green_trips", pickup="lpep_pickup_datetime",
                                        dropoff="lpep_dropoff_datetime")

# Medallion feed after cleaning, same rules as the street-hail feed.
YELLOW_CLEAN_SQL = _METERED_CLEAN.format(table="yellow_trips", pickup="tpep_pickup_datetime",
                                         dropoff="tpep_dropoff_datetime")

# Reissued medallion file after cleaning.
YELLOW_REISSUE_CLEAN_SQL = _METERED_CLEAN.format(table="yellow_reissue", pickup="tpep_pickup_datetime",
                                                 dropoff="tpep_dropoff_datetime")

# For-hire feed after cleaning: ids truncated to int, one row per trip key, no money or distance.
FHV_CLEAN_SQL = """
SELECT DISTINCT pickup_datetime, TRY_CAST(trunc(PUlocationID) AS INTEGER) AS pickup_location_id,
       dropOff_datetime AS dropoff_datetime, TRY_CAST(trunc(DOlocationID) AS INTEGER) AS dropoff_location_id,
       0 AS passenger_count, CAST(NULL AS DOUBLE) AS trip_distance, 0.0 AS fare_amount,
       0.0 AS tip_amount, 0.0 AS total_amount
FROM fhv_trips
WHERE pickup_datetime IS NOT NULL AND TRY_CAST(trunc(PUlocationID) AS INTEGER) IS NOT NULL
  AND dropOff_datetime IS NOT NULL AND TRY_CAST(trunc(DOlocationID) AS INTEGER) IS NOT NULL
"""

# High-volume feed after cleaning: first row per trip by base, kept only when its amounts are valid.
FHVHV_CLEAN_SQL = """
SELECT pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount, congestion_surcharge
FROM (
  SELECT pickup_datetime, CAST(PULocationID AS INTEGER) AS pickup_location_id,
         dropoff_datetime, CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
         0 AS passenger_count, trip_miles AS trip_distance, f AS fare_amount, tips AS tip_amount,
         f + tips AS total_amount, congestion_surcharge,
         row_number() OVER (
           PARTITION BY pickup_datetime, PULocationID, dropoff_datetime, DOLocationID
           ORDER BY lower(rtrim(dispatching_base_num, ' ')) ASC NULLS FIRST,
                    f + tips DESC NULLS LAST, f DESC NULLS LAST, tips DESC NULLS LAST,
                    trip_miles DESC NULLS LAST) AS rn
  FROM (SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee AS f
        FROM fhvhv_trips) parts
  WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
    AND dropoff_datetime IS NOT NULL AND DOLocationID IS NOT NULL
) ranked
WHERE rn = 1 AND total_amount > 0 AND (isfinite(total_amount) OR isinf(total_amount))
  AND fare_amount >= 0 AND (isfinite(fare_amount) OR isinf(fare_amount))
"""

_FACT_SELECT = (
    "SELECT " + TRIP_ID_SQL + " AS trip_id, pickup_datetime, dropoff_datetime, passenger_count, "
    "trip_distance, pickup_location_id, dropoff_location_id, fare_amount, tip_amount, total_amount "
)

# One cleaned feed merged into an empty fact.
LOAD_GREEN_TRIPS_SQL = _FACT_SELECT + "FROM (" + GREEN_CLEAN_SQL + ") c"
LOAD_YELLOW_TRIPS_SQL = _FACT_SELECT + "FROM (" + YELLOW_CLEAN_SQL + ") c"
LOAD_FHV_TRIPS_SQL = _FACT_SELECT + "FROM (" + FHV_CLEAN_SQL + ") c"
LOAD_FHVHV_TRIPS_SQL = _FACT_SELECT + "FROM (" + FHVHV_CLEAN_SQL + ") c"

_MEASURES = "passenger_count, trip_distance, fare_amount, tip_amount, total_amount"

# The four cleaned feeds with their merge order (1 green .. 4 fhvhv).
CLEANED_FEEDS_SQL = (
    "SELECT 1 AS prio, 'green_trips' AS feed, pickup_datetime, pickup_location_id, dropoff_datetime, "
    "dropoff_location_id, " + _MEASURES + " FROM (" + GREEN_CLEAN_SQL + ") g UNION ALL "
    "SELECT 2, 'yellow_trips', pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, "
    + _MEASURES + " FROM (" + YELLOW_CLEAN_SQL + ") y UNION ALL "
    "SELECT 3, 'fhv_trips', pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, "
    + _MEASURES + " FROM (" + FHV_CLEAN_SQL + ") v UNION ALL "
    "SELECT 4, 'fhvhv_trips', pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, "
    + _MEASURES + " FROM (" + FHVHV_CLEAN_SQL + ") h"
)

# The merged fact without trip ids: last feed wins each column; fhv never writes distance.
FACT_ROWS_SQL = (
    "SELECT pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, "
    "arg_max_null(passenger_count, prio) AS passenger_count, "
    "arg_max_null(trip_distance, prio) FILTER (WHERE prio <> 3) AS trip_distance, "
    "arg_max_null(fare_amount, prio) AS fare_amount, arg_max_null(tip_amount, prio) AS tip_amount, "
    "arg_max_null(total_amount, prio) AS total_amount "
    "FROM (" + CLEANED_FEEDS_SQL + ") u "
    "GROUP BY pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id"
)

# The trips fact after merging green, yellow, fhv and fhvhv in that order.
TRIPS_FACT_SQL = _FACT_SELECT + "FROM (" + FACT_ROWS_SQL + ") f"

# Per feed: clean rows, keys it inserted and keys an earlier feed already held.
MERGE_AUDIT_SQL = (
    "WITH u AS (" + CLEANED_FEEDS_SQL + "), "
    "firsts AS (SELECT pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, "
    "min(prio) AS first_prio FROM u GROUP BY ALL) "
    "SELECT feed, CAST(prio AS INTEGER) AS merge_order, count(*) AS clean_rows, "
    "count(*) FILTER (WHERE prio = first_prio) AS inserted_rows, "
    "count(*) FILTER (WHERE prio > first_prio) AS updated_rows "
    "FROM u JOIN firsts USING (pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id) "
    "GROUP BY feed, prio"
)

# The location dimension loaded from taxi_zone into an empty table.
LOCATION_DIM_SQL = (
    "SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, "
    "service_zone FROM taxi_zone"
)

# The dimension after applying zone_revision on top of taxi_zone.
RELOAD_LOCATION_DIM_SQL = (
    "SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone "
    "FROM zone_revision UNION ALL "
    "SELECT CAST(LocationID AS INTEGER), Borough, Zone, service_zone FROM taxi_zone "
    "WHERE LocationID NOT IN (SELECT LocationID FROM zone_revision)"
)

# The default calendar: 2023-01-01 to 2023-02-01, numbered from 1.
DATE_DIM_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, CAST(d AS DATE) AS date, "
    "CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "CAST(day(d) AS INTEGER) AS day, dayname(d) AS weekday "
    "FROM range(DATE '2023-01-01', DATE '2023-02-02', INTERVAL 1 DAY) t(d)"
)

# The fact after merging the cleaned reissued medallion file into the loaded fact.
RELOAD_REISSUED_YELLOW_SQL = (
    _FACT_SELECT + "FROM (SELECT pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, "
    "arg_max_null(passenger_count, prio) AS passenger_count, arg_max_null(trip_distance, prio) AS trip_distance, "
    "arg_max_null(fare_amount, prio) AS fare_amount, arg_max_null(tip_amount, prio) AS tip_amount, "
    "arg_max_null(total_amount, prio) AS total_amount FROM ("
    "SELECT 0 AS prio, * FROM (" + FACT_ROWS_SQL + ") f UNION ALL "
    "SELECT 1, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, " + _MEASURES
    + " FROM (" + YELLOW_REISSUE_CLEAN_SQL + ") r) u GROUP BY ALL) m"
)
