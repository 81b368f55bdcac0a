"""Reference SQL (DuckDB dialect) for the five marts, over the raw tables.

Each statement rebuilds the fact and the location dimension with the
reference SQL of ``star_sql`` and then states the mart literally: join every
trip to its zone, group by name, rank. Names are grouped on
``lower(rtrim(name, ' '))`` and labelled with their smallest spelling.
"""

from tripyard.plans.star_sql import DATE_DIM_SQL, LOCATION_DIM_SQL, TRIPS_FACT_SQL

# The star schema as common table expressions: fact, loc (location_dim) and dates (date_dim).
STAR_CTES_SQL = ("WITH fact AS (" + TRIPS_FACT_SQL + "), loc AS (" + LOCATION_DIM_SQL + "), "
                 "dates AS (" + DATE_DIM_SQL + ") ")

# Trips per calendar day, 0 on empty days.
DAILY_TRIP_TOTALS_SQL = STAR_CTES_SQL + (
    "SELECT d.date, CAST(count(f.trip_id) AS INTEGER) AS total_trips "
    "FROM dates d LEFT JOIN fact f ON d.date = CAST(f.pickup_datetime AS DATE) GROUP BY d.date"
)

# Five pickup zone names with the largest total fare, ties by name.
TOP_ZONE_FARE_SQL = STAR_CTES_SQL + (
    "SELECT zone, total_fare FROM ("
    "SELECT min(l.zone) AS zone, sum(f.fare_amount) AS total_fare "
    "FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id "
    "GROUP BY lower(rtrim(l.zone, ' '))) g "
    "ORDER BY total_fare DESC NULLS LAST, zone ASC NULLS LAST LIMIT 5"
)

# Mean distance per pickup borough without NULL distances or ids 264 and 265.
AVG_TRIP_DIST_SQL = STAR_CTES_SQL + (
    "SELECT min(l.borough) AS borough, avg(f.trip_distance) AS avg_trip_distance "
    "FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id "
    "WHERE f.trip_distance IS NOT NULL AND f.pickup_location_id NOT IN (264, 265) "
    "GROUP BY lower(rtrim(l.borough, ' '))"
)

# Ten busiest pickup and ten busiest dropoff zone names.
COMMON_LOCATIONS_SQL = STAR_CTES_SQL + (
    "SELECT location_type, zone, trip_count FROM ("
    "SELECT location_type, zone, trip_count, row_number() OVER ("
    "PARTITION BY location_type ORDER BY trip_count DESC, zone ASC NULLS LAST) AS rn FROM ("
    "SELECT 'pickup' AS location_type, min(l.zone) AS zone, count(f.trip_id) AS trip_count "
    "FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id GROUP BY lower(rtrim(l.zone, ' ')) "
    "UNION ALL "
    "SELECT 'dropoff', min(l.zone), count(f.trip_id) "
    "FROM fact f LEFT JOIN loc l ON f.dropoff_location_id = l.location_id GROUP BY lower(rtrim(l.zone, ' '))"
    ") g) r WHERE rn <= 10"
)

# Total tips per positive passenger count.
TOTAL_TIP_PASSENGER_SQL = STAR_CTES_SQL + (
    "SELECT CAST(passenger_count AS INTEGER) AS passenger_count, sum(tip_amount) AS total_tip "
    "FROM fact WHERE passenger_count > 0 GROUP BY passenger_count"
)

# All five marts in one long table.
REFRESH_MARTS_SQL = (
    "SELECT 'daily_trip_totals' AS mart, strftime(date, '%Y-%m-%d') AS group_1, "
    "CAST(NULL AS VARCHAR) AS group_2, CAST(total_trips AS DOUBLE) AS value FROM (" + DAILY_TRIP_TOTALS_SQL + ") a "
    "UNION ALL SELECT 'top_zone_fare', zone, NULL, total_fare FROM (" + TOP_ZONE_FARE_SQL + ") b "
    "UNION ALL SELECT 'avg_trip_dist', borough, NULL, avg_trip_distance FROM (" + AVG_TRIP_DIST_SQL + ") c "
    "UNION ALL SELECT 'common_locations', location_type, zone, CAST(trip_count AS DOUBLE) FROM ("
    + COMMON_LOCATIONS_SQL + ") d "
    "UNION ALL SELECT 'total_tip_passenger', CAST(passenger_count AS VARCHAR), NULL, total_tip FROM ("
    + TOTAL_TIP_PASSENGER_SQL + ") e"
)
