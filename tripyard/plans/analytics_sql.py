"""Reference SQL (DuckDB dialect) for the fact analyses."""

from tripyard.plans.marts_sql import STAR_CTES_SQL
from tripyard.plans.star_sql import FHVHV_CLEAN_SQL, LOCATION_DIM_SQL, TRIPS_FACT_SQL, YELLOW_CLEAN_SQL

# Trips per pickup hour and pickup borough.
HOURLY_PICKUPS_BY_BOROUGH_SQL = STAR_CTES_SQL + (
    "SELECT date_trunc('hour', f.pickup_datetime) AS pickup_hour, min(l.borough) AS borough, "
    "count(*) AS trips FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id "
    "GROUP BY date_trunc('hour', f.pickup_datetime), lower(rtrim(l.borough, ' '))"
)

# Trips, fare and mean distance per location id pair.
ZONE_PAIR_TRIP_COUNTS_SQL = STAR_CTES_SQL + (
    "SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(fare_amount) AS total_fare, "
    "avg(trip_distance) AS avg_trip_distance FROM fact GROUP BY ALL"
)

# Twenty busiest location id pairs.
TOP_ZONE_PAIRS_SQL = STAR_CTES_SQL + (
    "SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS INTEGER) "
    "AS rank, pickup_location_id, dropoff_location_id, trips FROM ("
    "SELECT pickup_location_id, dropoff_location_id, count(*) AS trips FROM fact GROUP BY ALL) p "
    "ORDER BY trips DESC, pickup_location_id, dropoff_location_id LIMIT 20"
)

# Trips per weekday over the calendar and mean per calendar day.
WEEKDAY_TRIP_PROFILE_SQL = STAR_CTES_SQL + (
    "SELECT weekday, CAST(count(*) AS INTEGER) AS days, CAST(sum(n) AS BIGINT) AS trips, "
    "sum(n) / count(*) AS avg_trips_per_day FROM ("
    "SELECT d.date, d.weekday, count(f.trip_id) AS n FROM dates d "
    "LEFT JOIN fact f ON d.date = CAST(f.pickup_datetime AS DATE) GROUP BY d.date, d.weekday) x GROUP BY weekday"
)

# Daily trips, fare and tips per pickup borough.
DAILY_FARE_BY_BOROUGH_SQL = STAR_CTES_SQL + (
    "SELECT CAST(f.pickup_datetime AS DATE) AS pickup_date, min(l.borough) AS borough, count(*) AS trips, "
    "sum(f.fare_amount) AS total_fare, sum(f.tip_amount) AS total_tip "
    "FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id "
    "GROUP BY CAST(f.pickup_datetime AS DATE), lower(rtrim(l.borough, ' '))"
)

# Fare per mile per pickup borough over trips with a positive distance.
FARE_PER_MILE_BY_BOROUGH_SQL = STAR_CTES_SQL + (
    "SELECT min(l.borough) AS borough, count(*) AS trips, sum(f.trip_distance) AS total_miles, "
    "sum(f.fare_amount) / sum(f.trip_distance) AS fare_per_mile "
    "FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id WHERE f.trip_distance > 0 "
    "GROUP BY lower(rtrim(l.borough, ' '))"
)

# Mean and longest duration per pickup borough, dropoff not before pickup.
AVG_TRIP_DURATION_BY_BOROUGH_SQL = STAR_CTES_SQL + (
    "SELECT min(l.borough) AS borough, count(*) AS trips, "
    "avg(date_diff('microsecond', f.pickup_datetime, f.dropoff_datetime) / 60000000.0) AS avg_minutes, "
    "max(date_diff('microsecond', f.pickup_datetime, f.dropoff_datetime) / 60000000.0) AS max_minutes "
    "FROM fact f LEFT JOIN loc l ON f.pickup_location_id = l.location_id "
    "WHERE f.dropoff_datetime >= f.pickup_datetime GROUP BY lower(rtrim(l.borough, ' '))"
)

# Daily trips starting or ending at an airport service zone.
AIRPORT_TRIP_TOTALS_SQL = STAR_CTES_SQL + (
    ", air AS (SELECT DISTINCT location_id FROM loc WHERE upper(trim(service_zone)) = 'AIRPORTS') "
    "SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) FILTER (WHERE pu) AS airport_pickups, "
    "count(*) FILTER (WHERE dr) AS airport_dropoffs, count(*) AS airport_trips FROM ("
    "SELECT f.pickup_datetime, f.pickup_location_id IN (SELECT location_id FROM air) AS pu, "
    "f.dropoff_location_id IN (SELECT location_id FROM air) AS dr FROM fact f) x "
    "WHERE pu OR dr GROUP BY ALL"
)

# Trips under way counted at every pickup and every midnight, the largest count of each day kept.
PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH fact AS ({TRIPS_FACT_SQL}), dim AS ({LOCATION_DIM_SQL}),
t AS (SELECT lower(rtrim(borough)) AS b, pickup_datetime AS s, dropoff_datetime AS e
      FROM fact LEFT JOIN dim ON location_id = pickup_location_id WHERE dropoff_datetime > pickup_datetime),
moments AS (SELECT b, s AS m FROM t
            UNION SELECT b, unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM t),
counted AS (SELECT moments.b, m, count(*) AS n FROM moments JOIN t ON t.b = moments.b AND s <= m AND e > m GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY b, CAST(m AS DATE) ORDER BY n DESC, m) AS rn FROM counted)
SELECT CAST(m AS DATE) AS day, (SELECT min(borough) FROM dim WHERE lower(rtrim(borough)) = b) AS borough,
       n AS peak_trips, m AS peak_at
FROM ranked WHERE rn = 1
"""

# Every pair of a medallion and a high-volume trip within five minutes of each other.
DOUBLE_RECORDED_TRIPS_SQL = f"""
WITH y AS ({YELLOW_CLEAN_SQL}), h AS ({FHVHV_CLEAN_SQL}),
pairs AS (
  SELECT y.pickup_datetime, y.pickup_location_id, y.dropoff_datetime, y.dropoff_location_id,
         h.pickup_datetime AS hp, h.dropoff_datetime AS hd, h.total_amount AS ht,
         abs(epoch_us(y.pickup_datetime) - epoch_us(h.pickup_datetime)) AS dp,
         abs(epoch_us(y.dropoff_datetime) - epoch_us(h.dropoff_datetime)) AS dd
  FROM y JOIN h ON y.pickup_location_id = h.pickup_location_id AND y.dropoff_location_id = h.dropoff_location_id)
SELECT pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id, count(*) AS matches,
       first(hp ORDER BY dp + dd, hp, hd) AS other_pickup_datetime,
       first(hd ORDER BY dp + dd, hp, hd) AS other_dropoff_datetime,
       first(ht ORDER BY dp + dd, hp, hd) AS other_total_amount
FROM pairs WHERE dp <= 300000000 AND dd <= 300000000 GROUP BY ALL
"""
