"""Reference SQL (DuckDB dialect) for the raw and cleaned feed reports."""

from tripyard.plans.star_sql import FHVHV_CLEAN_SQL, GREEN_CLEAN_SQL, YELLOW_CLEAN_SQL

# Raw high-volume records and base fares per licence and pickup date.
LICENSE_DAILY_TRIPS_SQL = """
SELECT hvfhs_license_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(base_passenger_fare) AS total_base_fare
FROM fhvhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

# Driver pay share and tips per licence over fares above 0.
DRIVER_PAY_SHARE_BY_LICENSE_SQL = """
SELECT hvfhs_license_num, count(*) AS trips, sum(base_passenger_fare) AS total_base_fare,
       sum(driver_pay) AS total_driver_pay, sum(tips) AS total_tips,
       sum(driver_pay) / sum(base_passenger_fare) AS pay_share
FROM fhvhv_trips WHERE base_passenger_fare > 0 GROUP BY hvfhs_license_num
"""

# Wait from request to pickup, in minutes, per pickup location.
PICKUP_WAIT_BY_ZONE_SQL = """
SELECT CAST(PULocationID AS INTEGER) AS pickup_location_id, count(*) AS trips,
       avg(date_diff('microsecond', request_datetime, pickup_datetime) / 60000000.0) AS avg_wait_minutes,
       max(date_diff('microsecond', request_datetime, pickup_datetime) / 60000000.0) AS max_wait_minutes,
       count(on_scene_datetime) AS scene_known
FROM fhvhv_trips
WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
  AND pickup_datetime >= request_datetime
GROUP BY PULocationID
"""

# Shared-ride requests, matches and match rate per licence.
SHARED_RIDE_MATCH_RATE_SQL = """
SELECT hvfhs_license_num, count(*) AS trips,
       count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y') AS shared_requests,
       count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y' AND upper(trim(shared_match_flag)) = 'Y')
         AS shared_matches,
       CASE WHEN count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y') > 0 THEN
         count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y' AND upper(trim(shared_match_flag)) = 'Y')
         / count(*) FILTER (WHERE upper(trim(shared_request_flag)) = 'Y') END AS match_rate
FROM fhvhv_trips GROUP BY hvfhs_license_num
"""

# Wheelchair-accessible requests and service per licence.
WAV_REQUEST_MATCH_RATE_SQL = """
SELECT hvfhs_license_num, count(*) AS trips,
       count(*) FILTER (WHERE r) AS wav_requests, count(*) FILTER (WHERE r AND m) AS wav_served,
       count(*) FILTER (WHERE NOT r AND m) AS wav_unrequested,
       CASE WHEN count(*) FILTER (WHERE r) > 0 THEN count(*) FILTER (WHERE r AND m) / count(*) FILTER (WHERE r)
       END AS served_rate
FROM (SELECT hvfhs_license_num, coalesce(upper(trim(wav_request_flag)) = 'Y', false) AS r,
             coalesce(upper(trim(wav_match_flag)) = 'Y', false) AS m FROM fhvhv_trips) f
GROUP BY hvfhs_license_num
"""

# Raw high-volume records, miles and driver pay per base and pickup date.
BASE_DAILY_TRIPS_SQL = """
SELECT dispatching_base_num, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(trip_miles) AS total_miles, sum(driver_pay) AS total_driver_pay
FROM fhvhv_trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL
"""

# Ten for-hire bases with the most raw records.
BASE_TRIP_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, base) AS INTEGER) AS rank, base, trips,
       trips / (SELECT count(*) FROM fhv_trips WHERE dispatching_base_num IS NOT NULL) AS share
FROM (SELECT upper(trim(dispatching_base_num)) AS base, count(*) AS trips FROM fhv_trips
      WHERE dispatching_base_num IS NOT NULL GROUP BY 1) b
ORDER BY trips DESC, base LIMIT 10
"""

# Per for-hire base: trips naming no affiliated base or another one.
AFFILIATED_BASE_MISMATCH_SQL = """
SELECT base, count(*) AS trips, count(*) FILTER (WHERE aff IS NULL) AS missing_affiliation,
       count(*) FILTER (WHERE aff IS NOT NULL AND aff <> base) AS other_affiliation
FROM (SELECT upper(trim(dispatching_base_num)) AS base, upper(trim(Affiliated_base_number)) AS aff
      FROM fhv_trips WHERE dispatching_base_num IS NOT NULL) f
GROUP BY base
"""

# Raw metered records and takings per feed, vendor and pickup date.
VENDOR_DAILY_TRIPS_SQL = """
SELECT feed, vendor_id, pickup_date, count(*) AS trips,
       sum(CASE WHEN isfinite(t) OR isinf(t) THEN t END) AS total_amount
FROM (SELECT 'green_trips' AS feed, VendorID AS vendor_id, CAST(lpep_pickup_datetime AS DATE) AS pickup_date,
             total_amount AS t FROM green_trips WHERE lpep_pickup_datetime IS NOT NULL
      UNION ALL
      SELECT 'yellow_trips', VendorID, CAST(tpep_pickup_datetime AS DATE), total_amount
      FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL) r
GROUP BY ALL
"""

_CLEAN_METERED = ("SELECT 'green_trips' AS feed, * FROM (" + GREEN_CLEAN_SQL + ") g UNION ALL "
                  "SELECT 'yellow_trips', * FROM (" + YELLOW_CLEAN_SQL + ") y")

# Cleaned metered trips and mean fare per feed and rate code.
RATECODE_TRIP_COUNTS_SQL = (
    "SELECT feed, TRY_CAST(trunc(RatecodeID) AS INTEGER) AS ratecode_id, count(*) AS trips, "
    "avg(fare_amount) AS avg_fare FROM (" + _CLEAN_METERED + ") c GROUP BY ALL"
)

# Cleaned metered trips, fares, tips and tip share per feed and payment type.
TIPS_BY_PAYMENT_TYPE_SQL = (
    "SELECT feed, TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type, count(*) AS trips, "
    "sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip, "
    "CASE WHEN sum(fare_amount) <> 0 THEN sum(tip_amount) / sum(fare_amount) END AS tip_share "
    "FROM (" + _CLEAN_METERED + ") c GROUP BY ALL"
)

# Congestion surcharge per pickup date and cleaned feed.
CONGESTION_SURCHARGE_BY_DAY_SQL = (
    "SELECT CAST(pickup_datetime AS DATE) AS pickup_date, feed, count(*) AS trips, "
    "sum(congestion_surcharge) AS total_surcharge, "
    "count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips FROM ("
    "SELECT 'green_trips' AS feed, pickup_datetime, congestion_surcharge FROM (" + GREEN_CLEAN_SQL + ") g "
    "UNION ALL SELECT 'yellow_trips', pickup_datetime, congestion_surcharge FROM (" + YELLOW_CLEAN_SQL + ") y "
    "UNION ALL SELECT 'fhvhv_trips', pickup_datetime, congestion_surcharge FROM (" + FHVHV_CLEAN_SQL + ") h"
    ") c GROUP BY ALL"
)

# Pickup locations with at least 2% of high-volume rows (non-null pickup id), with exact counts.
APPROX_TOP_PICKUP_ZONES_SQL = """
SELECT CAST(PULocationID AS INTEGER) AS pickup_location_id, CAST(count(*) AS DOUBLE) AS trips_estimate
FROM fhvhv_trips WHERE PULocationID IS NOT NULL GROUP BY PULocationID
HAVING count(*) >= 0.02 * (SELECT count(*) FROM fhvhv_trips WHERE PULocationID IS NOT NULL)
"""
