"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from tripyard.plans.star_sql import LOAD_YELLOW_TRIPS_SQL

# Staged medallion rows: the landed table itself, every row.
STREAM_STAGE_TRIP_FILES_SQL = "SELECT * FROM yellow_trips"

# The fact built micro-batch by micro-batch equals the batch load of the medallion feed.
STREAM_UPSERT_YELLOW_SQL = LOAD_YELLOW_TRIPS_SQL

# High-volume pickups per one-hour window and pickup location.
STREAM_HOURLY_ZONE_PICKUPS_SQL = """
SELECT date_trunc('hour', pickup_datetime) AS window_start, CAST(PULocationID AS INTEGER) AS pickup_location_id,
       count(*) AS trips
FROM fhvhv_trips WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY ALL
"""
