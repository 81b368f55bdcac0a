"""Declared schemas and constraints of the staging, warehouse and mart tables.

The staging schemas are what the raw feeds are expected to look like; the
warehouse and mart schemas are what the loaders and marts publish. Constraints
(keys, required columns, string length limits) are enforced as queries before
publishing, because Parquet tables carry no constraints of their own.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Staging schemas of the five raw sources, as declared for the staging tables.
STAGING_DDL: dict[str, str] = {
    "green": (
        "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
        "passenger_count double, trip_distance double, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, ehail_fee int, "
        "improvement_surcharge double, total_amount double, payment_type double, trip_type double, "
        "congestion_surcharge double"
    ),
    "yellow": (
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
        "extra double, mta_tax double, tip_amount double, tolls_amount double, "
        "improvement_surcharge double, total_amount double, congestion_surcharge double, "
        "airport_fee double"
    ),
    "fhv": (
        "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
        "PUlocationID double, DOlocationID double, SR_Flag int, Affiliated_base_number string"
    ),
    "fhvhv": (
        "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
        "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, "
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID bigint, "
        "DOLocationID bigint, trip_miles double, trip_time bigint, base_passenger_fare double, "
        "tolls double, bcf double, sales_tax double, congestion_surcharge double, "
        "airport_fee double, tips double, driver_pay double, shared_request_flag string, "
        "shared_match_flag string, access_a_ride_flag string, wav_request_flag string, "
        "wav_match_flag string"
    ),
    "taxi_zone": "LocationID bigint, Borough string, Zone string, service_zone string",
}

# Which staging schema each raw table follows.
SOURCE_STAGING = {
    "green_trips": "green",
    "yellow_trips": "yellow",
    "yellow_reissue": "yellow",
    "fhv_trips": "fhv",
    "fhvhv_trips": "fhvhv",
    "taxi_zone": "taxi_zone",
    "zone_revision": "taxi_zone",
}

# Warehouse and mart schemas. NOT NULL marks a required column.
TABLE_DDL: dict[str, str] = {
    "date_dim": (
        "date_id int NOT NULL, date date NOT NULL, year int NOT NULL, month int NOT NULL, "
        "day int NOT NULL, weekday string NOT NULL"
    ),
    "location_dim": "location_id int NOT NULL, borough string, zone string, service_zone string",
    "trips_fact": (
        "trip_id string NOT NULL, pickup_datetime timestamp_ntz NOT NULL, "
        "dropoff_datetime timestamp_ntz NOT NULL, passenger_count int, trip_distance double, "
        "pickup_location_id int, dropoff_location_id int, fare_amount double, tip_amount double, "
        "total_amount double"
    ),
    "daily_trip_totals": "date date NOT NULL, total_trips int",
    "top_zone_fare": "zone string NOT NULL, total_fare double",
    "avg_trip_dist": "borough string NOT NULL, avg_trip_distance double",
    "common_locations": "location_type string NOT NULL, zone string NOT NULL, trip_count bigint",
    "total_tip_passenger": "passenger_count int NOT NULL, total_tip double",
}

# Primary keys of the warehouse and mart tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "date_dim": ("date_id",),
    "location_dim": ("location_id",),
    "trips_fact": ("trip_id",),
    "daily_trip_totals": ("date",),
    "top_zone_fare": ("zone",),
    "avg_trip_dist": ("borough",),
    "common_locations": ("location_type", "zone"),
    "total_tip_passenger": ("passenger_count",),
}

# The trip key: one fact row per value, and the merge key of every feed.
TRIP_KEY = ("pickup_datetime", "pickup_location_id", "dropoff_datetime", "dropoff_location_id")

# Declared maximum lengths, in characters, of the limited string columns.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "date_dim": {"weekday": 10},
    "location_dim": {"borough": 50, "zone": 100, "service_zone": 100},
    "top_zone_fare": {"zone": 100},
    "avg_trip_dist": {"borough": 50},
    "common_locations": {"location_type": 10, "zone": 100},
}

# Location ids the fact must find in location_dim.
FOREIGN_KEYS: dict[str, tuple[tuple[str, str, str], ...]] = {
    "trips_fact": (
        ("pickup_location_id", "location_dim", "location_id"),
        ("dropoff_location_id", "location_dim", "location_id"),
    ),
}

MARTS = ("daily_trip_totals", "top_zone_fare", "avg_trip_dist", "common_locations",
         "total_tip_passenger")


def staging_schema(name: str) -> StructType:
    """The declared staging schema of a raw source or staging table."""
    return StructType.fromDDL(STAGING_DDL[SOURCE_STAGING.get(name, name)])


def table_schema(name: str) -> StructType:
    """The declared schema of a warehouse or mart table."""
    return StructType.fromDDL(TABLE_DDL[name])


def required_columns(name: str) -> list[str]:
    """Columns declared NOT NULL in a warehouse or mart table."""
    return [f.name for f in table_schema(name).fields if not f.nullable]
