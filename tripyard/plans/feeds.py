"""The four trip feeds: how each one maps to the fact and how it is cleaned.

A feed is a small specification rather than a loader of its own. One mapping
turns a raw feed into the fact's columns, and the ordered merge of
``tripyard.operators.merge`` does the cleaning and merging for all feeds.

How each feed fills the fact:

================  ===================  ========================  ====================
                  green, yellow        fhv                       fhvhv
================  ===================  ========================  ====================
location ids      bigint to int        float, truncated to int   bigint to int
passenger_count   copied, truncated    0                         0
trip_distance     copied               never written             trip_miles
fare_amount       copied               0                         sum of six parts
tip_amount        copied               0                         tips
total_amount      copied               0                         fare plus tips
amount filter     before dedup         none                      after dedup
duplicate kept    largest total        any (all alike)           smallest base
================  ===================  ========================  ====================

Rows with a NULL in any trip-key column are dropped first. The amount filter
keeps a positive total and a non-negative fare (a zero fare is valid); NULL
and NaN fail it. In fhvhv the first-ranked row of a trip must pass it, else
the whole trip is dropped even when another of its rows was valid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.columns import nan_as_null
from tripyard.operators.merge import MergeSource, Order
from tripyard.schemas import TRIP_KEY

# Fact measure columns and their types.
MEASURES: dict[str, str] = {
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}

METERED, FOR_HIRE, HIGH_VOLUME = "metered", "for_hire", "high_volume"


@dataclass(frozen=True)
class FeedSpec:
    """Where a feed keeps its trip key and how it is cleaned."""

    table: str
    kind: str
    pickup: str
    dropoff: str
    pickup_loc: str = "PULocationID"
    dropoff_loc: str = "DOLocationID"

    @property
    def writes(self) -> tuple[str, ...]:
        if self.kind == FOR_HIRE:
            return tuple(m for m in MEASURES if m != "trip_distance")
        return tuple(MEASURES)


GREEN = FeedSpec("green_trips", METERED, "lpep_pickup_datetime", "lpep_dropoff_datetime")
YELLOW = FeedSpec("yellow_trips", METERED, "tpep_pickup_datetime", "tpep_dropoff_datetime")
YELLOW_REISSUE = FeedSpec("yellow_reissue", METERED, "tpep_pickup_datetime", "tpep_dropoff_datetime")
FHV = FeedSpec("fhv_trips", FOR_HIRE, "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID")
FHVHV = FeedSpec("fhvhv_trips", HIGH_VOLUME, "pickup_datetime", "dropoff_datetime")

# The merge order of the fact load: a later feed overwrites an earlier one.
FACT_FEEDS = (GREEN, YELLOW, FHV, FHVHV)
FEEDS_BY_TABLE = {f.table: f for f in (GREEN, YELLOW, YELLOW_REISSUE, FHV, FHVHV)}

# Extra columns of the surviving row that reports on cleaned feeds need.
EXTRAS: dict[str, dict[str, str]] = {
    METERED: {"VendorID": "bigint", "RatecodeID": "double", "payment_type": "double",
              "congestion_surcharge": "double"},
    FOR_HIRE: {"dispatching_base_num": "string"},
    HIGH_VOLUME: {"congestion_surcharge": "double", "dispatching_base_num": "string"},
}


def key_columns(spec: FeedSpec) -> list[Column]:
    """The feed's trip key under the fact's names, ids as int."""
    return [F.expr(e) for e in key_select(spec)]


def key_select(spec: FeedSpec) -> list[str]:
    """SQL select items of the feed's trip key under the fact's names, ids truncated to int."""
    return [
        f"`{spec.pickup}` AS pickup_datetime",
        f"try_cast(`{spec.pickup_loc}` AS INT) AS pickup_location_id",
        f"`{spec.dropoff}` AS dropoff_datetime",
        f"try_cast(`{spec.dropoff_loc}` AS INT) AS dropoff_location_id",
    ]


def _not_nan(x: str) -> str:
    return f"nanvl({x}, CAST(NULL AS DOUBLE))"


def amount_ok_sql(total: str, fare: str) -> str:
    """The amount filter as SQL: positive total, non-negative fare; NULL and NaN fail."""
    return f"coalesce({_not_nan(total)} > 0 AND {_not_nan(fare)} >= 0, false)"


def amount_ok(total: Column, fare: Column) -> Column:
    """The amount filter: positive total, non-negative fare; NULL and NaN fail."""
    return F.coalesce((nan_as_null(total) > 0) & (nan_as_null(fare) >= 0), F.lit(False))


def mapped_select(spec: FeedSpec) -> list[str]:
    """SQL select items turning raw feed rows into the fact's terms.

    Key, measures, ranking helpers and extras, plus ``_keyed`` (no NULL key
    column) and ``_amount_ok`` (row passes the amount filter), so counting,
    merging and quarantining share one mapping.
    """
    cols: dict[str, str] = {
        "pickup_datetime": f"`{spec.pickup}`",
        "pickup_location_id": f"try_cast(`{spec.pickup_loc}` AS INT)",
        "dropoff_datetime": f"`{spec.dropoff}`",
        "dropoff_location_id": f"try_cast(`{spec.dropoff_loc}` AS INT)",
    }
    if spec.kind == METERED:
        cols.update({
            "_pax_raw": "passenger_count",
            "passenger_count": "try_cast(passenger_count AS INT)",
            "trip_distance": "trip_distance",
            "fare_amount": "fare_amount",
            "tip_amount": "tip_amount",
            "total_amount": "total_amount",
            "VendorID": "CAST(VendorID AS BIGINT)",
            "RatecodeID": "CAST(RatecodeID AS DOUBLE)",
            "payment_type": "CAST(payment_type AS DOUBLE)",
            "congestion_surcharge": "CAST(congestion_surcharge AS DOUBLE)",
        })
    elif spec.kind == FOR_HIRE:
        cols.update({
            "passenger_count": "0",
            "trip_distance": "CAST(NULL AS DOUBLE)",
            "fare_amount": "0D",
            "tip_amount": "0D",
            "total_amount": "0D",
            "dispatching_base_num": "dispatching_base_num",
        })
    else:
        fare = _not_nan("base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee")
        cols.update({
            "passenger_count": "0",
            "trip_distance": "trip_miles",
            "fare_amount": fare,
            "tip_amount": "tips",
            "total_amount": _not_nan(f"{fare} + tips"),
            "congestion_surcharge": "congestion_surcharge",
            "dispatching_base_num": "dispatching_base_num",
            "_base_key": "lower(rtrim(dispatching_base_num))",
        })
    keyed = " AND ".join(f"{cols[k]} IS NOT NULL" for k in TRIP_KEY)
    ok = amount_ok_sql(cols["total_amount"], cols["fare_amount"])
    return [f"{e} AS `{n}`" for n, e in cols.items()] + [f"({keyed}) AS _keyed", f"{ok} AS _amount_ok"]


def map_feed(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Raw feed rows in the fact's terms (see ``mapped_select``), as one projection over the scan."""
    return raw.selectExpr(*mapped_select(spec))


def ranking(spec: FeedSpec) -> tuple[Order, ...]:
    """Order of a trip's rows; the first one is kept."""
    if spec.kind == METERED:
        return (Order("total_amount", descending=True), Order("fare_amount", descending=True),
                Order("tip_amount", descending=True), Order("trip_distance", descending=True),
                Order("_pax_raw", descending=True))
    if spec.kind == HIGH_VOLUME:
        return (Order("_base_key", nulls_first=True, dtype="string"), Order("total_amount", descending=True),
                Order("fare_amount", descending=True), Order("tip_amount", descending=True),
                Order("trip_distance", descending=True))
    return ()


def candidate_filter(spec: FeedSpec) -> str:
    """SQL filter on mapped rows: the rows that take part in the per-trip ranking."""
    return "_keyed AND _amount_ok" if spec.kind == METERED else "_keyed"


def candidate_rows(spec: FeedSpec, mapped: DataFrame) -> DataFrame:
    """Rows that take part in the per-trip ranking."""
    return mapped.where(candidate_filter(spec))


def accept_rule(spec: FeedSpec) -> str | None:
    """SQL test applied to a trip's first-ranked row (written with ``{row}``), or None."""
    if spec.kind == HIGH_VOLUME:
        return amount_ok_sql("{row}.total_amount", "{row}.fare_amount")
    return None


def merge_source(spec: FeedSpec, raw: DataFrame, name: str | None = None,
                 extras: bool = False) -> MergeSource:
    """The feed as an input of the ordered merge: mapping, filter, ranking and acceptance."""
    payload = tuple(MEASURES) + (tuple(EXTRAS[spec.kind]) if extras else ())
    return MergeSource(
        name=name or spec.table,
        rows=raw,
        select=tuple(mapped_select(spec)),
        where=candidate_filter(spec),
        writes=spec.writes + (tuple(EXTRAS[spec.kind]) if extras else ()),
        order=ranking(spec),
        accept=accept_rule(spec),
        payload=payload,
    )
