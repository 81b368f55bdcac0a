"""Zone names with the dates they were valid, and takings under the names of the time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.columns import name_key
from tripyard.operators.joins import broadcast_if_small
from tripyard.operators.quality import DuplicateKeyError, repeated_keys
from tripyard.plans.star import LOCATION_COLUMNS, zone_rows
from tripyard.sources.warehouse import Warehouse, repeat_on_conflict

HISTORY_COLUMNS = ["location_id", *LOCATION_COLUMNS, "valid_from", "valid_to"]


def apply_edition(history: DataFrame | None, zones: DataFrame, since: dt.date | None) -> DataFrame:
    """The history after a lookup edition takes effect on ``since`` (None: from the beginning).

    A location whose borough, zone or service zone changes ends its valid row and
    begins a new one; a new location begins one; all others keep theirs, also
    those that the edition leaves out. An edition of the same day as the valid
    row replaces it, so applying one again changes nothing.
    """
    new = zone_rows(zones)
    if history is None:
        return new.select("*", F.lit(since).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    both = (history.where("valid_to IS NULL").select(F.struct(*HISTORY_COLUMNS).alias("old"), F.col("location_id").alias("_id"))
            .join(new.select(F.struct("*").alias("new"), F.col("location_id").alias("_id")), "_id", "full_outer"))
    names = [F.struct(*[F.col(f"{side}.{c}") for c in LOCATION_COLUMNS]) for side in ("old", "new")]
    changes = F.col("old").isNull() | F.col("new").isNotNull() & ~names[0].eqNullSafe(names[1])
    old, new = F.col("old"), F.col("new")
    begins = F.lit(since).cast("date")
    ended = F.when(old.isNotNull() & ~(changes & old["valid_from"].eqNullSafe(begins)),
                   F.struct(*[old[c].alias(c) for c in HISTORY_COLUMNS[:-1]], F.when(changes, begins).alias("valid_to")))
    begun = F.when(changes, F.struct(*[new[c].alias(c) for c in HISTORY_COLUMNS[:-2]], begins.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    rows = both.select(F.explode(F.array(ended, begun)).alias("r")).where("r IS NOT NULL").select("r.*")
    return history.where("valid_to IS NOT NULL").select(*HISTORY_COLUMNS).unionByName(rows)


@repeat_on_conflict
def load_edition(warehouse: Warehouse, zones: DataFrame, since: dt.date | None) -> DataFrame:
    """Apply a lookup edition to the published history, publish the new one as ``location_history`` and return it."""
    repeated = [r.location_id for r in repeated_keys(zone_rows(zones), ["location_id"]).orderBy("location_id").take(20)]
    if repeated:
        raise DuplicateKeyError(f"zone lookup repeats location ids {repeated}; edition refused")
    current = warehouse.tables().get("location_history")
    old = None if current is None else warehouse.read_entry(current)
    entry = warehouse.write_version("location_history", apply_edition(old, zones, since))
    warehouse.publish({"location_history": entry}, replaces={"location_history": current})
    return warehouse.read_entry(entry)


def takings_by_level(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Trips, fares and tips in total and by borough, zone, day, day and borough, day and zone, from one scan of the fact.

    A trip counts under the names that were valid for its pickup location on its
    day, or under none. Names that are equal but for case and trailing blanks
    are one group, spelled the same at all levels.
    """
    per_day = fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare"), F.sum("tip_amount").alias("tip"))
    names = broadcast_if_small(history.select(
        F.col("location_id").alias("pickup_location_id"), "valid_from", "valid_to",
        *[F.min(c).over(Window.partitionBy(name_key(c))).alias(c) for c in ("borough", "zone")]))
    day = F.col("pickup_date")
    valid = (F.coalesce(day >= F.col("valid_from"), F.col("valid_from").isNull())
             & F.coalesce(day < F.col("valid_to"), F.col("valid_to").isNull()))
    named = per_day.alias("d").join(names.alias("n"), (F.col("d.pickup_location_id") == F.col("n.pickup_location_id")) & valid, "left")
    levels = {"total": [], "borough": ["borough"], "zone": ["borough", "zone"], "day": ["pickup_date"],
              "day_borough": ["pickup_date", "borough"], "day_zone": ["pickup_date", "borough", "zone"]}
    columns = ["pickup_date", "borough", "zone"]
    used = F.concat(*[F.when(F.grouping(c) == 0, "1").otherwise("0") for c in columns])
    level = F.create_map(*[F.lit(x) for name, own in levels.items() for x in ("".join("01"[c in own] for c in columns), name)])
    return (named.groupingSets(list(levels.values()), *columns)
            .agg(used.alias("_used"), F.sum("trips").cast("bigint").alias("trips"), F.sum("fare").alias("total_fare"), F.sum("tip").alias("total_tip"))
            .select(level[F.col("_used")].alias("level"), *columns, "trips", "total_fare", "total_tip"))
