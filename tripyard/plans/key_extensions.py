"""Which further columns tell apart the different records that share a trip key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.plans.feeds import FeedSpec, key_columns
from tripyard.schemas import TRIP_KEY
from tripyard.session import stored


# So many different pairs begin the search; all others are found when they matter.
FIRST_PAIRS = 200


def smallest_covers(sets: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """All minimal sets that share an element with each of ``sets``."""
    covers = {frozenset()}
    for own in sets:
        hit = {c for c in covers if c & own}
        grown = {c | {x} for c in covers - hit for x in own}
        covers = hit | {g for g in grown if not any(c <= g for c in hit)}
        covers = {c for c in covers if not any(other < c for other in covers)}
    return covers


def key_extensions(spec: FeedSpec, raw: DataFrame) -> list[frozenset[str]]:
    """Every minimal set of columns that, with the trip key, is unique over the feed's distinct records.

    Two records of one trip rule out all sets that leave out every column in which
    they differ. So each round takes the smallest sets that no pair found so far
    rules out, and looks for pairs that agree on them, for all sets at once. When
    there is none, these are all the minimal sets. Only records that share their
    trip key are looked at, and no group is compared pair by pair.
    """
    taken = {c.lower() for c in (spec.pickup, spec.dropoff, spec.pickup_loc, spec.dropoff_loc)}
    others = {f"c{i}": name for i, name in enumerate(c for c in raw.columns if c.lower() not in taken)}
    rows = raw.select(*key_columns(spec), *[F.col(f"`{name}`").alias(c) for c, name in others.items()]).dropna(subset=list(TRIP_KEY)).distinct()
    rows = stored(rows, "distinct-records")
    shared = rows.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = stored(rows.join(shared, list(TRIP_KEY), "left_semi"), "shared-keys")
    if rows.isEmpty():
        return [frozenset()]

    differing = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), c) for c in others]))
    rows = rows.withColumn("r", F.struct(*others))
    # Pairs with few differing columns rule out the most, so the search starts with those of the trips' outermost records.
    first = (rows.groupBy(*TRIP_KEY).agg(F.min("r").alias("a"), F.max("r").alias("b")).select(differing.alias("d")).distinct()
             .orderBy(F.size("d"), "d").limit(FIRST_PAIRS).collect())
    differ, agreed = {frozenset(p.d) for p in first}, set()
    while True:
        covers = smallest_covers(sorted(differ, key=lambda s: (len(s), sorted(s))))
        if not covers - agreed:
            return [frozenset(others[c].lower() for c in cover) for cover in covers]
        tried = sorted(map(sorted, covers - agreed))
        used = F.concat(*[F.when(F.grouping(c) == 0, f"{c},").otherwise("") for c in others])
        pairs = (rows.groupingSets([[*TRIP_KEY, *cover] for cover in tried], *TRIP_KEY, *others)
                 .agg(F.count(F.lit(1)).alias("n"), F.min("r").alias("a"), F.max("r").alias("b"), used.alias("used")).where("n > 1")
                 .select("used", differing.alias("d")).groupBy("used").agg(F.min(F.struct(F.size("d").alias("n"), "d"))["d"].alias("d")).collect())
        differ |= {frozenset(p.d) for p in pairs}
        failed = {frozenset(p.used.split(",")) - {""} for p in pairs}
        agreed |= {frozenset(cover) for cover in tried} - failed


def trip_key_extensions(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """One row per feed and minimal set: ``feed``, ``added_columns`` (ascending, joined by commas; empty if the key suffices)."""
    found = [(spec.table, ",".join(sorted(cover))) for spec, raw in feeds for cover in key_extensions(spec, raw)]
    return feeds[0][1].sparkSession.createDataFrame(sorted(found), "feed string, added_columns string")
