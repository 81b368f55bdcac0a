"""Data-quality reports on the raw feeds, the zone lookups and the loaded tables.

They explain what the fact load drops and why, how unique the keys are,
which location ids the dimension lacks and whether the inputs look as
declared. Every report is built from grouped aggregations and anti joins
against the small dimension; none brings rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tripyard.functions.columns import all_not_null, name_key, truncate_to_int
from tripyard.operators.joins import broadcast_if_small, repeat_rows
from tripyard.operators.merge import MergeResult, order_fields, struct_sql
from tripyard.operators.quality import key_profile, length_report, null_counts
from tripyard.plans.feeds import FOR_HIRE, METERED, FeedSpec, accept_rule, candidate_rows, map_feed, ranking
from tripyard.schemas import MAX_LENGTHS, TRIP_KEY, required_columns, staging_schema


def _count() -> F.Column:
    return F.count(F.lit(1))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- what the fact load keeps and drops ----------------------------------------

def feed_clean_counts(feeds: Sequence[tuple[FeedSpec, DataFrame]], merged: MergeResult) -> DataFrame:
    """Per feed: raw rows, rows with a full trip key, and trip keys left after cleaning.

    ``merged`` is the fact merge of the same feeds; its per-feed flags give the
    clean rows without deduplicating each feed a second time.
    """
    raw_parts = []
    for spec, raw in feeds:
        mapped = map_feed(spec, raw)
        raw_parts.append(mapped.agg(F.lit(spec.table).alias("feed"), _count().alias("raw_rows"),
                                    F.count_if("_keyed").alias("keyed_rows")))
    clean = merged.frame.agg(*[F.count_if(F.col(merged.flags[spec.table])).alias(f"c{i}")
                               for i, (spec, _) in enumerate(feeds)])
    clean_rows = clean.select(F.inline(F.array(*[
        F.struct(F.lit(spec.table).alias("feed"), F.col(f"c{i}").alias("clean_rows"))
        for i, (spec, _) in enumerate(feeds)])))
    return (_union(raw_parts).join(clean_rows, "feed")
            .select("feed", F.col("raw_rows").cast("bigint"), F.col("keyed_rows").cast("bigint"),
                    F.col("clean_rows").cast("bigint")))


QUARANTINE_COLUMNS = ["feed", "reason", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
                      "dropoff_location_id", "fare_amount", "total_amount"]


def _quarantine_shape(df: DataFrame, feed: str, reason, fare, total) -> DataFrame:
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(F.lit(feed).alias("feed"), reason.alias("reason"), "pickup_datetime", "dropoff_datetime",
                     "pickup_location_id", "dropoff_location_id", fare.cast("double").alias("fare_amount"),
                     total.cast("double").alias("total_amount"))


def quarantined_rows(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Every raw row of one feed that the fact load drops, with the reason.

    Reasons: ``null_key`` (a NULL trip-key column), ``bad_amount`` (a metered
    row failing the amount filter, or a high-volume trip's first-ranked row
    failing it) and ``duplicate`` (a row that lost the per-trip ranking).
    Rows of one trip that are identical in everything the ranking and the
    report look at are counted together first and expanded afterwards, so a
    trip repeated a million times costs one aggregated row until the end.
    """
    mapped = map_feed(spec, raw)
    has_money = spec.kind != FOR_HIRE
    fare = F.col("fare_amount") if has_money else F.lit(None)
    total = F.col("total_amount") if has_money else F.lit(None)
    passed = F.col("_keyed") & F.col("_amount_ok") if spec.kind == METERED else F.col("_keyed")
    parts = [_quarantine_shape(mapped.where(~passed), spec.table,
                               F.when(F.col("_keyed"), "bad_amount").otherwise("null_key"), fare, total)]

    rows = candidate_rows(spec, mapped)
    payload = ["fare_amount", "total_amount", "tip_amount", "trip_distance"] if has_money else []
    fields = [*order_fields(ranking(spec)), *[(c, f"`{c}`", "double") for c in payload]]
    variant = F.expr(struct_sql(fields)[0]) if fields else F.lit(0)
    groups = rows.groupBy(*TRIP_KEY, variant.alias("_v")).agg(_count().alias("_n"))
    # Few trips lose a row: only those with several rows, or whose best row is rejected, are joined to their rows.
    accept = accept_rule(spec)
    rejected = f"NOT coalesce({accept.format(row='{row}')}, false)" if accept else "false"
    best = (groups.groupBy(*TRIP_KEY).agg(F.min("_v").alias("_best"), F.sum("_n").alias("_rows"))
            .where(f"_rows > 1 OR {rejected.format(row='_best')}").drop("_rows"))
    judged = groups.join(best, list(TRIP_KEY))
    is_best = F.col("_v").eqNullSafe(F.col("_best"))
    rejected_best = is_best & F.expr(rejected.format(row="_v"))
    counted = judged.select(
        *TRIP_KEY, F.col("_v"),
        F.inline(F.array(
            F.struct(F.lit("duplicate").alias("reason"),
                     (F.col("_n") - F.when(is_best, 1).otherwise(0)).alias("_copies")),
            F.struct(F.lit("bad_amount").alias("reason"),
                     F.when(rejected_best, 1).otherwise(0).cast("bigint").alias("_copies")))))
    expanded = repeat_rows(counted.where(F.col("_copies") > 0), "_copies")
    vfare = F.col("_v")["fare_amount"] if has_money else F.lit(None)
    vtotal = F.col("_v")["total_amount"] if has_money else F.lit(None)
    parts.append(_quarantine_shape(expanded, spec.table, F.col("reason"), vfare, vtotal))
    return _union(parts)


def quarantine_rejected_rows(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Every raw trip row the fact load drops, for all feeds."""
    return _union([quarantined_rows(spec, raw) for spec, raw in feeds])


# ---- duplicates and keys -----------------------------------------------------------

def duplicate_trip_report(feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per feed: rows with a full key, distinct keys, exact repeats and keys with differing rows.

    Keys are the raw key columns as stored. Rows are compared on every
    column, NULL equal to NULL and NaN equal to NaN (as Spark groups them).
    """
    parts = []
    for spec, raw in feeds:
        key = [spec.pickup, spec.pickup_loc, spec.dropoff, spec.dropoff_loc]
        keyed = raw.where(all_not_null(*key))
        per_row = keyed.groupBy(*raw.columns).agg(_count().alias("_n"))
        per_key = per_row.groupBy(*key).agg(_count().alias("_variants"), F.sum("_n").alias("_rows"),
                                            F.sum(F.col("_n") - 1).alias("_repeats"))
        parts.append(per_key.agg(
            F.lit(spec.table).alias("feed"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("keyed_rows"),
            _count().cast("bigint").alias("distinct_keys"),
            F.coalesce(F.sum("_repeats"), F.lit(0)).cast("bigint").alias("exact_repeat_rows"),
            F.count_if(F.col("_variants") > 1).cast("bigint").alias("conflicting_keys")))
    return _union(parts)


def fact_feed_attribution(feeds: Sequence[FeedSpec], merged: MergeResult) -> DataFrame:
    """Per feed: fact trips whose values it wrote last, i.e. the latest feed in merge order holding the key.

    The fact keeps no feed column; this is its lineage, computed from the
    merge's per-feed flags in one aggregation.
    """
    counts = []
    for i, spec in enumerate(feeds):
        later = F.lit(False)
        for other in feeds[i + 1:]:
            later = later | F.col(merged.flags[other.table])
        counts.append(F.count_if(F.col(merged.flags[spec.table]) & ~later).alias(f"w{i}"))
    totals = merged.frame.agg(*counts)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(spec.table).alias("feed"), F.lit(i + 1).cast("int").alias("merge_order"),
                 F.col(f"w{i}").cast("bigint").alias("fact_trips"))
        for i, spec in enumerate(feeds)])))


def cross_feed_key_overlap(feeds: Sequence[FeedSpec], merged: MergeResult) -> DataFrame:
    """Trip keys held by both feeds of each pair, over the cleaned feeds of the fact merge."""
    pairs = [(a, b) for i, a in enumerate(feeds) for b in feeds[i + 1:]]
    counts = merged.frame.agg(*[
        F.count_if(F.col(merged.flags[a.table]) & F.col(merged.flags[b.table])).alias(f"p{k}")
        for k, (a, b) in enumerate(pairs)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a.table).alias("feed_a"), F.lit(b.table).alias("feed_b"),
                 F.col(f"p{k}").cast("bigint").alias("shared_keys"))
        for k, (a, b) in enumerate(pairs)])))


def feed_trip_key(spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """A feed's raw trip key under the fact's names (ids truncated to int)."""
    return raw.select(
        F.col(spec.pickup).alias("pickup_datetime"), truncate_to_int(spec.pickup_loc).alias("pickup_location_id"),
        F.col(spec.dropoff).alias("dropoff_datetime"),
        truncate_to_int(spec.dropoff_loc).alias("dropoff_location_id"))


def key_uniqueness_report(feeds: Sequence[tuple[FeedSpec, DataFrame]], zones: Mapping[str, DataFrame],
                          fact: DataFrame) -> DataFrame:
    """Rows, NULL keys, distinct keys and repeated keys of every input and of the fact."""
    def labelled(df: DataFrame, table: str, key_name: str, key: Sequence[str]) -> DataFrame:
        return key_profile(df, key).select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                                           "*")
    parts = [labelled(feed_trip_key(spec, raw), spec.table, "trip_key", TRIP_KEY) for spec, raw in feeds]
    parts += [labelled(df, name, "LocationID", ["LocationID"]) for name, df in zones.items()]
    parts.append(labelled(fact, "trips_fact", "trip_key", TRIP_KEY))
    parts.append(labelled(fact, "trips_fact", "trip_id", ["trip_id"]))
    return _union(parts)


def orphan_location_ids(feeds: Sequence[tuple[FeedSpec, DataFrame]], fact: DataFrame,
                        locations: DataFrame) -> DataFrame:
    """Location ids used by a feed or the fact, per role, that the dimension lacks."""
    used = _union([
        df.selectExpr(f"'{name}' AS source", "inline(array(named_struct('role', 'pickup', 'location_id', pickup_location_id), "
                      "named_struct('role', 'dropoff', 'location_id', dropoff_location_id)))")
        for name, df in [*((spec.table, feed_trip_key(spec, raw)) for spec, raw in feeds), ("trips_fact", fact)]])
    counted = used.where("location_id is not null").groupBy("source", "role", "location_id").agg(_count().alias("rows"))
    return counted.join(broadcast_if_small(locations.select("location_id")), "location_id", "left_anti").select(
        "source", "role", "location_id", "rows")


def out_of_calendar_trips(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact trips per pickup date for dates the calendar does not hold."""
    per_day = fact.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(_count().alias("trips"))
    calendar = broadcast_if_small(dates.select(F.col("date").alias("pickup_date")))
    return per_day.join(calendar, "pickup_date", "left_anti").select("pickup_date", F.col("trips").cast("bigint"))


def implausible_trip_times(tables: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Per table: rows with both times, dropoff before pickup, and dropoff equal to pickup."""
    parts = []
    for spec, raw in tables:
        pu, do = F.col(spec.pickup), F.col(spec.dropoff)
        parts.append(raw.where(pu.isNotNull() & do.isNotNull()).agg(
            F.lit(spec.table).alias("table_name"), _count().cast("bigint").alias("rows_checked"),
            F.count_if(do < pu).cast("bigint").alias("dropoff_before_pickup"),
            F.count_if(do == pu).cast("bigint").alias("dropoff_equals_pickup")))
    return _union(parts)


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names that several location ids share once compared as the marts compare them."""
    named = zones.where(F.col("Zone").isNotNull())
    return (named.groupBy(name_key("Zone").alias("_k"))
            .agg(F.min("Zone").alias("zone"),
                 F.sort_array(F.collect_set(F.col("LocationID").cast("int"))).alias("location_ids"),
                 F.sort_array(F.collect_set("Zone")).alias("spellings"))
            .where(F.size("location_ids") > 1)
            .select("zone", "location_ids", "spellings"))


# ---- raw inputs against what they should look like ------------------------------------

def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Per column: declared Spark type, rows, NULLs (NaN counts as NULL) and exact distinct values."""
    parts = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        # Each column is read and counted by value on its own, so that no row is copied and tasks send a value once.
        values = df.select(c.alias("value")).groupBy("value").agg(_count().alias("n"))
        parts.append(values.agg(
            F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).cast("int").alias("ordinal"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.count("value").cast("bigint").alias("distinct_count")))
    return _union(parts)


def profile_raw_feeds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``profile_table`` for every raw input."""
    return _union([profile_table(df, name) for name, df in tables.items()])


def schema_differences(table: str, found: StructType) -> list[tuple]:
    """(table, column, declared type, found type, status) of every declared or found column of a raw table."""
    declared = {f.name.lower(): f for f in staging_schema(table).fields}
    have, rows = {f.name.lower(): f for f in found.fields}, []
    for key in [*declared, *(k for k in have if k not in declared)]:
        want, got = declared.get(key), have.get(key)
        status = ("missing" if got is None else "extra" if want is None
                  else "ok" if got.dataType == want.dataType else "type_mismatch")
        rows.append((table, (want or got).name, want and want.dataType.simpleString(), got and got.dataType.simpleString(), status))
    return rows


def schema_conformance(spark: SparkSession, tables: Mapping[str, StructType]) -> DataFrame:
    """Each raw table's columns against its declared staging schema, names matched without case.

    Status is ``ok``, ``missing``, ``extra`` or ``type_mismatch``. Only the
    schemas are compared; no data is read.
    """
    rows = [row for table, found in tables.items() for row in schema_differences(table, found)]
    return spark.createDataFrame(rows, "table_name string, column_name string, declared_type string, "
                                       "found_type string, status string")


# ---- published tables against their constraints ------------------------------------------

def null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs in every required column of the given warehouse and mart tables."""
    return _union([null_counts(df, name, required_columns(name)) for name, df in tables.items()])


def length_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Longest value and rows over the limit for every length-limited string column."""
    return _union([length_report(df, name, MAX_LENGTHS[name]) for name, df in tables.items()
                   if name in MAX_LENGTHS])
