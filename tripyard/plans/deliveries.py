"""Later deliveries: a schema gate before staging, files merged as they land or taken back, and marts refreshed after a reissue."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import trip_id_sql
from tripyard.operators.merge import MergeSource, ordered_merge
from tripyard.operators.quality import QualityError
from tripyard.plans import pipeline, star
from tripyard.plans.feeds import FHVHV, MEASURES, FeedSpec, merge_source
from tripyard.plans.quality_reports import schema_differences
from tripyard.schemas import TRIP_KEY
from tripyard.session import stored
from tripyard.sources.warehouse import Warehouse, repeat_on_conflict

# Trip keys of late trips that are sent to the stored trips at most; dates with more new ones are joined by a shuffle.
LATE_TRIPS = 400_000

GATE_SCHEMA = ("delivery string, feed string, missing_columns array<string>, extra_columns array<string>, "
               "mistyped_columns array<string>, accepted boolean, staged_rows bigint")


def stage_matching_deliveries(warehouse: Warehouse, raw: Mapping[str, DataFrame], deliveries: Sequence[tuple[str, str]]) -> DataFrame:
    """Stage each delivery whose columns are those declared for its feed; one report row per delivery.

    ``deliveries`` pairs a table of ``raw`` with the feed it is delivered as. An
    accepted one is staged whole in a table named after both; a refused one is
    not read, and the report lists what is missing, extra or mistyped.
    """
    report = []
    for delivery, feed in deliveries:
        rows = raw[delivery]
        found = [(status, column.lower()) for _, column, _, _, status in schema_differences(feed, rows.schema)]
        wrong = [sorted(c for s, c in found if s == status) for status in ("missing", "extra", "type_mismatch")]
        staged = 0
        if not any(wrong):
            table, seen = f"{delivery}_as_{feed}", Observation()
            warehouse.publish({table: warehouse.write_version(table, rows.observe(seen, F.count(F.lit(1)).alias("rows")))})
            staged = seen.get["rows"]
        report.append((delivery, feed, *wrong, not any(wrong), staged))
    return warehouse.spark.createDataFrame(report, GATE_SCHEMA)


def _clean_by_file(landed: DataFrame, spec: FeedSpec, arrival: str) -> DataFrame:
    """Trips that survive cleaning in each file, every file cleaned on its own: trip key, ``arrival`` and measures."""
    source = merge_source(spec, landed)
    return ordered_merge([replace(source, select=(*source.select, arrival))], [*TRIP_KEY, arrival], MEASURES).rows()


def _pickup_date() -> Column:
    return F.to_date("pickup_datetime").cast("string")


def _pickup_dates(trips: DataFrame) -> set[str]:
    return {r[0] for r in trips.select(_pickup_date()).distinct().collect()}


def _waiting(warehouse: Warehouse, tables: Mapping, rows: DataFrame, arrival: str) -> DataFrame:
    """Rows of files that are neither in the log nor taken back."""
    for name in ("landed_files", "withdrawn_files"):
        if name in tables:
            rows = rows.join(warehouse.read_entry(tables[name]).select(arrival), arrival, "left_anti")
    return rows


def _held_keys(warehouse: Warehouse, fact: Mapping, trips: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    """Trip keys of the stored fact that are among ``trips`` too, whose number per pickup date is given.

    Most dates get a few late trips only. The keys of these are sent to the stored
    trips, so that only dates with many new trips are shuffled.
    """
    late, total = set(), 0
    for date, n in sorted(counts.items(), key=lambda item: item[1]):
        total += n
        if total <= LATE_TRIPS:
            late.add(date)
    held = []
    for dates, keys in ((late, F.broadcast(trips.select(*TRIP_KEY).where(_pickup_date().isin(list(late))))),
                        (set(counts) - late, trips.select(*TRIP_KEY))):
        if dates:
            held.append(warehouse.read_entry(fact, partitions=dates).select(*TRIP_KEY).join(keys, list(TRIP_KEY), "left_semi"))
    return reduce(DataFrame.unionByName, held or [trips.select(*TRIP_KEY).limit(0)])


def merge_landed_files(warehouse: Warehouse, landed: DataFrame, spec: FeedSpec = FHVHV, arrival: str = "landed_at") -> DataFrame:
    """Merge the files of a feed that are not in the log yet into the stored fact; returns the whole log.

    Rows with the same ``arrival`` are one file. Each file is cleaned on its
    own, and a trip takes the values of the last file in which it survives. All
    waiting files are merged in one pass, with the result of merging them one
    after the other. Fact and log (``landed_files``) are published together, so a file counts in both or in neither.
    Files that :func:`withdraw_landed_files` took back are left out.
    """
    waiting = _waiting(warehouse, warehouse.tables(), landed, arrival)
    files = waiting.groupBy(arrival).agg(F.count("*").alias("raw_rows"))
    return _merge_clean_trips(warehouse, stored(_clean_by_file(waiting, spec, arrival), "landed-trips"), files, arrival)


@repeat_on_conflict
def _merge_clean_trips(warehouse: Warehouse, trips: DataFrame, files: DataFrame, arrival: str) -> DataFrame:
    """Merge cleaned trips of the given files (``arrival`` and ``raw_rows``) into the fact, without rewriting the trips it has."""
    tables = warehouse.tables()
    current, logged = tables.get("trips_fact"), tables.get("landed_files")
    trips, files = (_waiting(warehouse, tables, rows, arrival) for rows in (trips, files))

    counts = {r[0]: r[1] for r in trips.groupBy(_pickup_date()).count().collect()}
    latest = trips.groupBy(*TRIP_KEY).agg(F.max_by(F.struct(*MEASURES), arrival).alias("m"), F.min(arrival).alias(arrival))
    held = trips.select(*TRIP_KEY).limit(0) if current is None else _held_keys(warehouse, current, trips, counts)
    latest = stored(latest.join(held.withColumn("held", F.lit(True)), list(TRIP_KEY), "left")
                    .select(*TRIP_KEY, "m.*", arrival, F.coalesce("held", F.lit(False)).alias("held")), "latest-trips")

    def written(rows: DataFrame):
        rows = rows.selectExpr(f"{trip_id_sql()} AS trip_id", *star.FACT_COLUMNS[1:])
        return warehouse.write_version("trips_fact", star.with_fact_partition(rows), star.FACT_PARTITION)

    added, updates = written(latest.where("NOT held")), latest.where("held")
    sources = [MergeSource("landed", updates, writes=tuple(MEASURES))]
    if current is not None:
        # Trips that earlier files changed are kept apart in the same way, so the updates are merged into those.
        earlier = warehouse.read_changed(current, _pickup_dates(updates))
        sources.insert(0, MergeSource("target", earlier, writes=tuple(MEASURES)))
    changed = written(ordered_merge(sources, TRIP_KEY, MEASURES).rows())
    pipeline.require_clean({"trips_fact": warehouse.read_entry(added).unionByName(warehouse.read_entry(changed))})

    counted = (files.join(trips.groupBy(arrival).agg(F.count("*").alias("clean_rows")), arrival, "left")
               .join(latest.where("NOT held").groupBy(arrival).agg(F.count("*").alias("inserted_rows")), arrival, "left").na.fill(0)
               .withColumn("updated_rows", F.col("clean_rows") - F.col("inserted_rows")))
    log = warehouse.write_version("landed_files", counted if logged is None else warehouse.read_entry(logged).unionByName(counted))
    warehouse.publish({"trips_fact": warehouse.with_late_rows(current, added, changed, TRIP_KEY), "landed_files": log},
                      replaces={"trips_fact": current, "landed_files": logged, "withdrawn_files": tables.get("withdrawn_files")})
    return warehouse.read_entry(log)


@repeat_on_conflict
def withdraw_landed_files(warehouse: Warehouse, landed: DataFrame, since: dt.datetime, until: dt.datetime,
                          spec: FeedSpec = FHVHV, arrival: str = "landed_at") -> DataFrame:
    """Take the files that landed from ``since`` up to, but not including, ``until`` back out of the stored fact.

    Returns the trips that change: ``removed`` if no remaining file holds them, else
    ``restored`` to the values of the last one that does. Only pickup dates with such trips are
    written anew. Fact and log are then what merging the other files alone gives, and the
    withdrawn files are remembered (``withdrawn_files``), so that no later merge brings them back.

    The fact must hold landed files only, as :func:`merge_landed_files` leaves it: values that they
    overwrote in a fact of other feeds are in none of the files, so ``QualityError`` is raised there.
    """
    tables = warehouse.tables()
    fact, logged, earlier = tables["trips_fact"], tables["landed_files"], tables.get("withdrawn_files")
    log, stored_fact = warehouse.read_entry(logged), warehouse.read_entry(fact)
    if log.agg(F.coalesce(F.sum("inserted_rows"), F.lit(0))).first()[0] != stored_fact.count():
        raise QualityError("the fact holds trips of other feeds, so landed files can't be withdrawn from it")

    since, until = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in (since, until))
    in_period = (F.col(arrival) >= since) & (F.col(arrival) < until)
    files = landed.where(in_period).select(arrival).distinct()
    if earlier is not None:
        files = files.unionByName(warehouse.read_entry(earlier)).distinct()
    withdrawn = warehouse.write_version("withdrawn_files", files)

    # Other files matter only for the pickup dates of the withdrawn trips.
    merged = landed.join(log.select(arrival), arrival, "left_semi")
    dates = _pickup_dates(_clean_by_file(merged.where(in_period), spec, arrival))
    trips = _clean_by_file(merged.where(F.to_date(spec.pickup).cast("string").isin(dates)), spec, arrival)
    remaining = F.when(~in_period, F.col(arrival))
    touched = stored(trips.groupBy(*TRIP_KEY).agg(
        F.max_by(F.struct(*MEASURES), remaining).alias("new"), F.min(arrival).alias("first"), F.min(remaining).alias(arrival),
        F.bool_or(in_period).alias("hit")).where("hit"), "withdrawn-trips")

    old = warehouse.read_entry(fact, partitions=dates)
    same = reduce(Column.__and__, [F.col(m).eqNullSafe(F.col("new")[m]) for m in MEASURES])
    changes = stored(old.join(touched, list(TRIP_KEY)).where(F.col("new").isNull() | ~same).select(
        *TRIP_KEY, F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("change"),
        F.col("total_amount").alias("old_total_amount"), F.col("new.total_amount").alias("new_total_amount"), "new"), "withdrawn-changes")

    rewritten = _pickup_dates(changes)
    kept = warehouse.read_entry(fact, partitions=rewritten).join(changes.select(*TRIP_KEY, "change", "new"), list(TRIP_KEY), "left")
    values = [F.when(F.col("change").isNull(), F.col(m)).otherwise(F.col("new")[m]).alias(m) for m in MEASURES]
    rows = kept.where("change IS NULL OR change = 'restored'").select("trip_id", *TRIP_KEY, *values).select(*star.FACT_COLUMNS)
    entry = warehouse.write_version("trips_fact", star.with_fact_partition(rows), star.FACT_PARTITION)
    pipeline.require_clean({"trips_fact": warehouse.read_entry(entry)})
    folders = {date: folder for date, folder in fact["partitions"].items() if date not in rewritten}

    # A trip that a withdrawn file had brought first is now inserted by the first remaining file that holds it.
    moved = touched.where(F.col("first") < F.col(arrival)).groupBy(arrival).agg(F.count("*").alias("moved"))
    log = (log.where(~in_period).join(moved, arrival, "left").na.fill(0, ["moved"])
           .select(arrival, "raw_rows", "clean_rows", (F.col("inserted_rows") + F.col("moved")).alias("inserted_rows"),
                   (F.col("updated_rows") - F.col("moved")).alias("updated_rows")))
    warehouse.publish({"trips_fact": {**entry, "partitions": {**folders, **entry["partitions"]}}, "withdrawn_files": withdrawn,
                       "landed_files": warehouse.write_version("landed_files", log)},
                      replaces={"trips_fact": fact, "landed_files": logged, "withdrawn_files": earlier})
    return changes.drop("new")


def refresh_marts_weekly(warehouse: Warehouse, landed: DataFrame, spec: FeedSpec = FHVHV, arrival: str = "landed_at") -> DataFrame:
    """Merge each week's landed files (Monday to Sunday) and bring the marts up to date after each; the marts of every week.

    Each week's marts are published together with a copy under its Monday
    (``weekly_marts``). A week that has one is done, so a restart goes on where the
    last run stopped; a merge that was published is not repeated, as its files are in the log.
    """
    week_of = F.date_sub(F.to_date(arrival), F.weekday(arrival)).cast("string").alias("week")
    weeks = sorted(r[0] for r in landed.select(week_of).distinct().where("week IS NOT NULL").collect())
    done = warehouse.tables().get("weekly_marts", {"partitions": {}})["partitions"]
    if set(weeks) - set(done):
        # All files are cleaned in one pass, and each week then reads its own trips only.
        waiting = _waiting(warehouse, warehouse.tables(), landed.where(week_of <= max(set(weeks) - set(done))), arrival)
        trips = stored(_clean_by_file(waiting, spec, arrival).select("*", week_of), "landed-trips", ["week"])
        files = stored(waiting.groupBy(arrival).agg(F.count("*").alias("raw_rows")).select("*", week_of), "landed-files")
    merged = ""
    for week in weeks:
        if week not in warehouse.tables().get("weekly_marts", {"partitions": {}})["partitions"]:
            due = (F.col("week") > merged) & (F.col("week") <= week)
            _merge_clean_trips(warehouse, trips.where(due).drop("week"), files.where(due).drop("week"), arrival)
            repeat_on_conflict(pipeline.refresh_changed_marts)(warehouse, snapshot=("weekly_marts", week))
            merged = week
    done = warehouse.tables()["weekly_marts"]
    parts = [warehouse.read_entry(done, partitions={week}).select(F.lit(week).cast("date").alias("week_start"), "*")
             for week in sorted(done["partitions"])]
    return reduce(DataFrame.unionByName, parts)


def republish_after(spark: SparkSession, warehouse: Warehouse, spec: FeedSpec, delivery: DataFrame) -> DataFrame:
    """Merge a later delivery into the published fact, replace the five marts, and list every mart value that changed.

    A value is unchanged if old and new differ by no more than one part in a billion.
    """
    before = pipeline.published_marts_long(warehouse)
    pipeline.reload_feed(spark, warehouse, spec, delivery)
    pipeline.refresh_marts(spark, warehouse)
    after = pipeline.published_marts_long(warehouse)
    both = (before.withColumn("new", F.lit(False)).unionByName(after.withColumn("new", F.lit(True)))
            .groupBy("mart", "group_1", "group_2")
            .agg(F.max(F.when(~F.col("new"), F.col("value"))).alias("old_value"),
                 F.max(F.when(F.col("new"), F.col("value"))).alias("new_value"), F.count("*").alias("_sides")))
    same = F.coalesce(F.abs(F.col("new_value") - F.col("old_value")) <= 1e-9 * F.greatest(F.abs("old_value"), F.abs("new_value")),
                      F.col("old_value").isNull() & F.col("new_value").isNull())
    return both.where((F.col("_sides") < 2) | ~same).drop("_sides")
