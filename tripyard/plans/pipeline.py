"""The warehouse pipeline: stage the raw inputs, load the star schema, refresh the marts.

Every stage writes new table versions first, checks them, and only then
publishes them together (see ``tripyard.sources.warehouse``). A failed check
raises before anything is published, so readers keep seeing the previous
tables. Checks read the freshly written versions, so nothing is computed
twice.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import trip_id_sql
from tripyard.operators.joins import broadcast_if_small
from tripyard.operators.merge import MergeResult, audit_counts, merge_audit
from tripyard.operators.quality import QualityError, repeated_keys
from tripyard.plans import marts as mart_plans
from tripyard.plans import star
from tripyard.plans.feeds import FACT_FEEDS, FeedSpec, candidate_rows, map_feed
from tripyard.plans.quality_reports import quarantine_rejected_rows, schema_differences
from tripyard.schemas import FOREIGN_KEYS, MARTS, MAX_LENGTHS, PRIMARY_KEYS, TRIP_KEY, required_columns, staging_schema
from tripyard.sources.tables import read_zone_csv
from tripyard.sources.warehouse import PublishConflict, Warehouse, repeat_on_conflict

# Staging table of each raw source.
STAGING_TABLES = {
    "fhv_trips": "fhv",
    "fhvhv_trips": "fhvhv",
    "green_trips": "green",
    "yellow_trips": "yellow",
    "taxi_zone": "taxi_zone",
}

REPORT_SCHEMA = "source string, source_rows bigint, staged_rows bigint, columns array<string>, matches boolean"


log = logging.getLogger(__name__)


class SchemaError(ValueError):
    """A delivered feed does not have the columns declared for it."""


class ReconciliationError(RuntimeError):
    """A table holds a different number of rows than the step that filled it expected."""


# ---- staging --------------------------------------------------------------------

def require_declared(source: str, rows: DataFrame) -> None:
    """Refuse rows with a missing, extra or mistyped column."""
    wrong = [f"{column} ({status})" for _, column, _, _, status in schema_differences(source, rows.schema) if status != "ok"]
    if wrong:
        raise SchemaError(f"{source}: {', '.join(wrong)}")


def ingest_trip_feed(spark: SparkSession, warehouse: Warehouse, feed: DataFrame, source: str,
                     staging_table: str | None = None) -> DataFrame:
    """Stage a raw feed as it is, unless its staging table exists, and reconcile row counts.

    The feed keeps its own schema and every row, repeats and NULLs included.
    Like a write in ``ignore`` mode, an existing staging table (even an
    empty one) is left alone, so ``staged_rows`` then reports what it holds.
    When the feed is written, its rows are counted by an observation during
    that same write, so the feed is read once. A feed whose columns are not
    the declared ones is refused with ``SchemaError``.
    """
    require_declared(source, feed)
    staging_table = staging_table or STAGING_TABLES.get(source, source)
    if warehouse.exists(staging_table):
        source_rows = feed.count()
    else:
        seen = Observation(f"ingest-{staging_table}")
        warehouse.create_if_absent(staging_table, feed.observe(seen, F.count(F.lit(1)).alias("rows")))
        source_rows = seen.get["rows"]
    staged_rows = warehouse.read(staging_table).count()
    return spark.createDataFrame([(source, source_rows, staged_rows, list(feed.columns),
                                   source_rows == staged_rows)], REPORT_SCHEMA)


def zone_lookup_rows(zones: DataFrame | str, spark: SparkSession) -> DataFrame:
    """The zone lookup as declared: from a CSV path, or from rows already loaded."""
    if isinstance(zones, str):
        return read_zone_csv(spark, zones)
    require_declared("taxi_zone", zones)
    schema = staging_schema("taxi_zone")
    return zones.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_zone_lookup(spark: SparkSession, warehouse: Warehouse, zones: DataFrame | str,
                       source: str = "taxi_zone") -> DataFrame:
    """Stage the zone lookup, replacing any earlier staged copy, and reconcile its row count."""
    rows = zone_lookup_rows(zones, spark)
    source_rows = rows.count()
    warehouse.publish({"taxi_zone": warehouse.write_version("taxi_zone", rows)})
    staged_rows = warehouse.read("taxi_zone").count()
    return spark.createDataFrame([(source, source_rows, staged_rows, list(rows.columns),
                                   source_rows == staged_rows)], REPORT_SCHEMA)


def ingest_all_sources(spark: SparkSession, warehouse: Warehouse, raw: Mapping[str, DataFrame],
                       zones: DataFrame | str | None = None) -> DataFrame:
    """Stage the four feeds (ignore mode) and the zone lookup (replace); one report row each.

    The lookup is ``taxi_zone`` of ``raw`` unless given. A source that is
    missing or fails is logged, reported with ``matches`` false, and does not stop the others.
    """
    reports = []
    for source in STAGING_TABLES:
        try:
            if source == "taxi_zone":
                report = ingest_zone_lookup(spark, warehouse, raw[source] if zones is None else zones)
            else:
                report = ingest_trip_feed(spark, warehouse, raw[source], source)
        except Exception:
            log.exception("staging %s failed", source)
            report = spark.createDataFrame([(source, None, None, None, False)], REPORT_SCHEMA)
        reports.append(report)
    return reduce(DataFrame.unionByName, reports)


def require_reconciled(report: DataFrame) -> None:
    """Stop unless every source of an ingest report was staged in full."""
    failed = [r.source for r in report.where("not coalesce(matches, false)").collect()]
    if failed:
        raise ReconciliationError(f"staging failed for {failed}")


def staged_feeds(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The staged trip feeds under their raw table names."""
    return {source: warehouse.read(table) for source, table in STAGING_TABLES.items() if source != "taxi_zone"}


def create_tables(spark: SparkSession, warehouse: Warehouse, names: Sequence[str] | None = None) -> list[str]:
    """Create the declared warehouse and mart tables, empty and typed, where they do not exist yet.

    Staging tables are left to the ingest: like a write in ``ignore`` mode,
    ingest skips a staging table that already exists, even an empty one, so
    creating them up front would stage nothing. Returns the tables created.
    """
    from tripyard.schemas import TABLE_DDL, table_schema
    created = []
    for name in names or list(TABLE_DDL):
        if warehouse.create_if_absent(name, spark.createDataFrame([], table_schema(name))):
            created.append(name)
    return created


# ---- checks ---------------------------------------------------------------------

def row_checks(df: DataFrame, name: str, locations: DataFrame | None = None) -> DataFrame:
    """Missing values, overlong strings, ids that don't follow from their trip and unknown locations, all in one scan.

    Columns as in :func:`violation_counts`. The counts are taken per combination of location
    ids, so that only these few combinations meet the dimension.
    """
    counts = {("not_null", c): (f"`{c}` IS NULL", None) for c in required_columns(name)}
    counts |= {("max_length", c): (f"char_length(`{c}`) > {n}", str(n)) for c, n in MAX_LENGTHS.get(name, {}).items()}
    if name == "trips_fact":
        counts["derived_id", "trip_id"] = (f"NOT trip_id <=> {trip_id_sql()}", None)
    links = FOREIGN_KEYS.get(name, ()) if locations is not None else ()
    rows = df.groupBy(*[column for column, *_ in links]).agg(
        F.count("*").alias("_rows"), *[F.count_if(F.expr(wrong)).alias(f"_c{i}") for i, (wrong, _) in enumerate(counts.values())])
    found = [(check, column, F.coalesce(F.sum(f"_c{i}"), F.lit(0)), F.lit(limit).cast("string"))
             for i, ((check, column), (_, limit)) in enumerate(counts.items())]
    if links:
        known = broadcast_if_small(locations.select(links[0][2]).distinct())
        for i, (column, _parent, parent_key) in enumerate(links):
            rows = rows.join(known.select(F.col(parent_key).alias(f"_known{i}")), F.col(column) == F.col(f"_known{i}"), "left")
            unknown = F.when(F.col(f"_known{i}").isNull(), F.col(column))
            found.append(("known_location", column, F.coalesce(F.sum(F.when(unknown.isNotNull(), F.col("_rows"))), F.lit(0)),
                          F.concat_ws(" to ", F.array_distinct(F.array(F.min(unknown), F.max(unknown))).cast("array<string>"))))
    totals = rows.agg(*[x for i, (_, _, bad, examples) in enumerate(found) for x in (bad.alias(f"b{i}"), examples.alias(f"e{i}"))])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                 F.col(f"b{i}").cast("bigint").alias("bad_rows"), F.col(f"e{i}").alias("examples"))
        for i, (check, column, _, _) in enumerate(found)])))


def violation_counts(tables: Mapping[str, DataFrame], locations: DataFrame | None = None) -> DataFrame:
    """Every constraint check of the given warehouse or mart tables as one DataFrame.

    Rows: table_name, check_name (``unique``, ``not_null``, ``max_length``, ``derived_id``,
    ``known_location``), column_name, bad_rows and what they exceed or range over.
    A table takes one grouped count of its primary key and one more scan. The trip key
    needs no count of its own: each trip's id is checked to follow from its key, so
    a repeated key is a repeated id. All checks run as a single job.
    """
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        parts.append(repeated_keys(df, key).agg(
            F.lit(name).alias("table_name"), F.lit("unique").alias("check_name"), F.lit(", ".join(key)).alias("column_name"),
            F.count("*").alias("bad_rows"), F.lit(None).cast("string").alias("examples")))
        parts.append(row_checks(df, name, locations))
    return reduce(DataFrame.unionByName, parts)


def violations(tables: Mapping[str, DataFrame], locations: DataFrame | None = None) -> list[str]:
    """Every broken constraint of the given tables, as readable messages (one Spark job)."""
    problems = []
    for r in violation_counts(tables, locations).where(F.col("bad_rows") > 0).collect():
        if r.check_name == "unique":
            problems.append(f"{r.table_name}: key ({r.column_name}) is not unique")
        elif r.check_name == "not_null":
            problems.append(f"{r.table_name}.{r.column_name}: {r.bad_rows} NULL values in a required column")
        elif r.check_name == "max_length":
            problems.append(f"{r.table_name}.{r.column_name}: {r.bad_rows} values over {r.examples} characters")
        elif r.check_name == "derived_id":
            problems.append(f"{r.table_name}.{r.column_name}: {r.bad_rows} ids that do not follow from their trip key")
        else:
            problems.append(f"{r.table_name}.{r.column_name}: {r.bad_rows} rows with unknown location ids [{r.examples}]")
    return sorted(problems)


def require_clean(tables: Mapping[str, DataFrame], locations: DataFrame | None = None) -> None:
    problems = violations(tables, locations)
    if problems:
        raise QualityError("; ".join(problems))


# ---- the warehouse load -----------------------------------------------------------

@dataclass
class LoadResult:
    versions: dict[str, str]
    audit: DataFrame | None = None


@repeat_on_conflict
def load_warehouse(spark: SparkSession, warehouse: Warehouse, raw: Mapping[str, DataFrame],
                   zones: DataFrame, start: dt.date = star.CALENDAR_START, end: dt.date = star.CALENDAR_END,
                   feeds: Sequence[FeedSpec] = FACT_FEEDS, with_quarantine: bool = False) -> LoadResult:
    """Load the calendar, merge the zones into location_dim and the feeds into trips_fact,
    check all three and publish them together.

    Merges start from the published versions when there are any (merges never
    delete), else from empty tables. The calendar is reconciled against the
    number of days it should hold, and the location dimension against its
    earlier rows plus the ids its merge inserted. With ``with_quarantine`` every raw row the
    fact load dropped is published beside the fact as ``trips_quarantine``,
    with its feed and reason.
    """
    dates = warehouse.write_version("date_dim", star.build_date_dim(spark, start, end))
    calendar, expected_days = warehouse.read_entry(dates), (end - start).days + 1
    require_clean({"date_dim": calendar})
    if calendar.count() != expected_days:
        raise ReconciliationError(f"date_dim holds {calendar.count()} rows, expected {expected_days}")
    locations, old_locations, location_audit = merge_locations(warehouse, zones)
    sources = [(spec, raw[spec.table]) for spec in feeds]
    fact, old_fact, fact_audit = merge_into_fact(warehouse, sources, warehouse.read_entry(locations))
    versions = {"date_dim": dates, "location_dim": locations, "trips_fact": fact,
                "location_dim_audit": warehouse.write_version("location_dim_audit", location_audit),
                "trips_fact_audit": warehouse.write_version("trips_fact_audit", fact_audit)}
    if with_quarantine:
        versions["trips_quarantine"] = warehouse.write_version("trips_quarantine", quarantine_rejected_rows(sources))
    warehouse.publish(versions, replaces={"location_dim": old_locations, "trips_fact": old_fact})
    return LoadResult(versions=versions, audit=fact_audit)


def published_counts(warehouse: Warehouse, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """table_name and row_count of published tables, counted on the executors; a mapping gives each table its label."""
    labels = names if isinstance(names, Mapping) else {n: n for n in names}
    parts = [warehouse.read(n).agg(F.lit(label).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("row_count"))
             for label, n in labels.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- marts ----------------------------------------------------------------------

def refresh_marts(spark: SparkSession, warehouse: Warehouse) -> dict[str, str]:
    """Rebuild the five marts from one published version of the star schema and publish them together.

    The manifest is read once, so all five marts see the same fact even if a
    load publishes meanwhile. Nothing is replaced unless all five pass their
    checks.
    """
    tables = warehouse.tables()
    fact = warehouse.read_entry(tables["trips_fact"])
    locations = warehouse.read_entry(tables["location_dim"])
    dates = warehouse.read_entry(tables["date_dim"])
    built = mart_plans.build_marts(fact, locations, dates)
    versions = {name: warehouse.write_version(name, df) for name, df in built.items()}
    require_clean({name: warehouse.read_entry(entry) for name, entry in versions.items()})
    warehouse.publish(versions)
    return versions


def refresh_changed_marts(warehouse: Warehouse, snapshot: tuple[str, str] | None = None) -> set[str]:
    """Bring the five marts up to date by reading only the pickup dates of the fact that changed since; returns these dates.

    The sums that the marts are made of are stored per pickup date (``mart_sums``),
    with the fact's folder that each date was summed from. A date whose folder is
    still the same is not read again. ``snapshot`` names a partitioned table, and
    the value under which it also keeps the new marts, as :func:`marts_long` gives them.
    Everything is published together.
    """
    tables = warehouse.tables()
    fact, current = tables["trips_fact"], tables.get("mart_sums")
    folders, known = fact["partitions"], current["summed_from"] if current else {}
    changed = {date for date, folder in folders.items() if known.get(date) != folder}
    sums = mart_plans.daily_sums(warehouse.read_entry(fact, partitions=changed))
    entry = warehouse.write_version("mart_sums", star.with_fact_partition(sums), star.FACT_PARTITION)
    kept = {date: folder for date, folder in (current["partitions"] if current else {}).items() if date in folders and date not in changed}
    entry = {**entry, "partitions": {**kept, **entry["partitions"]}, "summed_from": folders}

    built = mart_plans.marts_from_sums(warehouse.read_entry(entry), *(warehouse.read_entry(tables[n]) for n in ("location_dim", "date_dim")))
    # The marts are small, so their jobs run side by side.
    with ThreadPoolExecutor(len(built)) as pool:
        versions = dict(zip(built, pool.map(warehouse.write_version, built.keys(), built.values()), strict=True))
    written = {name: warehouse.read_entry(version) for name, version in versions.items()}
    require_clean(written)
    replaces = {"trips_fact": fact, "mart_sums": current}
    if snapshot:
        name, value = snapshot
        replaces[name] = tables.get(name)
        rows = warehouse.write_version(name, mart_plans.marts_long(written).withColumn("_snapshot", F.lit(value)), "_snapshot")
        versions[name] = warehouse.replace_partitions(tables.get(name), rows)
    warehouse.publish({**versions, "mart_sums": entry}, replaces=replaces)
    return changed


def published_marts_long(warehouse: Warehouse) -> DataFrame:
    """All published marts in one long table (mart, group_1, group_2, value)."""
    return mart_plans.marts_long({name: warehouse.read(name) for name in MARTS})


# ---- single tables ---------------------------------------------------------------

def publish_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the tables, check what was written, replace the published ones together and return them."""
    versions = {name: warehouse.write_version(name, df) for name, df in tables.items()}
    written = {name: warehouse.read_entry(entry) for name, entry in versions.items()}
    require_clean(written)
    warehouse.publish(versions)
    return written


def _write_merged(warehouse: Warehouse, name: str, merged: MergeResult, rows: DataFrame, partition_by: str | None = None):
    """Write the ``rows`` of a merge, its flags among them; the new entry, and the merge's ``audit_counts`` in one row."""
    seen, counts = Observation(), audit_counts(merged)
    entry = warehouse.write_version(name, rows, partition_by, counts=(seen, counts), unstored=list(merged.flags.values()))
    return entry, warehouse.spark.createDataFrame([[int(seen.get.get(c) or 0) for c in counts]],
                                                  ", ".join(f"{c} bigint" for c in counts))


def merge_locations(warehouse: Warehouse, zones: DataFrame):
    """Merge a zone lookup into the published location dimension and check it.

    Returns the new (unpublished) entry, the one it was built from, and the
    rows the lookup held, inserted and updated.
    """
    current = warehouse.tables().get("location_dim")
    old = None if current is None else warehouse.read_entry(current)
    merged = star.merge_location_dim(old, zones)
    entry, totals = _write_merged(warehouse, "location_dim", merged, merged.frame)
    written, audit = warehouse.read_entry(entry), merge_audit(merged, skip=("target",), totals=totals)
    require_clean({"location_dim": written})
    expected = (0 if old is None else old.count()) + audit.first().inserted_rows
    if written.count() != expected:
        raise ReconciliationError(f"location_dim holds {written.count()} rows, expected {expected} (earlier rows plus inserted)")
    return entry, current, audit


@repeat_on_conflict
def load_locations(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Merge a zone lookup into the published location dimension and return it as published.

    The rows it held, inserted and updated are published beside it as ``location_dim_audit``.
    """
    entry, current, audit = merge_locations(warehouse, zones)
    warehouse.publish({"location_dim": entry, "location_dim_audit": warehouse.write_version("location_dim_audit", audit)},
                      replaces={"location_dim": current})
    return warehouse.read_entry(entry)


def merge_into_fact(warehouse: Warehouse, feeds: Sequence[tuple[FeedSpec, DataFrame]], locations: DataFrame | None = None):
    """Merge feeds into the published fact, rewriting and checking only the pickup dates they touch.

    The touched dates are read from the cleaned rows themselves (a distinct
    date list, one row per day), not from file names, so late or early trips
    land in their own dates. Only those date partitions of the old fact take
    part in the merge; every other partition is carried over untouched.
    Every location id must be in ``locations``, by default the published dimension; ids are
    not checked where there is none. Returns
    the new (unpublished) fact entry, the one it was built from, and the clean
    rows, inserted and updated keys per feed, counted by the tasks that write.
    """
    current = warehouse.tables().get("trips_fact")
    dates: set[str] = set()
    if current is not None:
        for spec, raw in feeds:
            rows = candidate_rows(spec, map_feed(spec, raw))
            dates |= {r[0] for r in rows.select(F.to_date("pickup_datetime").cast("string")).distinct().collect()}
    old = warehouse.read_entry(current, partitions=dates) if current is not None else None
    merged = star.fact_merge(feeds, target=old)
    rows = star.with_fact_partition(star.fact_rows(merged, keep=list(merged.flags.values())))
    entry, totals = _write_merged(warehouse, "trips_fact", merged, rows, star.FACT_PARTITION)
    if locations is None and warehouse.exists("location_dim"):
        locations = warehouse.read("location_dim")
    require_clean({"trips_fact": warehouse.read_entry(entry)}, locations=locations)
    audit = star.fact_merge_audit(merged, totals)
    return warehouse.replace_partitions(current, entry), current, audit


@repeat_on_conflict
def load_feeds(spark: SparkSession, warehouse: Warehouse, feeds: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Merge feeds into the published fact, publish the new version and return the merge audit.

    The audit (clean rows, inserted and updated keys per feed) is published
    beside the fact as ``trips_fact_audit``.
    """
    entry, current, audit = merge_into_fact(warehouse, feeds)
    warehouse.publish({"trips_fact": entry, "trips_fact_audit": warehouse.write_version("trips_fact_audit", audit)},
                      replaces={"trips_fact": current})
    return audit


def reload_feed(spark: SparkSession, warehouse: Warehouse, spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Merge a later delivery of one feed into the published fact, as :func:`load_feeds` does."""
    return load_feeds(spark, warehouse, [(spec, raw)])


def fact_snapshot_diff(before: DataFrame, spec: FeedSpec, delivery: DataFrame) -> DataFrame:
    """Trip keys a reload of ``delivery`` inserts or changes in ``before``, with old and new totals.

    One aggregation: the merge keeps the old row beside the merged one, and a
    key counts as updated when any measure differs (NULL equal to NULL).
    """
    merged = star.fact_merge([(spec, delivery)], target=before.select(*TRIP_KEY, *star.MEASURES),
                             keep_picks=True)
    old = merged.pick("target")
    existed = F.col(merged.flags["target"])
    changed = F.lit(False)
    for m in star.MEASURES:
        changed = changed | ~old[m].eqNullSafe(F.col(m))
    return (merged.frame.where(~existed | changed)
            .select(*TRIP_KEY, F.when(existed, "updated").otherwise("inserted").alias("change"),
                    F.when(existed, old["total_amount"]).alias("old_total_amount"),
                    F.col("total_amount").alias("new_total_amount")))


# ---- resumable fact load ------------------------------------------------------------

class FactLoad:
    """The fact load as restartable steps: merge and write a version, then publish it.

    A run has an id. Its written version is recorded in a marker file that is
    created only after the write committed, so a restarted run with the same
    id reuses a finished write and ignores a half-written one (a folder
    without a marker is never read). Publishing is the atomic manifest switch,
    so readers see the old fact or the finished one, never a mixture.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, run_id: str | None = None):
        self.spark = spark
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.marker = f"{warehouse.root}/_runs/{self.run_id}/trips_fact.committed"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.marker)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def finished_version(self):
        """The fact entry this run wrote and the one it replaces, or None when its write has not finished."""
        path, fs = self._fs()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _record(self, entry) -> None:
        path, fs = self._fs()
        tmp = path.suffix(f".{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, path):
            fs.delete(tmp, False)
            raise RuntimeError(f"run {self.run_id} recorded its write twice")

    def write(self, raw: Mapping[str, DataFrame], feeds: Sequence[FeedSpec] = FACT_FEEDS):
        """Merge the feeds into the published fact and write (not publish) the result."""
        done = self.finished_version()
        if done:
            return done
        entry, current, _audit = merge_into_fact(self.warehouse, [(spec, raw[spec.table]) for spec in feeds])
        self._record({"entry": entry, "replaces": current})
        return self.finished_version()

    def publish(self) -> None:
        """Publish the finished write; ``PublishConflict`` if another job has published the fact since it began."""
        done = self.finished_version()
        if done is None:
            raise RuntimeError(f"run {self.run_id} has no finished write to publish")
        if not self.warehouse.was_published("trips_fact", done["entry"]):
            self.warehouse.publish({"trips_fact": done["entry"]}, replaces={"trips_fact": done["replaces"]})

    def run(self, raw: Mapping[str, DataFrame], feeds: Sequence[FeedSpec] = FACT_FEEDS,
            until: str | None = None) -> None:
        """Run the steps in order; ``until='write'`` stops after the write (stage only).

        If another job published the fact meanwhile, the feeds are merged into that one instead.
        """
        self.write(raw, feeds)
        if until == "write":
            return
        try:
            self.publish()
        except PublishConflict:
            load_feeds(self.spark, self.warehouse, [(spec, raw[spec.table]) for spec in feeds])
