"""A folder of versioned Parquet tables with an all-or-nothing publish.

Parquet has no ``MERGE``, ``DELETE`` or transactions, and overwriting a path
that a plan is still reading destroys the data. Every write therefore goes to
a fresh version folder that no reader sees. Publishing writes one small
manifest file that names the current version of each table; readers always
resolve a table through the newest manifest. A manifest is created under a
new sequence number and never rewritten, so a publish either happens whole or
not at all, and several tables can be published together. A job that stops
half way leaves only unpublished version folders behind, which readers never
look at.

A table may be partitioned (the trips fact is, by pickup date). Its manifest
entry then lists one folder per partition value, and an incremental load
rewrites only the partitions it touches: the new entry points the touched
values at fresh folders and keeps every other folder of the old version. A few
late rows need not rewrite their partitions: :meth:`Warehouse.with_late_rows`
keeps them in folders of their own, which every read takes into account.

File-system calls go through Hadoop's ``FileSystem`` so the same code works
on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.joins import broadcast_if_small

MANIFEST_DIR = "_manifests"
VERSION_DIR = "_versions"


class PublishConflict(RuntimeError):
    """Another job published between our read of the manifest and our publish."""


def repeat_on_conflict(merge: Callable) -> Callable:
    """Run a merge again, from the tables as they are by then, each time another job publishes before it does."""
    @wraps(merge)
    def run(*args, **kwargs):
        while True:
            try:
                return merge(*args, **kwargs)
            except PublishConflict:
                continue
    return run


def _layers(part) -> dict:
    """The folders of one partition value: those that hold its rows, and the one with the latest version of changed rows, if any."""
    return part if isinstance(part, dict) else {"rows": [part], "changed": None}


class Warehouse:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._jvm = jvm

    # ---- manifest -------------------------------------------------------
    def _manifest_names(self) -> list[str]:
        path = self._Path(f"{self.root}/{MANIFEST_DIR}")
        if not self._fs.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(path)]
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def manifest(self) -> dict:
        """The newest published manifest: sequence number and table → version path."""
        names = self._manifest_names()
        if not names:
            return {"sequence": 0, "tables": {}}
        return json.loads(self._read_text(f"{self.root}/{MANIFEST_DIR}/{names[-1]}"))

    def tables(self) -> dict:
        """Published tables and the version entry each one reads from."""
        return dict(self.manifest()["tables"])

    def exists(self, name: str) -> bool:
        return name in self.manifest()["tables"]

    # ---- reading and writing -----------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The published version of a table."""
        tables = self.manifest()["tables"]
        if name not in tables:
            raise KeyError(f"table {name!r} has not been published in {self.root}")
        return self.read_entry(tables[name])

    def read_entry(self, entry, partitions=None) -> DataFrame:
        """Rows of a version entry, optionally only some partition values of a partitioned one."""
        if isinstance(entry, str):
            return self.spark.read.parquet(entry)
        from pyspark.sql.types import StructType
        schema = StructType.fromJson(json.loads(entry["schema"]))
        parts = [_layers(part) for value, part in sorted(entry["partitions"].items()) if partitions is None or value in partitions]
        if not parts:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        rows = reader.parquet(*[folder for part in parts for folder in part["rows"]])
        changed = [part for part in parts if part["changed"]]
        if not changed:
            return rows
        latest = reader.parquet(*[part["changed"] for part in changed])
        key = changed[0]["key"]
        return rows.join(broadcast_if_small(latest.select(*key)), key, "left_anti").select(*schema.names).unionByName(latest)

    def read_changed(self, entry, partitions) -> DataFrame:
        """The rows of some partition values that :meth:`with_late_rows` has stored as changed."""
        folders = {value: _layers(part)["changed"] for value, part in entry["partitions"].items() if value in partitions}
        return self.read_entry({**entry, "partitions": {value: folder for value, folder in folders.items() if folder}})

    def new_version_path(self, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{VERSION_DIR}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"

    def write_version(self, name: str, df: DataFrame, partition_by: str | None = None,
                      counts: tuple[Observation, dict[str, str]] | None = None, unstored: Sequence[str] = ()):
        """Write ``df`` as a new, unpublished version of ``name`` and return its manifest entry.

        Without ``partition_by`` the entry is the version folder. With it, the
        partition column (derived by the caller, e.g. the pickup date) is used
        only for the folder layout and left out of the stored rows. ``counts``
        names aggregates that the writing tasks take of the rows; columns that
        only they need are ``unstored``.
        """
        path = self.new_version_path(name)

        def counted(rows: DataFrame) -> DataFrame:
            if counts is not None:
                rows = rows.observe(counts[0], *[F.expr(agg).alias(alias) for alias, agg in counts[1].items()])
            return rows.drop(*unstored)

        if partition_by is None:
            counted(df).write.mode("errorifexists").parquet(path)
            return path
        rows = df.drop(partition_by, *unstored)
        # Rebalancing groups rows of one partition value into few tasks (few files per
        # folder) while adaptive execution still splits a value that is much larger than the rest.
        (counted(df.hint("rebalance", partition_by)).write.mode("errorifexists")
         .partitionBy(partition_by).parquet(path))
        prefix = f"{partition_by}="
        parts = {}
        folder = self._Path(path)
        for status in self._fs.listStatus(folder):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith(prefix):
                parts[unquote(leaf[len(prefix):])] = f"{path}/{leaf}"
        return {"partition_by": partition_by, "schema": rows.schema.json(), "partitions": parts}

    @staticmethod
    def replace_partitions(current, entry: dict) -> dict:
        """The entry ``current`` (or None) with the partitions of ``entry`` swapped in."""
        parts = dict(current["partitions"]) if isinstance(current, dict) else {}
        parts.update(entry["partitions"])
        return {**entry, "partitions": parts}

    @staticmethod
    def with_late_rows(current, added: dict, changed: dict, key: Sequence[str]) -> dict:
        """The entry ``current`` (or None) with the rows of ``added`` beside its own and those of ``changed`` in place of their old versions.

        No row of ``added`` may have a ``key`` (without NULLs) that is stored already. ``changed`` must hold every changed row of
        its partitions, those of earlier calls (:meth:`read_changed`) included.
        """
        parts = dict(current["partitions"]) if current else {}
        for value in {**added["partitions"], **changed["partitions"]}:
            part = _layers(parts[value]) if value in parts else {"rows": [], "changed": None}
            rows = [*part["rows"], *([added["partitions"][value]] if value in added["partitions"] else [])]
            latest = changed["partitions"].get(value, part["changed"])
            parts[value] = rows[0] if len(rows) == 1 and not latest else {"rows": rows, "changed": latest, "key": list(key)}
        return {**added, "partitions": parts}

    def was_published(self, name: str, entry) -> bool:
        """Whether any manifest so far named this version of a table."""
        return any(json.loads(self._read_text(f"{self.root}/{MANIFEST_DIR}/{manifest}"))["tables"].get(name) == entry
                   for manifest in reversed(self._manifest_names()))

    def publish(self, versions: dict, expected_sequence: int | None = None, replaces: dict | None = None) -> int:
        """Make the given versions current, all together; return the new sequence number.

        The manifest is written to a hidden file and renamed to its final,
        sequence-numbered name; the rename fails if another publish took that
        number, in which case nothing changes and ``PublishConflict`` is raised.
        So it is when a table of ``replaces`` no longer has the version given
        there (None: no version), the one that the new version was built from.
        """
        current = self.manifest()
        if expected_sequence is not None and current["sequence"] != expected_sequence:
            raise PublishConflict(f"manifest moved from {expected_sequence} to {current['sequence']}")
        tables = dict(current["tables"])
        for name, entry in (replaces or {}).items():
            if tables.get(name) != entry:
                raise PublishConflict(f"{name} was published by another job meanwhile")
        tables.update(versions)
        seq = current["sequence"] + 1
        body = json.dumps({"sequence": seq, "tables": tables,
                           "published_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())},
                          indent=1, sort_keys=True)
        folder = f"{self.root}/{MANIFEST_DIR}"
        self._fs.mkdirs(self._Path(folder))
        tmp = self._Path(f"{folder}/.{seq:020d}-{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{folder}/{seq:020d}.json")
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            self._fs.delete(tmp, False)
            raise PublishConflict(f"manifest {seq} was published by another job")
        return seq

    def write_and_publish(self, tables: dict[str, DataFrame]) -> dict:
        """Write each frame as a new version, then publish them all at once."""
        versions = {name: self.write_version(name, df) for name, df in tables.items()}
        self.publish(versions)
        return versions

    def write_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as ``name`` and return the published table."""
        return self.read_entry(self.write_and_publish({name: df})[name])

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        """Stage ``df`` as ``name`` unless the table exists (even empty); True when written."""
        if self.exists(name):
            return False
        self.publish({name: self.write_version(name, df)})
        return True

    def row_count(self, name: str) -> int:
        return self.read(name).count()
