"""Keyed merges: deduplication, upserts and the ordered merge of several sources.

The warehouse applies its sources one after another: each source keeps one
row per key (its best-ranked row), may then reject that row, and overwrites
the columns it writes for keys already present or inserts new keys. Done
literally, that is one shuffle to deduplicate each source and one join per
merge. Here all sources are unioned once and reduced with a single
aggregation on the key: per key and source the first row in the source's
order is a ``min`` over a struct whose leading fields encode that order, and
the last accepted source wins each column it writes. The aggregation runs
partially on the map side, so a key held by a third of all rows is collapsed
to one row per task before anything is shuffled.

The merge is written as one Spark SQL statement over the source DataFrames,
so the whole plan is parsed and analysed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort term of a source's ranking: the first row in this order wins.

    ``column`` is a column name (or SQL expression) of the source rows and
    ``dtype`` its Spark SQL type; descending terms must be numeric.
    """

    column: str
    descending: bool = False
    nulls_first: bool = False
    dtype: str = "double"


def order_fields(order: Sequence[Order]) -> list[tuple[str, str, str]]:
    """``(name, SQL expression, type)`` of struct fields whose ascending order equals ``order``.

    Each term becomes a NULL flag followed by the value; descending values are
    negated, with NaN (which Spark sorts above every number) flagged first so
    that it still comes first when descending.
    """
    fields = []
    for i, term in enumerate(order):
        e = f"({term.column})"
        fields.append((f"_o{i}n", f"{e} IS NOT NULL" if term.nulls_first else f"{e} IS NULL", "boolean"))
        if term.descending:
            fields.append((f"_o{i}nan", f"NOT coalesce(isnan({e}), false)", "boolean"))
            fields.append((f"_o{i}v", f"CASE WHEN NOT isnan({e}) THEN -{e} END", term.dtype))
        else:
            fields.append((f"_o{i}v", e, term.dtype))
    return fields


def struct_sql(fields: Sequence[tuple[str, str, str]]) -> tuple[str, str]:
    """A ``named_struct`` expression of the fields and the DDL of its type."""
    expr = "named_struct(" + ", ".join(f"'{n}', {e}" for n, e, _ in fields) + ")"
    ddl = "STRUCT<" + ", ".join(f"`{n}`: {t}" for n, _, t in fields) + ">"
    return expr, ddl


@dataclass(frozen=True)
class MergeSource:
    """One input of an ordered merge.

    ``rows`` is the source DataFrame; ``select`` (SQL select items) maps it to
    the key and payload columns, and ``where`` keeps the rows that take part.
    ``order`` ranks the rows of one key; the first one is the source's row
    for that key. ``accept`` is a SQL predicate on that row, written with
    ``{row}`` for the row struct; a key whose row fails it is left out of this
    source entirely. ``writes`` lists the payload columns the source writes;
    the others keep the value of an earlier source, or stay NULL on insert.
    With ``unique`` (an error message) the source must hold each key once;
    a repeated key fails the query while it runs, naming the key.
    """

    name: str
    rows: DataFrame
    writes: tuple[str, ...]
    order: tuple[Order, ...] = ()
    accept: str | None = None
    payload: tuple[str, ...] | None = None
    select: tuple[str, ...] | None = None
    where: str | None = None
    unique: str | None = None


@dataclass
class MergeResult:
    """The merged rows plus, per key, which sources took part."""

    frame: DataFrame
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    sources: tuple[str, ...]
    flags: dict[str, str] = field(default_factory=dict)

    def pick(self, source: str) -> Column:
        """The row a source chose for the key (a struct), when the merge kept picks."""
        return F.col(_pick_col(self.sources.index(source)))

    def rows(self) -> DataFrame:
        """Merged rows: the key columns and the merged columns."""
        return self.frame.select(*self.keys, *self.columns)


def _pick_col(i: int) -> str:
    return f"_pick{i}"


def ordered_merge(sources: Sequence[MergeSource], keys: Sequence[str],
                  columns: dict[str, str], keep_picks: bool = False) -> MergeResult:
    """Merge ``sources`` in order on ``keys``; later sources win the columns they write.

    ``columns`` maps each output column to its Spark type. The result has one
    row per key that at least one source accepted, plus a boolean flag per
    source telling whether it held the key (used by the merge audit). With
    ``keep_picks`` each source's chosen row stays available as a struct column
    (see ``MergeResult.pick``), e.g. to compare old and new values.
    """
    keys = tuple(keys)
    key_list = ", ".join(f"`{k}`" for k in keys)
    structs = []
    for src in sources:
        payload = src.payload or tuple(c for c in columns if c in src.writes)
        fields = [*order_fields(src.order), *[(c, f"`{c}`", columns[c]) for c in payload]]
        structs.append(struct_sql(fields))

    params = {}
    branches = []
    for i, src in enumerate(sources):
        params[f"src{i}"] = src.rows
        inner = f"(SELECT {', '.join(src.select)} FROM {{src{i}}})" if src.select else f"{{src{i}}}"
        picks = [structs[i][0] if j == i else f"CAST(NULL AS {structs[j][1]})" for j in range(len(sources))]
        branch = (f"SELECT {key_list}, " + ", ".join(f"{p} AS {_pick_col(j)}" for j, p in enumerate(picks))
                  + f" FROM {inner} m")
        if src.where:
            branch += f" WHERE {src.where}"
        branches.append(branch)

    flags: dict[str, str] = {}
    ok: list[str] = []
    for i, src in enumerate(sources):
        cond = f"{_pick_col(i)} IS NOT NULL"
        if src.accept is not None:
            cond += f" AND coalesce({src.accept.format(row=_pick_col(i))}, false)"
        ok.append(f"({cond})")
        flags[src.name] = f"_in_{i}"

    outputs = []
    for name, dtype in columns.items():
        cases = [f"WHEN {ok[i]} THEN CAST({_pick_col(i)}.`{name}` AS {dtype})"
                 for i in reversed(range(len(sources))) if name in sources[i].writes]
        expr = f"CASE {' '.join(cases)} ELSE CAST(NULL AS {dtype}) END" if cases else f"CAST(NULL AS {dtype})"
        outputs.append(f"{expr} AS `{name}`")
    flag_items = [f"{ok[i]} AS {flags[s.name]}" for i, s in enumerate(sources)]
    pick_items = [_pick_col(i) for i in range(len(sources))] if keep_picks else []
    mins = ", ".join(f"min({_pick_col(i)}) AS {_pick_col(i)}" for i in range(len(sources)))
    counts = "".join(f", count({_pick_col(i)}) AS _n{i}" for i, s in enumerate(sources) if s.unique)
    guards = "".join(
        f" AND (CASE WHEN _n{i} > 1 THEN raise_error(concat('{s.unique.replace(chr(39), '')}: ', "
        f"concat_ws(', ', {', '.join(f'CAST(`{k}` AS STRING)' for k in keys)}))) ELSE true END)"
        for i, s in enumerate(sources) if s.unique)
    statement = (f"SELECT {key_list}, {', '.join(outputs + flag_items + pick_items)} FROM ("
                 f"SELECT {key_list}, {mins}{counts} FROM ({' UNION ALL '.join(branches)}) u GROUP BY {key_list}"
                 f") r WHERE ({' OR '.join(ok)}){guards}")
    spark = sources[0].rows.sparkSession
    frame = spark.sql(statement, **params)
    return MergeResult(frame=frame, keys=keys, columns=tuple(columns), sources=tuple(s.name for s in sources),
                       flags=flags)


def audit_counts(result: MergeResult) -> dict[str, str]:
    """Aggregates over the merged rows: per source, the keys it held, inserted and updated."""
    aggs = {}
    for i, name in enumerate(result.sources):
        mine = result.flags[name]
        earlier = " OR ".join(result.flags[p] for p in result.sources[:i]) or "false"
        aggs |= {f"c{i}": f"count_if({mine})", f"i{i}": f"count_if({mine} AND NOT ({earlier}))",
                 f"u{i}": f"count_if({mine} AND ({earlier}))"}
    return aggs


def merge_audit(result: MergeResult, first_order: int = 1, skip: Sequence[str] = (),
                totals: DataFrame | None = None) -> DataFrame:
    """Per source: rows it held after deduplication, keys it inserted and keys it updated.

    A source inserts a key when no earlier source held it and updates it
    otherwise. ``skip`` names sources (such as the existing target) that get
    no row of their own but still count as earlier holders. ``totals`` holds the
    ``audit_counts`` in one row, when the write of the merge has already taken them.
    """
    if totals is None:
        totals = result.frame.selectExpr(*[f"{agg} AS {name}" for name, agg in audit_counts(result).items()])
    reported = [(i, n) for i, n in enumerate(result.sources) if n not in skip]
    rows = ", ".join(
        f"named_struct('feed', '{n}', 'merge_order', CAST({first_order + k} AS INT), "
        f"'clean_rows', CAST(c{i} AS BIGINT), 'inserted_rows', CAST(i{i} AS BIGINT), "
        f"'updated_rows', CAST(u{i} AS BIGINT))"
        for k, (i, n) in enumerate(reported))
    return totals.selectExpr(f"inline(array({rows}))")


def upsert_dimension(target: DataFrame | None, source: DataFrame, key: str,
                     columns: dict[str, str], repeated_key_error: str | None = None) -> MergeResult:
    """Type-1 dimension merge: source rows overwrite matching keys (NULLs included),
    new keys are inserted, and target keys missing from the source keep their row.

    The source must hold each key once: either the caller checked it, or
    ``repeated_key_error`` makes a repeated key fail the merge as it runs.
    """
    srcs = []
    if target is not None:
        srcs.append(MergeSource("target", target, writes=tuple(columns)))
    srcs.append(MergeSource("source", source, writes=tuple(columns), unique=repeated_key_error))
    return ordered_merge(srcs, [key], columns)
