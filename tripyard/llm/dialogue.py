"""Repair of conversations whose turns are lost, empty, repeated, cut short or in the wrong order of roles.

A good conversation is a system turn, if any, and then user and assistant turns
in alternation. Every conversation is turned into one by the cheapest edits of
its turns. Among equally cheap ones, those whose initials come first in ASCII
order win, so that the result never depends on how the work was split.

Only one letter per turn is gathered for each conversation; the texts stay spread
over the cluster, also those of a single very long conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import stored

# What an edit costs. A turn that is cut short costs more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
# Which role's turn comes next: at the start, after the system's, after a user's and after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# A turn's letter tells the initial of its role (system, user, assistant or another) and its fault.
INITIALS, FAULTS = "sua", ("none", "blank", "duplicate", "truncated")

PLAN_TYPE = "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,steps:array<string>>"
PLAN_ARROW = pa.struct([(c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
                       + [("audit", pa.string()), ("steps", pa.list_(pa.string()))])


class Audits:
    """Strings of edit initials as nodes that share their prefixes; equal strings are one node.

    Each node knows its parent and one farther ancestor, so far up that any
    ancestor is a logarithmic number of steps away, and the rolling hash of its
    string. A node with the hash of a new one is the same only if its last
    letter and its parent are, so a collision joins nothing.
    """

    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.parent, self.far, self.depth, self.letter, self.hash = [0], [0], [0], [""], [0]
        self.known: dict[int, list[int]] = {}

    def add(self, node: int, letter: str) -> int:
        hashed = (self.hash[node] * self.BASE + ord(letter)) % self.MODULUS
        same = self.known.setdefault(hashed, [])
        for other in same:
            if self.parent[other] == node and self.letter[other] == letter:
                return other
        far = self.far[node]
        equal_steps = self.depth[node] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
        same.append(len(self.parent))
        self.parent.append(node)
        self.far.append(self.far[far] if equal_steps else node)
        self.depth.append(self.depth[node] + 1)
        self.letter.append(letter)
        self.hash.append(hashed)
        return same[-1]

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``: their longest common prefix is searched, and the next letters decide."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if x == y:
            return self.depth[a] < self.depth[b]
        while self.parent[x] != self.parent[y]:
            x, y = (self.far[x], self.far[y]) if self.far[x] != self.far[y] else (self.parent[x], self.parent[y])
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(out))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Keep, Rerole, Delete, Insert) of a conversation, given its turns' letters."""
    audits = Audits()
    best: dict[int, tuple[int, int]] = {START: (0, 0)}

    def offer(to: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> bool:
        held = to.get(state)
        if held and held[0] < cost:
            return False
        node = audits.add(node, letter)
        if held and held[0] == cost and not audits.before(node, held[1]):
            return False
        to[state] = cost, node
        return True

    def insert() -> None:
        waiting = list(best)
        while waiting:
            state = waiting.pop()
            cost, node = best[state]
            if offer(best, NEXT[state], cost + INSERT, node, "I"):
                waiting.append(NEXT[state])

    for turn in turns:
        insert()
        initial, fault = divmod(ord(turn) - ord("A"), len(FAULTS))
        after: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(after, state, cost + DELETE, node, "D")
            if FAULTS[fault] not in ("blank", "duplicate"):
                extra = CUT_SHORT if FAULTS[fault] == "truncated" else 0
                offer(after, NEXT[state], cost + REROLE + extra, node, "R")
                own = {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(initial)
                if own == NEXT[state] or own == SYSTEM and state == START:
                    offer(after, own, cost + KEEP + extra, node, "K")
        best = after
    insert()
    ends = [best[state] for state in (START, ASSISTANT) if state in best]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and audits.before(other, node):
            cost, node = other_cost, other
    return cost, audits.text(node)


def _steps(turns: str, audit: str) -> list[str]:
    """What each turn becomes: k kept, u or a given that role, d deleted; U and A before it stand for inserted turns."""
    state, out, inserted, at = START, [], "", 0
    for edit in audit:
        if edit == "I":
            state = NEXT[state]
            inserted += ROLES[state][0].upper()
            continue
        initial = (ord(turns[at]) - ord("A")) // len(FAULTS)
        if edit == "R":
            state = NEXT[state]
        elif edit == "K":
            state = (SYSTEM, USER, ASSISTANT)[initial]
        out.append(inserted + (ROLES[state][0] if edit == "R" else edit.lower()))
        inserted, at = "", at + 1
    if inserted:
        out.append(inserted)
    return out


def _plan(parts: Column) -> Column:
    """Faults, cost and edits of a conversation, from the letters of its turns in several parts."""
    @F.arrow_udf(PLAN_TYPE)
    def plan(conversations: pa.Array) -> pa.Array:
        out = []
        for own in conversations.to_pylist():
            turns = "".join(own)
            codes = [divmod(ord(t) - ord("A"), len(FAULTS)) for t in turns]
            initials = "".join((INITIALS + "-")[i] for i, _ in codes)
            faults = [FAULTS[f] for _, f in codes]
            cost, audit = cheapest_edits(turns)
            steps, cuts = _steps(turns, audit), [0]
            for part in own:
                cuts.append(cuts[-1] + len(part))
            cuts[-1] = len(steps)
            out.append({**{f: faults.count(f) for f in FAULTS[1:]}, "cost": cost, "audit": audit,
                        "illegal": sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1)),
                        "steps": [",".join(steps[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]})
        return pa.array(out, PLAN_ARROW)

    return plan(parts)


def repair_conversations(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of conversations.

    The first result has a row per conversation: ``conv_id``, ``gaps`` (turn
    numbers that are missing between the first and the last), how many turns are
    ``blank``, ``duplicate`` (same role and text as an earlier one) or
    ``truncated`` (no full stop, exclamation or question mark at the end), each
    counted once by its first fault, ``illegal`` (neighbours whose roles don't
    follow each other), and the ``cost`` and initials (``audit``) of the edits.
    The second has the repaired turns: ``conv_id``, ``part`` and ``place`` by
    which they are in order, ``role`` and ``text``; inserted ones have no text.

    Turns are taken by number, null first, then by role and text. A null role or
    text is a blank. Blank and duplicate turns are always deleted. Turns without
    a conversation id are one conversation. Other columns are left out.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
    # Equal turns are one row from here on, so that many copies don't meet in one task.
    rows = stored(rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
                  .withColumn("digest", F.md5(F.concat_ws(":", "role", "text"))), "turns")
    again = (rows.groupBy("conv_id", "digest").agg(F.count("*").alias("n"), F.min(F.struct("turn")).alias("first"))
             .where("n > 1").select(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest"), "first"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", 1).when(F.col("first").isNotNull() & (F.struct("turn") != F.col("first")), 2)
             .when(~last.isin(".", "!", "?"), 3).otherwise(0))
    initial = F.coalesce(*[F.when(F.col("role").startswith(c), i) for i, c in enumerate(INITIALS)], F.lit(len(INITIALS)))

    def letter(fault: Column) -> Column:
        return F.char(initial * len(FAULTS) + fault + ord("A"))

    rows = (rows.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")), "left")
            .withColumn("fault", fault)
            .withColumn("letters", F.concat(letter(F.col("fault")), F.repeat(letter(F.when(last == "", 1).otherwise(2)), (F.col("copies") - 1).cast("int"))))
            .select("conv_id", "turn", "role", "text", "letters"))

    def place(batches):
        """Number the turns of each conversation within a task, which holds them in order."""
        part, conv, at = TaskContext.get().partitionId(), object(), 0
        for batch in batches:
            places = []
            for own, letters in zip(batch.column(0).to_pylist(), batch.column(4).to_pylist(), strict=True):
                at = at if own == conv else 0
                conv = own
                places.append(at)
                at += len(letters)
            yield pa.record_batch([*batch.columns, pa.array([part] * len(places), pa.int32()), pa.array(places, pa.int64())],
                                  names=[*batch.schema.names, "part", "place"])

    order = ("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        place, f"conv_id {kind}, turn long, role string, text string, letters string, part int, place long"), "placed-turns")

    parts = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("own")).select(
        "conv_id", "part", F.array_join("own.letters", "").alias("letters"))
    plans = stored(parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "letters"))).alias("parts"))
                   .select("conv_id", "parts.part", _plan(F.col("parts.letters")).alias("plan")), "repair-plans")
    gaps = placed.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = plans.join(gaps.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "gaps", "plan.blank", "plan.duplicate", "plan.truncated", "plan.illegal", "plan.cost", "plan.audit")

    steps = (plans.select("conv_id", F.explode(F.arrays_zip("part", F.col("plan.steps").alias("steps"))).alias("s"))
             .select(F.col("conv_id").alias("_conv"), F.col("s.part").alias("part"), F.posexplode(F.split("s.steps", ",")).alias("place", "step"))
             .where("step <> 'd'"))
    joined = steps.join(placed.select("conv_id", "part", "place", "role", "text"),
                        F.col("_conv").eqNullSafe(F.col("conv_id")) & (steps["part"] == placed["part"]) & (steps["place"] == placed["place"]), "left")
    made = F.transform(F.split("step", "(?<=.)(?=.)"), lambda c: F.struct(
        F.when(c == "k", F.col("role")).when(F.lower(c) == "u", "user").otherwise("assistant").alias("role"),
        F.when(c.isin("U", "A"), "").otherwise(F.col("text")).alias("text"), (c != "d").alias("stays")))
    repaired = (joined.select(F.col("_conv").alias("conv_id"), steps["part"], steps["place"], F.posexplode(made).alias("nth", "t"))
                .where("t.stays").select("conv_id", "part", "place", "nth", "t.role", "t.text"))
    return report, repaired


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, its turns as ``role:text`` on lines of their own; reads one turn at a time."""
    def hashes(batches):
        conv, digest = None, None

        def result() -> pa.RecordBatch:
            return pa.record_batch([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for own, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 4, 5)), strict=True):
                if digest is None or own != conv:
                    if digest:
                        yield result()
                    conv, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield result()

    order = ("conv_id", "part", "place", "nth")
    return repaired.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(
        hashes, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
