"""Near-duplicate documents by SimHash: fingerprints that differ in only a few bits.

The comparison is exact. Distinct fingerprints are sorted into cells by the
population counts of their three parts, and those of a cell are packed into
tiles. Two fingerprints can only be within the radius if the population
counts of their parts differ by no more than the radius in total, so only tiles
of such cells meet; numpy compares the two tiles of a pair by exclusive-or and
bit counts. A pair of tiles returns a spanning forest of its links rather than
every pair, so a large group of near copies stays linear in its size.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components, merge_labels
from tripyard.llm.text import LOWER, NOT_SPACE, chunks, free_name, words
from tripyard.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
TILE = 8192
# First bit and bits of the fingerprint's three parts.
PARTS = ((0, 21), (21, 21), (42, 22))
# The most pairs of fingerprints that numpy compares at a time.
STEP = 1 << 19


def _fingerprints(text_bytes: bytes, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprints of texts that own ``counts`` consecutive shingles each."""
    hashed = np.fromiter((xxhash.xxh64_intdigest(text_bytes[a:b], SEED)
                          for a, b in zip(start.tolist(), end.tolist(), strict=True)), np.uint64, len(start))
    out = np.zeros((len(counts), 64), dtype=bool)
    own = counts > 0
    if own.any():
        bits = np.unpackbits(hashed.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        begins = np.concatenate([[0], np.cumsum(counts)[:-1]])[own]
        out[own] = 2 * np.add.reduceat(bits, begins, axis=0, dtype=np.int64) > counts[own, None]
    return np.packbits(out, axis=1).reshape(-1).view(">u8").astype(np.uint64)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text as a long.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Each
    run of ``shingle_words`` words, joined by single blanks and repeats included,
    is hashed by XXH64; a bit is set if it is in over half of the hashes. A
    shorter text is one shingle. A text without words, or null, gives zero.
    """
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        out = []
        for chunk in chunks(texts):
            found = words(chunk, NOT_SPACE)
            length = found.end - found.start
            # The same words with one blank after each, so that every shingle is one range of bytes.
            start = np.concatenate([[0], np.cumsum(length + 1)])
            joined = np.full(start[-1], 0x20, dtype=np.uint8)
            inside = np.ones(start[-1], dtype=bool)
            inside[start[1:] - 1] = False
            source = np.zeros(len(chunk.data) + 1, dtype=np.int8)
            source[found.start] += 1
            source[found.end] -= 1
            joined[inside] = LOWER[chunk.data[np.cumsum(source[:-1], dtype=np.int8) > 0]]
            per_text = np.diff(found.offsets)
            span = np.minimum(np.repeat(per_text, per_text), shingle_words)
            first = np.flatnonzero(found.left() >= span)
            counts = np.where(per_text > 0, np.maximum(per_text - shingle_words + 1, 1), 0)
            out.append(_fingerprints(joined.tobytes(), start[first], start[first + span[first]] - 1, counts))
        return pa.array(np.concatenate(out).view(np.int64) if out else [], pa.int64())

    return fingerprint(text.cast("string"))


def _cell(fingerprint: str = "fp") -> Column:
    """The population counts of the three parts as one number, five bits each."""
    counts = [F.bit_count(F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << bits) - 1))) for first, bits in PARTS]
    return (counts[0] * 1024 + counts[1] * 32 + counts[2]).cast("int")


def _tiles(batches):
    """Pack fingerprints, which come sorted by cell, into tiles of one cell each."""
    def packed(cell: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([cell], pa.int32()), pa.array([np.concatenate(parts).tobytes()])],
                               names=["cell", "tile"])

    now, parts, size = None, [], 0
    for batch in batches:
        cells, values = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        cuts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else np.zeros(0, np.int64)
        for begin, end in zip(cuts.tolist(), [*cuts[1:].tolist(), len(cells)], strict=True) if len(cells) else ():
            for at in range(begin, end, TILE):
                piece = values[at:min(at + TILE, end)]
                if parts and (cells[begin] != now or size + len(piece) > TILE):
                    yield packed(now, parts)
                    parts, size = [], 0
                now, size = int(cells[begin]), size + len(piece)
                parts.append(piece)
    if parts:
        yield packed(now, parts)


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of two tiles are within the radius, at most one for each."""
    nodes = np.concatenate([left, right])
    label = np.arange(len(nodes))
    rows = max(1, STEP // max(len(right), 1))
    for i in range(0, len(left), rows):
        near = np.bitwise_count(left[i:i + rows, None] ^ right[None, :]) <= radius
        a, b = np.nonzero(near)
        label = merge_labels(label, a + i, b + len(left))
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (column ``fp``) within ``radius`` bits.

    The links are a forest, not every pair: what is connected through them is
    what is connected through the pairs.
    """
    ensure_checkpoint_dir(fingerprints.sparkSession)
    steps = [(x, y, z) for x, y, z in itertools.product(range(-radius, radius + 1), repeat=3)
             if abs(x) + abs(y) + abs(z) <= radius and (x, y, z) >= (0, 0, 0)]
    tiles = (fingerprints.select(_cell().alias("cell"), "fp").repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_tiles, "cell int, tile binary")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    # Neighbouring cells as offsets of the packed counts; a sum that overflows a count meets cells that hold nothing
    # or that are compared in vain, never fewer cells.
    near = F.array(*[F.lit((x << 10) + (y << 5) + z) for x, y, z in steps])
    visits = tiles.withColumn("step", F.explode(near)).select(
        (F.col("cell") + F.col("step")).alias("cell"), F.col("id").alias("from"), F.col("step"),
        F.col("tile").alias("visitor"))

    def compare(batches):
        for batch in batches:
            a, b = [], []
            for home, visitor in zip(batch.column(0), batch.column(1), strict=True):
                found = _forest(np.frombuffer(home.as_buffer(), np.uint64),
                                np.frombuffer(visitor.as_buffer(), np.uint64), radius)
                a.append(found[0])
                b.append(found[1])
            if a:
                yield pa.record_batch([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    pairs = tiles.join(visits, "cell").where("step <> 0 or `from` <= id").select("tile", "visitor")
    return pairs.mapInArrow(compare, "a long, b long").where("a <> b").distinct()


def near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fp, component, digest, first)``: each document's fingerprint and the smallest id reachable from it.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; texts without words share fingerprint zero and are linked like any
    other. There is one row per input row, repeated ones too. ``first`` marks the
    group's first document by id, null ids last, then by ``digest``, the hash of its
    text. An empty table gives no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    own = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "digest")
    prints = documents.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fp"),
                              F.xxhash64(F.col(text).cast("string")).alias("digest")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min(own).alias("low"))
    groups = connected_components(fingerprint_links(classes, radius))
    joined = classes.join(groups.withColumnRenamed("node", "fp"), "fp")
    smallest = joined.groupBy("component").agg(F.min("low").alias("smallest"))
    linked = joined.join(smallest, "component").select("fp", "smallest").checkpoint()
    alone = classes.join(linked, "fp", "left").select("fp", F.coalesce("smallest", "low").alias("low"))
    return prints.join(alone, "fp").select("doc_id", "fp", F.col("low.doc_id").alias("component"), "digest",
                                           own.eqNullSafe(F.col("low")).alias("first"))


def keep_one_of_each_group(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays, with all its columns.

    Different texts under one id, or without an id, are different documents; a
    row repeated with its id and text stays once. A null id is larger than any other.
    """
    groups = near_duplicates(documents, doc_id=doc_id, text=text, shingle_words=shingle_words, radius=radius).checkpoint()
    extra_id, digest = free_name(documents, "_extra_id"), free_name(documents, "_digest")
    extra = groups.where("not first").select("doc_id", "digest").distinct().toDF(extra_id, digest)
    hashed = F.xxhash64(F.col(text).cast("string"))
    kept = documents.join(extra, F.col(doc_id).eqNullSafe(F.col(extra_id)) & (hashed == F.col(digest)), "left_anti")
    repeats = groups.where("first").groupBy("doc_id", "digest").count().where("count > 1").limit(1).count()
    return kept.withColumn(digest, hashed).dropDuplicates([doc_id, digest]).drop(digest) if repeats else kept
