"""Passages of a benchmark inside training documents, found by winnowing.

Of every window of ten consecutive words, winnowing keeps the smallest hash of
the six five-word grams inside it as the window's fingerprint. Two texts that
share a window therefore share its fingerprint, so comparing fingerprints can't
miss a shared window. Where a document's fingerprint is among the benchmark's,
the hit is extended to the whole ten-word windows around it, and only windows
that occur in a benchmark item count.

The benchmark is the stated query set: its windows are cut into blocks of a
bounded size, and each block is sent to the executors once. The documents are
never shuffled.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.text import HashSet, chunks, sequence_hash, sliding, words
from tripyard.session import ensure_checkpoint_dir

WINDOW = 10
GRAM = 5
# Benchmark windows that are sent to the executors at a time (24 bytes each, and the item ids).
BLOCK_WINDOWS = 2_000_000

OVERLAP_TYPE = "struct<n_words:long,hits:array<struct<start:long,end:long>>,items:array<string>>"
WINDOW_ROW = "length int, fingerprint long, window long, item string"


def _fingerprints(word_hash: np.ndarray, window: int, gram: int) -> np.ndarray:
    """The smallest gram hash inside every window of words, by the window's first word."""
    return sliding(np.minimum, sequence_hash(word_hash, slice(None), gram), window - gram + 1)


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                      window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row per window of each item; an item shorter than a window is one window, one without words none.

    An item whose id is null is listed under the empty id.
    """
    def cut(batches):
        for batch in batches:
            ids = batch.column(0).fill_null("").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                found = words(chunk)
                item, left = found.text_of(), found.left()
                whole = np.flatnonzero(left >= window)
                prints = _fingerprints(found.hash, window, gram) if len(whole) else np.zeros(0, np.uint64)
                parts = [(window, prints[whole], sequence_hash(found.hash, whole, window), item[whole])]
                counts = np.diff(found.offsets)
                for length in range(1, window):
                    short = found.offsets[:-1][counts == length]
                    hashed = sequence_hash(found.hash, short, length)
                    parts.append((length, hashed, hashed, item[short]))
                for length, prints, hashed, items in parts:
                    yield pa.record_batch(
                        [pa.array(np.full(len(items), length, np.int32)), pa.array(prints.view(np.int64)),
                         pa.array(hashed.view(np.int64)), pa.array(ids[chunk.first + items], pa.string())],
                        names=["length", "fingerprint", "window", "item"])

    return (benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("string"))
            .mapInArrow(cut, WINDOW_ROW).distinct())


class _Block:
    """The windows of one block by their length, with the items that hold each."""

    def __init__(self, table: pa.Table, window: int):
        length = table["length"].to_numpy()
        hashed = table["window"].to_numpy().view(np.uint64)
        items = table["item"].to_numpy()
        self.fingerprints = HashSet(table["fingerprint"].to_numpy().view(np.uint64)[length == window])
        self.windows = {}
        for size in np.unique(length):
            own = np.flatnonzero(length == size)
            own = own[np.argsort(hashed[own], kind="stable")]
            known = HashSet(hashed[own])
            self.windows[int(size)] = known, np.searchsorted(hashed[own], known.values), items[own]

    def items_of(self, size: int, place: np.ndarray) -> set[str]:
        known, begins, items = self.windows[size]
        ends = np.append(begins[1:], len(items))
        return {x for p in np.unique(place) for x in items[begins[p]:ends[p]]}


@lru_cache(maxsize=1)
def _block(sent: Broadcast, window: int) -> _Block:
    return _Block(sent.value, window)


def _hits(word_hash: np.ndarray, left: np.ndarray, block: _Block, window: int, gram: int):
    """(length, first word, place in the block) of all windows of the block that occur."""
    for size in block.windows:
        if size == window and len(word_hash) >= window:
            prints = _fingerprints(word_hash, window, gram)
            # Neighbouring windows mostly share their fingerprint; each run of equal ones is looked up once.
            runs = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
            matched, _ = block.fingerprints.find(prints[runs])
            ends = np.append(runs[1:], len(prints))
            at = np.concatenate([np.arange(runs[m], ends[m]) for m in matched]) if len(matched) else matched
        elif size < window:
            at = np.arange(len(word_hash))
        else:
            continue
        at = at[left[at] >= size]
        found, place = block.windows[size][0].find(sequence_hash(word_hash, at, size))
        yield size, at[found], place


def _match(sent: Broadcast, window: int, gram: int) -> Column:
    """A column function of (text, overlap so far) that adds the hits of one block."""
    kind = pa.struct([("n_words", pa.int64()),
                      ("hits", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])

    @F.arrow_udf(OVERLAP_TYPE)
    def match(texts: pa.Array, before: pa.Array) -> pa.Array:
        block, out = _block(sent, window), []
        for chunk in chunks(texts):
            found = words(chunk)
            counts, text_of = np.diff(found.offsets), found.text_of()
            cover = np.zeros(len(found.start) + 1, dtype=np.int64)
            items: dict[int, set[str]] = {}
            for row in range(len(chunk)):
                if (old := before[chunk.first + row].as_py()) and old["hits"]:
                    items[row] = set(old["items"])
                    for hit in old["hits"]:
                        cover[found.offsets[row] + hit["start"]] += 1
                        cover[found.offsets[row] + hit["end"]] -= 1
            for size, at, place in _hits(found.hash, found.left(), block, window, gram):
                np.add.at(cover, at, 1)
                np.add.at(cover, at + size, -1)
                for row in np.unique(text_of[at]):
                    items.setdefault(int(row), set()).update(block.items_of(size, place[text_of[at] == row]))
            hit = np.cumsum(cover[:-1]) > 0
            for row in range(len(chunk)):
                spans = []
                if row in items:
                    own = np.concatenate([[False], hit[found.offsets[row]:found.offsets[row + 1]], [False]])
                    edges = np.flatnonzero(own[1:] != own[:-1])
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                out.append({"n_words": int(counts[row]), "hits": spans, "items": sorted(items.get(row, ()))})
        return pa.array(out, kind)

    return match.asNondeterministic()


def with_benchmark_overlap(documents: DataFrame, benchmark: DataFrame, output: str, *, text: str = "text",
                           item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                           gram: int = GRAM, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents with a column ``output`` that says which of their words a benchmark item also has.

    ``output.n_words`` counts the words of the whole text, ``output.hits`` are the
    ranges of words inside an occurrence of a benchmark window (merged, in order;
    the end is exclusive), and ``output.items`` the sorted ids of the items whose
    windows occur. Words are runs of ASCII letters and digits and of any other
    non-ASCII character, with A-Z lower-cased. Every input row stays, repeated ones
    too; a null or empty text has no words and no hits, and an empty benchmark hits nothing.

    Each further block of ``block_windows`` benchmark windows is one more pass
    over the texts.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    windows = benchmark_windows(benchmark, item_id, item_text, window, gram).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    out = documents.withColumn(output, F.lit(None).cast(OVERLAP_TYPE))
    for number in range(blocks):
        table = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == number).toArrow()
        sent = documents.sparkSession.sparkContext.broadcast(table)
        out = out.withColumn(output, _match(sent, window, gram)(F.col(text).cast("string"), F.col(output)))
        if number + 1 < blocks:
            out = out.checkpoint()
    return out
