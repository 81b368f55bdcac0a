"""Token ids of a corpus in compressed blocks that can be decoded in parallel.

The ids are coded by a range asymmetric numeral system with one static frequency
table for all blocks. A block holds whole documents. Inside it, ``LANES`` coders
take every ``LANES``-th id each, so that numpy codes a row of ids at a time. Every
``CHECKPOINT`` rows the coders' states are kept, and decoding can start there.

On disk it is two Parquet tables: ``table`` with the frequencies, and ``blocks``
with, for each block, its place in the order of documents, the ids and token
counts of its documents, the coded words, the checkpoints and a CRC-32 of the ids.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.session import shared_folder

PRECISION = 18
LANES = 1024
CHECKPOINT = 64
# Ids after which a block ends with the document at hand.
BLOCK_IDS = 1 << 17
LOWEST = 1 << 31
PLAIN_TYPE = "part int, block int, doc_ids array<long>, counts array<long>, ids binary, seen array<long>, times array<long>"
BLOCK_TYPE = ("part int, block int, doc_ids array<long>, counts array<long>, n long, words binary, states binary, "
              "used array<long>, crc32 long")

# ---- tokens ------------------------------------------------------------------

# A text with any other character than these goes to the tokenizer whole; the rest is cut into pieces as the tokenizer does.
_OTHER = re.compile(r"[^\t\n\r\x20-\x7E\xA1-\xAC\xAE-\xB1\xB4-\xB8\xBA\xBB\xBF-\u012F\u0131-\u024F]")
_LETTERS = r"a-z\xAA\xB5\xBA\xC0-\xD6\xD8-\xF6\xF8-\u024F"
_PIECE = re.compile(rf"[{_LETTERS}]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\s0-9{_LETTERS}]+")
# Entries up to which words of several pieces are remembered, and single pieces.
_CACHED_WORDS, _CACHED_PIECES = 300_000, 600_000


class _Symbols(dict):
    """The symbols that stand for the bytes of a character in the tokenizer's vocabulary, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        symbols = self[code] = "".join([part for part, _ in self._pre_tokenize(chr(code))])
        return symbols


class CachedEncoder(dict):
    """The ids that a lower-casing tokenizer with word ends gives, with those of common words and their pieces remembered.

    A text is cut at white space, which no piece crosses, and only a word not remembered
    is cut into pieces. The ids of a word are kept as a string with one character for each,
    so that those of a text are joined and turned into integers at once.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenize = self._tokenizer.model.tokenize
        self._symbols = _Symbols(self._tokenizer)

    def __missing__(self, word: str) -> str:
        pieces = _PIECE.findall(word)
        if len(pieces) > 1:
            known = len(self)
            ids = "".join([self[piece] for piece in pieces])
            # A word with a piece not seen before is rare too, and is not worth its place.
            if len(self) == known < _CACHED_WORDS and len(word) < 50:
                self[word] = ids
            return ids
        ids = "".join([chr(token.id) for token in self._tokenize(word if word.isascii() else word.translate(self._symbols))])
        if len(self) < _CACHED_PIECES and len(word) < 50:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if "<|" in text or _OTHER.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        ids = "".join(map(self.__getitem__, text.lower().split()))
        return np.frombuffer(ids.encode("utf-32-le", "surrogatepass"), "<u4")


@lru_cache(maxsize=1)
def _encoder(definition: Broadcast) -> CachedEncoder:
    return CachedEncoder(definition.value)


# ---- range asymmetric numeral system -----------------------------------------

def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to ``2 ** PRECISION``, at least 1 for every id that occurs."""
    total, room = counts.sum(), 1 << PRECISION
    if not total:
        return counts
    if np.count_nonzero(counts) > room:
        raise ValueError(f"more than {room} distinct ids")
    scaled = np.where(counts > 0, np.maximum(counts * room // total, 1), 0)
    order = np.argsort(-scaled, kind="stable")
    while (over := int(scaled.sum()) - room) > 0:
        cut = np.minimum(scaled[order] - 1, -(-over * scaled[order] // scaled.sum())).clip(0)
        cut = np.minimum(cut, np.maximum(over - np.append(0, np.cumsum(cut)[:-1]), 0))
        scaled[order] -= cut
    scaled[order[0]] -= over
    return scaled


class Codec:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, table: np.ndarray):
        self.size = table.astype(np.uint64)
        self.begin = np.append(0, np.cumsum(table)[:-1]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(table)), table)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, list[int]]:
        """(words, states, words used before each checkpoint)."""
        rows = -(-len(ids) // LANES)
        grid = np.full(rows * LANES, ids[-1] if len(ids) else 0, dtype=np.int64)
        grid[:len(ids)] = ids
        size, begin = self.size[grid].reshape(rows, LANES), self.begin[grid].reshape(rows, LANES)
        state, words, states, left = np.full(LANES, LOWEST, dtype=np.uint64), [], [], []
        written = 0
        for row in range(rows - 1, -1, -1):
            full = state >= size[row] << np.uint64(63 - PRECISION)
            words.append((state[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(words[-1])
            state[full] >>= np.uint64(32)
            whole, rest = np.divmod(state, size[row])
            state = (whole << np.uint64(PRECISION)) + rest + begin[row]
            if row % CHECKPOINT == 0:
                states.append(state.astype("<u8"))
                left.append(written)
        joined = np.concatenate(words[::-1]) if words else np.zeros(0, "<u4")
        kept = np.concatenate(states[::-1]) if states else np.zeros(0, "<u8")
        return joined.tobytes(), kept.tobytes(), [written - x for x in left[::-1]]

    def decode(self, words: bytes, states: bytes, used: list[int], begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` to before ``end``, from the last checkpoint before them."""
        if begin >= end:
            return np.zeros(0, np.uint32)
        words = np.frombuffer(words, "<u4").astype(np.uint64)
        start = begin // LANES // CHECKPOINT
        state = np.frombuffer(states, "<u8").reshape(-1, LANES)[start].astype(np.uint64)
        at, first, last = used[start], start * CHECKPOINT, -(-end // LANES)
        out = np.empty((last - first, LANES), dtype=np.uint32)
        for row in range(last - first):
            slot = state & np.uint64((1 << PRECISION) - 1)
            out[row] = symbol = self.symbol[slot]
            state = self.size[symbol] * (state >> np.uint64(PRECISION)) + slot - self.begin[symbol]
            low = np.flatnonzero(state < LOWEST)
            state[low] = state[low] << np.uint64(32) | words[at:at + len(low)]
            at += len(low)
        return out.reshape(-1)[begin - first * LANES:end - first * LANES]


# ---- files -------------------------------------------------------------------

def write_token_files(documents: DataFrame, path: str, definition: str, *, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Tokenize whole texts and write them in ascending order of their ids to a new folder ``path``.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows with the same id stay next to each other, null ids come first. An empty table has no blocks.
    """
    spark = documents.sparkSession
    sent = spark.sparkContext.broadcast(definition)

    def plain_blocks(batches):
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0
        encoder, times = _encoder(sent), np.zeros(0, dtype=np.int64)

        def block() -> pa.RecordBatch:
            nonlocal times
            ids = np.concatenate([ids for _, ids in held])
            more = np.bincount(ids, minlength=len(times))
            more[:len(times)] += times
            times = more
            return _plain_row(part, number, [d for d, _ in held], [len(ids) for _, ids in held], ids.tobytes(), None, None)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append((doc, np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()
        seen = np.flatnonzero(times)
        yield _plain_row(part, None, None, None, None, seen, times[seen])

    # The ids are kept until all are counted, because the frequencies must be known before the first is coded.
    # The last row of each part has no block, but how often each id occurs in the part.
    kept = shared_folder(spark, "tokens")
    (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(plain_blocks, PLAIN_TYPE).write.option("compression", "zstd").parquet(kept))
    plain = spark.read.schema(PLAIN_TYPE).parquet(kept)

    counted = plain.where("block is null").select(F.inline(F.arrays_zip("seen", "times"))).groupBy("seen").agg(F.sum("times")).collect()
    counts = np.zeros(max((i for i, _ in counted), default=0) + 1, dtype=np.int64)
    for i, n in counted:
        counts[i] = n
    table = frequencies(counts)
    spark.createDataFrame([(table.tolist(),)], "frequencies array<long>").coalesce(1).write.parquet(f"{path}/table")
    shared = spark.sparkContext.broadcast(table)

    def code(batches):
        codec = Codec(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[row].as_buffer(), "<u4")
                words, states, used = codec.encode(ids)
                yield pa.record_batch(
                    [*(batch.column(name).slice(row, 1) for name in ("part", "block", "doc_ids", "counts")),
                     pa.array([len(ids)], pa.int64()), pa.array([words]), pa.array([states]),
                     pa.array([used], pa.list_(pa.int64())), pa.array([zlib.crc32(ids)], pa.int64())],
                    names=["part", "block", "doc_ids", "counts", "n", "words", "states", "used", "crc32"])

    plain.where("block is not null").drop("seen", "times").mapInArrow(code, BLOCK_TYPE).write.parquet(f"{path}/blocks")


def _plain_row(*values) -> pa.RecordBatch:
    """One row with the columns of ``PLAIN_TYPE``."""
    types = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
    return pa.record_batch([pa.array([value], kind) for value, kind in zip(values, types, strict=True)],
                           names=["part", "block", "doc_ids", "counts", "ids", "seen", "times"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: each document's ids, and how many ids all documents before it have.

    A block whose ids don't match their checksum fails the read.
    """
    blocks = spark.read.schema(BLOCK_TYPE).parquet(f"{path}/blocks")
    # Ids before each part, then before each block of a part; only one small row per part meets in one task.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    begins = (blocks.select("part", "block", "n").join(parts, "part").select(
        "part", "block", (F.col("before") + F.coalesce(F.sum("n").over(earlier.partitionBy("part").orderBy("block")), F.lit(0)))
        .alias("start")))
    table = np.array(spark.read.parquet(f"{path}/table").first().frequencies, dtype=np.int64)
    shared = spark.sparkContext.broadcast(table)

    def decode(batches):
        codec = Codec(shared.value)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}
                counts = np.array(block["counts"].as_py(), dtype=np.int64)
                ids = codec.decode(block["words"].as_py(), block["states"].as_py(), block["used"].as_py(), 0, counts.sum())
                if zlib.crc32(ids.astype("<u4").tobytes()) != block["crc32"].as_py():
                    raise ValueError(f"checksum of block {block['part']}/{block['block']} doesn't match")
                ends = np.cumsum(counts)
                starts = ends - counts
                yield pa.record_batch([block["doc_ids"].values, pa.array(starts + block["start"].as_py()),
                                       pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)],
                                                pa.binary())], names=["doc_id", "start", "ids"])

    return (blocks.drop("n").join(begins, ["part", "block"])
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
