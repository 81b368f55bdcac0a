"""Words and rolling hashes over the UTF-8 bytes of whole Arrow text columns.

The column functions of this package see one Arrow batch at a time. They walk
it in runs of consecutive texts of about ``CHUNK_BYTES`` bytes, so that the
numpy arrays behind one run stay small; a single longer text is one run of its
own, and costs memory in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_CODE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(MULTIPLIER))

# Bytes that belong to a word, after lower-casing A-Z.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
ALPHANUMERIC[128:] = True
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


class RollingHash:
    """Hashes of any ranges of one sequence of 64-bit codes, from prefix sums."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(len(codes), CHUNK_BYTES).bit_length()
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[:len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def of_width(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` codes, by its start."""
        n = max(len(self._sums) - width, 0)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n] + np.uint64(width))


@dataclass(frozen=True)
class Chunk:
    """Consecutive texts of one batch: their bytes, and where each text starts and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into runs of whole texts; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield Chunk(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


@dataclass(frozen=True)
class Words:
    """The words of a chunk in order: byte range and hash of each, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def left(self) -> np.ndarray:
        """For each word, how many words its text still has from there on."""
        counts = np.diff(self.offsets)
        return np.repeat(self.offsets[1:], counts) - np.arange(len(self.start))


def words(chunk: Chunk, word_bytes: np.ndarray = ALPHANUMERIC, lower: bool = True) -> Words:
    """Maximal runs of ``word_bytes``, which never cross from one text to the next."""
    data = LOWER[chunk.data] if lower else chunk.data
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < n)]
    first = inside[1:-1] & ~inside[:-2]
    first[edges] = inside[1:-1][edges]
    last = inside[1:-1] & ~inside[2:]
    last[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(start, end, RollingHash(BYTE_CODE[data]).of(start, end), np.searchsorted(start, chunk.offsets))


def sequence_hash(word_hash: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each position ``at``."""
    if isinstance(at, slice):
        at = np.arange(max(len(word_hash) - length + 1, 0))
    total = np.full(len(at), length, dtype=np.uint64)
    for step in range(length):
        total = total * np.uint64(MULTIPLIER) + word_hash[at + step]
    return mix(total)


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` (minimum or maximum) over every run of ``width`` consecutive values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = reduce(out[:len(out) - step], out[step:])
        done += step
    return out


class HashSet:
    """Membership of 64-bit hashes in a fixed set; a bitmap answers most misses."""

    BITS = 20

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values.astype(np.uint64))
        self._seen = np.zeros(1 << self.BITS, dtype=bool)
        self._seen[self.values >> np.uint64(64 - self.BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` whose value is in the set, and its place in ``values``."""
        at = np.flatnonzero(self._seen[hashes >> np.uint64(64 - self.BITS)])
        if not len(self.values) or not len(at):
            return at[:0], at[:0]
        place = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
        same = self.values[place] == hashes[at]
        return at[same], place[same]


def word_count(text: Column) -> Column:
    """The number of words of a text; none if it is null."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [np.diff(words(chunk).offsets) for chunk in chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(text.cast("string"))


def text_digest(documents: DataFrame, doc_id: Column, text: Column) -> Column:
    """A hash that tells different texts under one id apart; 0 for all rows if there are none, as that takes no room in shuffles."""
    digest = F.xxhash64(text.cast("string"))
    several = (documents.select(doc_id.alias("doc"), digest.alias("digest")).where("doc is not null")
               .groupBy("doc").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high"))
    return F.lit(0).cast("long") if several.isEmpty() else digest


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
