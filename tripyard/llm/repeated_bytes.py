"""Remove byte strings that an earlier document already has, by grouping suffixes to a limited depth.

As in a most-significant-digit radix sort that stops at the threshold length,
suffixes that agree so far stay together and are split by their next digit;
what is alone leaves. Digits are hashes:

1. Only some suffixes enter: in every string of the threshold length the one
   whose first ``gram`` bytes have the smallest hash. Equal strings pick the same one.
2. Suffixes with an equal gram are split by everything around it that a string of
   the threshold length could cover. All but the first document of such a group repeat it in full.
3. Where one gram stands in different surroundings, a common string of the threshold length
   covers at least half of the rest on one side of the gram. Suffixes that agree on neither half leave.
4. Around what is left, the strings of exactly the threshold length are compared one by one.
   Equal groups are the repeated strings.

Text that goes on repeating itself, such as a line of dashes, has the same suffix at place after
place. Such places go on as one row from the first to the last, so that no group grows with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.text import BYTE_CODE, RollingHash, chunks, free_name, mix, sliding, text_digest
from tripyard.session import stored

LENGTH = 50
GRAM = 20

KEPT_TYPE = "struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>"


def _stretches(at: np.ndarray, row: np.ndarray, gap: int, *equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each stretch of equal places in one text, none more than ``gap`` after the one before, and how far the last lies from it."""
    goes_on = (row[1:] == row[:-1]) & (at[1:] - at[:-1] <= gap)
    for values in equal:
        goes_on &= values[1:] == values[:-1]
    first = np.flatnonzero(np.append(True, ~goes_on)[:len(at)])
    return first, at[np.append(first[1:], len(at))[:len(first)] - 1] - at[first]


def _suffixes(length: int, gram: int):
    """(gram, around, doc, digest, place, more) of the suffixes that enter; ``around`` is 0 if this batch has it in a smaller doc.

    ``place`` holds the byte position of the gram and 16 bits of a hash of half the rest to its left and right.
    The same suffix goes on up to ``more`` bytes later.
    """
    rest, half = length - gram, (length - gram + 1) // 2

    def pick(batches):
        for batch in batches:
            docs, digests, found = batch.column(0).to_numpy(), batch.column(2).to_numpy(), []
            for chunk in chunks(batch.column(1)):
                n = len(chunk.data)
                if n < length:
                    continue
                hashed = RollingHash(BYTE_CODE[chunk.data])
                grams = hashed.of_width(gram) | np.uint64(1)
                ends = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))
                least = sliding(np.minimum, grams, rest + 1)
                # Strings that would cross into the next text pick nothing.
                least[np.arange(len(least)) + length > ends[:len(least)]] = 0
                border = np.zeros(rest, np.uint64)
                at = np.flatnonzero(sliding(np.maximum, np.concatenate([border, least, border]), rest + 1) == grams)
                row = np.searchsorted(chunk.offsets, at, side="right") - 1
                begin, end = chunk.offsets[row], chunk.offsets[row + 1]
                first = np.maximum(at - rest, begin)
                around = mix(hashed.of(first, np.minimum(at, end - length) + length) + (at - first).astype(np.uint64)) | np.uint64(1)
                left = hashed.of(np.maximum(at - half, begin), at) >> np.uint64(48)
                right = hashed.of(at + gram, np.minimum(at + gram + half, end)) >> np.uint64(48)
                place = ((at - begin).astype(np.uint64) << np.uint64(32)) | (left << np.uint64(16)) | right
                one, more = _stretches(at, row, rest + 1, grams[at], around, place & np.uint64(0xFFFFFFFF))
                owner = chunk.first + row[one]
                found.append((grams[at[one]], around[one], docs[owner], digests[owner], place[one], more.astype(np.int32)))
            if not found:
                continue
            grams, around, doc, digest, place, more = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((doc, around))
            grams, around, doc, digest, place, more = (x[order] for x in (grams, around, doc, digest, place, more))
            groups = np.cumsum(np.append(True, around[1:] != around[:-1])) - 1
            done = doc > doc[np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))][groups]
            # Repeats found here are spread evenly instead of meeting the others of their gram.
            grams = np.where(done, mix(place + around + doc.view(np.uint64)), grams)
            around[done] = 0
            yield pa.record_batch([pa.array(grams.view(np.int64)), pa.array(around.view(np.int64)), pa.array(doc),
                                   pa.array(digest), pa.array(place.view(np.int64)), pa.array(more)],
                                  names=["gram", "around", "doc", "digest", "place", "more"])
    return pick


def _strings(length: int, gram: int):
    """Every string of the threshold length around the grams of a text that are still open."""
    def cut(batches):
        for batch in batches:
            docs, digests = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            for chunk in chunks(batch.column(1)):
                if len(chunk.data) < length:
                    continue
                at = np.flatnonzero(_covered(chunk, batch.column(2), length, gram, last=length - 1))
                hashed = RollingHash(BYTE_CODE[chunk.data]).of(at, at + length)
                order = np.lexsort((at, hashed))
                at, hashed = at[order], hashed[order]
                row = np.searchsorted(chunk.offsets, at, side="right") - 1
                one, more = _stretches(at, row, length, hashed)
                at, row = at[one], row[one]
                yield pa.record_batch([pa.array(hashed[one].view(np.int64)), pa.array(docs[chunk.first + row]), pa.array(digests[chunk.first + row]),
                                       pa.array((at - chunk.offsets[row]).astype(np.int32)), pa.array(more.astype(np.int32))],
                                      names=["string", "doc", "digest", "at", "more"])
    return cut


def _covered(chunk, marks: pa.Array, length: int, gram: int, last: int = 0) -> np.ndarray:
    """Which bytes of a chunk the marks of their text cover, each without its ``last`` bytes.

    A mark covers the string that starts there, or, if it is ``around`` a gram, all strings that contain the gram;
    so does every place up to ``more`` bytes later.
    """
    own = marks.slice(chunk.first, len(chunk))
    rows = np.repeat(np.arange(len(chunk)), np.nan_to_num(own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    values, begin, end = own.flatten(), chunk.offsets[rows], chunk.offsets[rows + 1]
    at = begin + values.field("at").to_numpy()
    around = values.field("around").to_numpy(zero_copy_only=False).astype(bool)
    first = np.where(around, np.maximum(at - (length - gram), begin), at)
    final = at + values.field("more").to_numpy()
    stop = np.where(around, np.minimum(final, end - length), final) + length - last
    edges = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, stop, -1)
    return np.cumsum(edges[:-1]) > 0


def _without(length: int, gram: int):
    """A column function that takes the marked bytes out of texts."""
    def kept_bytes(texts: pa.Array, marks: pa.Array) -> pa.Array:
        kept, columns = [], []
        for chunk in chunks(texts):
            gone = _covered(chunk, marks, length, gram)
            begins = gone & ~np.append(False, gone[:-1])
            edges = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
            begins[edges] = gone[edges]
            removed, runs = (np.diff(np.append(0, np.cumsum(x))[chunk.offsets]) for x in (gone, begins))
            columns.append((np.diff(chunk.offsets), removed, runs))
            bounds = chunk.offsets - np.append(0, np.cumsum(removed))
            data = chunk.data[~gone].tobytes()
            kept += [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        numbers = [np.concatenate(x) for x in zip(*columns, strict=True)] if columns else [[], [], []]
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)],
                                          names=["kept", "n_bytes", "n_removed", "n_spans"])
    return kept_bytes


def without_repeated_bytes(documents: DataFrame, output: str, *, doc_id: str = "doc_id", text: str = "text",
                           length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """The documents with ``output``: their UTF-8 bytes without those an earlier document has in a common string.

    A byte goes if some string of ``length`` bytes that covers it also starts in
    a document with a smaller id, judged on the texts as given. ``output`` also
    counts the bytes, those removed and the runs they form. Rows that share an
    id never remove from each other, also if their texts differ. A null text has no bytes; a document without an id loses none.
    """
    digest = text_digest(documents, F.col(doc_id).cast("long"), F.col(text))
    source = (documents.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("string").alias("text"), digest.alias("digest"))
              .where("doc is not null"))

    def differ(*digits: str) -> Column:
        """Whether suffixes with these digits in common stand in several surroundings and documents."""
        group = Window.partitionBy("gram", *digits)
        return ((F.min("around").over(group) < F.max("around").over(group))
                & (F.min("doc").over(group) < F.max("doc").over(group)))

    # One shuffle by gram serves every grouping.
    repeat = F.expr("around = 0 or doc > low")
    grouped = (source.mapInArrow(_suffixes(length, gram), "gram long, around long, doc long, digest long, place long, more int")
               .repartition("gram").withColumn("low", F.min("doc").over(Window.partitionBy("gram", "around")))
               .withColumn("open", differ()).where(repeat | F.col("open"))
               .withColumn("left", F.expr("shiftright(place, 16) & 65535")).withColumn("right", F.expr("place & 65535"))
               .withColumn("open", differ("left")).withColumn("open", F.col("open") | differ("right")))
    found = stored(grouped.where(repeat | F.col("open"))
                   .select("doc", "digest", F.expr("cast(shiftright(place, 32) as int)").alias("at"), "more", repeat.alias("repeat")), "repeated-bytes")

    def by_document(marks: DataFrame) -> DataFrame:
        return marks.groupBy("doc", "digest").agg(F.collect_list(F.struct("at", "around", "more")).alias("marks"))

    around = found.withColumn("around", F.lit(True))
    unsure = source.join(by_document(around.where("not repeat")), ["doc", "digest"]).select("doc", "text", "marks", "digest")
    strings = (unsure.mapInArrow(_strings(length, gram), "string long, doc long, digest long, at int, more int")
               .withColumn("low", F.min("doc").over(Window.partitionBy("string"))).where("doc > low")
               .select("doc", "digest", "at", "more", F.lit(False).alias("around")))
    removed = by_document(around.where("repeat").select("doc", "digest", "at", "more", "around").unionByName(stored(strings, "repeated-strings")))
    owner, version, marks = (free_name(documents, name) for name in ("_marked", "_digest", "_marks"))
    return (documents.join(removed.toDF(owner, version, marks),
                           (F.col(doc_id).cast("long") == F.col(owner)) & (digest == F.col(version)), "left")
            .withColumn(output, F.arrow_udf(_without(length, gram), KEPT_TYPE)(F.col(text).cast("string"), F.col(marks)))
            .select(*documents.columns, output))
