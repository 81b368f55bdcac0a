"""Remove passages that repeat across documents, by runs of consecutive sentences.

Every run of a few consecutive sentences is hashed and the hashes are compared
over the whole corpus. The first place of a run, by document and position,
keeps it; at every other place its sentences are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.text import NOT_SPACE, Chunk, RollingHash, Words, chunks, free_name, sliding, text_digest, words

SENTENCES = 3
# A run goes on until it has this many words, so that stock phrases and short lines stay.
MIN_WORDS = 30
# In a sentence, every window of so many words has a cut, so that any 50 words in common hold a run in common:
# it begins in the first window and ends at most MIN_WORDS and a window later.
WINDOW = 10

KEPT_TYPE = "struct<text:string,n_sentences:long,n_removed:long>"
ARROW_TYPE = pa.struct([("text", pa.string()), ("n_sentences", pa.int64()), ("n_removed", pa.int64())])


def _sentences(chunk: Chunk) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, each sentence's first word (and the end), and where each text's sentences begin.

    A sentence ends at a line break, or after a word that ends in a full stop, exclamation or question mark.
    It is cut before the word with the smallest hash of each window, so the cuts move with a passage. The parts count as sentences.
    """
    found = words(chunk, NOT_SPACE)
    n = len(found.start)
    first = np.zeros(n, dtype=bool)
    if n:
        breaks = np.append(0, np.cumsum(chunk.data == 0x0A))
        first[1:] = np.isin(chunk.data[found.end[:-1] - 1], list(b".!?")) | (breaks[found.start[1:]] > breaks[found.end[:-1]])
        first[found.offsets[:-1][np.diff(found.offsets) > 0]] = True
    if n >= WINDOW:
        sentence, hashed = np.cumsum(first), found.hash | np.uint64(1)
        least = sliding(np.minimum, hashed, WINDOW)
        # Windows that would cross into the next sentence cut nothing.
        least[sentence[WINDOW - 1:] != sentence[:len(least)]] = 0
        border = np.zeros(WINDOW - 1, np.uint64)
        first |= sliding(np.maximum, np.concatenate([border, least, border]), WINDOW) == hashed
    begins = np.append(np.flatnonzero(first), n)
    return found, begins, np.searchsorted(begins[:-1], found.offsets)


def _runs(batches):
    """(hash, doc_id, digest, first sentence, number of sentences) of every run of a text."""
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            found, begins, offsets = _sentences(chunk)
            counts = np.diff(offsets)
            at = np.arange(len(begins) - 1)
            until = np.maximum(at + SENTENCES, np.searchsorted(begins, begins[:-1] + MIN_WORDS))
            whole = np.flatnonzero(until <= np.repeat(offsets[1:], counts))
            hashed = RollingHash(found.hash).of(begins[whole], begins[until[whole]])
            text = np.repeat(np.arange(len(chunk)), counts)[whole]
            row = pa.array(chunk.first + text)
            yield pa.record_batch(
                [pa.array(hashed.view(np.int64)), batch.column(0).take(row), batch.column(2).take(row),
                 pa.array((whole - offsets[text]).astype(np.int32)), pa.array((until - at)[whole].astype(np.int32))],
                names=["run", "doc", "digest", "at", "length"])


def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for chunk in chunks(texts):
        found, begins, offsets = _sentences(chunk)
        for row in range(len(chunk)):
            text, n = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]], int(offsets[row + 1] - offsets[row])
            spans, covered = removed[chunk.first + row].as_py(), np.zeros(n, dtype=bool)
            for span in spans or ():
                covered[span["at"]:span["at"] + span["length"]] = True
            if covered.any():
                # A sentence reaches from its first word to the first word of the next one.
                edges = np.append(found.start[begins[offsets[row]:offsets[row + 1]]] - chunk.offsets[row], len(text))
                text = np.concatenate([text[:edges[0]], *(text[edges[i]:edges[i + 1]] for i in np.flatnonzero(~covered))])
            out.append({"text": text.tobytes().decode() if texts[chunk.first + row].is_valid else None,
                        "n_sentences": n, "n_removed": int(covered.sum())})
    return pa.array(out, ARROW_TYPE)


def without_repeated_spans(documents: DataFrame, output: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``output``: the text that is kept, and how many sentences it had and lost.

    Sentences compare by their words, with A-Z lower-cased. A document that
    repeats itself loses the repeats too. Different texts under one id are different documents, a row
    repeated with its id and text is one; those with a null id, a null text or too few sentences lose nothing.
    """
    digest = text_digest(documents, F.col(doc_id), F.col(text))
    source = (documents.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"), digest.alias("digest"))
              .where("doc is not null"))
    kind = dict(source.dtypes)["doc"]
    # The runs are hashed again for the join, which costs less than keeping them.
    runs = source.mapInArrow(_runs, f"run long, doc {kind}, digest long, at int, length int")
    firsts = (runs.groupBy("run").agg(F.min(F.struct("doc", "digest", "at")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("run", "first"))
    removed = (runs.join(firsts, "run").where(F.struct("doc", "digest", "at") != F.col("first"))
               .groupBy("doc", "digest").agg(F.collect_set(F.struct("at", "length")).alias("_removed")))
    owner, version, spans = (free_name(documents, name) for name in ("_removed_from", "_digest", "_removed"))
    return (documents.join(removed.toDF(owner, version, spans), (F.col(doc_id) == F.col(owner)) & (digest == F.col(version)), "left")
            .withColumn(output, F.arrow_udf(_without, KEPT_TYPE)(F.col(text).cast("string"), F.col(spans)))
            .select(*documents.columns, output))
