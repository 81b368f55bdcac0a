"""Quality of a text from random-indexing word vectors and a small network.

Every token has a sparse random index vector that follows from its hash. Over
the whole corpus a token's word vector sums the index vectors of its neighbours,
so tokens used alike get alike vectors. A text is the mean of its tokens'
vectors; a two-layer network on it, calibrated by a temperature, gives the
probability that its label is 1. Case and punctuation are kept, because they
tell prose from junk.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.text import ALPHANUMERIC, NOT_SPACE, Chunk, chunks, words

# Word vectors are shared by the tokens whose hashes fall into the same of these slots.
SLOTS = 1 << 14
DIMENSIONS = 48
# Neighbours on either side that make up a token's context.
REACH = 2
FEATURES = DIMENSIONS + 3
# The most labelled documents that the network is fitted on.
MAX_EXAMPLES = 20_000
HIDDEN = 24
SEED = 7

LETTERS = ALPHANUMERIC.copy()
LETTERS[ord("A"):ord("Z") + 1] = True
MARKS = NOT_SPACE & ~LETTERS
MARKS[:32] = False


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and of the runs of punctuation between them, in order, and where each text begins."""
    letters, marks = words(chunk, LETTERS, lower=False), words(chunk, MARKS, lower=False)
    order = np.argsort(np.append(letters.start, marks.start), kind="stable")
    return np.append(letters.hash, marks.hash)[order], letters.offsets + marks.offsets


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(50)).astype(np.int64)


def _add_contexts(sums: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> None:
    """Add the index vectors (two entries of +1 or -1) of every token's neighbours to its slot."""
    home, text = _slot(tokens) * DIMENSIONS, np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    entries = [((tokens >> np.uint64(shift)) % np.uint64(DIMENSIONS)).astype(np.int64) for shift in (0, 16)]
    signs = [1 - 2 * ((tokens >> np.uint64(shift)) & np.uint64(1)).astype(np.float32) for shift in (40, 41)]
    for step in range(1, REACH + 1):
        same = np.flatnonzero(text[step:] == text[:-step])
        for entry, sign in zip(entries, signs, strict=True):
            np.add.at(sums, home[same] + entry[same + step], sign[same + step])
            np.add.at(sums, home[same + step] + entry[same], sign[same])


def word_vectors(documents: DataFrame, text: str = "text") -> np.ndarray:
    """One unit vector per slot, from the contexts in all texts.

    Each task adds up its own texts; the tasks' sums have a fixed size and are
    added up in turn on the executors, so that the Spark driver sees few of them.
    """
    def contexts(batches):
        sums = np.zeros(SLOTS * DIMENSIONS, dtype=np.float32)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                _add_contexts(sums, *_tokens(chunk))
        yield pa.record_batch([pa.array([sums.tobytes()])], names=["sums"])

    def add(batches):
        sums = np.zeros(SLOTS * DIMENSIONS, dtype=np.float64)
        for batch in batches:
            for part in batch.column(0):
                sums += np.frombuffer(part.as_buffer(), np.float32)
        yield pa.record_batch([pa.array([sums.astype(np.float32).tobytes()])], names=["sums"])

    parts = (documents.select(F.col(text).cast("string")).mapInArrow(contexts, "sums binary")
             .repartition(8).mapInArrow(add, "sums binary"))
    total = np.zeros(SLOTS * DIMENSIONS)
    for row in parts.toLocalIterator():
        total += np.frombuffer(row.sums, np.float32)
    total = total.reshape(SLOTS, DIMENSIONS)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(chunk: Chunk, vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean word vector, its length, the share of tokens just repeated, and whether there is any token."""
    tokens, offsets = _tokens(chunk)
    counts = np.diff(offsets)
    out = np.zeros((len(chunk), FEATURES), dtype=np.float32)
    own = counts > 0
    if own.any():
        out[own, :DIMENSIONS] = np.add.reduceat(vectors[_slot(tokens)], offsets[:-1][own], axis=0) / counts[own, None]
        again = np.zeros(len(tokens), dtype=bool)
        for step in range(1, REACH + 1):
            again[step:] |= tokens[step:] == tokens[:-step]
        out[own, DIMENSIONS] = np.add.reduceat(again, offsets[:-1][own], dtype=np.int64) / counts[own]
    out[:, DIMENSIONS + 1] = np.linalg.norm(out[:, :DIMENSIONS], axis=1)
    out[:, DIMENSIONS + 2] = own
    return out


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(_network((pooled - self.mean) / self.scale, self.layers)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _network(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 1500, rate: float = 0.01) -> tuple[np.ndarray, ...]:
    """Two-layer network by Adam on random batches, with a small penalty on the weights."""
    random = np.random.default_rng(SEED)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        pick = random.integers(0, len(x), min(len(x), 256))
        hidden, out = _network(x[pick], tuple(layers))
        error = (_sigmoid(out) - y[pick]) / len(pick)
        back = error[:, None] * layers[2] * (1 - hidden ** 2)
        slopes = [x[pick].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    choices = np.geomspace(0.25, 8, 61)
    loss = [np.mean(np.logaddexp(0, logits / t) - y * logits / t) for t in choices]
    return float(choices[int(np.argmin(loss))])


def train_quality(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", max_examples: int = MAX_EXAMPLES) -> Broadcast:
    """Word vectors from all documents, and the network from up to ``max_examples`` labelled ones, for :func:`quality`.

    The examples are those with the smallest hashes of their ids; every fifth
    only sets the temperature. Labels other than 0 and 1, and labels without a
    document, are left out; an id with several labels or texts is one example.
    Without examples every text scores 0.5.
    """
    vectors = word_vectors(documents, text)
    sent = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches):
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                pooled = _pool(chunk, sent.value)
                yield pa.record_batch([batch.column(0).slice(chunk.first, len(chunk)),
                                       batch.column(1).slice(chunk.first, len(chunk)), pa.array(list(pooled))],
                                      names=["doc_id", "label", "pooled"])

    chosen = (labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
                .join(F.broadcast(chosen), "doc_id")
                .groupBy(F.xxhash64("doc_id").alias("doc_id")).agg(F.min(F.struct("label", "text")).alias("one"))
                .select("doc_id", "one.label", "one.text")
                .mapInArrow(pool, "doc_id long, label int, pooled array<float>").orderBy("doc_id", "pooled").toArrow())
    x = examples["pooled"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    y = examples["label"].to_numpy().astype(float)
    if not len(y):
        layers = (np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1))
        return documents.sparkSession.sparkContext.broadcast(
            QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), layers, 1.0))
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / scale
    held = np.arange(len(y)) % 5 == 4
    layers = _fit(x[~held], y[~held])
    temperature = _temperature(_network(x[held], layers)[1], y[held]) if held.any() else 1.0
    return documents.sparkSession.sparkContext.broadcast(QualityModel(vectors, mean, scale, layers, temperature))


def quality(text: Column, model: Broadcast) -> Column:
    """The probability, from 0 to 1, that a text's label is 1; an empty or null text is one without tokens."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = model.value
        parts = [known.probability(_pool(chunk, known.vectors)) for chunk in chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score.asNondeterministic()(text.cast("string"))
