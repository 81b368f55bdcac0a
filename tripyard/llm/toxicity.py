"""Toxicity of a text from the labelled examples nearest to it.

Examples and texts are TF-IDF vectors over all words of the examples, and the more
a word's presence goes with the label, the more it weighs. The examples lie in an
inverted index cut into blocks, which knows each word's largest weight in every
block that has it. A search adds up the frequent words first and then visits only
blocks that can still hold one of the nearest examples, so it stays exact. The
neighbours' votes, weighted by distance and calibrated on the examples
themselves, are the score; the neighbours are the evidence.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.text import HashSet, Words, chunks, words

# The most labelled documents of each class that become examples.
MAX_EXAMPLES = 4096
# Chi-square of a word's presence against the label at which it has about a quarter of its full weight.
HALF_ASSOCIATION = 40.0
NEIGHBOURS = 16
BLOCK = 128
# So many terms are stored as full rows, and so many queries multiplied with them at a time.
FREQUENT = 512
TOGETHER = 64

TOXICITY_TYPE = "struct<score:double,evidence:array<struct<doc_id:string,toxic:double,similarity:double>>>"
ARROW_TYPE = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.struct(
    [("doc_id", pa.string()), ("toxic", pa.float64()), ("similarity", pa.float64())])))])


def _counts(found: Words, places: tuple[np.ndarray, np.ndarray], terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of the known words of a chunk, by text and term."""
    at, place = places
    keys, counts = np.unique(found.text_of()[at] * max(terms, 1) + place, return_counts=True)
    return keys // max(terms, 1), keys % max(terms, 1), counts


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of several ranges in turn, and the length of each range."""
    length = end - begin
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length), length


@dataclass
class BlockMaxIndex:
    """Unit vectors as postings by term and row, cut into blocks of examples.

    A cell is a term and a block that has it: its largest weight and where its
    postings begin. Only cells that occur are stored. The ``FREQUENT`` terms
    with the most postings are kept as full rows instead, which a product of
    matrices adds up for many queries at once; ``place`` gives a term's row, or -1.
    """

    size: int
    place: np.ndarray
    full: np.ndarray
    cells: np.ndarray
    block: np.ndarray
    highest: np.ndarray
    begins: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> BlockMaxIndex:
        row = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors]) if vectors else np.zeros(0, np.int64)
        weight = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        frequent = np.argsort(-np.bincount(term, minlength=terms), kind="stable")[:FREQUENT]
        place = np.full(terms, -1, dtype=np.int32)
        place[frequent] = np.arange(len(frequent))
        own = place[term] >= 0
        full = np.zeros((len(frequent), -(-len(vectors) // BLOCK) * BLOCK))
        full[place[term[own]], row[own]] = weight[own]
        row, term, weight = row[~own], term[~own], weight[~own]
        order = np.lexsort((row, term))
        row, term, weight = row[order], term[order], weight[order]
        begins = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(row // BLOCK, prepend=-1))
        return cls(len(vectors), place, full, np.searchsorted(term[begins], np.arange(terms + 1)), row[begins] // BLOCK,
                   np.maximum.reduceat(weight, begins) if len(begins) else weight, np.append(begins, len(row)), row, weight)

    def nearest(self, queries: Iterable[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ``k`` rows with the largest cosine above zero, nearest first, ties to the smaller row."""
        queries = iter(queries)
        while some := list(islice(queries, TOGETHER)):
            frequent = np.zeros((len(some), len(self.full)))
            for own, (terms, weights) in zip(frequent, some, strict=True):
                place = self.place[terms]
                own[place[place >= 0]] = weights[place >= 0]
            for scores, (terms, weights) in zip(frequent @ self.full, some, strict=True):
                yield self._finish(scores, terms, weights, k)

    def _finish(self, scores: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the rarer terms to the frequent ones' scores, in the blocks that can still hold one of the nearest."""
        rare = self.place[terms] < 0
        terms, weights = terms[rare], weights[rare]
        cells, length = _ranges(self.cells[terms], self.cells[terms + 1])
        weights, block = np.repeat(weights, length), self.block[cells]
        blocks = len(scores) // BLOCK
        bound = scores.reshape(blocks, BLOCK).max(1, initial=0) + np.bincount(block, weights * self.highest[cells], blocks)
        # The margin keeps examples that tie with the last neighbour but for rounding.
        least = np.partition(scores, -k)[-k] - 1e-9 if len(scores) >= k else 0.0
        own = np.flatnonzero((bound >= least)[block])
        at, n = _ranges(self.begins[cells[own]], self.begins[cells[own] + 1])
        scores = (scores + np.bincount(self.rows[at], self.weights[at] * np.repeat(weights[own], n), len(scores)))[:self.size]
        least = np.partition(scores, -k)[-k] - 1e-9 if len(scores) >= k else 0.0
        rows = np.flatnonzero((scores > 0) & (scores >= least))
        rows = rows[np.lexsort((rows, -np.round(scores[rows], 12)))[:k]]
        return rows, scores[rows]


def _key(terms: np.ndarray, counts: np.ndarray) -> bytes:
    """Tells texts with different words apart."""
    return hashlib.blake2b(terms.astype(np.int32).tobytes() + counts.astype(np.int32).tobytes(), digest_size=16).digest()


def _unit_vector(terms: np.ndarray, counts: np.ndarray, term_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = (1 + np.log(counts)) * term_weight[terms]
    return terms, weights / np.sqrt(weights @ weights)


@dataclass
class ToxicityModel:
    """The index over distinct example vectors, how many examples of each class share each, and the calibration."""

    terms: HashSet
    weight: np.ndarray
    index: BlockMaxIndex
    total: np.ndarray
    toxic: np.ndarray
    ids: list[str]
    base: float
    plain: float
    slope: float = 1.0
    offset: float = 0.0
    known: dict = field(default_factory=dict)

    def votes(self, bags: list[tuple[np.ndarray, np.ndarray]], without: list[tuple[int, float, float]] | None = None):
        """For each text the log odds of the distance-weighted vote, the rows that voted and their similarity.

        ``without`` takes one example out of a row for each text: (row, weight, toxic).
        """
        found = self.index.nearest((_unit_vector(*bag, self.weight) for bag in bags), NEIGHBOURS)
        for at, (rows, similarity) in enumerate(found):
            total, toxic = self.total[rows], self.toxic[rows]
            if without:
                own, weight, its_toxic = without[at]
                total, toxic = total - weight * (rows == own), toxic - its_toxic * (rows == own)
            closeness = 1 / (1.05 - np.minimum(similarity, 1))
            share = (closeness @ toxic + self.base) / (closeness @ total + 1)
            share = min(max(share, 1e-6), 1 - 1e-6)
            yield math.log(share / (1 - share)), rows, similarity

    def scores(self, bags: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
        """Score and evidence of texts, each given as its terms and their counts; equal ones are searched once."""
        keys = [_key(*bag) for bag in bags]
        if len(self.known) >= 5_000:
            self.known.clear()
        new = {key: bag for key, bag in zip(keys, bags, strict=True) if key not in self.known}
        self.known |= {key: {"score": self.plain, "evidence": []} for key, bag in new.items() if not len(bag[0])}
        new = {key: bag for key, bag in new.items() if len(bag[0])}
        for key, (odds, rows, similarity) in zip(new, self.votes(list(new.values())), strict=True):
            self.known[key] = {
                "score": 1 / (1 + math.exp(-min(max(self.slope * odds + self.offset, -50), 50))),
                "evidence": [{"doc_id": self.ids[r], "toxic": float(self.toxic[r] / self.total[r]), "similarity": float(s)}
                             for r, s in zip(rows[:3], similarity[:3], strict=True)]}
        return [self.known[key] for key in keys]


def _example_words(batches):
    """The distinct words of each example and how often it has them."""
    for batch in batches:
        ids, label = batch.column(0), batch.column(1)
        for chunk in chunks(batch.column(2)):
            found = words(chunk)
            for row in range(len(chunk)):
                term, count = np.unique(found.hash[found.offsets[row]:found.offsets[row + 1]], return_counts=True)
                at = chunk.first + row
                yield pa.record_batch([ids.slice(at, 1), label.slice(at, 1), pa.array([term.view(np.int64)]),
                                       pa.array([count.astype(np.int32)])], names=["doc_id", "toxic", "terms", "counts"])


def _vocabulary(examples: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The hashes of all terms in ascending order, and each example as places in them and counts."""
    column = examples["terms"].combine_chunks()
    every, term = np.unique(column.flatten().to_numpy().view(np.uint64), return_inverse=True)
    term, counts = term.astype(np.int32), examples["counts"].combine_chunks().flatten().to_numpy()
    cuts = np.append(0, np.cumsum(column.value_lengths().to_numpy()))
    return every, [(term[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def _association(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, terms: int) -> np.ndarray:
    """Chi-square of each term's presence against the label, over the examples."""
    held, with_label = np.zeros((2, terms))
    for (term, _), label in zip(bags, toxic, strict=True):
        held[term] += 1
        with_label[term] += label
    n, n_toxic = len(toxic), toxic.sum()
    spread = held * (n - held) * n_toxic * (n - n_toxic)
    return np.divide(n * (with_label * n - held * n_toxic) ** 2, spread, out=np.zeros(terms), where=spread > 0)


def document_frequency(documents: DataFrame, terms: HashSet, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many of all texts each term occurs, and the number of texts."""
    def count(batches):
        texts, held = 0, np.zeros(len(terms.values), dtype=np.int64)
        for batch in batches:
            texts += batch.num_rows
            for chunk in chunks(batch.column(0)):
                found = words(chunk)
                held += np.bincount(_counts(found, terms.find(found.hash), len(held))[1], minlength=len(held))
        own = np.flatnonzero(held)
        yield pa.record_batch([pa.array(np.append(-1, own)), pa.array(np.append(texts, held[own]))], names=["term", "n"])

    counted = documents.select(F.col(text).cast("string")).mapInArrow(count, "term long, n long")
    rows, total = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow(), np.zeros(len(terms.values) + 1, dtype=np.int64)
    total[rows["term"].to_numpy() + 1] = rows["n"].to_numpy()
    return total[1:], int(total[0])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that calibrate log odds ``x``, by Newton's method with a slight pull towards (1, 0)."""
    w, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    features = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -50, 50)))
        slope = features.T @ (weight * (p - y)) + (w - start)
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + np.eye(2)
        w = w - np.linalg.solve(curve, slope)
    return float(max(w[0], 0.0)), float(w[1])


def train_toxicity(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> Broadcast:
    """Index up to ``max_examples`` labelled documents of each class, for :func:`toxicity`.

    The examples are those with the smallest hashes of their ids and stand for
    all labelled documents of their class. Document frequencies are counted
    over all documents. Labels other than 0 and 1, and labels without a
    document, are left out; an id with several labels or texts is one example.
    Without any example every text scores 0.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for c in (0, 1)]
    examples = (documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
                .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
                .groupBy(F.col("doc_id").cast("string")).agg(F.min(F.struct("toxic", "text")).alias("one"))
                .select("doc_id", "one.toxic", "one.text")
                .mapInArrow(_example_words, "doc_id string, toxic int, terms array<long>, counts array<int>")
                .orderBy("doc_id").toArrow())
    toxic = examples["toxic"].to_numpy().astype(float)
    per_class = dict(known.groupBy("toxic").count().collect())
    size = [max((toxic == c).sum(), 1) for c in (0, 1)]
    weight = np.where(toxic == 1, per_class.get(1, 0) / size[1], per_class.get(0, 0) / size[0])
    weight = weight / weight.mean() if len(weight) else weight

    every, bags = _vocabulary(examples)
    terms = HashSet(every)
    frequency, texts = document_frequency(documents, terms, text)
    # No word weighs nothing: one that is rare among the examples decides where no stronger one occurs.
    association = _association(bags, toxic, len(every))
    strength = ((association + 1) / (association + 1 + HALF_ASSOCIATION)) ** 2
    term_weight = (np.log((texts + 1) / (frequency + 1)) + 1) * strength

    ids, distinct = examples["doc_id"].to_pylist(), {}
    for i, (t, c) in enumerate(bags):
        if len(t):
            distinct.setdefault(_key(t, c), []).append(i)
    # Examples with the same heaviest term lie side by side, so that a search can pass over more blocks.
    vectors = {g[0]: _unit_vector(*bags[g[0]], term_weight) for g in distinct.values()}
    groups = sorted(distinct.values(), key=lambda g: (vectors[g[0]][0][vectors[g[0]][1].argmax()], g[0]))
    bare = np.array([not len(t) for t, _ in bags], dtype=bool)
    base = float(np.average(toxic, weights=weight)) if len(bags) else 0.0
    plain = float((weight[bare] @ toxic[bare] + base) / (weight[bare].sum() + 1)) if len(bags) else 0.0
    index = BlockMaxIndex.build([vectors[g[0]] for g in groups], len(every))
    del vectors
    model = ToxicityModel(terms, term_weight, index,
                          np.array([weight[g].sum() for g in groups]), np.array([weight[g] @ toxic[g] for g in groups]),
                          [ids[g[0]] for g in groups], base, plain)
    if groups:
        # Calibrate on the examples, each scored without its own vote.
        members = [(g, i) for g, group in enumerate(groups) for i in group]
        votes = model.votes([bags[i] for _, i in members], [(g, weight[i], weight[i] * toxic[i]) for g, i in members])
        odds = np.array([v for v, _, _ in votes])
        used = np.array([i for _, i in members])
        model.slope, model.offset = _logistic(odds, toxic[used], weight[used])
    return documents.sparkSession.sparkContext.broadcast(model)


def toxicity(text: Column, model: Broadcast) -> Column:
    """Score and evidence of a text: ``struct<score, evidence<doc_id, toxic, similarity>>``.

    A text that has none of the indexed words, so also an empty or null one,
    scores as often as such examples are toxic.
    """
    @F.arrow_udf(TOXICITY_TYPE)
    def score(texts: pa.Array) -> pa.Array:
        known, out = model.value, []
        for chunk in chunks(texts):
            found = words(chunk)
            row, term, count = _counts(found, known.terms.find(found.hash), len(known.weight))
            cuts = np.searchsorted(row, np.arange(len(chunk) + 1))
            out += known.scores([(term[a:b], count[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])
        return pa.array(out, ARROW_TYPE)

    return score.asNondeterministic()(text.cast("string"))
