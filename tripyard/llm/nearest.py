"""Approximate nearest vectors by cosine, through learned partitions.

A bounded sample of the vectors is joined into a graph of near neighbours, and
the graph is cut into partitions of about equal size that few edges cross. A
small network learns which partition a vector belongs to. Every vector of the
table is filed under its likeliest partition; a query visits several of its
likeliest ones, and everything filed there is ranked by the exact cosine.

Equal vectors are searched once. They are filed as one entry with their
smallest ids, which are the only ones that can be among the nearest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir

# Vectors that the partitions are learned from, those with the smallest hashes.
SAMPLE = 4096
PARTITIONS = 64
# Share of the true neighbours that the partitions visited must hold, as measured on an eighth of the sample.
RECALL = 0.94
GRAPH_NEIGHBOURS = 10
HIDDEN = 96
SEED = 5
# Vectors compared at a time; parts into which each partition is dealt, so that a crowded one isn't one task.
TILE = 2048
DEALS = 8


@dataclass(frozen=True)
class Router:
    """The network that gives each partition's likelihood for unit vectors."""

    layers: tuple[np.ndarray, ...]

    def scores(self, unit: np.ndarray) -> np.ndarray:
        hidden = np.tanh(unit @ self.layers[0] + self.layers[1])
        return hidden @ self.layers[2] + self.layers[3]


def _unit(packed: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision from a column of packed ones."""
    x = np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(-1, width)
    return x / np.linalg.norm(x / np.abs(x).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(1, keepdims=True)


def neighbour_graph(unit: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """The ``k`` nearest rows of each row of a sample."""
    k, out = min(k, len(unit) - 1), []
    for at in range(0, len(unit), 1024):
        near = unit[at:at + 1024] @ unit.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out.append(np.argpartition(-near, max(k - 1, 0), axis=1)[:, :k])
    return np.concatenate(out)


def balanced_partition(unit: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) of about equal size.

    Median splits along the widest direction start it. Then nodes move to the
    part that holds most of their neighbours, as long as no part grows or shrinks by over a tenth.
    """
    part = np.zeros(len(unit), dtype=np.int64)
    for _ in range(parts.bit_length() - 1):
        split = part * 2
        for own in (np.flatnonzero(part == p) for p in np.unique(part)):
            centred = unit[own] - unit[own].mean(0)
            along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
            split[own[np.argsort(along, kind="stable")[len(own) // 2:]]] += 1
        part = split
    sizes = np.bincount(part, minlength=parts)
    most, least = np.ceil(1.1 * len(unit) / parts), np.floor(0.9 * len(unit) / parts)
    source = np.repeat(np.arange(len(unit)), graph.shape[1])
    for _ in range(sweeps):
        held = np.zeros((len(unit), parts))
        np.add.at(held, (source, part[graph.ravel()]), 1)
        np.add.at(held, (graph.ravel(), part[source]), 1)
        gain = held.max(1) - held[np.arange(len(unit)), part]
        moved = 0
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            to = int(held[node].argmax())
            if sizes[to] < most and sizes[part[node]] > least:
                sizes[part[node]] -= 1
                sizes[to] += 1
                part[node] = to
                moved += 1
        if not moved:
            break
    return part


def fit_router(unit: np.ndarray, parts: int = PARTITIONS, steps: int = 600, rate: float = 0.01) -> Router:
    """Partition a sample and fit the network to the parts of each vector and its neighbours, by Adam."""
    while parts > 1 and len(unit) < 8 * parts:
        parts //= 2
    graph = neighbour_graph(unit)
    part = balanced_partition(unit, graph, parts)
    target = np.zeros((len(unit), parts))
    target[np.arange(len(unit)), part] = max(graph.shape[1], 1)
    np.add.at(target, (np.repeat(np.arange(len(unit)), graph.shape[1]), part[graph.ravel()]), 1)
    target /= target.sum(1, keepdims=True)
    random = np.random.default_rng(SEED)
    layers = [random.normal(0, 1, (unit.shape[1], HIDDEN)), np.zeros(HIDDEN),
              random.normal(0, HIDDEN ** -0.5, (HIDDEN, parts)), np.zeros(parts)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        pick = random.integers(0, len(unit), min(len(unit), 512))
        hidden = np.tanh(unit[pick] @ layers[0] + layers[1])
        out = hidden @ layers[2] + layers[3]
        likely = np.exp(out - out.max(1, keepdims=True))
        error = (likely / likely.sum(1, keepdims=True) - target[pick]) / len(pick)
        back = (error @ layers[2].T) * (1 - hidden ** 2)
        for i, slope in enumerate((unit[pick].T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-9)
    return Router(tuple(layers))


def probes_for(router: Router, filed: np.ndarray, asked: np.ndarray, k: int, recall: float) -> int:
    """The fewest partitions to visit so that the ``k`` nearest of ``filed`` are found for ``asked`` to a share ``recall``."""
    order = np.argsort(-router.scores(asked), axis=1, kind="stable")
    home = router.scores(filed).argmax(1)
    nearest = np.argsort(-(asked @ filed.T), axis=1, kind="stable")[:, :k]
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(place, home[nearest], 1) + 1
    return int(np.quantile(needed, recall, method="higher")) if needed.size else order.shape[1]


class Nearest:
    """The ``most`` nearest entries found so far for each query of a tile, with ties to the smaller id."""

    def __init__(self, asked: pa.Scalar, numbers: np.ndarray, width: int, most: int):
        self.asked, self.numbers, self.most = np.frombuffer(asked.as_buffer(), np.float64).reshape(-1, width), numbers, most
        self.lengths = np.linalg.norm(self.asked, axis=1)
        # No entry below a query's least score can be among its nearest any more.
        self.least = np.full(len(numbers), -np.inf)
        self.query, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, filed: pa.Scalar, ids: pa.ListArray) -> None:
        """Compare all queries with a tile of vectors, each of which has one or more ids."""
        filed = np.frombuffer(filed.as_buffer(), np.float64).reshape(-1, self.asked.shape[1])
        scores = self.asked @ filed.T
        scores /= self.lengths[:, None]
        scores /= np.linalg.norm(filed, axis=1)
        if not len(self.id) and len(filed) > self.most:
            self.least = np.partition(scores, -self.most, axis=1)[:, -self.most]
        query, entry = np.nonzero(scores >= self.least[:, None])
        counts = ids.value_lengths().to_numpy()
        copies = np.repeat(np.arange(len(entry)), counts[entry])
        nth = np.arange(len(copies)) - np.repeat(np.cumsum(counts[entry]) - counts[entry], counts[entry])
        query, entry = query[copies], entry[copies]
        found = np.append(self.id, ids.flatten().to_numpy()[(np.cumsum(counts) - counts)[entry] + nth])
        score, query = np.append(self.score, scores[query, entry]), np.append(self.query, query)
        order = np.lexsort((found, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < self.most]
        self.query, self.score, self.id = query[order], score[order], found[order]
        full = place[place < self.most] == self.most - 1
        self.least[self.query[full]] = self.score[full]

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch([pa.array(self.numbers[self.query]), pa.array(self.score), pa.array(self.id)],
                               names=["number", "score", "vec_id"])


def _tiles(rows: DataFrame, kind: str) -> DataFrame:
    """Pack ``(part, deal, vector, ids)`` into tiles of one part and deal each."""
    def pack(batches):
        held, key = [], None

        def tile() -> pa.RecordBatch:
            return pa.record_batch([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()),
                                    pa.array([b"".join(v for v, _ in held)]), pa.array([[i for _, i in held]], pa.list_(pa.list_(pa.int64())))],
                                   names=["part", "deal", kind, f"{kind}_ids"])

        for batch in batches:
            for part, deal, vector, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (key != (part, deal) or len(held) >= TILE):
                    yield tile()
                    held = []
                key = part, deal
                held.append((vector, ids))
        if held:
            yield tile()

    return (rows.select("part", "deal", "vector", "ids").repartition("part", "deal").sortWithinPartitions("part", "deal")
            .mapInArrow(pack, f"part int, deal int, {kind} binary, {kind}_ids array<array<long>>"))


def nearest_vectors(embeddings: DataFrame, queries: Column, k: int = 5, *, vec_id: str = "vec_id",
                    embedding: str = "embedding", sample: int = SAMPLE, partitions: int = PARTITIONS,
                    recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each row where ``queries`` holds.

    The score is the cosine in double precision; ties go to the smaller id.
    Vectors that are null, zero, hold a null or non-finite component, or have
    another length than most rows, take no part. ``partitions``
    is a power of two, and is halved while the sample has fewer than eight vectors for each. Each query
    visits as many partitions as the sample says that ``recall`` needs: few if the
    vectors form groups, over half of them if they point anywhere.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)

    def packed(batches):
        """The usable vectors as bytes of doubles; zero has one form."""
        for batch in batches:
            kept, ids, asked = [], [], []
            for i, vector, query in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x = np.array(vector or (), dtype=np.float64) + 0.0
                if i is not None and len(x) and np.isfinite(x).all() and x.any():
                    kept.append(x.tobytes())
                    ids.append(i)
                    asked.append(bool(query))
            yield pa.record_batch([pa.array(kept, pa.binary()), pa.array(ids, pa.int64()), pa.array(asked, pa.bool_())],
                                  names=["vector", "id", "asked"])

    rows = (embeddings.select(F.col(vec_id).cast("long"), F.col(embedding).cast("array<double>"), queries)
            .mapInArrow(packed, "vector binary, id long, asked boolean").checkpoint())

    def smallest(batches):
        """Per batch, each distinct vector with its smallest ids, so that copies are not shuffled."""
        for batch in batches:
            held: dict[bytes, list[int]] = {}
            for vector, i in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True), key=lambda x: x[1]):
                own = held.setdefault(vector, [])
                # Ids come in ascending order, so a repeated row follows its first one.
                if len(own) <= k and i not in own[-1:]:
                    own.append(i)
            yield pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.list_(pa.int64()))],
                                  names=["vector", "ids"])

    entries = (rows.select("vector", "id").mapInArrow(smallest, "vector binary, ids array<long>").groupBy("vector")
               .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids")).checkpoint())
    size = F.octet_length("vector")
    usual = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not usual:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = usual["size"] // 8
    same = entries.where(size == 8 * width)
    # Each task would send the driver a sample of its own; of a large table, only hashes that can be among the smallest are ordered.
    share, hashed = 2 * sample / max(same.count(), 1), F.xxhash64("vector")
    few = same.where(hashed < int((share - 0.5) * 2 ** 64)) if share < 1 else same
    first = few.orderBy(hashed, "vector").select("vector").limit(sample).collect()
    unit = _unit(pa.array([r.vector for r in first]), width)
    held = np.arange(len(unit)) % 8 == 7
    fitted = fit_router(unit[~held], partitions)
    probes = probes_for(fitted, unit[~held], unit[held], k, recall)
    router = spark.sparkContext.broadcast(fitted)

    def routed(count: int):
        def route(batches):
            for batch in batches:
                if batch.num_rows:
                    scores = router.value.scores(_unit(batch.column(0), width))
                    parts = np.argsort(-scores, axis=1, kind="stable")[:, :count].astype(np.int32)
                    yield pa.record_batch([batch.column(0), batch.column(1), pa.array(list(parts), pa.list_(pa.int32()))],
                                          names=["vector", "ids", "parts"])
        return route

    def compare(batches):
        """The nearest ``k + 1`` of each query in a tile, over all tiles that it meets in a row."""
        at = None
        for batch in batches:
            for row in range(batch.num_rows):
                part, deal, asked, numbers, filed, ids = (batch.column(i)[row] for i in range(6))
                numbers = numbers.values.flatten().to_numpy()
                if at != (part.as_py(), deal.as_py(), numbers[0]):
                    if at:
                        yield best.rows()
                    at, best = (part.as_py(), deal.as_py(), numbers[0]), Nearest(asked, numbers, width, k + 1)
                best.add(filed, ids.values)
        if at:
            yield best.rows()

    shape = "vector binary, ids array<long>, parts array<int>"
    filed = _tiles(same.mapInArrow(routed(1), shape).select(
        F.col("parts")[0].alias("part"), F.pmod(F.xxhash64("vector"), F.lit(DEALS)).cast("int").alias("deal"), "vector", "ids"), "filed")
    # Queries go by a number, so that what is found for them doesn't carry their vectors.
    numbered = (rows.where("asked").select("vector").distinct().where(size == 8 * width)
                .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    asked = _tiles(numbered.select("vector", F.array("number").alias("ids")).mapInArrow(routed(probes), shape)
                   .select(F.explode("parts").alias("part"), F.lit(0).alias("deal"), "vector", "ids"), "asked")
    asked = asked.withColumn("deal", F.explode(F.array(*[F.lit(i) for i in range(DEALS)])))
    # The planner takes packed tiles for small rows; without the hints it would broadcast them all through the driver.
    found = asked.join(filed.hint("merge"), ["part", "deal"]).select("part", "deal", "asked", "asked_ids", "filed", "filed_ids").mapInArrow(
        compare, "number long, score double, vec_id long")
    nearest = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1).checkpoint()
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.where("asked").select(F.col("id").alias("query_id"), "vector").distinct().join(numbered.hint("merge"), "vector")
            .join(top.hint("merge"), "number").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
