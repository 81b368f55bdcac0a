"""Draw a training mixture from a tree of sources by target weights.

The budget of tokens runs down the tree level by level. Each node splits its
budget among its children by weight, but gives none more than the documents
below it can supply; what a child can't take goes to its siblings first, and
only a node whose children are all exhausted passes less on to its own siblings.
A leaf repeats its documents in whole epochs, and fills the rest of its budget
from the front of one more epoch, whose order follows from a seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.text import free_name
from tripyard.operators.joins import broadcast_if_small
from tripyard.session import ensure_checkpoint_dir

MAX_EPOCHS = 4
SEED = 11


def _split(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: the parent's budget ``given``, split by ``weight`` up to each child's ``capacity``.

    Sorted by how soon their capacity is reached, the exhausted children come
    first; what is left is shared by the weights of the others.
    """
    siblings = Window.partitionBy(*parent, "given") if parent else Window.partitionBy("given")
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = (children.withColumn("each", (F.col("given") - before) / weights)
              .withColumn("open", F.col("capacity") > F.col("each") * F.col("weight"))
              .withColumn("each", F.first(F.when(F.col("open"), F.col("each")), ignorenulls=True).over(
                  ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return shared.withColumn("budget", F.when(F.col("open"), F.greatest(F.col("each") * F.col("weight"), F.lit(0.0)))
                             .otherwise(F.col("capacity"))).drop("each", "open")


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 budget: float | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The budget of every leaf of ``supply (levels..., supply)``; all of the supply is budgeted if none is given.

    ``weights`` maps a node's path to its weight among its siblings; other
    nodes weigh 1. A node of weight 0 gets nothing.
    """
    spark = supply.sparkSession
    total = F.lit(float(budget)) if budget is not None else supply.agg(F.sum("supply")).scalar()
    nodes = supply.withColumn("given", total.cast("double")).withColumn("capacity", F.col("supply") * float(max_epochs))
    given = nodes.select("given").distinct()
    known = spark.createDataFrame([(list(k), float(v)) for k, v in weights.items()], "path array<string>, weight double")
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        children = (nodes.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                    .withColumn("path", F.array(*path)).join(F.broadcast(known), "path", "left")
                    .withColumn("weight", F.coalesce("weight", F.lit(1.0))).withColumn("node", F.col(path[-1]))
                    .where("weight > 0 and capacity > 0"))
        children = children.crossJoin(F.broadcast(given)) if depth == 1 else children.join(given, path[:-1])
        given = _split(children, path[:-1]).select(*path, F.col("budget").alias("given"))
    return supply.join(given, levels, "left").select(*levels, "supply", F.coalesce("given", F.lit(0.0)).alias("budget"))


def mix_sources(documents: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float], output: str, *,
                tokens: Column, doc_id: str = "doc_id", budget: float | None = None, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED) -> DataFrame:
    """The drawn documents, with all their columns and, as ``output``, how often each is drawn.

    ``levels`` are the tree's levels from the top, ``tokens`` the size of a
    document. A null level is the node "". The front of a leaf's last epoch
    ends before the first document of which less than half fits. A leaf without any tokens is not
    drawn from, and rows that share an id are drawn together. No document is moved: each one's number of copies follows from
    its leaf's budget and the hash of its id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    names = [free_name(documents, f"_level{i}") for i in range(len(levels))]
    own = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    sizes = documents.select(*own, F.col(doc_id).alias("id"), tokens.cast("long").alias("tokens")).checkpoint()

    def place(epochs: Column, identity: Column) -> Column:
        return F.struct(F.xxhash64(identity, epochs + seed).alias("h"), F.coalesce(F.hash(identity), F.lit(0)).alias("t"))

    supply = sizes.groupBy(*names).agg(F.sum("tokens").cast("double").alias("supply"))
    leaves = (leaf_budgets(supply, names, weights, budget, max_epochs)
              .withColumn("_epochs", F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(0))
              .withColumn("rest", F.greatest(F.col("budget") - F.col("_epochs") * F.col("supply"), F.lit(0.0))).checkpoint())
    leaves = broadcast_if_small(leaves)
    # Sums by slices of the order find the slice in which a leaf's budget ends; only that slice is looked at in order.
    placed = (sizes.join(leaves, names).withColumn("place", place(F.col("_epochs"), F.col("id")))
              .withColumn("slice", F.shiftright("place.h", 52)))
    slices = placed.groupBy(*names, "rest", "slice").agg(F.sum("tokens").alias("n"))
    running = Window.partitionBy(*names).orderBy("slice")
    last = (slices.withColumn("until", F.sum("n").over(running)).where("until > rest")
            .groupBy(*names).agg(F.min_by(F.struct("slice", (F.col("until") - F.col("n")).alias("before")), "slice").alias("last"))
            .select(*names, "last.slice", "last.before"))
    within = Window.partitionBy(*names).orderBy("place")
    taken = (placed.join(last, [*names, "slice"]).withColumn("until", F.col("before") + F.sum("tokens").over(within))
             .where("until - tokens / 2 <= rest").groupBy(*names).agg(F.max("place").alias("_end")))
    ends = (leaves.join(last, names, "left").join(taken, names, "left")
            .select(*names, "_epochs", "_end", "slice").checkpoint())
    epochs, end, final = (free_name(documents, name) for name in ("_epochs", "_end", "_slice"))
    ends = broadcast_if_small(ends.toDF(*names, epochs, end, final))
    here = place(F.col(epochs), F.col(doc_id))
    part = F.shiftright(here["h"], 52)
    copies = F.col(epochs) + F.when((part < F.col(final)) | (here <= F.col(end)), 1).otherwise(0)
    kept = [F.col(c) for c in documents.columns]
    return (documents.select("*", *own).join(ends, names).withColumn(output, copies.cast("int"))
            .where(F.col(output) > 0).select(*kept, output))
