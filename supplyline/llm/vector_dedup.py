"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by its nearest reference points, in order. Inverted
lists hold, for each pair of reference points, the vectors that name both, so
only vectors that share two ever meet. These are compared exactly. The number of
reference points grows with the table, which keeps the lists short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyline.llm.components import components
from supplyline.llm.vectors import as_column, matrix, usable
from supplyline.session import Workspace

LEAST_PIVOTS, MOST_PIVOTS = 64, 4096  # reference points, drawn from the vectors
PER_PIVOT = 1024  # vectors for which there is one, within these limits
APART = 0.8  # cosine that two reference points stay below
NEAREST = 6  # that describe a vector
BLOCK = 1024  # vectors of a list that one task compares with as many others
SHORT = 8192  # entries of lists of a single block that are handled together, about


def units(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = matrix(vectors)
    return rows / np.sqrt((rows ** 2).sum(1))[:, None]


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` unit vectors that are far from each other, from a bounded sample.

    A large group of near copies supplies only one of them. With several, its
    members would each be nearest to other ones and share too few.
    """
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(max(4096, 4 * count)).select("vector").toArrow()
    if not len(rows):
        return np.zeros((0, 0))
    drawn = units(rows["vector"])
    free, chosen = np.ones(len(drawn), bool), []
    while free.any() and len(chosen) < count:
        chosen.append(int(free.argmax()))
        free &= drawn @ drawn[chosen[-1]] < APART
        free[chosen[-1]] = False
    return drawn[chosen]


def describe(vectors: DataFrame, pivots: np.ndarray, nearest: int = NEAREST) -> DataFrame:
    """Add ``pivots``, the indexes of the nearest reference points, nearest first, and ``lists``, a number for each pair of them."""
    shape = vectors.select("*", F.array().cast("array<int>").alias("pivots"), F.array().cast("array<long>").alias("lists")).schema
    sent = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches):
        for batch in filter(len, batches):
            near = np.argsort(-(units(batch.column("vector")) @ sent.value.T), axis=1, kind="stable")[:, :nearest]
            one, other = np.triu_indices(near.shape[1], 1) if near.shape[1] > 1 else ([0], [0])
            ascending = np.sort(near, axis=1)
            lists = ascending[:, one] * len(sent.value) + ascending[:, other]
            yield pa.RecordBatch.from_arrays([*batch.columns, as_column(near.astype(np.int32), pa.int32()), as_column(lists, pa.int64())], shape.names)

    return vectors.mapInArrow(run, shape)


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root[None, :], len(root)).min(1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare(side: np.ndarray, copies: np.ndarray, ids: np.ndarray, near: np.ndarray, vectors: np.ndarray,
            first: int, second: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (counting copies) and a linked root id for each row of one pair of blocks.

    ``vectors`` have length 1, ``near`` has their reference points. A pair of
    vectors counts only on the list of the ``first`` and ``second`` reference
    point that they share, so no pair counts twice.
    """
    row, place = np.nonzero((near < second) & (near != first))
    lower = np.unique(near[row, place], return_inverse=True)[1]
    named = np.zeros((len(near), lower.max(initial=-1) + 1), np.float32)
    named[row, lower] = 1
    linked = named @ named.T == 0  # no lower one is shared
    if (side != 0).any():
        linked &= side[:, None] != side[None, :]  # pairs within a block are compared elsewhere
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    linked[np.ix_(some, some)] &= vectors[some] @ vectors[some].T >= threshold
    return linked @ copies, ids[local_roots(linked)]


def link_vectors(vectors: DataFrame, work: Workspace, threshold: float = 0.93) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): n_links, component_id, kept.

    Vectors are linked when their labels are equal and not null and their cosine
    is at least ``threshold``. Vectors that are null, empty, all zero or hold a
    null or non-finite component link with nothing. Repeated vectors are
    compared once and count as often as they occur.
    """
    some = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(some, F.col("embedding")).alias("vector"))
    classes = work.write(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct")
    pivots = choose_pivots(classes, min(MOST_PIVOTS, max(LEAST_PIVOTS, classes.count() // PER_PIVOT)))
    if not len(pivots):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    classes = work.write(describe(classes, pivots), "classes")

    lists = classes.withColumn("list", F.explode("lists")).drop("lists")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    sizes = work.write(lists.groupBy("label", "list").agg(F.count("*").alias("n"), blocks).where("n > 1"), "sizes")
    together = (sizes.agg(F.sum("n").alias("n")).first().n or 0) // SHORT + 1
    task = F.when(F.col("blocks") > 1, F.col("list")).otherwise(-1 - F.pmod(F.xxhash64("list"), F.lit(together))).alias("task")
    placed = (lists.join(sizes.select("label", "list", "blocks", task), ["label", "list"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # each pair of blocks is one group: (i, i) within a block, (i, j) between two
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "task", "list", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("block") > F.col("other"), 1).when(F.col("block") < F.col("other"), 2).otherwise(0).alias("side"),
        "id", "copies", "vector", "pivots")

    count = len(pivots)

    def run(table):
        order = np.argsort(table["list"].to_numpy(), kind="stable")
        side, copies, ids, lists = (table[c].to_numpy()[order] for c in ("side", "copies", "id", "list"))
        near, vectors = matrix(table["pivots"], np.int64)[order], units(table["vector"])[order]
        cuts, links, roots = [0, *(np.flatnonzero(np.diff(lists)) + 1), len(lists)], np.zeros(len(ids), np.int64), ids.copy()
        for a, b in zip(cuts[:-1], cuts[1:]):
            links[a:b], roots[a:b] = compare(side[a:b], copies[a:b], ids[a:b], near[a:b], vectors[a:b], *divmod(lists[a], count), threshold)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": roots[some]})

    found = work.write(pairs.groupBy("label", "task", "i", "j").applyInArrow(run, "id long, links long, root long"), "links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), work)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (classes.select("label", "vector", "id", "copies").join(links, "id", "left")
               .join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root")))
    return rows.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("root", "vec_id"), F.lit(True)).alias("kept"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, how many near-duplicates it has and which one of its group stays."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), Workspace(spark, "similar_vectors"))
