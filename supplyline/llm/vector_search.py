"""Exact top-k inner-product search in an M-tree whose subtrees are spread over the cluster.

The root holds routing vectors, and every vector lies in the subtree of the
nearest one. Below are inner nodes and pages. All of them have a centre and a
covering radius, and know their distance to the parent's centre. For a query q
and anything within radius r of a centre c, the product is at most q·c + |q| r.
A query first searches the subtree that promises most. With what it found there,
it goes on only to subtrees that can still do better, and within them to the
best nodes first. Stored distances rule out nodes, pages and entries before any
product with them is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window as W

from supplyline.llm.vectors import as_column, matrix, usable
from supplyline.session import Workspace

SUBTREE = 4096  # vectors of a subtree that one task holds, about; larger subtrees are dealt over several
ROUTES = 4096  # routing vectors at most
PAGE = 64  # entries of a page, and pages of an inner node, at most
QUERIES = 8192  # that one task answers at a time, about
NONE = np.iinfo(np.int64).min  # the score of an empty place
PAGE_TYPE = ("width int, route int, part int, node int, node_centre array<double>, node_radius double, to_node double, "
             "centre array<double>, radius double, entries array<long>, vectors array<long>, distances array<double>")


def by_width(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, and their vectors."""
    widths = pc.list_value_length(column).to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, matrix(column.take(pa.array(rows)), np.int64)


def route(vectors: DataFrame, routes: dict[int, np.ndarray]) -> DataFrame:
    """Add the index of the nearest routing vector and the distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            nearest, distance = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for rows, whole in by_width(batch.column("whole")):
                centres, points = routes[whole.shape[1]], whole.astype(np.float64)
                best = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
                nearest[rows], distance[rows] = best, np.sqrt(((points - centres[best]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(distance)], [*batch.schema.names, "route", "distance"])

    return vectors.mapInArrow(run, vectors.select("*", F.lit(0).alias("route"), F.lit(0.0).alias("distance")).schema)


def halved(points: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split rows into groups: halve by the nearer of two distant points until they fit."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= limit:
            done.append(rows)
            continue
        part = points[rows]
        a = part[np.argmax(((part - part[0]) ** 2).sum(1))]
        b = part[np.argmax(((part - a) ** 2).sum(1))]
        order = np.argsort(part @ (b - a), kind="stable")  # equal points split evenly, too
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def covering(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of points and their distances from it."""
    centre = points.mean(0)
    return centre, np.sqrt(((points - centre) ** 2).sum(1))


def build_tree(vectors: DataFrame) -> DataFrame:
    """Pages of the index over ``vectors`` (id, whole, width, route, part), one row a page, with the inner node above it."""
    def run(key, table):
        whole, ids = matrix(table["whole"], np.int64), table["id"].to_numpy()
        points = whole.astype(np.float64)
        pages = [(rows, *covering(points[rows])) for rows in halved(points, PAGE)]
        out = []
        for n, group in enumerate(halved(np.array([centre for _, centre, _ in pages]), PAGE)):
            node, to_node = covering(np.array([pages[i][1] for i in group]))
            reach = max(far + pages[i][2].max() for i, far in zip(group, to_node))
            for i, far in zip(group, to_node):
                rows, centre, distances = pages[i]
                out.append({**dict(zip(("width", "route", "part"), (k.as_py() for k in key))), "node": n, "node_centre": node, "node_radius": reach,
                            "to_node": far, "centre": centre, "radius": distances.max(), "entries": ids[rows], "vectors": whole[rows].ravel(),
                            "distances": distances})
        return pa.Table.from_pylist(out, schema=shape)

    kinds = {"int": pa.int32(), "double": pa.float64(), "array<double>": pa.list_(pa.float64()), "array<long>": pa.list_(pa.int64())}
    shape = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in PAGE_TYPE.split(", "))])
    return vectors.groupBy("width", "route", "part").applyInArrow(run, PAGE_TYPE)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; by floating point where that is exact, since it is faster."""
    if np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def lengths(queries: np.ndarray) -> np.ndarray:
    return np.sqrt((queries ** 2).sum(1)) * (1 + 1e-9) + 1e-6  # rounding must not hide a result


def most(reach: np.ndarray, length: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
    """The highest product of queries with anything within ``radius`` of a centre, ``reach`` being theirs with the centre."""
    return reach + length * radius + 1e-6 * (1 + np.abs(reach))


def best_first(pages: list[dict], ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest products of each query in these pages: ids and scores; NONE is the score of places left empty."""
    top_ids, top = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), NONE)
    real = queries.astype(np.float64)
    length = lengths(real)
    nodes = {page["node"]: page for page in pages}
    to_nodes = {n: real @ page["node_centre"] for n, page in nodes.items()}
    promise = {n: most(to_nodes[n], length, page["node_radius"]) for n, page in nodes.items()}
    for n in sorted(nodes, key=lambda n: -promise[n].max()):
        if not (promise[n] >= top[:, -1]).any():
            continue
        below = [page for page in pages if page["node"] == n]
        for page in sorted(below, key=lambda page: page["to_node"]):
            ask = np.flatnonzero(most(to_nodes[n], length, page["to_node"] + page["radius"]) >= top[:, -1])  # before any product with the page
            reach = real[ask] @ page["centre"]
            near = most(reach, length[ask], page["radius"]) >= top[ask, -1]
            ask, reach = ask[near], reach[near]
            if not len(ask):
                continue
            use = np.flatnonzero((most(reach[:, None], length[ask][:, None], page["distances"]) >= top[ask, -1][:, None]).any(0))
            entries = page["entries"][use]
            scores = products(queries[ask], page["vectors"][use])
            scores[entries[None, :] == ids[ask][:, None]] = NONE
            all_ids = np.hstack([top_ids[ask], np.broadcast_to(entries, scores.shape)])
            scores = np.hstack([top[ask], scores])
            order = np.lexsort((all_ids, -np.maximum(scores, NONE + 1)), axis=-1)[:, :k]
            top_ids[ask], top[ask] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(scores, order, 1)
    return top_ids, top


def answer(tree: DataFrame, parts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best of each subtree that a query asks: ``asked`` has rows (id, whole, width, route)."""
    keys = ["width", "route"]
    blocks = asked.groupBy(*keys).agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks"))
    pages = tree.join(blocks, keys).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    queries = (asked.join(parts, keys).join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*keys, "part", "block", "id", "whole"))

    def run(pages: pa.Table, asked: pa.Table) -> pa.Table:
        ids, top_ids, top = np.zeros(0, np.int64), np.zeros((0, k), np.int64), np.zeros((0, k), np.int64)
        if len(pages) and len(asked):
            nodes = [{name: np.array(x.values) if isinstance(x, pa.ListScalar) else x.as_py() for name, x in zip(pages.column_names, row)}
                     for row in zip(*pages.columns)]
            for node in nodes:
                node["vectors"] = node["vectors"].reshape(-1, node["width"])
            ids = asked["id"].to_numpy()
            top_ids, top = best_first(nodes, ids, matrix(asked["whole"], np.int64), k)
        found = top.ravel() != NONE
        return pa.table({"query_id": np.repeat(ids, k)[found], "vec_id": top_ids.ravel()[found], "score": top.ravel()[found]})

    by = [*keys, "part", "block"]
    return pages.groupBy(*by).cogroup(queries.groupBy(*by)).applyInArrow(run, "query_id long, vec_id long, score long")


def promising(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, least: np.ndarray | None) -> np.ndarray:
    """Which subtrees each query should ask: without ``least`` the one whose centre is best, else all others that may reach it."""
    real = queries.astype(np.float64)
    reach = real @ centres.T
    best = np.arange(len(centres)) == np.where(radii >= 0, reach, -np.inf).argmax(1)[:, None]
    if least is None:
        return best
    return ~best & (radii >= 0) & (most(reach, lengths(real)[:, None], np.maximum(radii, 0)) >= least[:, None])


def ask(queries: DataFrame, routes: dict[int, np.ndarray], radii: dict[int, np.ndarray]) -> DataFrame:
    """A row for each subtree that a query should ask; a column ``least`` holds the score that others must reach."""
    later = "least" in queries.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                wanted: list = [[]] * part.num_rows
                for rows, whole in by_width(part.column("whole")):
                    width = whole.shape[1]
                    least = part.column("least").to_numpy(zero_copy_only=False)[rows] if later else None
                    for row, asks in zip(rows, promising(whole, routes[width], radii[width], least)):
                        wanted[row] = np.flatnonzero(asks)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("id", "whole", "width")), pa.array(wanted, pa.list_(pa.int32()))],
                                                 ["id", "whole", "width", "routes"])

    shape = queries.select("id", "whole", "width", F.array().cast("array<int>").alias("routes")).schema
    return queries.mapInArrow(run, shape).select("id", "whole", "width", F.explode("routes").alias("route"))


def search(vectors: DataFrame, is_query: Column, work: Workspace, k: int = 5, scale: int = 256) -> DataFrame:
    """The k vectors with the highest integer inner product for each query: query_id, rank, vec_id, score.

    Components count as floor(``scale`` * x). Ties go to the smaller vec_id. All
    vectors but those with the query's own vec_id are candidates; a query with
    fewer than k of them gets what there is. Vectors that are null, empty or
    hold null or non-finite components take no part, and vectors of different
    length are never compared. Repeated rows are candidates as often as they
    occur; repeated queries are answered once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = work.write(vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
                      .select(F.col("vec_id").alias("id"), whole.alias("whole"), F.size("embedding").alias("width"), is_query.alias("asks")), "whole")
    widths = {r.width: r.n for r in rows.groupBy("width").agg(F.count("*").alias("n")).collect()}
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(min(ROUTES, -(-sum(widths.values()) // SUBTREE) or 1)).select("whole").toArrow()["whole"].combine_chunks()
    routes = {width: np.zeros((1, width)) for width in widths} | {w.shape[1]: np.unique(w, axis=0).astype(np.float64) for _, w in by_width(sample)}

    placed = work.write(route(rows, routes), "placed")
    subtrees = placed.groupBy("width", "route").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()  # ROUTES rows, about
    radii = {width: np.full(len(centres), -1.0) for width, centres in routes.items()}
    for r in subtrees:
        radii[r.width][r.route] = r.radius
    parts = vectors.sparkSession.createDataFrame([(r.width, r.route, -(-r.n // SUBTREE)) for r in subtrees], "width int, route int, parts int")
    tree = work.write(build_tree(placed.join(F.broadcast(parts), ["width", "route"])
                                 .select("id", "whole", "width", "route", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"))), "tree")

    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    queries = rows.where("asks").dropDuplicates(["id"]).select("id", "whole", "width")
    first = work.write(answer(tree, parts, work.write(ask(queries, routes, radii), "asked_first"), k).withColumn("rank", place).where(F.col("rank") <= k), "found_first")
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    open_ = queries.join(least, "id", "left").fillna(float("-inf"), ["least"])
    more = answer(tree, parts, work.write(ask(open_, routes, radii), "asked_more"), k)
    return first.drop("rank").union(more).withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0, Workspace(spark, "nearest_vectors"))
