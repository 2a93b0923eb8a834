"""Vectors compressed to a few bytes: each of their parts is replaced by the nearest entry of a small codebook.

The codebooks are learned by k-means, one for each part position, in whole
numbers throughout, so that the result depends on nothing but the vectors. Most
parts keep their entry from one round to the next. To see that without computing
distances, each part remembers its few closest entries with lower bounds on
their distances, in ascending order, and one more bound for all the others.
When entries move, the bounds shrink by as much. Only where a bound no longer
rules an entry out is the distance computed again. How many entries are worth
remembering is measured in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyline.llm.vectors import as_column, matrix, usable
from supplyline.session import Workspace

SCALE = 4096  # a component x counts as floor(SCALE * x)
PARTS = 8  # of a vector
ENTRIES = 16  # in a codebook
ROUNDS = 6
ROWS = 8192  # vectors handled at a time
ENOUGH = 0.99  # share of the parts for which the remembered entries should do
NEVER = np.iinfo(np.int32).max  # a bound that rules out everything


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, row by row; ``entries`` may have an axis more than ``points``."""
    return ((points - entries) ** 2).sum(-1)


def root_below(squares: np.ndarray) -> np.ndarray:
    """The largest whole number that is not above the square root (or one less)."""
    return np.maximum(np.sqrt(squares.astype(np.float64)).astype(np.int64) - 1, 0)


def measured(points: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From all distances: the ``keep`` closest entries, nearest first, their bounds, and the bound for the rest."""
    squares = distances(points[:, None, :], book[None, :, :])
    order = np.argsort(squares, axis=1, kind="stable")  # ties to the lower index
    bounds = root_below(np.take_along_axis(squares, order, 1))
    rest = bounds[:, keep] if keep < len(book) else np.full(len(points), NEVER)
    return order[:, :keep], bounds[:, :keep], rest


def reassigned(points: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray, rest: np.ndarray,
               keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The state of :func:`measured` after each entry has moved by at most ``moved``, and how many entries each part had to look at.

    The first entry in ``near`` is the one a part belongs to. Remembers ``keep``
    entries from now on; if these are more than before, all distances are computed.
    """
    if keep > near.shape[1]:
        return *measured(points, book, keep), np.full(len(points), len(book))
    low, rest, near = np.maximum(low - moved[near], 0), np.maximum(rest - moved.max(), 0), near.copy()
    own = distances(points, book[near[:, 0]])
    low[:, 0] = root_below(own)
    maybe = low[:, 1:] ** 2 <= own[:, None]  # entries that may be as near as the own one
    looked = 1 + (maybe * np.arange(1, near.shape[1])).max(1, initial=0)
    row = np.flatnonzero(maybe.any(1))
    at, place = np.nonzero(maybe[row])
    squares = np.full((len(row), near.shape[1]), np.iinfo(np.int64).max)
    squares[:, 0] = own[row]
    squares[at, place + 1] = distances(points[row[at]], book[near[row[at], place + 1]])
    low[row[at], place + 1] = root_below(squares[at, place + 1])
    best = np.lexsort((near[row], squares), axis=-1)[:, 0]  # ties to the lower index
    own[row] = squares[np.arange(len(row)), best]
    key = low[row]
    key[np.arange(len(row)), best] = -1  # comes first, the others by their bounds
    order = np.argsort(key, axis=1, kind="stable")
    near[row], low[row] = np.take_along_axis(near[row], order, 1), np.take_along_axis(low[row], order, 1)
    if keep < near.shape[1]:
        rest = np.minimum(rest, low[:, keep:].min(1))
        near, low = near[:, :keep], low[:, :keep]
    unsure = np.flatnonzero(rest ** 2 <= own)
    near[unsure], low[unsure], rest[unsure] = measured(points[unsure], book, keep)
    looked[unsure] = len(book)
    return near, low, rest, looked


def parts_of(vectors: pa.Array, width: int) -> np.ndarray:
    """The parts of each vector, one after another."""
    if (np.diff(vectors.offsets.to_numpy()) != PARTS * width).any():
        raise ValueError(f"all vectors must have {PARTS * width} components")
    values = matrix(vectors, np.int64)
    if 4.0 * PARTS * width * float(np.abs(values).max()) ** 2 >= 2.0 ** 62:
        raise ValueError("components are too large for distances in 64-bit numbers")
    return values.reshape(len(values), PARTS, width)


def assign(table: DataFrame, books: np.ndarray, moved: np.ndarray | None, keep: int) -> DataFrame:
    """Give every part its nearest entry. Each task adds one row with what the next round needs to know (``sums``).

    These are, for each part position and entry, the sum of its parts and their
    number, and then how many parts had to look at 0, 1, 2 ... entries. Without
    ``moved`` all distances are computed.
    """
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, looks, last = np.zeros((*books.shape[:2], width + 1), np.int64), np.zeros(ENTRIES + 1, np.int64), None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                points, state = parts_of(rows.column("vector"), width), []
                if moved is not None:
                    near, low = (matrix(rows.column(c), np.int64).reshape(len(points), PARTS, -1) for c in ("near", "low"))
                    rest = matrix(rows.column("rest"), np.int64)
                for p, book in enumerate(books):
                    if moved is None:
                        new = measured(points[:, p], book, keep)
                    else:
                        *new, looked = reassigned(points[:, p], book, moved[p], near[:, p], low[:, p], rest[:, p], keep)
                        looks += np.bincount(looked, minlength=len(looks))
                    state.append(new)
                    ones = np.column_stack([points[:, p], np.ones(len(points), np.int64)])
                    sums[p] += np.column_stack([np.bincount(new[0][:, 0], column, len(book)) for column in ones.T]).astype(np.int64)
                near_, low_, rest_ = (np.stack(column, 1).reshape(len(points), -1) for column in zip(*state))
                last = pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("id", "label", "vector")), as_column(near_, pa.int8()),
                                                   as_column(low_, pa.int32()), as_column(rest_, pa.int32()), pa.nulls(len(points), pa.list_(pa.int64()))],
                                                  names)
                yield last
        if last is not None:
            row = [pa.nulls(1, column.type) for column in last.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*row, as_column(np.concatenate([sums.ravel(), looks])[None], pa.int64())], names)

    names = ["id", "label", "vector", "near", "low", "rest", "sums"]
    kinds = {"near": "array<byte>", "low": "array<int>", "rest": "array<int>", "sums": "array<long>"}
    return table.mapInArrow(run, table.select("id", "label", "vector", *[F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]).schema)


def codes(table: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Each vector's nearest entries as bytes, and its squared distance from them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = parts_of(batch.column("vector"), books.shape[2])
            near, low = (matrix(batch.column(c), np.int64).reshape(len(points), PARTS, -1) for c in ("near", "low"))
            rest = matrix(batch.column("rest"), np.int64)
            own = [reassigned(points[:, p], book, moved[p], near[:, p], low[:, p], rest[:, p], near.shape[2])[0][:, 0] for p, book in enumerate(books)]
            error = sum(distances(points[:, p], book[own[p]]) for p, book in enumerate(books))
            code = pa.array([row.tobytes() for row in np.stack(own, 1).astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), code, pa.array(error)], ["id", "label", "code", "error"])

    return table.mapInArrow(run, table.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema)


def compress(vectors: DataFrame, work: Workspace, id: str = "vec_id", vector: str = "embedding", label: str = "label", rounds: int = ROUNDS) -> DataFrame:
    """Per vector: its id, code (the index of each part's entry, two hex digits each), error (squared distance from
    what the code stands for), label_error (of all vectors with its label, nulls together) and codebooks_sha256.

    Vectors that are null, empty or hold null or non-finite components are left
    out. Vectors of different lengths, of lengths that don't divide into PARTS, and
    components in the hundred thousands are errors. The codebooks start with the vectors
    of the smallest ids (of repeated ids, the smallest vectors), fewer than ENTRIES
    if there are no more. Repeated rows count each; other columns play no part.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    table = vectors.where(usable(vector)).select(F.col(id).alias("id"), F.col(label).alias("label"), whole.alias("vector"))
    first = table.orderBy("id", "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    if not len(first):
        return table.selectExpr(f"id AS `{id}`", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256")
    width, odd = divmod(len(first[0]), PARTS)
    if odd:
        raise ValueError(f"the length of vectors must be divisible by {PARTS}")
    books, moved, keep = parts_of(first, width).transpose(1, 0, 2), None, len(first) // 2 or 1
    for n in range(rounds):
        table = work.write(assign(table, books, moved, keep), f"round_{n}")
        if n:
            work.drop(f"round_{n - 1}")
        sums = table.select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).orderBy("at").toArrow()
        table = table.where("sums is null")
        total, looks = np.split(sums["n"].to_numpy(), [books.shape[0] * books.shape[1] * (width + 1)])
        total, count = np.split(total.reshape(*books.shape[:2], width + 1), [width], 2)
        new = np.where(count > 0, total // np.maximum(count, 1), books)
        moved, books = root_below(distances(new, books)) + 3, new  # rounded up
        if looks.any():
            keep = max(1, int(np.searchsorted(np.cumsum(looks), ENOUGH * looks.sum())))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    coded = work.write(codes(table, books, moved), "codes")
    totals = work.write(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select(F.col("id").alias(id), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings as codes of eight bytes."""
    return compress(spark.read.parquet(f"{root}/embeddings.parquet"), Workspace(spark, "compressed_vectors"))
