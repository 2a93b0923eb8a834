import hashlib
import math
import random

import numpy as np
import pytest

from supplyline.llm import vector_codes
from supplyline.session import Workspace

SHAPE = "vec_id long, embedding array<float>, label int"


def plain(rows, rounds=6):
    """Codebooks learned and applied in the plainest way, in Python's whole numbers."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    items = [(i, label, [math.floor(4096 * float(np.float32(x))) for x in vector]) for i, vector, label in kept]
    width = len(items[0][2]) // 8
    part = lambda whole, p: whole[p * width:(p + 1) * width]
    books = [[part(whole, p) for _, _, whole in items[:16]] for p in range(8)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(part(whole, p), book)[1] for _, _, whole in items]
            for n in range(len(book)):
                mine = [part(whole, p) for (_, _, whole), o in zip(items, own) if o == n]
                if mine:
                    book[n] = [sum(column) // len(mine) for column in zip(*mine)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    coded = []
    for i, label, whole in items:
        best = [nearest(part(whole, p), book) for p, book in enumerate(books)]
        coded.append((i, label, "".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best)))
    return sorted((i, code, error, sum(e for _, l, _, e in coded if l == label), digest) for i, label, code, error in coded)


def made_up(n, size, spread, seed=0):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(7)]
    return [(3 * i + 1, [c + rng.gauss(0, spread) for c in centres[i % 7]], None if i % 5 == 0 else i % 3) for i in range(n)]


ODD = [(0, None, 1), (2, [], 1), (5, [None] + [0.5] * 15, 1), (8, [float("nan")] * 16, 1), (11, [float("inf")] + [0.0] * 15, None)]


@pytest.mark.parametrize("rows", [
    made_up(400, 16, 0.3) + ODD,
    made_up(300, 24, 0.01, 1),
    [(i, [float(round(x)) for x in v], l) for i, v, l in made_up(300, 8, 1, 2)],  # many ties
    made_up(9, 16, 0.5, 3),  # fewer vectors than entries
    made_up(40, 16, 0.3, 4) * 3,  # repeated rows
    [(7, [0.25] * 8, None)],
], ids=["odd rows", "tight groups", "ties", "few", "repeated", "one"])
def test_equals_plain_computation(spark, rows):
    shuffled = random.Random(5).sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, SHAPE).selectExpr("*", "'x' AS id", "1 AS code", "2 AS _label", "0 AS vector")
    found = vector_codes.compress(table, Workspace(spark, "codes"))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_bounds_save_most_distances():
    rng = np.random.default_rng(0)
    points = rng.integers(-4096, 4096, (16, 1, 8)) + rng.integers(-300, 300, (16, 100, 8))
    points, book = points.reshape(-1, 8), points[:, 0] + 40
    near, low, rest = vector_codes.measured(points, book, 4)
    moved = np.full(16, 30)
    near, low, rest, looked = vector_codes.reassigned(points, book + rng.integers(-9, 9, book.shape), moved, near, low, rest, 4)
    assert np.mean(looked == 1) > 0.9


def test_no_vectors_and_wrong_lengths(spark):
    assert vector_codes.compress(spark.createDataFrame([], SHAPE), Workspace(spark, "codes")).count() == 0
    for rows in ([(1, [0.5] * 9, 1)], [(1, [0.5] * 8, 1), (2, [0.5] * 16, 1)]):
        with pytest.raises(Exception, match="length of vectors|must have 8 components"):
            vector_codes.compress(spark.createDataFrame(rows, SHAPE), Workspace(spark, "codes"))
