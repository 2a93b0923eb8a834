import numpy as np
import pytest

from supplyline.llm import vector_dedup, vector_search
from supplyline.session import Workspace
from pyspark.sql import functions as F

SHAPE = "vec_id long, embedding array<float>, label int"
NAN, INF = float("nan"), float("inf")


def sample(n=700, seed=3):
    draw = np.random.default_rng(seed)
    base = draw.normal(size=(n, 16))
    base[300:420] = base[300] + draw.normal(size=(120, 16)) * 0.12  # one large group of near copies
    base[420:460] = base[420]  # exact copies
    base[460:560] = base[:100] + draw.normal(size=(100, 16)) * 0.1
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 2) if i < 300 or i >= 560 else (i - 460) % 2) for i, v in enumerate(base)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [NAN] * 16, 1), (903, [INF] + [1.0] * 15, 1), (904, [None] + [1.0] * 15, 1),
           (905, rows[1][1], None), (906, [], 0)]
    return rows, odd


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 50)
    rows, odd = sample()
    out = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(rows + odd, SHAPE), Workspace(spark, "v")).collect()}
    m = np.array([r[1] for r in rows])
    m /= np.linalg.norm(m, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (m @ m.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    assert len(out) == len(rows) + len(odd)
    found = sum(out[i].n_links for i in range(len(rows)))
    assert all(out[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert found >= 0.95 * linked.sum()
    roots = vector_dedup.local_roots(linked)
    assert np.mean([out[i].component_id == roots[i] for i in range(len(rows))]) > 0.97
    for i, _, _ in odd:
        assert (out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True)


@pytest.mark.parametrize("share", [1 / 3, 1])
def test_links_in_a_large_group_of_near_copies(spark, share):
    draw = np.random.default_rng(5)
    m = draw.normal(size=(1500, 64))
    group = int(len(m) * share)
    m[:group] = m[0] + draw.normal(size=(group, 64)) * 0.2
    rows = [(i, [float(np.float32(x)) for x in v], 1) for i, v in enumerate(m)]
    out = vector_dedup.link_vectors(spark.createDataFrame(rows, SHAPE), Workspace(spark, "v")).agg(F.sum("n_links")).first()[0]
    m /= np.linalg.norm(m, axis=1)[:, None]
    links = (m @ m.T >= 0.93).sum() - len(m)
    assert links > 0.9 * group * (group - 1) and 0.95 * links <= out <= links


def test_no_vectors_and_repeated_rows(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], SHAPE), Workspace(spark, "v")).count() == 0
    twice = spark.createDataFrame([(5, [1.0, 2.0], 1)] * 2, SHAPE)
    assert [tuple(r) for r in vector_dedup.link_vectors(twice, Workspace(spark, "v")).collect()] == [(5, 1, 5, True)] * 2


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SUBTREE", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 8)
    rows, odd = sample()
    odd = [r for r in odd if r[0] not in (901, 905)] + [(950, [1.0, 2.0], 0), (951, [3.0, 1.0], 0)]
    df = spark.createDataFrame(rows + odd, SHAPE)
    out = vector_search.search(df, F.col("vec_id") % 50 == 0, Workspace(spark, "s")).collect()
    whole = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    want = {(950, 1, 951, 256 * 3 * 256 + 512 * 256)}
    for q in range(0, len(rows), 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(len(rows)) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in out} == want and len(out) == len(want)


def test_negative_ids_are_candidates(spark):
    rows = [(0, [1.0, 0.0], 1), (-1, [3.0, 0.0], 1), (-7, [2.0, 0.0], 1), (5, [1.0, 1.0], 1)]
    out = vector_search.search(spark.createDataFrame(rows, SHAPE), F.col("vec_id") == 0, Workspace(spark, "s")).collect()
    assert [(r["rank"], r.vec_id) for r in sorted(out, key=lambda r: r["rank"])] == [(1, -1), (2, -7), (3, 5)]


def test_queries_skip_subtrees_that_cannot_win(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SUBTREE", 40)
    asked, ask = [], vector_search.ask

    def watched(*args):
        asked.append(ask(*args))
        return asked[-1]

    monkeypatch.setattr(vector_search, "ask", watched)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(20, 16))
    centres *= 3 / np.linalg.norm(centres, axis=1)[:, None]
    m = centres[np.arange(2000) % 20] + draw.normal(size=(2000, 16)) * 0.02
    df = spark.createDataFrame([(i, [float(np.float32(x)) for x in v], 1) for i, v in enumerate(m)], SHAPE)
    out = vector_search.search(df, F.col("vec_id") % 50 == 0, Workspace(spark, "s")).collect()
    whole = np.floor(m.astype(np.float32).astype(float) * 256).astype(int)
    for q in range(0, 2000, 50):
        best = sorted((i for i in range(2000) if i != q), key=lambda i: (-(whole[i] @ whole[q]), i))[:5]
        assert [r.vec_id for r in sorted((r for r in out if r.query_id == q), key=lambda r: r["rank"])] == best
    assert asked[0].count() == 40 and asked[1].count() < 0.3 * 40 * 50  # of 50 subtrees


def test_search_in_few_rows(spark):
    ask = lambda rows: vector_search.search(spark.createDataFrame(rows, SHAPE), F.col("vec_id") % 50 == 0, Workspace(spark, "s")).collect()
    assert ask([]) == [] and ask([(50, [1.0], 1)]) == []
    assert [tuple(r) for r in ask([(50, [1.0], 1), (7, [-1.0], 2)])] == [(50, 1, 7, -65536)]
