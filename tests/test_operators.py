"""Operators against DuckDB's own ANY/ALL and brute-force division."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from supplyline.operators.relational import (compare_all, compare_any, divide,
                                             find_duplicates, page, top_k_per_group)
from supplyline.session import Workspace


def random_sets(seed):
    rng = random.Random(seed)
    xs = [rng.choice([None] + list(range(6))) for _ in range(rng.randrange(0, 8))]
    vs = [rng.choice([None] + list(range(6))) for _ in range(rng.randrange(0, 5))]
    if rng.random() < 0.3:
        vs = [v for v in vs if v is not None]
    return xs, vs


def duck_compare(xs, vs, op, quant):
    con = duckdb.connect()
    con.execute("CREATE TABLE x(i INT, v INT)")
    con.execute("CREATE TABLE s(v INT)")
    if xs:
        con.executemany("INSERT INTO x VALUES (?, ?)", list(enumerate(xs)))
    if vs:
        con.executemany("INSERT INTO s VALUES (?)", [(v,) for v in vs])
    rows = con.execute(f"SELECT i FROM x WHERE v {op} {quant} (SELECT v FROM s)").fetchall()
    return sorted(r[0] for r in rows)


@pytest.mark.parametrize("op", [">", ">=", "<", "<=", "=", "<>"])
def test_any_and_all_follow_sql(spark, op):
    for seed in range(12):
        xs, vs = random_sets(seed)
        x = spark.createDataFrame(list(enumerate(xs)), "i int, v int")
        s = spark.createDataFrame([(v,) for v in vs], "v int")
        got_any = sorted(r.i for r in compare_any(x, "v", op, s, "v").collect())
        assert got_any == duck_compare(xs, vs, op, "ANY"), (seed, xs, vs)
        if op != "<>" or True:
            got_all = sorted(r.i for r in compare_all(x, "v", op, s, "v").collect())
            assert got_all == duck_compare(xs, vs, op, "ALL"), (seed, xs, vs)


def test_division_matches_brute_force(spark):
    rng = random.Random(3)
    for _ in range(8):
        pairs = [(rng.randrange(5), rng.choice([None, 0, 1, 2, 3])) for _ in range(rng.randrange(0, 20))]
        divisor = [rng.choice([None, 0, 1, 2, 3]) for _ in range(rng.randrange(0, 4))]
        cands = spark.createDataFrame([(k,) for k in range(6)], "k int")
        p = spark.createDataFrame(pairs, "k int, item int")
        d = spark.createDataFrame([(v,) for v in divisor], "item int")
        need = {v for v in divisor if v is not None}
        want = sorted(k for k in range(6) if need <= {i for kk, i in pairs if kk == k})
        assert sorted(r.k for r in divide(cands, p, d, "k", "item").collect()) == want


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("a", 4), ("b", 5)], "k string, q int")
    got = sorted((r.q, r.k, r.dup_count) for r in find_duplicates(df, ["k"]).collect())
    assert got == [(1, None, 2), (2, None, 2), (3, "a", 2), (4, "a", 2)]


def test_pages_cover_the_table_without_overlap(spark):
    rows = [(i, (i * 7) % 5 if i % 6 else None) for i in range(37)]
    df = spark.createDataFrame(rows, "id int, r int")
    order = [F.desc_nulls_last("r"), F.asc("id")]
    seen = []
    for off in range(0, 40, 10):
        seen += [(x.position, x.id) for x in page(df, order, off, 10, Workspace(spark, "page-test"), pieces=6).collect()]
    assert sorted(p for p, _ in seen) == list(range(1, 38))
    ranked = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [i for _, i in sorted(seen)] == [i for i, _ in ranked]


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", i, i % 97) for i in range(3000)] + [("cold", i, i) for i in range(2)]
    df = spark.createDataFrame(rows, "g string, id int, v int").repartition(8)
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3).collect()
    hot = sorted((r.position, r.id) for r in got if r.g == "hot")
    assert hot == [(1, 96), (2, 193), (3, 290)]
    assert len([r for r in got if r.g == "cold"]) == 2


def test_range_predicates_cover_every_row_once():
    from supplyline.sources.jdbc import range_predicates
    from tests.oracle import data_dir, duck
    con = duck(data_dir("odd"))
    preds = range_predicates("city", ["Б", "М", "Т"])
    total = con.sql("SELECT count(*) FROM suppliers").fetchall()[0][0]
    covered = sum(con.sql(f"SELECT count(*) FROM suppliers WHERE {p}").fetchall()[0][0] for p in preds)
    assert covered == total
    hits = con.sql("SELECT count(*) FROM suppliers WHERE " + " AND ".join(
        f"coalesce({p}, false) = false" for p in preds)).fetchall()[0][0]
    assert hits == 0
