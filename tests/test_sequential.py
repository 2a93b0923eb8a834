"""The order-dependent request jobs against one-by-one brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from supplyline.operators.replay import give_in_order
from supplyline.plans import sequential
from supplyline.plans.common import tables
from supplyline.session import Workspace
from tests.oracle import data_dir

BLANKS = " \t\n\r\x00\x0b"


def brute_removals(requests, parts, shipments, projects):
    weight = {p: w for p, w in parts}
    city_of = dict(projects)
    rows = [(p.rstrip(" ") if p else p, j.rstrip(" ") if j else j) for p, j in shipments]
    count = {}
    for p, _ in rows:
        count[p] = count.get(p, 0) + 1
    removed, out = set(), {}
    for rid, city, at in sorted(requests, key=lambda r: (r[2], r[0])):
        c = None if city is None else city.strip(BLANKS)
        if c is None or len(c.encode("utf-8")) < 2:
            out[rid] = ("rejected", None, None, None)
            continue
        cands = {p for p, j in rows if p in weight and p not in removed and city_of.get(j) == c}
        if not cands:
            out[rid] = ("no_match", None, None, None)
            continue
        victim = min(cands, key=lambda p: (weight[p] is None, weight[p] or 0, p))
        removed.add(victim)
        out[rid] = ("removed", victim, weight[victim], count[victim])
    return out


def made_up_requests(projects, n, seed):
    """Made-up removal requests over the busiest cities, with untidy and
    invalid entries, so that cities compete for shared parts."""
    rng = random.Random(seed)
    cities = [c for _, c in projects if c]
    common = sorted(set(cities), key=lambda c: -cities.count(c))[:6]
    base = dt.datetime(2026, 1, 1)
    out = []
    for i in range(n):
        kind = rng.random()
        city = rng.choice(common)
        if kind < 0.08:
            city = rng.choice([None, "", " ", "x", "\tЯ "])
        elif kind < 0.2:
            city = f"  {city}\t"
        at = base + dt.timedelta(minutes=rng.randrange(0, 50))  # repeats break ties by id
        out.append((1000 + i, city, at))
    return out


@pytest.mark.parametrize("scale,n,slice_pairs", [("odd", 0, 2000), ("sf0.01", 0, 2000), ("sf0.01", 0, 20),
                                                 ("odd", 120, 2000), ("odd", 120, 60)])
def test_removals_match_one_by_one(spark, scale, n, slice_pairs):
    root = data_dir(scale)
    t = tables(spark, root)
    parts = [tuple(r) for r in t.parts.select("part_id", "weight").collect()]
    shipments = [tuple(r) for r in t.shipments_raw.select("part_id", "project_id").collect()]
    projects = [tuple(r) for r in t.projects.collect()]
    if n:
        reqs = made_up_requests(projects, n, seed=7)
        req_df = spark.createDataFrame(reqs, "request_id bigint, city string, received_at timestamp")
    else:
        req_df = t.removal_requests
        reqs = [tuple(r) for r in req_df.select("request_id", "city", "received_at").collect()]
    ws = Workspace(spark, "removal-test")
    got = {r["request_id"]: (r["status"], r["part_id"], r["weight"], r["shipments_removed"])
           for r in sequential.removal_outcomes(spark, req_df, t.parts, t.shipments, t.projects,
                                                ws, slice_pairs=slice_pairs).collect()}
    assert got == brute_removals(reqs, parts, shipments, projects)
    if n:
        assert sum(1 for v in got.values() if v[0] == "removed") > 30


def test_removals_write_final_tables(spark):
    root = data_dir("odd")
    t, ws = tables(spark, root), Workspace(spark, "removal-test")
    out = sequential.apply_removal_requests(spark, root, ws)
    assert out.count() == t.removal_requests.count()
    gone = {r.part_id for r in out.collect() if r.status == "removed"}
    assert gone
    for name, table in (("parts", t.parts), ("shipments", t.shipments)):
        left = [tuple(r) for r in table.collect() if r.part_id not in gone]
        assert sorted(map(repr, left)) == sorted(repr(tuple(r)) for r in spark.read.parquet(ws.path(name)).collect())


def test_per_request_templates_match_one_by_one(spark):
    root = data_dir("sf0.01")
    t = tables(spark, root)
    out = sequential.add_suppliers_per_request(spark, root).collect()
    activity = {r["supplier_id"]: 0 for r in t.suppliers.collect()}
    for r in t.shipments.groupBy("supplier_id").count().collect():
        if r["supplier_id"] in activity:
            activity[r["supplier_id"]] = r["count"]
    attrs = {r["supplier_id"]: (r["rating"], r["city"]) for r in t.suppliers.collect()}
    order = {r["request_id"]: (r["received_at"], r["request_id"])
             for r in t.supplier_requests.collect()}
    for row in sorted(out, key=lambda r: order[r["request_id"]]):
        template = min(activity, key=lambda s: (activity[s], s))
        assert row["template_id"] == template
        rating, city = attrs[template]
        assert (row["rating"], row["city"]) == (rating if rating is not None else 0,
                                                city if city is not None else "")
        assert row["supplier_id"] not in activity
        activity[row["supplier_id"]] = 0
        attrs[row["supplier_id"]] = (row["rating"], row["city"])


def test_prior_minimum_over_many_partitions(spark):
    rows = [(i, f"k{random.Random(i).randrange(10**6):06d}") for i in range(500)]
    df = spark.createDataFrame(rows, "request_id bigint, v string").withColumn(
        "received_at", F.lit(dt.datetime(2026, 1, 1)))
    out = {r["request_id"]: r["_prior_min"] for r in
           sequential.prior_minimum(df, "v", ["received_at", "request_id"],
                                    Workspace(spark, "prior-min"), partitions=7).collect()}
    best = None
    for i, v in rows:
        assert out[i] == best
        best = v if best is None else min(best, v)



@pytest.mark.parametrize("seed", range(30))
def test_slice_matches_one_by_one(seed):
    """Walking the parts in order gives each request the lightest part of its
    city that no earlier request took, ties in time broken by id."""
    import pandas as pd

    rng = random.Random(seed)
    big = 7 * 10**18  # ids beyond float precision must survive the replay
    cities = ["Рим", "Париж", "Осло", "Нет"][:rng.randrange(1, 5)]
    pool = [f"P{i}" for i in range(rng.randrange(1, 25))]
    lists = {c: sorted(rng.sample(pool, rng.randrange(0, len(pool) + 1)), key=lambda p: int(p[1:]))
             for c in cities[:-1] or cities}
    reqs = [(rng.randrange(0, 10), big + i, rng.choice(cities)) for i in range(rng.randrange(1, 40))]
    rows = [(city, 0, None, ts, tid) for ts, tid, city in reqs]
    rows += [(c, int(p[1:]) + 1, p, 0, 0) for c, ps in lists.items() for p in ps]
    rng.shuffle(rows)
    pdf = pd.DataFrame(rows, columns=["city", "pos", "part_id", "ts", "tid"])
    given = give_in_order(pdf)
    got = dict(zip(given["request_id"], given["part_id"]))
    removed = set()
    for ts, tid, city in sorted(reqs):
        free = [p for p in lists.get(city, []) if p not in removed]
        want = free[0] if free else None
        removed.add(want)
        assert got.get(tid) == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_candidates_are_the_lightest_weight_groups(spark, scale):
    """Per city: every part whose weight group starts within its first ``bound`` parts."""
    from pyspark.sql import Window

    t = tables(spark, data_dir(scale))
    cities = t.projects.where(F.col("city").isNotNull()).select("city").distinct()
    pairs = sequential.city_candidate_parts(t.parts, t.shipments, t.projects, cities)
    ranked = pairs.withColumn("_first", F.rank().over(Window.partitionBy("city").orderBy(F.asc_nulls_last("weight"))))
    for bound in (1, 3, 40, 5000):
        got = sequential.removal_candidates(t.parts, t.shipments, t.projects, cities, bound)
        want = ranked.where(F.col("_first") <= bound)
        cols = ["city", "part_id"]
        assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
