"""Sketch answers stay inside their stated error bounds."""

import pytest

from supplyline.plans import approx
from tests.oracle import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_project_sizes(spark, scale):
    root = data_dir(scale)
    exact = dict(duck(root).sql(approx.PROJECT_SIZES_EXACT_SQL).fetchall())
    got = dict((r[0], r[1]) for r in approx.approx_project_sizes(spark, root).collect())
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - v) <= max(0.15 * v, 1) for k, v in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_load_quantiles(spark, scale):
    root = data_dir(scale)
    loads = sorted(r[0] for r in duck(root).sql(approx.LOADS_EXACT_SQL).fetchall())
    n = len(loads)
    for r in approx.approx_load_quantiles(spark, root).collect():
        assert r.load in loads
        lo = sum(1 for v in loads if v < r.load) + 1
        hi = sum(1 for v in loads if v <= r.load)
        assert lo <= (r.p + 0.01) * n and hi >= (r.p - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_counts(spark, scale):
    root = data_dir(scale)
    exact = duck(root).sql(approx.DISTINCT_PAIRS_EXACT_SQL).fetchall()[0]
    got = approx.approx_distinct_pairs(spark, root).first()
    for e, g in zip(exact, got):
        assert abs(g - e) <= 0.02 * e


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_heavy_hitters(spark, scale):
    root = data_dir(scale)
    rows = duck(root).sql(approx.SUPPLIER_ROWS_EXACT_SQL).fetchall()
    got = {r[0]: r[1] for r in approx.heavy_hitter_suppliers(spark, root).collect()}
    total = rows[0][2]
    for sid, n, _ in rows:
        if n >= 0.01 * total:
            assert sid in got
        if n < 0.009 * total:
            assert sid not in got
        if sid in got:
            assert abs(got[sid] - n) <= 0.001 * total
    assert "S1" in got


def test_project_sizes_keep_no_full_sketch_per_project(spark):
    plan = approx.approx_project_sizes(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "hll_sketch_agg" in plan.lower() or "hllsketchagg" in plan.lower()
