"""Invariants and failure modes of table changes."""

import pytest

from supplyline.operators.keys import assign_unique_keys
from supplyline.plans import reports, workloads
from supplyline.session import Workspace
from tests.fixture import PARTS, write_tables
from tests.oracle import data_dir


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("changes")))


def test_swap_keeps_rows_and_is_not_undone_by_a_second_run(spark, root, tmp_path):
    once = workloads.swap_city_min_weights(spark, root)
    assert once.count() == len(PARTS)
    again = write_tables(spark, str(tmp_path), parts=[tuple(r) for r in once.collect()])
    twice = {r.part_id: r.weight for r in workloads.swap_city_min_weights(spark, again).collect()}
    assert twice["P2"] == 10 and twice["P3"] == 20
    assert twice != {p[0]: p[3] for p in PARTS}


def test_threshold_counts_never_rise(spark):
    rows = reports.threshold_sweep(spark, data_dir("sf0.01")).collect()
    by = {}
    for r in rows:
        by.setdefault(r.supplier_id, []).append((r.threshold, r.shipment_count))
    for counts in by.values():
        counts.sort()
        assert all(a[1] >= b[1] for a, b in zip(counts, counts[1:]))
        assert len(counts) == 6


def test_keys_stay_unique_in_a_tiny_key_space(spark):
    reqs = spark.createDataFrame([(i,) for i in range(400)], "request_id bigint")
    existing = spark.createDataFrame([("S0",), ("S1",), ("SA",)], "supplier_id string")
    keys = assign_unique_keys(spark, reqs, existing, Workspace(spark, "keys-test"), digits=1).collect()
    ids = {k.supplier_id for k in keys}
    assert len(keys) == len(ids) == 400 and not ids & {"S0", "S1", "SA"} and max(map(len, ids)) <= 5
