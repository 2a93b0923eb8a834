"""Supplier questions against answers counted by hand from a few shipments."""

import pytest

from supplyline.plans import reports, subqueries, workloads
from supplyline.session import Workspace
from tests.fixture import write_tables

SHIPMENTS = [("S1    ", "P1", "J1", 5), ("S1", "P2   ", "J1", 9), ("S2", "P1", "J2", 7), ("S2", None, "J1", 50), (None, "P1", "J1", 3),
             ("S3", "P2", "J2", None)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("supply")), shipments=SHIPMENTS)


def ids(df):
    return sorted(r.supplier_id for r in df.collect())


def test_padded_ids_are_the_same_ids(spark, root):
    for part in ("P1", "P1    "):
        assert ids(subqueries.suppliers_shipping_part(spark, root, part)) == ["S1", "S2"]
    for project in ("J1", "J1  "):
        assert ids(subqueries.suppliers_covering_project_parts(spark, root, project)) == ["S1"]
    for supplier in ("S1", "S1  "):
        totals = {r.part_id: r.total_qty for r in reports.part_totals_excluding_supplier(spark, root, supplier).collect()}
        assert totals == {"P1": 7, None: 50, "P2": None}


def test_largest_quantity(spark, root):
    top = {r[0]: r[-1] for r in subqueries.supplier_max_qty(spark, root).select("supplier_id", "max_qty").collect()}
    assert (top["S1"], top["S2"], top["S3"]) == (9, 50, None)


def test_small_projects(spark, root):
    # J1 uses P1 and P2, J2 uses P1 and P2
    assert ids(workloads.suppliers_of_small_projects(spark, root, 2)) == ["S1", "S2", "S3"]
    assert ids(workloads.suppliers_of_small_projects(spark, root, 1)) == []


def test_few_parts_are_told_from_many_with_and_without_shared_bits(spark, tmp_path):
    pairs = [(f"J{n}", f"P{i}") for n in range(1, 90, 4) for i in range(n)] + [("J0", None), (None, "P1")]
    df = spark.createDataFrame(pairs + pairs, "project_id string, part_id string")
    for most in (0, 3, 40, 70):
        small = workloads.small_projects(df, most, Workspace(spark, "sizes", str(tmp_path)))
        assert {r.project_id for r in small.collect()} == {"J0"} | {f"J{n}" for n in range(1, 90, 4) if n <= most}
