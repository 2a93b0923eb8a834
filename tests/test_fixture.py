"""Known answers on the hand fixture."""

import pytest
from pyspark.sql import functions as F

from supplyline.plans import audits, ingest, reports, subqueries, workloads
from tests.fixture import write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def ids(df, col="supplier_id"):
    return sorted(r[col] for r in df.select(col).collect())


def test_load_band_counts_all_parts_of_a_qualifying_project(spark, root):
    assert workloads.count_parts_in_load_band(spark, root).first()["part_count"] == 3


def test_load_band_without_match_gives_zero(spark, root):
    assert workloads.count_parts_in_load_band(spark, root, 100000, 200000).collect()[0][0] == 0


def test_swap_uses_both_minima_from_before(spark, root):
    out = {r["part_id"]: r["weight"] for r in workloads.swap_city_min_weights(spark, root).collect()}
    assert out == {"P1": 10, "P2": 20, "P3": 10, "P4": 10, "P5": 20, "P6": 1, "P7": None}


def test_swap_with_an_empty_city_gives_nulls(spark, root):
    out = {r["part_id"]: r["weight"] for r in
           workloads.swap_city_min_weights(spark, root, "Рим", "Берлин").collect()}
    assert out["P3"] is None and out["P4"] is None and out["P2"] == 17


def test_parts_below_half_peak(spark, root):
    assert ids(workloads.parts_below_half_peak(spark, root), "part_id") == ["P2", "P3"]


def test_suppliers_of_city_parts_normalises_the_city(spark, root):
    assert ids(workloads.suppliers_of_city_parts(spark, root, "париж")) == ["S1", "S2", "S4"]


def test_suppliers_of_small_projects(spark, root):
    assert ids(workloads.suppliers_of_small_projects(spark, root)) == ["S3", "S4", "S7"]


@pytest.mark.parametrize("city,victim", [("Париж", "P1"), (" Рим\t", "P6"), ("Осло", "P7")])
def test_delete_lightest_part(spark, root, city, victim):
    row = workloads.delete_lightest_part(spark, root, city).collect()
    assert [r["part_id"] for r in row] == [victim]


def test_delete_lightest_part_leaves_no_orphans(spark, root):
    from supplyline.session import Workspace
    ws = Workspace(spark, "fixture-delete")
    change = workloads.run_delete_lightest_part(spark, root, "Париж", ws)
    shipments = spark.read.parquet(change.paths["shipments"])
    parts = spark.read.parquet(change.paths["parts"])
    assert shipments.count() == 12 and parts.count() == 6
    assert shipments.join(parts, "part_id", "left_anti").count() == 0
    assert change.figures["shipments_removed"] == 2


@pytest.mark.parametrize("city", ["Лондон", "Z", "", None])
def test_delete_lightest_part_without_candidate_changes_nothing(spark, root, city):
    assert workloads.delete_lightest_part(spark, root, city).count() == 0


def test_shipments_over_threshold(spark, root):
    rows = [tuple(r) for r in workloads.shipments_over_threshold(spark, root).collect()]
    assert rows == [("S1", 2), ("S2", 2), ("S3", 0), ("S4", 3), ("S5", 0), ("S6", 0), ("S7", 0)]


def test_negative_threshold_is_raised_to_zero(spark, root):
    a = workloads.shipments_over_threshold(spark, root, -5).collect()
    b = workloads.shipments_over_threshold(spark, root, 0).collect()
    assert a == b


def test_add_suppliers_from_template(spark, root):
    rows = workloads.add_suppliers_from_template(spark, root).collect()
    assert sorted(r["request_id"] for r in rows) == [1, 5, 7]
    assert {(r["rating"], r["city"]) for r in rows} == {(0, "")}
    assert sorted(r["name"] for r in rows) == ["Ivan", "Ivan", "Я"]
    new_ids = [r["supplier_id"] for r in rows]
    assert len(set(new_ids)) == 3 and all(len(i) <= 6 and i.startswith("S") for i in new_ids)


def test_validate_requests(spark, root):
    got = {r["request_id"]: (r["name_clean"], r["status"])
           for r in ingest.validate_supplier_requests(spark, root).collect()}
    assert got == {1: ("Ivan", "valid"), 2: (None, "missing"), 3: (None, "missing"),
                   4: ("a", "too_short"), 5: ("Я", "valid"), 6: (None, "missing"),
                   7: ("Ivan", "valid")}


def test_division(spark, root):
    assert ids(subqueries.suppliers_covering_project_parts(spark, root, "J3")) == ["S1"]
    assert len(ids(subqueries.suppliers_covering_project_parts(spark, root, "J99"))) == 7


def test_constant_in_subquery(spark, root):
    assert ids(subqueries.suppliers_shipping_part(spark, root, "P2")) == ["S1", "S2"]


def test_scalar_subquery(spark, root):
    assert ids(subqueries.suppliers_in_city_of(spark, root, "S1")) == ["S1", "S4"]
    assert subqueries.suppliers_in_city_of(spark, root, "S5").count() == 0
    assert subqueries.suppliers_in_city_of(spark, root, "S404").count() == 0


def test_correlated_max(spark, root):
    got = {r["supplier_id"]: r["max_qty"] for r in subqueries.supplier_max_qty(spark, root).collect()}
    assert got == {"S1": 500, "S2": 300, "S3": 7, "S4": 499, "S5": None, "S6": None, "S7": None}


def test_any_and_all(spark, root):
    assert ids(subqueries.suppliers_rating_above_any(spark, root)) == ["S1", "S3", "S4", "S7"]
    assert ids(subqueries.suppliers_rating_above_all(spark, root)) == ["S7"]
    assert len(ids(subqueries.suppliers_rating_above_all(spark, root, "Берлин"))) == 7
    assert subqueries.suppliers_rating_above_any(spark, root, "Берлин").count() == 0


def test_all_with_a_null_in_the_set_qualifies_nobody(spark, tmp_path):
    sup = [("S1", "a", 50, "X"), ("S2", "b", None, "Y"), ("S3", "c", 1, "Y")]
    root = write_tables(spark, str(tmp_path), suppliers=sup)
    assert subqueries.suppliers_rating_above_all(spark, root, "Y").count() == 0
    assert ids(subqueries.suppliers_rating_above_any(spark, root, "Y")) == ["S1"]


def test_duplicates(spark, root):
    rows = reports.find_duplicate_shipments(spark, root).collect()
    assert [(r["supplier_id"], r["part_id"], r["project_id"], r["dup_count"]) for r in rows] == \
        [("S4", "P4", "J4", 2)] * 2


def test_qty_summary(spark, root):
    r = reports.qty_summary(spark, root).first()
    assert (r.row_count, r.value_count, r.distinct_count, r.sum_qty, r.min_qty, r.max_qty) == \
        (14, 13, 12, 2258, 4, 500)


def test_set_operations(spark, root):
    def cities(df):
        return sorted((r["city"] for r in df.collect()), key=lambda c: (c is None, c))
    assert cities(subqueries.cities_union(spark, root)) == ["Афины", "Лондон", "Осло", "Париж", "Рим", None]
    assert cities(subqueries.cities_intersect(spark, root)) == ["Лондон", "Осло", "Париж", "Рим"]
    assert cities(subqueries.cities_except(spark, root)) == ["Осло"]


def test_audits(spark, root):
    assert [tuple(r) for r in audits.audit_not_null(spark, root)
            .where(F.col("table_name") == "suppliers").collect()] == [("suppliers", "S5", "city")]
    assert ids(audits.audit_check_rating(spark, root)) == ["S6"]
    assert audits.audit_foreign_keys_shipments(spark, root).count() == 0


def test_foreign_key_orphan_is_found(spark, tmp_path):
    from tests.fixture import SHIPMENTS
    root = write_tables(spark, str(tmp_path), shipments=SHIPMENTS + [("S9    ", "P1    ", "J1    ", 1)])
    rows = audits.audit_foreign_keys_shipments(spark, root).collect()
    assert [(r["fk_name"], r["supplier_id"]) for r in rows] == [("supplier", "S9")]


def test_empty_tables_run(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), suppliers=[], parts=[], projects=[], shipments=[])
    assert workloads.count_parts_in_load_band(spark, root).first()["part_count"] == 0
    assert workloads.shipments_over_threshold(spark, root).count() == 0
    assert workloads.parts_below_half_peak(spark, root).count() == 0
    assert workloads.delete_lightest_part(spark, root).count() == 0
    with pytest.raises(ValueError):
        workloads.add_suppliers_from_template(spark, root)
