"""Reports over the hand-made fixture, with rows worked out by hand.

Loads (weight x quantity) by shipment, in the fixture's order: S1 ships 5000 to
J1, 1700, 1000 and 250 to J3, 1010 to J1, 4 to J3 and an unknown one to J3; S2
ships 3400 to J3 and 6000 to J2; S3 ships 7 to J4; S4 ships 4990, 6025 and 6025
to J4; S7 ships an unknown one to J6.
"""

import pytest

from supplyline.plans import reports
from tests.fixture import write_tables

EXPECTED = {
    reports.least_active_suppliers: [("S5", None, None), ("S6", 0, "Афины"), ("S3", 30, "Париж"), ("S7", 35, "Рим"), ("S2", 10, "Париж")],
    # peaks among S2 and S3, the suppliers in Paris; half of 7 is cut to 3
    reports.half_peak_per_part: [("P2", 3400, 1700), ("P3", 6000, 3000), ("P6", 7, 3)],
    reports.supplier_scorecard: [("S1", "Лондон", 7, 7, 2, 770, 8964), ("S2", "Париж", 2, 2, 2, 500, 9400), ("S3", "Париж", 1, 1, 1, 7, 7),
                                 ("S4", "Лондон", 3, 2, 1, 981, 17040), ("S5", None, 0, 0, 0, 0, 0), ("S6", "Афины", 0, 0, 0, 0, 0),
                                 ("S7", "Рим", 1, 1, 1, 0, 0)],
    reports.city_flow_matrix: [("лондон", "париж", 2, 601, 6010), ("париж", "париж", 1, 300, 6000), ("лондон", "рим", 5, 169, 2954),
                               ("париж", "рим", 1, 200, 3400), ("лондон", "афины", 3, 981, 17040), ("париж", "афины", 1, 7, 7),
                               ("рим", "осло", 1, 0, 0)],
    reports.local_supply_share: [("париж", 901, 300, 300 / 901), ("афины", 988, 0, 0.0), ("рим", 369, 0, 0.0)],
    reports.top_suppliers_per_city: [("Лондон", 1, "S4", 17040), ("Лондон", 2, "S1", 8964), ("Париж", 1, "S2", 9400), ("Париж", 2, "S3", 7)],
    # J2's city is typed " ПАРИЖ " and stands alone; P1 and P5 weigh the same in J1, the lower id goes first
    reports.lightest_part_per_city: [(" ПАРИЖ ", "P3", 20, 1, 2), ("Афины", "P6", 1, 3, 2), ("Осло", "P7", None, 1, 2),
                                     ("Париж", "P1", 10, 2, 2), ("Рим", "P6", 1, 5, 2)],
    reports.project_profile: [("J1", "Париж", 2, 1, 2, 601, 6010, True), ("J2", " ПАРИЖ ", 1, 1, 1, 300, 6000, True),
                              ("J3", "Рим", 6, 2, 5, 369, 6354, False), ("J4", "Афины", 4, 2, 3, 988, 17047, True),
                              ("J5", "Лондон", 0, 0, 0, 0, 0, True), ("J6", "Осло", 1, 1, 1, 0, 0, True)],
    # a band counts all parts of the projects that have a load in it
    reports.load_band_sweep: [(0, 999, 2, 6), (1000, 1999, 2, 7), (2000, 2999, 0, 0), (3000, 3999, 1, 5), (4000, 4999, 1, 3),
                              (5000, 5999, 1, 2), (6000, 6999, 2, 4), *[(n, n + 999, 0, 0) for n in range(7000, 20000, 1000)]],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("reports")))


@pytest.mark.parametrize("job", EXPECTED, ids=[job.__name__ for job in EXPECTED])
def test_rows_worked_out_by_hand(spark, root, job):
    found = [tuple(r) for r in job(spark, root).collect()]
    assert sorted(found, key=repr) == sorted(EXPECTED[job], key=repr)


def test_the_least_active_come_first(spark, root):
    assert [r.supplier_id for r in reports.least_active_suppliers(spark, root).collect()] == ["S5", "S6", "S3", "S7", "S2"]
