"""Template-based supplier creation on whole generated tables, checked
against a plain-Python walk over the same rows."""

import re
from collections import Counter

import pytest

from supplyline.plans import workloads
from tests.oracle import data_dir, duck

BLANKS = " \t\n\r\x00\x0b"


def expected_new_suppliers(root: str) -> tuple[dict, set]:
    """(request_id -> (name, rating, city), existing supplier ids) by brute force."""
    con = duck(root)
    suppliers = con.execute("SELECT supplier_id, rating, city FROM suppliers").fetchall()
    shipped = Counter(sid.rstrip(" ") for (sid,) in con.execute(
        "SELECT supplier_id FROM shipments").fetchall() if sid is not None)
    # least shipment rows first, ties to the lowest id by code point
    _, _, rating, city = min((shipped.get(sid, 0), sid, r, c) for sid, r, c in suppliers)
    out = {}
    for rid, name in con.execute("SELECT request_id, name FROM supplier_requests").fetchall():
        if name is None or name in ("", "0"):
            continue
        clean = name.strip(BLANKS)
        if len(clean.encode("utf-8")) < 2:
            continue
        out[rid] = (clean, 0 if rating is None else rating, "" if city is None else city)
    return out, {sid for sid, _, _ in suppliers}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_suppliers_match_brute_force(spark, scale):
    root = data_dir(scale)
    want, existing = expected_new_suppliers(root)
    rows = workloads.add_suppliers_from_template(spark, root).collect()
    got = {r["request_id"]: (r["name"], r["rating"], r["city"]) for r in rows}
    assert got == want
    new_ids = [r["supplier_id"] for r in rows]
    assert len(set(new_ids)) == len(new_ids)
    assert not set(new_ids) & existing
    assert all(re.fullmatch(r"S[0-9A-F]{1,5}", i) for i in new_ids)
