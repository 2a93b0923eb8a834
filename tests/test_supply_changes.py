"""Jobs that follow suppliers through time, match their records and plan who delivers what.

Each is compared with a plain loop in Python over whole generated tables, and
runs on tables full of odd rows.
"""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import pytest

from supplyline.plans import history, ingest, matching, quarantine
from supplyline.plans.common import tables
from supplyline.session import Workspace
from tests.fixture import write_tables
from tests.oracle import data_dir

BLANKS = " \t\n\r\x00\x0b"


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, data_dir("sf0.001"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(found, expected):
    assert Counter(map(tuple, found.collect())) == Counter(expected) and len(expected) > 0


# --- history -----------------------------------------------------------------

def valid_changes(t):
    """By supplier, its valid changes in order, one per instant: (changed_at, change_id, op, row)."""
    last = {}
    for r in sorted(set(t.supplier_changes.collect()), key=lambda r: (r.changed_at, r.change_id)):
        if r.op.lower() in ("insert", "update", "delete"):
            last[r.supplier_id, r.changed_at] = (r.changed_at, r.change_id, r.op.lower(), (r.supplier_id, r.name, r.rating, r.city))
    changes = defaultdict(list)
    for (supplier, _), change in last.items():
        changes[supplier].append(change)
    return changes


def expected_history(t):
    changes, stored = valid_changes(t), {r.supplier_id: tuple(r) for r in t.suppliers.collect()}
    out = []
    for supplier in changes.keys() | stored.keys():
        steps = ([(None, 0, "insert", stored[supplier])] if supplier in stored else []) + changes[supplier]
        for (at, _, op, row), after in zip(steps, [s[0] for s in steps[1:]] + [None]):
            if op != "delete":
                out.append((*row, at, after))
    return out


def test_history_equals_plain_loop(spark, t):
    found = history.supplier_history(spark, t.root)
    assert found.columns == ["supplier_id", "name", "rating", "city", "valid_from", "valid_to"]
    same(found, expected_history(t))


def test_open_versions_are_the_merged_table(spark):
    root = data_dir("sf0.01")
    now = history.supplier_history(spark, root).where("valid_to IS NULL").drop("valid_from", "valid_to")
    same(now, rows(ingest.apply_supplier_changes(spark, root)))


def test_request_context_equals_plain_loop(spark, t):
    changes, stored = valid_changes(t), {r.supplier_id for r in t.suppliers.collect()}
    everything = sorted({(r.changed_at, r.change_id) for r in t.supplier_changes.collect() if r.op.lower() in ("insert", "update", "delete")})
    expected = []
    for r in t.supplier_requests.collect():
        there = set(stored)
        for supplier, steps in changes.items():
            before = [s for s in steps if s[0] <= r.received_at]
            if before:
                (there.discard if before[-1][2] == "delete" else there.add)(supplier)
        at, change = max((c for c in everything if c[0] <= r.received_at), default=(None, None))
        expected.append((r.request_id, len(there), change, at))
    same(history.request_context(spark, t.root), expected)


# --- matching ----------------------------------------------------------------

def folded(text):
    return None if text is None else unicodedata.normalize("NFC", text).lower().strip(BLANKS) or None


def test_standard_cities_equal_plain_loop(spark, t):
    stored = [(name, r[0], r.city) for name in matching.CITY_TABLES for r in t.read(name).collect()]
    tidy = [unicodedata.normalize("NFC", c).strip(BLANKS) if c else None for _, _, c in stored]
    votes = Counter(c for c in tidy if c)
    best = {}
    for city, _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
        best.setdefault(city.lower(), city)
    expected = [(name, key, best[c.lower()] if c else None) for (name, key, _), c in zip(stored, tidy)]
    same(matching.standardize_cities(spark, t.root), expected)


def test_standard_cities_stay_and_other_columns_too(spark, t, tmp_path):
    ws = Workspace(spark, "cities", str(tmp_path))
    once = matching.run_standardize_cities(t, ws)
    for name, df in once.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
        same(df.drop("city"), rows(t.read(name).drop("city")))
    again = matching.run_standardize_cities(tables(spark, str(tmp_path)), Workspace(spark, "cities", str(tmp_path)))
    for name, df in again.items():
        same(df, rows(once[name]))


SUPPLIERS = [("S1", "Anna GmbH", 3, "Осло"), ("S2", " anna gmbh\t", 4, "ОСЛО"), ("S3", "Anna GmbH", 5, "Рим"),
             ("S4", "Bau Müller", 1, "Рим"), ("S10", "BAU MÜLLER", None, "Рим\n"), ("S5", None, 1, "Рим"),
             ("S6", None, 1, "Рим"), ("S7", "  ", 1, "Рим"), ("S8", "  ", 1, "Рим"), ("S9", "Anna GmbH", 1, None)]


def test_merged_suppliers_hand_over_their_shipments(spark, tmp_path):
    shipments = [("S2    ", "P1    ", "J1    ", 5)] * 3 + [("S4    ", "P2    ", "J1    ", None), ("S1    ", "P2    ", "J2    ", 7),
                                                           (None, "P1    ", "J1    ", 1), ("S99   ", "P1    ", None, 2)]
    root = write_tables(spark, str(tmp_path), suppliers=SUPPLIERS, shipments=shipments)
    found = {r.supplier_id: (r.survivor_id, r.shipments_moved) for r in matching.merge_duplicate_suppliers(spark, root).collect()}
    # "S10" sorts before "S4", so it is the one that stays
    assert found == {s[0]: (s[0], 0) for s in SUPPLIERS} | {"S2": ("S1", 3), "S4": ("S10", 1)}
    ws = Workspace(spark, "merge", str(tmp_path))
    matching.run_merge_duplicate_suppliers(tables(spark, root), ws)
    after = spark.read.parquet(ws.path("shipments"))
    assert Counter(r.supplier_id for r in after.collect()) == {"S1": 4, "S10": 1, None: 1, "S99": 1}
    same(after.drop("supplier_id"), rows(tables(spark, root).shipments.drop("supplier_id")))
    assert {r.supplier_id for r in spark.read.parquet(ws.path("suppliers")).collect()} == {s[0] for s in SUPPLIERS} - {"S2", "S4"}


def test_duplicates_equal_plain_loop(spark, t):
    stored = [(r.supplier_id, folded(r.name), folded(r.city)) for r in t.suppliers.collect()]
    first = {}
    for supplier, name, city in sorted(stored):
        first.setdefault((name, city) if name and city else supplier, supplier)
    survivor = {s: first[(n, c) if n and c else s] for s, n, c in stored}
    moved = Counter(r.supplier_id for r in t.shipments.collect() if survivor.get(r.supplier_id, r.supplier_id) != r.supplier_id)
    same(matching.merge_duplicate_suppliers(spark, t.root), [(s, survivor[s], moved[s]) for s, _, _ in stored])


def one_error(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if a == b or min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_screening_equals_plain_loop(spark, t, tmp_path):
    noon = dt.datetime(2026, 3, 1, 12)  # all names below are made up for the test
    names = ["Anna GmbX", "Ann GmbH", "anna gmbh", "Karl & Co", "Karl & Co.", "KARL & CO", "Kxrl & Co", "", "0", None, " a ", "abcd", "abce", "Я", "Bau Müllerx", "ab"]
    made_up = [(i, name, noon + dt.timedelta(minutes=i // 2)) for i, name in enumerate(names)]
    root = write_tables(spark, str(tmp_path), suppliers=SUPPLIERS, supplier_requests=made_up)
    for t in (t, tables(spark, root)):
        owners = defaultdict(list)
        for r in t.suppliers.collect():
            owners[folded(r.name)].append(r.supplier_id)
        seen, expected = [], []
        for r in sorted(t.supplier_requests.collect(), key=lambda r: (r.received_at, r.request_id)):
            name, owner = folded(r.name), None
            if r.name in (None, "", "0"):
                status = "missing"
            elif len(r.name.strip(BLANKS).encode()) < 2:
                status = "too_short"
            else:
                near = [s for n, ids in owners.items() if n and one_error(n, name) for s in ids]
                if name in owners:
                    status, owner = "known", min(owners[name])
                elif name in seen:
                    status = "repeated"
                elif near or any(one_error(n, name) for n in seen):
                    status, owner = "similar", min(near, default=None)
                else:
                    status = "new"
                seen.append(name)
            expected.append((r.request_id, status, owner))
        same(matching.screen_supplier_requests(spark, t.root), expected)


def test_names_meet_without_being_sent_to_all_tasks(spark, tmp_path):
    spark.createDataFrame([("abcdef",), ("abcde",), ("abXdef",), ("zzzzzz",), ("abc",), ("abcd",)], "name string").write.parquet(f"{tmp_path}/names")
    found = matching.similar_names(spark.read.parquet(f"{tmp_path}/names"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(rows(found)) == [("abXdef", "abcdef"), ("abcde", "abcdef"), ("abcdef", "abXdef"), ("abcdef", "abcde")]


# --- planning ----------------------------------------------------------------

def greedy(pairs):
    """How many suppliers the plain greedy rule names."""
    parts, n = defaultdict(set), 0
    for part, supplier in pairs:
        parts[supplier].add(part)
    open_ = {part for part, _ in pairs}
    while open_:
        best = min(parts, key=lambda s: (-len(parts[s] & open_), s))
        open_ -= parts[best]
        n += 1
    return n


# --- quarantine --------------------------------------------------------------

def test_revalidated_shipments_equal_plain_loop(spark, t):
    before = {r.supplier_id for r in t.suppliers.collect()}
    after = {version[0] for version in expected_history(t) if version[5] is None}
    parts, projects = ({r[0] for r in df.collect()} for df in (t.parts, t.projects))
    names = {(True, True): "kept", (False, True): "released", (True, False): "withdrawn", (False, False): "held"}
    expected = []
    for r in t.shipments.collect():
        sound = r.part_id in parts and r.project_id in projects
        expected.append((*r, names[sound and r.supplier_id in before, sound and r.supplier_id in after]))
    found = quarantine.revalidate_shipments(spark, t.root)
    same(found, expected)
    assert {r.outcome for r in found.collect()} == set(names.values())


def test_outsized_shipments_equal_plain_loop(spark, t):
    usual, stored = {}, rows(t.shipments.select("supplier_id", "part_id", "project_id", "qty"))
    positive = sorted((r[1], r[3]) for r in stored if r[1] and r[3] and r[3] > 0)
    for part, many in groupby(positive, key=lambda r: r[0]):
        many = [q for _, q in many]
        usual[part] = many[(len(many) - 1) // 2]
    outsized = [(*r, usual[r[1]]) for r in stored if r[1] and r[3] and r[3] > 0 and r[3] >= 20 * usual[r[1]]]
    found = quarantine.quarantine_outsized_shipments(spark, t.root)
    same(found, outsized)
    clean = spark.read.parquet(str(Path(found.inputFiles()[0].removeprefix("file:")).parent.parent / "shipments"))
    same(clean.unionByName(found.drop("usual_qty")), stored)
