import pytest
import hashlib
import re

from supplyline.llm import secret_scan as scan

HEX = "0123456789abcdef" * 2
# All credentials here are made up for the test.
TEXTS = [
    None, "", "nothing here", f"é🙂 token = \"{HEX}\" and AKIA{'A1' * 8}, bye",
    "PassWord: abcdef passwd='abc' api_key=x.y/z=+_- APIKEY :  12345", "password: token = abcdefgh",
    "AKIAAKIAABCDEFGH AKIA" + "Z" * 15, "toKen=ſecret7 toſen=abcdefg", HEX[:23] + "g" + HEX,
    f"é🙂 token = \"{HEX}\" and AKIA{'A1' * 8}, bye",
]


def expected(text):
    kinds = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    return sorted((m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(kinds)
                  for m in pattern.finditer(text or "") if len(m[group]) >= least)


def test_report_equals_plain_search(spark, documents, table_dir):
    root = table_dir(documents=documents(list(enumerate(TEXTS))))
    rows = {r.doc_id: r for r in scan.secret_report(spark, root).collect()}
    assert len(rows) == len(TEXTS) and rows[3].n_assign == rows[3].n_access == rows[3].n_hex == 1
    for i, text in enumerate(TEXTS):
        spans = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in expected(text))
        assert rows[i].spans == spans
        assert rows[i].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()


def test_only_new_contents_and_rules_are_scanned(spark, documents, tmp_path):
    path = f"{tmp_path}/ledger"
    first = documents([(1, "token=abcdefg"), (2, "token=abcdefg"), (3, "plain")])
    assert scan.update_ledger(first, path, rules=scan.RULES[:1]).count() == 2
    assert scan.update_ledger(first, path, rules=scan.RULES[:1]).count() == 2
    grown = documents([(1, "token=abcdefg"), (4, f"new {HEX}")])
    ledger = scan.update_ledger(grown, path, rules=scan.RULES[:3]).collect()
    assert len(ledger) == 4
    assert sorted(r.rules for r in ledger)[:2] == [["access@1", "hex@1"], ["assign@1"]]
    rows = scan.with_findings(grown, spark.read.parquet(path), scan.blob_of("text")).collect()
    assert {r.doc_id: [x.kind for x in r.found] for r in rows} == {1: ["assign"], 4: ["hex"]}


def test_redaction_keeps_length_and_other_text(spark, documents, tmp_path):
    docs = documents(list(enumerate(TEXTS)))
    ledger = scan.update_ledger(docs, f"{tmp_path}/ledger")
    found = scan.with_findings(docs, ledger, scan.blob_of("text"))
    rows = {r.doc_id: r.clean for r in found.select("doc_id", scan.redact(found.text, found.found).alias("clean")).collect()}
    assert rows[0] is None and rows[2] == TEXTS[2] and len(rows[3]) == len(TEXTS[3])
    assert rows[3].startswith("é🙂 ***") and rows[3].endswith(", bye") and "AKIA" not in rows[3] and HEX not in rows[3]


def test_no_rows(spark, documents, table_dir):
    assert scan.secret_report(spark, table_dir(documents=documents([]))).count() == 0


@pytest.mark.parametrize("spans,expected", [
    ([], "0123456789"), ([(0, 10)], "*" * 10), ([(2, 4), (3, 6), (3, 5), (8, 9)], "01****67*9"), ([(1, 9), (2, 3)], "0********9")])
def test_overlapping_findings_are_hidden_once(spans, expected):
    assert scan.hide("0123456789", [a for a, _ in spans], [b for _, b in spans]) == expected


def test_a_text_full_of_findings_is_redacted_in_one_pass(spark, documents, tmp_path):
    docs = documents([(1, " ".join(f"{i:032x}" for i in range(100_000)))])  # made up for the test
    found = scan.with_findings(docs, scan.update_ledger(docs, f"{tmp_path}/ledger"), scan.blob_of("text"))
    assert set(found.select(scan.redact(found.text, found.found)).first()[0]) == {"*", " "}
