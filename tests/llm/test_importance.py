import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from supplyline.llm import importance
from supplyline.session import Workspace


def grams(text):
    """Every run of one to three words, in the plainest way."""
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def buckets(text):
    return Counter(zlib.crc32(g.encode()) % 10_000 for g in grams(text)[0])


TEXTS = ["", None, "one", "Two words", "Ünï-code 日本 ÄÖ, it's 3 o'clock_now!", " \t\n--- ", "a b c " * 40,
         "The river runs; the RIVER runs again and again. " * 5, "the quick brown fox jumps over the lazy dog near a river bank " * 3]


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_buckets_do_not_depend_on_the_pieces(monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    for text in TEXTS:
        assert Counter(importance.run_buckets((text or "").encode())) == buckets(text)


def expected(rows, target, percent, seed=42):
    ours, wanted = (sum((buckets(t) for t in texts), Counter()) for texts in ([t for _, t in rows], target))
    size, want = sum(ours.values()) + 10_000, sum(wanted.values()) + 10_000
    out = []
    for i, text in rows:
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * size / ((ours[b] + 1) * want))) for b, n in buckets(text).items())
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(grams(text)[0]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), grams(text)[1] >= 20))
    may = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n + 1 for n, r in enumerate(may[:percent * len(may) // 100])}
    return {(*r[:4], rank.get(r[0])) for r in out}


def test_draw_equals_plain_computation(spark, documents):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(90)] + [(100 + i, f"word{i} tree{i % 7} " * (5 + i)) for i in range(40)]
    target = ["the river runs near the bank", None, "tree3 tree4 again"]
    out = importance.resample(documents(rows).withColumn("score", F.lit("old")), spark.createDataFrame([(t,) for t in target], "text string"),
                              Workspace(spark, "draw"), percent=30)
    assert dict(out.dtypes) == {"doc_id": "bigint", "n_features": "bigint", "weight": "bigint", "score": "bigint", "rank": "bigint"}
    assert {tuple(r) for r in out.collect()} == expected(rows, target, 30) and out.count() == len(rows)


def test_target_like_documents_are_preferred(spark, documents):
    rows = [(i, f"{'harbour ships sail' if i % 4 == 0 else 'mountain goats climb'} number{i} " * 8) for i in range(200)]
    out = importance.resample(documents(rows), spark.createDataFrame([("ships sail from the harbour",)] * 50, "text string"), Workspace(spark, "draw"), percent=10)
    drawn = [r.doc_id for r in out.where("rank is not null").collect()]
    assert len(drawn) == 20 and all(i % 4 == 0 for i in drawn)


def test_no_rows_and_repeated_rows(spark, documents):
    none = documents([])
    assert importance.resample(none, none, Workspace(spark, "draw")).count() == 0
    twice = importance.resample(documents([(1, "w " * 30)] * 4), none, Workspace(spark, "draw"), percent=50).collect()
    assert sorted((r.rank or 9) for r in twice) == [1, 2, 9, 9] and len({r.score for r in twice}) == 1
