import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from supplyline.llm import toxicity
from supplyline.session import Workspace

CALM = "river stone market winter garden letter morning bridge window harvest".split()


def plain_logit(machine, places):
    """The formula of a factorization machine, pair by pair."""
    pairs = sum(machine.factors[a] @ machine.factors[b] for i, a in enumerate(places) for b in places[:i])
    return machine.bias + sum(machine.weights[a] for a in places) + pairs


def test_logits_equal_the_formula():
    rng = np.random.default_rng(1)
    machine = toxicity.Machine(np.arange(6), 0.3, rng.normal(size=6), rng.normal(size=(6, 4)))
    sets = [[0, 3, 5], [], [2], [0, 1, 2, 3, 4, 5]]
    text, term = (np.array(x) for x in zip(*[(i, t) for i, s in enumerate(sets) for t in s]))
    assert machine.logits(text, term, 4) == pytest.approx([plain_logit(machine, s) for s in sets])


@pytest.mark.parametrize("size", [3, 40, 1 << 20])
def test_terms_of_long_texts_do_not_depend_on_the_slices(monkeypatch, size):
    texts = pa.array(["One, two; THREE vierzehnte äöü.", None, "", "word " * 20 + "end", "x" * 90])
    expected = toxicity.terms(texts)
    monkeypatch.setattr(toxicity, "SLICE", size)
    assert all(np.array_equal(a, b) for a, b in zip(toxicity.terms(texts), expected))
    assert set(expected[0]) == {0, 3, 4}


def made_up(n, seed=0):
    """Texts made up for the test: "zorgs" (a group) and "blip" (an insult) are toxic only together."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        group, insult = i % 2 == 0, i % 3 == 0
        words = rng.choices(CALM, k=rng.randint(5, 60)) + ["zorgs"] * group + ["Blip!"] * insult
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(group and insult)))
    return rows


def test_learns_what_two_terms_say_together(spark, documents):
    rows = made_up(1800)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i >= 600], "doc_id long, toxic int")
    machine = toxicity.fit(documents([r[:2] for r in rows]), labels, Workspace(spark, "toxicity"))
    scores = {r.doc_id: r.score for r in toxicity.score(documents([r[:2] for r in rows[:600]]), machine).collect()}
    assert sum((scores[i] >= 0.5) == y for i, _, y in rows[:600]) >= 590
    assert max(scores[i] for i in range(600) if i % 6 in (2, 3, 4)) < 0.5  # a group or an insult alone


def test_odd_rows(spark, documents):
    rows = [(i, f"{'scum' if i % 4 == 0 else 'calm'} words {i}") for i in range(200)]  # made up for the test
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [(1, None), (999, 1), (None, 1), (2, 7), (3, 0)]
    machine = toxicity.fit(documents(rows).withColumn("toxic", F.lit("x")), spark.createDataFrame(labels, "doc_id long, toxic int"), Workspace(spark, "toxicity"))
    odd = documents([(1, None), (2, ""), (3, "tree " * 300_000 + "scum"), (3, "tree " * 300_000 + "scum"), (None, "scum")]).withColumn("score", F.lit("x"))
    found = [(r.doc_id, r.score > 0.5) for r in toxicity.score(odd, machine).collect()]
    assert sorted(found, key=str) == [(1, False), (2, False), (3, True), (3, True), (None, True)]
    assert toxicity.score(documents([]), machine).count() == 0
    nothing = toxicity.fit(documents(rows), spark.createDataFrame([], "doc_id long, toxic int"), Workspace(spark, "toxicity"))
    assert nothing is None and {r.score for r in toxicity.score(documents(rows), nothing).collect()} == {0.0}


def test_documents_held_out_are_told_apart(spark, larger_tables):
    found = toxicity.document_toxicity(spark, larger_tables)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    judged = found.where("held_out").join(spark.read.parquet(f"{larger_tables}/labels.parquet"), "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in judged if r.toxic == 1]
    assert np.mean(toxic) > 0.8 and np.mean([r.predicted for r in judged if r.toxic == 0]) < 0.01
