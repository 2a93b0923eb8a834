import math
import os
from collections import Counter

from pyspark.sql import functions as F

from supplyline.llm import language


def test_probabilities_sum_to_one():
    counts = Counter({"abab": 3, "baba": 2, "   a": 1, "aabb": 4, "abba": 1})
    probability, _, _ = language.kneser_ney(counts, 4)
    for context in ("aba", "aab", "zzz", ""):
        assert math.isclose(sum(probability(context + c) for c in "ab z"), 1, rel_tol=1e-9) or context == "zzz"


def test_arrays_give_the_same_score_as_the_model():
    texts = {"x": "the cat sat on the mat", "y": "das ist ein hund und ein haus"}
    counts = {}
    for name, text in texts.items():
        clean = "   " + text
        counts[name] = Counter(clean[i:i + 4] for i in range(len(clean) - 3))
    model = language.learn(counts)
    size = len(set("".join(texts.values()))) + 1
    probability, _, _ = language.kneser_ney(counts["x"], size)
    new = "The HUND, sat!"
    clean = "   the hund sat "
    want = -sum(math.log(probability(clean[i:i + 4])) for i in range(len(clean) - 3)) / (len(clean) - 3)
    assert math.isclose(model.entropies([new])[0][0, 0], want, rel_tol=1e-4)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = language.document_languages(spark, root)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text")
    rows = out.join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").select("lang", "lang_pred", "accepted").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert sum(r.accepted for r in rows) > 0.99 * len(rows)
    assert out.count() == truth.count()


def test_a_few_wrong_labels_do_not_switch_rejection_off(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    greek = "Η γάτα κάθεται στο χαλί και κοιτάζει τον κήπο από το παράθυρο του σπιτιού. " * 3
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. " * 3
    wrong = spark.createDataFrame([(10**6 + i, greek, "en") for i in range(8)], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, polish), (2, "Всички хора се раждат свободни и равни по достойнство и права. " * 3)], "doc_id long, text string")
    model = language.fit(docs.union(wrong))
    assert model.strange < 40
    assert not any(r.accepted for r in language.predict(new, model).collect())
    own = language.predict(docs.where("lang is not null and text is not null"), model).where("lang_pred <> 'und'")
    assert own.where("accepted").count() > 0.99 * own.count()


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "12 $$ \n"), (4, "the cat"), (4, "the cat"), (5, "ein hund " * 9000)])
    train = documents([(i, "the cat sat on a mat", "en") for i in range(9)] + [(10 + i, "ein hund und ein haus", "de") for i in range(9)])
    model = language.fit(train.union(documents([(50, None, "en"), (51, "text", None)])))
    rows = language.predict(docs.withColumn("score", F.lit("old")), model).collect()
    assert [(r.doc_id, r.lang_pred, r.accepted) for r in rows][:3] == [(i, "und", False) for i in (1, 2, 3)]
    assert [r.lang_pred for r in rows][3:] == ["en", "en", "de"] and all(0 <= r.score <= 1 for r in rows)
    assert language.fit(documents([(1, "no label")])) is None
    assert {r.lang_pred for r in language.predict(docs, None).collect()} == {"und"}
