from collections import Counter

import corpus_pipeline


def test_all_stages(spark, documents, table_dir):
    english = "the cat sat on the mat and then it went out to the garden where number {} was "
    rows = [(i, (english.format(i) + f"left by cat{i} near tree{i} with dog{i} and bird{i} ") * 3, "en", f"s{i % 3}") for i in range(60)]
    rows += [(100, rows[5][1], "en", "s1"), (101, None, "en", "s1"), (102, "", None, None), (103, "$$ 11", "en", "s2"), (104, rows[6][1], None, None)]
    # a made-up credential
    rows += [(200, english.format("x") + "token=abcdef123456 and the dog ran after the cat", "en", None)] * 1
    root = table_dir(documents=documents(rows))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.schema == docs.schema or out.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in out.collect()}
    assert set(kept["language"]) == {r[0] for r in rows} - {101, 102, 103}
    assert not {100, 104} & set(kept["near_copies"]) and {5, 6, 101, 102, 200} <= set(kept["near_copies"])
    assert len(kept["secrets"]) == len(rows) and "abcdef123456" not in kept["secrets"][200]
    final = corpus_pipeline.run(spark, root).collect()
    assert final and all(r.n_tokens == len(r.token_ids) > 0 for r in final)
    assert not {100, 101, 102, 103, 104} & {r.doc_id for r in final}


def test_copies_just_above_the_bound_are_dropped(spark, documents):
    words = [f"w{i}" for i in range(1000)]
    longer = words + [f"x{i}" for i in range(200)]  # 0.833 of the five-word runs are shared
    too_long = [f"y{i}" for i in range(260)] + words  # 0.79
    docs = documents([(1, " ".join(words)), (2, " ".join(longer)), (3, " ".join(too_long))])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_small_sources_keep_their_share_in_the_mix(spark, documents):
    docs = documents([(i, "w " * 60, None, f"site{i:03}") for i in range(300)])
    # of each three sources, targets are 120, 100 and 50 words
    kept = Counter(r.doc_id % 3 for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert kept[0] + kept[1] + kept[2] > 400 and 60 <= kept[2] <= 105


def test_no_documents(spark, documents, table_dir):
    assert corpus_pipeline.run(spark, table_dir(documents=documents([]))).count() == 0
