import random
from collections import defaultdict

import pytest

from supplyline.llm import mixing
from supplyline.session import Workspace


def by_hand(sizes):
    """Targets by giving out shares again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-6 and open_:
        rate, left = left / sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += rate * weight[s]
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.remove(s)
    return target


def test_taken_words_meet_the_targets(spark, documents, table_dir):
    rows = [(i, "w " * (i * 37 % 400 + 1), None, f"s{i % 7}" if i % 11 else None) for i in range(900)]
    rows += [(901, None, None, "s1"), (902, "", None, "empty"), (903, " \t\n", None, "empty")]
    root = table_dir(documents=documents(rows))
    out = mixing.source_mix(spark, root).collect()
    assert sorted(out) == sorted(mixing.source_mix(spark, root).collect()) and len(out) == len(rows)
    source = {r[0]: r[3] for r in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in out:
        assert r["size"] == len((rows[r.doc_id if r.doc_id < 900 else r.doc_id - 1][1] or "").split())
        assert 0 <= r.taken <= 2 * r["size"]
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    want = by_hand(size)
    for s in size:
        assert abs(target[s] - want[s]) < 1e-3
        assert abs(taken[s] - target[s]) <= 1.5 * mixing.BLOCK_WORDS


def test_sources_of_one_short_text_get_their_target(spark, documents):
    docs = documents([(0, "w " * 5000, None, "a"), (1, "w " * 60, None, "b"), (2, "w " * 100, None, "c"), (3, "w", None, "d")])
    out = {r.doc_id: r for r in mixing.mix_sources(docs, Workspace(spark, "mix")).collect()}
    assert all(abs(r.taken - r.target) <= 0.5 for r in out.values()) and [out[i].taken for i in (1, 2, 3)] == [120, 200, 2]


def test_repeated_rows_and_no_rows(spark, documents):
    docs = documents([(1, "a b c", None, "x")] * 3)
    assert [r["size"] for r in mixing.mix_sources(docs, Workspace(spark, "mix")).collect()] == [3, 3, 3]
    assert mixing.mix_sources(documents([]), Workspace(spark, "mix")).count() == 0


def one_by_one(claims):
    """Give each block to the source with the highest quotient."""
    won = {source: 0 for source, _, _ in claims}
    for _ in range(min(round(sum(ideal for _, ideal, _ in claims)), sum(most for _, ideal, most in claims if ideal))):
        open_ = [(-ideal / (2 * won[source] + 1), source) for source, ideal, most in claims if won[source] < most and ideal]
        won[min(open_)[1]] += 1
    return won


@pytest.mark.parametrize("kind", ["mixed", "tiny", "equal", "full", "none"])
def test_awards_equal_a_plain_loop(spark, kind):
    draw = random.Random(kind)
    ideal = {"mixed": lambda: draw.choice([0.0, 0.3, 2.5, draw.random() * 90]), "tiny": lambda: 0.2 + draw.random() / 9, "equal": lambda: 1.25,
             "full": lambda: 5.0 + draw.random(), "none": lambda: 0.0}[kind]
    claims = [(f"s{i:02}", ideal(), 5 if kind == "full" else 200) for i in range(40)]
    work = Workspace(spark, "awards")
    awards = work.write(mixing.award_blocks(spark.createDataFrame(claims, "source string, ideal double, most long"), work), "awards")
    assert {r.source: r.won for r in awards.collect()} == one_by_one(claims)

    quotas = {r.source: (r.won, r.quotas) for r in mixing.shard_quotas(awards, 7, work).collect()}
    assert len(quotas) == 40 and all(sum(q) == won and max(q) - min(q) <= 1 for won, q in quotas.values())
    shards = [sum(q[i] for _, q in quotas.values()) for i in range(7)]
    assert max(shards) - min(shards) <= 1


def test_shards_hold_all_sources_in_proportion(spark, documents):
    docs = documents([(i, "w " * 40, None, "ab"[i % 4 == 0]) for i in range(2000)])
    rows = mixing.mix_sources(docs, Workspace(spark, "mix"), block_words=8, shards=5, share=0.5).where("taken > 0").collect()
    held = defaultdict(int)
    for r in rows:
        held[r.source, r.first_shard] += 1
    for source in "ab":  # nothing is repeated at this share, so first copies are all there is
        counts = [held[source, shard] for shard in range(5)]
        assert min(counts) > 40 and max(counts) - min(counts) <= 2
