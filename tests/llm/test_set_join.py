import random
import re

from supplyline.llm import set_join
from supplyline.session import Workspace


def brute(rows, n=4, percent=85):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_groups_equal_brute_force(spark, documents, table_dir):
    draw = random.Random(8)
    vocabulary = [a + b for a in "abcdefgh" for b in "éxyzuvw"]
    text = lambda k: [draw.choice(vocabulary) for _ in range(k)]
    shared, rows = text(60), []
    for i in range(60):
        base = text(draw.choice([1, 3, 5, 30, 80, 150]))
        if i % 4 == 0:
            base += shared
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((draw.randrange(10 ** 6) * 500 + len(rows), " ".join(copy)))
    base = text(100)
    for i in range(80):  # one large group whose members differ from each other
        copy = list(base)
        copy[draw.randrange(100)] = "new"
        copy[draw.randrange(100)] = "Other"
        rows.append((10 ** 9 + i, "\n".join(copy)))
    rows += [(-3, None), (-2, ""), (-1, " \t "), (1, "One two"), (2, "one  TWO"), (3, "É a b c"), (4, "é a b c"), (5, "one two three")]
    out = set_join.similar_documents(spark, table_dir(documents=documents(rows).repartition(4))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute(rows)
    assert len(out) == len(rows)


def test_repeated_rows_and_no_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "id long, text string")
    rows = [(1, "a b c d e"), (1, "a b c d e"), (2, "a b c d e"), (None, "a b c d e")]
    out = set_join.similar_sets(make(rows), Workspace(spark, "sets")).collect()
    assert sorted((r.id or 0, r.root) for r in out if r.id) == [(1, 1), (1, 1), (2, 1)] and len(out) == 4
    assert [r.root for r in out if r.id is None] == [None]
    assert set_join.similar_sets(make([]), Workspace(spark, "sets")).count() == 0
