import hashlib
import random

import numpy as np
import pyarrow as pa

from supplyline.llm import passages
from supplyline.llm.words import BLANKS, split_words


def expected(rows, length=20):
    seen, gone = set(), {}
    for i, text in sorted(rows):
        words = [w for w in "".join(c if ord(c) > 255 or not BLANKS[ord(c)] else " " for c in text or "").split(" ") if w]
        gone[i] = words, set()
        for s in range(len(words) - length + 1):
            window = tuple(words[s:s + length])
            if window in seen:
                gone[i][1].update(range(s, s + length))
            seen.add(window)
    return {i: (len(w), len(g), hashlib.sha256(" ".join(x for n, x in enumerate(w) if n not in g).encode()).hexdigest())
            for i, (w, g) in gone.items()}


def test_result_equals_brute_force(spark, documents, table_dir):
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghijklmnop") + draw.choice("éxyz") + draw.choice("12345")
    shared = [[word() for _ in range(n)] for n in (19, 20, 21, 50, 90)]
    rows = []
    for i in range(120):
        text = [word() for _ in range(draw.randrange(0, 120))]
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(text) + 1)
            text[at:at] = draw.choice(shared)
        rows.append((i, draw.choice([" ", "\n ", "\t"]).join(text)))
    rows += [(200, "a " * 70), (201, "a b c " * 20), (202, "b c a " * 20), (203, None), (204, ""), (205, " \x0b "), (206, rows[3][1]),
             (207, "\x1c\x85 " * 30), (208, " ".join(word() for _ in range(30000))), (-5, rows[4][1] + " tail")]
    draw.shuffle(rows)
    out = passages.repeated_passages(spark, table_dir(documents=documents(rows).repartition(5))).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in out} == expected(rows)


def test_repeated_rows_and_no_rows(spark, documents, table_dir):
    text = " ".join(map(str, range(40)))
    rows = passages.repeated_passages(spark, table_dir(documents=documents([(1, text), (1, text), (2, text), (None, text)]))).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, 40)]
    assert passages.repeated_passages(spark, table_dir(documents=documents([]))).count() == 0


def test_anchors_are_the_lowest_parts_of_each_window():
    draw = np.random.default_rng(2)
    texts = [" ".join(draw.choice(list("abcdefgh"), n)) for n in (0, 3, 19, 20, 21, 45, 200)]
    windows = passages.Windows(split_words(pa.array(texts)), 20)
    lowest = lambda hashes, start, width: {start + i for i in range(width) if hashes[start + i] == hashes[start:start + width].min()}
    anchors = set().union(*[lowest(windows.halves, s, 11) for s in windows.starts])
    assert set(windows.anchors()) == anchors and len(windows.starts) == 1 + 2 + 26 + 181
    fives, _ = windows.level(5, 10)
    assert set(windows.quarters()) == {fives[i] for a in anchors for i in lowest(fives, a, 6)}


def test_sliding():
    values = np.random.default_rng(0).integers(0, 99, 50)
    for width in (1, 2, 3, 11, 50):
        assert (passages.sliding(values, width, np.minimum) == [values[i:i + width].min() for i in range(51 - width)]).all()
