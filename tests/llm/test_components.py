import random

from supplyline.llm.components import components
from supplyline.session import Workspace


def test_components_equal_a_plain_search(spark):
    draw = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 240)]
    edges += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(70)] + [(5, 5), (7, 200)]
    root = {x: x for e in edges for x in e}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    out = components(spark.createDataFrame(edges, "a long, b long"), Workspace(spark, "graph")).collect()
    assert {r.node: r.root for r in out} == {x: r for x, r in root.items() if any(x in e and e[0] != e[1] for e in edges)}
    assert len({r.node for r in out}) == len(out)
