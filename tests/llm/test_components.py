import random

from erawise.llm.components import components


def reached(edges):
    label = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label.get(a, a), label.get(b, b))
            for node in {a, b} & label.keys():
                changed |= label[node] != low
                label[node] = low
    return label


def test_chains_stars_and_random_graphs(spark):
    draw = random.Random(1)
    chain = [(i, i + 1) for i in range(40)]
    star = [(1000 + i, 999) for i in range(200)]
    loose = [(draw.randrange(2000, 2100), draw.randrange(2000, 2100)) for _ in range(60)]
    edges = chain + star + loose + star[:5] + [(5000, 5000)]
    frame = spark.createDataFrame(edges, "x long, y long")
    assert {r.node: r.component for r in components(frame).collect()} == reached(edges)


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0
