"""Connected components against a plain union-find."""

import random

from fibrelake.operators.graph import connected_components, edge_components


def brute(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_random_graphs_chains_and_stars(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)]
    chain = list(range(1000, 1200))
    draw.shuffle(chain)
    edges += list(zip(chain, chain[1:])) + [(5000, i) for i in range(4900, 4990)] + [(7, 7), (9000, 9000)]
    out = edge_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(out) == len({r.node for r in out})
    assert {r.node: r.component for r in out} == brute(edges)


def test_a_long_chain_of_companies_is_one_component(spark):
    rows = [(f"n{i:04d}", f"hub{j}") for i in range(150) for j in (i, i + 1)] + [("alone", "own"), (None, "own")]
    out = {r.node: (r.component, r.component_size) for r in connected_components(spark.createDataFrame(rows, "node string, hub string")).collect()}
    assert out["n0149"] == ("n0000", 150)
    assert out["alone"] == ("alone", 1)


def test_no_edges(spark):
    assert edge_components(spark.createDataFrame([], "a long, b long")).count() == 0
