"""Connected components against union-find, on shapes that need many rounds."""

import random

from hoopline.operators import graph
from hoopline.operators.graph import connected_components, group_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_long_chain_with_falling_ids_takes_few_rounds(spark, monkeypatch):
    rounds = []
    step = graph._link_larger
    monkeypatch.setattr(graph, "_link_larger", lambda links: rounds.append(1) or step(links))
    edges = [(i + 1, i) for i in range(400, 0, -1)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {i: 1 for i in range(1, 402)}
    assert len(rounds) <= 24


def test_random_graph_loops_and_missing_ends(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(900, 900)]
    df = spark.createDataFrame([*edges, *edges[:20], (None, 5), (6, None)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == _expected(edges)


def test_members_of_a_group_share_a_component(spark):
    rows = [(1, "x"), (2, "x"), (2, "y"), (5, "y"), (7, "z"), (7, "z")]
    got = group_components(spark.createDataFrame(rows, "p bigint, g string"), "p", ["g"]).collect()
    assert {tuple(r) for r in got} == {(1, 1, 3), (2, 1, 3), (5, 1, 3), (7, 7, 1)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0
