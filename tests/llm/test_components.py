import random

from movegraph.llm.components import connected_components


def test_paths_stars_and_loops(spark):
    rng = random.Random(3)
    path = list(range(0, 300))
    rng.shuffle(path)
    edges = [*zip(path, path[1:]), *((1000, 1000 + i) for i in range(1, 50)), (2000, 2000), (3001, 3000), (3001, 3000)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(300)} | {1000 + i: 1000 for i in range(50)} | {3000: 3000, 3001: 3000}
    assert found == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
