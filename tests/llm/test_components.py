import random

from reviewkit.llm.components import connected_components


def reachable(edges):
    root = {n: n for pair in edges for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in root}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(500, k) for k in range(501, 530)] + [(499, 529)]
    loose = [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    edges = [e for e in path + star + loose if e[0] != e[1]]
    rng.shuffle(edges)
    rows = edges + edges[:5] + [(7, 7), (None, 3), (4, None)]
    got = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == reachable(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
