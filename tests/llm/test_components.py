import random

from strata.llm.components import connected_components


def brute(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_chains_stars_and_random_links(spark):
    draw = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1060)]
    star = [(5000, i) for i in range(5001, 5200)] + [(4999, 5199)]
    some = [(draw.randrange(200), draw.randrange(200)) for _ in range(120)]
    links = [(a, b) for a, b in chain + star + some if a != b] + [(-3, 7000), (7000, -3)]
    found = connected_components(spark.createDataFrame(links + [(1, 1)], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == brute(links) and len(found) == len(brute(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
