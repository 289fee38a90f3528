import random

import numpy as np

from sylvan.llm.components import components, roots


def reached(n, links):
    least = list(range(n))
    while True:
        new = least[:]
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == least:
            return least
        least = new


def test_matches_plain_search(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(40)]
    links = [*chain, *[(60 + i, 50) for i in range(30)], *[(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)], (3, 3)]
    rng.shuffle(links)
    least = reached(160, links)
    a, b = (np.array(c) for c in zip(*links))
    assert roots(160, a, b).tolist() == least
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for link in links if link[0] != link[1] for x in link}
    assert got == {x: least[x] for x in linked}


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
