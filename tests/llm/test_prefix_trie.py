import hashlib
import random
from collections import defaultdict

import pytest

from sylvan.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(convs):
    """Every node's row, from lists of (role, text) by conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(held) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (held[0], len(node), members[node[:-1]][0] if node else -1, len(held), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, held in members.items()
    )


def check(spark, convs, partitions=4, height=prefix_trie.HEIGHT):
    rows = [(c, i, role, text) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS a", "'x' AS node", "0 AS depth").repartition(partitions)
    empty = spark.createDataFrame([(c,) for c, t in convs.items() if not t], "conv_id long")
    got = prefix_trie.prefix_trie(turns, empty, height).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == expected(convs)


def made_up(n, longest, rng, choices=2):
    return {c: [(rng.choice(["user", ""]), "é" * rng.randint(0, choices)) for _ in range(rng.randint(0, longest))] for c in range(n)}


@pytest.mark.parametrize("height", [2, 3, 32])
def test_nodes_equal_those_built_one_by_one(spark, height):
    check(spark, made_up(150, 9, random.Random(height)), height=height)


def test_conversations_longer_than_a_partition(spark):
    rng = random.Random(1)
    long = [("user", str(rng.randint(0, 3))) for _ in range(900)]
    check(spark, {3: long, 4: long[:700], 5: long[:700] + [("assistant", "x")], 9: long, 10: []}, height=8)


def test_hot_beginning_and_copies(spark):
    first = [("system", "Made-up rules."), ("user", "Hi")]
    check(spark, {c: first + [("assistant", str(c % 7))] * (c % 3) for c in range(2000)})


def test_null_values_and_empty_table(spark):
    turns = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "b"), (2, None, "", ""), (2, 5, "user", "b")], TURNS)
    got = prefix_trie.prefix_trie(turns).collect()
    assert sorted((r.depth, r.n_convs) for r in got) == [(0, 2), (1, 2), (2, 2)]
    assert all(r.conv_id is None for r in got)
    assert prefix_trie.prefix_trie(turns.limit(0)).collect() == []
