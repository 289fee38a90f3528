import random

import numpy as np
import pytest

from sylvan.llm import jaccard_join


def expected(rows, threshold=0.8):
    sets = []
    for _, text in rows:
        w = (text or "").split()
        n = min(5, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set())
    links, least, pairs = [0] * len(rows), [r[0] for r in rows], []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= threshold * len(a | b):
                links[i] += 1
                pairs.append((i, j))
    for _ in rows:
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    return sorted((r[0], m, k, r[0] == m) for r, k, m in zip(rows, links, least))


def changed(text, times, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("blocks", [(512, 2_000_000), (8, 1000)])
def test_matches_brute_force(docs_of, prose, monkeypatch, blocks):
    monkeypatch.setattr(jaccard_join, "BLOCK", blocks[0])
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", blocks[1])
    texts = [prose(150, i) for i in range(30)]
    texts += [changed(prose(150, i % 6), i % 5, i) for i in range(90)]
    texts += [prose(150, 3)] * 8 + [None, "", " \n", "a", "a", "a b c d", "a b c d", "a b c d e", prose(20_000, 7), changed(prose(20_000, 7), 50, 1)]
    random.Random(1).shuffle(texts)
    got = jaccard_join.near_copies(docs_of(texts, extra=True)).collect()
    assert sorted(map(tuple, got)) == expected(list(enumerate(texts)))


def test_empty_table_and_null_ids(docs_of, prose):
    assert jaccard_join.near_copies(docs_of([(1, "a")]).limit(0)).collect() == []
    rows = [(None, prose(50)), (1, prose(50)), (2, prose(50, 2)), (2, prose(50, 2))]
    got = {(r.doc_id, r.n_links, r.kept) for r in jaccard_join.near_copies(docs_of(rows)).collect()}
    assert got == {(None, 1, True), (1, 1, False), (2, 1, True)}


def test_pruning_keeps_pairs_at_the_threshold():
    n = jaccard_join.ROWS * jaccard_join.BANDS
    least = jaccard_join.least_matches(0.8, 1e-9)
    rng = np.random.default_rng(0)
    equal = rng.random((200_000, n), dtype=np.float32) < 0.8
    kept = np.all([equal[:, : (k + 1) * 25].sum(axis=1) >= m for k, m in enumerate(least)], axis=0)
    assert kept.all() and least[-1] > 0.56 * n


def test_pairs_at_the_threshold_share_a_band():
    """Of a hundred million such pairs, less than one is expected to have no band in common."""
    assert (1 - 0.8**jaccard_join.ROWS) ** jaccard_join.BANDS < 1e-8
