import numpy as np
import pytest

from sylvan.llm import embedding_dedup


def expected(rows, threshold=0.93):
    ok = lambda v: v is not None and None not in v and np.isfinite(v).all() and np.any(v)
    n = len(rows)
    links, least = [0] * n, [r[0] for r in rows]
    pairs = []
    for i in range(n):
        for j in range(n):
            (_, a, la), (_, b, lb) = rows[i], rows[j]
            if i != j and la is not None and la == lb and ok(a) and ok(b) and len(a) == len(b):
                a, b = np.array(a, dtype=float), np.array(b, dtype=float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    links[i] += 1
                    pairs.append((i, j))
    for _ in range(n):
        for i, j in pairs:
            least[i] = least[j] = min(least[i], least[j])
    return sorted((r[0], k, m, r[0] == m) for r, k, m in zip(rows, links, least))


@pytest.mark.parametrize("sizes", [(4096, 512), (16, 4)])
def test_matches_brute_force(spark, monkeypatch, sizes):
    monkeypatch.setattr(embedding_dedup, "STRETCH", sizes[0])
    monkeypatch.setattr(embedding_dedup, "LEAF", sizes[1])
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rng.normal(size=8) * 0.35).tolist(), i % 3) for i in range(150)]
    rows += [(200 + i, rows[5][1], rows[5][2]) for i in range(9)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1e-30] * 8, [1e30] * 8, [1.0] * 8, [1.0] * 3, [2.0] * 3]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(400, [1.0] * 8, None), (401, [1.0] * 8, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS node", "2 AS dims", "3 AS a").repartition(3)
    assert sorted(map(tuple, embedding_dedup.near_duplicates(df).collect())) == expected(rows)


@pytest.mark.parametrize("spread", [0.01, 0.03, 0.5])
def test_bounds_lose_no_link(monkeypatch, spread):
    """Groups from dense to far apart, in more dimensions than the bounds use."""
    monkeypatch.setattr(embedding_dedup, "LEAF", 32)
    monkeypatch.setattr(embedding_dedup, "HELD", 100)
    rng = np.random.default_rng(2)
    x = embedding_dedup._unit(rng.normal(size=(6, 64))[np.sort(rng.integers(0, 6, 400))] * 0.1 + rng.normal(size=(400, 64)) * spread)
    directions = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, : embedding_dedup.LEADING]
    places, copies = embedding_dedup._leading(x, directions), rng.integers(1, 4, 400)
    linked = x @ x.T >= 0.93
    np.fill_diagonal(linked, False)
    found = list(embedding_dedup._links(x, places, 0.93, range(400), range(400)))
    assert sorted((i, j) for a, b in found for i, j in zip(a, b)) == [(i, j) for i, j in np.argwhere(linked) if i < j]
    totals, root = embedding_dedup._counted(iter(found), copies)
    assert (totals == linked @ copies).all()
    least = np.arange(400)
    for _ in range(400):
        least = np.minimum(least, np.where(linked, least, 400).min(axis=1))
    assert (root == least).all()


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(df).collect() == []
