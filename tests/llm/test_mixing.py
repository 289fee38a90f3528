from collections import defaultdict

from sylvan.llm import mixing


def water_fill(sizes, weights, total, most):
    """Clamp and reshare until nothing is above its cap."""
    target, free = {}, set(sizes)
    while free:
        left, weight = total - sum(target.values()), sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / weight > most * sizes[s]}
        if not over:
            return target | {s: left * weights[s] / weight for s in free}
        target |= {s: most * sizes[s] for s in over}
        free -= over
    return target


def test_targets_and_taken_words(docs_of, prose):
    rows = [(i, prose(5 + i % 40, i), None, f"s{i % 7}" if i % 3 else "hot") for i in range(900)]
    rows += [(900, prose(3000), None, None), (901, None, None, "s1"), (902, "", None, "empty"), (None, "one two", None, "s1")]
    got = mixing.mixed(docs_of(rows, extra=True)).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    target = water_fill(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6
        assert 0 <= r.repeats <= 2
        taken[r.source] += r.size * r.repeats
        largest[r.source] = max(largest[r.source], r.size)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6


def test_same_mix_on_any_partitioning(docs_of, prose):
    docs = docs_of([(i, prose(20, i % 5), None, f"s{i % 4}") for i in range(200)])
    mix = lambda d: sorted((r.doc_id, r.repeats) for r in mixing.mixed(d).collect())
    assert mix(docs) == mix(docs.repartition(7))


def test_empty_tables_and_texts(docs_of):
    assert mixing.mixed(docs_of([(1, "a")]).limit(0)).collect() == []
    assert [r.repeats for r in mixing.mixed(docs_of([(1, None), (2, "")])).collect()] == [0, 0]
