"""Ranks, blocks and bins on small invented columns, compared with sorting."""

import os
import random
import statistics
from collections import Counter

import pytest

from sylvan.operators import binning, cleaning, ordering, ranges


def sort_key(row):
    return [(v is not None, v or 0) for v in row]


@pytest.mark.parametrize("cuts", [lambda n: [int(0.8 * n)], lambda n: [-(-j * n // 5) for j in range(1, 5)], lambda n: [0, n // 2, n // 2, n]])
def test_blocks_equal_positions_after_sorting(spark, cuts):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 5, 10**15, 10**15 + 1, -(2**62), rng.randint(-9, 10**12)]), rng.randint(0, 3)) for _ in range(700)]
    rows += [("a", 7, 7)] * 500 + [("single", 1, 1)]
    df = spark.createDataFrame(rows, "g string, x long, y int").selectExpr("*", "'kept' AS more").repartition(5)
    for group in ("g", None):
        got = ranges.in_blocks(df, ["x", "y"], cuts, "block", group).collect()
        want = Counter()
        for g in {r[0] for r in rows} if group else [None]:
            own = sorted((r for r in rows if not group or r[0] == g), key=lambda r: sort_key(r[1:]))
            for p, r in enumerate(own):
                want[r if group else r[1:], sum(c <= p for c in cuts(len(own)))] += 1
        assert Counter(((r.g, r.x, r.y) if group else (r.x, r.y), r.block) for r in got) == want


def test_blocks_by_time(spark):
    df = spark.sql("SELECT id, timestampadd(MICROSECOND, id * 7919 % 1000, TIMESTAMP_NTZ'2026-03-29 01:59:59.9995') AS t FROM range(1000)")
    order = {r["id"]: p for p, r in enumerate(df.orderBy("t").collect())}
    assert all(r["late"] == (order[r["id"]] >= 300) for r in ranges.in_blocks(df, ["t", "id"], lambda n: [300], "late").collect())
    assert ranges.in_blocks(df.limit(0), ["t", "id"], lambda n: [0], "late").collect() == []


def test_counts_stay_few_with_many_distinct_values(spark, monkeypatch):
    """Rounds narrow down to the median although each may count only a few ranges."""
    monkeypatch.setattr(ranges, "MOST_RANGES", 50)
    collected = []
    counted = ranges._counted
    monkeypatch.setattr(ranges, "_counted", lambda *a: collected.append(counted(*a)) or collected[-1])
    values = [1000 + random.Random(i).random() for i in range(20_001)] + [1000.5] * 5000
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(4)
    assert cleaning.collect_medians(df, ["x"]) == {"x": statistics.median(values)}
    assert max(map(len, collected)) <= 51


def test_bins_are_even_and_heavy_values_stand_alone(spark):
    values = [0.0] * 5000 + [float(i) for i in range(5000)]
    for parts in (1, 6):
        medians, bins = cleaning.medians_and_bins(spark.createDataFrame([(v, 3.0) for v in values], "x double, y double").repartition(parts), ["x", "y"])
        starts = bins["x"]
        assert medians == {"x": statistics.median(values), "y": 3.0} and bins["y"] == []
        assert 60 <= len(starts) < binning.MOST_BINS and starts == sorted(set(starts)) and 0 < starts[0] < 100
        sizes = Counter(sum(s <= v for s in starts) for v in values)
        assert max(n for b, n in sizes.items() if b) < 300
        first = starts if parts == 1 else first
        assert starts == first


def test_few_values_have_a_bin_each():
    found = [ranges.Range(v, v, n) for v, n in ((1, 5), (2, 9000), (3, 4), (9, 70))]
    assert binning.bin_starts(found) == [2, 3, 9]
    assert binning.bin_starts([]) == []


def test_sorted_partitions_follow_the_input_size(spark, small_dir, monkeypatch):
    table = spark.read.parquet(f"{small_dir}/flow_records.parquet")
    size = os.path.getsize(f"{small_dir}/flow_records.parquet")
    assert ordering.range_partitions(table) == 4
    monkeypatch.setattr(ordering, "RANGE_BYTES", size // 10)
    assert 10 <= ordering.range_partitions(table) <= 12
    assert ordering.range_partitions(table.select("flow_id")) == 4
    assert ordering.range_partitions(table.join(table.withColumnRenamed("Label", "other"), "flow_id")) <= 24
    ranked = ordering.with_positions(table.select("*"), ["exported_at", "flow_id"])
    assert ranked.agg({"position": "max"}).first()[0] == table.count() - 1
    unmeasured = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "x int")
    assert ordering.input_bytes(unmeasured) is None and ordering.range_partitions(unmeasured) == 4


def test_many_cuts_in_groups_of_any_size(spark):
    rows = [("large", i // 3) for i in range(200)] + [("small", i) for i in range(4)] + [("one", 0)]
    df = spark.createDataFrame(rows, "kind string, at int").repartition(3)
    placed = ranges.in_blocks(df, ["at"], lambda n: range(3, n, 3), "block", "kind").collect()
    want = [("large", i // 3, i // 3) for i in range(200)] + [("small", i, i // 3) for i in range(4)] + [("one", 0, 0)]
    assert sorted(map(tuple, placed)) == sorted(want)
