"""Trees on small planted-rule tables built here, and the census jobs on the smallest data."""

import hashlib
import math
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from sylvan.operators import encoding, trees
from sylvan.operators.admission import MemoryGate
from sylvan.operators.roles import CENSUS_CATEGORICAL, CENSUS_ROLES
from sylvan.plans import arrivals, modeling
from sylvan.session import  work_path
from sylvan.sources.landed import parse_census_lines
from sylvan.sources.tables import read_table
from sylvan.sources.traces import TraceStore


def _entropy(p):
    return 0.0 if p in (0, 1) else -(p * math.log2(p) + (1 - p) * math.log2(1 - p))


def test_root_split_of_separable_feature(spark):
    df = spark.createDataFrame([(float(x), 1.0 if x > 4 else 0.0) for x in range(1, 9)], "x double, label_index double")
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    model = trees.entropy_tree(max_depth=1, min_instances=1).fit(data)
    nodes = trees.tree_nodes(spark, model, work_path(spark, "tiny_tree"), ["x"], ["0", "1"]).orderBy("node_id").collect()
    assert nodes[0]["feature"] == "x" and nodes[0]["rows"] == 8
    assert [n["rows"] for n in nodes[1:]] == [4, 4]
    assert model._call_java("rootNode").split().threshold() == 4.5
    assert math.isclose(model._call_java("rootNode").gain(), 1.0)


def test_root_split_gains_brute_force(spark):
    # Made-up labelled rows with ties, repeats and a constant column.
    rows = [(x, (x * 3) % 7, 5, ">50K" if (x % 4 == 0 or x > 15) else "<=50K") for x in [1, 2, 2, 3, 5, 8, 8, 8, 13, 16, 17, 20, 4, 12]]
    df = spark.createDataFrame(rows, "a int, b int, c int, label string").repartition(3)
    got = {r["feature"]: r for r in trees.root_split_gains(df, ["a", "b", "c"], "label", ">50K").collect()}
    for i, f in enumerate(["a", "b", "c"]):
        vals = sorted(set(r[i] for r in rows))
        n = len(rows)
        npos = sum(r[3] == ">50K" for r in rows)
        parent = _entropy(npos / n)
        best = None
        for lo, hi in zip(vals, vals[1:]):
            t = (lo + hi) / 2
            left = [r for r in rows if r[i] <= t]
            right = [r for r in rows if r[i] > t]
            lp = sum(r[3] == ">50K" for r in left) / len(left)
            rp = sum(r[3] == ">50K" for r in right) / len(right)
            gain = parent - len(left) / n * _entropy(lp) - len(right) / n * _entropy(rp)
            if best is None or gain > best[1] + 1e-12:
                best = (t, gain, len(left), len(right))
        r = got[f]
        assert math.isclose(r["parent_entropy"], parent)
        if best is None:
            assert r["threshold"] is None and r["gain"] == 0.0 and r["right_rows"] == 0
        else:
            assert (r["threshold"], r["left_rows"], r["right_rows"]) == (best[0], best[2], best[3])
            assert math.isclose(r["gain"], best[1])


def test_too_many_categories_for_bins_fails(spark):
    df = spark.createDataFrame([(f"c{i}", float(i % 2)) for i in range(71)], "cat string, label_index double")
    idx = StringIndexer(inputCol="cat", outputCol="cat_i").fit(df).transform(df)
    data = VectorAssembler(inputCols=["cat_i"], outputCol="features").transform(idx)
    with pytest.raises(Exception):
        trees.entropy_tree(max_depth=2, min_instances=1, max_bins=70).fit(data)


def test_planted_rule_is_learned_on_held_out_rows(spark):
    # Made-up rows: the class is fixed by a numeric threshold and a category.
    rows = [(i, f"s{i % 3}", float(i % 50), "high" if (i % 50 >= 25 and i % 3 == 0) else "low") for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, seg string, x double, tier string")
    enc = encoding.fit_encoder(df, ["seg"], ["x"], {"x": 0.0}, "tier", handle_invalid="keep")
    prepared = modeling._finish("row_id", enc, df, ["seg", "x"])
    try:
        tuned = trees.tune_tree(prepared.train, depths=(3, 5), min_instances=(10,), parallelism=2)
        n, c, _ = trees.timed_accuracy(tuned.model, prepared.test)
        assert n > 0 and c == n
        assert [s[:2] for s in tuned.scores] == [(3, 10), (5, 10)]
        assert tuned.best_max_depth == 3
    finally:
        prepared.release()


def test_depth_cut_search_equals_cross_validator(spark, small_dir):
    prepared = modeling.prepare_census(read_table(spark, small_dir, "census_people"))
    try:
        grid = dict(depths=(2, 4, 6), min_instances=(5, 20))
        a = trees.tune_tree(prepared.train, parallelism=4, **grid)
        b = trees.tune_tree_by_depth_cuts(prepared.train, work_path(spark, "cuts"), parallelism=4, **grid)
        assert [x[:2] for x in a.scores] == [x[:2] for x in b.scores]
        assert all(math.isclose(x[2], y[2], abs_tol=1e-12) for x, y in zip(a.scores, b.scores))
        assert (a.best_max_depth, a.best_min_instances) == (b.best_max_depth, b.best_min_instances)
        assert trees.count_correct(a.model.transform(prepared.test)) == trees.count_correct(b.model.transform(prepared.test))
    finally:
        prepared.release()


def test_encoder_applies_to_other_tables(spark, small_dir):
    from sylvan.plans.encoding import encode_census
    from sylvan.sources.tables import read_table

    table = read_table(spark, small_dir, "census_people")
    encoded, encoder = encode_census(table)
    again = encoder.transform(table.limit(20)).select(F.col(encoding.LABEL_INDEX)).collect()
    assert len(again) == 20 and encoded.count() == table.count()


def test_target_has_no_spare_class(spark, small_dir):
    prepared = modeling.prepare_census(read_table(spark, small_dir, "census_people"))
    try:
        assert trees.entropy_tree(5, 100).fit(prepared.train).numClasses == 2
    finally:
        prepared.release()


def test_unseen_values_of_new_files(spark, small_dir):
    known = {(c, r[0]) for c in CENSUS_CATEGORICAL for r in read_table(spark, small_dir, "census_people").select(c).distinct().collect()}
    new, _ = parse_census_lines(read_table(spark, small_dir, "census_arrivals"))
    want = Counter((c, r[c]) for r in new.collect() for c in CENSUS_CATEGORICAL if (c, r[c]) not in known)
    got = {(r["column_name"], r["value"]): r["records"] for r in arrivals.encoder_unseen_values(spark, small_dir).collect()}
    assert got == want and got


def _node_list(spark, table, partitions):
    prepared = modeling.prepare_table(table.repartition(partitions), CENSUS_ROLES, modeling.INCOME_LABEL_SQL)
    try:
        assert prepared.rows.rdd.getNumPartitions() == partitions
        model = trees.entropy_tree(12, 5).fit(prepared.train)
        return sorted(map(str, trees.saved_nodes(spark, model, work_path(spark, "layout"))))
    finally:
        prepared.release()


def test_tree_does_not_depend_on_partitions(spark, medium_dir):
    table = read_table(spark, medium_dir, "census_people")
    few, many = (_node_list(spark, table, n) for n in (4, 9))
    assert few == many and len(few) > 20


def test_fits_wait_for_memory():
    gate, running, most = MemoryGate(100), [], []

    def fit(size):
        with gate.holding(size):
            running.append(size)
            most.append(sum(running))
            time.sleep(0.01)
            running.remove(size)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(fit, [40, 30, 60, 20, 50] * 8))
        assert max(most) <= 100 and len(most) == 40
        most.clear()
        list(pool.map(fit, [500, 10, 500]))
    assert set(most) <= {500, 10} and gate.held == 0


def test_grid_search_runs_no_more_fits_than_memory_allows(spark, small_dir, monkeypatch):
    prepared = modeling.prepare_census(read_table(spark, small_dir, "census_people"))
    held, gates = [], []
    holding = MemoryGate.holding

    def watched(gate, size):
        gates.append(gate)
        held.append(gate.held)
        return holding(gate, size)

    monkeypatch.setattr(MemoryGate, "holding", watched)
    try:
        one_fit = trees.cached_bytes(prepared.train.count(), 14)
        grid = dict(depths=(3,), min_instances=(5, 20), parallelism=8, memory_bytes=one_fit)
        trees.tune_tree_by_depth_cuts(prepared.train, work_path(spark, "gate"), **grid)
        assert len(held) == 10 and gates[0].total == one_fit and max(held) <= one_fit
    finally:
        prepared.release()
