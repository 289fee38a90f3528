"""Grid search over trees that grow together, compared with trees fitted one by one, on made-up rows."""

import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sylvan.operators import tree_search, trees
from sylvan.operators.encoding import FEATURES, LABEL_INDEX
from sylvan.operators.roles import RoleSpec
from sylvan.plans import modeling

GRID = dict(depths=(2, 6), min_instances=(3, 20))


def _table(spark, classes):
    """Made-up rows whose class follows loosely from a category and two numbers."""
    draw = lambda salt, n: F.pmod(F.xxhash64("k", F.lit(salt)), F.lit(n))
    rows = spark.range(0, 3000, 1, 3).withColumnRenamed("id", "k").select(
        "k", F.concat(F.lit("c"), draw(1, 6)).alias("cat"), *(draw(i + 2, n).cast("double").alias(f"x{i}") for i, n in enumerate((9, 40, 5)))
    )
    signal = F.floor(F.col("x0") / 3) + F.floor(F.col("x1") / 14) + F.col("cat").isin("c1", "c4").cast("int") + (draw(9, 4) == 0).cast("int")
    return rows.withColumn("target", F.concat(F.lit("t"), F.pmod(signal, F.lit(classes))))


@pytest.mark.parametrize("classes, categories, most_node_rows", [(2, ("cat",), 300), (4, (), 10**6), (4, (), 300)])
def test_trees_that_grow_together_equal_fitted_ones(spark, classes, categories, most_node_rows):
    prepared = modeling.prepare_table(_table(spark, classes), RoleSpec("k", "target", categories, ("x0", "x1", "x2")))
    try:
        want = trees.tune_tree(prepared.train, parallelism=4, **GRID)
        rows, correct = trees.correct_by_fold(
            prepared.train, GRID["depths"], GRID["min_instances"], classes, 70, FEATURES, LABEL_INDEX, trees.FOLD, len(categories),
            most_node_rows=most_node_rows,
        )
        assert sum(rows.values()) == prepared.train.count()
        for depth, size, score in want.scores:
            assert math.isclose(sum(correct[f, depth, size] / n for f, n in rows.items()) / 5, score, abs_tol=1e-12)
        tuned = trees.tune_binned_tree(prepared.train, classes, 70, len(categories), **GRID)
        assert (tuned.best_max_depth, tuned.best_min_instances) == (want.best_max_depth, want.best_min_instances)
        assert trees.count_correct(tuned.model.transform(prepared.test)) == trees.count_correct(want.model.transform(prepared.test))
    finally:
        prepared.release()


def _count_fits(monkeypatch, name):
    made, tree = [], getattr(trees, name)
    monkeypatch.setattr(trees, name, lambda *args, **kwargs: made.append(args) or tree(*args, **kwargs))
    return made


def test_categories_of_many_classes_are_tuned_too(spark):
    prepared = modeling.prepare_table(_table(spark, 3), RoleSpec("k", "target", ("cat",), ("x0", "x1", "x2")))
    try:
        assert modeling.tune(prepared, spark).best_mean_accuracy > 0.4
    finally:
        prepared.release()


def test_folds_of_a_million_rows_take_no_pass_for_each_depth(spark, monkeypatch):
    monkeypatch.setattr(tree_search, "_split_counts", lambda *args: pytest.fail("all rows were counted for one depth"))
    # Made-up rows whose class is the parity of their only feature.
    rows = spark.range(2_000_000).select((F.col("id") % 2).alias("fold"), (F.floor(F.col("id") / 2) % 4).cast("double").alias("x"))
    table = VectorAssembler(inputCols=["x"], outputCol=FEATURES).transform(rows.withColumn("class", F.col("x") % 2))
    sizes, correct = trees.correct_by_fold(table, [3], [1], 2, 4, FEATURES, "class", "fold")
    assert sizes == {0: 1_000_000, 1: 1_000_000} and set(correct.values()) == {1_000_000}
