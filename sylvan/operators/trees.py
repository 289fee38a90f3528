"""Decision trees: fitting, grid search by cross-validation, scoring, node listings, split gains."""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators.admission import MemoryGate, free_cache_bytes
from sylvan.operators.encoding import FEATURES, LABEL_INDEX
from sylvan.operators.ordering import prefix_scan, with_positions
from sylvan.operators.tree_search import correct_by_fold
from sylvan.session import default_parallelism

# Tuning grid and seed of the tuned entropy tree.
GRID_DEPTHS = (5, 10, 15, 20)
GRID_MIN_INSTANCES = (100, 250, 500)
BASELINE_DEPTH = 30  # Spark's limit
# The most values a feature may have. Numeric features come in fewer bins (see ``binning``), so this is for
# categories. Spark looks for thresholds in at least the square of it in rows, which no bin escapes.
MAX_BINS = 256
MOST_BROADCAST_NODES = 500_000
SEED = 42
FOLD = "fold"
# Memory for split statistics per pass: more nodes are split per pass over the
# data, so deep trees need fewer passes.
MAX_MEMORY_MB = 512
# What a fit caches for each row beside 4 bytes a feature: class, weight and object headers.
CACHED_ROW_BYTES = 100
MOST_TASK_ROWS = 1_000_000


def entropy_tree(
    max_depth: int = 5,
    min_instances: int = 100,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    features: str = FEATURES,
    label: str = LABEL_INDEX,
) -> DecisionTreeClassifier:
    """Binary tree split by information gain (base-2 entropy)."""
    return DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        impurity="entropy",
        maxBins=max_bins,
        maxDepth=max_depth,
        minInstancesPerNode=min_instances,
        seed=seed,
        maxMemoryInMB=MAX_MEMORY_MB,
    )


def gini_tree(features: str = FEATURES, label: str = LABEL_INDEX, seed: int = SEED) -> DecisionTreeClassifier:
    """Untuned baseline: Gini impurity, depth up to 30, one row per node."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, impurity="gini", maxDepth=BASELINE_DEPTH, minInstancesPerNode=1, seed=seed,
        maxBins=MAX_BINS, maxMemoryInMB=MAX_MEMORY_MB,
    )


def accuracy_evaluator(label: str = LABEL_INDEX) -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction", metricName="accuracy")


@dataclass
class TuneResult:
    """Outcome of a grid search: every setting's mean fold accuracy and the refit best model."""

    scores: list[tuple[int, int, float]]
    best_max_depth: int
    best_min_instances: int
    best_mean_accuracy: float
    model: Model
    training_time_seconds: float


def tune_tree(
    train: DataFrame,
    depths: Sequence[int] = GRID_DEPTHS,
    min_instances: Sequence[int] = GRID_MIN_INSTANCES,
    fold_col: str = FOLD,
    num_folds: int = 5,
    parallelism: int = 4,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    label: str = LABEL_INDEX,
) -> TuneResult:
    """Grid search by k-fold cross-validation with folds given in ``fold_col``, then refit.

    Settings are tried depth-major and node size ascending, so the first best
    score wins ties towards the smaller depth and then the smaller node size.
    Fits of one fold run ``parallelism`` at a time; each fit is itself a
    distributed Spark job. The clock covers tuning and the refit.
    """
    tree = entropy_tree(max_bins=max_bins, seed=seed, label=label)
    maps = [{tree.maxDepth: int(d), tree.minInstancesPerNode: int(m)} for d in depths for m in min_instances]
    cv = CrossValidator(
        estimator=tree,
        estimatorParamMaps=maps,
        evaluator=accuracy_evaluator(label),
        numFolds=num_folds,
        foldCol=fold_col,
        parallelism=max(1, parallelism),
        seed=seed,
    )
    start = time.perf_counter()
    cv_model = cv.fit(train)
    seconds = time.perf_counter() - start
    scores = [(int(d), int(m), float(s)) for (d, m), s in zip(((d, m) for d in depths for m in min_instances), cv_model.avgMetrics)]
    best = max(range(len(scores)), key=lambda i: (scores[i][2], -i))
    d, m, s = scores[best]
    return TuneResult(scores, d, m, s, cv_model.bestModel, seconds)


def cached_bytes(rows: int, features: int) -> int:
    """What one fit on so many rows keeps in memory."""
    return rows * (4 * features + CACHED_ROW_BYTES)


def fold_gate(train: DataFrame, fold_col: str, memory_bytes: int | None) -> tuple[MemoryGate, dict[int, int]]:
    """A gate over ``memory_bytes``, by default the executors' free memory, and what the fit without each fold asks of it."""
    rows = {r[fold_col]: r["count"] for r in train.groupBy(fold_col).count().collect()}
    first = train.select(FEATURES).first()
    width = len(first[0]) if first else 0
    gate = MemoryGate(memory_bytes or free_cache_bytes(train.sparkSession))
    return gate, {fold: cached_bytes(sum(rows.values()) - n, width) for fold, n in rows.items()}


def tasks_per_fit(cores: int, fits: int, rows: int) -> int:
    """Tasks for one of ``fits`` that run at once: enough to share the cores, and to hold ``rows``.

    Every task sends statistics of every tree node, so more of them only make the fits slower.
    """
    return max(1, -(-cores // max(1, fits)), -(-rows // MOST_TASK_ROWS))


def count_correct(scored: DataFrame, label: str = LABEL_INDEX) -> tuple[int, int]:
    """(rows, correct) of a scored table in one aggregation."""
    row = scored.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col(label)).alias("c")
    ).collect()[0]
    return int(row["n"]), int(row["c"])


def timed_accuracy(model: Model, df: DataFrame, label: str = LABEL_INDEX) -> tuple[int, int, float]:
    """(n_test, n_correct, seconds): scoring and counting timed together."""
    start = time.perf_counter()
    n, c = count_correct(model.transform(df), label)
    return n, c, time.perf_counter() - start


def tree_nodes(
    spark: SparkSession,
    model: DecisionTreeClassificationModel,
    model_path: str,
    feature_names: Sequence[str],
    class_names: Sequence[str],
) -> DataFrame:
    """One row per node of a fitted tree, read from its saved node table.

    Columns: node_id (pre-order, root 0), parent_id, depth, is_leaf, feature,
    rows (training rows reaching the node) and prediction (majority class).
    The node table is the model itself, at most 2^(depth+1) rows.
    """
    model.write().overwrite().save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").collect()
    by_id = {int(r["id"]): r for r in nodes}
    parent: dict[int, int | None] = {0: None}
    depth = {0: 0}
    for node_id in sorted(by_id):
        r = by_id[node_id]
        for child in (r["leftChild"], r["rightChild"]):
            if child is not None and child >= 0:
                parent[int(child)] = node_id
                depth[int(child)] = depth[node_id] + 1
    out = []
    for node_id in sorted(by_id):
        r = by_id[node_id]
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        feature = None if leaf else feature_names[int(r["split"]["featureIndex"])]
        out.append((node_id, parent.get(node_id), depth.get(node_id, 0), leaf, feature, int(r["rawCount"]), class_names[int(r["prediction"])]))
    schema = "node_id int, parent_id int, depth int, is_leaf boolean, feature string, rows bigint, prediction string"
    return spark.createDataFrame(out, schema)


def entropy_expr(*counts: F.Column) -> F.Column:
    """Base-2 entropy of class shares from counts; 0 log 0 counts as 0."""
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    terms = [F.when(c > 0, -(c / total) * F.log2(c / total)).otherwise(F.lit(0.0)) for c in counts]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return F.when(total > 0, out).otherwise(F.lit(0.0))


def root_split_gains(df: DataFrame, features: Sequence[str], label: str, positive: str) -> DataFrame:
    """Best root threshold per numeric feature for a two-class label, by information gain.

    Thresholds are midpoints between consecutive distinct values; ``x <= t`` goes
    left. Per feature the (value, class) histogram is scanned in value order
    with distributed running counts, so a feature with many distinct values
    never lands in one task.
    """
    pos = F.when(F.col(label) == positive, 1).otherwise(0)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    hist = (
        df.select(pairs.alias("kv"), pos.alias("pos"))
        .select("kv.feature", "kv.value", "pos")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("pos").alias("npos"))
    )
    scanned = prefix_scan(hist, ["feature", "value"], sums=["cnt", "npos"])
    starts = scanned.groupBy("feature").agg(
        F.min("cnt_before").alias("c0"), F.min("npos_before").alias("p0"), F.sum("cnt").alias("n"), F.sum("npos").alias("np"),
        F.count(F.lit(1)).alias("distinct_values"),
    )
    local = scanned.join(F.broadcast(starts), "feature").select(
        "feature", "value", "n", "np", "distinct_values",
        (F.col("cnt_before") - F.col("c0") + F.col("cnt")).alias("left_n"),
        (F.col("npos_before") - F.col("p0") + F.col("npos")).alias("left_pos"),
    )
    ranked = with_positions(local, ["feature", "value"], "pos_all")
    first = ranked.groupBy("feature").agg(F.min("pos_all").alias("pos0"))
    ranked = ranked.join(F.broadcast(first), "feature").withColumn("k", F.col("pos_all") - F.col("pos0"))
    nxt = ranked.select("feature", (F.col("k") - 1).alias("k"), F.col("value").alias("next_value"))
    cand = ranked.join(nxt, ["feature", "k"])
    n, npos = F.col("n").cast("double"), F.col("np").cast("double")
    ln, lp = F.col("left_n").cast("double"), F.col("left_pos").cast("double")
    rn, rp = n - ln, npos - lp
    parent = entropy_expr(npos, n - npos)
    gain = parent - (ln / n) * entropy_expr(lp, ln - lp) - (rn / n) * entropy_expr(rp, rn - rp)
    scored = cand.select(
        "feature",
        ((F.col("value") + F.col("next_value")) / 2).alias("threshold"),
        gain.alias("gain"),
        parent.alias("parent_entropy"),
        F.col("left_n").cast("bigint").alias("left_rows"),
        (F.col("n") - F.col("left_n")).cast("bigint").alias("right_rows"),
    )
    best = scored.groupBy("feature").agg(
        F.max(F.struct(F.col("gain"), (-F.col("threshold")).alias("neg_t"), "threshold", "parent_entropy", "left_rows", "right_rows")).alias("b")
    ).select("feature", "b.threshold", "b.gain", "b.parent_entropy", "b.left_rows", "b.right_rows")
    single = starts.where(F.col("distinct_values") == 1).select(
        "feature",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("gain"),
        entropy_expr(F.col("np").cast("double"), (F.col("n") - F.col("np")).cast("double")).alias("parent_entropy"),
        F.col("n").cast("bigint").alias("left_rows"),
        F.lit(0).cast("bigint").alias("right_rows"),
    )
    return best.unionByName(single)


def saved_nodes(spark: SparkSession, model: DecisionTreeClassificationModel, model_path: str) -> list:
    """The fitted tree's nodes, read from the model's saved node table (one row per node)."""
    model.write().overwrite().save(model_path)
    return spark.read.parquet(f"{model_path}/data").collect()


def leaf_predictions_by_depth(nodes: list, depths: Sequence[int]) -> list[tuple[int, int, float]]:
    """(leaf_index, depth limit, prediction) for every leaf of a tree and every depth limit.

    A tree grown with ``maxDepth = d`` is the deepest tree cut at depth d: a
    node's split depends only on the rows reaching it, so cutting the deep tree
    turns each depth-d node into a leaf predicting its own majority class.
    Leaves are numbered left to right, as Spark's ``leafCol`` numbers them.
    """
    by_id = {int(r["id"]): r for r in nodes}
    out: list[tuple[int, int, float]] = []
    leaf_no = 0
    stack = [(0, 0, [])]
    while stack:
        node_id, depth, path = stack.pop()
        r = by_id[node_id]
        chain = path + [(depth, float(r["prediction"]))]
        if r["leftChild"] is None or r["leftChild"] < 0:
            for d in depths:
                pred = next(p for (dep, p) in chain if dep == min(d, depth))
                out.append((leaf_no, int(d), pred))
            leaf_no += 1
        else:
            stack.append((int(r["rightChild"]), depth + 1, chain))
            stack.append((int(r["leftChild"]), depth + 1, chain))
    return out


def tune_settings(
    train: DataFrame, settings: Sequence[Estimator], fold_col: str = FOLD, parallelism: int = 4, label: str = LABEL_INDEX,
    memory_bytes: int | None = None,
) -> tuple[list[float], int, Model]:
    """Mean fold accuracy of every setting of any classifier, the first best one's index, and that one refit on all rows.

    Each setting is a classifier ready to be fitted. Fits run at once as in ``tune_tree_by_depth_cuts``.
    """
    gate, sizes = fold_gate(train, fold_col, memory_bytes)

    def one(job: tuple[int, int]) -> float:
        setting, fold = job
        with gate.holding(sizes[fold]):
            model = settings[setting].fit(train.where(F.col(fold_col) != fold))
        rows, correct = count_correct(model.transform(train.where(F.col(fold_col) == fold)), label)
        return correct / rows

    jobs = [(i, fold) for i in range(len(settings)) for fold in sorted(sizes)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
        accuracies = list(pool.map(one, jobs))
    scores = [sum(accuracies[i * len(sizes) : (i + 1) * len(sizes)]) / max(1, len(sizes)) for i in range(len(settings))]
    best = scores.index(max(scores))
    return scores, best, settings[best].fit(train)


def tune_tree_by_depth_cuts(
    train: DataFrame,
    work_dir: str,
    depths: Sequence[int] = GRID_DEPTHS,
    min_instances: Sequence[int] = GRID_MIN_INSTANCES,
    fold_col: str = FOLD,
    num_folds: int = 5,
    parallelism: int = 4,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    label: str = LABEL_INDEX,
    memory_bytes: int | None = None,
) -> TuneResult:
    """The same grid search as ``tune_tree`` with one fit per (fold, node size) instead of one per setting.

    At most ``parallelism`` fits run at once, and only as many as have room for their cached rows in
    ``memory_bytes``, by default what the executors have free.

    For each fold and node size only the deepest tree is fitted; every row of
    the held-out fold gets its leaf from Spark ML's ``leafCol``, and a small
    (leaf, depth) -> prediction table, bounded by the tree's size, yields the
    predictions of every shallower setting in one aggregation. Mean fold
    accuracies, the tie rule and the refit are those of ``tune_tree``.
    """
    spark = train.sparkSession
    deepest = max(depths)
    start = time.perf_counter()
    correct: dict[tuple[int, int], list[float]] = {(d, m): [] for d in depths for m in min_instances}

    gate, sizes = fold_gate(train, fold_col, memory_bytes)
    pairs = [(fold, m) for fold in range(num_folds) for m in min_instances]
    workers = max(1, min(parallelism, len(pairs)))
    fits = min(workers, gate.total // max([1, *sizes.values()]))
    tasks = tasks_per_fit(default_parallelism(spark), fits, train.count())

    def one(fold: int, m: int, fit_part: DataFrame, held: DataFrame) -> dict[int, float]:
        with gate.holding(sizes.get(fold, 0)):
            model = entropy_tree(deepest, m, max_bins, seed, label=label).fit(fit_part.coalesce(tasks))
        nodes = saved_nodes(spark, model, f"{work_dir}/fold{fold}-min{m}")
        table = spark.createDataFrame(leaf_predictions_by_depth(nodes, depths), "_leaf int, _depth int, _pred double")
        leaves = model.setLeafCol("_leaf_d").setPredictionCol("_unused").transform(held).select(
            F.col("_leaf_d").cast("int").alias("_leaf"), F.col(label).alias("_label")
        )
        # One row per leaf and depth limit. Held-out rows would all be shuffled on the leaf number
        # otherwise, so the table is broadcast unless the tree is too large for that.
        joined = leaves.join(F.broadcast(table) if len(nodes) <= MOST_BROADCAST_NODES else table, "_leaf")
        rows = joined.groupBy("_depth").agg(F.avg((F.col("_pred") == F.col("_label")).cast("double")).alias("acc")).collect()
        return {int(r["_depth"]): float(r["acc"]) for r in rows}

    # Fits read ``train`` through a filter; each fit persists its own binned copy
    # of its rows, so the folds need no cache of their own.
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(
            pool.map(
                lambda p: (p[1], one(p[0], p[1], train.where(F.col(fold_col) != p[0]), train.where(F.col(fold_col) == p[0]))),
                pairs,
            )
        )
    for m, accs in results:
        for d in depths:
            if d in accs:  # a fold without rows has no accuracy
                correct[(d, m)].append(accs[d])
    scores = [(int(d), int(m), sum(correct[(d, m)]) / max(1, len(correct[(d, m)]))) for d in depths for m in min_instances]
    best = max(range(len(scores)), key=lambda i: (scores[i][2], -i))
    d, m, s = scores[best]
    model = entropy_tree(d, m, max_bins, seed, label=label).fit(train)
    return TuneResult(scores, d, m, s, model, time.perf_counter() - start)


def tune_binned_tree(
    train: DataFrame,
    classes: int,
    bins: int,
    nominal: int = 0,
    depths: Sequence[int] = GRID_DEPTHS,
    min_instances: Sequence[int] = GRID_MIN_INSTANCES,
    fold_col: str = FOLD,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    label: str = LABEL_INDEX,
) -> TuneResult:
    """The same grid search as ``tune_tree`` for features that are whole numbers below ``bins``.

    The trees of all folds and settings grow together and are never sent anywhere (see ``tree_search``); only the
    best setting is fitted as a model. The first ``nominal`` features are categories, for two ``classes`` only.
    """
    start = time.perf_counter()
    rows, correct = correct_by_fold(train, depths, min_instances, classes, bins, FEATURES, label, fold_col, nominal)
    scores = [(int(d), int(m), sum(correct[f, d, m] / n for f, n in sorted(rows.items())) / max(1, len(rows))) for d in depths for m in min_instances]
    best = max(range(len(scores)), key=lambda i: (scores[i][2], -i))
    d, m, s = scores[best]
    model = entropy_tree(d, m, max_bins, seed, label=label).fit(train)
    return TuneResult(scores, d, m, s, model, time.perf_counter() - start)
