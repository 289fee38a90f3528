"""Shared model preparation: encode a labelled table, split and fold it by key hash, tune, score.

Both labelled tables follow one recipe. The encoder is fitted on all rows of
the table it encodes (category counts and exact medians), then rows are split
70/30 by the key hash ``h('42:', key)`` and training rows get folds
``h('42:fold:', key) mod 5``. Because every draw depends only on the key,
copies of a row always land on the same side and in the same fold.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import encoding, trees
from sylvan.operators.binning import MOST_BINS
from sylvan.operators.cleaning import medians_and_bins
from sylvan.operators.roles import CENSUS_ROLES, RoleSpec, flow_roles
from sylvan.operators.sampling import NUM_FOLDS, fold_of, is_train, replicate
from sylvan.plans.encoding import INCOME_LABEL_SQL
from sylvan.session import compiled_methods, default_parallelism, remove_own_folder, work_path
from sylvan.sources.traces import TRACE_SCHEMA, TraceStore


@dataclass
class Prepared:
    """An encoded, split and folded table, cached until ``release``."""

    key: str
    encoder: PipelineModel
    rows: DataFrame
    feature_names: list[str]
    class_names: list[str]
    cached: list[DataFrame] = field(default_factory=list)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(~F.col("is_train"))

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


#: A task gets at least so many encoded rows, as each sends statistics for every tree node, and at most so many.
TASK_ROWS = (40_000, 3_000_000)


def spread_out(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df``, of which ``rows`` will be trained on, dealt over more partitions if it has too few to use the cores or memory well.

    Trees on binned features do not depend on the layout, so tables that are spread out stay as they are.
    """
    rows = df.count() if rows is None else rows
    least = max(1, min(default_parallelism(df.sparkSession), -(-rows // TASK_ROWS[0])), -(-rows // TASK_ROWS[1]))
    return df.repartition(least) if df.rdd.getNumPartitions() < least else df


def _finish(key: str, encoder: PipelineModel, table: DataFrame, feature_names: list[str], extra: Sequence[str] = ()) -> Prepared:
    encoded = encoder.transform(table).select(
        key,
        *extra,
        encoding.FEATURES,
        encoding.LABEL_INDEX,
        encoding.LABEL_TEXT,
        is_train(key).alias("is_train"),
        fold_of(key).alias(trees.FOLD),
    )
    with compiled_methods(table.sparkSession):
        encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
        encoded.count()
    return Prepared(key, encoder, encoded, feature_names, encoding.label_names(encoder), [encoded])


def fit_encoder(table: DataFrame, roles: RoleSpec, label_sql: str | None = None) -> PipelineModel:
    """The encoder for the columns that ``roles`` declares, with category ranks, medians and bins of ``table``.

    The class is the target column as stored, or what ``label_sql`` makes of it. A numeric column
    without any finite value becomes 0 everywhere, so that no tree splits on it.
    """
    roles.validate(table)
    medians, bins = medians_and_bins(table, roles.numeric)
    fills = {c: 0.0 if m is None else m for c, m in medians.items()}
    label = label_sql or f"CAST(`{roles.target}` AS STRING)"
    return encoding.fit_encoder(table, roles.categorical, roles.numeric, fills, label, non_finite_to_null=True, handle_invalid="keep", bins=bins)


def prepare_table(
    table: DataFrame, roles: RoleSpec, label_sql: str | None = None, extra: Sequence[str] = (), encoder: PipelineModel | None = None
) -> Prepared:
    """Any labelled table encoded, split and folded by its key; a given ``encoder`` is applied as it is."""
    table = spread_out(table)
    encoder = encoder or fit_encoder(table, roles, label_sql)
    return _finish(roles.key, encoder, table, [*roles.categorical, *roles.numeric], extra)


def prepare_census(census: DataFrame, extra: Sequence[str] = (), encoder: PipelineModel | None = None) -> Prepared:
    """Census records with the normalised income as the class."""
    return prepare_table(census, CENSUS_ROLES, INCOME_LABEL_SQL, extra, encoder)


def prepare_flows(flows: DataFrame, extra: Sequence[str] = ()) -> Prepared:
    """Flow rows with Attack as stored as the class and 39 cleaned, median-filled features."""
    return prepare_table(flows, flow_roles(flows), extra=extra)


def replicated(prepared: Prepared, base_rows: int, k: int) -> Prepared:
    """``prepared``, which has ``base_rows`` rows, with every encoded row ``k`` times.

    Copies are encoded, split and folded like their row. Each pass makes them anew, so that only one of each is
    kept in memory. Release the result before ``prepared``.
    """
    base = spread_out(prepared.rows, base_rows * k)
    cached = [] if base is prepared.rows else [base.persist(StorageLevel.MEMORY_AND_DISK)]
    return replace(prepared, rows=replicate(base, k).drop("replica"), cached=cached)


def cv_parallelism(spark: SparkSession, settings: int) -> int:
    """Concurrent fits per fold: enough to keep the cluster's cores busy, at most one per setting."""
    return max(1, min(settings, default_parallelism(spark)))


def tune(prepared: Prepared, spark: SparkSession, parallelism: int | None = None) -> trees.TuneResult:
    """Grid search on the training rows, and the best setting refit on all of them.

    Trees that split categories for more than two classes, or features that are not binned, are fitted by Spark ML
    for every fold and node size, ``parallelism`` at a time. All others grow together in far fewer passes.
    """
    widest = encoding.widest_category(prepared.encoder)
    max_bins = max(trees.MAX_BINS, widest)
    categories, binned = encoding.feature_kinds(prepared.encoder)
    classes = len(prepared.class_names)
    if categories + binned == len(prepared.feature_names) and (classes <= 2 or not categories):
        return trees.tune_binned_tree(prepared.train, classes, max(MOST_BINS, widest), categories, max_bins=max_bins)
    fits = NUM_FOLDS * len(trees.GRID_MIN_INSTANCES)
    scratch = work_path(spark, "tuning")
    try:
        return trees.tune_tree_by_depth_cuts(
            prepared.train, scratch, parallelism=parallelism or cv_parallelism(spark, fits), max_bins=max_bins
        )
    finally:
        # The fold models were saved there only to read their node tables.
        remove_own_folder(spark, scratch)


@dataclass
class Evaluation:
    n_train: int
    n_test: int
    n_correct: int
    tuned: trees.TuneResult
    evaluation_time_seconds: float

    @property
    def accuracy(self) -> float | None:
        return self.n_correct / self.n_test if self.n_test else None


def train_evaluate(prepared: Prepared, spark: SparkSession, parallelism: int | None = None) -> Evaluation:
    """Tune and refit on the training rows (timed), then score and count the test rows (timed)."""
    n_train = prepared.train.count()
    tuned = tune(prepared, spark, parallelism)
    n_test, n_correct, seconds = trees.timed_accuracy(tuned.model, prepared.test)
    return Evaluation(n_train, n_test, n_correct, tuned, seconds)


EVALUATION_SCHEMA = (
    "n_train bigint, n_test bigint, n_correct bigint, accuracy double, best_max_depth int, best_min_instances int, "
    "training_time_seconds double, evaluation_time_seconds double"
)


def evaluation_row(spark: SparkSession, ev: Evaluation) -> DataFrame:
    return spark.createDataFrame(
        [(ev.n_train, ev.n_test, ev.n_correct, ev.accuracy, ev.tuned.best_max_depth, ev.tuned.best_min_instances,
          ev.tuned.training_time_seconds, ev.evaluation_time_seconds)],
        EVALUATION_SCHEMA,
    )


STEP_SCHEMA = (
    "step int, scale_factor int, number_of_nodes int, dataset_size_bytes bigint, row_count bigint, accuracy double, "
    "training_time_seconds double, evaluation_time_seconds double"
)


def append_trace(spark: SparkSession, store: TraceStore, run_id: str, *step) -> None:
    """Append one trace record with the time of writing; durable before returning."""
    recorded_at = spark.sql("SELECT localtimestamp() AS t").collect()[0]["t"]
    store.append(spark.createDataFrame([(run_id, *step, recorded_at)], TRACE_SCHEMA))


def record_step(
    spark: SparkSession,
    store: TraceStore,
    run_id: str,
    step: int,
    scale_factor: int,
    nodes: int | None,
    size_bytes: int,
    row_count: int,
    ev: Evaluation,
) -> tuple:
    """Append one step's trace record to ``store`` (durable before returning) and return the step row."""
    row = (step, scale_factor, nodes, size_bytes, row_count, ev.accuracy, ev.tuned.training_time_seconds, ev.evaluation_time_seconds)
    append_trace(spark, store, run_id, *row)
    return row


@dataclass
class Learner:
    """A classifier to try with each of ``settings``: Spark ML estimators, or any that fit and transform alike.

    They read ``features`` (indexed categories, then bin numbers of numerics) and ``label_index``. A
    learner without settings is the entropy tree with its grid.
    """

    name: str
    settings: Sequence[Estimator] = ()


LEARNER_SCHEMA = (
    "learner string, settings_tried int, n_train bigint, n_test bigint, n_correct bigint, accuracy double, "
    "training_time_seconds double, evaluation_time_seconds double"
)


def compare_learners(
    spark: SparkSession, table: DataFrame, roles: RoleSpec, learners: Sequence[Learner], run_id: str, size_bytes: int,
    trace_path: str | None = None, label_sql: str | None = None,
) -> DataFrame:
    """Tune, refit and test every learner on one split of a labelled table, and write a trace record for each.

    The record of a learner has the run id ``run_id``:name. All use the same rows, folds and encoded features, so
    a learner's accuracy does not depend on the others. Ties go to the setting listed first.
    """
    if len({l.name for l in learners}) < len(learners):
        raise ValueError("two learners have one name")
    prepared = prepare_table(table, roles, label_sql)
    try:
        store = TraceStore(spark, trace_path or work_path(spark, f"{run_id}_trace"))
        n_train, results = prepared.train.count(), []
        for learner in learners:
            start = time.perf_counter()
            if learner.settings:
                fits = NUM_FOLDS * len(learner.settings)
                _, _, model = trees.tune_settings(prepared.train, learner.settings, parallelism=cv_parallelism(spark, fits))
            else:
                model = tune(prepared, spark).model
            seconds = time.perf_counter() - start
            n_test, n_correct, scoring = trees.timed_accuracy(model, prepared.test)
            accuracy = n_correct / n_test if n_test else None
            tried = len(learner.settings) or len(trees.GRID_DEPTHS) * len(trees.GRID_MIN_INSTANCES)
            append_trace(spark, store, f"{run_id}:{learner.name}", 0, 1, None, size_bytes, prepared.rows.count(), accuracy, seconds, scoring)
            results.append((learner.name, tried, n_train, n_test, n_correct, accuracy, seconds, scoring))
        return spark.createDataFrame(results, LEARNER_SCHEMA)
    finally:
        prepared.release()


def train_table(
    spark: SparkSession,
    table: DataFrame,
    roles: RoleSpec,
    run_id: str,
    size_bytes: int,
    trace_path: str | None = None,
    label_sql: str | None = None,
) -> DataFrame:
    """Tune, refit and test an entropy tree on any labelled table, and write one trace record.

    ``roles`` names the key, the target and the features; other columns are ignored. Rows are split
    70/30 by their key. The target may not be null.
    """
    prepared = prepare_table(table, roles, label_sql)
    try:
        ev = train_evaluate(prepared, spark)
        store = TraceStore(spark, trace_path or work_path(spark, f"{run_id}_trace"))
        record_step(spark, store, run_id, 0, 1, None, size_bytes, prepared.rows.count(), ev)
        return evaluation_row(spark, ev)
    finally:
        prepared.release()
