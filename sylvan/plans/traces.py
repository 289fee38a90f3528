"""Jobs over experiment traces and run configurations: storage, merging and reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.session import work_path
from sylvan.sources import traces
from sylvan.sources.tables import RUN_CONFIGS, RUN_TRACES, TRACE_FILES, read_table

log = logging.getLogger("sylvan")

_TRACE_COLS = (
    "run_id, step, scale_factor, number_of_nodes, dataset_size_bytes, row_count, accuracy, "
    "training_time_seconds, evaluation_time_seconds, recorded_at"
)
_LATEST_SQL = f"""latest AS (
  SELECT {_TRACE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY recorded_at DESC) AS rn FROM run_traces) WHERE rn = 1)"""


def trace_write(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Store trace records once each, partitioned by run_id, and return the store read back."""
    store = traces.TraceStore(spark, store_path or work_path(spark, "trace_store"))
    records = read_table(spark, data_dir, RUN_TRACES)
    log.info("trace_write: %d records added", store.append(records))
    return store.read()


TRACE_WRITE_SQL = f"SELECT DISTINCT {_TRACE_COLS} FROM run_traces"


def trace_latest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the records into the stored table, the latest of every (run_id, step); restarted runs replace earlier results."""
    return traces.merge_steps(spark, read_table(spark, data_dir, RUN_TRACES), table_path or work_path(spark, "trace_latest"))


TRACE_LATEST_SQL = f"WITH {_LATEST_SQL} SELECT * FROM latest"


def trace_file_scan(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Older step-keyed trace files as one metrics row per (run_id, step); cut-off files skipped.

    The paths of files whose body is not valid JSON are written as a report
    table (``report_path``, by default a fresh folder under the shared folder).
    """
    files = read_table(spark, data_dir, TRACE_FILES)
    records, invalid = traces.parse_trace_files(files)
    report = report_path or work_path(spark, "invalid_trace_files")
    invalid.write.mode("errorifexists").parquet(report)
    bad = spark.read.parquet(report)
    log.warning("trace_file_scan: %d files are not valid JSON, listed in %s", bad.count(), report)
    best = traces.latest_file_record(records)
    return best.select(
        "run_id", "step", "scale_factor", "number_of_nodes", "dataset_size_bytes", "accuracy",
        "training_time_seconds", "evaluation_time_seconds", "source_path",
    )


def trace_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Newer records and older trace files merged into one row per (run_id, step).

    Records win over files. The rows are merged into the stored table, whose
    other runs and steps stay as they are, and the whole table is returned.
    """
    latest = traces.latest_per_step(read_table(spark, data_dir, RUN_TRACES)).withColumn("source", F.lit("records"))
    files = trace_file_scan(spark, data_dir)
    from_files = files.join(latest.select("run_id", "step"), ["run_id", "step"], "left_anti").select(
        "run_id", "step", "scale_factor", "number_of_nodes", "dataset_size_bytes",
        F.lit(None).cast("bigint").alias("row_count"), "accuracy", "training_time_seconds", "evaluation_time_seconds",
        F.lit(None).cast("timestamp_ntz").alias("recorded_at"), F.lit("files").alias("source"),
    )
    merged = latest.unionByName(from_files)
    return traces.merge_steps(spark, merged, table_path or work_path(spark, "trace_merged"))


def scalability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and step: size in GiB and training time relative to the run's lowest step."""
    latest = traces.latest_per_step(read_table(spark, data_dir, RUN_TRACES))
    # A run's steps form a small group (one per scale factor).
    first = F.first("training_time_seconds").over(Window.partitionBy("run_id").orderBy("step"))
    return latest.select(
        "run_id", "step", "scale_factor",
        (F.col("dataset_size_bytes") / F.lit(float(2**30))).alias("size_gib"),
        F.try_divide(F.col("training_time_seconds"), F.when(first != 0, first)).alias("time_ratio"),
    )


SCALABILITY_TABLE_SQL = f"""WITH {_LATEST_SQL}
SELECT run_id, step, scale_factor, dataset_size_bytes / 1073741824.0 AS size_gib,
       training_time_seconds / nullif(first_value(training_time_seconds) OVER (PARTITION BY run_id ORDER BY step), 0) AS time_ratio
FROM latest"""


def _cluster_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = traces.latest_per_step(read_table(spark, data_dir, RUN_TRACES))
    return latest.where(F.col("number_of_nodes").isNotNull()).groupBy("dataset_size_bytes", "number_of_nodes").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.avg("training_time_seconds").alias("t")
    )


def time_by_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training time per data size and node count across cluster runs."""
    return _cluster_groups(spark, data_dir).select(
        "dataset_size_bytes", "number_of_nodes", "records", F.col("t").alias("mean_training_time_seconds")
    )


def time_by_nodes_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training time per data size with one column per node count (``nodes_<n>``).

    The node counts present become the columns: they are collected first (a
    handful of cluster sizes), so the pivot needs no extra pass to find them.
    """
    groups = _cluster_groups(spark, data_dir)
    counts = sorted(int(r[0]) for r in groups.select("number_of_nodes").distinct().collect())
    wide = groups.groupBy("dataset_size_bytes").pivot("number_of_nodes", counts).agg(F.first("t"))
    return wide.select("dataset_size_bytes", *[F.col(str(n)).alias(f"nodes_{n}") for n in counts])


TIME_BY_NODES_SQL = f"""WITH {_LATEST_SQL}
SELECT dataset_size_bytes, number_of_nodes, CAST(count(*) AS BIGINT) AS records, avg(training_time_seconds) AS mean_training_time_seconds
FROM latest WHERE number_of_nodes IS NOT NULL GROUP BY 1, 2"""


def node_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed-up over the smallest node count and MB/s throughput per data size and node count."""
    groups = _cluster_groups(spark, data_dir)
    base = groups.groupBy("dataset_size_bytes").agg(F.min(F.struct("number_of_nodes", "t")).alias("_b"))
    return groups.join(base, "dataset_size_bytes").select(
        "dataset_size_bytes", "number_of_nodes",
        F.col("_b.number_of_nodes").alias("base_nodes"),
        F.try_divide(F.col("_b.t"), F.when(F.col("t") != 0, F.col("t"))).alias("speedup"),
        F.try_divide(F.col("dataset_size_bytes") / F.lit(1e6), F.when(F.col("t") != 0, F.col("t"))).alias("throughput_mb_per_s"),
    )


NODE_SPEEDUP_SQL = f"""WITH {_LATEST_SQL},
g AS (SELECT dataset_size_bytes, number_of_nodes, avg(training_time_seconds) AS t FROM latest WHERE number_of_nodes IS NOT NULL GROUP BY 1, 2),
b AS (SELECT dataset_size_bytes, arg_min(number_of_nodes, number_of_nodes) AS base_nodes, arg_min(t, number_of_nodes) AS base_t FROM g GROUP BY 1)
SELECT g.dataset_size_bytes, g.number_of_nodes, b.base_nodes, b.base_t / nullif(g.t, 0) AS speedup,
       g.dataset_size_bytes / 1e6 / nullif(g.t, 0) AS throughput_mb_per_s
FROM g JOIN b USING (dataset_size_bytes)"""


def step_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training throughput of every latest step record, in MB/s and rows/s."""
    latest = traces.latest_per_step(read_table(spark, data_dir, RUN_TRACES))
    t = F.when(F.col("training_time_seconds") != 0, F.col("training_time_seconds"))
    return latest.select(
        "run_id", "step", "scale_factor",
        F.try_divide(F.col("dataset_size_bytes") / F.lit(1e6), t).alias("throughput_mb_per_s"),
        F.try_divide(F.col("row_count").cast("double"), t).alias("rows_per_second"),
    )


STEP_THROUGHPUT_SQL = f"""WITH {_LATEST_SQL}
SELECT run_id, step, scale_factor, dataset_size_bytes / 1e6 / nullif(training_time_seconds, 0) AS throughput_mb_per_s,
       row_count / nullif(training_time_seconds, 0) AS rows_per_second
FROM latest"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per submitted run: planned and finished steps, restarts, last accuracy and scale."""
    configs = read_table(spark, data_dir, RUN_CONFIGS)
    raw = read_table(spark, data_dir, RUN_TRACES)
    per_step = raw.groupBy("run_id", "step").agg(
        F.countDistinct("recorded_at").alias("_stamps"),
        F.max(F.struct("recorded_at", "accuracy")).alias("_latest"),
        F.max("scale_factor").alias("_scale"),
    )
    per_run = per_step.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps_done"),
        F.max(F.col("_stamps") >= 2).alias("restarted"),
        F.max("_scale").alias("max_scale_factor"),
        F.max(F.struct("step", "_latest")).alias("_top"),
        F.max("_latest.recorded_at").alias("last_recorded_at"),
    )
    return configs.join(per_run, "run_id", "left").select(
        "run_id", "job", "dataset",
        F.size("k_values").cast("int").alias("steps_planned"),
        F.coalesce("steps_done", F.lit(0)).cast("bigint").alias("steps_done"),
        F.coalesce("restarted", F.lit(False)).alias("restarted"),
        F.col("max_scale_factor").cast("int").alias("max_scale_factor"),
        F.col("_top._latest.accuracy").alias("last_accuracy"),
        "last_recorded_at",
    )


RUN_SUMMARY_SQL = """
WITH s AS (SELECT run_id, step, count(DISTINCT recorded_at) AS stamps, arg_max(accuracy, recorded_at) AS acc, max(recorded_at) AS rec, max(scale_factor) AS sf
           FROM run_traces GROUP BY 1, 2),
r AS (SELECT run_id, count(*) AS steps_done, bool_or(stamps >= 2) AS restarted, max(sf) AS max_scale_factor,
             arg_max(acc, step) AS last_accuracy, max(rec) AS last_recorded_at FROM s GROUP BY 1)
SELECT c.run_id, c.job, c.dataset, CAST(len(c.k_values) AS INTEGER) AS steps_planned, CAST(coalesce(r.steps_done, 0) AS BIGINT) AS steps_done,
       coalesce(r.restarted, false) AS restarted, CAST(r.max_scale_factor AS INTEGER) AS max_scale_factor, r.last_accuracy, r.last_recorded_at
FROM run_configs c LEFT JOIN r USING (run_id)
"""


def valid_k_values(k: F.Column) -> F.Column:
    """k_values non-empty, free of nulls and values below 1, and strictly increasing."""
    non_empty = F.size(k) > 0
    positive = F.forall(k, lambda x: x.isNotNull() & (x >= 1))
    increasing = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(k) - 1, F.lit(1))),
        lambda i: (F.size(k) < 2) | (F.try_element_at(k, i + 1) > F.try_element_at(k, i)),
    )
    return non_empty & positive & increasing


def run_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of a submitted run that would make its sweep fail or be unrepeatable."""
    c = read_table(spark, data_dir, RUN_CONFIGS)
    k = F.col("k_values")
    increasing = (F.size(k) > 0) & F.forall(
        F.sequence(F.lit(1), F.greatest(F.size(k) - 1, F.lit(1))),
        lambda i: (F.size(k) < 2) | F.coalesce(F.try_element_at(k, i + 1) > F.try_element_at(k, i), F.lit(True)),
    )
    checks = [
        ("k_not_increasing", ~increasing),
        ("k_not_positive", F.exists(k, lambda x: x.isNull() | (x < 1))),
        ("missing_cores", F.col("job").isin("core_sweep", "smoke") & (F.col("cores").isNull() | (F.col("cores") < 1))),
        ("missing_nodes", F.col("job").isin("node_sweep", "whole_table", "comparison") & (F.col("nodes").isNull() | (F.col("nodes") < 1))),
        ("unseeded", F.col("seed").isNull()),
        (
            "empty_grid",
            (F.size("max_depths") == 0) | (F.size("min_instances") == 0)
            | F.exists("max_depths", lambda x: x.isNull()) | F.exists("min_instances", lambda x: x.isNull()),
        ),
    ]
    issues = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return c.select("run_id", F.explode(issues).alias("issue"))


RUN_CONFIG_VALIDATION_SQL = """
SELECT run_id, 'k_not_increasing' AS issue FROM run_configs
 WHERE len(k_values) = 0 OR EXISTS (SELECT 1 FROM range(1, len(k_values)) t(i) WHERE k_values[i + 1] <= k_values[i])
UNION ALL SELECT run_id, 'k_not_positive' FROM run_configs WHERE list_bool_or(list_transform(k_values, lambda x: x IS NULL OR x < 1))
UNION ALL SELECT run_id, 'missing_cores' FROM run_configs WHERE job IN ('core_sweep', 'smoke') AND (cores IS NULL OR cores < 1)
UNION ALL SELECT run_id, 'missing_nodes' FROM run_configs WHERE job IN ('node_sweep', 'whole_table', 'comparison') AND (nodes IS NULL OR nodes < 1)
UNION ALL SELECT run_id, 'unseeded' FROM run_configs WHERE seed IS NULL
UNION ALL SELECT run_id, 'empty_grid' FROM run_configs
 WHERE len(max_depths) = 0 OR len(min_instances) = 0
    OR list_bool_or(list_transform(max_depths, lambda x: x IS NULL)) OR list_bool_or(list_transform(min_instances, lambda x: x IS NULL))
"""


def sweep_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run with valid scale factors, the steps its trace does not hold yet."""
    configs = read_table(spark, data_dir, RUN_CONFIGS).where(valid_k_values(F.col("k_values")))
    planned = configs.select("run_id", F.posexplode("k_values").alias("step", "scale_factor")).select(
        "run_id", F.col("step").cast("int"), F.col("scale_factor").cast("int")
    )
    done = read_table(spark, data_dir, RUN_TRACES).select("run_id", "step").distinct()
    return planned.join(done, ["run_id", "step"], "left_anti")


SWEEP_RESUME_PLAN_SQL = """
WITH v AS (SELECT * FROM run_configs
           WHERE len(k_values) > 0 AND NOT list_bool_or(list_transform(k_values, lambda x: x IS NULL OR x < 1))
             AND NOT EXISTS (SELECT 1 FROM range(1, len(k_values)) t(i) WHERE k_values[i + 1] <= k_values[i])),
p AS (SELECT run_id, CAST(i - 1 AS INTEGER) AS step, CAST(k_values[i] AS INTEGER) AS scale_factor FROM v, range(1, len(k_values) + 1) t(i))
SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM run_traces r WHERE r.run_id = p.run_id AND r.step = p.step)
"""


def sweep_accuracy_drift(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Per run and step, the change in held-out accuracy from the run's previous step.

    Uses the latest record of every step. Replication adds copies, not new
    information, so accuracy should stay level across a sweep; steps whose
    change exceeds ``tolerance`` are flagged.
    """
    latest = traces.latest_per_step(read_table(spark, data_dir, RUN_TRACES))
    # A run's steps form a small group (one per scale factor).
    prev = F.lag("accuracy").over(Window.partitionBy("run_id").orderBy("step"))
    change = F.col("accuracy") - prev
    return latest.select(
        "run_id", "step", "scale_factor", "accuracy",
        change.alias("accuracy_change"),
        F.coalesce(F.abs(change) > F.lit(tolerance), F.lit(False)).alias("drifted"),
    )


SWEEP_ACCURACY_DRIFT_SQL = f"""WITH {_LATEST_SQL}
SELECT run_id, step, scale_factor, accuracy,
       accuracy - lag(accuracy) OVER (PARTITION BY run_id ORDER BY step) AS accuracy_change,
       coalesce(abs(accuracy - lag(accuracy) OVER (PARTITION BY run_id ORDER BY step)) > 0.01, false) AS drifted
FROM latest"""
