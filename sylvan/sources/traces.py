"""Experiment traces: an idempotent partitioned store and older step-keyed JSON files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from sylvan.sources.changelog import ChangeLog

log = logging.getLogger("sylvan")

TRACE_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("step", IntegerType()),
        StructField("scale_factor", IntegerType()),
        StructField("number_of_nodes", IntegerType()),
        StructField("dataset_size_bytes", LongType()),
        StructField("row_count", LongType()),
        StructField("accuracy", DoubleType()),
        StructField("training_time_seconds", DoubleType()),
        StructField("evaluation_time_seconds", DoubleType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)
TRACE_COLUMNS = [f.name for f in TRACE_SCHEMA.fields]
RECORD_KEY = ("run_id", "step", "recorded_at")
STEP_KEY = ("run_id", "step")
# Changes to a stored table after which its state is written anew.
MOST_CHANGES = 20

# One step record inside an older trace file; number_of_nodes only for cluster runs.
STEP_RECORD_DDL = (
    "dataset_size_bytes bigint, accuracy double, scale_factor int, training_time_seconds double, "
    "evaluation_time_seconds double, number_of_nodes int"
)


def _once(records: DataFrame) -> DataFrame:
    return records.dropDuplicates(list(RECORD_KEY))


class TraceStore:
    """Trace records, each (run_id, step, recorded_at) held once, in a log of changes.

    Rewriting the same steps, rerunning a job or resuming after a stop leaves the store as it was, and
    several jobs may append at once. A record is durable before ``append`` returns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = ChangeLog(spark, path, TRACE_SCHEMA, _once)

    def read(self) -> DataFrame:
        return self.log.read()

    def append(self, records: DataFrame) -> int:
        """Store records not seen before; returns how many were added."""
        shaped = records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRACE_SCHEMA.fields])
        stored = self.read().select(*RECORD_KEY)
        fresh = _once(shaped)
        fresh = fresh.join(stored, [fresh[k].eqNullSafe(stored[k]) for k in RECORD_KEY], "left_anti").cache()
        added = fresh.count()
        if added:
            self.log.add(fresh)
            self.log.compact(MOST_CHANGES)
        fresh.unpersist()
        return int(added)


def latest_per_step(traces: DataFrame) -> DataFrame:
    """One record per (run_id, step): the one with the greatest recorded_at.

    A grouped max over a struct keyed by recorded_at: partial aggregation
    map-side, one shuffle, and no group is ever materialised whole.
    """
    others = [c for c in traces.columns if c not in STEP_KEY and c != "recorded_at"]
    latest = traces.groupBy(*STEP_KEY).agg(F.max(F.struct("recorded_at", *others)).alias("_r"))
    return latest.select(*STEP_KEY, *[F.col(f"_r.{c}").alias(c) for c in others], F.col("_r.recorded_at").alias("recorded_at")).select(
        *traces.columns
    )


def merged_steps(spark: SparkSession, table_path: str, schema: StructType = TRACE_SCHEMA) -> DataFrame:
    """The table that ``merge_steps`` writes to: the latest record of every (run_id, step)."""
    return ChangeLog(spark, table_path, schema, latest_per_step).read()


def merge_steps(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """Merge ``rows`` into the table by (run_id, step) and return the whole table.

    The record with the greatest recorded_at wins, a null being the least. Other runs and steps stay
    as they are. Only the new rows are written, so jobs that merge at the same time, even into one run, keep
    each other's results. Merging the same rows again changes nothing.
    """
    log = ChangeLog(spark, table_path, rows.schema, latest_per_step)
    log.add(latest_per_step(rows))
    log.compact(MOST_CHANGES)
    return log.read()


def parse_trace_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(step records, invalid files) from step-keyed JSON trace bodies.

    Records: run_id, step, the metrics, source_path, modified_at, one per step
    key per valid file. A body that is not one JSON object of step records
    parses to null and is listed among the invalid files instead.
    """
    parsed = files.select(
        "path",
        "modified_at",
        F.split(F.col("path"), "/").getItem(1).alias("run_id"),
        # Spark ignores what follows a JSON value, so the body is read as the only item of a list.
        F.from_json(
            F.concat(F.lit("["), "body", F.lit("]")),
            f"array<map<string, struct<{STEP_RECORD_DDL}>>>",
            {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"},
        ).alias("items"),
    ).withColumn("steps", F.when(F.size("items") == 1, F.col("items")[0]))
    invalid = parsed.where(F.col("steps").isNull()).select("path", "modified_at")
    records = parsed.where(F.col("steps").isNotNull()).select(
        "run_id", "path", "modified_at", F.explode("steps").alias("step_key", "r")
    ).select(
        "run_id",
        F.col("step_key").cast("int").alias("step"),
        "r.scale_factor",
        "r.number_of_nodes",
        "r.dataset_size_bytes",
        "r.accuracy",
        "r.training_time_seconds",
        "r.evaluation_time_seconds",
        F.col("path").alias("source_path"),
        "modified_at",
    )
    return records, invalid


def latest_file_record(records: DataFrame) -> DataFrame:
    """Per (run_id, step) the record of the newest file holding it, ties to the greatest path."""
    others = [c for c in records.columns if c not in ("run_id", "step", "modified_at", "source_path")]
    best = records.groupBy("run_id", "step").agg(F.max(F.struct("modified_at", "source_path", *others)).alias("_r"))
    return best.select("run_id", "step", *[F.col(f"_r.{c}").alias(c) for c in others], F.col("_r.source_path").alias("source_path"))
