"""Streaming jobs over flow records arriving as files in a landing folder.

Every job keeps its progress in a checkpoint folder, so stopping and restarting
it gives the same final table: the file source remembers which files were
read, stateful operators restore their state, and the file sink commits each
batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sylvan.operators import encoding

_STORE = "spark.sql.streaming.stateStore"
#: State on local disks with a fixed share of memory for each executor, whatever the number of flows seen.
ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.maxMemoryUsageMB": "1000",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within it keep their state on disk, unless the session names a state store of its own."""
    new = {} if spark.conf.get(f"{_STORE}.providerClass", None) else {k: v for k, v in ON_DISK.items() if spark.conf.get(k, None) is None}
    for key, value in new.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in new:
            spark.conf.unset(key)


def flow_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of flow records read as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_ingest(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Append each flow to ``table_path`` once: later copies of a stored flow_id are dropped.

    The set of seen flow_ids is streaming state, partitioned by flow_id across
    the state store, so copies arriving in different batches and however late
    are still recognised. It lies on disk, as it grows with the stream. Values, nulls, NaN and infinities are stored as they are.
    """
    unique = stream.dropDuplicates(["flow_id"])
    writer = unique.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path).option("path", table_path)
    with state_on_disk(stream.sparkSession):
        return _run(writer, available_now)


def hourly_class_counts(stream: DataFrame) -> DataFrame:
    """Per (hour of first_seen, Attack): distinct flows and those labelled as attacks.

    Flows are deduplicated by flow_id first, so each flow counts once however
    many copies arrive. No watermark: late flows still update their hour.
    """
    unique = stream.dropDuplicates(["flow_id"])
    return unique.groupBy(F.date_trunc("hour", F.col("first_seen")).alias("window_start"), F.col("Attack").alias("attack")).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("Label") == 1).alias("attack_flows")
    )


def start_overwrite_table(result: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table_path`` equal to a complete-mode result: each batch rewrites the (small) result table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    with state_on_disk(result.sparkSession):
        return _run(writer, available_now)


def watermarked_class_counts(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly class counts of distinct flows, without those that arrive behind a watermark on first_seen.

    State is released once the watermark has passed it, so it stays bounded on an endless stream.
    Spark moves the watermark between batches: a flow is late against the batches before its own.
    """
    # Watermarks need zoned timestamps; first_seen is local time without zone.
    timed = stream.withColumn("_event_time", F.col("first_seen").cast("timestamp")).withWatermark("_event_time", delay)
    return (
        timed.dropDuplicates(["flow_id", "_event_time"])
        .groupBy(F.window("_event_time", "1 hour").alias("w"), F.col("Attack").alias("attack"))
        .agg(F.count(F.lit(1)).alias("flows"), F.count_if(F.col("Label") == 1).alias("attack_flows"))
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "attack", "flows", "attack_flows")
    )


def start_changes(result: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Store the rows that each batch changes, in a folder for that batch; a batch that runs again replaces its own."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return _run(result.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write_batch), available_now)


def latest_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The last stored counts of every hour and class, hours still open included."""
    changes = spark.read.parquet(table_path)
    last = changes.groupBy("window_start", "attack").agg(F.max(F.struct("batch", "flows", "attack_flows")).alias("last"))
    return last.select("window_start", "attack", "last.flows", "last.attack_flows")


def start_append(result: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    writer = result.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path).option("path", table_path)
    with state_on_disk(result.sparkSession):
        return _run(writer, available_now)


def load_scorer(model_dir: str) -> tuple[PipelineModel, DecisionTreeClassificationModel, list[str]]:
    """The saved encoder (with its cleaning values) and tree, loaded once at start."""
    encoder = PipelineModel.load(f"{model_dir}/encoder")
    tree = DecisionTreeClassificationModel.load(f"{model_dir}/tree")
    return encoding.without_label(encoder), tree, encoding.label_names(encoder)


def scored_flows(stream: DataFrame, model_dir: str) -> DataFrame:
    """Flows scored by the saved tree: flow_id, exported_at, predicted_attack; copies scored once.

    The encoder's fill values are the training medians, fixed at save time, so
    a flow's prediction does not depend on the batch it arrives in.
    """
    encoder, tree, labels = load_scorer(model_dir)
    unique = stream.dropDuplicates(["flow_id"])
    scored = tree.transform(encoder.transform(unique))
    return scored.select("flow_id", "exported_at", encoding.index_to_label("prediction", labels).alias("predicted_attack"))
