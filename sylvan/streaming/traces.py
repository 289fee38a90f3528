"""Streaming upsert of trace records into a latest-per-step table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sylvan.sources.traces import TRACE_COLUMNS, TRACE_SCHEMA, merge_steps, merged_steps


def trace_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(TRACE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_upsert(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_steps(spark, batch.select(*TRACE_COLUMNS), table_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    return merged_steps(spark, table_path)
