"""Loading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylvan.session import ensure_exists

FLOW_RECORDS = "flow_records"
CENSUS_PEOPLE = "census_people"
LANDED_LINES = "landed_lines"
RUN_CONFIGS = "run_configs"
RUN_TRACES = "run_traces"
TRACE_FILES = "trace_files"
ATTACK_CATALOG = "attack_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``; fails when it is absent."""
    path = table_path(data_dir, name)
    ensure_exists(spark, path)
    return spark.read.parquet(path)
