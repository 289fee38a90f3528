"""Training on a user's own labelled CSV files, given their place, delimiter and column roles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators.roles import RoleSpec
from sylvan.plans import modeling
from sylvan.session import work_path
from sylvan.sources.landed import files_under, parse_labelled_lines
from sylvan.sources.tables import LANDED_LINES, read_table

#: Columns of the flow extracts that a first model of the attack label needs.
FLOW_NUMBERS = (
    "L4_SRC_PORT", "L4_DST_PORT", "IN_BYTES", "IN_PKTS", "OUT_BYTES", "OUT_PKTS", "FLOW_DURATION_MILLISECONDS", "TCP_WIN_MAX_IN",
)


def own_csv_train_evaluate(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "landing/flows/",
    delimiter: str = ",",
    target: str = "Label",
    categorical: Sequence[str] = ("PROTOCOL",),
    numeric: Sequence[str] = FLOW_NUMBERS,
    output_path: str | None = None,
    trace_path: str | None = None,
) -> DataFrame:
    """Tune, refit and test a tree on the landed files whose names start with ``prefix``.

    Valid rows and lines set aside, each with its reason, are stored under ``output_path`` as
    ``rows`` and ``quarantine``. A line trains or tests by a hash of its file name and number.
    """
    lines = files_under(read_table(spark, data_dir, LANDED_LINES), prefix)
    valid, quarantine = parse_labelled_lines(lines, delimiter, target, categorical, numeric)
    out = output_path or work_path(spark, "own_csv")
    valid.withColumn("line_key", F.concat_ws(":", "file_name", "line_no")).write.parquet(f"{out}/rows")
    quarantine.write.parquet(f"{out}/quarantine")
    size = lines.agg(F.sum(F.octet_length("line") + 1)).first()[0] or 0
    roles = RoleSpec("line_key", target, tuple(categorical), tuple(numeric))
    return modeling.train_table(spark, spark.read.parquet(f"{out}/rows"), roles, "own_csv_train_evaluate", size, trace_path)
