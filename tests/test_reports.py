"""Estimates within their stated error, trace files against plain JSON, grid scores, saved trees, and held-out flows by class."""

import json
import math

from sylvan.plans import profiling
from sylvan.plans.flow_columns import finite_sql
from sylvan.sources.tables import read_table
from sylvan.sources.traces import TraceStore


def test_estimated_medians_have_nearly_the_middle_rank(spark, medium_dir, medium_duck):
    for column, median, n in profiling.approx_column_medians(spark, medium_dir).collect():
        v = finite_sql(column)
        values, below, up_to = medium_duck.execute(
            f"SELECT count({v}), count(*) FILTER ({v} < {median!r}), count(*) FILTER ({v} <= {median!r}) FROM flow_records"
        ).fetchone()
        error = values / 10000 + 1
        assert n == values and below <= values / 2 + error and up_to >= values / 2 - error, column


def test_estimated_cardinalities_are_close(spark, medium_dir, medium_duck):
    for column, estimate in profiling.approx_category_cardinality(spark, medium_dir).collect():
        exact = medium_duck.execute(f"SELECT count(DISTINCT {column}) FROM flow_records").fetchone()[0]
        assert math.isclose(estimate, exact, rel_tol=0.05), column
