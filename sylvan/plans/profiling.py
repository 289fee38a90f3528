"""Profiling jobs: row counts, missing and non-finite values, medians, magnitudes, cardinality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators import profile
from sylvan.operators.cleaning import exact_medians
from sylvan.operators.roles import CENSUS_CATEGORICAL, FLOW_DOUBLE_COLUMNS, flow_feature_columns
from sylvan.plans.flow_columns import (
    CENSUS_CATEGORIES, FLOW_ALL, FLOW_DOUBLES, FLOW_FEATURES, finite_sql, union_rows,
)
from sylvan.sources.tables import (
    CENSUS_PEOPLE, FLOW_RECORDS, LANDED_LINES, RUN_TRACES, read_table,
)

log = logging.getLogger("sylvan")

COUNTED_TABLES = (FLOW_RECORDS, CENSUS_PEOPLE, LANDED_LINES, RUN_TRACES)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each main input table, repeated rows counted."""
    parts = [read_table(spark, data_dir, t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("bigint").alias("rows")) for t in COUNTED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ROW_COUNT_SQL = union_rows([f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in COUNTED_TABLES])


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per flow column (null, or NaN in doubles) and a '*' total row."""
    return profile.missing_counts(read_table(spark, data_dir, FLOW_RECORDS))


def _missing_sql(c: str) -> str:
    cond = f"{c} IS NULL OR isnan({c})" if c in FLOW_DOUBLES else f"{c} IS NULL"
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


MISSING_COUNTS_SQL = (
    "WITH m AS (" + union_rows([f"SELECT '{c}' AS column_name, {_missing_sql(c)} AS missing FROM flow_records" for c in FLOW_ALL]) + ")\n"
    "SELECT column_name, missing FROM m UNION ALL SELECT '*', CAST(sum(missing) AS BIGINT) FROM m"
)


def nonfinite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, +inf, -inf and finite values per floating-point flow column."""
    return profile.nonfinite_counts(read_table(spark, data_dir, FLOW_RECORDS), FLOW_DOUBLE_COLUMNS)


NONFINITE_COUNTS_SQL = union_rows(
    [
        f"""SELECT '{c}' AS column_name,
       CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT) AS nans,
       CAST(count(*) FILTER (WHERE {c} = 'Infinity'::DOUBLE) AS BIGINT) AS pos_inf,
       CAST(count(*) FILTER (WHERE {c} = '-Infinity'::DOUBLE) AS BIGINT) AS neg_inf,
       CAST(count(*) FILTER (WHERE isfinite({c})) AS BIGINT) AS finite
FROM flow_records"""
        for c in FLOW_DOUBLES
    ]
)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each flow feature over its finite, non-null values."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return exact_medians(flows, flow_feature_columns(flows)).select("column_name", "median")


COLUMN_MEDIANS_SQL = union_rows([f"SELECT '{c}' AS column_name, median({finite_sql(c)}) AS median FROM flow_records" for c in FLOW_FEATURES])


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each flow feature, rank error at most 1/10000 of the values."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return profile.approx_medians(flows, flow_feature_columns(flows))


def max_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest absolute finite value over the flow features and the column holding it."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return profile.max_abs(flows, flow_feature_columns(flows))


MAX_ABS_SQL = (
    "WITH m AS (" + union_rows([f"SELECT {i} AS pos, '{c}' AS column_name, max(abs({finite_sql(c)})) AS m FROM flow_records" for i, c in enumerate(FLOW_FEATURES)]) + ")\n"
    "SELECT max_abs, column_name FROM (SELECT 1 AS one) LEFT JOIN "
    "(SELECT m AS max_abs, column_name FROM m WHERE m IS NOT NULL ORDER BY m DESC, pos LIMIT 1) ON TRUE"
)


def unknown_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose categorical value is the unknown marker '?', per census column."""
    return profile.unknown_value_counts(read_table(spark, data_dir, CENSUS_PEOPLE), CENSUS_CATEGORICAL)


UNKNOWN_VALUE_COUNTS_SQL = union_rows(
    [
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '?') AS BIGINT) AS unknown, "
        f"count(*) FILTER (WHERE regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '?') / count(*) AS share FROM census_people"
        for c in CENSUS_CATEGORIES
    ]
)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per categorical column, flagged when over the tree's 70 bins."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return profile.distinct_counts(census, CENSUS_PEOPLE, list(CENSUS_CATEGORICAL) + ["income"]).unionByName(
        profile.distinct_counts(flows, FLOW_RECORDS, ["Attack"])
    )


CATEGORY_CARDINALITY_SQL = union_rows(
    [f"SELECT 'census_people' AS table_name, '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, count(DISTINCT {c}) > 70 AS exceeds_bins FROM census_people" for c in CENSUS_CATEGORIES + ("income",)]
    + ["SELECT 'flow_records', 'Attack', CAST(count(DISTINCT Attack) AS BIGINT), count(DISTINCT Attack) > 70 FROM flow_records"]
)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-value estimates (HyperLogLog++, 1% standard error) of high-cardinality flow columns."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return profile.approx_distinct(flows, ["IPV4_SRC_ADDR", "IPV4_DST_ADDR", "L4_SRC_PORT", "L4_DST_PORT", "Attack"])


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per attack class as written."""
    return profile.class_balance(read_table(spark, data_dir, FLOW_RECORDS), "Attack")


CLASS_BALANCE_SQL = "SELECT Attack AS attack, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM flow_records GROUP BY Attack"


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` flow rows by flow_id, numbered from 1; prints column names and types.

    The top rows come from a distributed top-k (each task keeps its own first
    ``n``), so only ``n`` rows per task are sorted on the way to the result.
    """
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    print("\n".join(f"{f.name}: {f.dataType.simpleString()}" for f in flows.schema.fields))
    top = flows.orderBy("flow_id").limit(n)
    # The window sees only the n rows kept by the top-k.
    number = F.row_number().over(Window.orderBy("flow_id")).cast("int")
    return top.select(number.alias("row_number"), *flows.columns)


PREVIEW_SQL = "SELECT CAST(row_number() OVER (ORDER BY flow_id) AS INTEGER) AS row_number, * FROM (SELECT * FROM flow_records ORDER BY flow_id LIMIT 5)"
