"""Table profiles: counts, missing and non-finite values, medians, magnitudes, cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions.numeric import finite_or_null, is_missing
from sylvan.functions.labels import strip_white

_INF = float("inf")


def _long_table(df: DataFrame, values: dict, name_col: str, value_col: str) -> DataFrame:
    """One aggregate row of named values, unpivoted to (name, value) rows in the given order."""
    wide = df.agg(*[expr.alias(f"c{i}") for i, expr in enumerate(values.values())])
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias(name_col), F.lit(i).alias("_pos"), F.col(f"c{i}").alias(value_col))
                for i, name in enumerate(values)
            ]
        )
    )
    return wide.select(pairs.alias("kv")).select("kv.*")


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, missing) per column, plus a '*' row with the total. NaN counts as missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    per_col = _long_table(
        df,
        {c: F.count_if(is_missing(F.col(c), types[c])).cast("bigint") for c in df.columns},
        "column_name",
        "missing",
    )
    total = per_col.agg(F.lit("*").alias("column_name"), F.lit(len(df.columns)).alias("_pos"), F.sum("missing").cast("bigint").alias("missing"))
    return per_col.unionByName(total).orderBy("_pos").drop("_pos")


def nonfinite_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per floating-point column: nulls, NaN, +infinity, -infinity and finite counts."""
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(F.isnan(v)).alias(f"{c}__nans"),
            F.count_if(v == F.lit(_INF)).alias(f"{c}__pos_inf"),
            F.count_if(v == F.lit(-_INF)).alias(f"{c}__neg_inf"),
            F.count_if(finite_or_null(v).isNotNull()).alias(f"{c}__finite"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{c}__{k}").cast("bigint").alias(k) for k in ("nulls", "nans", "pos_inf", "neg_inf", "finite")],
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def max_abs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the largest absolute finite value over ``columns`` and the column holding it.

    Ties go to the first column in table order. Both are null when no column has a finite value.
    """
    wide = df.agg(*[F.max(F.abs(finite_or_null(F.col(c)))).alias(f"c{i}") for i, c in enumerate(columns)])
    cands = F.array(
        *[F.struct(F.col(f"c{i}").alias("m"), F.lit(-i).alias("neg_pos"), F.lit(c).alias("column_name")) for i, c in enumerate(columns)]
    )
    best = F.array_max(F.filter(cands, lambda s: s["m"].isNotNull()))
    return wide.select(best["m"].alias("max_abs"), best["column_name"].alias("column_name"))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """(column_name, median_estimate, n_values) with rank error at most n / accuracy.

    One pass: each task builds a small quantile sketch per column, and the
    sketches are merged; memory is bounded by ``accuracy``, not by the data.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = finite_or_null(F.col(c))
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}"), F.count(v).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"m{i}").cast("double").alias("median_estimate"),
                    F.col(f"n{i}").cast("bigint").alias("n_values"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def unknown_value_counts(df: DataFrame, columns: Sequence[str], marker: str = "?") -> DataFrame:
    """(column_name, unknown, share): records whose trimmed value is exactly ``marker``."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(strip_white(F.col(c)) == marker).alias(f"u{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"u{i}").cast("bigint").alias("unknown"),
                    F.try_divide(F.col(f"u{i}").cast("double"), F.col("_n").cast("double")).alias("share"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def distinct_counts(df: DataFrame, table_name: str, columns: Sequence[str], max_bins: int = 70) -> DataFrame:
    """(table_name, column_name, distinct_values, exceeds_bins) with exact distinct counts.

    Distinct values are found per column through one grouped aggregation of
    (column, value) pairs, which combines map-side before the shuffle.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    distinct = (
        df.select(pairs.alias("kv"))
        .select("kv.*")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    counts = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        (F.coalesce("distinct_values", F.lit(0)) > max_bins).alias("exceeds_bins"),
    )


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, distinct_estimate) by HyperLogLog++ with relative standard deviation ``rsd``."""
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(columns)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").cast("double").alias("distinct_estimate")) for i, c in enumerate(columns)])
    )
    return wide.select(rows.alias("r")).select("r.*")


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """(attack, rows, share) per distinct label value as stored."""
    counts = df.groupBy(F.col(label).alias("attack")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).collect()[0][0] or 0
    return counts.select(
        "attack",
        F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("rows").cast("double"), F.lit(float(total))).alias("share"),
    )
