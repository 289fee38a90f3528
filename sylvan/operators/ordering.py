"""Row positions and running totals over a global order, without one-task windows.

A window with ``ORDER BY`` and no ``PARTITION BY`` sends every row to a single
task. These helpers keep the work spread out instead:

1. range-partition the rows on the order columns and sort each partition;
2. store that layout with a reliable ``checkpoint()`` so every later pass sees
   the same partitions even if executors are lost and tasks rerun;
3. collect one small summary row per partition (its row count or totals) and
   turn them into running offsets on the driver; that list is bounded by the
   partition count, not by the data;
4. add each partition's offset to a position or running total computed inside
   the partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sylvan.session import checkpoint_dir, shuffle_partitions

PART = "_range_part"
_IDX = "_range_idx"
#: Input bytes that one sorted partition should hold at most.
RANGE_BYTES = 128 << 20
#: Spark gives this size or more to inputs that it cannot measure.
UNKNOWN_BYTES = 1 << 60


def _cols(order_cols: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def input_bytes(df: DataFrame) -> int | None:
    """About how many bytes ``df`` holds, from the sizes of the files and caches it reads; None if they are unknown."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    # A join's own figure is the product of its sides, so the inputs bound it.
    read = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return None if read >= UNKNOWN_BYTES else min(read, int(str(plan.stats().sizeInBytes())))


def range_partitions(df: DataFrame) -> int:
    """Partitions to sort ``df`` in: the session's shuffle partitions, or more if the input would overfill those."""
    return max(shuffle_partitions(df.sparkSession), -(-(input_bytes(df) or 0) // RANGE_BYTES))


def range_sorted(df: DataFrame, order_cols: Sequence, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_cols``; checkpointed, with a partition column."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or range_partitions(df)
    cols = _cols(order_cols)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    ranged = ranged.withColumn(PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def with_positions(
    df: DataFrame,
    order_cols: Sequence,
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based ``position`` column giving each row's rank in the global order.

    Rows that tie on every order column take adjacent positions in an
    unspecified order, so the order columns should identify rows up to copies.
    """
    spark = df.sparkSession
    ranged = range_sorted(df, order_cols, partitions).withColumn(_IDX, F.monotonically_increasing_id())
    summary = (
        ranged.groupBy(PART)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(_IDX).alias("first_idx"))
        .orderBy(PART)
        .collect()
    )
    shifts, offset = [], 0
    for row in summary:
        shifts.append((int(row[PART]), offset - int(row["first_idx"])))
        offset += int(row["rows"])
    if not shifts:
        return ranged.drop(PART, _IDX).withColumn(position_col, F.lit(None).cast("bigint"))
    shift_df = spark.createDataFrame(shifts, f"{PART} int, _shift bigint")
    # One row per partition: the broadcast side is bounded by the partition count.
    return (
        ranged.join(F.broadcast(shift_df), PART)
        .withColumn(position_col, (F.col(_IDX) + F.col("_shift")).cast("bigint"))
        .drop(PART, _IDX, "_shift")
    )


def mark_leading(df: DataFrame, order_cols: Sequence[str], rows: int, column: str, positions: DataFrame | None = None) -> DataFrame:
    """Add a boolean ``column``: true for exactly the first ``rows`` rows in the order of ``order_cols``.

    Only the order columns are sorted; the other columns stay where they are. Of rows that tie at the
    cut, as many as needed are marked, so ``order_cols`` should identify rows up to copies.
    ``positions`` may give ``with_positions`` of the order columns if the caller has it.
    """
    if positions is None:
        positions = with_positions(df.select(*order_cols), order_cols)
    cut = positions.where(F.col("position") == rows).select(*(F.col(c).cast("string") for c in order_cols)).collect()
    if not cut:
        return df.withColumn(column, F.lit(True))
    at = {c: F.lit(text).cast(df.schema[c].dataType) for c, text in zip(order_cols, cut[0])}
    tied = reduce(Column.__and__, (F.col(c).eqNullSafe(v) for c, v in at.items()))
    before = F.struct(*order_cols) < F.struct(*(v.alias(c) for c, v in at.items()))
    wanted = positions.where(tied & (F.col("position") < rows)).count()
    ties = with_positions(df.where(tied), order_cols, "_tie").withColumn(column, F.col("_tie") < wanted).drop("_tie")
    return df.where(~tied).withColumn(column, before).unionByName(ties)


def prefix_scan(
    df: DataFrame,
    order_cols: Sequence,
    sums: Sequence[str] = (),
    maxes: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Exclusive running sums and maxima in the global order of ``order_cols``.

    For every column ``c`` in ``sums`` adds ``c_before``: the sum of ``c`` over
    all rows ordered strictly before this one (0 for the first). For every
    column in ``maxes`` (integer-valued, e.g. epoch microseconds) adds
    ``c_before``: the maximum over earlier rows, null for the first row.
    Partition totals are combined on the driver (one row per partition), and the
    rows of each partition are scanned with NumPy inside its task.
    """
    sums, maxes = list(sums), list(maxes)
    ranged = range_sorted(df, order_cols, partitions)
    aggs = [F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(f"s_{c}") for c in sums]
    aggs += [F.max(F.col(c).cast("long")).alias(f"m_{c}") for c in maxes]
    summary = ranged.groupBy(PART).agg(*aggs).orderBy(PART).collect()

    carry_sum = {c: 0 for c in sums}
    carry_max: dict[str, int | None] = {c: None for c in maxes}
    starts: dict[int, tuple[dict, dict]] = {}
    for row in summary:
        starts[int(row[PART])] = (dict(carry_sum), dict(carry_max))
        for c in sums:
            carry_sum[c] += int(row[f"s_{c}"] or 0)
        for c in maxes:
            m = row[f"m_{c}"]
            if m is not None and (carry_max[c] is None or m > carry_max[c]):
                carry_max[c] = int(m)

    out_schema = StructType(
        list(ranged.schema.fields) + [StructField(f"{c}_before", LongType(), True) for c in sums + maxes]
    )

    def scan(batches):
        state = None
        for pdf in batches:
            if pdf.empty:
                for c in sums + maxes:
                    pdf[f"{c}_before"] = pd.Series(dtype="Int64")
                yield pdf
                continue
            if state is None:
                s0, m0 = starts.get(int(pdf[PART].iloc[0]), ({c: 0 for c in sums}, {c: None for c in maxes}))
                state = (dict(s0), dict(m0))
            run_sum, run_max = state
            for c in sums:
                vals = pd.to_numeric(pdf[c]).fillna(0).to_numpy(dtype=np.int64)
                pdf[f"{c}_before"] = np.cumsum(vals) - vals + run_sum[c]
                run_sum[c] += int(vals.sum())
            for c in maxes:
                raw = pd.to_numeric(pdf[c])
                vals = raw.to_numpy(dtype="float64")
                sentinel = np.where(np.isnan(vals), -np.inf, vals)
                inclusive = np.maximum.accumulate(sentinel)
                before = np.concatenate([[-np.inf], inclusive[:-1]])
                if run_max[c] is not None:
                    before = np.maximum(before, float(run_max[c]))
                series = pd.Series(before).replace(-np.inf, np.nan)
                pdf[f"{c}_before"] = series.round().astype("Int64").to_numpy()
                top = inclusive[-1]
                if np.isfinite(top) and (run_max[c] is None or top > run_max[c]):
                    run_max[c] = int(top)
            yield pdf

    return ranged.mapInPandas(scan, out_schema).drop(PART)
