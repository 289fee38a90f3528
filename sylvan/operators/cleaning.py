"""Cleaning numeric features: casting, removing non-finite values, exact median fills."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions.numeric import finite_or_null, is_floating
from sylvan.operators.binning import MOST_BINS, bin_starts, heavy_ranges
from sylvan.operators.ranges import Range, range_counts, ranges_at


def cast_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double in one projection; NaN and infinities stay as they are."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})


def null_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn NaN, +infinity and -infinity into null in floating-point ``columns``."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns(
        {c: F.when(~(F.isnan(c) | (F.abs(c) == F.lit(float("inf")))), F.col(c)) for c in columns if is_floating(types[c])}
    )


def finite_ranges(df: DataFrame, columns: Sequence[str], wanted: Callable[[str, list[Range]], Sequence[int]]) -> dict[str, list[Range]]:
    """The finite values of ``columns``, as doubles, counted in ranges; ``wanted`` as in ``range_counts``.

    Checks follow the unpivot, as one expression per column would make a method too long for the JVM to compile.
    """

    def cells(parts: Sequence[str]) -> DataFrame:
        names = F.array(*(F.lit(c) for c in parts))
        values = df.select(F.posexplode(F.array(*(F.col(c).cast("double") for c in parts))).alias("_at", "value"))
        return values.where(finite_or_null(F.col("value")).isNotNull()).select(names[F.col("_at")].alias("part"), "value")

    return range_counts(cells, columns, wanted) if columns else {}


def _middles(ranges: Sequence[Range]) -> list[int]:
    """The ranges that hold the middle value, or the two middle ones of an even count."""
    n = sum(r.count for r in ranges)
    return [at for at, _ in ranges_at(ranges, [(n - 1) // 2, n // 2])] if n else []


def _median(ranges: Sequence[Range]) -> float | None:
    middle = _middles(ranges)
    return (ranges[middle[0]].least + ranges[middle[1]].least) / 2 if middle else None


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, median, n_values) for every column, over finite non-null values.

    Exact: for an even count the mean of the two middle values. Only counts are shuffled, at most a
    fixed number for each task, however many rows there are. Columns without values get a null median.
    """
    found = finite_ranges(df, columns, lambda _, ranges: _middles(ranges))
    rows = [(c, _median(found[c]), sum(r.count for r in found[c])) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, median double, n_values bigint")


def medians_and_bins(df: DataFrame, columns: Sequence[str], most: int = MOST_BINS) -> tuple[dict[str, float | None], dict[str, list[float]]]:
    """The exact median of every column, and where its bins start, from one set of counts."""
    found = finite_ranges(df, columns, lambda _, ranges: [*_middles(ranges), *heavy_ranges(ranges, most)])
    return {c: _median(found[c]) for c in columns}, {c: bin_starts(found[c], most) for c in columns}


def collect_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians as a small dict, one entry per column (for fill literals)."""
    return {r["column_name"]: r["median"] for r in exact_medians(df, columns).collect()}


def fill_values(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace nulls with the given per-column values, cast to double; null fills leave columns null."""
    return df.withColumns(
        {
            c: (F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) if v is not None else F.col(c).cast("double"))
            for c, v in fills.items()
        }
    )


def clean_features(df: DataFrame, columns: Sequence[str], fills: dict[str, float | None]) -> DataFrame:
    """Cast to double, make non-finite values null, then fill nulls with ``fills``."""
    return fill_values(df.withColumns({c: finite_or_null(F.col(c)) for c in columns}), {c: fills.get(c) for c in columns})
