"""Finiteness and missing-value tests for numeric columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

_INF = float("inf")


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_finite(c: Column) -> Column:
    """True for finite, non-null values (NaN and +-infinity are not finite)."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def finite_or_null(c: Column) -> Column:
    """The value as double when finite; null for NaN, +-infinity and null."""
    d = c.cast("double")
    return F.when(is_finite(d), d)


def is_missing(c: Column, data_type: DataType) -> Column:
    """Null, or NaN for floating-point columns. Infinities are not missing."""
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def micros(c) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (no zone rules applied)."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")
