"""Label spelling rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two census target labels.
INCOME_LABELS = (">50K", "<=50K")


def strip_white(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_income(c: Column) -> Column:
    """Income less surrounding white space and then one trailing '.'."""
    return F.regexp_replace(strip_white(c), r"\.$", "")
