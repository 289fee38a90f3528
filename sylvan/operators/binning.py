"""Bins for the numeric features of trees, the same for the same values whatever their layout.

Spark's trees look for split thresholds in a sample that depends on how rows are partitioned. Features
that arrive as a few bin numbers leave nothing to sampling: the thresholds lie between the numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer

from sylvan.operators.ranges import Range

MOST_BINS = 70
#: A bin holds at least one in so many values, so that a sample of a million rows cannot miss it.
RAREST_BIN = 20_000


def heavy_ranges(ranges: Sequence[Range], most: int = MOST_BINS) -> list[int]:
    """The ranges that hold more than an even bin's share of the values."""
    share = sum(r.count for r in ranges) / most
    return [i for i, r in enumerate(ranges) if r.count > share]


def bin_starts(ranges: Sequence[Range], most: int = MOST_BINS) -> list[float]:
    """The least values of all bins but the first, for bins of about equal counts.

    A range that fills an even share has a bin of its own, and the others share what is left; when
    no more ranges than bins remain, each gets one. No values, no starts.
    """
    starts, held, bins = [], 0, most
    left = total = sum(r.count for r in ranges)
    for i, r in enumerate(ranges):
        full = max(held, r.count) * bins >= left or len(ranges) - i < bins
        if bins > 1 and full and min(held, left - held) * RAREST_BIN >= total:
            starts.append(r.least)
            left, bins, held = left - held, bins - 1, 0
        held += r.count
    return starts


def bin_stages(inputs: Sequence[str], outputs: Sequence[str], starts: Sequence[Sequence[float]]) -> list[Transformer]:
    """Stages that turn input columns into bin numbers from 0; a column with a single bin becomes constant.

    The second stage drops the note that bins are categories, as trees would no longer split them in order.
    """
    edge, marked = float("inf"), [f"{c}_marked" for c in outputs]
    splits = [[-edge, *(s or [-1e300]), edge] for s in starts]
    numbers = ", ".join(f"`{m}` + 0D AS `{c}`" for m, c in zip(marked, outputs))
    return [
        Bucketizer(inputCols=list(inputs), outputCols=marked, splitsArray=splits, handleInvalid="error"),
        SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
    ]
