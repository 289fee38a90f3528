"""Repeatable per-key random draws.

``randomSplit`` and ``sample`` depend on how rows are partitioned, so the same
seed can give different splits on different clusters. Instead every random
decision is drawn from a hash of the row's key: the first 8 hex digits of the
MD5 of ``prefix || decimal(key)``, read as an unsigned 32-bit integer. The draw
is a pure function of the key, so it is identical on any partitioning, on any
engine, and survives task retries. Each purpose uses its own prefix
(``42:`` for the train/test split, ``42:fold:``, ``42:sample:``, ``42:shuffle:``)
so that the draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

SPLIT_PREFIX = "42:"
FOLD_PREFIX = "42:fold:"
SAMPLE_PREFIX = "42:sample:"
SHUFFLE_PREFIX = "42:shuffle:"


def _col(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def key_hash(prefix: str, key) -> Column:
    """32-bit draw in [0, 2^32) for ``key`` under ``prefix``, as bigint."""
    text = F.concat(F.lit(prefix), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_below(prefix: str, key, fraction: float) -> Column:
    """True for keys whose draw falls below ``fraction`` of the 32-bit range."""
    return key_hash(prefix, key) < F.lit(float(fraction) * TWO_POW_32)


def hash_fold(prefix: str, key, folds: int) -> Column:
    """Fold number in 0 .. folds-1 drawn from the key."""
    return F.pmod(key_hash(prefix, key), F.lit(int(folds))).cast("int")
