"""Byte-budget samples, key-hash splits and folds, row-position splits, replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions.hashing import FOLD_PREFIX, SAMPLE_PREFIX, SPLIT_PREFIX, hash_below, hash_fold

# Sampling budgets: 250 KiB (256,000 bytes) per core for a machine of more
# than two cores, 256,000 bytes for up to two cores; 10 MiB per cluster node.
CORE_BUDGET_BYTES = 256000
NODE_BUDGET_BYTES = 10485760
TRAIN_FRACTION = 0.7
NUM_FOLDS = 5


def core_budget(cores: int) -> int:
    if cores < 1:
        raise ValueError("cores must be at least 1")
    return CORE_BUDGET_BYTES if cores <= 2 else CORE_BUDGET_BYTES * cores


def core_fraction(cores: int, source_bytes: int) -> float:
    if source_bytes <= 0:
        raise ValueError("source size must be positive")
    return min(1.0, core_budget(cores) / source_bytes)


def node_base_bytes(nodes: int, source_bytes: int) -> int:
    if nodes < 1:
        raise ValueError("nodes must be at least 1")
    return min(nodes * NODE_BUDGET_BYTES, source_bytes)


def node_fraction(nodes: int, source_bytes: int) -> float:
    if source_bytes <= 0:
        raise ValueError("source size must be positive")
    return node_base_bytes(nodes, source_bytes) / source_bytes


def hash_sample(df: DataFrame, key: str, fraction: float, prefix: str = SAMPLE_PREFIX) -> DataFrame:
    """Rows whose key draw falls below ``fraction``; copies of a key are kept or dropped together."""
    if fraction >= 1.0:
        return df
    return df.where(hash_below(prefix, key, fraction))


def is_train(key: str, fraction: float = TRAIN_FRACTION) -> F.Column:
    return hash_below(SPLIT_PREFIX, key, fraction)


def split_side(key: str, fraction: float = TRAIN_FRACTION) -> F.Column:
    """'train' or 'test' from the key draw; independent of partitioning."""
    return F.when(is_train(key, fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: str, folds: int = NUM_FOLDS) -> F.Column:
    return hash_fold(FOLD_PREFIX, key, folds)


def validate_scale_factors(k_values: Sequence[int]) -> list[int]:
    """K values must be non-empty, positive and strictly increasing."""
    ks = list(k_values)
    if not ks:
        raise ValueError("no scale factors given")
    if any(k is None or int(k) < 1 for k in ks):
        raise ValueError(f"scale factors must be positive: {ks}")
    if any(b <= a for a, b in zip(ks, ks[1:])):
        raise ValueError(f"scale factors must be strictly increasing: {ks}")
    return [int(k) for k in ks]


def replicate(df: DataFrame, k: int, replica_col: str = "replica") -> DataFrame:
    """Union of ``k`` copies of ``df`` with a ``replica`` number 0 .. k-1.

    Generated row-locally with ``explode(sequence(...))``: no join, and the plan
    stays the same size whatever ``k`` is.
    """
    if int(k) < 1:
        raise ValueError("replication factor must be at least 1")
    return grow(df, 0, int(k), replica_col)


def grow(df: DataFrame, k_from: int, k_to: int, replica_col: str = "replica") -> DataFrame:
    """Copies ``k_from`` .. ``k_to``-1 of ``df``; with ``replicate(k_from)`` they make ``replicate(k_to)``."""
    if not (0 <= int(k_from) < int(k_to)):
        raise ValueError(f"scale factors must increase: {k_from} -> {k_to}")
    return df.withColumn(replica_col, F.explode(F.sequence(F.lit(int(k_from)), F.lit(int(k_to) - 1))))
