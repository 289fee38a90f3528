"""Shuffling rows into shards by a permutation that can be computed both ways.

Rows are numbered in the order of their own values, and a Feistel network permutes the numbers:
place ``p`` lies in shard ``p mod shards`` at slot ``p div shards``. A network works on a power of two;
numbers that it sends beyond the row count are sent through again until they land below it
(cycle walking), which keeps it one to one. Where a row goes follows from its number alone, and which
row lies at a place follows from the place, so a reader can fetch any part of the shuffled order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS
from sylvan.operators.ordering import with_positions
from sylvan.sources.tables import read_table

SHARDS = 40
SEED = 42
#: An even number of rounds, so that halves of unequal width end where they began.
ROUNDS = 8
#: What a document takes in a shard beside its text.
RECORD_BYTES = 16


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    """Well-spread 64-bit values for a round's half."""
    x = x + np.uint64(key % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _network(x: np.ndarray, bits: int, seed: int, backwards: bool) -> np.ndarray:
    """One pass through the rounds on numbers of ``bits`` bits, or back through them."""
    widths = (bits // 2, bits - bits // 2)
    for r in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
        high, low = (np.uint64(w) for w in (widths if r % 2 == 0 else widths[::-1]))
        key = (seed * ROUNDS + r + 1) * 0x9E3779B97F4A7C15
        if backwards:  # (right, left ^ f(right)) becomes (left, right)
            right, left = x >> high, x & ((np.uint64(1) << high) - np.uint64(1))
            left = left ^ (_mixed(right, key) & ((np.uint64(1) << high) - np.uint64(1)))
            x = (left << low) | right
        else:
            left, right = x >> low, x & ((np.uint64(1) << low) - np.uint64(1))
            x = (right << high) | (left ^ (_mixed(right, key) & ((np.uint64(1) << high) - np.uint64(1))))
    return x


def permuted(numbers: np.ndarray, count: int, seed: int = SEED, backwards: bool = False) -> np.ndarray:
    """Where each of ``numbers``, from 0 to ``count`` - 1, goes in the shuffled order; ``backwards`` the number that lies there."""
    bits = max(2, int(count - 1).bit_length())
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        out[walking] = _network(out[walking], bits, seed, backwards)
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, count: int, shards: int = SHARDS, seed: int = SEED) -> int:
    """The number of the row in a slot of a shard, out of ``count`` rows."""
    return int(permuted(np.array([slot * shards + shard]), count, seed, backwards=True)[0])


def sharded(df: DataFrame, order_cols: Sequence[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Rows of ``df`` with ``row_number`` in the order of ``order_cols``, null first, and with their ``shard`` and ``slot``.

    Shards differ by one row at most and have slots from 0 without gaps. Rows that tie are
    interchangeable, so ``order_cols`` should tell rows apart up to copies; then the same rows get the same
    places on any cluster. Columns of ``df`` with these three names are replaced. Keep only the columns needed, as
    all are sorted.
    """
    # The last order column spreads a value that many rows share over several partitions.
    ordered = with_positions(df.drop("row_number").withColumn("_copy", F.monotonically_increasing_id()), [*order_cols, "_copy"], "row_number")
    count = (ordered.agg(F.max("row_number")).first()[0] or 0) + 1

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, seed))

    at = ordered.drop("_copy", "_place").withColumn("_place", place("row_number"))
    return at.withColumns({"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")}).drop("_place")


def write_shards(df: DataFrame, order_cols: Sequence[str], path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``df`` as Parquet folders ``shard=N`` under a new ``path``, each in the order of its slots."""
    placed = sharded(df, order_cols, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every stored document, with its size and its text's checksum; a null text counts as empty."""
    body = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id", (F.octet_length(body) + RECORD_BYTES).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    return sharded(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )
