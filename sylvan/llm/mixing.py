"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight, but may be
repeated only a limited number of times. Sources whose share exceeds that cap are
clamped to it and the excess is shared again by weight among the rest, until no
source is above its cap. Documents are then taken in whole repetitions, and the
fraction left over by a seeded order of the source's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, stored
from sylvan.operators.ordering import with_positions
from sylvan.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are dealt into so many parts, so that no task holds a large source.
PARTS_LOG2 = 12


def fill_to_caps(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` to rows of ``weight`` and ``cap``: shares of ``total`` by weight, none above its cap.

    Only three sums reach the driver in each step, however many sources there are.
    """
    level = 0.0  # target = level * weight, or the cap where that is lower
    while True:
        clamped = F.col("cap") <= F.lit(level) * F.col("weight")
        held, weight = sources.agg(
            F.coalesce(F.sum(F.when(clamped, F.col("cap"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~clamped, F.col("weight"))), F.lit(0.0))
        ).first()
        if not weight or (total - held) / weight <= level * (1 + 1e-12):
            break
        level = (total - held) / weight
    if not weight:
        return sources.withColumn("target", F.col("cap").cast("double"))
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight")))


def mixed(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), growth: float = 1.5, most_epochs: float = 2.0, seed: int = 42
) -> DataFrame:
    """How often each document of ``docs`` is taken: ``repeats``, beside its size in words and its source's target.

    Sources, in code point order with null last, take ``weights`` in turn. The mix holds ``growth``
    times all words, no source more than ``most_epochs`` times its own. A null or empty text has
    size 0. Rows with equal ids and sizes are interchangeable; the same rows always give the same mix.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("draw", draw)
        .withColumn("part", F.shiftrightunsigned("draw", 64 - PARTS_LOG2).cast("int"))
    )
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    ranked = with_positions(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), [F.col("source").asc_nulls_last()], "rank"
    )
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(ranked.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_epochs).alias("cap")))
    total = growth * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = fill_to_caps(sources, total).select(F.col("source").alias("_source"), "source_size", "target")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        parts.withColumn("before", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))))
        .select(F.col("source").alias("_source"), F.col("part").alias("_part"), "before", "source_size", "target", "whole")
    )
    ahead = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    middle = F.col("before") + F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2.0
    return (
        sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .withColumn("repeats", (F.col("whole") + F.when(middle < rest, 1).otherwise(0)).cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "repeats")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the default mix takes of every stored document."""
    mix = mixed(read_table(spark, data_dir, DOCUMENTS))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
