"""Line dedup: lines that several documents share stay only in the newest document.

Keys of lines are kept in an index of sorted runs, arranged in levels. A batch of
documents is compared with the index by an anti-join: keys that the index already
knows to be common add nothing, all others become a run of their own. When a level
is full, its runs are merged into one on the next level. Batches arrive from the
largest document id down, so the first run to hold a key names the document that
keeps its lines. Everything is DataFrame work on Spark's own functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.common import DOCUMENTS, WHITE, id_or_least, stored
from sylvan.session import work_path
from sylvan.sources.tables import read_table

KEY = ["key", "check"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # lower() is much faster than translate() and does the same on pure ASCII.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def long_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """Document, place and 128-bit key of every line whose key has ``least_chars`` code points or more."""
    lines = docs.select(
        id_or_least().alias("id"), F.xxhash64("text").alias("body"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    bare = F.btrim("line", F.lit(WHITE))
    keyed = lines.where(F.length(bare) >= least_chars).withColumn("line", line_key(F.col("line")))
    return keyed.select("id", "body", "line_no", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check"))


class LineIndex:
    """Levelled sorted runs of line keys: how many documents hold a key and the largest of their ids."""

    def __init__(self, spark: SparkSession, common: int = 3, fan_out: int = 3) -> None:
        self.spark, self.common, self.fan_out = spark, common, fan_out
        self.levels: list[list[DataFrame]] = []

    def _run(self, keys: DataFrame) -> DataFrame:
        path = work_path(self.spark, "line-run")
        keys.sortWithinPartitions(*KEY).write.parquet(path)
        return self.spark.read.parquet(path)

    def keys(self) -> DataFrame | None:
        """All runs merged; a key's ``n_docs`` counts its documents up to where it was known to be common."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs) if runs else None

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        merged = reduce(DataFrame.unionByName, runs)
        return merged.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("top_id").alias("top_id"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines; its documents must be new, with ids below those of earlier batches."""
        batch = lines.select(*KEY, "id").distinct().groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("id").alias("top_id"))
        known = self.keys()
        if known is not None:
            batch = batch.join(known.where(F.col("n_docs") >= self.common).select(*KEY), KEY, "left_anti")
        run, level = self._run(batch), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_out:
                return
            run, self.levels[level] = self._run(self._merged(self.levels[level])), []
            level += 1


def repeated_lines(lines: DataFrame, least_docs: int = 3, batches: int = 4) -> DataFrame:
    """Keys found in ``least_docs`` documents or more, with the largest id that holds each."""
    index = LineIndex(lines.sparkSession, common=least_docs)
    cuts = lines.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in reversed(list(zip(bounds[:-1], bounds[1:]))):
        inside = lines
        inside = inside.where(F.col("id") > low) if low is not None else inside
        inside = inside.where(F.col("id") <= high) if high is not None else inside
        index.add(inside)
    return index.keys().where(F.col("n_docs") >= least_docs).select(*KEY, "top_id")


def _without(text: Column, dropped: Column) -> Column:
    """``text`` without the lines at the sorted places ``dropped``; null if none is left.

    The lines between two dropped ones are cut out as one slice, so the work grows with the
    text and not with lines times dropped lines.
    """
    lines = F.split(text, "\n")

    def rest(both: Column) -> Column:
        edges = F.concat(F.array(F.lit(-1)), both["dropped"], F.array(F.size(both["lines"])))
        pairs = F.arrays_zip(
            F.slice(edges, 1, F.size(edges) - 1).alias("a"), F.slice(edges, 2, F.size(edges) - 1).alias("b")
        )
        bound = F.transform(pairs, lambda p: F.slice(both["lines"], p["a"] + 2, p["b"] - p["a"] - 1))
        return F.flatten(bound)

    # The one-element array makes Spark split the text once and not once for each slice.
    return F.array_join(F.element_at(F.transform(F.array(F.struct(lines.alias("lines"), dropped.alias("dropped"))), rest), 1), "\n")


def deduped(docs: DataFrame, least_docs: int = 3, least_chars: int = 20, batches: int = 4) -> DataFrame:
    """``docs`` with common lines removed, and ``n_lines`` and ``n_dropped`` for each row.

    Lines count as equal by ``line_key``. Rows with the same id count as one document, a null id as
    the smallest. A null text has one empty line and stays null; a text that loses all its lines
    becomes empty.
    """
    lines = stored(long_lines(docs, least_chars))
    common = repeated_lines(lines, least_docs, batches)
    drops = (
        lines.join(common, KEY)
        .where("id <> top_id")
        .groupBy("id", "body")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    rows = docs.select(F.struct("*").alias("doc"), id_or_least().alias("id"), F.xxhash64("text").alias("body"))
    text, dropped = F.col("doc.text"), F.col("dropped")
    count = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    kept = F.when(dropped.isNull(), text).otherwise(_without(text, dropped))
    return rows.join(drops, ["id", "body"], "left").select(
        *(kept.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns),
        count.cast("long").alias("n_lines"),
        F.when(dropped.isNull(), 0).otherwise(F.size(dropped)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after dedup of every stored document, with a digest of the text that is left."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return deduped(docs).select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
