"""From raw documents to packed training sequences, in five steps.

Each step takes ``(spark, docs, data_dir)`` and returns a table that is written and read
again as the next step's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm import jaccard_join, line_dedup, mixing, packing, quality_rules
from sylvan.llm.common import DOCUMENTS, id_or_least
from sylvan.session import work_path
from sylvan.sources.tables import read_table


def _decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs``, whole in the column ``doc``, beside the decision on their id; rows without one go.

    As a row stays in one column, its own columns may have any names. A null id counts as the least number.
    """
    return docs.select(F.struct("*").alias("doc"), id_or_least().alias("id")).join(decisions, "id")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject, null and empty texts included. Of rows with one id, all stay if one does."""
    judged = quality_rules.judged(docs.select("doc_id", "text"), read_table(spark, data_dir, quality_rules.LABELS))
    return _decided(docs, judged.where("kept").select(id_or_least().alias("id")).distinct()).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, except in the newest of them; ``n_chars`` follows the text.

    A null text stays null, and rows with one id count as one document.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    found = line_dedup.deduped(docs.select("doc_id", "text", rest.alias("rest")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows that repeat its id stay. Null and empty texts have no copies."""
    kept = jaccard_join.near_copies(docs.select("doc_id", "text")).where("kept")
    return _decided(docs, kept.select(id_or_least().alias("id")).distinct()).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights. Rows with one id share the most repeats of any."""
    mixed = mixing.mixed(docs.select("doc_id", "text", "source"))
    repeats = mixed.groupBy(id_or_least().alias("id")).agg(F.max("repeats").cast("int").alias("repeats")).where("repeats > 0")
    return _decided(docs, repeats).select("doc", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in the training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; what each returns is kept in the shared work folder."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
