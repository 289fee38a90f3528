"""Category indexing and feature assembly jobs over census and flow tables."""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import encoding, trees
from sylvan.operators.cleaning import collect_medians
from sylvan.operators.roles import CENSUS_CATEGORICAL, CENSUS_NUMERIC
from sylvan.operators.sampling import is_train
from sylvan.plans.flow_columns import CENSUS_CATEGORIES, CENSUS_NUMBERS, union_rows
from sylvan.sources.tables import CENSUS_PEOPLE, FLOW_RECORDS, read_table

log = logging.getLogger("sylvan")

# SQL that normalises the census income label inside the encoder.
INCOME_LABEL_SQL = "regexp_replace(regexp_replace(income, '^\\\\s+|\\\\s+$', ''), '\\\\.$', '')"


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each census category value, target included."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    return encoding.frequency_table(census, list(CENSUS_CATEGORICAL) + ["income"])


FREQUENCY_INDEX_SQL = (
    "WITH c AS ("
    + union_rows([f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS frequency FROM census_people WHERE {c} IS NOT NULL GROUP BY {c}" for c in CENSUS_CATEGORIES + ("income",)])
    + ")\nSELECT column_name, value, CAST(frequency AS BIGINT) AS frequency, "
    "CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS index FROM c"
)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attack classes coded 0 .. n-1 in byte order of their spelling."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return encoding.byte_order_codes(flows, "Attack", "attack", "code")


LABEL_ENCODE_SQL = "SELECT attack, CAST(row_number() OVER (ORDER BY attack) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT Attack AS attack FROM flow_records)"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census records with complete numerics: the 14-slot array of category indexes then numbers.

    Records with a null numeric value are left out; their count is logged.
    """
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    complete = census.dropna(subset=list(CENSUS_NUMERIC))
    left_out = census.count() - complete.count()
    log.warning("assemble_features: %d records left out for null numerics", left_out)
    indexer = StringIndexer(
        inputCols=list(CENSUS_CATEGORICAL),
        outputCols=[encoding.indexed_name(c) for c in CENSUS_CATEGORICAL],
        stringOrderType="frequencyDesc",
    ).fit(census)
    indexed = indexer.transform(complete)
    parts = [F.col(encoding.indexed_name(c)) for c in CENSUS_CATEGORICAL] + [F.col(c).cast("double") for c in CENSUS_NUMERIC]
    return indexed.select("record_id", F.array(*parts).alias("features"))


def _freq_cte(cols) -> str:
    return ", ".join(
        f"i_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS ix FROM census_people GROUP BY {c})" for c in cols
    )


def _joins(alias: str = "p") -> str:
    return " ".join(f"JOIN i_{c} ON {alias}.{c} = i_{c}.v" for c in CENSUS_CATEGORIES)


ASSEMBLE_FEATURES_SQL = (
    "WITH " + _freq_cte(CENSUS_CATEGORIES) + "\n"
    "SELECT p.record_id, ["
    + ", ".join([f"CAST(i_{c}.ix AS DOUBLE)" for c in CENSUS_CATEGORIES] + [f"CAST(p.{c} AS DOUBLE)" for c in CENSUS_NUMBERS])
    + "] AS features FROM census_people p " + _joins() + " WHERE "
    + " AND ".join(f"p.{c} IS NOT NULL" for c in CENSUS_NUMBERS)
)


def fit_census_encoder(census: DataFrame, fit_on: DataFrame | None = None, handle_invalid: str = "error"):
    """Census encoder fitted on ``fit_on`` (default: all records); exact medians fill numerics."""
    source = census if fit_on is None else fit_on
    fills = collect_medians(source, CENSUS_NUMERIC)
    return encoding.fit_encoder(
        source, CENSUS_CATEGORICAL, CENSUS_NUMERIC, fills, INCOME_LABEL_SQL, handle_invalid=handle_invalid
    )


def encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census record encoded: label index and the 14-slot feature array.

    The fitted encoder (a ``PipelineModel``) is returned by ``encode_census``.
    """
    return encode_census(read_table(spark, data_dir, CENSUS_PEOPLE))[0]


def encode_census(census: DataFrame):
    """(encoded rows, fitted encoder) for census records, fitted on all records."""
    encoder = fit_census_encoder(census)
    encoded = encoder.transform(census)
    return encoded.select("record_id", F.col(encoding.LABEL_INDEX).alias("label_index"), vector_to_array(encoding.FEATURES).alias("features")), encoder


ENCODE_TABLE_SQL = (
    "WITH " + _freq_cte(CENSUS_CATEGORIES) + ",\n"
    "lab AS (SELECT regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '\\.$', '') AS v, count(*) AS n FROM census_people GROUP BY 1),\n"
    "i_lab AS (SELECT v, row_number() OVER (ORDER BY n DESC, v) - 1 AS ix FROM lab),\n"
    "med AS (SELECT " + ", ".join(f"median({c}) AS {c}" for c in CENSUS_NUMBERS) + " FROM census_people)\n"
    "SELECT p.record_id, CAST(i_lab.ix AS DOUBLE) AS label_index, ["
    + ", ".join([f"CAST(i_{c}.ix AS DOUBLE)" for c in CENSUS_CATEGORIES] + [f"CAST(coalesce(p.{c}, med.{c}) AS DOUBLE)" for c in CENSUS_NUMBERS])
    + "] AS features FROM census_people p CROSS JOIN med " + _joins()
    + " JOIN i_lab ON regexp_replace(regexp_replace(p.income, '^\\s+|\\s+$', '', 'g'), '\\.$', '') = i_lab.v"
)


def encode_train_apply_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes fitted on training records, applied to test records; unseen values get n."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    train = census.where(is_train("record_id"))
    test = census.where(~is_train("record_id"))
    indexer = StringIndexer(
        inputCols=list(CENSUS_CATEGORICAL),
        outputCols=[encoding.indexed_name(c) for c in CENSUS_CATEGORICAL],
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(train)
    indexed = indexer.transform(test)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.col(encoding.indexed_name(c)).cast("int").alias("index"))
                for c in CENSUS_CATEGORICAL
            ]
        )
    )
    return indexed.select("record_id", pairs.alias("kv")).select("record_id", "kv.*")


_H = "('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT"

ENCODE_TRAIN_APPLY_TEST_SQL = (
    f"WITH train AS (SELECT * FROM census_people WHERE {_H} < 0.7 * 4294967296),\n"
    f"test AS (SELECT * FROM census_people WHERE {_H} >= 0.7 * 4294967296),\n"
    "idx AS ("
    + union_rows([f"SELECT '{c}' AS column_name, {c} AS value, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS ix FROM train GROUP BY {c}" for c in CENSUS_CATEGORIES])
    + "),\nn AS (SELECT column_name, count(*) AS k FROM idx GROUP BY column_name),\n"
    "t AS (" + union_rows([f"SELECT record_id, '{c}' AS column_name, {c} AS value FROM test" for c in CENSUS_CATEGORIES]) + ")\n"
    "SELECT t.record_id, t.column_name, t.value, CAST(coalesce(idx.ix, n.k) AS INTEGER) AS index "
    "FROM t JOIN n USING (column_name) LEFT JOIN idx ON t.column_name = idx.column_name AND t.value = idx.value"
)


def root_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best root threshold and information gain of each numeric census feature on the income label."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    label = F.regexp_replace(F.regexp_replace(F.col("income"), r"^\s+|\s+$", ""), r"\.$", "")
    kept = census.withColumn("_label", label).where(F.col("_label").isin(">50K", "<=50K"))
    return trees.root_split_gains(kept, CENSUS_NUMERIC, "_label", ">50K")
