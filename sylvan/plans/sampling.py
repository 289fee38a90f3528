"""Sampling, ordering, splitting and replication jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.hashing import SHUFFLE_PREFIX, key_hash
from sylvan.operators import sampling
from sylvan.operators.ordering import mark_leading, with_positions
from sylvan.operators.ranges import in_blocks
from sylvan.session import work_path
from sylvan.sources.files import rendered_csv_bytes, write_csv
from sylvan.sources.tables import CENSUS_PEOPLE, FLOW_RECORDS, read_table

DEFAULT_CORES = 2
DEFAULT_NODES = 2
CORE_SWEEP_K = (1, 8, 16, 32, 64)
NODE_SWEEP_K = (1, 2, 4, 8, 32)
REPLICATE_K = 8
REPLICA_SPLIT_K = 4


def census_source_bytes(census: DataFrame) -> int:
    """Source size of the census table: its bytes as comma-plus-space CSV with a header."""
    return rendered_csv_bytes(census, ", ")


def flow_source_bytes(flows: DataFrame) -> int:
    """Source size of the flow table: its bytes as comma-delimited CSV with a header."""
    return rendered_csv_bytes(flows, ",")


def core_budget_sample(spark: SparkSession, data_dir: str, cores: int = DEFAULT_CORES, source_bytes: int | None = None) -> DataFrame:
    """Census records sampled by key hash to a per-core byte budget."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    f = source_bytes if source_bytes is not None else census_source_bytes(census)
    return sampling.hash_sample(census, "record_id", sampling.core_fraction(cores, f))


def node_budget_sample(spark: SparkSession, data_dir: str, nodes: int = DEFAULT_NODES, source_bytes: int | None = None) -> DataFrame:
    """Census records sampled by key hash to a per-node byte budget capped at the source size."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    f = source_bytes if source_bytes is not None else census_source_bytes(census)
    return sampling.hash_sample(census, "record_id", sampling.node_fraction(nodes, f))


_CENSUS_CSV_LINE = (
    "strlen(concat_ws(', ', " + ", ".join(
        f"coalesce(CAST({c} AS VARCHAR), '')"
        for c in ("record_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
                  "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income")
    ) + ")) + 1"
)
_CENSUS_HEADER_BYTES = len(", ".join(
    ("record_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
     "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income")
)) + 1
_SAMPLE_HASH = "('0x' || substr(md5('42:sample:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT"

CORE_BUDGET_SAMPLE_SQL = f"""
WITH f AS (SELECT {_CENSUS_HEADER_BYTES} + sum({_CENSUS_CSV_LINE}) AS bytes FROM census_people)
SELECT p.* FROM census_people p CROSS JOIN f
WHERE {_SAMPLE_HASH} < least(1.0, 256000 / f.bytes) * 4294967296 OR 256000 >= f.bytes
"""

NODE_BUDGET_SAMPLE_SQL = f"""
WITH f AS (SELECT {_CENSUS_HEADER_BYTES} + sum({_CENSUS_CSV_LINE}) AS bytes FROM census_people)
SELECT p.* FROM census_people p CROSS JOIN f
WHERE {_SAMPLE_HASH} < (least(2 * 10485760, f.bytes) / f.bytes) * 4294967296 OR 2 * 10485760 >= f.bytes
"""


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row numbered in a repeatable random order (hash with seed 42, then flow_id)."""
    flows = read_table(spark, data_dir, FLOW_RECORDS).select("flow_id")
    keyed = flows.withColumn("_draw", key_hash(SHUFFLE_PREFIX, "flow_id"))
    return with_positions(keyed, ["_draw", "flow_id"]).select("position", "flow_id")


_SHUFFLE_HASH = "('0x' || substr(md5('42:shuffle:' || CAST(flow_id AS VARCHAR)), 1, 8))::BIGINT"

SEEDED_SHUFFLE_SQL = f"SELECT CAST(row_number() OVER (ORDER BY {_SHUFFLE_HASH}, flow_id) - 1 AS BIGINT) AS position, flow_id FROM flow_records"


def export_order_positions(flows: DataFrame) -> DataFrame:
    """Flow rows with their 0-based position in (exported_at, flow_id) order."""
    return with_positions(flows, ["exported_at", "flow_id"])


def leading_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading half of the flow rows in export order."""
    flows = read_table(spark, data_dir, FLOW_RECORDS).select("flow_id", "exported_at")
    n = flows.count()
    return export_order_positions(flows).where(F.col("position") < n // 2).select("position", "flow_id")


LEADING_FRACTION_SQL = """
SELECT position, flow_id FROM (
  SELECT CAST(row_number() OVER (ORDER BY exported_at, flow_id) - 1 AS BIGINT) AS position, flow_id, count(*) OVER () AS n FROM flow_records)
WHERE position < n // 2
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census records split 70/30 by key hash: the same split on any partitioning."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    return census.select("record_id", sampling.split_side("record_id").alias("side"))


_SPLIT_HASH = "('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT"

RANDOM_SPLIT_SQL = f"SELECT record_id, CASE WHEN {_SPLIT_HASH} < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS side FROM census_people"


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow rows split by position: the first 80% in export order train, the rest test."""
    flows = read_table(spark, data_dir, FLOW_RECORDS).select("flow_id", "exported_at")
    n = flows.count()
    cut = int(0.8 * n)
    return export_order_positions(flows).select(
        "position", "flow_id", F.when(F.col("position") < cut, "train").otherwise("test").alias("side")
    )


ORDERED_SPLIT_SQL = """
SELECT position, flow_id, CASE WHEN position < floor(0.8 * n) THEN 'train' ELSE 'test' END AS side FROM (
  SELECT CAST(row_number() OVER (ORDER BY exported_at, flow_id) - 1 AS BIGINT) AS position, flow_id, count(*) OVER () AS n FROM flow_records)
"""


def random_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training census records assigned to five folds by key hash."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    return census.where(sampling.is_train("record_id")).select("record_id", sampling.fold_of("record_id").alias("fold"))


RANDOM_FOLDS_SQL = (
    "SELECT record_id, CAST((('0x' || substr(md5('42:fold:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT) % 5 AS INTEGER) AS fold "
    f"FROM census_people WHERE {_SPLIT_HASH} < 0.7 * 4294967296"
)


def class_block_folds(df: DataFrame, label: str, order_cols: Sequence[str], folds: int = 5) -> DataFrame:
    """Stratified folds: each class, in ``order_cols`` order, cut into ``folds`` consecutive blocks of sizes that differ by one at most."""
    return in_blocks(df, order_cols, lambda n: [-(-k * n // folds) for k in range(1, folds)], "fold", label)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow rows in five folds stratified by Attack, consecutive blocks in export order."""
    flows = read_table(spark, data_dir, FLOW_RECORDS).select("flow_id", "Attack", "exported_at")
    return class_block_folds(flows, "Attack", ["exported_at", "flow_id"]).select("flow_id", "Attack", "fold")


STRATIFIED_FOLDS_SQL = """
SELECT flow_id, Attack, CAST(floor(5 * (row_number() OVER (PARTITION BY Attack ORDER BY exported_at, flow_id) - 1) / count(*) OVER (PARTITION BY Attack)) AS INTEGER) AS fold
FROM flow_records
"""


def replicate(spark: SparkSession, data_dir: str, k: int = REPLICATE_K) -> DataFrame:
    """Census records replicated ``k`` times, numbered 0 .. k-1."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    return sampling.replicate(census.select("record_id"), k).select("record_id", F.col("replica").cast("int"))


REPLICATE_SQL = "SELECT record_id, CAST(r.replica AS INTEGER) AS replica FROM census_people CROSS JOIN range(8) AS r(replica)"


def grow(spark: SparkSession, data_dir: str, k_from: int = 8, k_to: int = 16) -> DataFrame:
    """The copies ``k_from`` .. ``k_to``-1 that grow replicate(k_from) into replicate(k_to)."""
    if not (1 <= k_from < k_to):
        raise ValueError(f"scale factors must satisfy 1 <= from < to: {k_from} -> {k_to}")
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    return sampling.grow(census.select("record_id"), k_from, k_to).select("record_id", F.col("replica").cast("int"))


GROW_SQL = "SELECT record_id, CAST(r.replica AS INTEGER) AS replica FROM census_people CROSS JOIN range(8, 16) AS r(replica)"


def replica_split(spark: SparkSession, data_dir: str, k: int = REPLICA_SPLIT_K) -> DataFrame:
    """Sides of a replicated census table: every copy follows its record's key-hash side."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE).select("record_id")
    copies = sampling.replicate(census, k).withColumn("side", sampling.split_side("record_id"))
    # record_id is unique in the census table, so replica 0 counts each record once.
    return copies.groupBy("side").agg(
        F.count_if(F.col("replica") == 0).cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


REPLICA_SPLIT_SQL = f"""
SELECT CASE WHEN {_SPLIT_HASH} < 0.7 * 4294967296 THEN 'train' ELSE 'test' END AS side,
       CAST(count(DISTINCT record_id) AS BIGINT) AS records, CAST(4 * count(DISTINCT record_id) AS BIGINT) AS rows
FROM census_people GROUP BY 1
"""


def flows_shuffle_halve(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Flow rows in seeded random order, the leading half kept and written as CSV.

    The kept rows, all columns in table order, go to ``output_path`` (a fresh
    folder under the shared checkpoint folder by default) as CSV with a header
    and no index column; the result lists (position, flow_id) of kept rows.
    """
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    n = flows.count()
    keyed = flows.withColumn("_draw", key_hash(SHUFFLE_PREFIX, "flow_id"))
    order = ["_draw", "flow_id"]
    positions = with_positions(keyed.select(*order), order)
    target = output_path or work_path(spark, "flows_shuffled_half")
    kept = mark_leading(keyed, order, n // 2, "_kept", positions).where("_kept")
    write_csv(kept.orderBy(*order).select(*flows.columns), target)
    return positions.where(F.col("position") < n // 2).select("position", "flow_id")


FLOWS_SHUFFLE_HALVE_SQL = f"""
SELECT position, flow_id FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_SHUFFLE_HASH}, flow_id) - 1 AS BIGINT) AS position, flow_id, count(*) OVER () AS n FROM flow_records)
WHERE position < n // 2
"""


def sweep_sizes(
    spark: SparkSession,
    data_dir: str,
    cores: int = DEFAULT_CORES,
    source_bytes: int | None = None,
    k_values: Sequence[int] = CORE_SWEEP_K,
) -> DataFrame:
    """Planned rows and bytes of every step of a per-core census sweep, before training."""
    ks = sampling.validate_scale_factors(k_values)
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    f = source_bytes if source_bytes is not None else census_source_bytes(census)
    budget = sampling.core_budget(cores)
    base = sampling.hash_sample(census, "record_id", sampling.core_fraction(cores, f))
    steps = spark.createDataFrame([(i, k) for i, k in enumerate(ks)], "step int, scale_factor int")
    base_rows = base.count()
    return steps.select(
        "step",
        "scale_factor",
        F.lit(base_rows).cast("bigint").alias("base_rows"),
        (F.lit(base_rows) * F.col("scale_factor")).cast("bigint").alias("row_count"),
        (F.lit(budget) * F.col("scale_factor")).cast("bigint").alias("dataset_size_bytes"),
    )


SWEEP_SIZES_SQL = f"""
WITH f AS (SELECT {_CENSUS_HEADER_BYTES} + sum({_CENSUS_CSV_LINE}) AS bytes FROM census_people),
b AS (SELECT count(*) AS base_rows FROM census_people p CROSS JOIN f
      WHERE {_SAMPLE_HASH} < least(1.0, 256000 / f.bytes) * 4294967296 OR 256000 >= f.bytes),
k AS (SELECT * FROM (VALUES (0, 1), (1, 8), (2, 16), (3, 32), (4, 64)) AS t(step, scale_factor))
SELECT CAST(step AS INTEGER) AS step, CAST(scale_factor AS INTEGER) AS scale_factor, CAST(base_rows AS BIGINT) AS base_rows,
       CAST(base_rows * scale_factor AS BIGINT) AS row_count, CAST(256000 * scale_factor AS BIGINT) AS dataset_size_bytes
FROM k CROSS JOIN b
"""
