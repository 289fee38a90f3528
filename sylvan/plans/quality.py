"""Data-quality jobs over flows, the attack catalog and census records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators import quality
from sylvan.operators.sampling import is_train
from sylvan.session import work_path
from sylvan.sources.tables import ATTACK_CATALOG, CENSUS_PEOPLE, FLOW_RECORDS, read_table

log = logging.getLogger("sylvan")


def label_consistency(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Flows whose attack class is unknown or whose Label disagrees with the catalog.

    The listed flows are written as a quarantine table (``quarantine_path``, by
    default a fresh folder under the shared folder), which training jobs can
    anti-join; the table is returned.
    """
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    catalog = read_table(spark, data_dir, ATTACK_CATALOG)
    target = quarantine_path or work_path(spark, "flow_label_quarantine")
    quality.label_consistency(flows, catalog).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


LABEL_CONSISTENCY_SQL = """
SELECT DISTINCT f.flow_id, f.Attack, f.Label, c.label AS expected_label,
       CASE WHEN c.attack IS NULL THEN 'unknown_attack'
            WHEN f.Label IS NULL THEN 'label_null'
            ELSE 'label_mismatch' END AS issue
FROM flow_records f
LEFT JOIN attack_catalog c ON lower(regexp_replace(f.Attack, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.attack, '^\\s+|\\s+$', '', 'g'))
WHERE c.attack IS NULL OR f.Label IS NULL OR f.Label <> c.label
"""


def attack_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored Attack spelling with its canonical catalog class and row count."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    catalog = read_table(spark, data_dir, ATTACK_CATALOG)
    return quality.attack_spelling_map(flows, catalog)


ATTACK_SPELLING_MAP_SQL = """
SELECT f.Attack AS attack, c.attack AS canonical, CAST(count(*) AS BIGINT) AS rows
FROM flow_records f
LEFT JOIN attack_catalog c ON lower(regexp_replace(f.Attack, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(c.attack, '^\\s+|\\s+$', '', 'g'))
GROUP BY f.Attack, c.attack
"""


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census persons recorded more than once under different record numbers."""
    return quality.duplicate_records(read_table(spark, data_dir, CENSUS_PEOPLE), "record_id")


_CENSUS_VALUE_COLS = (
    "age, workclass, fnlwgt, education, education_num, marital_status, occupation, relationship, race, sex, "
    "capital_gain, capital_loss, hours_per_week, native_country, income"
)

DUPLICATE_RECORDS_SQL = f"""
SELECT min(record_id) AS first_record_id, CAST(count(*) AS BIGINT) AS copies
FROM census_people GROUP BY {_CENSUS_VALUE_COLS} HAVING count(*) >= 2
"""


def income_label_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw income spelling mapped to '>50K', '<=50K' or null, with record counts."""
    return quality.income_label_normalise(read_table(spark, data_dir, CENSUS_PEOPLE))


INCOME_LABEL_NORMALISE_SQL = """
SELECT income AS raw_income,
       CASE WHEN regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '\\.$', '') IN ('>50K', '<=50K')
            THEN regexp_replace(regexp_replace(income, '^\\s+|\\s+$', '', 'g'), '\\.$', '') END AS label,
       CAST(count(*) AS BIGINT) AS records
FROM census_people GROUP BY income
"""


def late_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows that started over an hour before the latest start already exported."""
    return quality.late_flows(read_table(spark, data_dir, FLOW_RECORDS))


LATE_FLOWS_SQL = """
WITH d AS (SELECT DISTINCT flow_id, first_seen, exported_at FROM flow_records),
e AS (SELECT exported_at, max(first_seen) AS m FROM d GROUP BY exported_at),
r AS (SELECT exported_at, max(m) OVER (ORDER BY exported_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM e)
SELECT d.flow_id, d.first_seen, d.exported_at, epoch_us(r.before - d.first_seen) / 1e6 AS behind_seconds
FROM d JOIN r USING (exported_at)
WHERE r.before IS NOT NULL AND epoch_us(r.before - d.first_seen) / 1e6 > 3600
"""


def flow_class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export hour and attack class: the class's share of that hour against its training share.

    Training rows are those on the training side of the key-hash split. A
    class absent from training has share 0 there. Large changes flag a shift
    in the traffic mix before a model is retrained or trusted.
    """
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    hourly = flows.groupBy(F.date_trunc("hour", "exported_at").cast("timestamp_ntz").alias("hour_start"), F.col("Attack").alias("attack")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # An hour's group holds one row per class seen in that hour.
    hour_total = F.sum("rows").over(Window.partitionBy("hour_start"))
    train = flows.where(is_train("flow_id")).groupBy(F.col("Attack").alias("attack")).agg(F.count(F.lit(1)).alias("_train_rows"))
    train_total = F.sum("_train_rows").over(Window.partitionBy())
    train_share = train.select("attack", (F.col("_train_rows") / train_total).alias("train_share"))
    share = F.col("rows") / hour_total
    return (
        hourly.select("hour_start", "attack", F.col("rows").cast("bigint"), share.alias("share"))
        .join(train_share, "attack", "left")
        .select(
            "hour_start", "attack", "rows", "share",
            F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
            (F.col("share") - F.coalesce("train_share", F.lit(0.0))).alias("share_change"),
        )
    )


FLOW_CLASS_DRIFT_SQL = """
WITH h AS (SELECT date_trunc('hour', exported_at) AS hour_start, Attack AS attack, count(*) AS rows FROM flow_records GROUP BY 1, 2),
t AS (SELECT Attack AS attack, count(*) / sum(count(*)) OVER () AS train_share FROM flow_records
      WHERE ('0x' || substr(md5('42:' || CAST(flow_id AS VARCHAR)), 1, 8))::BIGINT < 0.7 * 4294967296 GROUP BY 1)
SELECT h.hour_start, h.attack, CAST(h.rows AS BIGINT) AS rows, h.rows / sum(h.rows) OVER (PARTITION BY h.hour_start) AS share,
       coalesce(t.train_share, 0.0) AS train_share,
       h.rows / sum(h.rows) OVER (PARTITION BY h.hour_start) - coalesce(t.train_share, 0.0) AS share_change
FROM h LEFT JOIN t USING (attack)
"""
