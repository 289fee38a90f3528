"""Data-quality checks: label consistency, spelling variants, duplicates, late arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions.labels import INCOME_LABELS, normalise_income, strip_white
from sylvan.functions.numeric import micros
from sylvan.operators.ordering import prefix_scan


def catalog_key(c) -> F.Column:
    """Matching key for class names: surrounding white space removed, case folded."""
    return F.lower(strip_white(c))


def _catalog(catalog: DataFrame) -> DataFrame:
    """Catalog keyed for matching. The catalog lists attack classes, a small fixed set."""
    return F.broadcast(
        catalog.select(catalog_key(F.col("attack")).alias("_match"), F.col("attack").alias("_canonical"), F.col("label").alias("_expected"))
    )


def attack_spelling_map(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """(attack, canonical, rows) for every stored Attack spelling."""
    counts = flows.groupBy("Attack").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(_catalog(catalog), catalog_key(F.col("Attack")) == F.col("_match"), "left").select(
        F.col("Attack").alias("attack"), F.col("_canonical").alias("canonical"), F.col("rows").cast("bigint")
    )


def label_consistency(flows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flows whose class is unknown, whose Label is null, or whose Label disagrees with the catalog.

    Copies of a flow are identical, so one row per flow_id is kept after the check.
    """
    checked = flows.select("flow_id", "Attack", "Label").join(
        _catalog(catalog), catalog_key(F.col("Attack")) == F.col("_match"), "left"
    )
    issue = (
        F.when(F.col("_match").isNull(), "unknown_attack")
        .when(F.col("Label").isNull(), "label_null")
        .when(F.col("Label") != F.col("_expected"), "label_mismatch")
    )
    return (
        checked.select("flow_id", "Attack", "Label", F.col("_expected").alias("expected_label"), issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .dropDuplicates(["flow_id"])
    )


def duplicate_records(df: DataFrame, key: str) -> DataFrame:
    """Groups of records equal in every column but ``key``: (first_record_id, copies)."""
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(*others)
        .agg(F.min(key).alias("first_record_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_record_id", F.col("copies").cast("bigint"))
    )


def income_label_normalise(df: DataFrame, column: str = "income") -> DataFrame:
    """(raw_income, label, records): each raw spelling mapped to a target label or null."""
    norm = normalise_income(F.col("raw_income"))
    return (
        df.groupBy(F.col(column).alias("raw_income"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("raw_income", F.when(norm.isin(*INCOME_LABELS), norm).alias("label"), F.col("records").cast("bigint"))
    )


def late_flows(flows: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Flows that started over ``threshold_seconds`` before the latest start already exported.

    For each distinct exported_at the greatest first_seen is found; an exclusive
    running maximum over exported_at order gives, per flow, the latest start
    among flows with a strictly earlier export. The running maximum is computed
    across range partitions, so no single task sees the whole table.
    """
    distinct = flows.select("flow_id", "first_seen", "exported_at").dropDuplicates(["flow_id"])
    per_export = distinct.groupBy("exported_at").agg(F.max(micros("first_seen")).alias("start_us"))
    running = prefix_scan(per_export, ["exported_at"], maxes=["start_us"]).select("exported_at", "start_us_before")
    behind = (F.col("start_us_before") - micros("first_seen")) / F.lit(1e6)
    return (
        distinct.join(running, "exported_at")
        .where(F.col("start_us_before").isNotNull() & (behind > F.lit(threshold_seconds)))
        .select("flow_id", "first_seen", "exported_at", behind.alias("behind_seconds"))
    )


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; used where rows sharing the key are identical copies."""
    return df.dropDuplicates(list(keys))
