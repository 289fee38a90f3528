"""Column roles and cleaning jobs over the flow and census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.operators import cleaning, roles
from sylvan.operators.encoding import byte_order_codes
from sylvan.operators.roles import FLOW_DOUBLE_COLUMNS, FLOW_DROPPED, FLOW_KEY, FLOW_TARGET, FLOW_TIMES
from sylvan.plans.flow_columns import FLOW_ALL, FLOW_DOUBLES, FLOW_FEATURES, finite_sql
from sylvan.sources.tables import CENSUS_PEOPLE, FLOW_RECORDS, read_table


def _roles_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "column_name string, position int, role string")


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow table without the label copy, both addresses and both per-second rates."""
    return roles.drop_exact(read_table(spark, data_dir, FLOW_RECORDS), FLOW_DROPPED)


DROP_COLUMNS_SQL = "SELECT " + ", ".join(c for c in FLOW_ALL if c not in FLOW_DROPPED) + " FROM flow_records"


def declared_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles of the census columns from the declared spec; fails when a declared column is absent."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    return _roles_frame(spark, roles.declared_roles(census, roles.CENSUS_ROLES))


DECLARED_ROLES_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN column_name = 'record_id' THEN 'key'
            WHEN column_name = 'income' THEN 'target'
            WHEN column_name IN ('age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week') THEN 'numeric'
            ELSE 'categorical' END AS role
FROM information_schema.columns WHERE table_name = 'census_people'
"""


def complement_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow roles by complement after the drop: Attack target, flow_id key, two times, all else numeric."""
    kept = roles.drop_exact(read_table(spark, data_dir, FLOW_RECORDS), FLOW_DROPPED)
    return _roles_frame(spark, roles.complement_roles(kept, FLOW_TARGET, FLOW_KEY, FLOW_TIMES))


COMPLEMENT_ROLES_SQL = """
SELECT column_name, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position,
       CASE WHEN column_name = 'Attack' THEN 'target' WHEN column_name = 'flow_id' THEN 'key'
            WHEN column_name IN ('first_seen', 'exported_at') THEN 'time' ELSE 'numeric' END AS role
FROM information_schema.columns
WHERE table_name = 'flow_records'
  AND column_name NOT IN ('Label', 'IPV4_SRC_ADDR', 'IPV4_DST_ADDR', 'SRC_TO_DST_SECOND_BYTES', 'DST_TO_SRC_SECOND_BYTES')
"""


def numeric_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow features chosen by type once Attack is replaced by an integer code."""
    flows = roles.drop_exact(read_table(spark, data_dir, FLOW_RECORDS), FLOW_DROPPED)
    codes = byte_order_codes(flows, FLOW_TARGET, "_attack", "attack_code")
    coded = flows.join(codes, flows[FLOW_TARGET] == codes["_attack"], "left").drop("_attack", FLOW_TARGET)
    names = roles.numeric_columns(coded, exclude=(FLOW_KEY, "attack_code"))
    return spark.createDataFrame([(c, i) for i, c in enumerate(names, start=1)], "column_name string, position int")


NUMERIC_ROLES_SQL = """
SELECT column_name, CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'flow_records'
  AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE', 'SMALLINT', 'TINYINT', 'FLOAT', 'HUGEINT')
  AND column_name NOT IN ('flow_id', 'Label', 'IPV4_SRC_ADDR', 'IPV4_DST_ADDR', 'SRC_TO_DST_SECOND_BYTES', 'DST_TO_SRC_SECOND_BYTES')
"""


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """flow_id and the 39 flow features cast to double."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    features = roles.flow_feature_columns(flows)
    return cleaning.cast_double(flows.select(FLOW_KEY, *features), features)


CAST_DOUBLE_SQL = "SELECT flow_id, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FLOW_FEATURES) + " FROM flow_records"


def null_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow table's double columns with NaN and infinities turned into nulls."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    return cleaning.null_non_finite(flows.select(FLOW_KEY, *FLOW_DOUBLE_COLUMNS), FLOW_DOUBLE_COLUMNS)


NULL_NON_FINITE_SQL = "SELECT flow_id, " + ", ".join(f"{finite_sql(c)} AS {c}" for c in FLOW_DOUBLES) + " FROM flow_records"


def cleaned_flow_features(flows: DataFrame) -> tuple[DataFrame, list[str], dict]:
    """Flow features as doubles, non-finite made null, nulls filled with exact all-row medians."""
    features = roles.flow_feature_columns(flows)
    fills = cleaning.collect_medians(flows, features)
    return cleaning.clean_features(flows, features, fills), features, fills


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """flow_id and the 39 features with non-finite values removed and gaps filled by exact medians."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    cleaned, features, _ = cleaned_flow_features(flows)
    return cleaned.select(FLOW_KEY, *features)


_MEDIANS_CTE = "WITH med AS (SELECT " + ", ".join(f"median({finite_sql(c)}) AS {c}" for c in FLOW_FEATURES) + " FROM flow_records)\n"

IMPUTE_MEDIAN_SQL = (
    _MEDIANS_CTE
    + "SELECT f.flow_id, "
    + ", ".join(f"coalesce({finite_sql('f.' + c)}, med.{c}) AS {c}" for c in FLOW_FEATURES)
    + " FROM flow_records f CROSS JOIN med"
)


def baseline_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline inputs: Attack coded in byte order, 39 cleaned and median-filled features as an array."""
    flows = read_table(spark, data_dir, FLOW_RECORDS)
    cleaned, features, _ = cleaned_flow_features(flows)
    codes = byte_order_codes(flows, FLOW_TARGET, "_attack", "attack_code")
    return cleaned.join(F.broadcast(codes), cleaned[FLOW_TARGET] == codes["_attack"]).select(
        FLOW_KEY, "attack_code", F.array(*[F.col(c) for c in features]).alias("features")
    )


BASELINE_PREP_SQL = (
    _MEDIANS_CTE
    + ", codes AS (SELECT Attack, CAST(row_number() OVER (ORDER BY Attack) - 1 AS INTEGER) AS attack_code FROM (SELECT DISTINCT Attack FROM flow_records))\n"
    + "SELECT f.flow_id, codes.attack_code, ["
    + ", ".join(f"coalesce({finite_sql('f.' + c)}, med.{c})" for c in FLOW_FEATURES)
    + "] AS features FROM flow_records f CROSS JOIN med JOIN codes ON f.Attack = codes.Attack"
)


def flow_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flow_id; rows sharing a flow_id are identical copies."""
    return read_table(spark, data_dir, FLOW_RECORDS).dropDuplicates([FLOW_KEY])


FLOW_DEDUPE_SQL = "SELECT DISTINCT * FROM flow_records"
