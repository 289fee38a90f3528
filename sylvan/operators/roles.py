"""Column roles: which columns are keys, times, categorical or numeric features, targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Census income table: key, categorical features, numeric features and target.
CENSUS_KEY = "record_id"
CENSUS_CATEGORICAL = (
    "workclass", "education", "marital_status", "occupation",
    "relationship", "race", "sex", "native_country",
)
CENSUS_NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
CENSUS_TARGET = "income"

# Network flow table: the key, the two time columns, the target, and the five
# columns removed before training (a copy of the label, both addresses and the
# two per-second byte rates, which leak the label or identify hosts).
FLOW_KEY = "flow_id"
FLOW_TIMES = ("first_seen", "exported_at")
FLOW_TARGET = "Attack"
FLOW_DROPPED = ("Label", "IPV4_SRC_ADDR", "IPV4_DST_ADDR", "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES")
FLOW_DOUBLE_COLUMNS = ("L7_PROTO", "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES", "FTP_COMMAND_RET_CODE")


@dataclass(frozen=True)
class RoleSpec:
    """Declared roles of a labelled table."""

    key: str
    target: str
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def validate(self, df: DataFrame) -> "RoleSpec":
        names = set(df.columns)
        missing = [c for c in (self.key, self.target, *self.categorical, *self.numeric) if c not in names]
        if missing:
            raise ValueError(f"declared columns absent from table: {missing}")
        return self

    def role_of(self, name: str) -> str | None:
        if name == self.key:
            return "key"
        if name == self.target:
            return "target"
        if name in self.categorical:
            return "categorical"
        if name in self.numeric:
            return "numeric"
        return None


CENSUS_ROLES = RoleSpec(CENSUS_KEY, CENSUS_TARGET, CENSUS_CATEGORICAL, CENSUS_NUMERIC)


def flow_feature_columns(df: DataFrame) -> list[str]:
    """Every flow column except key, times, target and the five dropped ones, in table order."""
    excluded = {FLOW_KEY, FLOW_TARGET, *FLOW_TIMES, *FLOW_DROPPED}
    return [c for c in df.columns if c not in excluded]


def flow_roles(df: DataFrame) -> RoleSpec:
    return RoleSpec(FLOW_KEY, FLOW_TARGET, (), tuple(flow_feature_columns(df)))


def drop_exact(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns whose names match exactly (case-sensitive), keeping order."""
    drop = set(names)
    return df.select([df[c] for c in df.columns if c not in drop])


def declared_roles(df: DataFrame, spec: RoleSpec) -> list[tuple[str, int, str]]:
    """(column_name, position, role) for each column of ``df`` that has a declared role."""
    spec.validate(df)
    out = []
    for i, name in enumerate(df.columns, start=1):
        role = spec.role_of(name)
        if role is not None:
            out.append((name, i, role))
    return out


def complement_roles(df: DataFrame, target: str, key: str, times: Sequence[str]) -> list[tuple[str, int, str]]:
    """Target, key and time columns by name; every other column is numeric, whatever its type."""
    out = []
    for i, name in enumerate(df.columns, start=1):
        if name == target:
            role = "target"
        elif name == key:
            role = "key"
        elif name in times:
            role = "time"
        else:
            role = "numeric"
        out.append((name, i, role))
    return out


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns of numeric type (integer, bigint, double, ...) not in ``exclude``, in table order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]
