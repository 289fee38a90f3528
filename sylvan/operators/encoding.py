"""Category encodings and the fitted feature encoder used by the trees.

The encoder is a Spark ML ``PipelineModel``, so it can be saved,
loaded and applied to any table with the same columns:

1. a ``SQLTransformer`` that derives the label text and fills numeric features
   with fixed per-column values (exact medians computed at fit time);
2. a ``StringIndexerModel`` ranking categories by frequency, most frequent
   first, ties in byte order, with nominal metadata so the tree splits them as
   categories rather than numbers;
3. for trees, a ``Bucketizer`` that puts numerics into bins chosen at fit time;
4. a ``VectorAssembler`` packing the indexed categories then the numerics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.operators.binning import bin_stages

LABEL_TEXT = "label_text"
LABEL_INDEX = "label_index"
FEATURES = "features"


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, frequency, index) per distinct non-null value of each column.

    index is the 0-based rank by frequency descending, ties by value in byte order.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = (
        df.select(pairs.alias("kv"))
        .select("kv.*")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    rank = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.select(
        "column_name", "value", F.col("frequency").cast("bigint"), (F.row_number().over(rank) - 1).cast("int").alias("index")
    )


def byte_order_codes(df: DataFrame, column: str, value_col: str = "value", code_col: str = "code") -> DataFrame:
    """(value, code): 0-based rank of each distinct value in ascending byte order.

    The window runs over the distinct values only (the classes of a label).
    """
    distinct = df.select(F.col(column).alias(value_col)).where(F.col(value_col).isNotNull()).distinct()
    return distinct.select(value_col, (F.row_number().over(Window.orderBy(value_col)) - 1).cast("int").alias(code_col))


def _q(name: str) -> str:
    return f"`{name}`"


def _sql_literal(v: float | None) -> str:
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST({float(v)!r} AS DOUBLE)"


def filled_name(c: str) -> str:
    return f"{c}__filled"


def indexed_name(c: str) -> str:
    return f"{c}_indexed"


def binned_name(c: str) -> str:
    return f"{c}__bin"


def fill_stage(
    numeric: Sequence[str],
    fills: dict[str, float | None],
    label_sql: str | None,
    non_finite_to_null: bool,
) -> SQLTransformer:
    """SQL stage that adds ``<c>__filled`` doubles and ``label_text``."""
    exprs = []
    for c in numeric:
        v = f"CAST({_q(c)} AS DOUBLE)"
        if non_finite_to_null:
            v = f"CASE WHEN abs({v}) < CAST('Infinity' AS DOUBLE) THEN {v} END"  # NaN sorts above infinity
        exprs.append(f"coalesce({v}, {_sql_literal(fills.get(c))}) AS {_q(filled_name(c))}")
    if label_sql is not None:
        exprs.append(f"{label_sql} AS {LABEL_TEXT}")
    return SQLTransformer(statement=f"SELECT {', '.join(['*', *exprs])} FROM __THIS__")


def fit_encoder(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    fills: dict[str, float | None],
    label_sql: str | None,
    non_finite_to_null: bool = False,
    handle_invalid: str = "error",
    bins: dict[str, list[float]] | None = None,
) -> PipelineModel:
    """Fit the encoder on ``df`` (category counts are one distributed pass).

    With ``bins``, which say where each numeric column's bins start, numerics become bin numbers.

    ``handle_invalid`` is for the features only. On the label, a spare index for unseen values would add
    a class that no row has and change how a tree splits, so such labels fail; ``without_label`` gives
    an encoder for rows to be scored.
    """
    fill = fill_stage(numeric, fills, label_sql, non_finite_to_null)
    stages = [fill]
    filled = fill.transform(df)
    if categorical:
        stages.append(
            StringIndexer(
                inputCols=list(categorical),
                outputCols=[indexed_name(c) for c in categorical],
                stringOrderType="frequencyDesc",
                handleInvalid=handle_invalid,
            ).fit(filled)
        )
    if label_sql is not None:
        stages.append(
            StringIndexer(inputCol=LABEL_TEXT, outputCol=LABEL_INDEX, stringOrderType="frequencyDesc", handleInvalid="error").fit(filled)
        )
    if bins and numeric:
        stages += bin_stages([filled_name(c) for c in numeric], [binned_name(c) for c in numeric], [bins[c] for c in numeric])
    stages.append(
        VectorAssembler(
            inputCols=[indexed_name(c) for c in categorical] + [(binned_name if bins else filled_name)(c) for c in numeric],
            outputCol=FEATURES,
            handleInvalid="error",
        )
    )
    return PipelineModel(stages=stages)


def without_label(encoder: PipelineModel) -> PipelineModel:
    """The encoder without its label indexer, for rows whose label is unknown or new."""
    indexes_label = lambda s: hasattr(s, "getOutputCol") and s.isSet("outputCol") and s.getOutputCol() == LABEL_INDEX
    return PipelineModel(stages=[s for s in encoder.stages if not indexes_label(s)])


def label_names(encoder: PipelineModel) -> list[str]:
    """Class names in label-index order, taken from the fitted label indexer."""
    for stage in encoder.stages:
        if hasattr(stage, "getOutputCol") and stage.hasParam("outputCol") and stage.isSet("outputCol"):
            if stage.getOutputCol() == LABEL_INDEX:
                return list(stage.labels)
    raise ValueError("encoder has no label indexer")


def widest_category(encoder: PipelineModel) -> int:
    """The most values that an indexed feature can take, the spare one for unseen values included; 0 without any."""
    indexers = [s for s in encoder.stages if isinstance(s, StringIndexerModel) and s.isSet("outputCols")]
    return max((len(labels) + 1 for s in indexers for labels in s.labelsArray), default=0)


def feature_kinds(encoder: PipelineModel) -> tuple[int, int]:
    """How many features are indexed categories, and how many are binned numerics."""
    stages = {kind: [s for s in encoder.stages if isinstance(s, kind) and s.isSet("inputCols")] for kind in (StringIndexerModel, Bucketizer)}
    categories, binned = (sum(len(s.getInputCols()) for s in of_kind) for of_kind in stages.values())
    return categories, binned


def index_to_label(index_col: str, labels: Sequence[str]) -> F.Column:
    """Map a label index back to its text with a literal array of the (few) class names."""
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), F.col(index_col).cast("int") + 1)
