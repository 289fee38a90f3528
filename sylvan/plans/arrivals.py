"""Jobs over census files that landed after the stored records were loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.functions.labels import normalise_income
from sylvan.operators import encoding
from sylvan.operators.roles import CENSUS_CATEGORICAL, CENSUS_NUMERIC, CENSUS_ROLES, CENSUS_TARGET
from sylvan.operators.sampling import is_train
from sylvan.plans import census, modeling
from sylvan.plans.encoding import INCOME_LABEL_SQL
from sylvan.plans.landing import write_load
from sylvan.session import work_path
from sylvan.sources.landed import parse_census_lines
from sylvan.sources.tables import CENSUS_PEOPLE, read_table

CENSUS_ARRIVALS = "census_arrivals"


def known_categories(encoder: PipelineModel) -> list[tuple[str, str]]:
    """Every (column, value) that a fitted encoder's category indexers know."""
    stages = [s for s in encoder.stages if isinstance(s, StringIndexerModel) and s.isSet("inputCols")]
    return [(c, v) for s in stages for c, values in zip(s.getInputCols(), s.labelsArray) for v in values]


def encoder_unseen_values(spark: SparkSession, data_dir: str, encoder_path: str | None = None) -> DataFrame:
    """Categories of newly landed census records that the saved encoder has never seen, with their records.

    Values are compared as written: case, blanks and Unicode form matter. Lines that do not load do
    not count. Without ``encoder_path`` an encoder is fitted to the stored records and saved first.
    """
    if encoder_path is None:
        encoder_path = work_path(spark, "census_encoder")
        encoding.fit_encoder(read_table(spark, data_dir, CENSUS_PEOPLE), CENSUS_CATEGORICAL, [], {}, None).write().save(encoder_path)
    known = spark.createDataFrame(known_categories(PipelineModel.load(encoder_path)), "column_name string, value string")
    arrived, _ = parse_census_lines(read_table(spark, data_dir, CENSUS_ARRIVALS))
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CENSUS_CATEGORICAL)))
    values = arrived.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "value").agg(F.count("*").alias("records"))
    return values.join(known, ["column_name", "value"], "left_anti")


def _predicted(rows: DataFrame, encoder: PipelineModel, tree: DecisionTreeClassificationModel) -> DataFrame:
    """``rows`` with the class that the tree names, as ``prediction``, and their own cleaned income as ``label``."""
    scored = tree.transform(encoding.without_label(encoder).transform(rows))
    named = encoding.index_to_label("prediction", encoding.label_names(encoder))
    return scored.select(*rows.columns, named.alias("prediction"), normalise_income(F.col(CENSUS_TARGET)).alias("label"))


def _saved_model(spark: SparkSession, data_dir: str, model_path: str | None) -> tuple[PipelineModel, DecisionTreeClassificationModel]:
    """The encoder and tree under ``model_path``; without a path, tuned on the stored records and saved first."""
    if model_path is None:
        model_path = work_path(spark, "census_model")
        census.best_model_refit(spark, data_dir, model_path)
    return PipelineModel.load(f"{model_path}/encoder"), DecisionTreeClassificationModel.load(f"{model_path}/tree")


def landed_census_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Predicted income for every record of newly landed census files, by the saved tree and encoder.

    Nothing is fitted on the new files. ``unseen_values`` counts a record's categories that the encoder
    does not know as written; such records are scored too. Predictions are stored under
    ``output_path`` as ``valid``, lines that do not load as ``quarantine``.
    """
    encoder, tree = _saved_model(spark, data_dir, model_path)
    arrived, rejected = parse_census_lines(read_table(spark, data_dir, CENSUS_ARRIVALS))
    known = {c: [] for c in CENSUS_CATEGORICAL}
    for column, value in known_categories(encoder):
        if column in known:
            known[column].append(value)
    unseen = sum((~F.col(c).isin(values)).cast("int") for c, values in known.items())
    scored = _predicted(arrived.withColumn("unseen_values", unseen), encoder, tree)
    columns = ["file_name", "line_no", "prediction", "label", "unseen_values"]
    return write_load(spark, "landed_census_scoring", scored.select(*columns), rejected, output_path)


def census_retrain(spark: SparkSession, data_dir: str, model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Retrain the income tree with newly landed records and keep it if it beats the saved one on held-out new records.

    New records are split 70/30 by file name and line number. The retrained tree learns from the
    stored and the new training records. It is saved under ``output_path`` only if it is more accurate;
    the saved model is never changed.
    """
    encoder, tree = _saved_model(spark, data_dir, model_path)
    columns = ["record", *CENSUS_CATEGORICAL, *CENSUS_NUMERIC, CENSUS_TARGET]
    old = read_table(spark, data_dir, CENSUS_PEOPLE).withColumn("record", F.col(CENSUS_ROLES.key).cast("string"))
    arrived, _ = parse_census_lines(read_table(spark, data_dir, CENSUS_ARRIVALS))
    new = arrived.withColumn("record", F.concat_ws(":", "file_name", "line_no")).select(*columns)
    learned = old.select(*columns).where(is_train("record"))
    prepared = modeling.prepare_table(learned.unionByName(new.where(is_train("record"))), replace(CENSUS_ROLES, key="record"), INCOME_LABEL_SQL)
    try:
        retrained = modeling.tune(prepared, spark).model
        held_out = new.where(~is_train("record"))
        results = []
        for name, n_train, used, model in (
            ("saved", learned.count(), encoder, tree),
            ("retrained", prepared.rows.count(), prepared.encoder, retrained),
        ):
            n, correct = _predicted(held_out, used, model).agg(F.count("*"), F.count_if(F.col("prediction") == F.col("label"))).collect()[0]
            results.append((name, n_train, n, correct, correct / n if n else None))
        better = results[1][3] > results[0][3]
        if better:
            census.save_model(prepared, retrained, output_path or work_path(spark, "census_retrained"))
        return spark.createDataFrame(
            [(*r, (r[0] == "retrained") == better) for r in results],
            "model string, n_train bigint, n_test bigint, n_correct bigint, accuracy double, kept boolean",
        )
    finally:
        prepared.release()
