"""Delay models that are fitted once, stored, and loaded by later runs.

A folder of models keeps every fit. The scaler and the two linear models are rows of
one small table, one row per feature; the tree lies beside it in Spark ML's own
format. The rows are written last and in one file, so a fit that was broken off
is never loaded, and a later fit takes over without touching the earlier one.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import linear
from kestrel.operators.tree import fit_tree, tree_predictions
from kestrel.plans.flights import FEATURES, linear_scores, scale, scaler_stats
from kestrel.session import materialize, path_exists

NUMBERS_SCHEMA = ("fit string, fitted_at timestamp, feature string, mean double, deviation double, "
                  "logistic double, svm double")


@dataclass(frozen=True)
class DelayModels:
    """A fitted scaler (mean and deviation per feature), linear weights and a tree."""

    scaler: dict[str, tuple[float | None, float | None]]
    logistic: list[float]
    svm: list[float]
    tree: DecisionTreeClassificationModel

    def score(self, features: DataFrame) -> DataFrame:
        """Scores and predictions of all three models for rows of unscaled features."""
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
        rows = tree_predictions(assembler, self.tree, features.select("src_file", "line_no", *FEATURES))
        return scale(rows, self.scaler).select(
            "src_file", "line_no", *linear_scores(self.logistic, self.svm), F.col("prediction").alias("tree_prediction"))


def fit_delay_models(train: DataFrame, iterations: int = 100) -> DelayModels:
    """All three models from labelled rows of the flight feature table."""
    train = materialize(train)
    scaler = scaler_stats(train)
    logistic, svm = linear.fit_linear_models(scale(train, scaler), FEATURES, iterations)
    _, tree = fit_tree(train, FEATURES)
    return DelayModels(scaler, logistic, svm, tree)


def save_delay_models(spark: SparkSession, models: DelayModels, folder: str) -> None:
    """Add a fit to a folder of models, from where it is loaded until there is a newer one."""
    fit = uuid.uuid4().hex
    models.tree.save(os.path.join(folder, f"tree-{fit}"))
    now = datetime.now(UTC)
    rows = [(fit, now, f, *models.scaler[f], float(a), float(b))
            for f, a, b in zip(FEATURES, models.logistic, models.svm)]
    spark.createDataFrame(rows, NUMBERS_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "numbers"))


def has_delay_models(spark: SparkSession, folder: str) -> bool:
    """Whether the folder holds a complete fit."""
    return path_exists(spark, os.path.join(folder, "numbers", "_SUCCESS"))


def load_delay_models(spark: SparkSession, folder: str) -> DelayModels:
    """The newest complete fit of a folder of models."""
    numbers = spark.read.schema(NUMBERS_SCHEMA).parquet(os.path.join(folder, "numbers"))
    newest = numbers.agg(F.max(F.struct("fitted_at", "fit")).alias("of")).first()["of"]
    rows = {r.feature: r for r in numbers.filter(F.col("fit") == newest["fit"]).collect()}  # one row per feature
    return DelayModels(
        {f: (rows[f].mean, rows[f].deviation) for f in FEATURES},
        [rows[f].logistic for f in FEATURES], [rows[f].svm for f in FEATURES],
        DecisionTreeClassificationModel.load(os.path.join(folder, f"tree-{newest['fit']}")))
