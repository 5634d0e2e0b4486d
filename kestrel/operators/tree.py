"""Gini decision trees on continuous features, with Spark ML's distributed learner.

Spark's tree learner bins each feature once (``maxBins`` candidate splits from
a sample) and grows the tree level by level with one aggregate per level, so
training scales with the rows rather than with the tree.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession


def fit_tree(train: DataFrame, features: list[str], classes: int | None = None,
             max_depth: int = 10, max_bins: int = 100, seed: int = 13):
    """Gini decision tree on continuous features, as a fitted pipeline step."""
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="label",
                                  impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                  seed=seed)
    model = tree.fit(assembler.transform(train))
    return assembler, model


def tree_predictions(assembler, model, rows: DataFrame) -> DataFrame:
    return model.transform(assembler.transform(rows)).drop("_features", "rawPrediction",
                                                           "probability")


def tree_summary(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """Feature importances of a fitted tree, with its depth and node count."""
    importances = model.featureImportances.toArray().tolist()
    rows = [(f, float(v), int(model.depth), int(model.numNodes)) for f, v in zip(features, importances)]
    return spark.createDataFrame(rows, "feature string, importance double, depth int, num_nodes int")
