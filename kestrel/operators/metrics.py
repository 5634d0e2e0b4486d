"""Confusion counts and binary metrics of (prediction, label) pairs.

Everything is one aggregate with ``count_if`` per cell, so metrics for many
models or months come from a single grouped pass; 0/0 gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ["tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def confusion_counts(pairs: DataFrame, group: list[str], prediction: str = "prediction",
                     label: str = "label") -> DataFrame:
    p = F.col(prediction) == 1.0
    y = F.col(label) == 1.0
    return pairs.groupBy(*group).agg(
        F.count_if(p & y).alias("tp"), F.count_if(~p & ~y).alias("tn"),
        F.count_if(p & ~y).alias("fp"), F.count_if(~p & y).alias("fn"))


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ["tp", "tn", "fp", "fn"])
    out = (counts.withColumn("precision", _ratio(tp, tp + fp))
           .withColumn("recall", _ratio(tp, tp + fn)))
    prec, rec = F.col("precision"), F.col("recall")
    return (out.withColumn("f1", _ratio(2 * prec * rec, prec + rec))
            .withColumn("accuracy", _ratio(tp + tn, tp + tn + fp + fn)))


def binary_metrics(pairs: DataFrame, group: list[str], prediction: str = "prediction",
                   label: str = "label") -> DataFrame:
    """tp, tn, fp, fn, precision, recall, f1 and accuracy per group."""
    return with_binary_metrics(confusion_counts(pairs, group, prediction, label)).select(
        *group, *METRIC_COLUMNS)


def accuracy(pairs: DataFrame, group: list[str], prediction: str = "prediction",
             label: str = "label") -> DataFrame:
    """Rows, correct rows and accuracy per group, for any number of classes."""
    out = pairs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"))
    return out.withColumn("accuracy", _ratio(F.col("correct"), F.col("test_rows")))
