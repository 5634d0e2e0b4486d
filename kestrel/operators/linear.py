"""Full-batch gradient descent for the delay job's two linear models.

Both models start from w = 0, have no intercept and take step 1/√t at
iteration t, for a fixed number of iterations with no early stop:

- logistic: g = mean((σ(w·x) − y)·x); w ← w − η·g
- linear SVM (hinge, L2 λ): g = mean over all rows of −s·x where s·(w·x) < 1,
  s = 2y − 1; w ← w·(1 − η·λ) − η·g

Scale: the gradient is a sum over rows of a function of (x, y), so rows with
equal features are interchangeable. Training rows are first reduced to
distinct feature vectors with their row and positive counts; every iteration
is then one Spark aggregate over that compact table (both models share the
pass). The compact table is written to the checkpoint folder once, so the
iterations never re-read or re-parse the source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

ROWS_PER_PARTITION = 1_000_000


def compact(rows: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Distinct feature vectors with row count ``n`` and positive count ``pos``."""
    return rows.groupBy(*features).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.when(F.col(label) == 1.0, 1.0).otherwise(0.0)).alias("pos"))


def dot(weights: list[float] | list[Column], features: list[str]) -> Column:
    expr = F.lit(0.0)
    for w, f in zip(weights, features):
        expr = expr + (w if isinstance(w, Column) else F.lit(float(w))) * F.col(f)
    return expr


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _gradient_sums(w_lr: list[float], w_svm: list[float], features: list[str]) -> list[Column]:
    """Both models' gradient sums over the compact table for the given weights."""
    z_lr = dot(w_lr, features)
    z_svm = dot(w_svm, features)
    # Σ (n·σ(z) − pos)·x   and   Σ (−pos·[z<1] + (n−pos)·[−z<1])·x
    lr_coef = F.col("n") * sigmoid(z_lr) - F.col("pos")
    svm_coef = (F.when(z_svm < 1.0, -F.col("pos")).otherwise(0.0)
                + F.when(-z_svm < 1.0, F.col("n") - F.col("pos")).otherwise(0.0))
    return ([F.sum(lr_coef * F.col(f)).alias(f"lr_{i}") for i, f in enumerate(features)]
            + [F.sum(svm_coef * F.col(f)).alias(f"svm_{i}") for i, f in enumerate(features)])


def fit_linear_models(rows: DataFrame, features: list[str], iterations: int = 100,
                      svm_reg: float = 1.0, label: str = "label") -> tuple[list[float], list[float]]:
    """Weights of the logistic model and of the linear SVM, fitted together.

    One distributed aggregate per iteration; only the 2·k gradient sums come
    back to the driver, which applies the step.
    """
    table = materialize(compact(rows, features, label))
    totals = table.agg(F.sum("n"), F.count(F.lit(1))).first()
    n_total, distinct_rows = totals[0] or 0.0, totals[1]
    # About a million distinct vectors per task: a small table becomes one
    # partition, and each iteration a single-stage job with no exchange.
    parts = max(1, min(table.rdd.getNumPartitions(),
                       -(-distinct_rows // ROWS_PER_PARTITION)))
    table = table.coalesce(parts)
    k = len(features)
    w_lr = [0.0] * k
    w_svm = [0.0] * k
    if n_total == 0:
        return w_lr, w_svm
    for t in range(1, iterations + 1):
        eta = 1.0 / math.sqrt(t)
        sums = table.agg(*_gradient_sums(w_lr, w_svm, features)).first()
        g_lr = [sums[f"lr_{i}"] / n_total for i in range(k)]
        g_svm = [sums[f"svm_{i}"] / n_total for i in range(k)]
        w_lr = [w - eta * g for w, g in zip(w_lr, g_lr)]
        w_svm = [w * (1.0 - eta * svm_reg) - eta * g for w, g in zip(w_svm, g_svm)]
    return w_lr, w_svm
