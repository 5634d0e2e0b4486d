"""Multinomial naive Bayes in closed form, and scoring with the fitted model.

Fitting is one grouped aggregate (row count and feature sums per class) plus
a one-row aggregate for the totals. The fitted model has classes × features
numbers, so scoring turns it into literal column expressions: every row is
scored in place with no join against the model and no rows × classes pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classes that a label may have when rows are scored.
MAX_CLASSES = 1000


def fit(rows: DataFrame, features: list[str], label: str = "label",
        smoothing: float = 1.0) -> DataFrame:
    """One row per (label, feature): ``log_prior`` and ``log_likelihood``.

    log_prior = ln((n_c + λ) / (n + K·λ)); log_likelihood = ln((S_cf + λ) / (S_c + F·λ)).
    """
    per_class = rows.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n_c"), *[F.sum(f).alias(f"_s_{f}") for f in features])
    totals = per_class.agg(F.sum("_n_c").alias("_n"), F.count(F.lit(1)).alias("_k"))
    lam = F.lit(float(smoothing))
    s_c = sum((F.col(f"_s_{f}") for f in features[1:]), F.col(f"_s_{features[0]}"))
    n_features = len(features)
    # The totals table has exactly one row; a constant key attaches it.
    joined = (per_class.withColumn("_one", F.lit(1))
              .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one"))
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"_s_{f}").alias("_s_cf"))
                        for f in features])
    out = joined.select(
        F.col(label).alias("label"),
        F.log((F.col("_n_c") + lam) / (F.col("_n") + F.col("_k") * lam)).alias("log_prior"),
        s_c.alias("_s_c"), F.inline(entries))
    return out.select(
        "label", "feature", "log_prior",
        F.log((F.col("_s_cf") + lam) / (F.col("_s_c") + n_features * lam)).alias("log_likelihood"))


def model_rows(model: DataFrame, features: list[str], max_classes: int = MAX_CLASSES) -> list:
    """The numbers of a fitted model, for ``prediction``.

    Raises ValueError if there are more than ``max_classes``: such a label is a measure
    or an id, not a class, and every row would be scored against all its values.
    """
    most = max_classes * len(features)
    rows = model.limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the label has more than {max_classes} classes")
    return rows


def prediction(model_rows: list, features: list[str]) -> Column:
    """The label maximizing log_prior + Σ x_f · log_likelihood, ties to the
    smallest label, as a column expression built from the collected model."""
    classes: dict[float, dict] = {}
    for r in model_rows:
        entry = classes.setdefault(float(r["label"]), {"prior": r["log_prior"], "ll": {}})
        entry["ll"][r["feature"]] = r["log_likelihood"]
    labels = sorted(classes)
    if not labels:
        return F.lit(None).cast("double")
    scores = {}
    for c in labels:
        expr = F.lit(float(classes[c]["prior"]))
        for f in features:
            ll = classes[c]["ll"].get(f, -math.inf)
            expr = expr + F.col(f) * F.lit(float(ll))
        scores[c] = expr
    best = F.greatest(*scores.values()) if len(labels) > 1 else scores[labels[0]]
    choice = None
    for c in labels:
        cond = scores[c] == best
        choice = F.when(cond, F.lit(c)) if choice is None else choice.when(cond, F.lit(c))
    return choice
