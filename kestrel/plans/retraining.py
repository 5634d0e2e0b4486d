"""Monthly retraining of the logistic delay model, as it would run in production.

The model tested on a month is trained on all earlier months. All months' models are
fitted together: an iteration is one pass over the distinct feature vectors, in which
every task works out its rows' part of each model's gradient. What comes back is as
large as the models, whatever the number of rows.

Scaling is folded into the weights, so rows are read as they are: with means m and
deviations s, w·(x − m)/s is (w/s)·x − (w/s)·m.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.metrics import METRIC_COLUMNS, with_binary_metrics
from kestrel.plans.flights import FEATURES, flight_feature_table
from kestrel.session import materialize

#: Distinct feature vectors that one task of an iteration works on, at least.
ROWS_PER_TASK = 1_000_000


def _by_month(rows: DataFrame) -> DataFrame:
    """Distinct feature vectors per month number (year · 12 + month), with all and delayed rows."""
    month = (F.col("year") * 12 + F.col("month")).cast("int").alias("at")
    return rows.groupBy(month, *FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("label").alias("delayed"))


def _month_sums(table: DataFrame) -> tuple[np.ndarray, np.ndarray, list[list[int]], list[list[int]]]:
    """Months in order, their rows, and the exact sums of each feature and of its square."""
    whole = lambda c: c.cast("decimal(38,0)")
    sums = [F.sum(whole(F.col("n") * F.col(f) ** p)).alias(f"{f}{p}") for p in (1, 2) for f in FEATURES]
    rows = table.groupBy("at").agg(F.sum("n").alias("n"), *sums).orderBy("at").collect()
    return (np.array([r["at"] for r in rows], np.int64), np.array([r["n"] for r in rows], np.int64),
            *([[int(r[f"{f}{p}"]) for f in FEATURES] for r in rows] for p in (1, 2)))


def _scalers(counts: np.ndarray, sums: list[list[int]], squares: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and 1 / standard deviation (0 if it is 0 or undefined) over the months before each month but the first."""
    means, inverses = [], []
    n, total, square = 0, [0] * len(FEATURES), [0] * len(FEATURES)
    for month in range(len(counts) - 1):
        n += int(counts[month])
        total = [a + b for a, b in zip(total, sums[month])]
        square = [a + b for a, b in zip(square, squares[month])]
        means.append([t / n for t in total])
        # In whole numbers, so that equal values give exactly 0.
        spread = [n * q - t * t for t, q in zip(total, square)]
        inverses.append([math.sqrt(n * (n - 1) / s) if s > 0 else 0.0 for s in spread])
    return np.array(means), np.array(inverses)


def _each_task(table: DataFrame, months: np.ndarray, weights: np.ndarray, offsets: np.ndarray, test: bool) -> np.ndarray:
    """Sums over all rows per model: of residual · (x, 1) on its training rows, or the confusion counts of its month."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(months), 4 if test else len(FEATURES) + 1))
        for batch in batches:
            at, n, delayed = (batch.column(c).to_numpy()[:, None] for c in ("at", "n", "delayed"))
            rows = np.stack([batch.column(f).to_numpy() for f in FEATURES], 1)
            with np.errstate(over="ignore"):
                chance = 1 / (1 + np.exp(-(rows @ weights.T + offsets)))
            if test:
                late, own = chance > 0.5, at == months
                cells = (late * delayed, ~late * (n - delayed), late * (n - delayed), ~late * delayed)
                total += np.stack([(cell * own).sum(0) for cell in cells], 1)
            else:
                total += ((n * chance - delayed) * (at < months)).T @ np.column_stack([rows, np.ones(len(rows))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = table.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(months) * (4 if test else len(FEATURES) + 1))
    for row in found:
        out[row["place"]] = row["value"]
    return out.reshape(len(months), -1)


def retrained_metrics(rows: DataFrame, iterations: int = 100) -> DataFrame:
    """Per month of ``rows`` (a flight feature table) but the first: metrics of the model trained on all earlier ones."""
    spark = rows.sparkSession
    table = materialize(_by_month(rows))
    parts = max(1, min(table.rdd.getNumPartitions(), -(-table.count() // ROWS_PER_TASK)))
    table = table.coalesce(parts)
    months, counts, sums, squares = _month_sums(table)
    tested, found = months[1:], []
    if len(tested):
        means, inverses = _scalers(counts, sums, squares)
        before = np.cumsum(counts)[:-1]
        weights = np.zeros((len(tested), len(FEATURES)))
        for t in range(1, iterations + 1):
            scaled = weights * inverses
            sums_ = _each_task(table, tested, scaled, -(scaled * means).sum(1), test=False)
            gradient = (sums_[:, :-1] - means * sums_[:, -1:]) * inverses / before[:, None]
            weights -= gradient / math.sqrt(t)
        scaled = weights * inverses
        cells = _each_task(table, tested, scaled, -(scaled * means).sum(1), test=True)
        found = [((at - 1) // 12, (at - 1) % 12 + 1, train, test, *map(int, row)) for at, train, test, row in zip(
            tested.tolist(), before.tolist(), counts[1:].tolist(), cells.tolist())]
    out = spark.createDataFrame(found, "year int, month int, train_rows bigint, test_rows bigint, "
                                       "tp bigint, tn bigint, fp bigint, fn bigint")
    return with_binary_metrics(out).select("year", "month", "train_rows", "test_rows", *METRIC_COLUMNS)


def retrained_delay_metrics(spark: SparkSession, data_dir: str, iterations: int = 100) -> DataFrame:
    """How well the delay model predicts each month when it is trained on all months before."""
    return retrained_metrics(flight_feature_table(spark, data_dir), iterations)
