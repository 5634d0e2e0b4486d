"""Flights scored for delay before they depart, as their lines stream in.

The models come from a folder where an earlier run stored them. Each micro-batch
writes its scores to a folder of its own, which a repeated batch replaces, so a
restart neither repeats nor loses a line. Delays and cancellations, which aren't
known before departure, are never read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.plans import flights
from kestrel.plans.stored_models import fit_delay_models, has_delay_models, load_delay_models, save_delay_models
from kestrel.session import as_text_table, is_text_folder, number_lines, scratch_path, text_blocks
from kestrel.sources.flights import parse_flight_lines
from kestrel.streaming.clicks import read_stream

FLIGHT_LINES_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
SCORES_SCHEMA = ("src_file string, line_no bigint, lr_probability double, lr_prediction double, "
                 "svm_margin double, svm_prediction double, tree_prediction double")


def start_flight_scoring(spark: SparkSession, source: str, models_dir: str, state_dir: str,
                         text: bool = False, trigger: dict | None = None):
    """Score new flight lines into ``<state_dir>/scores`` with the models stored in ``models_dir``.

    ``source`` is a folder of Parquet files, or of plain text files with ``text``.
    """
    models = load_delay_models(spark, models_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        lines = as_text_table(number_lines(batch), "flight_lines") if text else batch
        scores = models.score(flights.departing_features(parse_flight_lines(lines)))
        scores.write.mode("overwrite").parquet(os.path.join(state_dir, "scores", f"batch={batch_id}"))

    stream = text_blocks(spark.readStream, spark, source) if text else read_stream(spark, source, FLIGHT_LINES_SCHEMA)
    return (stream.writeStream.foreachBatch(score)
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_flight_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """All scores written so far."""
    return spark.read.schema(SCORES_SCHEMA).option("recursiveFileLookup", "true").parquet(
        os.path.join(state_dir, "scores"))


def score_arriving_flights(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Scores of every 2008 departure, by models fitted on 2007 unless ``state_dir`` has some already."""
    state_dir = state_dir or scratch_path(spark, "departures")
    models_dir = os.path.join(state_dir, "models")
    if not has_delay_models(spark, models_dir):
        train = flights.flight_feature_table(spark, data_dir).filter(F.col("year") == flights.TRAIN_YEAR)
        save_delay_models(spark, fit_delay_models(train), models_dir)
    text = is_text_folder(spark, data_dir, "flight_lines")
    source = os.path.join(data_dir, "flight_lines" if text else "flight_lines.parquet")
    start_flight_scoring(spark, source, models_dir, state_dir, text, {"availableNow": True}).awaitTermination()
    return read_flight_scores(spark, state_dir)
