"""Stored delay models and the stream that scores flights with them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kestrel.functions.holidays import calendar_date, holiday_calendar, period_days
from kestrel.plans import flights
from kestrel.plans.stored_models import fit_delay_models, load_delay_models, save_delay_models
from kestrel.streaming import departures

from conftest import sf_dir


@pytest.fixture(scope="module")
def train(spark):
    return flights.flight_feature_table(spark, sf_dir("sf0.001")).filter(F.col("year") == 2007).cache()


def scores(rows):
    return sorted(tuple(r) for r in rows.collect())


def test_calendar_gives_every_date_its_distance(spark):
    # Whole years far from the holidays too, with the centuries that aren't leap years.
    dates = [dt.date(y, 1, 1) + dt.timedelta(i) for y in (1600, 1900, 2004, 2006, 2007, 2008, 2009, 2100, 2400)
             for i in range(366)]
    rows = spark.createDataFrame([(d,) for d in dates], "flight_date date")
    joined = rows.withColumn("_calendar_date", calendar_date(F.col("flight_date"))).join(
        holiday_calendar(spark).withColumnRenamed("period_days", "found"), "_calendar_date", "left")
    assert joined.filter(~F.col("found").eqNullSafe(period_days(F.col("flight_date")))).count() == 0


def test_loaded_models_predict_as_when_fitted(spark, train, tmp_out):
    models = fit_delay_models(train, iterations=5)
    save_delay_models(spark, fit_delay_models(train.limit(50), iterations=1), tmp_out)
    save_delay_models(spark, models, tmp_out)
    loaded = load_delay_models(spark, tmp_out)
    assert (loaded.scaler, loaded.logistic, loaded.svm) == (models.scaler, models.logistic, models.svm)
    assert scores(loaded.score(train)) == scores(models.score(train))


def test_stream_scores_each_line_once_from_what_is_known_before_departure(spark, train, tmp_out):
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "flight_lines.parquet"))
    # Delays (field 16) and cancellations (field 22) are overwritten for the test.
    hidden = lines.withColumn("line", F.regexp_replace(
        "line", r"^((?:[^,]*,){15})[^,]*,((?:[^,]*,){5})[^,]*", "$1?,$2"))
    source, models, state = (os.path.join(tmp_out, name) for name in ("lines", "models", "state"))
    save_delay_models(spark, fit_delay_models(train, iterations=5), models)

    def run():
        departures.start_flight_scoring(spark, source, models, state, trigger={"availableNow": True}).awaitTermination()
        return scores(departures.read_flight_scores(spark, state))

    hidden.filter("line_no % 2 = 0").write.parquet(os.path.join(source, "first"))
    first = run()
    assert first and run() == first
    hidden.filter("line_no % 2 = 1").write.parquet(os.path.join(source, "second"))
    found = {row[:2]: row[2:] for row in run()}
    tested = flights.flight_feature_table(spark, sf_dir("sf0.01")).filter(F.col("year") == 2008)
    expected = scores(load_delay_models(spark, models).score(tested))
    assert expected and all(found[row[:2]] == row[2:] for row in expected)
    # Cancelled flights are scored too, and every line once.
    assert len(found) == len(run()) > len(expected)


def test_a_second_run_uses_the_stored_models(spark, tmp_out, monkeypatch):
    first = scores(departures.score_arriving_flights(spark, sf_dir("sf0.001"), tmp_out))
    monkeypatch.setattr(departures, "fit_delay_models", None)
    assert scores(departures.score_arriving_flights(spark, sf_dir("sf0.001"), tmp_out)) == first
    fitted = {r[:2]: r for r in scores(flights.delay_model_predictions(spark, sf_dir("sf0.001")))}
    streamed = {r[:2]: r for r in first}
    for key, row in fitted.items():
        assert streamed[key][2:6] == pytest.approx(row[3:7], abs=1e-9)


def test_text_files_are_scored_like_the_table(spark, train, tmp_out):
    lines = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "flight_lines.parquet")).orderBy("src_file", "line_no").collect()
    texts = {}
    for r in lines:
        texts.setdefault(r.src_file, []).append(r.line)
    source, models, state = (os.path.join(tmp_out, name) for name in ("flight_lines", "models", "state"))
    for name, own in texts.items():
        os.makedirs(os.path.dirname(os.path.join(source, name)), exist_ok=True)
        with open(os.path.join(source, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(own) + "\n")
    save_delay_models(spark, fit_delay_models(train, iterations=2), models)
    departures.start_flight_scoring(spark, source, models, state, text=True, trigger={"availableNow": True}).awaitTermination()
    expected = load_delay_models(spark, models).score(flights.departing_features(flights.parse_flight_lines(spark, tmp_out)))
    found = scores(departures.read_flight_scores(spark, state))
    assert found and found == scores(expected)
