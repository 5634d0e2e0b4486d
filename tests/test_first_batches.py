"""Click streams go on after any first batch, and each line is parsed once."""

import datetime
import os

import pytest

from conftest import sf_dir
from kestrel.plans import flights
from kestrel.sources import small_tables
from kestrel.streaming import clicks

GOOD = ('{"user": 7, "session_id": "s", "created_at": "2013-05-02T10:00:00Z", "type": "Play",'
        ' "payload": {"itemId": "9", "marker": 3}}')


def lines(spark, *texts, start=1):
    at = datetime.datetime(2013, 5, 2, 11)
    rows = [("clicklog/dt=2013-05-02/hour=11/events-001.json", start + i, at, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, clicks.CLICK_LOG_SCHEMA)


@pytest.mark.parametrize("first", [[GOOD], ["junk"], []])
def test_ingest_goes_on_after_any_first_batch(spark, tmp_out, first):
    events, quarantine = os.path.join(tmp_out, "events"), os.path.join(tmp_out, "quarantine")
    clicks.ingest_batch(lines(spark, *first), events, quarantine)
    for _ in range(2):  # the second time is a replay after a restart
        clicks.ingest_batch(lines(spark, GOOD, "junk", start=10), events, quarantine)
    assert spark.read.parquet(events).count() == 1 + first.count(GOOD)
    assert spark.read.parquet(quarantine).count() == 1 + first.count("junk")


@pytest.mark.parametrize("first", [["junk"], []])
def test_profiles_go_on_after_a_batch_without_events(spark, tmp_out, first):
    store = clicks.SessionStore(spark, tmp_out)
    store.apply(lines(spark, *first), "a")
    store.apply(lines(spark, GOOD, start=10), "b")
    assert [r["played"] for r in store.profiles().collect()] == [{"9": "3"}]


def test_flight_lines_are_split_once(spark):
    plan = flights.approx_delay_quantiles(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_a_long_quoted_field_reads(spark):
    name = "x, " * 40_000
    rows = [("f", 1, f'1,1,"{name}",male,3,0,0,t,1,,S'), ("f", 2, f'1,1,"{name},male,3,0,0,t,1,,S')]
    out = small_tables.passenger_lines(spark.createDataFrame(rows, "src_file string, line_no long, line string"))
    assert [(r["name"], r["reason"]) for r in out.orderBy("line_no").collect()] == [
        (name, None), (None, "unterminated_quote")]
