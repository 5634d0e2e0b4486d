"""Writers, exact number text, plain text input and the console stream."""

import datetime as dt
import json
import os
import zlib

import pytest
from pyspark.sql import functions as F

from kestrel.operators import sessions
from kestrel.plans import clickstream
from kestrel.sources import click_log, session_docs
from kestrel.streaming import live_log

AT = dt.datetime(2013, 5, 8, 9, tzinfo=dt.timezone.utc)
HEAD = '{"user": 7, "session_id": "s", "createdAt": "2013-05-08T08:00:00.25Z", "type": "Play"'


def _log(spark, lines):
    return spark.createDataFrame([("a.log", i, AT, line) for i, line in enumerate(lines)],
                                 "log_file string, line_no bigint, received_at timestamp, line string")


@pytest.mark.parametrize("number", ["1.50", "1e3", "100000000.0", "-0", "12", "-3.0E-2"])
def test_numbers_keep_their_text(spark, number):
    # Made-up lines; the item id holds digits, quotes and brackets that must stay.
    line = HEAD + ', "payload": {"itemId": "a\\": 1.50, [2.0]", "marker": ' + number + "}}"
    row = click_log.parse_click_events(_log(spark, [line])).first()
    assert (row["marker"], row["item"], row["user"]) == (number, 'a": 1.50, [2.0]', "7")
    doc = '{"user": "u", "session": "s", "start": 1, "played": {"a": ' + number + "}}"
    docs = spark.createDataFrame([("d", 1, doc)], "doc_file string, line_no bigint, line string")
    assert session_docs.parse_session_docs(docs).first()["played"] == {"a": number}


# Made-up damage: text after the object, two objects, an early end, single quotes.
@pytest.mark.parametrize("line", [HEAD + "} junk", HEAD + "}" + HEAD + "}", HEAD + "}] 1",
                                  HEAD + "},0] junk", HEAD + "},1]", HEAD + '},{"_end":"0"}]', HEAD + "},",
                                  (HEAD + "}").replace('"', "'"), HEAD + "}, 5"])
def test_text_beside_the_object_is_rejected(spark, line):
    assert [r["reason"] for r in click_log.click_rejects(_log(spark, [line])).collect()] == ["unparseable"]
    docs = spark.createDataFrame([("d", 1, line)], "doc_file string, line_no bigint, line string")
    assert session_docs.session_doc_rejects(docs).first()["reason"] == "unparseable"


def test_long_strings_with_numbers_read(spark):
    text = "x1.5 " * 40_000
    line = HEAD + ', "payload": {"marker": 2.50, "itemId": "' + text + '"}}'
    row = click_log.parse_click_events(_log(spark, [line])).first()
    assert (row["item"], row["marker"]) == (text, "2.50")


def test_reports_shuffle_no_line_text(spark, tmp_out):
    _log(spark, [HEAD + "}"] * 3).write.parquet(os.path.join(tmp_out, "click_log.parquet"))
    report = clickstream.click_type_counts(spark, tmp_out)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
    assert not [row for row in plan.splitlines() if "Exchange" in row and "line#" in row]
    assert [r["events"] for r in report.collect()] == [3]


def test_positions_reduce_to_the_last_per_item(spark):
    lines = [HEAD.replace("08:00:00.25", f"08:{i // 60:02}:{i % 60:02}").replace("Play", "Position")
             + f', "payload": {{"itemId": "m", "marker": {i}}}}}' for i in range(3000)]
    parsed = click_log.parse_lines(_log(spark, lines))
    activity = clickstream.routing.clean_click_events(click_log.accepted(parsed))
    for rows_per_bucket in (100, 10_000):
        profile = sessions.build_session_profiles(activity, rows_per_bucket).collect()
        assert [(p["segment"], p["played"]) for p in profile] == [(1, {"m": "2999"})]


def test_a_burst_of_a_hot_user_is_cut_by_rows(spark):
    # Made-up activity: 2,000 plays within two minutes, and one a day before and after.
    times = [0, *[86_400 + i // 17 for i in range(2000)], 200_000]
    rows = [("u", f"s{i // 500}", 1_368_000_000 + t, AT, "a.log", i, 0, "played", "m", str(i)) for i, t in enumerate(times)]
    activity = spark.createDataFrame(rows, "user string, session string, ts bigint, received_at timestamp, "
                                     "log_file string, line_no bigint, sub int, kind string, item string, value string")
    activity = activity.selectExpr("*", "cast(null as array<string>) items", "cast(null as boolean) kid_signal",
                                   "cast(null as string) length")
    sizes = sessions._bucketed(activity, 100)[0].groupBy("_bucket").count().collect()
    assert max(r["count"] for r in sizes) <= 150
    cut, whole = (sessions.build_session_profiles(activity, n).orderBy("segment").collect() for n in (100, 10_000))
    assert cut == whole and len(whole) == 5


def test_written_profiles_and_summary(spark, tmp_out):
    _log(spark, [HEAD + ', "payload": {"itemId": "m", "marker": 5}}', "broken"]).write.parquet(
        os.path.join(tmp_out, "click_log.parquet"))
    out, bad = os.path.join(tmp_out, "summary"), os.path.join(tmp_out, "bad")
    for _ in range(2):  # a second run replaces the first
        result = clickstream.run_clickstream_summary(spark, tmp_out, out, bad)
    assert [r["value"] for r in spark.read.text(out).collect()] == [r["line"] for r in result.collect()]
    assert [(r["line"], r["reason"]) for r in spark.read.parquet(bad).collect()] == [
        ("broken", "unparseable")]
    profiles = os.path.join(tmp_out, "profiles")
    clickstream.write_profiles_json(clickstream.build_session_profiles(spark, tmp_out), profiles)
    (written,) = [json.loads(r["value"]) for r in spark.read.text(profiles).collect()]
    assert list(written) == sorted(written)
    assert written["kid"] is None and written["played"] == {"m": "5"}


def test_console_prints_windows_across_batches(spark, tmp_out, capfd):
    source, state = os.path.join(tmp_out, "feed"), os.path.join(tmp_out, "state")
    # Made-up feed: two lines, then one a second later in the next batch.
    for batch in ([(1, AT, "one"), (2, AT, "two")], [(3, AT + dt.timedelta(seconds=1), "three")]):
        spark.createDataFrame(batch, live_log.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        capfd.readouterr()
        live_log.start_live_console(spark, source, state, width=2, rows=2,
                                    trigger={"availableNow": True}).awaitTermination()
        printed = capfd.readouterr().out.split("\n")
    assert [line for line in printed if line] == [
        "--- 2013-05-08 09:00:00 + 2 s ---", "one", "two",
        "--- 2013-05-08 09:00:01 + 2 s ---", "three"]


def test_live_window_reads_only_its_hours(spark, tmp_out):
    rows = [(i, AT + dt.timedelta(hours=i), f"m{i}") for i in range(4)]
    spark.createDataFrame(rows, live_log.FEED_SCHEMA).write.parquet(
        os.path.join(tmp_out, "message_feed.parquet"))
    view = live_log.live_log_window(spark, tmp_out)
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour" in plan
    assert [r["msg_id"] for r in view.select(F.col("msg_id")).collect()] == [3]


def test_console_output_travels_compressed(spark):
    # Made-up feed: a different line every second, each in ten windows.
    lines = spark.range(3000).selectExpr("id as msg_id", "id as createdAt", "sha2(string(id), 256) as text")
    shown = lines.selectExpr("explode(sequence(createdAt - 9, createdAt)) as _s", "msg_id", "createdAt", "text")
    blocks = [bytes(r.text) for r in live_log.console_blocks(shown, 10).toLocalIterator()]
    printed = b"".join(map(zlib.decompress, blocks)).decode().splitlines()
    assert len(printed) == 30_000 + 3009 and printed[0] == "--- 1969-12-31 23:59:51 + 10 s ---"
    assert sum(map(len, blocks)) < 0.25 * sum(map(len, printed))
