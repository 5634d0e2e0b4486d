"""Streams over small hand-made landing folders: restarts, late lines, live view."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.operators import routing, sessions
from kestrel.plans import clickstream
from kestrel.sources import click_log as clicks
from kestrel.streaming import clicks as streams
from kestrel.streaming import live_log, parts

UTC = dt.timezone.utc


def _click(user, session, t, typ, payload=None):
    obj = {"user": user, "session_id": session,
           "createdAt": dt.datetime.fromtimestamp(1368000000 + t, UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
           "type": typ}
    if payload is not None:
        obj["payload"] = payload
    return json.dumps(obj)


def _land(spark, folder, name, rows):
    """Write one landing file of click lines (rows: log_file, line_no, received, line)."""
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _batch_truth(spark, rows):
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")
    parsed = clicks.parse_lines(df)
    profiles = sessions.session_profiles(
        sessions.assign_segments(routing.clean_click_events(clicks.accepted(parsed))))
    return sorted(r["line"] for r in clickstream.summary_lines(profiles).collect())


# Made-up click lines for two users; day 2 brings a late line for u1 that
# splits its first session, plus a repeated file.
DAY1 = [
    ("clicklog/dt=2013-05-08/a.json", 1, dt.datetime(2013, 5, 8, 9, tzinfo=UTC),
     _click("u1", "s1", 0, "Login")),
    ("clicklog/dt=2013-05-08/a.json", 2, dt.datetime(2013, 5, 8, 9, tzinfo=UTC),
     _click("u1", "s1", 20, "Play", {"item_id": "m1", "marker": 5})),
    ("clicklog/dt=2013-05-08/a.json", 3, dt.datetime(2013, 5, 8, 9, tzinfo=UTC),
     _click("u2", "s9", 30, "Rate", {"item_id": "m2", "rating": 4})),
    ("clicklog/dt=2013-05-08/a.json", 4, dt.datetime(2013, 5, 8, 9, tzinfo=UTC), "not json"),
]
DAY2 = [
    ("clicklog/dt=2013-05-09/b.json", 1, dt.datetime(2013, 5, 9, 9, tzinfo=UTC),
     _click("u1", "s2", 10, "Hover", {"item_id": "m3"})),
    ("clicklog/dt=2013-05-09/b.json", 2, dt.datetime(2013, 5, 9, 9, tzinfo=UTC),
     _click("u1", "s1", 40, "Stop", {"item_id": "m1", "marker": 9})),
]


def test_ingest_restart_adds_no_duplicates(spark):
    src = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="ingest-")
    _land(spark, src, "part1", DAY1)
    streams.start_click_ingest(spark, src, state).awaitTermination()
    _land(spark, src, "part2", DAY2 + DAY1[:2])  # day 2 plus a file landing twice
    streams.start_click_ingest(spark, src, state).awaitTermination()
    streams.start_click_ingest(spark, src, state).awaitTermination()  # restart, nothing new
    events = spark.read.parquet(os.path.join(state, "events"))
    keys = [(r["log_file"], r["line_no"]) for r in events.collect()]
    assert len(keys) == len(set(keys)) == 5
    quarantine = spark.read.parquet(os.path.join(state, "quarantine")).collect()
    assert [(r["line_no"], r["reason"]) for r in quarantine] == [(4, "unparseable")]


def test_session_summary_follows_late_lines(spark):
    src = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="summary-")
    _land(spark, src, "part1", DAY1)
    query, store = streams.start_session_summary(spark, src, state)
    query.awaitTermination()
    first = sorted(r["line"] for r in clickstream.summary_lines(store.profiles()).collect())
    assert first == _batch_truth(spark, DAY1)
    _land(spark, src, "part2", DAY2)
    query, store = streams.start_session_summary(spark, src, state)
    query.awaitTermination()
    final = clickstream.summary_lines(store.profiles()).collect()
    assert sorted(r["line"] for r in final) == _batch_truth(spark, DAY1 + DAY2)
    keys = [(r["user"], r["segment"]) for r in final]
    assert len(keys) == len(set(keys))
    # the late hover split u1's first session into three segments
    assert sum(1 for u, _ in keys if u == "u1") == 3


def test_daily_upsert_equals_rebuild(spark):
    store = streams.SessionStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    df1 = spark.createDataFrame(DAY1, "log_file string, line_no bigint, received_at timestamp, line string")
    df2 = spark.createDataFrame(DAY2, "log_file string, line_no bigint, received_at timestamp, line string")
    store.apply(df1, "2013-05-08")
    untouched = {r["user"]: r for r in store.profiles().collect()}["u2"]
    store.apply(df2, "2013-05-09")
    store.apply(df2, "2013-05-09")  # re-running a day changes nothing
    got = sorted(r["line"] for r in clickstream.summary_lines(store.profiles()).collect())
    assert got == _batch_truth(spark, DAY1 + DAY2)
    assert {r["user"]: r for r in store.profiles().collect()}["u2"] == untouched


def test_parts_merge_and_repeated_batches_replace_their_own(spark, tmp_out):
    def total(counts):
        return counts.groupBy("k").agg(F.sum("n").alias("n"))

    for label in ["0", "1", "2", "3", "3", "4"]:
        rows = spark.createDataFrame([("all", 1), (label, 1)], "k string, n bigint")
        parts.write_part(rows, tmp_out, "k string, n bigint", label, total, merge_every=2)
    names = [os.path.basename(p) for p in parts.current_parts(spark, tmp_out)]
    assert names == ["merged=4"]
    found = {r["k"]: r["n"] for r in total(parts.read_parts(spark, tmp_out, "k string, n bigint")).collect()}
    assert found == {"all": 5, "0": 1, "1": 1, "2": 1, "3": 1, "4": 1}
    # A part that was not written to the end doesn't count.
    os.makedirs(os.path.join(tmp_out, "merged=5"))
    assert [os.path.basename(p) for p in parts.current_parts(spark, tmp_out)] == names


def test_live_view_bounds_and_error_search(spark):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    base = dt.datetime(2013, 5, 8, 8, 0, 0, tzinfo=UTC)
    # Made-up feed lines around the window edges.
    rows = [(1, base, "2013-05-08T08:00:00Z INFO start"),
            (2, base + dt.timedelta(seconds=10), "test error here"),
            (3, base + dt.timedelta(seconds=15, microseconds=900000), "Error upper"),
            (4, base + dt.timedelta(seconds=20), "errors again"),
            (5, base + dt.timedelta(seconds=20), "")]
    spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, line string") \
        .coalesce(1).write.parquet(os.path.join(feed_dir, "message_feed.parquet"))
    as_of = int(base.timestamp()) + 20
    view = live_log.live_log_window(spark, feed_dir, width=10, as_of=as_of)
    assert sorted(r["msg_id"] for r in view.collect()) == [3, 4, 5]  # 10 s before as_of is out
    hits = live_log.live_error_search(spark, feed_dir, width=10, as_of=as_of).collect()
    assert [r["msg_id"] for r in hits] == [4]
    counts = {r["window_start"]: r for r in live_log.message_rate_per_window(spark, feed_dir).collect()}
    w = counts[(base + dt.timedelta(seconds=11)).replace(tzinfo=None)]
    assert (w["lines"], w["nonempty_lines"], w["error_lines"]) == (3, 2, 1)


def test_console_windows_hold_first_ten_lines(spark):
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    base = dt.datetime(2013, 5, 8, 8, 0, 0, tzinfo=UTC)
    # Made-up burst: 25 lines in one second, then one line 3 s later.
    rows = [(i, base, f"line {i}") for i in range(1, 26)]
    rows.append((26, base + dt.timedelta(seconds=3), "later"))
    spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, line string") \
        .coalesce(1).write.parquet(os.path.join(feed_dir, "message_feed.parquet"))
    out = live_log.live_log_console(spark, feed_dir).collect()
    per_window = {}
    for r in out:
        per_window.setdefault(r["window_start"], []).append(r["msg_id"])
    # the burst second lies in 10 windows, each showing its first 10 lines
    assert len(per_window) == 13
    for ids in per_window.values():
        assert len(ids) <= 10
    start = base.replace(tzinfo=None)
    assert sorted(per_window[start]) == list(range(1, 11))
    assert sorted(per_window[start + dt.timedelta(seconds=3)]) == [26]


def test_a_batch_reads_and_writes_only_its_own_days(spark, tmp_out):
    # Made-up lines: a session across midnight, a controls event, and a late line that splits a segment.
    line = '{"user": %d, "session_id": "%s", "createdAt": "2013-05-%sZ", "type": %s}'
    play = '"Play", "payload": {"itemId": "%s", "marker": %d}'
    controls = '"Account", "payload": {"subAction": "parentalControls", "new": "kid"}'
    batches = [
        [(1, "a", "01T23:00:00", play % ("m", 1)), (2, "x", "01T10:00:00", '"Login"')],
        [(1, "a", "02T01:00:00", play % ("m", 2)), (1, "a", "02T02:00:00", play % ("n", 3)), (1, "b", "02T03:00:00", '"Login"')],
        [(1, "b", "03T00:00:00", controls), (1, "b", "03T05:00:00", '"Logout"')],
        [(1, "c", "02T01:30:00", '"Login"')],
    ]
    store, seen = streams.SessionStore(spark, tmp_out), []
    for number, batch in enumerate(batches):
        rows = [(f"f{number}", i, dt.datetime(2013, 5, 9), line % row) for i, row in enumerate(batch)]
        seen += rows
        for _ in range(1 + (number == 2)):  # a batch that is run again changes nothing
            store.apply(spark.createDataFrame(rows, streams.CLICK_LOG_SCHEMA), f"{number:03}")
        whole = routing.clean_click_events(clicks.accepted(clicks.parse_lines(
            spark.createDataFrame(seen, streams.CLICK_LOG_SCHEMA))))
        key = lambda r: (r.user, r.segment)
        assert sorted(store.profiles().collect(), key=key) == sorted(
            sessions.build_session_profiles(whole).collect(), key=key)
    written = spark.read.schema(streams.PIECE_SCHEMA).parquet(store.pieces).filter("version = '003'").collect()
    assert {(r.user, dt.date(1970, 1, 1) + dt.timedelta(r.day)) for r in written} == {("1", dt.date(2013, 5, 2))}


def test_a_users_day_is_sessionized_in_one_pass(spark):
    batch = spark.createDataFrame(DAY1 + DAY2, streams.CLICK_LOG_SCHEMA)
    activity = routing.clean_click_events(clicks.accepted(clicks.parse_lines(batch)))
    pieces = streams.session_pieces(activity.withColumn("day", F.lit(15833)))
    plan = pieces._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2 and "Join" not in plan


def test_lines_that_come_again_with_another_batch_count_once(spark, tmp_out):
    store = streams.SessionStore(spark, tmp_out)
    for label, rows in [("1", DAY1 + DAY1[:2]), ("2", DAY2 + DAY1)]:
        store.apply(spark.createDataFrame(rows, streams.CLICK_LOG_SCHEMA), label)
    assert sorted(r["line"] for r in clickstream.summary_lines(store.profiles()).collect()) == _batch_truth(spark, DAY1 + DAY2)
    store.apply(spark.createDataFrame(DAY1[3:], streams.CLICK_LOG_SCHEMA), "3")  # nothing readable
    assert store.profiles().count() == 4
