"""Clickstream parsing, routing and session building on small hand-made logs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from kestrel.operators import routing, sessions
from kestrel.plans import clickstream
from kestrel.sources import click_log as clicks

T0 = 1368000000  # 2013-05-08T08:00:00Z


def _iso(t, zone="Z"):
    base = dt.datetime.fromtimestamp(T0 + t, dt.timezone.utc)
    if zone == "Z":
        return base.strftime("%Y-%m-%dT%H:%M:%SZ")
    sign = 1 if zone[0] == "+" else -1
    hours, minutes = int(zone[1:3]), int(zone[-2:])
    local = base + sign * dt.timedelta(hours=hours, minutes=minutes)
    return local.strftime("%Y-%m-%dT%H:%M:%S") + zone


def _line(user, session, t, typ, payload=None, spelling=0, zone="Z", doubled=False):
    session_key = ["session_id", "sessionID"][spelling % 2]
    time_key = ["createdAt", "craetedAt", "created_at"][spelling % 3]
    obj = {"user": user, session_key: session, time_key: _iso(t, zone), "type": typ}
    if payload is not None:
        obj["payload"] = payload
    text = json.dumps(obj)
    return text.replace('"', '""') if doubled else text


# The traced log: events of two made-up users, varied in spelling, zone and quoting.
TRACE = [
    _line("u1", "s1", 0, "Login"),
    _line("u1", "s1", 10, "Home", {"popular": ["a", "b"], "recommended": ["c"], "recent": []},
          spelling=1, zone="+02:00"),
    _line("u1", "s1", 20, "Play", {"item_id": "a", "marker": 0}, spelling=2, zone="-0800"),
    _line("u1", "s1", 30, "Stop", {"itemId": "a", "marker": "600"}, doubled=True),
    _line("u1", "s1", 35, "Pause", {}),
    _line("u1", "s1", 40, "VerifyPassword", spelling=1),
    _line("u1", "s1", 50, "Account", {"subAction": "parentalControls", "new": "kid"}),
    _line("u1", "s1", 60, "Rate", {"item_id": "b", "rating": 2}, zone="+05:30"),
    _line("u1", "s1", 70, "Rate", {"item_id": "b", "rating": 5}),
    _line("u1", "s2", 80, "Hover", {"item_id": "c"}, spelling=2),
    _line("u1", "s1", 90, "WriteReview", {"item_id": "c", "rating": 4, "length": 120}),
    _line("u2", "s3", 100, "Account", {"subAction": "parentalControls", "new": "adult"}),
    _line("u2", "s3", 110, "Logout"),
    _line("u2", "s3", 120, "Unknown"),
]

# Lines no parser should accept, made up for the test.
BAD = [
    ("", "unparseable"),
    ("null", "unparseable"),
    ('{"user": "u9", "session_id": "x", "createdAt": "2013-05-08T08:00:00Z", "type": "Lo', "unparseable"),
    ('{"session_id": "x", "createdAt": "2013-05-08T08:00:00Z", "type": "Login"}', "missing_field"),
    ('{"user": "u9", "session_id": "x", "createdAt": "2013-13-45T99:00:00Z", "type": "Login"}', "bad_time"),
    ('{"user": "u9", "session_id": "x", "createdAt": "", "type": "Login"}', "bad_time"),
]


def _log(spark, lines, repeat_first=True):
    received = dt.datetime(2013, 5, 9, tzinfo=dt.timezone.utc)
    rows = [("f1.json", i + 1, received, text) for i, text in enumerate(lines)]
    if repeat_first:
        rows.append(rows[0])  # a row repeated in every column counts once
    return spark.createDataFrame(rows, "log_file string, line_no bigint, received_at timestamp, line string")


def _profiles(spark, lines, rows_per_bucket=sessions.DEFAULT_ROWS_PER_BUCKET):
    parsed = clicks.parse_lines(_log(spark, lines))
    activity = routing.clean_click_events(clicks.accepted(parsed))
    return sessions.session_profiles(sessions.assign_segments(activity, rows_per_bucket))


def test_parse_and_reject_reasons(spark):
    log = _log(spark, TRACE + [b for b, _ in BAD])
    events = clicks.parse_click_events(log)
    assert events.count() == len(TRACE)
    reasons = {r["line_no"]: r["reason"] for r in clicks.click_rejects(log).collect()}
    assert sorted(reasons.values()) == sorted(r for _, r in BAD)
    times = {r["line_no"]: r["ts"] for r in events.collect()}
    assert [times[i + 1] - T0 for i in range(len(TRACE))] == [
        0, 10, 20, 30, 35, 40, 50, 60, 70, 80, 90, 100, 110, 120]
    stop = events.filter(F.col("line_no") == 4).first()
    assert (stop["item"], stop["marker"], stop["payload_empty"]) == ("a", "600", False)
    assert events.filter(F.col("line_no") == 5).first()["payload_empty"]


def test_zoned_time_with_fraction(spark):
    df = spark.createDataFrame([("2013-05-08T08:00:00.9-08:00",), ("2013-05-08 08:00:00",),
                                ("2013-02-30T00:00:00Z",), ("2013-05-08T08:00:00.123456+0100",)],
                               "t string")
    from kestrel.functions.timeparse import iso_epoch_seconds
    got = [r[0] for r in df.select(iso_epoch_seconds(F.col("t"))).collect()]
    assert got == [1368028800, 1368000000, None, 1368000000 - 3600]


EXPECTED = {
    ("u1", 1): ("s1", 0, 40, False, "a"),
    ("u1", 2): ("s1", 50, 70, True, "b"),
    ("u1", 3): ("s2", 80, 80, None, ""),
    ("u1", 4): ("s1", 90, 90, None, "c"),
    ("u2", 1): ("s3", 100, 100, True, ""),
    ("u2", 2): ("s3", 100, 110, False, ""),
}


def _check_trace(profiles):
    got = {(r["user"], r["segment"]): r for r in profiles.collect()}
    assert set(got) == set(EXPECTED)
    for key, (session, start, end, kid, items) in EXPECTED.items():
        r = got[key]
        assert (r["session"], r["start"] - T0, r["end"] - T0, r["kid"]) == (session, start, end, kid), key
    first = got[("u1", 1)]
    assert first["actions"] == ["login", "verifiedPassword"]
    assert first["popular"] == ["a", "b"] and first["recommended"] == ["c"] and first["recent"] == []
    assert first["played"] == {"a": "600"}
    assert got[("u1", 2)]["rated"] == {"b": "5"}
    assert got[("u1", 3)]["hover"] == ["c"]
    assert got[("u1", 4)]["reviewed"]["c"]["rating"] == "4"
    assert got[("u1", 4)]["reviewed"]["c"]["length"] == "120"
    assert got[("u2", 2)]["actions"] == ["logout"]


def test_traced_sessions(spark):
    _check_trace(_profiles(spark, TRACE))


def test_hot_user_split_gives_same_segments(spark):
    # rows_per_bucket=2 turns both users into hot users split over many buckets.
    _check_trace(_profiles(spark, TRACE, rows_per_bucket=2))
    _check_trace(_profiles(spark, TRACE, rows_per_bucket=5))


def test_summary_lines(spark):
    lines = {(r["user"], r["segment"]): r["line"]
             for r in clickstream.summary_lines(_profiles(spark, TRACE)).collect()}
    assert lines[("u1", 1)] == "u1,1368000000,1368000040\tfalse,a"
    assert lines[("u1", 3)] == "u1,1368000080,1368000080\tnull,"


def test_last_marker_not_largest(spark):
    lines = [_line("u1", "s1", 0, "Play", {"item_id": "m", "marker": 600}),
             _line("u1", "s1", 5, "Stop", {"item_id": "m", "marker": 30})]
    played = _profiles(spark, lines).first()["played"]
    assert played == {"m": "30"}


def test_kid_signal_order(spark):
    kid_then_pw = [_line("u", "s", 0, "Account", {"subAction": "parentalControls", "new": "kid"}),
                   _line("u", "s", 5, "VerifyPassword")]
    rows = {r["segment"]: r["kid"] for r in _profiles(spark, kid_then_pw).collect()}
    assert rows[2] is False
    pw_then_adult = [_line("u", "s", 0, "VerifyPassword"),
                     _line("u", "s", 5, "Account", {"subAction": "parentalControls", "new": "adult"})]
    rows = {r["segment"]: r["kid"] for r in _profiles(spark, pw_then_adult).collect()}
    assert rows[1] is True and rows[2] is False


def test_segments_law_and_snapshots(spark):
    parsed = clicks.parse_lines(_log(spark, TRACE))
    seg = sessions.assign_segments(routing.clean_click_events(clicks.accepted(parsed)))
    counts = {r["user"]: r for r in sessions.segment_counts(seg).collect()}
    for r in counts.values():
        assert r["segments"] == r["id_runs"] + r["controls_events"]
    assert counts["u1"]["segments"] == 4 and counts["u2"]["segments"] == 2
    snaps = sessions.session_snapshots(seg).collect()
    # every non-close activity row gives one snapshot
    assert len(snaps) == seg.filter(F.col("kind") != "close").count()
    last = max((s for s in snaps if s["user"] == "u1" and s["segment"] == 1), key=lambda s: s["pos"])
    assert last["played"] == {"a": "600"} and last["end"] - T0 == 40


def test_flagship_plan_has_one_exchange_and_no_python(spark):
    parsed = clicks.parse_lines(_log(spark, TRACE))
    profiles = sessions.session_profiles(
        sessions.assign_segments(routing.clean_click_events(clicks.accepted(parsed))))
    plan = clickstream.summary_lines(profiles)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_user_activity_share_sums_to_one(spark):
    from conftest import sf_dir
    rows = clickstream.user_activity_share(spark, sf_dir("sf0.001")).collect()
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    assert not any(r["split"] for r in rows)
    low = clickstream.user_activity_share(spark, sf_dir("sf0.001"), rows_per_bucket=100).collect()
    assert {r["user"] for r in low if r["split"]} == {r["user"] for r in rows if r["activity_rows"] > 100}


def test_no_task_gets_all_rows_of_a_shared_account(spark):
    rows = spark.range(900_000).selectExpr("'lobby' as user", "id as ts")
    bucketed, _ = sessions._bucketed(rows, sessions.DEFAULT_ROWS_PER_BUCKET)
    sizes = [r["count"] for r in bucketed.groupBy("_bucket").count().collect()]
    assert sum(sizes) == 900_000 and max(sizes) < 250_000


def test_large_logs_are_sessionized_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "ROWS_PER_TASK", 500, raising=False)
    # Made-up rows: 2,000 users with five each.
    rows = spark.range(10_000).selectExpr(
        "string(id % 2000) AS user", "'s' AS session", "id AS ts", "timestamp_seconds(id) AS received_at", "'f' AS log_file",
        "id AS line_no", "0 AS sub", "'hover' AS kind", "'m' AS item", "array('m') AS items", "'' AS value", "'' AS length",
        "false AS kid_signal")
    found = sessions.assign_segments(rows).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) == 20 and max(r["count"] for r in found) < 1000
