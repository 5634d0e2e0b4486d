"""The change feed: what each day adds to and changes in the session summary."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from kestrel.plans import clickstream
from kestrel.streaming import changes, clicks


def lines(spark, day, *made_up):
    """Click lines received on a day in May 2013: (user, session, second, title played)."""
    rows = []
    for i, (user, session, second, title) in enumerate(made_up):
        at = dt.datetime(2013, 5, 8) + dt.timedelta(seconds=second)
        rows.append((f"clicklog/dt=2013-05-{day:02d}/a.json", i, dt.datetime(2013, 5, day, 9), json.dumps({
            "user": user, "session_id": session, "createdAt": f"{at:%Y-%m-%dT%H:%M:%SZ}", "type": "Play",
            "payload": {"item_id": title, "marker": 5}})))
    return spark.createDataFrame(rows, clicks.CLICK_LOG_SCHEMA)


FIRST = [("u1", "s1", 0, "m1"), ("u1", "s1", 20, "m2"), ("u2", "s9", 30, "m3")]
#: Cuts the first user's session in two; the second user is not seen.
LATE = [("u1", "s2", 10, "m4"), ("u3", "s5", 0, "m1")]


def summaries(spark, tmp, *days):
    """The summary lines of a full rebuild, by user and segment."""
    folder = f"{tmp}/rebuilt-{len(days)}"
    log = days[0]
    for day in days[1:]:
        log = log.union(day)
    log.write.parquet(f"{folder}/click_log.parquet")
    return {(r["user"], r["segment"]): r["line"] for r in clickstream.clickstream_summary(spark, folder).collect()}


def test_late_lines_change_earlier_segments(spark, tmp_out):
    days = [lines(spark, 8, *FIRST), lines(spark, 9, *LATE)]
    before, after = summaries(spark, tmp_out, days[0]), summaries(spark, tmp_out, *days)
    feed = changes.ChangeFeed(spark, f"{tmp_out}/feed")
    for number, day in enumerate(days):
        feed.publish(day, dt.date(2013, 5, 8 + number))
    found = {(r["day"].day, r["user"], r["segment"]): (r["change"], r["old_line"], r["new_line"])
             for r in feed.changes().collect()}
    wanted = {(8, *key): ("added", None, line) for key, line in before.items()}
    wanted |= {(9, *key): ("changed" if key in before else "added", before.get(key), line)
               for key, line in after.items() if line != before.get(key)}
    assert found == wanted
    assert ("changed" in {c for c, _, _ in found.values()}) and (9, "u2", 1) not in found


def test_a_stopped_run_goes_on(spark, tmp_out, monkeypatch):
    days = [(dt.date(2013, 5, 8), lines(spark, 8, *FIRST)), (dt.date(2013, 5, 9), lines(spark, 9, *LATE))]
    whole = changes.ChangeFeed(spark, f"{tmp_out}/whole")
    for day, rows in days:
        whole.publish(rows, day)

    feed = changes.ChangeFeed(spark, f"{tmp_out}/stopped")
    feed.publish(days[0][1], days[0][0])
    with monkeypatch.context() as patch:
        # Stops after the session state has been written and before the changes are.
        patch.setattr(feed, "_changes", lambda label: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            feed.publish(days[1][1], days[1][0])
    again = changes.ChangeFeed(spark, f"{tmp_out}/stopped")
    for day, rows in days:
        again.publish(rows, day)
    assert sorted(again.changes().collect(), key=str) == sorted(whole.changes().collect(), key=str)


def test_changes_add_up_to_the_summary(spark, tmp_out):
    log = spark.read.parquet(f"{sf_dir('sf0.001')}/click_log.parquet")
    days = [r[0] for r in log.selectExpr("to_date(received_at) d").distinct().orderBy("d").limit(5).collect()]
    log.where(F.to_date("received_at") <= days[-1]).write.parquet(f"{tmp_out}/click_log.parquet")
    table = {}
    rows = changes.session_change_feed(spark, tmp_out, f"{tmp_out}/state").collect()
    for r in sorted(rows, key=lambda r: r["day"]):
        key = r["user"], r["segment"]
        assert r["old_line"] == table.get(key) and r["old_line"] != r["new_line"]
        assert r["change"] == ("changed" if key in table else "added")
        table[key] = r["new_line"]
    whole = clickstream.clickstream_summary(spark, tmp_out).collect()
    assert table == {(r["user"], r["segment"]): r["line"] for r in whole}


def test_a_day_of_arrival_reads_only_its_own_lines(spark, tmp_out):
    log = lines(spark, 8, *FIRST).union(lines(spark, 9, *LATE))
    log.coalesce(1).write.parquet(f"{tmp_out}/click_log.parquet")
    (first, early), (second, late) = clicks.days_of_arrival(spark, tmp_out)
    assert (first.day, second.day, early.count(), late.count()) == (8, 9, len(FIRST), len(LATE))
    assert not set(early.inputFiles()) & set(late.inputFiles())
