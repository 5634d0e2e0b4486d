"""Incidents and window counts of a live feed that arrives in batches, late lines included."""

import datetime as dt
import os

from kestrel.streaming import live_log

from conftest import sf_dir

HOUR = dt.datetime(2013, 5, 8, 10, tzinfo=dt.timezone.utc)


def _feed(spark, folder, seconds, text="an error"):
    """Made-up lines, ``seconds`` from ten o'clock on."""
    rows = [(i, HOUR + dt.timedelta(seconds=s), text) for i, s in enumerate(seconds)]
    spark.createDataFrame(rows, live_log.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def plain_incidents(stamps, gap=10):
    out = []
    for at in sorted(stamps):
        if out and at - out[-1][1] < gap:
            out[-1][1:] = [at, out[-1][2] + 1]
        else:
            out.append([at, at, 1])
    return sorted(map(tuple, out))


def _found(df):
    return sorted((int(r.started_at.timestamp()), int(r.ended_at.timestamp()), r.error_lines) for r in df.collect())


def test_late_lines_join_incidents_across_restarts_and_hours(spark, tmp_out):
    source, state = os.path.join(tmp_out, "message_feed.parquet"), os.path.join(tmp_out, "state")
    batches = [[0, 5.9, 16, 40, 3595], [-3, 3602, 3700], [25, 33.5], [-5000, 7199, 7209, 7219.5]]
    seen = []
    for batch in batches:
        _feed(spark, source, batch)
        _feed(spark, source, [100], "ERROR in capitals")
        seen += [int(HOUR.timestamp() + s // 1) for s in batch]
        # Each call is a restart with the same state; the second finds nothing new.
        for _ in range(2):
            found = _found(live_log.stream_error_incidents(spark, tmp_out, state_dir=state))
            assert found == plain_incidents(seen)


def test_incidents_of_the_table_equal_plain_ones(spark):
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "message_feed.parquet")).collect()
    stamps = [int(r.received_at.timestamp() // 1) for r in feed if "error" in r.line]
    for gap in (10, 5000):
        assert _found(live_log.stream_error_incidents(spark, sf_dir("sf0.001"), gap)) == plain_incidents(stamps, gap)
