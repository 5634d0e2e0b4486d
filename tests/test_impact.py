"""Viewers hit by incidents against a comparison of every pair."""

import datetime as dt
import random

from kestrel.plans import clickstream, impact
from kestrel.streaming import live_log

from conftest import sf_dir

SEGMENTS = "user string, start long, end long"


def plain_impact(incidents, segments):
    out = set()
    for start, end, lines in incidents:
        hit = [user for user, first, last in segments if first <= end and last >= start]
        out.add((start, end, lines, len(hit), len(set(hit))))
    return out


def _found(df):
    return {(int(r.started_at.timestamp()), int(r.ended_at.timestamp()), r.error_lines, r.segments, r.users)
            for r in df.collect()}


def test_made_up_incidents_and_segments(spark):
    rng = random.Random(5)
    # Incidents over three hours, some of one second; a busy user with many overlapping segments.
    edges = sorted(rng.sample(range(0, 10800, 10), 80))
    incidents = [(a, b if a % 3 else a, 1) for a, b in zip(edges[::2], edges[1::2])]
    segments = []
    for i in range(400):
        start = rng.randrange(-500, 11500)
        segments.append(("busy" if i % 3 == 0 else f"u{i % 40}", start, start + rng.choice([0, 0, 5, 60, 900, 5000])))
    segments += segments[:20] + [("edge", incidents[0][1], incidents[0][1]), ("edge", incidents[0][1] + 1, incidents[1][0] - 1)]
    rows = [(dt.datetime.fromtimestamp(a, dt.UTC), dt.datetime.fromtimestamp(b, dt.UTC), n) for a, b, n in incidents]
    left = spark.createDataFrame(rows, "started_at timestamp, ended_at timestamp, error_lines long")
    right = spark.createDataFrame(segments, SEGMENTS)
    assert _found(impact.viewers_hit(left, right)) == plain_impact(incidents, segments)
    assert _found(impact.viewers_hit(left, right.limit(0))) == plain_impact(incidents, [])
    assert impact.viewers_hit(left.limit(0), right).count() == 0


def test_incidents_of_the_feed(spark):
    data = sf_dir("sf0.001")
    incidents = [(int(r[0].timestamp()), int(r[1].timestamp()), r[2]) for r in live_log.stream_error_incidents(spark, data).collect()]
    segments = [tuple(r) for r in clickstream.build_session_profiles(spark, data).select("user", "start", "end").collect()]
    found = _found(impact.incident_impact(spark, data))
    assert found == plain_impact(incidents, segments) and any(r[3] for r in found)
