"""Approximate click reports against exact answers computed in DuckDB."""

import math
import os

import duckdb

from conftest import sf_dir
from kestrel.plans import clickstream
from kestrel.plans import clickstream_sql as csql


def _duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(sf_dir("sf0.01"), "click_log.parquet")
    con.execute(f"CREATE VIEW click_log AS SELECT * FROM read_parquet('{path}')")
    return con


def test_daily_viewers_within_five_percent(spark):
    exact = dict(_duck().execute(f"""
        SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), count(DISTINCT user)
        FROM ({csql.PLAYBACK_EVENTS_SQL}) GROUP BY 1""").fetchall())
    got = clickstream.approx_daily_viewers(spark, sf_dir("sf0.01")).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        assert abs(r["viewers_estimate"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_top_searched_items_thresholds(spark):
    counts = dict(_duck().execute(f"""
        SELECT item, count(*) FROM (SELECT unnest(results) AS item FROM ({csql.PARSED_CLICKS_SQL})
        WHERE type = 'Search') GROUP BY item""").fetchall())
    n = sum(counts.values())
    got = {r["item"]: r["occurrences_estimate"]
           for r in clickstream.approx_top_searched_items(spark, sf_dir("sf0.01")).collect()}
    assert {i for i, c in counts.items() if c > 0.001 * n} <= set(got)
    for item, estimate in got.items():
        assert counts[item] >= 0.0005 * n
        assert abs(estimate - counts[item]) <= 0.0005 * n


def test_duration_quantiles_within_one_percent_of_rank(spark):
    rows = _duck().execute(f"""
        WITH g AS ({csql.SEGMENTED_SQL}),
        p AS (SELECT min(ts) AS s, coalesce(max(ts) FILTER (WHERE kind <> 'close'), min(ts)) AS e,
                     arg_max(kid_signal, pos) FILTER (WHERE kid_signal IS NOT NULL) AS kid
              FROM g GROUP BY user, segment)
        SELECT CASE WHEN kid THEN 'kid' WHEN NOT kid THEN 'adult' ELSE 'unknown' END, e - s
        FROM p""").fetchall()
    durations = {}
    for label, d in rows:
        durations.setdefault(label, []).append(float(d))
    got = clickstream.approx_session_duration_quantiles(spark, sf_dir("sf0.01")).collect()
    assert {r["label"] for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r["label"]])
        n = len(values)
        assert r["segments"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = math.floor(0.01 * n)
            window = values[max(0, target - 1 - slack):min(n, target + slack)]
            assert r[col] in window


def test_delay_quantiles_within_one_percent_of_rank(spark):
    from kestrel.plans import flights
    from kestrel.plans import flights_sql as fsql
    con = duckdb.connect()
    path = os.path.join(sf_dir("sf0.01"), "flight_lines.parquet")
    con.execute(f"CREATE VIEW flight_lines AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(f"""
        SELECT y, mo, delay FROM ({fsql.TYPED_FLIGHTS_SQL})
        WHERE cancelled = '0' AND delay IS NOT NULL AND y IS NOT NULL
          AND mo BETWEEN 1 AND 12""").fetchall()
    delays = {}
    for y, mo, d in rows:
        delays.setdefault((y, mo), []).append(float(d))
    got = flights.approx_delay_quantiles(spark, sf_dir("sf0.01")).collect()
    assert {(r["year"], r["month"]) for r in got} == set(delays)
    for r in got:
        values = sorted(delays[(r["year"], r["month"])])
        n = len(values)
        assert r["flights"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = math.floor(0.01 * n)
            assert r[col] in values[max(0, target - 1 - slack):min(n, target + slack)]
