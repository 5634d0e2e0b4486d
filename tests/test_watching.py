"""Watch time and adjusted ratings against plain Python."""

import numpy as np
import pytest

from kestrel.plans import clickstream, watching

from conftest import sf_dir

PLAYS = "user string, session string, item string, marker string, ts long, received_at timestamp, log_file string, line_no long"


def plain_watch_time(plays):
    views, out = {}, {}
    for p in plays:
        if p.item is not None and p.marker and len(p.marker) < 10 and all(c in "0123456789" for c in p.marker):
            views.setdefault((p.user, p.session, p.item), []).append(
                (p.ts, p.received_at, p.log_file, p.line_no, int(p.marker)))
    for (user, _, item), events in views.items():
        events.sort()
        seconds = sum(max(0, min(b[4] - a[4], b[0] - a[0])) for a, b in zip(events, events[1:]))
        users = out.setdefault(item, {})
        users[user] = users.get(user, 0) + seconds
    return {(item, sum(s > 0 for s in users.values()), sum(users.values())) for item, users in out.items()}


def test_watch_time_equals_brute_force(spark):
    plays = clickstream.playback_with_order(spark, sf_dir("sf0.01")).collect()
    rows = watching.title_watch_time(spark, sf_dir("sf0.01")).collect()
    assert {tuple(r) for r in rows} == plain_watch_time(plays)
    assert any(r.watched_seconds for r in rows)


def test_watch_time_over_hours_pauses_and_jumps(spark):
    # Made-up playback: 100 s before the hour, 50 s across it, a pause, a jump back, a skip.
    at = [(3400, "0"), (3500, "100"), (3650, "150"), (9000, "150"), (9010, "20"), (9040, "900"), (9050, "x"), (9060, None)]
    rows = [("u", None, "t", marker, ts, None, "f", i) for i, (ts, marker) in enumerate(at)]
    df = spark.createDataFrame(rows + [("v", "s", "t", "5", 1, None, "f", 99)], PLAYS)
    assert [tuple(r) for r in watching.watch_time(df).collect()] == [("t", 1, 180)]
    assert watching.watch_time(df.limit(0)).count() == 0


def plain_adjusted(ratings, shrinkage=5.0):
    """The offsets by one dense least-squares solution."""
    users, items = (sorted({r[i] for r in ratings}) for i in (0, 1))
    a = np.zeros((len(ratings), len(users) + len(items)))
    for row, (user, item, _) in enumerate(ratings):
        a[row, users.index(user)] = a[row, len(users) + items.index(item)] = 1
    r = np.array([x[2] for x in ratings])
    offsets = np.linalg.solve(a.T @ a + shrinkage * np.eye(a.shape[1]), a.T @ (r - r.mean()))
    return {item: r.mean() + offsets[len(users) + i] for i, item in enumerate(items)}


@pytest.mark.parametrize("shrinkage", [5.0, 0.5])
def test_adjusted_ratings_equal_dense_solution(spark, shrinkage):
    rng = np.random.default_rng(3)
    # A strict user who rates everything, and many who rate a few titles.
    ratings = [("strict", f"t{i}", 1.0) for i in range(40)]
    ratings += [(f"u{u}", f"t{i}", float(rng.integers(1, 6))) for u in range(30) for i in rng.choice(40, 4, replace=False)]
    df = spark.createDataFrame(ratings, "user string, item string, rating double")
    found = {r.item: r for r in watching.adjusted_ratings(df, shrinkage).collect()}
    right = plain_adjusted(ratings, shrinkage)
    assert set(found) == set(right)
    for item, value in right.items():
        own = [r for _, i, r in ratings if i == item]
        assert (found[item].ratings, found[item].mean_rating, found[item].adjusted_rating) == (
            len(own), pytest.approx(np.mean(own)), pytest.approx(value, abs=1e-8))


def test_equal_ratings_stay_and_no_ratings_give_no_rows(spark):
    df = spark.createDataFrame([("a", "x", 4.0), ("a", "y", 4.0), ("b", "x", 4.0)], "user string, item string, rating double")
    assert {r.adjusted_rating for r in watching.adjusted_ratings(df).collect()} == {4.0}
    assert watching.adjusted_ratings(df.limit(0)).count() == 0


def test_ratings_of_the_log_count_last_ones_only(spark):
    activity = clickstream.clean_click_events(spark, sf_dir("sf0.001"))
    last = {}
    for r in sorted((r for r in activity.filter("kind = 'rated' and item is not null").collect() if r.value in set("12345")),
                    key=lambda r: (r.ts, r.session or "", r.received_at, r.log_file, r.line_no, r["sub"])):
        last[r.user, r.item] = float(r.value)
    right = plain_adjusted([(*key, value) for key, value in last.items()])
    rows = watching.adjusted_title_ratings(spark, sf_dir("sf0.001")).collect()
    assert {r.item: pytest.approx(r.adjusted_rating, abs=1e-8) for r in rows} == right
