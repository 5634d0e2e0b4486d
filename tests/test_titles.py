"""Title jobs against plain Python, on the tables and on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from kestrel.plans import clickstream, titles

from conftest import sf_dir


def plain_similar(consumed, k=10):
    users = {}
    for user, item in consumed:
        users.setdefault(item, set()).add(user)
    out = set()
    for item, own in users.items():
        found = [(-len(own & other) / len(own | other), name, len(own & other)) for name, other in users.items()
                 if name != item and own & other]
        out |= {(item, rank, name, common, -negative) for rank, (negative, name, common) in enumerate(sorted(found)[:k], 1)}
    return out


def plain_labels(segments, rounds):
    labelled = [kid for _, _, kid, _ in segments if kid is not None]
    start = sum(labelled) / len(labelled) if labelled else 0.5
    score = {(u, s): start if kid is None else float(kid) for u, s, kid, _ in segments}
    for _ in range(rounds):
        held = {}
        for u, s, _, items in segments:
            for item in set(items):
                held.setdefault(item, []).append(score[u, s])
        title = {item: sum(x) / len(x) for item, x in held.items()}
        for u, s, kid, items in segments:
            if kid is None and items:
                score[u, s] = sum(title[i] for i in set(items)) / len(set(items))
    return {(u, s): (len(set(items)), score[u, s]) for u, s, kid, items in segments if kid is None}


@pytest.fixture(scope="module")
def segments(spark):
    return titles.segment_titles(clickstream.build_session_profiles(spark, sf_dir("sf0.001"))).collect()


def test_similar_titles_equal_brute_force(spark, segments):
    rows = titles.similar_titles(spark, sf_dir("sf0.001")).collect()
    consumed = {(s.user, item) for s in segments for item in s["items"]}
    assert rows and {tuple(r) for r in rows} == plain_similar(consumed)


def test_busy_users_are_paired_in_blocks(spark):
    consumed = [("busy", f"t{i}") for i in range(90)] + [(f"u{i % 7}", f"t{i}") for i in range(40)] + [("alone", "own")]
    df = spark.createDataFrame(consumed, "user string, item string")
    assert {tuple(r) for r in titles.most_similar(df, 5, block_titles=8).collect()} == plain_similar(consumed, 5)
    assert titles.most_similar(df.limit(0)).count() == 0


def test_busy_users_share_titles(spark):
    # Made up: three busy users whose titles overlap, and some who link a few of them.
    consumed = [(f"busy{b}", f"t{i}") for b in (2, 3, 5) for i in range(150) if i % b == 0 or i % 7 == b]
    consumed += [(f"u{i % 11}", f"t{i * i % 150}") for i in range(60)] + [(None, "t1"), (None, "t2")]
    consumed = sorted(set(consumed), key=str)
    df = spark.createDataFrame(consumed, "user string, item string")
    known = [row for row in consumed if row[0]]
    right = plain_similar(known + [(f"nobody {item}", item) for user, item in consumed if not user], 4)
    assert {tuple(r) for r in titles.most_similar(df, 4, block_titles=12).collect()} == right


def test_pairs_of_a_busy_user_are_not_formed(spark):
    # 30,000 titles have 450 million pairs.
    df = spark.range(30_000).select(F.lit("busy").alias("user"), F.format_string("t%05d", "id").alias("item"))
    rows = titles.most_similar(df, 2)
    assert rows.count() == 60_000
    assert [r.similar_item for r in rows.filter("item = 't00001'").orderBy("rank").collect()] == ["t00000", "t00002"]


def test_recommendations_equal_brute_force(spark, segments):
    consumed = {(s.user, item) for s in segments for item in s["items"]}
    like, own, right = {}, {}, set()
    for item, _, other, _, similarity in plain_similar(consumed):
        like.setdefault(item, []).append((other, similarity))
    for user, item in consumed:
        own.setdefault(user, set()).add(item)
    for user, items in own.items():
        found = {}
        for item in items:
            for other, similarity in like.get(item, []):
                if other not in items:
                    found.setdefault(other, []).append(similarity)
        best = sorted((-round(sum(x), 9), other, len(x)) for other, x in found.items())[:10]
        right |= {(user, rank, other, n, -score) for rank, (score, other, n) in enumerate(best, 1)}
    rows = titles.recommend_titles(spark, sf_dir("sf0.001")).collect()
    assert rows and {tuple(r) for r in rows} == right


def test_recommendations_from_a_busy_user(spark):
    df = spark.range(20_000).select(F.lit("busy").alias("user"), F.format_string("t%05d", "id").alias("item"))
    consumed = df.unionByName(spark.createDataFrame([("new", "t00007")], "user string, item string"))
    rows = titles.recommend(consumed, titles.most_similar(consumed, 3), 2).collect()
    assert [(r.user, r.rank, r.item) for r in rows] == [("new", 1, "t00000"), ("new", 2, "t00001")]


@pytest.mark.parametrize("rounds", [0, 1, 10])
def test_labels_equal_plain_rounds(spark, segments, rounds):
    rows = titles.infer_labels(spark.createDataFrame(segments), rounds).collect()
    right = plain_labels([tuple(s) for s in segments], rounds)
    assert len(rows) == len(right)
    for r in rows:
        count, score = right[r.user, r.segment]
        assert (r.titles, r.score) == (count, pytest.approx(score, abs=1e-12))
        assert r.inferred_kid == (None if abs(score - 0.5) <= 1e-9 else score > 0.5)


def test_labels_without_any_label(spark):
    rows = [("a", 1, None, ["x"]), ("b", 1, None, [])]
    df = spark.createDataFrame(rows, "user string, segment bigint, kid boolean, items array<string>")
    assert {tuple(r) for r in titles.infer_labels(df, 2).collect()} == {("a", 1, 1, 0.5, None), ("b", 1, 0, 0.5, None)}


def test_segment_lengths_add_up(spark):
    data = sf_dir("sf0.001")
    rows = clickstream.segment_length_histogram(spark, data).collect()
    activity = clickstream.segmented_activity(spark, data).select("user", "segment", "kind").collect()
    lengths, shown = {}, {}
    for row in activity:
        key = (row.user, row.segment)
        lengths[key] = lengths.get(key, 0) + 1
        shown[key] = shown.get(key, 0) + (row.kind != "close")
    for r in rows:
        held = [k for k, n in lengths.items() if r.min_rows <= n <= r.max_rows]
        assert (r.segments, r.activity_rows, r.snapshots, r.covered_rows) == (
            len(held), sum(lengths[k] for k in held), sum(shown[k] for k in held),
            sum(shown[k] * (shown[k] + 1) // 2 for k in held))
    assert sum(r.segments for r in rows) == len(lengths)


def test_quarantine_lists_every_rejected_line(spark):
    data = sf_dir("sf0.001")
    rows = clickstream.quarantine_examples(spark, data).collect()
    report = {r.reason: r.lines for r in clickstream.click_reject_report(spark, data).collect()}
    assert {reason: sum(r.reason == reason for r in rows) for reason in report} == report
    log = {(r.log_file, r.line_no): r.line for r in clickstream.table(spark, data, "click_log").collect()}
    good = {(r.log_file, r.line_no) for r in clickstream.parse_click_events(spark, data).collect()}
    bad = {(r.log_file, r.line_no): r.line for r in rows}
    assert len(bad) == len(rows) and good | set(bad) == set(log) and not good & set(bad)
    assert all(log[key] == line for key, line in bad.items())
