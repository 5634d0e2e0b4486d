"""Session segments and profiles from ordered activity rows.

A user's rows, in canonical order (ts, session, received_at, log_file, line_no,
sub), start a new segment at the first row, whenever the session id differs
from the previous row's, and at every parental-controls ``open`` row. There is
no inactivity gap: ids A, B, A give three segments.

Scale design
------------
The order-dependent part is a running count per user, a window partitioned by
user. A very active user (a shared lobby account can write a large share of
all lines) would put all of its rows into one task. Users with more than
``rows_per_bucket`` rows are therefore split into time buckets of about that
many rows; the window runs per (user, bucket), and a summary with one row per
hot bucket carries each bucket's first and last session across bucket edges.
The hot-user list and the bucket summary have at most
``2 * total_rows / rows_per_bucket`` rows by construction, which is what makes
broadcasting them safe; their size is also checked before the hint is given.

The profile itself is one ``groupBy(user, segment).agg`` whose collect_list
aggregates are combined map-side, so a hot user's segments are merged from
partial states rather than from raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.ranges import bounds_up_to
from kestrel.operators.routing import ORDER_COLUMNS

LIST_KINDS = ["popular", "recommended", "recent", "recommendations", "searched",
              "hover", "browsed", "queued"]
ITEM_KINDS = ["hover", "browsed", "queued"]
LAST_VALUE_KINDS = ["played", "rated", "reviewed"]

PROFILE_COLUMNS = [
    "user", "segment", "session", "start", "end", "kid", *LIST_KINDS, "actions",
    "played", "rated", "reviewed",
]

#: Rows with long lists take over 1 KB each while they are sorted and counted.
DEFAULT_ROWS_PER_BUCKET = 200_000
#: Rows that a task sorts and gathers at once, about as many as it gets if users are alike.
ROWS_PER_TASK = 100_000
MAX_BROADCAST_ROWS = 1_000_000


def order_key() -> Column:
    """Struct of the canonical order columns; unique per activity row."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def _hot_users(activity: DataFrame, rows_per_bucket: int) -> tuple[list[tuple[str, list[int]]], int]:
    """Users with more than ``rows_per_bucket`` rows, and the times that cut each
    one's rows into slices of about that many; and the number of all users' rows.

    There are at most total_rows / rows_per_bucket such users, and about twice as
    many slices. They come from quantiles, so a burst is cut as finely as it needs.
    """
    counts = activity.groupBy("user").agg(F.count(F.lit(1)).alias("_rows"))
    # One row for all ordinary users together.
    found = (counts.groupBy(F.when(F.col("_rows") > rows_per_bucket, F.col("user")).alias("user"))
             .agg(F.sum("_rows").alias("_rows"), F.ceil(F.sum("_rows") / rows_per_bucket).alias("_slices")).collect())
    rows = sum(r["_rows"] for r in found)
    hot = [(r["user"], r["_slices"]) for r in found if r["user"] is not None]
    if not hot:
        return [], rows
    most = max(n for _, n in hot)
    shares = F.lit([i / most for i in range(1, most)])
    hot_df = activity.sparkSession.createDataFrame(hot, "user string, _slices bigint")
    cuts = (activity.select("user", "ts").join(_small(hot_df, len(hot)), "user").groupBy("user", "_slices")
            .agg(F.percentile_approx("ts", shares, max(10_000, 4 * most)).alias("_cuts")))
    # Users with fewer slices than the hottest one take an even choice of its cuts.
    place = lambda i: F.floor(i * F.col("_slices") / most)
    chosen = F.filter("_cuts", lambda _, i: place(i + 1) > place(i))
    return [(r["user"], r["_cuts"]) for r in
            cuts.select("user", F.array_distinct(chosen).alias("_cuts")).collect()], rows


def _small(df: DataFrame, rows: int) -> DataFrame:
    """``df`` with a broadcast hint if ``rows``, its known size, allows it."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def _bucketed(activity: DataFrame, rows_per_bucket: int,
              hot: list[tuple[str, list[int]]] | None = None) -> tuple[DataFrame, int]:
    """Rows with their ``_bucket``, 0 for users that aren't hot, and the number of others."""
    if hot is None:
        hot, _ = _hot_users(activity, rows_per_bucket)
    if not hot:
        return activity.withColumn("_bucket", F.lit(0).cast("bigint")), 0
    n_buckets = sum(len(cuts) + 1 for _, cuts in hot)
    hot_df = activity.sparkSession.createDataFrame(hot, "user string, _cuts array<bigint>")
    joined = activity.join(_small(hot_df, n_buckets), "user", "left")
    bucket = F.when(F.col("_cuts").isNull(), 0).otherwise(bounds_up_to(F.col("ts"), F.col("_cuts")) + 1)
    return joined.withColumn("_bucket", bucket.cast("bigint")).drop("_cuts"), n_buckets


def assign_segments(activity: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                    dedupe: bool = True) -> DataFrame:
    """Add ``segment`` (1, 2, … per user), ``id_start`` (row opens a session id
    run) and ``seg_start`` (row opens a segment) to activity rows.

    With ``dedupe`` the rows are first made unique on (log_file, line_no, sub),
    inside the same shuffle that groups them by user.
    """
    hot, n_rows = _hot_users(activity, rows_per_bucket)
    bucketed, hot_buckets = _bucketed(activity, rows_per_bucket, hot)
    # Spark would merge partitions by their compressed size, a small part of what they take in memory.
    tasks = [max(activity.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))]
    tasks = tasks if n_rows > ROWS_PER_TASK else []
    # Without hot users every bucket is 0: hashing by user alone then also
    # serves the profile aggregate on (user, segment), so one exchange suffices.
    rows = (bucketed.repartition(*tasks, "user", "_bucket") if hot_buckets
            else bucketed.repartition(*tasks, "user"))
    if dedupe:
        rows = rows.dropDuplicates(["user", "_bucket", "log_file", "line_no", "sub"])
    w = Window.partitionBy("user", "_bucket").orderBy(*ORDER_COLUMNS)
    prev = F.lag("session").over(w)
    rows = rows.withColumn("_prev", prev)
    first = F.col("_prev").isNull()
    id_change = F.col("_prev") != F.col("session")
    local_start = F.when(first, F.lit(0)).otherwise(
        (id_change | (F.col("kind") == "open")).cast("int"))
    running = Window.partitionBy("user", "_bucket").orderBy(*ORDER_COLUMNS).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_local_start", local_start).withColumn(
        "_local_run", F.sum("_local_start").over(running))

    if not hot_buckets:
        return (rows
                .withColumn("segment", (F.col("_local_run") + 1).cast("bigint"))
                .withColumn("id_start", first | id_change)
                .withColumn("seg_start", first | (F.col("_local_start") == 1))
                .drop("_prev", "_local_start", "_local_run", "_bucket"))

    # Carry sessions across bucket edges for hot users only (bucket > 0).
    k = order_key()
    summary = (rows.filter(F.col("_bucket") > 0)
               .groupBy("user", "_bucket")
               .agg(F.min_by("session", k).alias("_first_session"),
                    F.min_by(F.col("kind") == "open", k).alias("_first_open"),
                    F.max_by("session", k).alias("_last_session"),
                    F.sum("_local_start").alias("_starts")))
    wb = Window.partitionBy("user").orderBy("_bucket")
    prev_last = F.lag("_last_session").over(wb)
    summary = (summary
               .withColumn("_first_id_start",
                           prev_last.isNull() | (prev_last != F.col("_first_session")))
               .withColumn("_first_start",
                           (F.col("_first_id_start") | F.col("_first_open")).cast("int"))
               .withColumn("_before", F.coalesce(F.sum(F.col("_starts") + F.col("_first_start"))
                                                 .over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .select("user", "_bucket", "_first_id_start", "_first_start",
                       (F.col("_before") + F.col("_first_start")).alias("_base")))
    rows = rows.join(_small(summary, hot_buckets), ["user", "_bucket"], "left")
    return (rows
            .withColumn("segment",
                        (F.coalesce(F.col("_base"), F.lit(1)) + F.col("_local_run")).cast("bigint"))
            .withColumn("id_start",
                        F.when(first, F.coalesce(F.col("_first_id_start"), F.lit(True)))
                        .otherwise(id_change))
            .withColumn("seg_start",
                        F.when(first, F.coalesce(F.col("_first_start") == 1, F.lit(True)))
                        .otherwise(F.col("_local_start") == 1))
            .drop("_prev", "_local_start", "_local_run", "_bucket", "_first_id_start",
                  "_first_start", "_base"))


def _ordered(values: Column) -> Column:
    """Values of a collected array of struct(k, v), in key order."""
    return F.transform(F.array_sort(values), lambda x: x["v"])


def _last_per_item(sorted_col: str) -> Column:
    """Keep the last entry per item of a column sorted by (item, key).

    The lambda refers to the sorted column by name, so the sort runs once per
    row rather than once per element.
    """
    entries = F.col(sorted_col)
    return F.filter(entries, lambda x, i: F.coalesce(
        F.try_element_at(entries, i + 2)["item"] != x["item"], F.lit(True)))


def profile_aggregates() -> list[tuple[str, Column]]:
    """(name, aggregate) pairs of one segment's profile, before finishing."""
    k = order_key()
    kind = F.col("kind")
    aggs = [
        ("session", F.min_by("session", k)),
        ("start", F.min("ts")),
        ("end", F.coalesce(F.max(F.when(kind != "close", F.col("ts"))), F.min("ts"))),
        ("kid", F.max_by("kid_signal", F.when(F.col("kid_signal").isNotNull(), k))),
    ]
    for name in LIST_KINDS:
        source = F.array(F.col("item")) if name in ITEM_KINDS else F.col("items")
        aggs.append((f"_l_{name}", F.collect_list(
            F.when(kind == name, F.struct(k.alias("k"), source.alias("v"))))))
    aggs.append(("_l_actions", F.collect_list(
        F.when(kind == "action", F.struct(k.alias("k"), F.col("value").alias("v"))))))
    has_item = F.col("item").isNotNull()
    for name in ["played", "rated"]:
        aggs.append((f"_m_{name}", F.collect_list(F.when((kind == name) & has_item, F.struct(
            F.col("item").alias("item"), k.alias("k"), F.col("value").alias("v"))))))
    aggs.append(("_m_reviewed", F.collect_list(F.when((kind == "reviewed") & has_item, F.struct(
        F.col("item").alias("item"), k.alias("k"),
        F.struct(F.col("value").alias("rating"), F.col("length").alias("length")).alias("v"))))))
    return aggs


def finish_profile(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Turn collected structs into ordered lists and last-value maps."""
    keep = ["user", "segment", *(extra or []), "session", "start", "end", "kid"]
    maps = ["played", "rated", "reviewed"]
    sorted_df = df.select(
        *keep,
        *[F.col(f"_l_{name}") for name in [*LIST_KINDS, "actions"]],
        *[F.array_sort(F.col(f"_m_{name}")).alias(f"_s_{name}") for name in maps])
    cols = [F.col(c) for c in keep]
    for name in LIST_KINDS:
        cols.append(F.flatten(_ordered(F.col(f"_l_{name}"))).alias(name))
    cols.append(_ordered(F.col("_l_actions")).alias("actions"))
    for name in maps:
        cols.append(F.map_from_entries(F.transform(
            _last_per_item(f"_s_{name}"), lambda x: F.struct(x["item"], x["v"]))).alias(name))
    return sorted_df.select(*cols)


def session_profiles(segmented: DataFrame, edges: bool = False) -> DataFrame:
    """One profile per (user, segment) from rows carrying ``segment``.

    A first aggregate keeps the last value per item of the played, rated and
    reviewed kinds, so a player that reports its position every second adds one
    entry per item to the profile's group, not one per report.

    With ``edges`` two more columns tell how a segment may go on from or into others:
    ``opens``, whether its first row is an ``open`` row, and ``last_active``, the time of
    its last row that doesn't close it.
    """
    k = order_key()
    kind = F.col("kind")
    per_item = F.when(kind.isin(*LAST_VALUE_KINDS) & F.col("item").isNotNull(),
                      F.struct("kind", "item"))
    lists = [(name, expr) for name, expr in profile_aggregates() if name.startswith("_l_")]
    parts = segmented.withColumn("_slot", per_item).groupBy("user", "segment", "_slot").agg(
        F.min(F.struct(k.alias("k"), F.col("session").alias("v"), (kind == "open").alias("opens"))).alias("_session"),
        F.min("ts").alias("_start"),
        F.max(F.when(kind != "close", F.col("ts"))).alias("_end"),
        F.max(F.when(F.col("kid_signal").isNotNull(),
                     F.struct(k.alias("k"), F.col("kid_signal").alias("v")))).alias("_kid"),
        F.max_by(F.struct(F.col("value").alias("rating"), "length"), k).alias("_last"),
        *[expr.alias(name) for name, expr in lists])

    def last(name: str, value: Column) -> Column:
        return F.collect_list(F.when(F.col("_slot.kind") == name, F.struct(
            F.col("_slot.item").alias("item"), value.alias("v")))).alias(f"_m_{name}")

    more = [F.min("_session")["opens"].alias("opens"), F.max("_end").alias("last_active")] if edges else []
    return finish_profile(parts.groupBy("user", "segment").agg(
        *more,
        F.min("_session")["v"].alias("session"),
        F.min("_start").alias("start"),
        F.coalesce(F.max("_end"), F.min("_start")).alias("end"),
        F.max("_kid")["v"].alias("kid"),
        *[F.flatten(F.collect_list(F.when(F.size(name) > 0, F.col(name)))).alias(name)
          for name, _ in lists],
        last("played", F.col("_last.rating")),
        last("rated", F.col("_last.rating")),
        last("reviewed", F.col("_last"))), ["opens", "last_active"] if edges else None)


def build_session_profiles(activity: DataFrame,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Session profiles (``PROFILE_COLUMNS``) of activity rows."""
    return session_profiles(assign_segments(activity, rows_per_bucket))


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Per user: activity rows, session id runs, controls splits and segments."""
    return segmented.groupBy("user").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.count_if(F.col("id_start")).alias("id_runs"),
        F.count_if(F.col("kind") == "open").alias("controls_events"),
        F.max("segment").alias("segments"),
    )


def session_snapshots(segmented: DataFrame) -> DataFrame:
    """The cumulative profile after every non-``close`` activity row.

    Each segment's rows are windowed with a growing frame, so the output is
    quadratic in segment length by definition; every row is kept. A ``close``
    row is always the last of its segment, so it never enters a snapshot.
    """
    by_segment = Window.partitionBy("user", "segment").orderBy(*ORDER_COLUMNS)
    running = by_segment.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggs = [(name, expr) for name, expr in profile_aggregates() if name != "end"]
    snaps = (segmented
             .select("*", *[expr.over(running).alias(f"_w{name}") for name, expr in aggs])
             .filter(F.col("kind") != "close")
             .withColumn("pos", F.row_number().over(by_segment).cast("bigint")))
    snaps = snaps.select(
        "user", "segment", "pos", "log_file", "line_no", "sub",
        F.col("ts").alias("end"),
        *[F.col(f"_w{name}").alias(name) for name, _ in aggs])
    return finish_profile(snaps, extra=["pos", "log_file", "line_no", "sub"])
