"""Clickstream jobs: raw click log → events → activity → session segments → reports.

Every function here takes a Spark session and the folder holding the input
tables and returns a lazy DataFrame. Writers are separate, so a caller can
inspect a result or send it to any sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.summary import consumed_items, summary_line
from kestrel.operators import routing, sessions
from kestrel.session import materialize, table
from kestrel.sources import click_log as clicks


def _events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct typed events; with ``columns``, only those and the line's position."""
    return clicks.parse_click_events(table(spark, data_dir, "click_log"), list(columns) or None)


def parse_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click events, one per distinct readable (log_file, line_no)."""
    return _events(spark, data_dir)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: unreadable click lines with their reason."""
    return clicks.click_rejects(table(spark, data_dir, "click_log"))


def click_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected click lines per reason."""
    return clicks.reject_counts(click_rejects(spark, data_dir))


def quarantine_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected click line with its reason and position, as it was received."""
    return click_rejects(spark, data_dir).select("reason", "log_file", "line_no", "line").distinct()


def clean_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity records of the typed events, one or more per event."""
    return routing.clean_click_events(_events(spark, data_dir))


def parsed_click_lines(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    """All click lines parsed once, accepted and rejected together.

    With ``persist`` the parse is written to the checkpoint folder, so that
    sessionizing (which needs one extra pass to find very active users) and
    the quarantine both read the parsed rows instead of parsing JSON again.
    """
    parsed = clicks.parse_lines(table(spark, data_dir, "click_log"))
    if not persist:
        return parsed
    # Only rejected lines are needed again as text.
    return materialize(parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))


def segmented_activity(spark: SparkSession, data_dir: str,
                       rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET,
                       parsed: DataFrame | None = None) -> DataFrame:
    """Activity rows with their (user, segment), deduplicated."""
    if parsed is None:
        parsed = parsed_click_lines(spark, data_dir)
    activity = routing.clean_click_events(clicks.accepted(parsed))
    return sessions.assign_segments(activity, rows_per_bucket)


def build_session_profiles(spark: SparkSession, data_dir: str,
                           rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """One profile per (user, segment): lists, last-value maps and kid label."""
    return sessions.session_profiles(segmented_activity(spark, data_dir, rows_per_bucket))


def summary_lines(profiles: DataFrame) -> DataFrame:
    """``user, segment, line`` of session profiles."""
    return profiles.select(
        "user", "segment",
        summary_line(F.col("user"), F.col("start"), F.col("end"), F.col("kid"),
                     consumed_items(F.col("played"), F.col("rated"), F.col("reviewed")))
        .alias("line"))


def clickstream_summary(spark: SparkSession, data_dir: str,
                        rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Raw click log → one summary line per session segment (the flagship job)."""
    return summary_lines(build_session_profiles(spark, data_dir, rows_per_bucket))


def run_clickstream_summary(spark: SparkSession, data_dir: str, out_dir: str,
                            quarantine_dir: str) -> DataFrame:
    """Run the flagship job end to end: parse once, write the quarantine of
    rejected lines, write the summary lines as text (replacing earlier
    output), and return the summary rows."""
    parsed = parsed_click_lines(spark, data_dir)
    (clicks.rejected(parsed).dropDuplicates(["log_file", "line_no"])
     .write.mode("overwrite").parquet(quarantine_dir))
    result = summary_lines(sessions.session_profiles(segmented_activity(spark, data_dir,
                                                                        parsed=parsed)))
    result.select("line").write.mode("overwrite").text(out_dir)
    return result


def write_profiles_json(profiles: DataFrame, out_dir: str) -> None:
    """One JSON object per segment, keys sorted, a null ``kid`` kept."""
    review = F.transform_values(
        F.col("reviewed"), lambda _, v: F.struct(v["length"].alias("length"),
                                                 v["rating"].alias("rating")))
    cols = sorted(c for c in profiles.columns)
    out = profiles.withColumn("reviewed", review).select(*cols)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(out_dir)


def session_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative session state after every non-close activity row."""
    return sessions.session_snapshots(segmented_activity(spark, data_dir))


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: activity rows, id runs, controls splits and segments."""
    return sessions.segment_counts(segmented_activity(spark, data_dir))


def segment_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments by their number of activity rows, in buckets that double, and the
    size that ``session_snapshots`` gives them."""
    rows = segmented_activity(spark, data_dir).groupBy("user", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("kind") != "close").alias("s"))
    low = F.expr("shiftleft(1L, length(bin(n)) - 1)")
    return rows.groupBy(low.alias("min_rows")).agg(
        F.count(F.lit(1)).alias("segments"), F.sum("n").alias("activity_rows"), F.sum("s").alias("snapshots"),
        F.sum(F.expr("s * (s + 1) div 2")).alias("covered_rows")).select(
        "min_rows", (F.col("min_rows") * 2 - 1).alias("max_rows"), "segments", "activity_rows", "snapshots", "covered_rows")


def playback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback events with a position, six playback types merged."""
    return routing.playback_events(_events(
        spark, data_dir, "user", "session", "ts", "type", "item", "marker", "payload_empty"))


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, item): the last reported position, across all sessions."""
    plays = playback_with_order(spark, data_dir)
    order = F.struct("ts", "session", "received_at", "log_file", "line_no")
    last = F.max_by(F.struct("marker", "ts", "type"), order)
    return (plays.filter(F.col("item").isNotNull() & F.col("marker").isNotNull())
            .groupBy("user", "item")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("events"))
            .select("user", "item", F.col("_last.marker").alias("marker"),
                    F.col("_last.ts").alias("ts"), F.col("_last.type").alias("type"), "events"))


def playback_with_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playback events with a position and all columns of their canonical order."""
    events = _events(spark, data_dir, "received_at", "user", "session", "ts", "type", "item",
                     "marker", "payload_empty")
    return events.filter(F.col("type").isin(*routing.PLAYBACK_TYPES) & ~F.col("payload_empty"))


def item_consumption_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: consuming segments, distinct users, and segments per way."""
    return consumption_counts(build_session_profiles(spark, data_dir))


def consumption_counts(profiles: DataFrame) -> DataFrame:
    keys = consumed_items(F.col("played"), F.col("rated"), F.col("reviewed"))
    per_segment = profiles.select(
        "user", "played", "rated", "reviewed", F.explode(keys).alias("item"))
    # One row per (segment, item); count users exactly with a second aggregate
    # on (item, user) so no per-item set is ever held whole.
    flagged = per_segment.select(
        "item", "user",
        F.map_contains_key("played", F.col("item")).cast("int").alias("p"),
        F.map_contains_key("rated", F.col("item")).cast("int").alias("r"),
        F.map_contains_key("reviewed", F.col("item")).cast("int").alias("w"))
    by_user = flagged.groupBy("item", "user").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("p").alias("p"),
        F.sum("r").alias("r"), F.sum("w").alias("w"))
    return by_user.groupBy("item").agg(
        F.sum("segments").cast("bigint").alias("segments"),
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.sum("p").cast("bigint").alias("played_segments"),
        F.sum("r").cast("bigint").alias("rated_segments"),
        F.sum("w").cast("bigint").alias("reviewed_segments"))


def top_consumed_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k items with the most consuming segments, ties by item ascending."""
    counts = item_consumption_counts(spark, data_dir)
    top = counts.orderBy(F.col("segments").desc(), F.col("item").asc()).limit(k)
    # At most k rows reach this window, so one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.col("segments").desc(), F.col("item").asc()))
    return top.select(rank.cast("int").alias("rank"), "item", "segments", "users")


def _utc_date(epoch_seconds) -> F.Column:
    return F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))


def kid_session_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of segment start: kid, adult and unknown segment counts."""
    profiles = build_session_profiles(spark, data_dir)
    out = profiles.groupBy(_utc_date(F.col("start")).alias("day")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_if(F.col("kid")).alias("kid_segments"),
        F.count_if(~F.col("kid")).alias("adult_segments"),
        F.count_if(F.col("kid").isNull()).alias("unknown_segments"))
    labelled = F.col("kid_segments") + F.col("adult_segments")
    return out.withColumn("kid_share", F.when(labelled > 0, F.col("kid_segments") / labelled))


def _no_nulls(arr):
    return F.filter(arr, lambda x: x.isNotNull())


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: titles shown, titles consumed, and how many shown were consumed."""
    profiles = build_session_profiles(spark, data_dir)
    shown = F.array_distinct(_no_nulls(F.concat("popular", "recommended", "recommendations",
                                                "searched")))
    consumed = consumed_items(F.col("played"), F.col("rated"), F.col("reviewed"))
    out = profiles.select("user", "segment", shown.alias("_shown"), consumed.alias("_consumed"))
    return out.select(
        "user", "segment",
        F.size("_shown").cast("bigint").alias("shown_items"),
        F.size("_consumed").cast("bigint").alias("consumed_items"),
        F.size(F.array_intersect("_shown", "_consumed")).cast("bigint").alias("hits"),
    ).withColumn("hit_rate", F.when(F.col("shown_items") > 0,
                                    F.col("hits") / F.col("shown_items")))


def click_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events per type text, with distinct users and whether routed."""
    return (_events(spark, data_dir, "type", "user").groupBy("type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user").alias("users"))
            .withColumn("routed", F.col("type").isin(*routing.ROUTED_TYPES)))


def _spelling(keys, names: list[str], several: str) -> F.Column:
    present = [F.array_contains(keys, n).cast("int") for n in names]
    total = present[0]
    for p in present[1:]:
        total = total + p
    expr = F.when(total > 1, F.lit(several))
    for n in names:
        expr = expr.when(F.array_contains(keys, n), F.lit(n))
    return expr.otherwise(F.lit("none"))


def field_name_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each spelling of the drifting field names occurs.

    Spellings are read per row first, so removing repeated rows shuffles only
    the line's key and three short spellings, never the line itself.
    """
    lines = table(spark, data_dir, "click_log").select("log_file", "line_no", "line")
    obj = clicks.with_json_object(lines)
    readable = obj.filter(F.col("_obj").isNotNull()).select(
        "log_file", "line_no",
        F.json_object_keys(clicks.json_text()).alias("_keys"),
        F.coalesce(F.json_object_keys(F.col("_obj.payload")),
                   F.array().cast("array<string>")).alias("_pkeys"))
    spelled = readable.select(
        "log_file", "line_no",
        _spelling(F.col("_keys"), ["sessionID", "session_id"], "both").alias("session"),
        _spelling(F.col("_keys"), ["createdAt", "craetedAt", "created_at"], "several")
        .alias("time"),
        _spelling(F.col("_pkeys"), ["itemId", "item_id"], "both").alias("item"),
    ).dropDuplicates(["log_file", "line_no"])
    long = spelled.select(F.inline(F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(field).alias("spelling"))
        for field in ["session", "time", "item"]])))
    return long.groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("lines"))


MAX_BROADCAST_CANDIDATES = 5_000_000


def click_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered more than once, by position or as repeated rows.

    Only repeated texts need their text shuffled. A first aggregate counts
    rows per 64-bit hash of the text (map-side combined, no text moved); the
    rows whose hash occurs at least twice are kept by a semi-join, broadcast
    when the candidate set's checked size allows, and only those rows are
    grouped by their exact text. Grouping per (text, position) first and then
    per text, with partial aggregation, keeps a text repeated very often
    (junk such as ``null``) from gathering its raw rows in one task.
    """
    log = (table(spark, data_dir, "click_log").filter(F.col("line") != "")
           .select("log_file", "line_no", "line", F.xxhash64("line").alias("_h")))
    candidates = (log.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") >= 2).select("_h"))
    if candidates.count() <= MAX_BROADCAST_CANDIDATES:
        candidates = F.broadcast(candidates)
    repeated = log.join(candidates, "_h", "left_semi")
    per_position = repeated.groupBy("line", "log_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"))
    per_text = per_position.groupBy("line").agg(
        F.min(F.struct("log_file", "line_no")).alias("_first"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("copies").cast("bigint").alias("copies"))
    return per_text.filter(F.col("copies") >= 2).select(
        F.col("_first.log_file").alias("first_file"),
        F.col("_first.line_no").alias("first_line_no"), "positions", "copies")


def late_click_report(spark: SparkSession, data_dir: str, threshold: int = 3600) -> DataFrame:
    """Per creation day: events, late arrivals, largest lateness, early arrivals."""
    events = _events(spark, data_dir, "received_at", "ts")
    lateness = F.unix_seconds("received_at") - F.col("ts")
    return (events.select(_utc_date(F.col("ts")).alias("day"), lateness.alias("_late"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("_late") > threshold).alias("late_events"),
                F.max("_late").alias("max_lateness"),
                F.count_if(F.col("_late") < 0).alias("early_events")))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact playback events and an approximate distinct viewer count."""
    plays = playback_events(spark, data_dir)
    return plays.groupBy(_utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user", rsd=0.01).cast("double").alias("viewers_estimate"))


def approx_top_searched_items(spark: SparkSession, data_dir: str,
                              share: float = 0.001) -> DataFrame:
    """Items holding more than ``share`` of all search result occurrences.

    Counts are exact (a partial-aggregated count per item), which meets any
    error bound; the total is a one-row aggregate of those counts.
    """
    events = _events(spark, data_dir, "type", "results")
    occurrences = (events.filter(F.col("type") == "Search")
                   .select(F.explode("results").alias("item")))
    counts = occurrences.groupBy("item").agg(F.count(F.lit(1)).alias("occurrences_estimate"))
    # Exactly one row: the total, attached to every item through a constant key.
    total = counts.agg(F.sum("occurrences_estimate").alias("_n")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .filter(F.col("occurrences_estimate") > F.col("_n") * share)
            .select("item", "occurrences_estimate"))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 segment duration per kid label."""
    profiles = build_session_profiles(spark, data_dir)
    label = (F.when(F.col("kid"), F.lit("kid")).when(~F.col("kid"), F.lit("adult"))
             .otherwise(F.lit("unknown")))
    q = F.percentile_approx((F.col("end") - F.col("start")).cast("double"),
                            [0.5, 0.9, 0.99], 10000)
    return (profiles.groupBy(label.alias("label"))
            .agg(F.count(F.lit(1)).alias("segments"), q.alias("_q"))
            .select("label", "segments", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def user_activity_share(spark: SparkSession, data_dir: str,
                        rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per user: activity rows, their share of all activity rows, and whether
    the sessionizer splits the user into time buckets (more than
    ``rows_per_bucket`` rows), to size that bound from the data."""
    activity = routing.clean_click_events(_events(spark, data_dir))
    per_user = activity.groupBy("user").agg(F.count(F.lit(1)).alias("activity_rows"))
    # Exactly one row: the total, attached to every user through a constant key.
    total = per_user.agg(F.sum("activity_rows").alias("_n")).withColumn("_one", F.lit(1))
    return (per_user.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .select("user", "activity_rows",
                    (F.col("activity_rows") / F.col("_n")).alias("share"),
                    (F.col("activity_rows") > rows_per_bucket).alias("split")))
