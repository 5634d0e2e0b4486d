"""A live text feed as a queryable table: stamped lines, a trailing-window view,
sliding-window counts, and feed health reports.

The stream stamps each line once at ingest (``createdAt`` = whole epoch
seconds of its receive time) and appends it to a Parquet table through the
file sink, whose checkpoint and commit log make a restart add no duplicates.
The live view is a filter over that table, ``as_of − width < createdAt ≤
as_of``, registered as the SQL view ``message``; it holds rows, not
aggregates, so each line is stored once whatever the window width.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import scratch_path
from kestrel.streaming.clicks import read_stream
from kestrel.streaming.parts import read_parts, write_part

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
VIEW_NAME = "message"
LEVELS = ["INFO", "WARN", "ERROR", "DEBUG"]
# A stamped line starts with the sender's UTC time and a space.
STAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z "


def stamp(feed: DataFrame) -> DataFrame:
    """``msg_id, createdAt, text``: whole epoch seconds of arrival and the line as sent."""
    return feed.select("msg_id", F.unix_seconds("received_at").alias("createdAt"),
                       F.col("line").alias("text"))


def _hour(created_at: Column) -> Column:
    """Whole hours since 1970, by which the message table is partitioned."""
    return F.floor(created_at / 3600).cast("bigint")


def start_live_log(spark: SparkSession, source: str, state_dir: str,
                   trigger: dict | None = None):
    """Start stamping the feed into ``<state_dir>/messages``.

    ``trigger`` defaults to ``{"processingTime": "1 second"}``, the feed's
    one-second micro-batches; tests and backfills pass ``{"availableNow": True}``.
    """
    stream = stamp(read_stream(spark, source, FEED_SCHEMA)).withColumn(
        "hour", _hour(F.col("createdAt")))
    return (stream.writeStream.format("parquet").partitionBy("hour")
            .option("path", os.path.join(state_dir, "messages"))
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
            .trigger(**(trigger or {"processingTime": "1 second"}))
            .start())


def window_view(messages: DataFrame, width: int = 10, as_of: int | None = None,
                view_name: str | None = VIEW_NAME) -> DataFrame:
    """Rows with ``as_of − width < createdAt ≤ as_of``, published as a SQL view.

    ``as_of`` defaults to the newest stamp in the table. Register the view
    again before each query: a file-backed view keeps its file listing. Only the
    hours that the window touches are read.
    """
    if as_of is None:
        newest = messages.agg(F.max("hour")).first()[0]
        as_of = messages.filter(F.col("hour") == newest).agg(F.max("createdAt")).first()[0]
    if as_of is None:
        live = messages.limit(0)
    else:
        hours = F.col("hour").between((as_of - width) // 3600, as_of // 3600)
        live = messages.filter(hours & (F.col("createdAt") > F.lit(as_of - width))
                               & (F.col("createdAt") <= F.lit(as_of)))
    live = live.select("msg_id", "createdAt", "text")
    if view_name:
        live.createOrReplaceTempView(view_name)
    return live


def _run_live_log(spark: SparkSession, data_dir: str, state_dir: str | None) -> DataFrame:
    state_dir = state_dir or scratch_path(spark, "live-log")
    query = start_live_log(spark, os.path.join(data_dir, "message_feed.parquet"), state_dir,
                           trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema("msg_id bigint, createdAt bigint, text string, hour bigint").parquet(
        os.path.join(state_dir, "messages"))


def live_log_window(spark: SparkSession, data_dir: str, width: int = 10,
                    as_of: int | None = None, state_dir: str | None = None) -> DataFrame:
    """Stream the feed, then return the last ``width`` seconds as the view ``message``."""
    return window_view(_run_live_log(spark, data_dir, state_dir), width, as_of)


ERROR_SEARCH_SQL = (
    f"SELECT msg_id, createdAt, text FROM {VIEW_NAME} "
    "WHERE text LIKE '%error%' ORDER BY msg_id LIMIT 10"
)


def live_error_search(spark: SparkSession, data_dir: str, width: int = 10,
                      as_of: int | None = None) -> DataFrame:
    """Up to ten lines of the live window containing 'error' (case-sensitive), by SQL."""
    live_log_window(spark, data_dir, width, as_of)
    return spark.sql(ERROR_SEARCH_SQL)


def sliding_windows(createdAt: Column, width: int = 10, slide: int = 1) -> Column:
    """Start seconds of every window [s, s + width) holding ``createdAt``."""
    first = createdAt - F.pmod(createdAt, F.lit(slide)) - (width - slide)
    return F.sequence(first, createdAt - F.pmod(createdAt, F.lit(slide)), F.lit(slide))


FIRST_LINES_SCHEMA = "_s bigint, msg_id bigint, createdAt bigint, text string"


def _first_lines(windowed: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` lowest ``msg_id`` of each window.

    ``row_number() <= rows`` per window lets Spark keep a partial top-n per
    task before the shuffle, so a busy window never travels whole.
    """
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("msg_id", "createdAt", "text"))
    return windowed.withColumn("_rank", rank).filter(F.col("_rank") <= rows).drop("_rank")


def _console_rows(first: DataFrame, width: int) -> DataFrame:
    return first.select(F.timestamp_seconds("_s").alias("window_start"),
                        F.timestamp_seconds(F.col("_s") + width).alias("window_end"),
                        "msg_id", "createdAt", "text")


def console_blocks(shown: DataFrame, width: int) -> DataFrame:
    """``text``: the console's output for the lines of windows, in order, as compressed blocks.

    A line stands in up to ``width`` windows that follow each other, so its copies take
    almost no room on their way to the console.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            out = []
            for start, text in zip(batch.column("_s").to_pylist(), batch.column("text").to_pylist()):
                if start != current:
                    current = start
                    out.append(f"--- {datetime.fromtimestamp(current, UTC):%Y-%m-%d %H:%M:%S} + {width} s ---\n")
                out.append(f"{text}\n")
            yield pa.RecordBatch.from_arrays([pa.array([zlib.compress("".join(out).encode())], pa.binary())], ["text"])

    # A window lies in one partition, so its heading is printed once.
    in_order = shown.repartitionByRange("_s").sortWithinPartitions("_s", "msg_id")
    return in_order.select("_s", "text").mapInArrow(pack, "text binary")


def print_batch(batch: DataFrame, batch_id: int, firsts: str, width: int, rows: int) -> None:
    """Print the first ``rows`` lines of every window that a micro-batch adds to.

    Each batch stores its own first lines per window, so a window that spans
    batches prints whole.
    """
    windowed = stamp(batch).select(
        F.explode(sliding_windows(F.col("createdAt"), width)).alias("_s"),
        "msg_id", "createdAt", "text")
    write_part(_first_lines(windowed, rows), firsts, FIRST_LINES_SCHEMA, f"{batch_id:012d}",
               lambda lines: _first_lines(lines, rows))
    stored = read_parts(batch.sparkSession, firsts, FIRST_LINES_SCHEMA)
    touched = windowed.select("_s").distinct()
    shown = _first_lines(stored.join(touched, "_s", "left_semi"), rows)
    for block in console_blocks(shown, width).toLocalIterator():
        print(zlib.decompress(block["text"]).decode(), end="")


def start_live_console(spark: SparkSession, source: str, state_dir: str, width: int = 10,
                       rows: int = 10, trigger: dict | None = None):
    """Print the first ``rows`` lines of each sliding window as the feed arrives."""
    firsts = os.path.join(state_dir, "first-lines")
    return (read_stream(spark, source, FEED_SCHEMA).writeStream
            .foreachBatch(lambda df, batch_id: print_batch(df, batch_id, firsts, width, rows))
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def live_log_console(spark: SparkSession, data_dir: str, width: int = 10, rows: int = 10,
                     state_dir: str | None = None) -> DataFrame:
    """Run the console stream over the feed and return the lines it shows per window."""
    state_dir = state_dir or scratch_path(spark, "console")
    start_live_console(spark, os.path.join(data_dir, "message_feed.parquet"), state_dir, width,
                       rows, trigger={"availableNow": True}).awaitTermination()
    stored = read_parts(spark, os.path.join(state_dir, "first-lines"), FIRST_LINES_SCHEMA)
    return _console_rows(_first_lines(stored, rows), width)


# --- sliding-window counts --------------------------------------------------


def _keep_current(result: DataFrame, state_dir: str, trigger: dict | None):
    """Start a stream that keeps ``<state_dir>/current`` equal to the whole result of an aggregation.

    The sums lie in Spark's state store, so a batch reads only its own rows, and rows
    count however late they arrive. A batch that is run again replaces its own output.
    """
    current = os.path.join(state_dir, "current")
    return (result.writeStream.outputMode("complete")
            .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(current))
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def _current(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(state_dir, "current"))


COUNTS_SCHEMA = "_s bigint, lines bigint, nonempty_lines bigint, error_lines bigint"


def start_window_counts(spark: SparkSession, source: str, state_dir: str, width: int = 10,
                        trigger: dict | None = None):
    """Count the feed's lines per sliding window as they arrive.

    The state has one small row per second that any line falls into.
    """
    stamped = stamp(read_stream(spark, source, FEED_SCHEMA))
    rows = stamped.select(F.explode(sliding_windows(F.col("createdAt"), width)).alias("_s"), "text")
    counts = rows.groupBy("_s").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("text") != "").alias("nonempty_lines"),
        F.count_if(F.col("text").contains("error")).alias("error_lines"))
    return _keep_current(counts, state_dir, trigger)


def read_window_counts(spark: SparkSession, state_dir: str, width: int = 10) -> DataFrame:
    return _current(spark, state_dir, COUNTS_SCHEMA).select(
        F.timestamp_seconds("_s").alias("window_start"), F.timestamp_seconds(F.col("_s") + width).alias("window_end"),
        "lines", "nonempty_lines", "error_lines")


def message_rate_per_window(spark: SparkSession, data_dir: str, width: int = 10,
                            state_dir: str | None = None) -> DataFrame:
    """Lines, non-empty lines and error lines per 10-second window sliding by 1 s."""
    state_dir = state_dir or scratch_path(spark, "window-counts")
    query = start_window_counts(spark, os.path.join(data_dir, "message_feed.parquet"),
                                state_dir, width, trigger={"availableNow": True})
    query.awaitTermination()
    return read_window_counts(spark, state_dir, width)


# --- incidents --------------------------------------------------------------


PIECES_SCHEMA = "hour bigint, started bigint, ended bigint, error_lines bigint"


def start_error_incidents(spark: SparkSession, source: str, state_dir: str, gap: int = 10,
                          trigger: dict | None = None):
    """Group the feed's error lines into incidents as they arrive, by session windows.

    Windows are kept per hour, so that the state spreads over tasks; incidents that
    cross an hour are joined when they are read. A late line extends or joins windows.
    """
    stamped = stamp(read_stream(spark, source, FEED_SCHEMA)).filter(F.col("text").contains("error"))
    # Stamps are whole seconds, so lines exactly ``gap`` apart stay apart.
    window = F.session_window(F.timestamp_seconds("createdAt"), f"{gap * 1000 - 1} milliseconds")
    pieces = stamped.groupBy(_hour(F.col("createdAt")).alias("hour"), window).agg(
        F.min("createdAt").alias("started"), F.max("createdAt").alias("ended"), F.count(F.lit(1)).alias("error_lines"))
    return _keep_current(pieces.select("hour", "started", "ended", "error_lines"), state_dir, trigger)


def join_incidents(pieces: DataFrame, gap: int = 10) -> DataFrame:
    """Incidents from pieces that each lie within an hour.

    Only pieces near the hour's ends can go on in another hour. They are the only ones
    that are put in one order, at most two per hour unless ``gap`` is very long.
    """
    at_end = (F.col("started") - F.col("hour") * 3600 < gap) | ((F.col("hour") + 1) * 3600 - F.col("ended") <= gap)
    in_time = Window.orderBy("started")
    new = F.coalesce(F.col("started") - F.lag("ended").over(in_time) >= gap, F.lit(True)).cast("int")
    chained = pieces.filter(at_end).withColumn("_new", new).withColumn("_incident", F.sum("_new").over(
        in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = chained.groupBy("_incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("error_lines").alias("error_lines"))
    return pieces.filter(~at_end).drop("hour").unionByName(joined.drop("_incident")).select(
        F.timestamp_seconds("started").alias("started_at"), F.timestamp_seconds("ended").alias("ended_at"), "error_lines")


def stream_error_incidents(spark: SparkSession, data_dir: str, gap: int = 10, state_dir: str | None = None) -> DataFrame:
    """Bursts of error lines, less than ``gap`` seconds from line to line, of the whole feed."""
    state_dir = state_dir or scratch_path(spark, "incidents")
    start_error_incidents(spark, os.path.join(data_dir, "message_feed.parquet"), state_dir, gap,
                          trigger={"availableNow": True}).awaitTermination()
    return join_incidents(_current(spark, state_dir, PIECES_SCHEMA), gap)


# --- feed health ------------------------------------------------------------


def sender_epoch(line: Column) -> Column:
    """Epoch seconds of a line's leading ``YYYY-MM-DDTHH:MM:SSZ `` stamp, else null."""
    def part(i: int) -> Column:
        return F.regexp_extract(line, STAMP_PATTERN, i).cast("int")

    local = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                                 part(6).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(line.rlike(STAMP_PATTERN) & (part(6) < 60), F.unix_seconds(local))


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def feed_lateness_report(spark: SparkSession, data_dir: str, late_after: int = 60) -> DataFrame:
    """Per receive day: lines, stamped lines, lines lagging over a minute, largest lag."""
    feed = spark.read.parquet(os.path.join(data_dir, "message_feed.parquet"))
    lag = F.unix_seconds("received_at") - sender_epoch(F.col("line"))
    rows = feed.select(_utc_day(F.col("received_at")).alias("day"), lag.alias("_lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("_lag")).alias("stamped_lines"),
        F.count_if(F.col("_lag") > late_after).alias("late_lines"),
        F.max("_lag").alias("max_lag"))


def feed_level_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC hour and log level ('other' for unstamped or unknown levels)."""
    feed = spark.read.parquet(os.path.join(data_dir, "message_feed.parquet"))
    token = F.split(F.col("line"), " ", -1)[1]
    stamped = sender_epoch(F.col("line")).isNotNull()
    level = F.when(stamped & token.isin(*LEVELS), token).otherwise(F.lit("other"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    return (feed.select(hour.alias("hour"), level.alias("level"))
            .groupBy("hour", "level").agg(F.count(F.lit(1)).alias("lines")))
