"""Click log as a stream: continuous ingest, live session summaries, daily upserts.

Exactly-once results on plain Parquet, without a table format:

- Ingest appends each micro-batch after removing rows already stored. The
  anti-join reads only the keys of the event-table partitions the batch
  touches (partition pruning by landing day), so a replayed batch after a
  restart adds nothing and a file that lands twice is stored once.
- Session state lives in pieces, one per user, day and segment. A batch reworks
  only the days of the users that it has lines of; a late line can split or
  renumber later segments, which is settled when the pieces are read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import routing, sessions
from kestrel.plans.clickstream import summary_lines
from kestrel.session import as_text_table, is_text_folder, matching_paths, materialize, number_lines, path_exists
from kestrel.session import scratch_path, table, text_blocks
from kestrel.sources import click_log as clicks

CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
KEYS = ["log_file", "line_no"]


def landing_day(log_file: F.Column) -> F.Column:
    """The ``dt=`` day of a landing file path, 'unknown' when absent."""
    day = F.regexp_extract(log_file, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(day == "", F.lit("unknown")).otherwise(day)


def read_click_stream(spark: SparkSession, source: str, text: bool = False) -> DataFrame:
    """A stream of new click log files: Parquet, or plain text with ``text``."""
    return text_blocks(spark.readStream, spark, source) if text else read_stream(spark, source, CLICK_LOG_SCHEMA)


def click_lines(batch: DataFrame) -> DataFrame:
    """The click log rows of a micro-batch, which holds whole files."""
    return as_text_table(number_lines(batch), "click_log") if "block" in batch.columns else batch


def click_source(spark: SparkSession, data_dir: str) -> tuple[str, bool]:
    """Where a data folder has its click log, and whether as text."""
    text = is_text_folder(spark, data_dir, "click_log")
    return os.path.join(data_dir, "click_log" if text else "click_log.parquet"), text


def read_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """A Parquet file stream over a landing folder (files at any depth, as in
    ``dt=…/hour=…`` layouts), or over one file given by path."""
    reader = spark.readStream.schema(schema)
    if not _is_dir(spark, source):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _new_rows(spark: SparkSession, rows: DataFrame, store: str, partition_col: str) -> DataFrame:
    """Rows whose key is not yet in ``store``, reading only touched partitions."""
    if not path_exists(spark, store):
        return rows
    touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
    if not touched:
        return rows
    # A store without files yet has no schema of its own.
    existing = (spark.read.schema(rows.schema).parquet(store).filter(F.col(partition_col).isin(touched))
                .select(partition_col, *KEYS))
    return rows.join(existing, [partition_col, *KEYS], "left_anti")


# --- continuous ingest -------------------------------------------------------


def ingest_batch(batch: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Parse one micro-batch and append its new accepted and rejected lines."""
    spark = batch.sparkSession
    parsed = clicks.parse_lines(batch.dropDuplicates(KEYS)).persist()
    try:
        day = landing_day(F.col("log_file")).alias("log_day")
        good = clicks.accepted(parsed).withColumn("log_day", day)
        bad = clicks.rejected(parsed).withColumn("log_day", day)
        (_new_rows(spark, good, events_path, "log_day").hint("rebalance", "log_day")
         .write.mode("append").partitionBy("log_day").parquet(events_path))
        (_new_rows(spark, bad, quarantine_path, "log_day")
         .write.mode("append").partitionBy("log_day").parquet(quarantine_path))
    finally:
        parsed.unpersist()


def start_click_ingest(spark: SparkSession, source: str, state_dir: str,
                       trigger: dict | None = None, text: bool = False):
    """Start the ingest stream from a folder (or file) of click log Parquet, or text files.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword, by default
    ``{"availableNow": True}``; a live feed would use
    ``{"processingTime": "1 second"}``.
    """
    events_path = os.path.join(state_dir, "events")
    quarantine_path = os.path.join(state_dir, "quarantine")
    stream = read_click_stream(spark, source, text)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: ingest_batch(click_lines(df), events_path, quarantine_path))
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def stream_click_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the whole click log into the event table and return that table."""
    state_dir = state_dir or scratch_path(spark, "click-ingest")
    source, text = click_source(spark, data_dir)
    query = start_click_ingest(spark, source, state_dir, text=text)
    query.awaitTermination()
    schema = clicks.accepted(clicks.parse_lines(spark.createDataFrame([], CLICK_LOG_SCHEMA))).schema
    return spark.read.schema(schema).parquet(os.path.join(state_dir, "events")).select(*clicks.EVENT_COLUMNS)


# --- incremental session profiles --------------------------------------------


class SessionStore:
    """Activity rows by day, and session pieces: what each user did in a segment on one day.

    A new line, late or not, can only change the pieces of its user's day. So a batch
    reads the days that it has lines of, works out the pieces of its own users there,
    and writes them under its label. Segments that cross midnight are put together,
    and all are numbered, when ``profiles()`` reads the newest pieces.
    """

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET):
        self.spark = spark
        self.events = os.path.join(root, "events")
        self.pieces = os.path.join(root, "pieces")
        self.rows_per_bucket = rows_per_bucket

    def profiles(self) -> DataFrame:
        return join_pieces(self.all_pieces())

    def all_pieces(self) -> DataFrame:
        """The pieces of every batch, with its label in ``version``."""
        if not path_exists(self.spark, self.pieces):
            return self.spark.createDataFrame([], PIECE_SCHEMA)
        return self.spark.read.schema(PIECE_SCHEMA).parquet(self.pieces)

    def apply(self, lines: DataFrame, label: str) -> None:
        """Add one batch of raw click lines. Labels grow; a batch that is run again replaces its rows and pieces."""
        activity = routing.clean_click_events(clicks.accepted(clicks.parse_lines(lines)))
        batch = activity.withColumns({"day": _day(F.col("ts")), "version": F.lit(label)})
        # A line that comes again is stored again, and dropped when its day is sessionized.
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "version").parquet(self.events))
        days = [os.path.dirname(folder) for folder in
                matching_paths(self.spark, os.path.join(self.events, "day=*", f"version={label}"))]
        if not days:
            return
        stored = self.spark.read.schema(batch.schema).option("basePath", self.events).parquet(*days)
        # Users of every line in the batch, stored before or not, so a batch that
        # is run again after a failure works out the same pieces.
        touched = materialize(stored.filter(F.col("version") == label).select("user", "day").distinct())
        session_pieces(only_of(stored, touched), self.rows_per_bucket).write.mode("overwrite").parquet(
            os.path.join(self.pieces, f"version={label}"))


def only_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` that match one of ``keys``, which are broadcast if their checked size allows."""
    small = keys.count() <= sessions.MAX_BROADCAST_ROWS
    return rows.join(F.broadcast(keys) if small else keys, keys.columns, "left_semi")


def _day(ts: F.Column) -> F.Column:
    """Whole days since 1970."""
    return F.floor(ts / 86_400).cast("int")


PIECE_LISTS = [*sessions.LIST_KINDS, "actions"]
_MAPS = {"played": "string", "rated": "string", "reviewed": "struct<rating:string,length:string>"}
PIECE_SCHEMA = ", ".join([
    "user string, day int, piece bigint, opens boolean, last_active bigint, session string, start bigint, kid boolean",
    *[f"{name} array<string>" for name in PIECE_LISTS], *[f"{name} map<string,{kind}>" for name, kind in _MAPS.items()],
    "version string"])


def session_pieces(activity: DataFrame, rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Profiles of activity rows per user, ``day`` and ``piece``, as if each day stood alone.

    ``opens`` tells that a piece starts a segment whatever came before, ``last_active``
    is the time of its last row that doesn't close the segment.
    """
    # A user's day is sessionized like a user.
    by_day = activity.withColumn("user", F.concat(F.col("day").cast("string"), F.lit(" "), F.col("user")))
    return sessions.session_profiles(sessions.assign_segments(by_day, rows_per_bucket), edges=True).select(
        F.expr("substring(user, instr(user, ' ') + 1)").alias("user"), F.substring_index("user", " ", 1).cast("int").alias("day"),
        F.col("segment").alias("piece"), "opens", "last_active", "session", "start", "kid", *PIECE_LISTS, *_MAPS)


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Session profiles from the newest pieces of each user's days.

    A piece goes on with the segment before it if it has the same session id and
    doesn't open one. Everything happens within one shuffle by user.
    """
    newest = F.max("version").over(Window.partitionBy("user", "day"))
    pieces = pieces.repartition("user").withColumn("_newest", newest).filter(F.col("version") == F.col("_newest"))
    in_time = Window.partitionBy("user").orderBy("day", "piece")
    starts = F.col("opens") | F.coalesce(F.lag("session").over(in_time) != F.col("session"), F.lit(True))
    numbered = pieces.withColumn("_starts", starts.cast("bigint")).withColumn(
        "segment", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    fields = ["day", "piece", "session", "start", "last_active", "kid", *PIECE_LISTS]
    # Maps can't be compared, so they are sorted in with their piece as entries.
    entries = [F.map_entries(name).alias(name) for name in _MAPS]
    joined = numbered.groupBy("user", "segment").agg(F.sort_array(F.collect_list(F.struct(*fields, *entries))).alias("_parts"))
    parts = F.col("_parts")

    def last_values(name: str) -> F.Column:
        """The parts' entries as one map, in which later parts win."""
        def add(known, part):
            kept = F.filter(known, lambda old: ~F.exists(part[name], lambda new: new["key"] == old["key"]))
            return F.concat(kept, part[name])

        rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
        return F.map_from_entries(F.aggregate(rest, parts[0][name], add)).alias(name)

    return joined.select(
        "user", "segment", parts[0]["session"].alias("session"), parts[0]["start"].alias("start"),
        F.coalesce(F.array_max(parts["last_active"]), parts[0]["start"]).alias("end"),
        F.element_at(F.concat(F.array(F.lit(None).cast("boolean")), F.array_compact(parts["kid"])), -1).alias("kid"),
        *[F.flatten(parts[name]).alias(name) for name in PIECE_LISTS], *map(last_values, _MAPS)).select(*sessions.PROFILE_COLUMNS)


def days_of_arrival(spark: SparkSession, data_dir: str) -> Iterator[tuple[date, DataFrame]]:
    """The click log by UTC date of arrival, in order.

    The log is dealt out by date once. So no day goes through the lines of others, and
    each day's lines are spread over many files, whatever the order of the log.
    """
    log = table(spark, data_dir, "click_log")
    folder = scratch_path(spark, "arrivals")
    (log.withColumn("arrived", F.to_date("received_at")).repartition(*KEYS)
     .write.partitionBy("arrived").parquet(folder))
    for path in sorted(matching_paths(spark, os.path.join(folder, "arrived=*"))):
        yield date.fromisoformat(path.rpartition("=")[2]), spark.read.schema(log.schema).parquet(path)


def upsert_session_profiles(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Apply the click log day by day (UTC date of arrival) to a persistent
    profile table and return the table after the last day."""
    store = SessionStore(spark, state_dir or scratch_path(spark, "session-upsert"),
                         rows_per_bucket=rows_per_bucket)
    for day, lines in days_of_arrival(spark, data_dir):
        store.apply(lines, label=day.isoformat())
    return store.profiles()


def start_session_summary(spark: SparkSession, source: str, state_dir: str,
                          trigger: dict | None = None, text: bool = False):
    """Start a stream that keeps the session summary current."""
    store = SessionStore(spark, os.path.join(state_dir, "store"))
    stream = read_click_stream(spark, source, text)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: store.apply(click_lines(df), label=f"{batch_id:012d}"))
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start(), store


def stream_session_summary(spark: SparkSession, data_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Stream the click log and return the current summary line per segment."""
    state_dir = state_dir or scratch_path(spark, "session-summary")
    source, text = click_source(spark, data_dir)
    query, store = start_session_summary(spark, source, state_dir, text=text)
    query.awaitTermination()
    return summary_lines(store.profiles())
