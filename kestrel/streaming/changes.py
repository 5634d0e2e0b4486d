"""Daily changes of the session summary, for systems that follow it without reloading it.

Session state is kept from day to day in a ``SessionStore``. A day's run parses and
sessionizes only that day's lines and the stored rows they touch. What changed is found
by comparing the day's users' summary lines with those published last. Each day's changes are
one folder, written whole: a run that was stopped goes on with the first day not
finished, and publishes nothing twice.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import sessions
from kestrel.plans.clickstream import summary_lines
from kestrel.session import materialize, path_exists, scratch_path
from kestrel.streaming.clicks import PIECE_LISTS, SessionStore, days_of_arrival, join_pieces, only_of

CHANGE_SCHEMA = "user string, segment bigint, change string, old_line string, new_line string, day date"


class ChangeFeed:
    """Changes by day below ``root``, with the session state they come from."""

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = sessions.DEFAULT_ROWS_PER_BUCKET):
        self.spark = spark
        self.store = SessionStore(spark, os.path.join(root, "store"), rows_per_bucket)
        self.folder = os.path.join(root, "changes")

    def published(self, day: datetime.date) -> bool:
        return path_exists(self.spark, os.path.join(self.folder, f"day={day}", "_SUCCESS"))

    def publish(self, lines: DataFrame, day: datetime.date) -> None:
        """Add the click lines received on ``day`` and write what they change.

        Days come in order. One that is published already is left as it is.
        """
        if self.published(day):
            return
        self.store.apply(lines, day.isoformat())
        self._changes(day.isoformat()).write.mode("overwrite").parquet(os.path.join(self.folder, f"day={day}"))

    def _changes(self, label: str) -> DataFrame:
        # Summary lines name consumed titles only, so the lists aren't even read.
        pieces = self.store.all_pieces().withColumns(
            {name: F.array().cast("array<string>") for name in PIECE_LISTS}).filter(F.col("version") <= label)
        users = materialize(self.store.all_pieces().filter(F.col("version") == label).select("user").distinct())
        new = summary_lines(join_pieces(only_of(pieces, users)))
        # What followers know is what was published last.
        old = (only_of(self.changes().filter(F.col("day") < F.lit(label).cast("date")), users)
               .groupBy("user", "segment").agg(F.max_by("new_line", "day").alias("old_line")))
        both = new.withColumnRenamed("line", "new_line").join(old, ["user", "segment"], "left")
        change = F.when(F.col("old_line").isNull(), "added").otherwise("changed")
        return both.filter(~F.col("old_line").eqNullSafe(F.col("new_line"))).select(
            "user", "segment", change.alias("change"), "old_line", "new_line")

    def changes(self) -> DataFrame:
        """All changes published so far."""
        if not path_exists(self.spark, self.folder):
            rows = self.spark.createDataFrame([], CHANGE_SCHEMA)
        else:
            rows = self.spark.read.schema(CHANGE_SCHEMA).parquet(self.folder)
        return rows.select("day", "user", "segment", "change", "old_line", "new_line")


def session_change_feed(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """New and changed summary lines per day of arrival, over the whole click log."""
    feed = ChangeFeed(spark, state_dir or scratch_path(spark, "session-changes"))
    for day, lines in days_of_arrival(spark, data_dir):
        feed.publish(lines, day)
    return feed.changes()
