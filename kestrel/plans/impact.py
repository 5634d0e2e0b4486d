"""How many viewers each burst of errors in the live feed could reach.

Incidents don't overlap, so those that a session segment meets follow each other: the
segment adds one from the first of them to the last. Counts are running totals of such
beginnings and ends, and no pair of an incident and a segment is ever formed, however
many viewers are on the site. For users, stretches of incidents that their segments
share are counted once.

Times are whole seconds. What is put in one order is at most one row per hour or per
incident, so it grows with the time that the feed covers and not with its traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.clickstream import build_session_profiles
from kestrel.session import materialize
from kestrel.streaming.live_log import stream_error_incidents


def marks_until(times: DataFrame, marks: DataFrame) -> DataFrame:
    """``at, marks``: how many rows of ``marks`` (at) are not later than each distinct time ``at``."""
    counts = (times.select("at", F.lit(0).alias("mark")).unionByName(marks.select("at", F.lit(1).alias("mark")))
              .groupBy("at").agg(F.sum("mark").alias("mark")).withColumn("hour", F.floor(F.col("at") / 3600)))
    hours = counts.groupBy("hour").agg(F.sum("mark").alias("all"))
    earlier = F.sum("all").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("hour", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    within = F.sum("mark").over(Window.partitionBy("hour").orderBy("at"))
    return counts.withColumn("within", within).join(hours, "hour").select(
        "at", (F.col("earlier") + F.col("within")).alias("marks"))


def _totals(stretches: DataFrame, first: Column, last: Column, weight: Column, name: str) -> DataFrame:
    """``number, name``: what changes at each incident when stretches first … last add ``weight``."""
    return stretches.select(F.inline(F.array(
        F.struct(first.alias("number"), weight.alias("change")),
        F.struct((last + 1).alias("number"), (-weight).alias("change"))))).groupBy("number").agg(
            F.sum("change").alias(name))


def viewers_hit(incidents: DataFrame, segments: DataFrame) -> DataFrame:
    """``incidents`` with the ``segments`` and distinct ``users`` on the site while they lasted.

    ``incidents`` (started_at, ended_at, error_lines) don't overlap; ``segments`` has
    user, start and end in epoch seconds. Touching is enough.
    """
    incidents = materialize(incidents.withColumn("number", F.row_number().over(Window.orderBy("started_at")).cast("bigint")))
    segments = materialize(segments.groupBy("user", "start", "end").agg(F.count(F.lit(1)).alias("segments")))
    # The first incident met is the one after all that ended before the segment's start.
    ended = marks_until(segments.select(F.col("start").alias("at")),
                        incidents.select((F.unix_seconds("ended_at") + 1).alias("at")))
    started = marks_until(segments.select(F.col("end").alias("at")),
                          incidents.select(F.unix_seconds("started_at").alias("at")))
    met = (segments.join(ended.select(F.col("at").alias("start"), (F.col("marks") + 1).alias("first")), "start")
           .join(started.select(F.col("at").alias("end"), F.col("marks").alias("last")), "end")
           .filter(F.col("first") <= F.col("last")))
    stretches = materialize(met.groupBy("user", "first", "last").agg(F.sum("segments").alias("segments")))
    of_segments = _totals(stretches, F.col("first"), F.col("last"), F.col("segments"), "segments")
    # Of a user's stretches only what lies behind all earlier ones is new.
    reached = F.max("last").over(Window.partitionBy("user").orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    new = (stretches.groupBy("user", "first").agg(F.max("last").alias("last"))
           .withColumn("first", F.greatest("first", F.coalesce(reached + 1, F.lit(0))))
           .filter(F.col("first") <= F.col("last")))
    of_users = _totals(new, F.col("first"), F.col("last"), F.lit(1), "users")
    so_far = Window.orderBy("number")
    return incidents.join(of_segments, "number", "left").join(of_users, "number", "left").select(
        "started_at", "ended_at", "error_lines",
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("segments", "users")])


def incident_impact(spark: SparkSession, data_dir: str, gap: int = 10) -> DataFrame:
    """To tell harmful incidents from harmless ones: who was on the site during each."""
    segments = build_session_profiles(spark, data_dir).select("user", "start", "end")
    return viewers_hit(stream_error_incidents(spark, data_dir, gap), segments)
