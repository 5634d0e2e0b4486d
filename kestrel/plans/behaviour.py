"""Kinds of visit: session segments grouped by what viewers did in them.

A segment's point is the logarithm of one plus each count, so that a visit of a
hundred searches is not worlds apart from one of fifty. Very many segments have the
same counts, so k-means works on distinct points weighted by how many segments have them.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.clickstream import build_session_profiles
from kestrel.session import materialize

COUNTED_LISTS = ["hover", "browsed", "queued", "searched", "actions"]
COUNTED_MAPS = ["played", "rated", "reviewed"]
COUNTS = [*COUNTED_LISTS, *COUNTED_MAPS]
#: Fits from different starting points, of which the closest grouping is taken.
STARTS = 5
#: Fits after which to give up if none has found as many groups as asked for.
MOST_STARTS = 100


def segment_behaviour(profiles: DataFrame) -> DataFrame:
    """``user, segment`` and how often each thing was done, from session profiles."""
    return profiles.select("user", "segment", *[
        F.coalesce(F.size(F.col(name)), F.lit(0)).cast("bigint").alias(name) for name in COUNTS])


def group_points(points: DataFrame, groups: int) -> DataFrame:
    """Add ``group_id`` (from 1) to distinct rows of ``point`` (array) and ``weight``.

    There are ``groups`` groups, none empty, or one per point if there are fewer points.
    """
    few = points.limit(groups + 1).collect()
    if len(few) <= groups:
        number = F.array_position(F.array(*[
            F.array(*[F.lit(x) for x in row["point"]]) for row in few]), F.col("point")) if few else F.lit(1)
        return points.withColumn("group_id", number.cast("int"))
    vectors = points.withColumn("vector", array_to_vector("point"))
    best, tried = None, 0
    while tried < STARTS or (best is None and tried < MOST_STARTS):
        tried += 1
        model = KMeans(k=groups, seed=tried, maxIter=100, tol=0.0, initSteps=5, featuresCol="vector",
                       weightCol="weight", predictionCol="found").fit(vectors)
        full = len(model.clusterCenters()) == groups and min(model.summary.clusterSizes) > 0
        if full and (best is None or model.summary.trainingCost < best.summary.trainingCost):
            best = model
    if best is None:
        raise ValueError(f"no grouping into {groups} groups found in {tried} attempts")
    return best.transform(vectors).select(*points.columns, (F.col("found") + 1).alias("group_id"))


def behaviour_groups(profiles: DataFrame, groups: int = 5) -> DataFrame:
    """Each segment's counts, its group, and the distance from the mean of that group."""
    counts = materialize(segment_behaviour(profiles))
    point = F.array(*[F.log1p(F.col(name)) for name in COUNTS])
    points = materialize(counts.groupBy(*COUNTS).agg(F.count(F.lit(1)).cast("double").alias("weight"))
                         .withColumn("point", point))
    grouped = materialize(group_points(points, groups))
    centres = grouped.groupBy("group_id").agg(F.array(*[
        F.sum(F.col("point")[i] * F.col("weight")) / F.sum("weight") for i in range(len(COUNTS))]).alias("centre"))
    squares = F.zip_with("point", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    # One row per group, so at most ``groups`` rows are broadcast.
    placed = grouped.join(F.broadcast(centres), "group_id").select(*COUNTS, "group_id", distance.alias("distance"))
    return counts.join(placed, COUNTS).select("user", "segment", *COUNTS, "group_id", "distance")


def session_behaviour_groups(spark: SparkSession, data_dir: str, groups: int = 5) -> DataFrame:
    """Session segments of the click log in ``groups`` kinds of visit."""
    return behaviour_groups(build_session_profiles(spark, data_dir), groups)
