"""Jobs on who consumed which titles: similar titles, recommendations, and labels inferred from titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.summary import consumed_items
from kestrel.plans.clickstream import build_session_profiles
from kestrel.session import materialize

#: Titles of a user that are paired one by one; those of busier users are compared by circles.
BLOCK_TITLES = 1000
#: Rows per title that may be broadcast, 50 to 500 bytes each.
MAX_BROADCAST_TITLES = 500_000


def segment_titles(profiles: DataFrame) -> DataFrame:
    """``user, segment, kid, items``: the distinct titles each segment played, rated or reviewed."""
    return profiles.select("user", "segment", "kid", F.array_distinct(
        consumed_items(F.col("played"), F.col("rated"), F.col("reviewed"))).alias("items"))


# --- similar titles -----------------------------------------------------------


def _candidates(rows: DataFrame, titles: DataFrame, shared: DataFrame, k: int) -> DataFrame:
    """``a, b, common_users`` of the pairs that can be among the ``k`` most similar, by ordinary users alone.

    ``rows`` (user, item) are those of ordinary users, all of whose pairs count. Of the
    titles that share equally many busy users with a title, those with the fewest users
    are the most similar, unless ordinary users add to them: the first ``k`` others do.
    """
    other = rows.select("user", F.col("item").alias("_other"))
    pairs = rows.join(other, "user").filter(F.col("item") < F.col("_other")).select(
        F.col("item").alias("a"), F.col("_other").alias("b"), F.lit(1).alias("n"))

    def first(found: DataFrame, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("users", "item"))
        return found.withColumn("_rank", rank).filter(F.col("_rank") <= k + 1).drop("_rank")

    circled = titles.filter(F.col("circle").isNotNull())
    best = first(circled, "circle").withColumnRenamed("circle", "b_circle")
    best = first(shared.join(best, "b_circle"), "a_circle", "shared").select(
        F.col("a_circle").alias("circle"), F.col("item").alias("_other"))
    met = circled.join(best, "circle").filter(F.col("item") != F.col("_other")).select(
        F.least("item", "_other").alias("a"), F.greatest("item", "_other").alias("b"), F.lit(0).alias("n"))
    return pairs.unionByName(met).groupBy("a", "b").agg(F.sum("n").alias("common_users"))


def most_similar(consumed: DataFrame, k: int = 10, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """The ``k`` titles whose users overlap most with each title's, from distinct (user, item) rows.

    The pairs of a busy user's titles would grow with the square of their number, so
    they are never formed. Titles with the same busy users make a circle, and how many
    busy users two titles share is worked out once for their circles.
    """
    busy = materialize(consumed.filter(F.col("user").isNotNull()).groupBy("user").agg(F.count(F.lit(1)).alias("_titles"))
                       .filter(F.col("_titles") > block_titles).select("user", F.col("user").alias("_busy")))
    titles = materialize(consumed.join(busy, "user", "left").groupBy("item").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("_busy")).alias("fans")))
    circles = materialize(titles.filter(F.size("fans") > 0).select("fans").distinct()
                          .withColumn("circle", F.monotonically_increasing_id()))
    titles = materialize(titles.join(circles, "fans", "left").select("item", "users", "circle"))
    fans = circles.select("circle", F.explode("fans").alias("fan"))
    shared = materialize(fans.withColumnRenamed("circle", "a_circle").join(
        fans.withColumnRenamed("circle", "b_circle"), "fan").groupBy("a_circle", "b_circle").agg(
            F.count(F.lit(1)).alias("shared")))
    pairs = _candidates(consumed.join(busy, "user", "left_anti"), titles, shared, k)
    for side in ("a", "b"):
        pairs = pairs.join(titles.select(*[F.col(c).alias(name) for c, name in (
            ("item", side), ("users", f"{side}_users"), ("circle", f"{side}_circle"))]), side)
    pairs = pairs.join(shared, ["a_circle", "b_circle"], "left").withColumn(
        "common_users", F.col("common_users") + F.coalesce("shared", F.lit(0)))
    either = F.col("a_users") + F.col("b_users") - F.col("common_users")
    both_ways = pairs.select((F.col("common_users") / either).alias("similarity"), "common_users", F.inline(F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("similar_item")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("similar_item")))))
    # Tasks keep the first k of each title before the shuffle.
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("similarity").desc(), "similar_item"))
    return both_ways.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "item", "rank", "similar_item", "common_users", "similarity")


def consumed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``user, item`` over all sessions."""
    profiles = build_session_profiles(spark, data_dir)
    return materialize(segment_titles(profiles).select("user", F.explode("items").alias("item")).distinct())


def similar_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For 'viewers also watched': the titles that share most of each title's users."""
    return most_similar(consumed_titles(spark, data_dir), k)


# --- recommendations ------------------------------------------------------------


def recommend(consumed: DataFrame, similar: DataFrame, n: int = 10) -> DataFrame:
    """Per user, the ``n`` unseen titles that are most like the user's own.

    ``consumed`` has distinct (user, item) rows, ``similar`` the result of
    ``most_similar``. A title's similar ones travel as one list, so a popular title
    adds one row per user to the join. A title's score is its summed similarity to the
    user's titles.
    """
    lists = materialize(similar.groupBy("item").agg(
        F.collect_list(F.struct(F.col("similar_item").alias("item"), "similarity")).alias("like")))
    candidates = _with_titles(consumed, lists).select("user", F.inline("like"))
    scored = candidates.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("sources"), F.round(F.sum("similarity"), 9).alias("score"))
    unseen = scored.join(consumed, ["user", "item"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.col("score").desc(), "item"))
    return unseen.withColumn("rank", rank).filter(F.col("rank") <= n).select("user", "rank", "item", "sources", "score")


def recommend_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For the home page: what every user may like next."""
    consumed = consumed_titles(spark, data_dir)
    return recommend(consumed, most_similar(consumed), n)


# --- inferred labels ------------------------------------------------------------


def _with_titles(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """``rows`` joined with one row per title, which is broadcast if its checked size allows."""
    return rows.join(F.broadcast(titles) if titles.count() <= MAX_BROADCAST_TITLES else titles, "item")


def infer_labels(segments: DataFrame, rounds: int = 10) -> DataFrame:
    """Whether a child watched, for the rows of ``segments`` (user, segment, kid, items) without a label.

    Labelled segments score 1 or 0. In each round titles take the mean score of their
    segments, then unlabelled segments that of their titles. Unlabelled segments with
    the same titles always score alike, so each set of titles is worked out once.
    """
    segments = materialize(segments.withColumn("titles", F.array_sort("items")).drop("items"))
    share = segments.agg(F.avg(F.col("kid").cast("double"))).first()[0]
    start = 0.5 if share is None else share
    open_ = segments.filter(F.col("kid").isNull())
    sets = materialize(open_.filter(F.size("titles") > 0).groupBy("titles").agg(F.count(F.lit(1)).alias("segments"))
                       .withColumn("set", F.monotonically_increasing_id()))
    members = materialize(sets.select("set", "segments", F.explode("titles").alias("item")))
    labelled = segments.filter(F.col("kid").isNotNull()).select(
        F.explode("titles").alias("item"), F.col("kid").cast("double").alias("fixed"), F.lit(1).alias("all"))
    # Per title: the labelled segments' scores, and how many segments of any kind have it.
    fixed = materialize(labelled.unionByName(members.select("item", F.lit(0.0).alias("fixed"), F.col("segments").alias("all")))
                        .groupBy("item").agg(F.sum("fixed").alias("fixed"), F.sum("all").alias("all")))
    scores = sets.select("set", F.lit(start).alias("score"))
    for _ in range(rounds):
        inferred = members.join(scores, "set").groupBy("item").agg(F.sum(F.col("segments") * F.col("score")).alias("inferred"))
        titles = materialize(fixed.join(inferred, "item", "left").select(
            "item", ((F.col("fixed") + F.coalesce("inferred", F.lit(0.0))) / F.col("all")).alias("title_score")))
        scores = materialize(_with_titles(members, titles).groupBy("set").agg(F.avg("title_score").alias("score")))
    known = sets.join(scores, "set").select("titles", "score")
    score = F.coalesce("score", F.lit(start))
    return open_.join(known, "titles", "left").select(
        "user", "segment", F.size("titles").cast("bigint").alias("titles"), score.alias("score"),
        F.when(F.abs(score - 0.5) > 1e-9, score > 0.5).alias("inferred_kid"))


def infer_missing_kid_labels(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Child or adult, for every session segment without a label, from the titles it shares with labelled ones."""
    return infer_labels(segment_titles(build_session_profiles(spark, data_dir)), rounds)
