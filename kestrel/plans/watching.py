"""How long titles were watched, and how users rate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import routing
from kestrel.plans.clickstream import clean_click_events, playback_with_order
from kestrel.session import materialize

# --- watch time -----------------------------------------------------------------

VIEWING = ["user", "session", "item"]
PLACE = ["ts", "received_at", "log_file", "line_no"]


def _watched(before, now):
    """Seconds watched between two events: what the position gained, at most the time that passed."""
    gained = F.least(now["position"] - before["position"], now["ts"] - before["ts"])
    return F.greatest(F.coalesce(gained, F.lit(0)), F.lit(0))


def watch_time(plays: DataFrame) -> DataFrame:
    """``item, viewers, watched_seconds`` from playback events with their place in the log.

    Neighbouring events are compared within each hour first, and then the last event
    of an hour with the first of the next one that has any. So the events of one busy
    viewing are spread over tasks by hour.
    """
    event = F.struct(*PLACE, "position")
    rows = plays.filter(F.col("item").isNotNull() & F.col("marker").rlike("^[0-9]{1,9}$")).select(
        *VIEWING, F.floor(F.col("ts") / 3600).alias("hour"), *PLACE, F.col("marker").cast("bigint").alias("position"))
    in_hour = Window.partitionBy(*VIEWING, "hour").orderBy(*PLACE)
    hours = (rows.withColumn("now", event).withColumn("before", F.lag("now").over(in_hour))
             .groupBy(*VIEWING, "hour").agg(F.sum(_watched(F.col("before"), F.col("now"))).alias("inside"),
                                            F.min("now").alias("first"), F.max("now").alias("last")))
    before = F.lag("last").over(Window.partitionBy(*VIEWING).orderBy("hour"))
    per_user = hours.withColumn("before", before).groupBy("item", "user").agg(
        F.sum(F.col("inside") + _watched(F.col("before"), F.col("first"))).alias("seconds"))
    return per_user.groupBy("item").agg(F.count_if(F.col("seconds") > 0).alias("viewers"),
                                        F.sum("seconds").alias("watched_seconds"))


def title_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """For viewing charts and licence fees: seconds really watched, skips and pauses left out."""
    return watch_time(playback_with_order(spark, data_dir))


# --- ratings ----------------------------------------------------------------------

#: Users or titles whose current numbers may be broadcast, about 50 bytes each.
MAX_BROADCAST_OFFSETS = 500_000


def last_ratings(activity: DataFrame) -> DataFrame:
    """``user, item, rating``: each user's last rating of each title, from activity records."""
    rated = activity.filter((F.col("kind") == "rated") & F.col("item").isNotNull()
                            & F.col("value").isin("1", "2", "3", "4", "5"))
    return rated.groupBy("user", "item").agg(
        F.max_by("value", F.struct(*routing.ORDER_COLUMNS)).cast("double").alias("rating"))


def adjusted_ratings(ratings: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-10) -> DataFrame:
    """``item, ratings, mean_rating, adjusted_rating`` from distinct (user, item, rating) rows.

    A rating is the overall mean plus an offset of its user and one of its title; the
    offsets minimise the squared errors plus ``shrinkage`` times the squared offsets.
    Given the titles' offsets those of the users follow, so only the titles' equations are
    solved, by conjugate gradients. Each step passes over the ratings once in each
    direction, and two numbers reach the driver. Steps end when the residual has shrunk
    by ``tolerance``, usually after 10 to 20.
    """
    mean = ratings.agg(F.avg("rating")).first()[0]
    users = ratings.groupBy("user").agg((F.count(F.lit(1)) + F.lit(shrinkage)).alias("user_weight"))
    rows = materialize(ratings.join(users, "user").withColumn("centred", F.col("rating") - F.lit(mean)))
    few_users = users.count() <= MAX_BROADCAST_OFFSETS

    def through_users(value: DataFrame, name: str) -> DataFrame:
        """Per title, the sum of its users' mean values, where ``value`` has ``user, user_weight, name``."""
        means = value.groupBy("user", "user_weight").agg(F.sum(name).alias("_sum")).select(
            "user", (F.col("_sum") / F.col("user_weight")).alias("_mean"))
        return rows.select("user", "item").join(F.broadcast(means) if few_users else means, "user").groupBy(
            "item").agg(F.sum("_mean").alias("_users"))

    titles = rows.groupBy("item").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
                                      F.sum("centred").alias("_own"))
    weight = F.col("ratings") + F.lit(shrinkage)
    state = materialize(titles.join(through_users(rows, "centred"), "item").select(
        "item", "ratings", "mean_rating", F.lit(0.0).alias("offset"), (F.col("_own") - F.col("_users")).alias("residual"),
        ((F.col("_own") - F.col("_users")) / weight).alias("step")))
    few_titles = state.count() <= MAX_BROADCAST_OFFSETS

    def left(residual) -> float:
        return state.agg(F.sum(residual * residual / weight)).first()[0] or 0.0

    first = now = left(F.col("residual"))
    while now > first * tolerance ** 2 and now > 1e-24:
        steps = state.select("item", "step")
        spread = through_users(rows.select("user", "user_weight", "item").join(
            F.broadcast(steps) if few_titles else steps, "item"), "step")
        state = materialize(state.join(spread, "item").withColumn(
            "change", weight * F.col("step") - F.col("_users")).drop("_users"))
        length = now / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        residual = F.col("residual") - F.lit(length) * F.col("change")
        before, now = now, left(residual)
        state = state.select(
            "item", "ratings", "mean_rating", (F.col("offset") + F.lit(length) * F.col("step")).alias("offset"),
            residual.alias("residual"), (residual / weight + F.lit(now / before) * F.col("step")).alias("step"))
    return state.select("item", "ratings", "mean_rating", (F.lit(mean) + F.col("offset")).alias("adjusted_rating"))


def adjusted_title_ratings(spark: SparkSession, data_dir: str, shrinkage: float = 5.0) -> DataFrame:
    """Every title's rating, corrected for strict and generous users; few ratings count less."""
    return adjusted_ratings(materialize(last_ratings(clean_click_events(spark, data_dir))), shrinkage)
