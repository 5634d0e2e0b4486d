"""Sentiment lexicon job: scored terms → four polarity buckets plus hand-picked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import table
from kestrel.sources import small_tables as src

BUCKETS = ["very_negative", "negative", "positive", "very_positive"]

# Hand-picked film-review terms added to their buckets, as the lexicon job defines them.
EXTRA_TERMS = {
    "negative": [
        "bland", "bloody", "boring", "brutal", "confused", "disappointing", "disgusting",
        "distasteful", "dreadful", "flawed", "juvenile", "moronic", "ordinary", "outdated",
        "predictable", "second-rate", "senseless", "silly", "static", "stupid", "third-rate",
        "tired", "trite", "uneven", "uninteresting",
    ],
    "positive": [
        "absorbing", "charismatic", "charming", "clever", "comical", "enjoyable", "first-rate",
        "imaginative", "insightful", "intriguing", "pleasant", "powerful", "sensitive",
        "surprising", "thought-provoking", "unpretentious",
    ],
    "very_positive": ["dazzling", "fascinating", "legendary", "riveting", "uproarious"],
}


def bucket_of(score) -> F.Column:
    """Polarity bucket of an exact score; 0 and scores beyond ±5 get none."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isin(-5, -4), F.lit("very_negative"))
            .when(s.isin(-3, -2, -1), F.lit("negative"))
            .when(s.isin(1, 2, 3), F.lit("positive"))
            .when(s.isin(4, 5), F.lit("very_positive")))


def parse_lexicon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tab-separated terms with integer scores, terms kept exactly as written."""
    return src.parse_lexicon_lines(table(spark, data_dir, "lexicon_lines"))


def lexicon_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.lexicon_rejects(table(spark, data_dir, "lexicon_lines"))


def extra_terms(spark: SparkSession) -> DataFrame:
    rows = [(bucket, term) for bucket, terms in EXTRA_TERMS.items() for term in terms]
    return spark.createDataFrame(rows, "bucket string, term string")


def buckets(terms: DataFrame, extras: DataFrame) -> DataFrame:
    """One row per distinct (bucket, term) with where it came from."""
    from_lexicon = (terms.select(bucket_of("score").alias("bucket"), "term")
                    .filter(F.col("bucket").isNotNull())
                    .select("bucket", "term", F.lit(True).alias("_lex"), F.lit(False).alias("_extra")))
    added = extras.select("bucket", "term", F.lit(False).alias("_lex"), F.lit(True).alias("_extra"))
    return (from_lexicon.unionByName(added).groupBy("bucket", "term")
            .agg(F.max("_lex").alias("from_lexicon"), F.max("_extra").alias("extra")))


def sentiment_lexicon_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four polarity buckets with the hand-picked terms added."""
    return buckets(parse_lexicon_lines(spark, data_dir), extra_terms(spark))


def lexicon_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket: lexicon terms, extra terms, terms in both, and all terms."""
    rows = sentiment_lexicon_buckets(spark, data_dir)
    sizes = rows.groupBy("bucket").agg(
        F.count_if("from_lexicon").alias("lexicon_terms"),
        F.count_if("extra").alias("extra_terms"),
        F.count_if(F.col("from_lexicon") & F.col("extra")).alias("already_present"),
        F.count(F.lit(1)).alias("terms"))
    all_buckets = spark.createDataFrame([(b,) for b in BUCKETS], "bucket string")
    return all_buckets.join(sizes, "bucket", "left").select(
        "bucket", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                    for c in ["lexicon_terms", "extra_terms", "already_present", "terms"]])


def lexicon_overlap_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms sitting in two or more buckets."""
    rows = sentiment_lexicon_buckets(spark, data_dir)
    return (rows.groupBy("term").agg(F.array_sort(F.collect_list("bucket")).alias("buckets"))
            .withColumn("bucket_count", F.size("buckets"))
            .filter(F.col("bucket_count") >= 2))


def lexicon_score_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms listed with more than one distinct score."""
    terms = parse_lexicon_lines(spark, data_dir)
    return (terms.groupBy("term")
            .agg(F.array_sort(F.collect_set("score")).alias("scores"),
                 F.count(F.lit(1)).alias("lines"))
            .filter(F.size("scores") >= 2))
