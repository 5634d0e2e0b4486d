"""Mixing sources to target weights with hash-threshold histograms.

Every document draws a fixed number from a hash. Per source, a histogram of
sizes by the draw's leading bits shows below which draw the documents add up to
the source's budget; only the bucket at that boundary is looked at again, by the
next bits. The threshold then selects documents by comparing two numbers, so no
documents are sorted. What it leaves of the budget, since the document at the boundary
is too large, goes to documents further on: to those that are small enough, by a
threshold of their own, and to one whose size comes nearest to the rest, or to such a
document alone where that comes nearer.

A source with a target above its size takes all its documents once or more and
the rest by threshold; no document is taken more than ``MAX_REPEATS`` times.
Null texts have size 0. A null source is a source of its own, last in order.
Documents of equal id and text draw the same number and are taken together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, fresh, saved
from kestrel.session import table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Bits of the draw that one histogram looks at, and histograms in turn.
BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size and target, the sum of targets being that of sizes.

    Sources in order of their names share the total by the repeating ``weights``.
    No target exceeds ``max_repeats`` sizes; the others share what is left over.
    """
    all_rows = Window.partitionBy(F.lit(0))
    named = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), (F.row_number().over(named) - 1) % len(weights)))
    # With sources by rising limit per weight, those before some place are at their
    # limit and the rest get one common amount per weight. That place is the first
    # whose amount fits, and the amounts fall from there on.
    limit = F.lit(max_repeats) * F.col("source_size")
    rising = all_rows.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(all_rows) - (F.sum(limit).over(rising) - limit)
    weight_left = F.sum("weight").over(all_rows) - (F.sum("weight").over(rising) - F.col("weight"))
    shares = sources.withColumn("share", left / weight_left)
    fits = F.when(F.col("share") <= limit / F.col("weight"), F.col("share"))
    return shares.withColumn("share", F.max(fits).over(all_rows)).select(
        "source", "source_size",
        F.coalesce(F.least(limit, F.col("share") * F.col("weight")), limit).cast("double").alias("target"))


def _with_threshold(sizes: DataFrame, budgets: DataFrame, label: str) -> DataFrame:
    """``budgets`` with the threshold below which the draws of ``sizes`` add up to ``left``, and what is left then.

    ``budgets`` has one row per source. A source whose documents all fit gets a
    threshold above every draw, one without words gets 0.
    """
    state = budgets.withColumn("threshold", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        drop = BITS * (LEVELS - level)
        of = state.select(F.col("source").alias("of"), F.col("threshold").alias("at"))
        inside = sizes if level == 1 else sizes.join(
            of, sizes.source.eqNullSafe(of.of) & (F.shiftright("draw", drop + BITS) == F.col("at")))
        histogram = inside.groupBy("source", F.shiftright("draw", drop).alias("bucket")).agg(
            F.sum("size").alias("bucket_size")).withColumnRenamed("source", "of")
        up_to = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
        first = F.when(F.col("up_to") > F.col("left"), F.struct(
            "bucket", (F.col("up_to") - F.col("bucket_size")).alias("before")))
        found = (state.join(histogram, F.col("source").eqNullSafe(F.col("of")), "left")
                 .withColumn("up_to", up_to).groupBy(*state.columns)
                 .agg(F.min(first).alias("edge"), F.coalesce(F.sum("bucket_size"), F.lit(0)).alias("all")))
        # Without a boundary everything fits, which the first histogram finds out.
        past = F.when(F.col("all") > 0, 1 << BITS).otherwise(0) if level == 1 else F.shiftleft("threshold", BITS)
        state = saved(found.select(
            *budgets.drop("left").columns, F.coalesce("edge.bucket", past).cast("long").alias("threshold"),
            (F.col("left") - F.coalesce("edge.before", "all")).alias("left")), f"{label}-{level}")
    return state


#: Whether a document is taken once more than its whole source, but for the filler.
TAKEN = "draw < first_threshold OR (size <= fits AND draw < threshold)"


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source (of): whole copies of all documents, and the numbers that ``TAKEN`` compares with."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = saved(targets.withColumn("copies", whole).withColumn(
        "left", F.col("target") - F.col("copies") * F.col("source_size")), "mix-targets")
    first = _with_threshold(sizes, budgets, "mix-first").withColumnRenamed("threshold", "first_threshold").withColumn(
        "fits", F.col("left"))
    of = first.select(F.col("source").alias("of"), "first_threshold", "fits")
    small = sizes.join(of, F.col("source").eqNullSafe(F.col("of")) & (F.col("draw") >= F.col("first_threshold"))
                       & (F.col("size") <= F.col("fits"))).select(*sizes.columns)
    return _with_threshold(small, first, "mix-second").withColumnRenamed("source", "of")


def _nearest(sizes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per source: what comes nearest to its budget, as the draw of a filler (null: none) and the second threshold."""
    def option(miss, draw, threshold):
        return F.struct(F.abs(miss).cast("double").alias("miss"), draw.cast("long").alias("filler"),
                        threshold.cast("long").alias("second"))

    # Rows of equal id and text share a draw and come together.
    groups = sizes.groupBy("source", "draw", "size").agg(F.sum("size").alias("words"))
    beyond = groups.join(thresholds, F.col("source").eqNullSafe(F.col("of"))).where("draw >= first_threshold")
    best = beyond.groupBy("source").agg(F.array_min(F.array(
        F.min(option(F.col("left"), F.lit(None), F.col("threshold"))),
        F.min(F.when(F.expr(f"NOT ({TAKEN})"), option(F.col("words") - F.col("left"), F.col("draw"), F.col("threshold")))),
        F.min(option(F.col("words") - F.col("fits"), F.col("draw"), F.lit(0))))).alias("best"))
    return best.select("source", "best.filler", "best.second")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, text_key, source, size, source_size, target, copies) for every row of ``docs``."""
    sizes = saved(docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text_key"), 64 - BITS * LEVELS)), "mix-sizes")
    thresholds = _thresholds(sizes, source_targets(sizes, weights, max_repeats))
    chosen = saved(thresholds.join(_nearest(sizes, thresholds), F.col("source").eqNullSafe(F.col("of")), "left")
                   .withColumn("threshold", F.coalesce("second", "threshold")).drop("source", "second"), "mix-chosen")
    extra = F.expr(f"int({TAKEN} OR coalesce(draw = filler, false))")
    return sizes.join(chosen, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "text_key", "source", "size", "source_size", "target",
        F.least(F.col("copies") + extra, F.lit(max_repeats)).cast("int").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they are."""
    copies = mix_sources(docs).where(F.col("copies") > 0).groupBy("doc_id", "text_key").agg(
        F.max("copies").alias("copies"))
    names = {c: fresh(docs, f"{c}_of_mix") for c in copies.columns}
    copies = copies.withColumnsRenamed(names)
    joined = docs.join(copies, docs["doc_id"].eqNullSafe(F.col(names["doc_id"]))
                       & (F.xxhash64("text") == F.col(names["text_key"])))
    again = F.explode(F.array_repeat(F.lit(0), F.col(names["copies"])))
    return joined.withColumn(fresh(joined, "again"), again).select(*[F.col(f"`{c}`") for c in docs.columns])
