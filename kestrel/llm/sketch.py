"""Document fingerprints by a threshold-scaled sketch.

A sketch keeps every hash of five-word shingles in the lowest 1/``SCALE`` of all
hashes. Which hashes stay depends on the hash alone, so sketches of any two texts
can be compared or merged, however unequal their lengths, and the share of one
sketch in another estimates containment.

Words are split at ASCII white space. A text of one to four words is one shingle;
a text without words, or null, has none. Where neither text keeps a hash, their
likeness is 1 if all words are equal and else 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.ranges import bounds_up_to
from kestrel.llm.common import WORD, bind, saved
from kestrel.session import table

SHINGLE = 5
SCALE = 8
#: Documents that are put in order together.
BUCKET_ROWS = 2000
MAX_BUCKETS = 10_000


def sketch(text: Column, shingle: int = SHINGLE, scale: int = SCALE) -> Column:
    """struct(whole, hashes): a hash of all words, and the sorted hashes kept."""
    limit = -(1 << 63) + (1 << 64) // scale

    def of(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
        shingles = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]))
        kept = F.filter(shingles, lambda h: h < F.lit(limit))
        none = F.array().cast("array<bigint>")
        return F.struct(F.xxhash64(words).alias("whole"), F.when(F.size(words) == 0, none).otherwise(
            F.sort_array(F.array_distinct(kept))).alias("hashes"))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return bind(F.transform(words, lambda w: F.xxhash64(w)), of)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketches, 0 to 1."""
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    return bind(both, lambda n: F.when(
        F.size(a["hashes"]) + F.size(b["hashes"]) > 0,
        n / (F.size(a["hashes"]) + F.size(b["hashes"]) - n),
    ).otherwise((a["whole"] == b["whole"]).cast("double")))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first sketch's shingles that the second has, 0 to 1."""
    return F.when(F.size(a["hashes"]) > 0, F.size(F.array_intersect(a["hashes"], b["hashes"])) / F.size(
        a["hashes"])).otherwise((a["whole"] == b["whole"]).cast("double"))


def fingerprint(a: Column) -> Column:
    """A sketch as text: the hash of all words, then the kept hashes, in 16 hex digits each."""
    return F.concat(F.lpad(F.hex(a["whole"]), 16, "0"), F.array_join(F.transform(a["hashes"], F.hex), ""))


def with_next(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add next_text and next_sketch of the following row by doc_id; the first follows the last.

    ``docs`` has doc_id (integer), text and sketch. Rows of one id are in order of
    their texts' hashes, and null ids come first. Documents are cut into ranges of
    ids; each range also gets the first row of the range after it, so no task has
    to see more than one range.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("tie"))
    buckets = min(MAX_BUCKETS, -(-ids.count() // bucket_rows))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = ids.approxQuantile("doc_id", shares, 0.2 / buckets) if shares else []
    bounds = F.lit(sorted({int(c) for c in cuts})) if cuts else F.array().cast("array<bigint>")
    bucket = F.coalesce(bounds_up_to(F.col("doc_id"), bounds), F.lit(0))
    order = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))), "tie")
    heads = ids.groupBy(bucket.alias("bucket")).agg(F.min(order).alias("first"))
    around = Window.partitionBy(F.lit(0))
    heads = saved(heads.select("first", F.coalesce(
        F.lag("bucket").over(around.orderBy("bucket")), F.max("bucket").over(around)).alias("before")), "range-heads")
    rows = docs.withColumns({"tie": F.xxhash64("text"), "bucket": bucket, "borrowed": F.lit(False)})
    # Rows of equal id and text are alike, so one of them stands for all.
    borrowed = rows.join(heads, order == F.col("first")).withColumns(
        {"bucket": F.col("before"), "borrowed": F.lit(True)}).select(rows.columns).dropDuplicates(["bucket"])
    by = Window.partitionBy("bucket").orderBy("borrowed", F.col("doc_id").asc_nulls_first(), "tie")
    return rows.union(borrowed).withColumns({
        "next_text": F.lead("text").over(by), "next_sketch": F.lead("sketch").over(by),
    }).where(~F.col("borrowed")).drop("tie", "bucket", "borrowed")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last half of the text by the beginning of the next
    document. The fingerprints are compared with each other and with the next one's.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", sketch(F.col("text"))))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = pairs.withColumn("n_chars", F.length("text").cast("long")).select(
        "doc_id", "n_chars", "sketch", "next_sketch", edited.alias("edited"))
    rows = rows.select("*", sketch(F.col("edited")).alias("edited_sketch"))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"),
        fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
