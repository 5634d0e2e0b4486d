"""How quality filters interact: what each removes, alone and behind others.

Texts become a sparse document-term matrix. Every task counts the words of its texts
under numbers of its own; the numbers are then exchanged for those of one dictionary
over all words. The matrix lies in shards of compressed rows: ``terms`` and ``counts``
of all its texts in turn, as little-endian 64-bit and 32-bit numbers, and in ``starts``
where each text begins. The sum of a row is its text's number of words, the count of
its entries that of distinct words.

With the other filters' verdicts, texts are reduced to counts per part and set of
failed filters. Every order of the filters is worked out from those.

Null texts are empty. Of equal texts the one with the smallest id is the original;
rows without an id come last, and of several rows with that id one is the original.
Null and empty languages are one part. No rows give no parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import saved
from kestrel.session import table

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"
#: Text of a shard in bytes, besides its last text.
SHARD_BYTES = 8_000_000
#: Ranges of the dictionary, at least, and about how many of the shards' words each holds.
LEAST_RANGES = 64
RANGE_WORDS = 500_000
WORD_BYTES = 10


def _one(values: pa.Array) -> pa.Array:
    """A single row that is a list of ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _shard(number: int, keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(texts)
    row = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy())
    words = split.flatten()
    some = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(some).dictionary_encode()
    listed = coded.dictionary.cast(pa.binary()).to_pylist()
    # In the order of their hashes, the words of each range of hashes lie together.
    order = np.argsort(_hashes(listed), kind="stable")
    place = np.empty(len(listed), np.int64)
    place[order] = np.arange(len(listed))
    entries, counts = np.unique(row[some.to_numpy(zero_copy_only=False)] * len(listed) + place[coded.indices.to_numpy()],
                                return_counts=True)
    starts = np.searchsorted(entries, np.arange(len(texts) + 1) * len(listed))
    terms = (entries % max(1, len(listed))).astype("<i4")
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), _one(keys), _one(pa.array(starts, pa.int64())), pa.array([terms.tobytes()]),
         pa.array([counts.astype("<i4").tobytes()]), pa.array([b" ".join([listed[i] for i in order])])],
        ["shard", "keys", "starts", "terms", "counts", "words"])


def _local_shards(texts: DataFrame) -> DataFrame:
    """Shards whose ``terms`` are places in the shard's own ``words``, which spaces part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            text = batch.column("text").fill_null("")
            cut = np.cumsum(pc.binary_length(text).to_numpy(), dtype=np.int64) // SHARD_BYTES
            starts = [0, *(np.flatnonzero(np.diff(cut)) + 1).tolist()] if len(text) else []
            for start, end in zip(starts, [*starts[1:], len(text)]):
                yield _shard(number, batch.column("key").slice(start, end - start), text.slice(start, end - start))
                number += 1

    key = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "text").mapInArrow(
        count, f"shard long, keys array<{key}>, starts array<long>, terms binary, counts binary, words binary")


def _by_range(shards: DataFrame) -> DataFrame:
    """The shards' words, parted into ranges of hashes that hold about ``RANGE_WORDS`` each."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch.column("shard").to_pylist(), batch.column("words").to_pylist()):
                words = words.split()
                of = ((_hashes(words) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                found, start = np.unique(of, return_index=True)
                ends = [*start[1:].tolist(), len(words)]
                parts = [b" ".join(words[a:b]) for a, b in zip(start.tolist(), ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array([shard] * len(found), pa.int64()), pa.array(parts, pa.binary())],
                    ["range", "shard", "words"])

    bytes_ = shards.agg(F.sum(F.length("words"))).first()[0] or 0
    ranges = max(LEAST_RANGES, bytes_ // (WORD_BYTES * RANGE_WORDS))
    return shards.select("shard", "words").mapInArrow(part, "range long, shard long, words binary")


def _numbers(rows: pa.Table) -> dict[bytes, int]:
    """The numbers of a range's words: their places in order, which no rerun changes."""
    first = rows.column("range")[0].as_py() << 40
    return {w: first + i for i, w in enumerate(sorted({w for part in rows.column("words").to_pylist() for w in part.split()}))}


def _numbered(rows: pa.Table) -> pa.Table:
    number = _numbers(rows)
    terms = [np.array([number[w] for w in part.split()], "<i8").tobytes() for part in rows.column("words").to_pylist()]
    return pa.table([rows.column("shard"), rows.column("range"), pa.array(terms, pa.binary())], ["shard", "range", "terms"])


def _dictionary(rows: pa.Table) -> pa.Table:
    number = _numbers(rows)
    return pa.table([pa.array(list(number), pa.binary()).cast(pa.string()), pa.array(list(number.values()), pa.int64())], ["word", "term"])


def term_matrix(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``texts`` (key, text), and its dictionary (word, term).

    Shards hold keys, starts, terms, counts and each row's sum. ``key`` may be a struct of all that is
    to stay with a text.
    """
    shards = saved(_local_shards(texts), "word-counts")
    words = _by_range(shards).groupBy("range")
    numbers = words.applyInArrow(_numbered, "shard long, range long, terms binary").groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("range", "terms")))["terms"].alias("numbers"))

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sums = [], []
            for starts, terms, counts, numbers in zip(*map(batch.column, ("starts", "terms", "counts", "numbers"))):
                number = np.frombuffer(b"".join(numbers.as_py() or []), "<i8")
                found.append(number[np.frombuffer(terms.as_py(), "<i4")].tobytes())
                total = np.concatenate([[0], np.cumsum(np.frombuffer(counts.as_py(), "<i4"), dtype=np.int64)])
                sums.append(np.diff(total[starts.values.to_numpy()]))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("keys", "starts")), pa.array(found, pa.binary()), batch.column("counts"),
                 pa.array(sums, pa.list_(pa.int64()))], ["keys", "starts", "terms", "counts", "sums"])

    key = texts.schema["key"].dataType.simpleString()
    matrix = shards.drop("words").join(numbers, "shard", "left").select("keys", "starts", "terms", "counts", "numbers")
    return (matrix.mapInArrow(exchange, f"keys array<{key}>, starts array<long>, terms binary, counts binary, sums array<long>"),
            words.applyInArrow(_dictionary, "word string, term long"))


def row_totals(matrix: DataFrame) -> DataFrame:
    """key, words (the sum of its row) and distinct_words (the row's entries) of every text."""
    return matrix.select(F.inline(F.transform("keys", lambda key, at: F.struct(
        key.alias("key"), F.get("sums", at).alias("words"),
        (F.get("starts", at + 1) - F.get("starts", at)).alias("distinct_words")))))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest of the text, and ``fails``: which of the filters A to D each text fails."""
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * MOST_CAPITALS_PERCENT
    symbol = reduce(Column.__or__, [text.contains(c) for c in SYMBOLS])
    found = F.concat(F.when(capitals, "C").otherwise(""), F.when(symbol, "D").otherwise(""))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                   F.unhex(F.sha2(text, 256)).alias("digest"), found.alias("fails"))
    matrix, _ = term_matrix(docs.select(key.alias("key"), text.alias("text")))
    few = F.when(F.col("words") < LEAST_WORDS, "A").otherwise("")
    dull = F.when(F.col("distinct_words") * 100 < F.col("words") * LEAST_DISTINCT_PERCENT, "B").otherwise("")
    return row_totals(matrix).select(
        "key.doc_id", "key.part", "key.digest", F.concat(few, dull, F.col("key.fails")).alias("fails"))


def failure_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """part, fails, and how many texts, good ones and toxic ones there are; copies fail E too.

    ``labels`` (doc_id, quality, toxic) may repeat an id; one good or toxic row is enough.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = failed.join(known, "doc_id", "left").select(
        "doc_id", "part", "digest", "fails", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])
    rows = saved(rows, "failed-filters")
    kind = ["part", "fails", "good", "toxic"]
    # Copies are all texts less the originals, so no join has to bring equal texts together.
    first = rows.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *kind)).alias("row")).select("row.*")
    both = rows.select(*kind, F.lit(1).alias("all"), F.lit(0).alias("first")).unionByName(
        first.select(*kind, F.lit(0).alias("all"), F.lit(1).alias("first")))
    counts = both.groupBy(*kind).agg(F.sum("all").alias("all"), F.sum("first").alias("first"))
    split = F.inline(F.array(F.struct(F.col("fails").alias("failed"), F.col("first").alias("texts")),
                             F.struct(F.concat("fails", F.lit("E")).alias("failed"), (F.col("all") - F.col("first")).alias("texts"))))
    return counts.select("part", "good", "toxic", split).groupBy("part", F.col("failed").alias("fails")).agg(
        F.sum("texts").alias("texts"), F.sum(F.col("texts") * F.col("good")).alias("good"),
        F.sum(F.col("texts") * F.col("toxic")).alias("toxic"))


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every place of every order, per part.

    ``counts`` has part, fails (letters of ``filters``), texts, good and toxic.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = counts.withColumn("filter_order", F.explode(F.lit(orders))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    steps = steps.withColumn("own", F.substr("filter_order", F.col("step"), F.lit(1))).withColumn(
        "reached", F.expr("translate(fails, left(filter_order, step - 1), '') = fails")).withColumn(
        "caught", F.col("fails").contains(F.col("own")))

    def count(rows, what: str = "texts"):
        return F.sum(F.when(rows, F.col(what)).otherwise(0)).cast("long")

    reached, caught = F.col("reached"), F.col("caught")
    # Of a text's failed filters each is the first in the same number of orders.
    turns = F.when(caught, F.col("texts") * F.expr(f"{factorial(len(filters))} div length(fails)")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        count(reached & ~caught).alias("kept"), count(reached & caught).alias("removed"),
        count(~reached & caught).alias("redundant"), count(F.col("fails") == F.col("own")).alias("unique_fails"),
        count(reached & caught, "good").alias("good_lost"), count(reached & caught, "toxic").alias("toxic_lost"),
        F.sum(turns).cast("long").alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, per language."""
    failed = failed_filters(table(spark, data_dir, "documents"))
    return audit_orders(failure_counts(failed, table(spark, data_dir, "labels")))
