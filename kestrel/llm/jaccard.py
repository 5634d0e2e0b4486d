"""Near-duplicate join by chosen paths over five-word shingles.

Two texts are linked if the Jaccard similarity of their shingle sets is at least
``SIMILARITY``. Every set picks a few of its shingles by a hash, each with a
chance that falls with the set's size; sets that pick the same shingle meet in a
bucket. Buckets of more than ``SMALL`` sets are split again: their sets go on with
keys of ``DEEPER`` further shingles each, so that texts that share one passage part
ways while near copies stay together. Where most stay together, the bucket stays as
it is. In the end every bucket is compared whole. Independent runs of picking are
repeated until the chance of missing a pair is below the target.

Equal shingle sets are joined as one and count as often as they occur. Texts of
one to four words are one shingle. Null texts and those without words have no
links and are classes of their own. Rows that share an id are compared as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import fresh, saved
from kestrel.session import table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.9999
#: Sets that a bucket may hold before it is split.
SMALL = 10_000
#: Shingles in a key by which large buckets are split, and such keys per set. A pair with a
#: similarity of 0.8 shares none of its keys with a chance of (1 - 0.8 ** 4) ** 20, or 0.00003.
DEEPER = 4
KEYS = 20
#: Shingles and sets of a bucket that one task compares; larger buckets go by pairs of blocks.
BLOCK_SHINGLES = 4_000_000
BLOCK_SETS = 16_000
#: Sets of a block whose similarities are in memory at once.
STRIP = 512
#: Buckets are dealt to tasks in batches of about this many sets.
BATCH_SETS = 4000

ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = max(1, len(hashed) - SHINGLE + 1)
    out = np.zeros(last, np.uint64)
    for k in range(min(SHINGLE, len(hashed))):
        out = _mix(out * ODD[0] + hashed[k:k + last])
    return np.unique(out)


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair at the limit has been missed with a chance of 1 - recall."""
    shared = 2 * similarity / (1 + similarity)
    return math.ceil(-math.log(1 - recall) * similarity / shared)


def picks(found: np.ndarray, path: int, expected: float) -> np.ndarray:
    """The elements that a set picks on ``path``: ``expected`` on average, all of a small set."""
    limit = min(1.0, expected / max(1, len(found)))
    drawn = _mix(found ^ np.uint64(path & (1 << 64) - 1)) >> np.uint64(11)
    return found[drawn < np.uint64(int(limit * (1 << 53)))]


def deeper_keys(found: np.ndarray) -> np.ndarray:
    """Keys of ``DEEPER`` shingles each, drawn alike from every set: the next ones after fixed places."""
    places = np.arange(DEEPER * KEYS, dtype=np.uint64) * np.uint64((1 << 64) // (DEEPER * KEYS))
    drawn = found[np.searchsorted(found, places) % len(found)].reshape(DEEPER, KEYS)
    keys = np.arange(KEYS, dtype=np.uint64)
    for row in drawn:
        keys = _mix(keys * ODD[0] + row)
    return keys.astype(np.uint32).view(np.int32)


def _picked_sets(docs: DataFrame, expected: float) -> DataFrame:
    """doc_id, hashes of its text and shingle set (null if empty), the set's size, what it picks, and deeper keys."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, paths, deeper = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                keys.append(np.int64(xxhash.xxh3_64_intdigest(found) - (1 << 63)) if len(found) else None)
                sizes.append(len(found))
                paths.append(picks(found, 0, expected).view(np.int64))
                deeper.append(deeper_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(paths, pa.list_(pa.int64())), pa.array(deeper, pa.list_(pa.int32()))],
                ["doc_id", "content", "set", "size", "paths", "deeper"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("content"))
    return rows.mapInArrow(
        read, "doc_id long, content long, set long, size int, paths array<long>, deeper array<int>")


def _set_contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set and its shingles, for the documents in ``wanted`` (doc_id, set) and those without an id."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t) for t in batch.column("text").to_pylist()]
            keys = [np.int64(xxhash.xxh3_64_intdigest(f) - (1 << 63)) if len(f) else None for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
                ["set", "shingles"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = rows.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    nameless = rows.where("doc_id is null and text is not null").dropDuplicates(["text"])
    return known.unionByName(nameless).mapInArrow(read, "set long, shingles binary").dropDuplicates(["set"])


def _members(paths: DataFrame) -> DataFrame:
    """Buckets of two sets or more; of buckets with the same sets, one."""
    counts = paths.groupBy("path").agg(
        F.count("*").alias("sets"), F.sum(F.col("size").cast("long")).alias("load"),
        F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("who")).where(F.col("sets") > 1)
    one = counts.groupBy("who", "sets", "load").agg(F.min("path").alias("path"))
    return paths.join(one.select("path", "sets", "load"), "path")


def _split(large: DataFrame, deeper: DataFrame) -> DataFrame:
    """What to compare instead of ``large`` buckets: parts of them, or all where parts hold more sets."""
    parts = large.select("path", "set", "size", "copies").join(deeper, "set").select(
        F.col("path").alias("whole"), "set", "size", "copies", F.posexplode("deeper").alias("key", "value"))
    parts = saved(_members(parts.withColumn("path", F.xxhash64("whole", "key", "value"))), "bucket-parts")
    weight = parts.groupBy(F.col("whole").alias("path")).agg(F.count("*").alias("parted"))
    # As many rows as there are large buckets.
    whole = large.select("path", "sets").distinct().join(weight, "path").where("parted >= sets").select("path")
    return large.join(whole, "path", "left_semi").unionByName(
        parts.join(whole.withColumnRenamed("path", "whole"), "whole", "left_anti").drop("whole", "key", "value"))


def _matrix(bags: list[np.ndarray]) -> np.ndarray:
    """One row per bag: which of the elements that two bags or more have it has."""
    rows = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    _, at, n = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    column = np.cumsum(n > 1) - 1
    met = n[at] > 1
    out = np.zeros((len(bags), max(0, int(column[-1]) + 1) if len(column) else 0), np.float32)
    out[rows[met], column[at[met]]] = 1
    return out


def _possible(bags: list[np.ndarray], similarity: float) -> np.ndarray:
    """The bags that share enough elements with all others together to be linked with one."""
    live = np.arange(len(bags))
    while len(live):
        sizes = np.array([len(bags[i]) for i in live])
        _, at, n = np.unique(np.concatenate([bags[i] for i in live]), return_inverse=True, return_counts=True)
        met = np.bincount(np.repeat(np.arange(len(live)), sizes), n[at] > 1, len(live))
        enough = met >= similarity * sizes - 1e-3
        if enough.all():
            break
        live = live[enough]
    return live


def compare(path: int, half: np.ndarray | None, bags: list[np.ndarray], paths: list[np.ndarray],
            copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each set that no earlier bucket counts, and the first set connected with it.

    ``half`` tells two blocks apart, of which only pairs across count; without it all pairs count.
    """
    links, first = np.zeros(len(bags), np.int64), np.arange(len(bags))
    live = _possible(bags, similarity)
    if len(live) < 2:
        return links, first
    if len(live) < len(bags):
        few = [[x[i] for i in live] for x in (bags, paths)]
        found, root = compare(path, None if half is None else half[live], *few, copies[live], similarity)
        links[live], first[live] = found, live[root]
        return links, first
    sizes = np.array([len(b) for b in bags], np.float32)
    of, before = _matrix(bags), _matrix([p[p < path] for p in paths])
    for start in range(0, len(bags), STRIP):
        rows = slice(start, start + STRIP)
        both = of[rows] @ of.T
        near = both >= similarity * (sizes[rows, None] + sizes - both) - 1e-3
        near[np.arange(near.shape[0]), np.arange(start, start + near.shape[0])] = False
        if half is not None:
            near &= half[rows, None] != half
        for row in np.flatnonzero(near.any(axis=1)):
            met = np.append(first[near[row]], first[start + row])
            if met.min() < met.max():
                first[np.isin(first, met)] = met.min()
        near &= before[rows] @ before.T == 0
        links[rows] = near @ copies
    return links, first


def _links(members: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """set, other, links: partial counts of linked copies, and a set that it is linked to."""
    listed = members.groupBy("set").agg(F.sort_array(F.collect_set("path")).alias("paths"))
    blocks = F.ceil(F.greatest(F.col("load") / BLOCK_SHINGLES, F.col("sets") / BLOCK_SETS)).cast("int")
    rows = members.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set"), F.col("blocks")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.struct(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    total = members.count()
    # Large buckets get a batch of their own, small ones share.
    batch = F.when(F.col("sets") * 4 > BATCH_SETS, F.xxhash64("path", part)).otherwise(
        F.pmod(F.xxhash64("path"), F.lit(max(1, -(-total // BATCH_SETS)))))
    rows = rows.select("set", "copies", "path", part.alias("part"), (F.col("own") > F.col("other")).alias("over"),
                       (F.col("own") != F.col("other")).alias("across"), batch.alias("batch"))
    rows = rows.join(contents.join(listed, "set"), "set").select(
        "batch", "path", F.col("part.a").alias("a"), F.col("part.b").alias("b"), "across", "over", "set", "copies",
        "shingles", "paths")

    def compare_all(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("path", "a", "b", "set")])
        number = {c: rows.column(c).to_numpy() for c in ("path", "a", "b", "set", "copies", "over")}
        bags = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        paths = [np.array(x, np.int64) for x in rows.column("paths").to_pylist()]
        new = (np.diff(number["path"]) != 0) | (np.diff(number["a"]) != 0) | (np.diff(number["b"]) != 0)
        ends = [0, *(np.flatnonzero(new) + 1).tolist(), len(bags)]
        out = []
        for lo, hi in zip(ends, ends[1:]):
            if hi - lo > 1:
                half = number["over"][lo:hi] if number["a"][lo] != number["b"][lo] else None
                links, first = compare(int(number["path"][lo]), half, bags[lo:hi], paths[lo:hi],
                                       number["copies"][lo:hi], similarity)
                linked = (links > 0) | (first != np.arange(hi - lo))
                out.append(np.stack([number["set"][lo:hi], number["set"][lo:hi][first], links], 1)[linked])
        found = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        return pa.table([pa.array(found[:, i]) for i in range(3)], ["set", "other", "links"])

    return rows.groupBy("batch").applyInArrow(compare_all, "set long, other long, links long")


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of ``edges`` (a, b) can reach."""
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("label")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("at")).agg(
            F.min("label").alias("low"))
        lower = labels.join(near, F.col("node") == F.col("at")).select(
            "node", "label", F.least("label", "low").alias("low"))
        # A label is a node too; taking its label as well halves the way left.
        hop = lower.select(F.col("node").alias("via"), F.col("low").alias("far"))
        step = saved(lower.join(hop, F.col("low") == F.col("via"), "left").select(
            "node", F.least("low", F.coalesce("far", "low")).alias("label"),
            (F.least("low", F.coalesce("far", "low")) < F.col("label")).alias("moved")), "labels")
        labels = step.select("node", "label")
        if step.where("moved").isEmpty():
            return labels


def _classes(docs: DataFrame, similarity: float, recall: float, small: int) -> DataFrame:
    """What ``near_duplicates`` returns, with ``content``, the text's hash, and ``label``, the class's own key.

    Classes can share their smallest id, but not their label. It is null for texts without words.
    """
    picked = saved(_picked_sets(docs, runs_for(recall, similarity) / similarity), "shingle-picks")
    sets = picked.where("set is not null").groupBy("set").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
        F.first("paths").alias("paths"))
    members = saved(_members(sets.select("set", "size", "copies", F.explode("paths").alias("path"))), "buckets")
    large = members.where(F.col("sets") > small)
    if not large.isEmpty():
        deeper = picked.where("set is not null").groupBy("set").agg(F.first("deeper").alias("deeper"))
        members = saved(members.where(F.col("sets") <= small).unionByName(_split(large, deeper)), "buckets")
    owners = sets.join(members.select("set").distinct(), "set", "left_semi")
    contents = saved(_set_contents(docs, owners), "shingles")
    links = saved(_links(members, contents, similarity), "links")
    labels = components(links.where("set != other").select(F.col("set").alias("a"), F.col("other").alias("b")))
    degree = links.groupBy("set").agg(F.sum("links").alias("links"))
    known = sets.select("set", "copies", F.col("doc_id").alias("low")).join(degree, "set", "left").join(
        labels.withColumnRenamed("node", "set"), "set", "left").withColumn("label", F.coalesce("label", "set"))
    lowest = known.groupBy("label").agg(F.min("low").alias("class_id"))
    known = known.join(lowest, "label").select(
        "set", "label", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return picked.join(known, "set", "left").select(
        "doc_id", "content", "label", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    small: int = SMALL) -> DataFrame:
    """doc_id, class_id (the smallest id of the class) and n_links, for every row of ``docs``."""
    return _classes(docs, similarity, recall, small).select("doc_id", "class_id", "n_links")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each near-duplicate class, with its columns as they are.

    Of several texts of a class with that id one stays, and so does one of equal rows without
    words. Different texts that share an id are documents of their own. Rows without an id stay.
    """
    rows = saved(_classes(docs, SIMILARITY, RECALL, SMALL).where("doc_id is not null"), "classes")
    first = rows.where("label is not null and doc_id = class_id").groupBy("label").agg(
        F.min(F.struct("doc_id", "content")).alias("row")).select("row.*")
    chosen = first.unionByName(rows.where("label is null").select("doc_id", "content"))
    name, content = fresh(docs, "doc_id_of_row"), fresh(docs, "content_of_row")
    kept = docs.where(F.col("doc_id").isNotNull()).withColumn(content, F.xxhash64("text")).join(
        chosen.withColumnsRenamed({"doc_id": name, "content": f"{content}_"}),
        (F.col("doc_id").cast("long") == F.col(name)) & (F.col(content) == F.col(f"{content}_")), "left_semi")
    return kept.dropDuplicates(["doc_id", content]).drop(content).unionByName(docs.where(F.col("doc_id").isNull()))
