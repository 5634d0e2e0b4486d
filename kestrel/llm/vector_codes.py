"""Short codes for vectors: each of a vector's parts is named by its nearest codebook entry.

Components are whole numbers, so distances are exact. A geometric near-neighbour
access tree (GNAT) finds the nearest entry: every node has a few split points, and
for each pair of a split point and a child the range of distances from the one to
the entries below the other. A query whose distance to a split point is further from
that range than from the best entry so far skips the child. Ranges are roots, which
are rounded, so only children that are out of reach by more than the rounding are
skipped; ties are settled by the exact squares and go to the lower index.

Codebooks are fitted over all vectors. A task sums its vectors by entry, so what is
shuffled and collected depends on the codebooks' size alone.

Vectors that are null or hold null or non-finite components are dropped. Vectors of
another length than the first one's, or one that can't be cut evenly, stay without
code and error. Rows that share an id are coded as rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import saved
from kestrel.session import table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Split points of a tree node; up to this many entries are a leaf.
SPLITS = 8
#: Share of a distance that roots and sums may be off by, with a wide margin.
ROUNDING = 1e-9
#: Groups that may be broadcast.
MOST_GROUPS = 100_000


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``, exact for whole numbers."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def roots(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


@dataclass
class Node:
    """Split points, and per split point (row) and child (column) the nearest and furthest entry."""

    splits: np.ndarray
    near: np.ndarray
    far: np.ndarray
    below: list[Node | None]


class NearestEntry:
    """Finds the nearest of some points, the first of them if several are equally near."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.top = self._grow(np.arange(len(points)))

    def _grow(self, members: np.ndarray) -> Node:
        if len(members) <= SPLITS:
            return Node(members, np.zeros((0, 0)), np.zeros((0, 0)), [])
        chosen, gap = [0], squared(self.points[members], self.points[members[:1]])[:, 0]
        while len(chosen) < SPLITS:
            gap[chosen] = -1
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, squared(self.points[members], self.points[members[chosen[-1:]]])[:, 0])
        splits, rest = members[np.sort(chosen)], np.delete(members, chosen)
        away = squared(self.points[splits], self.points[rest])
        owner, away = away.argmin(0), roots(away)
        near, far, below = np.zeros((SPLITS, SPLITS)), np.zeros((SPLITS, SPLITS)), []
        for child in range(SPLITS):
            mine = owner == child
            below.append(self._grow(rest[mine]) if mine.any() else None)
            if mine.any():
                near[:, child], far[:, child] = away[:, mine].min(1), away[:, mine].max(1)
        return Node(splits, near, far, below)

    def __call__(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest point to each query, and the squared distance."""
        index = np.full(len(queries), len(self.points))
        best = np.full(len(queries), np.inf, queries.dtype)
        self._search(self.top, queries, np.arange(len(queries)), index, best)
        return index, best

    def _search(self, node: Node, queries: np.ndarray, rows: np.ndarray, index: np.ndarray, best: np.ndarray) -> None:
        squares = squared(queries[rows], self.points[node.splits])
        at = squares.argmin(1)
        found, least = node.splits[at], squares[np.arange(len(rows)), at]
        better = (least < best[rows]) | (least == best[rows]) & (found < index[rows])
        index[rows[better]], best[rows[better]] = found[better], least[better]
        away = roots(squares) if node.below else None
        # The child of the nearest split point first: it mostly holds the best entry.
        for own in (True, False):
            for child, below in enumerate(node.below):
                if below is None:
                    continue
                reach = roots(best[rows])[:, None]
                reach = reach + ROUNDING * (1 + reach + away)
                open_ = (away - node.far[:, child] <= reach) & (node.near[:, child] - away <= reach)
                visit = rows[open_.all(1) & ((at == child) == own)]
                if len(visit):
                    self._search(below, queries, visit, index, best)


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` without unusable ones, and ``numbers``: the components as whole numbers."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(usable).withColumn(
        "numbers", F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Numbers as rows; Python's own integers if squares would outgrow exact doubles."""
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    peak = max(int(rows.max()), -int(rows.min())) if rows.size else 0
    return rows.astype(np.float64 if 4 * width * peak * peak < 1 << 52 else object)


def _first_codebooks(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: part, entry, position."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").select("numbers").limit(entries).collect()
    width = len(first[0]["numbers"]) // parts
    return np.array([r["numbers"] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)


def _trees(books: np.ndarray, kind: np.dtype) -> list[NearestEntry]:
    return [NearestEntry(book.astype(kind)) for book in books]


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
    """Batches with their vectors and, for each part, the nearest entries and squared distances."""
    trees = {}
    parts, _, width = books.shape
    widest = np.abs(books).max()
    for batch in batches:
        rows = _matrix(batch.column("numbers"), parts * width)
        kind = rows.dtype if 4 * width * int(widest) ** 2 < 1 << 52 else np.dtype(object)
        if kind not in trees:
            trees[kind] = _trees(books, kind)
        rows = rows.astype(kind)
        yield batch, rows, [tree(rows[:, p * width:(p + 1) * width]) for p, tree in enumerate(trees[kind])]


def _refined(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the vector parts nearest to them."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for _, numbers, found in _assigned(batches, books):
            for part, (index, _) in enumerate(found):
                own = np.ones((len(index), width + 1), np.int64)
                own[:, :width] = numbers[:, part * width:(part + 1) * width]
                order = np.argsort(index)
                entry, start = np.unique(index[order], return_index=True)
                sums[part, entry] += np.add.reduceat(own[order], start)
        used = np.flatnonzero((sums[:, :, width] > 0).ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width + 1)), pa.array(np.tile(np.arange(width + 1), len(used))),
             pa.array(sums.reshape(-1, width + 1)[used].ravel())], ["entry", "place", "total"])

    # As many rows as the codebooks have numbers.
    sums = rows.select("numbers").mapInArrow(add, "entry long, place long, total long").groupBy(
        "entry", "place").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((parts * entries, width + 1), np.int64)
    total[sums["entry"], sums["place"]] = sums["total"]
    count = total[:, width:]
    means = total[:, :width] // np.maximum(count, 1)
    return np.where(count > 0, means, books.reshape(-1, width)).reshape(books.shape)


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) fitted to all ``numbers`` of ``rows``, which must not be empty."""
    books = _first_codebooks(rows, parts, entries)
    for _ in range(rounds):
        books = _refined(rows, books)
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, codes (an entry per part) and error, the squared distance to what they stand for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found in _assigned(batches, books):
            codes = np.stack([index for index, _ in found], 1).astype(np.int32)
            error = sum(squares for _, squares in found).astype(np.int64)
            ends = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel())), pa.array(error)],
                ["vec_id", "label", "codes", "error"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.select("vec_id", "label", "numbers").mapInArrow(
        encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<int>, error long")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (vec_id, embedding, label), as ``encode_vectors`` gives them, and the codebooks."""
    rows = saved(whole_vectors(vectors).select("vec_id", "label", "numbers"), "vectors")
    first = rows.where((F.size("numbers") > 0) & (F.size("numbers") % parts == 0)).orderBy(
        F.col("vec_id").asc_nulls_last(), "numbers").select(F.size("numbers")).first()
    fits = F.size("numbers") == (first[0] if first else -1)
    others = rows.where(~fits).select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"),
                                      F.lit(None).cast("long").alias("error"))
    if first is None:
        return others, np.zeros((parts, 0, 0), np.int64)
    books = fit_codebooks(rows.where(fits), parts, entries, rounds)
    return encode_vectors(rows.where(fits), books).unionByName(others), books


def with_group_error(coded: DataFrame, group: str = "label") -> DataFrame:
    """Add ``label_error``, the error summed over rows with an equal ``group``; nulls are one."""
    total = coded.groupBy(F.col(group).alias("of")).agg(F.sum("error").alias("label_error"))
    if total.count() <= MOST_GROUPS:
        total = F.broadcast(total)
    return coded.join(total, F.col(group).eqNullSafe(F.col("of")), "left").drop("of")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all usable embeddings, with a digest of the codebooks."""
    coded, books = compress(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    text = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return with_group_error(saved(coded, "vector-codes")).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
