"""Packing documents into training sequences by first-fit decreasing.

Documents are dealt at random into groups, which are packed independently. Full
sequences are cut off long documents first. What remains goes, longest first, into
the first sequence with room for it; a tournament tree over the free space finds
that sequence in logarithmic time. At the end the emptiest sequences are cut up to
fill the gaps of the others, so at most one sequence per group stays partly empty.

Null and empty texts hold the end id alone. Every row is packed, repeated ones too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tokens import encoder
from kestrel.session import table

LENGTH = 4096
GROUP_DOCS = 2048
#: Gaps shorter than this are padded.
LEAST_PIECE = 8


class FreeSpace:
    """A tournament tree over the free space of sequences; the winner has the most."""

    def __init__(self, sequences: int, length: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.best = [length] * (2 * self.leaves)

    def take(self, need: int) -> int:
        """Take ``need`` from the first sequence that has it free, and say which."""
        best, at = self.best, 1
        while at < self.leaves:
            at *= 2
            if best[at] < need:
                at += 1
        found = at - self.leaves
        best[at] -= need
        while at > 1:
            at //= 2
            best[at] = max(best[2 * at], best[2 * at + 1])
        return found


def pack(lengths: list[int], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, size) that hold every document once."""
    full, rests = [], []
    for doc, size in enumerate(lengths):
        full += [[(doc, start, length)] for start in range(0, size - length + 1, length)]
        if size % length:
            rests.append((size % length, doc))
    rests.sort(key=lambda r: (-r[0], r[1]))
    space = FreeSpace(len(rests), length)
    open_: list[list[tuple[int, int, int]]] = [[] for _ in rests]
    for size, doc in rests:
        open_[space.take(size)].append((doc, lengths[doc] - size, size))
    open_ = sorted((s for s in open_ if s), key=lambda s: -sum(p[2] for p in s))
    gaps = [length - sum(p[2] for p in s) for s in open_]
    to = 0
    while to < len(open_) - 1:
        if gaps[to] < LEAST_PIECE:
            to += 1
            continue
        doc, start, size = open_[-1].pop()
        part = min(size, gaps[to])
        open_[to].append((doc, start + size - part, part))
        gaps[to] -= part
        if part < size:
            open_[-1].append((doc, start, size - part))
        gaps[-1] += part
        if not open_[-1]:
            open_.pop()
            gaps.pop()
    return full + open_


PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH,
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """One row per piece of a document; ``ids`` are little-endian 32-bit numbers."""

    def encode(batches):
        ids = encoder(tokenizer)
        for batch in batches:
            texts = [ids(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("group"), batch.column("doc_id"), pa.array(texts, pa.binary())],
                ["group", "doc_id", "ids"])

    def fill(rows: pa.Table) -> pa.Table:
        kind = encoder(tokenizer).kind
        # Rows arrive in any order; a rerun has to pack them alike.
        rows, group = rows.sort_by([("doc_id", "ascending"), ("ids", "ascending")]), rows.column("group")[0].as_py()
        texts = [np.frombuffer(t, kind) for t in rows.column("ids").to_pylist()]
        docs_, out = rows.column("doc_id").to_pylist(), []
        for number, sequence in enumerate(pack([len(t) for t in texts], length)):
            offset = 0
            for doc, start, size in sequence:
                out.append((docs_[doc], start, size, len(texts[doc]), (group << 32) + number, offset,
                            texts[doc][start:start + size].astype("<u4").tobytes()))
                offset += size
        columns = list(zip(*out))
        return pa.table([pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())],
                        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    groups = max(1, -(-docs.count() // group_docs))
    rows = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "group long, doc_id long, ids binary").groupBy("group").applyInArrow(fill, PIECES)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Where every piece of the documents lies in the sequences, with a digest of its ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_texts(table(spark, data_dir, "documents"))
