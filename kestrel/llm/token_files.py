"""Token id files with keyed access in constant time.

Documents are written in ascending order of their ids. A shard is two files: the
raw ids of its documents one after another, and an index. The index is a minimal
perfect hash: every key has a slot of its own among as many slots as keys, found
from the key and one stored number. A slot holds the document's place and a
fingerprint of the key, which tells keys of other shards apart. A list of all shards
with their first ids tells which one holds a document.

Tasks write under a name of their own and rename the finished file, so a repeated
task leaves the same files. Null texts hold the end id alone; null ids come first.
Documents that share an id are told apart by their order, by the texts' hashes.
"""

from __future__ import annotations

import io
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tokens import encoder
from kestrel.session import scratch_path, table

MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15
#: Stands for a null id in the files.
NO_ID = -(1 << 63)
#: File that lists the shards in order: name, first id, and ids of tokens in earlier shards.
SHARD_LIST = "shards.json"
#: Documents returned in one batch when files are read.
READ_DOCS = 1000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _mix_one(x: int) -> int:
    x = ((x ^ (x >> 30)) * 0xBF58476D1CE4E5B9) & MASK
    x = ((x ^ (x >> 27)) * 0x94D049BB133111EB) & MASK
    return x ^ (x >> 31)


@dataclass(frozen=True)
class KeyIndex:
    """A minimal perfect hash of keys (id, how many of that id came before)."""

    pilots: np.ndarray
    prints: np.ndarray

    @staticmethod
    def hashes(ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return _mix(_mix(ids.astype(np.int64).view(np.uint64)) + repeats.astype(np.uint64) * np.uint64(STEP))

    @classmethod
    def build(cls, keys: np.ndarray) -> tuple[KeyIndex, np.ndarray]:
        """The index of distinct key hashes, and each key's slot."""
        n = len(keys)
        if len(np.unique(keys)) < n:
            raise ValueError("two keys of a shard have the same hash")
        pilots, slots = np.zeros(n, np.int64), np.zeros(n, np.int64)
        bucket = (keys % np.uint64(max(n, 1))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=n)
        ends = np.cumsum(sizes)
        taken = bytearray(n)
        for b in np.argsort(-sizes, kind="stable")[:int((sizes > 1).sum())].tolist():
            members = order[ends[b] - sizes[b]:ends[b]].tolist()
            own, pilot = [int(keys[m]) for m in members], 0
            while True:
                pilot += 1
                found = [_mix_one((k + pilot * STEP) & MASK) % n for k in own]
                if len(set(found)) == len(found) and not any(taken[s] for s in found):
                    break
            pilots[b] = pilot
            for m, s in zip(members, found):
                slots[m], taken[s] = s, 1
        # A bucket with one key names its slot outright, as a negative number.
        single = order[ends[sizes == 1] - 1]
        free = np.flatnonzero(np.frombuffer(taken, np.uint8) == 0)
        slots[single] = free
        pilots[bucket[single]] = -free - 1
        prints = np.zeros(n, np.uint32)
        prints[slots] = keys >> np.uint64(32)
        return cls(pilots, prints), slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key hash; -1 for keys that are not in the index."""
        n = len(self.pilots)
        if not n:
            return np.full(len(keys), -1)
        pilots = self.pilots[(keys % np.uint64(n)).astype(np.int64)]
        hashed = (_mix(keys + pilots.astype(np.uint64) * np.uint64(STEP)) % np.uint64(n)).astype(np.int64)
        slots = np.where(pilots < 0, -pilots - 1, hashed)
        return np.where(self.prints[slots] == (keys >> np.uint64(32)).astype(np.uint32), slots, -1)


def _repeats(ids: np.ndarray) -> np.ndarray:
    """For sorted ids, how many equal ones stand before each."""
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, int)
    return np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write ``docs`` (doc_id, text) to files below ``path``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _open(path)
        encode, ids, ends, at = encoder(tokenizer), [], [], 0
        name = f"{top}/shard-{TaskContext.get().partitionId():06d}"
        own = f"{name}.{uuid.uuid4().hex}"
        files.create_dir(top, recursive=True)
        with files.open_output_stream(f"{own}.ids") as out:
            for batch in batches:
                for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist()):
                    found = encode(text)
                    out.write(found)
                    at += len(found) // encode.kind.itemsize
                    ids.append(doc)
                    ends.append(at)
        keys = np.array(ids, np.int64)
        index, slots = KeyIndex.build(KeyIndex.hashes(keys, _repeats(keys)))
        places = np.zeros((len(keys), 2), np.int64)
        places[slots] = np.stack([np.array([0, *ends[:-1]][:len(ends)], np.int64), np.array(ends, np.int64)], 1)
        buffer = io.BytesIO()
        np.savez(buffer, pilots=index.pilots, prints=index.prints, places=places, keys=keys,
                 width=np.array(encode.kind.itemsize))
        with files.open_output_stream(f"{own}.index") as out:
            out.write(buffer.getvalue())
        for part in ("ids", "index"):
            files.move(f"{own}.{part}", f"{name}.{part}")
        if ids:
            yield pa.RecordBatch.from_pydict({"shard": [name.rpartition("/")[2]], "first": [ids[0]], "tokens": [at]})

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    ordered = rows.repartitionByRange("doc").sortWithinPartitions("doc", F.xxhash64("text"))
    shards = sorted(ordered.mapInArrow(write, "shard string, first long, tokens long").collect(),
                    key=lambda r: r["first"])
    before, listed = 0, []
    for shard in shards:
        listed.append((shard["shard"], shard["first"], before))
        before += shard["tokens"]
    files, top = _open(path)
    files.create_dir(top, recursive=True)
    # Written last and renamed when complete, so the list never names unfinished shards.
    own = f"{top}/{SHARD_LIST}.{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        out.write(json.dumps(listed).encode())
    files.move(own, f"{top}/{SHARD_LIST}")


def listed_shards(path: str) -> list[tuple[str, int, int]]:
    """(shard, first id, token ids before it) of the files below ``path``, in order."""
    files, top = _open(path)
    with files.open_input_file(f"{top}/{SHARD_LIST}") as f:
        return [tuple(shard) for shard in json.loads(f.read())]


class TokenFile:
    """One shard, read by key."""

    def __init__(self, path: str, shard: str):
        files, top = _open(path)
        with files.open_input_file(f"{top}/{shard}.index") as f:
            index = np.load(io.BytesIO(f.read()))
        self.keys, self.places, self.width = index["keys"], index["places"], int(index["width"])
        self.index = KeyIndex(index["pilots"], index["prints"])
        self.ids = files.open_input_file(f"{top}/{shard}.ids")

    def places_of(self, ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """(start, end) in ids for each key; (-1, -1) for keys that other shards hold."""
        slots = self.index.find(KeyIndex.hashes(ids, repeats))
        return np.where((slots >= 0)[:, None], self.places[slots], -1)

    def read(self, start: int, end: int) -> np.ndarray:
        raw = self.ids.read_at((end - start) * self.width, start * self.width)
        return np.frombuffer(raw, f"<u{self.width}")


class TokenFiles:
    """All shards below a folder, read by document id. Indexes stay open once used."""

    def __init__(self, path: str):
        self.path = path
        self.shards = listed_shards(path)
        self.firsts = [first for _, first, _ in self.shards]
        self.opened: dict[str, TokenFile] = {}

    def ids(self, doc_id: int | None, repeat: int = 0) -> np.ndarray | None:
        """The token ids of a document, or None if there is no such document.

        ``repeat`` counts from 0 through documents that share the id.
        """
        key = NO_ID if doc_id is None else doc_id
        at = bisect_right(self.firsts, key) - 1
        if at < 0:
            return None
        shard = self.shards[at][0]
        if shard not in self.opened:
            self.opened[shard] = TokenFile(self.path, shard)
        start, end = self.opened[shard].places_of(np.array([key]), np.array([repeat]))[0].tolist()
        return None if start < 0 else self.opened[shard].read(start, end)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start among all ids, n_tokens, and ids as 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, before in zip(batch.column("shard").to_pylist(), batch.column("before").to_pylist()):
                file = TokenFile(path, shard)
                repeats = _repeats(file.keys)
                for at in range(0, len(file.keys), READ_DOCS):
                    keys = file.keys[at:at + READ_DOCS]
                    places = file.places_of(keys, repeats[at:at + READ_DOCS])
                    ids = [file.read(a, b).astype("<u4").tobytes() for a, b in places.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_ID), pa.array(places[:, 0] + before),
                         pa.array(places[:, 1] - places[:, 0]), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    shards = [(shard, before) for shard, _, before in listed_shards(path)]
    rows = spark.createDataFrame(shards, "shard string, before long").repartition(max(1, len(shards)))
    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest what they hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
