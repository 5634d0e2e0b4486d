"""Removal of repeated byte strings by deep-shallow suffix sorting.

Every byte covered by a string of ``LENGTH`` bytes that starts anywhere else as
well is removed. Sorting the suffixes at all bytes would multiply the data, so
suffixes are taken at anchors: in every string of that length, the place with the
smallest hash of ``CORE`` bytes. Equal strings have equal anchors, so each repeated
string lies around an anchor whose core is repeated.

Suffixes with the same core meet in one task, which sorts them in two steps. A
multikey quicksort goes to the shallow depth of the core; groups that are still
equal there go into blind tries, which store only the places where suffixes part
and so don't compare the long common prefixes again. On the way up, the bytes before
the anchors are kept in order, which gives for each suffix how far a match reaches
to either side. Surroundings that are equal throughout are counted, not sorted.
Groups too large for a task are dealt anew by longer cores, which halves the places
a string can have around its anchor; at length ``LENGTH`` only counting is left.

Texts are UTF-8 bytes, null counts as empty. Matches don't cross rows. Rows that
share id and text count as copies of each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import saved
from kestrel.session import table

LENGTH = 200
CORE = 64
#: How far before its anchor a string can start.
ROOM = LENGTH - CORE
SLICE = 1 << 20
#: Different surroundings of one core that a task sorts, and those dealt out together.
MOST = 200_000
BATCH = 20_000

BYTES = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all strings of ``LENGTH`` bytes, and hashes of their cores."""
    places, cores = [], []
    for start in range(0, len(raw) - LENGTH + 1, SLICE):
        hashed = BYTES[np.frombuffer(raw[start:start + SLICE + LENGTH - 1], np.uint8)]
        width = 1
        while width < CORE:
            hashed = hashed[:-width] * (ODD + np.uint64(2 * width)) + hashed[width:]
            width *= 2
        hashed ^= hashed >> np.uint64(32)
        hashed *= ODD
        # The place in the low bits makes the first of equal cores the smallest.
        low = hashed >> np.uint64(21) << np.uint64(21) | np.arange(len(hashed), dtype=np.uint64)
        width = 1
        while 2 * width <= ROOM + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        rest = ROOM + 1 - width
        low = np.minimum(low[:len(low) - rest], low[rest:])
        found = low[np.concatenate([[True], low[1:] != low[:-1]])] & np.uint64((1 << 21) - 1)
        found = np.unique(found.astype(np.int64))
        places.append(found + start)
        cores.append(hashed[found])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found, first = np.unique(np.concatenate(places), return_index=True)
    return found, np.concatenate(cores)[first]


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """doc, text_key, place, core, and a hash of what surrounds the anchor."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, cores, around = [], [], [], []
            for row, raw in enumerate(batch.column("raw").to_pylist()):
                at, core = anchors(raw)
                rows.append(np.full(len(at), row, np.int32))
                places.append(at)
                cores.append(core.view(np.int64))
                around.append(np.fromiter((xxhash.xxh3_64_intdigest(
                    raw[max(0, p - ROOM):p + LENGTH], min(p, ROOM)) for p in at.tolist()), np.uint64, len(at)))
            of = pa.array(np.concatenate(rows)) if rows else pa.array([], pa.int32())
            join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(of), batch.column("text_key").take(of), join(places, pa.int64()),
                 join(cores, pa.int64()), join([a.view(np.int64) for a in around], pa.int64())],
                ["doc", "text_key", "place", "core", "around"])

    return docs.select("doc", "text_key", "raw").mapInArrow(
        read, "doc long, text_key long, place long, core long, around long")


def shallow_groups(suffixes: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """Places of suffixes that agree to ``depth``, by multikey quicksort on eight bytes at a time."""
    words = np.frombuffer(b"".join(s[:depth].ljust(-(-depth // 8) * 8, b"\0") for s in suffixes), ">u8")
    words = words.reshape(len(suffixes), -1).astype(np.uint64)
    stack = [(np.arange(len(suffixes)), 0)]
    while stack:
        rows, word = stack.pop()
        if len(rows) < 2 or word == words.shape[1]:
            yield rows
            continue
        own = words[rows, word]
        pivot = own[len(own) // 2]
        less, more = own < pivot, own > pivot
        if less.any():
            stack.append((rows[less], word))
        if more.any():
            stack.append((rows[more], word))
        stack.append((rows[~(less | more)], word + 1))


def _common(a: int, b: int, most: int) -> int:
    """How many leading bytes two strings share, given as little-endian numbers."""
    apart = a ^ b
    return min(most, ((apart & -apart).bit_length() - 1) // 8) if apart else most


class BlindTrie:
    """Suffixes by the places where they part; the bytes between are not stored."""

    def __init__(self, suffixes: list[bytes]):
        self.suffixes = suffixes
        self.numbers = [int.from_bytes(s, "little") for s in suffixes]
        # A node is (depth, children by next byte); a leaf lists equal suffixes.
        self.root: list | tuple = [0]
        for i in range(1, len(suffixes)):
            self._add(i)

    def _add(self, i: int) -> None:
        own, node = self.suffixes[i], self.root
        # Blindly down by the stored places alone, to any suffix that may be near.
        while isinstance(node, tuple):
            node = node[1].get(own[node[0]] if node[0] < len(own) else -1) or next(iter(node[1].values()))
        other = node[0]
        most = min(len(own), len(self.suffixes[other]))
        depth = _common(self.numbers[i], self.numbers[other], most)
        above, key, node = None, None, self.root
        while isinstance(node, tuple) and node[0] < depth:
            above, key = node, own[node[0]]
            node = node[1][key]
        if isinstance(node, tuple) and node[0] == depth:
            # Suffixes that end here are equal.
            node[1].setdefault(own[depth] if depth < len(own) else -1, []).append(i)
            return
        if isinstance(node, list) and depth == len(own) == len(self.suffixes[other]):
            node.append(i)
            return
        old = self.suffixes[other]
        fork = (depth, {old[depth] if depth < len(old) else -1: node, own[depth] if depth < len(own) else -1: [i]})
        if above is None:
            self.root = fork
        else:
            above[1][key] = fork


def reaches(before: list[bytes], suffixes: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far strings of ``length`` that some other suffix repeats reach before and after each anchor.

    ``before`` holds the bytes before the anchors, last byte first. (0, 0): none is repeated.
    """
    trie = BlindTrie(suffixes)
    numbers = [int.from_bytes(b, "little") for b in before]
    out = [(0, 0)] * len(suffixes)

    def meet(a: int, b: int, after: int) -> None:
        back = _common(numbers[a], numbers[b], min(len(before[a]), len(before[b])))
        if back + after >= length:
            for i in (a, b):
                out[i] = max(out[i][0], back), max(out[i][1], after)

    def merge(into: list, rows: list, after: int) -> list:
        # The neighbours in order share most; whoever is further off shares no more.
        if len(rows) > len(into):
            into, rows = rows, into
        for row in rows:
            at = bisect_left(into, row)
            for near in into[max(0, at - 1):at + 1]:
                meet(row[1], near[1], after)
            into.insert(at, row)
        return into

    def up(node: list | tuple) -> list:
        if isinstance(node, list):
            rows: list = []
            for i in node:
                rows = merge(rows, [(before[i], i)], len(suffixes[i]))
            return rows
        rows = []
        for child in node[1].values():
            rows = merge(rows, up(child), node[0])
        return rows

    up(trie.root)
    return out


def _sorted_reach(found: DataFrame, batches: int) -> DataFrame:
    """around, before, after for surroundings (around, core, copies, room, moved, back, raw) of bounded groups."""

    def sort(rows: pa.Table) -> pa.Table:
        back, raw = rows.column("back").to_pylist(), rows.column("raw").to_pylist()
        copies, room = rows.column("copies").to_pylist(), rows.column("room").to_numpy()
        suffixes = [r[b:] for r, b in zip(raw, back)]
        before = [r[:b][::-1] for r, b in zip(raw, back)]
        out = [(b, len(s)) if c > 1 and b + len(s) >= LENGTH else (0, 0) for b, s, c in zip(back, suffixes, copies)]
        moved = rows.column("moved").to_numpy()
        for width, shift in sorted(set(zip(room.tolist(), moved.tolist()))):
            of = np.flatnonzero((room == width) & (moved == shift))
            for group in shallow_groups([suffixes[i] for i in of], LENGTH - width):
                if len(group) > 1:
                    own = of[group].tolist()
                    for i, (b, a) in zip(own, reaches([before[i] for i in own], [suffixes[i] for i in own])):
                        out[i] = max(out[i][0], b), max(out[i][1], a)
        return pa.table([rows.column("around"), pa.array([o[0] for o in out], pa.int64()),
                         pa.array([o[1] for o in out], pa.int64())], ["around", "before", "after"])

    batch = F.pmod(F.xxhash64("core"), F.lit(batches))
    return found.select(batch.alias("batch"), "around", "copies", "room", "moved", "back", "raw").groupBy("batch").applyInArrow(
        sort, "around long, before long, after long").where("after > 0")


def _reach(found: DataFrame, most: int) -> DataFrame:
    """around, before, after for all surroundings, however many share a core."""
    sizes = saved(found.groupBy("core").agg(F.count("*").alias("members")).where(F.col("members") > most), "hot-cores")
    batches = max(1, -(-found.count() // BATCH))
    if sizes.isEmpty():
        return _sorted_reach(found, batches)
    here = _sorted_reach(found.join(sizes, "core", "left_anti"), batches)
    half = F.floor(F.col("room") / 2).cast("int")
    near = F.struct(F.lit(0).alias("shift"), half.alias("room"), F.least("back", half).alias("back"), F.expr(
        "substring(raw, back - least(back, int(floor(room / 2))) + 1)").alias("raw"))
    far = F.struct((half + 1).alias("shift"), (F.col("room") - half - 1).alias("room"),
                   (F.col("back") - half - 1).alias("back"),
                   F.expr(f"substring(raw, 1, back - int(floor(room / 2)) - 1 + {LENGTH})").alias("raw"))
    halves = found.join(sizes, "core", "left_semi").select(
        "around", "copies", "moved", F.explode(F.array(near, far)).alias("h"))
    core = F.expr(f"substring(h.raw, h.back + 1, {LENGTH} - h.room)")
    # Only pieces equally far from their anchors meet: else a string could meet itself by way of another anchor.
    moved = F.col("moved") + F.col("h.shift")
    halves = saved(halves.where((F.col("h.room") >= 0) & (F.col("h.back") >= 0) & (F.length("h.raw") >= LENGTH)).select(
        "around", "copies", "h.*", moved.alias("now"), F.xxhash64(core, "h.room", moved).alias("core"),
        F.xxhash64("h.raw", "h.back", "h.room", moved).alias("part")), "halves")
    met = halves.groupBy(F.col("part").alias("around")).agg(
        F.sum("copies").alias("copies"), F.first("now").alias("moved"),
        *[F.first(c).alias(c) for c in ("core", "room", "back", "raw")])
    below = _reach(saved(met, "halves-met"), most).withColumnRenamed("around", "part")
    back = halves.join(below, "part").select(
        "around", (F.col("before") + F.col("shift")).alias("before"), (F.col("after") - F.col("shift")).alias("after"))
    return here.union(back).groupBy("around").agg(F.max("before").alias("before"), F.max("after").alias("after"))


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes around one anchor for each of ``wanted`` (around, core, copies, doc, text_key, place)."""
    listed = wanted.groupBy("doc", "text_key").agg(
        F.collect_list(F.struct("around", "core", "copies", "place")).alias("wanted"))
    cut = F.transform("wanted", lambda w: F.struct(
        w["around"].alias("around"), w["core"].alias("core"), w["copies"].alias("copies"), F.lit(ROOM).alias("room"), F.lit(0).alias("moved"),
        F.least(w["place"], F.lit(ROOM)).cast("int").alias("back"),
        F.substring(F.col("raw"), F.greatest(w["place"] - ROOM, F.lit(0)).cast("int") + 1,
                    F.least(w["place"], F.lit(ROOM)).cast("int") + LENGTH).alias("raw")))
    # Of rows alike in id and text, any will do.
    return docs.join(listed, same_text(docs, listed)).select(F.explode(cut).alias("s")).select(
        "s.*").dropDuplicates(["around"])


def same_text(a: DataFrame, b: DataFrame):
    return a["doc"].eqNullSafe(b["doc"]) & (a["text_key"] == b["text_key"])


def repeated_spans(docs: DataFrame, most: int = MOST) -> DataFrame:
    """doc, text_key, spans: the (start, end) of repeated bytes, which may overlap, in order.

    ``docs`` has doc (long), text_key (long) and raw (binary).
    """
    all_ = saved(_anchor_rows(docs), "anchors")
    # Written first, so that the join deals its rows itself and can split a core that very many rows have.
    cores = saved(all_.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "repeated-cores")
    met = saved(all_.join(cores, "core"), "repeated-anchors")
    kinds = met.groupBy("around").agg(F.count("*").alias("copies"), F.first("core").alias("core"),
                                      F.min(F.struct("doc", "text_key", "place")).alias("one"))
    kinds = saved(kinds.select("around", "copies", "core", "one.*"), "surroundings")
    # A core with one kind of surroundings has nothing left to compare.
    mixed = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    found = saved(_surroundings(docs, kinds.join(mixed, "core")), "surrounding-bytes")
    partly = _reach(found, most)
    whole = kinds.where("copies > 1").select("around", F.lit(ROOM).cast("long").alias("before"), F.lit(
        LENGTH).cast("long").alias("after"))
    reach = saved(partly.union(whole).groupBy("around").agg(
        F.max("before").alias("before"), F.max("after").alias("after")), "reaches")
    span = F.struct(F.greatest(F.col("place") - F.col("before"), F.lit(0)).alias("start"),
                    (F.col("place") + F.col("after")).alias("end"))
    return met.join(reach, "around").groupBy("doc", "text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def cut_repeats(docs: DataFrame, most: int = MOST) -> DataFrame:
    """doc_id, kept (binary), n_bytes, n_removed, n_spans for every row of ``docs`` (doc_id, text)."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_key"), raw.alias("raw"))
    spans = repeated_spans(rows, most)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("raw").to_pylist(), batch.column("spans").to_pylist()):
                kept, at, n = [], 0, 0
                for span in found or []:
                    if span["start"] > at or not n:
                        kept.append(text[at:span["start"]])
                        n += 1
                    at = max(at, min(span["end"], len(text)))
                kept = b"".join([*kept, text[at:]])
                out.append((kept, len(text), len(text) - len(kept), n))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(columns[0], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[1:]]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = rows.join(spans, same_text(rows, spans), "left").select(rows["doc"], "raw", "spans")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings, as counts and a digest."""
    return cut_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
