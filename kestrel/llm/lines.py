"""Removal of lines that many documents share, by levelled sorted runs.

A run is a sorted table of line keys that earlier batches have claimed. Each new
batch anti-joins the runs by merge, keeps the lines whose keys are new, and adds
those keys as a run of its own. When a level holds ``FANOUT`` runs they are
merged into one run of the next level, so a batch reads few runs however many
came before.

A line's key is the line without ASCII white space at both ends and with A-Z in
lower case. Keys shorter than ``min_chars`` code points or found in fewer than
``min_docs`` documents stay everywhere. Of the others, the document with the
largest id keeps all its lines; batches therefore go from large ids to small.

Null texts count as one empty line. Rows that share an id count as one document.
Null ids count as one document that comes before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import bind, fresh, saved
from kestrel.session import table

BLANK = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCS = 5
#: Batches in which a whole table is taken, and runs of one level that are merged.
BATCHES = 4
FANOUT = 3


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc, text_key, line, key) per line of at least ``min_chars`` code points."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, found = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for at, line in enumerate((text or "").split("\n")):
                    if len(line) >= min_chars and len(line := line.strip(BLANK)) >= min_chars:
                        rows.append(row)
                        lines.append(at)
                        found.append(xxhash.xxh3_128_digest(line.encode("utf-8", "replace").lower()))
            of = pa.array(rows, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(of), batch.column("text_key").take(of),
                 pa.array(lines, pa.int32()), pa.array(found, pa.binary())],
                ["doc", "text_key", "line", "key"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(keys, "doc long, text_key long, line int, key binary")


class LineRuns:
    """Sorted runs of claimed line keys (key, owner), by level."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` whose key no run holds."""
        for run in self.runs():
            keys = keys.join(run.hint("merge"), "key", "left_anti")
        return keys

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, claimed: DataFrame, level: int = 0) -> None:
        """Write ``claimed`` as a sorted run, and merge its level if that is full."""
        while len(self.levels) <= level:
            self.levels.append([])
        run = claimed.repartitionByRange("key").sortWithinPartitions("key")
        self.levels[level].append(saved(run, f"line-run-{level}"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            merged = full[0]
            for other in full[1:]:
                merged = merged.union(other)
            self.add(merged, level + 1)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                   batches: int = BATCHES) -> DataFrame:
    """The lines to drop: (doc, text_key, drops), with the line numbers in order."""
    lines = saved(line_keys(docs, min_chars), "lines")
    common = (lines.groupBy("key").agg(F.count_distinct(F.struct("doc")).alias("docs"))
              .where(F.col("docs") >= min_docs).select("key"))
    shared = saved(lines.join(common, "key"), "shared-lines")
    cuts = shared.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
    runs, above = LineRuns(), None
    for cut in [*sorted(set(cuts), reverse=True), None]:
        batch = shared
        if cut is not None:
            batch = batch.where(F.col("doc") > int(cut))
        if above is not None:
            batch = batch.where((F.col("doc") <= int(above)) | F.col("doc").isNull())
        runs.add(runs.unseen(batch.groupBy("key").agg(F.max("doc").alias("owner"))))
        above = cut
    owners = runs.runs()[0]
    for run in runs.runs()[1:]:
        owners = owners.union(run)
    return (shared.join(owners, "key").where(~F.col("doc").eqNullSafe(F.col("owner")))
            .groupBy("doc", "text_key").agg(F.sort_array(F.collect_set("line")).alias("drops")))


def _without(lines, drops):
    """The elements of ``lines`` outside the sorted places ``drops``."""
    def stretches(ends):
        return F.transform(F.sequence(F.lit(1), F.size(ends) - 1), lambda i: F.slice(
            lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1))
    return F.flatten(bind(F.concat(F.array(F.lit(-1)), drops, F.array(F.size(lines))), stretches))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``, plus n_lines and n_dropped.

    Texts without such a line stay as they are, null included. Columns named
    n_lines or n_dropped are replaced.
    """
    drops = repeated_lines(docs, min_chars, min_docs)
    names = {c: fresh(docs, f"{c}_of_lines") for c in drops.columns}
    drops = drops.withColumnsRenamed(names)
    doc, text_key, cut = (F.col(names[c]) for c in ("doc", "text_key", "drops"))
    joined = docs.join(drops, F.col("doc_id").cast("long").eqNullSafe(doc)
                       & (F.xxhash64("text") == text_key), "left")
    kept = F.when(cut.isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n", -1), lambda lines: F.array_join(_without(lines, cut), "\n")))
    others = [F.col(f"`{c}`") if c.lower() != "text" else kept.alias(c)
              for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(
        *others, (F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size(cut), F.lit(0)).cast("long").alias("n_dropped"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line dedup leaves of every document, as counts and a digest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a document that loses all its text goes.

    Where the table counts characters in n_chars, the count follows the text.
    """
    cut = drop_repeated_lines(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    cut = cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        doc = doc.withField("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast(kind))
                            .otherwise(F.col("doc.n_chars")))
    return cut.select(doc.alias("doc")).select("doc.*")
