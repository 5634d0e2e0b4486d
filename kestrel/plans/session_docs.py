"""Jobs over session profile documents written by an upstream reducer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.summary import consumed_items, summary_line
from kestrel.session import table
from kestrel.sources import session_docs as src


def parse_session_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed session rows of every readable document line."""
    return src.parse_session_docs(table(spark, data_dir, "session_docs"))


def session_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable document lines with file, line number and reason."""
    return src.session_doc_rejects(table(spark, data_dir, "session_docs"))


def session_doc_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable document lines per reason."""
    return (session_doc_rejects(spark, data_dir).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def summarize_session_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary line per readable document: user, padded times, kid, consumed items."""
    docs = parse_session_docs(spark, data_dir)
    return docs.select(
        "doc_file", "line_no",
        summary_line(F.col("user"), F.col("start"), F.col("end"), F.col("kid"),
                     consumed_items(F.col("played"), F.col("rated"), F.col("reviewed")))
        .alias("line"))


def run_summarize_session_docs(spark: SparkSession, data_dir: str, out_dir: str,
                               rejects_dir: str) -> DataFrame:
    """Write the summary lines as text (replacing earlier output) and the
    skipped lines with their reason; return the per-reason skip counts."""
    summarize_session_docs(spark, data_dir).select("line").write.mode("overwrite").text(out_dir)
    session_doc_rejects(spark, data_dir).write.mode("overwrite").parquet(rejects_dir)
    return spark.read.parquet(rejects_dir).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def latest_session_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final snapshot of each (user, session, start): largest end, then
    largest doc_file and line_no.

    A grouped ``max_by`` over the whole row combines map-side, so a session
    with many snapshots never gathers them in one place.
    """
    docs = parse_session_docs(spark, data_dir)
    cols = [c for c in docs.columns]
    latest = F.max_by(F.struct(*cols), F.struct("end", "doc_file", "line_no"))
    return (docs.groupBy("user", "session", "start").agg(latest.alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))
