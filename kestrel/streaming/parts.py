"""Results of micro-batches kept as parts, which are merged from time to time.

Every batch writes one folder, named by its label, with only what that batch
changes. After ``MERGE_EVERY`` such parts the next batch writes everything merged,
and readers start from there, so neither a batch nor a reader ever goes through a
long history. A repeated batch finds the same earlier parts and replaces its own
folder. Parts older than the newest merged one are no longer read and may be removed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 32


def current_parts(spark: SparkSession, folder: str, before: str | None = None) -> list[str]:
    """The newest merged part and all later ones, oldest first.

    Only parts that were written to the end count, and with ``before`` only those
    with a smaller label.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        kind, _, label = status.getPath().getName().partition("=")
        if kind in ("part", "merged") and (before is None or label < before):
            found.append((label, kind))
    parts: list[str] = []
    for label, kind in sorted(found, reverse=True):
        part = os.path.join(folder, f"{kind}={label}")
        if fs.exists(jvm.org.apache.hadoop.fs.Path(part, "_SUCCESS")):
            parts.insert(0, part)
            if kind == "merged":
                break
    return parts


def read_parts(spark: SparkSession, folder: str, schema: str, before: str | None = None) -> DataFrame:
    """The rows of all current parts, not yet merged with each other."""
    parts = current_parts(spark, folder, before)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def write_part(rows: DataFrame, folder: str, schema: str, label: str,
               merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY) -> None:
    """Store what the batch ``label`` changes, with all earlier parts if there are many.

    ``merge`` turns the rows of several parts into those of one. Labels grow from
    batch to batch.
    """
    spark = rows.sparkSession
    if len(current_parts(spark, folder, label)) < merge_every:
        rows.write.mode("overwrite").parquet(os.path.join(folder, f"part={label}"))
    else:
        merge(read_parts(spark, folder, schema, label).unionByName(rows)).write.mode("overwrite").parquet(
            os.path.join(folder, f"merged={label}"))
