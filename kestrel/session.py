"""Spark session and shared-storage helpers.

Jobs read their inputs from a folder of Parquet tables or of text files and, where a result is
reused or a lineage grows long, write intermediate data to the checkpoint
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "kestrel",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Tables whose rows are lines of text files, and their column for the file's name.
TEXT_TABLES = {"click_log": "log_file", "session_docs": "doc_file", "flight_lines": "src_file",
               "passenger_lines": "src_file", "flower_lines": "src_file", "lexicon_lines": "src_file"}
#: Blocks of text files whose line counts may be broadcast, about 100 bytes each.
MAX_BROADCAST_BLOCKS = 500_000


def _file_system(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a pattern with ``*``."""
    hadoop_path, fs = _file_system(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_text_folder(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a data folder has a table as text files in ``<data_dir>/<name>`` and not as Parquet."""
    return name in TEXT_TABLES and not path_exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet") and path_exists(
        spark, f"{data_dir.rstrip('/')}/{name}")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder: ``<data_dir>/<name>.parquet``, or else the text files in ``<data_dir>/<name>``."""
    if not is_text_folder(spark, data_dir, name):
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    folder = f"{data_dir.rstrip('/')}/{name}"
    lines = number_lines(text_blocks(spark.read, spark, folder))
    return as_text_table(lines, name)


def as_text_table(lines: DataFrame, name: str) -> DataFrame:
    """Numbered lines with the columns of table ``name``."""
    columns = [F.col("file").alias(TEXT_TABLES[name]), "line_no", "line"]
    if name == "click_log":
        # Click logs lie in folders by landing hour; without one a file's own time counts.
        hour = F.regexp_extract("file", r"dt=(\d{4}-\d{2}-\d{2})/hour=(\d{2})", 0)
        landed = F.try_to_timestamp(hour, F.lit("'dt='yyyy-MM-dd'/hour='HH"))
        columns.insert(2, F.coalesce(landed, "modified").alias("received_at"))
    return lines.select(*columns)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files at any depth of a folder, as rows of ``file``, ``line_no`` (from 1) and ``line``.

    ``file`` is the path within the folder, so files of one name stay apart. Lines end
    at a line feed, a carriage return or both. Files whose name starts with a dot or an
    underscore are left out, and so is a byte order mark.
    """
    return number_lines(text_blocks(spark.read, spark, path)).drop("modified")


def text_blocks(reader, spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file and block, read by ``spark.read`` or ``spark.readStream``."""
    hadoop_path, fs = _file_system(spark, path)
    status = fs.getFileStatus(hadoop_path)
    folder = status.getPath() if status.isDirectory() else status.getPath().getParent()
    root = folder.toUri().getPath().rstrip("/") + "/"
    # Spark names files by encoded addresses.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    within = F.substring(F.regexp_replace(whole, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), len(root) + 1, 1 << 30)
    return reader.format("text").option("recursiveFileLookup", "true").load(path).select(
        within.alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, modified, line`` of the result of ``text_blocks``.

    Files are read in blocks by many tasks. A line's number is its place in its
    block plus the lines of the file's earlier blocks, so no file is read by one task.
    """
    lines = lines.withColumn("_at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        lines.groupBy("file", "block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines"))
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return lines.join(blocks, ["file", "block"]).select("file", number.alias("line_no"), "modified", "line")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster's setting wins. Only a local session without one gets a fresh
    folder of its own, since a machine-local folder is useless to executors on
    other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        current = tempfile.mkdtemp(prefix="kestrel-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    Used where one expensive result (parsed JSON, fitted features) feeds several
    passes: the work runs once, later passes read only the columns they need, and
    lost executors recompute nothing upstream.
    """
    path = scratch_path(df.sparkSession, "result")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
