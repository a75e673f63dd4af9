"""Landing-folder CSV files, read as text lines with their lineage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstream.schemas import FEED_LINE_SCHEMA
from pedalstream.sources.tables import table_glob

# The line counts of at most this many file splits (about 50 MB) are sent to every executor.
BROADCAST_SPLITS = 250_000


def read_feed_files(
    spark: SparkSession,
    pattern: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Text lines of every file matching ``pattern``.

    Columns: ``file_path``, ``line`` (without its line feed; a carriage return
    stays) and ``arrival_time``, the file's modification time.  As a stream,
    each new file is read once and the file log is kept in the query's
    checkpoint.  Nothing is parsed or filtered.
    """
    if streaming:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(pattern)
    else:
        raw = spark.read.format("text").option("lineSep", "\n").load(pattern)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
    )


@contextmanager
def numbered_files(spark: SparkSession, paths: str | list[str]) -> Iterator[DataFrame]:
    """Lines of files with their numbers: ``file_path``, ``line_number`` (from 1), ``line``, ``arrival_time``.

    A file may be cut into any number of splits that different tasks read.  A
    first pass counts the lines of each split; a running sum over the splits of
    a file gives the number its lines start from, so no file is sorted or read
    by one task.  The counts are joined to the lines, by broadcast up to
    ``BROADCAST_SPLITS`` splits.

    Both passes must cut the files alike.  Spark cuts them by the number of
    cores at hand, which changes as executors come and go, so that number is
    held while the context is open; use the lines only inside it.  A split
    without a count fails the job instead of numbering lines wrongly.
    """
    key = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(key, None)
    if before is None:
        spark.conf.set(key, str(spark.sparkContext.defaultParallelism))
    lines = spark.read.format("text").option("lineSep", "\n").load(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
    )
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = splits.select(
        "file_path", "_split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    ).persist()
    try:
        small = starts.count() <= BROADCAST_SPLITS
        found = lines.join(F.broadcast(starts) if small else starts, ["file_path", "_split"], "left")
        missing = F.raise_error(F.concat(F.lit("lines were not counted in "), "file_path")).cast("bigint")
        yield found.select(
            "file_path", F.coalesce(F.col("_at") + F.col("_shift"), missing).alias("line_number"), "line", "arrival_time"
        )
    finally:
        starts.unpersist()
        if before is None:
            spark.conf.unset(key)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files matching ``pattern``, unread: ``file_path``, ``arrival_time``, ``size`` and ``source``, the path to load."""
    return spark.read.format("binaryFile").load(pattern).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("modificationTime").alias("arrival_time"),
        F.col("length").alias("size"),
        F.col("path").alias("source"),
    )


def literal_path(path: str) -> str:
    """``path`` with the characters escaped that a reader takes for a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def feed_table_lines(lines_table: DataFrame) -> DataFrame:
    """A stored landing-line table (file_path, line_number, line, modified_time)
    as lines: ``file_path``, ``line_number``, ``line`` and ``arrival_time``."""
    return lines_table.select(
        "file_path", "line_number", "line", F.col("modified_time").alias("arrival_time")
    )


def stream_feed_table(
    spark: SparkSession, folder: str, name: str = "feed_lines", max_files: int | None = None
) -> DataFrame:
    """Replay a stored landing-line table as a stream of lines."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return feed_table_lines(reader.parquet(table_glob(folder, name)))
