"""File-backed outputs that are safe to write again.

Every write replaces exactly the partitions it carries (dynamic partition
overwrite), so a repeated write of the same micro-batch or rebuild leaves one
copy, and partitions it does not carry are untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Shuffle partitions of a write into folders.  Where a shuffle partition is too large for one
# task, each of its tasks writes a file into every folder it holds, so partitions are kept small.
WRITE_PARTITIONS = 4096


def by_folder(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of a folder brought together, in few tasks; only a folder with a large share of the rows gets several.

    A micro-batch has one batch id: where that alone names the folder, as many tasks write it as the rows call for.
    """
    if partition_by == ["batch_id"]:
        return df.hint("rebalance")
    return df.hint("rebalance", WRITE_PARTITIONS, *partition_by)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    fmt: str = "parquet",
    written_before: bool = True,
    rebalance: bool = True,
) -> None:
    """Write ``df`` under ``path``, replacing only the partitions present in ``df``.

    If the caller knows that none of them was ``written_before`` (see
    :func:`begin_once`), the write adds its files without looking for old ones,
    which takes a fraction of the time where there are many partitions.

    Rows are rebalanced by the partition columns first, so each output
    partition is written by few tasks (few files); adaptive execution splits a
    partition that holds a large share of the rows over several tasks.  Without
    ``rebalance`` the tasks that make the rows write them, which saves a shuffle
    where these tasks have about equally many rows of a single partition.

    Into a table that does not exist yet this is a plain write: there is
    nothing to replace, and it avoids committing each partition folder one at
    a time.  A write that fails before its job commits leaves no visible
    files; one that fails during the commit leaves a table, so its retry
    takes the overwriting path and replaces what was committed.
    """
    rows = by_folder(df, partition_by) if rebalance else df
    writer = rows.write.format(fmt).partitionBy(*partition_by)
    with parallel_small_writes(df.sparkSession):
        if not (written_before and path_exists(df.sparkSession, path)):
            writer.mode("append").save(path)
            return
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Append ``df`` to a file-backed table."""
    if partition_by:
        df = by_folder(df, partition_by)
    w = df.write.format(fmt).mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with parallel_small_writes(df.sparkSession):
        w.save(path)


@contextmanager
def parallel_small_writes(spark: SparkSession) -> Iterator[None]:
    """Let even small writes use several tasks: into many folders, they cost time by the file, not by the byte."""
    key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def begin_once(spark: SparkSession, path: str) -> bool:
    """Leave a mark at ``path``; False if there is one, so that work under it may have been done before."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath))
