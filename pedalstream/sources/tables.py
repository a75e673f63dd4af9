"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pedalstream.schemas import SLOT_SECONDS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob matching the table's path, usable by streaming file sources.

    A streaming file source needs a folder or a glob; the bracket keeps the
    pattern matching exactly the table, whether it is one file or a folder.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(table_path(folder, name))


def slots_around(slots: Iterable[int], reach: int, slot_seconds: int = SLOT_SECONDS) -> list[int]:
    """The given slots and all that lie within ``reach`` seconds of one, in order."""
    found: list[int] = []
    for slot in sorted(slots):
        first = slot - reach
        first -= first % slot_seconds
        if found:
            first = max(first, found[-1] + slot_seconds)
        found.extend(range(first, slot + slot_seconds + reach, slot_seconds))
    return found


def read_slots(spark: SparkSession, path: str, slots: Iterable[int | None], name: str = "bucket") -> DataFrame | None:
    """Rows of a table partitioned by the column ``name`` (slot start, epoch seconds), for the given slots.

    The slot folders are named in one glob instead of listing the files of the
    whole table, whose number grows with its age; absent slots match nothing.
    Returns None when none of the slots exists yet.  The slot None holds the rows without a time.
    """
    names = ("__HIVE_DEFAULT_PARTITION__" if slot is None else str(slot) for slot in slots)
    pattern = f"{path}/{name}={{{','.join(names)}}}"
    try:
        return spark.read.option("basePath", path).parquet(pattern)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
