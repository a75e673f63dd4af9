"""Choosing one row per key: first deliveries, latest revisions, merges.

Every choice is a ``row_number`` over the key with a total order, filtered to
the first row.  Spark turns that filter into a group limit that also runs
before the shuffle, so at most one row per key and partition is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_rn"


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order``; rows still tied are assumed equal."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def first_delivery(archive: DataFrame) -> DataFrame:
    """Each archived trip once: its row of lowest batch_id, then earliest arrival."""
    return first_per_key(
        archive, ["trip_id"], [F.col("batch_id").asc_nulls_last(), F.col("arrival_time").asc_nulls_last()]
    )


def first_parse_per_trip(trips: DataFrame) -> DataFrame:
    """Each parsed trip once: the line of earliest arrival, then smallest message id."""
    return first_per_key(
        trips, ["trip_id"], [F.col("arrival_time").asc_nulls_last(), F.col("message_id").asc_nulls_last()]
    )


WINDOW_KEY = ["run_id", "window_start", "window_end"]


def latest_revision(log: DataFrame, keys: list[str] = WINDOW_KEY) -> DataFrame:
    """Current state of an append-only log: per key, the row of the highest
    batch_id, with the latest ``published_at`` among that batch's rows."""
    return first_per_key(
        log, keys, [F.col("batch_id").desc_nulls_last(), F.col("published_at").desc_nulls_last()]
    )


def latest_lists(log: DataFrame, list_keys: list[str], item_key: str = "rank") -> DataFrame:
    """Current state of a log of ranked lists.

    A list is replaced as a whole: only rows of its highest batch_id and,
    among those, its latest ``published_at`` survive, even if that list is
    shorter than an older one; identical rows count once.
    """
    w = Window.partitionBy(*list_keys)
    newest = F.max(F.struct("batch_id", "published_at")).over(w)
    current = log.where(F.col("batch_id").isNotNull()).withColumn("_newest", newest).where(
        (F.col("batch_id") == F.col("_newest.batch_id"))
        & (F.col("published_at") == F.col("_newest.published_at"))
    ).drop("_newest")
    return current.dropDuplicates(list_keys + [item_key])


METRIC_VALUES = [
    "max_trip_duration",
    "min_trip_duration",
    "avg_trip_duration",
    "median_trip_duration",
    "median_rider_age",
]


def merge_window_revisions(updates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge metric revisions into a table keyed by (run_id, window_start, window_end).

    A row replaces the stored one when its batch_id is higher, or equal with a
    later ``published_at``.  The table also keeps the earliest publication and
    the set of batch ids seen, so ``revisions`` stays right when the same log
    is merged again.  The merge is associative, commutative and idempotent:
    merging in any order, or twice, gives the same table.
    """
    incoming = updates.select(
        *WINDOW_KEY,
        "batch_id",
        *METRIC_VALUES,
        "published_at",
        F.col("published_at").alias("first_published_at"),
        F.array(F.col("batch_id")).alias("batch_ids"),
    )
    rows = incoming
    if current is not None:
        rows = incoming.unionByName(current.select(*incoming.columns))
    best = F.max(F.struct("batch_id", "published_at", *METRIC_VALUES))
    merged = rows.groupBy(*WINDOW_KEY).agg(
        best.alias("_best"),
        F.min("first_published_at").alias("first_published_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("batch_ids")))).alias("batch_ids"),
    )
    return merged.select(
        *WINDOW_KEY,
        "_best.batch_id",
        *[F.col(f"_best.{c}").alias(c) for c in METRIC_VALUES],
        F.col("_best.published_at").alias("published_at"),
        "first_published_at",
        "batch_ids",
    )


def merged_view(table: DataFrame) -> DataFrame:
    """The merged table with ``revisions``, the number of distinct batch ids."""
    return table.select(
        *WINDOW_KEY,
        "batch_id",
        *METRIC_VALUES,
        "published_at",
        "first_published_at",
        F.size("batch_ids").cast("bigint").alias("revisions"),
    )
