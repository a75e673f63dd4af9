"""Reading and merging the append-only result logs.

The streaming report publishes a window again every time a micro-batch
touches it (a revision, with a higher batch_id), and a replayed micro-batch
publishes the same values again.  These jobs turn such logs into current
state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.operators.revisions import (
    METRIC_VALUES,
    WINDOW_KEY,
    latest_lists,
    latest_revision,
    merge_window_revisions,
    merged_view,
)
from pedalstream.functions.convert import utc_date
from pedalstream.settings import new_run_dir, use_utc, work_root
from pedalstream.sinks.files import overwrite_partitions
from pedalstream.sources.tables import load_table


def latest_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The latest revision of every (run, window) in the metrics log."""
    use_utc(spark)
    log = load_table(spark, folder, "metric_log")
    return latest_revision(log).select(*WINDOW_KEY, "batch_id", *METRIC_VALUES, "published_at")


def latest_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ranking of every (run, window, direction) in the ranking log."""
    use_utc(spark)
    log = load_table(spark, folder, "ranking_log")
    lists = latest_lists(log, WINDOW_KEY + ["direction"])
    return lists.select(*WINDOW_KEY, "direction", "rank", "batch_id", "station_name", "trip_count")


def merge_into_table(spark: SparkSession, updates: DataFrame, table: str) -> None:
    """Upsert metric revisions into the keyed table at ``table``.

    The table is partitioned by run_id and window day.  Only partitions that
    receive updates are read, merged and rewritten; the merged rows are
    checkpointed first, so the rewrite never reads the files it replaces.
    """
    work_root(spark)
    updates = updates.withColumn("window_day", utc_date(F.col("window_start")))
    days = updates.agg(F.min("window_day").alias("first"), F.max("window_day").alias("last")).first()
    try:
        current = spark.read.parquet(table).where(F.col("window_day").between(days["first"], days["last"]))
        touched = updates.select("run_id", "window_day").distinct()
        current = current.join(touched, ["run_id", "window_day"], "left_semi").drop("window_day")
    except Exception as err:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        current = None
    merged = merge_window_revisions(updates.drop("window_day"), current)
    merged = merged.withColumn("window_day", utc_date(F.col("window_start"))).checkpoint(eager=True)
    overwrite_partitions(merged, table, ["run_id", "window_day"])


def merge_window_metrics(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert the metrics log into a table keyed by (run_id, window_start, window_end).

    Merging the same log again changes nothing.  The table read back holds, per
    window, the metrics of its latest revision, the earliest and latest
    publication, and the number of distinct revisions.
    """
    use_utc(spark)
    table = table or new_run_dir(spark, "merge_window_metrics")
    log = load_table(spark, folder, "metric_log")
    merge_into_table(spark, log, table)
    # The run id is part of the folder names, which are read back as INT.
    merged = spark.read.parquet(table).withColumn("run_id", F.col("run_id").cast("bigint"))
    return merged_view(merged.drop("window_day"))


def publication_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per published batch and window, which of its three results the logs hold.

    A window without its metrics or one of its rankings was left half published
    by a crash, or none of its trips names a station.
    """
    use_utc(spark)
    key = ["run_id", "batch_id", "window_start", "window_end"]
    metrics = load_table(spark, folder, "metric_log").select(*key, F.lit("metrics").alias("part"), "published_at")
    rankings = load_table(spark, folder, "ranking_log").select(*key, F.col("direction").alias("part"), "published_at")

    def has(part: str) -> Column:
        return F.coalesce(F.bool_or(F.col("part") == part), F.lit(False))

    return metrics.unionByName(rankings).groupBy(*key).agg(
        has("metrics").alias("has_metrics"),
        has("from").alias("has_from"),
        has("to").alias("has_to"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_METRIC_LOG_SQL = """
WITH log AS (
  SELECT run_id, batch_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
         max_trip_duration, min_trip_duration, avg_trip_duration, median_trip_duration, median_rider_age,
         timezone('UTC', published_at) AS published_at
  FROM metric_log
)"""
LATEST_WINDOW_METRICS_SQL = _METRIC_LOG_SQL + """
SELECT run_id, window_start, window_end, batch_id, max_trip_duration, min_trip_duration, avg_trip_duration,
       median_trip_duration, median_rider_age, published_at
FROM log
QUALIFY row_number() OVER (PARTITION BY run_id, window_start, window_end
                           ORDER BY batch_id DESC, published_at DESC) = 1"""
MERGE_WINDOW_METRICS_SQL = _METRIC_LOG_SQL + """
, latest AS (
  SELECT * FROM log
  QUALIFY row_number() OVER (PARTITION BY run_id, window_start, window_end
                             ORDER BY batch_id DESC, published_at DESC) = 1
), summary AS (
  SELECT run_id, window_start, window_end, min(published_at) AS first_published_at,
         count(DISTINCT batch_id) AS revisions
  FROM log GROUP BY ALL
)
SELECT l.run_id, l.window_start, l.window_end, l.batch_id, l.max_trip_duration, l.min_trip_duration,
       l.avg_trip_duration, l.median_trip_duration, l.median_rider_age, l.published_at,
       s.first_published_at, s.revisions
FROM latest l JOIN summary s USING (run_id, window_start, window_end)"""
LATEST_TOP_STATIONS_SQL = """
WITH log AS (
  SELECT run_id, batch_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
         direction, rank, station_name, trip_count, timezone('UTC', published_at) AS published_at
  FROM ranking_log
), newest AS (
  SELECT run_id, window_start, window_end, direction, max(batch_id) AS b
  FROM log GROUP BY ALL
), newest_time AS (
  SELECT l.run_id, l.window_start, l.window_end, l.direction, n.b, max(l.published_at) AS p
  FROM log l JOIN newest n USING (run_id, window_start, window_end, direction)
  WHERE l.batch_id = n.b GROUP BY ALL
)
SELECT DISTINCT l.run_id, l.window_start, l.window_end, l.direction, l.rank, l.batch_id, l.station_name, l.trip_count
FROM log l JOIN newest_time n USING (run_id, window_start, window_end, direction)
WHERE l.batch_id = n.b AND l.published_at = n.p"""

PUBLICATION_GAPS_SQL = """
WITH windows AS (
  SELECT run_id, batch_id, window_start, window_end FROM metric_log
  UNION
  SELECT run_id, batch_id, window_start, window_end FROM ranking_log
), times AS (
  SELECT run_id, batch_id, window_start, window_end, published_at FROM metric_log
  UNION ALL
  SELECT run_id, batch_id, window_start, window_end, published_at FROM ranking_log
)
SELECT w.run_id, w.batch_id, timezone('UTC', w.window_start) AS window_start, timezone('UTC', w.window_end) AS window_end,
  (w.run_id, w.batch_id, w.window_start, w.window_end)
    IN (SELECT (run_id, batch_id, window_start, window_end) FROM metric_log) AS has_metrics,
  (w.run_id, w.batch_id, w.window_start, w.window_end)
    IN (SELECT (run_id, batch_id, window_start, window_end) FROM ranking_log WHERE direction = 'from') AS has_from,
  (w.run_id, w.batch_id, w.window_start, w.window_end)
    IN (SELECT (run_id, batch_id, window_start, window_end) FROM ranking_log WHERE direction = 'to') AS has_to,
  timezone('UTC', min(published_at)) AS first_published_at, timezone('UTC', max(published_at)) AS last_published_at
FROM windows w JOIN times USING (run_id, batch_id, window_start, window_end)
GROUP BY ALL"""
