"""Jobs over the typed trip archive written by earlier runs.

The archive holds a trip again whenever a later micro-batch re-archived it.
Unless a job says otherwise each trip counts once, with the values of its row
of lowest batch_id, then earliest arrival (:func:`first_delivery`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.functions.convert import utc_date, utc_instant
from pedalstream.functions.windows import arrival_slot, check_window, window_struct
from pedalstream.operators import metrics as M
from pedalstream.operators import quantiles as Q
from pedalstream.operators import ranking as R
from pedalstream.operators.revisions import first_delivery, first_per_key
from pedalstream.plans.common import (
    ARCHIVE_TRIPS_SQL,
    archive,
    top_k_sql,
    truncated_mean_sql,
    truncated_sql,
    window_metrics_sql,
    windows_sql,
)
from pedalstream.schemas import MEASURED, SLOT_SECONDS, TRIP_COLUMNS
from pedalstream.settings import new_run_dir
from pedalstream.sinks.files import overwrite_partitions

DAY = 86_400
HOUR = 3_600
WINDOW = ["window_start", "window_end"]


def unique_trips(spark: SparkSession, folder: str) -> DataFrame:
    return first_delivery(archive(spark, folder))


def overall_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row over the whole archive, each trip once."""
    m = M.trip_metrics(unique_trips(spark, folder), [], with_count=True)
    return m.select("trip_count", *M.METRIC_COLUMNS)


def sliding_trip_metrics(spark: SparkSession, folder: str, length: int = 3 * DAY, slide: int = DAY) -> DataFrame:
    """Metrics over overlapping arrival windows, every archive row counted."""
    check_window(length, slide)
    return M.window_metrics(archive(spark, folder), length, slide)


def window_assignment(spark: SparkSession, folder: str, length: int = HOUR, slide: int = 600) -> DataFrame:
    """Every (archive row, window) pair: length // slide rows per archive row."""
    rows = archive(spark, folder).select("trip_id", "batch_id", "arrival_time")
    w = window_struct(F.col("arrival_time"), length, slide)
    return rows.select(
        "trip_id", "batch_id", "arrival_time", w.start.alias("window_start"), w.end.alias("window_end")
    )


def hourly_top_origin_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per arrival hour, the k busiest origin station names."""
    trips = M.windowed(unique_trips(spark, folder), HOUR, HOUR)
    return R.top_stations(trips, WINDOW, "from", k)


def top_bikes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per arrival day, the k most used bikes."""
    trips = M.windowed(unique_trips(spark, folder), DAY, DAY)
    counts = trips.groupBy(*WINDOW, "bike_id").agg(F.count(F.lit(1)).alias("trip_count"))
    return R.top_k(counts, WINDOW, ["bike_id"], k)


def duration_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower quartiles of duration per origin station id."""
    q = Q.lower_quantiles(
        unique_trips(spark, folder),
        ["from_station_id"],
        F.col("trip_duration"),
        {"q25": 0.25, "q50": 0.5, "q75": 0.75},
        "trip_count",
    )
    return q.select("from_station_id", "trip_count", "q25", "q50", "q75")


def approx_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate duration quartiles per origin station from bounded summaries."""
    trips = unique_trips(spark, folder)
    qs = F.percentile_approx("trip_duration", [0.25, 0.5, 0.75], accuracy)
    out = trips.groupBy("from_station_id").agg(F.count(F.lit(1)).alias("trip_count"), qs.alias("_q"))
    return out.select(
        "from_station_id",
        "trip_count",
        *[F.col("_q")[i].cast("decimal(18,4)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])],
    )


def median_age_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median rider age per gender text (NULL is its own group)."""
    trips = unique_trips(spark, folder)
    ages = trips.select("gender", M.rider_age(F.col("start_time"), F.col("birth_year")).alias("age"))
    med = Q.lower_quantiles(ages, ["gender"], F.col("age"), {"median": 0.5}, "age_count", keep_empty_groups=True)
    return med.select(
        "gender",
        F.col("age_count").cast("bigint").alias("age_count"),
        F.coalesce(F.col("median").cast("double"), F.lit(0.0)).alias("median_rider_age"),
    )


def station_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Per station id and start day: departures, arrivals and net docked change."""
    trips = unique_trips(spark, folder).where(F.col("start_time").isNotNull())
    day = utc_date(F.col("start_time"))
    moves = trips.select(
        day.alias("day"),
        F.explode(
            F.array(
                F.struct(F.col("from_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("to_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("m"),
    ).select("day", "m.*")
    flows = moves.groupBy("station_id", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return flows.select(
        "station_id", "day", "departures", "arrivals", (F.col("arrivals") - F.col("departures")).alias("net_flow")
    )


def compact_archive(archive_rows: DataFrame) -> DataFrame:
    """Each trip once with its arrival slot; batch_id is dropped.

    Compacting a compacted archive changes nothing: its rows are already one
    per trip and carry the same slot.
    """
    if "batch_id" in archive_rows.columns:
        once = first_delivery(archive_rows)
    else:
        once = first_per_key(archive_rows, ["trip_id"], [F.col("arrival_time").asc_nulls_last()])
    return once.select(*TRIP_COLUMNS, arrival_slot(F.col("arrival_time"), SLOT_SECONDS).alias("bucket"))


def compact_trip_archive(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rewrite the archive one row per trip, partitioned by arrival slot.

    Only the slots present in the input are overwritten; other slots already
    under ``target`` stay.  Returns the compacted table read back.
    """
    target = target or new_run_dir(spark, "compact_trip_archive")
    overwrite_partitions(compact_archive(archive(spark, folder)), target, ["bucket"])
    return spark.read.parquet(target).select(*TRIP_COLUMNS, F.col("bucket").cast("bigint"))


def utc_day(at: _dt.datetime) -> _dt.datetime:
    """The start of a point's day in UTC; without a zone it is in UTC."""
    at = at.astimezone(_dt.timezone.utc) if at.tzinfo else at
    return _dt.datetime(at.year, at.month, at.day)


def backfill(
    archive_rows: DataFrame,
    root: str,
    length: int = 10,
    slide: int = 10,
    since=None,
    until=None,
    k: int = 10,
) -> None:
    """Rebuild window metrics and top stations from the archive.

    Each trip counts once.  Results are stored by UTC day of window start
    under ``root/metrics`` and ``root/top_stations``; only the days rebuilt
    are overwritten.  ``since`` and ``until`` (datetimes) limit the rebuild to
    windows starting in that range, widened to whole days so every window of
    an overwritten day is rebuilt; rows up to one window length after
    ``until`` are read so the last windows are complete.
    """
    check_window(length, slide)
    reach = _dt.timedelta(seconds=length)
    first = utc_day(since) if since is not None else None
    end = utc_day(until) + _dt.timedelta(days=1) if until is not None else None

    def between(rows: DataFrame, time_col: str, low: _dt.datetime | None, high: _dt.datetime | None) -> DataFrame:
        rows = rows if low is None else rows.where(F.col(time_col) >= utc_instant(low))
        return rows if high is None else rows.where(F.col(time_col) < utc_instant(high))

    span = "arrival_time", first and first - reach, end and end + reach
    # Only trips with a row in the range can have their first delivery there.
    own = between(archive_rows, *span).select("trip_id").distinct()
    limited = archive_rows.join(own, "trip_id", "left_semi")
    rows = first_delivery(archive_rows) if first is None and end is None else between(first_delivery(limited), *span)

    def wanted(counts: DataFrame) -> DataFrame:
        return between(counts, "window_start", first, end)

    day = utc_date(F.col("window_start")).alias("window_day")
    slides = M.windowed(rows, slide, slide).select(*WINDOW, *MEASURED).persist()
    try:
        metrics = M.slide_metrics(slides, length, slide, wanted)
        overwrite_partitions(metrics.select("*", day), f"{root}/metrics", ["window_day"])
        top = R.slide_top_stations(slides, length, slide, k, wanted)
        overwrite_partitions(top.select("*", day), f"{root}/top_stations", ["window_day"])
    finally:
        slides.unpersist()


def backfill_window_report(spark: SparkSession, folder: str, length: int = 10, slide: int = 10, root: str | None = None) -> DataFrame:
    """Rebuild window metrics and top stations for the whole archive."""
    root = root or new_run_dir(spark, "backfill_window_report")
    backfill(archive(spark, folder), root, length, slide)
    return spark.read.parquet(f"{root}/metrics").select(*WINDOW, *M.METRIC_COLUMNS)


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day of each trip's first delivery: trips, archive rows and
    trips archived more than once (re-archived by a later micro-batch, or
    repeated), to watch how much the archive over-counts."""
    per_trip = archive(spark, folder).groupBy("trip_id").agg(
        F.min(F.struct("batch_id", "arrival_time")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    first = per_trip.select(F.col("first.arrival_time").alias("arrival_time"), "copies")
    return (
        M.windowed(first, DAY, DAY)
        .groupBy(*WINDOW)
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("copies").cast("bigint").alias("archive_rows"),
            F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("rearchived_trips"),
        )
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests.
OVERALL_TRIP_METRICS_SQL = ARCHIVE_TRIPS_SQL + f"""
SELECT count(*) AS trip_count,
  {truncated_sql('max(trip_duration)')} AS max_trip_duration,
  {truncated_sql('min(trip_duration)')} AS min_trip_duration,
  {truncated_mean_sql('sum(trip_duration)', 'count(trip_duration)')} AS avg_trip_duration,
  CAST(quantile_disc(trip_duration, 0.5) AS DOUBLE) AS median_trip_duration,
  CAST(coalesce(quantile_disc(rider_age, 0.5), 0) AS DOUBLE) AS median_rider_age
FROM unique_trips"""
SLIDING_TRIP_METRICS_SQL = window_metrics_sql(ARCHIVE_TRIPS_SQL, "archive", 3 * DAY, DAY)
WINDOW_ASSIGNMENT_SQL = (
    ARCHIVE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("archive", HOUR, 600).strip()
    + "\nSELECT trip_id, batch_id, arrival_time, window_start, window_end FROM windowed"
)
HOURLY_TOP_ORIGIN_STATIONS_SQL = top_k_sql(ARCHIVE_TRIPS_SQL, "unique_trips", HOUR, HOUR, "from_station_name")
TOP_BIKES_SQL = (
    ARCHIVE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("unique_trips", DAY, DAY).strip()
    + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, bike_id, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end ORDER BY trip_count DESC, bike_id) AS rank
  FROM (SELECT window_start, window_end, bike_id, count(*) AS trip_count FROM windowed GROUP BY ALL))
WHERE rank <= 10"""
)
DURATION_QUARTILES_SQL = ARCHIVE_TRIPS_SQL + """
SELECT from_station_id, count(*) AS trip_count,
  quantile_disc(trip_duration, 0.25) AS q25, quantile_disc(trip_duration, 0.5) AS q50,
  quantile_disc(trip_duration, 0.75) AS q75
FROM unique_trips GROUP BY from_station_id"""
MEDIAN_AGE_BY_GENDER_SQL = ARCHIVE_TRIPS_SQL + """
SELECT gender, count(rider_age) AS age_count,
  CAST(coalesce(quantile_disc(rider_age, 0.5), 0) AS DOUBLE) AS median_rider_age
FROM unique_trips GROUP BY gender"""
STATION_NET_FLOW_SQL = ARCHIVE_TRIPS_SQL + """
, moves AS (
  SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS dep, 0 AS arr
  FROM unique_trips WHERE start_time IS NOT NULL
  UNION ALL
  SELECT to_station_id, CAST(start_time AS DATE), 0, 1 FROM unique_trips WHERE start_time IS NOT NULL
)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM moves GROUP BY ALL"""
COMPACT_TRIP_ARCHIVE_SQL = ARCHIVE_TRIPS_SQL + """
SELECT trip_id, start_time, end_time, bike_id, trip_duration, from_station_id, from_station_name,
  to_station_id, to_station_name, user_type, gender, birth_year, arrival_time, raw_line,
  CAST(epoch(arrival_time) AS BIGINT) // 600 * 600 AS bucket
FROM unique_trips"""
BACKFILL_WINDOW_REPORT_SQL = window_metrics_sql(ARCHIVE_TRIPS_SQL, "unique_trips", 10, 10)
ARCHIVE_DUPLICATES_SQL = ARCHIVE_TRIPS_SQL + """
, per_trip AS (
  SELECT trip_id, arg_min(arrival_time, (batch_id, arrival_time)) AS first_arrival, count(*) AS copies
  FROM archive GROUP BY trip_id
)
SELECT make_timestamp(epoch_us(first_arrival) // 86400000000 * 86400000000) AS window_start,
       make_timestamp(epoch_us(first_arrival) // 86400000000 * 86400000000 + 86400000000) AS window_end,
       count(*) AS trip_count, CAST(sum(copies) AS BIGINT) AS archive_rows,
       count(*) FILTER (WHERE copies > 1) AS rearchived_trips
FROM per_trip GROUP BY ALL"""
