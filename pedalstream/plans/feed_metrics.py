"""Window metrics and rankings over the message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.operators import metrics as M
from pedalstream.operators import ranking as R
from pedalstream.operators.quantiles import lower_quantiles
from pedalstream.operators.revisions import first_parse_per_trip
from pedalstream.plans.common import feed_trips
from pedalstream.plans.common import (
    MESSAGE_TRIPS_SQL,
    metrics_select_sql,
    top_k_sql,
    window_metrics_sql,
    windows_sql,
)

DAY = 86_400
HOUR = 3_600
WINDOW = ["window_start", "window_end"]


def trip_metrics(spark: SparkSession, folder: str, length: int = 10, slide: int = 10) -> DataFrame:
    """Per arrival window: longest, shortest, mean and median trip, median age."""
    return M.window_metrics(feed_trips(spark, folder), length, slide)


def daily_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trip metrics per UTC day of arrival."""
    return trip_metrics(spark, folder, DAY, DAY)


def event_time_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trip metrics per UTC day of trip start, so late lines revise only their own day."""
    trips = feed_trips(spark, folder).where(F.col("start_time").isNotNull())
    return M.window_metrics(trips, DAY, DAY, time_col="start_time")


def distinct_trip_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics counting each trip once, whatever the redeliveries.

    A trip keeps the parse of its earliest published line (then smallest
    message id); its day is that line's arrival day.
    """
    trips = feed_trips(spark, folder, keep=["message_id"])
    once = first_parse_per_trip(trips)
    return M.window_metrics(once, DAY, DAY)


def station_counts(spark: SparkSession, folder: str, length: int = 10, slide: int = 10) -> DataFrame:
    """Trips per window, direction and station name."""
    trips = M.windowed(feed_trips(spark, folder), length, slide)
    return R.station_counts(trips, WINDOW)


def top_origin_stations(
    spark: SparkSession, folder: str, length: int = 10, slide: int = 10, k: int = 10
) -> DataFrame:
    """The k busiest origin stations per arrival window."""
    trips = M.windowed(feed_trips(spark, folder), length, slide)
    return R.top_stations(trips, WINDOW, "from", k)


def top_destination_stations(
    spark: SparkSession, folder: str, length: int = 10, slide: int = 10, k: int = 10
) -> DataFrame:
    """The k busiest destination stations per arrival window."""
    trips = M.windowed(feed_trips(spark, folder), length, slide)
    return R.top_stations(trips, WINDOW, "to", k)


def top_routes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per arrival day, the k most travelled (origin, destination) name pairs."""
    trips = M.windowed(feed_trips(spark, folder), DAY, DAY).where(
        F.col("from_station_name").isNotNull() & F.col("to_station_name").isNotNull()
    )
    counts = trips.groupBy(*WINDOW, "from_station_name", "to_station_name").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    return R.top_k(counts, WINDOW, ["from_station_name", "to_station_name"], k)


def median_duration_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median duration and trip count per origin station id."""
    out = lower_quantiles(
        feed_trips(spark, folder),
        ["from_station_id"],
        F.col("trip_duration"),
        {"median": 0.5},
        "trip_count",
    )
    return out.select(
        "from_station_id", "trip_count", F.col("median").cast("double").alias("median_trip_duration")
    )


def median_duration_by_user_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower median and truncated mean duration per rider type (NULL included)."""
    m = M.trip_metrics(feed_trips(spark, folder), ["user_type"], with_count=True)
    return m.select("user_type", "trip_count", "median_trip_duration", "avg_trip_duration")


def approx_median_duration(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """Per arrival day, trip count and a median duration within n/accuracy in rank."""
    trips = M.windowed(feed_trips(spark, folder), DAY, DAY)
    return trips.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("trip_duration", 0.5, accuracy).cast("double").alias("approx_median_duration"),
    )


def approx_window_metrics(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """Hourly metrics: exact extremes and mean, medians from bounded summaries."""
    return M.approx_window_metrics(feed_trips(spark, folder), HOUR, HOUR, accuracy)


def approx_top_stations(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per arrival day, the k busiest origin stations with their counts.

    Counting (day, station) pairs is already a map-side-combined aggregation
    whose output is bounded by days x stations, so exact counts cost no more
    than a sketch here and trivially meet any error bound.
    """
    trips = M.windowed(feed_trips(spark, folder), DAY, DAY)
    top = R.top_stations(trips, WINDOW, "from", k)
    return top.select(*WINDOW, "rank", "station_name", F.col("trip_count").alias("est_count"))


def rider_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed trip's rider age in its start year (NULL for -1 or missing)."""
    trips = feed_trips(spark, folder)
    return trips.select("trip_id", "arrival_time", M.rider_age(F.col("start_time"), F.col("birth_year")).alias("rider_age"))


__all__ = [
    "approx_median_duration",
    "approx_top_stations",
    "approx_window_metrics",
    "daily_trip_metrics",
    "distinct_trip_metrics",
    "event_time_trip_metrics",
    "median_duration_by_station",
    "median_duration_by_user_type",
    "rider_ages",
    "station_counts",
    "top_destination_stations",
    "top_origin_stations",
    "top_routes",
    "trip_metrics",
]


# Reference SQL (DuckDB) for each job above, over the same tables, used by the
# tests to check the Spark jobs.

TRIP_METRICS_SQL = window_metrics_sql(MESSAGE_TRIPS_SQL, "trips", 10, 10)
DAILY_TRIP_METRICS_SQL = window_metrics_sql(MESSAGE_TRIPS_SQL, "trips", DAY, DAY)
EVENT_TIME_TRIP_METRICS_SQL = window_metrics_sql(MESSAGE_TRIPS_SQL, "trips", DAY, DAY, "start_time")
DISTINCT_TRIP_METRICS_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + """,
first_trips AS (
  SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY arrival_time, message_id) = 1
),
"""
    + windows_sql("first_trips", DAY, DAY).strip()
    + metrics_select_sql("window_start, window_end")
)
TOP_ORIGIN_STATIONS_SQL = top_k_sql(MESSAGE_TRIPS_SQL, "trips", 10, 10, "from_station_name")
TOP_DESTINATION_STATIONS_SQL = top_k_sql(MESSAGE_TRIPS_SQL, "trips", 10, 10, "to_station_name")
STATION_COUNTS_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("trips", 10, 10).strip()
    + """
SELECT window_start, window_end, 'from' AS direction, from_station_name AS station_name, count(*) AS trip_count
FROM windowed WHERE from_station_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT window_start, window_end, 'to', to_station_name, count(*)
FROM windowed WHERE to_station_name IS NOT NULL GROUP BY ALL"""
)
TOP_ROUTES_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("trips", DAY, DAY).strip()
    + """,
counted AS (
  SELECT window_start, window_end, from_station_name, to_station_name, count(*) AS trip_count
  FROM windowed WHERE from_station_name IS NOT NULL AND to_station_name IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, from_station_name, to_station_name, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                               ORDER BY trip_count DESC, from_station_name, to_station_name) AS rank
  FROM counted)
WHERE rank <= 10"""
)
MEDIAN_DURATION_BY_STATION_SQL = MESSAGE_TRIPS_SQL + """
SELECT from_station_id, count(*) AS trip_count,
       CAST(quantile_disc(trip_duration, 0.5) AS DOUBLE) AS median_trip_duration
FROM trips GROUP BY from_station_id"""
MEDIAN_DURATION_BY_USER_TYPE_SQL = MESSAGE_TRIPS_SQL + """
SELECT user_type, count(*) AS trip_count,
       CAST(quantile_disc(trip_duration, 0.5) AS DOUBLE) AS median_trip_duration,
       CAST(sign(sum(trip_duration)) * (CAST(abs(trunc(sum(trip_duration) * 100)) AS HUGEINT) // count(*)) / 100.0
            AS DECIMAL(18,2)) AS avg_trip_duration
FROM trips GROUP BY user_type"""
RIDER_AGES_SQL = MESSAGE_TRIPS_SQL + """
SELECT trip_id, arrival_time, CAST(rider_age AS INTEGER) AS rider_age FROM trips"""
HOURLY_SLIDING_METRICS_SQL = window_metrics_sql(MESSAGE_TRIPS_SQL, "trips", HOUR, 600)
HOURLY_TOP_STATIONS_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("trips", HOUR, HOUR).strip()
    + """,
counted AS (
  SELECT window_start, window_end, 'from' AS direction, from_station_name AS station_name, count(*) AS trip_count
  FROM windowed WHERE from_station_name IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT window_start, window_end, 'to', to_station_name, count(*)
  FROM windowed WHERE to_station_name IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end, direction, CAST(rank AS INTEGER) AS rank, station_name, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end, direction
                               ORDER BY trip_count DESC, station_name) AS rank FROM counted)
WHERE rank <= 10"""
)
