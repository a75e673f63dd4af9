"""Fleet jobs over the trip archive: bikes moved between trips, and bikes in use at once.

Each archived trip counts once (:func:`first_archived`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstream.functions.convert import utc_date
from pedalstream.operators.neighbours import with_previous
from pedalstream.operators.revisions import first_per_key
from pedalstream.plans.common import archive

FIRST_ARCHIVED = ["batch_id", "arrival_time", "start_time", "end_time", "bike_id", "from_station_id", "to_station_id"]


def first_archived(rows: DataFrame) -> DataFrame:
    """Each trip once: its row of lowest batch_id, then earliest times, then smallest ids."""
    return first_per_key(rows, ["trip_id"], [F.col(c).asc_nulls_last() for c in FIRST_ARCHIVED])


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that start at another station than the one where the bike's last trip ended.

    Someone moved the bike in between, or a trip is missing.  Trips without a
    start time are left out; overlapping trips are treated alike.
    """
    trips = first_archived(archive(spark, folder)).where(F.col("start_time").isNotNull())
    trips = trips.select("trip_id", "bike_id", "start_time", "end_time", "from_station_id", "to_station_id")
    followed = with_previous(
        trips, ["bike_id"], utc_date(F.col("start_time")), ["start_time", "trip_id"], ["trip_id", "to_station_id", "end_time"]
    )
    return followed.where(F.col("from_station_id") != F.col("previous.to_station_id")).select(
        "trip_id",
        "bike_id",
        F.col("previous.trip_id").alias("previous_trip_id"),
        F.col("previous.to_station_id").alias("moved_from"),
        F.col("from_station_id").alias("moved_to"),
        F.col("previous.end_time").alias("left_at"),
        F.col("start_time").alias("found_at"),
    )


def peak_bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the most trips under way at one time and when that was first reached.

    Starts and ends are summed per instant; each day then adds up its own changes
    on top of what the days before it left under way, so days run in parallel.
    """
    trips = first_archived(archive(spark, folder)).where(F.col("end_time") > F.col("start_time"))
    change = F.explode(
        F.array(
            F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")),
        )
    )
    changes = trips.select(change.alias("c")).groupBy("c.at").agg(F.sum("c.change").alias("change"))
    changes = changes.withColumn("day", utc_date(F.col("at")))

    # One row a day: what was under way when it began, also for days without a start or an end.
    days = Window.orderBy("day")
    daily = changes.groupBy("day").agg(F.sum("change").alias("net"))
    daily = daily.select("day", F.lead("day").over(days).alias("next"), "net", F.sum("net").over(days).alias("after"))
    begun = daily.select(
        F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "day"))).alias("on"), "day", "net", "after"
    ).select(F.col("on").alias("day"), F.when(F.col("on") == F.col("day"), F.col("after") - F.col("net")).otherwise(F.col("after")).alias("carried"))

    # Midnight counts as an instant of its day, whether or not something changes then.
    midnight = F.timestamp_seconds(F.unix_date("day") * F.lit(86_400).cast("bigint"))
    instants = changes.select("day", "at", "change").unionByName(
        begun.select("day", midnight.alias("at"), F.col("carried").alias("change"))
    )
    instants = instants.groupBy("day", "at").agg(F.sum("change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    peak = F.max(F.struct(F.col("level"), (-F.unix_micros("at")).alias("earliest"))).alias("peak")
    peaks = instants.withColumn("level", level).where(F.col("level") > 0).groupBy("day").agg(peak)
    return peaks.select(
        "day", F.col("peak.level").alias("peak_trips"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_time")
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests.
_FIRST_ARCHIVED_SQL = """
WITH trips AS (
  SELECT trip_id, bike_id, from_station_id, to_station_id,
         timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time
  FROM trip_archive
  QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY batch_id, arrival_time, trip_archive.start_time NULLS LAST, trip_archive.end_time NULLS LAST,
             bike_id, from_station_id, to_station_id) = 1
)"""
BIKE_RELOCATIONS_SQL = _FIRST_ARCHIVED_SQL + """
SELECT trip_id, bike_id, previous_trip_id, moved_from, from_station_id AS moved_to, left_at, start_time AS found_at
FROM (
  SELECT *, lag(trip_id) OVER bike AS previous_trip_id, lag(to_station_id) OVER bike AS moved_from,
         lag(end_time) OVER bike AS left_at
  FROM trips WHERE start_time IS NOT NULL
  WINDOW bike AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
WHERE moved_from <> from_station_id"""
# Counts the trips under way at every start and every midnight, where alone a peak can begin.
PEAK_BIKES_IN_USE_SQL = _FIRST_ARCHIVED_SQL + """
, ridden AS (SELECT start_time AS s, end_time AS e FROM trips WHERE end_time > start_time),
instants AS (
  SELECT s AS moment FROM ridden
  UNION
  SELECT unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) FROM ridden
),
levels AS (
  SELECT moment, count(*) AS level FROM instants JOIN ridden ON s <= moment AND e > moment GROUP BY moment
)
SELECT CAST(moment AS DATE) AS day, level AS peak_trips, moment AS peak_time
FROM levels QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY level DESC, moment) = 1"""
