"""Feed health over the message stream: outcomes, completeness, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.functions.convert import utc_date
from pedalstream.functions.windows import arrival_slot
from pedalstream.operators import metrics as M
from pedalstream.operators.neighbours import with_previous
from pedalstream.operators.parsing import recovered_trips, rejects_from_classified, trips_from_classified
from pedalstream.operators import quantiles as Q
from pedalstream.plans.common import MESSAGE_TRIPS_SQL, PARSED_SQL, windows_sql, with_ctes
from pedalstream.plans.common import classified_messages, feed_trips, message_lines
from pedalstream.schemas import RECOVERED_BATCH, SLOT_SECONDS, TRIP_COLUMNS
from pedalstream.settings import new_run_dir, use_utc
from pedalstream.sinks.files import overwrite_partitions
from pedalstream.sources.tables import load_table

DAY = 86_400
WINDOW = ["window_start", "window_end"]


def parse_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trip table parsed from every message, repeats included."""
    return trips_from_classified(classified_messages(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that look like records but cannot become trips, with the reason."""
    return rejects_from_classified(classified_messages(spark, folder))


def decoded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as (message_id, line, arrival_time), in batch."""
    return message_lines(spark, folder, ["message_id"]).select("message_id", "line", "arrival_time")


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per arrival day and outcome (dropped, field_count, bad_number, trip)."""
    lines = M.windowed(classified_messages(spark, folder), DAY, DAY)
    return lines.groupBy(*WINDOW, "outcome").agg(F.count(F.lit(1)).alias("line_count"))


def demographic_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day, trips lacking gender, birth year, both, or neither."""
    trips = M.windowed(feed_trips(spark, folder), DAY, DAY)
    g, b = F.col("gender").isNull(), F.col("birth_year").isNull()

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return trips.groupBy(*WINDOW).agg(
        F.count(F.lit(1)).alias("trip_count"),
        n(~g & ~b)("complete"),
        n(g & ~b)("no_gender"),
        n(~g & b)("no_birth_year"),
        n(g & b)("no_both"),
    )


def arrival_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per start day, how long lines took to arrive after their trip ended."""
    trips = feed_trips(spark, folder).where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    )
    lagged = trips.select(
        utc_date(F.col("start_time")).alias("day"),
        (F.unix_seconds("arrival_time") - F.unix_seconds("end_time")).alias("lag"),
    )
    ranked = Q.running_counts(Q.value_histogram(lagged, ["day"], F.col("lag")), ["day"])
    v, c = F.col(Q._V), F.col(Q._C)
    return ranked.groupBy("day").agg(
        F.max(Q._N).alias("trip_count"),
        F.coalesce(F.sum(F.when(v > 3600, c)), F.lit(0)).cast("bigint").alias("late_count"),
        F.max(v).cast("bigint").alias("max_lag_seconds"),
        Q.lower_quantile_expr(0.5).cast("bigint").alias("median_lag_seconds"),
    )


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Per station id, every distinct name the feed used for it, and named uses."""
    trips = feed_trips(spark, folder)
    uses = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("name")),
                F.struct(F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("name")),
            )
        ).alias("u")
    ).select("u.station_id", "u.name").where(F.col("name").isNotNull())
    per_name = uses.groupBy("station_id", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("n").alias("uses"),
    )


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages seen more than once, with their delivery span.

    Copies are compared through their smallest and largest payload, so no
    group is collected: equal extremes mean every copy is byte-identical.
    """
    use_utc(spark)
    msgs = load_table(spark, folder, "feed_messages")
    return (
        msgs.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("publish_time").alias("first_publish_time"),
            F.max("publish_time").alias("last_publish_time"),
            F.max("delivery_attempt").alias("max_delivery_attempt"),
            (F.min("payload") == F.max("payload")).alias("same_payload"),
        )
        .where(F.col("copies") > 1)
    )


def recover_rejected_trips(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Trips won back from lines rejected for their quoting, added to the trip archive.

    The feed's repair undoes the first quoted part of a line only; lines with
    more (a long duration and a station name with a comma) end up with too many
    fields.  Here every quoted part is honoured.  The trips go to ``archive``
    under a batch id of their own, so another run replaces them.
    """
    archive = archive or new_run_dir(spark, "recover_rejected_trips")
    trips = recovered_trips(message_lines(spark, folder, []))
    bucket = arrival_slot(F.col("arrival_time"), SLOT_SECONDS)
    trips = trips.withColumns({"bucket": bucket, "batch_id": F.lit(RECOVERED_BATCH).cast("bigint")})
    overwrite_partitions(trips, archive, ["bucket", "batch_id"])
    # The schema is given, as an archive without trips has no file to take it from.
    stored = spark.read.schema(trips.schema).parquet(archive)
    return stored.where(F.col("batch_id") == RECOVERED_BATCH).select(*TRIP_COLUMNS)


def feed_outages(spark: SparkSession, folder: str, threshold: int = 3600) -> DataFrame:
    """Times of more than ``threshold`` seconds in which no message was published.

    Two neighbouring messages so far apart never share a slot of that length, so
    the first and last message of every slot are all that has to be compared.
    """
    use_utc(spark)
    times = load_table(spark, folder, "feed_messages").select("publish_time").where("publish_time IS NOT NULL")
    slots = times.groupBy(arrival_slot(F.col("publish_time"), threshold).alias("slot")).agg(
        F.min("publish_time").alias("first"), F.max("publish_time").alias("last")
    )
    followed = with_previous(slots, [], utc_date(F.timestamp_seconds("slot")), ["slot"], ["last"])
    micros = F.unix_micros("first") - F.unix_micros("previous.last")
    return followed.where(micros > threshold * 1_000_000).select(
        F.col("previous.last").alias("silent_from"),
        F.col("first").alias("silent_until"),
        F.floor(micros / 1_000_000).alias("silent_seconds"),
    )


# Reference SQL (DuckDB) for the jobs above, used by the tests.

_TRIP_COLUMNS_SQL = (
    "trip_id, start_time, end_time, bike_id, trip_duration, from_station_id, from_station_name, "
    "to_station_id, to_station_name, user_type, gender, birth_year, arrival_time, raw_line"
)
PARSE_TRIPS_SQL = MESSAGE_TRIPS_SQL + f"\nSELECT {_TRIP_COLUMNS_SQL} FROM trips"
REJECTED_LINES_SQL = MESSAGE_TRIPS_SQL + """
SELECT line, outcome AS reason, arrival_time FROM classified WHERE outcome IN ('field_count', 'bad_number')"""
REJECT_COUNTS_BY_REASON_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("classified", DAY, DAY).strip()
    + """
SELECT window_start, window_end, outcome, count(*) AS line_count FROM windowed GROUP BY ALL"""
)
DEMOGRAPHIC_COMPLETENESS_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("trips", DAY, DAY).strip()
    + """
SELECT window_start, window_end, count(*) AS trip_count,
  count(*) FILTER (WHERE gender IS NOT NULL AND birth_year IS NOT NULL) AS complete,
  count(*) FILTER (WHERE gender IS NULL AND birth_year IS NOT NULL) AS no_gender,
  count(*) FILTER (WHERE gender IS NOT NULL AND birth_year IS NULL) AS no_birth_year,
  count(*) FILTER (WHERE gender IS NULL AND birth_year IS NULL) AS no_both
FROM windowed GROUP BY ALL"""
)
ARRIVAL_LAG_BY_DAY_SQL = MESSAGE_TRIPS_SQL + """
SELECT CAST(start_time AS DATE) AS day, count(*) AS trip_count,
  count(*) FILTER (WHERE epoch(arrival_time) - epoch(end_time) > 3600) AS late_count,
  CAST(max(epoch(arrival_time) - epoch(end_time)) AS BIGINT) AS max_lag_seconds,
  CAST(quantile_disc(epoch(arrival_time) - epoch(end_time), 0.5) AS BIGINT) AS median_lag_seconds
FROM trips WHERE start_time IS NOT NULL AND end_time IS NOT NULL GROUP BY ALL"""
STATION_NAME_VARIANTS_SQL = MESSAGE_TRIPS_SQL + """
, uses AS (
  SELECT from_station_id AS station_id, from_station_name AS name FROM trips WHERE from_station_name IS NOT NULL
  UNION ALL
  SELECT to_station_id, to_station_name FROM trips WHERE to_station_name IS NOT NULL
)
SELECT station_id, CAST(count(DISTINCT name) AS INTEGER) AS n_names,
       list_sort(list(DISTINCT name)) AS names, count(*) AS uses
FROM uses GROUP BY station_id"""
REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS copies,
  timezone('UTC', min(publish_time)) AS first_publish_time,
  timezone('UTC', max(publish_time)) AS last_publish_time,
  max(delivery_attempt) AS max_delivery_attempt,
  count(DISTINCT payload) = 1 AS same_payload
FROM feed_messages GROUP BY message_id HAVING count(*) > 1"""
HOURLY_OUTCOME_COUNTS_SQL = (
    MESSAGE_TRIPS_SQL.rstrip()
    + ",\n"
    + windows_sql("classified", 3600, 3600).strip()
    + """
SELECT window_start, window_end, outcome, count(*) AS line_count FROM windowed GROUP BY ALL"""
)
FIRST_DELIVERIES_SQL = """
SELECT message_id, timezone('UTC', publish_time) AS publish_time, payload FROM feed_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY publish_time, payload) = 1"""
MESSAGE_PAYLOADS_SQL = "SELECT payload, timezone('UTC', publish_time) AS arrival_time FROM feed_messages"
DECODED_LINES_SQL = MESSAGE_TRIPS_SQL + "\nSELECT message_id, line, arrival_time FROM lines"
DELIVERED_TRIPS_SQL = MESSAGE_TRIPS_SQL + f"""
SELECT message_id, {_TRIP_COLUMNS_SQL}, CAST(epoch(arrival_time) AS BIGINT) // 600 * 600 AS bucket FROM trips"""
# The rejected lines without commas in quoted parts and without quotes, parsed again;
# file_path carries the original line.
_REQUOTED_SQL = (
    "lines AS (\n"
    + MESSAGE_TRIPS_SQL
    + """
, cut AS (
  SELECT message_id, arrival_time, line,
         string_split(line, CASE WHEN contains(line, '""') THEN '""' ELSE '"' END) AS p
  FROM classified WHERE outcome = 'field_count'
)
SELECT message_id, line AS file_path, NULL::BIGINT AS line_number, arrival_time,
       replace(array_to_string(list_transform(p, lambda x, i:
         CASE WHEN i % 2 = 0 AND i < len(p) THEN replace(x, ',', '') ELSE x END), ''), '"', '') AS line
FROM cut)"""
)
RECOVER_REJECTED_TRIPS_SQL = with_ctes(_REQUOTED_SQL, PARSED_SQL) + """
SELECT * REPLACE (CASE WHEN raw_line IS NOT NULL THEN file_path END AS raw_line) FROM trips"""
FEED_OUTAGES_SQL = """
WITH t AS (SELECT timezone('UTC', publish_time) AS silent_until FROM feed_messages),
g AS (SELECT lag(silent_until) OVER (ORDER BY silent_until) AS silent_from, silent_until FROM t)
SELECT silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM g WHERE silent_until - silent_from > INTERVAL 3600 SECONDS"""
