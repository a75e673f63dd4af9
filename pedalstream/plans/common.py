"""Shared first steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalstream.operators.parsing import classify_lines, messages_to_lines, parse_trips
from pedalstream.settings import use_utc
from pedalstream.sources.files import feed_table_lines
from pedalstream.sources.tables import load_table


def message_lines(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Every message of ``feed_messages`` as a decoded line with its arrival time."""
    use_utc(spark)
    return messages_to_lines(load_table(spark, folder, "feed_messages"), keep)


def feed_trips(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    """Typed trips parsed from every message, repeats counted each time."""
    return parse_trips(message_lines(spark, folder, keep or []), keep)


def classified_messages(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return classify_lines(message_lines(spark, folder, keep or []))


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing-file line: file_path, line_number, line, arrival_time."""
    use_utc(spark)
    return feed_table_lines(load_table(spark, folder, "feed_lines"))


def archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return load_table(spark, folder, "trip_archive")


# Reference SQL (DuckDB dialect) for the parsing rules, written independently
# of the Spark expressions above so that each checks the other.  ``PARSED_SQL``
# is a chain of CTEs ending in ``classified`` (one row per line with its
# outcome and typed fields); the query SQL of each job appends its final
# SELECT.  ``MESSAGE_LINES_SQL`` decodes message payloads, replacing invalid
# UTF-8 with U+FFFD; ``FILE_LINES_SQL`` takes landing-file lines as they are.
MESSAGE_LINES_SQL = r"""
lines AS (
  SELECT message_id, NULL::VARCHAR AS file_path, NULL::BIGINT AS line_number,
         timezone('UTC', publish_time) AS arrival_time,
         coalesce(try(decode(payload)), decode(CAST(regexp_replace(regexp_replace(
             CAST(payload AS VARCHAR),
             '\\x(C[2-9A-F]|D[0-9A-F])(\\x[0-7C-F][0-9A-F]|[^\\]|$)', '\\xEF\\xBF\\xBD\2', 'g'),
             '\\x(C0|C1|F[5-9A-F])', '\\xEF\\xBF\\xBD', 'g') AS BLOB))) AS line
  FROM feed_messages
)"""

FILE_LINES_SQL = r"""
lines AS (
  SELECT NULL::BIGINT AS message_id, file_path, line_number,
         timezone('UTC', modified_time) AS arrival_time, line
  FROM feed_lines
)"""

PARSED_SQL = r"""
repaired AS (
  SELECT *, CASE
      WHEN strpos(line, '""') = 0 THEN replace(line, '"', '')
      WHEN substr(line, strpos(line, '""') + 2, 1) = '"' THEN replace(line, '"', '')
      WHEN strpos(substr(line, strpos(line, '""') + 2), '""') = 0 THEN replace(line, '"', '')
      ELSE replace(
        substr(line, 1, strpos(line, '""') - 1)
        || replace(substr(substr(line, strpos(line, '""') + 2), 1,
                          strpos(substr(line, strpos(line, '""') + 2), '""') - 1), ',', '')
        || substr(substr(line, strpos(line, '""') + 2),
                  strpos(substr(line, strpos(line, '""') + 2), '""') + 2),
        '"', '')
    END AS rep
  FROM lines
),
parts AS (
  SELECT *, list_transform(string_split(rep, ','),
      lambda x: nullif(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')) AS f
  FROM repaired
),
typed AS (
  SELECT *, len(f) AS nf,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS c_trip_id,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS c_bike_id,
    try_cast(f[5] AS DECIMAL(18,4)) AS c_duration,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN try_cast(f[6] AS BIGINT) END AS c_from_id,
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN try_cast(f[8] AS BIGINT) END AS c_to_id,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS c_start,
    CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS c_end,
    CASE WHEN regexp_full_match(f[12], '[+-]?[0-9]+') THEN try_cast(f[12] AS INTEGER) END AS c_birth
  FROM parts
),
classified AS (
  SELECT message_id, file_path, line_number, arrival_time, line,
    CASE
      WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]+') THEN 'dropped'
      WHEN nf <> 12 THEN 'field_count'
      WHEN c_trip_id IS NULL OR c_bike_id IS NULL OR c_duration IS NULL
           OR c_from_id IS NULL OR c_to_id IS NULL THEN 'bad_number'
      ELSE 'trip'
    END AS outcome,
    c_trip_id AS trip_id, c_start AS start_time, c_end AS end_time, c_bike_id AS bike_id,
    c_duration AS trip_duration, c_from_id AS from_station_id, f[7] AS from_station_name,
    c_to_id AS to_station_id, f[9] AS to_station_name, f[10] AS user_type, f[11] AS gender,
    c_birth AS birth_year,
    (f[2] IS NOT NULL AND c_start IS NULL) OR (f[3] IS NOT NULL AND c_end IS NULL)
      OR (f[12] IS NOT NULL AND c_birth IS NULL) AS unreadable
  FROM typed
),
trips AS (
  SELECT message_id, file_path, line_number, trip_id, start_time, end_time, bike_id, trip_duration,
         from_station_id, from_station_name, to_station_id, to_station_name, user_type, gender,
         birth_year, arrival_time, CASE WHEN unreadable THEN line END AS raw_line,
         CASE WHEN year(start_time) - birth_year <> -1 THEN year(start_time) - birth_year END AS rider_age
  FROM classified WHERE outcome = 'trip'
)"""


def with_ctes(*parts: str) -> str:
    """Join CTE bodies into one ``WITH`` clause."""
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


MESSAGE_TRIPS_SQL = with_ctes(MESSAGE_LINES_SQL, PARSED_SQL)
FILE_TRIPS_SQL = with_ctes(FILE_LINES_SQL, PARSED_SQL)


ARCHIVE_SQL = r"""
archive AS (
  SELECT trip_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
         bike_id, trip_duration, from_station_id, from_station_name, to_station_id, to_station_name,
         user_type, gender, birth_year, timezone('UTC', arrival_time) AS arrival_time, raw_line,
         bucket, batch_id,
         CASE WHEN year(timezone('UTC', start_time)) - birth_year <> -1
              THEN year(timezone('UTC', start_time)) - birth_year END AS rider_age
  FROM trip_archive
),
unique_trips AS (
  SELECT * FROM archive
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY batch_id, arrival_time) = 1
)"""

ARCHIVE_TRIPS_SQL = with_ctes(ARCHIVE_SQL)


def windows_sql(source: str, length: int, slide: int, time_col: str = "arrival_time") -> str:
    """SQL CTE body: rows of ``source`` once per window (start a multiple of
    the slide, length ``length`` seconds) holding ``time_col``."""
    per = length // slide
    s_us = slide * 1_000_000
    return f"""
windowed AS (
  SELECT t.*, make_timestamp(((epoch_us(t.{time_col}) // {s_us}) - k.i) * {s_us}) AS window_start,
         make_timestamp(((epoch_us(t.{time_col}) // {s_us}) - k.i) * {s_us} + {length * 1_000_000}) AS window_end
  FROM {source} t CROSS JOIN (SELECT range AS i FROM range({per})) k
  WHERE t.{time_col} IS NOT NULL
)"""


def truncated_sql(expr: str) -> str:
    """Truncate toward zero to 2 places, as DECIMAL(18,2)."""
    return f"CAST(CAST(trunc(({expr}) * 100) AS HUGEINT) / 100.0 AS DECIMAL(18,2))"


def truncated_mean_sql(total: str, count: str) -> str:
    return (
        f"CAST(sign({total}) * (CAST(abs(trunc(({total}) * 100)) AS HUGEINT) // ({count})) / 100.0 "
        f"AS DECIMAL(18,2))"
    )


def metrics_select_sql(by: str) -> str:
    """SELECT over ``windowed`` giving the five metrics per ``by`` group."""
    return f"""
SELECT {by},
  {truncated_sql('max(trip_duration)')} AS max_trip_duration,
  {truncated_sql('min(trip_duration)')} AS min_trip_duration,
  {truncated_mean_sql('sum(trip_duration)', 'count(trip_duration)')} AS avg_trip_duration,
  CAST(quantile_disc(trip_duration, 0.5) AS DOUBLE) AS median_trip_duration,
  CAST(coalesce(quantile_disc(rider_age, 0.5), 0) AS DOUBLE) AS median_rider_age
FROM windowed GROUP BY {by}"""


def window_metrics_sql(prefix: str, source: str, length: int, slide: int, time_col: str = "arrival_time") -> str:
    """Full query: window metrics over ``source`` (a CTE of ``prefix``)."""
    return prefix.rstrip() + ",\n" + windows_sql(source, length, slide, time_col).strip() + "\n" + metrics_select_sql(
        "window_start, window_end"
    )


def top_k_sql(prefix: str, source: str, length: int, slide: int, name_col: str, k: int = 10) -> str:
    """Full query: top ``k`` names of ``name_col`` per window over ``source``."""
    return (
        prefix.rstrip()
        + ",\n"
        + windows_sql(source, length, slide).strip()
        + f""",
counted AS (
  SELECT window_start, window_end, {name_col} AS station_name, count(*) AS trip_count
  FROM windowed WHERE {name_col} IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, station_name, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end
                               ORDER BY trip_count DESC, station_name) AS rank FROM counted)
WHERE rank <= {k}"""
    )
