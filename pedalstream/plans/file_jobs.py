"""Jobs over landing-folder CSV files (stored as a table of lines)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalstream.functions.windows import arrival_slot
from pedalstream.operators.parsing import (
    classify_lines,
    rejects_from_classified,
    repaired_lines,
    split_fields as split_operator,
    trips_from_classified,
)
from pedalstream.plans.common import FILE_TRIPS_SQL, file_lines, window_metrics_sql
from pedalstream.schemas import BAD_NUMBER, DROPPED, FIELD_COUNT, SLOT_SECONDS, TRIP, TRIP_COLUMNS, TRIP_SCHEMA
from pedalstream.settings import new_run_dir
from pedalstream.sinks.files import append, path_exists
from pedalstream.sources.files import list_files, literal_path, numbered_files
from pedalstream.sources.tables import read_slots
from pedalstream.streaming.report import WindowReport, current_metrics

LINEAGE = ["file_path", "line_number"]
PLACE = ["file_path", "bucket"]
ARCHIVED_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_number", T.LongType()), *TRIP_SCHEMA]
)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every landing file, unparsed: file_path, line, arrival_time."""
    return file_lines(spark, folder).select("file_path", "line", "arrival_time")


def repair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with the feed's quoting undone."""
    return repaired_lines(file_lines(spark, folder)).select(*LINEAGE, "repaired")


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each repaired line as positional fields, trimmed, blanks as NULL."""
    return split_operator(file_lines(spark, folder)).select(*LINEAGE, "fields", F.col("n_fields").cast("int"))


def line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing line's outcome: dropped, field_count, bad_number or trip."""
    return classify_lines(file_lines(spark, folder)).select(*LINEAGE, "outcome", "has_raw_line")


def feed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: lines per outcome and trips with unreadable fields."""
    c = classify_lines(file_lines(spark, folder))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    o = F.col("outcome")
    return c.groupBy("file_path").agg(
        F.min("arrival_time").alias("modified_time"),
        F.count(F.lit(1)).alias("n_lines"),
        n(o == DROPPED).alias("n_dropped"),
        n(o == FIELD_COUNT).alias("n_field_count"),
        n(o == BAD_NUMBER).alias("n_bad_number"),
        n(o == TRIP).alias("n_trips"),
        n(F.col("has_raw_line")).alias("n_raw_line"),
    )


def ingest_lines(lines: DataFrame, archive: str, rejects: str, ledger: str | None = None) -> None:
    """Load landing lines into the trip archive and the reject table.

    Trips carry their file path and line number; both tables are stored by
    10-minute arrival slot.  A (file_path, line_number) already loaded is
    skipped, so loading the same files again adds no rows, also if their
    modification times and so their slots have changed.

    The ledger (by default beside the archive) names the slots that each file's
    lines went to.  Only these slots are searched for lines loaded before: new
    files read nothing of the archive, however large it is.  A file's slots are
    noted before its lines are written, so a load that was broken off is
    completed by the next one.  Run one load at a time.
    """
    spark = lines.sparkSession
    ledger = ledger or f"{archive.rstrip('/')}-files"
    classified = classify_lines(lines).withColumn("bucket", arrival_slot(F.col("arrival_time"), SLOT_SECONDS))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        slots = note_slots(classified.select(*PLACE).distinct(), ledger, (archive, rejects))
        trips = trips_from_classified(classified, LINEAGE + ["bucket"])
        bad = rejects_from_classified(classified, LINEAGE + ["bucket"])
        for rows, path in ((trips, archive), (bad, rejects)):
            seen = read_slots(spark, path, slots) if slots else None
            if seen is not None:
                rows = rows.join(seen.select(*LINEAGE), LINEAGE, "left_anti")
            append(rows, path, partition_by=["bucket"])
    finally:
        classified.unpersist()


def note_slots(places: DataFrame, ledger: str, tables: tuple[str, ...]) -> list[int | None]:
    """Add each file's slots to the ledger; returns those that its files were loaded into before.

    A missing ledger is first rebuilt from the tables loaded so far.
    """
    spark = places.sparkSession
    schema = "file_path string, bucket bigint"
    if not path_exists(spark, ledger):
        # The schema is given, as a table without rows yet has no file to take it from.
        loaded = [spark.read.schema(schema).parquet(path) for path in tables if path_exists(spark, path)]
        for table in loaded:
            append(table.select(*PLACE).distinct(), ledger)
    if not path_exists(spark, ledger):
        append(places, ledger)
        return []
    known = spark.read.schema(schema).parquet(ledger).join(places.select("file_path").distinct(), "file_path", "left_semi")
    slots = [row.bucket for row in known.select("bucket").distinct().collect()]
    append(places.select(*PLACE).exceptAll(known.select(*PLACE).distinct()), ledger)
    return slots


def load_landing_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the CSV files of a folder (or matching a pattern) into the typed archive under ``root``.

    Files of any size are numbered by line and read in parallel.  A file loaded
    before is not read again unless its modification time or size has changed;
    then only its new lines are added.  Returns the archive.
    """
    root = root or new_run_dir(spark, "load_landing_files")
    finished = f"{root}/finished_files"
    files = list_files(spark, folder)
    if path_exists(spark, finished):
        done = spark.read.schema(files.schema).parquet(finished)
        files = files.join(done, ["file_path", "arrival_time", "size"], "left_anti")
    # Listed once, so that a file changed during the load is read again by the next one.
    files = files.persist()
    try:
        paths = [literal_path(row.source) for row in files.select("source").collect()]
        if paths:
            with numbered_files(spark, paths) as lines:
                ingest_lines(lines, f"{root}/archive", f"{root}/rejects", f"{root}/loaded_slots")
            append(files, finished)
    finally:
        files.unpersist()
    if not path_exists(spark, f"{root}/archive"):
        return spark.createDataFrame([], ARCHIVED_SCHEMA)
    return spark.read.schema(ARCHIVED_SCHEMA).parquet(f"{root}/archive").select(*LINEAGE, *TRIP_COLUMNS)


def ingest_feed_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the landing files into the typed archive; files loaded before add no rows."""
    root = root or new_run_dir(spark, "ingest_feed_files")
    lines = file_lines(spark, folder)
    ingest_lines(lines, f"{root}/archive", f"{root}/rejects", f"{root}/loaded_slots")
    return spark.read.parquet(f"{root}/archive").select(*LINEAGE, *TRIP_COLUMNS)


def batch_window_report(spark: SparkSession, folder: str, length: int = 10, slide: int = 10) -> DataFrame:
    """The window report as one batch job over the landing files."""
    root = new_run_dir(spark, "batch_window_report") + "/out"
    report = WindowReport(root=root, length=length, slide=slide, lineage=LINEAGE)
    report.process(file_lines(spark, folder), batch_id=0, incremental=False)
    return current_metrics(spark, root)


def publish_lines(lines: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Publish non-empty lines as messages through a connector named by format and options.

    Each message carries the line's UTF-8 bytes unchanged as ``payload``, with
    ``source_object`` (the file) and ``line_number``.  Publishing again sends
    the lines again, as a broker would receive them.
    """
    messages = lines.where(F.length("line") > 0).select(
        F.col("file_path").alias("source_object"),
        "line_number",
        F.encode(F.col("line"), "UTF-8").alias("payload"),
    )
    messages.write.format(fmt).options(**options).mode("append").save()


def publish_files_to_stream(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Feed the landing files into the message topic, one message per line.

    Without a broker connector the topic is a Parquet folder; pass another
    format and options to :func:`publish_lines` to publish to a broker.
    """
    topic = topic or new_run_dir(spark, "publish_files_to_stream")
    publish_lines(file_lines(spark, folder), "parquet", {"path": topic})
    return spark.read.parquet(topic)


# Reference SQL (DuckDB) for the jobs above, used by the tests.
READ_FEED_FILES_SQL = """
SELECT file_path, line, timezone('UTC', modified_time) AS arrival_time FROM feed_lines"""
REPAIR_LINES_SQL = FILE_TRIPS_SQL + "\nSELECT file_path, line_number, rep AS repaired FROM repaired"
SPLIT_FIELDS_SQL = FILE_TRIPS_SQL + "\nSELECT file_path, line_number, f AS fields, CAST(len(f) AS INTEGER) AS n_fields FROM parts"
LINE_OUTCOMES_SQL = FILE_TRIPS_SQL + """
SELECT file_path, line_number, outcome, CASE WHEN outcome = 'trip' THEN unreadable END AS has_raw_line
FROM classified"""
FEED_FILE_QUALITY_SQL = FILE_TRIPS_SQL + """
SELECT file_path, min(arrival_time) AS modified_time, count(*) AS n_lines,
  count(*) FILTER (WHERE outcome = 'dropped') AS n_dropped,
  count(*) FILTER (WHERE outcome = 'field_count') AS n_field_count,
  count(*) FILTER (WHERE outcome = 'bad_number') AS n_bad_number,
  count(*) FILTER (WHERE outcome = 'trip') AS n_trips,
  count(*) FILTER (WHERE outcome = 'trip' AND unreadable) AS n_raw_line
FROM classified GROUP BY file_path"""
INGEST_FEED_FILES_SQL = FILE_TRIPS_SQL + """
SELECT file_path, line_number, trip_id, start_time, end_time, bike_id, trip_duration, from_station_id,
  from_station_name, to_station_id, to_station_name, user_type, gender, birth_year, arrival_time, raw_line
FROM trips"""
BATCH_WINDOW_REPORT_SQL = window_metrics_sql(FILE_TRIPS_SQL, "trips", 10, 10)
PUBLISH_FILES_TO_STREAM_SQL = """
SELECT file_path AS source_object, line_number, encode(line) AS payload FROM feed_lines WHERE length(line) > 0"""
