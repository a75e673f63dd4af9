"""Laws of the archive jobs: compaction is idempotent, backfill overwrites only rebuilt days."""

import datetime as dt

from pyspark.sql import functions as F

from pedalstream.plans import archive_jobs as A
from pedalstream.plans.common import archive
from pedalstream.schemas import TRIP_COLUMNS
from tests.conftest import data_dir


def test_compacting_twice_changes_nothing(spark, scratch):
    folder = data_dir("odd")
    once = A.compact_trip_archive(spark, folder, target=f"{scratch}/c1")
    twice = A.compact_archive(once)
    cols = TRIP_COLUMNS + ["bucket"]
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    assert once.count() == once.select("trip_id").distinct().count()


def test_backfill_of_a_day_range_keeps_other_days(spark, scratch):
    folder = data_dir("sf0.001")
    root = f"{scratch}/bf"
    A.backfill(archive(spark, folder), root, 3600, 3600)
    before = {tuple(r) for r in spark.read.parquet(f"{root}/metrics").drop("window_day").collect()}
    day = dt.datetime(2018, 11, 1)
    A.backfill(archive(spark, folder).where(F.col("trip_duration") > 0), root, 3600, 3600, since=day, until=day)
    after = spark.read.parquet(f"{root}/metrics")
    other = {tuple(r) for r in after.where(F.col("window_day") != F.lit(day.date())).drop("window_day").collect()}
    assert other == {r for r in before if r[0].date() != day.date()}


def test_ingest_in_parts_then_again_loads_each_line_once(spark, scratch):
    from pedalstream.operators.parsing import parse_trips
    from pedalstream.plans.common import file_lines
    from pedalstream.plans.file_jobs import ingest_lines

    lines = file_lines(spark, data_dir("sf0.01"))
    paths = sorted(r.file_path for r in lines.select("file_path").distinct().collect())
    first = lines.where(F.col("file_path").isin(paths[: len(paths) // 2]))
    rest = lines.where(~F.col("file_path").isin(paths[: len(paths) // 2]))
    for part in (first, rest, lines):
        ingest_lines(part, f"{scratch}/archive", f"{scratch}/rejects")
    archived = spark.read.parquet(f"{scratch}/archive")
    assert archived.count() == parse_trips(lines).count()
    assert archived.select("file_path", "line_number").distinct().count() == archived.count()
