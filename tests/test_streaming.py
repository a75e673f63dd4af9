"""The streaming report against the batch jobs: file-fed streams, restarts, replays."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from pedalstream.operators import metrics as M
from pedalstream.operators.parsing import (
    classify_lines,
    parse_trips,
    rejects_from_classified,
    trips_from_classified,
    without_spare_text,
)
from pedalstream.plans.archive_jobs import backfill
from pedalstream.schemas import MESSAGE_SCHEMA, RECEIVED_SCHEMA

BASE = dt.datetime(2019, 1, 1)
T = "2019-06-01 12:00:00,2019-06-01 12:10:00"

# Made-up feed lines: (message id, seconds after BASE of arrival, line).
TRIPS = [
    (1, 1, f"1,{T},9,100.0,1,A,2,X,Subscriber,Male,1989"),
    (2, 3, f"2,{T},9,200.0,1,A,3,Y,Subscriber,Male,1979"),
    (3, 5, f"3,{T},9,300.559,4,B,2,X,Subscriber,Male,"),
    (4, 9, f'"4,{T},9,""1,783.999"",5,C,2,X,Subscriber,Male,2020"'),
    (5, 10, f"5,{T},9,60.019,4,B,3,Y,Customer,,"),
    (6, 35, f"6,{T},9,500.0,1,A,6,Z,Customer,Female,1999"),
]
HEADER = (7, 36, "trip_id,start_time,end_time")
SHORT = (8, 37, "8,2019-06-01 12:00:00")


def write_messages(spark, folder, rows, name):
    data = [(m, BASE + dt.timedelta(seconds=s), line.encode("utf-8"), None, None, 1) for m, s, line in rows]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def batch_expected(spark, landing, length, slide):
    msgs = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{landing}/*/*.parquet")
    trips = parse_trips(msgs.select(F.decode("payload", "UTF-8").alias("line"), F.col("publish_time").alias("arrival_time")))
    return sorted(M.window_metrics(trips, length, slide).collect())


def write_received(spark, folder, rows):
    data = [(m, BASE + dt.timedelta(seconds=s), BASE, line.encode("utf-8")) for m, s, line in rows]
    table = f"{folder}/received_messages.parquet"
    spark.createDataFrame(data, RECEIVED_SCHEMA).coalesce(1).write.mode("append").parquet(table)


def made_up_lines(spark, rows):
    data = [(m, BASE + dt.timedelta(seconds=s), line) for m, s, line in rows]
    return spark.createDataFrame(data, "message_id long, arrival_time timestamp, line string")


def test_only_text_that_is_written_is_kept(spark):
    """Trips with an unreadable time and rejects hold their line; other lines are kept without it."""
    unreadable = (9, 38, TRIPS[0][2].replace("2019-06-01 12:00:00", "noon"))
    classified = classify_lines(made_up_lines(spark, [TRIPS[0], HEADER, SHORT, unreadable, (10, 39, None)]))
    kept = without_spare_text(classified)
    assert {r.message_id for r in kept.where("line is not null").collect()} == {8, 9}
    for written in (trips_from_classified, rejects_from_classified):
        rows = [sorted(map(str, written(lines, ["message_id"]).collect())) for lines in (classified, kept)]
        assert rows[0] == rows[1] != []


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()
