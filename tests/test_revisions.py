"""Latest revisions and the keyed merge of the metrics log."""

import datetime as dt

from pyspark.sql import functions as F

from pedalstream.operators.revisions import latest_lists, merge_window_revisions, merged_view
from pedalstream.plans.log_jobs import merge_into_table

W0 = dt.datetime(2019, 3, 1)
W1 = dt.datetime(2019, 3, 2)
P = dt.datetime(2019, 3, 3)

LOG_SCHEMA = (
    "run_id bigint, batch_id bigint, window_start timestamp, window_end timestamp, "
    "max_trip_duration decimal(18,2), min_trip_duration decimal(18,2), avg_trip_duration decimal(18,2), "
    "median_trip_duration double, median_rider_age double, published_at timestamp"
)


def row(batch, value, minute, run=1):
    return (run, batch, W0, W1, value, value, value, float(value), 30.0, P + dt.timedelta(minutes=minute))


def test_merge_in_any_order_and_twice(spark, scratch):
    from decimal import Decimal

    rows = [row(1, Decimal("1.00"), 0), row(2, Decimal("2.00"), 5), row(2, Decimal("2.00"), 9), row(1, Decimal("1.00"), 1)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    once = merged_view(merge_window_revisions(log)).collect()
    assert len(once) == 1
    r = once[0]
    assert (r.batch_id, r.max_trip_duration, r.revisions) == (2, Decimal("2.00"), 2)
    assert r.published_at == P + dt.timedelta(minutes=9) and r.first_published_at == P

    table = f"{scratch}/merged"
    merge_into_table(spark, spark.createDataFrame(rows[2:], LOG_SCHEMA), table)
    merge_into_table(spark, spark.createDataFrame(rows[:2], LOG_SCHEMA), table)
    merge_into_table(spark, log, table)
    again = merged_view(spark.read.parquet(table).drop("window_day")).collect()
    assert [tuple(x) for x in again] == [tuple(x) for x in once]


def test_latest_list_replaces_the_whole_list(spark):
    schema = "run_id bigint, batch_id bigint, window_start timestamp, window_end timestamp, direction string, rank int, station_name string, trip_count bigint, published_at timestamp"
    rows = [
        (1, 1, W0, W1, "from", 1, "A", 5, P),
        (1, 1, W0, W1, "from", 2, "B", 4, P),
        (1, 2, W0, W1, "from", 1, "C", 9, P),
        (1, 2, W0, W1, "from", 1, "C", 9, P),
        (1, 2, W0, W1, "to", 1, "D", 1, P),
    ]
    got = latest_lists(spark.createDataFrame(rows, schema), ["run_id", "window_start", "window_end", "direction"])
    assert sorted((r.direction, r.rank, r.station_name) for r in got.collect()) == [("from", 1, "C"), ("to", 1, "D")]
