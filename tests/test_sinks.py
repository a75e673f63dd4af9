"""Warehouse tables in the original layout, and replay-safe partition writes."""

import datetime as dt
from decimal import Decimal
from pedalstream.sinks.files import overwrite_partitions


def test_repeated_partition_write_keeps_one_copy(spark, scratch):
    df = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "v int, batch_id bigint")
    path = f"{scratch}/t"
    overwrite_partitions(df, path, ["batch_id"])
    overwrite_partitions(df.where("batch_id = 7"), path, ["batch_id"])
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [1, 2, 3]


def test_large_micro_batch_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(200000).selectExpr("id", "xxhash64(id) AS value", "7L AS batch_id")
    overwrite_partitions(rows, f"{scratch}/metrics", ["batch_id"])
    written = spark.read.parquet(f"{scratch}/metrics")
    assert len(written.inputFiles()) > 1
    assert written.where("batch_id = 7").distinct().count() == 200000
    overwrite_partitions(rows.limit(10), f"{scratch}/small", ["batch_id"])
    assert len(spark.read.parquet(f"{scratch}/small").inputFiles()) == 1
