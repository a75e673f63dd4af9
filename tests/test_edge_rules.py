"""Rules at the edges: odd characters, empty input, repeated loads, restarts."""

import datetime as dt

from pyspark.sql import functions as F

from pedalstream.operators.metrics import trip_metrics
from pedalstream.operators.parsing import parse_trips, rejected_lines
from pedalstream.operators.quantiles import lower_quantiles
from pedalstream.plans import log_jobs
from pedalstream.plans.file_jobs import ingest_lines

# A made-up trip line.
LINE = "{},2019-01-01 00:00:00,2019-01-01 00:10:00,{},600.0,1,A St,2,B St,Subscriber,Male,{}"
NOON = dt.datetime(2019, 1, 1, 12)


def lines(spark, texts, at=NOON):
    rows = [("f.csv", i, text, at) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_path string, line_number long, line string, arrival_time timestamp")


def test_control_characters_are_no_digits(spark):
    texts = [LINE.format("1", "21", "1989"), LINE.format("1 ", "21", "1989"), LINE.format("2", "21\u007f", "1989"), LINE.format("3", "21", "1989\u007f")]
    trips = {r.trip_id: r.birth_year for r in parse_trips(lines(spark, texts)).collect()}
    assert trips == {1: 1989, 3: None}
    assert rejected_lines(lines(spark, texts)).count() == 1


def test_no_trips_give_one_row_of_nothing(spark):
    got = trip_metrics(parse_trips(lines(spark, ["no trip"])), [], with_count=True).collect()
    assert len(got) == 1 and got[0].trip_count == 0 and got[0].max_trip_duration is None


def test_touched_up_files_add_no_rows(spark, scratch):
    texts = [LINE.format(i, "21", "1989") for i in range(5)]
    for day in (0, 3):
        ingest_lines(lines(spark, texts, NOON + dt.timedelta(days=day)), f"{scratch}/archive", f"{scratch}/rejects")
    assert spark.read.parquet(f"{scratch}/archive").count() == 5


def test_large_groups_are_ranked_in_one_scan(spark, scratch):
    spark.range(1000).select((F.col("id") % 3).alias("g"), "id").write.parquet(f"{scratch}/t")
    ranked = lower_quantiles(spark.read.parquet(f"{scratch}/t"), ["g"], F.col("id"), {"median": 0.5})
    assert {r.g: r.median for r in ranked.collect()} == {0: 498, 1: 499, 2: 500}
    # The counts and the totals of the value ranges read the same shuffle.
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    final = plan[: plan.index("Initial Plan")]
    assert final.count("FileScan parquet") == 1 and "ReusedExchange" in final


def test_merged_log_keeps_its_types(spark, scratch):
    at = [NOON, NOON + dt.timedelta(minutes=1)]
    schema = (
        "run_id long, batch_id long, window_start timestamp, window_end timestamp, max_trip_duration decimal(18,2), "
        "min_trip_duration decimal(18,2), avg_trip_duration decimal(18,2), median_trip_duration double, "
        "median_rider_age double, published_at timestamp"
    )
    spark.createDataFrame([(1, b, *at, None, None, None, 1.0, float(b), at[1]) for b in (1, 2)], schema).write.parquet(f"{scratch}/metric_log.parquet")
    for _ in range(2):
        merged = log_jobs.merge_window_metrics(spark, scratch, table=f"{scratch}/merged")
        assert dict(merged.dtypes)["run_id"] == "bigint"
        assert [(r.median_rider_age, r.revisions) for r in merged.collect()] == [(2.0, 2)]
