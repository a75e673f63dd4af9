"""The command-line runner and the job catalog."""

from pedalstream.__main__ import main
from pedalstream.jobs import catalog
from tests.conftest import data_dir


def test_run_a_job_to_a_folder(spark, scratch):
    out = f"{scratch}/daily"
    folder = data_dir("sf0.001")
    assert main(["trip_metrics", folder, "--output", out, "--set", "length=86400", "--set", "slide=86400"]) == 0
    from pedalstream.plans.feed_metrics import daily_trip_metrics

    assert sorted(spark.read.parquet(out).collect()) == sorted(daily_trip_metrics(spark, folder).collect())
