"""Publishing window results to warehouse tables in the original layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstream.operators.metrics import windowed
from pedalstream.operators.ranking import slide_top_stations
from pedalstream.plans import feed_metrics
from pedalstream.plans.common import feed_trips
from pedalstream.schemas import METRICS_TABLE, TOP_FROM_TABLE, TOP_TO_TABLE
from pedalstream.settings import new_run_dir, utc_now_seconds
from pedalstream.sinks import warehouse as W


def _dataset(spark: SparkSession, label: str) -> str:
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    W.create_dataset(spark, name, new_run_dir(spark, label))
    return name


def publish_reference_layout(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Append 10-second window metrics to ``bike_metrics`` in the original layout."""
    dataset = dataset or _dataset(spark, "warehouse")
    table = f"`{dataset}`.{METRICS_TABLE}"
    W.ensure_table(spark, table, W.REFERENCE_METRICS_SCHEMA)
    metrics = feed_metrics.trip_metrics(spark, folder)
    W.append_table(W.conform_metrics(W.stamp_results(metrics, utc_now_seconds())), table)
    return spark.table(table)


def conform_top_stations(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Append top origin and destination stations in the original layout.

    Returns the origin table (``top_rent_from_addresses``); the destinations
    go to ``top_rent_to_addresses`` with the same write time.
    """
    dataset = dataset or _dataset(spark, "warehouse")
    at = utc_now_seconds()
    trips = windowed(feed_trips(spark, folder), 10, 10)
    top = slide_top_stations(trips, 10, 10).persist()
    try:
        for direction, name in (("from", TOP_FROM_TABLE), ("to", TOP_TO_TABLE)):
            table = f"`{dataset}`.{name}"
            W.ensure_table(spark, table, W.REFERENCE_TOP_SCHEMA)
            names = top.where(F.col("direction") == direction)
            W.append_table(W.conform_stations(W.stamp_results(names, at)), table)
    finally:
        top.unpersist()
    return spark.table(f"`{dataset}`.{TOP_FROM_TABLE}")
