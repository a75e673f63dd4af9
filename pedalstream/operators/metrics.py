"""Trip metrics: longest, shortest, mean and lower-median duration, median age.

Max, min and mean are truncated toward zero to 2 places; the medians are the
lower median (the ``ceil(n/2)``-th smallest value) and are not truncated.  The
median age is 0 for a group without ages.  A group exists only if it holds at
least one trip.

All metrics of a group come from one histogram of (group, kind, value), where
kind is duration or age: the trips are scanned once, the large shuffle carries
pre-aggregated counts, and max, min and the exact sum fall out of the same
histogram as the medians.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstream.functions.convert import truncate_2, truncated_mean, utc_year
from pedalstream.functions.windows import spread_counts, window_struct
from pedalstream.operators import quantiles as Q
from pedalstream.schemas import DURATION_TYPE, METRIC_COLUMNS

WINDOW = ["window_start", "window_end"]

_KIND = "_kind"
_DURATION, _AGE = 0, 1


def rider_age(start_time: Column, birth_year: Column) -> Column:
    """Start year (UTC) minus birth year; NULL if either is NULL or the age is -1."""
    age = utc_year(start_time) - birth_year
    return F.when(age != F.lit(-1), age).cast("int")


def with_rider_age(trips: DataFrame) -> DataFrame:
    return trips.withColumn("rider_age", rider_age(F.col("start_time"), F.col("birth_year")))


def windowed(trips: DataFrame, length: int, slide: int, time_col: str = "arrival_time") -> DataFrame:
    """Add ``window_start``/``window_end`` for every window holding ``time_col``.

    With a slide shorter than the length a trip appears once per window.
    """
    w = window_struct(F.col(time_col), length, slide)
    return trips.select("*", w.alias("_w")).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "*"
    ).drop("_w")


def metric_histogram(trips: DataFrame, by: list[str]) -> DataFrame:
    """How often each duration and each age occurs per group."""
    kinds = F.explode(
        F.array(
            F.struct(F.lit(_DURATION).alias("k"), F.col("trip_duration").cast(DURATION_TYPE).alias("v")),
            F.struct(
                F.lit(_AGE).alias("k"),
                rider_age(F.col("start_time"), F.col("birth_year")).cast(DURATION_TYPE).alias("v"),
            ),
        )
    )
    values = trips.select(*by, kinds.alias("_kv")).select(
        *by, F.col("_kv.k").alias(_KIND), F.col("_kv.v").alias("_v")
    )
    return Q.value_histogram(values, by + [_KIND], F.col("_v"))


def trip_metrics(trips: DataFrame, by: list[str], with_count: bool = False) -> DataFrame:
    """The five metrics per group of ``by`` (for example the window bounds).

    ``trips`` needs ``trip_duration``, ``start_time`` and ``birth_year``.
    """
    return histogram_metrics(metric_histogram(trips, by), by, with_count)


def histogram_metrics(hist: DataFrame, by: list[str], with_count: bool = False) -> DataFrame:
    """:func:`trip_metrics` of trips already counted by :func:`metric_histogram`."""
    return _ranked_metrics(Q.running_counts(hist, by + [_KIND]), by, with_count)


def _ranked_metrics(ranked: DataFrame, by: list[str], with_count: bool = False) -> DataFrame:
    v = F.col(Q._V)
    per_kind = ranked.groupBy(*by, _KIND).agg(
        F.max(Q._N).alias("n"),
        F.max(v).alias("mx"),
        F.min(v).alias("mn"),
        F.sum(v * F.col(Q._C)).alias("total"),
        Q.lower_quantile_expr(0.5).alias("med"),
    )
    is_d = F.col(_KIND) == _DURATION
    is_a = F.col(_KIND) == _AGE
    group = per_kind.groupBy(*by) if by else per_kind
    out = group.agg(
        F.max(F.when(is_d, F.col("n"))).alias("_n"),
        F.max(F.when(is_d, F.col("mx"))).alias("_mx"),
        F.max(F.when(is_d, F.col("mn"))).alias("_mn"),
        F.max(F.when(is_d, F.col("total"))).alias("_total"),
        F.max(F.when(is_d, F.col("med"))).alias("_med"),
        F.max(F.when(is_a, F.col("med"))).alias("_age"),
    )
    # Without grouping there is always one row, with a count of 0 if there are no trips.
    out = out.where(F.col("_n").isNotNull()) if by else out.withColumn("_n", F.coalesce("_n", F.lit(0)))
    cols = [
        *by,
        truncate_2(F.col("_mx")).alias("max_trip_duration"),
        truncate_2(F.col("_mn")).alias("min_trip_duration"),
        truncated_mean(F.col("_total"), F.nullif(F.col("_n"), F.lit(0))).alias("avg_trip_duration"),
        F.col("_med").cast("double").alias("median_trip_duration"),
        F.coalesce(F.col("_age").cast("double"), F.lit(0.0)).alias("median_rider_age"),
    ]
    if with_count:
        cols.insert(len(by), F.col("_n").alias("trip_count"))
    return out.select(*cols)


def window_metrics(
    trips: DataFrame, length: int = 10, slide: int = 10, time_col: str = "arrival_time"
) -> DataFrame:
    """Metrics per non-empty window of ``length``/``slide`` seconds over ``time_col``."""
    return slide_metrics(windowed(trips, slide, slide, time_col), length, slide)


def slide_metrics(
    rows: DataFrame, length: int, slide: int, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """:func:`window_metrics` of rows that carry the slide they lie in (``windowed(trips, slide, slide)``).

    Values are counted per slide and the counts added up per window.  ``keep``
    picks the windows wanted, by their bounds.
    """
    return metrics_of_values(slide_values(rows), length, slide, keep)


def slide_values(rows: DataFrame) -> DataFrame:
    """How many trips of each slide have each duration and age: the bounds, ``kind``, ``value`` and ``trips``."""
    hist = metric_histogram(rows, WINDOW)
    return hist.select(*WINDOW, F.col(_KIND).alias("kind"), F.col(Q._V).alias("value"), F.col(Q._C).alias("trips"))


def metrics_of_values(
    values: DataFrame, length: int, slide: int, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """:func:`window_metrics` of trips already counted by :func:`slide_values`, one row per slide, kind and value."""
    named = values.select(*WINDOW, F.col("kind").alias(_KIND), F.col("value").alias(Q._V), F.col("trips").alias(Q._C))
    hist = spread_counts(named, length, slide, Q._C)
    # A window holds few distinct durations and ages, however many trips.
    return _ranked_metrics(Q.short_running_counts(keep(hist) if keep else hist, [_KIND], WINDOW), WINDOW)


def approx_window_metrics(
    trips: DataFrame,
    length: int,
    slide: int,
    accuracy: int = 10_000,
    time_col: str = "arrival_time",
) -> DataFrame:
    """Exact max, min and truncated mean with approximate medians.

    ``percentile_approx`` keeps a bounded summary per group, so a window of any
    size costs the same memory; its rank error is at most ``n / accuracy``.
    One aggregation, one shuffle of partial summaries.
    """
    w = windowed(trips, length, slide, time_col)
    age = rider_age(F.col("start_time"), F.col("birth_year"))
    d = F.col("trip_duration")
    return w.groupBy("window_start", "window_end").agg(
        truncate_2(F.max(d)).alias("max_trip_duration"),
        truncate_2(F.min(d)).alias("min_trip_duration"),
        truncated_mean(F.sum(d), F.count(d)).alias("avg_trip_duration"),
        F.percentile_approx(d, 0.5, accuracy).cast("double").alias("median_trip_duration"),
        F.coalesce(F.percentile_approx(age, 0.5, accuracy).cast("double"), F.lit(0.0)).alias(
            "median_rider_age"
        ),
    )


__all__ = [
    "METRIC_COLUMNS",
    "approx_window_metrics",
    "rider_age",
    "slide_metrics",
    "trip_metrics",
    "window_metrics",
    "windowed",
    "with_rider_age",
]
