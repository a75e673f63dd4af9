"""Counting and ranking stations (or any key) per group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalstream.functions.windows import spread_counts

DIRECTION_COLUMNS = {"from": "from_station_name", "to": "to_station_name"}


def station_counts(trips: DataFrame, by: list[str], directions: tuple[str, ...] = ("from", "to")) -> DataFrame:
    """Trips per group, direction and station name; NULL names are left out.

    Both directions come from one scan: each trip is expanded into one
    (direction, name) pair per direction before a single count.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("direction"), F.col(DIRECTION_COLUMNS[d]).alias("station_name"))
                for d in directions
            ]
        )
    )
    return (
        trips.select(*by, pairs.alias("_p"))
        .select(*by, "_p.direction", "_p.station_name")
        .where(F.col("station_name").isNotNull())
        .groupBy(*by, "direction", "station_name")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def top_k(
    counts: DataFrame,
    by: list[str],
    keys: list[str],
    k: int = 10,
    count_col: str = "trip_count",
) -> DataFrame:
    """Rank rows per group by count descending, then keys ascending; keep 1..k.

    Ties are broken by the keys, compared by code point, so the ranking is
    deterministic.  Spark inserts a per-partition group limit before the
    shuffle, so at most k rows per group and partition move.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.col(count_col).desc()] + [F.col(c).asc() for c in keys]
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), *keys, count_col)


def top_values(df: DataFrame, by: list[str], key: Column | str, k: int = 10, name: str = "value") -> DataFrame:
    """The k most frequent non-NULL values of ``key`` per group, ranked."""
    key_col = F.col(key) if isinstance(key, str) else key
    counts = (
        df.select(*by, key_col.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(*by, name)
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return top_k(counts, by, [name], k)


def top_stations(trips: DataFrame, by: list[str], direction: str = "from", k: int = 10) -> DataFrame:
    """Top k station names of one direction per group: rank, station_name, trip_count."""
    return top_values(trips, by, DIRECTION_COLUMNS[direction], k, name="station_name")


def top_stations_both(trips: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """Top k origin and destination stations per group from one scan, with ``direction``."""
    counts = station_counts(trips, by)
    return top_k(counts, by + ["direction"], ["station_name"], k)


def slide_top_stations(
    rows: DataFrame, length: int, slide: int, k: int = 10, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """:func:`top_stations_both` per window, of rows that carry the slide they lie in.

    Stations are counted per slide and the counts added up per window.  ``keep``
    picks the windows wanted, by their bounds.
    """
    return top_of_counts(station_counts(rows, ["window_start", "window_end"]), length, slide, k, keep)


def top_of_counts(
    counts: DataFrame, length: int, slide: int, k: int = 10, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """:func:`slide_top_stations` of trips already counted per slide by :func:`station_counts`."""
    window = ["window_start", "window_end"]
    counts = spread_counts(counts, length, slide, "trip_count")
    return top_k(keep(counts) if keep else counts, window + ["direction"], ["station_name"], k)
