"""Arrival windows: half-open, aligned to 1970-01-01 UTC, in whole seconds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstream.schemas import SLOT_SECONDS


def check_window(length: int, slide: int) -> None:
    """Reject settings Spark would accept but the job does not support.

    The slide must be positive and the length a positive multiple of it, so
    every trip lies in exactly ``length // slide`` windows.
    """
    if int(slide) <= 0 or int(length) <= 0:
        raise ValueError(f"window length and slide must be positive, got {length}/{slide}")
    if int(length) % int(slide) != 0:
        raise ValueError(f"window length {length} s is not a multiple of the slide {slide} s")


def window_struct(time_col: Column, length: int, slide: int) -> Column:
    """``window`` struct (start, end) of every window holding ``time_col``.

    With length equal to slide this is a projection; otherwise Spark expands
    each row into ``length // slide`` windows.
    """
    check_window(length, slide)
    if length == slide:
        return F.window(time_col, f"{length} seconds")
    return F.window(time_col, f"{length} seconds", f"{slide} seconds")


def spread_counts(counts: DataFrame, length: int, slide: int, count_col: str) -> DataFrame:
    """Counts per slide, summed over every window of ``length`` seconds.

    ``counts`` has one row per ``window_start``/``window_end`` (of one slide) and
    further keys.  Each slide lies in ``length // slide`` windows, so only counts
    are copied, never the rows behind them.
    """
    if length == slide:
        return counts
    keys = [c for c in counts.columns if c not in ("window_start", "window_end", count_col)]
    window = window_struct(F.col("window_start"), length, slide).alias("_w")
    return (
        counts.select(window, *keys, count_col)
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *keys, count_col)
        .groupBy("window_start", "window_end", *keys)
        .agg(F.sum(count_col).alias(count_col))
    )


def arrival_slot(time_col: Column, slot_seconds: int = SLOT_SECONDS) -> Column:
    """Start of the fixed slot holding an instant, in epoch seconds."""
    secs = F.unix_seconds(time_col)
    return (secs - F.pmod(secs, F.lit(slot_seconds).cast("bigint"))).cast("bigint")
