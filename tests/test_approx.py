"""Approximate jobs checked against exact ranks computed by brute force."""

import math
from collections import Counter, defaultdict

import pytest

from pedalstream.operators.metrics import rider_age
from pedalstream.plans import archive_jobs as A
from pedalstream.plans import feed_health as H
from pedalstream.plans import feed_metrics as FM
from tests.conftest import data_dir

from pyspark.sql import functions as F


def rank_ok(values, got, q, err=0.01):
    vals = sorted(values)
    n = len(vals)
    lo = min(max(math.ceil((q - err) * n), 1), n)
    hi = min(max(math.ceil((q + err) * n), 1), n)
    return got in set(vals[lo - 1 : hi])


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_median_duration(spark, folder):
    trips = H.parse_trips(spark, folder).select(
        F.window("arrival_time", "1 day").start.alias("d"), F.col("trip_duration").cast("double").alias("v")
    ).collect()
    by_day = defaultdict(list)
    for r in trips:
        by_day[r.d].append(r.v)
    got = FM.approx_median_duration(spark, folder).collect()
    assert len(got) == len(by_day)
    for r in got:
        assert r.trip_count == len(by_day[r.window_start])
        assert rank_ok(by_day[r.window_start], r.approx_median_duration, 0.5)


def test_approx_window_metrics(spark, folder):
    trips = H.parse_trips(spark, folder).select(
        F.window("arrival_time", "1 hour").start.alias("h"),
        F.col("trip_duration").cast("double").alias("v"),
        rider_age(F.col("start_time"), F.col("birth_year")).alias("a"),
    ).collect()
    durs, ages = defaultdict(list), defaultdict(list)
    for r in trips:
        durs[r.h].append(r.v)
        if r.a is not None:
            ages[r.h].append(r.a)
    exact = {r.window_start: r for r in FM.trip_metrics(spark, folder, 3600, 3600).collect()}
    for r in FM.approx_window_metrics(spark, folder).collect():
        e = exact[r.window_start]
        assert (r.max_trip_duration, r.min_trip_duration, r.avg_trip_duration) == (
            e.max_trip_duration, e.min_trip_duration, e.avg_trip_duration)
        assert rank_ok(durs[r.window_start], r.median_trip_duration, 0.5)
        if ages[r.window_start]:
            assert rank_ok(ages[r.window_start], r.median_rider_age, 0.5)
        else:
            assert r.median_rider_age == 0.0


def test_approx_top_stations(spark, folder):
    trips = H.parse_trips(spark, folder).where("from_station_name IS NOT NULL").select(
        F.window("arrival_time", "1 day").start.alias("d"), "from_station_name"
    ).collect()
    counts = defaultdict(Counter)
    for r in trips:
        counts[r.d][r.from_station_name] += 1
    got = defaultdict(list)
    for r in FM.approx_top_stations(spark, folder).collect():
        got[r.window_start].append(r)
    for day, c in counts.items():
        n = sum(c.values())
        rows = sorted(got[day], key=lambda r: r.rank)
        assert len(rows) == min(10, len(c))
        tenth = sorted(c.values(), reverse=True)[min(10, len(c)) - 1]
        for r in rows:
            assert abs(r.est_count - c[r.station_name]) <= 0.001 * n
            assert c[r.station_name] >= tenth - 0.001 * n
        names = {r.station_name for r in rows}
        assert all(s in names for s, k in c.items() if k > tenth + 0.002 * n)


def test_approx_duration_quantiles(spark, folder):
    once = A.unique_trips(spark, folder).select("from_station_id", F.col("trip_duration").cast("double").alias("v")).collect()
    by = defaultdict(list)
    for r in once:
        by[r.from_station_id].append(r.v)
    for r in A.approx_duration_quantiles(spark, folder).collect():
        vals = by[r.from_station_id]
        assert r.trip_count == len(vals)
        assert r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert rank_ok(vals, float(v), q)
