"""Window metrics and rankings on a small hand-made trip set."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pedalstream.operators import metrics as M
from pedalstream.operators import ranking as R
from pedalstream.operators.quantiles import lower_quantiles

BASE = dt.datetime(2019, 1, 1)
START = dt.datetime(2019, 6, 1, 12)

# trip_id, seconds after BASE of arrival, duration, origin, destination, birth year
TRIPS = [
    (1, 1, "100.0", "A", "X", 1989),
    (2, 3, "200.0", "A", "Y", 1979),
    (3, 5, "300.559", "B", "X", None),
    (4, 9, "1783.999", "C", "X", 2020),
    (5, 10, "60.019", "B", "Y", None),
    (6, 35, "500.0", "A", "Z", 1999),
]

EXPECTED = {
    (10, 10): {
        0: ("1783.99", "100.00", "596.13", 200.0, 30.0, ["A", "B", "C"], ["X", "Y"]),
        10: ("60.01", "60.01", "60.01", 60.019, 0.0, ["B"], ["Y"]),
        30: ("500.00", "500.00", "500.00", 500.0, 20.0, ["A"], ["Z"]),
    },
    (20, 10): {
        -10: ("1783.99", "100.00", "596.13", 200.0, 30.0, ["A", "B", "C"], ["X", "Y"]),
        0: ("1783.99", "60.01", "488.91", 200.0, 30.0, ["A", "B", "C"], ["X", "Y"]),
        10: ("60.01", "60.01", "60.01", 60.019, 0.0, ["B"], ["Y"]),
        20: ("500.00", "500.00", "500.00", 500.0, 20.0, ["A"], ["Z"]),
        30: ("500.00", "500.00", "500.00", 500.0, 20.0, ["A"], ["Z"]),
    },
}


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        (t, START, BASE + dt.timedelta(seconds=s), Decimal(d), o, to, b)
        for t, s, d, o, to, b in TRIPS
    ]
    return spark.createDataFrame(
        rows,
        "trip_id bigint, start_time timestamp, arrival_time timestamp, trip_duration decimal(18,4), "
        "from_station_name string, to_station_name string, birth_year int",
    )


@pytest.mark.parametrize("length,slide", [(10, 10), (20, 10)])
def test_golden_windows(spark, trips, length, slide):
    got = {
        int((r.window_start - BASE).total_seconds()): r
        for r in M.window_metrics(trips, length, slide).collect()
    }
    expected = EXPECTED[(length, slide)]
    assert sorted(got) == sorted(expected)
    for start, (mx, mn, avg, med, age, _, _) in expected.items():
        r = got[start]
        assert (r.max_trip_duration, r.min_trip_duration, r.avg_trip_duration) == (Decimal(mx), Decimal(mn), Decimal(avg))
        assert r.median_trip_duration == pytest.approx(med)
        assert r.median_rider_age == age
        assert int((r.window_end - r.window_start).total_seconds()) == length


@pytest.mark.parametrize("length,slide", [(10, 10), (20, 10)])
def test_golden_rankings(spark, trips, length, slide):
    w = M.windowed(trips, length, slide)
    top = R.top_stations_both(w, ["window_start", "window_end"]).collect()
    lists = {}
    for r in sorted(top, key=lambda r: r.rank):
        lists.setdefault((int((r.window_start - BASE).total_seconds()), r.direction), []).append(r.station_name)
    for start, exp in EXPECTED[(length, slide)].items():
        assert lists[(start, "from")] == exp[5]
        assert lists[(start, "to")] == exp[6]


def test_sliding_needs_a_multiple(trips):
    with pytest.raises(ValueError):
        M.window_metrics(trips, 25, 10)


@pytest.mark.parametrize(
    "values,expected",
    [(["1.999"], "1.99"), (["-1.999"], "-1.99"), (["0.9999"] + ["1"] * 99_999, "0.99")],
)
def test_truncation(spark, values, expected):
    df = spark.createDataFrame([(Decimal(v),) for v in values], "trip_duration decimal(18,4)").select(
        "trip_duration", F.lit(None).cast("timestamp").alias("start_time"), F.lit(None).cast("int").alias("birth_year")
    )
    r = M.trip_metrics(df, []).first()
    assert str(r.avg_trip_duration) == expected
    if len(values) == 1:
        assert str(r.max_trip_duration) == expected and str(r.min_trip_duration) == expected


def test_lower_quantiles_match_sorting(spark):
    import random

    rng = random.Random(7)
    rows = [(g, rng.choice([None, rng.randint(-5, 40)])) for g in "abcde" for _ in range(rng.randint(1, 60))]
    rows.append(("f", None))
    df = spark.createDataFrame(rows, "g string, v int")
    got = {
        r.g: r
        for r in lower_quantiles(df, ["g"], F.col("v"), {"q25": 0.25, "q50": 0.5, "q75": 0.75}, keep_empty_groups=True).collect()
    }
    import math

    for g in "abcdef":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        assert got[g].n == n
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            want = vals[max(1, math.ceil(q * n)) - 1] if n else None
            assert getattr(got[g], name) == want


def test_hot_group_metrics_do_not_depend_on_partitioning(spark, trips):
    a = sorted(M.window_metrics(trips, 20, 10).collect())
    b = sorted(M.window_metrics(trips.repartition(5), 20, 10).collect())
    assert a == b


def test_lower_median_takes_the_lower_middle(spark):
    from pedalstream.operators.quantiles import lower_median

    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", None), ("c", 7)], "g string, v int")
    got = {r.g: (r.n, r.median) for r in lower_median(df, ["g"], F.col("v")).collect()}
    assert got == {"a": (4, 2.0), "b": (0, 0.0), "c": (1, 7.0)}


def test_whole_table_quantiles_split_over_ranges(spark):
    import math
    import random

    from pedalstream.operators.quantiles import lower_quantiles, running_counts, value_histogram

    rng = random.Random(11)
    rows = [(rng.choice([None] + list(range(-50, 400))),) for _ in range(5000)]
    df = spark.createDataFrame(rows, "v int")
    got = lower_quantiles(df, [], F.col("v"), {"q1": 0.01, "q25": 0.25, "q50": 0.5, "q99": 0.99, "q100": 1}).first()
    vals = sorted(v for (v,) in rows if v is not None)
    for name, q in (("q1", 0.01), ("q25", 0.25), ("q50", 0.5), ("q99", 0.99), ("q100", 1)):
        assert getattr(got, name) == vals[math.ceil(q * len(vals)) - 1]
    hist = value_histogram(df.withColumn("k", F.lit(None).cast("string")), ["k"], F.col("v"))
    counted = {r["_qv"]: (r["_qcum"], r["_qn"]) for r in running_counts(hist, ["k"]).collect()}
    assert counted == {v: (sum(w <= v for w in vals), len(vals)) for v in set(vals)}


def test_value_ranges_follow_the_order_of_values(spark):
    from pedalstream.operators.quantiles import value_range

    values = [float("-inf"), -1e300, -86400.0, -600.0001, -600.0, -1.0, -1e-9, 0.0, 1e-9, 0.5, 1.0, 59.9, 60.0, 1e6, 1e300, float("inf"), float("nan")]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    ranges = [r[0] for r in rows.orderBy("i").select(value_range(F.col("v"))).collect()]
    assert ranges == sorted(ranges) and len(set(ranges)) > 9


def test_sliding_windows_count_before_copying(spark, trips):
    """Window metrics and rankings equal those of rows copied into each window."""
    slides = M.windowed(trips, 10, 10)
    copied = M.windowed(trips, 30, 10)
    window = ["window_start", "window_end"]
    assert sorted(M.slide_metrics(slides, 30, 10).collect()) == sorted(M.trip_metrics(copied, window).collect())
    assert sorted(R.slide_top_stations(slides, 30, 10).collect()) == sorted(R.top_stations_both(copied, window).collect())
