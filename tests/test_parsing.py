"""Line repair, splitting and classification on hand-written lines."""

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalstream.functions.text import decode_utf8, repair_line
from pedalstream.operators.metrics import rider_age
from pedalstream.operators.parsing import classify_lines, parse_trips, split_fields

T = "2019-01-01 00:04:37,2019-01-01 00:11:07"
ARRIVAL = dt.datetime(2019, 1, 1, 0, 20)

# (line, expected outcome, duration, origin name, gender, age) -- made-up feed
# lines covering each outcome and fault.
CASES = [
    (f"1,{T},21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "trip", "390.0", "Oak St", "Male", 30),
    (f"2,{T},21,390.0,7,Oak St,8,Elm Ave,Customer,,", "trip", "390.0", "Oak St", None, None),
    (f"3,{T},21,390.0,7,Oak St,8,Elm Ave,Customer,Female,", "trip", "390.0", "Oak St", "Female", None),
    (f"4,{T},21,390.0,7,Oak St,8,Elm Ave,Customer,,1989", "trip", "390.0", "Oak St", None, 30),
    (f'"5,{T},21,""1,783.0"",7,Oak St,8,Elm Ave,Subscriber,Male,1989"', "trip", "1783.0", "Oak St", "Male", 30),
    (f'"6,{T},21,390.0,7,""Oak St, North"",8,Elm Ave,Subscriber,Male,1989"', "trip", "390.0", "Oak St North", "Male", 30),
    (f" 7,{T},21,390.0,7, Oak St ,8,Elm Ave,Subscriber,Male,1989\r", "trip", "390.0", "Oak St", "Male", 30),
    (f"8,{T},21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,2020", "trip", "390.0", "Oak St", "Male", None),
    (f"9,{T},21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,2021", "trip", "390.0", "Oak St", "Male", -2),
    ("trip_id,start_time,end_time", "dropped", None, None, None, None),
    ("", "dropped", None, None, None, None),
    (f",{T},21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "dropped", None, None, None, None),
    (" ", "dropped", None, None, None, None),
    (f"14,{T}", "field_count", None, None, None, None),
    (f'15,{T},21,"1,783.0",7,Oak St,8,Elm Ave,Subscriber,Male,1989', "field_count", None, None, None, None),
    (f'"16,{T},21,""1,783.0"",7,""Oak St, North"",8,Elm Ave,Subscriber,Male,1989"', "field_count", None, None, None, None),
    (f'17,{T},21,390.0,7,Oak St,8,Elm Ave,Customer,"",""', "field_count", None, None, None, None),
    (f"18,{T},21,,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "bad_number", None, None, None, None),
    (f"19,{T},21,390.0,7,,8,Elm Ave,Subscriber,Male,1989", "trip", "390.0", None, "Male", 30),
    (f"20,{T},21,390.0,7,Oak St,8,Elm Ave,,,1989", "trip", "390.0", "Oak St", None, 30),
    (f"21,{T},21,390.0,7,Oak St,8,Elm Ave,Customer,,\r", "trip", "390.0", "Oak St", None, None),
    ("22,1/1/2019 00:04,1/1/2019 00:11,21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "trip", "390.0", "Oak St", "Male", None),
    (f"23,{T},21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,1989.0", "trip", "390.0", "Oak St", "Male", None),
    ("﻿24," + T + ",21,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "dropped", None, None, None, None),
    (f"25,{T},21.0,390.0,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "bad_number", None, None, None, None),
    (f"26,{T},21,abc,7,Oak St,8,Elm Ave,Subscriber,Male,1989", "bad_number", None, None, None, None),
    (f"27,2019-02-30 00:04:37,2019-01-01 00:11:07,21,-5.5,7,OAK st,8,Elm Ave,Subscriber,Male,1989", "trip", "-5.5", "OAK st", "Male", None),
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line, ARRIVAL) for i, line in enumerate(lines)], "id int, line string, arrival_time timestamp")


def test_each_line_outcome(spark):
    rows = (
        classify_lines(lines_df(spark, [c[0] for c in CASES]))
        .withColumn("age", rider_age(F.col("start_time"), F.col("birth_year")))
        .orderBy("id")
        .collect()
    )
    for row, (line, outcome, duration, name, gender, age) in zip(rows, CASES):
        assert row.outcome == outcome, line
        if outcome == "trip":
            assert row.trip_duration == Decimal(duration), line
            assert row.from_station_name == name, line
            assert row.gender == gender, line
            assert row.age == age, line
        else:
            assert row.trip_id is None and row.has_raw_line is None


def test_unreadable_fields_keep_the_line(spark):
    rows = {r.id: r for r in classify_lines(lines_df(spark, [c[0] for c in CASES])).collect()}
    assert rows[21].has_raw_line is True  # 1/1/2019 times
    assert rows[22].has_raw_line is True  # 1989.0 birth year
    assert rows[26].has_raw_line is True and rows[26].start_time is None  # February 30
    assert rows[0].has_raw_line is False


def test_split_keeps_positions(spark):
    df = split_fields(lines_df(spark, ["a, b ,,\r", "", '"x,""1,2"",y"']))
    got = {r.id: (r.fields, r.n_fields) for r in df.collect()}
    assert got[0] == (["a", "b", None, None], 4)
    assert got[1] == ([None], 1)
    assert got[2] == (["x", "12", "y"], 3)


def test_decode_replaces_each_ill_formed_subsequence(spark):
    # Deliberately corrupted byte strings, made up for the test.
    samples = [b"ok\r", b"\xef\xbb\xbfhi", b"a\xffb", b"a\xc3b", b"\xe2\x82", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(samples)], "i int, b binary")
    got = {r.i: r.s for r in df.select("i", decode_utf8(F.col("b")).alias("s")).collect()}
    for i, b in enumerate(samples):
        assert got[i] == b.decode("utf-8", errors="replace")


def test_outcome_filter_stays_above_the_split(spark):
    """The repair-and-split runs in one generator; no filter or projection repeats it."""
    plan = classify_lines(lines_df(spark, ["1"])).where("outcome = 'trip'")._jdf.queryExecution().optimizedPlan().toString()
    nodes = [n.strip() for n in plan.split("\n") if "split(" in n]
    assert len(nodes) == 1 and "Generate explode" in nodes[0]


names = st.text(alphabet=st.characters(blacklist_characters=',"\r\n', min_codepoint=33, max_codepoint=0x2FF), min_size=1, max_size=12)


@settings(max_examples=40, deadline=None)
@given(
    trip=st.integers(0, 10**12),
    dur=st.decimals(min_value=Decimal("-99999"), max_value=Decimal("999999"), places=3),
    origin=names,
    comma_name=st.booleans(),
)
def test_render_then_parse_is_identity(spark, trip, dur, origin, comma_name):
    if comma_name:
        origin = origin + ", x"
    d = f"{dur:,.3f}"
    dfield = f'""{d}""' if "," in d else d
    ofield = f'""{origin}""' if "," in origin else origin
    line = f"{trip},{T},5,{dfield},1,{ofield},2,Elm,Customer,,1990"
    if '""' in line:
        line = f'"{line}"'
    quoted_spans = line.count('""') // 2
    row = classify_lines(lines_df(spark, [line])).first()
    if quoted_spans > 1:
        assert row.outcome == "field_count"
        return
    assert row.outcome == "trip"
    assert row.trip_id == trip
    assert row.trip_duration == dur
    assert row.from_station_name == origin.replace(",", "").strip() or row.from_station_name == origin.replace(",", "")


# Arbitrary text, made up by hypothesis for the test.
@settings(max_examples=30, deadline=None)
@given(st.text(max_size=60))
def test_no_text_makes_the_parser_fail(spark, text):
    rows = classify_lines(lines_df(spark, [text])).collect()
    assert len(rows) == 1 and rows[0].outcome in {"dropped", "field_count", "bad_number", "trip"}


@pytest.mark.parametrize(
    "line,repaired",
    [
        ('"1,x,""1,783.0"",y"', "1,x,1783.0,y"),
        ('1,"""2,5""",y', "1,2,5,y"),
        ('1,""2,5"""",y', "1,25,y"),
        ('1,""2,5,y', "1,2,5,y"),
        ('1,"2,5",y\r', "1,2,5,y\r"),
    ],
)
def test_repair_closes_the_first_span(spark, line, repaired):
    assert spark.range(1).select(repair_line(F.lit(line))).first()[0] == repaired


def test_a_trip_after_three_quotes_is_parsed(spark):
    times = "2019-01-01 00:04:37,2019-01-01 00:34:20"
    line = f'7,{times},21,"""783.0""",7,"Oak St",8,Elm Ave,Subscriber,Male,1989'
    [trip] = parse_trips(spark.createDataFrame([(line, None)], "line string, arrival_time timestamp")).collect()
    assert (trip.trip_duration, trip.from_station_name) == (783, "Oak St")
    broken = line.replace('"""783.0"""', '"""1,783.0"""')
    assert parse_trips(spark.createDataFrame([(broken, None)], "line string, arrival_time timestamp")).count() == 0
