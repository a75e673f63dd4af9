"""Loading CSV files: line numbers across splits, repeated loads, files that grow."""

import os

import pytest
from pyspark.sql import functions as F

from pedalstream.plans import file_jobs
from pedalstream.sources.files import numbered_files

# A made-up trip line.
LINE = "{},2019-01-01 00:00:00,2019-01-01 00:10:00,21,600.0,1,A St,2,B St,Subscriber,Male,1989"
# One whose bike number cannot be read.
BAD = LINE.format(5).replace(",21,", ",x,")


def put(path, texts, end="\n", mode="w"):
    with open(path, mode, newline="") as fh:
        fh.write("".join(text + end for text in texts))


@pytest.fixture
def small_splits(spark):
    """Cut even small files into many splits."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("broadcast", [250_000, 0])
def test_lines_are_numbered_across_splits(spark, scratch, small_splits, monkeypatch, broadcast):
    monkeypatch.setattr("pedalstream.sources.files.BROADCAST_SPLITS", broadcast)
    want = {
        "long.csv": [f"{i} " + "é" * (i % 90) for i in range(400)],
        "blank lines.csv": ["", "a\rb", "", "", "c"],
        "one line longer than a split.csv": ["x" * 5000, "y"],
        "[odd]{name}%20.csv": ["1", "2", "3"],
        "empty.csv": [],
    }
    for name, texts in want.items():
        put(f"{scratch}/{name}", texts)
    with numbered_files(spark, scratch) as lines:
        splits = lines.select(F.spark_partition_id()).distinct().count()
        got = lines.collect()
    assert splits > 3 or not broadcast
    expected = sorted((n, text) for texts in want.values() for n, text in enumerate(texts, 1))
    assert sorted((r.line_number, r.line) for r in got) == expected
    assert len({(r.file_path, r.line_number) for r in got}) == len(got)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_files_are_loaded_once_and_grown_files_add_their_new_lines(spark, scratch, small_splits):
    landing, root = f"{scratch}/landing", f"{scratch}/root"
    os.mkdir(landing)

    def load():
        rows = file_jobs.load_landing_files(spark, f"{landing}/*.csv", root).collect()
        return sorted((os.path.basename(r.file_path), r.line_number, r.trip_id) for r in rows)

    put(f"{landing}/a.csv", ["trip_id,start_time", *[LINE.format(i) for i in range(30)], "no,trip"], "\r\n")
    first = [("a.csv", i + 2, i) for i in range(30)]
    assert load() == first
    assert load() == first
    put(f"{landing}/[b].csv", [LINE.format(7), BAD])
    assert load() == sorted([*first, ("%5Bb%5D.csv", 1, 7)])
    put(f"{landing}/a.csv", [LINE.format(99)], mode="a")
    os.utime(f"{landing}/a.csv", (2_000_000_000, 2_000_000_000))
    assert load() == sorted([*first, ("%5Bb%5D.csv", 1, 7), ("a.csv", 33, 99)])
    assert spark.read.parquet(f"{root}/rejects").count() == 1


def test_new_files_read_nothing_of_the_archive(spark, scratch, monkeypatch):
    put(f"{scratch}/a.csv", [LINE.format(1)])
    put(f"{scratch}/b.csv", [LINE.format(2)])
    searched = []
    real = file_jobs.read_slots
    monkeypatch.setattr(file_jobs, "read_slots", lambda *a: searched.append(a[2]) or real(*a))
    file_jobs.load_landing_files(spark, f"{scratch}/a.csv", f"{scratch}/root")
    file_jobs.load_landing_files(spark, f"{scratch}/*.csv", f"{scratch}/root")
    assert searched == []


def test_a_load_that_was_broken_off_is_completed(spark, scratch, monkeypatch):
    """The trips are written, the rejects are not; the next load adds only what is missing."""
    put(f"{scratch}/a.csv", [LINE.format(1), BAD])
    real = file_jobs.append

    def failing(rows, path, **kw):
        if path.endswith("rejects"):
            raise OSError("made up for the test")
        real(rows, path, **kw)

    with monkeypatch.context() as broken:
        broken.setattr(file_jobs, "append", failing)
        with pytest.raises(OSError):
            file_jobs.load_landing_files(spark, f"{scratch}/a.csv", f"{scratch}/root")
    assert file_jobs.load_landing_files(spark, f"{scratch}/a.csv", f"{scratch}/root").count() == 1
    assert spark.read.parquet(f"{scratch}/root/rejects").count() == 1


def test_a_lost_ledger_is_rebuilt(spark, scratch):
    rows = [("f.csv", i, LINE.format(i), None) for i in range(5)]
    lines = spark.createDataFrame(rows, "file_path string, line_number long, line string, arrival_time timestamp")
    for ledger in ("one", "two", "two"):
        file_jobs.ingest_lines(lines, f"{scratch}/archive", f"{scratch}/rejects", f"{scratch}/{ledger}")
    assert spark.read.parquet(f"{scratch}/archive").count() == 5
