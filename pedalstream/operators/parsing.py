"""From raw lines to typed trips, rejects and per-line outcomes.

A line is repaired (quoting undone), split at commas into positional fields and
trimmed.  Its outcome is decided in this order:

* ``dropped``: the first field is not all ASCII digits (headers, blank lines,
  junk, byte-order marks);
* ``field_count``: there are not exactly 12 fields;
* ``bad_number``: trip id, bike id, a station id or the duration is missing or
  not a number;
* ``trip``: everything else.  A non-empty time or birth year that does not
  parse becomes NULL and the trip keeps the line text in ``raw_line``.

The repaired-and-split array is produced behind a generator
(``explode(array(...))``): Catalyst cannot push a filter below a generator, so
the outcome filters that follow do not copy the split into each predicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstream.functions.convert import parse_utc_time, strict_int
from pedalstream.functions.text import (
    decode_utf8,
    repair_every_quote,
    repair_line,
    split_line,
    trim_controls,
    trimmed_field,
)
from pedalstream.schemas import (
    BAD_NUMBER,
    DROPPED,
    DURATION_TYPE,
    FIELD_COUNT,
    N_WIRE_FIELDS,
    TRIP,
    WIRE_FIELDS,
)

_FIELDS = "_fields"
_RECORD_ID = r"^[0-9]+\z"


def messages_to_lines(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Message rows -> ``line`` (decoded payload) and ``arrival_time`` (publish time)."""
    keep = keep if keep is not None else ["message_id"]
    return messages.select(
        *keep,
        decode_utf8(F.col("payload")).alias("line"),
        F.col("publish_time").alias("arrival_time"),
    )


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Add ``repaired``: the line with the feed's quoting undone."""
    return lines.withColumn("repaired", repair_line(F.col("line")))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (every position kept, trimmed, blank as NULL) and ``n_fields``."""
    parts = split_line(repair_line(F.col("line")))
    fields = F.transform(parts, lambda x: F.nullif(trim_controls(x), F.lit("")))
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def _field(i: int) -> Column:
    return trimmed_field(F.col(_FIELDS), i)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome``, the typed trip columns and ``has_raw_line`` to each line.

    ``lines`` needs ``line`` and ``arrival_time``; other columns pass through.
    Typed columns are NULL unless the outcome is ``trip``.
    """
    passthrough = [c for c in lines.columns]
    # Two generator barriers: the first splits each line once, the second trims
    # each field once; filters on the outcome stop above them.
    split = lines.select(
        *passthrough,
        F.explode(F.array(split_line(repair_line(F.col("line"))))).alias(_FIELDS),
    )
    trimmed = split.select(
        *passthrough,
        F.inline(
            F.array(
                F.struct(
                    F.size(F.col(_FIELDS)).alias("_n_fields"),
                    *[_field(i).alias(f"_t_{name}") for i, name in enumerate(WIRE_FIELDS)],
                )
            )
        ),
    )
    text = {name: F.col(f"_t_{name}") for name in WIRE_FIELDS}
    typed = {
        "trip_id": strict_int(text["trip_id"]),
        "bike_id": strict_int(text["bike_id"]),
        "from_station_id": strict_int(text["from_station_id"]),
        "to_station_id": strict_int(text["to_station_id"]),
        "trip_duration": text["trip_duration"].try_cast(DURATION_TYPE),
    }
    first_is_id = F.coalesce(text["trip_id"].rlike(_RECORD_ID), F.lit(False))
    numbers_ok = F.lit(True)
    for c in typed.values():
        numbers_ok = numbers_ok & c.isNotNull()
    outcome = (
        F.when(~first_is_id, F.lit(DROPPED))
        .when(F.col("_n_fields") != N_WIRE_FIELDS, F.lit(FIELD_COUNT))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
        .otherwise(F.lit(TRIP))
    )
    start = parse_utc_time(text["start_time"])
    end = parse_utc_time(text["end_time"])
    birth = strict_int(text["birth_year"], "int")
    unreadable = (
        (text["start_time"].isNotNull() & start.isNull())
        | (text["end_time"].isNotNull() & end.isNull())
        | (text["birth_year"].isNotNull() & birth.isNull())
    )
    classified = trimmed.select(
        *passthrough,
        outcome.alias("outcome"),
        typed["trip_id"].alias("trip_id"),
        start.alias("start_time"),
        end.alias("end_time"),
        typed["bike_id"].alias("bike_id"),
        typed["trip_duration"].alias("trip_duration"),
        typed["from_station_id"].alias("from_station_id"),
        text["from_station_name"].alias("from_station_name"),
        typed["to_station_id"].alias("to_station_id"),
        text["to_station_name"].alias("to_station_name"),
        text["user_type"].alias("user_type"),
        text["gender"].alias("gender"),
        birth.alias("birth_year"),
        unreadable.alias("_unreadable"),
    )
    is_trip = F.col("outcome") == F.lit(TRIP)
    return classified.select(
        *passthrough,
        "outcome",
        *[F.when(is_trip, F.col(c)).alias(c) for c in WIRE_FIELDS],
        F.when(is_trip, F.col("_unreadable")).alias("has_raw_line"),
    )


def without_spare_text(classified: DataFrame) -> DataFrame:
    """Classified lines with their text only where trips or rejects hold it.

    Most lines parse in full, so this about halves what it takes to keep them.
    """
    spare = (F.col("outcome") == F.lit(DROPPED)) | ((F.col("outcome") == F.lit(TRIP)) & ~F.col("has_raw_line"))
    return classified.withColumn("line", F.when(~spare, F.col("line")))


def trips_from_classified(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The typed trip rows of classified lines, with optional lineage columns first."""
    keep = keep or []
    return classified.where(F.col("outcome") == F.lit(TRIP)).select(
        *keep,
        *WIRE_FIELDS,
        "arrival_time",
        F.when(F.col("has_raw_line"), F.col("line")).alias("raw_line"),
    )


def rejects_from_classified(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines that look like records but cannot become trips, with ``reason``."""
    keep = keep or []
    return classified.where(F.col("outcome").isin(FIELD_COUNT, BAD_NUMBER)).select(
        *keep, "line", F.col("outcome").alias("reason"), "arrival_time"
    )


def parse_trips(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed trip table from ``(line, arrival_time)`` rows; repeats are kept."""
    return trips_from_classified(classify_lines(lines), keep)


def rejected_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rejected lines with their reason, from ``(line, arrival_time)`` rows."""
    return rejects_from_classified(classify_lines(lines), keep)


def recovered_trips(lines: DataFrame) -> DataFrame:
    """Trips from lines rejected for their field count, with every quoted part honoured."""
    rejects = classify_lines(lines).where(F.col("outcome") == FIELD_COUNT)
    again = rejects.select(F.col("line").alias("original"), repair_every_quote(F.col("line")).alias("line"), "arrival_time")
    return trips_from_classified(classify_lines(again).withColumn("line", F.col("original")))


def line_outcomes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line's outcome; ``has_raw_line`` is set for trips only."""
    keep = keep or []
    return classify_lines(lines).select(*keep, "outcome", "has_raw_line")


def normalize_times(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace text time columns (``yyyy-MM-dd HH:mm:ss``, UTC) by timestamps;
    text that does not parse becomes NULL."""
    return df.withColumns({c: parse_utc_time(F.col(c)) for c in columns})


__all__ = [
    "normalize_times",
    "classify_lines",
    "line_outcomes",
    "messages_to_lines",
    "parse_trips",
    "recovered_trips",
    "rejected_lines",
    "rejects_from_classified",
    "repaired_lines",
    "split_fields",
    "trips_from_classified",
    "without_spare_text",
]
