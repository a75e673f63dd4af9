"""Table layouts and fixed names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Positions of the 12 comma-separated fields of a trip line, in wire order.
WIRE_FIELDS = [
    "trip_id",
    "start_time",
    "end_time",
    "bike_id",
    "trip_duration",
    "from_station_id",
    "from_station_name",
    "to_station_id",
    "to_station_name",
    "user_type",
    "gender",
    "birth_year",
]
N_WIRE_FIELDS = len(WIRE_FIELDS)

# Text layout of the two time fields.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Typed trip table: the wire fields, then when the line arrived and, for lines
# with an unreadable time or birth year, the line itself.
TRIP_COLUMNS = WIRE_FIELDS + ["arrival_time", "raw_line"]

DURATION_TYPE = T.DecimalType(18, 4)
METRIC_TYPE = T.DecimalType(18, 2)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("bike_id", T.LongType()),
        T.StructField("trip_duration", DURATION_TYPE),
        T.StructField("from_station_id", T.LongType()),
        T.StructField("from_station_name", T.StringType()),
        T.StructField("to_station_id", T.LongType()),
        T.StructField("to_station_name", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("ordering_key", T.StringType()),
        T.StructField("source_object", T.StringType()),
        T.StructField("delivery_attempt", T.IntegerType()),
    ]
)

# Messages with the time at which a job received them, by its own clock.
RECEIVED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_time", T.TimestampType()),
    ]
)

# Line outcomes, in the order a line is tested.
DROPPED = "dropped"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
TRIP = "trip"
REJECT_REASONS = (FIELD_COUNT, BAD_NUMBER)

# Metric columns of one window, in published order.
METRIC_COLUMNS = [
    "max_trip_duration",
    "min_trip_duration",
    "avg_trip_duration",
    "median_trip_duration",
    "median_rider_age",
]

# Archive slot: trips are stored by the 10-minute slot of their arrival time.
SLOT_SECONDS = 600

# Batch id of trips recovered from rejected lines: above those of any stream,
# so that where each trip counts once, a regular delivery comes first.
RECOVERED_BATCH = 2**62

# Original warehouse layout: table names and the column names of the metrics
# row, as the published tables expect them.
METRICS_TABLE = "bike_metrics"
TOP_FROM_TABLE = "top_rent_from_addresses"
TOP_TO_TABLE = "top_rent_to_addresses"
REFERENCE_METRIC_NAMES = {
    "max_trip_duration": "maxTripDuration",
    "min_trip_duration": "minTripDuration",
    "avg_trip_duration": "avgTripDuration",
    "median_trip_duration": "medianTripDuration",
    "median_rider_age": "medianClientAge",
}

# What metrics and rankings need of a trip; only this is kept between them.
MEASURED = ["trip_duration", "start_time", "birth_year", "from_station_name", "to_station_name"]
