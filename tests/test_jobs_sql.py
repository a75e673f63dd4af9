"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from pedalstream.plans import archive_jobs as A
from pedalstream.plans import feed_health as H
from pedalstream.plans import feed_metrics as FM
from pedalstream.plans import file_jobs as FJ
from pedalstream.plans import fleet_jobs as FL
from pedalstream.plans import log_jobs as L
from tests.conftest import data_dir
from tests.frames import diff, duck, duck_rows, spark_rows

JOBS = [
    (H.parse_trips, H.PARSE_TRIPS_SQL),
    (H.rejected_lines, H.REJECTED_LINES_SQL),
    (FM.rider_ages, FM.RIDER_AGES_SQL),
    (FM.trip_metrics, FM.TRIP_METRICS_SQL),
    (FM.daily_trip_metrics, FM.DAILY_TRIP_METRICS_SQL),
    (FM.event_time_trip_metrics, FM.EVENT_TIME_TRIP_METRICS_SQL),
    (FM.distinct_trip_metrics, FM.DISTINCT_TRIP_METRICS_SQL),
    (FM.station_counts, FM.STATION_COUNTS_SQL),
    (FM.top_origin_stations, FM.TOP_ORIGIN_STATIONS_SQL),
    (FM.top_destination_stations, FM.TOP_DESTINATION_STATIONS_SQL),
    (FM.top_routes, FM.TOP_ROUTES_SQL),
    (FM.median_duration_by_station, FM.MEDIAN_DURATION_BY_STATION_SQL),
    (FM.median_duration_by_user_type, FM.MEDIAN_DURATION_BY_USER_TYPE_SQL),
    (H.reject_counts_by_reason, H.REJECT_COUNTS_BY_REASON_SQL),
    (H.demographic_completeness, H.DEMOGRAPHIC_COMPLETENESS_SQL),
    (H.arrival_lag_by_day, H.ARRIVAL_LAG_BY_DAY_SQL),
    (H.station_name_variants, H.STATION_NAME_VARIANTS_SQL),
    (H.redelivered_messages, H.REDELIVERED_MESSAGES_SQL),
    (H.recover_rejected_trips, H.RECOVER_REJECTED_TRIPS_SQL),
    (H.feed_outages, H.FEED_OUTAGES_SQL),
    (FL.bike_relocations, FL.BIKE_RELOCATIONS_SQL),
    (FL.peak_bikes_in_use, FL.PEAK_BIKES_IN_USE_SQL),
    (L.publication_gaps, L.PUBLICATION_GAPS_SQL),
    (A.overall_trip_metrics, A.OVERALL_TRIP_METRICS_SQL),
    (A.sliding_trip_metrics, A.SLIDING_TRIP_METRICS_SQL),
    (A.window_assignment, A.WINDOW_ASSIGNMENT_SQL),
    (A.hourly_top_origin_stations, A.HOURLY_TOP_ORIGIN_STATIONS_SQL),
    (A.top_bikes, A.TOP_BIKES_SQL),
    (A.duration_quartiles, A.DURATION_QUARTILES_SQL),
    (A.median_age_by_gender, A.MEDIAN_AGE_BY_GENDER_SQL),
    (A.station_net_flow, A.STATION_NET_FLOW_SQL),
    (A.compact_trip_archive, A.COMPACT_TRIP_ARCHIVE_SQL),
    (A.archive_duplicates, A.ARCHIVE_DUPLICATES_SQL),
    (A.backfill_window_report, A.BACKFILL_WINDOW_REPORT_SQL),
    (L.latest_window_metrics, L.LATEST_WINDOW_METRICS_SQL),
    (L.latest_top_stations, L.LATEST_TOP_STATIONS_SQL),
    (L.merge_window_metrics, L.MERGE_WINDOW_METRICS_SQL),
    (FJ.read_feed_files, FJ.READ_FEED_FILES_SQL),
    (FJ.repair_lines, FJ.REPAIR_LINES_SQL),
    (FJ.split_fields, FJ.SPLIT_FIELDS_SQL),
    (FJ.line_outcomes, FJ.LINE_OUTCOMES_SQL),
    (FJ.feed_file_quality, FJ.FEED_FILE_QUALITY_SQL),
    (FJ.ingest_feed_files, FJ.INGEST_FEED_FILES_SQL),
    (FJ.batch_window_report, FJ.BATCH_WINDOW_REPORT_SQL),
    (FJ.publish_files_to_stream, FJ.PUBLISH_FILES_TO_STREAM_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    df = job(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck(folder), sql, df.columns)
    assert got == want, diff(got, want)
