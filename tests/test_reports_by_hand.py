"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    as_text,
    assert_rows_equal,
    failure,
    make_history_row,
    make_message_row,
    make_notification,
    request,
    format_timestamp,
    write_data_folder,
)
from topupflow.plans import models, reports


def noon_plus(days=0, hours=0, minutes=0, seconds=0):
    return NOON + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on history records, logged at noon unless passed as (record, timestamp)."""

    def run_plan(plan, *records, **tables):
        timestamped_records = (
            record if isinstance(record, tuple) else (record, NOON)
            for record in records
        )
        history_rows = [
            make_history_row(index, *pair)
            for index, pair in enumerate(timestamped_records)
        ]
        return plan(
            spark, write_data_folder(tmp_path, recharge_history=history_rows, **tables)
        )

    return run_plan


def test_backlog_carries_forward_over_inactive_days(report):
    records = (
        request(suffix="a"),
        request(suffix="b", chargefee="30"),
        (make_notification(suffix="a"), noon_plus(days=2)),
    )
    assert_rows_equal(
        report(
            reports.open_order_backlog,
            *records,
            (make_notification(suffix="unsent"), noon_plus(days=3)),
        ),
        [
            ("1", "20240305", 2, 0, 2, 40.0),
            ("1", "20240306", 0, 0, 2, 40.0),
            ("1", "20240307", 0, 1, 1, 30.0),
            ("1", "20240308", 0, 0, 1, 30.0),
        ],
    )


def test_service_level_counts_unanswered_orders_as_misses_and_excludes_clock_skew(
    report,
):
    requests = [request(suffix=str(index)) for index in range(11)]
    notifications = (
        make_notification(suffix="0"),
        make_notification(suffix="1", took_ms=60_000),
        make_notification(suffix="2", took_ms=-5),
    )
    assert_rows_equal(
        report(reports.province_service_levels, *requests, *notifications),
        [("1", "20240305", 11, 2, 8, 1, 0.2, 0.8 / 0.15)],
    )


def test_correction_is_posted_on_day_it_was_logged(report):
    correction = make_notification(
        took_ms=2000, chargefee="20", provinceCode="2"
    ), noon_plus(days=1)
    assert_rows_equal(
        report(
            reports.daily_settlement_postings,
            make_notification(),
            make_notification(),
            correction,
        ),
        [
            ("1", "20240305", 1, 0, 10.0, 0.0, 10.0),
            ("1", "20240306", 0, 1, 0.0, 10.0, 0.0),
            ("2", "20240306", 0, 0, 20.0, 0.0, 20.0),
        ],
    )


def test_billing_exceptions(report):
    notifications = [
        make_notification(suffix=suffix, chargefee=fee)
        for suffix, fee in zip("abcd", ("10.0", "11", "9", "10"))
    ]
    result_df = report(
        reports.billing_exceptions,
        *(request(suffix=suffix) for suffix in "abc"),
        *notifications,
        failure(),
    )
    expected = [
        ("overcharged", 10.0, 11.0),
        ("undercharged", 10.0, 9.0),
        ("unrequested", None, 10.0),
    ]
    assert_rows_equal(result_df.drop("request_id", "province"), expected)


def test_peak_minute_window_is_end_exclusive_and_spans_hour_boundary(report):
    records = [
        make_notification(noon_plus(seconds=second)) for second in (-70, -10, 0, 49, 50)
    ]
    assert_rows_equal(
        report(reports.province_peak_minute, *records),
        [("1", "20240305", 5, 3, format_timestamp(noon_plus(seconds=-10)))],
    )


def test_in_flight_interval_is_end_exclusive(report):
    records = [
        make_notification(noon_plus(seconds=start), took_ms=duration * 1000)
        for start, duration in ((0, 2), (1, 5), (2, 1))
    ]
    assert_rows_equal(
        report(reports.peak_orders_in_flight, *records),
        [("1", "20240305", 2, format_timestamp(noon_plus(seconds=1)))],
    )


def test_rollup_aggregates_across_provinces_and_periods(report):
    rollup_df = report(
        reports.province_time_rollup,
        make_notification(),
        failure(noon_plus(days=1), provinceCode=None),
    )
    assert rollup_df.count() == 14
    expected = [
        ("province", "1", 1, 0, 10.0, 1.0),
        ("province", None, 1, 1, 0.0, 0.0),
        ("nation", None, 2, 1, 10.0, 0.5),
    ]
    assert_rows_equal(
        rollup_df.filter("period = '202403'").drop("grain", "period"), expected
    )


def test_ranks_are_compared_with_previous_calendar_day(report):
    records = [make_notification(noon_plus(days=day)) for day in (0, 1, 3)] + [
        failure(noon_plus(days=1), provinceCode="2")
    ] * 3
    assert_rows_equal(
        report(reports.daily_province_rank_moves, *records),
        [
            ("20240305", 1, "1", 1, 1.0, 1.0, None),
            ("20240306", 1, "2", 3, 0.75, 0.0, None),
            ("20240306", 2, "1", 1, 0.25, 1.0, 1),
            ("20240308", 1, "1", 1, 1.0, 1.0, None),
        ],
    )


def test_popular_fees_are_grouped_by_numeric_value(report):
    records = (
        make_notification(chargefee="50"),
        failure(chargefee="5.0E1"),
        make_notification(chargefee="20"),
        make_notification(),
    )
    expected = [
        ("1", 1, 50.0, 2, 0.5, 0.5),
        ("1", 2, 10.0, 1, 0.25, 0.0),
        ("1", 3, 20.0, 1, 0.25, 0.0),
    ]
    assert_rows_equal(report(reports.popular_fee_values, *records), expected)


def test_week_over_week_uses_seven_calendar_days(report):
    result_df = report(
        reports.province_week_over_week,
        *(make_notification(noon_plus(days=day)) for day in (0, 1, 7, 7)),
    )
    assert_rows_equal(
        result_df.filter("day = '20240312'"),
        [("1", "20240312", 2, 20.0, 1, 10.0, 2.0, 3)],
    )


def test_hourly_series_fills_missing_hours(report):
    series_df = report(
        reports.province_hourly_series,
        make_notification(),
        make_notification(noon_plus(hours=22)),
    )
    assert series_df.count() == 48
    expected = [
        ("1", "2024030611", 0, 0.0, 10.0, 2),
        ("1", "2024030612", 0, 0.0, 10.0, 1),
    ]
    assert_rows_equal(
        series_df.filter("hour IN ('2024030611', '2024030612')"), expected
    )


def test_load_matrix_pivots_counts_by_weekday(report):
    matrix_df = report(
        reports.weekday_hour_load_matrix,
        make_notification(),
        make_notification(noon_plus(days=7)),
        failure(noon_plus(days=5)),
    )
    assert matrix_df.count() == 24
    assert_rows_equal(
        matrix_df.filter("hour_of_day = 12"), [("1", 12, 0, 2, 0, 0, 0, 0, 1)]
    )


def test_adjacent_outage_windows_merge_into_one_incident_across_provinces(report):
    failures = [
        failure(noon_plus(minutes=minute), provinceCode=code)
        for minute, code in ((9, "1"), (10, "2"), (30, "1"), (50, "1"))
    ]
    assert_rows_equal(
        report(
            reports.outage_incidents,
            *failures,
            *failures,
            *[make_notification(noon_plus(minutes=50))] * 2,
        ),
        [
            ("202403051200", "202403051210", 2, 4, 40.0),
            ("202403051230", "202403051230", 1, 2, 20.0),
        ],
    )


def test_spike_is_detected_at_three_times_trailing_24_hour_failure_rate(report):
    prior_records = (
        failure(noon_plus(hours=-25)),
        failure(noon_plus(hours=-24)),
        *[make_notification(noon_plus(hours=-1))] * 2,
    )
    assert_rows_equal(
        report(reports.failure_rate_spikes, *prior_records, failure(), failure()),
        [("1", "2024030512", 2, 2, 3, 1, 1.0)],
    )


def test_detects_full_and_truncated_duplicate_log_files(report):
    files = {"first": "xyz", "again": "xyz", "cut": "xy", "other": "xzy"}
    lines = [
        (name, noon_plus(hours=hour), line)
        for hour, (name, content) in enumerate(files.items())
        for line in content
    ]
    assert_rows_equal(
        report(
            reports.resent_log_files,
            log_lines=[(index, *line) for index, line in enumerate(lines)],
        ),
        [
            ("first", 3, "original", None),
            ("again", 3, "copy", "first"),
            ("cut", 2, "cut_copy", "first"),
            ("other", 3, "original", None),
        ],
    )


def test_lost_orders_are_estimated_from_topic_and_log_overlap(report):
    topic_rows = [
        make_message_row(index, make_notification(suffix=suffix))
        for index, suffix in enumerate("aabcde")
    ]
    log_rows = [
        (index, "file", NOON, as_text(make_notification(suffix=suffix)))
        for index, suffix in enumerate("abcf")
    ]
    assert_rows_equal(
        report(
            reports.lost_order_estimate, topic_messages=topic_rows, log_lines=log_rows
        ),
        [("20240305", 3, 2, 1, 0.25, 0.4, 0.5)],
    )


def test_pending_orders_are_right_censored_at_end_of_observation(report):
    start_time = noon_plus(minutes=-5)
    requests = *(request(start_time, suffix) for suffix in "abc"), request(
        noon_plus(seconds=-5)
    )
    curve_df = report(
        models.answer_waiting_curves,
        *requests,
        make_notification(start_time, "a"),
        make_notification(start_time, "b", took_ms=30_000),
    )
    assert_rows_equal(
        curve_df.filter("wait_seconds IN (10, 60)"),
        [("1", 10, 4, 1, 3 / 4), ("1", 60, 4, 2, 3 / 4 * 1 / 2)],
    )


def test_province_code_repair_requires_normalized_match_or_majority_vote(report):
    codes = [" 126", "0126", "999", "999", "999", "777"]
    records = [
        make_record(suffix=str(index), provinceCode=province_code)
        for index, code in enumerate(codes)
        for make_record, province_code in ((request, "309"), (failure, code))
    ]
    result_df = report(
        reports.province_code_repairs,
        *records,
        province_lines=[(1, "126 Ash"), (2, "309 Birch")],
    )
    expected = [
        (" 126", "126", "spelling"),
        ("0126", "126", "spelling"),
        ("999", "309", "witnesses"),
        ("777", None, None),
    ]
    assert_rows_equal(
        result_df.select("province_code", "suggested_code", "reason"), expected
    )
