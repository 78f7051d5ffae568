"""Report plans. Each runs one report on the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from topupflow.operators.records import requests_and_notifications, valid_notifications
from topupflow.reports import (
    arrivals,
    billing,
    capacity,
    duplicates,
    failures,
    latency,
    quality,
    reconciliation,
    volume,
)
from topupflow.sources.tables import DataFolder


def topic_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into the six record fields and classify it."""
    return quality.classify_messages(DataFolder(spark, data_dir).topic_messages)


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived records with each type of data quality issue per log date."""
    data = DataFolder(spark, data_dir)
    return quality.count_daily_faults(data.history, data.dictionary)


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find province codes missing from the dictionary, with their traffic."""
    data = DataFolder(spark, data_dir)
    return quality.find_unknown_codes(data.history, data.dictionary)


def province_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely dictionary code for each unknown province code."""
    data = DataFolder(spark, data_dir)
    return quality.suggest_code_corrections(data.history, data.dictionary)


def misdated_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each province's notifications and amount assigned to the wrong day by clock skew."""
    return quality.detect_clock_skew(DataFolder(spark, data_dir).notifications)


def log_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types observed in the logs, and when each first appeared."""
    return quality.profile_log_schema(DataFolder(spark, data_dir).log_lines)


def repeated_notification_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates and corrections inflate daily order counts and amounts."""
    return duplicates.daily_overcount(
        valid_notifications(DataFolder(spark, data_dir).history)
    )


def conflicting_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose notifications conflict on outcome, fee or province code."""
    return duplicates.find_conflicting_orders(
        valid_notifications(DataFolder(spark, data_dir).history)
    )


def frequent_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request ids stuck in redelivery: those with more than 0.1% of all notifications."""
    return duplicates.find_frequent_ids(DataFolder(spark, data_dir).history)


def resent_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each log file as an original, a duplicate, or a truncated duplicate of an earlier file."""
    return duplicates.find_resent_files(DataFolder(spark, data_dir).table("log_lines"))


def topic_log_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the logs and return the mismatched orders."""
    data = DataFolder(spark, data_dir)
    return reconciliation.reconcile_topic_and_logs(data.topic_messages, data.log_lines)


def lost_order_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily topic and log loss rates for orders with a response, and the number missing from both."""
    data = DataFolder(spark, data_dir)
    return reconciliation.estimate_data_loss(data.topic_messages, data.log_lines)


def stream_batch_amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the hourly difference between log report and streaming amounts by cause."""
    data = DataFolder(spark, data_dir)
    return reconciliation.amount_bridge(data.topic_messages, data.log_lines)


def request_outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders sent, accepted, responded to and recharged per day and province."""
    data = DataFolder(spark, data_dir)
    return reconciliation.outcome_funnel(data.history, data.dictionary)


def audit_sample_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 20 successes and 20 failures per province."""
    return reconciliation.draw_audit_sample(DataFolder(spark, data_dir).notifications)


def daily_settlement_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute postings, reversals and the account balance per province and log date."""
    return billing.settlement_postings(DataFolder(spark, data_dir).notifications)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each province's sent orders awaiting a response, and their fees, at the end of each log date."""
    data = DataFolder(spark, data_dir)
    return billing.open_backlog(data.sent_orders, data.history)


def billing_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recharged orders that have no matching request or whose fee differs from the requested one."""
    data = DataFolder(spark, data_dir)
    return billing.billing_exceptions(
        requests_and_notifications(data.history), data.dictionary
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic shard."""
    return arrivals.find_offset_gaps(
        DataFolder(spark, data_dir).table("topic_messages")
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily notifications and amount that reach the topic later than each of five delay thresholds."""
    return arrivals.delay_profile(DataFolder(spark, data_dir).topic_messages)


def province_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative success counts for all provinces at the end of each arrival hour."""
    data = DataFolder(spark, data_dir)
    return arrivals.snapshot_history(data.topic_messages, data.dictionary)


def province_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals and success rate by hour, day, month and overall, per province and nationwide."""
    return volume.time_rollup(DataFolder(spark, data_dir).notifications)


def daily_province_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten provinces by volume, with their rank on the previous day."""
    return volume.daily_rank_changes(DataFolder(spark, data_dir).notifications)


def popular_fee_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently ordered top-up values per province."""
    return volume.popular_fees(DataFolder(spark, data_dir).notifications)


def province_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's daily orders and amount with the same weekday of the previous week."""
    return volume.week_over_week(DataFolder(spark, data_dir).notifications)


def province_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series per province, with cumulative and rolling totals."""
    return volume.hourly_series(DataFolder(spark, data_dir).notifications)


def weekday_hour_load_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each province's orders by hour of day and weekday."""
    return volume.weekday_hour_matrix(DataFolder(spark, data_dir).notifications)


def recharge_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and percentiles of successful recharge durations per province and day."""
    return latency.duration_percentiles(DataFolder(spark, data_dir).notifications)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail durations by outcome, per province and nationwide."""
    return latency.approximate_quantiles(DataFolder(spark, data_dir).notifications)


def slowest_recharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five orders with the longest time to first response per province and day."""
    return latency.slowest_orders(DataFolder(spark, data_dir).orders)


def province_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's daily share of orders recharged within a minute and its weekly error budget."""
    return latency.service_levels(DataFolder(spark, data_dir).sent_orders)


def province_peak_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-second window with the most orders per province and day."""
    return capacity.peak_orders_per_minute(DataFolder(spark, data_dir).orders)


def peak_orders_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent orders awaiting a response per province and day."""
    return capacity.peak_concurrent_orders(DataFolder(spark, data_dir).orders)


def failure_code_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each province's failure codes by frequency, with the fees lost to each."""
    return failures.rank_failure_codes(DataFolder(spark, data_dir).notifications)


def failure_code_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often initially failed orders are eventually recharged, by first failure code."""
    return failures.recovery_by_failure_code(
        valid_notifications(DataFolder(spark, data_dir).history)
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed orders per province."""
    return failures.find_failure_streaks(DataFolder(spark, data_dir).orders)


def failure_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a province's failure rate is at least three times its recent baseline."""
    return failures.detect_rate_spikes(DataFolder(spark, data_dir).notifications)


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and consecutive provincial outages into incidents."""
    return failures.detect_incidents(DataFolder(spark, data_dir).notifications)


def province_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find province pairs with correlated hourly failures, which may indicate a shared gateway."""
    return failures.find_correlated_provinces(DataFolder(spark, data_dir).notifications)
