"""Reconciliation of the topic against the logs and of requests against responses, plus audit sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.joins import null_safe_join
from topupflow.operators.ordered import top_n_per_group
from topupflow.operators.orders import group_by_order
from topupflow.operators.provinces import with_province
from topupflow.operators.records import (
    countable_records,
    log_notifications,
    parse_records,
    requests_and_notifications,
    topic_notifications,
)


def _count_by_source(messages: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Count each order's valid notifications and successes in the topic and the logs, with one shuffle and no join."""
    topic = topic_notifications(messages).select(
        "request_id", "success", F.lit(True).alias("in_topic")
    )
    logs = log_notifications(log_lines).select(
        "request_id", "success", F.lit(False).alias("in_topic")
    )
    in_topic = F.col("in_topic")
    success = F.col("success")
    return (
        topic.union(logs)
        .groupBy("request_id")
        .agg(
            F.count_if(in_topic).alias("topic_count"),
            F.count_if(~in_topic).alias("log_count"),
            F.count_if(in_topic & success).alias("topic_successes"),
            F.count_if(~in_topic & success).alias("log_successes"),
        )
    )


def reconcile_topic_and_logs(messages: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Find orders whose notification or success counts differ between the topic and the logs."""
    orders = _count_by_source(messages, log_lines)
    status = F.when(F.col("log_count") == 0, "topic_only").when(
        F.col("topic_count") == 0, "log_only"
    )
    mismatches = orders.filter(
        "topic_count != log_count OR topic_successes != log_successes"
    )
    return mismatches.select(
        "request_id", status.otherwise("differs").alias("status"), *orders.columns[1:]
    )


def estimate_data_loss(messages: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Estimate each source's daily loss rate for answered orders, and the number of orders missing from both.

    The topic and the logs are collected independently, so the share of one source's orders missing from the
    other estimates the latter's overall loss rate. ``lost_by_both`` is Chapman's capture-recapture estimate;
    it cannot detect failures that affect both sources at once.
    """
    in_topic = F.col("topic_count") > 0
    in_logs = F.col("log_count") > 0
    in_both = F.col("in_both")
    topic_only = F.col("topic_only")
    log_only = F.col("log_only")
    return (
        _count_by_source(messages, log_lines)
        .groupBy(stamps.period_key(stamps.DAY).alias("day"))
        .agg(
            F.count_if(in_topic & in_logs).alias("in_both"),
            F.count_if(~in_logs).alias("topic_only"),
            F.count_if(~in_topic).alias("log_only"),
        )
        .withColumns(
            {
                "topic_loss_rate": F.try_divide(log_only, in_both + log_only),
                "log_loss_rate": F.try_divide(topic_only, in_both + topic_only),
                "lost_by_both": topic_only / (in_both + 1) * log_only,
            }
        )
    )


def amount_bridge(messages: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Compare hourly batch and streaming amounts, splitting the batch amount by why streaming would exclude it."""
    log_category = (
        F.when(~checks.is_notification(), "other_service")
        .when(checks.has_start() & checks.has_end(), "log_valid")
        .otherwise("bad_time")
    )
    batch = countable_records(parse_records(log_lines, "line")).select(
        "hour", "amount", log_category.alias("part")
    )
    stream = topic_notifications(messages).select(
        "hour", "amount", F.lit("stream").alias("part")
    )
    category, amount = F.col("part"), F.col("amount")
    return (
        batch.union(stream)
        .groupBy("hour")
        .agg(
            money_sum(F.when(category != "stream", amount)).alias("batch_amount"),
            *(
                money_sum(F.when(category == name, amount)).alias(f"{name}_amount")
                for name in ("other_service", "bad_time", "log_valid", "stream")
            ),
        )
    )


def outcome_funnel(history: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Count orders at each funnel stage (sent, accepted, answered, succeeded) per day and province."""
    is_answer = F.col("is_answer")
    orders = group_by_order(requests_and_notifications(history)).agg(
        F.min(F.when(~is_answer, F.struct("record_id", "province_code"))).alias(
            "first_request"
        ),
        F.bool_or(~is_answer & F.col("success")).alias("accepted"),
        F.max(F.when(is_answer, F.struct("end_ms", "record_id", "success")))[
            "success"
        ].alias("recharged"),
    )
    sent_orders = orders.filter(F.col("first_request").isNotNull()).select(
        "*", "first_request.province_code"
    )
    is_accepted = F.col("accepted")
    is_recharged = F.col("recharged")
    return (
        with_province(sent_orders, province_lookup)
        .groupBy(stamps.period_key(stamps.DAY).alias("day"), "province")
        .agg(
            F.count("*").alias("sent"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_accepted & is_recharged.isNotNull()).alias("answered"),
            F.count_if(is_accepted & is_recharged).alias("succeeded"),
        )
    )


def draw_audit_sample(
    notifications: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``size`` records per province and outcome, with sampling weights.

    Selects the records with the lowest record id hashes, so the sample is uniform and deterministic.
    """
    stratum = ["province", "success"]
    records = notifications.select(
        "record_id", "request_id", *stratum, "fee"
    ).distinct()
    sample = top_n_per_group(
        records, stratum, [F.xxhash64(F.lit(seed), "record_id"), "record_id"], size
    ).drop("place")
    stratum_sizes = records.groupBy(*stratum).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return null_safe_join(sample, stratum_sizes, stratum).withColumn("weight", weight)
