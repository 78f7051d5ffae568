"""Data quality reports that measure errors in the raw records and trace their sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks, json_text, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.orders import ORDER_KEY, group_by_order
from topupflow.operators.records import FIELD_COLUMNS, parse_records, with_facts
from topupflow.operators.reuse import materialize
from topupflow.operators.totals import count_distinct_ids


def _day_range(timestamp_col: str) -> list[Column]:
    return [
        stamps.format_time(F.min(timestamp_col), stamps.DAY).alias("first_day"),
        stamps.format_time(F.max(timestamp_col), stamps.DAY).alias("last_day"),
    ]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's six fields and assign its ``kind``: malformed, no_service, notification or other."""
    kind = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("service_name").isNull(), "no_service")
        .when(checks.is_notification(), "notification")
        .otherwise("other")
    )
    return parse_records(messages, "payload").select(
        "message_id", kind.alias("kind"), *FIELD_COLUMNS
    )


def count_daily_faults(history: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Count the records failing each data quality check per log date. A record can fail several checks."""
    records = history.withColumn("logged", F.col("logged_at").cast("date"))
    fault_conditions = {
        "bad_start": ~checks.has_start(),
        "bad_end": ~checks.has_end(),
        "bad_fee": ~checks.has_fee(),
        "no_result": ~checks.has_result(),
        "unknown_province": F.col("code").isNull(),
    }
    ends_before_start = checks.ends_before_start().alias("end_first")
    flags_struct = F.struct(
        *(fault.alias(name) for name, fault in fault_conditions.items()),
        ends_before_start,
    )
    pattern_counts = (
        records.join(province_lookup, F.col("province_code") == F.col("code"), "left")
        .groupBy(
            "logged",
            F.col("service_name").isNull().alias("no_service"),
            F.when(checks.is_notification(), flags_struct).alias("found"),
        )
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    flags = F.col("found")
    has_valid_times = ~flags.bad_start & ~flags.bad_end
    counts = {
        "no_service": count_where(F.col("no_service")),
        "notifications": count_where(flags.isNotNull()),
        **{name: count_where(flags[name]) for name in fault_conditions},
        "ends_early": count_where(has_valid_times & flags.end_first),
        "valid": count_where(has_valid_times & ~flags.bad_fee & ~flags.no_result),
    }
    daily = pattern_counts.groupBy("logged").agg(
        F.sum("count").alias("records"),
        *(count.alias(name) for name, count in counts.items()),
    )
    distinct_counts = count_distinct_ids(records, ["logged"], "record_id", "record_ids")
    return daily.join(distinct_counts, "logged").select(
        stamps.format_time(F.col("logged"), stamps.DAY).alias("logged_day"),
        "records",
        (F.col("records") - F.col("record_ids")).alias("repeated_rows"),
        *counts,
    )


def find_unknown_codes(history: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Find province codes missing from the lookup table, with the traffic reported under each."""
    records = history.filter(F.col("province_code").isNotNull())
    unknown = records.join(
        province_lookup, F.col("province_code") == F.col("code"), "left_anti"
    )
    per_code = unknown.groupBy("province_code").agg(
        F.count("*").alias("records"),
        F.count_distinct("request_id").alias("request_ids"),
        *_day_range("logged_at"),
    )
    share = F.col("records") / history.agg(F.count("*")).scalar()
    return per_code.select(
        "province_code",
        "records",
        share.alias("share"),
        "request_ids",
        "first_day",
        "last_day",
    )


def _normalize_code(code_col: str) -> Column:
    return F.regexp_replace(F.trim(code_col), "^0+(?=.)", "")


def suggest_code_corrections(
    history: DataFrame, province_lookup: DataFrame, min_votes: int = 3
) -> DataFrame:
    """Suggest a known code for each province code missing from the lookup table.

    ``reason`` is ``spelling`` if exactly one known code matches after trimming spaces and leading zeros.
    Otherwise it is ``witnesses`` if over half of the code's orders, and at least ``min_votes``, have the same
    single known code on their other records. ``agreement`` is the top-voted code's share of the orders.
    A code without a suggestion may indicate a new province.
    """
    records = with_facts(
        history.filter(F.col("province_code").isNotNull() & checks.has_start())
    )
    code_matches = F.col("province_code") == F.col("code")
    unknown = (
        records.join(province_lookup, code_matches, "left_anti")
        .select(*ORDER_KEY, "province_code")
        .distinct()
    )
    known_codes = (
        group_by_order(records.join(province_lookup, code_matches))
        .agg(F.min("code").alias("listed_code"), F.max("code").alias("highest_code"))
        .filter("listed_code = highest_code")
    )
    votes = (
        unknown.join(known_codes, list(ORDER_KEY), "left")
        .groupBy("province_code", "listed_code")
        .count()
    )
    candidate = F.struct(
        (-F.col("count")).alias("negated_votes"), F.col("listed_code").alias("code")
    )
    top_candidates = votes.groupBy("province_code").agg(
        F.sum("count").alias("orders"),
        F.min(F.when(F.col("listed_code").isNotNull(), candidate)).alias("winner"),
    )
    normalized = province_lookup.groupBy(_normalize_code("code").alias("bare")).agg(
        F.min("code").alias("respelled"), F.count("*").alias("codes")
    )
    vote_count = -F.col("winner.negated_votes")
    majority = F.when(
        (vote_count >= min_votes) & (2 * vote_count > F.col("orders")),
        F.col("winner.code"),
    )
    return (
        top_candidates.join(
            normalized.filter("codes = 1"),
            _normalize_code("province_code") == F.col("bare"),
            "left",
        )
        .join(
            province_lookup, F.coalesce("respelled", majority) == F.col("code"), "left"
        )
        .select(
            "province_code",
            "orders",
            F.col("code").alias("suggested_code"),
            F.col("name").alias("suggested_name"),
            F.when(F.col("respelled").isNotNull(), "spelling")
            .when(majority.isNotNull(), "witnesses")
            .alias("reason"),
            F.coalesce(vote_count / F.col("orders"), F.lit(0.0)).alias("agreement"),
        )
    )


def detect_clock_skew(
    notifications: DataFrame, max_ahead_minutes: int = 1, max_behind_days: int = 7
) -> DataFrame:
    """Count notifications per province whose start time is too far ahead of or behind their log time.

    These records pass validation, so their ``misdated_amount`` is booked on the wrong days.
    """
    age_ms = F.floor(stamps.epoch_micros(F.col("logged_at")) / 1000) - F.col("start_ms")
    is_ahead = F.col("age_ms") < -max_ahead_minutes * stamps.MINUTE_MS
    is_behind = F.col("age_ms") > max_behind_days * stamps.DAY_MS
    misdated_start = F.when(is_ahead | is_behind, F.col("start_ms"))
    return (
        notifications.withColumn("age_ms", age_ms)
        .groupBy("province")
        .agg(
            F.count("*").alias("notifications"),
            F.count_if(is_ahead).alias("ahead"),
            F.count_if(is_behind).alias("behind"),
            money_sum(F.when(is_ahead | is_behind, F.col("amount"))).alias(
                "misdated_amount"
            ),
            stamps.format_millis(F.min(misdated_start), stamps.DAY).alias("first_day"),
            stamps.format_millis(F.max(misdated_start), stamps.DAY).alias("last_day"),
        )
    )


def profile_log_schema(log_lines: DataFrame) -> DataFrame:
    """Profile each top-level JSON key and value type, with its share of objects and first and last day seen."""
    # Blanking string values leaves only a few distinct templates, so count them first and parse each only once.
    templates = log_lines.groupBy(
        json_text.blank_string_values(F.col("line")).alias("outline")
    ).agg(F.count("*").alias("count"), *_day_range("landed_at"))
    template = F.col("outline")
    is_object = json_text.is_single_object(
        template, json_text.parse_first_object(template, keys=())
    )
    schemas = materialize(
        templates.withColumn(
            "shape", F.when(is_object, json_text.extract_key_types(template))
        ).drop("outline")
    )
    schemas = schemas.filter(F.col("shape").isNotNull())
    later_keys = F.slice("shape.json_key", F.col("index") + 2, F.size("shape"))
    return (
        schemas.select("*", F.posexplode("shape").alias("index", "entry"))
        .filter(~F.array_contains(later_keys, F.col("entry.json_key")))
        .groupBy("entry.json_key", "entry.json_type")
        .agg(
            F.sum("count").alias("records"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .withColumn("share", F.col("records") / schemas.agg(F.sum("count")).scalar())
        .select("json_key", "json_type", "records", "share", "first_day", "last_day")
    )
