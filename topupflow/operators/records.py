"""Parse JSON text into records and derive typed fact columns. All transformations also support streaming."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import checks, json_text, money, stamps

# Maps JSON keys, spelled as the producers send them, to column names.
FIELDS = {
    "serviceName": "service_name",
    "requestId": "request_id",
    "receiveNotifyTime": "receive_notify_time",
    "chargefee": "chargefee",
    "provinceCode": "province_code",
    "bussinessRst": "bussiness_rst",
}
FIELD_COLUMNS = tuple(FIELDS.values())
RECORD_SCHEMA = ", ".join(f"{column} string" for column in FIELD_COLUMNS)


@cache
def _parsing_steps(text: str) -> tuple[Column, Column]:
    """Return expressions for the first JSON value in column ``text`` and for the record (null if malformed).

    The second expression expects the result of the first in column ``_first``.
    """
    raw = F.col(text)
    first_value = F.col("_first")
    keys = list(FIELDS)
    record = F.when(
        json_text.is_single_object(raw, first_value),
        json_text.preserve_number_literals(raw, first_value, keys),
    )
    return json_text.parse_first_object(raw, keys), record


def parse_records(df: DataFrame, text: str) -> DataFrame:
    """Parse the JSON in column ``text``, adding the record's fields and a ``malformed`` flag.

    Text that is not exactly one JSON object is malformed, and all its fields are null.
    """
    first_value, record = _parsing_steps(text)
    parsed = df.withColumn("_first", first_value).withColumn("_record", record)
    # This single-element explode blocks predicate pushdown, so downstream filters do not parse the JSON again.
    exploded = parsed.withColumn("_record", F.explode(F.array("_record")))
    fields = (f"_record.{key} AS {column}" for key, column in FIELDS.items())
    return exploded.selectExpr(
        "* EXCEPT (_first, _record)", "_record IS NULL AS malformed", *fields
    )


def parse_notifications(df: DataFrame, text: str) -> DataFrame:
    """Parse notifications, valid or not. Rows that cannot be notifications are filtered out before parsing."""
    candidates = df.filter(
        json_text.may_contain(F.col(text), checks.NOTIFICATION_SERVICE)
    )
    return parse_records(candidates, text).filter(checks.is_notification())


def validate_records(df: DataFrame, text: str, rejection_reason: Column) -> DataFrame:
    """Parse records and add ``reason``: ``malformed``, otherwise ``rejection_reason``, which is null for valid rows."""
    return parse_records(df, text).withColumn(
        "reason", F.when(F.col("malformed"), "malformed").otherwise(rejection_reason)
    )


@cache
def _fact_columns() -> dict[str, Column]:
    fee = money.parse_fee(F.col("chargefee"))
    success = checks.is_success()
    start_ms = stamps.stamp_millis(F.col("request_id"))
    end_ms = stamps.stamp_millis(F.col("receive_notify_time"))
    return {
        "day": stamps.period_key(stamps.DAY),
        "hour": stamps.period_key(stamps.HOUR),
        "minute": stamps.period_key(stamps.MINUTE),
        "start_ms": start_ms,
        "end_ms": end_ms,
        "duration_ms": end_ms - start_ms,
        "fee": fee,
        "success": success,
        "amount": F.when(success, fee).otherwise(0.0),
    }


def with_facts(records: DataFrame) -> DataFrame:
    """Add time keys, timings, ``fee``, ``success`` and ``amount`` (the fee if successful, otherwise 0).

    A derived column is only meaningful if its source field passed validation. Unused ones are pruned from the plan.
    """
    return records.withColumns(_fact_columns())


def valid_notifications(records: DataFrame) -> DataFrame:
    """Return the notifications that pass validation, with fact columns. Duplicates are preserved."""
    return with_facts(records.filter(checks.is_valid_notification()))


def topic_notifications(messages: DataFrame) -> DataFrame:
    """Extract valid notifications from topic messages."""
    return valid_notifications(parse_notifications(messages, "payload"))


def log_notifications(lines: DataFrame) -> DataFrame:
    """Extract valid notifications from log lines."""
    return valid_notifications(parse_notifications(lines, "line"))


def countable_records(records: DataFrame) -> DataFrame:
    """Return the records from any service that are counted in the log reports, with fact columns."""
    return with_facts(records.filter(checks.is_countable()))


def requests_and_notifications(records: DataFrame) -> DataFrame:
    """Return requests that have a start time, and valid notifications; ``is_answer`` flags the notifications.

    For requests, the end time is always null and the fee is null unless it is numeric.
    """
    is_notification = checks.is_notification()
    valid_records = records.filter(
        checks.is_valid_notification() | (checks.is_request() & checks.has_start())
    )
    cleaned_cols = {
        "receive_notify_time": F.when(is_notification, F.col("receive_notify_time")),
        "chargefee": F.when(is_notification | checks.has_fee(), F.col("chargefee")),
    }
    return with_facts(
        valid_records.withColumns({**cleaned_cols, "is_answer": is_notification})
    )
