"""Record validation rules and rejection reasons.

Field checks never return null: a missing field fails its check. Expressions are cached per
process because rebuilding them for every micro-batch would cost more than evaluating them.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from topupflow.functions import money, stamps

# Service names and the success code emitted by the platform's producers.
NOTIFICATION_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"
SUCCESS_RESULT = "0000"


def _is_service(name: str) -> Column:
    """Match the service name, ignoring case. The byte length check rejects non-ASCII letters that lowercase to ASCII."""
    service = F.col("service_name")
    return (
        service.isNotNull()
        & (F.octet_length(service) == len(name))
        & (F.lower(service) == name.lower())
    )


@cache
def is_notification() -> Column:
    """Match order outcome notifications from a province. Ignores ASCII case but does not trim whitespace."""
    return _is_service(NOTIFICATION_SERVICE)


@cache
def is_request() -> Column:
    """Match order requests sent to a province."""
    return _is_service(REQUEST_SERVICE)


@cache
def has_start() -> Column:
    request_id = F.col("request_id")
    return request_id.isNotNull() & stamps.starts_with_timestamp(request_id)


@cache
def has_end() -> Column:
    notify_time = F.col("receive_notify_time")
    return notify_time.isNotNull() & stamps.is_stamp(notify_time)


@cache
def ends_before_start() -> Column:
    """Check if the end precedes the start. Requires both timestamps; they sort as strings, so no duration is needed."""
    return F.col("receive_notify_time") < stamps.period_key(stamps.STAMP)


@cache
def ends_after_start() -> Column:
    return F.col("receive_notify_time") > stamps.period_key(stamps.STAMP)


@cache
def has_minute() -> Column:
    """Check that the request ID is long enough to extract a minute key. Its characters are not validated."""
    request_id = F.col("request_id")
    return request_id.isNotNull() & (F.length(request_id) >= stamps.MINUTE)


@cache
def has_fee() -> Column:
    fee = F.col("chargefee")
    return fee.isNotNull() & money.is_valid_fee(fee)


@cache
def has_result() -> Column:
    return F.col("bussiness_rst").isNotNull()


@cache
def is_success() -> Column:
    return F.col("bussiness_rst").eqNullSafe(SUCCESS_RESULT)


@cache
def is_valid_notification() -> Column:
    """Match records valid for streaming metrics: notifications with both timestamps, a fee and a result."""
    return is_notification() & has_result() & has_start() & has_end() & has_fee()


@cache
def is_countable() -> Column:
    """Match records valid for log reports: any service, with a minute key, a fee and a result."""
    return has_result() & has_minute() & has_fee()


@cache
def notification_fault() -> Column:
    """Return the rejection reason for streaming metrics, or null if the record is valid or from another service."""
    return (
        F.when(F.col("service_name").isNull(), "no_service")
        .when(~is_notification(), None)
        .when(~has_start(), "bad_start")
        .when(~has_end(), "bad_end")
        .when(~has_fee(), "bad_fee")
        .when(~has_result(), "no_result")
    )


@cache
def outcome_fault() -> Column:
    """Like ``notification_fault``, but skips the timestamp and fee checks for jobs that only count outcomes."""
    return F.when(F.col("service_name").isNull(), "no_service").when(
        is_notification() & ~has_result(), "no_result"
    )


@cache
def countable_fault() -> Column:
    """Return the rejection reason for log reports, or null if the record is valid."""
    return (
        F.when(~has_minute(), "short_request_id")
        .when(~has_fee(), "bad_fee")
        .when(~has_result(), "no_result")
    )
