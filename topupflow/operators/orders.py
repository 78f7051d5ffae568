"""Aggregate records into orders. An order consists of all records that share a request id."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from topupflow.functions import checks, stamps

# start_ms is redundant in the key but speeds up sorting: Spark compares an eight-byte key prefix first,
# and all request ids from the same day share that prefix.
ORDER_KEY = ("start_ms", "request_id")

CROWDED_ORDER_ROWS = 100_000
MAX_SKEWED_ORDERS = 10_000
_SKEWED_ORDER_SAMPLES = 25


def group_by_order(records: DataFrame, *extra_keys: Column) -> GroupedData:
    """Group facts by order. Map-side aggregation reduces a repeatedly redelivered id to one row per task."""
    return records.groupBy(*ORDER_KEY, *extra_keys)


def find_skewed_orders(records: DataFrame) -> list[str]:
    """Return the ids of the largest orders with about ``CROWDED_ORDER_ROWS`` rows or more, too many for one task.

    This is estimated from a sample of request ids. Use it to choose a query plan, not to compute results.
    """
    sample = records.select("request_id").sample(
        min(_SKEWED_ORDER_SAMPLES / CROWDED_ORDER_ROWS, 1.0), seed=0
    )
    counts = sample.filter(checks.has_start()).groupBy("request_id").count()
    hot_keys = (
        counts.filter(F.col("count") >= _SKEWED_ORDER_SAMPLES)
        .orderBy(F.desc("count"))
        .limit(MAX_SKEWED_ORDERS)
    )
    return [request_id for request_id, _ in hot_keys.collect()]


def deduplicate_records(
    records: DataFrame, *columns: str, gather: bool = False
) -> DataFrame:
    """Return one row per ``record_id`` with its order key, the given columns and its row count in ``copies``.

    ``gather`` sorts all rows of an order in one partition, so a subsequent ``group_by_order`` needs no extra
    shuffle or sort. Disable it for orders from ``find_skewed_orders``, whose rows must stay distributed.
    """
    if not gather:
        return records.groupBy("record_id", *ORDER_KEY, *columns).agg(
            F.count("*").alias("copies")
        )
    # start_ms can be derived from the request id, so leave it out of the shuffle.
    repartitioned = records.select("record_id", "request_id", *columns).repartition(
        "request_id"
    )
    record_window = Window.partitionBy(*ORDER_KEY, "record_id", *columns).orderBy(
        "record_id"
    )
    numbered = repartitioned.withColumn(
        "start_ms", stamps.stamp_millis(F.col("request_id"))
    ).withColumns(
        {
            "copies": F.count("*").over(record_window),
            "_copy": F.row_number().over(record_window),
        }
    )
    return numbered.filter("_copy = 1").select(
        "record_id", *ORDER_KEY, *columns, "copies"
    )


def first_answers(notifications: DataFrame) -> DataFrame:
    """Return each order's first valid notification by ``end_ms``, breaking ties by lowest ``record_id``."""
    first_notification = F.min(
        F.struct("end_ms", "record_id", "province_code", "fee", "success")
    )
    return (
        group_by_order(notifications)
        .agg(first_notification.alias("first"))
        .select("request_id", "start_ms", "first.*")
        .withColumns(
            {
                "day": stamps.period_key(stamps.DAY),
                "duration_ms": F.col("end_ms") - F.col("start_ms"),
            }
        )
    )


def sent_orders(records: DataFrame) -> DataFrame:
    """Aggregate requests and notifications into one row per order that has a request, answered or not.

    ``province_code`` and ``fee`` come from the request with the lowest ``record_id``. ``requested_at``
    and ``answered_at`` are the earliest log times of each record type. ``end_ms`` and ``success``
    come from the first notification, and are null if there is none.
    """
    is_answer = F.col("is_answer")
    request = F.struct("record_id", "province_code", "fee")
    orders = group_by_order(records).agg(
        F.min(F.when(~is_answer, request)).alias("request"),
        F.min(F.when(~is_answer, F.col("logged_at"))).alias("requested_at"),
        F.min(F.when(is_answer, F.col("logged_at"))).alias("answered_at"),
        F.min("end_ms").alias("end_ms"),
        F.min(F.when(is_answer, F.struct("end_ms", "record_id", "success")))[
            "success"
        ].alias("success"),
    )
    return (
        orders.filter("request IS NOT NULL")
        .select("*", "request.province_code", "request.fee")
        .drop("request")
    )
