"""Province billing reports: daily settlement postings, open order backlog and billing exceptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.functions.money import money_sum
from topupflow.operators.orders import ORDER_KEY, group_by_order
from topupflow.operators.provinces import with_province


def _logged_day() -> Column:
    return stamps.format_time(F.col("logged"), stamps.DAY).alias("logged_day")


def _state_changes(notifications: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` state for each day an order got its first outcome or changed province or amount.

    Orders are first aggregated to one row per log date, so the number of days bounds each window partition.
    """
    latest = F.max(F.struct("end_ms", "record_id", "province", "amount"))
    daily = group_by_order(
        notifications, F.col("logged_at").cast("date").alias("logged")
    ).agg(latest.alias("new"))
    prior_days = (
        Window.partitionBy(*ORDER_KEY)
        .orderBy("logged")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.withColumn("old", F.max("new").over(prior_days)).filter(
        "old IS NULL OR (new > old AND NOT (new.province <=> old.province AND new.amount = old.amount))"
    )


def settlement_postings(notifications: DataFrame) -> DataFrame:
    """Compute the booked amount, reversed amount and running ``balance`` per province and log date.

    Each order is counted once, using its latest notification as of that date. Corrections are posted on
    the day they are logged and never restate an earlier day, so issued statements remain valid.
    """
    is_new = F.col("side") == "new"
    sides = F.explode(F.create_map(F.lit("new"), "new", F.lit("old"), "old")).alias(
        "side", "state"
    )
    postings = (
        _state_changes(notifications)
        .select("logged", F.col("old").isNull().alias("is_first"), sides)
        .filter(F.col("state").isNotNull())
        .select("logged", "is_first", "side", "state.province", "state.amount")
    )
    daily_totals = postings.groupBy("province", "logged").agg(
        F.count_if("is_first").alias("new_orders"),
        F.count_if(~is_new).alias("corrections"),
        money_sum(F.when(is_new, F.col("amount"))).alias("booked"),
        money_sum(F.when(~is_new, F.col("amount"))).alias("taken_back"),
    )
    province_window = Window.partitionBy("province").orderBy("logged")
    balance = money_sum("booked", over=province_window) - money_sum(
        "taken_back", over=province_window
    )
    return daily_totals.select(
        "province", _logged_day(), *daily_totals.columns[2:], balance.alias("balance")
    )


def open_backlog(sent_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each province's end-of-day backlog of unanswered orders, up to the last day in ``history``.

    Only days with a change or an open order get a row. Each order emits one open event and at most one close
    event, and only the balances are forward-filled, so an order's cost does not depend on how long it stays open.
    """
    open_date = F.col("requested_at").cast("date")
    answer_date = F.col("answered_at").cast("date")
    close_date = F.when(answer_date.isNotNull(), F.greatest(open_date, answer_date))
    events = F.explode(F.create_map(F.lit(1), open_date, F.lit(-1), close_date)).alias(
        "change", "logged"
    )
    daily_changes = (
        sent_orders.select("province", "fee", events)
        .filter(F.col("logged").isNotNull())
        .groupBy("province", "logged")
        .agg(
            F.count_if(F.col("change") > 0).alias("opened"),
            F.count_if(F.col("change") < 0).alias("closed"),
            money_sum(F.col("change") * F.col("fee")).alias("fees"),
        )
    )
    province_window = Window.partitionBy("province").orderBy("logged")
    balances = daily_changes.withColumns(
        {
            "open_orders": F.sum(F.col("opened") - F.col("closed")).over(
                province_window
            ),
            "open_fees": money_sum("fees", over=province_window),
            "changed": F.col("logged"),
            "until": F.date_sub(F.lead("logged").over(province_window), 1),
        }
    )
    end_date = F.coalesce(
        "until", history.agg(F.max("logged_at").cast("date")).scalar()
    )
    is_change_date = F.col("logged") == F.col("changed")
    return (
        balances.withColumn(
            "until",
            F.when(F.col("open_orders") > 0, end_date).otherwise(F.col("changed")),
        )
        .withColumn("logged", F.explode(F.sequence("changed", "until")))
        .withColumns(
            {
                name: F.when(is_change_date, F.col(name)).otherwise(0)
                for name in ("opened", "closed")
            }
        )
        .select(
            "province", _logged_day(), "opened", "closed", "open_orders", "open_fees"
        )
    )


def billing_exceptions(records: DataFrame, province_lookup: DataFrame) -> DataFrame:
    """Find successful orders that have no request or whose charged fee differs from the requested fee.

    ``records`` holds requests and notifications. The charged fee and province come from the latest notification,
    and the requested fee from the first request. A request without a numeric fee is never a mismatch.
    """
    is_answer = F.col("is_answer")
    orders = group_by_order(records).agg(
        F.min(F.when(~is_answer, F.struct("record_id", "fee"))).alias("request"),
        F.max(
            F.struct(
                "is_answer", "end_ms", "record_id", "success", "fee", "province_code"
            )
        ).alias("latest"),
    )
    requested_fee = F.col("request.fee")
    charged_fee = F.col("latest.fee")
    finding = (
        F.when(F.col("request").isNull(), "unrequested")
        .when(charged_fee > requested_fee, "overcharged")
        .when(charged_fee < requested_fee, "undercharged")
    )
    exceptions = orders.filter(
        F.col("latest.is_answer") & F.col("latest.success") & finding.isNotNull()
    )
    return with_province(
        exceptions.select("*", "latest.province_code"), province_lookup
    ).select(
        "request_id",
        "province",
        finding.alias("finding"),
        requested_fee.alias("requested_fee"),
        charged_fee.alias("charged_fee"),
    )
