"""How much business each province does, and when. Inputs are valid notifications with their province.

Every report first reduces the records to one row per province and period; windows only see those.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import stamps
from topupflow.functions.money import money_sum
from topupflow.operators.joins import null_safe_join
from topupflow.operators.ordered import top_n_per_group
from topupflow.operators.totals import merge_totals, aggregate_outcomes

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def time_rollup(notifications: DataFrame) -> DataFrame:
    """Totals by hour, day, month and overall, for each province and for the nation."""
    periods = {
        "hour": F.col("hour"),
        "day": stamps.period_key(stamps.DAY, "hour"),
        "month": stamps.period_key(stamps.MONTH, "hour"),
        "all": F.lit("all"),
    }
    grains = F.array(
        *(
            F.struct(F.lit(name).alias("grain"), key.alias("period"))
            for name, key in periods.items()
        )
    )
    cells = (
        aggregate_outcomes(notifications, "province", "hour")
        .select("*", F.inline(grains))
        .withColumn("scope", F.explode(F.lit(["province", "nation"])))
        .withColumn("province", F.when(F.col("scope") == "province", F.col("province")))
    )
    totals = merge_totals(
        cells,
        ["grain", "period", "scope", "province"],
        ["orders", "failures", "amount"],
    )
    return totals.withColumn(
        "success_rate", (F.col("orders") - F.col("failures")) / F.col("orders")
    )


def daily_rank_changes(notifications: DataFrame, places: int = 10) -> DataFrame:
    """Each day's busiest provinces with their share, success rate and place on the calendar day before."""
    of_day = Window.partitionBy("day")
    day_before = (
        Window.partitionBy("province").orderBy(stamps.day_number()).rangeBetween(-1, -1)
    )
    ranked = aggregate_outcomes(notifications, "day", "province").select(
        "day",
        F.row_number()
        .over(of_day.orderBy(F.desc("orders"), "province"))
        .alias("place"),
        "province",
        "orders",
        (F.col("orders") / F.sum("orders").over(of_day)).alias("share"),
        (F.col("successes") / F.col("orders")).alias("success_rate"),
    )
    return ranked.withColumn("previous_place", F.max("place").over(day_before)).filter(
        F.col("place") <= places
    )


def popular_fees(notifications: DataFrame, places: int = 10) -> DataFrame:
    """Each province's most ordered top-up values with their share and failure rate."""
    fees = aggregate_outcomes(notifications, "province", "fee")
    # Summing both outcomes keeps the two uses of ``fees`` alike, so they share one scan and shuffle.
    volumes = fees.groupBy("province").agg(
        F.sum(F.col("successes") + F.col("failures")).alias("volume")
    )
    orders = fees.withColumn("orders", F.col("successes") + F.col("failures"))
    return null_safe_join(
        top_n_per_group(orders, ["province"], [F.desc("orders"), "fee"], places),
        volumes,
        ["province"],
    ).select(
        "province",
        "place",
        "fee",
        "orders",
        (F.col("orders") / F.col("volume")).alias("share"),
        (F.col("failures") / F.col("orders")).alias("failure_rate"),
    )


def week_over_week(notifications: DataFrame) -> DataFrame:
    """Each province's daily orders and amount beside those seven calendar days earlier."""
    in_time = Window.partitionBy("province").orderBy("day_number")
    week_before = in_time.rangeBetween(-7, -7)
    prior_orders = F.max("orders").over(week_before)
    return (
        aggregate_outcomes(notifications, "province", "day")
        .withColumn("day_number", stamps.day_number())
        .select(
            "province",
            "day",
            "orders",
            "amount",
            F.coalesce(prior_orders, F.lit(0)).alias("prior_orders"),
            F.coalesce(F.max("amount").over(week_before), F.lit(0.0)).alias(
                "prior_amount"
            ),
            (F.col("orders") / prior_orders).alias("orders_ratio"),
            F.sum("orders").over(in_time.rangeBetween(-6, 0)).alias("week_orders"),
        )
    )


def hourly_series(notifications: DataFrame) -> DataFrame:
    """All 24 hours of each province's active days, with the day's running amount and a trailing 24-hour count."""
    days = (
        aggregate_outcomes(notifications, "province", "hour")
        .groupBy("province", stamps.period_key(stamps.DAY, "hour").alias("day"))
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour", F.struct("orders", "amount")))
            ).alias("busy_hours")
        )
    )
    figures = F.try_element_at("busy_hours", "hour")
    hours = (
        days.withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("hour", F.format_string("%s%02d", "day", "hour_of_day"))
        .select(
            "province",
            "day",
            "hour",
            figures["orders"].alias("orders"),
            figures["amount"].alias("amount"),
        )
        .fillna(0, ["orders", "amount"])
    )
    last_24_hours = (
        Window.partitionBy("province")
        .orderBy(stamps.hour_number())
        .rangeBetween(-23, 0)
    )
    return hours.select(
        "province",
        "hour",
        "orders",
        "amount",
        money_sum(
            "amount", over=Window.partitionBy("province", "day").orderBy("hour")
        ).alias("day_amount"),
        F.sum("orders").over(last_24_hours).alias("orders_24h"),
    )


def weekday_hour_matrix(notifications: DataFrame) -> DataFrame:
    """For each province, 24 rows of orders by hour of day with one column per weekday."""
    hourly = notifications.groupBy("province", "hour").count()
    hour_number = stamps.hour_number()
    on_weekday = stamps.weekday(stamps.time_bucket_index(hour_number, 24))
    # Offering each hourly count to all 24 rows of its province also creates the empty rows.
    offered = hourly.withColumns(
        {"weekday": on_weekday, "busy_hour": F.pmod(hour_number, F.lit(24))}
    ).withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    in_row = F.col("busy_hour") == F.col("hour_of_day")
    return offered.groupBy("province", "hour_of_day").agg(
        *(
            F.sum(
                F.when(in_row & (F.col("weekday") == number), F.col("count")).otherwise(
                    0
                )
            ).alias(name)
            for number, name in enumerate(WEEKDAYS)
        )
    )
