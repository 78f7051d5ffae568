"""String keys for the published tables. A missing province is written as the literal ``null``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def province_label() -> Column:
    return F.coalesce("province", F.lit("null"))


def province_period_key(period: Column) -> Column:
    """Build the ``province-period`` key for the minute and hour reports."""
    return F.concat(province_label(), F.lit("-"), period)


def hour_province_key() -> Column:
    """Build the ``hour--province`` key for the streaming failure table."""
    return F.concat(F.col("hour"), F.lit("--"), province_label())
