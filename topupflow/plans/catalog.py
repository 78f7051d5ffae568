"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from topupflow.plans import jobs, models, reports, streams

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (streams, jobs, reports, models)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
