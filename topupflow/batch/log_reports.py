"""Per-province reports from a directory of JSON log files.

Unlike the streaming metrics, these reports count records from every service. Each run appends its rows
under a run id; rerunning the same id writes any missing output without creating duplicates.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.batch.dictionary import set_rejected_lines_aside
from topupflow.functions import checks, keys, stamps
from topupflow.functions.money import money_sum
from topupflow.operators.parallel import run_concurrently
from topupflow.operators.provinces import load_dictionary, with_province
from topupflow.operators.records import validate_records, with_facts
from topupflow.operators.reuse import cached
from topupflow.operators.tally import tally
from topupflow.operators.totals import merge_totals
from topupflow.sinks.databases import Database
from topupflow.sinks.tables import AppendTable, validate_run_id
from topupflow.sources.text_files import (
    LogInputs,
    read_dictionary_file,
    read_log_folder,
)


class ReportMismatchError(RuntimeError):
    """Raised when reports built from the same records have different control totals."""


@dataclass(frozen=True)
class Report:
    table: str
    schema: str
    """DDL schema of the table. The first column is the key."""
    period_width: int
    """Length of the request id prefix that sets the report's time granularity."""
    build: Callable[[DataFrame], DataFrame]
    """Builds the report from ``orders``, ``failures`` and ``amount`` per ``province`` and ``period``."""


def _compute_failure_metrics(totals: DataFrame) -> DataFrame:
    total_failures = totals.agg(F.sum("failures")).scalar()
    return merge_totals(totals, ["province"], ["orders", "failures"]).withColumns(
        {
            "failure_rate": F.col("failures") / F.col("orders"),
            "failure_share": F.try_divide(F.col("failures"), total_failures),
        }
    )


def _make_period_report(table: str, period_width: int) -> Report:
    def build(totals: DataFrame) -> DataFrame:
        row_key = keys.province_period_key(stamps.period_key(period_width, "period"))
        return merge_totals(totals, [row_key.alias("row_key")], ["orders", "amount"])

    return Report(
        table, "row_key string, orders bigint, amount double", period_width, build
    )


FAILURE_RATE = Report(
    "failure_rate",
    "province string, orders bigint, failure_rate double",
    0,
    _compute_failure_metrics,
)
FAILURE_COUNTS = Report(
    "failure_counts",
    "province string, failures bigint, failure_rate double, failure_share double",
    0,
    _compute_failure_metrics,
)
MINUTE_TOTALS = _make_period_report("minute", stamps.MINUTE)
HOUR_TOTALS = _make_period_report("hour", stamps.HOUR)
DAILY_REPORTS = (FAILURE_RATE, MINUTE_TOTALS, HOUR_TOTALS)


def _compute_control_totals(report_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return one row per report with its row count, total orders and total amount (null if it has no amount column)."""
    return reduce(
        DataFrame.unionByName,
        (
            df.agg(
                F.lit(name).alias("report"),
                F.count("*").alias("table_rows"),
                F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                (
                    money_sum("amount")
                    if "amount" in df.columns
                    else F.lit(None).cast("double")
                ).alias("amount"),
            )
            for name, df in report_dfs.items()
        ),
    )


def _validate_control_totals(report_dfs: dict[str, DataFrame]) -> None:
    totals = _compute_control_totals(report_dfs).collect()
    amounts = [row.amount for row in totals if row.amount is not None]
    amounts_match = all(
        math.isclose(amount, amounts[0], rel_tol=1e-9, abs_tol=0.005)
        for amount in amounts
    )
    if len({row.orders for row in totals}) > 1 or not amounts_match:
        raise ReportMismatchError(
            f"the reports were not published because their totals differ: {totals}"
        )


class LogReportJob:
    """Writes one table per report under ``output``, beside ``quarantine`` and ``dictionary_rejects``.

    Blank lines are dropped, unless they are quarantined too so that every line is accounted for.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        reports: Sequence[Report],
        database: Database | None = None,
        quarantine_blank_lines: bool = False,
    ):
        self.spark = spark
        self.output = output
        self.database = database
        self.quarantine_blank_lines = quarantine_blank_lines
        self.tables = {
            report: AppendTable(
                spark, f"{output}/{report.table}", report.schema, "string"
            )
            for report in reports
        }
        self.quarantine = AppendTable(
            spark,
            f"{output}/quarantine",
            "file_name string, line string, reason string, copies bigint",
            "string",
        )

    def run(self, inputs: LogInputs, run_id: str) -> None:
        """Build reports from a directory of JSON log files, looking up province names in a dictionary text file."""
        lines = read_log_folder(self.spark, inputs.log_folder)
        self.run_on_lines(
            lines, read_dictionary_file(self.spark, inputs.dictionary_file), run_id
        )

    def run_on_lines(
        self, lines: DataFrame, dictionary_lines: DataFrame, run_id: str
    ) -> None:
        """Parse the lines once for all reports. Multiple reports are published only if their control totals match."""
        validate_run_id(run_id)
        period_width = max(report.period_width for report in self.tables)
        records = with_facts(validate_records(lines, "line", checks.countable_fault()))
        records = records.withColumn("period", stamps.period_key(period_width))
        measures = [
            F.count_if(~F.col("success")).alias("failures"),
            money_sum("amount").alias("amount"),
        ]
        with tally(
            records, ["province_code", "period"], measures, raw=["file_name", "line"]
        ) as (totals, rejected_df):
            if not self.quarantine_blank_lines:
                rejected_df = rejected_df.filter(F.col("line").rlike(r"\S"))
            run_concurrently(
                self.spark,
                partial(
                    set_rejected_lines_aside, dictionary_lines, self.output, run_id
                ),
                partial(self.quarantine.append, rejected_df, run_id),
                partial(self._report, totals, dictionary_lines, run_id),
            )

    def _report(
        self, totals: DataFrame, dictionary_lines: DataFrame, run_id: str
    ) -> None:
        valid_totals = totals.filter(F.col("reason").isNull()).withColumnRenamed(
            "records", "orders"
        )
        province_totals = with_province(valid_totals, load_dictionary(dictionary_lines))
        has_multiple_reports = len(self.tables) > 1
        with cached(province_totals) if has_multiple_reports else nullcontext():
            report_dfs = {
                report: report.build(province_totals) for report in self.tables
            }
            if has_multiple_reports:
                _validate_control_totals(
                    {report.table: df for report, df in report_dfs.items()}
                )
            run_concurrently(
                self.spark,
                *(
                    partial(self._publish, report, df, run_id)
                    for report, df in report_dfs.items()
                ),
            )

    def _publish(self, report: Report, df: DataFrame, run_id: str) -> None:
        self.tables[report].append(df, run_id)
        if self.database:
            stored_df = self.read(report, run_id).withColumn("run_id", F.lit(run_id))
            self.database.upsert(
                stored_df, f"province_{report.table}", ["run_id", stored_df.columns[0]]
            )

    def read(self, report: Report, run_id: str) -> DataFrame:
        return self.tables[report].read([run_id])

    def summary(self, run_id: str) -> DataFrame:
        """Return control totals for each report table written by a run, with the run's quarantined line count."""
        rejected_count = (
            self.quarantine.read([run_id])
            .agg(F.coalesce(F.sum("copies"), F.lit(0)))
            .scalar()
        )
        report_dfs = {report.table: self.read(report, run_id) for report in self.tables}
        return _compute_control_totals(report_dfs).withColumn(
            "rejected", rejected_count
        )
