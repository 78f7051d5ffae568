"""Batch plans. Each writes to a new scratch directory and reads its result back from the output tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topupflow.batch import dictionary, facts, log_reports, log_storage
from topupflow.batch.backfill import DailyTotals
from topupflow.batch.consolidation import ConsolidatedArchive
from topupflow.batch.incremental import ProvinceHourTotals
from topupflow.batch.replay import NotificationStore
from topupflow.batch.retention import RetainedArchive
from topupflow.batch.sketches import OrderSketches
from topupflow.reports.duplicates import drop_resent_files
from topupflow.sinks.tables import new_run_id
from topupflow.sources import text_files
from topupflow.sources.tables import DataFolder
from topupflow.storage import create_scratch_dir

FIRST_PUBLICATION = datetime(2024, 2, 26)
RETENTION_CUTOFF = datetime(2024, 2, 26)


def _run_report_on_files(
    spark: SparkSession, data_dir: str, report: log_reports.Report
) -> DataFrame:
    """Export the log lines and dictionary as text files, matching production input, and run the report on them."""
    data = DataFolder(spark, data_dir)
    run_id = new_run_id()
    job = log_reports.LogReportJob(
        spark, create_scratch_dir(spark, "reports"), [report]
    )
    with text_files.exported_inputs(
        data.table("log_lines"), data.table("province_lines")
    ) as inputs:
        job.run(inputs, run_id)
    return job.read(report, run_id)


def _run_report_on_lines(
    data: DataFolder, lines: DataFrame, report: log_reports.Report
) -> DataFrame:
    job = log_reports.LogReportJob(
        data.spark, create_scratch_dir(data.spark, "reports"), [report]
    )
    run_id = new_run_id()
    job.run_on_lines(lines, data.table("province_lines"), run_id)
    return job.read(report, run_id)


def batch_province_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log record count and failure rate per province."""
    return _run_report_on_files(spark, data_dir, log_reports.FAILURE_RATE)


def batch_province_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log record count and recharged amount by ``province-minute`` key."""
    return _run_report_on_files(spark, data_dir, log_reports.MINUTE_TOTALS)


def batch_province_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log record count and recharged amount by ``province-hour`` key."""
    return _run_report_on_files(spark, data_dir, log_reports.HOUR_TOTALS)


def batch_province_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's failure count, failure rate and share of all failures from the logs."""
    data = DataFolder(spark, data_dir)
    return _run_report_on_lines(data, data.log_lines, log_reports.FAILURE_COUNTS)


def batch_hour_totals_without_resent_files(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run the province-hour report, excluding duplicate log file uploads."""
    data = DataFolder(spark, data_dir)
    return _run_report_on_lines(
        data, drop_resent_files(data.log_lines), log_reports.HOUR_TOTALS
    )


def batch_all_reports_one_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the failure rate, minute and hour reports in a single pass and return their control totals."""
    data = DataFolder(spark, data_dir)
    run_id = new_run_id()
    output_dir = create_scratch_dir(spark, "reports")
    job = log_reports.LogReportJob(
        spark, output_dir, log_reports.DAILY_REPORTS, quarantine_blank_lines=True
    )
    job.run_on_lines(data.log_lines, data.table("province_lines"), run_id)
    return job.summary(run_id)


def province_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dictionary from its text file and report whether each line is in effect, overridden or rejected."""
    lines = DataFolder(spark, data_dir).table("province_lines")
    output_dir = create_scratch_dir(spark, "dictionary")
    text_files.export_dictionary_file(lines, f"{output_dir}/file")
    statuses = dictionary.publish_dictionary(
        spark, f"{output_dir}/file", output_dir
    ).withColumnRenamed("line_no", "position")
    line_positions = lines.select(
        "line_no", F.row_number().over(Window.orderBy("line_no")).alias("position")
    )
    return line_positions.join(statuses, "position").drop("position")


def province_dictionary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge dictionary updates into a history of each code's names and validity periods (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    history = dictionary.DictionaryHistory(
        spark, create_scratch_dir(spark, "dictionary")
    )
    history.begin_with(data.table("province_lines"))
    history.merge(data.table("province_updates"))
    return history.read()


def recharge_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed fact table from the archive's valid notifications, partitioned by order day."""
    data = DataFolder(spark, data_dir)
    table = facts.FactTable(spark, create_scratch_dir(spark, "facts"))
    table.rebuild(data.history, data.dictionary)
    return table.facts.read()


def order_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per order with its final state, partitioned by order day."""
    data = DataFolder(spark, data_dir)
    return facts.publish_order_ledger(
        data.history, data.dictionary, create_scratch_dir(spark, "ledger")
    ).drop("day")


def log_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines that fail validation, each with its first rejection reason."""
    lines = DataFolder(spark, data_dir).log_lines
    return log_storage.validate_logs(
        lines, create_scratch_dir(spark, "logs"), new_run_id()
    ).quarantine


def log_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the logs into a columnar table partitioned by order day and return a daily inventory."""
    lines = DataFolder(spark, data_dir).log_lines
    compacted = log_storage.compact_logs(
        lines, create_scratch_dir(spark, "logs"), new_run_id()
    )
    return log_storage.build_daily_inventory(compacted.accepted)


def incremental_province_hour_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build province-hour totals incrementally, merging one load per landing date."""
    data = DataFolder(spark, data_dir)
    table = ProvinceHourTotals(spark, create_scratch_dir(spark, "loads"))
    table.merge_new_loads(data.log_lines, data.dictionary, before=date.max)
    return table.totals.read()


def late_record_backfill(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_PUBLICATION
) -> DataFrame:
    """Publish daily province totals as of ``cutoff``, then backfill the days affected by late records."""
    notifications = DataFolder(spark, data_dir).notifications
    totals = DailyTotals(spark, create_scratch_dir(spark, "backfill"))
    totals.publish(notifications, cutoff)
    totals.backfill(notifications)
    return totals.table.read()


def rejected_notification_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected notifications and return those that are valid after their formatting is repaired."""
    store = NotificationStore(spark, create_scratch_dir(spark, "replay"))
    store.load(DataFolder(spark, data_dir).history)
    store.replay()
    return store.recovered()


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts per province and log date, per province, and overall."""
    data = DataFolder(spark, data_dir)
    sketches = OrderSketches(spark, create_scratch_dir(spark, "sketches"))
    sketches.rebuild(data.history, data.dictionary)
    return sketches.estimates()


def archive_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across the archive, topic and logs, counting occurrences in each source."""
    data = DataFolder(spark, data_dir)
    consolidated = ConsolidatedArchive(spark, create_scratch_dir(spark, "consolidated"))
    consolidated.merge_archive(data.history)
    with consolidated.one_batch():
        consolidated.merge_topic(data.topic_messages)
        consolidated.merge_logs(data.log_lines)
    return consolidated.records.read()


def archive_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Apply retention to a copy of the archive and summarize retained and expired records per day and province."""
    data = DataFolder(spark, data_dir)
    archive = RetainedArchive(spark, create_scratch_dir(spark, "retention"))
    archive.store(data.history)
    archive.expire(cutoff, data.dictionary)
    return archive.inventory(cutoff, data.dictionary)
