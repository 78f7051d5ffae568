"""Run the recharge analytics jobs from the command line or through spark-submit."""

import logging
import signal
from collections.abc import Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from topupflow.batch import log_reports
from topupflow.cli.arguments import build_parser
from topupflow.cli.jobs import BATCH_JOBS, LOG_REPORTS, STREAM_JOBS
from topupflow.cli.options import Options, ReadOnlyOptions
from topupflow.plans.catalog import PLANS
from topupflow.publishing.jobs import publish_reports
from topupflow.reports.duplicates import drop_resent_files
from topupflow.session import build_session
from topupflow.streaming.intake import TriggerConfig


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=40)


def _run_plan(options: Options) -> None:
    _write_or_show(
        PLANS[options.args.plan](options.spark, options.required("data")),
        options.output,
    )


def _run_sql(options: Options) -> None:
    options.data.create_views()
    _write_or_show(options.spark.sql(options.args.statement), options.output)


def _run_stream(options: Options) -> None:
    args, stop_event = options.args, Event()
    job = STREAM_JOBS[args.job](options)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.run(
            options.topic,
            args.progress,
            TriggerConfig(args.interval, args.shard_rate or None, args.drain),
            stop_event,
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    if args.finish and not stop_event.is_set():
        job.finish(options.topic, args.progress)


def _run_read(options: Options) -> None:
    job = STREAM_JOBS[options.args.job](ReadOnlyOptions(options.spark, options.args))
    _write_or_show(job.read(), options.args.export)


def _report(options: Options) -> None:
    args = options.args
    if args.skip_resent and args.logs:
        raise SystemExit(
            "--skip-resent needs the line ids and landing times of --data, which --logs lacks"
        )
    lines = (
        drop_resent_files(options.log_lines) if args.skip_resent else options.log_lines
    )
    reports = [LOG_REPORTS[name] for name in args.reports] or log_reports.DAILY_REPORTS
    if args.targets:
        targets_by_name = options.targets
        if missing := [
            report.table for report in reports if report.table not in targets_by_name
        ]:
            raise SystemExit(f"--targets names no table for {', '.join(missing)}")
        targets = {report: targets_by_name[report.table] for report in reports}
        publish_reports(
            lines, options.dictionary_lines, targets, options.output, options.run_id
        )
    else:
        job = log_reports.LogReportJob(
            options.spark, options.output, reports, options.database
        )
        job.run_on_lines(lines, options.dictionary_lines, options.run_id)


def _run_batch(options: Options) -> None:
    BATCH_JOBS[options.args.job](options)


_COMMANDS = {
    "plan": _run_plan,
    "sql": _run_sql,
    "stream": _run_stream,
    "read": _run_read,
    "report": _report,
    "batch": _run_batch,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name}: {plan.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topupflow").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    spark = SparkSession.getActiveSession() or build_session(
        f"topupflow {args.command}"
    )
    _COMMANDS[args.command](Options(spark, args))
