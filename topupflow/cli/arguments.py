"""Argument parsers for the CLI subcommands."""

from argparse import ArgumentParser
from datetime import date, datetime

from topupflow.cli.jobs import BATCH_JOBS, LOG_REPORTS, STREAM_JOBS
from topupflow.plans.catalog import PLANS
from topupflow.streaming.intake import LIVE

_DATA_HELP = "folder with the platform's Parquet tables"
_OUTPUT_HELP = "folder for the job's tables"
_RESULT_HELP = (
    "new folder for the result as Parquet; without it the first rows are shown"
)
_RUN_ID_HELP = "label of this run's rows; repeat it to finish a failed run"
_DATABASE_HELP = "TOML file naming a JDBC or Redis database that counters and reports are mirrored into"
_TARGETS_HELP = (
    "TOML file with the location and the columns of an existing table for each result"
)


def _add_input_args(command: ArgumentParser) -> None:
    command.add_argument("--data", help=_DATA_HELP)
    command.add_argument("--dictionary", help="text file of 'code name' lines")


def _add_stream_job_args(command: ArgumentParser) -> None:
    command.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help=", ".join(STREAM_JOBS)
    )
    command.add_argument("--output", required=True, help=_OUTPUT_HELP)
    command.add_argument(
        "--table", default="province_snapshots", help="name of the snapshot table"
    )


def _configure_plan_parser(command: ArgumentParser) -> None:
    command.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="a name that 'list' prints"
    )
    _add_input_args(command)
    command.add_argument("--output", help=_RESULT_HELP)


def _configure_sql_parser(command: ArgumentParser) -> None:
    command.add_argument(
        "statement",
        help="query over the five tables, dictionary, notifications, orders, sent_orders",
    )
    command.add_argument("--data", required=True, help=_DATA_HELP)
    command.add_argument("--output", help=_RESULT_HELP)


def _configure_stream_parser(command: ArgumentParser) -> None:
    _add_stream_job_args(command)
    _add_input_args(command)
    command.add_argument(
        "--source",
        required=True,
        help="Parquet file or folder, or with --kafka the topic's name",
    )
    command.add_argument(
        "--progress",
        required=True,
        help="folder in which this job saves how far it has got",
    )
    command.add_argument("--database", help=_DATABASE_HELP)
    command.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    command.add_argument("--shards", type=int, help="partitions of the Kafka topic")
    command.add_argument("--group", help="Kafka consumer group")
    command.add_argument(
        "--topic-settings", help="TOML file of further options for Spark's Kafka source"
    )
    command.add_argument("--targets", help=f"published_counters: {_TARGETS_HELP}")
    command.add_argument(
        "--files-per-delivery", type=int, help="most Parquet files to take at a time"
    )
    command.add_argument(
        "--interval",
        type=float,
        default=LIVE.interval_seconds,
        help="seconds between batches",
    )
    command.add_argument(
        "--shard-rate",
        type=int,
        default=LIVE.shard_rate,
        help="messages/s per shard; 0 for no cap",
    )
    command.add_argument(
        "--drain", action="store_true", help="work off the waiting messages, then stop"
    )
    command.add_argument(
        "--finish",
        action="store_true",
        help="after draining, end all waits for further messages",
    )
    command.add_argument(
        "--grace",
        type=int,
        default=0,
        help="seconds by which shards may lag, for deadline jobs",
    )


def _configure_read_parser(command: ArgumentParser) -> None:
    _add_stream_job_args(command)
    command.add_argument("--export", help=_RESULT_HELP)
    command.set_defaults(grace=0)


def _report(command: ArgumentParser) -> None:
    command.add_argument(
        "reports",
        nargs="*",
        choices=LOG_REPORTS,
        help="default: failure_rate, minute and hour",
    )
    _add_input_args(command)
    command.add_argument(
        "--logs",
        help="folder of JSON text files, read in place of the data folder's log lines",
    )
    command.add_argument(
        "--skip-resent",
        action="store_true",
        help="leave out files that repeat an earlier one",
    )
    command.add_argument("--targets", help=_TARGETS_HELP)
    command.add_argument("--output", required=True, help=_OUTPUT_HELP)
    command.add_argument("--run-id", help=_RUN_ID_HELP)
    command.add_argument("--database", help=_DATABASE_HELP)


def _configure_batch_parser(command: ArgumentParser) -> None:
    command.add_argument(
        "job", choices=BATCH_JOBS, metavar="JOB", help=", ".join(BATCH_JOBS)
    )
    _add_input_args(command)
    command.add_argument(
        "--logs",
        help="folder of JSON text files, read in place of the data folder's log lines",
    )
    command.add_argument("--output", required=True, help=_OUTPUT_HELP)
    command.add_argument(
        "--run-id", help=f"validate_logs, compact_logs and consolidate: {_RUN_ID_HELP}"
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="validate_logs: fail on the first rejected line",
    )
    command.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="end of the records to publish, learn or expire",
    )
    command.add_argument(
        "--before",
        type=date.fromisoformat,
        help="merge_loads: first date that is still landing",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="topupflow", description="Run the recharge analytics jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every plan")
    for name, add_arguments, help_text in (
        ("plan", _configure_plan_parser, "run a plan end to end on a data folder"),
        ("sql", _configure_sql_parser, "query a data folder with Spark SQL"),
        ("stream", _configure_stream_parser, "follow the message topic"),
        ("read", _configure_read_parser, "read what a streaming job has stored so far"),
        ("report", _report, "report on the JSON logs"),
        ("batch", _configure_batch_parser, "build or maintain a table"),
    ):
        command = subparsers.add_parser(name, help=help_text)
        add_arguments(command)
        command.add_argument(
            "--verbose",
            action="store_true",
            help="also log every table that is written",
        )
    return parser
