"""Registry of the jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from topupflow.batch import (
    backfill,
    dictionary,
    facts,
    incremental,
    log_reports,
    log_storage,
    modelling,
    replay,
)
from topupflow.batch.consolidation import ConsolidatedArchive
from topupflow.batch.retention import RetainedArchive
from topupflow.batch.sketches import OrderSketches
from topupflow.cli.options import Options
from topupflow.operators.provinces import load_dated_dictionary
from topupflow.publishing.jobs import CounterPublisher
from topupflow.sources.text_files import read_log_folder
from topupflow.streaming import (
    counters,
    deadlines,
    landing,
    metrics,
    monitors,
    orders,
    scoring,
)
from topupflow.streaming.job import StreamJob


def _make_counter_builder(metric: metrics.Metric) -> Callable[[Options], StreamJob]:
    def build(options: Options) -> StreamJob:
        province_lookup = options.open_dictionary() if metric.needs_dictionary else None
        return counters.CounterJob(
            options.spark, options.output, [metric], province_lookup, options.database
        )

    return build


def _build_province_snapshots(options: Options) -> StreamJob:
    province_lookup = options.open_dictionary()
    table_name = options.args.table
    return counters.ProvinceSnapshotJob(
        options.spark, options.output, province_lookup, options.database, table_name
    )


def _build_renamed_province_totals(options: Options) -> StreamJob:
    province_lookup = load_dated_dictionary(
        options.dictionary_lines, options.data.table("province_updates")
    )
    return orders.PointInTimeProvinceTotalsJob(
        options.spark, options.output, province_lookup
    )


def _build_published_counters(options: Options) -> StreamJob:
    targets_by_name = options.targets
    targets = {
        metric: targets_by_name[metric.name]
        for metric in metrics.ALL_METRICS
        if metric.name in targets_by_name
    }
    snapshot_target = targets_by_name.get("province_snapshots")
    return CounterPublisher(
        options.spark,
        options.output,
        options.open_dictionary(),
        targets,
        snapshot_target,
    )


STREAM_JOBS: dict[str, Callable[[Options], StreamJob]] = {
    **{metric.name: _make_counter_builder(metric) for metric in metrics.ALL_METRICS},
    "dashboard": lambda o: counters.DashboardJob(
        o.spark, o.output, o.open_dictionary(), o.database
    ),
    "province_snapshots": _build_province_snapshots,
    "published_counters": _build_published_counters,
    "province_board": lambda o: counters.ProvinceLeaderboardJob(
        o.spark, o.output, o.open_dictionary(), o.database
    ),
    "dead_letters": lambda o: landing.DeadLetterJob(o.spark, o.output),
    "topic_archive": lambda o: landing.TopicArchiveJob(o.spark, o.output),
    "offset_ledger": lambda o: landing.OffsetTrackingJob(o.spark, o.output),
    "throughput": lambda o: monitors.ThroughputJob(o.spark, o.output),
    "reject_counts": lambda o: monitors.RejectCountJob(o.spark, o.output),
    "failure_alerts": lambda o: monitors.FailureAlertJob(
        o.spark, o.output, o.open_dictionary()
    ),
    "silence_alerts": lambda o: monitors.LowResponseRateAlertJob(
        o.spark, o.output, o.open_dictionary()
    ),
    "failure_bursts": lambda o: monitors.FailureBurstJob(
        o.spark, o.output, o.open_dictionary()
    ),
    "hourly_health": lambda o: monitors.HourlyHealthJob(o.spark, o.output),
    "deduplicated_totals": lambda o: orders.DeduplicatedHourlyTotalsJob(
        o.spark, o.output
    ),
    "warm_start_totals": lambda o: orders.WarmStartTotalsJob(
        o.spark, o.output, o.open_dictionary(), o.data.history
    ),
    "order_status": lambda o: orders.OrderStatusJob(
        o.spark, o.output, o.open_dictionary()
    ),
    "settled_totals": lambda o: orders.LatestOrderTotalsJob(
        o.spark, o.output, o.open_dictionary()
    ),
    "renamed_province_totals": _build_renamed_province_totals,
    "request_answer_match": lambda o: deadlines.RequestResponseMatchJob(
        o.spark, o.output, grace_seconds=o.args.grace
    ),
    "hour_close": lambda o: deadlines.HourlyFinalizationJob(
        o.spark, o.output, grace_seconds=o.args.grace
    ),
    "online_failure_model": lambda o: scoring.FailureRiskScoringJob(
        o.spark, o.output, o.data.dictionary, o.data.history
    ),
}

LOG_REPORTS = {
    report.table: report
    for report in (*log_reports.DAILY_REPORTS, log_reports.FAILURE_COUNTS)
}


def _merge_loads(options: Options) -> None:
    log_dir = options.args.logs
    lines = (
        read_log_folder(options.spark, log_dir, full_paths=True)
        if log_dir
        else options.log_lines
    )
    totals = incremental.ProvinceHourTotals(
        options.spark, options.output, growing_files=bool(log_dir)
    )
    totals.merge_new_loads(lines, options.dictionary, options.args.before)


def _consolidate(options: Options) -> None:
    archive = ConsolidatedArchive(options.spark, options.output)
    load_id = options.args.run_id or "all"
    archive.merge_archive(options.data.history, load_id)
    with archive.one_batch():
        archive.merge_topic(options.data.topic_messages, load_id)
        archive.merge_logs(options.log_lines, load_id)


def _expire_archive(options: Options) -> None:
    archive = RetainedArchive(options.spark, options.output)
    for folder in archive.expire(options.required("cutoff"), options.dictionary):
        print(f"replaced, and free to be deleted: {folder}")


def _publish_daily_totals(options: Options) -> None:
    backfill.DailyTotals(options.spark, options.output).publish(
        options.data.notifications, options.required("cutoff")
    )


def _replay_rejects(options: Options) -> None:
    store = replay.NotificationStore(options.spark, options.output)
    store.load(options.data.history)
    store.replay()


def _merge_dictionary_updates(options: Options) -> None:
    history = dictionary.DictionaryHistory(options.spark, options.output)
    history.begin_with(options.data.table("province_lines"))
    history.merge(options.data.table("province_updates"))


def _make_training_job(
    model_cls: type[modelling.StoredModel],
) -> Callable[[Options], object]:
    return lambda o: model_cls(o.spark, o.output).train(
        o.data.orders, before=o.cutoff_day
    )


def _make_scoring_job(
    model_cls: type[modelling.StoredModel],
) -> Callable[[Options], object]:
    return lambda o: model_cls(o.spark, o.output).publish_scores(
        o.data.orders, since=o.cutoff_day
    )


BATCH_JOBS: dict[str, Callable[[Options], object]] = {
    "fact_table": lambda o: facts.FactTable(o.spark, o.output).rebuild(
        o.data.history, o.dictionary
    ),
    "order_ledger": lambda o: facts.publish_order_ledger(
        o.data.history, o.dictionary, o.output
    ),
    "order_sketches": lambda o: OrderSketches(o.spark, o.output).rebuild(
        o.data.history, o.dictionary
    ),
    "validate_logs": lambda o: log_storage.validate_logs(
        o.log_lines, o.output, o.run_id, o.args.strict
    ),
    "compact_logs": lambda o: log_storage.compact_logs(o.log_lines, o.output, o.run_id),
    "merge_loads": _merge_loads,
    "consolidate": _consolidate,
    "store_archive": lambda o: RetainedArchive(o.spark, o.output).store(o.data.history),
    "expire_archive": _expire_archive,
    "publish_daily_totals": _publish_daily_totals,
    "backfill_daily_totals": lambda o: backfill.DailyTotals(o.spark, o.output).backfill(
        o.data.notifications
    ),
    "replay_rejects": _replay_rejects,
    "publish_dictionary": lambda o: dictionary.publish_dictionary(
        o.spark, o.required("dictionary"), o.output
    ),
    "merge_dictionary_updates": _merge_dictionary_updates,
    "train_failure_risk": _make_training_job(modelling.FailureRiskModel),
    "score_failure_risk": _make_scoring_job(modelling.FailureRiskModel),
    "train_waiting_time": _make_training_job(modelling.WaitingTimeModel),
    "score_waiting_time": _make_scoring_job(modelling.WaitingTimeModel),
    "forecast_demand": lambda o: modelling.publish_forecast(
        o.data.orders, o.cutoff_day, o.output
    ),
}
