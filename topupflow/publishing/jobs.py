"""Write log reports and streaming totals to existing tables. All targets are validated before any write."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from topupflow.batch.log_reports import LogReportJob, Report
from topupflow.operators.parallel import run_concurrently
from topupflow.publishing.targets import Target
from topupflow.sources.topic import Topic
from topupflow.streaming import metrics
from topupflow.streaming.counters import CounterJob
from topupflow.streaming.metrics import Metric


def publish_reports(
    log_lines: DataFrame,
    dictionary_lines: DataFrame,
    targets: Mapping[Report, Target],
    output: str,
    run_id: str,
) -> None:
    """Append each log report to its target. Retrying with the same run id completes that run without duplicates."""
    for report, target in targets.items():
        target.check(report.schema)
    job = LogReportJob(log_lines.sparkSession, output, list(targets))
    job.run_on_lines(log_lines, dictionary_lines, run_id)
    run_concurrently(
        job.spark,
        *(
            partial(target.append, job.read(report, run_id), run_id)
            for report, target in targets.items()
        ),
    )


class CounterPublisher(CounterJob):
    """Upserts each metric's changed rows into its target after every micro-batch.

    Success counts for all provinces are appended to ``snapshots`` after every batch, or only when
    the job finishes if ``every_snapshot`` is false.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        targets: Mapping[Metric, Target],
        snapshots: Target | None = None,
        every_snapshot: bool = True,
    ):
        super().__init__(
            spark,
            output,
            list(dict.fromkeys([metrics.PROVINCE_SUCCESSES, *targets])),
            dictionary,
        )
        self.targets = targets
        self.snapshots = snapshots
        self.every_snapshot = every_snapshot

    def prepare(self) -> None:
        for metric, target in [
            *self.targets.items(),
            (metrics.PROVINCE_SUCCESSES, self.snapshots),
        ]:
            if target:
                target.check(metric.schema)

    def _add(
        self, metric: Metric, summary: DataFrame, days: set[str], batch_id: int
    ) -> None:
        super()._add(metric, summary, days, batch_id)
        if metric in self.targets:
            self.targets[metric].replace(self._changed(metric, summary, days))
        if metric is metrics.PROVINCE_SUCCESSES and self.every_snapshot:
            self._append_snapshot()

    def finish(self, topic: Topic, checkpoint_dir: str) -> None:
        self._append_snapshot()

    def _append_snapshot(self) -> None:
        if self.snapshots:
            counts = self.tables[metrics.PROVINCE_SUCCESSES.name]
            self.snapshots.append(
                counts.read().orderBy("province"),
                f"{self.job_id()}-{counts.next_batch() - 1}",
            )
