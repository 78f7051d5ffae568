"""CLI tests that run in the shared test Spark session. All inputs are synthetic."""

import os
import signal
import threading
import time
from datetime import UTC, datetime

import pytest

from tests.hostile import DICTIONARY, generate_adversarial_tables
from tests.support import (
    as_text,
    assert_matches_sql,
    assert_rows_equal,
    make_notification,
    fetch_sql_rows,
    write_data_folder,
)
from topupflow.batch.incremental import ProvinceHourTotals
from topupflow.cli.commands import main
from topupflow.cli.jobs import BATCH_JOBS, STREAM_JOBS
from topupflow.plans.catalog import PLANS
from topupflow.streaming.deadlines import DeadlineJob
from topupflow.streaming.job import StreamJob

PREREQUISITES = {
    "backfill_daily_totals": "publish_daily_totals",
    "expire_archive": "store_archive",
    "score_failure_risk": "train_failure_risk",
    "score_waiting_time": "train_waiting_time",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("data")
    tables = generate_adversarial_tables(seed=7, orders=100)
    (folder / "provinces.txt").write_text("\n".join(DICTIONARY), "utf-8")
    (folder / "logs").mkdir()
    (folder / "logs" / "all.json").write_text(
        "".join(f"{row[-1]}\n" for row in tables["log_lines"]), "utf-8"
    )
    return write_data_folder(folder, **tables)


@pytest.fixture
def run(data_dir, tmp_path):
    def run_command(command: str) -> None:
        common_args = f"--data {data_dir} --dictionary {data_dir}/provinces.txt --output {tmp_path}/out"
        stream_args = (
            f"--source {data_dir}/topic_messages.parquet --progress {tmp_path}/progress"
        )
        main(
            f"{command} {common_args} {stream_args if command.startswith('stream') else ''}".split()
        )

    return run_command


def test_list_describes_every_plan(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_plan_writes_its_result(spark, run, data_dir, tmp_path):
    run("plan daily_data_quality")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "daily_data_quality", data_dir
    )


def test_report_reads_files_and_writes_plain_parquet(spark, run, data_dir, tmp_path):
    run(f"report --logs {data_dir}/logs --run-id monday")
    output_df = (
        spark.read.parquet(f"{tmp_path}/out/hour")
        .filter("batch = 'monday'")
        .drop("batch", "attempt")
    )
    assert_matches_sql(output_df, "batch_province_hour_totals", data_dir)


def test_report_can_skip_resent_files(spark, run, data_dir, tmp_path):
    run("report hour --skip-resent")
    output_df = spark.read.parquet(f"{tmp_path}/out/hour").drop("batch", "attempt")
    assert_matches_sql(output_df, "batch_hour_totals_without_resent_files", data_dir)
    with pytest.raises(SystemExit, match="--skip-resent"):
        run(f"report hour --skip-resent --logs {data_dir}/logs")


def test_sql_queries_validated_records(spark, data_dir, tmp_path):
    query = "SELECT province, count(*) AS orders, max(duration_ms) AS longest FROM {} GROUP BY province"
    main(
        [
            "sql",
            query.format("orders"),
            "--data",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        fetch_sql_rows(data_dir, query.format("first_answers")),
    )


def test_read_exports_result_without_changing_job_output(
    spark, run, data_dir, tmp_path, caplog
):
    run("stream failure_bursts --drain --shard-rate 0 --files-per-delivery 1")
    assert "delivery 0: read" in caplog.text
    files_before = set(tmp_path.glob("out/**/*"))
    main(
        f"read failure_bursts --output {tmp_path}/out --export {tmp_path}/result".split()
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), "stream_failure_bursts", data_dir
    )
    assert set(tmp_path.glob("out/**/*")) == files_before


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_read_does_not_require_stream_job_inputs(spark, tmp_path, capsys, job):
    main(["read", job, "--output", f"{tmp_path}/out"])
    assert capsys.readouterr().out.startswith("+-") and not (tmp_path / "out").exists()


def test_stream_commits_current_batch_and_stops_on_sigterm(
    spark, run, data_dir, tmp_path
):
    def send_sigterm_during_first_batch():
        while not (tmp_path / "progress" / "checkpoint" / "offsets" / "0").exists():
            time.sleep(0.05)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=send_sigterm_during_first_batch, daemon=True).start()
    run("stream province_snapshots --table ranking")
    output_df = spark.read.parquet(f"{tmp_path}/out/ranking").drop(
        "written", "batch", "attempt"
    )
    assert_matches_sql(output_df, "stream_province_success_snapshots", data_dir)
    assert (
        tmp_path / "progress" / "checkpoint" / "commits" / "0"
    ).exists() and not spark.streams.active


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_stream_job_can_be_configured(run, monkeypatch, job):
    triggers = []
    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda self, topic, progress, pace, stop: triggers.append(pace),
    )
    monkeypatch.setattr(DeadlineJob, "finish", StreamJob.finish)
    run(
        f"stream {job} --interval 3 --shard-rate 10 --drain --finish --targets {os.devnull}"
    )
    assert [(trigger.shard_cap, trigger.drain) for trigger in triggers] == [(30, True)]


@pytest.mark.parametrize(
    "job", [job for job in BATCH_JOBS if job not in PREREQUISITES.values()]
)
def test_every_batch_job_writes_a_table(run, tmp_path, job):
    for step in filter(None, (PREREQUISITES.get(job), job)):
        files_before = set(tmp_path.rglob("*.parquet"))
        run(f"batch {step} --cutoff 2024-02-26 --before 2024-02-01")
        assert set(tmp_path.rglob("*.parquet")) - files_before


def test_log_file_validation_matches_log_lines_table(spark, run, data_dir, tmp_path):
    run(f"batch validate_logs --logs {data_dir}/logs")
    output_df = spark.read.parquet(f"{tmp_path}/out")
    quarantined_df = output_df.filter("verdict = 'quarantined'").select("line")
    assert_rows_equal(
        quarantined_df,
        fetch_sql_rows(data_dir, "SELECT line FROM logs WHERE NOT countable"),
    )
    assert output_df.select("line_id").distinct().count() == output_df.count()


def test_merge_loads_uses_file_modification_date_as_load_date(
    spark, run, data_dir, tmp_path
):
    mtime = datetime(2024, 3, 11, 0, 30, tzinfo=UTC).timestamp()
    os.utime(f"{data_dir}/logs/all.json", (mtime, mtime))
    for _ in range(2):
        run(f"batch merge_loads --logs {data_dir}/logs")
    applied_loads_df = spark.read.json(f"{tmp_path}/out/applied_loads")
    assert_rows_equal(
        applied_loads_df,
        fetch_sql_rows(data_dir, "SELECT '2024-03-11', count(*) FROM counted"),
    )


def test_merge_loads_ingests_appended_lines_once_and_defers_current_day(
    spark, run, tmp_path
):
    log_file = tmp_path / "logs" / "open.json"
    log_file.parent.mkdir()
    for line_count, mtime in ((3, 86_400), (4, 2 * 86_400), (9, time.time() + 3600)):
        log_file.write_text(f"{as_text(make_notification())}\n" * line_count)
        os.utime(log_file, (mtime, mtime))
        run(f"batch merge_loads --logs {log_file.parent}")
    assert_rows_equal(
        ProvinceHourTotals(spark, f"{tmp_path}/out")
        .totals.read()
        .select("orders", "amount", "loads"),
        [(4, 40.0, 2)],
    )


def test_report_appends_to_existing_table(spark, run, data_dir, tmp_path):
    spark.sql("SELECT 'old' AS k, 1 AS n, 2.5D AS money").write.parquet(
        f"{tmp_path}/hours"
    )
    (tmp_path / "targets.toml").write_text(
        f'hour = {{ location = "{tmp_path}/hours", columns = ["k", "n", "money"] }}'
    )
    run(f"report hour --targets {tmp_path}/targets.toml")
    appended_df = spark.read.parquet(
        f"{tmp_path}/hours", recursiveFileLookup=True
    ).filter("k <> 'old'")
    assert_matches_sql(
        appended_df.toDF("row_key", "orders", "amount"),
        "batch_province_hour_totals",
        data_dir,
    )


def test_missing_input_error_names_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--dictionary"):
        main(
            f"stream failures --source topic --output {tmp_path}/out --progress {tmp_path}/progress".split()
        )
