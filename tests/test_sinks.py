"""Tests for table sinks, scratch storage and database sinks. JDBC tests use Spark's bundled Derby in the test JVM."""

import json
import time
import uuid
from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.hostile import generate_adversarial_tables
from tests.support import assert_rows_equal, fetch_sql_rows, write_data_folder
from topupflow import storage
from topupflow.batch import log_reports
from topupflow.operators.reuse import create_local_dataframe
from topupflow.sinks import keyed, tables
from topupflow.sinks.databases import open_database
from topupflow.sinks.journal import Journal
from topupflow.sinks.keyed import DailyKeyedTable, KeyedTable, latest, summed
from topupflow.sinks.tables import AppendTable, DatedAppendTable
from topupflow.sources.tables import DataFolder
from topupflow.streaming import counters, metrics
from topupflow.streaming.intake import TriggerConfig

COUNTS_SCHEMA = "name string, total bigint"
DAILY_COUNTS_SCHEMA = f"day string, {COUNTS_SCHEMA}"


@pytest.fixture
def counts(spark):
    return lambda **totals: create_local_dataframe(
        spark, list(totals.items()), COUNTS_SCHEMA
    )


@pytest.fixture
def database():
    return open_database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        names={"failures": "wall_failures"},
    )


@pytest.fixture
def redis(tmp_path_factory):
    """Return a Redis sink whose fake client logs each command to a file, and a function to replay them into hashes."""
    command_dir = tmp_path_factory.mktemp("commands")

    def hset(name, mapping):
        (command_dir / f"{time.time_ns()}-{uuid.uuid4().hex}").write_text(
            json.dumps([name, mapping])
        )

    def read_hashes():
        hashes = {}
        for name, mapping in (
            json.loads(path.read_text()) for path in sorted(command_dir.iterdir())
        ):
            hashes.setdefault(name, {}).update(mapping)
        return hashes

    def connect(url):
        return nullcontext(SimpleNamespace(hset=hset))

    names = {"daily_amount": "wall_amount"}
    return (
        open_database(
            "redis://cache.example/0",
            names=names,
            fields_per_command=2,
            connect=connect,
        ),
        read_hashes,
    )


def test_append_table_ignores_uncommitted_writes_and_skips_duplicate_batches(
    spark, counts, tmp_path
):
    table = AppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(counts(a=1), 0)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert_rows_equal(table.read(), [])
    table.append(counts(a=2), 0)
    table.append(counts(a=3), 0)
    assert_rows_equal(table.read_labelled(), [("a", 2, 0)])


def test_dated_table_partitions_by_day_and_skips_replay_after_midnight(
    spark, counts, tmp_path, monkeypatch
):
    for day, batch_id, total in [
        ("20240305", 9, 1),
        ("20240306", 9, 2),
        ("20240306", 10, 3),
    ]:
        monkeypatch.setattr(tables, "_today", lambda day=day: day)
        table = DatedAppendTable(spark, str(tmp_path), COUNTS_SCHEMA)
        table.append(counts(a=total), batch_id)
    assert_rows_equal(table.read_labelled(), [("a", 1, 9), ("a", 3, 10)])
    assert_rows_equal(table.read_day("20240305"), [("a", 1, 9)])
    assert [table.read_last(before).collect() for before in (None, 10, 9)] == [
        [("a", 3)],
        [("a", 1)],
        [],
    ]


def test_lookup_prunes_day_partitions_and_pushes_down_minute_filter(spark, tmp_path):
    schema = "day string, minute string, total bigint"
    table = DailyKeyedTable(
        spark, str(tmp_path), schema, summed(["day", "minute"]), compact_every=1
    )
    df = create_local_dataframe(
        spark,
        [
            (f"202403{day}", f"202403{day}120{n}", n)
            for day in (10, 11)
            for n in range(3)
        ],
        schema,
    )
    table.merge(df, 0)
    result_df = table.look_up(
        df.filter("minute = '202403111202'").select("minute"), before=1
    )
    assert_rows_equal(result_df, [("20240311", "202403111202", 2)])
    assert [Path(file).parent.name for file in result_df.inputFiles()] == [
        "day=20240311"
    ]
    assert (
        "EqualTo(minute,202403111202)"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_additive_merge_is_idempotent_and_can_delete_rows(spark, counts, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, summed(["name"]), keep=F.col("total") > 0
    )
    for batch_id, changes in [
        (0, {"a": 1, "b": 2}),
        (1, {"a": 4}),
        (1, {"a": 4}),
        (2, {"b": -2}),
        (3, {"c": 1}),
    ]:
        table.merge(counts(**changes), batch_id)
    assert_rows_equal(table.read(), [("a", 5), ("c", 1)])
    assert_rows_equal(table.read(before=2), [("a", 5), ("b", 2)])


def test_latest_value_merge_upserts_and_deletes_rows(spark, counts, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, latest(["name"]), keep=F.col("total") > 0
    )
    for batch_id, changes in enumerate([{"a": 9, "b": 2, "c": 3}, {"a": 4}, {"b": 0}]):
        table.merge(counts(**changes), batch_id)
    assert_rows_equal(table.read(), [("a", 4), ("c", 3)])


@pytest.mark.parametrize("compact_every", [1, 3, 100])
@pytest.mark.parametrize(
    ("combine", "second", "last"), [(summed, 5, 8), (latest, 4, 3)]
)
def test_daily_table_results_are_independent_of_compaction_interval(
    spark, tmp_path, compact_every, combine, second, last
):
    table = DailyKeyedTable(
        spark,
        str(tmp_path),
        DAILY_COUNTS_SCHEMA,
        combine(["day", "name"]),
        compact_every,
    )
    changes = {
        0: [("01", "a", 1), ("02", "a", 2)],
        1: [("01", "a", 4)],
        2: [],
        3: [("01", "a", 3), ("01", "b", 7)],
    }
    for batch_id in (0, 1, 1, 2, 3, 2):
        table.merge(
            create_local_dataframe(spark, changes[batch_id], DAILY_COUNTS_SCHEMA),
            batch_id,
        )
    assert_rows_equal(table.read(), [("01", "a", last), ("01", "b", 7), ("02", "a", 2)])
    keys_df = create_local_dataframe(spark, changes[3], DAILY_COUNTS_SCHEMA).drop(
        "total"
    )
    assert_rows_equal(table.look_up(keys_df, before=3), [("01", "a", second)])


def test_batch_can_be_replayed_after_triggering_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "RETAINED_SNAPSHOTS", 2)
    table = DailyKeyedTable(
        spark,
        str(tmp_path),
        DAILY_COUNTS_SCHEMA,
        summed(["day", "name"]),
        compact_every=2,
    )
    increment_df = create_local_dataframe(spark, [("01", "a", 1)], DAILY_COUNTS_SCHEMA)
    table.merge(increment_df, 0)
    for batch_id in range(1, 6):
        table.merge(increment_df, batch_id)
        assert_rows_equal(
            table.look_up(increment_df.drop("total"), before=batch_id),
            [("01", "a", batch_id)],
        )


def test_compaction_rewrites_only_changed_partitions_and_retains_latest_snapshot_per_day(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "RETAINED_SNAPSHOTS", 2)
    table = DailyKeyedTable(
        spark,
        str(tmp_path),
        DAILY_COUNTS_SCHEMA,
        summed(["day", "name"]),
        compact_every=1,
    )
    for batch_id, day in enumerate(["01", "02", "02", "02", "02"]):
        table.merge(
            create_local_dataframe(spark, [(day, "a", 1)], DAILY_COUNTS_SCHEMA),
            batch_id,
        )
    snapshot_partitions = sorted(
        (path.parents[1].name, path.name)
        for path in tmp_path.glob("snapshots/*/*/day=*")
    )
    assert snapshot_partitions == [
        ("batch=0", "day=01"),
        ("batch=3", "day=02"),
        ("batch=4", "day=02"),
    ]
    assert_rows_equal(table.read(), [("01", "a", 1), ("02", "a", 4)])


def test_journal_returns_latest_entry(spark, tmp_path):
    assert Journal(spark, str(tmp_path)).last() is None
    for number in range(11):
        Journal(spark, str(tmp_path)).append(number=number)
    assert Journal(spark, str(tmp_path)).last() == {"number": 10}


def test_table_instance_deletes_only_its_own_expired_snapshots(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "RETAINED_SNAPSHOTS", 2)
    KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, summed(["name"])).merge(
        counts(a=1), 0
    )
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, summed(["name"]))
    for batch_id in (1, 2, 3, 4, 1):
        table.merge(counts(a=1), batch_id)
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=0",
        "batch=3",
        "batch=4",
    ]
    assert_rows_equal(table.read(), [("a", 5)])


def test_managed_path_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.ManagedPath(spark, str(tmp_path))


def test_scratch_dir_is_created_under_checkpoint_dir_and_removed_on_exit(spark):
    with storage.temporary_folder(spark, "test") as scratch_dir:
        checkpoint_dir = (
            spark.conf.get(storage.CHECKPOINT_DIR_CONFIG_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert Path(scratch_dir).parent == Path(checkpoint_dir) and storage.exists(
            spark, scratch_dir
        )
    assert not storage.exists(spark, scratch_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONFIG_KEY):
        storage.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_database_upserts_by_key_including_null_keys(spark, counts, database):
    null_key_df = create_local_dataframe(spark, [(None, 7)], COUNTS_SCHEMA)
    for df in (counts(a=1, b=2), null_key_df, counts(b=5), null_key_df):
        database.upsert(df, "counts", ["name"])
    assert_rows_equal(database.read(spark, "counts"), [("a", 1), ("b", 5), (None, 7)])
    database.upsert(counts(z=1), "counts", keys=())
    assert_rows_equal(database.read(spark, "counts"), [("z", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, counts, database):
    database.upsert(counts(a=1), "counts", keys=())
    with pytest.raises(Py4JJavaError):
        database.upsert(
            counts(b=2).withColumn("no_such_column", F.lit(1)), "counts", keys=()
        )
    assert_rows_equal(database.read(spark, "counts"), [("a", 1)])


def test_jobs_mirror_tables_to_database(spark, database, tmp_path):
    data = DataFolder(
        spark,
        write_data_folder(
            tmp_path / "data", **generate_adversarial_tables(seed=6, orders=100)
        ),
    )
    two_batch_trigger = TriggerConfig(interval_seconds=1, shard_rate=100, drain=True)
    mirrored_metrics = [metrics.FAILURES, metrics.NATIONAL_TOTALS]
    counter_job = counters.CounterJob(
        spark, f"{tmp_path}/live", mirrored_metrics, data.dictionary, database
    )
    snapshot_job = counters.ProvinceSnapshotJob(
        spark, f"{tmp_path}/ranks", data.dictionary, database, "ranking"
    )
    for job in (counter_job, snapshot_job):
        job.run(data.topic, f"{job.output}-progress", two_batch_trigger)
    for name, table in counter_job.tables.items():
        assert table.next_batch() == 2
        assert_rows_equal(database.read(spark, name), table.read().collect())
    assert_rows_equal(
        database.read(spark, "ranking"),
        snapshot_job.snapshots.read_labelled().collect(),
    )

    report_job = log_reports.LogReportJob(
        spark, f"{tmp_path}/reports", [log_reports.FAILURE_RATE], database
    )
    for run_id in ("monday", "monday", "tuesday"):
        report_job.run_on_lines(data.log_lines, data.table("province_lines"), run_id)
    appended_df = report_job.tables[log_reports.FAILURE_RATE].read_labelled()
    assert_rows_equal(
        database.read(spark, "province_failure_rate"), appended_df.collect()
    )


def test_database_distinguishes_empty_string_key_from_null(spark, database):
    for name in ("", None, ""):
        database.upsert(
            create_local_dataframe(spark, [(name, 1)], COUNTS_SCHEMA),
            "counts",
            ["name"],
        )
    assert_rows_equal(database.read(spark, "counts"), [("", 1), (None, 1)])


def test_rejects_unsupported_database_urls_and_unsafe_table_names(counts, database):
    with pytest.raises(ValueError, match="jdbc:"):
        open_database("mysql://db.example/recharge")
    with pytest.raises(ValueError, match="table name"):
        database.upsert(counts(a=1), "counts; --", ["name"])


def test_redis_running_totals_do_not_double_count_replayed_batch(
    spark, redis, tmp_path
):
    data = DataFolder(
        spark,
        write_data_folder(
            tmp_path / "data", **generate_adversarial_tables(seed=6, orders=100)
        ),
    )
    redis_sink, read_hashes = redis
    mirrored_metrics = [
        metrics.DAILY_AMOUNT,
        metrics.PROVINCE_RATES,
        metrics.NATIONAL_TOTALS,
    ]
    job = counters.CounterJob(
        spark, f"{tmp_path}/live", mirrored_metrics, data.dictionary, redis_sink
    )
    for batch_id in (0, 1, 1):
        job.process(
            data.topic_messages.filter(F.col("message_id") % 2 == batch_id), batch_id
        )

    hashes = read_hashes()
    expected_amounts = fetch_sql_rows(
        data.path, "SELECT day, sum(trunc(amount))::BIGINT FROM live GROUP BY day"
    )
    assert hashes["wall_amount"] == dict(expected_amounts)
    assert (
        json.loads(hashes["national_totals"]["total"])
        == job.tables["national_totals"].read().first().asDict()
    )
    expected_counts = fetch_sql_rows(
        data.path,
        "SELECT coalesce(province, '(none)'), count(*) FROM outcomes GROUP BY province",
    )
    assert {
        name: json.loads(value)["orders"]
        for name, value in hashes["province_rates"].items()
    } == dict(expected_counts)


def test_keys_remain_distinct_when_collation_ignores_case_and_padding(spark):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true;territory=en_US;collation=TERRITORY_BASED:PRIMARY"
    database = open_database(url)
    names = ["Ash", "ASH", "Ash ", "x" * 2000]
    for name in names:
        database.upsert(
            create_local_dataframe(spark, [(name, 1)], COUNTS_SCHEMA),
            "counts",
            ["name"],
        )
    assert_rows_equal(database.read(spark, "counts"), [(name, 1) for name in names])
