"""Tests for publishing synthetic rows to existing tables. JDBC tests use Spark's bundled Derby in the test JVM."""

import uuid

import pytest

from tests.support import (
    assert_rows_equal,
    failure,
    make_message_row,
    make_notification,
    write_data_folder,
)
from topupflow.operators.reuse import create_local_dataframe
from topupflow.publishing.jobs import CounterPublisher
from topupflow.publishing.targets import JdbcTarget, ParquetTarget, TargetMismatchError
from topupflow.sinks.jdbc import JdbcDatabase
from topupflow.sources.tables import DataFolder
from topupflow.streaming import metrics
from topupflow.streaming.intake import TriggerConfig

RESULT_SCHEMA = "name string, total bigint"


@pytest.fixture(params=["parquet", "jdbc"])
def existing(request, spark, tmp_path):
    """Return a factory that creates a table (value column before key column) and a target that writes both columns."""

    def make_target(*rows, schema="n int, k string"):
        df = create_local_dataframe(spark, rows, schema)
        table_name = f"t{uuid.uuid4().hex}"
        if request.param == "parquet":
            df.write.parquet(f"{tmp_path}/{table_name}")
            return ParquetTarget(spark, f"{tmp_path}/{table_name}", ["k", "n"])
        database = JdbcDatabase("jdbc:derby:memory:targets;create=true")
        df.write.option("createTableColumnTypes", "k VARCHAR(50)").jdbc(
            database.url, table_name
        )
        return JdbcTarget(spark, table_name, ["k", "n"], database)

    return make_target


def test_replace_upserts_on_exact_key_match(spark, existing):
    target = existing((1, "Ash"), (2, "ASH"), (3, "Ash "), (4, ""))
    target.check(RESULT_SCHEMA)
    for total in (8, 9):
        target.replace(
            create_local_dataframe(
                spark, [("Ash", total), (None, total)], RESULT_SCHEMA
            )
        )
    assert target.read().dtypes == [("n", "int"), ("k", "string")]
    assert_rows_equal(
        target.read(), [(9, "Ash"), (2, "ASH"), (3, "Ash "), (4, ""), (9, None)]
    )


def test_append_keeps_existing_rows_and_is_idempotent_per_label(spark, existing):
    target = existing((1, "Ash"))
    for label in ("monday", "monday", "tuesday"):
        target.append(
            create_local_dataframe(spark, [("Ash", 1), ("Ash ", 1)], RESULT_SCHEMA),
            label,
        )
    assert_rows_equal(target.read(), [(1, "Ash")] * 3 + [(1, "Ash ")] * 2)


def test_counters_publish_every_batch_and_fail_before_writing_on_schema_mismatch(
    spark, existing, tmp_path
):
    messages = [
        make_message_row(*pair)
        for pair in enumerate([make_notification(), failure(), make_notification()])
    ]
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", topic_messages=messages)
    )
    hourly_target = existing((7, "2024030511"), (7, "2024030512"))
    snapshot_target = existing((5, "1"))

    def run_publisher(targets):
        job = CounterPublisher(
            spark,
            f"{tmp_path}/out",
            data.dictionary,
            {metrics.HOURLY_SUCCESSES: hourly_target, **targets},
            snapshot_target,
        )
        job.run(
            data.topic,
            f"{tmp_path}/progress",
            TriggerConfig(interval_seconds=1, shard_rate=2, drain=True),
        )

    for incompatible_target in (
        existing(),
        existing(schema="k string, n double, more int"),
    ):
        with pytest.raises(TargetMismatchError):
            run_publisher({metrics.HOURLY_AMOUNT: incompatible_target})
    assert_rows_equal(snapshot_target.read(), [(5, "1")])
    run_publisher({})
    assert_rows_equal(hourly_target.read(), [(7, "2024030511"), (2, "2024030512")])
    assert_rows_equal(snapshot_target.read(), [(5, "1"), (1, "1"), (2, "1")])


def test_mysql_key_comparison_is_byte_exact(spark):
    condition = JdbcDatabase("jdbc:mysql://db.example/recharge").key_match(
        spark, "hours", "k"
    )
    assert (
        "SHA2(CONVERT(i.`k` USING utf8mb4), 256) = SHA2(CONVERT(COALESCE(hours.`k`, '')"
        in condition
    )
