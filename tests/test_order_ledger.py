"""Tests for the order ledger. All records are synthetic."""

import pytest

from tests.support import (
    NOON,
    assert_rows_equal,
    failure,
    make_history_row,
    make_notification,
    request,
    format_timestamp,
    write_data_folder,
)
from topupflow.batch.facts import build_order_states, publish_order_ledger
from topupflow.operators import orders
from topupflow.operators.records import requests_and_notifications
from topupflow.sources.tables import DataFolder

HISTORY = [
    *[make_history_row(1, request(suffix="corrected"))] * 2,
    *[make_history_row(2, make_notification(suffix="corrected"))] * 3,
    make_history_row(3, failure(suffix="corrected", chargefee="20", provinceCode=None)),
    make_history_row(4, request(suffix="open", chargefee="abc")),
    make_history_row(5, request(suffix="open", provinceCode="2")),
    make_history_row(6, make_notification(suffix="damaged copy")),
    make_history_row(6, make_notification(suffix="damaged copy", provinceCode=None)),
    make_history_row(7, make_notification(suffix="free", chargefee="0")),
    make_history_row(7, make_notification(suffix="free", chargefee="-0.0")),
    make_history_row(8, make_notification(requestId=None)),
    make_history_row(9, request(requestId="")),
    make_history_row(10, {}),
    *[
        make_history_row(number, make_notification(suffix="stuck", took_ms=number))
        for number in range(100, 150)
    ]
    * 2,
]
EXPECTED_LEDGER = [
    ("corrected", "failed", None, 20.0, 1000, 1, 2),
    ("open", "unanswered", "1", None, None, 2, 0),
    ("damaged copy", "succeeded", "1", 10.0, 1000, 0, 2),
    ("free", "succeeded", "1", 0.0, 1000, 0, 1),
    ("stuck", "succeeded", "1", 10.0, 149, 0, 50),
]


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(
        spark, write_data_folder(tmp_path / "data", recharge_history=HISTORY)
    )


def count_shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_order_states_use_one_shuffle_without_skew(data):
    assert count_shuffles(build_order_states(data.history, data.dictionary)) == 1


def test_only_skewed_orders_are_split_across_tasks(data, monkeypatch):
    monkeypatch.setattr(orders, "CROWDED_ORDER_ROWS", 25)
    assert orders.find_skewed_orders(data.history) == [format_timestamp(NOON) + "stuck"]
    assert count_shuffles(build_order_states(data.history, data.dictionary)) == 3


@pytest.mark.parametrize("crowded_from", [25, 100_000])
def test_ledger_handles_duplicates_nulls_and_malformed_rows_regardless_of_skew_threshold(
    data, tmp_path, monkeypatch, crowded_from
):
    monkeypatch.setattr(orders, "CROWDED_ORDER_ROWS", crowded_from, raising=False)
    assert_rows_equal(
        publish_order_ledger(data.history, data.dictionary, str(tmp_path)),
        [
            (format_timestamp(NOON) + suffix, *rest, "20240305")
            for suffix, *rest in EXPECTED_LEDGER
        ],
    )


def test_deduplication_matches_with_and_without_gather(data):
    records_df = requests_and_notifications(data.history)
    columns = ("end_ms", "province_code", "fee")
    expected_df = orders.deduplicate_records(records_df, *columns)
    assert_rows_equal(
        orders.deduplicate_records(records_df, *columns, gather=True),
        expected_df.collect(),
    )
