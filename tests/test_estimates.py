"""Check approximate aggregations and samples against exact results."""

import numpy as np
import pytest

from tests.hostile import generate_adversarial_tables
from tests.support import (
    assert_rows_equal,
    make_history_row,
    make_notification,
    fetch_sql_rows,
    write_data_folder,
)
from topupflow.plans import jobs, reports
from topupflow.reports.duplicates import find_frequent_ids
from topupflow.reports.reconciliation import draw_audit_sample
from topupflow.sources.tables import DataFolder
from topupflow.sources.topic import ParquetTopic
from topupflow.streaming.intake import CATCH_UP
from topupflow.streaming.monitors import HourlyHealthJob


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=4)
    )


def assert_close_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.03 * exact)


def assert_quantile(
    value: int, sorted_values: list[int], quantile: float, rank_error: float
) -> None:
    first = np.searchsorted(sorted_values, value, "left") + 1
    last = np.searchsorted(sorted_values, value, "right")
    tolerance = rank_error * len(sorted_values) + 1
    assert (
        first <= last
        and first - tolerance <= quantile * len(sorted_values) <= last + tolerance
    )


def test_approx_distinct_orders_at_every_rollup_level(spark, data_dir):
    query = """
        SELECT ['day', 'province', NULL, 'all'][grouping(province, logged_day) + 1], province, logged_day,
            count(*), count(DISTINCT request_id)
        FROM (SELECT *, strftime(logged_at, '%Y%m%d') AS logged_day FROM archive WHERE request_id IS NOT NULL)
        GROUP BY ROLLUP (province, logged_day)
    """
    exact = {row[:4]: row[4] for row in fetch_sql_rows(data_dir, query)}
    estimates = jobs.approx_distinct_orders(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in estimates], exact)
    for row in estimates:
        assert_close_count(row.orders, exact[row[:4]])


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT ['province', 'nation'][grouping(province) + 1], province, success, count(*), list_sort(list(duration_ms))
        FROM notifications WHERE duration_ms >= 0 GROUP BY success, ROLLUP (province)
    """
    exact = {row[:4]: row[4] for row in fetch_sql_rows(data_dir, query)}
    estimates = reports.approx_duration_quantiles(spark, data_dir).collect()
    assert_rows_equal([row[:4] for row in estimates], exact)
    for row in estimates:
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for value, quantile in zip(row[4:], (0.5, 0.95, 0.99)):
            assert_quantile(value, exact[row[:4]], quantile, 0.002)


def test_hourly_health_is_accurate_across_micro_batches(spark, data_dir, tmp_path):
    DataFolder(spark, data_dir).table("topic_messages").repartition(4).write.parquet(
        f"{tmp_path}/topic"
    )
    job = HourlyHealthJob(spark, f"{tmp_path}/output")
    job.run(
        ParquetTopic(f"{tmp_path}/topic", files_per_delivery=1),
        f"{tmp_path}/progress",
        CATCH_UP,
    )
    query = "SELECT hour, count(*), count(DISTINCT request_id), list_sort(list(duration_ms)) FROM live GROUP BY 1"
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, query)}
    estimates = job.read().collect()
    assert_rows_equal([row[:2] for row in estimates], exact)
    for row in estimates:
        order_count, durations = exact[row[:2]]
        assert_close_count(row.orders, order_count)
        assert_quantile(row.p95_ms, durations, 0.95, 0.02)


def test_finds_frequent_id_that_only_appears_at_start_of_input(spark, tmp_path):
    ids = [""] * 21 + ["borderline"] * 20 + [str(number) for number in range(959)]
    history = [
        make_history_row(index, make_notification(requestId=request_id))
        for index, request_id in enumerate(ids)
    ]
    data = DataFolder(spark, write_data_folder(tmp_path, recharge_history=history))
    assert_rows_equal(find_frequent_ids(data.history, share=0.02), [("", 21, 1000)])


def test_audit_sample_draws_exact_count_of_source_records_per_stratum(spark, data_dir):
    query = """
        SELECT *, size / least(size, 20) FROM (
            SELECT *, count(*) OVER (PARTITION BY province, success) AS size
            FROM (SELECT DISTINCT record_id, request_id, province, success, fee FROM notifications)
        )
    """
    population = set(fetch_sql_rows(data_dir, query))
    sample_df = reports.audit_sample_by_province(spark, data_dir)
    sampled_rows = [tuple(row) for row in sample_df.collect()]
    assert (
        len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= population
    )
    assert_rows_equal(
        sample_df.groupBy("province", "success").count(),
        {(*row[2:4], min(row[5], 20)) for row in population},
    )
    assert_rows_equal(
        draw_audit_sample(DataFolder(spark, data_dir).notifications.repartition(5)),
        sampled_rows,
    )


def test_audit_sample_is_uniform_within_strata(spark, data_root):
    query = "SELECT record_id, percent_rank() OVER (PARTITION BY province, success ORDER BY record_id)"
    percent_ranks = dict(
        fetch_sql_rows(data_root / "sf0.1", f"{query} FROM notifications")
    )
    rows = (
        reports.audit_sample_by_province(spark, str(data_root / "sf0.1"))
        .filter("stratum_size > 100")
        .collect()
    )
    decile_counts, _ = np.histogram(
        [percent_ranks[row.record_id] for row in rows], bins=10, range=(0, 1)
    )
    chi_squared_critical_value = 27.9  # Significance level 0.001
    assert (
        (decile_counts - decile_counts.mean()) ** 2 / decile_counts.mean()
    ).sum() < chi_squared_critical_value
