"""Check skew-resistant operators against naive implementations and inspect their physical plans."""

import itertools
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_rows_equal
from topupflow.operators.ordered import (
    merge_spans,
    running_sums,
    with_global_row_number,
)
from topupflow.operators.provinces import with_province
from topupflow.operators.records import parse_records, valid_notifications
from topupflow.operators.reuse import create_local_dataframe, materialize_lookup
from topupflow.operators.totals import count_distinct_ids
from topupflow.plans import reports
from topupflow.reports import failures, volume
from topupflow.sources.tables import DataFolder

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)
groups = st.sampled_from(["hot", "hot", "hot", "quiet", None])


@pytest.fixture(scope="module")
def data(spark, data_root):
    return DataFolder(spark, str(data_root / "sf0.01"))


@pytest.fixture
def physical_plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@few_examples
@given(
    st.dictionaries(
        st.tuples(groups, st.integers(-40, 40)), st.integers(-5, 5), min_size=20
    ),
    st.integers(1, 30),
)
def test_running_sums_do_not_depend_on_block_size(spark, values, block_size):
    df = create_local_dataframe(
        spark,
        [(*key, value) for key, value in values.items()],
        "name string, at int, value bigint",
    )
    sums_df = running_sums(
        df,
        ["name"],
        ["at"],
        F.floor(F.col("at") / block_size),
        {"so_far": F.col("value")},
    )
    assert_rows_equal(
        sums_df.drop("value"),
        [
            (
                name,
                pos,
                sum(v for (n, p), v in values.items() if n == name and p <= pos),
            )
            for name, pos in values
        ],
    )


@few_examples
@given(
    st.lists(
        st.tuples(groups, st.integers(-100, 100), st.sampled_from([0, 0, 3, 25])),
        min_size=15,
    )
)
def test_merge_spans_matches_sequential_interval_merge(spark, rows):
    spans = [(name, start, start + length, 1) for name, start, length in rows]
    expected = []
    for name, start, end, _ in sorted(spans, key=lambda span: (str(span[0]), span[1])):
        if expected and expected[-1][0] == name and start <= expected[-1][2] + 5:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([name, start, end, 1])
    df = create_local_dataframe(
        spark, spans, "name string, first_ms bigint, last_ms bigint, size bigint"
    )
    assert_rows_equal(
        merge_spans(df, ["name"], 5, [F.sum("size").alias("size")]), expected
    )


@few_examples
@given(
    st.lists(
        st.tuples(
            groups, st.integers(-130, 130) | st.sampled_from([-(2**63), 2**63 - 1])
        ),
        min_size=30,
    )
)
def test_count_distinct_ids_handles_negative_and_extreme_values(spark, rows):
    counts_df = count_distinct_ids(
        create_local_dataframe(spark, rows * 2, "name string, id bigint"),
        ["name"],
        "id",
        "ids",
    )
    assert_rows_equal(counts_df, Counter(name for name, _ in set(rows)).items())


def test_global_row_numbers_are_consecutive_across_blocks(spark):
    names = [None, "", *(f"{number:03}" for number in range(200))]
    df = create_local_dataframe(
        spark, [(name,) for name in reversed(names)], "name string"
    )
    assert_rows_equal(
        with_global_row_number(df, "name"), zip(names, itertools.count(1))
    )


@pytest.mark.parametrize("plan", ["failure_streaks", "failure_code_ranking"])
def test_results_match_sql_when_provinces_span_many_range_partitions(spark, data, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "150")
    assert_matches_sql(getattr(reports, plan)(session, data.path), plan, data.path)


def test_correlations_do_not_depend_on_tile_size(data):
    correlations_df = failures.find_correlated_provinces(
        data.notifications, tile_size=5
    )
    assert_matches_sql(correlations_df, "province_failure_correlation", data.path)


def test_correlations_are_aggregated_from_hour_blocks(data, monkeypatch):
    original_pair_moments = failures._pair_moments

    def checked_pair_moments(key, pdf):
        if pdf["hour"].nunique() > 48:
            raise ValueError("a task got too many hours")
        return original_pair_moments(key, pdf)

    monkeypatch.setattr(failures, "_pair_moments", checked_pair_moments)
    correlations_df = failures.find_correlated_provinces(
        data.notifications, block_hours=24
    )
    assert_matches_sql(correlations_df, "province_failure_correlation", data.path)


def test_lookup_over_broadcast_limit_uses_shuffle_join(spark, data, physical_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = DataFolder(session, data.path)
    assert "BroadcastHashJoin" in physical_plan(tables.notifications)
    enriched_df = with_province(
        valid_notifications(tables.history),
        materialize_lookup(tables.dictionary, max_rows=3),
    )
    assert "Broadcast" not in physical_plan(enriched_df)
    assert_matches_sql(
        volume.week_over_week(enriched_df), "province_week_over_week", data.path
    )


def test_payload_is_parsed_once_regardless_of_downstream_filters(
    spark, data, physical_plan
):
    """Only one from_json call reads the raw payload. The others are parser fallbacks that read a rewritten payload."""
    plan = physical_plan(reports.arrival_delay_profile(spark, data.path))
    assert len(re.findall(r"\), payload#\d+, Some\(", plan)) == 1
    assert plan.count("from_json(") == physical_plan(
        parse_records(data.topic_messages, "payload")
    ).count("from_json(")


def test_scans_prune_unused_columns(spark, data, physical_plan):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        physical_plan(reports.unknown_province_codes(spark, data.path)),
    )
    columns = set(
        itertools.chain.from_iterable(
            re.findall(r"(\w+):", schema) for schema in schemas
        )
    )
    assert columns == {"logged_at", "request_id", "province_code"}


@pytest.mark.parametrize(
    "plan", ["slowest_recharges", "popular_fee_values", "audit_sample_by_province"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data, physical_plan, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        physical_plan(getattr(reports, plan)(spark, data.path)),
    )
