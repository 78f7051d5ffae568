"""Check fitted models against brute-force implementations, held-out orders and injected anomalies."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.hostile import generate_adversarial_tables
from tests.support import (
    NOON,
    assert_rows_equal,
    make_history_row,
    make_message_row,
    make_notification,
    request,
    fetch_sql_rows,
    write_data_folder,
    write_table,
)
from topupflow.batch.modelling import FailureRiskModel
from topupflow.models import anomalies, demand, drift, evaluation, factors, predictions
from topupflow.operators.reuse import create_local_dataframe
from topupflow.plans import models, streams
from topupflow.sources.tables import DataFolder
from topupflow.sources.topic import ParquetTopic
from topupflow.streaming.intake import CATCH_UP, TriggerConfig
from topupflow.streaming.scoring import FailureRiskScoringJob

TRAINING_FILTER = "start_time < TIMESTAMP '2024-02-26'"


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_data_folder(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=3)
    )


def fetch_log_durations(data_dir, condition):
    query = f"SELECT province, list(ln(duration_ms)) FROM notifications WHERE duration_ms > 0 AND {condition}"
    return [
        (province, np.array(values))
        for province, values in fetch_sql_rows(data_dir, f"{query} GROUP BY 1")
    ]


def area_under_roc(risk, failed):
    ranks = pd.Series(risk).rank().to_numpy()
    positives = failed.sum()
    return (
        (ranks[failed].sum() - positives * (positives + 1) / 2)
        / positives
        / (~failed).sum()
    )


def log_loss(risk, failed):
    return -np.mean(np.where(failed, np.log(risk), np.log1p(-risk)))


def test_sigma_clipping_matches_iterative_outlier_removal(spark, data_dir):
    expected = []
    for province, values in fetch_log_durations(data_dir, "success"):
        inliers, iterations = values, 0
        while (
            iterations < 20
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        upper_bound = math.exp(inliers.mean() + 3 * inliers.std())
        expected.append(
            (
                province,
                len(values),
                len(inliers),
                iterations,
                math.exp(inliers.mean()),
                upper_bound,
            )
        )
    assert_rows_equal(models.duration_baseline_clipping(spark, data_dir), expected)


def test_sigma_clipping_to_one_distinct_value_gives_zero_variance(spark, tmp_path):
    records = [
        make_notification(took_ms=duration_ms) for duration_ms in [1234] * 30 + [10**9]
    ]
    data_dir = write_data_folder(
        tmp_path,
        recharge_history=[make_history_row(*pair) for pair in enumerate(records)],
    )
    assert_rows_equal(
        models.duration_baseline_clipping(spark, data_dir),
        [("1", 31, 30, 1, 1234.0, 1234.0)],
    )


def test_mixture_matches_reference_expectation_maximisation(spark, data_dir):
    expected = []
    for province, values in fetch_log_durations(data_dir, "true"):
        weights = np.full(2, 0.5)
        means = np.log([3000, 100_000])
        stddevs = np.ones(2)
        for _ in range(15):
            density = (
                weights
                / stddevs
                * np.exp(-(((values[:, None] - means) / stddevs) ** 2) / 2)
            )
            responsibilities = density / density.sum(axis=1, keepdims=True)
            weights = responsibilities.mean(axis=0)
            for k in np.flatnonzero(responsibilities.sum(axis=0) >= 1e-6):
                means[k] = np.average(values, weights=responsibilities[:, k])
                stddevs[k] = max(
                    0.1,
                    np.average((values - means[k]) ** 2, weights=responsibilities[:, k])
                    ** 0.5,
                )
        if len(values) >= 100:
            expected.append(
                (province, len(values), float(weights[1]), *map(math.exp, means))
            )
    assert expected
    assert_rows_equal(models.duration_fast_slow_mixture(spark, data_dir), expected)


def test_factors_match_row_level_iterative_proportional_fitting(spark, data_dir):
    rows = fetch_sql_rows(
        data_dir, "SELECT province, day, right(hour, 2), NOT success FROM notifications"
    )
    base_rate = sum(row[3] for row in rows) / len(rows)
    fitted = [defaultdict(lambda: 1.0) for _ in factors.DIMENSIONS]
    failures = [Counter(row[index] for row in rows if row[3]) for index in range(3)]
    for index in [0, 1, 2] * 20:
        predicted = Counter()
        for row in rows:
            predicted[row[index]] += (
                base_rate * fitted[0][row[0]] * fitted[1][row[1]] * fitted[2][row[2]]
            )
        for level, total in predicted.items():
            fitted[index][level] *= (
                failures[index][level] and failures[index][level] / total
            )
    expected = [
        (dimension, level, order_count, failures[index][level], fitted[index][level])
        for index, dimension in enumerate(factors.DIMENSIONS)
        for level, order_count in Counter(row[index] for row in rows).items()
    ]
    assert_rows_equal(models.failure_rate_factors(spark, data_dir), expected)


def test_failure_model_beats_base_rate_on_holdout(spark, sample_dir):
    scored_df = models.failure_risk_model(spark, sample_dir)
    holdout_query = f"SELECT request_id, province, NOT success FROM first_answers WHERE NOT {TRAINING_FILTER}"
    assert_rows_equal(scored_df.drop("risk"), fetch_sql_rows(sample_dir, holdout_query))
    [(base_rate,)] = fetch_sql_rows(
        sample_dir,
        f"SELECT avg((NOT success)::INT) FROM first_answers WHERE {TRAINING_FILTER}",
    )
    scored_pdf = scored_df.toPandas()
    risk = scored_pdf["risk"].to_numpy()
    failed = scored_pdf["failed"].to_numpy()
    assert 0 < risk.min() and risk.max() < 1
    assert area_under_roc(risk, failed) > 0.62
    assert log_loss(risk, failed) < 0.98 * log_loss(base_rate, failed)


def test_risk_metrics_match_pairwise_auc_and_log_loss(spark):
    rng = random.Random(0)
    risks = [
        rng.choice([0.1, 0.1001, 0.5, rng.uniform(0.01, 0.99)]) for _ in range(300)
    ]
    failed = [rng.random() < risk for risk in risks]
    rows = [("20240301x", *pair) for pair in zip(failed, risks)]
    rows += [
        ("20240301y", None, 0.9),
        ("20240302z", False, 0.25),
        ("20240302z", False, 0.25),
    ]
    metrics_df = evaluation.evaluate_daily_risk(
        create_local_dataframe(
            spark, rows, "request_id string, failed boolean, risk double"
        )
    )

    risk, labels = np.array(risks), np.array(failed)
    auc = (np.sign(risk[labels][:, None] - risk[~labels]).mean() + 1) / 2
    expected = map(
        float,
        (risk.sum(), log_loss(risk, labels), log_loss(labels.mean(), labels), auc),
    )
    assert_rows_equal(
        metrics_df,
        [
            ("20240301", 300, sum(failed), *expected),
            ("20240302", 2, 0, 0.5, -math.log(0.75), 0.0, None),
        ],
    )


def test_detects_start_and_end_of_small_sustained_drift(spark):
    rows = [
        (
            province,
            f"202403{1 + hour // 24:02}{hour % 24:02}",
            order >= (4 if has_drift and 30 <= hour < 54 else 2),
            0.0,
        )
        for province, has_drift in ((None, True), ("steady", False))
        for hour in range(240)
        for order in range(20)
    ]
    notifications_df = create_local_dataframe(
        spark, rows, "province string, hour string, success boolean, amount double"
    )
    drifts_df = drift.detect_failure_drifts(notifications_df).select(
        "province", "first_hour", "last_hour", "orders", "failures", "kind"
    )
    assert_rows_equal(drifts_df, [(None, "2024030206", "2024030305", 480, 96, "drift")])


def test_duration_model_beats_median_on_holdout(spark, sample_dir):
    scored_df = models.recharge_duration_model(spark, sample_dir)
    from_clause = "FROM first_answers WHERE duration_ms > 0"
    holdout_query = f"SELECT request_id, province, duration_ms {from_clause} AND NOT {TRAINING_FILTER}"
    assert_rows_equal(
        scored_df.drop("predicted_ms"), fetch_sql_rows(sample_dir, holdout_query)
    )
    [(median,)] = fetch_sql_rows(
        sample_dir, f"SELECT median(duration_ms) {from_clause} AND {TRAINING_FILTER}"
    )
    scored_pdf = scored_df.toPandas()
    error = np.abs(
        np.log(scored_pdf["predicted_ms"] / scored_pdf["duration_ms"])
    ).mean()
    assert error < 0.9 * np.abs(np.log(median / scored_pdf["duration_ms"])).mean()


@pytest.mark.parametrize(
    "plan", [models.failure_risk_model, models.recharge_duration_model]
)
def test_predictions_have_no_target_leakage(spark, tmp_path, plan):
    def get_predictions(name, **outcome):
        training = [
            row
            for row in generate_adversarial_tables(seed=3)["recharge_history"]
            if (row[3] or "") < "20240226"
        ]
        holdout = [
            make_notification(suffix=str(code), provinceCode=code, **outcome)
            for code in ("1", None, "unseen")
        ]
        history = training + [
            make_history_row(10**6 + index, record)
            for index, record in enumerate(holdout)
        ]
        scored_df = plan(
            spark, write_data_folder(tmp_path / name, recharge_history=history)
        )
        return [(row[0], row[3]) for row in scored_df.collect()]

    success_predictions = get_predictions("successes", took_ms=10)
    assert len(success_predictions) == 3
    assert_rows_equal(
        get_predictions("failures", took_ms=10**7, bussinessRst="9999"),
        success_predictions,
    )


def test_scoring_requires_saved_model(spark, sample_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no model"):
        FailureRiskModel(spark, str(tmp_path)).score(
            DataFolder(spark, sample_dir).orders, since=date(2024, 2, 26)
        )


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, sample_dir):
    forecasts = models.hourly_demand_forecast(spark, sample_dir).collect()
    counts = Counter(
        fetch_sql_rows(sample_dir, "SELECT province, hour FROM first_answers")
    )
    provinces = {province for province, hour in counts if hour < "20240226"}
    week = [
        f"{datetime(2024, 2, 26) + timedelta(hours=hours):%Y%m%d%H}"
        for hours in range(168)
    ]
    assert_rows_equal(
        [row[:3] for row in forecasts],
        [(*key, counts[key]) for key in itertools.product(provinces, week)],
    )

    def rmse(predict):
        return math.sqrt(
            np.mean([(predict(row) - row.actual) ** 2 for row in forecasts])
        )

    def predict_seasonal_naive(row):
        return counts[
            row.province,
            f"{datetime.strptime(row.hour, '%Y%m%d%H') - timedelta(days=7):%Y%m%d%H}",
        ]

    volumes = Counter(
        province
        for province, hour in counts.elements()
        if "20240205" <= hour < "20240226"
    )
    baseline_rmse = min(
        rmse(predict_seasonal_naive),
        rmse(lambda row: volumes[row.province] / (21 * 24)),
    )
    assert rmse(lambda row: row.forecast) < 0.95 * baseline_rmse


@pytest.mark.parametrize(
    ("orders_per_hour", "weeks"),
    [(1, 3), (100, 3), (1_000_000, 3), (1, 2), (10**6, 2), (100, 6)],
)
def test_forecast_beats_seasonal_naive_across_volumes_and_history_lengths(
    spark, orders_per_hour, weeks
):
    """Each synthetic province has its own weekly seasonality and growth rate."""
    rng = np.random.default_rng(0)
    first_day = date(2024, 2, 26)
    seasonality = rng.lognormal(0, 0.3, (12, 1, 1, 24)) * rng.lognormal(
        0, 0.15, (12, 1, 7, 24)
    )
    growth = rng.uniform(0.99, 1.05, (12, 1, 1, 1)) ** np.arange(weeks + 1).reshape(
        -1, 1, 1
    )
    counts = rng.poisson(orders_per_hour * seasonality * growth).reshape(12, -1)
    start = ((first_day - date(1970, 1, 1)).days - 7 * weeks) * 24
    rows = [
        (f"{province:02}", start + hour, int(count))
        for (province, hour), count in np.ndenumerate(counts)
        if count
    ]
    hourly_df = create_local_dataframe(
        spark, rows, "province string, hour_number bigint, orders bigint"
    )
    forecast_pdf = (
        demand.forecast_week(hourly_df, first_day)
        .orderBy("province", "hour")
        .toPandas()
    )
    actual = counts[:, -168:].ravel()
    previous_week = counts[:, -336:-168].ravel()
    assert list(forecast_pdf["actual"]) == list(actual)
    assert np.linalg.norm(forecast_pdf["forecast"] - actual) < 0.9 * np.linalg.norm(
        previous_week - actual
    )


def test_clustering_recovers_known_daily_load_profiles(spark, tmp_path):
    peak_hours = {None: 3, "a": 9, "b": 3, "c": 15, "d": 9, "e": 21, "f": 21}
    records = [
        make_notification(
            datetime(2024, 3, 1, peak if index < 57 - offset else 0),
            f"{code}{index}",
            provinceCode=code,
        )
        for offset, (code, peak) in enumerate(peak_hours.items())
        for index in range(60)
    ]
    records.append(make_notification(provinceCode="too small"))
    data_dir = write_data_folder(
        tmp_path,
        recharge_history=[make_history_row(*pair) for pair in enumerate(records)],
    )
    rows = models.province_load_clusters(spark, data_dir).collect()
    assert {row.province: row.cluster for row in rows} == {
        None: 1,
        "a": 2,
        "b": 1,
        "c": 3,
        "d": 2,
        "e": 4,
        "f": 4,
    }
    assert all(
        row.orders == 60
        and len(row.profile) == 24
        and math.isclose(sum(row.profile), 1)
        for row in rows
    )


def test_equal_profiles_share_a_cluster(spark, tmp_path):
    records = [
        make_notification(datetime(2024, 3, 1, int(code) % 2), code, provinceCode=code)
        for code in "12345"
    ]
    data_dir = write_data_folder(
        tmp_path,
        recharge_history=[make_history_row(*pair) for pair in enumerate(records)],
    )
    assert [
        row.cluster for row in models.province_load_clusters(spark, data_dir).collect()
    ] == [1, 2, 1, 2, 1]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write four days of steady synthetic traffic for four provinces, with one injected anomaly of each type."""
    rng, records = random.Random(0), []
    for hours, code in itertools.product(range(96), "abcd"):
        for index in range(0 if (hours, code) == (10, "d") else rng.randint(55, 65)):
            fee = rng.choice(["10", "30", "50", "200"])
            result_code = "9999" if rng.random() < 0.05 else "0000"
            if hours in (23, 24) and code == "a":
                result_code = "5040"
            if hours == 60 and fee == "200":
                result_code = "7001"
            if (hours, code) == (40, "b"):
                fee = "5000"
            duration_ms = int(
                rng.lognormvariate(11 if (hours, code) == (80, "c") else 8, 0.5)
            )
            start = datetime(2024, 3, 1) + timedelta(
                hours=hours, seconds=rng.randrange(3600)
            )
            fields = {
                "provinceCode": code,
                "chargefee": fee,
                "bussinessRst": result_code,
            }
            records.append(
                make_notification(start, f"{code}{index}", duration_ms, **fields)
            )
    history = [make_history_row(*pair) for pair in enumerate(records)]
    return write_data_folder(
        tmp_path_factory.mktemp("planted"), recharge_history=history
    )


def test_injected_anomalies_get_highest_scores(spark, planted_dir):
    rows = sorted(
        models.province_hour_anomaly_scores(spark, planted_dir).collect(),
        key=lambda row: -row.score,
    )
    assert len(rows) == 4 * 96
    assert {(row.province, row.hour, row.main_signal) for row in rows[:5]} == {
        ("d", "2024030110", "volume"),
        ("a", "2024030123", "failure"),
        ("a", "2024030200", "failure"),
        ("b", "2024030216", "amount"),
        ("c", "2024030408", "duration"),
    }
    assert np.median([row.score for row in rows]) < 2.5 and rows[4].score > 10


def test_injected_failure_spikes_are_attributed_to_root_causes(spark, planted_dir):
    explanations_df = models.failure_spike_explanations(spark, planted_dir)
    assert_rows_equal(
        explanations_df.select(
            "rise_start",
            "rise_end",
            "place",
            "province",
            "fee_band",
            "hour",
            "result_code",
        ),
        [
            ("2024030123", "2024030200", 1, "a", None, None, "5040"),
            ("2024030312", "2024030312", 1, None, "150-250", None, "7001"),
        ],
    )
    assert all(0.85 < row.explained_share < 1.15 for row in explanations_df.collect())


def test_online_learning_improves_on_archive_model(spark, sample_dir):
    scored_df = streams.stream_online_failure_model(spark, sample_dir)
    requests_query = (
        "SELECT message_id FROM topic WHERE request AND start_time IS NOT NULL"
    )
    assert_rows_equal(
        scored_df.select("message_id"), fetch_sql_rows(sample_dir, requests_query)
    )
    scored_pdf = scored_df.where("failed IS NOT NULL").toPandas()
    failed = scored_pdf["failed"].to_numpy(bool)
    assert (
        area_under_roc(scored_pdf["risk"], failed)
        > area_under_roc(scored_pdf["archive_risk"], failed)
        > 0.58
    )
    assert log_loss(scored_pdf["risk"], failed) < log_loss(
        scored_pdf["archive_risk"], failed
    )


def test_online_scores_do_not_depend_on_restarts_or_on_later_messages(spark, tmp_path):
    tables = generate_adversarial_tables(seed=3)
    data = DataFolder(spark, write_data_folder(tmp_path / "data", **tables))
    messages = tables["topic_messages"]
    for part, rows in enumerate((messages[:500], messages[500:1100], messages[1100:])):
        write_table(tmp_path / "topic" / f"{part}.parquet", "topic_messages", rows)
        job = FailureRiskScoringJob(
            spark, f"{tmp_path}/output", data.dictionary, data.history
        )
        job.run(ParquetTopic(f"{tmp_path}/topic"), f"{tmp_path}/progress", CATCH_UP)
    assert_rows_equal(
        job.read(), streams.stream_online_failure_model(spark, data.path).collect()
    )


def test_outcome_updates_model_once_without_leaking_into_own_score(spark, tmp_path):
    def get_risk_scores(name, result_code, copies, trigger=CATCH_UP):
        notification = make_notification(suffix="own", bussinessRst=result_code)
        events = [
            (request(suffix="own"), 0),
            *[(notification, 1)] * copies,
            (request(suffix="own"), 5),
            (request(suffix="next"), 5),
        ]
        messages = [
            make_message_row(n, record, NOON + timedelta(minutes=minute), shard=-n % 2)
            for n, (record, minute) in enumerate(events)
        ]
        history = [make_history_row(1, notification, NOON + timedelta(minutes=1))]
        data = DataFolder(
            spark,
            write_data_folder(
                tmp_path / name, topic_messages=messages, recharge_history=history
            ),
        )
        job = FailureRiskScoringJob(
            spark, f"{data.path}/output", data.dictionary, data.history
        )
        job.run(data.topic, f"{data.path}/progress", trigger)
        return [row.risk for row in job.read().orderBy("message_id").collect()]

    after_success = get_risk_scores("success", "0000", 1)
    after_failure = get_risk_scores("failure", "9999", 1)
    assert (
        after_failure[:2] == pytest.approx(after_success[:2])
        and after_failure[2] > after_success[2]
    )
    rate_limited_trigger = TriggerConfig(interval_seconds=1, shard_rate=3, drain=True)
    assert get_risk_scores("resent", "9999", 3, rate_limited_trigger) == pytest.approx(
        after_failure
    )


def test_high_cardinality_feature_keeps_one_effect_per_level(spark):
    rows = [
        (f"rare {code}", "2024030112", 10.0, success)
        for code in range(1100)
        for success in (True, False)
    ]
    rows += [("busy", "2024030112", 10.0, False)] * 5000
    orders_df = create_local_dataframe(
        spark, rows, "province string, request_id string, fee double, success boolean"
    )
    model = predictions.fit_failure_model(orders_df)
    assert model.effects.where("trait = 'province'").count() == 1101
    risks = dict(
        predictions.with_risk(orders_df.distinct(), model)
        .select("province", "risk")
        .collect()
    )
    assert risks["busy"] > 0.99 and risks["rare 7"] == pytest.approx(0.5, abs=0.05)


def test_forecast_trend_ignores_missing_days_and_outlier_timestamps(spark):
    end = (date(2024, 2, 26) - date(1970, 1, 1)).days * 24
    rows = [
        ("a", hour, 50)
        for hour in range(end - 17 * 24 + 9, end)
        if not end - 120 <= hour < end - 48
    ]
    hourly_df = create_local_dataframe(
        spark,
        [*rows, ("a", end - 8000, 1)],
        "province string, hour_number bigint, orders bigint",
    )
    forecasts = demand.forecast_week(hourly_df, date(2024, 2, 26)).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([50] * 168)


def test_spike_in_rare_result_code_is_not_attributed_to_common_code(spark, tmp_path):
    def get_result_code(hour, index):
        return (
            "9999"
            if index < 60
            else "7777" if index < (105 if hour == 5 else 61) else "0000"
        )

    records = [
        make_notification(
            datetime(2024, 3, 1, h), str(n), bussinessRst=get_result_code(h, n)
        )
        for h in range(9)
        for n in range(400)
    ]
    data_dir = write_data_folder(
        tmp_path,
        recharge_history=[make_history_row(*pair) for pair in enumerate(records)],
    )
    (explanation,) = models.failure_spike_explanations(spark, data_dir).collect()
    assert (explanation.rise_start, explanation.result_code, explanation.failures) == (
        "2024030105",
        "7777",
        45,
    )
    assert explanation.explained_share == pytest.approx(1, abs=0.05)


def test_day_without_orders_gets_anomaly_scores(spark, planted_dir):
    notifications_df = DataFolder(spark, planted_dir).notifications.where(
        "NOT (province = 'd' AND day = '20240304')"
    )
    rows = (
        anomalies.compute_hourly_anomaly_scores(notifications_df)
        .where("province = 'd' AND hour LIKE '20240304%'")
        .collect()
    )
    assert len(rows) == 24 and all(
        row.orders == 0 and row.main_signal == "volume" for row in rows
    )
