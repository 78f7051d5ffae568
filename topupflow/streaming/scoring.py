"""Real-time order scoring with a failure model that is updated online from order outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topupflow.functions import stamps
from topupflow.models.additive import AdditiveModel, ModelStore
from topupflow.models.predictions import fit_failure_model, with_risk
from topupflow.operators.joins import null_safe_join
from topupflow.operators.orders import first_answers
from topupflow.operators.parallel import run_concurrently
from topupflow.operators.provinces import with_province
from topupflow.operators.records import (
    parse_records,
    requests_and_notifications,
    valid_notifications,
)
from topupflow.operators.reuse import cached, materialize_lookup
from topupflow.operators.skew import salted_join
from topupflow.sinks.keyed import KeyedTable
from topupflow.sinks.tables import AppendTable
from topupflow.streaming.job import ROCKSDB_STATE_STORE_CONFIG, StreamJob

_SLOT_US = 2 * stamps.MINUTE_MS * 1000
_RETENTION_SLOTS = 720

# Per correction: (lookback in slots, prior weight). The weight is the expected failure count at which shrinkage is 50%.
_HORIZONS = {"drift": (2**40, 20.0), "recent": (10, 0.5)}
_MAX_RISK = 0.95


def _compact_failure_counts(rows: DataFrame) -> DataFrame:
    """Sum failure counts by province and slot, compacting slots older than a day into one to bound the table size."""
    cutoff_slot = F.max("slot").over(Window.partitionBy("province")) - _RETENTION_SLOTS
    return _sum_failure_counts(rows.withColumn("slot", F.greatest("slot", cutoff_slot)))


def _sum_failure_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("province", "slot").agg(
        *(F.sum(name).alias(name) for name in ("observed", "expected"))
    )


def _get_prior_failure_counts(failure_counts: DataFrame) -> DataFrame:
    """Sum observed and expected failures over each horizon's preceding slots, for every province and slot."""
    province_window = Window.partitionBy("province").orderBy("slot")
    rolling_sums = (
        F.coalesce(
            F.sum(name).over(province_window.rangeBetween(-lookback_slots, -1)),
            F.lit(0.0),
        ).alias(f"{horizon}_{name}")
        for horizon, (lookback_slots, _) in _HORIZONS.items()
        for name in ("observed", "expected")
    )
    return failure_counts.select("province", "slot", *rolling_sums)


def _compute_risk_correction() -> Column:
    """Return the smoothed ratio of observed to baseline-predicted failures, excluding the request's ``own`` response."""
    own_response = F.col("own")
    correction = F.lit(1.0)
    for horizon, (lookback_slots, prior_weight) in _HORIZONS.items():
        is_in_window = own_response.province.eqNullSafe(F.col("province")) & (
            F.col("slot") - own_response.slot
        ).between(1, lookback_slots)
        observed, expected = (
            F.col(f"{horizon}_{name}")
            - F.when(is_in_window, own_response[name]).otherwise(0.0)
            for name in ("observed", "expected")
        )
        correction = (observed + prior_weight * correction) / (expected + prior_weight)
    return correction


def _exclude_outage_hours(orders: DataFrame) -> DataFrame:
    """Exclude hours in which most of a province's orders failed, as past outages do not reflect its normal behavior."""
    orders_with_hour = orders.withColumn("hour", stamps.period_key(stamps.HOUR))
    outcome_counts = F.count_if("success").alias("successes"), F.count_if(
        ~F.col("success")
    ).alias("failures")
    outage_hours = (
        orders_with_hour.groupBy("province", "hour")
        .agg(*outcome_counts)
        .filter("failures >= 2 AND failures > successes")
    )
    return null_safe_join(
        orders_with_hour,
        materialize_lookup(outage_hours.select("province", "hour")),
        ["province", "hour"],
        "left_anti",
    )


def _get_requests_and_first_responses(messages: DataFrame) -> DataFrame:
    """In update mode, emit every request and each updated order's first response, with ``is_new`` set if from this batch."""
    fields = [
        "arrived_us",
        "message_id",
        "province_code",
        "fee",
        "success",
        "is_answer",
    ]
    events = requests_and_notifications(parse_records(messages, "payload")).withColumns(
        {
            "arrived_us": stamps.epoch_micros(F.col("arrived_at")),
            "batch_time": F.current_timestamp(),
        }
    )
    first_response = F.min(F.when(F.col("is_answer"), F.struct("batch_time", *fields)))
    orders = events.groupBy("request_id").agg(
        first_response.alias("first"),
        (first_response["batch_time"] == F.max("batch_time")).alias("is_new"),
        F.count("*").alias("count"),
    )
    responses = orders.filter(F.col("first").isNotNull()).select(
        "request_id", "first.*", "is_new", "count"
    )
    return responses.unionByName(
        events.filter("NOT is_answer").select("request_id", *fields),
        allowMissingColumns=True,
    )


class FailureRiskScoringJob(StreamJob):
    """Scores each request on the topic with a failure ``risk``, based on the archive and earlier outcomes.

    The baseline model is a logistic regression trained on non-outage hours archived before the topic began.
    Outcomes then update two correction factors per province: a long-term one for drift, and a short-term one
    that detects an outage within minutes. Each order contributes only its first response to arrive, which is
    excluded from its own score. Updates apply per arrival-time slot, so results are independent of batch boundaries.
    """

    needs_order = True
    settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        dictionary: DataFrame,
        history: DataFrame,
    ):
        super().__init__(spark, output)
        self.dictionary = dictionary
        self.history = history
        self.scores = AppendTable(
            spark,
            f"{output}/scores",
            "message_id bigint, request_id string, province string, archive_risk double, risk double",
        )
        self.outcomes = AppendTable(
            spark, f"{output}/outcomes", "request_id string, failed boolean"
        )
        self.evidence = KeyedTable(
            spark,
            f"{output}/evidence",
            "province string, slot bigint, observed double, expected double",
            _compact_failure_counts,
        )
        self._models = ModelStore(spark, f"{output}/archive_model")
        self._model: AdditiveModel | None = None

    def _writer(self, messages: DataFrame, progress: str) -> DataStreamWriter:
        return (
            _get_requests_and_first_responses(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
        )

    def _archive_model(self, stream_start_us: int) -> AdditiveModel:
        if self._model is None:
            if self._models.is_empty():
                training_records = self.history.filter(
                    F.col("logged_at") < stamps.from_micros(F.lit(stream_start_us))
                )
                orders = with_province(
                    first_answers(valid_notifications(training_records)),
                    self.dictionary,
                )
                self._models.save(fit_failure_model(_exclude_outage_hours(orders)))
            self._model = self._models.load()
        return self._model

    def _process(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            earliest_us = updates.agg(F.min("arrived_us")).first()[0]
            if earliest_us is not None:
                events = with_risk(
                    with_province(updates, self.dictionary),
                    self._archive_model(earliest_us),
                )
                self._score_and_learn(
                    events.withColumn("slot", F.floor(F.col("arrived_us") / _SLOT_US)),
                    batch_id,
                )

    def _score_and_learn(self, events: DataFrame, batch_id: int) -> None:
        is_failure = ~F.col("success")
        outcome_columns = {
            "failed": is_failure,
            "observed": is_failure.cast("double"),
            "expected": F.col("risk"),
        }
        responses = events.filter("is_answer").withColumns(outcome_columns)
        own_responses = responses.select(
            "request_id",
            "count",
            F.struct("province", "slot", "observed", "expected").alias("own"),
        )
        requests = salted_join(
            events.filter("NOT is_answer").drop("count"),
            own_responses,
            "request_id",
            how="left",
        )
        new_events = responses.filter("is_new").unionByName(
            events.filter("NOT is_answer"), allowMissingColumns=True
        )
        with cached(_sum_failure_counts(new_events)) as batch_counts:
            prior_counts = _get_prior_failure_counts(
                _sum_failure_counts(
                    batch_counts.union(self.evidence.read(before=batch_id))
                )
            )
            risk_columns = {
                "archive_risk": F.col("risk"),
                "risk": F.least(
                    F.col("risk") * _compute_risk_correction(), F.lit(_MAX_RISK)
                ),
            }
            scored_requests = null_safe_join(
                requests, prior_counts, ["province", "slot"]
            ).withColumns(risk_columns)
            run_concurrently(
                self.spark,
                lambda: self.scores.append(scored_requests, batch_id),
                lambda: self.outcomes.append(responses.filter("is_new"), batch_id),
                lambda: self.evidence.merge(
                    _compact_failure_counts(batch_counts), batch_id
                ),
            )

    def read(self) -> DataFrame:
        """Return scored requests with a ``failed`` label from the first response, or null if there is none yet."""
        scores = self.scores.read()
        labeled_scores = salted_join(
            scores,
            self.outcomes.read(),
            "request_id",
            scores.groupBy("request_id").count(),
            "left",
        )
        return labeled_scores.select(*scores.columns, "failed")
