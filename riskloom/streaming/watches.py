"""Streaming jobs for velocity features, alerts and account takeover detection over payments, scores and logins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.decisions.fusion import (
    FUSED_SCORES,
    IS_ALERT,
    min_max_scale,
    with_decisions,
)
from riskloom.decisions.rules import RULE_INPUTS, with_rule_features, with_rules
from riskloom.features.logins import IS_RISKY_LOGIN, payments_after_risky_logins
from riskloom.features.table import FEATURE_TABLE_SCHEMA
from riskloom.features.velocity import VELOCITY_FEATURES, VELOCITY_INPUTS, with_velocity
from riskloom.functions.numeric import clip
from riskloom.functions.time import DAY, HOUR
from riskloom.models.stack import FRAUD_SCORES
from riskloom.sources.schemas import to_ddl
from riskloom.streaming.job import StreamJob, drop_local_duplicates
from riskloom.streaming.landing import read_landing
from riskloom.streaming.pairing import join_first_match
from riskloom.streaming.windowed import Input, WindowedStream

# Maximum delay between a payment and its model scores.
MAX_SCORE_DELAY = 2 * DAY

_QUEUE_COLUMNS = {
    "transaction_id": "bigint",
    "account_id": "bigint",
    **dict.fromkeys(FUSED_SCORES, "double"),
    **dict.fromkeys(("recommended_action", "priority_band", "reason_codes"), "string"),
}


class Velocity(WindowedStream):
    """Computes velocity features for every payment that arrives on time."""

    inputs = (Input("payments", ("transaction_id", *VELOCITY_INPUTS)),)
    result_columns = {
        name: FEATURE_TABLE_SCHEMA[name]
        for name in ("transaction_id", "account_id", *VELOCITY_FEATURES)
    }
    look_back = DAY

    def _compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        return with_velocity(tables["payments"]).withColumn(
            "result_time", col("event_time")
        )


class TakeoverWatch(WindowedStream):
    """Detects risky logins followed by a payment from the same account within one hour."""

    inputs = (
        Input(
            "login_events",
            ("login_id", "success_flag", "device_seen_before", "password_reset_recent"),
            IS_RISKY_LOGIN,
        ),
        Input("payments", ("transaction_id", "amount")),
    )
    result_columns = {
        "login_id": "bigint",
        "account_id": "bigint",
        "login_time": "timestamp_ntz",
        "n_payments": "bigint",
        "first_payment_time": "timestamp_ntz",
        "amount_at_risk": "double",
    }
    look_ahead = HOUR

    def _compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        findings = payments_after_risky_logins(
            tables["login_events"], tables["payments"], self.look_ahead
        )
        return findings.withColumn("result_time", col("login_time"))


class PaymentRuleScoring(WindowedStream):
    """Computes the rule score and reason codes for every payment that arrives on time."""

    inputs = (Input("payments", ("transaction_id", *RULE_INPUTS)),)
    result_columns = {
        **{
            name: FEATURE_TABLE_SCHEMA[name]
            for name in ("transaction_id", "account_id", "event_time", "amount")
        },
        "rule_score": "int",
        "reason_codes": "string",
    }
    look_back = HOUR

    def _compute(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        rule_scores = with_rules(
            with_rule_features(tables["payments"]), self.settings.rules
        )
        return rule_scores.withColumn("result_time", col("event_time"))


@dataclass(kw_only=True)
class AlertQueue(StreamJob):
    """Joins payments to their model scores, fuses the scores, and queues unapproved payments in `output_dir/settled`.

    Runs two chained queries. The first, `payments`, applies the rules and does not depend on model scores. The
    second is a stateful join of its output with the scores, so an alert is appended as soon as both sides
    arrive, and a scoring outage delays only the unscored payments. Spark's file sink appends each alert
    exactly once. Scores may arrive out of order by up to `MAX_SCORE_DELAY`; beyond that, the matching
    payment may already have been evicted from state.

    A stream has no complete dataset to scale the anomaly score against, so `anomaly_range` is fixed up front.
    """

    anomaly_range: tuple[float | None, float | None]
    slice_length: int | None = None
    rows_per_entry: int = 1

    def __post_init__(self):
        options = {
            name: getattr(self, name)
            for name in ("max_batch_bytes", "slice_length", "rows_per_entry")
        }
        self.payments = PaymentRuleScoring(
            self.spark,
            self.landing_dir,
            f"{self.output_dir}/ruled",
            self.settings,
            **options,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        rules_query = self.payments.start(every)
        if not every:
            rules_query.awaitTermination()
        return super().start(every)

    def stop(self) -> None:
        self.payments.stop()
        super().stop()

    def close(self) -> None:
        """Mark the input complete and queue the remaining alerts. No further payments are accepted."""
        self.payments.close()
        self.catch_up()

    def columns_read(self) -> Mapping[str, Sequence[str]]:
        return {
            **self.payments.columns_read(),
            "score_log": ("transaction_id", "scored_at", *FRAUD_SCORES),
        }

    def needs_order(self) -> bool:
        return True

    def is_closed(self) -> bool:
        return self.payments.is_closed()

    def late(self, table: str) -> DataFrame:
        """Return the distinct rows of the payments `table` that were excluded as late."""
        return self.payments.late(table)

    def result(self) -> DataFrame:
        """Read the stored alert queue. The last day's alerts are included once the stream is closed."""
        return self.spark.read.schema(to_ddl(_QUEUE_COLUMNS)).parquet(
            f"{self.output_dir}/settled"
        )

    def _scaled_anomaly(self) -> Column:
        """Scale the anomaly score to [0, 1], or return null if either bound of `anomaly_range` is missing.

        The null cannot be a literal: Spark would constant-fold the join condition away and then reject the join.
        """
        if None in self.anomaly_range:
            return try_divide("anomaly_score", lit(0.0))
        return clip(min_max_scale("anomaly_score", *self.anomaly_range), 0.0, 1.0)

    def _writer(self) -> DataStreamWriter:
        # The files from one batch of rule-scored payments are unordered, so they must be read in a single batch.
        rule_scores = read_landing(
            self.spark,
            f"{self.payments.output_dir}/settled",
            PaymentRuleScoring.result_columns,
            None,
        )
        model_scores = drop_local_duplicates(self._landed("score_log"))
        time_cols = ("event_time", "scored_at")
        scored = join_first_match(
            rule_scores,
            model_scores,
            "transaction_id",
            time_cols,
            (HOUR, MAX_SCORE_DELAY),
            within=MAX_SCORE_DELAY,
        )
        scored = scored.withColumn("anomaly_score_norm", self._scaled_anomaly())
        alerts = (
            with_decisions(scored, self.settings.thresholds)
            .filter(IS_ALERT)
            .select(*_QUEUE_COLUMNS)
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/settled"
        )
