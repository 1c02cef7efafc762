"""Jobs that evaluate the rules, fuse the logged model scores, and build the alert queues."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, row_number, split

from riskloom.decisions import rules
from riskloom.decisions.capacity import calibrate_thresholds
from riskloom.decisions.cases import (
    CASE_RECOVERY_PERCENT,
    LOSS_PERCENT,
    case_states,
    leading_cases,
)
from riskloom.decisions.fusion import FRAUD_WEIGHTS, IS_ALERT, decide_by_split
from riskloom.decisions.queue import most_urgent_first, ranked_queue
from riskloom.decisions.scorecards import (
    PAYMENT_FRAUD,
    PAYMENT_TAKEOVER,
    apply_calibrated_scorecards,
)
from riskloom.functions.money import cents, money_sum
from riskloom.functions.numeric import count_where
from riskloom.functions.time import HOLDOUT, split_name
from riskloom.models.stack import FRAUD_SCORES
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.tables import Tables

BACKTEST_THRESHOLDS = {
    "HIGH_AMOUNT_NEW_DEVICE": range(1000, 4001, 200),
    "RAPID_ACTIVITY": range(2, 13),
    "DEVICE_FANOUT": range(2, 7),
}


def evaluate_payment_rules(
    tables: Tables, settings: Settings, holdout_only: bool = False
) -> DataFrame:
    """Return every payment that has an account, with its split, fraud label and rule results.

    With `holdout_only`, read only the holdout plus a one-hour lookback, since no rule looks further back.
    """
    payments = tables.payments(*rules.RULE_INPUTS, "label_fraud")
    if holdout_only:
        payments = payments.filter(
            f"event_time >= TIMESTAMP_NTZ '{settings.holdout_start}' - INTERVAL 1 HOUR"
        )
    rule_results = rules.with_rules(rules.with_rule_features(payments), settings.rules)
    rule_results = rule_results.withColumn("split", split_name(settings.holdout_start))
    return (
        rule_results.filter(col("split") == HOLDOUT) if holdout_only else rule_results
    )


def build_logged_decisions(
    tables: Tables, settings: Settings, *extra_columns: str, holdout_only: bool = False
) -> DataFrame:
    """Inner-join `evaluate_payment_rules` output to the score log and add fused scores, action and priority.

    The join is materialized with only the fusion inputs and the `extra_columns` from either table.
    """
    selected_columns = ("split", "amount", "rule_score", *FRAUD_SCORES, *extra_columns)
    payments = evaluate_payment_rules(tables, settings, holdout_only)
    scores = tables.scores(
        *(name for name in selected_columns if name not in payments.columns)
    )
    return decide_by_split(
        payments.join(scores, "transaction_id").select(*selected_columns),
        settings.thresholds,
    )


def rule_engine_reason_codes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the four fraud rules to every payment and return its rule score and reason codes."""
    return evaluate_payment_rules(Tables(spark, data_dir), settings).select(
        "transaction_id", "account_id", *rules.RULE_FLAGS, "rule_score", "reason_codes"
    )


def reason_code_frequency(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the frequency and fraud rate of each reason code per split."""
    return (
        evaluate_payment_rules(Tables(spark, data_dir), settings)
        .withColumn("reason_code", explode(split("reason_codes", r"\|")))
        .groupBy("split", "reason_code")
        .agg(
            count("*").alias("n_payments"),
            count_where("rule_score <= 1").alias("n_sole_reason"),
            count_where("label_fraud = 1").alias("n_fraud"),
            avg("label_fraud").alias("fraud_rate"),
        )
    )


def rule_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Mapping[str, Sequence[int]] = BACKTEST_THRESHOLDS,
) -> DataFrame:
    """Backtest candidate rule thresholds over the full history, reporting hits, precision and recall."""
    payments = Tables(spark, data_dir).payments(*rules.RULE_INPUTS, "label_fraud")
    return rules.backtest_thresholds(rules.with_rule_features(payments), candidates)


def base_rate_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments with the fixed fraud and account takeover scorecards, calibrated to their base rates."""
    payments = Tables(spark, data_dir).payments(
        *rules.RULE_INPUTS,
        "merchant_risk",
        "channel_risk",
        "channel",
        "new_payee_recent",
        "failed_logins_24h",
    )
    scorecards = {
        "fraud_probability": PAYMENT_FRAUD,
        "ato_probability": PAYMENT_TAKEOVER,
    }
    return apply_calibrated_scorecards(payments, ["transaction_id"], scorecards)


def score_fusion_actions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuse logged model scores and rule hits into a fraud score, an action and a priority."""
    return build_logged_decisions(
        Tables(spark, data_dir), settings, "transaction_id", "reason_codes"
    ).select(
        "transaction_id",
        "split",
        "rule_score",
        "reason_codes",
        "anomaly_score_norm",
        "fraud_score",
        "investigation_priority_score",
        "recommended_action",
        "priority_band",
    )


def alert_score_breakdown(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each alert's fraud score into model and rule contributions, with reason code descriptions."""
    contributions = {
        f"{name.partition('_')[0]}_part": col(name) * weight
        for name, weight in FRAUD_WEIGHTS.items()
    }
    return (
        build_logged_decisions(
            Tables(spark, data_dir), settings, "transaction_id", "reason_codes"
        )
        .filter(IS_ALERT)
        .withColumns({**contributions, "reasons": rules.describe_reason_codes()})
        .select(
            "transaction_id",
            "recommended_action",
            "fraud_score",
            *contributions,
            "reasons",
        )
    )


def top_priority_alerts(
    spark: SparkSession, data_dir: str, *, size: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top `size` holdout payments by investigation priority."""
    extra_columns = ("transaction_id", "account_id", "reason_codes")
    holdout = build_logged_decisions(
        Tables(spark, data_dir), settings, *extra_columns, holdout_only=True
    )
    queue_rank = row_number().over(
        Window.partitionBy("split").orderBy(*most_urgent_first())
    )
    return (
        holdout.orderBy(*most_urgent_first())
        .limit(size)
        .select(
            "transaction_id",
            queue_rank.alias("queue_rank"),
            "account_id",
            "amount",
            "fraud_score",
            "investigation_priority_score",
            "recommended_action",
            "priority_band",
            "reason_codes",
        )
    )


def investigation_queue(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all alerted payments, route them to a queue, and join their case status."""
    tables = Tables(spark, data_dir)
    decisions = build_logged_decisions(tables, settings, "transaction_id").select(
        "transaction_id",
        "recommended_action",
        "investigation_priority_score",
        "priority_band",
    )
    cases = leading_cases(case_states(tables.raw("investigations")))
    return (
        ranked_queue(decisions)
        .join(cases, "transaction_id", "left")
        .select(
            "transaction_id",
            "queue_name",
            "overall_rank",
            "queue_rank",
            "investigation_priority_score",
            "priority_band",
            "case_id",
            "case_status",
            "investigator_team",
        )
    )


def queue_expected_loss(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exposure, expected loss and recovery, and confirmed loss by action and priority band."""
    tables = Tables(spark, data_dir)
    case_totals = (
        case_states(tables.raw("investigations"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("n_cases"),
            F.sum(cents("confirmed_loss")).alias("loss_cents"),
        )
    )
    exposure_expr = "greatest(amount, 0)"
    weighted_exposure = expr(f"coalesce(sum(fraud_score * {exposure_expr}), 0)")
    return (
        build_logged_decisions(tables, settings, "transaction_id")
        .join(case_totals, "transaction_id", "left")
        .groupBy("recommended_action", "priority_band")
        .agg(
            count("*").alias("n_payments"),
            money_sum(exposure_expr).alias("exposure"),
            (weighted_exposure * (LOSS_PERCENT / 100)).alias("expected_loss"),
            (weighted_exposure * (CASE_RECOVERY_PERCENT / 100)).alias(
                "expected_recovery"
            ),
            expr("coalesce(sum(n_cases), 0) AS n_cases"),
            expr("coalesce(sum(loss_cents), 0) / 100 AS confirmed_loss"),
        )
    )


def capacity_threshold_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity_percents: Sequence[int] = (1, 2, 5, 10, 20),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Calibrate alert thresholds to investigator capacity and evaluate alert volume and fraud capture on the holdout."""
    return calibrate_thresholds(
        build_logged_decisions(Tables(spark, data_dir), settings, "label_fraud"),
        capacity_percents,
    )


def customer_risk_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate payment scores by customer so that the highest-risk customers can be reviewed first."""
    tables = Tables(spark, data_dir)
    # The bitwise complement makes max() break score ties by the lowest transaction_id.
    per_account = (
        build_logged_decisions(tables, settings, "transaction_id", "account_id")
        .groupBy("account_id")
        .agg(
            count("*").alias("n_payments"),
            count_where(IS_ALERT).alias("n_alerts"),
            F.sum(cents(f"IF({IS_ALERT}, amount, 0)")).alias("alerted_cents"),
            F.sum("fraud_score").alias("score_sum"),
            count("fraud_score").alias("n_scores"),
            expr("max(struct(fraud_score, ~transaction_id AS complement)) AS riskiest"),
        )
    )
    per_customer = (
        per_account.join(
            tables.raw("accounts").filter("customer_id IS NOT NULL"), "account_id"
        )
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS n_accounts"),
            expr("sum(n_payments) AS n_payments"),
            expr("sum(n_alerts) AS n_alerts"),
            expr("coalesce(sum(alerted_cents), 0) / 100 AS alerted_amount"),
            expr("try_divide(sum(score_sum), sum(n_scores)) AS mean_fraud_score"),
            expr("max(riskiest).fraud_score AS max_fraud_score"),
            expr(
                "IF(sum(n_scores) > 0, ~max(riskiest).complement, NULL) AS riskiest_transaction_id"
            ),
        )
    )
    risk_bands = tables.raw("customers").select("customer_id", "historical_risk_band")
    return risk_bands.join(per_customer, "customer_id", "right")
