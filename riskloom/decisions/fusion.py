"""Combine model scores and rule hits into a fraud score, a recommended action and a priority."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, lit, when

from riskloom.decisions.rules import REASON_CODES
from riskloom.functions.numeric import band, clip
from riskloom.functions.time import HOLDOUT, TRAIN
from riskloom.runtime import materialize_measured
from riskloom.settings import Thresholds

APPROVE, REVIEW, CHALLENGE = ACTIONS = ("approve", "review", "challenge")
LOW, MEDIUM, HIGH = PRIORITY_BANDS = ("low", "medium", "high")
FUSED_SCORES = ("fraud_score", "investigation_priority_score")
IS_ALERT = f"recommended_action != '{APPROVE}'"

# Component weights for the fraud score and the investigation priority score.
FRAUD_WEIGHTS = {
    "hgb_score": 0.40,
    "logit_score": 0.25,
    "anomaly_score_norm": 0.20,
    "rule_score_norm": 0.15,
}
PRIORITY_WEIGHTS = {"fraud_score": 0.70, "amount_severity": 0.30}

# Payments at or above this amount get the maximum severity.
SEVERE_AMOUNT = 3000.0

_MIN_SCALING_RANGE = 1e-12


def min_max_scale(column: str, low: float | None, high: float | None) -> Column:
    """Scale `column` so that `low` maps to 0 and `high` to 1. Return 0 for all rows if the bounds are equal."""
    if low is None or high is None:
        return lit(None).cast("double")
    return (
        lit(0.0)
        if high - low < _MIN_SCALING_RANGE
        else (col(column) - low) / (high - low)
    )


def recommend_action(score: Column, thresholds: Thresholds) -> Column:
    """Return the recommended action for a score. Null scores are approved."""
    return band(
        score, [(thresholds.challenge, CHALLENGE), (thresholds.review, REVIEW)], APPROVE
    )


def with_decisions(scored_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add `fraud_score`, `investigation_priority_score`, `recommended_action` and `priority_band`.

    Requires `hgb_score`, `logit_score`, `anomaly_score_norm`, `rule_score` and `amount`. Null inputs
    propagate to the scores that depend on them.
    """
    priority_cutoffs = [(thresholds.high_priority, HIGH), (thresholds.review, MEDIUM)]
    return (
        scored_df.withColumns(
            {
                "rule_score_norm": col("rule_score") / len(REASON_CODES),
                "amount_severity": clip(col("amount") / SEVERE_AMOUNT, 0.0, 1.0),
            }
        )
        .withColumn("fraud_score", _weighted_score(FRAUD_WEIGHTS))
        .withColumn("investigation_priority_score", _weighted_score(PRIORITY_WEIGHTS))
        .withColumns(
            {
                "recommended_action": recommend_action(col("fraud_score"), thresholds),
                "priority_band": band(
                    col("investigation_priority_score"), priority_cutoffs, LOW
                ),
            }
        )
    )


def decide_by_split(scored_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Min-max scale `anomaly_score` within each `split`, then apply `with_decisions`.

    The input is materialized once, and the scaling bounds are collected in the same pass.
    """
    bound_exprs = {
        f"{split}_{agg_func}": expr(
            f"{agg_func}(IF(split = '{split}', anomaly_score, NULL))"
        )
        for split in (TRAIN, HOLDOUT)
        for agg_func in ("min", "max")
    }
    scored_df, bounds = materialize_measured(scored_df, **bound_exprs)
    scaled_score = when(
        col("split") == TRAIN, _scale_for_split(TRAIN, bounds)
    ).otherwise(_scale_for_split(HOLDOUT, bounds))
    return with_decisions(
        scored_df.withColumn("anomaly_score_norm", scaled_score), thresholds
    )


def count_outcomes(decisions: DataFrame) -> DataFrame:
    """Return six rows, one for each action and each priority band, with its count and share in each split."""
    outcomes = [("recommended_action", name) for name in ACTIONS] + [
        ("priority_band", name) for name in PRIORITY_BANDS
    ]
    counts = decisions.groupBy("split", "recommended_action", "priority_band").count()

    def build_count_sql(split: str, condition: str = "true") -> str:
        return (
            f"coalesce(sum(count) FILTER (WHERE split = '{split}' AND {condition}), 0)"
        )

    def build_summary_sql(measure: str, outcome: str) -> str:
        n_train, n_holdout = (
            build_count_sql(split, f"{measure} = '{outcome}'")
            for split in (TRAIN, HOLDOUT)
        )
        return f"""struct(
            '{measure}' AS measure, '{outcome}' AS outcome, {n_train} AS n_train, {n_holdout} AS n_holdout,
            try_divide({n_train}, {build_count_sql(TRAIN)}) AS train_share,
            try_divide({n_holdout}, {build_count_sql(HOLDOUT)}) AS holdout_share
        )"""

    summaries_sql = ", ".join(build_summary_sql(*outcome) for outcome in outcomes)
    return counts.selectExpr(f"array({summaries_sql}) AS summaries").select(
        inline("summaries")
    )


def _weighted_score(weights: Mapping[str, float]) -> Column:
    return clip(
        expr(" + ".join(f"{weight}D * {name}" for name, weight in weights.items())),
        0.0,
        1.0,
    )


def _scale_for_split(split: str, bounds: Mapping[str, Any]) -> Column:
    return min_max_scale(
        "anomaly_score", bounds[f"{split}_min"], bounds[f"{split}_max"]
    )
