"""The four fraud rules and their reason codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    count,
    expr,
    lit,
    map_from_arrays,
    split,
    transform,
)

from riskloom.features.profile import with_novelty_flags
from riskloom.features.velocity import with_velocity
from riskloom.functions.numeric import band, count_where, flag, ratio_or_zero
from riskloom.settings import RuleSettings

RULE_INPUTS = ("amount", "device_seen_before", "geo_seen_before", "num_linked_accounts")

# Reason codes in output order, and the fallback code used when no rule fires.
REASON_CODES = (
    "HIGH_AMOUNT_NEW_DEVICE",
    "RAPID_ACTIVITY",
    "DEVICE_FANOUT",
    "GEO_NOVELTY",
)
NO_RULE_CODE = "MODEL_ONLY"

# Human-readable description of each code, shown to investigators.
REASON_TEXTS = {
    "HIGH_AMOUNT_NEW_DEVICE": "large amount from a device not seen before",
    "RAPID_ACTIVITY": "many payments within an hour",
    "DEVICE_FANOUT": "device shared by several accounts",
    "GEO_NOVELTY": "place not seen before",
    NO_RULE_CODE: "flagged by the models alone",
}

RULE_FLAGS = tuple(f"rule_{code.lower()}" for code in REASON_CODES)

# A rule fires when its metric is at or above its threshold.
_RULE_METRIC_EXPRS = {
    "HIGH_AMOUNT_NEW_DEVICE": "IF(is_new_device = 1, amount, NULL)",
    "RAPID_ACTIVITY": "txn_count_1h",
    "DEVICE_FANOUT": "num_linked_accounts",
    "GEO_NOVELTY": "is_new_geo",
}


def with_rule_features(payments: DataFrame) -> DataFrame:
    """Add only the features the rules require. `payments` must be deduplicated and contain `RULE_INPUTS`."""
    return with_novelty_flags(with_velocity(payments, ["txn_count_1h"]))


def with_rules(features: DataFrame, settings: RuleSettings) -> DataFrame:
    """Add `RULE_FLAGS`, their sum `rule_score`, and pipe-delimited `reason_codes`."""
    thresholds = (
        settings.high_amount,
        settings.rapid_payments_1h,
        settings.linked_accounts,
        settings.geo_novelty,
    )
    flags = {
        column: flag(f"{_RULE_METRIC_EXPRS[code]} >= {threshold}")
        for column, code, threshold in zip(RULE_FLAGS, REASON_CODES, thresholds)
    }
    codes_sql = ", ".join(
        f"IF({column} = 1, '{code}', NULL)"
        for column, code in zip(RULE_FLAGS, REASON_CODES)
    )
    return (
        features.withColumns(flags)
        .withColumn("rule_score", expr(" + ".join(RULE_FLAGS)))
        .withColumn(
            "reason_codes",
            expr(f"IF(rule_score = 0, '{NO_RULE_CODE}', concat_ws('|', {codes_sql}))"),
        )
    )


def describe_reason_codes() -> Column:
    """Convert `reason_codes` to human-readable text."""
    text_map = map_from_arrays(
        lit(list(REASON_TEXTS)), lit(list(REASON_TEXTS.values()))
    )
    return array_join(
        transform(split("reason_codes", r"\|"), lambda code: text_map[code]), "; "
    )


def backtest_thresholds(
    features: DataFrame, candidates: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute hits, precision and recall for each rule at each of its candidate thresholds.

    Payments are pre-aggregated by the highest threshold they meet for each rule, so every
    threshold is evaluated against only a few hundred rows.
    """

    def bucket_by_threshold(code: str) -> Column:
        cutoffs = [
            (threshold, threshold)
            for threshold in sorted(candidates[code], reverse=True)
        ]
        return band(expr(_RULE_METRIC_EXPRS[code]), cutoffs, otherwise=None).alias(code)

    bucket_counts = features.groupBy(*map(bucket_by_threshold, candidates)).agg(
        count("*").alias("n"),
        count("label_fraud").alias("labelled"),
        count_where("label_fraud = 1").alias("fraud"),
    )
    stack_rows = [
        f"'{code}', {t}, {code} >= {t}"
        for code, thresholds in candidates.items()
        for t in thresholds
    ]
    zero_counts = features.sparkSession.range(1).selectExpr(
        "0L AS n", "0L AS labelled", "0L AS fraud"
    )
    return (
        bucket_counts.unionByName(zero_counts, allowMissingColumns=True)
        .selectExpr(
            "n",
            "labelled",
            "fraud",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (rule_code, threshold, hit)",
        )
        .groupBy("rule_code", "threshold")
        .agg(
            expr("sum(IF(hit, n, 0)) AS n_hits"),
            expr("sum(IF(hit, labelled, 0)) AS n_labelled_hits"),
            expr("sum(IF(hit, fraud, 0)) AS n_fraud_hits"),
            expr("sum(fraud) AS n_fraud"),
        )
        .withColumn("precision", ratio_or_zero("n_fraud_hits", "n_labelled_hits"))
        .withColumn("recall", ratio_or_zero("n_fraud_hits", "n_fraud"))
        .drop("n_fraud")
    )
