"""Tests for rules, score fusion and review queues against hand-computed values."""

from __future__ import annotations

import pytest

from riskloom.decisions.capacity import calibrate_thresholds
from riskloom.decisions.fusion import decide_by_split, with_decisions
from riskloom.decisions.rules import with_rules
from riskloom.functions.money import percent_of
from riskloom.settings import RuleSettings, Thresholds


def test_rules_fire_at_or_above_thresholds_and_never_on_nulls(spark):
    df = spark.createDataFrame(
        [
            (2200.0, 1, 6, 3, 1),
            (2199.99, 1, 5, 2, 0),
            (None, None, None, None, None),
            (9000.0, 0, 8, 1, 1),
        ],
        "amount double, is_new_device int, txn_count_1h long, num_linked_accounts int, is_new_geo int",
    )
    assert [
        (row.rule_score, row.reason_codes)
        for row in with_rules(df, RuleSettings()).collect()
    ] == [
        (4, "HIGH_AMOUNT_NEW_DEVICE|RAPID_ACTIVITY|DEVICE_FANOUT|GEO_NOVELTY"),
        (0, "MODEL_ONLY"),
        (0, "MODEL_ONLY"),
        (2, "RAPID_ACTIVITY|GEO_NOVELTY"),
    ]
    custom_settings = RuleSettings(
        high_amount=100, rapid_payments_1h=7, linked_accounts=9, geo_novelty=2
    )
    assert [row.rule_score for row in with_rules(df, custom_settings).collect()] == [
        1,
        1,
        0,
        1,
    ]


def test_fusion_weights_scores_and_assigns_bands(spark):
    df = spark.createDataFrame(
        [
            (0.1, 0.2, 0.1, 0, 50.0),
            (0.5, 0.4, 0.3, 1, 500.0),
            (0.9, 0.8, 0.7, 4, 5000.0),
            (None, 1.0, 1.0, 4, 9000.0),
        ],
        "hgb_score double, logit_score double, anomaly_score_norm double, rule_score int, amount double",
    )
    decisions = with_decisions(
        df, Thresholds(review=0.30, challenge=0.55, high_priority=0.60)
    ).collect()
    assert [row.fraud_score for row in decisions] == pytest.approx(
        [0.11, 0.3975, 0.85, None]
    )
    assert [row.investigation_priority_score for row in decisions] == pytest.approx(
        [0.082, 0.32825, 0.895, None]
    )
    assert [row.recommended_action for row in decisions] == [
        "approve",
        "review",
        "challenge",
        "approve",
    ]
    assert [row.priority_band for row in decisions] == ["low", "medium", "high", "low"]


def test_anomaly_scores_are_normalized_per_split(spark):
    df = spark.createDataFrame(
        [
            (1, "train", 0.2),
            (2, "train", 0.6),
            (3, "train", None),
            (4, "holdout", 0.9),
            (5, "holdout", None),
        ],
        "id int, split string, anomaly_score double",
    ).selectExpr(
        "*", "0D AS hgb_score", "0D AS logit_score", "0 AS rule_score", "0D AS amount"
    )
    decisions = decide_by_split(df, Thresholds()).orderBy("id").collect()
    assert [row.anomaly_score_norm for row in decisions] == [0.0, 1.0, None, 0.0, 0.0]


def test_capacity_thresholds_never_split_tied_scores(spark):
    rows = (
        [("train", 0.9, 0)] * 2
        + [("train", 0.1, 0)] * 8
        + [("holdout", 0.95, 1), ("holdout", 0.5, 1)]
    )
    decisions_df = spark.createDataFrame(
        rows, "split string, fraud_score double, label_fraud int"
    )
    assert sorted(
        map(tuple, calibrate_thresholds(decisions_df, [10, 50]).collect())
    ) == [
        (10, 1, None, 0, 0, 0.0, 0.0),
        (50, 5, 0.9, 2, 1, 1.0, 0.5),
    ]


def test_percent_of_rounds_half_cents_to_even(spark):
    amounts = spark.createDataFrame(
        [(0.02,), (0.06,), (0.10,), (-0.06,), (None,)], "amount double"
    )
    assert [row[0] for row in amounts.select(percent_of("amount", 25)).collect()] == [
        0.0,
        0.02,
        0.02,
        -0.02,
        None,
    ]
