"""Hand-computed test cases at the exact boundaries of each definition, independent of the reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from riskloom.decisions.rules import backtest_thresholds
from riskloom.decisions.scorecards import Scorecard, apply_calibrated_scorecards
from riskloom.graph.neighbours import compute_hop_distances
from riskloom.plans import features, monitoring
from riskloom.sources.quality import audit_foreign_keys
from riskloom.sources.tables import Tables
from tests.support import START_TIME, make_payment, write_tables

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _collect_sorted_rows(df, keys: int = 1) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*df.columns[:keys]).collect()]


def test_account_activates_after_exactly_90_idle_days_or_on_first_payment_if_dormant(
    spark, tmp_path
):
    activated_at = START_TIME + 90 * DAY
    payments = [
        make_payment(1),
        make_payment(3, at=activated_at),
        make_payment(2, at=activated_at, amount=None, device_seen_before=0),
    ]
    payments += [
        make_payment(4, at=activated_at + DAY - TICK, amount=0.1),
        make_payment(5, at=activated_at + DAY),
    ]
    payments += [
        make_payment(6, 2),
        make_payment(7, 2, activated_at - TICK),
        make_payment(8, 3),
    ]
    data_dir = write_tables(
        tmp_path, payments=payments, accounts=[{"account_id": 3, "dormant_flag": 1}]
    )
    assert _collect_sorted_rows(
        features.dormant_account_activation(spark, data_dir)
    ) == [
        (2, 1, activated_at, 90, 3, 10.1, 1),
        (8, 3, START_TIME, None, 1, 10.0, 0),
    ]


def test_payments_with_same_timestamp_are_all_first_uses_and_share_account_count(
    spark, tmp_path
):
    payments = [
        make_payment(1, device_id=5, geo_hash="a"),
        make_payment(2, device_id=5),
        make_payment(3, 2, device_id=5),
    ]
    payments += [
        make_payment(4, 1, START_TIME + TICK, device_id=5, geo_hash="A"),
        make_payment(5, 3, START_TIME + DAY, device_id=5),
    ]
    payments += [make_payment(6, counterparty_account_id=9)]
    assert _collect_sorted_rows(
        features.novelty_from_history(spark, write_tables(tmp_path, payments=payments))
    ) == [
        (1, 1, 1, None, 2),
        (2, 1, None, None, 2),
        (3, 1, None, None, 2),
        (4, 0, 1, None, 2),
        (5, 1, None, None, 3),
        (6, None, None, 1, None),
    ]


def test_failed_login_counts_for_exactly_one_day_and_successful_login_from_its_timestamp(
    spark, tmp_path
):
    def make_login(login_id, at, success_flag, **columns):
        return {
            "login_id": login_id,
            "account_id": 1,
            "event_time": at,
            "success_flag": success_flag,
            **columns,
        }

    logins = [make_login(1, START_TIME, 0), make_login(2, START_TIME + DAY, 1)]
    logins += [make_login(3, START_TIME + DAY, 1, device_id=5, password_reset_recent=1)]
    payments = [
        make_payment(1),
        make_payment(2, at=START_TIME + DAY, device_id=5),
        make_payment(3, at=START_TIME + DAY + TICK, device_id=6),
    ]
    data_dir = write_tables(tmp_path, payments=payments, login_events=logins)
    assert _collect_sorted_rows(
        features.login_context_for_payments(spark, data_dir)
    ) == [
        (1, 0, None, None, None, None),
        (2, 1, 3, 0, 1, True),
        (3, 0, 3, 0, 1, False),
    ]


def test_hop_distances_stop_at_max_hops_and_break_ties_by_lowest_source_id(spark):
    chain = [9, 5, 3, 6, 7, 8]
    edges = [
        (account, index + offset)
        for index, account in enumerate(chain)
        for offset in (0, 1)
    ]
    sources_df = spark.createDataFrame([(9,), (3,), (100,)], "account_id long")
    distances_df = compute_hop_distances(
        sources_df,
        spark.createDataFrame(edges, "account_id long, device_id long"),
        max_hops=2,
    )
    assert _collect_sorted_rows(distances_df) == [
        (3, 3, 0),
        (5, 3, 1),
        (6, 3, 1),
        (7, 3, 2),
        (9, 9, 0),
        (100, 100, 0),
    ]


def test_scores_are_scaled_to_base_rate_then_capped(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "id int, hit int")
    caps = {"free": 1.0, "capped": 0.08}
    scorecards = {
        name: Scorecard({"hit = 1": math.log(3)}, 0.0, 0.07, cap)
        for name, cap in caps.items()
    }
    expected = [(1, 0.09, 0.08), (2, 0.06, 0.06), (3, 0.06, 0.06)]
    assert _collect_sorted_rows(
        apply_calibrated_scorecards(df, ["id"], scorecards)
    ) == list(map(pytest.approx, expected))


def test_backtest_threshold_is_inclusive_and_precision_uses_only_labelled_hits(spark):
    df = spark.createDataFrame(
        [(1, 1), (2, 0), (3, 1), (3, None), (None, 1)],
        "txn_count_1h long, label_fraud int",
    )
    assert _collect_sorted_rows(
        backtest_thresholds(df, {"RAPID_ACTIVITY": [2, 3, 4]}).drop("rule_code")
    ) == [
        (2, 3, 2, 1, 1 / 2, 1 / 3),
        (3, 2, 1, 1, 1.0, 1 / 3),
        (4, 0, 0, 0, 0.0, 0.0),
    ]


def test_foreign_key_audit_counts_distinct_rows_and_duplicates_separately(
    spark, tmp_path
):
    payments = [
        make_payment(1, 1),
        make_payment(2, None),
        *[make_payment(3, 8)] * 3,
        make_payment(4, 8),
        make_payment(5, 9),
    ]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, payments=payments, accounts=[{"account_id": 1}], login_events=[]
        ),
    )
    foreign_keys = dict.fromkeys(
        ["payments.account_id", "login_events.account_id"], "accounts.account_id"
    )
    assert _collect_sorted_rows(audit_foreign_keys(tables, foreign_keys)) == [
        ("login_events.account_id", 0, 0, 0, 0, 0),
        ("payments.account_id", 5, 2, 1, 3, 2),
    ]


def test_case_outcome_counts_from_close_time_exclusive_to_reopen_time_inclusive(
    spark, tmp_path
):
    def make_update(case_id, day_offset, status, outcome=None):
        state = {"case_status": status, "review_outcome": outcome}
        return {
            "case_id": case_id,
            "transaction_id": 0,
            "updated_at": START_TIME + day_offset * DAY,
            **state,
        }

    updates = [make_update(1, 1, "closed", "substantiated"), make_update(1, 2, "open")]
    updates += [make_update(1, 3, "closed", "not_substantiated")]
    updates += [
        make_update(2, 3, "closed", "substantiated"),
        make_update(3, 0, "closed", "monitor"),
    ]
    offsets = [DAY, DAY + TICK, 2 * DAY, 2 * DAY + TICK, 4 * DAY]
    payments = [make_payment(0, None, device_id=5)]
    payments += [
        make_payment(n, at=START_TIME + offset, device_id=5)
        for n, offset in enumerate(offsets, 1)
    ]
    data_dir = write_tables(tmp_path, payments=payments, investigations=updates)
    result_df = features.prior_case_outcome_features(spark, data_dir)
    expected_device_stats = [(0, None), (1, 1.0), (1, 1.0), (0, None), (2, 0.5)]
    assert _collect_sorted_rows(result_df) == [
        (n, 0, None, *stats, 0, None)
        for n, stats in enumerate(expected_device_stats, 1)
    ]


def test_behaviour_shift_compares_month_with_all_prior_months_and_segment(
    spark, tmp_path
):
    march = datetime(2025, 3, 31, 23)
    payments = [
        make_payment(1, merchant_category="a", amount=9.0),
        make_payment(2, amount=-5.0),
        make_payment(5, 2, amount=29.0),
    ]
    payments += [
        make_payment(3, at=march, merchant_category="a", geo_hash="x", amount=30.0),
        make_payment(6, 3),
    ]
    accounts = [{"account_id": account, "customer_id": 1} for account in (1, 2)]
    customers = [{"customer_id": 1, "customer_segment": "mass"}]
    data_dir = write_tables(
        tmp_path, payments=payments, accounts=accounts, customers=customers
    )
    assert _collect_sorted_rows(
        features.account_behaviour_shift(spark, data_dir), keys=2
    ) == [
        (1, date(2025, 1, 1), 2, 9.0, None, None, None, None, 9 / 20),
        (1, date(2025, 3, 1), 1, 30.0, 3.0, 0.5, 0.0, 1.0, 30 / 31),
        (2, date(2025, 1, 1), 1, 29.0, None, None, None, None, 29 / 20),
        (3, date(2025, 1, 1), 1, 10.0, None, None, None, None, None),
    ]


def test_card_testing_episode_continues_across_gap_of_exactly_one_hour(spark, tmp_path):
    end = START_TIME + 5 * HOUR
    payments = [
        make_payment(
            n, at=START_TIME + n * HOUR, amount=9.99, counterparty_account_id=n % 2
        )
        for n in range(6)
    ]
    payments += [
        make_payment(10 + n, at=end + HOUR + TICK, amount=0.01, label_fraud=1)
        for n in range(5)
    ]
    payments += [
        make_payment(20 + n, at=at)
        for n, at in enumerate(
            [START_TIME - TICK, START_TIME, end + HOUR, end + HOUR + TICK]
        )
    ]
    payments += [make_payment(30, amount=0.0), make_payment(31, amount=None)]
    result_df = features.card_testing_episodes(
        spark, write_tables(tmp_path, payments=payments)
    )
    assert _collect_sorted_rows(result_df) == [
        (0, 1, START_TIME, end, 6, 0, 2, 2, 20.0)
    ]


def test_ab_evaluation_compares_auc_using_delong_standard_error(spark, tmp_path):
    arms = {
        "m1": ([0.3, 0.1], [0.3, 0.9]),
        "m2": ([0.9, 0.8], [0.1, 0.2]),
        "m3": ([0.9], [0.1, 0.2]),
    }
    rows = [
        (arm, 1 - class_index, score)
        for arm in arms
        for class_index in (0, 1)
        for score in arms[arm][class_index]
    ]
    payments = [
        make_payment(n, at=datetime(2025, 7, 1), label_fraud=label)
        for n, (_, label, _) in enumerate(rows)
    ]
    scores = [
        {"transaction_id": n, "model_version": arm, "hgb_score": score}
        for n, (arm, _, score) in enumerate(rows)
    ]
    result_df = monitoring.model_ab_evaluation(
        spark, write_tables(tmp_path, payments=payments, score_log=scores)
    )
    standard_error = math.sqrt(1 / 32)
    assert _collect_sorted_rows(result_df.drop("score_name")) == [
        pytest.approx(("m1", 4, 2, 0.125, standard_error, None, "champion")),
        pytest.approx(("m2", 4, 2, 1.0, 0.0, 0.875 / standard_error, "better")),
        ("m3", 3, 1, None, None, None, "undecided"),
    ]
