"""Hand-computed report results at the boundaries of each definition, independent of the reference SQL.

The IP addresses and browser fingerprints are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from riskloom.plans import cases, decisions, features, network, profiling
from tests.support import START_TIME, make_payment, write_tables

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _collect_sorted_rows(df, keys: int = 1) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*df.columns[:keys]).collect()]


def _make_case_update(
    case_id: int,
    transaction_id: int,
    at: datetime = START_TIME,
    status: str = "closed",
    **columns,
) -> dict:
    return {
        "case_id": case_id,
        "transaction_id": transaction_id,
        "updated_at": at,
        "case_status": status,
        **columns,
    }


def _make_alert(
    alert_id: int, entity_id: int, at: datetime = START_TIME, **columns
) -> dict:
    return {
        "alert_id": alert_id,
        "entity_type": "transaction",
        "entity_id": entity_id,
        "event_time": at,
        **columns,
    }


@pytest.fixture(scope="module")
def scored_dir(tmp_path_factory) -> str:
    """Write tables where only the logistic score contributes, so each payment's fraud score is a quarter of it."""
    # transaction_id -> (account_id, amount, logit_score)
    payment_specs = {
        1: (10, 3000.0, 1.0),
        2: (11, -20.0, 1.0),
        3: (10, 100.0, 0.4),
        4: (10, 50.0, None),
        5: (12, None, None),
    }
    payment_specs |= {6: (13, 7.0, 0.0), 7: (99, None, 1.0)}
    score_defaults = {
        "scored_at": START_TIME,
        "model_version": "m1",
        "hgb_score": 0.0,
        "anomaly_score": 0.5,
    }
    updates = [
        _make_case_update(1, 1, confirmed_loss=900.0),
        _make_case_update(2, 1, confirmed_loss=0.5),
    ]
    updates += [
        _make_case_update(3, 3, confirmed_loss=70.0),
        _make_case_update(3, 3, START_TIME + TICK, "open"),
    ]
    updates += [_make_case_update(4, 404, confirmed_loss=1.0)]
    payments = [
        make_payment(n, account, amount=amount)
        for n, (account, amount, _) in payment_specs.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        payments=payments * 2 + [make_payment(8, 10)],
        score_log=[
            {"transaction_id": n, "logit_score": score, **score_defaults}
            for n, (*_, score) in payment_specs.items()
        ],
        accounts=[
            {"account_id": n, "customer_id": customer_id}
            for n, customer_id in {10: 1, 11: 1, 12: 2, 13: None}.items()
        ],
        customers=[{"customer_id": 1, "historical_risk_band": "high"}],
        investigations=updates * 2,
    )


def test_customer_rollup_sums_alerts_across_accounts_and_breaks_ties_by_lowest_transaction_id(
    spark, scored_dir
):
    assert _collect_sorted_rows(decisions.customer_risk_rollup(spark, scored_dir)) == [
        pytest.approx((1, "high", 2, 4, 2, 2980.0, 0.2, 0.25, 1)),
        (2, None, 1, 1, 0, 0.0, None, None, None),
    ]


def test_expected_loss_deduplicates_payments_and_uses_latest_state_of_each_case(
    spark, scored_dir
):
    assert _collect_sorted_rows(
        decisions.queue_expected_loss(spark, scored_dir), keys=2
    ) == [
        pytest.approx(("approve", "low", 4, 157.0, 4.0, 2.5, 1, 0.0)),
        pytest.approx(("review", "high", 1, 3000.0, 300.0, 187.5, 2, 900.5)),
        ("review", "low", 2, 0.0, 0.0, 0.0, 0, 0.0),
    ]


def test_alert_converts_once_in_its_event_month_and_reopened_case_is_not_substantiated(
    spark, tmp_path
):
    february = datetime(2025, 2, 1)
    substantiated = {"review_outcome": "substantiated"}
    alerts = [
        _make_alert(1, 1),
        _make_alert(1, 1),
        _make_alert(2, 1, february - TICK),
        _make_alert(3, 2),
        _make_alert(4, 3),
    ]
    alerts += [
        _make_alert(5, 3, february, trigger_source="ml_model"),
        _make_alert(6, 1, entity_type="Transaction"),
    ]
    updates = [
        _make_case_update(1, 1, **substantiated),
        _make_case_update(2, 1, **substantiated),
    ]
    updates += [
        _make_case_update(3, 2, **substantiated),
        _make_case_update(3, 2, february, "open"),
    ]
    assert _collect_sorted_rows(
        cases.alert_case_conversion(
            spark, write_tables(tmp_path, alerts=alerts, investigations=updates)
        )
    ) == [
        (date(2025, 1, 1), None, 4, 3, 2, 0.75, 2 / 3),
        (date(2025, 2, 1), "ml_model", 1, 0, 0, 0.0, None),
    ]


def test_alert_neighbourhood_uses_inclusive_score_threshold_and_expands_one_hop(
    spark, tmp_path
):
    account_devices = {
        1: (1, 50),
        2: (1, 51),
        3: (2, 51),
        4: (2, 52),
        5: (3, 52),
        6: (None, 53),
    }
    payments = [
        make_payment(n, account, device_id=device)
        for n, (account, device) in account_devices.items()
    ]
    payments += [make_payment(7, 2, START_TIME + DAY, device_id=51, label_fraud=1)] * 2
    scores = {1: (1, 0.7), 2: (1, 0.9), 3: (5, 0.6999), 4: (6, 1.0), 5: (404, 1.0)}
    alerts = [
        _make_alert(n, transaction_id, model_score=score)
        for n, (transaction_id, score) in scores.items()
    ] * 2
    assert _collect_sorted_rows(
        network.alert_neighbourhood(
            spark, write_tables(tmp_path, payments=payments, alerts=alerts)
        ),
        2,
    ) == [
        (50, 1, 1, 0, START_TIME, 2, 1),
        (51, 1, 1, 0, START_TIME, 2, 1),
        (51, 2, 2, 1, START_TIME + DAY, 0, 1),
    ]


def test_ring_requires_three_accounts_linked_by_devices_or_successful_login_fingerprints(
    spark, tmp_path
):
    payments = [
        make_payment(1, 1, device_id=5),
        make_payment(2, 2, device_id=5),
        make_payment(3, 3, label_fraud=1),
    ]
    payments += [make_payment(4, 8, device_id=6), make_payment(5, 9, device_id=6)]
    login_attempts = [
        (2, "abc", 1),
        (3, "abc", 1),
        (4, "abc", 0),
        (5, "ABC", 1),
        (6, "5", 1),
        (7, "", 1),
        (8, "", 1),
    ]
    logins = [
        {
            "login_id": n,
            "event_time": START_TIME,
            "account_id": account,
            "browser_fingerprint": fingerprint,
            "success_flag": success_flag,
        }
        for n, (account, fingerprint, success_flag) in enumerate(login_attempts)
    ]
    updates = [
        _make_case_update(1, 1, account_id=1),
        _make_case_update(1, 1, START_TIME + DAY, account_id=3),
        _make_case_update(2, 4, account_id=8),
    ]
    data_dir = write_tables(
        tmp_path, payments=payments, login_events=logins, investigations=updates
    )
    assert _collect_sorted_rows(network.device_sharing_rings(spark, data_dir)) == [
        (account, 1, 3, 1, 1) for account in (1, 2, 3)
    ]


def test_billing_outliers_require_ten_charges_but_peer_group_includes_smaller_billers(
    spark, tmp_path
):
    charges = {
        1: [0.1, 0.5] * 5,
        2: [0.2, 0.4] * 5,
        3: [0.29, 0.3] * 5,
        4: [9.0] * 9 + [0.0, -9.0],
    }
    payments = [
        make_payment(
            100 * payee + n,
            n % 3,
            amount=amount,
            counterparty_account_id=payee,
            merchant_category="retail",
        )
        for payee, amounts in charges.items()
        for n, amount in enumerate(amounts)
    ]
    assert _collect_sorted_rows(
        profiling.counterparty_billing_outliers(
            spark, write_tables(tmp_path, payments=payments * 2)
        )
    ) == [
        pytest.approx((1, "retail", 10, 3, 0.3, 0.3, 0.3 / 1.3, 1)),
        pytest.approx((2, "retail", 10, 3, 0.3, 0.3, 0.3 / 1.3, 1)),
        pytest.approx((3, "retail", 10, 3, 0.295, 0.3, 0.295 / 1.3, 3)),
    ]


def test_label_separation_uses_labelled_training_rows_and_lower_bounds_legitimate_mean(
    spark, tmp_path
):
    payments = [
        make_payment(1, 1, amount=30.0, label_fraud=1, device_risk=0.5),
        make_payment(2, 2, amount=50.0, label_fraud=1),
    ]
    payments += [
        make_payment(3, 3, amount=0.0, label_fraud=0, device_risk=0.0),
        make_payment(4, 4, amount=20.0, label_fraud=0),
    ]
    payments += [
        make_payment(5, 5, amount=999.0),
        make_payment(6, 6, datetime(2025, 10, 1), amount=999.0, label_fraud=0),
    ]
    result_df = profiling.feature_label_separation(
        spark, write_tables(tmp_path, payments=payments)
    )
    feature_stats = {feature: tuple(stats) for feature, *stats in result_df.collect()}
    assert feature_stats["amount"] == pytest.approx((4, 40.0, 10.0, 4.0, 15 / 325**0.5))
    assert feature_stats["device_risk"] == pytest.approx((2, 0.5, 0.0, 50.0, 1.0))
    assert (feature_stats["hour"], feature_stats["channel_risk"]) == (
        (4, 0.0, 0.0, 0.0, None),
        (0, None, None, None, None),
    )


def test_credential_stuffing_wave_uses_inclusive_one_hour_gap_and_one_day_payment_window(
    spark, tmp_path
):
    compromised_at = START_TIME + HOUR
    after_gap = START_TIME + 3 * HOUR + TICK
    login_attempts = [
        (9, START_TIME, 1, 0),
        (8, START_TIME, None, 0),
        (2, compromised_at, 2, 0),
        (3, compromised_at, 1, 1),
        (4, compromised_at, 4, None),
    ]
    login_attempts += [
        (5, compromised_at + HOUR, 3, 0),
        (6, compromised_at + HOUR, 1, 1),
    ]
    login_attempts += [
        (20, after_gap, 5, 0),
        (21, after_gap, 6, 0),
        (22, after_gap, 6, 0),
        (23, after_gap, None, 0),
        (24, after_gap, 7, 1),
    ]
    logins = [
        {
            "login_id": n + 100 * ip_index,
            "event_time": at,
            "account_id": account,
            "success_flag": success_flag,
            "ip_address": ip_address,
        }
        for n, at, account, success_flag in login_attempts * 2
        for ip_index, ip_address in enumerate(["192.0.2.1", "", None])
    ]
    amount_by_time = {
        compromised_at - TICK: 1.0,
        compromised_at: 20.0,
        compromised_at + HOUR: -5.0,
        compromised_at + DAY: 0.25,
        compromised_at + DAY + TICK: 400.0,
    }
    payments = [
        make_payment(n, 1, at, amount=amount)
        for n, (at, amount) in enumerate(amount_by_time.items())
    ]
    payments += [make_payment(9, 2, compromised_at)]
    data_dir = write_tables(tmp_path, login_events=logins, payments=payments * 2)
    assert _collect_sorted_rows(
        features.credential_stuffing_waves(spark, data_dir), keys=2
    ) == [
        (8, 1, "192.0.2.1", 7, 4, 1, compromised_at, 20.25),
        (8, 2, "192.0.2.1", 7, 4, 1, None, 0.0),
        (8, 3, "192.0.2.1", 7, 4, 1, None, 0.0),
        (8, 4, "192.0.2.1", 7, 4, 0, None, 0.0),
    ]


def test_backlog_uses_end_of_day_status_and_reopened_case_keeps_its_age(
    spark, tmp_path
):
    updates = [
        _make_case_update(1, 1, START_TIME + DAY - TICK, "open"),
        _make_case_update(1, 1, START_TIME + 2 * DAY),
    ]
    updates += [
        _make_case_update(1, 1, START_TIME + 4 * DAY, "open", investigator_team="L2"),
        _make_case_update(2, 2, START_TIME + DAY, "open"),
    ]
    updates += [
        _make_case_update(3, 1, START_TIME + DAY, "open"),
        _make_case_update(3, 1, START_TIME + 2 * DAY - TICK),
    ]
    data_dir = write_tables(
        tmp_path,
        investigations=updates * 2,
        payments=[make_payment(1), make_payment(2, amount=-3.0)] * 2,
    )
    assert _collect_sorted_rows(
        cases.case_backlog_history(spark, data_dir), keys=2
    ) == [
        (date(2025, 1, 1), None, "open", 1, 0.0, 0, 10.0),
        (date(2025, 1, 2), None, "open", 2, 0.5, 1, 10.0),
        (date(2025, 1, 3), None, "open", 1, 1.0, 1, 0.0),
        (date(2025, 1, 4), None, "open", 1, 2.0, 2, 0.0),
        (date(2025, 1, 5), None, "open", 1, 3.0, 3, 0.0),
        (date(2025, 1, 5), "L2", "open", 1, 4.0, 4, 10.0),
    ]
    assert cases.case_backlog_history(
        spark, write_tables(tmp_path / "none", investigations=[], payments=[])
    ).isEmpty()
