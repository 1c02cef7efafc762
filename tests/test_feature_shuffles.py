"""Tests for how many times payments are shuffled when building the feature table."""

from __future__ import annotations

import re
from datetime import timedelta

from riskloom.features.table import build_features
from riskloom.sources.tables import Tables
from tests.support import START_TIME, make_payment, spark_conf, write_tables


def test_unskewed_payments_are_shuffled_once_for_all_windows_and_joins(
    spark, tmp_path, capsys
):
    payments = [
        make_payment(
            n, n % 50, START_TIME + timedelta(minutes=n), merchant_category="retail"
        )
        for n in range(200)
    ]
    features = build_features(
        Tables(spark, write_tables(tmp_path, payments=payments)).raw("payments")
    )
    with spark_conf(spark, {"spark.sql.debug.maxToStringFields": 200}):
        features.explain("formatted")
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("device_risk" in exchange for exchange in exchanges) == 1
    assert dict(features.select("transaction_id", "txn_count_24h").collect()) == {
        n: n // 50 for n in range(200)
    }
