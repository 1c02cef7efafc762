"""Tests for retraining when no model version is live yet."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest
from riskloom.models.boosting import BoostedTrees
from riskloom.runtime import materialize, materialize_counted
from riskloom.settings import DEFAULTS, BoostingSettings, IsolationSettings
from tests.support import START_TIME, make_payment, write_tables

FAST_SETTINGS = replace(
    DEFAULTS, boosting=BoostingSettings(0.3, 2, 2), isolation=IsolationSettings(4)
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    payments = [
        make_payment(
            n,
            n % 9,
            START_TIME + timedelta(days=n),
            amount=10.0 + n % 5,
            label_fraud=n % 5 // 4,
            label_ato=n % 7 // 6,
        )
        for n in range(365)
    ]
    return write_tables(tmp_path / "data", payments=payments, investigations=[])


def test_materialize_counted_reuses_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(5))
    assert materialize_counted(materialized_df) == (materialized_df, 5)
    assert materialize_counted(materialized_df.filter("id > 1"))[1] == 3
