"""Tests for settings files and the command-line interface."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest

from riskloom.cli import main
from riskloom.settings import DEFAULTS, Settings
from tests.support import make_payment, write_tables


def test_example_settings_match_defaults():
    assert (
        Settings.from_file(str(Path(__file__).parents[1] / "settings.example.toml"))
        == DEFAULTS
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "s.json").write_text(
        '{"holdout_start": "2025-07-01", "thresholds": {"review": 0.3}}'
    )
    settings = Settings.from_file(f"{tmp_path}/s.json")
    assert settings.holdout_start == date(2025, 7, 1)
    assert (settings.thresholds.review, settings.thresholds.challenge) == (0.3, 0.45)


def test_unknown_setting_raises_error(tmp_path):
    (tmp_path / "s.toml").write_text("[rules]\nhigh_amuont = 1\n")
    with pytest.raises(ValueError, match="high_amuont"):
        Settings.from_file(f"{tmp_path}/s.toml")


def test_job_uses_settings_file(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", payments=[make_payment(1, amount=50.0, device_seen_before=0)]
    )
    (tmp_path / "s.toml").write_text("[rules]\nhigh_amount = 50\n")
    main(
        [
            "rule_engine_reason_codes",
            data_dir,
            "--settings",
            f"{tmp_path}/s.toml",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").first().reason_codes
        == "HIGH_AMOUNT_NEW_DEVICE"
    )


def test_table_option_overrides_table_path(spark, tmp_path):
    payments_path = f"{write_tables(tmp_path / 'elsewhere', payments=[make_payment(7)])}/payments.parquet"
    main(
        [
            "velocity_features",
            str(tmp_path),
            "--table",
            "payments",
            payments_path,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").first().transaction_id == 7
