"""Tests for atomic publishing, load validation, release and rollback, resumed training and challenger retraining."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from riskloom.features.table import FEATURE_TABLE_SCHEMA
from riskloom.models.boosting import BoostedTrees
from riskloom.models.isolation import IsolationForest
from riskloom.models.kernels import BLANK_TREE
from riskloom.models.logistic import LogisticModel
from riskloom.models.stack import ANOMALY, BOOSTED, LOGISTIC, load_models, save_models
from riskloom.models.store import ModelStore
from riskloom.plans import streams
from riskloom.settings import DEFAULTS, BoostingSettings, IsolationSettings
from riskloom.sources.files import conform_to_schema
from tests.support import run_reference_sql

# A two-week training window gives a weak champion model, and a small number of trees keeps it fast.
FAST_SETTINGS = replace(
    DEFAULTS,
    holdout_start=date(2025, 1, 15),
    boosting=BoostingSettings(0.3, 3, 8),
    isolation=IsolationSettings(20),
)


def _make_constant_models(marker: float) -> dict:
    """Build three constant models identifiable by `marker`."""
    return {
        LOGISTIC: LogisticModel(["amount"], [0.0], [0.0], marker),
        BOOSTED: BoostedTrees(["amount"], [0.0], [BLANK_TREE], marker),
        ANOMALY: IsolationForest(["amount"], [0.0], [BLANK_TREE], marker),
    }


def _load_model_markers(spark, model_dir) -> set[float]:
    models = load_models(spark, str(model_dir))
    return {
        models[LOGISTIC].intercept,
        models[BOOSTED].prior_log_odds,
        models[ANOMALY].usual_path_length,
    }


def _raise_interrupted(*_, **__):
    raise InterruptedError


@pytest.mark.parametrize(
    "step", ["models.boosting.BoostedTrees.save", "sources.filesystem.publish"]
)
def test_interrupted_save_leaves_previous_version_intact(
    spark, tmp_path, monkeypatch, step
):
    previous_version = save_models(spark, _make_constant_models(1.0), str(tmp_path))
    monkeypatch.setattr(f"riskloom.{step}", _raise_interrupted)
    with pytest.raises(InterruptedError):
        save_models(spark, _make_constant_models(2.0), str(tmp_path))
    assert _load_model_markers(spark, tmp_path) == {1.0}
    assert [
        version.name for version in ModelStore(spark, str(tmp_path)).versions()
    ] == [previous_version.name]


def test_releases_revert_one_at_a_time_and_mixed_version_error_names_the_model(
    spark, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    first, second, third = (
        save_models(spark, _make_constant_models(marker), str(tmp_path))
        for marker in (1.0, 2.0, 3.0)
    )
    assert (
        _load_model_markers(spark, tmp_path),
        _load_model_markers(spark, second.folder),
    ) == ({3.0}, {2.0})

    current_file, stale_file = (
        next(Path(version.folder).glob("boosted/*.parquet"))
        for version in (third, first)
    )
    shutil.copy(stale_file, current_file.with_name("part-from-elsewhere.parquet"))
    with pytest.raises(ValueError, match=r"mixes versions: \['boosted'\]"):
        _load_model_markers(spark, tmp_path)

    assert [store.revert().name, store.revert().name] == [second.name, first.name]
    with pytest.raises(ValueError, match="before the present one"):
        store.revert()
    with pytest.raises(ValueError, match="mixes versions"):
        store.release(third.name)
    assert _load_model_markers(spark, tmp_path) == {1.0}


def _make_feature_row(spark, transaction_id: int):
    values = {
        "transaction_id": str(transaction_id),
        "event_time": "'2025-11-01'",
        "split": "'holdout'",
    }
    return conform_to_schema(spark.range(1).select(), FEATURE_TABLE_SCHEMA, values)


def test_backfill_cannot_resume_with_different_models(spark, tmp_path):
    dirs = {
        name: f"{tmp_path}/{name}"
        for name in ("feature_dir", "model_dir", "output_dir")
    }
    _make_feature_row(spark, 1).write.parquet(dirs["feature_dir"])
    save_models(spark, _make_constant_models(1.0), dirs["model_dir"])
    assert streams.stream_model_scoring(spark, str(tmp_path), **dirs).count() == 1
    save_models(spark, _make_constant_models(2.0), dirs["model_dir"])
    with pytest.raises(ValueError, match="other models"):
        streams.stream_model_scoring(spark, str(tmp_path), **dirs)


def _expected_label_counts(data_dir: str, period_filter: str) -> tuple[int, int]:
    """Count a period's labelled and fraudulent payments after merging case feedback, using the reference SQL."""
    labels_pdf = run_reference_sql(data_dir, "case_feedback_label_merge").to_pandas()
    period_labels = (
        run_reference_sql(data_dir, "account_payments")
        .to_pandas()
        .query(period_filter)
        .merge(labels_pdf)
        .new_label
    )
    return period_labels.count(), period_labels.sum()
