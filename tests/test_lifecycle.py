"""Tests for the model lifecycle on the sample tables and the downstream jobs that read its outputs."""

from __future__ import annotations

import json
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import streams
from riskloom.plans.stages import run_stages
from tests.support import pairwise_auc, get_sample_data_dir, run_reference_sql


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def features(data_dir) -> pd.DataFrame:
    return run_reference_sql(data_dir, "feature_store_build").to_pandas()


def _read_json_lines(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("*.json")
        for line in file.read_text().splitlines()
    ]


def _auc(pdf: pd.DataFrame, score_col: str, label_col: str = "label_fraud") -> float:
    labelled_pdf = pdf.dropna(subset=label_col)
    return pairwise_auc(labelled_pdf[score_col], labelled_pdf[label_col])


def test_rerunning_stage_invalidates_downstream_stages(spark, tmp_path):
    def run(*stage_names):
        executed = []
        run_stages(
            spark,
            str(tmp_path),
            "inputs",
            {name: partial(executed.append, name) for name in stage_names},
        )
        return executed

    assert (run("a", "b", "c"), run("a", "b", "c")) == (["a", "b", "c"], [])
    next(tmp_path.glob("b.*")).unlink()
    assert (run("a", "b"), run("a", "b", "c")) == (["b"], ["c"])
