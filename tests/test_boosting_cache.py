"""Tests for caching of training data between boosting passes."""

from __future__ import annotations

from riskloom.models import boosting
from riskloom.settings import BoostingSettings


def test_passes_read_deserialized_cached_blocks(monkeypatch, spark):
    original_advance = boosting._advanced
    storage_levels = []

    def record_storage_level(blocks, trees):
        if blocks.is_cached:
            storage_levels.append(blocks.getStorageLevel())
        return original_advance(blocks, trees)

    monkeypatch.setattr(boosting, "_advanced", record_storage_level)
    df = spark.range(500).selectExpr("id", "id % 10 AS x", "int(id % 10 > 6) AS y")
    boosting.BoostedTrees.fit(
        df, ["x"], "y", "id", BoostingSettings(max_trees=2, max_depth=1), seed=1
    )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ]
