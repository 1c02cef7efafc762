"""Checkpointing for gradient boosting, so that interrupted training can resume."""

from __future__ import annotations

import io

import numpy as np
from pyspark.sql import SparkSession

from riskloom.models.kernels import Tree
from riskloom.sources import filesystem


class TrainingCheckpoint:
    """Completed `trees` and validation `losses`, restored from the latest checkpoint in `folder`.

    Both start empty if no folder is given or it contains no checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self._spark, self._folder = spark, folder
        self.trees: list[Tree] = []
        self.losses: list[float] = []
        if folder and (files := filesystem.glob(spark, f"{folder}/trees-*.npz")):
            checkpoint = np.load(io.BytesIO(filesystem.read_bytes(spark, files[-1])))
            self.trees = list(map(Tree, *(checkpoint[field] for field in Tree._fields)))
            self.losses = checkpoint["losses"].tolist()

    def save(self) -> None:
        """Write a new checkpoint file atomically."""
        if self._folder:
            buffer = io.BytesIO()
            np.savez_compressed(
                buffer, losses=self.losses, **dict(zip(Tree._fields, zip(*self.trees)))
            )
            filesystem.write_bytes_atomic(
                self._spark,
                f"{self._folder}/trees-{len(self.trees):06d}.npz",
                buffer.getvalue(),
            )
