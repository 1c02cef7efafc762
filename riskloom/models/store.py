"""File-based store of model versions, with one version live at a time.

    versions/NAME/ARTIFACT/      a model, or the baselines saved with the models
    versions/NAME/manifest.json  artifact digests and training metadata; written last
    releases/NUMBER.NAME         empty marker files; the highest number identifies the live version

Writing the manifest commits a version, after which it is immutable. A release creates one marker file.
An interrupted job therefore leaves the live version intact, and any release can be rolled back.
Assumes a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from riskloom.sources import filesystem

_MANIFEST = "manifest.json"
_FINISHED = "_FINISHED."


@dataclass(frozen=True)
class Version:
    """A published model version with its artifact digests (`parts`) and metadata (`facts`)."""

    spark: SparkSession
    folder: str
    name: str
    parts: Mapping[str, str]
    facts: Mapping[str, Any]

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> Version:
        """Load a version from the manifest in `folder`."""
        if not filesystem.exists(spark, f"{folder}/{_MANIFEST}"):
            raise FileNotFoundError(
                f"There is no finished version of the models in {folder}"
            )
        return cls(
            spark,
            folder,
            **json.loads(filesystem.read_bytes(spark, f"{folder}/{_MANIFEST}")),
        )

    def has(self, artifact: str) -> bool:
        """Return whether the directory for `artifact` exists, without checking that it belongs to this version."""
        return filesystem.exists(self.spark, f"{self.folder}/{artifact}")

    def verified(self, artifacts: Collection[str]) -> list[str]:
        """Return the directories of `artifacts`. Raises an error listing any that do not match the manifest."""
        if mismatched := [
            artifact
            for artifact in artifacts
            if _compute_digest(self.spark, f"{self.folder}/{artifact}")
            != self.parts.get(artifact)
        ]:
            raise ValueError(
                f"{self.folder} mixes versions: {mismatched} are not what was saved as {self.name}"
            )
        return [f"{self.folder}/{artifact}" for artifact in artifacts]


@dataclass(frozen=True)
class DraftVersion:
    """An unpublished version that tracks completed artifacts so that a restarted run can skip them."""

    spark: SparkSession
    folder: str

    def add(self, artifact: str, write_fn: Callable[[str], object]) -> None:
        """Call `write_fn` with the directory for `artifact`, unless it is already marked complete."""
        if not filesystem.exists(
            self.spark, marker := f"{self.folder}/{_FINISHED}{artifact}"
        ):
            write_fn(f"{self.folder}/{artifact}")
            filesystem.touch(self.spark, marker)

    def publish(self, metadata: Mapping[str, Any]) -> Version:
        """Commit the completed artifacts as a version. It is not live until it is released."""
        markers = filesystem.glob(self.spark, f"{self.folder}/{_FINISHED}*")
        artifacts = [marker.rsplit(_FINISHED, 1)[1] for marker in markers]
        manifest = {
            "name": self.folder.rsplit("/", 1)[1],
            "parts": {
                artifact: _compute_digest(self.spark, f"{self.folder}/{artifact}")
                for artifact in artifacts
            },
            "facts": metadata,
        }
        filesystem.write_bytes_atomic(
            self.spark,
            f"{self.folder}/{_MANIFEST}",
            json.dumps(manifest, indent=2).encode(),
        )
        return Version.at(self.spark, self.folder)


class ModelStore:
    """Manages the versions in `model_dir`. If it points to a single version, that version is treated as live."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self.spark = spark
        self.folder = model_dir.rstrip("/")

    def draft(self, run_id: str) -> DraftVersion:
        """Return the incomplete draft for training run `run_id`, or a new draft if there is none."""
        manifests = filesystem.glob(
            self.spark, f"{self.folder}/versions/{run_id}-*/{_MANIFEST}"
        )
        next_number = (
            max(
                (
                    int(path.rsplit("/", 2)[1].removeprefix(f"{run_id}-"))
                    for path in manifests
                ),
                default=0,
            )
            + 1
        )
        return DraftVersion(
            self.spark, f"{self.folder}/versions/{run_id}-{next_number}"
        )

    def version(self, name: str) -> Version:
        """Load a version by name."""
        return Version.at(self.spark, f"{self.folder}/versions/{name}")

    def versions(self, **metadata: Any) -> list[Version]:
        """Return all published versions matching `metadata`, sorted by name."""
        manifests = filesystem.glob(self.spark, f"{self.folder}/versions/*/{_MANIFEST}")
        all_versions = (self.version(path.rsplit("/", 2)[1]) for path in manifests)
        return [
            version
            for version in all_versions
            if all(version.facts.get(key) == metadata[key] for key in metadata)
        ]

    def releases(self) -> list[str]:
        """Return the release history as version names, oldest first."""
        return [
            path.rsplit(".", 1)[1]
            for path in filesystem.glob(self.spark, f"{self.folder}/releases/[0-9]*")
        ]

    def live(self) -> Version | None:
        """Return the version used for scoring, or None if none has been released."""
        if filesystem.exists(self.spark, f"{self.folder}/{_MANIFEST}"):
            return Version.at(self.spark, self.folder)
        return self.version(history[-1]) if (history := self.releases()) else None

    def release(self, name: str) -> Version:
        """Verify a version's integrity and make it live."""
        version = self.version(name)
        history = self.releases()
        version.verified(version.parts)
        if history[-1:] != [name]:
            filesystem.touch(
                self.spark, f"{self.folder}/releases/{len(history):08d}.{name}"
            )
        return version

    def revert(self) -> Version:
        """Roll back to the version that preceded the live version's first release. Repeat to roll back further."""
        history = self.releases()
        if not history or history[0] == history[-1]:
            raise ValueError(
                f"No version was live in {self.folder} before the present one"
            )
        return self.release(history[history.index(history[-1]) - 1])


def _compute_digest(spark: SparkSession, folder: str) -> str:
    """Hash the contents of a model's files and the file names of any tables in its subdirectories.

    Tables grow with the data, so they are not read. Spark includes a unique write ID in its file names.
    """
    digest = hashlib.sha256()
    for path in filesystem.glob(spark, f"{folder}/*.parquet"):
        digest.update(filesystem.read_bytes(spark, path))
    for path in filesystem.glob(spark, f"{folder}/*/*.parquet"):
        digest.update("/".join(path.rsplit("/", 2)[1:]).encode())
    return digest.hexdigest()
