"""Resolve the feature table and models used by a job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.table import FEATURE_TABLE_SCHEMA, Baselines
from riskloom.functions.time import HOLDOUT, TRAIN, in_split
from riskloom.models.stack import (
    ALL_SCORES,
    BASELINES,
    Models,
    get_live_version,
    model_name,
    load_version_models,
    train_version,
)
from riskloom.models.store import ModelStore, Version
from riskloom.operators.reshape import split_train_holdout
from riskloom.plans.features import feature_store_build
from riskloom.runtime import materialize, resolve_output_folder
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources import filesystem
from riskloom.sources.files import read_table
from riskloom.sources.fingerprints import compute_digest
from riskloom.sources.tables import Tables


class Options(TypedDict, total=False):
    """Keyword arguments shared by all jobs that use the feature table; see `Workspace`."""

    output_dir: str | None
    feature_dir: str | None
    model_dir: str | None
    settings: Settings
    fit_missing: bool


class Workspace:
    """Input and output directories for a single job.

    Features are read from `feature_dir`. If it is unset, the job builds only the required splits in
    `output_dir/work`. This keeps them separate from the shared table and lets later runs with the same
    input files and settings reuse them. Reports are written to `output_dir/reports`.

    Models are loaded from the live version in `model_dir`, exposed as `version` after loading. If
    `model_dir` is unset, it defaults to `output_dir/models`. In that case, a missing model triggers
    training and release of a new version if `fit_missing` is set. Otherwise, a missing model is an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        feature_dir: str | None = None,
        model_dir: str | None = None,
        settings: Settings = DEFAULTS,
        fit_missing: bool = True,
    ):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        self.folder = resolve_output_folder(spark, output_dir)
        self.feature_dir = feature_dir
        self.model_dir = model_dir or f"{self.folder}/models"
        self.store = ModelStore(spark, self.model_dir)
        self.version: Version | None = None
        self.settings = settings
        self._may_fit = model_dir is None
        self._fit_missing = fit_missing

    def report(self, name: str) -> str:
        """Return the output path for the report `name`."""
        return f"{self.folder}/reports/{name}"

    def features(
        self,
        splits: Sequence[str] = (TRAIN, HOLDOUT),
        baselines: Baselines | None = None,
    ) -> DataFrame:
        """Return the feature rows for `splits`. Pass the training period's `baselines` if already fitted."""
        if self.feature_dir is None:
            return self._built(splits, baselines)
        features_df = read_table(
            self.spark,
            self.feature_dir,
            FEATURE_TABLE_SCHEMA,
            required=FEATURE_TABLE_SCHEMA,
        )
        return features_df.filter(col("split").isin(*splits))

    def features_and_models(
        self,
        splits: Sequence[str],
        scores: Sequence[str],
        optional: Sequence[str] = (),
        refit: bool = False,
    ) -> tuple[DataFrame, Models]:
        """Return the features for `splits` and the models for `scores`, building features at most once.

        Models for the `optional` scores may be missing. With `refit`, a new version supersedes the
        models in `output_dir`. Models in an explicit `model_dir` are never retrained.
        """
        if not self.must_fit(scores, refit):
            models = self._load(scores, optional)
            return self.features(splits), models
        features_df = self.features(sorted({TRAIN, *splits}))
        train_df, _ = split_train_holdout(features_df)
        self._fit(train_df, [*scores, *optional])
        return features_df.filter(col("split").isin(*splits)), self._load(
            scores, optional
        )

    def models(
        self,
        scores: Sequence[str],
        optional: Sequence[str] = (),
        baselines: Baselines | None = None,
    ) -> Models:
        """Return the models for `scores` and any available `optional` ones, for jobs that need no feature rows.

        Pass the training period's `baselines`, if already fitted, to avoid refitting them.
        """
        if self.must_fit(scores):
            self._fit(self.features([TRAIN], baselines), [*scores, *optional])
        return self._load(scores, optional)

    def must_fit(self, scores: Sequence[str], refit: bool = False) -> bool:
        """Return whether requesting the models for `scores` would train a new version first."""
        return self._may_fit and (
            refit
            or (self._fit_missing and not set(scores) <= set(self._released_scores()))
        )

    def baseline_dir(self) -> str:
        """Return the baselines path of the loaded `version`, falling back to `output_dir/baselines`.

        If the fallback baselines are missing and `fit_missing` is set, fit them on the training period and save them.
        """
        if self.version and BASELINES in self.version.parts:
            return self.version.verified([BASELINES])[0]
        path = f"{self.folder}/baselines"
        if self._fit_missing and Baselines.missing(self.spark, path):
            train_df = self.tables.payments(*Baselines.INPUTS).filter(
                in_split(TRAIN, self.settings.holdout_start)
            )
            Baselines.fit(materialize(train_df)).save(path)
        return path

    def _built(self, splits: Sequence[str], baselines: Baselines | None) -> DataFrame:
        """Load cached features or build them. Overwriting the table deletes its marker, so it is never stale."""
        cache_key = (
            self.tables.file_checksums("payments", "accounts", "customers"),
            self.settings,
            sorted(splits),
        )
        work_dir = f"{self.folder}/work"
        marker_path = f"{work_dir}/features/_BUILT.{compute_digest(repr(cache_key))}"
        if filesystem.exists(self.spark, marker_path):
            schema = filesystem.read_bytes(self.spark, marker_path).decode()
            return self.spark.read.schema(schema).parquet(f"{work_dir}/features")
        features_df = feature_store_build(
            self.spark,
            self.tables.data_dir,
            output_dir=work_dir,
            settings=self.settings,
            splits=splits,
            training_baselines=baselines,
        )
        filesystem.write_bytes_atomic(
            self.spark, marker_path, features_df.schema.toDDL().encode()
        )
        return features_df

    def _released_scores(self) -> list[str]:
        live_version = self.store.live()
        return [
            score
            for score in ALL_SCORES
            if live_version and live_version.has(model_name(score))
        ]

    def _fit(self, train_df: DataFrame, scores: Sequence[str]) -> None:
        """Train and release a version. Each version comes from one run, so all live models are retrained too."""
        scores = sorted({*scores, *self._released_scores()})
        self.store.release(
            train_version(self.store, train_df, self.settings, scores).name
        )

    def _load(self, scores: Sequence[str], optional: Sequence[str]) -> Models:
        self.version = get_live_version(self.spark, self.model_dir, scores)
        return load_version_models(self.version, scores, optional)
