"""Train, save, load and apply the four payment models, keyed by their output score column."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from riskloom.features.table import MODEL_FEATURES, Baselines
from riskloom.models.boosting import BoostedTrees
from riskloom.models.isolation import IsolationForest
from riskloom.models.logistic import LogisticModel
from riskloom.models.store import DraftVersion, ModelStore, Version
from riskloom.runtime import run_concurrently
from riskloom.settings import Settings
from riskloom.sources.fingerprints import checksum, compute_digest

logger = logging.getLogger(__name__)

LOGISTIC, BOOSTED, ANOMALY, TAKEOVER = ALL_SCORES = (
    "logit_score",
    "hgb_score",
    "anomaly_score",
    "ato_score",
)
FRAUD_SCORES = (LOGISTIC, BOOSTED, ANOMALY)

# Name of the version artifact that stores the training period's graph features and medians.
BASELINES = "baselines"

Model = LogisticModel | BoostedTrees | IsolationForest
Models = Mapping[str, Model]

_MODEL_REGISTRY = {
    LOGISTIC: ("logistic", LogisticModel),
    BOOSTED: ("boosted", BoostedTrees),
    ANOMALY: ("isolation_forest", IsolationForest),
    TAKEOVER: ("takeover", LogisticModel),
}


def model_name(score: str) -> str:
    """Return the model name for a score column, as used in reports and version directories."""
    return _MODEL_REGISTRY[score][0]


def fit_models(
    train_df: DataFrame,
    settings: Settings,
    score_cols: Sequence[str] = ALL_SCORES,
    features: Sequence[str] = MODEL_FEATURES,
) -> Models:
    """Fit the models for `score_cols` concurrently without saving them. `train_df` is read several times."""
    fit_fns = _build_fit_functions(train_df, settings, features)
    return dict(
        zip(
            score_cols,
            run_concurrently(
                train_df.sparkSession, *(fit_fns[score] for score in score_cols)
            ),
        )
    )


def train_version(
    store: ModelStore,
    train_df: DataFrame,
    settings: Settings,
    score_cols: Sequence[str] = ALL_SCORES,
    baselines: Baselines | None = None,
    deferred_metadata_fn: Callable[[], Mapping[str, Any]] = dict,
    **metadata: Any,
) -> Version:
    """Fit the models for `score_cols` on feature rows and save them as a new, unreleased version.

    The version records `metadata`, `settings`, and the labelled and fraud row counts (`n_train` and
    `n_train_positive`). An interrupted run restarted with the same data and settings reuses its completed
    models and boosted trees, and produces the same models as an uninterrupted run.

    `deferred_metadata_fn` is called only after the models are saved and does not affect what a rerun reuses.
    """
    input_df = train_df.select(
        "transaction_id", "label_fraud", "label_ato", *MODEL_FEATURES
    )
    data_checksum, *counts = input_df.agg(
        checksum(input_df), count("label_fraud"), count_if(col("label_fraud") == 1)
    ).first()
    metadata |= {
        "settings": settings.as_mapping(),
        **dict(zip(("n_train", "n_train_positive"), counts)),
    }
    draft = store.draft(
        compute_digest(repr((data_checksum, sorted(score_cols), metadata)))
    )
    fit_fns = _build_fit_functions(
        input_df, settings, MODEL_FEATURES, progress_dir=f"{draft.folder}/_progress"
    )
    return _publish_draft(
        draft,
        {score: fit_fns[score] for score in score_cols},
        baselines,
        metadata,
        deferred_metadata_fn,
    )


def save_version(
    store: ModelStore,
    models: Models,
    baselines: Baselines | None = None,
    **metadata: Any,
) -> Version:
    """Save fitted models as a new, unreleased version."""
    model_factories = {score: partial(models.get, score) for score in models}
    return _publish_draft(
        store.draft(uuid.uuid4().hex[:16]), model_factories, baselines, metadata
    )


def save_models(spark: SparkSession, models: Models, model_dir: str) -> Version:
    """Save fitted models as a new version in `model_dir` and release it. Earlier versions are retained."""
    store = ModelStore(spark, model_dir)
    return store.release(save_version(store, models).name)


def get_live_version(
    spark: SparkSession, model_dir: str, required_scores: Sequence[str] = FRAUD_SCORES
) -> Version:
    """Return the live version in `model_dir`, raising if it has no model for one of `required_scores`."""
    version = ModelStore(spark, model_dir).live()
    if missing := [
        name
        for name in map(model_name, required_scores)
        if not (version and version.has(name))
    ]:
        raise FileNotFoundError(
            f"No {' model, no '.join(missing)} model has been released in {model_dir}"
        )
    return version


def load_version_models(
    version: Version,
    required_scores: Sequence[str] = FRAUD_SCORES,
    optional_scores: Sequence[str] = (),
) -> Models:
    """Load a version's models for `required_scores` and for any available `optional_scores`.

    Raises an error listing any models that were not saved with this version or have since been modified.
    """
    if missing := [
        score for score in optional_scores if not version.has(model_name(score))
    ]:
        logger.info("Version %s has no model for %s", version.name, ", ".join(missing))
    score_cols = [
        score for score in (*required_scores, *optional_scores) if score not in missing
    ]
    folders = version.verified([model_name(score) for score in score_cols])
    load_fns = (
        partial(_MODEL_REGISTRY[score][1].load, version.spark, folder)
        for score, folder in zip(score_cols, folders)
    )
    return dict(zip(score_cols, run_concurrently(version.spark, *load_fns)))


def load_version_baselines(version: Version) -> Baselines:
    """Load the baselines saved with a version."""
    return Baselines.load(version.spark, *version.verified([BASELINES]))


def load_models(
    spark: SparkSession,
    model_dir: str,
    required_scores: Sequence[str] = FRAUD_SCORES,
    optional_scores: Sequence[str] = (),
) -> Models:
    """Load the models of the live version in `model_dir`. See `load_version_models`."""
    return load_version_models(
        get_live_version(spark, model_dir, required_scores),
        required_scores,
        optional_scores,
    )


def with_scores(df: DataFrame, models: Models) -> DataFrame:
    """Add each model's score column to a batch or streaming DataFrame. Rows are scored independently."""
    missing = sorted(
        {feature for model in models.values() for feature in model.features}
        - set(df.columns)
    )
    if missing:
        raise ValueError(f"The rows to be scored lack the features {missing}")
    return df.withColumns({score: model.score() for score, model in models.items()})


def _build_fit_functions(
    train_df: DataFrame,
    settings: Settings,
    features: Sequence[str],
    progress_dir: str | None = None,
) -> dict[str, Callable[[], Model]]:
    common_args = (train_df, features)
    id_col = "transaction_id"
    seed = settings.seed
    return {
        LOGISTIC: partial(
            LogisticModel.fit, *common_args, "label_fraud", settings.logistic
        ),
        BOOSTED: partial(
            BoostedTrees.fit,
            *common_args,
            "label_fraud",
            id_col,
            settings.boosting,
            seed,
            progress_dir,
        ),
        ANOMALY: partial(
            IsolationForest.fit, *common_args, id_col, settings.isolation, seed
        ),
        TAKEOVER: partial(
            LogisticModel.fit, *common_args, "label_ato", settings.logistic
        ),
    }


def _publish_draft(
    draft: DraftVersion,
    model_factories: Mapping[str, Callable[[], Model]],
    baselines: Baselines | None,
    metadata: Mapping[str, Any],
    deferred_metadata_fn: Callable[[], Mapping[str, Any]] = dict,
) -> Version:
    def save_model(score: str, folder: str) -> None:
        model_factories[score]().save(draft.spark, folder)

    writers = {
        model_name(score): partial(save_model, score) for score in model_factories
    }
    if baselines:
        writers[BASELINES] = baselines.save
    run_concurrently(
        draft.spark, *(partial(draft.add, *entry) for entry in writers.items())
    )
    return draft.publish({**metadata, **deferred_metadata_fn()})
