"""Multi-label toxicity classification with a classifier chain (Read et al., 2009).

Categories are predicted in sequence, each by a logistic regression on hashed terms and the predicted
probabilities of the preceding categories. Training on in-sample predictions would overweight those
probabilities, so each model is trained on out-of-fold predictions, for which the text is held out
from both feature selection and fitting.

The chain scores 128-word windows and takes the maximum per text, so clean text cannot dilute toxic
content. Labels apply to whole texts and do not locate that content, so for training each text is
represented by its highest-scoring window according to the other folds' term counts. Term counting and window
selection run in Spark, and only the selected windows of the bounded sample are collected. Scoring needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, broadcast, col, pmod
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.llm.hashed_terms import Vocabulary
from riskloom.llm.sparse_logistic import SparseMatrix, fit_logistic, sigmoid
from riskloom.llm.term_screening import select_discriminative_terms
from riskloom.llm.text import null_to_empty
from riskloom.operators.sampling import uniform_sample
from riskloom.runtime import (
    materialize,
    materialize_measured,
    scratch_scope,
    ship_library,
)

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting a chain on a uniform sample of at most `max_examples` texts.

    A term is selected if its frequency differs between toxic and clean texts by a factor of at least `min_lift`, in
    either direction, with a G statistic of at least `min_evidence` (10.83 corresponds to p = 0.001). `l2` is the
    regularization strength. If the labels have no categories, `learned_kinds` clusters of toxic texts can serve as pseudo-labels.
    """

    folds: int = 5
    min_lift: float = 3.0
    min_evidence: float = 10.83
    l2: float = 1.0
    learned_kinds: int = 0
    max_examples: int = MAX_EXAMPLES


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression model for one category, with weights for the hashed `terms` and the preceding categories."""

    category: str
    intercept: float
    terms: list[int]
    weights: list[float]
    category_weights: dict[str, float]


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain of per-category classifiers (`links`), in prediction order."""

    links: tuple[CategoryClassifier, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and each category's maximum `CATEGORY_probability` over all windows, for each row of `docs`.

        Every window is scored, regardless of text length. A null or empty text is treated as one window with no terms.
        Rows with null ids and duplicate rows are preserved, empty input produces empty output, and other columns are ignored.
        """
        ship_library(docs.sparkSession)
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        schema = StructType(
            [
                texts.schema["doc_id"],
                *(StructField(name, DoubleType()) for name in self._columns()),
            ]
        )
        return texts.mapInArrow(self._score_batches, schema)

    def to_json(self) -> str:
        """Serialize the chain to a JSON string."""
        return json.dumps([asdict(link) for link in self.links])

    @classmethod
    def from_json(cls, json_str: str) -> ClassifierChain:
        """Deserialize a chain from the output of `to_json`."""
        return cls(tuple(CategoryClassifier(**link) for link in json.loads(json_str)))

    def _columns(self) -> list[str]:
        return [f"{link.category}_probability" for link in self.links]

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(
            np.array(
                sorted({term for link in self.links for term in link.terms}), np.int64
            )
        )
        weights = np.zeros((len(self.links), len(vocabulary.buckets)))
        for link_weights, link in zip(weights, self.links):
            link_weights[np.searchsorted(vocabulary.buckets, link.terms)] = link.weights

        for batch in filter(len, batches):
            windows, text_offsets = _stack_matrices(
                [vocabulary.windows(text.as_py()) for text in batch["text"]]
            )
            predictions = {}
            for link_weights, link in zip(weights, self.links):
                chain_logits = sum(
                    weight * predictions[name]
                    for name, weight in link.category_weights.items()
                )
                predictions[link.category] = sigmoid(
                    windows.times(link_weights) + chain_logits + link.intercept
                )
            max_probabilities = (
                np.maximum.reduceat(probabilities, text_offsets)
                for probabilities in predictions.values()
            )
            yield pa.record_batch(
                [batch["doc_id"], *max_probabilities], ["doc_id", *self._columns()]
            )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 42
) -> DataFrame:
    """Uniformly sample at most `max_examples` distinct rows of `labels` and join them to their document `text`.

    Capping the sample allows a broadcast join, which avoids shuffling the texts. Label rows
    that contain a null or have no matching document are dropped.
    """
    labels, metrics = materialize_measured(
        labels.dropna().distinct(), count=F.count("*")
    )
    sampled_labels = uniform_sample(labels, max_examples, metrics["count"], seed).drop(
        "sample_no"
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> ClassifierChain:
    """Fit a chain on `examples`, which have `text` and a 0/1 column for each of the ordered `categories`.

    Any `learned_kinds` pseudo-labels come first in the chain, named `kind_1`, `kind_2`, etc. They are derived by
    clustering the examples with at least one positive label on the terms that distinguish them from clean texts.

    Texts are deduplicated so that held-out texts cannot leak into training; conflicting labels resolve
    to 1. Examples with a null label are dropped, and ties between windows go to the first one.
    A category with only one class gets a constant model that predicts that class, or 0 if there are
    no examples. An error is raised if a fit does not converge.
    """
    if settings.folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds")
    ship_library(examples.sparkSession)
    with scratch_scope():
        deduplicated = _deduplicate_examples(examples, categories, settings)
        vocabulary, lifts = select_discriminative_terms(
            deduplicated, settings.folds, settings.min_lift, settings.min_evidence
        )
        extract_windows = partial(
            _extract_suspect_windows, vocabulary=vocabulary, lifts=lifts
        )
        window_schema = "digest bigint, fold bigint, labels array<int>, columns array<int>, values array<double>"
        sample = (
            deduplicated.mapInArrow(extract_windows, window_schema)
            .toArrow()
            .sort_by("digest")
        )

    folds = sample["fold"].to_numpy()
    columns, values, label_matrix = (
        sample[name].combine_chunks() for name in ("columns", "values", "labels")
    )
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    windows = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays),
        (len(folds), len(vocabulary.buckets)),
    )
    label_matrix = label_matrix.flatten().to_numpy().reshape(-1, len(categories))
    labels = _cluster_toxic_windows(
        windows, label_matrix.any(axis=1), settings.learned_kinds
    ) | dict(zip(categories, label_matrix.T))

    links, oof_predictions = [], {}
    for category, category_labels in labels.items():
        fit = partial(
            _fit_link,
            category,
            category_labels,
            dict(oof_predictions),
            windows,
            vocabulary,
            settings.l2,
        )
        links.append(fit(lifts[-1] != 0, np.full(len(folds), True))[0])
        if category != categories[-1]:
            predictions = [
                fit(lifts[fold] != 0, folds != fold)[1]
                for fold in range(settings.folds)
            ]
            oof_predictions[category] = np.array(predictions)[
                folds, np.arange(len(folds))
            ]
    return ClassifierChain(tuple(links))


def _stack_matrices(
    matrices: Sequence[SparseMatrix],
) -> tuple[SparseMatrix, np.ndarray]:
    """Stack the matrices vertically and return the result with each matrix's starting row."""
    row_offsets = np.cumsum([0, *(matrix.shape[0] for matrix in matrices)])
    shifted = (
        (matrix.rows + offset, matrix.columns, matrix.values)
        for matrix, offset in zip(matrices, row_offsets)
    )
    return (
        SparseMatrix(
            *map(np.concatenate, zip(*shifted)), (row_offsets[-1], matrices[0].shape[1])
        ),
        row_offsets[:-1],
    )


def _deduplicate_examples(
    examples: DataFrame, categories: Sequence[str], settings: TrainingSettings
) -> DataFrame:
    """Deduplicate by `text` and sample, adding `digest`, `fold`, `labels` and `label` (1 if any category is positive).

    The shuffle carries digests instead of texts. At most `max_examples` are kept, so they can be broadcast.
    """
    labels = F.array(*(col(category).cast("int") for category in categories))
    labelled = examples.dropna(subset=list(categories)).select(
        null_to_empty("text").alias("text"), labels.alias("labels")
    )
    hashed = materialize(
        labelled.selectExpr(
            "*", "xxhash64(text) AS digest", "monotonically_increasing_id() serial"
        )
    )
    merged_labels = F.array(*(F.max(col("labels")[i]) for i in range(len(categories))))
    deduplicated = hashed.groupBy("digest").agg(
        F.min("serial").alias("serial"), merged_labels.alias("labels")
    )
    sampled, metrics = materialize_measured(deduplicated, count=F.count("*"))
    if metrics["count"] > settings.max_examples:
        sampled = materialize(sampled.orderBy("digest").limit(settings.max_examples))
    sampled_examples = hashed.select("serial", "text").join(
        broadcast(sampled), "serial"
    )
    return sampled_examples.withColumns(
        {"fold": pmod("digest", settings.folds), "label": array_max("labels")}
    )


def _extract_suspect_windows(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, lifts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns, values = [], []
        for text, fold in zip(batch["text"], batch["fold"].to_pylist()):
            windows = vocabulary.windows(text.as_py())
            top_window_mask = windows.rows == windows.times(lifts[fold]).argmax()
            columns.append(windows.columns[top_window_mask].tolist())
            values.append(windows.values[top_window_mask].tolist())
        yield (
            batch.select(["digest", "fold", "labels"])
            .append_column("columns", pa.array(columns, pa.list_(pa.int32())))
            .append_column("values", pa.array(values, pa.list_(pa.float64())))
        )


def _cluster_toxic_windows(
    windows: SparseMatrix, is_toxic: np.ndarray, count: int
) -> dict[str, np.ndarray]:
    """Group the non-empty toxic windows into `count` clusters with spherical k-means and return 0/1 labels per cluster.

    Each cluster is initialized from the windows containing the term least well covered by the previous clusters.
    """
    norms = np.sqrt(np.bincount(windows.rows, windows.values**2, len(is_toxic)))
    unit_vectors = windows._replace(
        values=windows.values * is_toxic[windows.rows] / norms[windows.rows]
    )
    cluster_masks, similarities = np.zeros((count, len(is_toxic)), bool), np.zeros(
        (count, len(is_toxic))
    )

    def compute_centroid_similarities(cluster_mask: np.ndarray) -> np.ndarray:
        centroid = unit_vectors.transposed().times(cluster_mask)
        return unit_vectors.times(centroid / (np.linalg.norm(centroid) or 1.0))

    if count and unit_vectors.values.any():
        for cluster_mask, cluster_similarities in zip(cluster_masks, similarities):
            seed_term = (
                unit_vectors.transposed()
                .times((1 - similarities.max(axis=0)) ** 8)
                .argmax()
            )
            cluster_mask[windows.rows[windows.columns == seed_term]] = True
            cluster_similarities[:] = compute_centroid_similarities(cluster_mask)
        prev_cohesion = 0.0
        while (cohesion := similarities.max(axis=0).sum()) > prev_cohesion:
            cluster_masks = (
                similarities.argmax(axis=0) == np.arange(count)[:, None]
            ) & (similarities > 0)
            prev_cohesion = cohesion
            similarities = np.array(
                list(map(compute_centroid_similarities, cluster_masks))
            )
    return {
        f"kind_{cluster_no}": mask.astype(int)
        for cluster_no, mask in enumerate(cluster_masks, start=1)
    }


def _fit_link(
    category: str,
    labels: np.ndarray,
    earlier: Mapping[str, np.ndarray],
    windows: SparseMatrix,
    vocabulary: Vocabulary,
    l2: float,
    is_telling: np.ndarray,
    trained_on: np.ndarray,
) -> tuple[CategoryClassifier, np.ndarray]:
    """Fit one classifier on the examples in the `trained_on` mask and return it with its probabilities for all examples."""
    term_features = windows._replace(
        values=windows.values * is_telling[windows.columns]
    )
    features = reduce(SparseMatrix.with_column, earlier.values(), term_features)
    intercept, weights, probabilities = fit_logistic(features, labels, trained_on, l2)
    term_weights, category_weights = np.split(weights, [len(is_telling)])
    terms_and_weights = (
        vocabulary.buckets[is_telling].tolist(),
        term_weights[is_telling].tolist(),
    )
    return (
        CategoryClassifier(
            category,
            intercept,
            *terms_and_weights,
            dict(zip(earlier, category_weights.tolist())),
        ),
        probabilities,
    )
