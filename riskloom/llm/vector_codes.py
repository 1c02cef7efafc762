"""Compress embeddings to one byte per subvector with product quantisation (Jegou, Douze and Schmid, 2011).

Each vector is split into subvectors, and each subspace has a codebook trained on all rows with
Lloyd's algorithm (k-means). Distances from every subvector to a few fixed pivots are computed once
and materialized. Each iteration then needs only the distances from those pivots to the new centroids
to bound all subvector-to-centroid distances; see `pivots`.

The vectors are never shuffled. Each iteration is a single scan in which every task computes partial
sums. All arithmetic that affects the result uses integers, so it is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, asc_nulls_last, broadcast, count
from pyspark.sql.types import StructType

from riskloom.llm.pivots import (
    NearestEntries,
    choose_pivots,
    nearest_entries,
    pivot_distances,
)
from riskloom.llm.vectors import to_integer_vectors, to_padded_matrix
from riskloom.runtime import materialize, materialize_measured, release, ship_library

# A label is broadcast if it covers more than 1/N of the rows, so fewer than N labels can qualify.
_MAX_BROADCAST_LABELS = 10_000


@dataclass(frozen=True)
class QuantisationSettings:
    """Product quantisation parameters.

    Components are multiplied by `scale` and floored. The number of `pivots` only affects performance.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    pivots: int = 6

    def __post_init__(self):
        if (
            min(self.parts, self.entries, self.scale, self.pivots) < 1
            or self.entries > 256
        ):
            raise ValueError(
                "Parts, entries, scale and pivots must be positive, and entries at most 256"
            )


class CompressedVectors(NamedTuple):
    """The `codes` for all rows, and the `codebooks` with shape (subspace, centroid, component)."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(
    df: DataFrame, settings: QuantisationSettings = QuantisationSettings()
) -> CompressedVectors:
    """Train codebooks on all rows of `df` (`vec_id`, `embedding`, `label`) and encode every row.

    The codes contain `vec_id`, `label`, `code` (one byte per subvector), `error` (squared reconstruction
    error of the scaled vector) and `evaluations` (the number of exact distances computed to encode it).

    Codebooks are initialised from the `settings.entries` rows with the smallest ids, or from all rows if
    there are fewer. Each iteration moves a centroid to the floored mean of its assigned subvectors;
    centroids of empty clusters are unchanged. Distance ties go to the lowest centroid index.

    Rows whose embedding is null or has a null or non-finite component are dropped. Vectors are zero-padded
    to the maximum length, rounded up to a multiple of `settings.parts`. Null ids sort last, and ties on id
    are broken by vector. Null labels and duplicate rows are preserved, empty input produces no rows and
    empty codebooks, and other columns are ignored.
    """
    ship_library(df.sparkSession)
    vectors = to_integer_vectors(df, settings.scale, "label")
    vectors.require_room(4)
    width = max(-(-vectors.length // settings.parts), 1)
    seed_rows = (
        vectors.rows.orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(settings.entries)
        .toArrow()
    )
    codebooks = _split_subvectors(
        seed_rows["vector"].combine_chunks(), settings.parts, width
    )
    pivot_candidates = (
        codebooks if len(seed_rows) else np.zeros((settings.parts, 1, width), np.int64)
    )
    pivots = np.array(
        [choose_pivots(centroids, settings.pivots) for centroids in pivot_candidates]
    )

    vectors_df = materialize(_with_pivot_distances(vectors.rows, pivots))
    release(vectors.rows)
    for _ in range(settings.rounds):
        previous_codebooks = codebooks
        codebooks = _update_codebooks(vectors_df, codebooks, pivots)
        if np.array_equal(previous_codebooks, codebooks):
            break
    return CompressedVectors(
        _encode_with_codebooks(vectors_df, codebooks, pivots), codebooks
    )


def encode_vectors(
    df: DataFrame,
    codebooks: np.ndarray,
    settings: QuantisationSettings = QuantisationSettings(),
) -> DataFrame:
    """Encode new rows with non-empty `codebooks` from `compress_vectors`, using the same input handling."""
    ship_library(df.sparkSession)
    vectors = to_integer_vectors(df, settings.scale, "label")
    codebook_dim = codebooks[:, 0].size
    if vectors.length > codebook_dim:
        raise ValueError(
            f"The codebooks are for {codebook_dim} components, not {vectors.length}"
        )
    vectors._replace(
        length=codebook_dim, largest=max(vectors.largest, int(np.abs(codebooks).max()))
    ).require_room(4)
    pivots = np.array(
        [choose_pivots(centroids, settings.pivots) for centroids in codebooks]
    )
    return _encode_with_codebooks(
        _with_pivot_distances(vectors.rows, pivots), codebooks, pivots
    )


def decode_vectors(
    codes: DataFrame,
    codebooks: np.ndarray,
    settings: QuantisationSettings = QuantisationSettings(),
) -> DataFrame:
    """Add the `embedding` reconstructed from each `code`. A half-step offset corrects the flooring bias."""
    centroids = ((codebooks + 0.5) / settings.scale).astype(np.float32)

    def decode(code: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(b"".join(code.to_pylist()), np.uint8).reshape(
            len(code), len(centroids)
        )
        return _to_list_array(centroids[np.arange(len(centroids)), centroid_ids])

    ship_library(codes.sparkSession)
    return codes.withColumn("embedding", arrow_udf(decode, "array<float>")("code"))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add `label_error`, the total `error` per `label`. Null labels form a single group.

    Totals for frequent labels are broadcast, so a hot label's rows are never shuffled to one partition.
    """
    keyed_df, metrics = materialize_measured(
        codes.withColumn("_label", array("label")), n=count("*")
    )
    is_frequent = (count("*") * _MAX_BROADCAST_LABELS > metrics["n"]).alias("_frequent")
    label_totals = materialize(
        keyed_df.groupBy("_label").agg(F.sum("error").alias("label_error"), is_frequent)
    )
    frequent_totals = broadcast(label_totals.filter("_frequent"))
    infrequent_df = keyed_df.join(frequent_totals, "_label", "left_anti").join(
        label_totals, "_label"
    )
    return (
        keyed_df.join(frequent_totals, "_label")
        .unionByName(infrequent_df)
        .select(*codes.columns, "label_error")
    )


def _split_subvectors(
    vectors: pa.ListArray, n_subspaces: int, width: int
) -> np.ndarray:
    """Split vectors into a zero-padded array with shape (subspace, row, component)."""
    return np.ascontiguousarray(
        to_padded_matrix(vectors, n_subspaces * width)
        .reshape(-1, n_subspaces, width)
        .swapaxes(0, 1)
    )


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * np.prod(values.shape[1:]), values.ravel()
    )


def _with_pivot_distances(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vector: pa.Array) -> pa.Array:
        subvectors = _split_subvectors(vector, len(pivots), pivots.shape[2])
        return _to_list_array(
            np.stack(list(map(pivot_distances, subvectors, pivots)), axis=1)
        )

    return vectors_df.withColumn(
        "to_pivots", arrow_udf(compute_distances, "array<float>")("vector")
    )


def _assign_nearest_entries(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestEntries]]:
    """Yield each batch with its subvectors and their nearest centroids, both indexed by (subspace, row)."""
    centroid_pivot_dists = list(map(pivot_distances, codebooks, pivots))
    for batch in batches:
        subvectors = _split_subvectors(batch["vector"], len(pivots), pivots.shape[2])
        subvector_pivot_dists = (
            batch["to_pivots"]
            .flatten()
            .to_numpy()
            .reshape(-1, *pivots.shape[:2])
            .swapaxes(0, 1)
        )
        assignments = map(
            nearest_entries,
            subvectors,
            subvector_pivot_dists,
            codebooks,
            centroid_pivot_dists,
        )
        yield batch, subvectors, NearestEntries(*map(np.array, zip(*assignments)))


def _update_codebooks(
    vectors_df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return the codebooks after one Lloyd iteration. Collects at most one row per centroid component."""
    totals = (
        vectors_df.select("vector", "to_pivots")
        .mapInArrow(
            partial(_compute_partial_sums, codebooks=codebooks, pivots=pivots),
            "cell bigint, total bigint, n bigint",
        )
        .groupBy("cell")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .toArrow()
    )
    updated = codebooks.copy()
    updated.flat[totals["cell"].to_numpy()] = (
        totals["total"].to_numpy() // totals["n"].to_numpy()
    )
    return updated


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's sum and count for each centroid component, skipping empty clusters."""
    totals = np.zeros_like(codebooks)
    counts = np.zeros_like(codebooks)
    flat_indices = np.arange(codebooks.size).reshape(codebooks.shape)
    for _, subvectors, nearest in _assign_nearest_entries(batches, codebooks, pivots):
        assigned_indices = flat_indices[
            np.arange(len(subvectors))[:, None], nearest.entry
        ].ravel()
        np.add.at(totals.ravel(), assigned_indices, subvectors.ravel())
        counts += np.bincount(assigned_indices, minlength=counts.size).reshape(
            counts.shape
        )
    is_used = counts > 0
    yield pa.record_batch(
        {"cell": flat_indices[is_used], "total": totals[is_used], "n": counts[is_used]}
    )


def _encode_with_codebooks(
    vectors_df: DataFrame, codebooks: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest in _assign_nearest_entries(batches, codebooks, pivots):
            encoded_columns = {
                "code": pa.array(
                    list(map(bytes, nearest.entry.T.astype(np.uint8))), pa.binary()
                ),
                "error": nearest.squared_distance.sum(axis=0),
                "evaluations": nearest.evaluations.sum(axis=0),
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "label": batch["label"], **encoded_columns}
            )

    base_schema = StructType([vectors_df.schema["vec_id"], vectors_df.schema["label"]])
    return vectors_df.mapInArrow(
        encode,
        base_schema.add("code", "binary")
        .add("error", "long")
        .add("evaluations", "long"),
    )
