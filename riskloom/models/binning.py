"""Compute exact bin edges for all features at once by radix selection, without sorting or shuffling values.

Float32 values sort like their bit patterns after adjusting for the sign. The first pass builds a histogram
of the leading 16 bits to find the buckets that contain an edge. Two more passes refine only those buckets,
by 8 bits each. Every pass uses at most 65,536 counters per feature, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.ensemble import to_matrix

# For each pass: (radix digit width in bits, number of lower-order bits remaining).
_RADIX_PASSES = ((16, 16), (8, 8), (8, 0))
_MAX_COUNTERS = 2**16
_SIGN_BIT = np.uint32(2**31)


class _PrefixBuckets(NamedTuple):
    """Radix buckets for one feature, in ascending order of their bit `prefixes`.

    `n` is the count per bucket, and `up_to` is the inclusive cumulative count, including pruned buckets.
    `are_all` is true if no non-empty bucket has been pruned.
    """

    prefixes: np.ndarray
    n: np.ndarray
    up_to: np.ndarray
    are_all: bool


def compute_bin_edges(
    examples: DataFrame, n_features: int, n_rows: int, max_bins: int
) -> list[np.ndarray]:
    """Return the upper edges of all bins except the last, for each feature in the `values` arrays.

    Edges are the distinct values if there are at most `max_bins`, and quantiles otherwise. Both are exact
    and use all rows, so a rare value of a low-cardinality feature keeps its own bin at any data size.
    """
    feature_buckets = [
        _PrefixBuckets(
            np.zeros(1, np.int64), np.array([n_rows]), np.array([n_rows]), True
        )
    ] * n_features
    for width, below in _RADIX_PASSES:
        count_prefixes = partial(
            _count_partition_prefixes,
            prefixes=[buckets.prefixes for buckets in feature_buckets],
            width=width,
            below=below,
        )
        sparse_counts = examples.select("values").mapInArrow(
            count_prefixes, "place bigint, n bigint"
        )
        sparse_counts = (
            sparse_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((n_features, _MAX_COUNTERS), np.int64)
        counts.flat[sparse_counts["place"].to_numpy()] = sparse_counts["n"].to_numpy()
        feature_buckets = [
            _refine_buckets(buckets, histogram, width, n_rows, max_bins)
            for buckets, histogram in zip(feature_buckets, counts)
        ]
    edge_keys = (
        buckets.prefixes[buckets.up_to < n_rows].astype(np.uint32)
        for buckets in feature_buckets
    )
    return [
        np.where(keys >= _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(np.float32)
        for keys in edge_keys
    ]


def _count_partition_prefixes(
    batches: Iterator[pa.RecordBatch],
    prefixes: list[np.ndarray],
    width: int,
    below: int,
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(prefixes), _MAX_COUNTERS), np.int64)
    for batch in batches:
        # Adding zero normalizes -0.0 to +0.0.
        bits = (to_matrix(batch["values"], len(prefixes)) + np.float32(0)).view(
            np.uint32
        )
        leading_bits = (
            np.where(bits >= _SIGN_BIT, ~bits, bits ^ _SIGN_BIT).astype(np.int64)
            >> below
        )
        for histogram, candidate_prefixes, keys in zip(counts, prefixes, leading_bits):
            parent_indices = np.searchsorted(candidate_prefixes, keys >> width)
            is_candidate = (
                candidate_prefixes.take(parent_indices, mode="clip") == keys >> width
            )
            np.add.at(
                histogram,
                (parent_indices << width | keys & 2**width - 1)[is_candidate],
                1,
            )
    yield pa.record_batch({"place": np.flatnonzero(counts), "n": counts[counts > 0]})


def _refine_buckets(
    buckets: _PrefixBuckets,
    histogram: np.ndarray,
    width: int,
    n_rows: int,
    max_bins: int,
) -> _PrefixBuckets:
    """Return all child buckets if each can have its own bin, otherwise only those containing a quantile boundary."""
    parent_indices, suffixes = np.divmod(np.flatnonzero(histogram), 2**width)
    counts = histogram[histogram > 0]
    cum_counts = (
        np.cumsum(counts) + (buckets.up_to - np.cumsum(buckets.n))[parent_indices]
    )
    keep_all = buckets.are_all and len(counts) <= max_bins
    keep_mask = keep_all | (
        cum_counts * max_bins // n_rows > (cum_counts - counts) * max_bins // n_rows
    )
    return _PrefixBuckets(
        (buckets.prefixes[parent_indices] << width | suffixes)[keep_mask],
        counts[keep_mask],
        cum_counts[keep_mask],
        keep_all,
    )
