"""Feature selection over millions of hashed terms for binary text classification.

Tasks count terms per fold and class, and emit each bucket range as a pair of arrays. Counts that exclude
a held-out fold are derived by subtraction, so a single pass serves every cross-validation model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.hashed_terms import NO_TERM, Vocabulary, hash_terms
from riskloom.runtime import materialize

_BUCKETS_PER_RANGE = 2**16
_COUNTS_SCHEMA = "cell bigint, range_no bigint, total bigint, buckets array<bigint>, counts array<bigint>"


def select_discriminative_terms(
    examples: DataFrame, n_folds: int, min_lift: float, min_evidence: float
) -> tuple[Vocabulary, np.ndarray]:
    """Select all discriminative terms in `examples` (`text`, `fold`, 0/1 `label`), with no vocabulary size limit.

    A term is selected if it is at least `min_lift` times as frequent in one class as in the other, with a G
    statistic (Dunning, 1993) of at least `min_evidence`. Words count once per text, so repeats add no evidence.
    Returns the vocabulary and a log-lift matrix with one column per term, one row per held-out fold and a
    final row for the full dataset. Entries are 0 where a term is not selected.
    """
    cells = examples.selectExpr("text", "bigint(2 * fold + label) AS cell")
    counts = materialize(cells.mapInArrow(_count_terms, _COUNTS_SCHEMA))
    totals = np.zeros((n_folds, 2))
    for cell, total in counts.groupBy("cell").sum("total").collect():
        totals.flat[cell] = total
    compute_lifts = partial(
        _compute_log_lifts, totals=totals, min_lift=min_lift, min_evidence=min_evidence
    )

    def screen_range(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        term_counts = np.zeros((2 * n_folds, _BUCKETS_PER_RANGE))
        for batch in batches:
            for cell, buckets, partial_counts in zip(
                batch["cell"].to_pylist(), batch["buckets"], batch["counts"]
            ):
                term_counts[
                    cell, buckets.values.to_numpy()
                ] += partial_counts.values.to_numpy()
        candidates = np.flatnonzero(term_counts.sum(axis=0) > 1)
        log_lifts = compute_lifts(
            term_counts[:, candidates].reshape(n_folds, 2, len(candidates))
        )
        held_out, term_indices = np.nonzero(log_lifts)
        buckets = key[0].as_py() * _BUCKETS_PER_RANGE + candidates[term_indices]
        yield pa.record_batch(
            {
                "held_out": held_out,
                "bucket": buckets,
                "lift": log_lifts[held_out, term_indices],
            }
        )

    selected = (
        counts.groupBy("range_no")
        .applyInArrow(screen_range, "held_out bigint, bucket bigint, lift double")
        .toArrow()
    )
    buckets, columns = np.unique(selected["bucket"].to_numpy(), return_inverse=True)
    log_lifts = np.zeros((n_folds + 1, len(buckets)))
    log_lifts[selected["held_out"].to_numpy(), columns] = selected["lift"].to_numpy()
    return Vocabulary(buckets), log_lifts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms_by_cell = defaultdict(list)
        for text, cell in zip(batch["text"], batch["cell"].to_pylist()):
            terms = hash_terms(text.as_py())
            terms = terms[np.unique(terms[:, -1], return_index=True)[1]]
            terms_by_cell[cell].append(terms[terms != NO_TERM])
        for cell, term_arrays in terms_by_cell.items():
            buckets, counts = np.unique(np.concatenate(term_arrays), return_counts=True)
            ranges, starts = np.unique(
                buckets.astype(np.int64) // _BUCKETS_PER_RANGE, return_index=True
            )
            to_list_array = partial(
                pa.ListArray.from_arrays, np.append(starts, len(buckets))
            )
            yield pa.record_batch(
                {
                    "cell": np.full(len(ranges), cell),
                    "range_no": ranges,
                    "total": np.add.reduceat(counts, starts),
                    "buckets": to_list_array(
                        buckets.astype(np.int64) % _BUCKETS_PER_RANGE
                    ),
                    "counts": to_list_array(counts),
                }
            )


def _compute_log_lifts(
    uses: np.ndarray, totals: np.ndarray, min_lift: float, min_evidence: float
) -> np.ndarray:
    """Compute thresholded log lifts from counts by fold, class and term (`uses`) and their `totals` over all terms."""

    def leave_one_fold_out(counts: np.ndarray) -> np.ndarray:
        return np.moveaxis(
            np.concatenate(
                [counts.sum(axis=0) - counts, counts.sum(axis=0, keepdims=True)]
            ),
            1,
            0,
        )

    (neg_counts, pos_counts), (neg_total, pos_total) = leave_one_fold_out(
        uses
    ), leave_one_fold_out(totals[:, :, None])
    alt_log_likelihood = _log_likelihood(neg_counts, pos_counts) + _log_likelihood(
        neg_total - neg_counts, pos_total - pos_counts
    )
    g_statistic = 2 * (alt_log_likelihood - _log_likelihood(neg_total, pos_total))
    # Smooth with one pseudocount, split by class prior, so terms seen in only one class have finite lift.
    pos_prior = (pos_total + 1) / (pos_total + neg_total + 2)
    log_lifts = np.log1p(pos_counts / pos_prior) - np.log1p(
        neg_counts / (1 - pos_prior)
    )
    return log_lifts * (
        (neg_counts + pos_counts > 1)
        & (g_statistic >= min_evidence)
        & (np.abs(log_lifts) >= np.log(min_lift))
    )


def _log_likelihood(*counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of the class `counts` at their maximum-likelihood rates."""
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(sum(counts), 1)) for n in counts
    )
