"""Feature hashing over sliding windows of text (Weinberger et al., 2009).

Each word produces a whole-word term and a few prefix terms, which group its inflections and
compounds. Terms are identified only by their hash bucket, so no dictionary has to be built or distributed.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

from riskloom.llm.sparse_logistic import SparseMatrix

BUCKET_BITS = 22
# Sentinel used when a word is shorter than the prefix length.
NO_TERM = 0
PREFIX_LENGTHS = np.array([3, 5, 7])
# Stride in words. Windows are twice this long, so consecutive windows overlap by half.
STRIDE = 64

# Powers for a polynomial hash with base 2^64 / golden ratio, and the salt added to whole-word hashes.
_HASH_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
_WHOLE_WORD_SALT = np.uint64(0xBF58476D1CE4E5B9)
_PREFILTER_SIZE = 2**17


def hash_terms(text: str) -> np.ndarray:
    """Return one row per lowercased word, with the buckets of its prefixes (`PREFIX_LENGTHS`) and of the whole word."""
    code_points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    is_word_char = _build_word_char_mask().take(code_points)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
    prefix_sums = np.cumulative_sum(
        code_points[is_word_char]
        * _HASH_POWERS.take(positions & len(_HASH_POWERS) - 1),
        include_initial=True,
    )

    term_lengths = np.column_stack(
        [np.minimum(PREFIX_LENGTHS, lengths[:, None]), lengths]
    )
    hashes = (
        prefix_sums.take(offsets[:, None] + term_lengths)
        - prefix_sums.take(offsets)[:, None]
    )
    hashes[:, -1] += _WHOLE_WORD_SALT
    hashes[:, :-1][lengths[:, None] < PREFIX_LENGTHS] = NO_TERM
    return (hashes >> 64 - BUCKET_BITS).astype(np.int32)


class Vocabulary:
    """The sorted hash `buckets` used by a model. A bucket's index is its column in the feature matrix."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[buckets % _PREFILTER_SIZE] = True

    def windows(self, text: str) -> SparseMatrix:
        """Return the square roots of the term counts, with one row per window and always at least one row."""
        terms = hash_terms(text)
        word_indices, term_indices = np.nonzero(
            self._sieve.take(terms & _PREFILTER_SIZE - 1)
        )
        columns = np.searchsorted(self.buckets, terms[word_indices, term_indices])
        in_vocab = (
            self.buckets.take(columns, mode="clip") == terms[word_indices, term_indices]
        )

        n_windows = max(-(-len(terms) // STRIDE) - 1, 1)
        n_columns = len(self.buckets)
        windows = word_indices[in_vocab] // STRIDE - np.arange(2)[:, None]
        flat_indices = (windows * n_columns + columns[in_vocab])[
            (windows >= 0) & (windows < n_windows)
        ]
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return SparseMatrix(
            *np.divmod(flat_indices, n_columns), np.sqrt(counts), (n_windows, n_columns)
        )


@cache
def _build_word_char_mask() -> np.ndarray:
    """Return a boolean mask of the Unicode code points that are letters, marks or numbers."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(sys.maxunicode + 1)
        ]
    )
