"""NumPy kernels that the tree models run on each partition.

Trees are complete binary trees stored in level order: node k has children 2k + 1 and 2k + 2. A row goes
right if its value exceeds the node's threshold, so an infinite threshold marks a node that does not
split. Input matrices have shape (n_features, n_rows).
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from math import factorial, isfinite
from typing import NamedTuple

import numpy as np

# Gradients are quantized to this step, so sums are exact in any order and training is reproducible.
GRADIENT_STEP = 2.0**-24

# Blocks of about this many rows are fastest, and larger ones would make `gradient_histograms` inexact.
MAX_BLOCK_ROWS = 2**15 - 1


class Tree(NamedTuple):
    """A tree as arrays: `feature`, `threshold` and `gain` per internal node; `value` and training count `rows` per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.feature).bit_length()


# Placeholder for empty or single-class training data: it has no splits and always predicts zero.
BLANK_TREE = Tree(
    np.zeros(1, np.intp), np.full(1, np.inf), np.zeros(1), np.zeros(2), np.zeros(2)
)


class Block(NamedTuple):
    """A batch of rows from one partition: binned features, labels and current log-odds.

    `bins` is the output of `pack_bins`, and `n_bins` holds the bin count of each feature.
    """

    bins: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    held_back: bool
    n_bins: tuple[int, ...] = ()


class _BitField(NamedTuple):
    """Location of a feature's packed bin indices: `width` bits at offset `shift` in each byte of byte vector `line`."""

    line: int
    shift: int
    width: int


@cache
def _fields(n_bins: tuple[int, ...]) -> list[_BitField]:
    """Assign each feature a bit field, using first-fit decreasing packing by bit width."""
    widths = [(n - 1).bit_length() for n in n_bins]
    used_bits = [0] * len(n_bins)
    fields = {}
    for feature, width in sorted(enumerate(widths), key=lambda item: -item[1]):
        byte_index = next(
            i for i, n_used in enumerate(used_bits) if n_used + width <= 8
        )
        fields[feature] = _BitField(byte_index, used_bits[byte_index], width)
        used_bits[byte_index] += width
    return [fields[feature] for feature in range(len(n_bins))]


def pack_bins(bins: np.ndarray, n_bins: Sequence[int]) -> np.ndarray:
    """Bit-pack per-feature bin indices into byte vectors, so that features with few bins share a byte.

    Each pass then reads less data, and one addition per row covers all features in a byte.
    """
    fields = _fields(tuple(n_bins))
    packed = np.zeros(
        (max(field.line for field in fields) + 1, bins.shape[1]), np.uint8
    )
    for feature_bins, field in zip(bins, fields):
        packed[field.line] |= feature_bins << field.shift
    return packed


def bytes_per_row(n_bins: Sequence[int]) -> int:
    """Return the size of a `Block` row in bytes: its packed bins, plus one for the label and eight for the log-odds."""
    return len({field.line for field in _fields(tuple(n_bins))}) + 1 + 8


def freeze_worker_gc() -> None:
    """Exclude the modules loaded by this worker from garbage collection.

    Workers run the garbage collector after every task, and scanning pandas and PyArrow takes longer than a boosting pass.
    """
    _freeze_once(len(sys.modules))


@cache
def _freeze_once(n_modules: int) -> None:
    gc.freeze()


def predict_leaves(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row.

    Evaluating every split on all rows uses vectorized byte operations and is several times faster than
    traversing the tree row by row.
    """
    splits = [
        (matrix[feature], matrix.dtype.type(threshold)) if isfinite(threshold) else None
        for feature, threshold in zip(tree.feature.tolist(), tree.threshold.tolist())
    ]
    return _leaves(splits, matrix.shape[1])


def _predict_block_leaves(block: Block, tree: Tree) -> np.ndarray:
    """Return the leaf index for each row of a block, given a tree whose thresholds are bin indices."""
    fields = _fields(block.n_bins)

    def get_split_operands(
        field: _BitField, threshold: float
    ) -> tuple[np.ndarray, np.uint8]:
        packed = block.bins[field.line]
        feature_bits = (
            packed if field.width == 8 else packed & (2**field.width - 1 << field.shift)
        )
        return feature_bits, np.uint8(int(threshold) << field.shift)

    splits = [
        get_split_operands(fields[feature], threshold) if isfinite(threshold) else None
        for feature, threshold in zip(tree.feature.tolist(), tree.threshold.tolist())
    ]
    return _leaves(splits, len(block.labels))


def _leaves(splits: list, n_rows: int) -> np.ndarray:
    first_leaf = np.zeros(n_rows, np.min_scalar_type(len(splits)))
    return _predict_subtree_leaves(0, len(splits) + 1, splits, first_leaf).astype(
        np.intp
    )


def _predict_subtree_leaves(
    node: int, n_leaves: int, splits: list, first_leaf: np.ndarray
) -> np.ndarray:
    if n_leaves == 1:
        return first_leaf
    leaves_per_child = n_leaves // 2
    left = _predict_subtree_leaves(2 * node + 1, leaves_per_child, splits, first_leaf)
    if splits[node] is None:
        return left
    goes_right = np.greater(*splits[node]).view(np.uint8)
    if leaves_per_child == 1:
        return goes_right
    right = _predict_subtree_leaves(
        2 * node + 2, leaves_per_child, splits, first_leaf
    ) + first_leaf.dtype.type(leaves_per_child)
    return np.maximum(left, goes_right * right)


def sum_of_trees(trees: list[Tree], matrix: np.ndarray) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    total = np.zeros(matrix.shape[1])
    for tree in trees:
        total += tree.value.take(predict_leaves(tree, matrix))
    return total


def update_log_odds(block: Block, trees: list[Tree]) -> Block:
    """Return the block with `trees` added to its log-odds. They are added in sequence, so batching does not affect the result."""
    return block._replace(
        log_odds=sum(
            (tree.value.take(_predict_block_leaves(block, tree)) for tree in trees),
            block.log_odds,
        )
    )


def log_loss(block: Block) -> float:
    """Return the total log loss of the block's rows."""
    return _quantize(
        np.logaddexp(0, block.log_odds) - block.labels * block.log_odds
    ).sum()


def filter_blocks_by_leaves(
    blocks: Iterable[Block], tree: Tree, leaves: np.ndarray
) -> Iterator[Block]:
    """Yield the training rows in `leaves`, merged into fewer blocks because each block needs its own histograms."""
    leaf_mask, pending_blocks = np.isin(np.arange(2**tree.depth), leaves), []
    for block in blocks:
        if block.held_back:
            continue
        row_indices = np.flatnonzero(leaf_mask.take(_predict_block_leaves(block, tree)))
        if (
            sum(len(pending.labels) for pending in pending_blocks) + len(row_indices)
            > MAX_BLOCK_ROWS
        ):
            yield _concat_blocks(pending_blocks)
            pending_blocks = []
        pending_blocks.append(
            Block(
                *(values.take(row_indices, axis=-1) for values in block[:3]), *block[3:]
            )
        )
    if pending_blocks:
        yield _concat_blocks(pending_blocks)


def _concat_blocks(blocks: list[Block]) -> Block:
    return Block(
        *(
            np.concatenate(values, axis=-1)
            for values in zip(*(block[:3] for block in blocks))
        ),
        *blocks[0][3:],
    )


def gradient_histograms(
    block: Block, tree: Tree, leaves: np.ndarray, n_bins: list[int]
) -> np.ndarray:
    """Compute gradient sums, Hessian sums and row counts (axis 0) for each of `leaves` (axis 1) per feature bin (axis 2)."""
    # Rows in other leaves go to an extra slot that is discarded.
    leaf_to_slot = np.full(2**tree.depth, len(leaves))
    leaf_to_slot[leaves] = np.arange(len(leaves))
    slot_offsets = (256 * leaf_to_slot).take(_predict_block_leaves(block, tree))
    # Accumulate all three in one complex sum. This works because a block's Hessian sum is always below `count_unit`.
    count_unit = 2.0 ** (len(slot_offsets) // 4).bit_length()
    probability = 1 / (1 + np.exp(-block.log_odds))
    row_stats = np.empty(len(slot_offsets), complex)
    row_stats.real, row_stats.imag = (
        _quantize(probability - block.labels),
        _quantize(probability * (1 - probability)) + count_unit,
    )

    byte_histograms = np.zeros((len(block.bins), len(leaves) + 1, 256), complex)
    for histogram, packed in zip(byte_histograms, block.bins):
        np.add.at(histogram.ravel(), slot_offsets + packed, row_stats)
    feature_histograms = (
        byte_histograms[field.line]
        .reshape(len(leaves) + 1, -1, 2**field.width, 2**field.shift)[:-1, :, :n]
        .sum(axis=(1, 3))
        for field, n in zip(_fields(tuple(n_bins)), n_bins)
    )
    sums = np.concatenate(list(feature_histograms), axis=1)
    counts = np.floor(sums.imag / count_unit)
    return np.array([sums.real, sums.imag - counts * count_unit, counts])


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values / GRADIENT_STEP) * GRADIENT_STEP


def expected_path_length(n_rows: int) -> float:
    """Return the mean depth at which random splits isolate one of `n_rows` rows."""
    if n_rows <= 2:
        return float(max(n_rows - 1, 0))
    return float(2 * (np.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows)


def build_isolation_tree(
    matrix: np.ndarray, depth: int, rng: np.random.Generator
) -> Tree:
    """Build a tree that splits on random features at random thresholds. Each leaf's value is its rows' path length."""
    n_internal = 2**depth - 1
    feature = np.zeros(n_internal, np.intp)
    threshold = np.full(n_internal, np.inf)
    node_samples, n_splits = [matrix], [0]
    for node in range(n_internal):
        samples = node_samples[node]
        low = samples.min(axis=1, initial=np.inf)
        high = samples.max(axis=1, initial=-np.inf)
        candidate_features = np.flatnonzero(low < high)
        if candidate_features.size:
            feature[node] = split_feature = rng.choice(candidate_features)
            threshold[node] = matrix.dtype.type(
                rng.uniform(low[split_feature], high[split_feature])
            )
        goes_right = samples[feature[node]] > threshold[node]
        node_samples += [samples[:, ~goes_right], samples[:, goes_right]]
        n_splits += [n_splits[node] + bool(candidate_features.size)] * 2
    leaf_sizes = np.array(
        [samples.shape[1] for samples in node_samples[n_internal:]], float
    )
    path_lengths = np.add(
        n_splits[n_internal:], [expected_path_length(size) for size in leaf_sizes]
    )
    return Tree(feature, threshold, np.zeros(n_internal), path_lengths, leaf_sizes)


def shapley_values(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values for a tree, marginalizing absent features using the training row counts.

    This is the path-dependent formulation of Lundberg, Erion and Lee, "Consistent individualized feature
    attribution for tree ensembles", 2018. A leaf's contribution to a feature depends only on which of the
    per-feature conditions on its path a row satisfies, so it is computed once per such bit pattern.
    """
    n_internal = len(tree.feature)
    cover = np.concatenate([np.zeros(n_internal), tree.rows])
    for node in reversed(range(n_internal)):
        cover[node] = cover[2 * node + 1] + cover[2 * node + 2]
    goes_right = matrix[tree.feature] > tree.threshold[:, None]

    values = np.zeros(matrix.shape)
    for leaf in np.flatnonzero(tree.rows):
        condition_masks, cover_fractions, child = {}, {}, leaf + n_internal
        while child:
            node, side = divmod(child - 1, 2)
            if np.isfinite(tree.threshold[node]):
                feature = tree.feature[node]
                condition_masks[feature] = condition_masks.get(feature, True) & (
                    goes_right[node] == bool(side)
                )
                cover_fractions[feature] = (
                    cover_fractions.get(feature, 1.0) * cover[child] / cover[node]
                )
            child = node
        if cover_fractions:
            pattern = sum(
                mask.astype(np.uint16) << bit
                for bit, mask in enumerate(condition_masks.values())
            )
            lookup_table = tree.value[leaf] * _shapley_by_pattern(
                np.array(list(cover_fractions.values()))
            )
            values[list(cover_fractions)] += lookup_table.take(pattern, axis=1)
    return values


def _shapley_by_pattern(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute Shapley values per feature (axis 0) and bit pattern (axis 1) for a multiplicative value function.

    A feature's factor is its bit in the pattern if it is in the coalition, and its cover fraction otherwise.
    """
    n = len(cover_fractions)
    bits = (np.arange(2**n) >> np.arange(n)[:, None]) & 1
    # coalition_sums[k, i] is the total value of all coalitions of k features that exclude feature i.
    coalition_sums = np.zeros((n, n, 2**n))
    coalition_sums[0] = 1.0
    for feature in range(n):
        updated_sums = coalition_sums * cover_fractions[feature]
        updated_sums[1:] += coalition_sums[:-1] * bits[feature]
        updated_sums[:, feature] = coalition_sums[:, feature]
        coalition_sums = updated_sums
    weights = [factorial(k) * factorial(n - 1 - k) / factorial(n) for k in range(n)]
    return np.einsum("k,kip->ip", weights, coalition_sums) * (
        bits - cover_fractions[:, None]
    )
