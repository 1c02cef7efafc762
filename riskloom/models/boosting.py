"""Histogram-based gradient boosting for binary (0/1) classification.

Spark ML's boosted trees use first-order steps only. Here every split and leaf is a Newton step on
the current gradients of all rows. Growing a tree takes one pass per level, which aggregates only the smaller
child of each split. The sibling's histogram is derived by subtraction from the parent's.

Each partition holds its rows as binned arrays, along with the log-odds from the trees fitted so far. Only
histograms, whose size depends on depth and bin count, are shuffled. Executors merge them and choose the splits,
so the driver receives a tree's root histogram and its nodes. Training runs hundreds of these short passes, which
is why this is the only use of RDDs in the library. Each pass recomputes a row's leaf with a few byte comparisons,
and its gradient if the row is aggregated. This is cheaper than caching them.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from riskloom.functions.numeric import sigmoid
from riskloom.models import kernels
from riskloom.models.binning import compute_bin_edges
from riskloom.models.ensemble import (
    TreeEnsemble,
    to_matrix,
    feature_array,
    group_batches,
)
from riskloom.models.progress import TrainingCheckpoint
from riskloom.models.training import TrainingSummary
from riskloom.runtime import get_shared_folder, ship_library
from riskloom.settings import BoostingSettings
from riskloom.sources.filesystem import TemporaryFolder
from riskloom.sources.fingerprints import compute_digest

logger = logging.getLogger(__name__)

_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 16_000_000
_MAX_BYTES_PER_TASK = 2**28
# With at least this many rows per task, repartitioning whole blocks still gives balanced partitions.
_ROWS_DEALT_IN_BLOCKS = 1_000_000
_CHECKPOINT_INTERVAL = 20
# Break-even row count at which applying a tree in each of six passes matches the fixed cost of re-caching.
_ROWS_WORTH_CACHING = 250_000
_MIN_RELATIVE_IMPROVEMENT = 1e-7
# Approximate number of partitions whose histograms are merged by one reduce task.
_FAN_IN = 32
# Up to this many tasks, histograms are collected directly to the driver, saving small fits one stage per pass.
_SMALL_TASK_COUNT = 5

# Gradient sums, Hessian sums and row counts are integer multiples of these scales.
_HISTOGRAM_SCALES = np.array(
    [kernels.GRADIENT_STEP, kernels.GRADIENT_STEP, 1.0]
).reshape(3, 1, 1)
_CODEC = "zstd"

_ROOT_ONLY_TREE = kernels.Tree(
    np.empty(0, np.intp), np.empty(0), np.empty(0), np.zeros(1), np.zeros(1)
)


class _GradientStats(NamedTuple):
    """Gradient histograms and validation loss. The histograms are compressed when pickled."""

    histograms: np.ndarray
    loss: float

    def __reduce__(self):
        return _decompress_stats, (
            _compress_histograms(self.histograms),
            self.histograms.shape,
            self.loss,
        )


# Partial aggregates, keyed by the depth of the leaves they describe.
_PartialStats = Iterable[tuple[int, _GradientStats]]


@dataclass(frozen=True, eq=False)
class BoostedTrees(TreeEnsemble):
    """Gradient-boosted tree classifier. A row's log-odds are `prior_log_odds` plus the sum of its leaf values."""

    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        row_id: str,
        settings: BoostingSettings,
        seed: int,
        progress_dir: str | None = None,
    ) -> BoostedTrees:
        """Fit on rows with a non-null `label`, holding out a validation set by a hash of `row_id`.

        A checkpoint is saved to `progress_dir` every 20 trees. A fit with the same rows and settings resumes
        from it and produces exactly the same trees as an uninterrupted run.
        """
        spark = rows.sparkSession
        ship_library(spark)
        labelled_df = rows.filter(isnotnull(label))
        summary = TrainingSummary.of(labelled_df, features, label)
        prior = math.log(
            (summary.n_positive + 0.5) / (summary.n_rows - summary.n_positive + 0.5)
        )
        if not summary.has_both_classes:
            logger.warning(
                "%s has fewer than two classes; the model gives one score throughout",
                label,
            )
            return cls(list(features), summary.means, [kernels.BLANK_TREE], prior)

        examples_df = labelled_df.select(
            col(row_id).alias("row_id"),
            feature_array(features, summary.means).alias("values"),
            expr(f"tinyint({label}) AS label"),
            expr(
                f"pmod(xxhash64({row_id}, {seed}), 100) < {settings.held_back_percent} AS held_back"
            ),
        )
        edges = compute_bin_edges(
            examples_df, len(features), summary.n_rows, settings.max_bins
        )
        fingerprint = compute_digest(
            repr(
                (
                    label,
                    summary,
                    [feature_edges.tolist() for feature_edges in edges],
                    settings,
                    seed,
                )
            )
        )
        checkpoint = TrainingCheckpoint(
            spark, progress_dir and f"{progress_dir}/{fingerprint}"
        )
        n_bins = [len(feature_edges) + 1 for feature_edges in edges]
        blocks = _build_binned_blocks(examples_df, edges, n_bins, prior, summary.n_rows)
        with closing(_TrainingRows(spark, blocks, summary.n_rows)) as training_data:
            _run_boosting(training_data, checkpoint, n_bins, settings)
        return cls(
            list(features),
            summary.means,
            [_convert_bin_thresholds(tree, edges) for tree in checkpoint.trees],
            prior,
        )

    def score(self) -> Column:
        """Return the predicted probability of the positive class."""
        return sigmoid(self.sum_of_trees() + self.prior_log_odds)

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, len(self.features))
            for tree in self.trees
        )
        return (gains / (gains.sum() or 1.0)).tolist()

    def base_log_odds(self) -> float:
        """Return the mean log-odds over the training rows."""
        means = (
            tree.value @ tree.rows / (tree.rows.sum() or 1.0) for tree in self.trees
        )
        return self.prior_log_odds + float(sum(means))

    def contributions(self) -> Column:
        """Return an array column of exact Shapley values: each feature's contribution relative to `base_log_odds`."""
        trees = self.trees

        def compute_shapley_values(matrix: np.ndarray) -> pa.Array:
            values = sum(kernels.shapley_values(tree, matrix) for tree in trees)
            return pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, len(values)), values.T.ravel()
            )

        return self._per_batch(compute_shapley_values, "array<double>")


def _build_binned_blocks(
    examples_df: DataFrame,
    edges: list[np.ndarray],
    n_bins: list[int],
    prior: float,
    n_rows: int,
) -> RDD:
    """Bin examples into `kernels.Block`s of at most one byte per value. Large inputs are binned before the shuffle."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, group_batches(batches)):
            matrix = to_matrix(batch["values"], len(edges))
            bins = np.array(
                [
                    np.searchsorted(feature_edges, values)
                    for feature_edges, values in zip(edges, matrix)
                ],
                np.uint8,
            )
            flags = {
                name: [batch[name].to_numpy(zero_copy_only=False).tobytes()]
                for name in ("label", "held_back")
            }
            yield pa.record_batch(
                {"bins": [kernels.pack_bins(bins, n_bins).tobytes()], **flags}
            )

    def unpack_blocks(packed: Row) -> Iterator[kernels.Block]:
        labels = np.frombuffer(packed.label, np.int8)
        validation_mask = np.frombuffer(packed.held_back, bool)
        bins = np.frombuffer(packed.bins, np.uint8).reshape(-1, len(labels))
        for is_validation in (False, True):
            if n := len(rows := np.flatnonzero(validation_mask == is_validation)):
                yield kernels.Block(
                    bins.take(rows, axis=1),
                    labels[rows],
                    np.full(n, prior),
                    is_validation,
                    tuple(n_bins),
                )

    n_partitions = _choose_num_partitions(
        n_rows, n_bins, examples_df.sparkSession.sparkContext.defaultParallelism
    )
    schema = "bins binary, label binary, held_back binary"
    if n_rows < n_partitions * _ROWS_DEALT_IN_BLOCKS:
        packed_df = examples_df.repartition(n_partitions, "row_id").mapInArrow(
            pack_batches, schema
        )
    else:
        packed_df = examples_df.mapInArrow(pack_batches, schema).repartition(
            n_partitions
        )
    return packed_df.rdd.flatMap(unpack_blocks)


def _choose_num_partitions(n_rows: int, n_bins: list[int], n_cores: int) -> int:
    """Choose the partition count, preferring large partitions because each task adds driver overhead in every pass.

    Regardless of core count, only small fits get few enough partitions to collect histograms directly to the driver.
    """
    max_useful_tasks = n_rows // _MIN_ROWS_PER_TASK + 2
    max_rows_per_task = min(
        _MAX_BYTES_PER_TASK // kernels.bytes_per_row(n_bins), _MAX_ROWS_PER_TASK
    )
    min_tasks = max(
        math.ceil(n_rows / max_rows_per_task),
        1 if max_useful_tasks <= _SMALL_TASK_COUNT else _SMALL_TASK_COUNT + 1,
    )
    # Round up to full task waves: one more task than there are cores would double the time of every pass.
    tasks_per_wave = min(n_cores, max_useful_tasks)
    return tasks_per_wave * math.ceil(min_tasks / tasks_per_wave)


class _TrainingRows:
    """Manages the `blocks` RDD, keeping its log-odds up to date with the trees fitted so far.

    Large partitions are cached after every tree, so that all levels of a tree reuse the log-odds. Small ones are
    cached every few trees, with newer trees applied on the fly. After an executor failure, lost blocks are recomputed
    from the last checkpoint and the trees added since. The results are identical in all cases.
    """

    def __init__(self, spark: SparkSession, blocks: RDD, n_rows: int):
        self.blocks = self._kept = blocks
        self._spark, self._n_trees = spark, 0
        self._trees_between_caches = min(
            _ROWS_WORTH_CACHING * blocks.getNumPartitions() // n_rows + 1, 10
        )
        self._stored_in: TemporaryFolder | None = None

    def advance(self, trees: list[kernels.Tree], n_bins: list[int]) -> _GradientStats:
        """Apply any new `trees`, and compute the root histograms and validation loss in the same pass."""
        previous_rdd = self._kept
        new_trees = trees[self._n_trees :]
        self.blocks = _advanced(previous_rdd, new_trees)
        if len(new_trees) >= self._trees_between_caches or not previous_rdd.is_cached:
            # Blocks are already packed. A serialized storage level would compress them per tree and decompress per pass.
            self._kept, self._n_trees = self.blocks.persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            ), len(trees)
        try:
            return _one_pass(self.blocks, _ROOT_ONLY_TREE, np.zeros(1, np.intp), n_bins)
        finally:
            if previous_rdd is not self._kept and previous_rdd.is_cached:
                previous_rdd.unpersist()

    def store(self) -> None:
        """Checkpoint the blocks to the shared folder to truncate the lineage, preserving the partition count.

        Without the coalesce, Spark would run one task per file block, and each task adds driver overhead in every pass.
        """
        folder = TemporaryFolder(self._spark, get_shared_folder(self._spark))
        self._kept.saveAsPickleFile(f"{folder.path}/blocks", batchSize=1)
        self.close()
        checkpoint_rdd = self._spark.sparkContext.pickleFile(f"{folder.path}/blocks", 1)
        self._kept, self._stored_in = (
            checkpoint_rdd.coalesce(self._kept.getNumPartitions()),
            folder,
        )

    def close(self) -> None:
        """Unpersist the cached blocks and delete their checkpoint."""
        self._kept.unpersist()
        if self._stored_in:
            self._stored_in.remove()


def _run_boosting(
    training_data: _TrainingRows,
    checkpoint: TrainingCheckpoint,
    n_bins: list[int],
    settings: BoostingSettings,
) -> None:
    """Add trees to `checkpoint` until `max_trees` is reached or the validation loss stops improving."""
    trees = checkpoint.trees
    losses = checkpoint.losses
    while len(trees) < settings.max_trees:
        root, loss = training_data.advance(trees, n_bins)
        if trees and loss:
            losses.append(loss)
        if _should_stop_early(losses, settings.patience):
            break
        trees.append(_grown(training_data.blocks, root, n_bins, settings))
        if len(trees) % _CHECKPOINT_INTERVAL == 0 and len(trees) < settings.max_trees:
            checkpoint.save()
            training_data.store()


def _grown(
    blocks: RDD, root: np.ndarray, n_bins: list[int], settings: BoostingSettings
) -> kernels.Tree:
    """Grow a full tree level by level, starting from the `root` histograms.

    Only newly created leaves with enough rows are split candidates. Levels with no candidates skip the data pass.
    """
    leaves = np.zeros(1, np.intp)
    totals = root[:, :, : n_bins[0]].sum(axis=2)
    tree, totals = _split_leaves(
        _ROOT_ONLY_TREE, totals, leaves, root, n_bins, settings
    )
    summed, passes = [], []
    while tree.depth < settings.max_depth:
        child_sizes = tree.rows.reshape(-1, 2)
        parents = np.flatnonzero(
            (child_sizes.min(axis=1) > 0)
            & (child_sizes.max(axis=1) >= 2 * settings.min_leaf_rows)
        )
        summed.append(
            smaller_children := 2 * parents + child_sizes[parents].argmin(axis=1)
        )
        if len(smaller_children):
            grow_level = partial(
                _grow_next_level,
                tree,
                totals,
                _GradientStats(root, 0.0),
                summed,
                n_bins,
                settings,
            )
            tree, totals = _one_pass(
                blocks, tree, smaller_children, n_bins, grow_level, passes
            )
        else:
            tree, totals = _split_leaves(
                tree, totals, smaller_children, root[:, :0], n_bins, settings
            )
    return tree


def _grow_next_level(
    tree: kernels.Tree,
    totals: np.ndarray,
    root: _GradientStats,
    summed: list[np.ndarray],
    n_bins: list[int],
    settings: BoostingSettings,
    by_depth: dict[int, _GradientStats],
) -> tuple[kernels.Tree, np.ndarray]:
    """Derive the sibling histograms of each level's `summed` leaves by subtraction, then call `_split_leaves`."""
    leaves = np.zeros(1, np.intp)
    histograms = root.histograms
    for depth, smaller_children in enumerate(summed, start=1):
        child_histograms = by_depth[depth].histograms
        parents = (leaves == smaller_children[:, None] // 2).argmax(axis=1)
        leaves = np.concatenate([smaller_children, smaller_children ^ 1])
        histograms = np.concatenate(
            [child_histograms, histograms[:, parents] - child_histograms], axis=1
        )
    can_split = tree.rows[leaves] >= 2 * settings.min_leaf_rows
    return _split_leaves(
        tree, totals, leaves[can_split], histograms[:, can_split], n_bins, settings
    )


def _should_stop_early(losses: list[float], patience: int) -> bool:
    return len(losses) > patience and min(losses[-patience:]) > losses[
        -patience - 1
    ] * (1 - _MIN_RELATIVE_IMPROVEMENT)


def _advanced(blocks: RDD, trees: list[kernels.Tree]) -> RDD:
    return blocks.mapPartitionsWithIndex(partial(_update_partition_log_odds, trees))


def _one_pass[Outcome](
    blocks: RDD,
    tree: kernels.Tree,
    leaves: np.ndarray,
    n_bins: list[int],
    conclude: Callable[[dict[int, _GradientStats]], Outcome] = itemgetter(0),
    passes: list | None = None,
) -> Outcome:
    """Aggregate training histograms for the given `leaves` of a tree, plus the validation loss at the root level.

    Returns only the result of calling `conclude` on the aggregates keyed by depth. These include the tree's earlier
    `passes`, to which this one is appended. Earlier passes are re-read from their shuffle files, so need no caching.

    A fit runs hundreds of passes, so tasks use top-level functions, which, unlike closures, are pickled by reference.
    """
    passes = [] if passes is None else passes
    parts = blocks.mapPartitionsWithIndex(
        partial(_compute_partition_stats, tree, leaves, n_bins)
    )
    n_partitions = blocks.getNumPartitions()
    if n_partitions <= _SMALL_TASK_COUNT:
        passes.append(_sum_by_depth(parts.collect()).items())
        return conclude(dict(chain(*passes)))
    while (n_partitions := math.ceil(n_partitions / _FAN_IN)) > 1:
        parts = parts.repartition(n_partitions).mapPartitionsWithIndex(
            _merge_partition_stats
        )
    passes.append(parts.repartition(1))
    return (
        reduce(RDD.union, passes)
        .coalesce(1)
        .mapPartitionsWithIndex(partial(_finalize_stats, conclude))
        .collect()[0]
    )


def _update_partition_log_odds(
    trees: list[kernels.Tree], _: int, blocks: Iterator[kernels.Block]
) -> Iterator[kernels.Block]:
    return (kernels.update_log_odds(block, trees) for block in blocks)


def _compute_partition_stats(
    tree: kernels.Tree,
    leaves: np.ndarray,
    n_bins: list[int],
    _: int,
    blocks: Iterator[kernels.Block],
) -> _PartialStats:
    kernels.freeze_worker_gc()
    histograms = np.zeros((3, len(leaves), sum(n_bins)))
    loss = 0.0
    for block in (
        kernels.filter_blocks_by_leaves(blocks, tree, leaves) if tree.depth else blocks
    ):
        if block.held_back:
            loss += kernels.log_loss(block)
        else:
            histograms += kernels.gradient_histograms(block, tree, leaves, n_bins)
    yield tree.depth, _GradientStats(histograms, loss)


def _merge_partition_stats(_: int, parts: _PartialStats) -> _PartialStats:
    kernels.freeze_worker_gc()
    yield from _sum_by_depth(parts).items()


def _finalize_stats[Outcome](
    conclude: Callable[[dict[int, _GradientStats]], Outcome],
    _: int,
    parts: _PartialStats,
) -> Iterator[Outcome]:
    kernels.freeze_worker_gc()
    yield conclude(_sum_by_depth(parts))


def _sum_by_depth(parts: _PartialStats) -> dict[int, _GradientStats]:
    totals = {}
    for depth, stats in parts:
        histograms, loss = totals.get(depth, (0.0, 0.0))
        totals[depth] = _GradientStats(histograms + stats.histograms, loss + stats.loss)
    return totals


def _compress_histograms(histograms: np.ndarray) -> bytes:
    """Losslessly compress histograms as byte-shuffled, zigzag-encoded integers, whose bytes are mostly zero."""
    quantized = (histograms / _HISTOGRAM_SCALES).astype(np.int64).ravel()
    byte_planes = (quantized << 1 ^ quantized >> 63).view(np.uint8).reshape(-1, 8).T
    return pa.compress(byte_planes.tobytes(), _CODEC, asbytes=True)


def _decompress_stats(
    packed: bytes, shape: tuple[int, ...], loss: float
) -> _GradientStats:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 8 * math.prod(shape), _CODEC), np.uint8
    ).reshape(8, -1)
    zigzag = np.stack(byte_planes, axis=1).view(np.int64).reshape(shape)
    return _GradientStats((zigzag >> 1 ^ -(zigzag & 1)) * _HISTOGRAM_SCALES, loss)


def _split_leaves(
    tree: kernels.Tree,
    totals: np.ndarray,
    leaves: np.ndarray,
    histograms: np.ndarray,
    n_bins: list[int],
    settings: BoostingSettings,
) -> tuple[kernels.Tree, np.ndarray]:
    """Grow the tree by one level and return it with the updated `totals` for all its leaves.

    Each of `leaves` takes its highest-gain split. Leaves with no positive gain, and those not in `leaves`,
    send every row to the left child.
    """
    feature_histograms = np.split(histograms, np.cumsum(n_bins)[:-1], axis=2)
    left = np.concatenate(
        [histogram.cumsum(axis=2) for histogram in feature_histograms], axis=2
    )
    parent = left[:, :, -1:]
    right = parent - left

    def newton_step(sums: np.ndarray) -> np.ndarray:
        return -sums[0] / np.maximum(sums[1] + settings.l2_penalty, 1e-3)

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return -sums[0] * newton_step(sums)

    is_valid_split = np.minimum(left[2], right[2]) >= max(settings.min_leaf_rows, 1)
    gains = np.where(
        is_valid_split, leaf_gain(left) + leaf_gain(right) - leaf_gain(parent), 0.0
    )
    split_indices = np.flatnonzero(gains.max(axis=1) > 0)
    split_leaf_ids = leaves[split_indices]
    best_bins = gains.argmax(axis=1)[split_indices]

    child_totals = np.stack([totals, np.zeros_like(totals)], axis=2)
    child_totals[:, split_leaf_ids] = np.stack(
        [left[:, split_indices, best_bins], right[:, split_indices, best_bins]], axis=2
    )
    child_totals = child_totals.reshape(3, -1)
    feature, threshold, gain = (
        np.full(len(tree.rows), default) for default in (len(n_bins) - 1, np.inf, 0.0)
    )
    feature[split_leaf_ids] = np.repeat(np.arange(len(n_bins)), n_bins)[best_bins]
    threshold[split_leaf_ids] = (
        best_bins - np.cumsum([0, *n_bins])[feature[split_leaf_ids]]
    )
    gain[split_leaf_ids] = gains[split_indices, best_bins]
    nodes = map(np.concatenate, zip(tree, (feature, threshold, gain)))
    return (
        kernels.Tree(
            *nodes,
            value=settings.learning_rate * newton_step(child_totals),
            rows=child_totals[2],
        ),
        child_totals,
    )


def _convert_bin_thresholds(
    tree: kernels.Tree, edges: list[np.ndarray]
) -> kernels.Tree:
    """Return the tree with its thresholds converted from bin indices to feature values."""
    thresholds = [
        edges[feature][int(bin_index)] if math.isfinite(bin_index) else math.inf
        for feature, bin_index in zip(tree.feature, tree.threshold)
    ]
    return tree._replace(threshold=np.array(thresholds, float))
