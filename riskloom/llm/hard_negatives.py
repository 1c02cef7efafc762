"""Hard negative mining for contrastive training, using exact inner product search over all rows.

A useful negative scores almost as high as a positive. One that scores even higher is likely to be
mislabelled, so negatives are selected from a score range below each positive's score.

Anchors are broadcast in blocks of bounded size, and the candidate vectors are never shuffled. Each task
multiplies tiles of anchors and local candidates with Strassen's algorithm, and keeps a top-k heap per
search. The global top k is a subset of the per-partition top-k results, so Spark merges the heaps
by ranking their contents. Each block requires two scans: one to find the positives, and one to find
the negatives in their score ranges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    monotonically_increasing_id,
    row_number,
)

from riskloom.llm import strassen
from riskloom.llm.vectors import IntegerVectors, to_integer_vectors, to_padded_matrix
from riskloom.operators.ordering import DistributedOrdering
from riskloom.operators.reshape import union_all
from riskloom.runtime import materialize, materialize_measured, release, ship_library
from riskloom.sources.files import empty_table

TRIPLET_SCHEMA = {
    "anchor_id": "bigint",
    "positive_id": "bigint",
    "rank": "int",
    "negative_id": "bigint",
    "positive_score": "bigint",
    "negative_score": "bigint",
}

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MiningSettings:
    """The number of `positives` per anchor and `negatives` per positive, and the score range for negatives.

    Vector components are multiplied by `scale` and rounded down. `block_components` caps the components per
    anchor block, and `strassen_levels` is the recursion depth per tile; neither affects the results.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_components: int = 2**21
    strassen_levels: int = 2

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.low_percent <= self.high_percent
        ):
            raise ValueError(
                "Counts and scale must be positive, and the percentages ascend from 0 or more"
            )


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Return `TRIPLET_SCHEMA` rows for each row of `df` (`vec_id`, `embedding`, `label`) matching `is_anchor`.

    A row's score is its integer inner product with the anchor. Positives are the top-scoring rows with the
    anchor's label and a different id. For each positive, negatives are the top rows with other labels that
    score from `low_percent` to `high_percent` of its score, inclusive, ranked from 1. Ties go to the smaller
    id. If too few rows qualify, all of them are returned; a positive without negatives produces no row.

    Rows with a null id, label or embedding, or a null or non-finite component, are excluded. Vectors
    are zero-padded to the maximum length. Duplicate rows count separately, as anchors and as candidates.
    Empty input returns no rows, and other columns are ignored.
    """
    ship_library(df.sparkSession)
    valid_df = df.filter(isnotnull("vec_id") & isnotnull("label"))
    vectors = to_integer_vectors(
        valid_df, settings.scale, "label", is_anchor.alias("is_anchor")
    )
    vectors.require_room(max(settings.high_percent, 1))

    # Sort anchors by label so that most tiles contain no positives and can skip the multiplication.
    anchors = materialize(
        vectors.rows.filter("is_anchor").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    numbered, metrics = materialize_measured(
        DistributedOrdering(anchors, [], ["label", "serial"]).numbered("no"),
        n=count("*"),
    )
    block_size = max(settings.block_components // max(vectors.length, 64), 1)
    blocks = (
        numbered.filter(col("no").between(start + 1, start + block_size))
        for start in range(0, metrics["n"], block_size)
    )
    triplets = [
        _mine_block_triplets(block.toArrow().sort_by("no"), vectors, settings)
        for block in blocks
    ]
    for intermediate_df in (vectors.rows, anchors, numbered):
        release(intermediate_df)
    return union_all([empty_table(df.sparkSession, TRIPLET_SCHEMA), *triplets])


def _mine_block_triplets(
    anchors: pa.Table, vectors: IntegerVectors, settings: MiningSettings
) -> DataFrame:
    """Mine and materialize the triplets for one block of anchors."""
    ids = anchors["vec_id"].to_numpy()
    labels = anchors["label"].to_numpy()
    matrix = to_padded_matrix(anchors["vector"].combine_chunks(), vectors.length)
    make_searches = partial(_SearchBatch, ids, labels, matrix, settings.strassen_levels)
    full_range = np.full(len(ids), _NO_SCORE + 1), np.full(len(ids), _TOP_SCORE)
    positives_df = _find_top_k(
        vectors.rows,
        make_searches(
            np.arange(len(ids)), *full_range, settings.positives, same_label=True
        ),
    )
    positives = positives_df.toArrow().sort_by("search")

    anchor_indices = positives["search"].to_numpy()
    scores = positives["score"].to_numpy()
    score_range = (
        -(-settings.low_percent * scores // 100),
        settings.high_percent * scores // 100,
    )
    negatives_df = _find_top_k(
        vectors.rows,
        make_searches(
            anchor_indices, *score_range, settings.negatives, same_label=False
        ),
    )
    pairs = {
        "anchor_id": ids[anchor_indices],
        "positive_id": positives["vec_id"],
        "positive_score": scores,
    }
    pairs = positives_df.sparkSession.createDataFrame(
        pa.table({"search": np.arange(len(anchor_indices)), **pairs})
    )
    renamed_df = negatives_df.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    triplets = materialize(
        renamed_df.join(broadcast(pairs), "search").select(*TRIPLET_SCHEMA)
    )
    release(positives_df)
    release(negatives_df)
    return triplets


@dataclass(frozen=True)
class _SearchBatch:
    """A block of anchors and their searches, each for the top `keep` rows scoring between `lows` and `highs`.

    `owners` holds each search's anchor index within the block, in ascending order.
    """

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    levels: int
    owners: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    keep: int
    same_label: bool

    def scored(
        self, candidates: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the search ids and candidate scores for each tile, masking excluded candidates with `_NO_SCORE`."""
        ids = candidates["vec_id"].to_numpy()
        labels = candidates["label"].to_numpy(False)
        candidate_matrix = to_padded_matrix(
            candidates["vector"], self.matrix.shape[1]
        ).T.copy()
        for start in range(0, len(self.ids), _TILE_ANCHORS):
            tile = slice(start, start + _TILE_ANCHORS)
            label_matches = self.labels[tile, None] == labels
            eligible = (
                label_matches & (self.ids[tile, None] != ids)
                if self.same_label
                else ~label_matches
            )
            if eligible.any():
                search_ids = np.arange(
                    *np.searchsorted(self.owners, [tile.start, tile.stop])
                )
                scores = np.where(
                    eligible,
                    strassen.multiply(self.matrix[tile], candidate_matrix, self.levels),
                    _NO_SCORE,
                )
                scores = scores[self.owners[search_ids] - start]
                scores[scores > self.highs[search_ids, None]] = _NO_SCORE
                yield search_ids, scores


class _TopKHeaps:
    """One min-heap per search, holding the top k `(score, ~id)` pairs seen so far."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in min_scores]
        self._keep = k
        # Thresholds a candidate must beat: initially just below the minimum score, then the heap's root once it is full.
        self._bars = np.stack(
            [min_scores - 1, np.full(len(min_scores), _TOP_SCORE)], axis=1
        )

    def offer(
        self, search_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Push each search's candidates by descending score until one is rejected. `ids` must be sorted ascending."""
        while len(search_ids):
            best_index = np.arange(len(search_ids)), scores.argmax(axis=1)
            score, tiebreak, (threshold, threshold_tiebreak) = (
                scores[best_index],
                ~ids[best_index[1]],
                self._bars[search_ids].T,
            )
            accepted = (score > threshold) | (
                (score == threshold) & (tiebreak > threshold_tiebreak)
            )
            scores[best_index] = _NO_SCORE
            search_ids = search_ids[accepted]
            scores = scores[accepted]
            for search_id, item in zip(
                search_ids.tolist(),
                zip(score[accepted].tolist(), tiebreak[accepted].tolist()),
            ):
                self._push(search_id, item)

    def contents(self) -> pa.RecordBatch:
        """Return the `search`, `score` and `vec_id` of every heap entry."""
        entries = [
            (search_id, score, ~tiebreak)
            for search_id, heap in enumerate(self._heaps)
            for score, tiebreak in heap
        ]
        return pa.record_batch(
            list(np.array(entries, np.int64).reshape(-1, 3).T),
            ["search", "score", "vec_id"],
        )

    def _push(self, search_id: int, item: tuple[int, int]) -> None:
        heap = self._heaps[search_id]
        (heapq.heappush if len(heap) < self._keep else heapq.heapreplace)(heap, item)
        if len(heap) == self._keep:
            self._bars[search_id] = heap[0]


def _find_top_k(candidates: DataFrame, searches: _SearchBatch) -> DataFrame:
    """Materialize the `score`, `vec_id` and `rank` of the top k candidates for each `search`."""
    shared = candidates.sparkSession.sparkContext.broadcast(searches)
    local_top_k = candidates.mapInArrow(
        partial(_search_partition, shared), "search bigint, score bigint, vec_id bigint"
    )
    rank = row_number().over(
        Window.partitionBy("search").orderBy(desc("score"), "vec_id")
    )
    global_top_k = materialize(
        local_top_k.withColumn("rank", rank).filter(col("rank") <= searches.keep)
    )
    shared.destroy()
    return global_top_k


def _search_partition(
    shared: Broadcast[_SearchBatch], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    searches = shared.value
    heaps = _TopKHeaps(searches.lows, searches.keep)
    for batch in (batch.sort_by("label") for batch in batches):
        for start in range(0, len(batch), _TILE_CANDIDATES):
            candidates = batch.slice(start, _TILE_CANDIDATES).sort_by("vec_id")
            for search_ids, scores in searches.scored(candidates):
                heaps.offer(search_ids, scores, candidates["vec_id"].to_numpy())
    yield heaps.contents()
