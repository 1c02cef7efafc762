"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm.

The anchors are the codewords of a covering code. Every fingerprint is a "resident" of a home anchor
within the covering radius, and is replicated as a "visitor" to each anchor within that radius plus the
threshold. By the triangle inequality this includes the home anchor of each of its neighbours, so comparing
per anchor misses no pair (Afrati et al., "Anchor-points algorithms for Hamming and edit distances
using MapReduce", 2014).

One code over all 64 bits would need about 10,000 copies of each fingerprint at a threshold of 3.
But fingerprints within d bits are within d // 2 bits in one of their halves, so each half is
covered by its own Hamming code of radius 1, with 2^27 anchors. That needs only 33 copies.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskloom.graph.components import find_component_roots
from riskloom.llm.arrays import indices
from riskloom.operators.buckets import constant_array
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, ship_library

COVERING_RADIUS = 1
# Approximate number of an anchor's residents, and of its visitors, compared in one grid cell.
TILE_SIZE = 1024

_HALF_BITS = 32
_CELL_KEYS = ("anchor", "resident_tile", "visitor_tile")


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return `src`, `dst` edges with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` holds distinct values in its `fingerprint` column. A skewed anchor is split into tiles
    that together cover all its comparisons, and tasks emit a spanning forest rather than every pair.
    """
    ship_library(fingerprints.sparkSession)
    cells = _assign_tiles(assign_anchors(fingerprints, max_distance), tile_size)
    sorted_cells = cells.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, "visitor"
    )
    return sorted_cells.mapInArrow(
        partial(_compare_cells, max_distance=max_distance), "src bigint, dst bigint"
    )


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each half of a `fingerprint` to its home `anchor`, and as a `visitor` to every anchor in range."""
    halves = fingerprints.select(
        "fingerprint",
        posexplode(
            array(
                col("fingerprint").bitwiseAND(2**_HALF_BITS - 1),
                shiftrightunsigned("fingerprint", _HALF_BITS),
            )
        ).alias("side", "half"),
    )

    def explode_anchors(
        masks_by_syndrome: list[list[int]], is_visitor: bool
    ) -> DataFrame:
        masks = constant_array(
            list(map(json.dumps, masks_by_syndrome)), "array<bigint>"
        )
        anchor = shiftleft(col("side").cast("long"), _HALF_BITS) + col(
            "half"
        ).bitwiseXOR(col("flip"))
        exploded = halves.withColumn(
            "flip", explode(get(masks, _syndrome(col("half"))))
        )
        return exploded.select(
            "fingerprint", anchor.alias("anchor"), lit(is_visitor).alias("visitor")
        )

    flip_masks = _build_flip_masks(COVERING_RADIUS + max_distance // 2)
    return explode_anchors([masks[:1] for masks in flip_masks], is_visitor=False).union(
        explode_anchors(flip_masks, is_visitor=True)
    )


def _syndrome(half: Column) -> Column:
    """Return the XOR of the set bit positions, which is 0 if and only if `half` is a codeword."""
    checks = range((_HALF_BITS - 1).bit_length())
    masks = (
        sum(1 << position for position in range(_HALF_BITS) if position >> check & 1)
        for check in checks
    )
    return sum(
        shiftleft(bit_count(half.bitwiseAND(mask)) % 2, check)
        for check, mask in enumerate(masks)
    )


def _build_flip_masks(radius: int) -> list[list[int]]:
    """For each syndrome, list the masks of at most `radius` bits that turn a half into a codeword, nearest first."""
    masks: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << position for position in positions)
            )
    return masks


def _assign_tiles(assignments: DataFrame, tile_size: int) -> DataFrame:
    """Hash each anchor's residents to grid rows and its visitors to columns, replicating along the other axis."""
    roles = {"resident_tile": ~col("visitor"), "visitor_tile": col("visitor")}
    grids = assignments.groupBy("anchor").agg(
        *(ceil(count_if(role) / tile_size).alias(axis) for axis, role in roles.items())
    )
    skewed_anchors = materialize(grids.filter("resident_tile > 1 OR visitor_tile > 1"))
    cells = lookup(assignments, skewed_anchors, ["anchor"])
    for axis, role in roles.items():
        n_tiles = coalesce(col(axis), lit(1))
        assigned_tile = array(pmod(xxhash64("fingerprint"), n_tiles))
        cells = cells.withColumn(
            axis, explode(when(role, assigned_tile).otherwise(indices(n_tiles)))
        )
    return cells.select(*_CELL_KEYS, col("visitor").cast("long"), "fingerprint")


def _compare_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for columns, starts in _rebatch_by_cell(batches):
        nodes, roots = find_component_roots(
            *_find_close_pairs(columns[-1], columns[-2], starts, max_distance)
        )
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], names=["src", "dst"]
        )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows on cell boundaries, yielding a matrix of columns and each cell's start offset."""
    buffered = np.empty((len(_CELL_KEYS) + 2, 0), np.int64)
    for batch in batches:
        columns = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        cell_keys = columns[: len(_CELL_KEYS)]
        starts = np.flatnonzero(
            np.append(True, (cell_keys[:, 1:] != cell_keys[:, :-1]).any(axis=0))
        )
        buffered = columns[:, starts[-1] :]
        if len(starts) > 1:
            yield columns[:, : starts[-1]], starts[:-1]
    if buffered.size:
        yield buffered, np.zeros(1, np.int64)


def _find_close_pairs(
    fingerprints: np.ndarray,
    is_visitor: np.ndarray,
    starts: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Find visitor-resident pairs within `max_distance` bits, checking one resident of every cell per pass."""
    sizes = np.diff(starts, append=len(fingerprints))
    visitor_mask = is_visitor == 1
    resident_idx = np.repeat(starts, sizes)[visitor_mask]
    resident_end = np.repeat(
        starts + sizes - np.add.reduceat(is_visitor, starts), sizes
    )[visitor_mask]
    visitors = fingerprints[visitor_mask]
    pairs = [np.empty((2, 0), np.int64)]
    while (active := resident_idx < resident_end).any():
        visitors = visitors[active]
        resident_idx = resident_idx[active]
        resident_end = resident_end[active]
        residents = fingerprints[resident_idx]
        is_match = (
            np.bitwise_count((visitors ^ residents).view(np.uint64)) <= max_distance
        ) & (visitors > residents)
        pairs.append(np.stack([visitors[is_match], residents[is_match]]))
        resident_idx += 1
    return np.hstack(pairs)
