"""Near-duplicate detection using SimHash (Charikar, 2002).

Similar texts get fingerprints with a small Hamming distance. Clustering reads texts once and shuffles only
fingerprints. Identical fingerprints are deduplicated first, so exact duplicates add no clustering cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.graph.components import connected_components
from riskloom.llm.anchors import find_spanning_edges
from riskloom.llm.arrays import indices, let
from riskloom.llm.rows import document_key, pack_rows, unpack_rows
from riskloom.llm.text import (
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    extract_matches,
    null_to_empty,
)
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, materialize_measured, ship_library

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint`, `component_id` and `component_size`.

    Fingerprints are linked when their Hamming distance is at most `max_distance`. Each connected
    component is identified by its smallest `doc_id`.

    A text with fewer than `shingle_words` words forms one shingle. Null or blank texts have fingerprint 0,
    which is linked like any other. A tied majority vote leaves the bit at 0. Texts are never truncated.
    Rows with a null `doc_id` are linked but do not supply a component id. Duplicate rows are
    preserved, empty input produces empty output, and other columns are ignored.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return lookup(fingerprints, clusters, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` component, preserving all columns regardless of name.

    The row with the smallest `doc_id` (nulls last) is kept. Ties on both id and text are broken arbitrarily.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    duplicates = lookup(
        fingerprints, clusters.filter("component_size > 1"), ["fingerprint"], "inner"
    )
    key_counts = duplicates.groupBy("key", expr("key = first AS wins")).count()
    duplicate_keys, metrics = materialize_measured(
        key_counts.filter("count > 1 OR NOT wins"), repeated=count_if("wins")
    )
    rows = pack_rows(docs, key=document_key())
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            lookup(
                rows, duplicate_keys.filter("wins"), ["key"], "left_semi"
            ).dropDuplicates(["key"])
        )
    return unpack_rows(deduplicated)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, the bitwise strict majority of its shingles' XXH64 hashes."""

    def hash_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            return concat_ws(
                " ", *(get(words, start + offset) for offset in range(shingle_words))
            )

        n_shingles = greatest(
            size(words) - shingle_words + 1, least(size(words), lit(1))
        )
        return transform(
            indices(n_shingles), lambda start: xxhash64(build_shingle(start))
        )

    ship_library(docs.sparkSession)
    hashes = let(
        extract_matches(ascii_lower(null_to_empty("text")), NON_WHITESPACE_PATTERN),
        hash_shingles,
    )
    hashed = docs.select(document_key().alias("key"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _compute_majority_bits,
        StructType([hashed.schema["key"]]).add("fingerprint", "long"),
    )


def _compute_majority_bits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_counts = batch["hashes"].value_lengths().to_numpy()
        bit_counts = np.zeros((len(hash_counts), 64), np.int32)
        for doc_bit_counts, hashes in zip(
            bit_counts,
            np.split(batch["hashes"].flatten().to_numpy(), np.cumsum(hash_counts)),
        ):
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
                axis=0, dtype=np.int32, out=doc_bit_counts
            )
        fingerprints = np.packbits(bit_counts > hash_counts[:, None] // 2).view(
            np.int64
        )
        yield batch.drop_columns("hashes").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and a lookup from fingerprint to `component`, its size and its `first` key."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))

    def min_key(key_col: str) -> Column:
        return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col)).alias(
            "first"
        )

    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            min_key("key"), count("*").alias("copies")
        )
    )
    node_components = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    nodes = nodes.join(
        node_components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = nodes.withColumn("component", coalesce("component", "fingerprint"))
    components = nodes.groupBy("component").agg(
        min_key("first"), F.sum("copies").alias("component_size")
    )
    return fingerprints, lookup(
        nodes.select("fingerprint", "component"), components, ["component"]
    )
