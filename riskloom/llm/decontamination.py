"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually
share a fingerprint, so a text has few of them; identical windows always do, so no matching
window can be missed. The documents' fingerprints are joined with the benchmark's, and each hit is
expanded to the full windows around it, which are compared word by word.

Everything runs as Spark SQL expressions. Texts are read once, and little more than the hits is shuffled:
the benchmark's fingerprints are broadcast if their count is within a threshold; otherwise a Bloom filter
of them is broadcast. Windows that occur in the same items form an equivalence class, so a prompt shared
by all items joins a document to one class, not to every item.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.arrays import (
    positions_to_spans,
    spans_to_positions,
    inline_struct,
    indices,
    let,
    span,
)
from riskloom.llm.rows import document_key, pack_rows, unpack_rows
from riskloom.llm.text import ascii_lower, extract_matches, null_to_empty
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize, materialize_measured

# A word is a run of digits, lower-case letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class WinnowingSettings:
    """Settings for matching any `window` consecutive words of a benchmark item; shorter items must match in full.

    `gram` is the k-gram size: larger values give more fingerprints but fewer false positives. A benchmark
    with more than `broadcast_fingerprints` fingerprints uses a shuffle join, prefiltered by a Bloom filter of
    at most `filter_words` 64-bit words, sized at four fingerprints each. These three only affect performance.
    """

    window: int = 10
    gram: int = 5
    broadcast_fingerprints: int = 4_000_000
    filter_words: int = 8_000_000

    @property
    def reach(self) -> int:
        """The number of consecutive windows that contain a given k-gram."""
        return max(self.window - self.gram, 0) + 1

    def guarantee(self, length: Column) -> Column:
        """Return the number of leading words to fingerprint for a window of `length` words.

        Documents are winnowed once per distinct value, so short items are rounded down to a power of two.
        """
        power_of_two = F.pow(lit(2), F.length(F.bin(length)) - 1).cast("int")
        return when(length == self.window, length).otherwise(power_of_two)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (matched word count), `spans` and `item_ids` for each row of `docs`.

    `benchmark` has `item_id` and `text`. Matching ignores ASCII case and ASCII punctuation. Spans are
    maximal, zero-based word ranges with an exclusive end. Item ids are distinct and sorted.

    A text that is null or has no words matches nothing, on either side, and texts are never truncated.
    An item with a null id produces hits but is not listed. Tied hashes yield the same fingerprint.
    Null ids and duplicate rows in `docs` each get an output row, and duplicate items count once. Empty
    `docs` yields no rows, and an empty `benchmark` yields no hits. Other columns are ignored.
    """
    windows = _build_benchmark_windows(benchmark, settings)
    word_counts, matches = _find_matching_windows(docs, windows, settings)
    classes, class_items = _build_item_classes(windows)
    doc_hits = materialize(
        lookup(matches, classes, ["words"], "inner")
        .groupBy("key")
        .agg(
            spans_to_positions(collect_set("span")).alias("hit"),
            sort_array(collect_set("item_class")).alias("classes"),
        )
        .withColumn("class_set", sha2(to_json("classes"), 256))
    )
    class_sets = doc_hits.select(
        "class_set", explode("classes").alias("item_class")
    ).distinct()
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
        "item_ids"
    )
    items = (
        lookup(class_sets, class_items, ["item_class"], "inner")
        .groupBy("class_set")
        .agg(item_ids)
    )
    hit_positions = coalesce("hit", array())
    return lookup(
        word_counts, lookup(doc_hits, items, ["class_set"], "inner"), ["key"]
    ).select(
        "key.doc_id",
        "n_words",
        size(hit_positions).cast("long").alias("n_hit"),
        positions_to_spans(hit_positions).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a hit, preserving all columns regardless of their names."""
    _, matches = _find_matching_windows(
        docs, _build_benchmark_windows(benchmark, settings), settings
    )
    contaminated = materialize(matches.select("key").distinct())
    return unpack_rows(
        pack_rows(docs, key=document_key()).join(contaminated, "key", "left_anti")
    )


def _tokenize_words() -> Column:
    return extract_matches(ascii_lower(null_to_empty("text")), WORD_PATTERN)


def _build_benchmark_windows(
    benchmark: DataFrame, settings: WinnowingSettings
) -> DataFrame:
    """Return `item_id` and `words` for each distinct sliding window of each benchmark item."""

    def build_windows(words: Column) -> Column:
        n_windows = greatest(
            size(words) - settings.window + 1, least(size(words), lit(1))
        )
        return transform(
            indices(n_windows), lambda start: F.slice(words, start + 1, settings.window)
        )

    return materialize(
        benchmark.select(
            "item_id", explode(let(_tokenize_words(), build_windows)).alias("words")
        ).distinct()
    )


def _build_item_classes(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Map each window's `words` to an `item_class` (a digest of its items), and each class to its `item_ids`."""
    digest = array(
        *(bit_xor(xxhash64(lit(half), "item_id")) for half in ("high", "low"))
    )
    classes = materialize(windows.groupBy("words").agg(digest.alias("item_class")))
    representatives = classes.groupBy("item_class").agg(F.min("words").alias("words"))
    class_items = lookup(windows, representatives, ["words"], "inner").groupBy(
        "item_class"
    )
    return classes, class_items.agg(collect_set("item_id").alias("item_ids"))


def _find_matching_windows(
    docs: DataFrame, windows: DataFrame, settings: WinnowingSettings
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts (`key`, `n_words`) and all window matches (`key`, `span`, `words`)."""
    windows = windows.select(
        "words", settings.guarantee(size("words")).alias("guarantee")
    )
    guarantees = windows.agg(collect_set("guarantee")).first()[0] or [settings.window]

    fingerprints, n_fingerprints = _build_benchmark_fingerprints(
        windows, guarantees, settings
    )
    doc_fingerprints = _winnow(docs, guarantees, settings)
    if n_fingerprints <= settings.broadcast_fingerprints:
        fingerprints = broadcast(fingerprints)
    else:
        doc_fingerprints = _apply_bloom_filter(
            doc_fingerprints, fingerprints, n_fingerprints, settings
        )
        fingerprints = fingerprints.hint("merge")

    # Keep each row's first fingerprint even without a hit, to preserve the row's word count.
    is_hit = isnotnull("lengths")
    candidates = materialize(
        doc_fingerprints.join(fingerprints, "fingerprint", "left")
        .filter(col("is_first") | is_hit)
        .withColumn("passage", when(is_hit, col("passage")))
        .drop("fingerprint")
    )
    start = col("start") + col("offset")
    candidate_windows = (
        candidates.withColumn("length", explode("lengths"))
        .withColumn("offset", explode(indices(lit(settings.reach))))
        .filter(col("offset") + col("length") <= size("passage"))
        .select(
            "key",
            span(start, start + col("length")).alias("span"),
            F.slice("passage", col("offset") + 1, "length").alias("words"),
        )
    )
    return candidates.filter("is_first").select("key", "n_words"), lookup(
        candidate_windows, windows, ["words"], "left_semi"
    )


def _build_benchmark_fingerprints(
    windows: DataFrame, guarantees: list[int], settings: WinnowingSettings
) -> tuple[DataFrame, int]:
    """Return each distinct benchmark `fingerprint` with its window `lengths`, and the fingerprint count."""
    prefix_hashes = (
        when(
            col("guarantee") == guarantee,
            _window_min_hashes(col("words"), guarantee, settings.gram)[0],
        )
        for guarantee in guarantees
    )
    fingerprints = windows.groupBy(coalesce(*prefix_hashes).alias("fingerprint"))
    fingerprints = fingerprints.agg(collect_set(size("words")).alias("lengths"))
    fingerprints, metrics = materialize_measured(fingerprints, count=count("*"))
    return fingerprints, metrics["count"]


def _apply_bloom_filter(
    doc_fingerprints: DataFrame,
    fingerprints: DataFrame,
    n_fingerprints: int,
    settings: WinnowingSettings,
) -> DataFrame:
    """Keep the `doc_fingerprints` that may be in `fingerprints`; other `is_first` rows are kept with a null passage.

    This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): a fingerprint sets five bits of one
    word, so a membership test needs a single lookup.
    """
    word_no = pmod(
        "fingerprint", min(n_fingerprints // 4 + 1, settings.filter_words)
    ).alias("word_no")
    bits = (
        expr(f"shiftleft(1L, int(shiftright(xxhash64(fingerprint), {6 * n}) & 63))")
        for n in range(5)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = materialize(
        fingerprints.groupBy(word_no).agg(bit_or(mask).alias("word"))
    )
    might_contain = col("word").bitwiseAND(mask) == mask
    filtered = (
        doc_fingerprints.select("*", word_no)
        .join(broadcast(bloom_filter), "word_no", "left")
        .filter(col("is_first") | might_contain)
    )
    return filtered.withColumn("passage", when(might_contain, col("passage"))).select(
        *doc_fingerprints.columns
    )


def _window_min_hashes(words: Column, window_size: int, gram_size: int) -> Column:
    """Return the minimum k-gram hash of each sliding window of `window_size` words."""
    gram_size = min(gram_size, window_size)

    def aggregate_windows(
        values: Column, width: int, combine: Callable[..., Column]
    ) -> Column:
        def combine_at(start: Column) -> Column:
            return combine(
                get(values, start),
                *(get(values, start + offset) for offset in range(1, width)),
            )

        return (
            transform(indices(size(values) - width + 1), combine_at)
            if width > 1
            else values
        )

    word_hashes = transform(words, lambda word: xxhash64(word))
    gram_hashes = let(
        word_hashes, lambda hashes: aggregate_windows(hashes, gram_size, xxhash64)
    )
    return let(
        gram_hashes,
        lambda hashes: aggregate_windows(hashes, window_size - gram_size + 1, least),
    )


def _winnow(
    docs: DataFrame, guarantees: list[int], settings: WinnowingSettings
) -> DataFrame:
    """Return each selected `fingerprint` with the `start` of its first window and the `passage` covering its windows.

    In repetitive text, a fingerprint can persist for more than `reach` windows; it is then selected again.
    The steps after the minimum hashes use no lambdas, so Spark fuses them with the join in whole-stage
    codegen and slices a passage only for a hit.
    """

    def compute_min_hashes(words: Column) -> Column:
        minima = (
            _window_min_hashes(words, guarantee, settings.gram)
            for guarantee in guarantees
        )
        return struct(words.alias("words"), array(*minima).alias("passes"))

    start = col("start")
    fingerprint = col("fingerprint")
    has_changed = ~fingerprint.eqNullSafe(get("minima", start - 1))
    is_repeated = fingerprint.eqNullSafe(get("minima", start - settings.reach))
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", inline_struct(let(_tokenize_words(), compute_min_hashes)))
        .select("key", "words", posexplode("passes").alias("pass_no", "minima"))
        .select("*", posexplode_outer("minima").alias("start", "fingerprint"))
        .filter(has_changed | is_repeated)
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            (col("pass_no") + zeroifnull(start) == 0).alias("is_first"),
            "fingerprint",
            "start",
            F.slice("words", start + 1, settings.reach + settings.window - 1).alias(
                "passage"
            ),
        )
    )
