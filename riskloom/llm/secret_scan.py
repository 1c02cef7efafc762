"""Credential detection using known patterns and randomness tests.

Every long run of base64 characters goes through the tests in `randomness`. Runs for which randomness
is rejected are treated as ordinary text, and the rest are reported. Rejection thresholds are computed
over the whole corpus to control the false discovery rate. Each encoding and length bucket has its own
threshold, since the tests have far more power on long strings than on short ones.

Everything runs as Spark SQL expressions. Texts are read once and never shuffled, and no secret is
stored: intermediates and results contain only offsets and hashes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    map_from_arrays,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.arrays import let
from riskloom.llm.randomness import (
    assess_randomness,
    evidence_level,
    compute_rejection_levels,
)
from riskloom.llm.text import extract_match_spans, null_to_empty
from riskloom.runtime import materialize

RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose matches are secrets when capture `group` has at least `min_length` characters."""

    pattern: str
    min_length: int
    group: int = 0


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        group=2,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}", 16),
    "hex": SecretPattern("[0-9a-f]{32,}", 32),
}


@dataclass(frozen=True)
class SecretRules:
    """Known secret patterns by kind (`shapes`) and thresholds for the randomness tests.

    Strings below `min_length` characters or `min_bits` of capacity are too short to test reliably.
    `false_discovery_rate` is the tolerated fraction of rejected strings that are actually random.
    """

    shapes: Mapping[str, SecretPattern] = field(default_factory=SECRET_PATTERNS.copy)
    min_length: int = 20
    min_bits: float = 96.0
    false_discovery_rate: float = 0.02


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with `kind`, `start` and exclusive `end` in code points.

    Matches of a known pattern are always reported, leftmost and non-overlapping within their kind.
    Strings that pass the randomness tests are added as `RANDOM_KIND` unless a pattern has the same span.
    Spans are sorted by start, with ties broken by pattern order and `RANDOM_KIND` last.

    Null or empty texts have no spans, and texts are never truncated. Each distinct string counts as one
    hypothesis. Rows with null ids and duplicate rows are preserved, empty input produces empty
    output, and other columns are ignored.
    """
    text = null_to_empty("text")
    kinds = [*rules.shapes, RANDOM_KIND]
    pattern_spans = concat(
        *(
            _find_pattern_spans(text, rule, kind_index)
            for kind_index, rule in enumerate(rules.shapes.values())
        )
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            pattern_spans.alias("shaped"),
            _find_candidates(text, rules).alias("candidates"),
        )
    )

    hypotheses = (
        scanned.select(inline("candidates"))
        .select("family", "level", "value_hash")
        .distinct()
    )
    # Safe to collect: one row per encoding and power-of-two length bucket, so a few hundred at most.
    thresholds = compute_rejection_levels(
        hypotheses, ["family"], rules.false_discovery_rate
    ).collect()
    threshold_map = map_from_arrays(
        lit([row.family for row in thresholds]), lit([row.level for row in thresholds])
    )

    def is_random(candidate: Column) -> Column:
        return coalesce(
            candidate["level"]
            < threshold_map.cast("map<string, int>")[candidate["family"]],
            lit(True),
        )

    def label_span(span: Column) -> Column:
        kind = lit(kinds)[span["order"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    random_spans = _exclude_known_spans(
        F.filter("candidates", is_random), col("shaped"), kinds.index(RANDOM_KIND)
    )
    return scanned.select(
        "doc_id",
        transform(sort_array(concat("shaped", random_spans)), label_span).alias(
            "spans"
        ),
    )


def _sortable_span(start: Column, kind_index: int, end: Column) -> Column:
    return struct(
        start.cast("int").alias("start"),
        lit(kind_index).alias("order"),
        end.cast("int").alias("end"),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern, kind_index: int) -> Column:
    matches = extract_match_spans(text, rule.pattern, rule.group)
    valid_matches = F.filter(
        matches, lambda match: length(match["value"]) >= rule.min_length
    )
    return transform(
        valid_matches,
        lambda match: _sortable_span(match["start"], kind_index, match["end"]),
    )


def _find_candidates(text: Column, rules: SecretRules) -> Column:
    """Return the span, hash, test `family` and evidence `level` of each string long enough to test."""

    def score_match(match: Column) -> Column:
        def build_candidate(assessment: Column) -> Column:
            length_bucket = length(F.bin(length(match["value"])))
            candidate = struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                xxhash64(match["value"]).alias("value_hash"),
                concat_ws("/", assessment["encoding"], length_bucket).alias("family"),
                evidence_level(assessment["p_value"]).alias("level"),
            )
            return when(assessment["bits"] >= rules.min_bits, candidate)

        return let(assess_randomness(match["value"]), build_candidate)

    base64_matches = extract_match_spans(
        text, f"[A-Za-z0-9+/_-]{{{rules.min_length},}}={{0,2}}"
    )
    return array_compact(transform(base64_matches, score_match))


def _exclude_known_spans(spans: Column, known_spans: Column, kind_index: int) -> Column:
    """Return `spans` not in `known_spans`. Packing them into integers allows hash lookups instead of pairwise checks."""

    def pack_spans(items: Column) -> Column:
        return transform(
            items, lambda span: shiftleft(span["start"].cast("long"), 32) + span["end"]
        )

    unmatched = array_except(pack_spans(spans), pack_spans(known_spans))
    return transform(
        unmatched,
        lambda packed: _sortable_span(
            shiftright(packed, 32), kind_index, packed.bitwiseAND(2**32 - 1)
        ),
    )
