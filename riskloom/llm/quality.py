"""Quality rules whose thresholds adapt to each language and source.

Typical values differ between corpora: German has longer words than English, and forums have more
symbols than newspapers. So instead of fixed cutoffs, each signal gets outlier fences (Tukey-style) around
two quantiles of the document's language and source. Unlike percentile trimming, fences reject nothing
from a clean source. Everything runs as Spark SQL expressions, and no text is shuffled.

Quantiles from small samples are unreliable. Source quantiles are therefore shrunk towards the language's,
and those towards the corpus's, with a group's own weight growing smoothly with its document count.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    map_from_entries,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm import quantile_sketch
from riskloom.llm.arrays import (
    spans_to_positions,
    inline_struct,
    indices,
    let,
    span,
    filter_to_duplicates,
)
from riskloom.llm.rows import unpack_rows
from riskloom.llm.text import NON_WHITESPACE_PATTERN, extract_matches, null_to_empty
from riskloom.operators.joins import lookup
from riskloom.runtime import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 3
# If the typical range has near-zero width, the spread falls back to a fraction of the range between these extreme quantiles.
_FAR_TAIL, _FAR_RANGE_SHARE = 0.01, 0.02
_BLENDED_STATS = ("lower", "upper", "median", "spread")


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio of two text counts. High values are flagged, and low ones too if `two_sided`.

    The typical range excludes a `tail` fraction of documents at each end, which must exceed the fraction of
    low-quality documents this signal detects. `grain` is roughly how much one event adds to the numerator.
    """

    numerator: str
    denominator: str
    tail: float = 0.25
    grain: int = 1
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return try_divide(self.numerator, self.denominator)

    def standard_error(self) -> Column:
        """Return the standard error of the ratio, assuming independent events."""
        return try_divide(sqrt(self.grain * col(self.numerator)), self.denominator)


# Repetition signals use narrow tails: most texts have no repetition, and the base rule removes the most repetitive.
SIGNALS = {
    "symbols": Signal("n_symbols", "word_chars"),
    "capitals": Signal("n_capitals", "word_chars"),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", tail=0.02),
    "repeated_words": Signal(
        "n_repeat_words", "n_words", tail=0.02, grain=2 * _NGRAM_SIZE
    ),
    "word_length": Signal("word_chars", "n_words", two_sided=True),
}


@dataclass(frozen=True)
class QualityRules:
    """Settings for the fixed base rule and the adaptive outlier fences.

    Each fence lies `fence_width` times the spread outside the typical range, and a document fails if it is
    more than `standard_errors` standard errors beyond a fence. A group of n documents gets the weight
    n / (n + `prior_documents`) when blended with its parent group.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    fence_width: float = 3.0
    standard_errors: float = 2.0
    prior_documents: float = 100.0
    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    previous_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, the `COUNT_COLUMNS`, `base_failed`, `kept` and `failed_signals` for each row of `docs`.

    Fences are learned from all texts that pass the base rule, merged with `previous_sketches`
    from `build_signal_sketches` if given. Texts are deduplicated per language and source when
    learning the fences, so duplicates cannot skew them.

    A null or empty text has no words and fails the base rule. A null `lang` or `source` forms its own
    group, and a null `doc_id` is passed through. Texts are never truncated. A value exactly on a
    fence passes. Duplicate rows each get the same result, empty input returns no rows, and other
    columns are ignored.
    """
    evaluated_df = _apply_quality_rules(
        _compute_text_metrics(docs, struct("doc_id"), rules), rules, previous_sketches
    )
    return unpack_rows(
        evaluated_df, *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def keep_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    previous_sketches: DataFrame | None = None,
) -> DataFrame:
    """Filter `docs` to the rows that pass `evaluate_quality`, preserving all columns regardless of their names.

    Rows that pass the base rule are materialized with their counts until the fences are known. This is cheaper
    than computing the counts twice, or shuffling the texts to join them to the results.
    """
    metrics_df = _compute_text_metrics(docs, struct("*"), rules).filter(
        "NOT base_failed"
    )
    return unpack_rows(
        _apply_quality_rules(metrics_df, rules, previous_sketches).filter("kept")
    )


def build_signal_sketches(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per `signal` and `scope` (language, source), to store for evaluating later batches."""
    return _build_sketches(_compute_text_metrics(docs, struct("doc_id"), rules), rules)


def fences(sketches: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute `fences` for each `scope` in `sketches`: a map from each signal to its `low` and `high` threshold."""
    rollup_scopes = explode(array(*(F.slice("scope", 1, depth) for depth in (2, 1, 0))))
    merged = quantile_sketch.merge(
        sketches.withColumn("pool", rollup_scopes), ["pool", "signal"]
    )
    tail = coalesce(
        *(
            when(col("signal") == name, signal.tail)
            for name, signal in rules.signals.items()
        )
    )
    probabilities = {
        "lower": tail,
        "upper": 1 - tail,
        "median": 0.5,
        "least": _FAR_TAIL,
        "most": 1 - _FAR_TAIL,
    }
    spread = expr(f"greatest(upper - lower, {_FAR_RANGE_SHARE}D * (most - least))")
    pooled_stats = quantile_sketch.quantiles(
        merged, ["pool", "signal"], probabilities
    ).withColumn("spread", spread)

    def blend_stats(parent: Column, child: Column) -> Column:
        """Shrink `child` towards `parent`, widening the spread to reflect uncertainty when their medians differ."""
        weight = child["n_values"] / (child["n_values"] + rules.prior_documents)
        blended = {
            name: weight * child[name] + (1 - weight) * parent[name]
            for name in _BLENDED_STATS
        }
        blended["spread"] += (
            weight * (1 - weight) * F.abs(child["median"] - parent["median"])
        )
        return struct(*(value.alias(name) for name, value in blended.items()))

    def stats_at_depth(depth: int) -> Column:
        return F.max(when(size("pool") == depth, struct("n_values", *_BLENDED_STATS)))

    margin = rules.fence_width * col("usual.spread")
    limits = struct(
        (col("usual.lower") - margin).alias("low"),
        (col("usual.upper") + margin).alias("high"),
    )
    return (
        lookup(
            sketches.select("scope").distinct().withColumn("pool", rollup_scopes),
            pooled_stats,
            ["pool"],
            "inner",
        )
        .groupBy("scope", "signal")
        .agg(
            blend_stats(
                blend_stats(stats_at_depth(0), stats_at_depth(1)), stats_at_depth(2)
            ).alias("usual")
        )
        .groupBy("scope")
        .agg(map_from_entries(collect_list(struct("signal", limits))).alias("fences"))
    )


def _apply_quality_rules(
    metrics_df: DataFrame, rules: QualityRules, previous_sketches: DataFrame | None
) -> DataFrame:
    metrics_df = materialize(metrics_df)
    sketches = _build_sketches(metrics_df, rules)
    sketches = materialize(
        sketches
        if previous_sketches is None
        else sketches.unionByName(previous_sketches)
    )

    def flag_outlier(name: str, signal: Signal) -> Column:
        limits = col("fences")[name]
        tolerance = rules.standard_errors * signal.standard_error()
        too_high = signal.value() - tolerance > limits["high"]
        too_low = signal.value() + tolerance < limits["low"]
        return when(too_high | (too_low & signal.two_sided), name)

    return (
        lookup(metrics_df, materialize(fences(sketches, rules)), ["scope"])
        .withColumn(
            "failed_signals",
            array_compact(
                array(*(flag_outlier(*item) for item in rules.signals.items()))
            ),
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
    )


def _build_sketches(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    signal_cols = [signal.value().alias(name) for name, signal in rules.signals.items()]
    distinct_df = (
        metrics_df.filter("NOT base_failed")
        .select("scope", "text_hash", *signal_cols)
        .distinct()
    )
    unpivoted_df = distinct_df.unpivot("scope", list(rules.signals), "signal", "value")
    return quantile_sketch.build_sketch(unpivoted_df, ["scope", "signal"], "value")


def _compute_text_metrics(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    text = null_to_empty("text")
    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    return docs.select(
        passthrough.alias("row"),
        array(col("lang").cast("string"), col("source").cast("string")).alias("scope"),
        xxhash64(text).alias("text_hash"),
        inline_struct(_text_counts(text)),
    ).withColumn("base_failed", too_short | too_repetitive)


def _text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": size(spans_to_positions(_repeated_ngram_spans(words))),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        extract_matches(text, NON_WHITESPACE_PATTERN),
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _repeated_ngram_spans(words: Column) -> Column:
    """Return the spans of the word trigrams that occur more than once.

    Each trigram is packed into an integer (hash in the high bits, start in the low bits), so sorting finds the few
    candidate duplicates cheaply. Only those are compared word by word, so hash collisions do not affect the result.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"),
            span(start, start + _NGRAM_SIZE).alias("span"),
        )

    starts = indices(size(words) - _NGRAM_SIZE + 1)
    codes = transform(
        starts,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = transform(
        filter_to_duplicates(codes, lambda code: shiftright(code, 32)), decode_ngram
    )
    return filter_to_duplicates(candidates, lambda candidate: candidate["words"])[
        "span"
    ]
