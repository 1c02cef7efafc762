"""Tests for quality signal counts against a brute-force reference, and for outlier thresholds per language and source."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from riskloom.llm import jobs
from riskloom.llm.quality import (
    COUNT_COLUMNS,
    SIGNALS,
    QualityRules,
    fences,
    evaluate_quality,
    keep_quality,
    build_signal_sketches,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    count_rows_by,
)
from tests.support import get_sample_data_dir

RULES = QualityRules(prior_documents=20)


def _compute_base_signals(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def _compute_signal_ratios(text: str) -> dict[str, tuple[int, int]]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = (
        _compute_base_signals(text)
    )
    n_lines = sum(bool(line.strip()) for line in text.split("\n"))
    return {
        "symbols": (n_symbols, word_chars),
        "capitals": (sum(map(str.isupper, text)), word_chars),
        "duplicate_lines": (n_dup_lines, n_lines),
        "repeated_words": (n_repeat_words, n_words),
        "word_length": (word_chars, n_words),
    }


def _compute_sketch_quantile(values: list[float], probability: float) -> float:
    exact = sorted(values)[math.ceil(probability * len(values)) - 1]
    gamma = 1.01 / 0.99
    return 2 * gamma ** math.ceil(math.log(max(exact, 1e-6), gamma)) / (gamma + 1)


def _expected_failed_signals(
    rows: list[dict], rules: QualityRules
) -> dict[int, list[str]]:
    """Return the failed signals for each document that passes the base rule."""
    keys_by_doc = {
        row["doc_id"]: (row["lang"], row["source"], row["text"])
        for row in rows
        if not _compute_base_signals(row["text"])[-1]
    }
    ratios = {key: _compute_signal_ratios(key[2]) for key in keys_by_doc.values()}
    samples = defaultdict(list)
    for key, doc_ratios in ratios.items():
        for name, (count, total) in doc_ratios.items():
            for depth in range(3):
                samples[name, key[:depth]].append(count / total)

    @cache
    def compute_smoothed_stats(name: str, scope: tuple) -> np.ndarray:
        values = samples[name, scope]
        tail = SIGNALS[name].tail
        lower, upper, median, p01, p99 = (
            _compute_sketch_quantile(values, q)
            for q in (tail, 1 - tail, 0.5, 0.01, 0.99)
        )
        scope_stats = np.array(
            [lower, upper, median, max(upper - lower, (p99 - p01) / 50)]
        )
        if not scope:
            return scope_stats
        parent_stats = compute_smoothed_stats(name, scope[:-1])
        weight = len(values) / (len(values) + rules.prior_documents)
        return (
            weight * scope_stats
            + (1 - weight) * parent_stats
            + [0, 0, 0, weight * (1 - weight) * abs(median - parent_stats[2])]
        )

    def is_outlier(name: str, key: tuple) -> bool:
        (lower, upper, _, spread), (count, total) = (
            compute_smoothed_stats(name, key[:2]),
            ratios[key][name],
        )
        margin = (
            rules.fence_width * spread
            + rules.standard_errors * math.sqrt(SIGNALS[name].grain * count) / total
        )
        return count / total > upper + margin or (
            name == "word_length" and count / total < lower - margin
        )

    return {
        doc_id: [name for name in SIGNALS if is_outlier(name, key)]
        for doc_id, key in keys_by_doc.items()
    }


def _generate_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed).replace(" ", "* ")


def _collect_rejected(evaluated_df) -> dict:
    return {
        row.doc_id: row.failed_signals
        for row in evaluated_df.filter("NOT kept").collect()
    }


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        make_document(n, "".join(rng.choices("ab#  \n", k=rng.randrange(300))))
        for n in range(200)
    ]
    half_repeated = " ".join([*map(str, range(50)), *(f"w{n % 25}" for n in range(50))])
    rows += [
        make_document(300, generate_text(1, 49)),
        make_document(301, generate_text(1, 50)),
        make_document(302, half_repeated),
        make_document(303, half_repeated[2:]),
    ]
    evaluated_df = evaluate_quality(create_test_df(spark, rows))
    assert count_rows_by(
        evaluated_df, "doc_id", *COUNT_COLUMNS, "base_failed"
    ) == Counter((r["doc_id"], *_compute_base_signals(r["text"])) for r in rows)
    assert [_compute_base_signals(row["text"])[-1] for row in rows[-4:]] == [
        True,
        False,
        False,
        True,
    ]
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_same_text_passes_in_one_source_and_fails_in_another(spark):
    rows = [make_document(n, generate_text(n), source="news") for n in range(60)]
    rows += [
        make_document(100 + n, _generate_symbol_heavy_text(n), source="forum")
        for n in range(20)
    ]
    rows += [
        make_document(200 + n, generate_text(n, syllables=12), lang="de", source=None)
        for n in range(20)
    ]
    rows += [
        make_document(300, _generate_symbol_heavy_text(0), source="news"),
        make_document(301, generate_text(0, syllables=12), source="news"),
    ]
    rows += [make_document(302, generate_text(0).upper(), source="news")]
    expected = {300: ["symbols"], 301: ["word_length"], 302: ["capitals"]}
    assert (
        _collect_rejected(evaluate_quality(create_test_df(spark, rows), RULES))
        == expected
    )


def test_thresholds_adapt_to_source_and_stay_stable_with_one_more_document(spark):
    text_generators = {
        "symbols": _generate_symbol_heavy_text,
        "capitals": lambda seed: generate_text(seed).title(),
        "duplicate_lines": lambda seed: generate_text(seed).replace(
            "\n", "\nrefrain\n"
        ),
        "repeated_words": lambda seed: f"{generate_text(seed)} {generate_text(seed, 20)}",
        "word_length": lambda seed: generate_text(seed, syllables=9),
    }
    rows = [make_document(n, generate_text(n), source="plain") for n in range(600)]
    for name, generate in text_generators.items():
        rows += [
            make_document(n, generate(n), name, str(size))
            for size in (99, 100)
            for n in range(size)
        ]
    thresholds = {
        tuple(scope): bounds
        for scope, bounds in fences(
            build_signal_sketches(create_test_df(spark, rows))
        ).collect()
    }
    for name, generate in text_generators.items():
        count, total = _compute_signal_ratios(generate(0))[name]
        assert (
            thresholds["en", "plain"][name].high
            < count / total
            < thresholds[name, "99"][name].high
        )
        assert thresholds[name, "99"][name].high == pytest.approx(
            thresholds[name, "100"][name].high, rel=0.03
        )


def test_failed_signals_match_python_reference_with_strict_thresholds(spark):
    rows = load_sample_rows("documents")
    strict_rules = QualityRules(fence_width=0.1, standard_errors=0.1)
    evaluated_df = evaluate_quality(create_test_df(spark, rows), strict_rules).filter(
        "NOT base_failed"
    )
    expected = _expected_failed_signals(rows, strict_rules)
    assert dict(evaluated_df.select("doc_id", "failed_signals").collect()) == expected
    assert {
        name for failed_signals in expected.values() for name in failed_signals
    } == set(SIGNALS)


def test_small_groups_shrink_toward_language_or_corpus_thresholds(spark):
    rows = [make_document(-n, generate_text(n)) for n in range(3200)] + [
        make_document(-n, generate_text(n, syllables=12), "de") for n in range(1000)
    ]
    rows += [
        make_document(200, generate_text(7, syllables=12), "de", "rare"),
        make_document(201, generate_text(7), "de", "rare"),
    ]
    rows += [
        make_document(202, generate_text(7), None, "rare"),
        make_document(203, _generate_symbol_heavy_text(7), None, "rare"),
    ]
    assert _collect_rejected(evaluate_quality(create_test_df(spark, rows))) == {
        201: ["word_length"],
        203: ["symbols"],
    }


def test_low_quality_duplicates_do_not_shift_thresholds(spark):
    docs_df = create_test_df(
        spark,
        [
            make_document(
                n, generate_text(n) if n < 30 else _generate_symbol_heavy_text(0)
            )
            for n in range(200)
        ]
        + [make_document(0, generate_text(0))],
    )
    filtered_df = keep_quality(docs_df, RULES)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, *range(30)]
    assert filtered_df.first()[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS


def test_batch_evaluation_includes_stored_sketches(spark):
    stored_sketches = build_signal_sketches(
        create_test_df(spark, [make_document(n, generate_text(n)) for n in range(50)]),
        RULES,
    )
    batch_df = create_test_df(
        spark,
        [
            make_document(1, _generate_symbol_heavy_text(1)),
            make_document(2, _generate_symbol_heavy_text(2)),
            make_document(3, generate_text(3)),
        ],
    )
    assert set(
        _collect_rejected(evaluate_quality(batch_df, RULES, stored_sketches))
    ) == {1, 2}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(create_test_df(spark, [])).isEmpty()


def test_quality_job_matches_brute_force_and_quality_labels(spark):
    results_by_doc = {
        row.doc_id: row
        for row in jobs.quality_rules(spark, get_sample_data_dir("sf0.01")).collect()
    }
    expected = {
        row["doc_id"]: _compute_base_signals(row["text"])
        for row in load_sample_rows("documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in results_by_doc.items()} == expected
    expected_failures = _expected_failed_signals(
        load_sample_rows("documents"), QualityRules()
    )
    assert {doc_id for doc_id, row in results_by_doc.items() if row.kept} == {
        doc_id
        for doc_id, failed_signals in expected_failures.items()
        if not failed_signals
    }
    labels = [
        label
        for label in load_sample_rows("labels")
        if not results_by_doc[label["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (label["quality"], results_by_doc[label["doc_id"]].kept) for label in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
