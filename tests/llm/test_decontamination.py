"""Tests that winnowing finds the same contamination as a brute-force comparison of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import jobs
from riskloom.llm.decontamination import (
    WinnowingSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    count_rows_by,
)
from tests.support import logged_tasks, get_sample_data_dir


def _tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def _brute_force_contamination(
    rows: list[dict], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return the document ID, word count, matched word positions and matched benchmark item IDs for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for row in rows:
        words = _tokenize(row["text"])
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results.append(
            (
                row["doc_id"],
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(item_ids - {None})),
            )
        )
    return results


@pytest.fixture(scope="module")
def corpus() -> tuple[list[dict], list[tuple]]:
    """Return documents and benchmark items.

    Texts with a two-word vocabulary produce hash ties, chance matches and overlaps. Longer texts
    contain injected benchmark passages.
    """
    rng = random.Random(3)

    def generate_small_vocab_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b"]) + rng.choice([" ", ", ", "_"])
            for _ in range(length)
        )

    passage = generate_text(77, 40).split()
    items = [
        (length, generate_small_vocab_text(length))
        for length in (7, 8, 9, 10, 11, 25, 40)
    ]
    items += [
        (50, " ".join(passage)),
        (50, " ".join(passage)),
        (51, " ".join(passage[5:20])),
        (52, "again " * 12),
    ]
    items += [
        (60, None),
        (61, "?!"),
        (62, "école"),
        (63, "two words"),
        (None, "one"),
        (64, generate_text(-1, 40_000)[-90:]),
    ]
    rows = make_edge_case_documents() + [
        make_document(n, generate_small_vocab_text(rng.randrange(40)))
        for n in range(150)
    ]
    excerpts = ["-".join(passage[n : n + 9 + n % 3]) for n in range(28)]
    rows += [
        make_document(
            200 + n, f"{generate_text(n, n % 7)} {excerpt} {generate_text(n, n % 2)}"
        )
        for n, excerpt in enumerate(excerpts)
    ]
    return [*rows, rows[-1], make_document(None, " ".join(passage).upper())], items


@pytest.mark.parametrize(
    "winnowing",
    [
        WinnowingSettings(),
        WinnowingSettings(gram=2, broadcast_fingerprints=0),
        WinnowingSettings(window=8, gram=8),
    ],
    ids=str,
)
def test_hits_match_brute_force(spark, corpus, winnowing):
    rows, items = corpus
    results = find_contamination(
        create_test_df(spark, rows),
        create_test_df(spark, items, BENCHMARK_SCHEMA),
        winnowing,
    ).collect()
    positions = [
        tuple(position for span in row.spans for position in range(*span))
        for row in results
    ]
    assert [row.n_hit for row in results] == list(map(len, positions))
    actual = [
        (row.doc_id, row.n_words, hit_positions, tuple(row.item_ids))
        for row, hit_positions in zip(results, positions)
    ]
    assert Counter(actual) == Counter(
        _brute_force_contamination(rows, items, winnowing.window)
    )


def _sum_shuffle_writes(stages: dict, metric: str) -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {metric} Written"]
        for tasks in stages.values()
        for task in tasks
    )


def test_prompt_shared_by_all_items_does_not_cause_join_explosion(spark, tmp_path):
    prompt, count = generate_text(0, 30), 600
    items = [(n, f"{prompt} {generate_text(n + 1, 12)}") for n in range(count)] + [
        (count, generate_text(-2, 10))
    ]
    rows = [
        make_document(
            n,
            f"{prompt} {generate_text(n + 1, n % 3 * 6)} {generate_text(-2, n % 2 * 10)}",
        )
        for n in range(count)
    ]
    with logged_tasks(spark, tmp_path):
        result = find_contamination(
            create_test_df(spark, rows), create_test_df(spark, items, BENCHMARK_SCHEMA)
        ).toArrow()
    item_ids_by_doc = dict(
        zip(result["doc_id"].to_pylist(), result["item_ids"].to_pylist())
    )
    assert item_ids_by_doc == {n: list(range(count + n % 2)) for n in range(count)}
    output_row_counts = re.findall(
        r'"Name":"number of output rows","Value":"(\d+)"',
        (tmp_path / "events").read_text(),
    )
    assert max(map(int, output_row_counts)) < count * count / 4


def test_non_broadcast_join_shuffles_less_than_half_the_text_size(spark, tmp_path):
    docs_df, benchmark_df = (
        jobs.read_table(name, spark, get_sample_data_dir("sf0.01"))
        for name in ("documents", "benchmark")
    )
    with logged_tasks(spark, tmp_path) as stages:
        assert (
            find_contamination(
                docs_df, benchmark_df, WinnowingSettings(broadcast_fingerprints=0)
            )
            .toArrow()
            .num_rows
            == 1000
        )
    assert (
        _sum_shuffle_writes(stages, "Bytes")
        < sum(len(row["text"]) for row in load_sample_rows("documents")) / 2
    )


def test_only_contaminated_rows_are_dropped(spark, corpus):
    rows, items = corpus
    docs_df = create_test_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, create_test_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert count_rows_by(clean_df, "doc_id") == Counter(
        (doc_id,)
        for doc_id, _, hit_positions, _ in _brute_force_contamination(rows, items)
        if not hit_positions
    )


def test_empty_inputs_return_no_rows_or_no_hits(spark):
    assert find_contamination(
        create_test_df(spark, []), create_test_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        create_test_df(spark, [make_document(1, generate_text(1))]),
        create_test_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert list(map(tuple, result_df.collect())) == [(1, 120, 0, [], [])]


def test_contamination_job_matches_brute_force(spark):
    def hash_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    items = [tuple(item.values()) for item in load_sample_rows("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hash_ids(item_ids),
            bool(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in _brute_force_contamination(
            load_sample_rows("documents"), items
        )
    ]
    assert count_rows_by(
        jobs.benchmark_contamination(spark, get_sample_data_dir("sf0.01")), "*"
    ) == Counter(expected)
    assert any(row[-1] for row in expected)
