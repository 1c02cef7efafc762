"""Test token counts against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.tokens import DEFAULT_TOKENIZER, MergeTable, count_tokens
from tests.llm.corpus import (
    make_document,
    create_test_df,
    make_edge_case_documents,
    load_sample_rows,
    count_rows_by,
)
from tests.support import get_sample_data_dir

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "'",
    "'s",
    "'LL",
    "a",
    "the",
    "Été",
    "12",
    ".",
    ",",
    "!",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        MergeTable([(b"b", b"c"), (b"a", b"b"), (b"ab", b"c")]).count_merges(b"abc")
        == 1
    )
    assert MergeTable([(b"a", b"a"), (b"aa", b"a")]).count_merges(b"aaa") == 2
    assert MergeTable([(b"a", b"a"), (b"a", b"aa")]).count_merges(b"aaa") == 1
    assert MergeTable([]).count_merges(b"") == 0


def test_counts_match_reference_tokenizer_on_random_unicode(spark, library_count):
    rng = random.Random(0)
    whitespace = [
        character for character in map(chr, range(0x3100)) if character.isspace()
    ]

    def sample_fragment() -> str:
        code_points = (
            rng.randrange(256),
            rng.randrange(0xD800),
            rng.randrange(0xE000, 0x32000),
        )
        return rng.choice(
            [*rng.sample(FRAGMENTS, 6), rng.choice(whitespace), *map(chr, code_points)]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randrange(25)))
        for _ in range(10_000)
    ]
    counts_df = count_tokens(
        create_test_df(
            spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
        )
    )
    assert [
        texts[row.doc_id]
        for row in counts_df.collect()
        if row.n_tokens != library_count(texts[row.doc_id])
    ] == []


def test_counts_match_reference_tokenizer_on_edge_cases(spark, library_count):
    rows = [
        *make_edge_case_documents(),
        make_document(1, "a<|endoftext|> b <|endoftext|>"),
    ]
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), library_count(row["text"]))
        for row in rows
    ]
    assert count_rows_by(count_tokens(create_test_df(spark, rows)), "*") == Counter(
        expected
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_test_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_test_df(spark, [])).isEmpty()


def test_job_matches_reference_tokenizer(spark, library_count):
    expected_counts = {
        row["doc_id"]: library_count(row["text"])
        for row in load_sample_rows("documents")
    }
    actual = count_rows_by(
        jobs.token_counts(spark, get_sample_data_dir("sf0.01")),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    assert actual == Counter(
        (doc_id, count, count > 512) for doc_id, count in expected_counts.items()
    )
