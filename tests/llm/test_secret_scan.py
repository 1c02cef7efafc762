"""Tests for secret spans against a brute-force reference, and for the error rates of the randomness tests.

All credentials in this file are fake.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, col, inline

from riskloom.llm import jobs
from riskloom.llm.randomness import (
    ENCODINGS,
    assess_randomness,
    compute_rejection_levels,
)
from riskloom.llm.secret_scan import RANDOM_KIND, find_secrets
from tests.llm.corpus import (
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import get_sample_data_dir

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
NON_SECRET_TOKENS = [
    "Donaudampfschifffahrtsgesellschaft",
    "internationalisations",
    "getElementsByClassName",
    "AbstractSingletonProxyFactoryBean",
    "org/wiki/List_of_rivers_by_length",
    "how-to-bake-bread-in-2024-at-home",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "12345678901234567890123456",
    "aB3" * 12,
    "-" * 40,
]


def _find_pattern_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def _compute_p_value(token: str, char_classes: tuple[str, ...]) -> float:
    def normal_sf(z: float) -> float:
        return math.erfc(z / math.sqrt(2)) / 2

    def chi_square_p_value(bins) -> float:
        expected = [len(token) * len(chars) / len(alphabet) for chars in bins]
        statistic = sum(
            (sum(map(token.count, chars)) - mean) ** 2 / mean
            for chars, mean in zip(bins, expected)
        )
        variance = 2 / 9 / (len(bins) - 1)
        return normal_sf(
            (math.cbrt(statistic / (len(bins) - 1)) - 1 + variance)
            / math.sqrt(variance)
        )

    alphabet = "".join(char_classes)
    products = [
        a * b
        for a, b in pairwise(
            alphabet.index(char) - (len(alphabet) - 1) / 2 for char in token
        )
    ]
    scores = sum(math.copysign(1, product) for product in products), 12 * sum(
        products
    ) / (len(alphabet) ** 2 - 1)
    serial_p_values = (
        2 * normal_sf(abs(score) / math.sqrt(len(products))) for score in scores
    )
    return min(
        4
        * min(
            chi_square_p_value(alphabet),
            chi_square_p_value(char_classes),
            *serial_p_values,
        ),
        1,
    )


def _keys(count: int) -> list[tuple[str, str]]:
    rng = random.Random(5)
    return [
        (
            name,
            "".join(rng.choices("".join(char_classes), k=rng.choice([26, 31, 40, 90]))),
        )
        for name, char_classes in ENCODINGS.items()
        for _ in range(count)
    ]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "AKIA",
        "ABC123",
    ]
    parts += [
        "é\U0001f600",
        "0123456789abcdef",
        "abcdef012345678",
        "x.y",
        "to\N{KELVIN SIGN}en=",
        "password=",
    ]
    rows = make_edge_case_documents() + [
        make_document(n, "".join(rng.choices(parts, k=40))) for n in range(400)
    ]
    rows += [
        make_document(500, "token=secret = abcdefgh"),
        make_document(501, f"AKIA{'B' * 11} AKIA{'B' * 12}"),
    ]
    rows += [make_document(502, "token=12345678 " * 3000)]
    actual = [
        (
            row.doc_id,
            tuple(tuple(span) for span in row.spans if span.kind != RANDOM_KIND),
        )
        for row in find_secrets(create_test_df(spark, rows)).collect()
    ]
    assert Counter(actual) == Counter(
        (row["doc_id"], _find_pattern_spans(row["text"])) for row in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(SECRET_PATTERNS)


def test_reports_random_keys_once_and_ignores_non_secrets(spark):
    keys = [key for _, key in _keys(60)]
    non_secrets = NON_SECRET_TOKENS + [
        "".join(generate_text(seed, 10).split()) for seed in range(400)
    ]
    texts = [f"é\U0001f600 see {value}, please" for value in keys + non_secrets]
    spans_by_doc = dict(
        find_secrets(
            create_test_df(
                spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
            )
        ).collect()
    )
    detections = [
        [text[span.start : span.end] for span in spans_by_doc[doc_id]]
        for doc_id, text in enumerate(texts)
    ]
    assert sum(
        reported == [key] for reported, key in zip(detections, keys)
    ) >= 0.96 * len(keys)
    assert not any(detections[len(keys) :])


def test_encodings_are_inferred_and_p_values_are_valid_for_random_strings(spark):
    keys_df = spark.createDataFrame(_keys(300), "name string, key string")
    results = keys_df.select(
        "name", inline(array(assess_randomness(col("key"))))
    ).toPandas()
    assert (results.name == results.encoding)[results.name != "base64"].mean() > 0.98
    assert all(
        (results.p_value <= alpha).mean() <= 1.5 * alpha for alpha in (0.01, 0.05, 0.2)
    )


def test_p_values_match_python_reference_across_chunk_boundaries(spark):
    rng = random.Random(6)
    alphabet = "".join(ENCODINGS["base64"])
    tokens = [key for _, key in _keys(20)] + [
        token for token in NON_SECRET_TOKENS if token.isalnum()
    ]
    tokens += [
        "".join(rng.choices(alphabet, k=length))
        for length in (4095, 4096, 4097, 8192, 13_000) * 6
    ]
    results = (
        spark.createDataFrame(zip(tokens), "token string")
        .select("token", assess_randomness(col("token")))
        .collect()
    )
    for token, result in results:
        assert result.p_value == pytest.approx(
            _compute_p_value(token, ENCODINGS[result.encoding]), rel=0.004
        )


def test_million_character_token_is_scanned_in_full(spark):
    token = base64.b64encode(random.Random(8).randbytes(750_000)).decode()
    texts = [
        f"data:image/png;base64,{token}",
        f"data:image/png;base64,{token[:-5000]}{'A' * 5000}",
    ]
    spans_by_doc = dict(
        find_secrets(
            create_test_df(
                spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
            )
        ).collect()
    )
    assert {
        doc_id: list(map(tuple, spans)) for doc_id, spans in spans_by_doc.items()
    } == {0: [(RANDOM_KIND, 22, 1_000_022)], 1: []}


def test_rejection_levels_match_benjamini_hochberg(spark):
    rng = random.Random(2)
    families = {
        name: [
            math.floor(-8 * math.log2(rng.random() ** (8 if n < n_non_random else 1)))
            for n in range(300)
        ]
        for name, n_non_random in {"short": 250, "long": 20}.items()
    } | {"quiet": [0, 3, 9]}
    expected = {}
    for name, levels in families.items():
        for rank, level in enumerate(sorted(levels, reverse=True), start=1):
            if 2 ** (-level / 8) <= 0.05 * rank / len(levels):
                expected[name] = level
    levels_df = spark.createDataFrame(
        [(name, x) for name in families for x in families[name]],
        "family string, level int",
    )
    assert (
        dict(compute_rejection_levels(levels_df, ["family"], 0.05).collect())
        == expected
    )
    assert expected["short"] < expected["long"]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(create_test_df(spark, [])).isEmpty()


def test_secret_scan_job_counts_and_hashes_pattern_spans(spark):
    results_by_doc = {
        row.doc_id: row
        for row in jobs.secret_scan(spark, get_sample_data_dir("sf0.01")).collect()
    }
    for document in load_sample_rows("documents"):
        row, spans = results_by_doc[document["doc_id"]], _find_pattern_spans(
            document["text"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
