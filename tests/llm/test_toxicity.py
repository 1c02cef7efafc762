"""Test the classifier chain's accuracy on held-out data. The abusive words are synthetic."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from riskloom.llm import jobs, toxicity
from riskloom.llm.sparse_logistic import SparseMatrix, fit_logistic
from riskloom.llm.toxicity import (
    ClassifierChain,
    TrainingSettings,
    fit_chain,
    sample_labelled_examples,
)
from tests.llm.corpus import (
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import pairwise_auc

CATEGORIES = ["rude", "threat", "toxic"]
EXAMPLES_SCHEMA = "text string, rude int, threat int, toxic int"


def _make_example(seed: int) -> tuple:
    rng = random.Random(seed)
    rude = int(rng.random() < 0.2)
    threat = int(rng.random() < 0.15)
    abusive_words = [rng.choice(["Zyxwog", "zyxwogish", "quxx"])] * rude + [
        "vhrax!"
    ] * threat
    return (
        " ".join([generate_text(seed + 50_000, 30), *abusive_words]),
        rude,
        threat,
        rude | threat,
    )


def _compute_reference_scores(chain: ClassifierChain, text: str | None) -> list[float]:
    def hash_term(term: str, salt: int = 0) -> int:
        polynomial = sum(
            ord(letter) * pow(0x9E3779B97F4A7C15, n % 64 + 1, 2**64)
            for n, letter in enumerate(term)
        )
        return (polynomial + salt) % 2**64 >> 42

    runs = groupby(
        (text or "").lower(),
        lambda character: unicodedata.category(character)[0] in "LMN",
    )
    words = ["".join(run) for is_word, run in runs if is_word]
    terms = [
        [
            hash_term(w, 0xBF58476D1CE4E5B9),
            *(hash_term(w[:n]) for n in (3, 5, 7) if len(w) >= n),
        ]
        for w in words
    ]
    window_scores = []
    for start in range(0, max(len(words) - 64, 1), 64):
        counts, probabilities = (
            Counter(
                term for word_terms in terms[start : start + 128] for term in word_terms
            ),
            {},
        )
        for classifier in chain.links:
            log_odds = classifier.intercept + sum(
                w * math.sqrt(counts[term])
                for term, w in zip(classifier.terms, classifier.weights)
            )
            log_odds += sum(
                weight * probabilities[category]
                for category, weight in classifier.category_weights.items()
            )
            probabilities[classifier.category] = 1 / (1 + math.exp(-log_odds))
        window_scores.append(probabilities.values())
    return list(map(max, zip(*window_scores)))


@pytest.fixture(scope="module")
def chain(spark):
    edge_cases = [
        (None, 0, 0, 0),
        ("", 0, 0, 0),
        ("quxx", None, 0, 1),
        _make_example(0),
        _make_example(0),
    ]
    return fit_chain(
        spark.createDataFrame(
            [*map(_make_example, range(400)), *edge_cases], EXAMPLES_SCHEMA
        ),
        CATEGORIES,
        TrainingSettings(folds=2),
    )


def test_solver_converges_to_optimum_or_raises():
    rng = np.random.default_rng(0)
    matrix = rng.random((2000, 700)) < 0.05
    train_mask = rng.random(2000) < 0.8
    labels = rng.random(2000) < 1 / (1 + np.exp(2 - 4 * matrix[:, :3].sum(axis=1)))
    features = SparseMatrix(*np.nonzero(matrix), np.ones(matrix.sum()), matrix.shape)
    _, weights, probabilities = fit_logistic(features, labels, train_mask, l2=0.5)
    residuals = (probabilities - labels) * train_mask
    assert np.abs([*(residuals @ matrix + 0.5 * weights), residuals.sum()]).max() < 1e-4
    assert min(weights[:3]) > 2
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_logistic(features, labels, train_mask, l2=0.5, max_steps=2)


def test_predicts_all_categories_on_held_out_texts(spark, chain):
    held_out = {seed: _make_example(seed) for seed in range(1000, 1300)}
    scored_rows = chain.score(
        create_test_df(
            spark,
            [make_document(seed, example[0]) for seed, example in held_out.items()],
        )
    ).collect()
    is_correct = [
        [int(p > 0.5) for p in row[1:]] == list(held_out[row.doc_id][1:])
        for row in scored_rows
    ]
    assert sum(is_correct) >= 0.98 * len(held_out)
    assert [list(classifier.category_weights) for classifier in chain.links] == [
        [],
        ["rude"],
        ["rude", "threat"],
    ]


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, chain):
    rows = [*make_edge_case_documents(), make_document(1, f"{'calm ' * 50_000}VHRAX")]
    scored_rows = (
        ClassifierChain.from_json(chain.to_json())
        .score(create_test_df(spark, rows))
        .collect()
    )
    assert len(scored_rows) == len(rows)
    assert [row.doc_id for row in scored_rows if row.toxic_probability > 0.5] == [1]
    assert chain.score(create_test_df(spark, [])).isEmpty()


def test_scores_match_sliding_window_reference(spark, chain):
    rng = random.Random(2)
    words = ["Zyxwog", "zyxwogish,", "quxx", "vhrax!", *generate_text(5, 100).split()]
    texts = [
        " ".join(rng.choices(words, k=length))
        for length in (1, 63, 64, 65, 128, 129, 192, 193, 700) * 5
    ]
    texts += [
        row["text"]
        for row in make_edge_case_documents()
        if len(row["text"] or "") < 5000
    ]
    for row in chain.score(
        create_test_df(
            spark, [make_document(*id_and_text) for id_and_text in enumerate(texts)]
        )
    ).collect():
        assert row[1:] == pytest.approx(
            _compute_reference_scores(chain, texts[row.doc_id]), abs=1e-12
        )


def test_word_associated_with_clean_texts_lowers_score(spark):
    label_by_suffix = {"quxx": 1, "quxx glossary": 0, "": 0, "glossary": 0}
    examples = [
        (f"{generate_text(seed, 30)} {suffix}", 0, 0, label)
        for seed in range(80)
        for suffix, label in label_by_suffix.items()
    ]
    chain = fit_chain(spark.createDataFrame(examples, EXAMPLES_SCHEMA), ["toxic"])
    scored_df = chain.score(
        create_test_df(
            spark,
            [
                make_document(label, f"{generate_text(999, 30)} {suffix}")
                for suffix, label in label_by_suffix.items()
            ],
        )
    )
    assert all(
        round(probability) == label for label, probability in scored_df.collect()
    )


def test_learns_latent_categories_from_single_label(spark):
    examples = [
        example
        for example in map(_make_example, range(600))
        if not (example[1] and example[2])
    ]
    chain = fit_chain(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA),
        ["toxic"],
        TrainingSettings(learned_kinds=3),
    )
    docs = [
        make_document(n, f"{generate_text(n, 30)} {word}")
        for n, word in enumerate(["zyxwog", "quxx", "vhrax", ""])
    ]
    predictions = [
        [round(probability) for probability in row[1:]]
        for row in chain.score(create_test_df(spark, docs)).collect()
    ]
    assert sorted(predictions) == [
        [0, 0, 0, 0],
        [0, 0, 1, 1],
        [0, 1, 0, 1],
        [1, 0, 0, 1],
    ]


def test_downstream_classifiers_train_on_out_of_fold_predictions(spark, monkeypatch):
    rng = random.Random(1)
    captured_predictions = []
    original_fit = toxicity._fit_link
    random_examples = [
        (generate_text(seed, 40, syllables=2), *[rng.randrange(2)] * 3)
        for seed in range(200)
    ]

    def spy_on_fit(category, labels, upstream_predictions, *args):
        if category == "toxic":
            captured_predictions.extend(zip(upstream_predictions["rude"], labels))
        return original_fit(category, labels, upstream_predictions, *args)

    monkeypatch.setattr(toxicity, "_fit_link", spy_on_fit)
    overfit_settings = TrainingSettings(folds=2, min_lift=1.0, min_evidence=0.0)
    chain = fit_chain(
        spark.createDataFrame(random_examples, EXAMPLES_SCHEMA),
        ["rude", "toxic"],
        overfit_settings,
    )
    train_scores_df = chain.score(
        create_test_df(
            spark, [make_document(label, text) for text, label, *_ in random_examples]
        )
    )
    assert (
        pairwise_auc(
            *zip(*train_scores_df.select("rude_probability", "doc_id").collect())
        )
        > 0.95
    )
    assert pairwise_auc(*zip(*captured_predictions)) < 0.65


@pytest.mark.parametrize(
    "examples, expected",
    [([], [0, 0, 0]), ([("a", 1, 0, 1), ("b", 1, 0, 1)], [1, 0, 1])],
)
def test_categories_without_both_classes_get_constant_models(spark, examples, expected):
    chain = fit_chain(spark.createDataFrame(examples, EXAMPLES_SCHEMA), CATEGORIES)
    assert chain.score(create_test_df(spark, [make_document(1, "c")])).first()[
        1:
    ] == pytest.approx(expected, abs=1e-6)


def test_labelled_sample_respects_size_limit(spark):
    docs_df = create_test_df(spark, [make_document(n, "text") for n in range(100)])
    labels_df = spark.range(100).selectExpr(
        "id AS doc_id", "nullif(id % 4, 3) % 2 AS toxic"
    )
    assert [
        sample_labelled_examples(docs_df, labels_df.union(labels_df), limit).count()
        for limit in (10, 500)
    ] == [10, 75]


def test_training_examples_are_deduplicated_and_capped(spark):
    examples_df = spark.createDataFrame(
        [*map(_make_example, range(30))] * 2, EXAMPLES_SCHEMA
    )
    deduplicated_dfs = [
        toxicity._deduplicate_examples(
            examples_df, CATEGORIES, TrainingSettings(max_examples=limit)
        )
        for limit in (10, 50)
    ]
    assert [df.count() for df in deduplicated_dfs] == [10, 30]


def test_job_flags_held_out_toxic_documents_even_when_padded_with_clean_text(
    spark, tmp_path
):
    rng = random.Random(0)
    docs_by_id = {row["doc_id"]: row for row in load_sample_rows("documents", "sf0.1")}
    labels = {
        row["doc_id"]: row["toxic"] for row in load_sample_rows("labels", "sf0.1")
    }
    held_out = [docs_by_id[doc_id] for doc_id in labels if doc_id % 4 == 0]
    clean_words_by_lang = {row["lang"]: [] for row in held_out}
    for row in held_out:
        clean_words_by_lang[row["lang"]] += row["text"].split() * (
            not labels[row["doc_id"]]
        )

    def pad_with_clean_words(row: dict) -> dict:
        start = rng.randrange(len(clean_words_by_lang[row["lang"]]) - 5000)
        return make_document(
            -1 - row["doc_id"],
            " ".join(
                [row["text"], *clean_words_by_lang[row["lang"]][start : start + 5000]]
            ),
        )

    create_test_df(
        spark, [*map(docs_by_id.get, labels), *map(pad_with_clean_words, held_out)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    train_labels_df = spark.createDataFrame(
        labels.items(), "doc_id long, toxic int"
    ).filter("doc_id % 4 != 0")
    train_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    predictions = dict(
        jobs.toxicity_chain(spark, str(tmp_path)).select("doc_id", "toxic").collect()
    )
    y_true = np.array([labels[row["doc_id"]] for row in held_out], bool)
    for doc_ids in (
        [row["doc_id"] for row in held_out],
        [-1 - row["doc_id"] for row in held_out],
    ):
        y_pred = np.array([predictions[doc_id] for doc_id in doc_ids])
        assert y_pred[y_true].mean() > 0.9
        assert y_pred[~y_true].mean() < 0.02
