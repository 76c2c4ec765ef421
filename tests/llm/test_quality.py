"""Test quality signals against a Python reference, and predictions against labels not used for training."""

import math
import random
from itertools import product

import numpy as np
import pytest
import regex

from shelfcast.llm.quality_signals import compute_quality_signals
from shelfcast.llm.quality_votes import (
    BAD,
    GOOD,
    QUALITY_RULES,
    fit_label_model,
    score_quality,
)
from shelfcast.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_documents,
    generate_prose,
)
from tests.llm.plain import reference_base_counts

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_counts_match_reference_on_edge_cases_and_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *(
            "a b c a b c",
            "a a a a",
            "a a a",
            "a b\nc a b c d b c d",
            "x\nx\n x\n\n\n \n \nx\r\nX",
            "#*$%&|<>+",
        ),
        *(" ".join(unique_words[:size]) for size in (49, 50)),
        *(" ".join(unique_words[:size] + unique_words[:15]) for size in (44, 45)),
    ]
    rows = [*enumerate(texts), *generate_edge_case_documents()]
    scored_df = score_quality(documents(spark, rows))
    assert sort_rows(scored_df.select("doc_id", *BASE_COLUMNS)) == sort_rows(
        (n, *reference_base_counts(text)) for n, text in rows
    )
    assert scored_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_label_model_recovers_true_accuracies_from_synthetic_votes():
    accuracy_on_good = (0.95, 0.9, 0.7, 0.85)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.75)

    def compute_likelihood(votes: tuple, label: int, accuracies: tuple) -> float:
        vote_probs = (
            {label: 0.7 * accuracy, -label: 0.7 * (1 - accuracy), 0: 0.3}
            for accuracy in accuracies
        )
        return math.prod(map(dict.get, vote_probs, votes))

    pattern_counts = {
        votes: round(
            1e8
            * (
                0.7 * compute_likelihood(votes, GOOD, accuracy_on_good)
                + 0.3 * compute_likelihood(votes, BAD, accuracy_on_bad)
            )
        )
        for votes in product((-1, 0, 1), repeat=4)
    }
    model = fit_label_model(pattern_counts, 4)
    estimates = (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
    assert estimates == pytest.approx(
        (0.7, *accuracy_on_good, *accuracy_on_bad), abs=0.01
    )


@pytest.mark.parametrize("n_junk", [0, 3, 20, 150])
def test_keeps_prose_that_fails_one_rule_and_rejects_junk(spark, n_junk):
    clean = [generate_prose(seed, 120 + seed) for seed in range(200)]
    unpunctuated = [
        generate_prose(seed, 150).replace(".", "") for seed in range(200, 205)
    ]
    # Synthetic junk: pipe-delimited words, words with trailing symbols, and all-caps words.
    corruptions = [
        lambda word: f"{word * 2} |",
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
    ]
    junk = [
        " ".join(map(corrupt, generate_prose(seed, 100).split()))
        for seed in range(n_junk)
        for corrupt in corruptions
    ]
    scored_rows = (
        score_quality(documents(spark, list(enumerate(clean + unpunctuated + junk))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [True] * 205 + [False] * len(junk)
    assert all(BAD in row.votes for row in scored_rows[200:205])


def reference_votes(text: str) -> list[int]:
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    counts = dict(zip(BASE_COLUMNS, reference_base_counts(text))) | {
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_short_words": sum(word.isalpha() and len(word) <= 3 for word in words),
        "n_non_letters": len(regex.findall(r"[^\p{L}\s]", text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
        "n_lines": len(lines),
        "n_sentence_lines": sum(line.rstrip()[-1] in ".!?" for line in lines),
    }
    ratios = [counts[rule.count] / counts[rule.per] for rule in QUALITY_RULES]
    return [
        (rule.typical[0] <= ratio <= rule.typical[1])
        - (not rule.tolerable[0] <= ratio <= rule.tolerable[1])
        for rule, ratio in zip(QUALITY_RULES, ratios)
    ]


def reference_posteriors(votes: np.ndarray) -> np.ndarray:
    """Compute posteriors by expectation-maximisation on a vote matrix with one row per document."""
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    posteriors = (votes != BAD).all(axis=1).astype(float)
    for _ in range(200):
        prior = (posteriors.sum() + 8) / (len(posteriors) + 10)
        accuracy_on_good = (posteriors @ voted_good + 8) / (
            posteriors @ (votes != 0) + 10
        )
        accuracy_on_bad = ((1 - posteriors) @ voted_bad + 8) / (
            (1 - posteriors) @ (votes != 0) + 10
        )
        likelihood_ratios = (
            np.maximum(accuracy_on_good / (1 - accuracy_on_bad), 1) ** voted_good
            * np.minimum((1 - accuracy_on_good) / accuracy_on_bad, 1) ** voted_bad
        )
        odds = prior / (1 - prior) * likelihood_ratios.prod(axis=1)
        posteriors = odds / (1 + odds)
    return posteriors


def test_votes_posteriors_and_predictions_match_reference_on_partially_corrupted_texts(
    spark,
):
    # Vary the corruption rate so that many rules abstain or disagree.
    rng, corruptions = random.Random(6), [
        str.upper,
        "{}###".format,
        "{} | 42".format,
        lambda word: word.rstrip(".") * 3,
    ]

    def generate_corrupted_text(seed: int) -> str:
        rate = rng.random() ** 3
        selected = rng.sample(corruptions, 2)
        text = generate_prose(seed, rng.randrange(40, 200))
        return regex.sub(
            r"\S+",
            lambda match: (
                rng.choice(selected)(match[0]) if rng.random() < rate else match[0]
            ),
            text,
        )

    texts = [generate_corrupted_text(seed) for seed in range(300)]
    scored_rows = (
        score_quality(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    posteriors = reference_posteriors(
        np.array(votes := [reference_votes(text) for text in texts])
    )
    assert [row.votes for row in scored_rows] == votes
    assert [row.quality_probability for row in scored_rows] == pytest.approx(
        posteriors, abs=1e-6
    )
    expected_kept = [
        posterior >= 0.5 and not reference_base_counts(text)[-1]
        for text, posterior in zip(texts, posteriors)
    ]
    assert [row.kept for row in scored_rows] == expected_kept and 50 < sum(
        expected_kept
    ) < 280


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []


def test_query_matches_reference_counts_and_labels(
    spark, sample_dir, sample_documents, quality_labels
):
    scored_rows = quality_verdicts(spark, sample_dir).collect()
    assert sort_rows(row[:7] for row in scored_rows) == sort_rows(
        (n, *reference_base_counts(text)) for n, text in sample_documents
    )
    labeled_rows = [
        row
        for row in scored_rows
        if not row.base_failed and row.doc_id in quality_labels
    ]
    assert [row.kept for row in labeled_rows] == [
        quality_labels[row.doc_id] == 1 for row in labeled_rows
    ]


def test_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, sample_dir):
    plan = (
        compute_quality_signals(read_table(spark, sample_dir, "documents"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (plan.count(r"\S+"), plan.count("sort_array")) == (1, 1)
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
