"""Quality filtering by weak supervision, using only DataFrame functions.

Each rule labels a document good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy on
good and on bad documents without labeled data (Dawid and Skene, 1979). Documents are then filtered on their
posterior probability of being good, so a single failed rule does not automatically reject a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from shelfcast.llm.quality_signals import compute_quality_signals
from shelfcast.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one row per distinct vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Prior for every estimate, and its strength as a pseudo-count of documents.
PRIOR_ACCURACY, PRIOR_DOCUMENTS = 0.8, 10


class QualityRule(NamedTuple):
    """A rule on the ratio of two counts: votes good within ``typical``, bad outside ``tolerable``, else abstains."""

    name: str
    count: str
    per: str
    typical: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the rule's vote expression. The rule abstains when the denominator is zero or null."""
        ratio = try_divide(self.count, self.per)
        return (
            when(ratio.between(*self.typical), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


# Thresholds follow those published for Gopher (Rae et al., 2021) and FineWeb (Penedo et al., 2024) where available.
QUALITY_RULES = (
    QualityRule(
        "symbols", "n_symbols", "n_words", typical=(0, 0.02), tolerable=(0, 0.1)
    ),
    QualityRule(
        "words_with_letters",
        "n_letter_words",
        "n_words",
        typical=(0.9, 1),
        tolerable=(0.8, 1),
    ),
    QualityRule(
        "grammatical_words",
        "n_short_words",
        "n_words",
        typical=(0.15, 0.7),
        tolerable=(0.1, 0.9),
    ),
    QualityRule(
        "word_length", "word_chars", "n_words", typical=(3.5, 7), tolerable=(3, 10)
    ),
    QualityRule(
        "non_letters",
        "n_non_letters",
        "word_chars",
        typical=(0, 0.1),
        tolerable=(0, 0.25),
    ),
    QualityRule(
        "capitals", "n_capitals", "word_chars", typical=(0, 0.1), tolerable=(0, 0.3)
    ),
    QualityRule(
        "digits", "n_digits", "word_chars", typical=(0, 0.05), tolerable=(0, 0.2)
    ),
    QualityRule(
        "sentence_lines",
        "n_sentence_lines",
        "n_lines",
        typical=(0.9, 1),
        tolerable=(0.12, 1),
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", typical=(0, 0.1), tolerable=(0, 0.4)
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words",
        "n_words",
        typical=(0, 0.2),
        tolerable=(0, 0.5),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the class prior for good documents, and each rule's accuracy on both classes."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good vs. bad) per vote. Rules no better than chance get zero."""
        return [
            {
                GOOD: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                BAD: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        terms = (
            when(votes[i] == GOOD, weights[GOOD])
            .when(votes[i] == BAD, weights[BAD])
            .otherwise(0.0)
            for i, weights in enumerate(self.evidence())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior_log_odds))))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int, max_iter: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation over the document count of each vote pattern."""
    model = LabelModel(
        PRIOR_ACCURACY, (PRIOR_ACCURACY,) * n_rules, (PRIOR_ACCURACY,) * n_rules
    )
    # Initialise documents with no bad votes as good, which breaks the symmetry between the two latent classes.
    good_counts = {
        votes: float(count * (BAD not in votes))
        for votes, count in pattern_counts.items()
    }
    for _ in range(max_iter):
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        model = LabelModel(
            _smoothed_accuracy(sum(good_counts.values()), sum(bad_counts.values())),
            tuple(
                _estimate_rule_accuracy(good_counts, rule_index, GOOD)
                for rule_index in range(n_rules)
            ),
            tuple(
                _estimate_rule_accuracy(bad_counts, rule_index, BAD)
                for rule_index in range(n_rules)
            ),
        )
        vote_weights, previous = model.evidence(), good_counts
        log_odds = {
            votes: sum(map(dict.get, vote_weights, votes), model.prior_log_odds)
            for votes in pattern_counts
        }
        good_counts = {
            votes: count / (1 + math.exp(-log_odds[votes]))
            for votes, count in pattern_counts.items()
        }
        if all(
            abs(good_counts[votes] - previous[votes]) <= 1e-9 * count
            for votes, count in pattern_counts.items()
        ):
            break
    return model


def _estimate_rule_accuracy(
    counts: Mapping[tuple[int, ...], float], rule_index: int, label: int
) -> float:
    n_correct, n_incorrect = (
        sum(n for votes, n in counts.items() if votes[rule_index] == vote)
        for vote in (label, -label)
    )
    return _smoothed_accuracy(n_correct, n_incorrect)


def _smoothed_accuracy(n_correct: float, n_incorrect: float) -> float:
    return (n_correct + PRIOR_ACCURACY * PRIOR_DOCUMENTS) / (
        n_correct + n_incorrect + PRIOR_DOCUMENTS
    )


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Score each document's quality and flag whether to keep it.

    Returns the ``compute_quality_signals`` columns plus ``votes``, ``quality_probability``, ``base_failed`` and
    ``kept``. A text fails the hard filters if it has fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` percent of them are in repeated n-grams. Any other text is kept if its probability is at
    least ``min_probability``. Rule accuracies are estimated from all documents.

    Every input row produces an output row and contributes to the fit, even if its id is null or duplicated. A null or
    empty text gets no votes and fails the hard filters. Long texts are not truncated, and an empty input returns no
    rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote, not {len(rules)}")
    signals = materialize(compute_quality_signals(documents, keep))
    signals = signals.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(signals.groupBy("votes").count().collect())
    }
    probability = fit_label_model(pattern_counts, len(rules)).posterior(col("votes"))

    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    fails_hard_filters = (col("n_words") < MIN_WORDS) | too_repetitive
    scored = signals.withColumns(
        {"quality_probability": probability, "base_failed": fails_hard_filters}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
