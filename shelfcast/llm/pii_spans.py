"""PII detection by weak supervision, using only DataFrame functions.

1. A single scan of the texts extracts candidate spans, on which regex, gazetteer and context labelers vote.
2. Expectation-maximisation estimates each labeler's reliability from their agreement, without labeled data
   (Ratner et al., 2016). This gives every candidate a probability of being PII.
3. A naive Bayes classifier is trained on those soft labels. It uses a span's shape and adjacent words as well as the
   votes, so it can also detect spans on which every labeler abstains.

Full texts are never shuffled, only candidates and a short context window around them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfcast.functions.windows import cumulative_frame
from shelfcast.llm.pii_labelers import (
    ABSTAIN,
    BASE_PII_TYPES,
    FOR,
    PII_TYPES,
    PiiType,
    labeler_votes,
    passes_check,
)
from shelfcast.operators.joins import union_all
from shelfcast.sources.commits import Commit, Storable
from shelfcast.sources.scratch import materialize

CONTEXT_CHARS = 48
MIN_PROBABILITY = 0.6
# Prior for each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 50
MAX_RELIABILITY = 0.99
# Candidate extraction favours recall, so a candidate with no votes is rarely PII.
NO_VOTE_PROBABILITY = 0.2
# Pseudo-count of candidates used to smooth each feature estimate towards the base rate of its PII type.
PRIOR_CANDIDATES = 10
# Number of hash buckets per PII type and feature. This caps the classifier's size at a few megabytes.
N_FEATURE_BUCKETS = 1 << 14
FEATURES = ("previous_word", "next_word", "shape")

_PII_TYPE_NAMES = [pii_type.name for pii_type in PII_TYPES]


def detect_pii(
    documents: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    classifier: "SpanClassifier | None" = None,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Detect the PII spans in each document.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end``, ``is_base`` and ``probability`` structs.
    Offsets are zero-based code points, with an exclusive end. Spans are sorted by type in ``PII_TYPES`` order, then by
    start. Base spans are returned whenever they pass validation, and may overlap across types. Any other span must
    reach ``min_probability`` and not be contained in another span. If no ``classifier`` is given, one is trained on all
    the documents. The ``keep`` columns follow ``doc_id``; they are shuffled only for rows that have candidates.

    Every input row produces an output row and contributes to the fit, even if its id is null or duplicated. Null and
    empty texts have no spans, long texts are not truncated, and an empty input returns no rows.
    """
    matches = materialize(_find_matches(documents, keep))
    candidates = materialize(_build_candidates(matches))
    scored = (classifier or SpanClassifier.fit(candidates)).score(candidates)
    is_scored_type = ~col("kind").isin([pii_type.name for pii_type in BASE_PII_TYPES])
    accepted = scored.withColumn(
        "is_base", ~is_scored_type & coalesce("passes_check", lit(True))
    )
    accepted = accepted.filter(
        col("is_base") | is_scored_type & (col("probability") >= min_probability)
    )
    spans = coalesce("spans", array()).alias("spans")
    with_spans = matches.filter("has_matches").join(
        _collect_spans(accepted).hint("merge"), "row", "left"
    )
    return union_all([with_spans, matches.filter("NOT has_matches")]).select(
        "kept.*", spans
    )


def train_classifier(documents: DataFrame) -> "SpanClassifier":
    """Train a classifier on all of the unlabeled ``documents``, so other datasets can be scored consistently."""
    return SpanClassifier.fit(
        materialize(_build_candidates(materialize(_find_matches(documents))))
    )


def estimate_reliabilities(
    pattern_counts: Mapping[tuple[int, ...], int], n_labelers: int
) -> list[float]:
    """Estimate each labeler's accuracy by expectation-maximisation over the counts of each vote pattern.

    Patterns with fewer than two votes say nothing about agreement and are excluded. Estimates are floored at chance.
    """
    overlaps = {
        votes: count
        for votes, count in sorted(pattern_counts.items())
        if n_labelers - votes.count(ABSTAIN) > 1
    }
    vote_counts = [
        sum(count for votes, count in overlaps.items() if votes[labeler])
        for labeler in range(n_labelers)
    ]
    reliabilities = [PRIOR_RELIABILITY] * n_labelers
    for _ in range(500):
        weights, correct_counts = (
            list(map(_log_odds, reliabilities)),
            [PRIOR_RELIABILITY * PRIOR_VOTES] * n_labelers,
        )
        for votes, count in overlaps.items():
            pii_probability = 1 / (
                1
                + math.exp(-sum(vote * weight for vote, weight in zip(votes, weights)))
            )
            for labeler, vote in enumerate(votes):
                if vote != ABSTAIN:
                    correct_counts[labeler] += count * (
                        pii_probability if vote == FOR else 1 - pii_probability
                    )
        previous = reliabilities
        reliabilities = [
            min(max(n_correct / (n + PRIOR_VOTES), 0.5), MAX_RELIABILITY)
            for n_correct, n in zip(correct_counts, vote_counts)
        ]
        if math.dist(previous, reliabilities) < 1e-9:
            break
    return reliabilities


@dataclass(frozen=True)
class SpanClassifier(Storable):
    """Span classifier with labeler reliabilities and a log-odds ``weight`` per ``kind``, ``feature`` and ``slot``."""

    reliabilities: list[float]
    weights: DataFrame

    @classmethod
    def fit(cls, candidates: DataFrame) -> Self:
        """Fit on materialized candidates. Only the vote pattern counts (at most 3 ** 6 rows) reach the driver."""
        pattern_counts = {
            tuple(votes): count
            for votes, count in candidates.groupBy("votes").count().collect()
        }
        reliabilities = estimate_reliabilities(
            pattern_counts, len(next(iter(pattern_counts), None) or labeler_votes())
        )

        # Cast to decimal so the sums don't depend on aggregation order.
        label = (
            _sigmoid(_vote_log_odds(reliabilities)).cast("decimal(8, 7)").alias("label")
        )
        exploded = candidates.select(
            "kind", label, posexplode("slots").alias("feature", "slot")
        )
        bucket_stats = exploded.groupBy("kind", "feature", "slot").agg(
            F.sum("label").alias("hits"), F.count("*").alias("n")
        )
        feature_window = Window.partitionBy("kind", "feature")
        base_rate = F.sum("hits").over(feature_window).cast("double") / F.sum("n").over(
            feature_window
        )
        smoothed_rate = (col("hits").cast("double") + PRIOR_CANDIDATES * base_rate) / (
            col("n") + PRIOR_CANDIDATES
        )
        weight = (_column_log_odds(smoothed_rate) - _column_log_odds(base_rate)).alias(
            "weight"
        )
        return cls(
            reliabilities,
            materialize(bucket_stats.select("kind", "feature", "slot", weight)),
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's ``probability`` of being PII."""
        for index, name in enumerate(FEATURES):
            weights = self.weights.filter(col("feature") == index).select(
                "kind", "slot", col("weight").alias(name)
            )
            with_bucket = candidates.withColumn("slot", col("slots")[index])
            candidates = with_bucket.join(broadcast(weights), ["kind", "slot"], "left")
        log_odds = sum(map(zeroifnull, FEATURES), _vote_log_odds(self.reliabilities))
        return candidates.withColumn("probability", _sigmoid(log_odds)).drop(
            "slot", *FEATURES
        )

    def write(self, commit: Commit) -> None:
        commit.manifest["reliabilities"] = self.reliabilities
        commit.write_table("weights", self.weights)

    @classmethod
    def read(cls, commit: Commit) -> Self:
        return cls(commit.manifest["reliabilities"], commit.read_table("weights"))


def _find_matches(documents: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Return each document's ``matches`` for all PII types, and a ``row`` id that is stable once materialized."""
    text = col("text")
    prefilter_cols = {
        pattern: f"sign_{i}"
        for i, pattern in enumerate(
            dict.fromkeys(pii_type.sign for pii_type in PII_TYPES)
        )
    }

    def extract_surfaces(pii_type: PiiType) -> Column:
        return when(
            col(prefilter_cols[pii_type.sign]),
            regexp_extract_all(text, lit(pii_type.pattern), 0),
        ).otherwise(array())

    def extract_gaps(pii_type: PiiType) -> Column:
        return when(size(pii_type.name) > 0, split(text, pii_type.pattern))

    def build_matches(pii_type: PiiType) -> Column:
        def to_match_struct(surface: Column, index: Column) -> Column:
            gap_before, gap_after = (
                col(f"{pii_type.name}_gaps")[index + offset] for offset in (0, 1)
            )
            return struct(
                lit(pii_type.name).alias("kind"),
                index.alias("number"),
                (length(gap_before) + length(surface)).alias("advance"),
                surface.alias("surface"),
                right(gap_before, lit(CONTEXT_CHARS)).alias("before"),
                left(gap_after, lit(CONTEXT_CHARS)).alias("after"),
            )

        return transform(pii_type.name, to_match_struct)

    extracted = (
        documents.select(struct("doc_id", *keep).alias("kept"), text.cast("string"))
        .withColumns(
            {name: text.rlike(pattern) for pattern, name in prefilter_cols.items()}
        )
        .withColumns(
            {pii_type.name: extract_surfaces(pii_type) for pii_type in PII_TYPES}
        )
        .withColumns(
            {f"{pii_type.name}_gaps": extract_gaps(pii_type) for pii_type in PII_TYPES}
        )
    )
    row_id = monotonically_increasing_id().alias("row")
    matched = extracted.select(
        row_id, "kept", concat(*map(build_matches, PII_TYPES)).alias("matches")
    )
    return matched.withColumn("has_matches", size("matches") > 0)


def _build_candidates(matches: DataFrame) -> DataFrame:
    """Explode to one row per match, with its offsets, labeler ``votes`` and feature hash buckets (``slots``)."""
    end = F.sum("advance").over(
        cumulative_frame(Window.partitionBy("row", "kind").orderBy("number"))
    )
    exploded = matches.select("row", inline("matches")).withColumns(
        {"end": end, "passes_check": passes_check()}
    )
    shape = col("surface")
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), ("[0-9]", "9")):
        shape = regexp_replace(shape, pattern, replacement)
    features = {
        "previous_word": lower(regexp_extract("before", r"(\p{L}++)\P{L}*+\z", 1)),
        "next_word": lower(regexp_extract("after", r"\p{L}+", 0)),
        "shape": shape,
    }
    return exploded.select(
        "row",
        "kind",
        (col("end") - length("surface")).alias("start"),
        "end",
        "passes_check",
        array(*labeler_votes().values()).alias("votes"),
        array(
            *(pmod(F.hash(features[name]), lit(N_FEATURE_BUCKETS)) for name in FEATURES)
        ).alias("slots"),
    )


def _collect_spans(accepted: DataFrame) -> DataFrame:
    """Aggregate each row's ``spans`` into a sorted array, dropping non-base spans contained in another span."""
    accepted = accepted.withColumn(
        "order", array_position(lit(_PII_TYPE_NAMES), col("kind"))
    )
    span_window = Window.partitionBy("row").orderBy("start", desc("end"), "order")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filtered = accepted.withColumn("reached", max_previous_end).filter(
        "is_base OR reached IS NULL OR reached < end"
    )
    span = struct("kind", "start", "end", "is_base", "probability").alias("span")
    return filtered.groupBy("row").agg(
        sort_array(collect_list(struct("order", span)))["span"].alias("spans")
    )


def _vote_log_odds(reliabilities: list[float]) -> Column:
    votes = col("votes")
    weighted_sum = sum(
        (
            votes[i] * _log_odds(reliability)
            for i, reliability in enumerate(reliabilities)
        ),
        lit(0.0),
    )
    return when(size(array_remove(votes, ABSTAIN)) > 0, weighted_sum).otherwise(
        _log_odds(NO_VOTE_PROBABILITY)
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _column_log_odds(probability: Column) -> Column:
    """Compute log odds, with an epsilon to keep them finite when all of a type's candidates have probability 0 or 1."""
    return log((probability + 1e-3) / (1 - probability + 1e-3))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
