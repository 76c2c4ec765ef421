"""Test the unigram baseline against a Python reference, and the mixing model on invariants and held-out text."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfcast.llm import language_model, recall
from shelfcast.llm.arrays import mix64
from shelfcast.llm.context_mixing import (
    CONFIDENT_COUNT,
    PSEUDO_COUNT,
    REFINER_RATE,
    ContextCounts,
    Evidence,
    Mixer,
    extract_ngrams,
)
from shelfcast.llm.language_model import MixingModel, score_documents
from shelfcast.llm.queries import language_model_scores
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_edge_case_documents,
    generate_prose,
)
from tests.llm.plain import split_lowercase_words

TRAINING_TEXTS = [generate_prose(seed, 400) for seed in range(40)]


def baseline(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized = [
        (doc_id, [*split_lowercase_words(text), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()

    def score(tokens: list) -> float:
        return math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )

    def count_known(tokens: list) -> int:
        return sum(token in counts for token in tokens)

    return [
        (n, is_held_out(n), len(tokens), count_known(tokens), total, score(tokens))
        for n, tokens in tokenized
    ]


def grams_of(*texts: str) -> np.ndarray:
    return extract_ngrams(pa.array([text.encode() for text in texts], pa.binary()))[0]


@pytest.fixture(scope="module")
def model(spark) -> MixingModel:
    return MixingModel.fit(documents(spark, list(enumerate(TRAINING_TEXTS))))


@cache
def counts_of(model_grams: DataFrame) -> ContextCounts:
    return ContextCounts(*np.array(model_grams.collect()).T)


def evidence(model: MixingModel, ngrams: np.ndarray) -> Evidence:
    return Evidence.gather(counts_of(model.grams).branches(ngrams), ngrams)


def reference_evidence(
    train_texts: list[str], ngrams: np.ndarray, leave_out: bool = False
) -> Evidence:
    def iter_bit_contexts(packed_ngrams: np.ndarray):
        for ngram in packed_ngrams.tolist():
            bit_string = f"{ngram:048b}"
            for end in range(40, 48):
                yield [bit_string[40 - 8 * order : end] for order in range(6)], int(
                    bit_string[end]
                )

    counts = Counter(
        (context, bit)
        for contexts, bit in iter_bit_contexts(grams_of(*train_texts))
        for context in contexts
    )
    rows = []
    for contexts, bit in iter_bit_contexts(ngrams):
        bit_counts = [
            [counts[context, value] - (leave_out and value == bit) for value in (0, 1)]
            for context in contexts
        ]
        confidence_level = sum(
            7 * (sum(pair) > 0) + (sum(pair) >= CONFIDENT_COUNT) for pair in bit_counts
        )
        log_odds = [
            math.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
            for zeros, ones in bit_counts
        ]
        rows.append(
            (
                bit,
                int("1" + contexts[0], 2),
                log_odds,
                8 * confidence_level + len(contexts[0]),
            )
        )
    return Evidence(*map(np.array, zip(*rows)))


def reference_byte_costs(mixer: Mixer, features: Evidence) -> np.ndarray:
    """Return the cost of each byte in bits, mixing and refining predictions one bit at a time."""
    weights = mixer.weights.tolist()
    corrections = mixer.corrections.reshape(256, -1).tolist()
    costs = []
    for bit, earlier_bits, log_odds, gate in zip(
        features.bits, features.earlier_bits, features.log_odds.tolist(), features.gates
    ):
        logit = min(
            max(
                sum(weight * odds for weight, odds in zip(weights[gate], log_odds)), -12
            ),
            12,
        )
        knot, fraction = divmod(logit + 12, 1)
        low, high = corrections[earlier_bits][int(knot) : int(knot) + 2]
        prob_one = 1 / (1 + math.exp(-(logit + low + fraction * (high - low))))
        costs.append(-math.log2(prob_one if bit else 1 - prob_one))
    return np.reshape(costs, (-1, 8)).sum(axis=1)


def plain_endings(stream: bytes) -> list[tuple[bytes, slice]]:
    """Return the five-byte context and the slice of each word suffix."""
    return [
        (match[1], slice(*match.span(2)))
        for match in re.finditer(rb"(\S{5})(\S* )", stream)
    ]


def plain_phrases(stream: bytes) -> list[tuple[bytes, slice]]:
    """Return the preceding context and the slice of each phrase."""
    word_ends = [separator.end() for separator in re.finditer(rb"[ \n]", stream)]
    end_ngrams = np.array(
        [int.from_bytes((b"\n" * 5 + stream[:end])[-6:]) for end in word_ends],
        np.uint64,
    )
    boundaries = sorted(
        {
            0,
            len(stream),
            *(
                end
                for end, hashed in zip(word_ends, mix64(end_ngrams))
                if hashed % 16 == 0
            ),
        }
    )
    return [
        (stream[:start][-30:], slice(start, stop))
        for start, stop in pairwise(boundaries)
    ]


def build_reference_recall(train_texts: list[str], split_fn):
    """Return a function that adjusts a text's byte costs for recalled segments, using unhashed lookup keys."""
    continuations = defaultdict(Counter)
    outcomes = defaultdict(Counter)

    def split_segments(text: str) -> list[tuple[bytes, bytes, slice]]:
        stream = b" ".join([*text.encode().lower().split(), b"\n"])
        return [(context, stream[span], span) for context, span in split_fn(stream)]

    def get_gate(counts: Counter) -> tuple:
        return counts.total().bit_length(), 8 * (len(counts) - 1) // counts.total()

    def apply_recall(
        text: str, base_costs: np.ndarray, leave_out: bool = False
    ) -> np.ndarray:
        costs = base_costs.copy()
        for context, segment, span in split_segments(text):
            if counts := continuations[context] - Counter([segment] * leave_out):
                hit_prob = (outcomes[get_gate(counts)][True] + 0.5) / (
                    outcomes[get_gate(counts)].total() + 1
                )
                costs[span] *= segment not in counts
                costs[span.stop - 1] -= math.log2(
                    hit_prob * counts[segment] / counts.total() or 1 - hit_prob
                )
        return costs

    train_pairs = [
        (context, segment)
        for text in train_texts
        for context, segment, _ in split_segments(text)
    ]
    for context, segment in train_pairs:
        continuations[context][segment] += 1
    for context, segment in train_pairs:
        if other_counts := continuations[context] - Counter([segment]):
            outcomes[get_gate(other_counts)][segment in other_counts] += 1
    return apply_recall


def bits_per_byte(model: MixingModel, text: str, mixer: Mixer | None = None) -> float:
    return (mixer or model.mixer).cost_in_bits(evidence(model, grams_of(text))).mean()


def test_ngram_context_resets_between_texts():
    expected = [
        b"\n\n\n\n\na",
        b"\n\n\n\na ",
        b"\n\n\na \n",
        b"\n\n\n\n\n\n",
        b"\n\n\n\n\nb",
        b"\n\n\n\nb ",
    ]
    assert [int(ngram).to_bytes(6) for ngram in grams_of(" A\t\n", "", "b")][
        :6
    ] == expected


def test_ngrams_match_reference_on_short_and_edge_case_texts():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a",
        "",
        "",
        "Bc",
        "d e",
        "\x00",
        "fghi",
        "J",
    ]
    streams = [
        b"\n" * 5 + b" ".join([*text.encode().lower().split(), b"\n"]) for text in texts
    ]
    expected = [
        int.from_bytes(stream[start : start + 6])
        for stream in streams
        for start in range(len(stream) - 5)
    ]
    assert grams_of(*texts).tolist() == expected


def test_scoring_scans_input_once_each_for_ngrams_words_and_scores(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, list(enumerate(TRAINING_TEXTS))).select("doc_id", "text")
    scores = score_documents(
        docs_df.mapInArrow(count_reads, docs_df.schema), col("doc_id") % 7 == 2
    ).collect()
    assert len(scores) == len(TRAINING_TEXTS)
    # A fourth scan counts the training rows.
    assert rows_read.value == 4 * len(TRAINING_TEXTS)


def test_word_recall_extends_beyond_five_byte_context(spark):
    # Each word ends one training text, so the end-of-text marker costs the same after both.
    fitted_model = MixingModel.fit(
        documents(spark, [(1, "anationala " * 50), (2, "bnationalb " * 50)])
    )
    seen, unseen = sorted(
        fitted_model.score(
            documents(spark, [(1, "anationala"), (2, "anationalb")])
        ).collect()
    )
    assert seen.score > unseen.score + 2


@pytest.mark.parametrize(
    "hot_bytes, broadcast_bytes", [(1 << 20, 1 << 20), (640, 20_000)]
)
def test_recall_matches_reference_and_distinguishes_duplicate_text(
    spark, monkeypatch, hot_bytes, broadcast_bytes
):
    monkeypatch.setattr(recall, "HOT_BYTES", hot_bytes)
    passage = generate_prose(70, 150)
    train_texts = [
        *TRAINING_TEXTS[:6],
        *TRAINING_TEXTS[:1] * 4,
        TRAINING_TEXTS[1],
        *(f"{generate_prose(n, 90)} {passage}" for n in (71, 72)),
        "",
    ]
    held_out_texts = [
        TRAINING_TEXTS[2].upper(),
        generate_prose(80, 400),
        generate_prose(80, 400),
        f"{passage} {generate_prose(81, 90)}",
        "x" * 500,
        "",
    ]
    docs_df = documents(spark, list(enumerate(train_texts + held_out_texts)))
    is_train = col("doc_id") < len(train_texts)
    fitted_model = MixingModel.fit(docs_df.filter(is_train))
    scores = sorted(fitted_model.score(docs_df, broadcast_bytes, is_train).collect())

    ngrams = np.unique(grams_of(*train_texts, *held_out_texts))
    costs = reference_byte_costs(
        fitted_model.mixer, reference_evidence(train_texts, ngrams)
    )
    recall_suffixes, recall_phrases = (
        build_reference_recall(train_texts, split_fn)
        for split_fn in (plain_endings, plain_phrases)
    )
    expected = [
        recall_phrases(
            text,
            recall_suffixes(text, costs[np.searchsorted(ngrams, grams_of(text))]),
            leave_out=n < len(train_texts),
        ).sum()
        for n, text in enumerate(train_texts + held_out_texts)
    ]
    assert [row.score / -math.log10(2) for row in scores] == pytest.approx(
        expected, rel=1e-5
    )
    # Held-out duplicates lower neither each other's cost nor that of the training text they duplicate.
    duplicate_costs, unique_costs = (
        [scores[n].bits_per_byte for n in doc_ids]
        for doc_ids in ([0, 1, 6, 10, 14], [2, 3, 4, 15, 16])
    )
    assert 10 * max(duplicate_costs) < min(unique_costs)


def test_distributed_counts_match_local_counts(model):
    ngrams = grams_of(*TRAINING_TEXTS)
    assert sorted(model.grams.collect()) == sorted(Counter(ngrams.tolist()).items())
    expected = ContextCounts(ngrams, np.ones_like(ngrams)).branches(ngrams)
    assert np.array_equal(model.short_counts.value.branches(ngrams), expected[:, :3])


def test_leave_one_out_excludes_ngram_from_its_own_evidence():
    ngrams = grams_of(TRAINING_TEXTS[0])
    actual = Evidence.gather(
        ContextCounts(ngrams, np.ones_like(ngrams)).branches(ngrams),
        ngrams,
        leave_out=True,
    )
    expected = reference_evidence(TRAINING_TEXTS[:1], ngrams, leave_out=True)
    assert np.array_equal(actual.gates, expected.gates)
    assert np.allclose(actual.log_odds, expected.log_odds, atol=1e-5)


def test_context_counts_do_not_collide_regardless_of_bucketing(spark, monkeypatch):
    # Synthetic noise in which nearly all long contexts are distinct.
    noise = "".join(
        random.Random(3).choices("abcdefghijklmnopqrstuvwxyz0123456789é ", k=12_000)
    )
    train_texts = [noise[:10_000], TRAINING_TEXTS[0]]
    eval_texts = [noise[10_000:], noise[:500] * 2, TRAINING_TEXTS[1], ""]
    train_df, eval_df = (
        documents(spark, list(enumerate(texts))) for texts in (train_texts, eval_texts)
    )
    fitted_model = MixingModel.fit(train_df)
    costs = reference_byte_costs(
        fitted_model.mixer, reference_evidence(train_texts, grams_of(*eval_texts))
    )
    base_costs = np.split(
        costs, np.cumsum([len(grams_of(text)) for text in eval_texts])[:-1]
    )
    adjusted_costs = map(
        build_reference_recall(train_texts, plain_endings), eval_texts, base_costs
    )
    expected = np.array(
        [
            (n, -bits.sum() * math.log10(2), bits.mean())
            for n, bits in enumerate(adjusted_costs)
        ]
    )
    assert np.array(sorted(fitted_model.score(eval_df).collect())) == pytest.approx(
        expected, rel=1e-5
    )

    monkeypatch.setattr(language_model, "GRAMS_PER_BUCKET", 1_000)
    bucketed_model = MixingModel.fit(train_df)
    assert np.array_equal(
        bucketed_model.mixer.parameters(), fitted_model.mixer.parameters()
    )
    for broadcast_bytes in (0, 20_000):
        assert np.array(
            sorted(bucketed_model.score(eval_df, broadcast_bytes).collect())
        ) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("context", [b" the ", b"\n\n\n\n\n", b"zq#\xc3x"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    costs = model.mixer.cost_in_bits(evidence(model, ngrams))
    assert (2**-costs).sum() == pytest.approx(1, abs=1e-4)


def test_mixing_and_refinement_each_reduce_held_out_cost(model):
    text = generate_prose(99, 5_000)
    unrefined_mixer = Mixer(model.mixer.weights, Mixer.untrained().corrections)
    full_cost, unrefined_cost, untrained_cost = (
        bits_per_byte(model, text, mixer)
        for mixer in (None, unrefined_mixer, Mixer.untrained())
    )
    assert full_cost < unrefined_cost < untrained_cost
    assert full_cost < 2.2
    assert bits_per_byte(model, "".join(random.Random(1).sample(text, len(text)))) > 5


@pytest.mark.parametrize("n_shards", [3, 40])
def test_parameter_averaging_ignores_shards_without_updates(
    spark, monkeypatch, n_shards
):
    # Only one n-gram predicts a byte with the bit prefix 1111, so only one shard updates that prefix's corrections.
    train_df = documents(spark, [(1, TRAINING_TEXTS[0]), (2, "😀")])
    monkeypatch.setattr(
        language_model,
        "GRAMS_PER_SHARD",
        len(set(grams_of(TRAINING_TEXTS[0]))) / n_shards,
    )
    corrections = MixingModel.fit(train_df, passes=1).mixer.corrections.reshape(256, -1)
    assert corrections[0b11111].sum() == pytest.approx(
        -REFINER_RATE * 0.5 / math.sqrt(1.25), rel=1e-4
    )


def test_score_sums_log_probabilities_over_entire_text(spark, model):
    rows = generate_edge_case_documents()
    recall_suffixes = build_reference_recall(TRAINING_TEXTS, plain_endings)
    texts = [(n, text or "") for n, text in rows]
    costs = [
        (
            n,
            recall_suffixes(
                text, model.mixer.cost_in_bits(evidence(model, grams_of(text)))
            ),
        )
        for n, text in texts
    ]
    expected = [(n, -bits.sum() * math.log10(2), bits.mean()) for n, bits in costs]
    assert_same_rows(model.score(documents(spark, rows)).collect(), expected)


def test_baseline_handles_edge_cases_and_training_excludes_held_out_documents(
    spark, model
):
    rows = [*enumerate(TRAINING_TEXTS, 1000), *generate_edge_case_documents()]
    is_held_out = col("doc_id").isNull() | ~col("doc_id").between(1000, 1999)
    scores = score_documents(documents(spark, rows), is_held_out).collect()
    assert_same_rows(
        [row[:6] for row in scores],
        baseline(rows, lambda n: n not in range(1000, 2000)),
    )
    expected = model.score(documents(spark, rows), learned=~is_held_out).collect()
    assert_same_rows([(row.doc_id, *row[6:]) for row in scores], expected)


def test_every_byte_costs_eight_bits_without_training_data(spark):
    (row,) = score_documents(documents(spark, [(1, "two words")]), lit(True)).collect()
    assert row == (
        1,
        True,
        3,
        0,
        0,
        0.0,
        pytest.approx(-88 * math.log10(2)),
        pytest.approx(8),
    )
    assert score_documents(documents(spark, []), lit(False)).collect() == []


def test_query_matches_baseline_and_assigns_junk_lower_likelihood(
    spark, sample_dir, sample_documents, quality_labels
):
    scores = language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in scores],
        baseline(sample_documents, lambda n: zlib.crc32(b"%d" % n) % 7 == 2),
    )
    held_out_rows = [row for row in scores if row.held_out]
    junk_costs, good_costs = (
        [
            row.bits_per_byte
            for row in held_out_rows
            if quality_labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert fmean(good_costs) < min(2.8, fmean(junk_costs))
