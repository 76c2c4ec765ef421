"""Vectorized context-mixing model over arrays of byte n-grams (Mahoney, 2005; Veness et al., 2017).

An *n-gram* is a byte and the ``ORDER`` bytes before it, packed into an integer. The byte is predicted bit by bit.
Each predictor uses some of the preceding bytes, plus the current byte's bit prefix, as its context, and keeps exact
counts of the zeros and ones seen there. A gate selects the weights that mix the predictors' log odds, and an adaptive
probability map (APM) refines the result. Words and phrases, which are longer than an n-gram, are hashed for ``recall``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    WHITE_SPACE,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    batch_ranges_by_size,
    mix64,
    to_bytes,
)
from shelfcast.llm.key_tables import IntHashTable

ORDER = 5
# One predictor per context length, in bytes.
CONTEXT_LENGTHS = range(ORDER + 1)
# Words contain no whitespace, so a line feed can serve as both start padding and the end-of-text marker.
BOUNDARY = b"\n"
# Average number of words per phrase (a power of two), and the number of preceding bytes used as its context.
PHRASE_WORDS, PHRASE_CONTEXT_BYTES = 16, 30
# Highest set bit of every word hash, so that words and n-grams can share one cost table.
WORD_KEY_FLAG = 1 << 61

N_PREDICTORS = len(CONTEXT_LENGTHS)
# Another byte first differs from an n-gram's last byte at one of eight bits, or matches it exactly.
N_BRANCHES = 9
# The gate index encodes how many predictors have seen their context at all, and how many at least this often.
CONFIDENT_COUNT = 12
N_GATES = 8 * (N_PREDICTORS + 1) ** 2
PSEUDO_COUNT = 0.4
MAX_LOG_ODDS = 12
N_KNOTS = 2 * MAX_LOG_ODDS + 2
GRAMS_PER_STEP = 256
MIXER_RATE, REFINER_RATE = 0.05, 0.02

# Scoring batch sizes, chosen to fit in the CPU cache.
BYTES_AT_ONCE, GRAMS_AT_ONCE = 1 << 16, 1024

_NORMALIZATION_TABLE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE)).lower()


def extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the offsets of the texts.

    Each text is normalized to its lowercase words, each followed by a space, and then an end-of-text marker.
    """
    normalized = (
        text.translate(_NORMALIZATION_TABLE) + b" " for text in to_bytes(texts)
    )
    data = np.frombuffer(BOUNDARY.join([BOUNDARY * 7, *normalized, b""]), np.uint8)
    is_space = data == ord(" ")
    follows_word = ~(is_space | (data == ord(BOUNDARY)))[:-1]
    # Keep seven padding bytes before the first text, so that every text byte ends a full 8-byte window.
    stream = data[1:][follows_word | ~is_space[1:]]
    offsets = np.flatnonzero(stream[6:] == ord(BOUNDARY))
    ngrams = np.ndarray(offsets[-1], ">i8", stream, strides=1).astype(np.int64)
    ngrams &= (1 << 8 * (ORDER + 1)) - 1
    # A text's first n-grams overlap the previous text, so replace those bytes with boundary padding.
    text_idx, position = np.nonzero(np.diff(offsets)[:, None] > np.arange(ORDER))
    leading_idx = offsets[text_idx] + position
    text_mask = (0x100 << 8 * position) - 1
    ngrams[leading_idx] = (
        ngrams[leading_idx] & text_mask
        | int.from_bytes(BOUNDARY * (ORDER + 1)) & ~text_mask
    )
    return ngrams, offsets


def _find_word_ends(ngrams: np.ndarray) -> np.ndarray:
    last_bytes = ngrams.astype(np.uint8)
    return np.flatnonzero((last_bytes == ord(" ")) | (last_bytes == ord(BOUNDARY)))


def extract_word_suffixes(
    ngrams: np.ndarray, word_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and stop of each word suffix, and the hash of its word.

    A suffix is everything after the word's first ``ORDER`` bytes, including the trailing space.
    """
    stops = word_ends + 1
    starts = np.append(0, stops[:-1]) + ORDER
    long_enough = np.flatnonzero(starts < stops)
    starts = starts[long_enough]
    stops = stops[long_enough]
    hashes = _mix_int64(ngrams[starts]) + _hash_spans(ngrams, starts, stops)
    return starts, stops, hashes & WORD_KEY_FLAG - 1 | WORD_KEY_FLAG


def split_phrases(
    ngrams: np.ndarray, word_ends: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the phrase offsets, a 64-bit hash of each phrase's context, and a combined hash of context and phrase.

    Uses content-defined chunking: a phrase ends at the end of its text, or at a word whose last bytes hash to a
    multiple of ``PHRASE_WORDS``.
    """
    end_ngrams = ngrams[word_ends]
    is_cut = _mix_int64(end_ngrams) & PHRASE_WORDS - 1 == 0
    offsets = np.append(
        0, word_ends[is_cut | (end_ngrams.astype(np.uint8) == ord(BOUNDARY))] + 1
    )
    starts = offsets[:-1]
    text_starts = text_offsets[np.searchsorted(text_offsets, offsets[:-1], "right") - 1]
    context_hashes = _hash_spans(
        ngrams, np.maximum(starts - PHRASE_CONTEXT_BYTES, text_starts), starts
    )
    return (
        offsets,
        context_hashes,
        _mix_int64(context_hashes) + _hash_spans(ngrams, starts, offsets[1:]),
    )


def _hash_spans(
    ngrams: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each byte span from its length and the non-overlapping n-grams that cover it, aligned to its end."""
    ngram_counts = (stops - starts + ORDER) // (ORDER + 1)
    steps = concat_ranges(np.zeros_like(ngram_counts), ngram_counts)
    covering_ngrams = ngrams[np.repeat(stops - 1, ngram_counts) - steps * (ORDER + 1)]
    prefix_sums = lengths_to_offsets(_mix_int64(_mix_int64(covering_ngrams) + steps))
    return np.diff(prefix_sums[lengths_to_offsets(ngram_counts)]) + stops - starts


def _mix_int64(values: np.ndarray) -> np.ndarray:
    return mix64(values.view(np.uint64)).view(np.int64)


def _bits(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight bits of each n-gram's last byte, and the prefix before each bit, with a leading sentinel 1."""
    prefixes = (ngrams[:, None] & 0xFF | 0x100) >> np.arange(7, -1, -1)
    return prefixes & 1, prefixes >> 1


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, inverse, values)
    return unique_keys, totals


class ContextCounts:
    """Counts of how often each byte follows each context of the given lengths, built from n-gram counts.

    Keys are sorted, so bytes that share a bit prefix form a range whose count is a difference of prefix sums.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        context_lengths: range = CONTEXT_LENGTHS,
    ):
        self._markers = 0x100 << 8 * np.array(context_lengths)
        self._keys, totals = sum_by_key(
            self._keys_of(ngrams), np.repeat(counts, len(context_lengths))
        )
        self._running = lengths_to_offsets(totals)

    def _keys_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (ngrams[:, None] & self._markers - 1 | self._markers).ravel()

    def branches(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the branch counts for each n-gram and context.

        These count the observed bytes that first differ from the n-gram's last byte at each bit, then exact matches.
        """
        keys, inverse = np.unique(self._keys_of(ngrams), return_inverse=True)
        widths = np.array([128, 64, 32, 16, 8, 4, 2, 1, 1])[:, None]
        starts = (keys ^ widths) & -widths
        starts[-1] = keys
        before, after = (
            self._running[np.searchsorted(self._keys, edge)]
            for edge in (starts, starts + widths)
        )
        return (
            (after - before)
            .T[inverse]
            .reshape(len(ngrams), len(self._markers), N_BRANCHES)
        )


@dataclass(frozen=True)
class Evidence:
    """Per-bit predictor outputs for a batch of n-grams."""

    bits: np.ndarray
    earlier_bits: np.ndarray
    log_odds: np.ndarray
    gates: np.ndarray

    @classmethod
    def gather(
        cls, branch_counts: np.ndarray, ngrams: np.ndarray, leave_out: bool = False
    ) -> "Evidence":
        """Compute predictor outputs from branch counts. ``leave_out`` excludes one occurrence of each n-gram."""
        bits, bit_prefixes = _bits(ngrams)
        counts_by_bit = branch_counts.transpose(0, 2, 1)
        is_one = bits[:, :, None] == 1
        matches = (
            counts_by_bit[:, :0:-1].cumsum(axis=1)[:, ::-1] - int(leave_out)
        ).astype(np.float32)
        mismatches = counts_by_bit[:, :-1].astype(np.float32)
        zeros = np.where(is_one, mismatches, matches)
        ones = np.where(is_one, matches, mismatches)
        total = zeros + ones
        confidence_codes = (total > 0) * np.uint8(N_PREDICTORS + 1) + (
            total >= CONFIDENT_COUNT
        )
        gates = np.einsum("gbp->gb", confidence_codes).astype(np.int64) * 8 + np.arange(
            8
        )
        # Use the same memory layout for every batch size, so that rounding doesn't depend on how n-grams are batched.
        log_odds = np.ascontiguousarray(
            np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
        )
        return cls(
            bits.ravel(),
            bit_prefixes.ravel(),
            log_odds.reshape(-1, N_PREDICTORS),
            gates.ravel(),
        )


@dataclass(frozen=True)
class Mixer:
    """Gated mixing ``weights``, and the ``corrections`` that the APM adds to the mixed log odds.

    There is one correction per bit prefix and integer log-odds value (knot), with linear interpolation between knots.
    """

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer that weights all predictors equally."""
        return cls(
            np.full((N_GATES, N_PREDICTORS), 0.2, np.float32),
            np.zeros(256 * N_KNOTS, np.float32),
        )

    @classmethod
    def from_parameters(cls, parameters: np.ndarray) -> "Mixer":
        """Create a mixer from the flat array returned by ``parameters``."""
        weights, corrections = np.split(
            parameters.astype(np.float32), [N_GATES * N_PREDICTORS]
        )
        return cls(weights.reshape(N_GATES, N_PREDICTORS), corrections)

    def parameters(self) -> np.ndarray:
        """Return the weights and corrections as one flat array."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    def _predict(self, evidence: Evidence) -> tuple[np.ndarray, ...]:
        """Return the mixed and refined log odds of a 1 bit, the lower knot index and the interpolation fraction."""
        mixed = np.einsum(
            "bp,bp->b", evidence.log_odds, self.weights.take(evidence.gates, axis=0)
        )
        mixed = mixed.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS)
        floored = np.floor(mixed)
        knot = evidence.earlier_bits * N_KNOTS + floored.astype(np.int64) + MAX_LOG_ODDS
        frac = mixed - floored
        refined = (
            mixed
            + self.corrections.take(knot) * (1 - frac)
            + self.corrections.take(knot + 1) * frac
        )
        return mixed, refined, knot, frac

    def cost_in_bits(self, evidence: Evidence) -> np.ndarray:
        """Return the code length of each n-gram's last byte."""
        _, refined, _, _ = self._predict(evidence)
        error_log_odds = np.where(evidence.bits, -refined, refined)
        return np.log1p(np.exp(error_log_odds)).reshape(-1, 8).sum(
            axis=1, dtype=np.float64
        ) / np.log(2)


class CodeLengthScorer:
    """Computes code lengths from a possibly incomplete cost table. Fastest if the most frequent n-grams come first."""

    def __init__(self, ngrams: np.ndarray, costs: np.ndarray):
        self._costs = IntHashTable(ngrams, costs, missing=np.nan)

    def code_lengths(self, texts: pa.Array) -> list:
        """Return each text's known cost in bits, n-gram count, n-grams and words missing a cost, and phrases."""
        bits, sizes, missing, phrases = [], [], [], []
        for start, stop in batch_ranges_by_size(
            pc.binary_length(texts).to_numpy() + 8, BYTES_AT_ONCE
        ):
            ngrams, text_offsets = extract_ngrams(texts[start:stop])
            word_ends = _find_word_ends(ngrams)
            cuts, context_hashes, hashes = split_phrases(
                ngrams, word_ends, text_offsets
            )
            costs, missing_keys, positions = self._byte_costs(ngrams, word_ends)
            phrase_bits = np.add.reduceat(costs, cuts[:-1])
            phrase_offsets = np.searchsorted(cuts, text_offsets)
            bits.append(np.add.reduceat(phrase_bits, phrase_offsets[:-1]))
            sizes.append(np.diff(text_offsets))
            missing.append(
                _count_phrase_ngrams(
                    missing_keys,
                    np.searchsorted(cuts, positions, "right") - 1,
                    phrase_offsets,
                )
            )
            phrases.append(
                _to_struct_lists(
                    phrase_offsets,
                    context=context_hashes,
                    phrase=hashes,
                    bits=phrase_bits,
                )
            )
        return [
            np.concatenate(bits),
            np.concatenate(sizes),
            pa.concat_arrays(missing),
            pa.concat_arrays(phrases),
        ]

    def ending_lengths(self, words: pa.Array) -> list:
        """Return each word's hash, the known cost of its suffix in bits, and the suffix n-grams missing a cost.

        Every word must be long enough to have a suffix.
        """
        ngrams, _ = extract_ngrams(words)
        starts, stops, hashes = extract_word_suffixes(ngrams, _find_word_ends(ngrams))
        ngrams = ngrams[concat_ranges(starts, stops - starts)]
        word_idx = parent_indices(stops - starts)
        costs = self._costs.lookup(ngrams)
        missing = _count_phrase_ngrams(
            ngrams[np.isnan(costs)],
            word_idx[np.isnan(costs)],
            np.arange(len(words) + 1),
        )
        return [hashes, np.bincount(word_idx, np.nan_to_num(costs)), missing]

    def _byte_costs(
        self, ngrams: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each byte's known cost, the n-grams and word hashes missing a cost, and their positions.

        A word's cost is added to its trailing space.
        """
        _, stops, word_hashes = extract_word_suffixes(ngrams, word_ends)
        costs = self._costs.lookup(ngrams)
        word_costs = self._costs.lookup(word_hashes)
        missing_idx = np.flatnonzero(np.isnan(costs))
        is_missing_word = np.isnan(word_costs)
        costs[missing_idx] = word_costs[is_missing_word] = 0
        costs[stops - 1] += word_costs
        return (
            costs,
            np.append(ngrams[missing_idx], word_hashes[is_missing_word]),
            np.append(missing_idx, stops[is_missing_word] - 1),
        )


def _count_phrase_ngrams(
    ngrams: np.ndarray, phrase_idx: np.ndarray, phrase_offsets: np.ndarray
) -> pa.Array:
    """Count distinct n-grams per phrase. Return one list per text of ``gram``, ``frequency`` and phrase ``number``."""
    unique_ngrams, codes = np.unique(ngrams, return_inverse=True)
    pairs, frequency = np.unique(phrase_idx << 32 | codes, return_counts=True)
    offsets = np.searchsorted(pairs >> 32, phrase_offsets)
    phrase_numbers = (pairs >> 32) - phrase_offsets[parent_indices(np.diff(offsets))]
    return _to_struct_lists(
        offsets,
        gram=unique_ngrams[pairs & 0xFFFFFFFF],
        frequency=frequency,
        number=phrase_numbers,
    )


def _to_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    structs = pc.make_struct(*fields.values(), field_names=list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


class OnlineLearner:
    """Trains a mixer online with AdaGrad, on mini-batches of n-grams."""

    def __init__(self, start: Mixer):
        self.mixer = Mixer.from_parameters(start.parameters())
        self._squared_gradients = Mixer.from_parameters(
            np.ones_like(start.parameters())
        )

    def learn(
        self, ngrams: np.ndarray, counts: np.ndarray, branch_counts: np.ndarray
    ) -> None:
        """Train on n-gram counts. Predictions are leave-one-out; otherwise the mixer would overfit to long contexts."""
        for start in range(0, len(ngrams), GRAMS_PER_STEP):
            batch = slice(start, start + GRAMS_PER_STEP)
            self._step(
                Evidence.gather(branch_counts[batch], ngrams[batch], leave_out=True),
                np.repeat(counts[batch], 8),
            )

    def evidence(self) -> np.ndarray:
        """Return the L2 norm of each parameter's gradient history, or 0 if it has never been updated."""
        return np.sqrt(self._squared_gradients.parameters().astype(np.float64) - 1)

    def _step(self, evidence: Evidence, counts: np.ndarray) -> None:
        mixed, refined, knot, frac = self.mixer._predict(evidence)
        mixer_error, refiner_error = counts * (
            evidence.bits - 1 / (1 + np.exp([-mixed, -refined]))
        )
        weight_idx = evidence.gates[:, None] * N_PREDICTORS + np.arange(N_PREDICTORS)
        grads = mixer_error[:, None] * evidence.log_odds
        _adagrad_step(
            self.mixer.weights.reshape(-1),
            self._squared_gradients.weights.reshape(-1),
            weight_idx,
            grads,
            MIXER_RATE,
        )
        knots = np.stack([knot, knot + 1])
        grads = refiner_error * np.stack([1 - frac, frac])
        _adagrad_step(
            self.mixer.corrections,
            self._squared_gradients.corrections,
            knots,
            grads,
            REFINER_RATE,
        )


def _adagrad_step(
    params: np.ndarray,
    squared_grads: np.ndarray,
    indices: np.ndarray,
    grads: np.ndarray,
    learning_rate: float,
) -> None:
    total_grad = np.bincount(indices.ravel(), grads.ravel(), len(params))
    squared_grads += total_grad**2
    params += learning_rate * total_grad / np.sqrt(squared_grads)
