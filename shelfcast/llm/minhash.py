"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    to_bytes,
)

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """The similarity threshold and the LSH parameters that control recall.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``. With the defaults,
    this false negative rate is 5e-6 at the threshold and 6e-9 at 0.85. Lower thresholds need shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    hashes_per_step: int = 48
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and 1 <= self.band_size <= 8
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and band_size between 1 and 8"
            )
        if (1 - self.threshold**self.band_size) ** self.bands > 0.01:
            raise ValueError(
                "these bands would miss over 1% of the pairs at the threshold; use more or shorter ones"
            )

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_size

    def posterior(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) for each possible number of matches among ``n_compared`` hashes.

        Under a uniform prior the similarity follows a beta distribution, whose tail is a binomial sum.
        """
        n, p = n_compared + 1, self.threshold
        return list(
            accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        )

    @cached_property
    def pruning_steps(self) -> list[tuple[slice, int]]:
        """For each step, the slice of hashes to compare and the minimum cumulative matches needed to keep a pair."""
        steps = pairwise(
            [*range(0, self.n_hashes, self.hashes_per_step), self.n_hashes]
        )
        return [
            (
                slice(start, stop),
                min(stop, sum(prob < self.tolerance for prob in self.posterior(stop))),
            )
            for start, stop in steps
        ]


def shingle_columns(
    words: TokenizedTexts, size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the number of shingles in each text.

    A non-empty text with fewer than ``size`` words yields one shingle, padded with an out-of-vocabulary code.
    """
    lengths = words.lengths
    counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    padded = np.insert(
        words.codes, np.repeat(words.bounds[1:], size - 1), len(words.distinct)
    )
    starts = concat_ranges(
        words.bounds[:-1] + np.arange(len(lengths)) * (size - 1), counts
    )
    return [padded[offset:][starts] for offset in range(size)], counts


def shingle_hashes(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each shingle, stable across tasks, and the number of shingles in each text."""
    word_hashes = np.array(
        [*map(xxh3_64_intdigest, to_bytes(words.distinct)), 0], np.uint64
    )
    columns, counts = shingle_columns(words, size)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in columns:
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[column]
    return mix64(hashes), counts


def minhash_signatures(words: TokenizedTexts, config: MinHashConfig) -> np.ndarray:
    """Compute one b-bit MinHash signature per text, with one byte per hash (Li and König, 2010).

    Different values collide with probability 1/256. Collisions can delay pruning but never cause a false negative.
    """
    hashes, counts = shingle_hashes(words, config.shingle_words)
    hashes = hashes.astype(np.uint32) | 1

    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        mix64(np.arange(1, config.n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.full(
        (len(counts), config.n_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, (start, stop) in zip(
        min_hashes, pairwise(lengths_to_offsets(counts).tolist())
    ):
        for batch_start in range(start, stop, _SHINGLE_BATCH_SIZE):
            permuted = (
                hashes[batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, stop), None]
                * multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return (min_hashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)


class SignatureTable:
    """MinHash signatures for the texts in one task."""

    def __init__(self, signatures: np.ndarray, config: MinHashConfig):
        self._values = signatures.reshape(-1, config.n_hashes)
        self._steps = config.pruning_steps
        bands = np.zeros((len(self._values), config.bands, 8), np.uint8)
        bands[:, :, : config.band_size] = signatures.reshape(
            -1, config.bands, config.band_size
        )
        self._bands = bands.view(np.uint64)[:, :, 0]

    def candidates(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the ``other_ids`` that share at least one LSH band with ``text_id``."""
        return other_ids[(self._bands[other_ids] == self._bands[text_id]).any(axis=1)]

    def prune(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Compare signatures incrementally, dropping each pair once it is too unlikely to reach the threshold."""
        matches = np.zeros(len(other_ids), np.int64)
        for hash_slice, min_matches in self._steps:
            if not len(other_ids):
                break
            matches += (
                self._values[other_ids, hash_slice] == self._values[text_id, hash_slice]
            ).sum(axis=1)
            other_ids = other_ids[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return other_ids


class ShingleSets:
    """Shingle sets for the texts in one task. Shingles are dictionary-encoded, so there are no hash collisions."""

    def __init__(self, words: TokenizedTexts, size: int):
        columns, counts = shingle_columns(words, size)
        shingle_ids = np.zeros(counts.sum(), np.int64)
        for column in columns:
            shingle_ids = (
                pa.array(shingle_ids << 32 | column)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        packed_keys = np.sort(parent_indices(counts) << 32 | shingle_ids)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self._sizes = np.bincount(packed_keys >> 32, minlength=len(counts))
        self._sets = np.split(
            packed_keys & 0xFFFFFFFF, lengths_to_offsets(self._sizes)[1:-1]
        )
        self._marks = np.zeros(len(shingle_ids), np.int32)

    def jaccard(self, text_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of ``text_id`` to each of ``other_ids``. All texts must have words."""
        self._marks[self._sets[text_id]] = 1
        is_shared = self._marks[
            np.concatenate([self._sets[other_id] for other_id in other_ids.tolist()])
        ]
        self._marks[self._sets[text_id]] = 0
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[other_ids])[:-1]
        )
        return n_shared / (self._sizes[text_id] + self._sizes[other_ids] - n_shared)
