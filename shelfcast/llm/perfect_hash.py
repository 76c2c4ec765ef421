"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shelfcast.llm.arrays import lengths_to_offsets, mix64

_TRIAL_BATCH_SIZE = 32


class PerfectHash:
    """Maps ``n`` distinct keys to exactly ``n`` slots without collisions, with vectorized lookups.

    Keys are hashed into buckets of about two keys each. A bucket stores either a seed that maps all its keys to free
    slots or, if it has a single key, the slot itself encoded as a negative number.
    """

    def __init__(self, entries: dict[bytes, int]):
        keys = list(entries)
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "a perfect hash needs at least one key, and keys with distinct 64-bit hashes"
            )
        self._size = len(keys)
        self._seeds = np.zeros(self._size // 2 + 1, np.int64)
        self._place(hashes)
        slot_order = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.binary()).take(slot_order)
        self._values = np.fromiter(entries.values(), np.int64)[slot_order]

    def _place(self, hashes: np.ndarray) -> None:
        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(self._seeds))
        bucket_hashes = np.split(
            hashes[np.argsort(buckets)], lengths_to_offsets(sizes)[1:-1]
        )
        is_free = np.ones(self._size, bool)
        # Place the largest buckets first, while most slots are still free.
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            for first_seed in count(0, _TRIAL_BATCH_SIZE):
                seeds = np.arange(first_seed, first_seed + _TRIAL_BATCH_SIZE)
                slots = np.sort(self._displace(bucket_hashes[bucket], seeds[:, None]))
                is_valid = is_free[slots].all(axis=1) & (
                    slots[:, 1:] != slots[:, :-1]
                ).all(axis=1)
                if is_valid[seed_idx := is_valid.argmax()]:
                    self._seeds[bucket], is_free[slots[seed_idx]] = (
                        seeds[seed_idx],
                        False,
                    )
                    break
        self._seeds[sizes == 1] = ~np.flatnonzero(is_free)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % self._size).astype(np.int64)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        hashes = _hash_keys(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def lookup(self, keys: list[bytes]) -> np.ndarray:
        """Return the value of each key, or -1 if absent. Keys are compared in full, so there are no false positives."""
        slots = self.slots(keys)
        is_match = pc.equal(self._keys.take(slots), pa.array(keys, pa.binary()))
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self._values[slots], -1
        )


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
