"""Exact, vectorised lookups in a broadcast table. Each worker builds the index once and reuses it for all chunks."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import hash_values

_NO_KEY = -1


class IntHashTable:
    """A hash table from distinct, non-negative 64-bit ``keys`` to ``values``. Earlier keys are fastest to look up.

    Each slot stores a key next to its value, so a single memory access fetches both. Colliding keys overflow into
    the next, smaller level.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        self._unplaced = np.empty(
            len(keys) + 1, [("key", np.int64), ("value", values.dtype)]
        )
        self._unplaced["key"], self._unplaced["value"] = np.append(
            keys, _NO_KEY
        ), np.append(values, missing)

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        entries, self._unplaced, levels = self._unplaced, None, []
        while n_keys := len(entries) - 1:
            first_in_slot = np.full(1 << n_keys.bit_length(), n_keys, np.int32)
            slots = _hash_to_slots(entries["key"][:-1], len(levels), len(first_in_slot))
            np.minimum.at(first_in_slot, slots, np.arange(n_keys, dtype=np.int32))
            levels.append(entries.take(first_in_slot))
            entries = np.delete(entries, first_in_slot[first_in_slot < n_keys])
        # An empty sentinel level guarantees that every lookup terminates.
        return [*levels, entries.repeat(2)]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``missing`` if the key is absent."""
        return self._search(keys, 0)

    def _search(self, keys: np.ndarray, depth: int) -> np.ndarray:
        level = self._levels[depth]
        entries = level.take(_hash_to_slots(keys, depth, len(level)))
        values = entries["value"].copy()
        collisions = np.flatnonzero(entries["key"] != keys)
        collisions = collisions[entries["key"][collisions] != _NO_KEY]
        if len(collisions):
            values[collisions] = self._search(keys[collisions], depth + 1)
        return values


class TermIndex:
    """An index of distinct binary ``terms``. Terms are compared in full, so hash collisions don't affect results."""

    def __init__(self, terms: pa.Array):
        self._terms = terms

    @cached_property
    def _by_hash(self) -> IntHashTable:
        return IntHashTable(
            *np.unique(hash_values(self._terms), return_index=True), missing=-1
        )

    def positions(self, terms: pa.Array) -> pa.Array:
        """Return the position of each term, or null if the term is absent."""
        indices = self._by_hash.lookup(hash_values(terms))
        is_mismatch = pc.not_equal(
            self._terms.take(pa.array(indices, mask=indices < 0)), terms
        )
        if len(collisions := pc.indices_nonzero(is_mismatch).to_numpy()):
            indices[collisions] = (
                pc.index_in(terms.take(collisions), value_set=self._terms)
                .fill_null(-1)
                .to_numpy()
            )
        return pa.array(indices, mask=indices < 0)


def _hash_to_slots(keys: np.ndarray, depth: int, n_slots: int) -> np.ndarray:
    """Hash keys into ``n_slots`` slots (a power of two), using a different multiplier at each ``depth``."""
    hashes = keys.view(np.uint64) * np.uint64(
        pow(0x9E3779B97F4A7C15, depth + 1, 1 << 64)
    )
    hashes >>= 65 - n_slots.bit_length()
    return hashes.view(np.int64)
