"""Vectorized text operations on flat arrays, so that tasks can tokenize and count without per-word Python loops.

A ragged array is stored as flat values plus offsets (``bounds``): list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

ALL_BYTES = bytes(range(256))
WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION_AND_SPACE = re.sub(rb"[0-9A-Za-z\x80-\xff]", b"", ALL_BYTES)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded term sequences: ``codes`` index into ``distinct``, and ``bounds`` are the text offsets."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts into words on any byte in ``separators``, lowercasing ASCII letters."""
    data, bounds = flatten(texts)
    in_word = ~byte_mask(data, separators)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[bounds] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_bytes = np.frombuffer(
        data.tobytes().translate(ALL_BYTES.lower(), separators), np.uint8
    )
    return _terms(
        word_bytes,
        np.flatnonzero(is_start[in_word]),
        np.searchsorted(np.flatnonzero(is_start), bounds),
    )


def split_texts(
    data: np.ndarray, bounds: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split flattened texts after each byte ``i`` where ``split_mask[i]`` is true. All bytes are preserved."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1 : len(split_mask) + 1] = split_mask
    is_start[bounds] = True
    starts = np.flatnonzero(is_start[:-1])
    return _terms(data, starts, np.searchsorted(starts, bounds))


def _terms(data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> TokenizedTexts:
    encoded = to_binary(data, np.append(starts, len(data))).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    lookup_table = bytearray(256)
    for byte in byte_set:
        lookup_table[byte] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def flatten(
    values: pa.Array, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array without nulls into a flat ``dtype`` array and its offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def to_binary(flat_values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack flat values and their offsets into a binary array. The inverse of ``flatten``."""
    offsets = pa.array(bounds * flat_values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(flat_values)]
    )


def to_bytes(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the offsets of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return sorted_values[bounds[:-1]], bounds


def batch_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose total size, excluding each range's last item, is below ``limit``."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // limit
    return pairwise(np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1)).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a non-negative 64-bit hash of each element of an int64 or binary array without nulls."""
    if pa.types.is_int64(values.type):
        return (mix64(values.to_numpy().view(np.uint64)) >> 1).view(np.int64)
    data, bounds = flatten(values)
    lengths = np.diff(bounds)
    n_blocks = lengths // 8 + 1
    first_block = lengths_to_offsets(n_blocks)[:-1]
    offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    blocks = uint64_windows[np.repeat(bounds[:-1], n_blocks) + offsets]
    # Pad each value's last block: mask out the bytes past the end of the value and set a single terminator bit.
    last_block = first_block + n_blocks - 1
    terminator_bit = (1 << 8 * (lengths & 7)).view(np.uint64)
    blocks[last_block] = blocks[last_block] & terminator_bit - 1 | terminator_bit
    blocks += offsets.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (np.add.reduceat(mix64(blocks), first_block) >> 1).view(np.int64)
