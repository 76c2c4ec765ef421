"""A bitmap filter that prunes candidate pairs too close to the threshold for MinHash to reject.

Each distinct shingle flips one bit in its text's bitmap. Shared shingles flip the same bits in both bitmaps, so the
Hamming distance is at most the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). This gives an
upper bound on the Jaccard similarity.
"""

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import TokenizedTexts, lengths_to_offsets, flatten
from shelfcast.llm.minhash import shingle_hashes

MIN_BITS_PER_SHINGLE = 4


def parity_bitmaps(
    words: TokenizedTexts, shingle_words: int
) -> tuple[pa.Array, pa.Array]:
    """Return each text's distinct shingle count and its parity bitmap, whose length is a power of two."""
    hashes, counts = shingle_hashes(words, shingle_words)
    sizes, bitmaps = [], []
    for text_hashes in np.split(
        hashes.view(np.int64), lengths_to_offsets(counts)[1:-1]
    ):
        text_hashes = np.sort(text_hashes)
        distinct = np.append(
            text_hashes[:1], text_hashes[1:][text_hashes[1:] != text_hashes[:-1]]
        )
        n_bits = max(64, 1 << (MIN_BITS_PER_SHINGLE * len(distinct) - 1).bit_length())
        sizes.append(len(distinct))
        bitmaps.append(
            np.packbits(
                np.bincount(distinct & n_bits - 1, minlength=n_bits) & 1
            ).tobytes()
        )
    return pa.array(sizes, pa.int64()), pa.array(bitmaps, pa.binary())


class ParityTable:
    """Parity bitmaps for the texts in one task, XOR-folded to the length of the shortest."""

    def __init__(self, sizes: pa.Array, bitmaps: pa.Array):
        values, offsets = flatten(bitmaps, np.uint64)
        width = np.diff(offsets).min()
        self._bitmaps = np.bitwise_xor.reduceat(
            values.reshape(-1, width), offsets[:-1] // width
        )
        self._sizes = sizes.to_numpy()

    def prune(
        self, text_id: int, other_ids: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``other_ids`` whose upper bound on similarity to ``text_id`` is at least ``threshold``."""
        hamming = np.bitwise_count(
            self._bitmaps[other_ids] ^ self._bitmaps[text_id]
        ).sum(axis=1, dtype=np.int64)
        total_size = self._sizes[other_ids] + self._sizes[text_id]
        return other_ids[(total_size - hamming) / (total_size + hamming) >= threshold]
