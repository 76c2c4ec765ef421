"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file."""

import base64
import os
from array import array
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shelfcast.llm.arrays import flatten, to_binary
from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.llm.tasks import derive_columns
from shelfcast.llm.vocabularies import (
    ID,
    FragmentCache,
    split_byte_level_fragments,
    concat_binary,
    pack_ids,
    read_vocabulary,
    unpack_ids,
)

# Pre-tokenization pattern the rank files were trained with: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(docs: DataFrame, ranks_path: str | os.PathLike) -> DataFrame:
    """Tokenize each text, returning ``doc_id`` and ``ids``. Adds no special tokens and requires no shuffle.

    Returns one row per input row, including rows with null or duplicate ids. Null and empty texts produce no tokens.
    Long texts are not truncated, and empty input gives an empty result.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks_path))
    texts_df = docs.select("doc_id", to_utf8_bytes())
    return derive_columns(
        texts_df,
        "text",
        lambda chunk: [unpack_ids(tokenizer.value.encode(chunk))],
        "ids array<int>",
    )


def decode_ids(encoded_df: DataFrame, ranks_path: str | os.PathLike) -> DataFrame:
    """Decode ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    A null array is treated as empty. An out-of-vocabulary id raises an error.
    """
    tokenizer = encoded_df.sparkSession.sparkContext.broadcast(ByteBpe(ranks_path))
    ids_df = encoded_df.select(
        "doc_id", coalesce("ids", F.array()).cast("array<int>").alias("ids")
    )
    return derive_columns(
        ids_df,
        "ids",
        lambda chunk: [tokenizer.value.decode(pack_ids(chunk))],
        "decoded binary",
    )


def encode_and_decode(docs: DataFrame, ranks_path: str | os.PathLike) -> DataFrame:
    """Encode and decode each text in a single pass, returning ``doc_id``, ``packed_ids`` and ``decoded``.

    The ids are packed as little-endian 32-bit integers so that a training data loader can memory-map them.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks_path))

    def round_trip(chunk: pa.Array) -> list[pa.Array]:
        packed = tokenizer.value.encode(chunk)
        return [packed, tokenizer.value.decode(packed)]

    return derive_columns(
        docs.select("doc_id", to_utf8_bytes()),
        "text",
        round_trip,
        "packed_ids binary, decoded binary",
    )


class ByteBpe:
    """Byte-level BPE tokenizer. Looks up whole pre-tokens in a perfect hash table and falls back to BPE merges."""

    def __init__(self, ranks_path: str | os.PathLike):
        lines = filter(None, map(bytes.split, read_vocabulary(ranks_path).splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(f"{ranks_path} doesn't give every single byte a rank")
        self._whole_tokens = PerfectHash(self._ranks)

    @cached_property
    def _cache(self) -> FragmentCache:
        return FragmentCache(self._encode_fragments)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._cache.encode(split_byte_level_fragments(texts))

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each list of packed token ids to bytes."""
        ids, bounds = flatten(packed, ID)
        in_range = not len(ids) or 0 <= ids.min() <= ids.max() < len(self._tokens)
        if not in_range or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError("an id is not in the vocabulary")
        return concat_binary(tokens, bounds)

    def _encode_fragments(self, fragments: list[bytes]) -> pa.Array:
        pre_tokens, fragment_bounds = [], [0]
        for fragment in fragments:
            pre_tokens += map(str.encode, SPLIT_PATTERN.findall(fragment.decode()))
            fragment_bounds.append(len(pre_tokens))
        ids, id_bounds = array("i"), [0]
        for pre_token, token_id in zip(
            pre_tokens, self._whole_tokens.lookup(pre_tokens).tolist()
        ):
            ids.extend(
                [token_id] if token_id >= 0 else merge_bytes(pre_token, self._ranks)
            )
            id_bounds.append(len(ids))
        return to_binary(np.array(ids, ID), np.array(id_bounds)[fragment_bounds])


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to ``word``, lowest rank and then leftmost first, and return the token ids. Runs in O(n log n).

    Tokens form a doubly linked list over byte positions. The heap holds candidate merges as (rank, start, end).
    Entries invalidated by an earlier merge are detected from the links and skipped.
    """
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if not middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
        if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(word[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_pos[start]]])
        start = next_pos[start]
    return ids
