"""Wrappers for pretrained tokenizers that encode each distinct text fragment instead of every word occurrence.

A *fragment* is a span of text whose boundaries no token can cross, regardless of context. A text's tokens
are therefore the concatenation of its fragments' tokens.
"""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain, islice, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.arrays import (
    WHITE_SPACE,
    TokenizedTexts,
    lengths_to_offsets,
    split_texts,
    flatten,
    byte_mask,
    to_binary,
    to_bytes,
)

# Token ids are serialized as packed little-endian 32-bit integers.
ID = np.dtype("<i4")
# Vocabularies are broadcast, so their size is limited.
MAX_VOCABULARY_BYTES = 64 << 20
CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 130

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE = _ALPHANUMERIC + string.punctuation.encode()
_SPACE_LEADS = {
    chr(code).encode()[0] for code in range(0x80, 0x3001) if chr(code).isspace()
}
_WORD_LEADS = _ALPHANUMERIC + bytes(
    lead for lead in range(0xC2, 0xF5) if lead not in _SPACE_LEADS
)
_WORD_STARTS = {bytes([ord(" "), lead]) for lead in _WORD_LEADS}
_STOPS = b".,;:!?"


def read_vocabulary(path: str | os.PathLike) -> bytes:
    """Read a vocabulary file. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary: over {MAX_VOCABULARY_BYTES} bytes"
        )
    return Path(path).read_bytes()


def pack_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids into one binary value."""
    if ids.flatten().null_count:
        raise ValueError("a token id is null")
    return to_binary(
        ids.flatten().to_numpy().astype(ID, copy=False),
        lengths_to_offsets(ids.value_lengths().to_numpy()),
    )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack binary values into lists of token ids; the inverse of ``pack_ids``."""
    ids, offsets = flatten(packed, ID)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def concat_binary(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    data, part_offsets = flatten(parts)
    return to_binary(data, part_offsets[offsets])


def split_byte_level_fragments(texts: pa.Array) -> TokenizedTexts:
    """Split texts at positions where the byte-level BPE pre-tokenizer regex always splits.

    These are before a space that precedes a word, between a visible character and whitespace, and between a
    letter or digit and one of ``.,;:!?``. Any remaining splits are left to the regex.
    """
    data, offsets = flatten(texts)
    before, after = data[:-1], data[1:]
    split_mask = byte_mask(before, _VISIBLE) & byte_mask(after, WHITE_SPACE)
    split_mask |= byte_mask(before, _ALPHANUMERIC) & byte_mask(after, _STOPS)
    split_mask[:-1] |= (after[:-1] == ord(" ")) & byte_mask(after[1:], _WORD_LEADS)
    return split_texts(data, offsets, split_mask)


class FragmentCache:
    """Per-worker cache of token ids by fragment, limited to roughly ``CACHE_BYTES``."""

    def __init__(self, encode_fragments: Callable[[list[bytes]], pa.Array]):
        self._encode_fragments = encode_fragments
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, fragments: TokenizedTexts) -> pa.Array:
        """Return the packed token ids of each text, encoding only the uncached fragments."""
        distinct = to_bytes(fragments.distinct)
        ids = list(map(self._known.get, distinct))
        miss_indices = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        new_fragments = [distinct[index] for index in miss_indices]
        new_ids = to_bytes(self._encode_fragments(new_fragments))
        for index, fragment_ids in zip(miss_indices, new_ids):
            ids[index] = fragment_ids
        self._remember(dict(zip(new_fragments, new_ids)))
        return concat_binary(
            pa.array(ids, pa.binary()).take(fragments.codes), fragments.bounds
        )

    def _remember(self, entries: dict[bytes, bytes]) -> None:
        self._known.update(entries)
        self._bytes += _size(entries)
        while self._bytes > CACHE_BYTES:
            # Evict the newest entries: frequent fragments appear early, so these are the least likely to be reused.
            keys_to_evict = list(
                islice(reversed(self._known), len(self._known) // 8 + 1)
            )
            self._bytes -= _size(
                {fragment: self._known.pop(fragment) for fragment in keys_to_evict}
            )


def _size(entries: dict[bytes, bytes]) -> int:
    return CACHE_ENTRY_BYTES * len(entries) + sum(
        map(len, chain(entries, entries.values()))
    )


class JsonTokenizer:
    """Tokenizer loaded from a ``tokenizers`` ``.json`` file. Does not add special tokens, truncate or pad.

    Texts are split into fragments only for plain byte-level BPE. Otherwise each text is a single fragment.
    """

    def __init__(self, path: str | os.PathLike):
        self._definition = read_vocabulary(path)
        self._can_cut = _is_plain_byte_level(json.loads(self._definition))

    @cached_property
    def _library(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> FragmentCache:
        return FragmentCache(self._encode_fragments)

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id. A byte-level vocabulary represents each byte as one character."""
        lengths = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        added_tokens = self._library.get_added_tokens_decoder()
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def fragments(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts at boundaries that no token can cross."""
        return (
            split_byte_level_fragments(texts)
            if self._can_cut
            else split_texts(*flatten(texts), np.zeros(0, bool))
        )

    def count(self, fragments: pa.Array) -> np.ndarray:
        """Return the number of tokens in each fragment."""
        return np.diff(flatten(self._encode_fragments(to_bytes(fragments)), ID)[1])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        return self._cache.encode(self.fragments(texts))

    def _encode_fragments(self, fragments: list[bytes]) -> pa.Array:
        if not self._can_cut:
            return self._encode_each(fragments)
        # Per-call overhead equals the cost of a word, so encode words in batches and split the ids by token length.
        batch_starts = [
            i
            for i, fragment in enumerate(fragments)
            if not (i % 64 and fragment[:2] in _WORD_STARTS)
        ]
        batches = [
            b"".join(fragments[start:stop])
            for start, stop in pairwise([*batch_starts, len(fragments)])
        ]
        ids, _ = flatten(self._encode_each(batches), ID)
        fragment_offsets = lengths_to_offsets([len(fragment) for fragment in fragments])
        return to_binary(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_lengths[ids]), fragment_offsets
            ),
        )

    def _encode_each(self, texts: list[bytes]) -> pa.Array:
        # Encoding objects are large, so keep only one in memory at a time.
        encode = self._library.encode_batch_fast
        ids = (
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        )
        return pa.array(
            [np.array(text_ids, ID).tobytes() for text_ids in ids], pa.binary()
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(_is_split_safe(token) for token in config.get("added_tokens", []))
    )


def _is_split_safe(added_token: dict) -> bool:
    content = added_token["content"].encode()
    is_single_fragment = (
        len(split_byte_level_fragments(pa.array([content])).codes) == 1
        and content == content.strip()
    )
    return is_single_fragment and not any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )


class SentencePieceTokenizer:
    """Tokenizer loaded from a SentencePiece ``.model`` file. Does not add BOS or EOS tokens.

    The model must use byte fallback and must not normalize text, apart from escaping spaces and adding a dummy prefix.
    """

    BLANK = "▁"
    # Serialized protobuf ``normalizer_spec { add_dummy_prefix: false }``. Appending it to a model overrides that field.
    NO_EXTRA_BLANK = b"\x1a\x02\x18\x00"

    def __init__(self, path: str | os.PathLike):
        self._definition = read_vocabulary(path)
        model = SentencePieceProcessor(model_proto=self._definition)
        probe = " Two  blanks,\ta ﬁ ligature and é "
        preserves_text = model.normalize(probe) == f" {probe}".replace(" ", self.BLANK)
        if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so its fragments can't be counted apart"
            )
        self._can_cut = self._unjoined_byte_pairs(model)

    @classmethod
    def _unjoined_byte_pairs(cls, model: SentencePieceProcessor) -> np.ndarray:
        """Build a lookup table of safe split points, indexed by a character's last byte and the next one's first.

        A split is safe if no piece contains adjacent characters with that byte pair.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pieces = (
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not model.is_byte(piece_id)
        )
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            for left, right in product(
                *({character, character.replace(cls.BLANK, " ")} for character in pair)
            ):
                can_split[left.encode()[-1], right.encode()[0]] = False
        return can_split.ravel()

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._definition + self.NO_EXTRA_BLANK
        )

    def fragments(self, texts: pa.Array) -> TokenizedTexts:
        """Prepend the dummy prefix space to non-empty texts and split them at boundaries that no piece can cross."""
        prefixed = pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, b" "),
        )
        data, offsets = flatten(prefixed)
        return split_texts(
            data, offsets, self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )

    def count(self, fragments: pa.Array) -> np.ndarray:
        """Return the number of pieces in each fragment."""
        texts = [fragment.decode() for fragment in to_bytes(fragments)]
        return np.fromiter(
            map(len, self._library.encode(texts, num_threads=1)), np.int64
        )


def load_tokenizer(path: str | os.PathLike) -> JsonTokenizer | SentencePieceTokenizer:
    """Load a tokenizer from a ``.model`` or ``.json`` file."""
    return (
        SentencePieceTokenizer(path)
        if Path(path).suffix == ".model"
        else JsonTokenizer(path)
    )
