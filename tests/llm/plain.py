"""Brute-force reference implementations of the operators."""

import base64
import hashlib
import re
import struct
from collections import Counter
from functools import cache
from itertools import combinations

import tiktoken

from shelfcast.llm.byte_bpe import SPLIT_PATTERN
from shelfcast.llm.queries import MULTILINGUAL_RANKS, tokenizer_file


@cache
def tiktoken_encoding(name: str = MULTILINGUAL_RANKS) -> tiktoken.Encoding:
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def split_lowercase_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def windows(words: list, ngram_size: int) -> list[tuple]:
    """Return all word n-grams. A non-empty input shorter than ``ngram_size`` yields a single n-gram."""
    return [
        tuple(words[start : start + ngram_size])
        for start in range(max(len(words) - ngram_size + 1, bool(words)))
    ]


def reference_base_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams, and flag hard failures."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    is_hard_failure = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        is_hard_failure,
    )


def reference_connected_components(
    rows: list[tuple], ngram_size: int = 5, threshold: float = 0.8
) -> list[tuple]:
    """Return each row's id, its component's minimum id and its degree, using all-pairs Jaccard similarity."""
    shingles = [
        set(windows(split_lowercase_words(text), ngram_size)) for _, text in rows
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if (n_shared := len(shingles[left] & shingles[right])) and n_shared / len(
            shingles[left] | shingles[right]
        ) >= threshold:
            degrees.update([left, right])
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    min_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [(doc_id, min_ids[i], degrees[i]) for i, (doc_id, _) in enumerate(rows)]


def reference_contamination(
    rows: list[tuple], benchmark_items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each row's id, word count, count of words covered by benchmark n-grams, and sorted matching item ids."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        for ngram in windows(tokenize(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return result


def sha256_hex(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def merkle_leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's inclusion proof, given as its left and right siblings at every level."""
    nodes, positions, proofs = leaves, range(len(leaves)), [[] for _ in leaves]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                (
                    sibling_groups[group_index][:offset],
                    sibling_groups[group_index][offset + 1 :],
                )
            )
        nodes, positions = [sha256_hex(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_merkle_proofs(rows: list[tuple], fan_out: int = 8) -> list[tuple]:
    """Return (row, leaf, subroot, root, proof) for each (id, source, language, length, text) row, in rank order."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], merkle_leaf(row))
    )
    language_groups = [
        [row for row in sorted_rows if row[2] == language] for language in languages
    ]
    subtrees = [
        build_merkle_tree(list(map(merkle_leaf, group)), fan_out)
        for group in language_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, merkle_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            language_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
