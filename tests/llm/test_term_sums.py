"""Test term counts and lookups against a Python reference, and check their shuffle and hashing costs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import key_tables, term_sums
from shelfcast.llm.arrays import hash_values, split_words
from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.key_tables import IntHashTable, TermIndex
from shelfcast.llm.term_sums import count_terms
from tests.llm.corpus import documents, generate_edge_case_documents, generate_prose
from tests.plans import shuffled_rows

TERMS = [
    b"",
    *(b"\x00" * n for n in range(1, 18)),
    *(b"abcdefgh" * 2 + b"%d" % n for n in range(300)),
    b"\xff" * 9_000,
]


def test_counts_are_shuffled_per_bucket_not_per_term(spark):
    texts = [generate_prose(seed, 5_000) for seed in range(6)]
    with shuffled_rows(spark) as shuffle_row_counts:
        counts = count_terms(
            documents(spark, list(enumerate(texts))).select(to_utf8_bytes()),
            split_words,
        ).collect()
    assert sorted(counts) == sorted(
        Counter(" ".join(texts).encode().lower().split()).items()
    )
    assert sum(shuffle_row_counts) < len(counts) / 10


def test_computes_total_and_filtered_counts_in_one_pass(spark):
    def count_words(rows: list[tuple]) -> Counter:
        return Counter(
            word for _, text in rows for word in (text or "").encode().lower().split()
        )

    rows = generate_edge_case_documents()
    filtered_counts = count_words(
        [(n, text) for n, text in rows if n is not None and n % 2 == 0]
    )
    counts_df = count_terms(
        documents(spark, rows).select("doc_id", to_utf8_bytes()),
        split_words,
        col("doc_id") % 2 == 0,
    )
    assert sorted(counts_df.collect()) == sorted(
        (word, count, filtered_counts[word])
        for word, count in count_words(rows).items()
    )


@pytest.mark.parametrize(
    "keys", [TERMS, list(range(-5, 1 << 62, 1 << 54))], ids=["bytes", "numbers"]
)
@pytest.mark.parametrize("max_bytes", [1_000, float("inf")])
def test_partial_aggregation_preserves_counts_when_flushed_early(
    monkeypatch, keys, max_bytes
):
    monkeypatch.setattr(term_sums, "TALLY_BYTES", 1_000)
    batch_counts = [
        Counter(random.Random(seed).choices(keys, k=40)) for seed in range(50)
    ]
    tables = (
        pa.table({"key": list(counts), "count": list(counts.values())})
        for counts in batch_counts
    )
    partial_sums = [
        Counter(dict(zip(*table.to_pydict().values())))
        for table in term_sums._partial_aggregate(tables, max_bytes)
    ]
    assert sum(partial_sums, Counter()) == sum(batch_counts, Counter())
    assert (len(partial_sums) > 1) == (max_bytes == 1_000)


def test_hash_covers_entire_value_and_ignores_adjacent_values():
    terms = pa.array(TERMS)
    hashes = hash_values(terms).tolist()
    assert len(set(hashes)) == len(TERMS) and min(hashes) >= 0
    assert hashes == [hash_values(terms[n : n + 1]).item() for n in range(len(TERMS))]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 4_095, 4_096])
def test_hash_table_finds_exactly_the_inserted_keys(n_keys):
    keys = np.concatenate([np.arange(3_000), np.arange(1, 3_000) << 51])
    table = IntHashTable(keys[:n_keys], np.arange(n_keys) / 3, missing=np.nan)
    expected = np.append(np.arange(n_keys) / 3, np.full(len(keys) - n_keys, np.nan))
    assert np.array_equal(
        table.lookup(np.tile(keys, 2)), np.tile(expected, 2), equal_nan=True
    )


@pytest.mark.parametrize("n_hashes", [1, 100, 1 << 62])
@pytest.mark.parametrize("known", [[], TERMS[::2]], ids=["none", "half"])
def test_term_lookup_is_exact_despite_hash_collisions(monkeypatch, known, n_hashes):
    monkeypatch.setattr(
        key_tables, "hash_values", lambda terms: hash_values(terms) % n_hashes
    )
    positions = TermIndex(pa.array(known, pa.binary())).positions(pa.array(TERMS))
    assert positions.to_pylist() == [
        known.index(term) if term in known else None for term in TERMS
    ]


def test_term_index_is_built_once_and_reused_across_lookups(monkeypatch):
    hash_call_sizes = []
    monkeypatch.setattr(
        key_tables,
        "hash_values",
        lambda terms: hash_call_sizes.append(len(terms)) or hash_values(terms),
    )
    index = TermIndex(pa.array(TERMS))
    assert [index.positions(pa.array([term])).to_pylist() for term in TERMS[:3]] == [
        [0],
        [1],
        [2],
    ]
    assert sum(hash_call_sizes) == len(TERMS) + 3
