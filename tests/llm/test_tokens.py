"""Tests for token encoding, counting and storage, using the tokenizer libraries as references."""

import sys
import unicodedata
import zlib
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm import queries, vocabularies
from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.byte_bpe import ByteBpe, decode_ids, encode_and_decode, encode_texts
from shelfcast.llm.perfect_hash import PerfectHash
from shelfcast.llm.queries import (
    COUNTING_TOKENIZER,
    MULTILINGUAL_RANKS,
    STORE_TOKENIZER,
    tokenizer_file,
)
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_store import OrcLayout, read_token_store, write_token_store
from shelfcast.llm.vocabularies import JsonTokenizer, SentencePieceTokenizer, unpack_ids
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_documents,
    generate_prose,
)
from tests.llm.plain import pack_token_ids, tiktoken_encoding
from tests.tables import settings as spark_settings

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'!_asZ7é▁日😀\u00a0\u2003\u0085\x1c",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<s>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=8,
)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def load_reference_encoder(name: str):
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        return lambda text, model=SentencePieceProcessor(model_file=path): model.encode(
            text or ""
        )
    return lambda text, model=Tokenizer.from_file(path): model.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def codec() -> ByteBpe:
    return ByteBpe(tokenizer_file(MULTILINGUAL_RANKS))


def test_splitting_texts_into_fragments_preserves_tokens(codec):
    json_tokenizer = JsonTokenizer(tokenizer_file(STORE_TOKENIZER))
    json_encode = load_reference_encoder(STORE_TOKENIZER)
    sp_tokenizer = SentencePieceTokenizer(tokenizer_file(COUNTING_TOKENIZER))
    sp_encode = load_reference_encoder(COUNTING_TOKENIZER)

    @given(edge_case_texts)
    @settings(max_examples=600, deadline=None, database=None)
    def assert_matches_reference(texts):
        assert unpack_ids(
            json_tokenizer.encode(to_binary_array(texts))
        ).to_pylist() == [json_encode(text) for text in texts]
        expected = [tiktoken_encoding().encode_ordinary(text) for text in texts]
        assert unpack_ids(codec.encode(to_binary_array(texts))).to_pylist() == expected
        fragments = sp_tokenizer.fragments(to_binary_array(texts))
        token_offsets = lengths_to_offsets(
            sp_tokenizer.count(fragments.distinct)[fragments.codes]
        )
        assert np.diff(token_offsets[fragments.bounds]).tolist() == [
            len(sp_encode(text)) for text in texts
        ]

    assert_matches_reference()


def test_encoding_matches_tiktoken_for_all_assigned_characters(codec):
    excluded_categories = ("Cs", "Cn", "Co")
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in excluded_categories
    ]
    texts = [
        "".join(f"{char}'s  {char}" for char in characters[start::100])
        for start in range(100)
    ]
    assert unpack_ids(
        codec.encode(to_binary_array(texts))
    ).to_pylist() == tiktoken_encoding().encode_ordinary_batch(texts)


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHE_BYTES", 5_000)
    tokenizer = JsonTokenizer(tokenizer_file(STORE_TOKENIZER))
    encode = load_reference_encoder(STORE_TOKENIZER)
    for text in (generate_prose(1, 500), "x" * 9_000, generate_prose(2, 500)):
        assert unpack_ids(tokenizer.encode(to_binary_array([text]))).to_pylist() == [
            encode(text)
        ]


@pytest.mark.parametrize("size", [1, 2, 3, 5_000])
def test_perfect_hash_is_minimal_and_has_no_false_positives(size):
    keys = [str(i).encode() for i in range(size)]
    table = PerfectHash({key: 3 * i for i, key in enumerate(keys)})
    assert sorted(table.slots(keys)) == list(range(size))
    assert table.lookup([*keys, b"", b"other"]).tolist() == [
        *range(0, 3 * size, 3),
        -1,
        -1,
    ]


def test_edge_case_documents_match_tiktoken_and_round_trip(spark):
    rows = generate_edge_case_documents()
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded_df = encode_texts(documents(spark, rows), ranks_path)
    encode = tiktoken_encoding(ranks_path.name).encode_ordinary
    assert sort_rows(encoded_df) == sort_rows(
        (doc_id, encode(text or "")) for doc_id, text in rows
    )
    with_null_df = encoded_df.union(spark.sql("SELECT 77L, CAST(NULL AS array<int>)"))
    expected = [(doc_id, (text or "").encode()) for doc_id, text in [*rows, (77, "")]]
    assert sort_rows(decode_ids(with_null_df, ranks_path)) == sort_rows(expected)


@pytest.mark.parametrize("unknown", [-1, 50_256])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([np.array([5, unknown], "<i4").tobytes()]))


def test_round_trip_query_matches_tiktoken(spark, sample_dir, sample_documents):
    encoded = [
        (doc_id, tiktoken_encoding().encode_ordinary(text), text.encode())
        for doc_id, text in sample_documents
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text).hexdigest(),
        )
        for doc_id, ids, text in encoded
    ]
    assert sort_rows(queries.byte_bpe_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [(COUNTING_TOKENIZER, 2_000), (STORE_TOKENIZER, 0), ("word_bpe_49k.json", 10**6)],
)
def test_token_counts_match_reference_for_any_broadcast_limit(
    spark, name, broadcast_bytes
):
    rows = generate_edge_case_documents()
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_file(name), broadcast_bytes
    )
    assert sort_rows(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


def test_token_count_query_matches_sentencepiece(spark, sample_dir, sample_documents):
    encode = load_reference_encoder(COUNTING_TOKENIZER)
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 4096)
        for doc_id, text in sample_documents
    ]
    assert sort_rows(queries.document_token_counts(spark, sample_dir)) == sort_rows(
        expected
    )


def test_token_store_writes_all_rows_in_id_order_with_contiguous_offsets(spark, folder):
    rows = generate_edge_case_documents()
    encode = load_reference_encoder(STORE_TOKENIZER)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            documents(spark, rows), folder, tokenizer_file(STORE_TOKENIZER), end_id=9
        )
    stored_rows = read_token_store(folder).orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        (doc_id, [*encode(text), 9]) for doc_id, text in rows
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]
    files = sorted(Path(folder.path, "ids").glob("*.orc"))
    file_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        file_doc_ids
        == [row.doc_id for row in stored_rows]
        == [None, None, *sorted(doc_id for doc_id, _ in rows if doc_id is not None)]
    )


def test_orc_stripes_are_read_in_parallel_and_pruned_by_index_and_bloom_filter(
    spark, folder
):
    documents_df = spark.range(6_000).selectExpr(
        "2 * id AS doc_id", "repeat(sha2(string(id), 512), 3) AS text"
    )
    layout = OrcLayout(
        stripe_bytes=1 << 16, rows_per_index_entry=1000, bloom_false_positives=0.0001
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(
            documents_df, folder, tokenizer_file(STORE_TOKENIZER), 2, layout
        )
    (file,) = Path(folder.path, "ids").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2
    assert orc.ORCFile(file).file_version == "0.12"

    def count_scanned_rows(condition: str) -> int:
        filtered_df = spark.read.orc(str(file)).filter(condition)
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows("doc_id = 4100") <= 1000
    # This odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows("doc_id = 4101") == 0
    lookup_df = read_token_store(folder).filter("doc_id = 4100")
    assert (
        "EqualTo(doc_id,4100)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    with spark_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 4)}
    ):
        partition_counts = (
            read_token_store(folder)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert len(partition_counts) > 2
    assert sum(row["count"] for row in partition_counts) == 6_000


def test_token_store_query_matches_tokenizers_library(
    spark, sample_dir, sample_documents
):
    encode = load_reference_encoder(STORE_TOKENIZER)
    encoded = [
        (doc_id, [*encode(text), 2]) for doc_id, text in sorted(sample_documents)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert sort_rows(queries.stored_token_ids(spark, sample_dir)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, folder):
    empty_df = documents(spark, [])
    with pytest.raises(FileNotFoundError):
        read_token_store(folder)
    write_token_store(empty_df, folder, tokenizer_file(STORE_TOKENIZER), 2)
    assert read_token_store(folder).collect() == []
    assert count_tokens(empty_df, tokenizer_file(COUNTING_TOKENIZER)).collect() == []
    assert (
        encode_and_decode(empty_df, tokenizer_file(MULTILINGUAL_RANKS)).collect() == []
    )
