"""Queries that run each operator with production settings on the full tables of an input directory.

Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable. Stores
and archives are written to ``output_dir``, falling back to scratch space.
"""

import hashlib
import os
import zlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_sum,
)

from shelfcast.llm.arrays import to_bytes
from shelfcast.llm.byte_bpe import encode_and_decode
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.jaccard_join import cluster_near_duplicates
from shelfcast.llm.language_model import score_documents
from shelfcast.llm.main_text import extract_main_text
from shelfcast.llm.merkle_manifest import MerkleManifest
from shelfcast.llm.pii_labelers import BASE_PII_TYPES
from shelfcast.llm.pii_spans import detect_pii
from shelfcast.llm.quality_votes import score_quality
from shelfcast.llm.redaction import redact_pii
from shelfcast.llm.tasks import derive_columns, with_small_batches
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_store import read_token_store, write_token_store
from shelfcast.llm.url_rules import (
    compile_patterns,
    compile_site_rules,
    apply_url_rules,
)
from shelfcast.llm.vector_codes import compress_vectors
from shelfcast.llm.vocabularies import ID, pack_ids
from shelfcast.llm.warc_archive import (
    header_field,
    build_warc_records,
    read_archive,
    write_archive,
)
from shelfcast.operators.joins import lookup
from shelfcast.session import create_literal_df
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import resolve_output_folder

STORE_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
N_FOLDS, HELD_OUT_FOLD = 7, 2

# Each rule is (verdict, host, path prefix).
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Fallback blocklist when no site rule matches: gambling and adult hosts, ads, login pages and executables.
BLOCKED_PATTERNS = (
    "||casino^",
    "||poker^",
    "||adult^",
    "||porn^",
    "||ads^",
    "/adserver/",
    "/wp-login.php^",
    ".exe^",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve the path of a tokenizer file."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass tokenizer_dir or set TOKENIZER_DIR")
    return Path(directory, name)


@with_small_batches
def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read them back and return each document's offset, token count and checksum."""
    store_location = resolve_output_folder(spark, output_dir) / "token_ids"
    documents = read_table(spark, data_dir, "documents")
    write_token_store(
        documents,
        store_location,
        tokenizer_file(STORE_TOKENIZER, tokenizer_dir),
        END_ID,
    )

    def compute_lengths_and_checksums(ids: pa.Array) -> list:
        return [
            ids.value_lengths(),
            [zlib.crc32(packed) for packed in to_bytes(pack_ids(ids))],
        ]

    tokens = read_token_store(store_location).select("doc_id", "start", "ids")
    return derive_columns(
        tokens, "ids", compute_lengths_and_checksums, "n_tokens long, ids_crc32 long"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""

    def create_rules_df(rows: list | tuple, *columns: str) -> DataFrame:
        structs = (
            struct(*(lit(value).alias(name) for name, value in zip(columns, row)))
            for row in rows
        )
        return create_literal_df(spark, inline(array(*structs)))

    site_rules = compile_site_rules(
        create_rules_df(SITE_RULES, "verdict", "host", "path")
    )
    pattern_rules = compile_patterns(
        create_rules_df(
            [("block", pattern) for pattern in BLOCKED_PATTERNS], "verdict", "pattern"
        )
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), site_rules.unionByName(pattern_rules)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each page as a WARC record, then read the archive back and return each record's metadata."""
    archive_location = resolve_output_folder(spark, output_dir) / "archive"
    write_archive(
        build_warc_records(read_table(spark, data_dir, "pages")), archive_location
    )
    return read_archive(archive_location).select(
        header_field("Page-ID", "record").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type", "record").alias("record_type"),
        header_field("Refers-To-Page-ID", "record").cast("long").alias("refers_to"),
    )


@with_small_batches
def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


@with_small_batches
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on six of the seven folds."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    return score_documents(
        read_table(spark, data_dir, "documents"), fold == HELD_OUT_FOLD
    )


@with_small_batches
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and return each document's cluster id and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


@with_small_batches
def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the quality filter for training data."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


@with_small_batches
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's overlapping words and matched benchmark items, based on shared word 10-grams."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    items_sha256 = sha2(item_ids_csv, 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, items_sha256, "contaminated"
    )


@with_small_batches
def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    round_trip = encode_and_decode(
        documents, tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return with_digests(round_trip).drop("packed_ids")


def with_digests(round_trip: DataFrame) -> DataFrame:
    """Compute token counts and SHA-256 digests from the output of ``encode_and_decode``.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``packed_ids``.
    """
    return round_trip.select(
        "doc_id",
        (length("packed_ids") / ID.itemsize).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


@with_small_batches
def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight bytes, and return its quantization error and the total error for its label."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    label_errors = compressed.codes.groupBy("label").agg(
        try_sum("error").alias("label_error")
    )
    codebooks_csv = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return lookup(compressed.codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, and count its email addresses, IP addresses, card numbers and phone numbers."""

    def serialize_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *(count_base_spans(pii_type.name) for pii_type in BASE_PII_TYPES),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by placeholders."""
    return redact_pii(read_table(spark, data_dir, "documents"))


def dataset_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle tree of all documents, and return each document's inclusion proof."""
    manifest_location = resolve_output_folder(spark, output_dir) / "manifest"
    return MerkleManifest.build(
        read_table(spark, data_dir, "documents"), manifest_location
    ).proofs()
