"""Similarity self-join of documents on the Jaccard similarity of their word shingles.

Texts that share a MinHash band are candidate pairs. Their remaining hash values are compared incrementally, and a
pair is pruned once its posterior probability of reaching the threshold falls below a tolerance (BayesLSH-Lite;
Satuluri and Parthasarathy, 2012). The remaining pairs are verified exactly against their words.

Pairs are never shuffled. Identical texts are deduplicated into one *node*. Nodes that share buckets are grouped into
*blocks* of bounded size, so a very large group of near-duplicates spans many blocks. Each pair of blocks that share a
bucket forms a *tile*, which a single task compares, returning only link counts and a spanning forest. A pair belongs
to exactly one tile, unless both nodes are in the same *core* (see ``blocks``), whose links are inferred from one
comparison per text. Pairs across blocks are pruned before any text is shuffled (see ``tiles``).
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from shelfcast.llm.arrays import split_words, to_binary
from shelfcast.llm.blocks import (
    BLOCK_WORDS,
    find_candidate_blocks,
    assign_blocks,
    compare_to_pivots,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.documents import text_digest, to_utf8_bytes
from shelfcast.llm.minhash import MinHashConfig, minhash_signatures
from shelfcast.llm.parity import parity_bitmaps
from shelfcast.llm.tasks import derive_columns
from shelfcast.llm.tiles import build_tiles, link_tiles
from shelfcast.sources.scratch import materialize


def cluster_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_words: int = BLOCK_WORDS,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``class_id``, ``n_links`` and ``is_representative`` for each document.

    Words are split on whitespace, with A-Z lowercased. Two documents are linked if the similarity of their shingle
    sets reaches the threshold; ``n_links`` counts all linked documents, including exact duplicates. A cluster is a
    connected component of the links. Its ``class_id`` is its smallest ``doc_id``, and that row is its
    representative; ties are broken by the smallest digest.

    If ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but large groups of near-duplicates
    are cheaper: texts linked to the group's pivot are in its cluster and need not be compared with each other.

    Every input row produces one output row. Repeated rows count as exact duplicates, and null ids sort last. A null or
    wordless text has no shingles, so it has no links and represents a singleton cluster. Very long texts are hashed
    and compared without truncation. Empty input gives an empty result.
    """
    signatures = materialize(_compute_signatures(documents, config))
    nodes = materialize(_deduplicate_texts(signatures))
    bucket_members = materialize(_lsh_bucket_members(nodes, config))
    texts = materialize(
        _with_parity_bitmaps(_candidate_texts(documents, nodes, bucket_members), config)
    )

    pivot_config = (
        replace(config, threshold=(1 + config.threshold) / 2) if count_links else config
    )
    pivot_comparisons = materialize(compare_to_pivots(texts, pivot_config, block_words))
    blocks = assign_blocks(
        texts, pivot_comparisons.filter("in_core").select("node", "pivot"), block_words
    )
    core_links = blocks.filter("core IS NOT NULL").select(
        "node", col("least").alias("other"), "n_links"
    )
    tiles = build_tiles(
        texts,
        pivot_comparisons,
        materialize(find_candidate_blocks(bucket_members, blocks)),
        config,
    )
    links = materialize(link_tiles(tiles, config).unionByName(core_links))

    components = connected_components(links.select("node", "other"))
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("to_other_texts"))
    clustered = (
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "text_digest",
            struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_digest").alias(
                "first"
            ),
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + coalesce("to_other_texts", lit(0))).alias("n_links"),
        )
    )
    clustered = materialize(clustered.filter("n_links > 0"))
    representatives = materialize(
        clustered.groupBy("root").agg(F.min("first").alias("leader"))
    )

    representative = col("leader")
    is_representative = representative.doc_id.eqNullSafe(col("doc_id")) & (
        representative.text_digest == col("text_digest")
    )
    return signatures.join(
        clustered.join(representatives, "root"), "text_digest", "left"
    ).select(
        "doc_id",
        "text_digest",
        coalesce(representative.doc_id, "doc_id").alias("class_id"),
        *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
        (representative.isNull() | is_representative).alias("is_representative"),
    )


def _compute_signatures(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    def minhash_chunk(chunk: pa.Array) -> list:
        words = split_words(chunk)
        offsets = np.arange(len(chunk) + 1) * config.n_hashes
        return [
            words.lengths,
            to_binary(minhash_signatures(words, config).ravel(), offsets),
        ]

    texts = documents.select("doc_id", text_digest(), to_utf8_bytes())
    return derive_columns(
        texts, "text", minhash_chunk, "n_words long, signature binary"
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text that has words. The ``node`` ids are stable only once materialized."""
    grouped = signatures.filter("n_words > 0").groupBy(
        "text_digest", "n_words", "signature"
    )
    distinct_texts = grouped.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _lsh_bucket_members(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each ``node`` of each multi-node ``bucket``, with the bucket's ``size`` and minimum node (``least``)."""
    band_size = config.band_size
    bands = (
        substring("signature", start + 1, band_size)
        for start in range(0, config.n_hashes, band_size)
    )
    buckets = [xxhash64(lit(band_index), band) for band_index, band in enumerate(bands)]
    node_buckets = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return node_buckets.join(materialize(bucket_stats.filter("size > 1")), "bucket")


def _candidate_texts(
    documents: DataFrame, nodes: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket, with ``text``, ``home`` (minimum node in their buckets) and ``shared_bands``."""
    # Near-duplicates share most buckets, so they have the same minimum neighbour and end up in the same blocks.
    node_stats = bucket_members.groupBy("node").agg(
        F.min("least").alias("home"), F.sum(col("size") - 1).alias("shared_bands")
    )
    candidates = materialize(
        node_stats.join(nodes, "node").withColumnsRenamed(
            {"doc_id": "first_id", "text_digest": "digest"}
        )
    )
    texts = documents.select("doc_id", text_digest(), to_utf8_bytes())
    # Including the id in the join key avoids skew by spreading identical texts across partitions.
    is_first_copy = texts.doc_id.eqNullSafe(candidates.first_id) & (
        texts.text_digest == candidates.digest
    )
    joined = texts.join(candidates, is_first_copy)
    return joined.select(
        "node", "home", "shared_bands", "n_words", "copies", "signature", "text"
    ).distinct()


def _with_parity_bitmaps(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def compute_bitmaps(chunk: pa.Array) -> list:
        return [chunk, *parity_bitmaps(split_words(chunk), config.shingle_words)]

    return derive_columns(
        texts, "text", compute_bitmaps, "text binary, n_shingles long, parity binary"
    )
