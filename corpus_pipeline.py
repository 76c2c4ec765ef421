"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes the full output of
the previous stage. Filter stages preserve all columns of the retained rows, regardless of column names.
Every stage handles very long texts without truncation and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfcast.llm.byte_bpe import encode_and_decode
from shelfcast.llm.decontamination import find_contamination
from shelfcast.llm.documents import drop_rejected
from shelfcast.llm.jaccard_join import cluster_near_duplicates
from shelfcast.llm.quality_votes import score_quality
from shelfcast.llm.queries import (
    MULTILINGUAL_RANKS,
    read_table,
    tokenizer_file,
    with_digests,
)
from shelfcast.llm.tasks import with_small_batches
from shelfcast.sources.scratch import materialize_job


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality-rule vote.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return (
        score_quality(docs, keep=[struct("*").alias("row")])
        .filter("kept")
        .select("row.*")
    )


@with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: a single copy of the row with the smallest id.

    Null ids sort last. Null texts and texts without words never match, so they are kept.
    """
    clusters_df = cluster_near_duplicates(docs, count_links=False)
    return drop_rejected(
        docs, clusters_df, ~col("is_representative"), drop_repeats=True
    )


@with_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark, including null or empty texts and duplicate rows."""
    return drop_rejected(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")),
        col("contaminated"),
    )


@with_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are each encoded, and extra columns are dropped.
    """
    return with_digests(encode_and_decode(docs, tokenizer_file(MULTILINGUAL_RANKS)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
