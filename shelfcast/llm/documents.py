"""Shared helpers for reading document text and joining operator results back to document rows.

Ids may be null or duplicated, so the join key combines ``doc_id`` with a digest of the text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sha2,
    shiftright,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
    zeroifnull,
)

from shelfcast.sources.scratch import materialize

# Maximum size of the Bloom filter of rejected rows, in 64-bit words. With 7 million keys, 10% of its bits are set.
SIEVE_WORDS = 1 << 20


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes, keeping its name. Null becomes empty, and malformed bytes become U+FFFD."""
    return (
        make_valid_utf8(coalesce(col(column).cast("string"), lit("")))
        .cast("binary")
        .alias(column)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 hash."""
    return unhex(substring(sha2(to_utf8_bytes(), 256), 1, 32)).alias("text_digest")


def drop_rejected(
    documents: DataFrame,
    results: DataFrame,
    is_rejected: Column,
    *,
    drop_repeats: bool = False
) -> DataFrame:
    """Drop rejected documents, keeping all columns. ``results`` has each row's ``doc_id`` and ``text_digest``.

    With ``drop_repeats``, rows are also deduplicated by id and text. The keys of rows that may be dropped are hashed
    into a broadcast Bloom filter of bounded size, so only the rows that match it are shuffled for an exact join.
    """
    keyed_docs = documents.select(_row_key(text_digest()), struct("*").alias("row"))
    keyed_results = results.select(
        _row_key(col("text_digest")), is_rejected.alias("is_rejected")
    )
    key_counts = (
        (keyed_results if drop_repeats else keyed_results.filter("is_rejected"))
        .groupBy("key", "is_rejected")
        .count()
    )
    flagged_keys = materialize(key_counts.filter("is_rejected OR count > 1"))
    unmatched, candidates = _prefilter_by_key(keyed_docs, flagged_keys)
    retained = unmatched.unionByName(
        candidates.join(flagged_keys.hint("merge"), "key", "left_anti")
    )
    duplicate_keys = flagged_keys.filter("NOT is_rejected")
    if drop_repeats and not duplicate_keys.isEmpty():
        dedup_window = Window.partitionBy("key").orderBy(
            xxhash64(col("row").dropFields("text").cast("string"))
        )
        duplicates = candidates.join(duplicate_keys, "key", "left_semi").withColumn(
            "copy", row_number().over(dedup_window)
        )
        retained = retained.unionByName(duplicates.filter("copy = 1").drop("copy"))
    return retained.select("row.*")


def _prefilter_by_key(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` with a single-hash Bloom filter into rows whose ``key`` is not in ``keys_df`` and possible matches."""
    word_index = pmod(shiftright(xxhash64("key"), 6), lit(SIEVE_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "word", "left")
    is_candidate = zeroifnull("bits").bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(condition).select(*df.columns)
        for condition in (~is_candidate, is_candidate)
    )


def _row_key(digest: Column) -> Column:
    return concat(digest, to_utf8_bytes("doc_id")).alias("key")
