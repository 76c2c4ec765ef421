"""Semi and anti joins against a small set of ids, without shuffling the whole large table.

The ids are hashed into a bounded-size bitmap (a single-hash Bloom filter), which is broadcast. Rows whose bit is unset
can't match and skip the exact join. More ids cause more false positives, but never change the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, zeroifnull

SIEVE_WORDS = 1 << 20


def semi_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``id`` is in ``ids``."""
    candidates_df, _ = _split_candidate_rows(df, ids)
    return candidates_df.join(ids, "id", "left_semi")


def anti_join_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``id`` is not in ``ids``. Scans ``df`` twice."""
    candidates_df, unmatched_df = _split_candidate_rows(df, ids)
    return unmatched_df.unionByName(candidates_df.join(ids, "id", "left_anti"))


def _split_candidate_rows(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    word_index = expr(f"pmod(shiftright(xxhash64(id), 6), {SIEVE_WORDS})")
    bit_mask = expr("shiftleft(1L, int(xxhash64(id) & 63))")
    bitmap_df = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    is_candidate = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_candidate).select(*df.columns), joined_df.filter(
        ~is_candidate
    ).select(*df.columns)
