"""Count the terms in a corpus, and sum per-term values for each document.

Term frequencies are heavily skewed, so the document-term join is split into two parts, both exact. The most
frequent terms, up to a fixed byte budget, are broadcast and joined map-side. Only the remaining terms, which
include no hot keys, are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
)

from shelfcast.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    find_runs,
    hash_values,
    parent_indices,
)
from shelfcast.llm.key_tables import TermIndex
from shelfcast.llm.tasks import (
    Batches,
    iter_chunks,
    derive_columns,
    map_batches,
    map_groups,
)
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

Splitter = Callable[[pa.Array], TokenizedTexts]

BROADCAST_BYTES = 16 << 20
ENTRY_BYTES = 20
# Each task pre-aggregates its counts until they use this much memory, then flushes them to Spark.
TALLY_BYTES = 16 << 20
# Counts are aggregated one bucket at a time. Scaling buckets with partitions keeps their size independent of the corpus.
BUCKETS_PER_PARTITION = 8
# These tasks hold tables in memory alongside the texts, so they use smaller chunks and release unused Arrow memory.
CHUNK_BYTES = 2 << 20


class ResidualLookup(NamedTuple):
    """A join that completes the partial sums ``values``. ``column`` lists each ``key`` to look up in ``table``, with its frequency."""

    column: str
    table: DataFrame
    key: str
    values: list[str]

    def amounts(self, partial_sums: DataFrame) -> DataFrame:
        """Return each listed key's contribution to the sums of its ``row``."""
        matched = partial_sums.select("row", inline(self.column)).join(
            self.table, self.key
        )
        return matched.select(
            "row", *((col("frequency") * col(name)).alias(name) for name in self.values)
        )


class ChunkMetrics(NamedTuple):
    """A function that derives extra columns from a chunk of texts, their schema, and the lookups that complete them."""

    derive: Callable[[pa.Array], list]
    schema: str
    rests: list[ResidualLookup]


def tally(
    texts: DataFrame,
    count: Callable[[pa.Array], tuple],
    key: str,
    key_type: str,
    seen: Column | None = None,
) -> DataFrame:
    """Aggregate counts by ``key`` over all texts, given a function that returns the keys and counts for one chunk.

    If ``seen`` is given, the result also has a ``seen`` column that counts only the texts matching that condition.
    Each task's counts are shuffled as one row of arrays per bucket, which is much cheaper than one row per key.
    """
    count_cols = ["count"] if seen is None else ["count", "seen"]
    column_types = {key: key_type, **dict.fromkeys(count_cols, "long")}
    flagged = texts.select("text", lit(seen).eqNullSafe(True).alias("is_seen"))
    n_buckets = BUCKETS_PER_PARTITION * max(
        flagged.rdd.getNumPartitions(), get_shuffle_partitions(texts.sparkSession)
    )

    def count_chunks(batches: Batches) -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches, chunk_bytes=CHUNK_BYTES):
            for is_seen in chunk["is_seen"].unique().to_pylist():
                keys, counts = count(
                    chunk["text"].filter(pc.equal(chunk["is_seen"], is_seen))
                )
                yield pa.table(
                    {key: keys, "count": counts, "seen": counts * is_seen}
                ).select(list(column_types))

    def count_partition(batches: Batches) -> Batches:
        for totals in _partial_aggregate(count_chunks(batches), TALLY_BYTES):
            yield _pack_into_buckets(totals, n_buckets)

    def aggregate_bucket(batches: Batches) -> Batches:
        parts = (
            pa.table({name: batch[name].flatten() for name in column_types})
            for batch in batches
        )
        for totals in _partial_aggregate(parts, math.inf):
            yield from totals.to_batches(1 << 16)

    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in column_types.items()
    )
    counts = map_batches(flagged, count_partition, f"bucket long, {array_fields}")
    return map_groups(
        counts,
        ["bucket"],
        aggregate_bucket,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def _partial_aggregate(
    parts: Iterable[pa.Table], max_bytes: float
) -> Iterator[pa.Table]:
    """Group by the first column and sum the rest, flushing the totals when they exceed ``max_bytes`` and at the end."""
    buffered, remaining_bytes = [], TALLY_BYTES
    for part in filter(len, parts):
        buffered.append(part)
        remaining_bytes -= part.nbytes
        if remaining_bytes < 0:
            buffered = [_merge_partial_sums(buffered)]
            if buffered[0].nbytes > max_bytes:
                yield buffered.pop()
            remaining_bytes = max(
                TALLY_BYTES, sum(totals.nbytes for totals in buffered)
            )
    if buffered:
        yield _merge_partial_sums(buffered)


def _merge_partial_sums(parts: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(parts)
    key, *value_cols = table.column_names
    if pa.types.is_integer(table[key].type):
        # The parts are usually already sorted, so a stable sort only merges them, which is faster than hashing.
        int_keys = table[key].to_numpy()
        order = np.argsort(int_keys, kind="stable")
        keys, offsets = find_runs(int_keys[order])
        sums = [
            np.add.reduceat(table[name].to_numpy()[order], offsets[:-1])
            for name in value_cols
        ]
    else:
        totals = table.group_by(key, use_threads=False).aggregate(
            [(name, "sum") for name in value_cols]
        )
        keys = totals[key]
        sums = [totals[f"{name}_sum"] for name in value_cols]
    pa.default_memory_pool().release_unused()
    return pa.table([keys, *sums], table.column_names)


def _pack_into_buckets(totals: pa.Table, n_buckets: int) -> pa.RecordBatch:
    """Hash-partition on the first column and return one row per non-empty ``bucket``, with each column as a list."""
    columns = [column.combine_chunks() for column in totals.columns]
    buckets = hash_values(columns[0]) % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    sizes = np.bincount(buckets)
    offsets = pa.array(lengths_to_offsets(sizes[sizes > 0]), pa.int32())
    list_columns = (
        pa.ListArray.from_arrays(offsets, column.take(order)) for column in columns
    )
    return pa.record_batch(
        [np.flatnonzero(sizes), *list_columns], ["bucket", *totals.column_names]
    )


def count_terms(
    texts: DataFrame, tokenize: Splitter, seen: Column | None = None
) -> DataFrame:
    """Return each distinct ``term`` in the binary ``text`` column with its ``count``. See ``tally`` for ``seen``."""

    def count_chunk(chunk: pa.Array) -> tuple[pa.Array, np.ndarray]:
        terms = tokenize(chunk)
        return terms.distinct, np.bincount(terms.codes)

    return tally(texts, count_chunk, "term", "binary", seen)


def sum_over_terms(
    texts: DataFrame,
    tokenize: Splitter,
    terms: DataFrame,
    value_cols: list[str],
    broadcast_bytes: int = BROADCAST_BYTES,
    also: ChunkMetrics | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_terms`` and the frequency-weighted sum, as a double, of each of ``value_cols``.

    ``terms`` is a materialized table with ``term``, ``count`` and the value columns. Terms missing from it contribute
    zero. Returns one row per input row. The extra metrics in ``also`` are computed in the same pass over the texts.
    """
    is_hot = hot_term_filter(terms, length("term") + ENTRY_BYTES, broadcast_bytes)
    hot_terms = terms.filter(is_hot).select("term", *value_cols).toArrow()
    hot_lookup = (
        TermIndex(hot_terms["term"].cast(pa.binary()).combine_chunks()),
        hot_terms.select(value_cols).combine_chunks(),
    )
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_lookup)
    # Capture only the function in the task closure, because the DataFrames in ``also`` can't be serialized.
    derive_extra = also and also.derive

    def join_hot_terms(chunk: pa.Array) -> list:
        tokenized, (index, table) = tokenize(chunk), hot_broadcast.value
        pairs, frequency = np.unique(
            parent_indices(tokenized.lengths) << 32 | tokenized.codes,
            return_counts=True,
        )
        text_idx = pairs >> 32
        term_idx = pairs & 0xFFFFFFFF
        positions = index.positions(tokenized.distinct)
        term_values = [
            table[name].take(positions).fill_null(0).to_numpy() for name in value_cols
        ]
        sums = [
            np.bincount(text_idx, frequency * values[term_idx], len(chunk))
            for values in term_values
        ]
        is_rare = positions.is_null().to_numpy(zero_copy_only=False)[term_idx]
        rare_terms = pc.make_struct(
            tokenized.distinct.take(term_idx[is_rare]),
            frequency[is_rare],
            field_names=["term", "frequency"],
        )
        rare_offsets = pa.array(
            lengths_to_offsets(np.bincount(text_idx[is_rare], minlength=len(chunk))),
            pa.int32(),
        )
        pa.default_memory_pool().release_unused()
        extra_columns = derive_extra(chunk) if derive_extra else []
        return [
            tokenized.lengths,
            *sums,
            pa.ListArray.from_arrays(rare_offsets, rare_terms),
            *extra_columns,
        ]

    sum_fields = ", ".join(f"{name} double" for name in value_cols)
    added_schema = (
        f"n_terms long, {sum_fields}, rare array<struct<term: binary, frequency: long>>"
    )
    partial_sums = derive_columns(
        texts,
        "text",
        join_hot_terms,
        f"{added_schema}, {also.schema}" if also else added_schema,
        CHUNK_BYTES,
    )
    rare_lookup = ResidualLookup("rare", terms.filter(~is_hot), "term", value_cols)
    return add_residual_sums(
        partial_sums, [rare_lookup, *also.rests] if also else [rare_lookup]
    )


def add_residual_sums(
    partial_sums: DataFrame, lookups: list[ResidualLookup]
) -> DataFrame:
    """Add the contributions of each row's rare keys to its partial sums, and drop the rare-key columns."""
    # Generated row ids are stable only after they are materialized.
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    value_cols = sorted({name for lookup in lookups for name in lookup.values})
    sums = partial_sums.drop(*(lookup.column for lookup in lookups))
    parts = (lookup.amounts(partial_sums) for lookup in lookups)
    contributions = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    residuals = contributions.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = {name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in value_cols}
    return (
        sums.join(residuals, "row", "left")
        .withColumns(totals)
        .select(*sums.drop("row").columns)
    )


def hot_term_filter(terms: DataFrame, entry_bytes: Column, max_bytes: int) -> Column:
    """Return a filter for the most frequent terms, using the lowest count threshold at which they fit in ``max_bytes``."""
    level = floor(4 * log2("count"))
    # Safe to collect: counts are 64-bit integers, so there are at most 256 levels.
    level_sizes = sorted(
        terms.groupBy(level).agg(F.sum(entry_bytes)).collect(), reverse=True
    )
    cumulative_sizes = accumulate(size for _, size in level_sizes)
    hot_levels = [
        level_id
        for (level_id, _), total in zip(level_sizes, cumulative_sizes)
        if total <= max_bytes
    ]
    return level >= hot_levels[-1] if hot_levels else lit(False)
