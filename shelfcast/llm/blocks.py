"""Partition near-duplicate groups into bounded-size blocks and prune unnecessary comparisons.

All-pairs comparison is quadratic, which is too costly for a large group that spans several blocks. Its texts are
first compared with a single *pivot* text, and those close to the pivot form the group's *core*. Jaccard distance
obeys the triangle inequality, so any two texts within half the distance threshold of the pivot are guaranteed to match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import flatten, split_words
from shelfcast.llm.minhash import ShingleSets, SignatureTable, MinHashConfig
from shelfcast.llm.patches import make_patches
from shelfcast.llm.tasks import Batches, map_groups
from shelfcast.sources.scratch import materialize

# Target block size in words. A fixed overhead per text also bounds the number of texts in a block.
BLOCK_WORDS = 400_000
TEXT_OVERHEAD_WORDS = 250


def compare_to_pivots(
    texts_df: DataFrame, core_config: MinHashConfig, block_words: int
) -> DataFrame:
    """Compare each ``node`` of a multi-block group with the group's ``pivot``.

    ``texts_df`` has ``node``, ``home`` (the group key), ``n_words``, ``signature``, ``text`` and ``shared_bands``. The
    text that shares the most LSH bands with others is the pivot, since it is most likely the original.
    ``in_core`` is true if a node's similarity to the pivot reaches the threshold of ``core_config``.

    Texts are delta-encoded in the output as a ``patch`` against the pivot. ``pivot_text`` is set only for pivots.
    """
    schema = {
        "node": "long",
        "pivot": "long",
        "in_core": "boolean",
        "patch": "binary",
        "pivot_text": "binary",
    }

    def compare_block(batches: Batches) -> Batches:
        block = pa.concat_batches(list(batches))
        texts = block["text"]
        is_pivot = block["node"].to_numpy() == block["pivot"].to_numpy()
        pivot_idx = np.argmax(is_pivot)
        in_core = np.zeros(len(block), bool)
        candidates = SignatureTable(flatten(block["signature"])[0], core_config).prune(
            pivot_idx, np.arange(len(block))
        )
        similarities = ShingleSets(
            split_words(texts), core_config.shingle_words
        ).jaccard(pivot_idx, candidates)
        in_core[candidates] = similarities >= core_config.threshold
        patches = make_patches(texts, texts[pivot_idx].as_py())
        pivot_text = pc.if_else(is_pivot, texts, None)
        result = pa.record_batch(
            [block["node"], block["pivot"], in_core, patches, pivot_text], list(schema)
        )
        # The pivot is replicated to every block, so emit it only from block 0.
        yield result.filter(~is_pivot) if block["number"][0].as_py() else result

    pivot_col = F.max(struct("shared_bands", "node"))["node"].alias("pivot")
    large_groups_df = materialize(
        texts_df.groupBy("home")
        .agg(_required_block_count(block_words), pivot_col)
        .filter("n_blocks > 1")
    )
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    block_numbers = when(col("node") == col("pivot"), all_blocks).otherwise(
        array(_block_number())
    )
    assigned_df = texts_df.join(large_groups_df, "home").select(
        "pivot", explode(block_numbers).alias("number"), "node", "signature", "text"
    )
    return map_groups(
        assigned_df,
        ["pivot", "number"],
        compare_block,
        ", ".join(map(" ".join, schema.items())),
    )


def assign_blocks(
    texts_df: DataFrame, cores_df: DataFrame, block_words: int
) -> DataFrame:
    """Assign each ``node`` to a ``block``. Each core gets a dedicated, contiguous range of block ids.

    Core nodes also get ``least`` (the core's minimum node), ``core`` (a struct of its ``first`` and ``last`` block)
    and ``n_links`` (the number of documents represented by its other nodes). These are null for non-core nodes.
    """
    nodes_df = texts_df.select("node", "home", "n_words", "copies").join(
        cores_df, "node", "left"
    )
    nodes_df = nodes_df.withColumn("in_core", isnotnull("pivot"))
    in_core = col("in_core")
    aggs = [
        _required_block_count(block_words),
        F.sum("copies").alias("documents"),
        F.min("node").alias("least"),
    ]
    group_stats_df = nodes_df.groupBy("home", "in_core").agg(*aggs)
    joined_df = nodes_df.join(
        materialize(group_stats_df.filter("in_core OR n_blocks > 1")),
        ["home", "in_core"],
        "left",
    )
    # Halve the hash so that adding a block number cannot overflow.
    first_block = shiftright(xxhash64("home", "in_core"), 1)
    return joined_df.fillna({"n_blocks": 1}).select(
        "node",
        (first_block + _block_number()).alias("block"),
        when(in_core, col("least")).alias("least"),
        when(
            in_core,
            struct(
                first_block.alias("first"),
                (first_block + col("n_blocks") - 1).alias("last"),
            ),
        ).alias("core"),
        when(in_core, col("documents") - col("copies")).alias("n_links"),
    )


def find_candidate_blocks(members_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Return each ``node``, its ``block`` and the candidate blocks to compare it with (``meets``).

    A block is a candidate if one of its nodes shares a ``bucket`` with the node in ``members_df``. A core's blocks
    are treated as a unit, and a core is never compared with itself.
    """
    assigned_df = materialize(
        members_df.select("node", "bucket").join(
            blocks_df.select("node", "block", "core"), "node"
        )
    )
    non_core_blocks = collect_set(when(isnull("core"), col("block"))).alias("blocks")
    buckets_df = materialize(
        assigned_df.groupBy("bucket").agg(
            non_core_blocks, collect_set("core").alias("cores")
        )
    )
    aggs = (
        array_distinct(F.flatten(collect_list(name))).alias(name)
        for name in ("blocks", "cores")
    )
    candidates_df = (
        assigned_df.join(buckets_df, "bucket")
        .groupBy("node", "block", "core")
        .agg(*aggs)
    )
    other_cores = F.filter("cores", lambda core: ~core.eqNullSafe(col("core")))
    core_blocks = F.flatten(
        transform(other_cores, lambda core: sequence(core["first"], core["last"]))
    )
    return candidates_df.select(
        "node", "block", concat("blocks", core_blocks).alias("meets")
    )


def _required_block_count(block_words: int) -> Column:
    return ceil(F.sum(col("n_words") + TEXT_OVERHEAD_WORDS) / block_words).alias(
        "n_blocks"
    )


def _block_number() -> Column:
    return pmod(xxhash64("node"), col("n_blocks"))
