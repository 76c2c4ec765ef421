"""Hashed-context cache for the language model: predicts suffixes from word prefixes and phrases from long contexts.

Suffixes and phrases (*items*) are encoded the same way. If an item's context occurred in training, a binary flag is
encoded first to signal a *cache hit*, meaning that the item followed that context in training. A hit costs only the
choice among the context's known successors, while a miss falls back to the base model. The hit probability is learned
per ``gate``, a bucket of contexts with similar frequency and successor diversity (secondary escape estimation;
Bloom, 1998).

Suffix costs are computed once per distinct word. Phrases use content-defined boundaries, so copies of a passage are
split identically at any position. Training phrases are scored with leave-one-out counts, so a text's cost drops only
to the extent that the corpus repeats it. All counts are Spark tables with one row per distinct word or phrase.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    length,
    lit,
    log2,
    posexplode,
    substring,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.context_mixing import ORDER
from shelfcast.llm.term_sums import hot_term_filter
from shelfcast.sources.scratch import materialize

# Broadcast budget for a count table. It affects shuffle volume only, not the scores.
HOT_BYTES, ENTRY_BYTES = 1 << 20, 64
VARIETY_LEVELS = 8


def compute_suffix_cost_deltas(
    words: DataFrame, add_base_costs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the change in ``bits`` that the cache makes to each word's suffix. Negative values are savings.

    ``words`` is a materialized table of each distinct ``term``, its ``count`` and its training count, ``seen``.
    ``add_base_costs`` replaces ``term`` with the suffix key, ``gram``, and its cost in ``bits`` under the base model.
    """
    long_words = words.filter(length("term") >= ORDER)
    hashed = long_words.withColumn("context", xxhash64(substring("term", 1, ORDER)))
    counts = materialize(_with_context_totals(hashed, lit(True)))
    return _to_cost_deltas(
        add_base_costs(counts), _estimate_cache_hit_rates(counts)
    ).select("gram", "count", "bits")


class PhraseCacheModel(NamedTuple):
    """Phrase cache adjustment to the ``bits`` of scored texts. Texts that satisfy ``learned`` populate the cache.

    The texts must have the ``phrases`` and ``rare_grams`` columns from ``Scorer.code_lengths``. ``rare_costs`` holds
    the cost of each rare n-gram.
    """

    learned: Column
    rare_costs: DataFrame
    column: str = "phrases"
    values: tuple[str, ...] = ("bits",)

    def amounts(self, texts: DataFrame) -> DataFrame:
        """Return the ``bits`` to add to each ``row``: its phrases' cache cost minus the base cost of the cache hits."""
        exploded = texts.select(
            "row", self.learned.cast("long").alias("own"), posexplode(self.column)
        )
        phrases = exploded.select("row", "own", col("pos").alias("number"), "col.*")
        phrase_counts = phrases.groupBy("context", "phrase").agg(
            count("*").alias("count"), F.sum("own").alias("seen")
        )
        counts = materialize(
            _with_context_totals(
                materialize(phrase_counts), expr("count > 1 AND met > 0")
            )
        )
        loo_counts = _leave_one_out_counts(
            _skew_join(phrases.drop("context"), counts, "phrase"), col("own")
        )
        deltas = materialize(
            _to_cost_deltas(loo_counts, _estimate_cache_hit_rates(counts)).select(
                "row", "number", "seen", "bits"
            )
        )

        hit_grams = texts.select("row", inline("rare_grams")).join(
            deltas.filter("seen > 0"), ["row", "number"], "semi"
        )
        savings = hit_grams.join(self.rare_costs, "gram").selectExpr(
            "row", "-frequency * bits AS bits"
        )
        return deltas.select("row", "bits").unionByName(savings)


def _with_context_totals(items: DataFrame, context_filter: Column) -> DataFrame:
    """Replace each item's ``context`` with its training count (``met``) and distinct successor count (``followers``)."""
    aggregations = [
        F.sum("count").alias("count"),
        F.sum("seen").alias("met"),
        expr("count_if(seen > 0) AS followers"),
    ]
    contexts = materialize(
        items.groupBy("context").agg(*aggregations).filter(context_filter)
    )
    return _skew_join(items, contexts, "context").drop("context")


def _skew_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, broadcasting the highest-``count`` keys, up to ``HOT_BYTES``, to avoid shuffling them."""
    is_hot = hot_term_filter(lookup, lit(ENTRY_BYTES), HOT_BYTES)
    hot, cold = (
        lookup.filter(condition).drop("count") for condition in (is_hot, ~is_hot)
    )
    cold_rows = df.join(broadcast(hot.select(key)), key, "anti")
    return df.join(broadcast(hot), key).unionByName(
        cold_rows.join(cold.hint("merge"), key)
    )


def _leave_one_out_counts(counts: DataFrame, own: Column) -> DataFrame:
    """Subtract the item's ``own`` occurrences from the counts, and drop rows whose context has none left."""
    seen = col("seen")
    context_count = col("met")
    followers = col("followers")
    follower_decrement = when(seen == 1, own).otherwise(0)
    adjusted = counts.withColumns(
        {
            "seen": seen - own,
            "met": context_count - own,
            "followers": followers - follower_decrement,
        }
    )
    return adjusted.filter(context_count > 0)


def _gate_index() -> Column:
    variety_level = floor(try_divide(VARIETY_LEVELS * (col("followers") - 1), "met"))
    return (length(F.bin("met")) * VARIETY_LEVELS + variety_level).alias("gate")


def _estimate_cache_hit_rates(counts: DataFrame) -> DataFrame:
    """Estimate the leave-one-out cache hit probability (``chance``) of training items for each ``gate``."""
    trials = _leave_one_out_counts(
        counts.filter("seen > 0").withColumn("trials", col("seen")), lit(1)
    )
    return trials.groupBy(_gate_index()).agg(
        expr("(sum(if(seen > 0, trials, 0)) + 0.5D) / (sum(trials) + 1) AS chance")
    )


def _to_cost_deltas(items: DataFrame, hit_rates: DataFrame) -> DataFrame:
    """Replace each item's base cost in ``bits`` with the change in cost from using the cache."""
    # Safe to broadcast: there are at most 64 * VARIETY_LEVELS gates.
    with_rates = items.select("*", _gate_index()).join(
        broadcast(hit_rates), "gate", "left"
    )
    seen = col("seen")
    context_count = col("met")
    hit_rate = coalesce("chance", lit(0.5))
    delta = when(seen > 0, -log2(hit_rate * seen / context_count) - col("bits")).when(
        context_count > 0, -log2(1 - hit_rate)
    )
    return with_rates.withColumn("bits", delta.otherwise(0.0))
