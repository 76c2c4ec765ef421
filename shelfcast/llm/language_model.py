"""Score documents with a context-mixing language model and a unigram baseline.

One pass over the texts builds an exact n-gram count table. The predictors' counts are aggregated from the training
counts in that table. The mixer is trained online within each shard of the table, and the shards' weights are averaged
after each pass (McDonald, Hall and Mann, 2010), weighted by each shard's evidence for the parameter. This keeps shards
that never see a rare gate from diluting what the others learn about it.

The model is frozen during scoring, so a score depends neither on held-out texts nor on the order or
partitioning of rows.

No two contexts share a count. N-grams that share a long context also share its last three bytes, so the table is
partitioned on those bytes, and the number of shards and buckets grows with its size. Only the counts for the shorter
contexts, whose number is bounded by the alphabet, are broadcast. The cost of each distinct n-gram is computed once, in
its bucket; the costs of the most frequent n-grams are broadcast, and the rest are joined to the texts.

Hashed words and longer contexts are too numerous to evaluate at every byte, so they predict a whole suffix or phrase
at a time: see ``recall``.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    log10,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from shelfcast.llm.arrays import find_runs, split_words
from shelfcast.llm.context_mixing import (
    CONTEXT_LENGTHS,
    GRAMS_AT_ONCE,
    ContextCounts,
    Evidence,
    Mixer,
    OnlineLearner,
    CodeLengthScorer,
    extract_ngrams,
)
from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.recall import PhraseCacheModel, compute_suffix_cost_deltas
from shelfcast.llm.tasks import Batches, derive_columns, map_groups
from shelfcast.llm.term_sums import (
    ChunkMetrics,
    ResidualLookup,
    add_residual_sums,
    count_terms,
    hot_term_filter,
    sum_over_terms,
    tally,
)
from shelfcast.sources.scratch import materialize

# Number of bytes before the predicted byte that determine an n-gram's bucket.
BUCKET_BYTES = 3
BUCKET_MASK = (1 << 8 * BUCKET_BYTES) - 1
SHORT_CONTEXTS = CONTEXT_LENGTHS[:BUCKET_BYTES]
LONG_CONTEXTS = CONTEXT_LENGTHS[BUCKET_BYTES:]
GRAMS_PER_BUCKET = 100_000
GRAMS_PER_SHARD = 100_000
# Size budget for the broadcast part of the cost table. It affects shuffle volume, but not the scores.
BROADCAST_BYTES, COST_BYTES = 32 << 20, 16
RARE_GRAMS = "rare_grams array<struct<gram: long, frequency: long, number: long>>"
PHRASES = "phrases array<struct<context: long, phrase: long, bits: double>>"
WORD_CHUNK_BYTES = 1 << 19


class Counts(NamedTuple):
    """Materialized tables of each distinct ``gram`` and ``term``, with total (``count``) and training (``seen``) counts."""

    grams: DataFrame
    words: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, learned: Column) -> "Counts":
        """Count the binary ``text`` column over all rows and, in the same passes, over rows where ``learned`` is true."""

        def count_ngrams(chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            grams, _ = extract_ngrams(chunk)
            grams.sort()
            distinct_grams, offsets = find_runs(grams)
            return distinct_grams, np.diff(offsets)

        grams = tally(texts, count_ngrams, "gram", "long", learned)
        words = count_terms(texts, split_words, learned)
        return cls(materialize(grams), materialize(words))


@dataclass(frozen=True)
class MixingModel:
    """A fitted model: the materialized ``gram`` and ``term`` counts, the short-context counts and the trained mixer."""

    grams: DataFrame
    words: DataFrame
    short_counts: Broadcast
    mixer: Mixer

    @classmethod
    def fit(cls, documents: DataFrame, passes: int = 2) -> "MixingModel":
        """Train on every byte of the ``text`` column. With no training rows, every byte costs eight bits."""
        return cls.fit_counts(
            Counts.of(documents.select(to_utf8_bytes()), lit(True)), passes
        )

    @classmethod
    def fit_counts(cls, counts: Counts, passes: int = 2) -> "MixingModel":
        """Train on only the training counts (``seen``) in ``counts``."""
        grams, words = (
            table.filter("seen > 0").withColumn("count", col("seen")).drop("seen")
            for table in counts
        )
        suffix_counts = (
            grams.groupBy(col("gram").bitwiseAND(BUCKET_MASK))
            .agg(F.sum("count"))
            .toArrow()
        )
        context_counts = ContextCounts(
            *(column.to_numpy() for column in suffix_counts.columns), SHORT_CONTEXTS
        )
        short_counts = grams.sparkSession.sparkContext.broadcast(context_counts)
        mixer = Mixer.untrained()
        for epoch in range(passes):
            mixer = _train_mixer(mixer, short_counts, grams, seed=epoch)
        return cls(grams, words, short_counts, mixer)

    def measure(
        self,
        documents: DataFrame,
        learned: Column | None,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> ChunkMetrics:
        """Return metrics that compute ``bits`` and ``coded_bytes`` for the training texts and those in ``documents``.

        The phrase cache is built from the measured rows where ``learned`` is true, and is disabled if it is None.
        """
        new_counts = Counts.of(documents.select(to_utf8_bytes()), lit(False))
        counts = Counts(
            _merge_counts(self.grams, new_counts.grams, "gram"),
            _merge_counts(self.words, new_counts.words, "term"),
        )
        return self.measure_counts(counts, learned, broadcast_bytes)

    def measure_counts(
        self,
        counts: Counts,
        learned: Column | None,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> ChunkMetrics:
        """Like ``measure``, for texts that were counted together with the model's training texts."""
        costs = materialize(self._costs(counts.grams))
        word_costs = materialize(
            _word_cost_adjustments(counts.words, costs, broadcast_bytes)
        )
        scorer, rare_lookup = _split_hot_costs(
            costs.unionByName(word_costs), broadcast_bytes
        )
        residuals = (
            [rare_lookup]
            if learned is None
            else [rare_lookup, PhraseCacheModel(learned, rare_lookup.table)]
        )
        schema = f"bits double, coded_bytes long, {RARE_GRAMS}, {PHRASES}"
        return ChunkMetrics(
            lambda chunk: scorer.value.code_lengths(chunk), schema, residuals
        )

    def score(
        self,
        documents: DataFrame,
        broadcast_bytes: int = BROADCAST_BYTES,
        learned: Column | None = None,
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` (the log10 probability of the text) and ``bits_per_byte``.

        If ``learned`` is given, also use a phrase cache built from the documents where it is true.
        """
        compute_metrics, schema, residuals = self.measure(
            documents, None if learned is None else col("learned"), broadcast_bytes
        )
        texts = documents.select(
            "doc_id", lit(learned).eqNullSafe(True).alias("learned"), to_utf8_bytes()
        )
        return add_residual_sums(
            derive_columns(texts, "text", compute_metrics, schema), residuals
        ).select("doc_id", *_scores())

    def _costs(self, counted: DataFrame) -> DataFrame:
        """Return each ``gram`` in ``counted`` with its ``count`` and its cost in ``bits``."""
        short_counts = self.short_counts
        mixer = self.mixer

        def compute_bucket_costs(batches: Batches) -> Batches:
            bucket = pa.concat_batches(list(batches))
            grams = bucket["gram"].to_numpy()
            long_counts = ContextCounts(grams, bucket["seen"].to_numpy(), LONG_CONTEXTS)
            costs = []
            for batch_grams in np.split(
                grams, range(GRAMS_AT_ONCE, len(grams), GRAMS_AT_ONCE)
            ):
                branches = np.hstack(
                    [
                        short_counts.value.branches(batch_grams),
                        long_counts.branches(batch_grams),
                    ]
                )
                costs.append(mixer.cost_in_bits(Evidence.gather(branches, batch_grams)))
            yield pa.record_batch(
                [grams, bucket["count"], np.concatenate(costs)],
                ["gram", "count", "bits"],
            )

        buckets = _with_context_bucket(counted, GRAMS_PER_BUCKET)
        return map_groups(
            buckets,
            ["bucket"],
            compute_bucket_costs,
            "gram long, count long, bits double",
        )


def _merge_counts(learned: DataFrame, new_counts: DataFrame, key: str) -> DataFrame:
    """Merge a model's training counts (``learned``) into a ``Counts`` table."""
    combined = learned.withColumn("seen", col("count")).unionByName(new_counts)
    return materialize(
        combined.groupBy(key).agg(
            F.sum("count").alias("count"), F.sum("seen").alias("seen")
        )
    )


def _word_cost_adjustments(
    words: DataFrame, costs: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the change in each word's cost from predicting its suffix, in the same schema as ``costs``."""
    scorer, rare_lookup = _split_hot_costs(costs, broadcast_bytes)

    def compute_suffix_code_lengths(terms: pa.Array) -> list:
        return scorer.value.ending_lengths(terms)

    def add_suffix_costs(terms: DataFrame) -> DataFrame:
        schema = f"gram long, bits double, {RARE_GRAMS}"
        return add_residual_sums(
            derive_columns(
                terms, "term", compute_suffix_code_lengths, schema, WORD_CHUNK_BYTES
            ),
            [rare_lookup],
        )

    return compute_suffix_cost_deltas(words, add_suffix_costs)


def _split_hot_costs(
    costs: DataFrame, broadcast_bytes: int
) -> tuple[Broadcast, ResidualLookup]:
    """Split the cost table into a broadcast scorer for the most frequent n-grams and a join lookup for the rest."""
    is_hot = hot_term_filter(costs, lit(COST_BYTES), broadcast_bytes)
    hot_costs = (
        costs.filter(is_hot)
        .select("gram", "bits", (-log2("count")).cast("byte"))
        .toArrow()
    )
    grams, bits, neg_log_counts = (column.to_numpy() for column in hot_costs.columns)
    order = np.argsort(neg_log_counts, kind="stable")
    scorer = costs.sparkSession.sparkContext.broadcast(
        CodeLengthScorer(grams[order], bits[order])
    )
    return scorer, ResidualLookup("rare_grams", costs.filter(~is_hot), "gram", ["bits"])


def _with_context_bucket(grams: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Add a ``bucket`` column that co-locates n-grams sharing a long context, with about ``size`` n-grams per bucket."""
    n_buckets = max(1, math.ceil(grams.count() / size))
    context_suffix = shiftright("gram", 8).bitwiseAND(BUCKET_MASK)
    return grams.withColumn(
        "bucket", pmod(xxhash64(context_suffix, lit(seed)), lit(n_buckets))
    )


def _slice_ngrams(grams: pa.RecordBatch) -> Batches:
    return (
        grams.slice(start, GRAMS_AT_ONCE)
        for start in range(0, len(grams), GRAMS_AT_ONCE)
    )


def _scores() -> list[Column]:
    bits = col("bits")
    return [
        (bits * -math.log10(2)).alias("score"),
        (bits / col("coded_bytes")).alias("bits_per_byte"),
    ]


def _train_mixer(
    start: Mixer, short_counts: Broadcast, grams: DataFrame, seed: int
) -> Mixer:
    """Run one training pass over all n-grams, in an order determined only by the seed."""

    def train_shard(batches: Batches) -> Batches:
        shard = pa.concat_batches(list(batches)).sort_by("turn")
        long_counts = ContextCounts(
            shard["gram"].to_numpy(), shard["count"].to_numpy(), LONG_CONTEXTS
        )
        learner = OnlineLearner(start)
        for batch in _slice_ngrams(shard):
            batch_grams = batch["gram"].to_numpy()
            branches = np.hstack(
                [
                    short_counts.value.branches(batch_grams),
                    long_counts.branches(batch_grams),
                ]
            )
            learner.learn(batch_grams, batch["count"].to_numpy(), branches)
        delta = learner.mixer.parameters() - start.parameters()
        observed = np.flatnonzero(evidence := learner.evidence())
        yield pa.record_batch(
            [observed, delta[observed].astype(np.float64), evidence[observed]],
            ["parameter", "change", "evidence"],
        )

    shards = _with_context_bucket(grams, GRAMS_PER_SHARD, seed).withColumn(
        "turn", xxhash64("gram", lit(seed))
    )
    shard_deltas = map_groups(
        shards,
        ["bucket"],
        train_shard,
        "parameter long, change double, evidence double",
    )
    mean_deltas = (
        shard_deltas.groupBy("parameter")
        .agg(expr("sum(change * evidence) / sum(evidence) AS change"))
        .toArrow()
    )
    parameters = start.parameters()
    parameters[mean_deltas["parameter"].to_numpy()] += mean_deltas["change"].to_numpy()
    return Mixer.from_parameters(parameters)


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Fit both models on the documents where ``held_out`` is not true, and score every document in full.

    A text's tokens are its words, split on whitespace with A-Z lowercased, followed by one end-of-text token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (unigram log10 probability with add-one smoothing), and the columns of ``MixingModel.score``.

    Rows with null or duplicate ids are scored and trained on like any other. A null or empty text consists of only
    the end-of-text token, and very long texts are not truncated. Duplicates of a training text cost almost zero bits.
    If the training set is empty, no token is known and ``base_score`` is 0. Empty input gives an empty result.
    """
    texts = documents.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), to_utf8_bytes()
    )
    is_train = ~col("held_out")
    counts = Counts.of(texts, is_train)
    model = MixingModel.fit_counts(counts)
    words = model.words
    n_end_tokens = texts.filter(is_train).count()
    n_words, n_distinct = words.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    n_train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct + bool(n_end_tokens)

    vocab = words.withColumns(
        {"known_words": lit(1), "log_counts": log10(col("count") + 1)}
    )
    code_lengths = model.measure_counts(counts, is_train)
    sums = sum_over_terms(
        texts, split_words, vocab, ["known_words", "log_counts"], also=code_lengths
    )
    n_tokens = col("n_terms") + 1
    base_score = (
        col("log_counts")
        + math.log10(n_end_tokens + 1)
        - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
    )
    return sums.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known_words") + int(n_end_tokens > 0)).cast("long").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        *_scores(),
    )
