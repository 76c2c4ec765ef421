"""Compute exact token counts per document without materializing its token ids."""

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from shelfcast.llm.arrays import TokenizedTexts
from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.tasks import derive_columns
from shelfcast.llm.term_sums import BROADCAST_BYTES, count_terms, sum_over_terms
from shelfcast.llm.vocabularies import load_tokenizer
from shelfcast.sources.scratch import materialize


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, matching the tokenizer library's counts.

    Texts are split into pre-tokens, whose boundaries no token can cross. Each distinct pre-token in the corpus is
    tokenized once; its token count is then joined to each document's pre-token frequencies and summed.
    ``broadcast_bytes`` only shifts work between the broadcast and shuffle parts of that join.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have zero tokens.
    Long texts are counted without truncation, and empty input returns no rows.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )

    def pre_tokenize(chunk: pa.Array) -> TokenizedTexts:
        return tokenizer.value.fragments(chunk)

    def add_token_counts(terms: pa.Array) -> list:
        return [terms, tokenizer.value.count(terms)]

    texts = documents.select("doc_id", to_utf8_bytes()).withColumn(
        "n_bytes", length("text").cast("long")
    )
    tokens_per_term = derive_columns(
        count_terms(texts, pre_tokenize),
        "term",
        add_token_counts,
        "term binary, n_tokens long",
    )
    doc_totals = sum_over_terms(
        texts, pre_tokenize, materialize(tokens_per_term), ["n_tokens"], broadcast_bytes
    )
    return doc_totals.select("doc_id", "n_bytes", col("n_tokens").cast("long"))
