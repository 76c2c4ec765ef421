"""Tests for the corpus pipeline, both per stage on edge-case rows and end to end."""

import pytest

import corpus_pipeline
from shelfcast.llm.documents import text_digest, drop_rejected
from shelfcast.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_edge_case_documents,
    generate_prose,
)
from tests.llm.plain import (
    reference_connected_components,
    reference_contamination,
    pack_token_ids,
    tiktoken_encoding,
)
from tests.plans import (
    NO_BROADCAST_CONF,
    FULL_PATHS_CONF,
    get_executed_plan,
    get_operators_after_scans,
)
from tests.tables import settings


def test_pipeline_matches_reference_implementations(
    spark, sample_dir, sample_documents, sample_benchmark
):
    passing_ids = {
        row.doc_id
        for row in quality_verdicts(spark, sample_dir).filter("kept").collect()
    }
    filtered = [row for row in sample_documents if row[0] in passing_ids]
    deduplicated = [
        row
        for row, (doc_id, class_id, _) in zip(
            filtered, reference_connected_components(filtered)
        )
        if doc_id == class_id
    ]
    decontaminated = [
        row
        for row, (_, _, n_matched, _) in zip(
            deduplicated, reference_contamination(deduplicated, sample_benchmark)
        )
        if not n_matched
    ]
    assert (
        len(sample_documents)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > 0
    )
    expected = [
        (doc_id, pack_token_ids(tiktoken_encoding().encode_ordinary(text)))
        for doc_id, text in decontaminated
    ]
    assert sort_rows(
        corpus_pipeline.run(spark, sample_dir).select("doc_id", "packed_ids")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.drop_low_quality, [0, 1, 2, 3, 4, 5]),
        (corpus_pipeline.drop_near_duplicates, [0, 4, 5, 6, 7, 8]),
        (corpus_pipeline.drop_contaminated, [0, 1, 2, 3, 4, 6, 7, 8]),
    ],
)
def test_filter_handles_edge_case_rows_and_preserves_columns(
    spark, sample_dir, sample_benchmark, stage, staying
):
    text = generate_prose(1, 300)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} More."),
        (None, text),
        (None, generate_prose(2, 20_000)),
    ]
    rows += [
        (1, f"{generate_prose(3, 90)} {sample_benchmark[0][1]}"),
        (1, "short"),
        (7, None),
        (8, ""),
    ]
    filtered_df = stage(spark, input_df := documents(spark, rows), sample_dir)
    assert filtered_df.dtypes == input_df.dtypes
    assert sort_rows(filtered_df) == sort_rows(
        (*rows[i], *input_df.first()[2:]) for i in staying
    )


def test_encode_documents_handles_edge_case_rows(spark, sample_dir):
    rows = generate_edge_case_documents()
    encoded_df = corpus_pipeline.encode_documents(
        spark, documents(spark, rows), sample_dir
    )
    expected = [
        (doc_id, pack_token_ids(tiktoken_encoding().encode_ordinary(text or "")))
        for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.select("doc_id", "packed_ids")) == sort_rows(expected)


def get_stage_plan(spark, stage, data_dir: str) -> str:
    with settings(spark, NO_BROADCAST_CONF | FULL_PATHS_CONF):
        return get_executed_plan(
            stage(spark, read_table(spark, data_dir, "documents"), data_dir)
        )


def test_quality_filter_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_stage_plan(
        spark, corpus_pipeline.drop_low_quality, sample_dir
    )


def test_contamination_filter_shuffles_only_prefilter_matches(spark, sample_dir):
    bypass_ops, candidate_ops = get_operators_after_scans(
        get_stage_plan(spark, corpus_pipeline.drop_contaminated, sample_dir),
        "documents",
    )
    assert "Exchange" not in bypass_ops
    assert (
        "Filter"
        in candidate_ops[
            candidate_ops.index("BroadcastHashJoin") : candidate_ops.index("Exchange")
        ]
    )


def test_saturated_prefilter_does_not_drop_valid_rows(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.llm.documents.SIEVE_WORDS", 1)
    input_df = spark.range(900).selectExpr("id AS doc_id", "'some text' AS text")
    filtered_df = drop_rejected(
        input_df, input_df.select("doc_id", text_digest()), input_df.doc_id % 3 > 0
    )
    assert sort_rows(filtered_df.select("doc_id")) == sort_rows(zip(range(0, 900, 3)))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_empty_result(spark, sample_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), sample_dir
        ).collect()
        == []
    )
