"""Tests for the persisted Merkle tree and its inclusion proofs, using an in-memory reference tree."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.merkle_manifest import (
    DOCUMENT_FIELDS,
    MerkleManifest,
    compute_root_from_proof,
    leaf_digest,
)
from shelfcast.llm.queries import dataset_manifest
from tests.llm.corpus import create_df, sort_rows, generate_edge_case_documents
from tests.llm.plain import build_merkle_proofs
from tests.tables import settings, stopped_before_publishing


def create_dataset_df(spark, rows):
    df = create_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )
    return df.withColumns(
        {
            name: lit("extra")
            for name in "group digest rank lo hi tree width place".split()
        }
    )


def make_rows_by_language(sizes: dict[str | None, int]) -> list[tuple]:
    languages = [language for language, size in sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009, "web", language, 4, f"T{i}")
        for i, language in enumerate(languages)
    ]


def assert_matches_reference_tree(proofs_df, rows, fan_out=8):
    expected = [
        (row[0], rank, *rest)
        for rank, (row, *rest) in enumerate(build_merkle_proofs(rows, fan_out))
    ]
    assert sorted(map(tuple, proofs_df.collect()), key=lambda row: row[1]) == expected


def test_proofs_match_reference_for_edge_cases_across_tree_heights_and_partitions(
    spark, folder
):
    # The last two languages would sort in the opposite order in UTF-16.
    sizes = {
        None: 9,
        "": 1,
        "en": 150,
        "EN": 8,
        "de": 64,
        "fr": 65,
        "es": 2,
        "ａ": 1,
        "\U0001d11e": 7,
    }
    rows = [
        *make_rows_by_language(sizes),
        *(
            (doc_id, None, "xx", None, text)
            for doc_id, text in generate_edge_case_documents()
        ),
    ]
    rows += [(5, "", "en", 0, "copy")] * 120
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_reference_tree(
            MerkleManifest.build(create_dataset_df(spark, rows), folder).proofs(), rows
        )


@pytest.mark.parametrize(
    ("sizes", "fan_out"),
    [({"en": 1}, 8), ({"en": 9}, 8), ({"a": 1, "b": 1, "c": 1}, 2)],
)
def test_handles_leaves_and_groups_without_siblings(spark, folder, sizes, fan_out):
    rows = make_rows_by_language(sizes)
    proofs_df = MerkleManifest.build(
        create_dataset_df(spark, rows), folder, fan_out=fan_out
    ).proofs()
    assert_matches_reference_tree(proofs_df, rows, fan_out)


def test_empty_table_has_no_root_or_proofs(spark, folder):
    manifest = MerkleManifest.build(create_dataset_df(spark, []), folder)
    assert manifest.root() is None and manifest.proofs().collect() == []


def test_persisted_manifest_survives_interrupted_build_and_detects_tampering(
    spark, folder
):
    rows = make_rows_by_language({"de": 3, "en": 10})
    MerkleManifest.build(create_dataset_df(spark, rows), folder)
    # Tamper with two rows: shift a character across a field boundary in one, and null out the text in the other.
    tampered_rows = [
        (rows[0][0], "we", "bde", *rows[0][3:]),
        (*rows[1][:4], None),
        *rows[2:],
    ]
    with stopped_before_publishing(folder.path):
        MerkleManifest.build(create_dataset_df(spark, tampered_rows[:1]), folder)

    manifest = MerkleManifest.load(folder)
    assert sort_rows(manifest.nodes(1).select("lo", "hi")) == sort_rows(
        [(0, 3), (3, 11), (11, 13)]
    )
    with_proofs_df = (
        create_dataset_df(spark, tampered_rows)
        .select(*DOCUMENT_FIELDS)
        .join(manifest.proofs(), "doc_id")
    )
    mismatched_df = with_proofs_df.filter(
        compute_root_from_proof(leaf_digest()) != manifest.root()
    )
    assert sort_rows(mismatched_df.select("doc_id")) == sort_rows(
        row[:1] for row in rows[:2]
    )


def test_audit_reports_status_of_every_id(spark, folder):
    def make_df(*rows):
        return create_dataset_df(
            spark, [(doc_id, "web", "en", 1, text) for doc_id, text in rows]
        )

    manifest = MerkleManifest.build(
        make_df((1, "a"), (2, "b"), (3, "c"), (4, "d"), (4, "d"), (None, None)), folder
    )
    # Tamper with the data: update one text, delete one row and one of two duplicates, and insert a new row.
    tampered_df = make_df((1, "a"), (2, "B"), (4, "d"), (5, ""), (None, None))
    expected = [
        (1, 1, 1, "intact"),
        (2, 1, 1, "changed"),
        (3, 1, 0, "missing"),
        (4, 2, 1, "changed"),
        (5, 0, 1, "added"),
    ]
    assert sort_rows(manifest.audit(tampered_df)) == sort_rows(
        [*expected, (None, 1, 1, "intact")]
    )
    assert {row.status for row in manifest.audit(make_df()).collect()} == {"missing"}

    forged_manifest = MerkleManifest.build(tampered_df, folder / "forged")
    assert {
        row.status
        for row in forged_manifest.audit(tampered_df, manifest.root()).collect()
    } == {"unproven"}
    assert {
        row.status
        for row in MerkleManifest.build(make_df(), folder / "empty")
        .audit(tampered_df)
        .collect()
    } == {"added"}


def test_query_matches_reference_tree(spark, sample_dir):
    table = pq.read_table(Path(sample_dir, "documents.parquet")).select(DOCUMENT_FIELDS)
    assert_matches_reference_tree(
        dataset_manifest(spark, sample_dir),
        [tuple(row.values()) for row in table.to_pylist()],
    )
