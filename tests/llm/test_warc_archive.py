"""Tests for the content-addressed WARC archive, using a pure Python reference and exact round trips."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, lit

from shelfcast.llm.__main__ import main
from shelfcast.llm.queries import archived_pages
from shelfcast.llm.warc_archive import (
    export_warc,
    header_field,
    build_warc_records,
    read_archive,
    write_archive,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_rows, pages

# The last two payloads are synthetic and mimic a header terminator and a complete WARC record.
HTML_PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "<p>é</p>",
    "<p>é</p>",
    "<p>é</p>",
    "a\r\n\r\n",
    "WARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
]
ROWS = [
    (50 - i, f"http://example.com/{i}", html) for i, html in enumerate(HTML_PAYLOADS)
]
ROWS += [
    (60, None, "<p>é</p>"),
    (60, None, "<p>é</p>"),
    (None, "http://é/\r\nPage-ID: 1", "word"),
    (None, "", "alone"),
]


def build_expected_records(rows: list[tuple], min_bytes: int = 0) -> list[tuple]:
    records = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        latest_id = max(
            (
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        type_and_target = (
            ("revisit", latest_id)
            if latest_id != page_id and len(payload) >= min_bytes
            else ("response", None)
        )
        records.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_target,
            )
        )
    return records


def parse_warc(content: bytes) -> list[tuple[dict, bytes]]:
    records = []
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert (version, content[size : size + 4]) == ("WARC/1.1", b"\r\n\r\n")
        records.append((fields, content[:size].partition(b"\r\n\r\n")[2]))
        content = content[size + 4 :]
    return records


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_records_round_trip_and_payloads_are_deduplicated(spark, folder, min_bytes):
    records_df = build_warc_records(pages(spark, ROWS), min_revisit_bytes=min_bytes)
    write_archive(records_df, folder)
    archive_df = read_archive(folder)
    original_records = [
        row.header + (row.payload if row.has_payload else b"") + b"\r\n\r\n"
        for row in records_df.collect()
    ]
    assert sorted(row.record for row in archive_df.collect()) == sorted(
        original_records
    )
    payload_rows = spark.read.parquet((folder / "payloads").path).collect()
    assert sorted(row.payload for row in payload_rows) == sorted(
        {(html or "").encode() for *_, html in ROWS}
    )

    page_id, refers_to = (
        header_field(name).cast("long") for name in ("Page-ID", "Refers-To-Page-ID")
    )
    actual_df = archive_df.select(
        page_id, "payload_bytes", "payload_digest", header_field("WARC-Type"), refers_to
    )
    assert sort_rows(actual_df) == sort_rows(build_expected_records(ROWS, min_bytes))


def test_exported_warc_is_valid_and_revisits_resolve_to_payloads(spark, folder):
    write_archive(
        build_warc_records(pages(spark, ROWS), datetime(2020, 2, 3, tzinfo=UTC)),
        folder / "archive",
    )
    export_warc(folder / "archive", folder / "files")
    files = Path(folder.path, "files").glob("*.gz")
    records = [
        record
        for file in files
        for record in parse_warc(gzip.decompress(file.read_bytes()))
    ]
    bodies_by_id = {
        fields["WARC-Record-ID"]: body
        for fields, body in records
        if fields["WARC-Type"] == "response"
    }
    targets = [
        (fields.get("Page-ID"), fields.get("WARC-Refers-To", fields["WARC-Record-ID"]))
        for fields, _ in records
    ]
    actual = [(page_id, bodies_by_id[target_id]) for page_id, target_id in targets]
    assert sort_rows(actual) == sort_rows(
        (None if page_id is None else str(page_id), (html or "").encode())
        for page_id, _, html in ROWS
    )
    assert {fields["WARC-Date"] for fields, _ in records} == {"2020-02-03T00:00:00Z"}


def test_content_address_mismatch_or_collision_raises(spark, folder):
    records_df = build_warc_records(pages(spark, [(1, "u", "one"), (2, "u", "two")]))
    # Both the payload corruption and the hash collision are simulated for this test.
    write_archive(
        records_df.withColumn("payload", concat("payload", lit(b"!"))),
        folder / "damaged",
    )
    with pytest.raises(SparkRuntimeException, match="missing or damaged payload"):
        read_archive(folder / "damaged").select("payload_bytes").collect()
    with pytest.raises(ValueError, match="same address"):
        write_archive(
            records_df.withColumn("address", lit(b"same")), folder / "collided"
        )
    with pytest.raises(FileNotFoundError):
        read_archive(folder / "collided")


def test_empty_input_creates_empty_archive(spark, folder):
    write_archive(build_warc_records(pages(spark, [])), folder)
    assert read_archive(folder).collect() == []


def test_header_field_ignores_record_payload(spark, folder):
    write_archive(build_warc_records(pages(spark, ROWS)), folder)
    field_names = ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    archive_df = read_archive(folder)
    record_fields_df = archive_df.select(
        *(header_field(name, "record") for name in field_names)
    )
    assert sort_rows(record_fields_df) == sort_rows(
        archive_df.select(*map(header_field, field_names))
    )


def test_query_computes_metadata_from_records_rebuilt_after_join(spark, sample_dir):
    plan = (
        archived_pages(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    after_join, before_join = plan.split("Join LeftOuter")
    assert re.search(
        r"concat\(header#\d+, CASE WHEN has_payload#\d+ THEN payload#", after_join
    )
    assert "sha1(" in after_join and "length(" in after_join
    assert "sha1(" not in before_join


def test_command_archives_all_pages_and_writes_metadata(
    spark, sample_dir, sample_pages, folder
):
    result_path = (folder / "result").path
    main(
        [
            "archived-pages",
            "--input",
            sample_dir,
            "--output",
            folder.path,
            "--result",
            result_path,
        ]
    )
    assert sort_rows(spark.read.parquet(result_path)) == sort_rows(
        build_expected_records(sample_pages)
    )
    payloads_df = read_archive(folder / "archive").select("payload")
    assert sort_rows(payloads_df) == sort_rows(
        (html.encode(),) for *_, html in sample_pages
    )
