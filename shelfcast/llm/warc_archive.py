"""A content-addressed archive of WARC 1.1 records.

An archive is a folder with two Parquet tables. ``payloads/`` holds the deduplicated payloads, keyed by their
SHA-256 digest (``address``). ``headers/`` holds, per record, the exact bytes that precede the payload, and the
payload's address. Joining the two reconstructs the original records byte for byte.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    length,
    lit,
    lpad,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

HEADERS_SCHEMA = "header binary, address binary, has_payload boolean"
PAYLOADS_SCHEMA = "address binary, payload binary"
LINE_END = "\r\n"
RECORD_END = LINE_END * 2
# Standard WARC profile URI for a revisit record whose payload is identical to that of another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
# Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def build_warc_records(
    pages: DataFrame, fetched_at: datetime = UNKNOWN_DATE, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per page, with ``header``, ``address``, ``has_payload`` and ``payload`` (the UTF-8 HTML).

    Among duplicate payloads of at least ``min_revisit_bytes``, the largest ``page_id`` becomes the response record
    and the others become revisit records. Rows that share that id are all responses; null ids sort first. Null
    HTML becomes an empty payload, and a null URL becomes ``about:blank``. Line breaks in a URL are percent-encoded.
    Very large pages are not split across records.
    """
    uri = coalesce(col("url").cast("string"), lit("about:blank"))
    uri = replace(replace(uri, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    df = pages.select(
        "page_id", uri.alias("uri"), to_utf8_bytes("html").alias("payload")
    )
    df = df.withColumns(
        {
            "address": _payload_digest(),
            "size": length("payload"),
            "sha1": sha1("payload"),
        }
    )
    df = df.withColumn(
        "record_id", _make_record_id(concat_ws(" ", "page_id", F.hex("address"), "uri"))
    )
    max_id = F.max(struct("page_id", "record_id"))
    payload_groups = df.groupBy("address").agg(
        max_id.alias("original"), count("*").alias("n")
    )
    duplicate_groups = materialize(
        payload_groups.filter("n > 1").select("address", "original")
    )

    original = col("original")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(col("page_id"))
    is_revisit &= col("size") >= min_revisit_bytes
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, original.record_id),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, original.page_id),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    header = concat(_build_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    records = df.join(duplicate_groups, "address", "left")
    return records.select(
        header.alias("header"), "address", (~is_revisit).alias("has_payload"), "payload"
    )


def write_archive(records: DataFrame, folder: Location) -> None:
    """Write records to a new folder. Duplicate records are preserved, and empty input produces an empty archive.

    Payloads are deduplicated by comparing their bytes. If two different payloads share an address, the job fails
    before writing the headers, which leaves the archive unreadable.
    """
    payloads = records.select("address", "payload").distinct()
    payloads.write.parquet((folder / "payloads").path, compression="zstd")
    if (
        not _read_table(folder, "payloads", PAYLOADS_SCHEMA)
        .groupBy("address")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise ValueError(f"different payloads in {folder} have the same address")
    records.select("header", "address", "has_payload").write.parquet(
        (folder / "headers").path, compression="zstd"
    )


def read_archive(folder: Location) -> DataFrame:
    """Reconstruct each ``record``, with its ``header``, full ``payload``, ``payload_bytes`` and ``payload_digest``.

    Revisit records resolve to the payload they refer to. Each stored payload is rehashed once, and a missing payload
    or checksum mismatch raises an error. Size and digest are computed from each row's own payload bytes.
    """
    payloads = _read_table(folder, "payloads", PAYLOADS_SCHEMA).withColumn(
        "is_intact", _payload_digest() == col("address")
    )
    integrity_error = raise_error(
        concat(lit("missing or damaged payload "), F.hex("address"))
    )
    body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    columns = {
        "record": concat("header", body, lit(RECORD_END.encode())),
        "header": col("header"),
        "payload": col("payload"),
    }
    records = _read_table(folder, "headers", HEADERS_SCHEMA).join(
        payloads, "address", "left"
    )
    validated_cols = (
        when(col("is_intact"), value).otherwise(integrity_error).alias(name)
        for name, value in columns.items()
    )
    validated_df = records.select(*validated_cols).withColumn("sha1", sha1("payload"))
    metadata_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": _hex_to_base32(col("sha1")),
    }
    return validated_df.withColumns(metadata_cols).drop("sha1")


def export_warc(folder: Location, target: Location, compression: str = "gzip") -> None:
    """Export an archive as standard WARC files, one per task, for use by external tools."""
    record = col("record")
    # Strip the record terminator: the text writer passes bytes through unchanged and appends it again as lineSep.
    stripped_record = substr(record, lit(1), length(record) - len(RECORD_END)).cast(
        "string"
    )
    read_archive(folder).select(stripped_record).write.text(
        target.path, compression=compression, lineSep=RECORD_END
    )


def header_field(name: str, source: str = "header") -> Column:
    """Extract a WARC header field, or null if absent. The ``source`` column may hold headers or whole records."""
    warc_header = substring_index(col(source).cast("string"), RECORD_END, 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n\Q{name}\E: *([^\r]*)", 1), lit("")
    )


def _read_table(folder: Location, name: str, schema: str) -> DataFrame:
    if not (folder / f"{name}/_SUCCESS").exists():
        raise FileNotFoundError(f"{folder} holds no finished table of {name}")
    return folder.spark.read.schema(schema).parquet((folder / name).path)


def _payload_digest() -> Column:
    return unhex(sha2("payload", 256))


def _build_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by an empty line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(LINE_END, lit(start_line), *lines, lit(LINE_END))


def _make_record_id(name: Column) -> Column:
    """Derive a deterministic version 8 UUID from a hash, so that task retries write identical bytes."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
