"""Streaming readers for landing directories. Files must be added atomically, for example by a rename."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    substring_index,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shelfcast.sources.dataset import replace_nan_with_null
from shelfcast.sources.schemas import get_schema_ddl

DEFAULT_FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RECEIPT_PREFIX_PATTERN = r"\Areceipt-at(-?[0-9]+)us-id(-?[0-9]+)-"


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``table_name``."""
    return replace_nan_with_null(
        _create_stream_reader(
            spark, get_schema_ddl(table_name), files_per_batch
        ).parquet(landing_dir)
    )


def read_upload_stream(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream CSV files from ``landing_dir`` as one row per file, using the ``inbound_files`` schema.

    An ingestion service can name a file ``receipt-at<arrival in epoch microseconds>us-id<file id>-<name>``.
    For other files, ``arrived_at`` falls back to the modification time and ``file_id`` to a hash of the path.
    """
    files_df = (
        _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(landing_dir)
    )
    file_name = substring_index("path", "/", -1)
    arrival_micros, file_id = (
        regexp_extract(file_name, _RECEIPT_PREFIX_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return files_df.select(
        coalesce(file_id, xxhash64("path")).alias("file_id"),
        regexp_replace(file_name, _RECEIPT_PREFIX_PATTERN, "").alias("file_name"),
        coalesce(timestamp_micros(arrival_micros), "modificationTime").alias(
            "arrived_at"
        ),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest file.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
