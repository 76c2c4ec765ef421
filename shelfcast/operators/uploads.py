"""Line-by-line parsing of the stores' CSV uploads, given as one row per file with its text in ``content``.

Line 1 is a header that names each sales column once, in any order; other columns are ignored. Multiline
fields are not supported. A malformed line or file is rejected individually and does not affect the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode_outer,
    forall,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    split,
    transform,
    when,
)

from shelfcast.functions.csv_text import null_if_token, parse_strictly, split_fields
from shelfcast.operators.joins import lookup, union_all
from shelfcast.panel import SALES_COLUMNS, SERIES_KEYS
from shelfcast.sources.commits import count_commits
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored_table import StoredTable

# Reasons for rejecting a line, in order of precedence.
REJECTION_REASONS = ("bad_header", "bad_shape", "missing_key", "bad_value")

# Sort key for accepted lines with the same id; the highest value is the current version.
LINE_VERSION_COLUMNS = ("arrived_at", "file_id", "line_no")

_REQUIRED_COLUMNS = ("id", "date", *SERIES_KEYS)
_LINE_END_PATTERN = r"\r?\n"
_FILE_START_PATTERN = r"\A\x{FEFF}?"  # with or without a byte-order mark
_FIRST_LINE_PATTERN = rf"(?s){_FILE_START_PATTERN}(.*?)(?:{_LINE_END_PATTERN}|\z)"

# Lines are repartitioned in blocks of this size, so that a large file is parsed by many tasks.
_LINES_PER_BLOCK = 1000


def parse_uploads(files: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into ``line_no``, ``text``, the typed values and ``reason``.

    ``reason`` is one of ``REJECTION_REASONS`` when ``outcome`` is "rejected", and null when it is "accepted".
    All columns of ``files`` except ``content`` are passed through.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    lines = (
        _with_header_layout(files)
        .select(
            *metadata_columns,
            "width",
            "positions",
            posexplode(split("content", _LINE_END_PATTERN)).alias("index", "text"),
        )
        .filter("index > 0 AND text != ''")
        .repartition("file_id", F.expr(f"index DIV {_LINES_PER_BLOCK}"))
    )
    # The single-element explode blocks predicate pushdown, which would copy the split expression into each later filter.
    split_lines = lines.withColumn(
        "fields", explode_outer(array(split_fields(col("text"))))
    )
    raw_columns = {
        f"{name}_text": null_if_token(F.expr(f"get(fields, positions[{index}])"))
        for index, name in enumerate(SALES_COLUMNS)
    }
    typed_columns = {
        name: parse_strictly(col(f"{name}_text"), data_type)
        for name, data_type in SCHEMAS["daily_sales"].items()
    }
    rejection_conditions = (
        "positions IS NULL",
        "fields IS NULL OR size(fields) != width",
        " OR ".join(f"{name}_text IS NULL" for name in _REQUIRED_COLUMNS),
        " OR ".join(
            f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in SALES_COLUMNS
        ),
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in zip(
            rejection_conditions, REJECTION_REASONS, strict=True
        )
    )
    return (
        split_lines.withColumns(raw_columns)
        .withColumns(typed_columns)
        .selectExpr(
            *metadata_columns,
            "index + 1 AS line_no",
            "text",
            *SALES_COLUMNS,
            f"CASE {when_clauses} END AS reason",
        )
        .withColumn("outcome", F.expr("IF(reason IS NULL, 'accepted', 'rejected')"))
    )


def get_accepted_rows(lines: DataFrame) -> DataFrame:
    """Return the accepted ``lines`` as typed rows, each with its source file and line number."""
    return lines.filter("outcome = 'accepted'").drop("text", "reason", "outcome")


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its source file, line number, text and rejection reason."""
    return lines.filter("outcome = 'rejected'").drop(*SALES_COLUMNS, "outcome")


def clear_accepted_text(lines: DataFrame) -> DataFrame:
    """Set ``text`` to null on accepted lines to save storage, since the typed columns hold the same data."""
    return lines.withColumn("text", F.expr("IF(reason IS NULL, NULL, text)"))


def audit_uploads(files: DataFrame) -> DataFrame:
    """Return each file's ``status``, its line counts by outcome and, for duplicates, the id of the original."""
    status = (
        when(
            isnull("content")
            | col("content").rlike(
                rf"{_FILE_START_PATTERN}(?:{_LINE_END_PATTERN})*+\z"
            ),
            "empty",
        )
        .when(isnull("positions"), "bad_header")
        .otherwise("ok")
    )
    # Detect duplicate files by hash to avoid shuffling their content.
    digest = sha2("content", 256).alias("digest")
    file_metadata = materialize(
        _with_header_layout(files).select(
            "file_id", "file_name", status.alias("status"), digest
        )
    )
    originals = (
        file_metadata.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("file_id").alias("original"))
    )

    count_exprs = {
        "data_lines": count("*"),
        **{
            f"{reason}_lines": count_if(col("reason") == reason)
            for reason in REJECTION_REASONS
        },
        "accepted_lines": count_if(isnull("reason")),
    }
    line_counts = (
        parse_uploads(files)
        .groupBy("file_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        lookup(file_metadata, originals, ["digest"])
        .join(line_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "file_id",
            "file_name",
            "status",
            *count_exprs,
            "nullif(original, file_id) AS copy_of",
        )
    )


class UploadStore:
    """Stores uploads as typed accepted rows, quarantined rejected lines and a manifest of loaded files.

    All three are partitions written in the same commit, so each file is loaded atomically.
    """

    def __init__(self, root: Location):
        self.lines = StoredTable(root, partition_by=["outcome"])

    def load(self, files: DataFrame) -> None:
        """Parse and store ``files``, skipping any ``file_id`` that has already been loaded."""
        if self.lines.exists():
            # The new ids are usually few enough to broadcast, which avoids shuffling file content in the semi join.
            new_ids = materialize(
                files.select("file_id").join(
                    self.loaded_files(), "file_id", "left_anti"
                )
            )
            files = files.join(new_ids, "file_id", "left_semi")
        manifest = files.drop("content").withColumn("outcome", lit("loaded"))
        batch = union_all([clear_accepted_text(parse_uploads(files)), manifest])
        self.lines.add(batch.withColumn("version", lit(self.version() + 1)))

    def version(self) -> int:
        """Return the current version, which increases with every load."""
        return count_commits(self.lines.root)

    def loaded_files(self) -> DataFrame:
        """Return the id, name and arrival time of every loaded file, including empty ones."""
        return (
            self.lines.read()
            .filter("outcome = 'loaded'")
            .select("file_id", "file_name", "arrived_at")
        )

    def accepted(self, after: int = 0) -> DataFrame:
        """Return accepted rows loaded after version ``after`` (all by default), including duplicates."""
        return (
            get_accepted_rows(self.lines.read())
            .filter(col("version") > after)
            .drop("version")
        )

    def quarantine(self) -> DataFrame:
        """Return all rejected lines, each with its source file and rejection reason."""
        return get_rejected_lines(self.lines.read()).drop("version")


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add the header's field count (``width``) and the sales columns' ``positions`` (null if the header is invalid)."""
    header = split_fields(regexp_extract("content", _FIRST_LINE_PATTERN, 1))
    column_names = lit(list(SALES_COLUMNS))
    is_valid_header = forall(
        column_names,
        lambda name: array_size(F.filter("header", lambda field: field == name)) == 1,
    )
    positions = transform(
        column_names, lambda name: array_position("header", name).cast("int") - 1
    )
    layout_columns = {
        "width": array_size("header"),
        "positions": when(is_valid_header, positions),
    }
    return files.withColumn("header", header).withColumns(layout_columns)
