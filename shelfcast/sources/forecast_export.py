"""Export forecasts as submission CSV files: a header followed by one line per row, ordered by id.

All forecasts are range-partitioned and sorted together, and each partition is written by its own task. The header is
a row that sorts first, so concatenating a forecast's part files in name order produces the complete CSV file.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    expr,
    left,
    lit,
    ltrim,
    monotonically_increasing_id,
    regexp_replace,
    right,
    sha2,
    spark_partition_id,
    substring_index,
)

from shelfcast.functions.values import nan_to_null
from shelfcast.sources.bucketed_table import choose_bucket_count
from shelfcast.sources.commits import Commit, require_latest_commit, new_commit
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

CSV_HEADER = "id,sales"

_FILES = "files"
_PARTS = "parts"
_JOINED = "joined"


@dataclass(frozen=True)
class ForecastExport:
    """A committed export. A later export supersedes it only if that export completes."""

    commit: Commit

    @classmethod
    def write(
        cls,
        forecasts: DataFrame,
        root: Location,
        single_files: bool = False,
        n_parts: int = 0,
    ) -> Self:
        """Export ``id`` and ``sales`` for each ``submission_path``, in roughly ``n_parts`` part files overall.

        Duplicate ids are ordered by ascending sales, nulls last. Null and NaN become empty fields; other values
        round-trip exactly. ``single_files`` also concatenates each forecast's parts, a step that can't be distributed.
        """
        # Paths are arbitrary text, so name each file with a sanitized slug for readability and a hash for uniqueness.
        slug = right(
            regexp_replace("submission_path", r"\.csv\z|[^A-Za-z0-9]+", "-"), lit(60)
        )
        name = concat(
            ltrim(slug, lit("-")),
            left(sha2("submission_path", 256), lit(24)),
            lit(".csv"),
        )
        with new_commit(root) as commit:
            export = cls(commit)
            commit.write_table(
                _FILES,
                forecasts.groupBy("submission_path").count().withColumn("file", name),
            )
            n_parts = n_parts or choose_bucket_count(
                root.spark, export.files().agg(F.sum("count")).first()[0] or 0
            )
            lines = _build_ordered_lines(forecasts, export.files(), n_parts)
            lines.write.partitionBy("file").csv(
                (commit.folder / _PARTS).path, lineSep="\n"
            )
            for (file_name,) in (
                export.files().select("file").toLocalIterator() if single_files else []
            ):
                parts = sorted(
                    export.parts_folder(file_name).data_files(),
                    key=lambda part: part.name,
                )
                export.single_file(file_name).write_joined(parts)
        return export

    @classmethod
    def load(cls, root: Location) -> Self:
        """Load the latest committed export under ``root``."""
        return cls(require_latest_commit(root))

    def files(self) -> DataFrame:
        """Return each ``submission_path`` with its row ``count`` and ``file`` name."""
        return self.commit.read_table(_FILES)

    def parts_folder(self, file_name: str) -> Location:
        return self.commit.folder / f"{_PARTS}/file={file_name}"

    def single_file(self, file_name: str) -> Location:
        """Return the location of the concatenated file, which exists only if ``single_files`` was set."""
        return self.commit.folder / f"{_JOINED}/{file_name}"

    def lines(self) -> DataFrame:
        """Read back every line as ``submission_path``, 1-based ``line_no``, raw ``value``, ``id`` and ``sales``.

        Tasks number the lines within their own file blocks, and a per-block aggregate then gives each block's offset.
        """
        reader = self.commit.root.spark.read.schema("value string, file string")
        block_keys = ["file", "file_name", "file_block_start"]
        text_df = reader.text((self.commit.folder / _PARTS).path, lineSep="\n")
        lines_df = text_df.select(
            "*", "_metadata.file_name", "_metadata.file_block_start"
        )
        # Materialize because a second scan might split the files at different boundaries.
        lines_df = materialize(
            lines_df.withColumn("place", monotonically_increasing_id())
        )

        blocks = lines_df.groupBy(*block_keys).agg(
            count("*").alias("n_lines"), F.max("place").alias("last_place")
        )
        last_line = F.sum("n_lines").over(
            Window.partitionBy("file").orderBy(*block_keys)
        )
        offsets = blocks.select(
            *block_keys, (last_line - col("last_place")).alias("shift")
        ).join(self.files(), "file")
        return lines_df.join(offsets, block_keys).select(
            "submission_path",
            (col("place") + col("shift")).alias("line_no"),
            "value",
            substring_index("value", ",", 1).try_cast("bigint").alias("id"),
            substring_index("value", ",", -1).try_cast("double").alias("sales"),
        )


def _build_ordered_lines(
    forecasts: DataFrame, files: DataFrame, n_parts: int
) -> DataFrame:
    """Return the sorted header and data rows of each ``file``, with both CSV fields as strings."""
    df = forecasts.select(
        "submission_path", "id", nan_to_null("sales").alias("sales")
    ).join(files, "submission_path")
    data_df = df.selectExpr("file", "true AS is_data", "id", "sales")
    header_df = files.selectExpr("file", "false AS is_data")
    # The string form breaks ties between 0.0 and -0.0. The source partition id lets many duplicate lines span parts.
    sort_keys = [
        "file",
        "is_data",
        "id",
        asc_nulls_last("sales"),
        expr("IF(sales = 0, string(sales), '')"),
    ]
    lines_df = data_df.unionByName(header_df, allowMissingColumns=True).withColumn(
        "origin", spark_partition_id()
    )
    partitioned_df = lines_df.repartitionByRange(n_parts, *sort_keys, "origin")
    field_exprs = (
        "IF(is_data, string(id), 'id') AS first",
        "IF(is_data, string(sales), 'sales') AS second",
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).selectExpr(
        "file", *field_exprs
    )
