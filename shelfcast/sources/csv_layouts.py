"""Layout detection for CSV part files: their headers, and whether they contain multiline values.

Both are detected in a single Spark pass over the text. The result is cached in the shared folder, keyed by the input
signature, so later jobs on the same files skip detection, even in other sessions.
"""

import csv
import hashlib
import json
import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    min_by,
    monotonically_increasing_id,
    sort_array,
    when,
)

from shelfcast.functions.csv_text import ends_in_quoted_field, strip_carriage_return
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import get_persistent_folder


@dataclass(frozen=True)
class PartLayout:
    """A layout shared by a group of part files. ``names`` lists them, or is empty if the table has only one layout."""

    header: list[str]
    spans_lines: bool
    names: list[str]

    def parts_of(self, source: Location) -> list[Location]:
        return [source / name for name in self.names] or [source]


def get_part_layouts(source: Location, columns: Sequence[str]) -> list[PartLayout]:
    """Return the distinct layouts in ``source``. Raises unless every header has each of ``columns`` exactly once."""
    cache_key = hashlib.sha256(
        json.dumps([source.qualified_path, source.signature(), *columns]).encode()
    ).hexdigest()
    cache_file = (
        get_persistent_folder(source.spark, "csv-layouts") / f"{cache_key}.json"
    )
    if cache_file.exists():
        return [PartLayout(**fields) for fields in json.loads(cache_file.read_text())]
    layouts = _find_layouts(source, columns)
    # A concurrent job may have just written the same cache entry.
    with suppress(FileExistsError):
        cache_file.write_text(json.dumps([asdict(layout) for layout in layouts]))
    return layouts


def read_text_lines(parts: Sequence[Location]) -> DataFrame:
    """Read each line into a ``value`` column, using LF as the only line separator."""
    return parts[0].spark.read.text(escape_glob_paths(parts), lineSep="\n")


def escape_glob_paths(parts: Sequence[Location]) -> list[str]:
    """Return the paths with glob metacharacters escaped."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", part.path) for part in parts]


def _find_layouts(source: Location, columns: Sequence[str]) -> list[PartLayout]:
    line = col("value")
    is_first_block = col("file_block_start") == 0
    lines_df = read_text_lines([source]).select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    # Spark has no line numbers. Group each header candidate separately, so the lowest position marks the first line.
    is_header_candidate = reduce(
        lambda acc, name: acc & line.contains(name), columns, is_first_block
    )
    candidates_df = (
        lines_df.withColumn("place", monotonically_increasing_id())
        .groupBy(
            "file_name",
            when(is_header_candidate, strip_carriage_return(line)).alias("header"),
        )
        .agg(
            F.min(when(is_first_block, col("place"))).alias("place"),
            bool_or(
                ends_in_quoted_field(line) | strip_carriage_return(line).contains("\r")
            ).alias("spans_lines"),
        )
    )
    first_line = min_by("header", "place").alias("header")
    parts_df = candidates_df.groupBy("file_name").agg(
        first_line, bool_or("spans_lines").alias("spans_lines")
    )
    layouts_df = parts_df.groupBy("header", "spans_lines").agg(
        sort_array(collect_list("file_name")).alias("names")
    )
    layout_rows = layouts_df.selectExpr(
        "header", "spans_lines", "names[0]", "IF(count(*) OVER () > 1, names, array())"
    ).collect()

    layouts = []
    for header_line, spans_lines, sample_file, file_names in sorted(
        layout_rows, key=lambda row: row[2]
    ) or [(None, False, "", [])]:
        header = next(csv.reader((header_line or "").removeprefix("﻿").split("\r")))
        if invalid_columns := [name for name in columns if header.count(name) != 1]:
            raise _build_header_error(
                source, unquote(sample_file), columns, invalid_columns
            )
        layouts.append(
            PartLayout(header, spans_lines, [unquote(name) for name in file_names])
        )
    return layouts


def _build_header_error(
    source: Location,
    file_name: str,
    columns: Sequence[str],
    invalid_columns: Sequence[str],
) -> ValueError:
    """Build the error for an invalid header, opening only the offending part file to report its first line."""
    part = source / file_name if file_name and (source / file_name).exists() else source
    header = (
        next(csv.reader([part.first_line().removeprefix("﻿")])) if file_name else []
    )
    invalid_columns = [
        column for column in columns if header.count(column) != 1
    ] or invalid_columns
    return ValueError(
        f"{part} must have exactly one column named {', '.join(invalid_columns)}: found {header}"
    )
