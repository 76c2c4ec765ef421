"""Locate and read the forecast files referenced by run log records."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from shelfcast.functions.csv_text import parse_strictly, strip_carriage_return
from shelfcast.session import create_literal_df, create_df_from_rows
from shelfcast.sources.commits import has_commits
from shelfcast.sources.csv_layouts import escape_glob_paths, read_text_lines
from shelfcast.sources.forecast_export import CSV_HEADER, ForecastExport
from shelfcast.sources.location import Location

# Subfolder of an output folder that contains its forecast export.
EXPORTS_FOLDER = "exports"


def find_logged_files(runs: DataFrame, output: Location) -> dict[str, Location]:
    """Map each ``submission_path`` in ``runs`` to its forecast file in ``output``, omitting unresolved paths.

    A path resolves to the forecast exported under that exact path, or else to a CSV file or folder of part files in
    ``output``. It may be a full path, as jobs log it, or relative to ``output``. Collects at most one path per run.
    """
    paths = runs.select("submission_path").dropna().distinct()
    export = (
        ForecastExport.load(output / EXPORTS_FOLDER)
        if has_commits(output / EXPORTS_FOLDER)
        else None
    )
    files = (
        paths.join(export.files(), "submission_path", "left")
        if export
        else paths.withColumn("file", lit(None))
    )
    existing_names = set(output.child_names())
    locations = {}
    for path, exported_file in files.select("submission_path", "file").collect():
        rel_path = path.removeprefix((output / "").path)
        is_valid_path = (
            rel_path.endswith(".csv")
            and rel_path.isprintable()
            and rel_path == posixpath.normpath(rel_path)
        )
        if exported_file:
            locations[path] = export.parts_folder(exported_file)
        elif (
            is_valid_path
            and rel_path.split("/")[0] in existing_names
            and (output / rel_path).exists()
        ):
            locations[path] = output / rel_path
    return locations


def read_logged_files(spark: SparkSession, files: Mapping[str, Location]) -> DataFrame:
    """Read ``submission_path``, ``id`` and ``sales`` from ``files`` in one scan, skipping headers and empty lines.

    Malformed lines never fail the scan. Unparseable values become null, so only the file containing them is rejected.
    """
    if not files:
        return (
            create_literal_df(spark)
            .selectExpr("'' AS submission_path", "0L AS id", "0D AS sales")
            .limit(0)
        )
    sources = list({source.path: source for source in files.values()}.values())
    path_pairs = [(path, source.path_in_file_system) for path, source in files.items()]
    path_lookup = create_df_from_rows(
        spark, path_pairs, "submission_path string, place string"
    )

    listing = (
        spark.read.format("binaryFile")
        .load(escape_glob_paths(sources))
        .select("_metadata.file_path")
        .distinct()
    )
    encoded_path = regexp_replace("file_path", "^[^/]*:(//[^/]*)?", "")
    part_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    part_or_parent_path = explode(
        array(part_path, regexp_replace(part_path, r"/[^/]*\z", ""))
    )
    part_files = listing.withColumn("place", part_or_parent_path).join(
        path_lookup, "place"
    )

    line = regexp_replace(
        strip_carriage_return(col("value")), r'\A\x{FEFF}|"([^",]*)"', "$1"
    ).alias("line")
    lines = (
        read_text_lines(sources)
        .select("_metadata.file_path", line)
        .filter(~col("line").isin("", CSV_HEADER))
    )
    fields = split("line", ",", 2)
    # Broadcast explicitly: Spark estimates the listing's size from the file contents and would shuffle every line.
    return lines.join(broadcast(part_files), "file_path").select(
        "submission_path",
        parse_strictly(fields[0], "bigint").alias("id"),
        parse_strictly(get(fields, 1), "double").alias("sales"),
    )
