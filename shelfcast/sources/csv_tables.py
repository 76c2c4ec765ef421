"""Read and write typed tables as CSV files with a header. A table is a single file or a folder of part files.

Records end with LF or CRLF, which may be mixed in a file. Both are data inside quotes, and a lone CR is always data.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    from_csv,
    inline,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    trim,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.functions.csv_text import (
    ends_in_quoted_field,
    null_if_token,
    parse_strictly,
    strip_carriage_return,
)
from shelfcast.functions.windows import cumulative_frame
from shelfcast.sources.csv_layouts import (
    PartLayout,
    escape_glob_paths,
    get_part_layouts,
    read_text_lines,
)
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"

# Standard CSV: quotes are escaped by doubling, and backslashes and leading or trailing whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, target: Location, rows_per_file: int = 2_000_000) -> None:
    """Write ``df`` to a new folder of CSV part files, each with a header and small enough for one task to read."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(target.path)


def read_written_csv(sources: list[Location], schema: StructType) -> DataFrame:
    """Read ``write_csv`` output losslessly, without treating any string as a null token. Headers must match."""
    reader = (
        sources[0]
        .spark.read.schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    )
    # Only an unquoted empty field is null; the writer quotes empty strings.
    return reader.options(multiLine=True, lineSep="\n", nullValue="\0").csv(
        escape_glob_paths(sources)
    )


def read_csv(source: Location, column_types: Mapping[str, str]) -> DataFrame:
    """Read the named columns with the given types, regardless of column order in each part file.

    A missing column raises immediately. A malformed line or an unparseable value fails the job that reads it,
    with a message that identifies the file, column and value.
    """

    def read_layout(layout: PartLayout) -> DataFrame:
        read_records = (
            _read_multiline_records if layout.spans_lines else _read_single_line_records
        )
        schema = StructType([StructField(name, StringType()) for name in layout.header])
        return read_records(layout.parts_of(source), schema).select(*column_types)

    raw_df = reduce(
        DataFrame.union, map(read_layout, get_part_layouts(source, list(column_types)))
    )
    # Use a separate projection: inlined into every check, this makes the generated method too long for the JVM to compile.
    raw_df = raw_df.select(
        *(null_if_token(col(name)).alias(name) for name in column_types)
    )
    return raw_df.select(
        *(
            _cast_or_raise(name, data_type, source)
            for name, data_type in column_types.items()
        )
    )


def _read_single_line_records(parts: list[Location], schema: StructType) -> DataFrame:
    """Read files with one record per line, which are splittable across tasks."""
    reader = (
        parts[0]
        .spark.read.schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    )
    return reader.csv(escape_glob_paths(parts))


def _read_multiline_records(parts: list[Location], schema: StructType) -> DataFrame:
    """Reassemble multiline records before parsing them, keeping the files splittable across tasks.

    Spark's ``multiLine`` mode either accepts only one kind of line ending or rewrites line breaks inside values.
    """
    line = col("value")
    lines_df = _read_numbered_lines(parts)
    record_text = array_join(
        sort_array(collect_list(struct("block", "place", "value")))["value"], "\n"
    )
    records_df = (
        lines_df.filter("record > 0")
        .groupBy("file", "record")
        .agg(strip_carriage_return(record_text).alias("value"))
    )
    # Use positional field names, because the header's other column names can be arbitrary strings.
    positional_schema = ", ".join(
        f"field{index} string" for index in range(len(schema))
    )
    fields = from_csv("value", positional_schema, _CSV_OPTIONS | {"mode": "FAILFAST"})
    return (
        records_df.filter(line.rlike(r"[^\x00- ]"))
        .select(inline(array(fields)))
        .toDF(*schema.names)
    )


def _read_numbered_lines(parts: list[Location]) -> DataFrame:
    """Return each line's ``value``, ``file``, ``block``, position (``place``) and ``record`` index (0 for the header).

    Each block is evaluated for both initial quote states, outside and inside quotes. A pass over one summary row
    per block then resolves the actual state.
    """
    line = col("value")
    block_keys = ["file", "block"]
    lines_df = read_text_lines(parts).select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    lines_df = lines_df.toDF("value", *block_keys).withColumn(
        "place", monotonically_increasing_id()
    )
    lines_df = lines_df.withColumns(
        {
            "opens": ends_in_quoted_field(line),
            "stays_open": ends_in_quoted_field(concat(lit('"'), line)),
        }
    )
    block_window = cumulative_frame(Window.partitionBy(*block_keys).orderBy("place"))
    record_end_flags = {
        "from_outside": ~col("opens"),
        "from_inside": ~col("stays_open"),
    }
    prior_record_counts = {
        name: count_if(is_end).over(block_window) - is_end.cast("int")
        for name, is_end in record_end_flags.items()
    }
    # Materialize, because a second scan might split the files at different offsets.
    lines_df = materialize(
        _propagate_quote_state(lines_df, block_window).withColumns(prior_record_counts)
    )

    last_state = (max_by(name, "place").alias(name) for name in ("opens", "stays_open"))
    blocks_df = lines_df.groupBy(*block_keys).agg(
        *last_state,
        *(count_if(is_end).alias(name) for name, is_end in record_end_flags.items()),
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = _propagate_quote_state(
        blocks_df, cumulative_frame(file_window)
    ).withColumn("inside", lag("opens", 1, False).over(file_window))
    n_records = when(col("inside"), col("from_inside")).otherwise(col("from_outside"))
    offsets_df = blocks_df.select(
        *block_keys,
        "inside",
        (F.sum(n_records).over(cumulative_frame(file_window)) - n_records).alias(
            "first"
        ),
    )
    return lines_df.join(materialize(offsets_df), block_keys).withColumn(
        "record", col("first") + n_records
    )


def _propagate_quote_state(
    segments_df: DataFrame, cumulative_window: WindowSpec
) -> DataFrame:
    """Convert ``opens`` and ``stays_open`` from per-segment to cumulative quote states over the window.

    They indicate whether the text ends inside quotes when it starts outside or inside quotes, respectively.
    """
    # Each segment either resets the quote state regardless of the incoming state, preserves it, or toggles it.
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    segments_df = segments_df.withColumn(
        "flips", count_if(opens & ~stays_open).over(cumulative_window)
    )
    last_reset = last(
        when(opens == stays_open, opens.cast("int") + flips), ignorenulls=True
    ).over(cumulative_window)
    end_states = (
        (coalesce("settled", lit(initial_state)) + flips) % 2 == 1
        for initial_state in (0, 1)
    )
    propagated_df = segments_df.withColumn("settled", last_reset).withColumns(
        dict(zip(("opens", "stays_open"), end_states))
    )
    return propagated_df.drop("flips", "settled")


def _cast_or_raise(name: str, data_type: str, source: Location) -> Column:
    raw_value = col(name)
    if data_type == "string":
        return raw_value.alias(name)
    lenient_cast = raw_value.try_cast(data_type)
    if data_type == "boolean":
        parsed_value = lenient_cast
    elif data_type == "timestamp":
        parsed_value = coalesce(
            try_to_timestamp(raw_value, lit("yyyyMMdd'T'HHmmssX")), lenient_cast
        )
    else:
        parsed_value = coalesce(
            parse_strictly(trim(raw_value), data_type),
            when(raw_value.rlike(_INFINITY_PATTERN), lenient_cast),
        )
    error_message = concat(
        lit(f"{source}: column {name} holds a value that is no {data_type}: "),
        raw_value,
    )
    return when(
        raw_value.isNotNull(), coalesce(parsed_value, raise_error(error_message))
    ).alias(name)
