"""Strict parsing of CSV text stored in a string column.

``from_csv`` silently repairs malformed quoting and pads short lines, and ``cast`` trims and coerces
values. Such uploads must be rejected, so this module defines the accepted formats explicitly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from shelfcast.functions.values import is_finite

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?,'

_INTEGER = r"[+-]?[0-9]+"
_VALUE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN))
    unescaped = transform(raw_fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), unescaped
    )


def ends_in_quoted_field(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field. Quotes within unquoted fields are literal."""
    field_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:{field_pattern},)*+"{_QUOTED_TEXT}\z'
    )


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def null_if_token(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for malformed input, overflow or an invalid date."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    matches_format = text.rlike(rf"\A{_VALUE_PATTERNS[data_type]}\z")
    return when(
        matches_format & is_finite(value) if data_type == "double" else matches_format,
        value,
    )
