"""Replace PII spans with placeholders, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from shelfcast.llm.pii_spans import MIN_PROBABILITY, SpanClassifier, detect_pii

# The decoder strips a leading BOM, so one is prepended to each segment to preserve any BOM in the original text.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def redact_pii(
    documents: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving all other columns.

    Overlapping spans are merged and use the first span's placeholder. All rows are kept, including duplicates. Null
    and empty texts are unchanged, long texts are redacted without truncation, and empty input returns no rows.
    """
    detected = detect_pii(
        documents, min_probability, classifier, keep=[struct("*").alias("document")]
    )
    text = col("document.text")
    redacted = when(size("spans") > 0, _replace_spans(text, col("spans"))).otherwise(
        text
    )
    return detected.select(
        col("document").withField("text", redacted).alias("document")
    ).select("document.*")


def _replace_spans(text: Column, spans: Column) -> Column:
    # With starts and ends sorted separately, a span begins a new merged interval iff it starts after the previous end.
    starts = sort_array(
        transform(
            spans, lambda span: struct(span.start.alias("at"), span.kind.alias("kind"))
        )
    )
    previous_ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))

    def redact_encoded(utf32_bytes: Column) -> Column:
        def build_segment(start: Column, previous_end: Column) -> Column:
            gap_end_byte = coalesce(4 * start.at, length(utf32_bytes))
            gap_bytes = substring(
                utf32_bytes,
                (4 * previous_end + 1).cast("int"),
                (gap_end_byte - 4 * previous_end).cast("int"),
            )
            placeholder = concat(lit("<"), upper(start.kind), lit(">"))
            gap_text = decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")
            return when(
                gap_end_byte >= 4 * previous_end, concat_ws("", gap_text, placeholder)
            )

        return array_join(zip_with(starts, previous_ends, build_segment), "")

    # UTF-32 is fixed-width, so slicing needs no scan. The single-element array ensures the text is encoded only once.
    return transform(array(encode(make_valid_utf8(text), "UTF-32")), redact_encoded)[0]
