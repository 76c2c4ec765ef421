"""Helpers for building small test documents and pages. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key term count node root block host path paths target token words lines votes kept n_tokens n_words ids "
    "start segment number held_out payload address header text_digest class_id rule verdict repeat a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "word",
    "Two  blanks,   three\ttab\n\n line.\r\nIt's we'll 'd ''s  ",
    " leading and trailing ",
    "ÀÉÎ İß ǅ Straße ΣΑΣ é é déjà été, a\u00a0b \u00a0 c\u2003 d\u3000e\u0085 f\x1c g\u2028 h",
    "日本語のテキスト、句読点。 한국어 😀👩‍👩‍👧 \U0001d11e",
    "a <|endoftext|> b  <|endoftext|>.<s></s><unk> <0x0A> ▁ x▁ ▁▁y",
    "\x00 nul\x00l \x7f \ufeff \ufffd 12345 3.14,2 ... !!! a_b `x`",
    "same text of a few words, twice",
    "same text of a few words, twice",
    "x" * 20_000,
    " " * 3_000 + "!" * 3_000,
    "again and " * 4_000,
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate seeded text from stop words and longer pseudo-words, with up to three sentences per line."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    words = [
        (
            rng.choice("the of and to in a is".split())
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def generate_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Generate edge-case and very long texts with unsorted ids, including null, negative, large and duplicate ids."""
    rows = [
        (900 - 7 * index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 30_000)])
    ]
    duplicate_row = (5, generate_prose(2, 80))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (5, generate_prose(3, 70)),
        (None, generate_prose(4, 60)),
        (None, None),
        (-3, "x y"),
        (2**62, "z"),
    ]


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame in up to three partitions, with extra columns whose names collide with the operators' own."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of document ids and texts using ``create_df``."""
    return create_df(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of page ids, URLs and HTML using ``create_df``."""
    return create_df(spark, rows, "page_id long, url string, html string")


def sort_rows(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to a list of tuples in a null-safe sort order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
