"""Text quality signals: counts that measure how closely a text resembles prose, using only DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfcast.llm.documents import text_digest

REPEAT_WINDOW = 3

# In Java regexes, \s matches the space and the characters from tab to carriage return.
WORD = r"\S+"
COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_digits": "[0-9]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
}
# Function words are short in most languages, so matching on length avoids per-language stop word lists.
SHORT_WORD = r"\A\p{L}{1,3}\z"
LETTER = r"\p{L}"
SENTENCE_END = r"""[.!?…。！？]["'”’»)]?\s*\z"""


def compute_quality_signals(
    documents: DataFrame, keep: Sequence[Column] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, the ``keep`` columns and the signal counts over each document's full text.

    The counts are those in ``COUNT_PATTERNS``, plus ``n_words``, ``word_chars`` (code points in words),
    ``n_short_words``, ``n_letter_words``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier
    line), ``n_sentence_lines`` and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    Null text is counted as empty.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts = documents.select("doc_id", text_digest(), *keep, text.alias("text"))
    tokenized = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD), 0),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
            # Strip lowercase ASCII and spaces first: they make up most of a text and never match ``COUNT_PATTERNS``.
            "marked": regexp_replace("text", "[a-z ]+", ""),
        }
    )
    tokenized = tokenized.withColumn("windows", _sorted_windows(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        **{
            name: regexp_count("marked", lit(pattern))
            for name, pattern in COUNT_PATTERNS.items()
        },
        "n_short_words": size(
            F.filter("words", lambda word: (length(word) <= 3) & word.rlike(SHORT_WORD))
        ),
        "n_letter_words": size(
            F.filter("words", lambda word: word.between("a", "z") | word.rlike(LETTER))
        ),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_sentence_lines": size(
            F.filter(
                "lines", lambda line: line.endswith(".") | line.rlike(SENTENCE_END)
            )
        ),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
    }
    return tokenized.select(
        *texts.columns[:-1],
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _sorted_windows(words: Column) -> Column:
    """Return word n-grams with their start index, sorted to make duplicates adjacent in O(n log n) for any text."""

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    starts = when(
        size(words) >= REPEAT_WINDOW, sequence(lit(0), size(words) - REPEAT_WINDOW)
    )
    return sort_array(transform(starts.otherwise(array()), build_ngram))


def _count_words_in_repeats(ngrams: Column) -> Column:
    def is_repeated(ngram: Column, index: Column) -> Column:
        previous, following = (
            get(ngrams, index + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == previous) | (ngram["words"] == following)

    starts = F.filter(ngrams, is_repeated)["start"]
    covered_positions = transform(
        starts, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(covered_positions)))
