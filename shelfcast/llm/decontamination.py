"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    size,
    sort_array,
    struct,
)

from shelfcast.llm.documents import text_digest
from shelfcast.llm.phrase_index import PhraseIndex
from shelfcast.sources.scratch import new_scratch_folder

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Index the documents in scratch space and run ``find_contamination_in_index`` on that index."""
    texts = documents.select("doc_id", text_digest(), "text")
    index = PhraseIndex.build(
        texts, new_scratch_folder(documents.sparkSession, "index")
    )
    return find_contamination_in_index(index, benchmark, window, slop)


def find_contamination_in_index(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return each indexed document's columns with ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``; see ``PhraseIndex.search`` for the matching rules. ``spans`` holds the
    matched word ranges as sorted ``start`` and ``end`` pairs, and ``n_hit`` counts the words covered by any span.

    Every document row gets its own result, even if its id is null or duplicated. Null and empty texts have no words,
    in both documents and benchmark. Duplicate items count once, and an item with a null id still matches but is
    omitted from ``item_ids``. Very long texts are not truncated. An empty index yields no rows, and an empty
    benchmark yields no matches.
    """
    benchmark_index = PhraseIndex.build(
        benchmark.select("item_id", "text"),
        new_scratch_folder(benchmark.sparkSession, "index"),
    )
    item_id_lookup = benchmark_index.texts().selectExpr(
        "segment AS query_segment", "number AS query_number", "entry.item_id"
    )
    matches = index.search(benchmark_index, window, slop).join(
        item_id_lookup, ["query_segment", "query_number"]
    )
    matches_by_doc = matches.groupBy("segment", "number").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
    )
    result = (
        index.texts()
        .join(matches_by_doc, ["segment", "number"], "left")
        .select("entry.*", "item_ids", "spans")
    )
    result = result.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )
    return result.withColumns(
        {"n_hit": _count_covered_words(col("spans")), "contaminated": size("spans") > 0}
    )


def _count_covered_words(spans: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reached")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reached, span["end"])
        return make_state(
            acc.covered + max_end - greatest(acc.reached, span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), merge_span).covered
