"""Tests for the positional index and contamination search, using a brute-force sliding-window reference."""

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.decontamination import (
    find_contamination_in_index,
    find_contamination,
)
from shelfcast.llm.phrase_index import GAP_DTYPE, PhraseIndex, Postings, find_phrases
from shelfcast.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    documents,
    create_df,
    sort_rows,
    generate_edge_case_documents,
    generate_prose,
)
from tests.llm.plain import reference_contamination


def benchmark(spark, items):
    return create_df(spark, items, "item_id long, text string")


def test_hits_match_sliding_window_reference(spark):
    words = [f"item{i}" for i in range(30)]
    items = [
        *(
            (2, " ".join(words)),
            (10, " ".join(words[5:20])),
            (10, " ".join(words[5:20])),
            (3, "Déjà été"),
        ),
        *(
            (4, None),
            (5, ""),
            (6, "?!"),
            (None, "two blanks"),
            (7, "again and " * 40),
            (8, "X"),
            (9, generate_prose(1, 500)),
        ),
    ]
    texts = [
        *(
            " ".join(words[:9]),
            " ".join(words[9:18]),
            "-".join(words[:10]).upper(),
            " ".join(words[20:]) + " tail",
        ),
        *(
            " ".join([*words[:12], "gap", *words[12:], *words[3:14]]),
            " ".join(reversed(words)),
            "DÉJÀ été",
            "déjà",
        ),
    ]
    rows = [*enumerate(texts), *generate_edge_case_documents()]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    expected = reference_contamination(rows, items)
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in actual
    ) == sort_rows(expected)
    assert all(row.contaminated == (row.n_hit > 0) for row in actual)


def test_persisted_index_supports_phrase_and_proximity_search(spark, folder):
    texts = [
        "x red green blue x",
        "red x green x blue",
        "red x x green x blue",
        "blue green red",
        "red green",
        "blue",
    ]
    PhraseIndex.build(
        documents(spark, list(enumerate(texts))).select("doc_id", "text").coalesce(1),
        folder,
    )

    def find_spans(slop: int) -> dict:
        result_df = find_contamination_in_index(
            PhraseIndex(folder), benchmark(spark, [(1, "red green blue")]), slop=slop
        )
        return {
            row.doc_id: row.spans for row in result_df.filter("contaminated").collect()
        }

    assert find_spans(0) == {0: [(1, 4)]}
    assert find_spans(2) == {0: [(1, 4)], 1: [(0, 5)]}


@given(
    st.lists(st.integers(0, 3), max_size=25),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
    st.integers(0, 3),
)
@settings(max_examples=500, deadline=None, database=None)
def test_every_span_is_a_match_and_every_match_contains_a_span(words, phrase, slop):
    tokens = np.array([1, 2, 3, 0, *words, 0])
    gaps = [
        np.diff(np.flatnonzero(tokens == term), prepend=0).astype(GAP_DTYPE).tobytes()
        for term in range(4)
    ]
    _, starts, ends = find_phrases(
        Postings(pa.array(gaps), end_term=0), np.array([phrase]), slop
    )
    spans = set(zip(starts.tolist(), ends.tolist()))
    matches = {
        (positions[0], positions[-1])
        for start in range(len(tokens))
        for positions in combinations(
            range(start, min(start + len(phrase) + slop, len(tokens))), len(phrase)
        )
        if tokens[list(positions)].tolist() == phrase
        and 0 not in tokens[positions[0] : positions[-1]]
    }
    assert spans <= matches
    assert all(
        any(start <= span_start and span_end <= end for span_start, span_end in spans)
        for start, end in matches
    )


def test_routes_windows_only_to_segments_containing_their_rare_terms(spark, folder):
    def make_passage(topic: int) -> str:
        return f"the a{topic} of the b{topic} and the c{topic} in the end"

    # Four segments; the last contains passage 0 with one word replaced.
    texts = [
        make_passage(0),
        make_passage(1),
        make_passage(2),
        make_passage(0).replace("b0", "other"),
    ]
    rdd = spark.sparkContext.parallelize(
        [
            (n, "kept", f"{generate_prose(n, 50)} {text}")
            for n, text in enumerate(texts)
        ],
        4,
    )
    index = PhraseIndex.build(
        rdd.toDF("doc_id long, segment string, text string"), folder / "corpus"
    )
    for n_items in (2, 100):
        items_df = benchmark(
            spark, [(n, make_passage(n if n < 2 else 100 + n)) for n in range(n_items)]
        )
        _, routed_df = index.route(
            PhraseIndex.build(items_df.select("text"), folder / f"{n_items} items"),
            window=10,
        )
        assert sort_rows(routed_df.groupBy("segment").count().select("count")) == [
            (2,),
            (2,),
        ]
    result_df = find_contamination_in_index(index, items_df).select(
        "doc_id", "segment", "n_hit", "item_ids"
    )
    assert sort_rows(result_df) == [
        (0, "kept", 11, [0]),
        (1, "kept", 11, [1]),
        (2, "kept", 0, []),
        (3, "kept", 0, []),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert sort_rows(
        result_df.select("n_words", "n_hit", "item_ids", "contaminated")
    ) == [(2, 0, [], False)]


def test_query_matches_sliding_window_reference(
    spark, sample_dir, sample_documents, sample_benchmark
):
    def serialize_ids(ids: list[int]) -> bytes:
        return ",".join(sorted(map(str, ids))).encode()

    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(serialize_ids(ids)).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_contamination(
            sample_documents, sample_benchmark
        )
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_contamination(spark, sample_dir)) == sort_rows(expected)
