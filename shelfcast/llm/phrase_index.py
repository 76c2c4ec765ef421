"""A distributed positional inverted index with phrase and proximity search.

The index is a table with one row per *segment* and term. A segment holds a few megabytes of complete texts whose
words are numbered consecutively, and each row stores the term's posting list: its positions within that segment.
Posting lists therefore stay bounded as the corpus grows, even for frequent terms. Each text is terminated by the
sentinel term ``END``, whose row also stores the metadata of the segment's texts.

Query texts are split into sliding windows, and each window's terms are ranked by segment frequency. Joining on the
rarest terms finds a window's candidate segments without reading any positions. Windows are routed only to those
segments, and posting lists are fetched only for the segments and terms of the routed windows. Neither side is
collected to the driver or needs to be small.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from shelfcast.llm.arrays import (
    PUNCTUATION_AND_SPACE,
    lengths_to_offsets,
    flatten,
    parent_indices,
    concat_ranges,
    batch_ranges_by_size,
    split_words,
    to_binary,
)
from shelfcast.llm.documents import to_utf8_bytes
from shelfcast.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    map_groups,
    map_cogroups,
)
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

END = b""
GAP_DTYPE = np.dtype("<u4")
# Approximate number of candidate matches a task verifies per batch.
CANDIDATE_BATCH_SIZE = 1 << 20
# A window is routed to the segments that contain all of its N_PROBE_TERMS rarest terms.
N_PROBE_TERMS = 3
MATCH_COLUMNS = ["segment", "number", "query_segment", "query_number", "start", "end"]


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. Words are runs of digits, letters and non-ASCII characters; only A-Z is lowercased."""

    folder: Location

    @classmethod
    def build(cls, texts: DataFrame, folder: Location) -> "PhraseIndex":
        """Index the ``text`` column into a new folder, without a shuffle. Null texts have no words.

        The remaining columns are stored as per-text metadata and should be narrow. An ``n_words`` column is added or
        overwritten with the word count. Every row is indexed as a separate text.
        """
        df = texts.withColumn("text", to_utf8_bytes()).drop("n_words")
        entry_schema = StructType([*df.drop("text").schema]).add("n_words", "long")
        schema = StructType.fromDDL("segment long, term binary, gaps binary")
        schema.add("texts", ArrayType(entry_schema.toNullable()))
        map_batches(df, _index_partition, schema).write.parquet(
            folder.path, compression="zstd"
        )
        return cls(folder)

    def _rows(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.folder.path)

    def texts(self) -> DataFrame:
        """Return each text's ``segment``, its ``number`` within it, and an ``entry`` with metadata and ``n_words``."""
        end_rows = self._rows().filter(col("term") == END)
        entries = end_rows.select(
            "segment", posexplode("texts").alias("number", "entry")
        )
        return entries.withColumn("number", col("number").cast("long"))

    def search(self, queries: "PhraseIndex", window: int, slop: int = 0) -> DataFrame:
        """Find occurrences of any ``window`` consecutive words of a query text. Shorter queries must match in full.

        A match contains those words in order, with at most ``slop`` intervening words in total; 0 matches exact
        phrases. The result has ``MATCH_COLUMNS``, which identify the text, the query text and the word span
        [``start``, ``end``). Adjacent matches of the same query text are usually merged, but rows may still overlap.
        """
        if window < 1 or slop < 0:
            raise ValueError("the window must be at least 1, and the slop at least 0")

        def search_segment(
            postings: pa.RecordBatch, windows: pa.RecordBatch
        ) -> Batches:
            yield from _search_segment(postings, windows, slop)

        windows, routes = self.route(queries, window)
        windows = materialize(
            windows.join(routes.select("window").distinct(), "window", "left_semi")
        )
        # Filter on terms and segments separately. Each set stays small enough to broadcast far longer than the
        # (segment, term) pairs would, so the posting lists are shuffled only once.
        terms = materialize(
            windows.select(
                explode(array_append("terms", lit(END))).alias("term")
            ).distinct()
        )
        segments = materialize(routes.select("segment").distinct())
        postings = (
            self._rows()
            .drop("texts")
            .join(terms, "term", "left_semi")
            .join(segments, "segment", "left_semi")
        )
        schema = ", ".join(f"{name} long" for name in MATCH_COLUMNS)
        return map_cogroups(
            postings,
            routes.join(windows, "window"),
            ["segment"],
            search_segment,
            schema,
        )

    def route(self, queries: "PhraseIndex", window: int) -> tuple[DataFrame, DataFrame]:
        """Return the query windows with their ``terms``, and the candidate (``segment``, ``window``) pairs.

        A segment is a candidate for a window if it contains that window's rarest terms.
        """
        windows = materialize(
            queries._windows(window).withColumn("window", monotonically_increasing_id())
        )
        query_terms = queries._rows().select("term")
        segment_terms = materialize(
            self._rows()
            .select("segment", "term")
            .join(query_terms, "term", "left_semi")
        )
        probe_cols = [f"probe_{rank}" for rank in range(N_PROBE_TERMS)]
        rarest = (
            coalesce(get("ranked", i), get("ranked", 0)).alias(name)
            for i, name in enumerate(probe_cols)
        )
        window_probes = (
            windows.select("window", explode(array_distinct("terms")).alias("term"))
            .join(materialize(segment_terms.groupBy("term").count()), "term", "left")
            .groupBy("window")
            .agg(
                sort_array(collect_list(struct("count", "term")))["term"].alias(
                    "ranked"
                )
            )
            .select("window", *rarest)
        )
        routes = window_probes.join(
            segment_terms.withColumnRenamed("term", probe_cols[0]), probe_cols[0]
        )
        for name in probe_cols[1:]:
            routes = routes.join(
                segment_terms.withColumnRenamed("term", name),
                ["segment", name],
                "left_semi",
            )
        return windows, materialize(routes.select("segment", "window"))

    def _windows(self, window: int) -> DataFrame:
        def extract_windows(batches: Batches) -> Batches:
            yield from _extract_query_windows(pa.concat_batches(list(batches)), window)

        schema = "query_segment long, query_number long, terms array<binary>"
        return map_groups(
            self._rows().drop("texts"), ["segment"], extract_windows, schema
        )


def _index_partition(batches: Batches) -> Batches:
    for chunk_idx, chunk in enumerate(iter_chunks(batches)):
        words = split_words(chunk["text"], PUNCTUATION_AND_SPACE)
        terms = pa.concat_arrays([pa.array([END]), words.distinct])
        tokens = np.insert(words.codes + 1, words.bounds[1:], 0).astype(np.int64)
        positions = np.sort(tokens << 32 | np.arange(len(tokens))).astype(GAP_DTYPE)
        offsets = lengths_to_offsets(np.bincount(tokens))
        gaps = np.diff(positions, prepend=GAP_DTYPE.type(0))
        gaps[offsets[:-1]] = positions[offsets[:-1]]

        metadata = chunk.drop_columns("text")
        entries = pa.StructArray.from_arrays(
            [*metadata.columns, words.lengths], [*metadata.column_names, "n_words"]
        )
        entry_offsets = np.minimum(np.arange(len(terms) + 1, dtype=np.int32), 1) * len(
            chunk
        )
        segment = np.full(len(terms), TaskContext.get().partitionId() << 32 | chunk_idx)
        columns = [
            segment,
            terms,
            to_binary(gaps, offsets),
            pa.ListArray.from_arrays(entry_offsets, entries),
        ]
        yield pa.record_batch(columns, ["segment", "term", "gaps", "texts"])


class Postings:
    """The decoded posting lists of one segment. A term's id is its index in ``gaps``."""

    def __init__(self, gaps: pa.Array, end_term: int):
        deltas, self.bounds = flatten(gaps, GAP_DTYPE)
        self.counts = np.diff(self.bounds)
        self.terms = parent_indices(self.counts)
        prefix_sums = lengths_to_offsets(deltas)
        self.positions = prefix_sums[1:] - prefix_sums[self.bounds[:-1]][self.terms]
        self.text_ends = self.positions[
            self.bounds[end_term] : self.bounds[end_term + 1]
        ]
        self.text_starts = np.append(0, self.text_ends[:-1] + 1)
        # Pack all (term, position) pairs into one sorted array with a sentinel at each end. The term id occupies
        # the high bits, so keys of different terms are far apart.
        self._keys = np.concatenate(
            [[-1 << 40], self.terms << 40 | self.positions, [len(self.counts) << 40]]
        )

    def at_or_after(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a very large value if none."""
        return self._keys[np.searchsorted(self._keys, (terms << 40) + positions)] - (
            terms << 40
        )

    def before(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last occurrence before the given position, or a very large negative value if none."""
        return self._keys[
            np.searchsorted(self._keys, (terms << 40) + positions) - 1
        ] - (terms << 40)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.text_ends, positions)


def _extract_query_windows(postings: pa.RecordBatch, window: int) -> Batches:
    """Yield the distinct sliding windows of each text in one query segment."""
    queries = Postings(postings["gaps"], pc.index(postings["term"], END).as_py())
    tokens = np.empty(len(queries.positions), np.int32)
    tokens[queries.positions] = queries.terms
    lengths = queries.text_ends - queries.text_starts
    sizes = np.minimum(lengths, window)
    for size in np.unique(sizes[sizes > 0]).tolist():
        starts = concat_ranges(
            queries.text_starts[sizes == size], lengths[sizes == size] - size + 1
        )
        rows = np.unique(
            np.column_stack(
                [queries.text_at(starts), tokens[starts[:, None] + np.arange(size)]]
            ),
            axis=0,
        )
        for chunk in np.array_split(rows, rows.size // CANDIDATE_BATCH_SIZE + 1):
            offsets = np.arange(len(chunk) + 1, dtype=np.int32) * size
            terms = pa.ListArray.from_arrays(
                offsets, postings["term"].take(chunk[:, 1:].ravel())
            )
            columns = [
                pa.repeat(postings["segment"][0], len(chunk)),
                chunk[:, 0],
                terms,
            ]
            yield pa.record_batch(columns, ["query_segment", "query_number", "terms"])


def _search_segment(
    postings: pa.RecordBatch, windows: pa.RecordBatch, slop: int
) -> Batches:
    """Match the windows routed to one segment against its posting lists."""
    corpus = Postings(postings["gaps"], pc.index(postings["term"], END).as_py())
    codes = (
        pc.index_in(windows["terms"].flatten(), value_set=postings["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    sizes = windows["terms"].value_lengths().to_numpy()
    query_keys = np.column_stack([windows["query_segment"], windows["query_number"]])
    distinct_queries, window_query_ids = np.unique(
        query_keys, axis=0, return_inverse=True
    )
    for size in np.unique(sizes):
        phrases = codes[
            lengths_to_offsets(sizes)[:-1][sizes == size, None] + np.arange(size)
        ]
        has_all_terms = (phrases >= 0).all(axis=1)
        phrases = phrases[has_all_terms]
        phrase_query_ids = window_query_ids[sizes == size][has_all_terms]
        for start, stop in batch_ranges_by_size(
            corpus.counts[phrases].min(axis=1), CANDIDATE_BATCH_SIZE
        ):
            phrase_ids, first, last = find_phrases(corpus, phrases[start:stop], slop)
            if len(phrase_ids):
                query_ids, first, last = _merge_adjacent_spans(
                    phrase_query_ids[start:stop][phrase_ids], first, last
                )
                text_ids = corpus.text_at(first)
                span = [
                    first - corpus.text_starts[text_ids],
                    last + 1 - corpus.text_starts[text_ids],
                ]
                segment = pa.repeat(postings["segment"][0], len(text_ids))
                yield pa.record_batch(
                    [segment, text_ids, *distinct_queries[query_ids].T, *span],
                    MATCH_COLUMNS,
                )


def find_phrases(
    corpus: Postings, phrases: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the phrase index and the first and last position of every match. Each phrase is a row of term ids.

    The rarest term's posting list supplies the candidate positions. The other lists, shifted by their offset in the
    phrase, are intersected with it in order of increasing frequency, which minimizes probes into long lists.
    """
    rarity_order = np.argsort(corpus.counts[phrases], axis=1, kind="stable")
    rarest_terms = phrases[np.arange(len(phrases)), rarity_order[:, 0]]
    phrase_ids = parent_indices(corpus.counts[rarest_terms])
    anchor = corpus.positions[
        concat_ranges(corpus.bounds[rarest_terms], corpus.counts[rarest_terms])
    ]
    for offsets in rarity_order.T[1:]:
        shift = offsets[phrase_ids] - rarity_order[phrase_ids, 0]
        min_position = anchor + shift - slop * (shift < 0)
        within_slop = (
            corpus.at_or_after(phrases[phrase_ids, offsets[phrase_ids]], min_position)
            <= min_position + slop
        )
        phrase_ids = phrase_ids[within_slop]
        anchor = anchor[within_slop]
    size = phrases.shape[1]
    anchor_offset = rarity_order[phrase_ids, 0]
    if not slop:
        return phrase_ids, anchor - anchor_offset, anchor - anchor_offset + size - 1

    # Every term is now within the slop. Expanding outwards from the anchor to the nearest occurrence of each term
    # gives the shortest in-order match.
    first = anchor.copy()
    last = anchor.copy()
    max_span = size + slop
    for step in range(1, size):
        has_left = anchor_offset >= step
        has_right = anchor_offset + step < size
        nearest = corpus.before(
            phrases[phrase_ids[has_left], anchor_offset[has_left] - step],
            first[has_left],
        )
        first[has_left] = np.maximum(nearest, anchor[has_left] - max_span)
        nearest = corpus.at_or_after(
            phrases[phrase_ids[has_right], anchor_offset[has_right] + step],
            last[has_right] + 1,
        )
        last[has_right] = np.minimum(nearest, anchor[has_right] + max_span)
    is_match = (last - first < max_span) & (
        corpus.text_at(first) == corpus.text_at(last)
    )
    return phrase_ids[is_match], first[is_match], last[is_match]


def _merge_adjacent_spans(
    query_ids: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per query text. The ``END`` sentinel prevents merging across texts."""
    starts = np.sort(query_ids << 32 | first)
    ends = np.sort(query_ids << 32 | last)
    has_gap = starts[1:] > ends[:-1] + 1
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
