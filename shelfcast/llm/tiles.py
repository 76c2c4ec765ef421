"""Compare blocks of texts pairwise while shuffling as little text as possible.

Each pair of blocks that share a bucket forms a *tile* (``low``, ``high``), which is processed by one task. A diagonal
tile (a block paired with itself) receives each text once. Off-diagonal tiles first receive only sketches, which are
used to prune candidate pairs. Texts are then shuffled only if they still have a candidate, and members of a
near-duplicate cluster are sent as small patches against its pivot. Candidate pairs are never shuffled.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, explode, greatest, least

from shelfcast.llm.arrays import flatten, split_words, to_bytes
from shelfcast.llm.minhash import ShingleSets, SignatureTable, MinHashConfig
from shelfcast.llm.parity import ParityTable
from shelfcast.llm.patches import apply_patches
from shelfcast.llm.tasks import Batches, map_groups
from shelfcast.sources.scratch import materialize

_TILE_KEYS = ["low", "high"]
_PLACEMENT_KEYS = [*_TILE_KEYS, "block", "node"]
_SKETCH_COLUMNS = ["signature", "n_shingles", "parity"]


def build_tiles(
    texts: DataFrame,
    clusters: DataFrame,
    candidate_blocks: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Assign each node's sketch and ``body`` (its text or patch) to the tiles where it may have a match.

    ``clusters`` and ``candidate_blocks`` are the materialized results of ``compare_to_pivots`` and
    ``find_candidate_blocks``. A tile with patches also gets their ``pivot`` text, as the body of a row with a null node.
    """
    # Force a sort-merge join: near duplicates compress so well that their on-disk size could trigger a broadcast.
    texts = texts.hint("merge")
    cross_block_nodes = candidate_blocks.filter(
        exists("meets", lambda other_block: other_block != col("block"))
    )
    off_diagonal = (
        _explode_to_tiles(texts.join(cross_block_nodes, "node"))
        .filter("low < high")
        .select(*_PLACEMENT_KEYS, *_SKETCH_COLUMNS)
    )
    diagonal = (
        _explode_to_tiles(candidate_blocks).filter("low = high").select(_PLACEMENT_KEYS)
    )
    placements = materialize(diagonal.union(_prune_candidates(off_diagonal, config)))

    placed_texts = texts.join(clusters.hint("merge"), "node", "left").join(
        placements.hint("merge"), "node"
    )
    bodies = placed_texts.select(
        *_PLACEMENT_KEYS,
        *_SKETCH_COLUMNS,
        "copies",
        "pivot",
        coalesce("patch", "text").alias("body"),
    )
    pivots = (
        clusters.filter("node = pivot")
        .selectExpr("pivot", "pivot_text AS body")
        .hint("merge")
    )
    tile_pivots = (
        placements.join(clusters, "node")
        .select(*_TILE_KEYS, "pivot")
        .distinct()
        .join(pivots, "pivot")
    )
    return bodies.unionByName(tile_pivots, allowMissingColumns=True)


def link_tiles(tiles: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each linked ``node`` per tile, with its local component's representative (``other``) and ``n_links``."""

    def link_group(batches: Batches) -> Batches:
        yield _link_tile(pa.concat_batches(list(batches)), config)

    return map_groups(
        tiles, _TILE_KEYS, link_group, "node long, other long, n_links long"
    )


def _explode_to_tiles(candidate_blocks: DataFrame) -> DataFrame:
    tile_keys = {"low": least("block", "met"), "high": greatest("block", "met")}
    return candidate_blocks.withColumn("met", explode("meets")).withColumns(tile_keys)


def _prune_candidates(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the tile placements of the nodes that still have a candidate pair after pruning."""

    def prune_tile(batches: Batches) -> Batches:
        tile = pa.concat_batches(list(batches))
        has_pair = np.zeros(len(tile), bool)
        for row, candidates in _iter_candidate_pairs(tile, config):
            has_pair[row] = has_pair[candidates] = True
        yield tile.select(_PLACEMENT_KEYS).filter(has_pair)

    return map_groups(
        sketches,
        _TILE_KEYS,
        prune_tile,
        ", ".join(f"{name} long" for name in _PLACEMENT_KEYS),
    )


def _iter_candidate_pairs(
    tile: pa.RecordBatch, config: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each low-block row that has candidates after pruning, with the candidates' row indices."""
    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    signatures = SignatureTable(flatten(tile["signature"])[0], config)
    parities = ParityTable(tile["n_shingles"], tile["parity"])
    high_rows = np.flatnonzero(block == high)
    for row in np.flatnonzero(block == low).tolist():
        candidates = signatures.candidates(
            row, high_rows[high_rows > row] if low == high else high_rows
        )
        if len(
            remaining := parities.prune(
                row, signatures.prune(row, candidates), config.threshold
            )
        ):
            yield row, remaining


def _link_tile(tile: pa.RecordBatch, config: MinHashConfig) -> pa.RecordBatch:
    pivot_texts = {}
    if tile["node"].null_count:
        pivots, tile = tile.filter(tile["node"].is_null()), tile.filter(
            tile["node"].is_valid()
        )
        pivot_texts = dict(
            zip(pivots["pivot"].to_pylist(), to_bytes(pivots["body"]), strict=True)
        )

    @cache
    def get_shingles() -> ShingleSets:
        return ShingleSets(
            split_words(apply_patches(tile["body"], tile["pivot"], pivot_texts)),
            config.shingle_words,
        )

    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(node), np.int64)
    component = node.copy()
    for row, candidates in _iter_candidate_pairs(tile, config):
        matches = candidates[
            get_shingles().jaccard(row, candidates) >= config.threshold
        ]
        n_links[row] += copies[matches].sum()
        n_links[matches] += copies[row]
        merged_components = np.unique(component[np.append(matches, row)])
        component[np.isin(component, merged_components)] = merged_components.min()
    return pa.record_batch(
        [node, component, n_links], ["node", "other", "n_links"]
    ).filter(n_links > 0)
