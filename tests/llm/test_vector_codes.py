"""Tests for product quantization with distance bounds, using brute-force integer k-means as a reference."""

import hashlib
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfcast.llm.distance_bounds import Bounds, CodebookHistory, reassign_centroids
from shelfcast.llm.queries import vector_codes
from shelfcast.llm.vector_codes import (
    QuantizationSettings,
    CompressedVectors,
    compress_vectors,
)
from tests.llm.corpus import create_df, sort_rows


def reference_quantize(
    rows: list[tuple], config: QuantizationSettings = QuantizationSettings()
) -> tuple[list[tuple], list]:
    """Return each row's (ID, code, quantization error) tuple, along with the codebooks."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    subvector_dim = len(rows[0][1]) // config.parts
    codes, errors, codebooks = [b""] * len(rows), [0] * len(rows), []
    for start in range(0, subvector_dim * config.parts, subvector_dim):
        points = [
            [
                math.floor(config.scale * x)
                for x in vector[start : start + subvector_dim]
            ]
            for _, vector in rows
        ]
        codebook = points[: config.entries]
        for iteration in range(config.sweeps + 1):
            assignments = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(point, centroid)), centroid_id)
                    for centroid_id, centroid in enumerate(codebook)
                )
                for point in points
            ]
            for centroid_id in (
                {centroid_id for _, centroid_id in assignments}
                if iteration < config.sweeps
                else ()
            ):
                members = [
                    point
                    for point, (_, assigned_id) in zip(points, assignments)
                    if assigned_id == centroid_id
                ]
                codebook[centroid_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codes = [
            code + bytes([centroid_id])
            for code, (_, centroid_id) in zip(codes, assignments)
        ]
        errors = [error + distance for error, (distance, _) in zip(errors, assignments)]
        codebooks.append(codebook)
    return list(zip((vec_id for vec_id, _ in rows), codes, errors)), codebooks


def embeddings(spark, rows):
    extra_columns = {
        name: "extra" for name in ("code", "error", "vector", "entry", "tally")
    }
    df = create_df(spark, rows, "vec_id long, embedding array<double>")
    return df.selectExpr(
        "*", *(f"'{value}' AS {name}" for name, value in extra_columns.items())
    )


def test_handles_edge_case_rows_ties_and_many_duplicates(spark):
    rng = random.Random(1)
    grid_rows = [
        (rng.randrange(-50, 50), [rng.randrange(-3, 3) / 4096 for _ in range(16)])
        for _ in range(150)
    ]
    valid_rows = [
        *grid_rows,
        *[(-60, [0.25] * 16)] * 70,
        (None, [-1e-9] * 16),
        (2**62, [-9000.0, 9000.0] * 8),
    ]
    invalid_vectors = [
        None,
        [],
        [0.5] * 8,
        [0.5] * 17,
        *([value, *[0.5] * 15] for value in (None, math.nan, -math.inf)),
    ]
    compressed = compress_vectors(
        embeddings(spark, [*valid_rows, *((-99, vector) for vector in invalid_vectors)])
    )
    codes, codebooks = reference_quantize(valid_rows)
    assert sort_rows(compressed.codes) == sort_rows(codes)
    assert compressed.codebooks.tolist() == codebooks


@pytest.mark.parametrize(
    "chosen",
    [
        QuantizationSettings(2, 16, 1),
        QuantizationSettings(1, 1, 1),
        QuantizationSettings(4, 2, 0, 10),
    ],
)
def test_handles_few_vectors_single_centroid_and_zero_iterations(spark, chosen):
    rows = [
        (3, [0.1, 0.2, -0.3, 0.4]),
        (1, [0.0, 0.9, 0.5, -0.5]),
        (2, [0.7, 0.7, 0.7, 0.7]),
    ]
    assert sort_rows(
        compress_vectors(embeddings(spark, rows), chosen).codes
    ) == sort_rows(reference_quantize(rows, chosen)[0])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, []), (3, [1.0] * 7)]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    codes_df = compress_vectors(embeddings(spark, rows)).codes
    assert (
        codes_df.dtypes
        == [("vec_id", "bigint"), ("code", "binary"), ("error", "bigint")]
        and codes_df.isEmpty()
    )


def test_rejects_components_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too large for the scale"):
        compress_vectors(embeddings(spark, [(1, [1e30] * 8)]))


def test_clustered_vectors_need_few_rescans_and_decode_to_cluster_centers(spark):
    rng = random.Random(2)
    centers = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    rows = [
        (vec_id, [x + rng.uniform(-0.01, 0.01) for x in centers[vec_id % 4]])
        for vec_id in range(400)
    ]
    compressed = compress_vectors(
        embeddings(spark, rows), QuantizationSettings(parts=2, entries=4, sweeps=3)
    )
    assert compressed.rescans == [800, 0, 0]
    for row in compressed.decode(compressed.codes).collect():
        assert row.embedding == pytest.approx(centers[row.vec_id % 4], abs=0.005)


def test_saved_codebooks_assign_new_vectors_to_nearest_centroids(spark, folder):
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.randrange(-8, 8) / 4096 for _ in range(4)])
        for vec_id in range(120)
    ]
    compress_vectors(
        embeddings(spark, rows[:60]),
        config := QuantizationSettings(parts=2, entries=4, sweeps=2),
    ).save(folder)
    loaded, (codes, codebooks) = CompressedVectors.load(folder), reference_quantize(
        rows[:60], config
    )
    assert sort_rows(loaded.codes) == sort_rows(codes)

    for vec_id, vector in rows[60:]:
        distances = ((4096 * np.reshape(vector, (2, 1, 2)) - codebooks) ** 2).sum(
            axis=-1
        )
        codes.append(
            (
                vec_id,
                bytes(distances.argmin(axis=1).tolist()),
                int(distances.min(axis=1).sum()),
            )
        )
    invalid_rows = [(-1, None), (-2, [math.nan] * 4), *[(-3, [0.5] * 6)] * 200]
    assert sort_rows(
        loaded.encode(embeddings(spark, [*rows, *invalid_rows]))
    ) == sort_rows(codes)
    assert loaded.encode(embeddings(spark, invalid_rows)).isEmpty()


def test_oscillating_centroid_does_not_trigger_rescans():
    point = np.array([[[0]]])
    bounds = Bounds.unknown(1, 1)
    # The centroid moves 150 in total, more than the gap of 90 between centroids, but its net drift never exceeds 30.
    codebooks = np.array(
        [[[[10], [100 + 30 * (iteration % 2)]]] for iteration in range(6)]
    )
    assert [
        reassign_centroids(point, bounds, CodebookHistory(codebooks[:end]))
        for end in range(1, 7)
    ] == [1, 0, 0, 0, 0, 0]
    assert bounds.lower_stamp.item() == 0


@given(
    *(
        arrays(np.int64, shape, elements=st.integers(-9, 9))
        for shape in [(12, 2, 2), (2, 3, 2), (5, 2, 3, 2)]
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_bounds_never_prune_nearest_centroid(points, initial_codebooks, deltas):
    codebooks = initial_codebooks + (deltas // 4).cumsum(axis=0)
    bounds = Bounds.unknown(12, 2)
    for end in range(1, len(codebooks) + 1):
        reassign_centroids(points, bounds, CodebookHistory(codebooks[:end]))
        assert (
            bounds.entry
            == ((points[:, :, None] - codebooks[end - 1]) ** 2)
            .sum(axis=-1)
            .argmin(axis=-1)
        ).all()


def test_vector_codes_query_matches_reference_kmeans(spark, sample_dir):
    rows = pq.read_table(Path(sample_dir, "embeddings.parquet")).to_pylist()
    codes, codebooks = reference_quantize(
        [(row["vec_id"], row["embedding"]) for row in rows]
    )
    labels = {row["vec_id"]: row["label"] for row in rows}
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[labels[vec_id]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert sort_rows(vector_codes(spark, sample_dir)) == sort_rows(expected)
