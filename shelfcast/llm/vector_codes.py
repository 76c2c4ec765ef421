"""Product quantization of vectors to one byte per subvector (Jégou, Douze and Schmid, 2011).

One codebook per subspace is trained with k-means over all vectors. Integer arithmetic keeps the result independent
of partitioning and task retries. Each iteration is one shuffle-free pass: tasks reassign their vectors, using
``distance_bounds`` for pruning, and write them back with their bounds and per-batch partial aggregates. Only the
summed aggregates, which are the size of the codebooks, are collected to the driver. Losing an executor costs at most
its share of one iteration.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    greatest,
    posexplode,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import flatten, to_binary
from shelfcast.llm.distance_bounds import (
    Bounds,
    CodebookHistory,
    reassign_centroids,
    squared_distance,
)
from shelfcast.llm.tasks import Batches, iter_chunks, derive_columns, map_batches
from shelfcast.sources.commits import Commit, Storable
from shelfcast.sources.scratch import materialize, new_scratch_folder


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization parameters.

    ``parts`` is the number of subvectors, ``entries`` the number of centroids per codebook, ``sweeps`` the number
    of k-means iterations, and ``scale`` the fixed-point scale factor.
    """

    parts: int = 8
    entries: int = 16
    sweeps: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.entries, self.scale) < 1
            or self.entries > 256
            or self.sweeps < 0
        ):
            raise ValueError(
                "parts, entries and scale must be positive, entries at most 256, and sweeps not negative"
            )


@dataclass(frozen=True)
class CompressedVectors(Storable):
    """The ``codes`` of all vectors, and the integer ``codebooks`` indexed by subspace, centroid and component.

    ``rescans`` holds, per iteration, the number of subvectors that required a full codebook scan.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int
    rescans: Sequence[int] = ()

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace the ``code`` column with the reconstructed ``embedding``."""
        centroids = self.codebooks / self.scale

        def decode_batch(codes: pa.Array) -> list:
            return [
                _to_list_array(
                    centroids[
                        np.arange(len(centroids)),
                        flatten(codes)[0].reshape(len(codes), -1),
                    ]
                )
            ]

        return derive_columns(rows, "code", decode_batch, "embedding array<double>")

    def encode(self, vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors with these codebooks, as in ``compress_vectors``, dropping those of other dimensions."""
        n_subvectors, n_centroids, subvector_dim = self.codebooks.shape
        if not n_centroids:
            raise ValueError(
                "these codebooks are empty, since they were made without any usable vector"
            )
        matching_df = _select_embeddings(vectors, keep).filter(
            size("embedding") == n_subvectors * subvector_dim
        )
        valid_df, _ = _filter_valid_vectors(
            matching_df,
            QuantizationSettings(n_subvectors, n_centroids, scale=self.scale),
        )
        encoded_df = _encode(
            valid_df.select("kept", _to_fixed_point(self.scale)),
            CodebookHistory(self.codebooks[None]),
        )
        return encoded_df.select("kept.*", "code", "error")

    def write(self, commit: Commit) -> None:
        codebook_fields = {
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        commit.manifest.update(
            codebook_fields, scale=self.scale, rescans=list(self.rescans)
        )
        commit.write_table("codes", self.codes)

    @classmethod
    def read(cls, commit: Commit) -> Self:
        manifest = commit.manifest
        codebooks = np.array(manifest["components"], np.int64).reshape(
            manifest["shape"]
        )
        return cls(
            commit.read_table("codes"),
            codebooks,
            manifest["scale"],
            manifest["rescans"],
        )


def compress_vectors(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    keep: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks and encode each ``embedding``. Codes have ``vec_id``, the ``keep`` columns, ``code`` and ``error``.

    Each component x is converted to floor(scale * x). Codebooks are initialized from the vectors with the smallest
    ids. Each iteration assigns every subvector to its nearest centroid (lowest index on ties) and updates each
    non-empty cluster's centroid to its mean, rounded down. ``code`` holds the centroid indices from a final
    assignment step, and ``error`` the sum of its squared distances.

    Null or empty vectors and those with a null or non-finite component are dropped. So are vectors whose dimension
    is not the most common one divisible by ``settings.parts`` (smallest on ties). Duplicate rows all count. Null ids
    sort last, and ties on id are broken by vector. With fewer vectors than centroids the codebooks are smaller, and
    with no vectors both codebooks and codes are empty. Raises ``ValueError`` if distances could overflow 64 bits.
    """
    valid_df, dimension = _filter_valid_vectors(
        _select_embeddings(vectors, keep), settings
    )
    if not dimension:
        empty_df = valid_df.selectExpr("kept.*", "X'' AS code", "0L AS error")
        return CompressedVectors(
            empty_df, np.zeros((settings.parts, 0, 0), np.int64), settings.scale
        )

    fixed_point = _to_fixed_point(settings.scale)
    seed_df = (
        valid_df.orderBy(asc_nulls_last("kept.vec_id"), "embedding")
        .limit(settings.entries)
        .select(fixed_point)
    )
    seeds = np.array([row.vector for row in seed_df.collect()], np.int64)
    history = CodebookHistory(
        seeds.reshape(len(seeds), settings.parts, -1).swapaxes(0, 1)[None]
    )

    state_df = valid_df.select("kept", fixed_point)
    state_dir = None
    rescans = []
    for _ in range(settings.sweeps):
        assigned_df = _run_assignment_step(state_df, history)
        previous_dir = state_dir
        state_dir = new_scratch_folder(valid_df.sparkSession, "sweep")
        assigned_df.write.parquet(state_dir.path)
        state_df = valid_df.sparkSession.read.schema(assigned_df.schema).parquet(
            state_dir.path
        )
        if previous_dir:
            previous_dir.file_system.delete(previous_dir.hadoop_path, True)
        n_rescans, codebooks = _update_centroids(state_df, history.current)
        history = history.followed_by(codebooks)
        rescans.append(n_rescans)
    codes = materialize(_encode(state_df, history)).select("kept.*", "code", "error")
    return CompressedVectors(codes, history.current, settings.scale, rescans)


def _select_embeddings(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    return vectors.select(
        struct("vec_id", *keep).alias("kept"), col("embedding").cast("array<double>")
    )


def _to_fixed_point(scale: int) -> Column:
    return transform("embedding", lambda x: floor(x * scale).cast("int")).alias(
        "vector"
    )


def _filter_valid_vectors(
    rows: DataFrame, settings: QuantizationSettings
) -> tuple[DataFrame, int]:
    """Return the rows that can be encoded and their vector dimension, which is 0 if there are none."""
    dimension = size("embedding")
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    # array_contains returns null if the vector or a component is null, so those rows are filtered out too.
    finite_df = rows.filter(
        ~array_contains("embedding", math.nan) & (magnitude < math.inf)
    )
    dimension_stats = finite_df.filter(dimension % settings.parts == 0).groupBy(
        dimension.alias("length")
    )
    dimension_stats = dimension_stats.agg(
        count("*").alias("vectors"), F.max(magnitude).alias("magnitude")
    )
    if (
        most_common := dimension_stats.orderBy(desc("vectors"), "length").first()
    ) is None:
        return rows.limit(0), 0
    if 2 * (most_common.magnitude * settings.scale + 1) > math.isqrt(
        2**63 // most_common.length
    ):
        raise ValueError(
            f"a component of size {most_common.magnitude} is too large for the scale {settings.scale}"
        )
    return finite_df.filter(dimension == most_common.length), most_common.length


def _run_assignment_step(state_df: DataFrame, history: CodebookHistory) -> DataFrame:
    """Reassign subvectors to their nearest centroids and return the vectors with updated bounds.

    The first row of each chunk holds its partial aggregates in ``tally``: rescan count, then cluster counts and sums.
    """
    array_fields_ddl = ", ".join(
        f"{name} array<long>" for name in (*Bounds._fields, "tally")
    )
    schema = StructType(
        [
            *state_df.select("kept", "vector").schema,
            *StructType.fromDDL(array_fields_ddl),
        ]
    )

    def assign_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "vector"):
            subvectors, bounds = _unpack_chunk(chunk, history)
            n_rescans = reassign_centroids(subvectors, bounds, history)
            chunk_stats = np.append(
                n_rescans,
                _cluster_counts_and_sums(
                    subvectors, bounds.entry, history.current.shape[1]
                ),
            )
            stats_offsets = np.minimum(
                np.arange(len(chunk) + 1, dtype=np.int32), 1
            ) * len(chunk_stats)
            new_columns = [
                *map(_to_list_array, bounds),
                pa.ListArray.from_arrays(stats_offsets, chunk_stats),
            ]
            yield pa.record_batch(
                [chunk["kept"], chunk["vector"], *new_columns], schema.names
            )

    return map_batches(state_df.drop("tally"), assign_batches, schema)


def _cluster_counts_and_sums(
    subvectors: np.ndarray, assignments: np.ndarray, n_centroids: int
) -> np.ndarray:
    """Return, per subspace and centroid, the number of assigned subvectors followed by their component-wise sums."""
    _, n_subvectors, subvector_dim = subvectors.shape
    totals = np.zeros((1 + subvector_dim, n_subvectors * n_centroids), np.int64)
    cluster_indices = (np.arange(n_subvectors) * n_centroids + assignments).ravel()
    for total, values in zip(totals, [1, *subvectors.reshape(-1, subvector_dim).T]):
        np.add.at(total, cluster_indices, values)
    return totals.T


def _update_centroids(
    state_df: DataFrame, codebooks: np.ndarray
) -> tuple[int, np.ndarray]:
    """Sum an iteration's partial aggregates and return its rescan count and the updated codebooks."""
    partials_df = state_df.select(posexplode("tally").alias("cell", "amount"))
    totals_df = partials_df.groupBy("cell").agg(
        F.sum(col("amount").cast("decimal(38, 0)"))
    )
    n_rescans, *totals = (int(total) for _, total in sorted(totals_df.collect()))
    counts, sums = np.split(
        np.array(totals, object).reshape(*codebooks.shape[:2], -1), [1], axis=-1
    )
    return n_rescans, np.where(
        counts > 0, sums // np.maximum(counts, 1), codebooks
    ).astype(np.int64)


def _encode(state_df: DataFrame, history: CodebookHistory) -> DataFrame:
    schema = StructType(
        [state_df.schema["kept"], *StructType.fromDDL("code binary, error long")]
    )

    def encode_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "vector"):
            subvectors, bounds = _unpack_chunk(chunk, history)
            reassign_centroids(subvectors, bounds, history)
            n_subvectors = subvectors.shape[1]
            errors = squared_distance(
                subvectors, history.current[np.arange(n_subvectors), bounds.entry]
            ).sum(axis=1)
            codes = to_binary(
                bounds.entry.astype(np.uint8).ravel(),
                np.arange(len(chunk) + 1) * n_subvectors,
            )
            yield pa.record_batch([chunk["kept"], codes, errors], schema.names)

    return map_batches(state_df.drop("tally"), encode_batches, schema)


def _unpack_chunk(
    chunk: pa.RecordBatch, history: CodebookHistory
) -> tuple[np.ndarray, Bounds]:
    def to_matrix(name: str) -> np.ndarray:
        return chunk[name].flatten().to_numpy().astype(np.int64).reshape(len(chunk), -1)

    subvectors = to_matrix("vector").reshape(len(chunk), len(history.current), -1)
    return subvectors, (
        Bounds(*map(to_matrix, Bounds._fields))
        if history.stamp
        else Bounds.unknown(*subvectors.shape[:2])
    )


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows[0].size, rows.ravel()
    )
