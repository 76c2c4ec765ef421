"""A large merge-on-read table keyed by id, for corrections that are often scattered across the key space.

The original rows are immutable and bucketed by id. A second table, range-partitioned by id, holds the latest
correction for each id. An upsert therefore rewrites only the affected ranges of the corrections table. When the two
tables are joined, the corrections are shuffled to match the buckets and the originals are not shuffled.

Bucketing requires a full shuffle of the originals, which pays off only if all of them are later joined by id.
Otherwise they are written unbucketed, and an id pre-filter selects the few rows that a correction may match. An
unbucketed table uses its first batch directly as its corrections and defers range partitioning until the second.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.sources.bucketed_table import BucketedTable, choose_bucket_count
from shelfcast.sources.commits import (
    Commit,
    Storable,
    is_built_from,
    require_latest_commit,
    new_commit,
)
from shelfcast.sources.id_sieve import semi_join_ids, anti_join_ids
from shelfcast.sources.location import Location
from shelfcast.sources.ranged_table import RangedTable, ranges_of

_ORIGINALS_TABLE = BucketedTable("originals", ["id"])
_CORRECTIONS_TABLE = RangedTable("corrections", ["id"])
_BATCH, _ONLY_BATCH = "batch", "is_only_batch"


class CorrectedTable:
    """A merge-on-read table under ``root``. ``source`` identifies its input, e.g. a signature of an export's files."""

    def __init__(
        self, root: Location, source: str | None = None, bucketed: bool = True
    ):
        """``bucketed`` only takes effect when the table is initialized by ``start``."""
        self.root = root
        self.source = source
        self.bucketed = bucketed

    def is_started(self) -> bool:
        """Return whether the originals have been written from this source."""
        return is_built_from(self.root, self.source) and require_latest_commit(
            self.root
        ).has_table(_ORIGINALS_TABLE.name)

    def start(self, originals_df: DataFrame, beside: Storable | None = None) -> None:
        """Reset the table to ``originals_df`` with no corrections. ``beside`` is published in the same commit."""
        n_rows = originals_df.count()
        n_buckets = choose_bucket_count(self.root.spark, n_rows)
        # Consecutive ids fill one range per bucket. Reserve the same number of ranges for new ids.
        ranges = ranges_of("id", max(1, math.ceil(n_rows / n_buckets)), 2 * n_buckets)
        with new_commit(self.root, source=self.source) as commit:
            if self.bucketed:
                _ORIGINALS_TABLE.write(commit, originals_df, n_buckets)
            else:
                _write_unbucketed(commit, originals_df)
            _CORRECTIONS_TABLE.declare(commit, originals_df.schema, ranges)
            if beside:
                beside.write(commit)

    @contextmanager
    def correcting(self, updates_df: DataFrame, **metadata: Any) -> Iterator[Commit]:
        """Upsert like ``correct``, yielding the open commit so that the caller can add to the same atomic write."""
        previous = require_latest_commit(self.root)
        _CORRECTIONS_TABLE.require_columns(previous, updates_df)
        with new_commit(self.root, source=self.source, **metadata) as commit:
            commit.write_table(_BATCH, updates_df)
            commit.carry_over(previous, _ORIGINALS_TABLE.name)
            batch_df = commit.read_table(_BATCH)
            if previous.manifest.get(_ONLY_BATCH):
                _CORRECTIONS_TABLE.upsert(
                    previous,
                    commit,
                    _apply_corrections(previous.read_table(_BATCH), batch_df),
                )
            elif _is_bucketed(previous) or previous.has_table(_BATCH):
                _CORRECTIONS_TABLE.upsert(previous, commit, batch_df)
            else:
                commit.carry_over(previous, _CORRECTIONS_TABLE.name)
                commit.manifest[_ONLY_BATCH] = True
            yield commit

    def correct(self, updates_df: DataFrame, **metadata: Any) -> DataFrame:
        """Upsert ``updates_df``, which must have one row per id, and return the batch as read back from storage."""
        with self.correcting(updates_df, **metadata) as commit:
            return commit.read_table(_BATCH)

    def last_batch(self) -> DataFrame:
        """Return the batch most recently passed to ``correct``."""
        return require_latest_commit(self.root).read_table(_BATCH)

    def both(self, near: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the originals and corrections. With ``near``, corrections for other ids may be pruned."""
        commit = require_latest_commit(self.root)
        corrections_df = (
            commit.read_table(_BATCH)
            if commit.manifest.get(_ONLY_BATCH)
            else _CORRECTIONS_TABLE.read(commit, near)
        )
        return _read_originals(commit), corrections_df.select(
            *commit.schema(_CORRECTIONS_TABLE.name).names
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current row for each id. Later writes don't affect the result."""
        commit, (originals_df, corrections_df) = (
            require_latest_commit(self.root),
            self.both(),
        )
        if _is_bucketed(commit):
            return _apply_corrections(originals_df, corrections_df)
        return anti_join_ids(
            originals_df, _filter_ids_in_range(commit, corrections_df)
        ).unionByName(corrections_df)

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the ids in ``lookup_df``."""
        commit, (originals_df, corrections_df) = require_latest_commit(
            self.root
        ), self.both(near=lookup_df)
        if not _is_bucketed(commit):
            matched_corrections_df = corrections_df.join(
                lookup_df.select("id"), "id", "left_semi"
            )
            return _apply_corrections(
                semi_join_ids(originals_df, _filter_ids_in_range(commit, lookup_df)),
                matched_corrections_df,
            )
        # Match the bucket count: with more partitions than buckets, Spark would shuffle the originals instead.
        ids_df = (
            lookup_df.select("id")
            .distinct()
            .repartition(_ORIGINALS_TABLE.n_buckets(commit), "id")
        )
        return _apply_corrections(originals_df, corrections_df).join(
            ids_df, "id", "left_semi"
        )


def _is_bucketed(commit: Commit) -> bool:
    return "id_range" not in commit.layout(_ORIGINALS_TABLE.name)


def _write_unbucketed(commit: Commit, originals_df: DataFrame) -> None:
    name = _ORIGINALS_TABLE.name
    commit.write_table(name, originals_df)
    id_range = list(commit.read_table(name).agg(F.min("id"), F.max("id")).first())
    commit.describe(
        name,
        originals_df.schema,
        [{"path": f"{commit.folder.name}/{name}"}],
        id_range=id_range,
    )


def _read_originals(commit: Commit) -> DataFrame:
    if _is_bucketed(commit):
        return _ORIGINALS_TABLE.read(commit)
    (part,) = commit.manifest["parts"][_ORIGINALS_TABLE.name]
    return commit.root.spark.read.schema(commit.schema(_ORIGINALS_TABLE.name)).parquet(
        (commit.root / part["path"]).path
    )


def _filter_ids_in_range(commit: Commit, df: DataFrame) -> DataFrame:
    """Return the ids within the originals' id range, cast to their type. Other ids would only bloat the pre-filter."""
    in_range_df = df.filter(
        col("id").between(*commit.layout(_ORIGINALS_TABLE.name)["id_range"])
    )
    return in_range_df.select(
        col("id").cast(commit.schema(_ORIGINALS_TABLE.name)["id"].dataType)
    )


def _apply_corrections(originals_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    return originals_df.join(
        corrections_df.select("id"), "id", "left_anti"
    ).unionByName(corrections_df)
