"""Parquet tables with restart-safe overwrites and appends."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sources.commits import (
    COMMIT_COLUMN,
    Commit,
    find_latest_commit,
    has_commits,
    has_tag,
    require_latest_commit,
    new_commit,
)
from shelfcast.sources.counted_writes import write_with_counts
from shelfcast.sources.location import Location

ROWS = "rows"

# Tiered compaction threshold: this many folders of one tier are compacted into one folder of the next tier. After
# n appends, a table has O(log n) folders and each row has been rewritten O(log n) times.
MERGE_AFTER = 32


class StoredTable:
    """A table consisting of its latest overwrite and all subsequent appends.

    A write with the same ``tag`` as the previous write is skipped, which makes batch replays idempotent.
    Both write methods return the written rows, read back from storage, and record row and null counts if ``counted``.
    """

    def __init__(
        self, root: Location, partition_by: Sequence[str] = (), counted: bool = False
    ):
        self.root = root
        self.counted = counted
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        return has_commits(self.root)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        return (
            self._last_written()
            if has_tag(self.root, tag)
            else self._write(df, df.schema, [], tag)
        )

    def add(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df``, matching columns by name."""
        if has_tag(self.root, tag) or (latest := find_latest_commit(self.root)) is None:
            return self.replace(df, tag)
        parts = latest.manifest["parts"][ROWS]
        older_parts = parts[:-MERGE_AFTER]
        recent_parts = parts[-MERGE_AFTER:]
        tier = parts[-1]["tier"]
        if len(recent_parts) == MERGE_AFTER and recent_parts[0]["tier"] == tier:
            self._write(
                self._scan(latest, recent_parts),
                latest.schema(ROWS),
                older_parts,
                tag=None,
                tier=tier + 1,
            )
            return self.add(df, tag)
        return self._write(
            df, self._widened(latest.schema(ROWS), df.schema), parts, tag
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later writes."""
        latest = require_latest_commit(self.root)
        return self._scan(latest, latest.manifest["parts"][ROWS])

    def _last_written(self) -> DataFrame:
        latest = require_latest_commit(self.root)
        return self._scan(latest, latest.manifest["parts"][ROWS][-1:])

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        base_parts: list,
        tag: str | None,
        tier: int = 0,
    ) -> DataFrame:
        def write_parquet(output_df: DataFrame) -> None:
            output_df.write.partitionBy(*self.partition_by).parquet(commit.folder.path)

        with new_commit(self.root, tag=tag) as commit:
            if self.counted:
                commit.manifest["counts"] = asdict(write_with_counts(df, write_parquet))
            else:
                write_parquet(df)
            new_part = {"path": commit.manifest["folder"], "tier": tier}
            commit.manifest.update(
                tables={ROWS: schema.jsonValue()}, parts={ROWS: [*base_parts, new_part]}
            )
        return self._scan(commit, [new_part])

    def _widened(self, schema: StructType, incoming_schema: StructType) -> StructType:
        """Merge new columns into the table schema. Reject type changes, which would make older files unreadable."""
        fields = {field.name: field for field in schema}
        for field in incoming_schema:
            expected = fields.setdefault(field.name, field).simpleString()
            actual = field.simpleString()
            if expected != actual:
                raise ValueError(f"{self.root} has the column {expected}, not {actual}")
        return StructType(list(fields.values()))

    def _scan(self, commit: Commit, parts: list[dict]) -> DataFrame:
        reader = self.root.spark.read.schema(
            commit.schema(ROWS).add(COMMIT_COLUMN, "string")
        )
        df = reader.option("basePath", self.root.path).parquet(
            *((self.root / part["path"]).path for part in parts)
        )
        # Restore the column order, since Spark moves partition columns to the end.
        return df.select(*commit.schema(ROWS).names)
