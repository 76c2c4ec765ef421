"""Atomic writes backed by an append-only commit log.

Spark's ``overwrite`` mode deletes the old data before writing the new, so an interrupted job loses both.
Here each write goes to a new folder and becomes visible only once its manifest is written next to it. Manifests are
numbered consecutively and never deleted, so the latest can be found by binary search without a directory listing.
"""

import json
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sources.counted_writes import Counts
from shelfcast.sources.location import Location

# Commit folders use Hive-style partition names, so that a single scan can cover several commits.
COMMIT_COLUMN = "commit"
_COMMIT_PREFIX = f"{COMMIT_COLUMN}="


@dataclass(frozen=True)
class Commit:
    """A single write under ``root`` and its manifest metadata.

    The manifest's ``parts`` entry lists each table's current data folders, each with a ``path`` relative to
    the root. These folders may have been written by earlier commits.
    """

    root: Location
    manifest: dict[str, Any]

    @property
    def folder(self) -> Location:
        """The folder containing the files written by this commit."""
        return self.root / self.manifest["folder"]

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a table that is published atomically with the commit's other tables."""
        df.write.partitionBy(*partition_by).parquet((self.folder / name).path)
        self.manifest["tables"][name] = df.schema.jsonValue()

    def describe(
        self, name: str, schema: StructType, parts: list[dict], **layout: Any
    ) -> None:
        """Record a table's schema, data folders and layout in the manifest, so that later commits can reuse it."""
        self.manifest["tables"][name], self.manifest["parts"][name] = (
            schema.jsonValue(),
            parts,
        )
        self.manifest["layouts"][name] = layout

    def carry_over(self, previous: "Commit", name: str) -> None:
        """Reference an earlier commit's table from this commit without copying its data."""
        self.describe(
            name,
            previous.schema(name),
            previous.manifest["parts"][name],
            **previous.layout(name),
        )

    def layout(self, name: str) -> dict[str, Any]:
        return self.manifest["layouts"][name]

    def counts(self) -> Counts:
        """Return the row and null counts recorded by the load that wrote this commit."""
        return Counts(**self.manifest["counts"])

    def has_table(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.manifest["tables"][name])

    def read_table(self, name: str, *other_commits: "Commit") -> DataFrame:
        """Read table ``name`` from this commit and any ``other_commits`` in a single scan."""
        reader = self.root.spark.read.schema(self.schema(name))
        return reader.parquet(
            *((commit.folder / name).path for commit in (self, *other_commits))
        )


class Storable(ABC):
    """Base class for fitted artifacts that later runs can load. An interrupted save keeps the previous version."""

    @abstractmethod
    def write(self, commit: Commit) -> None:
        """Add this object's tables and metadata to an open commit."""

    @classmethod
    @abstractmethod
    def read(cls, commit: Commit) -> Self:
        """Deserialize the object from a commit."""

    def save(self, root: Location, **facts: Any) -> Self:
        """Save this object under ``root`` and return the reloaded copy."""
        with new_commit(root, **facts) as commit:
            self.write(commit)
        return self.load(root)

    @classmethod
    def load(cls, root: Location) -> Self:
        """Load the latest version saved under ``root``."""
        return cls.read(require_latest_commit(root))


@contextmanager
def new_commit(root: Location, **facts: Any) -> Iterator[Commit]:
    """Open a commit under ``root`` with ``facts`` as manifest metadata, and publish it if the block succeeds.

    Each root supports one writer at a time. The commit fails if another writer has published in the meantime.
    """
    version = count_commits(root) + 1
    folder = f"{_COMMIT_PREFIX}{version:06d}-{uuid.uuid4().hex[:8]}"
    commit = Commit(
        root, {**facts, "folder": folder, "tables": {}, "parts": {}, "layouts": {}}
    )
    yield commit
    _manifest_location(root, version).write_text(json.dumps(commit.manifest))


def find_latest_commit(root: Location) -> Commit | None:
    """Return the latest published commit under ``root``, or ``None`` if there is none."""
    version = count_commits(root)
    return (
        Commit(root, json.loads(_manifest_location(root, version).read_text()))
        if version
        else None
    )


def require_latest_commit(root: Location) -> Commit:
    """Return the latest published commit under ``root``, or raise ``FileNotFoundError`` if there is none."""
    if commit := find_latest_commit(root):
        return commit
    raise FileNotFoundError(f"nothing has been stored in {root}")


def has_commits(root: Location) -> bool:
    """Return whether any commit has been published under ``root``."""
    return _manifest_location(root, 1).exists()


def has_tag(root: Location, tag: str | None) -> bool:
    """Return whether the latest commit has ``tag``, an idempotency key that lets restarted jobs skip finished work."""
    return (
        tag is not None
        and (commit := find_latest_commit(root)) is not None
        and commit.manifest.get("tag") == tag
    )


def is_built_from(root: Location, source_signature: str | None) -> bool:
    """Return whether the latest commit under ``root`` derives from the input with this signature."""
    return (commit := find_latest_commit(root)) is not None and commit.manifest.get(
        "source"
    ) == source_signature


def list_superseded_folders(root: Location) -> list[Location]:
    """List the folders that the latest commit doesn't reference. A retention job may delete them between writes."""
    manifest = require_latest_commit(root).manifest
    paths = (part["path"] for parts in manifest["parts"].values() for part in parts)
    referenced_folders = {manifest["folder"], *(path.split("/")[0] for path in paths)}
    folders = (
        name
        for name in sorted(root.child_names())
        if name.startswith(_COMMIT_PREFIX) and ".json" not in name
    )
    return [root / name for name in folders if name not in referenced_folders]


def count_commits(root: Location) -> int:
    """Return the number of commits published under ``root``."""
    upper_bound = 1
    while _manifest_location(root, upper_bound).exists():
        upper_bound *= 2
    next_version = bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2 + 1,
        key=lambda n: not _manifest_location(root, n).exists(),
    )
    return next_version - 1


def _manifest_location(root: Location, version: int) -> Location:
    return root / f"{_COMMIT_PREFIX}{version:06d}.json"
