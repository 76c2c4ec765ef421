"""An append-only log of runs and their scores that supports concurrent writers.

Each write creates an *entry*: a uniquely named folder, published by an atomic rename. Entries are immutable and
writers never block each other. An update appends a new revision of the record, so it can't lose records that are
added concurrently. Reads return the latest revision of each record.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial, reduce
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    xxhash64,
)

from shelfcast.session import create_literal_df
from shelfcast.sources.counted_writes import write_with_counts
from shelfcast.sources.location import Location
from shelfcast.sources.schemas import SCHEMAS

if TYPE_CHECKING:
    from shelfcast.sources.dataset import Dataset

_ENTRY = "entry"
_RECORD = "_record"
_REVISION = "_revision"
_RUN_LOG_SCHEMA = SCHEMAS["run_log"]
_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


class RunLog:
    """The ``run_log`` table in an output folder. Jobs that read the log can use that folder as their input."""

    def __init__(self, output: Location):
        self.root = output / "run_log"

    @classmethod
    def open(cls, output: Location, dataset: Dataset) -> RunLog:
        """Open the log in ``output``, seeding a new log with any records in the input folder.

        Seed records have content-based ids, so they are deduplicated if two jobs initialize the log concurrently.
        """
        log = cls(output)
        if not log.exists():
            seed_df = (
                dataset.raw("run_log")
                if dataset.has("run_log")
                else log._one_row({}).limit(0)
            )
            log._add_entry(_with_content_ids(seed_df))
        return log

    def exists(self) -> bool:
        return bool(self._entry_paths())

    def read(self) -> DataFrame:
        """Return a snapshot of the current records, unaffected by later writes."""
        return self._records().drop(_RECORD, _REVISION)

    def record(
        self, timestamp: datetime, run_name: str, model: str, **details: Any
    ) -> None:
        """Append one run. Unknown keys in ``details`` become new columns, which are null in earlier records."""
        self.record_all(
            [{"timestamp": timestamp, "run_name": run_name, "model": model, **details}]
        )

    def record_all(self, runs: Iterable[dict[str, Any]]) -> DataFrame:
        """Atomically append several runs and return their records, read back from storage."""
        records = _union_by_name(
            self._one_row(run | {_RECORD: uuid.uuid4().hex, _REVISION: 0})
            for run in runs
        )
        entry = self._add_entry(records)
        return (
            self.root.spark.read.schema(records.schema)
            .parquet(entry.path)
            .drop(_RECORD, _REVISION)
        )

    def revise(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically upsert the records that ``transform`` changes or adds. It must preserve its input columns."""
        current = self._records()
        revised = transform(current)
        changes = revised.exceptAll(_union_by_name([revised.limit(0), current]))
        inserts = _with_content_ids(
            changes.filter(isnull(_RECORD)).drop(_RECORD, _REVISION)
        )
        updates = changes.filter(isnotnull(_RECORD)).withColumn(
            _REVISION, col(_REVISION) + 1
        )
        self._add_entry(
            updates.unionByName(inserts),
            if_empty=set(revised.columns) != set(current.columns),
        )

    def _entry_paths(self) -> list[str]:
        return [
            (self.root / name).path
            for name in self.root.child_names()
            if name.startswith(_ENTRY)
        ]

    def _entries(self) -> DataFrame:
        """Read entries by explicit path. Spark would treat two scans of the root as identical even after appends."""
        if not (paths := self._entry_paths()):
            raise FileNotFoundError(f"nothing has been stored in {self.root}")
        return self.root.spark.read.options(
            mergeSchema=True, basePath=self.root.path
        ).parquet(*paths)

    def _records(self) -> DataFrame:
        entries = self._entries()
        revision_window = Window.partitionBy(_RECORD).orderBy(desc(_REVISION), _ENTRY)
        latest = entries.withColumn(_ENTRY, row_number().over(revision_window)).filter(
            col(_ENTRY) == 1
        )
        return latest.select(
            *_RUN_LOG_SCHEMA, *sorted(set(entries.columns) - {*_RUN_LOG_SCHEMA, _ENTRY})
        )

    def _add_entry(self, records: DataFrame, if_empty: bool = True) -> Location:
        """Publish ``records`` as an entry. An empty entry is only useful to initialize the log or add columns."""
        self._require_same_types(records)
        entry_id = f"e{uuid.uuid4().hex}"
        staging_dir = self.root / f"_draft-{entry_id}"
        entry = self.root / f"{_ENTRY}={entry_id}"
        try:
            counts = write_with_counts(
                records.hint("rebalance"), lambda df: df.write.parquet(staging_dir.path)
            )
            if counts.rows or if_empty:
                staging_dir.move_to(entry)
        finally:
            staging_dir.file_system.delete(staging_dir.hadoop_path, True)
        return entry

    def _require_same_types(self, records: DataFrame) -> None:
        """Reject type changes in extra columns, which would break schema merging and make the log unreadable."""
        extras = {
            name: dtype
            for name, dtype in records.dtypes
            if name not in (*_RUN_LOG_SCHEMA, _RECORD, _REVISION)
        }
        for name, dtype in self._entries().dtypes if extras and self.exists() else []:
            if extras.get(name, dtype) != dtype:
                raise ValueError(
                    f"{self.root} has the column {name}:{dtype}, not {name}:{extras[name]}"
                )

    def _one_row(self, values: dict[str, Any]) -> DataFrame:
        base = {
            name: lit(values.get(name)).cast(dtype)
            for name, dtype in _RUN_LOG_SCHEMA.items()
        }
        extras = {
            name: lit(value)
            for name, value in values.items()
            if name not in base and value is not None
        }
        extras |= {
            name: value.cast("bigint")
            for name, value in extras.items()
            if name.endswith("_rows")
        }
        return create_literal_df(
            self.root.spark,
            *(value.alias(name) for name, value in (base | extras).items()),
        )


def _with_content_ids(records: DataFrame) -> DataFrame:
    """Assign deterministic, content-based record ids and revision 0. Duplicate rows get distinct ids."""
    row_hash = xxhash64(*records.columns)
    occurrence = row_number().over(
        Window.partitionBy(row_hash).orderBy(*records.columns)
    )
    return records.withColumns(
        {_RECORD: concat_ws("/", row_hash, occurrence), _REVISION: lit(0)}
    )
