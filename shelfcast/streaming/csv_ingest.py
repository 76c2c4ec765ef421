"""Streaming ingestion of CSV uploads into a typed table with the latest row for each id."""

from pyspark.sql import DataFrame

from shelfcast.operators.updates import effective_changes
from shelfcast.operators.uploads import (
    LINE_VERSION_COLUMNS,
    get_accepted_rows,
    parse_uploads,
    get_rejected_lines,
    clear_accepted_text,
)
from shelfcast.panel import SALES_COLUMNS
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.location import Location
from shelfcast.sources.ranged_table import UpsertTable, ranges_of
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.job import MicroBatchJob

IDS_PER_RANGE = 1 << 22


class CsvIngestJob(MicroBatchJob):
    """Ingest a stream of ``inbound_files``, parsing each file once and quarantining rejected lines.

    The output table stores the version of each id, so the job needs no other state.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.lines = StoredTable(folder / "lines", partition_by=["outcome"])
        id_ranges = ranges_of("id", IDS_PER_RANGE, get_shuffle_partitions(folder.spark))
        self.current = UpsertTable(folder / "current", ["id"], id_ranges)

    def process(self, batch: DataFrame, tag: str) -> None:
        accepted_df = get_accepted_rows(
            self.lines.add(clear_accepted_text(parse_uploads(batch)), tag)
        )
        existing_df = (
            self.current.read(near=accepted_df)
            if self.current.exists()
            else accepted_df.limit(0)
        )
        self.current.upsert(
            effective_changes(existing_df, accepted_df, LINE_VERSION_COLUMNS).drop(
                "previous"
            ),
            tag,
        )

    def result(self) -> DataFrame:
        return self.current.read().select(*SALES_COLUMNS, "file_id", "line_no")

    def quarantine(self) -> DataFrame:
        """Return all lines rejected so far, with their source file and rejection reason."""
        return get_rejected_lines(self.lines.read())
