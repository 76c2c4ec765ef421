"""Aggregates per date and family over the latest message for each id, so corrections supersede earlier values.

Spark's state store tracks each id's latest message and every group the id has belonged to. Each batch appends its
changes to a ledger partitioned by period, so data that grows with the number of ids is never rewritten. Affected
groups are then recomputed from the ledger rather than adjusted incrementally, because subtracting a very large
erroneous amount would leave floating-point error in the total.
"""

import math
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfcast.operators.ordered import get_last_n_rows
from shelfcast.operators.updates import UPDATE_VERSION_COLUMNS
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.location import Location
from shelfcast.sources.ranged_table import UpsertTable, ranges_of
from shelfcast.sources.stored_table import StoredTable
from shelfcast.streaming.job import MicroBatchJob

GROUP = ("date", "family")

_DATE_BUCKETS = ranges_of("unix_date(date)", width=64, count=1024)

# Number of hash buckets used to broadcast the affected groups. A collision only causes an extra group to be recomputed.
_GROUP_CELLS = 1 << 20
ENTRIES_PER_TASK = 500_000


class LatestReportsJob(MicroBatchJob):
    """Aggregate a ``sales_updates`` stream. Ledger entries from a replayed batch are deduplicated on read."""

    def __init__(self, folder: Location, summary_name: str):
        super().__init__(folder)
        self.ledger = StoredTable(folder / "ledger", partition_by=["period"])
        self.summary = UpsertTable(folder / summary_name, GROUP, _DATE_BUCKETS)

    @abstractmethod
    def reports(self, stream: DataFrame) -> DataFrame:
        """Return the relevant messages with ``id``, the version and group columns, and a ``values`` struct."""

    @abstractmethod
    def summarise(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per group.

        ``df`` has one row for every id that was ever in the group. ``values`` is null if the id has since moved.
        """

    def changes(self, stream: DataFrame) -> DataFrame:
        latest_report = max_by(
            struct(*UPDATE_VERSION_COLUMNS, "group", "values"),
            struct(*UPDATE_VERSION_COLUMNS),
        ).alias("newest")
        grouped_by_id = (
            self.reports(stream).withColumn("group", struct(*GROUP)).groupBy("id")
        )
        return grouped_by_id.agg(latest_report, collect_set("group").alias("visited"))

    def process(self, batch_df: DataFrame, batch_tag: str) -> None:
        id_groups_df = batch_df.select(
            "id", "newest.*", explode("visited").alias("visit")
        )
        current_values = when(col("visit") == col("group"), col("values")).alias(
            "values"
        )
        entries_df = id_groups_df.select(
            "id", *UPDATE_VERSION_COLUMNS, "visit.*", current_values
        ).withColumn("period", expr(_DATE_BUCKETS))
        # Keep the batch partitioned by id. Most rows share one period, and Spark won't split that skew in a stream.
        appended_df = self.ledger.add(entries_df.sortWithinPartitions("period", "date"))

        periods, dates = appended_df.agg(
            collect_set("period"), collect_set("date")
        ).first()
        candidates_df = self.ledger.read().filter(
            col("period").isin(periods) & col("date").isin(dates)
        )
        hash_bucket = pmod(xxhash64(*GROUP), lit(_GROUP_CELLS))
        buckets_df = broadcast(appended_df.select(hash_bucket.alias("cell")).distinct())
        affected_df = candidates_df.join(
            buckets_df, hash_bucket == col("cell"), "left_semi"
        )
        # Repartition by id because groups can be skewed. An explicit count stops Spark coalescing by compressed size.
        num_partitions = max(
            get_shuffle_partitions(self.folder.spark),
            math.ceil(candidates_df.count() / ENTRIES_PER_TASK),
        )
        latest_df = get_last_n_rows(
            affected_df.repartition(num_partitions, "id"),
            ["id", *GROUP],
            UPDATE_VERSION_COLUMNS,
        )
        self.summary.upsert(self.summarise(latest_df), batch_tag)
