"""Hourly health metrics for the update feed: message counts, reporting stores and reporting delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from shelfcast.functions.dates import utc_date, utc_hour_start
from shelfcast.operators.joins import union_all
from shelfcast.sources.location import Location
from shelfcast.sources.ranged_table import UpsertTable, ranges_of
from shelfcast.streaming.job import MicroBatchJob

# A day's sales are due by the end of the next day.
ALLOWED_DELAY_DAYS = 1

_DATE_BUCKETS = ranges_of("unix_seconds(hour_start) DIV 86400", width=64, count=1024)


class ReportDelaysJob(MicroBatchJob):
    """Deduplicate a ``sales_updates`` stream and aggregate it by the UTC hour of ``reported_at``.

    Spark's state store holds the deduplication keys for messages and stores, plus the running hourly aggregates.
    Each batch upserts only the hours it changes, without rereading earlier messages.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.hours = UpsertTable(folder / "hours", ["hour_start"], _DATE_BUCKETS)

    def changes(self, stream: DataFrame) -> DataFrame:
        timing_columns = {
            "hour_start": utc_hour_start("reported_at"),
            "delay": datediff(utc_date("reported_at"), "date"),
        }
        with_timing_df = stream.withColumns(timing_columns)
        unique_messages_df = with_timing_df.select(
            "update_id", *timing_columns
        ).dropDuplicates(["update_id"])
        hourly_stores_df = with_timing_df.select(
            "hour_start", "store_nbr"
        ).dropDuplicates()
        return (
            union_all([unique_messages_df, hourly_stores_df])
            .groupBy("hour_start")
            .agg(
                count("update_id").alias("messages"),
                count("store_nbr").alias("reporting_stores"),
                count_if(col("delay") > ALLOWED_DELAY_DAYS).alias("overdue_messages"),
                F.max("delay").alias("max_delay_days"),
            )
        )

    def process(self, batch_df: DataFrame, batch_tag: str) -> None:
        self.hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()
