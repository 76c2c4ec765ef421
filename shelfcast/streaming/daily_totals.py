"""Streaming sales totals by date and family, where corrections supersede earlier reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from shelfcast.functions.values import is_promoted
from shelfcast.sources.location import Location
from shelfcast.streaming.latest_reports import GROUP, LatestReportsJob


class DailyTotalsJob(LatestReportsJob):
    """Aggregate messages by their own date and family, so a correction can move an id to a different group."""

    def __init__(self, folder: Location):
        super().__init__(folder, "totals")

    def reports(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "values", struct("sales", is_promoted().alias("is_promoted"))
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*GROUP).agg(
            count("values").alias("reported_rows"),
            count_if("values.is_promoted").alias("promoted_rows"),
            F.sum("values.sales").alias("total_sales"),
        )

    def result(self) -> DataFrame:
        # Filter out groups that have become empty, which remain in the table with a count of 0.
        return self.summary.read().filter("reported_rows > 0")
