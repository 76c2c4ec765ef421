"""Streaming error metrics for a published forecast, per date and family, updated as actuals arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct

from shelfcast.functions.metrics import rmsle
from shelfcast.operators.updates import UPDATE_VERSION_COLUMNS
from shelfcast.sources.bucketed_table import BucketedTable, choose_bucket_count
from shelfcast.sources.commits import require_latest_commit, new_commit
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize
from shelfcast.streaming.latest_reports import GROUP, LatestReportsJob

_FORECAST_TABLE = BucketedTable("forecast", ["id"])
_SIZES_TABLE = "sizes"


class ForecastErrorJob(LatestReportsJob):
    """Score actuals by their request's date and family. Requests with no non-null actual count as ``waiting_rows``."""

    def __init__(self, folder: Location, forecast: DataFrame):
        """Persist ``forecast`` (requests with predicted ``sales``) on the first run. Restarts reuse the stored copy."""
        super().__init__(folder, "errors")
        if not self.summary.exists():
            forecast_df = materialize(
                forecast.selectExpr("id", *GROUP, "sales AS forecast")
            )
            with new_commit(folder / "published") as commit:
                _FORECAST_TABLE.write(
                    commit,
                    forecast_df,
                    choose_bucket_count(folder.spark, forecast_df.count()),
                )
                commit.write_table(_SIZES_TABLE, forecast_df.groupBy(*GROUP).count())
            initial_metrics = (
                "0L AS scored_rows",
                "count AS waiting_rows",
                "double(NULL) AS rmsle",
            )
            self.summary.upsert(
                commit.read_table(_SIZES_TABLE).selectExpr(*GROUP, *initial_metrics)
            )
        self.published = require_latest_commit(folder / "published")

    def reports(self, stream: DataFrame) -> DataFrame:
        joined_df = stream.select("id", *UPDATE_VERSION_COLUMNS, "sales").join(
            _FORECAST_TABLE.read(self.published), "id"
        )
        return joined_df.withColumn("values", struct("forecast", "sales"))

    def summarise(self, df: DataFrame) -> DataFrame:
        metric_exprs = count("sales").alias("scored_rows"), rmsle("forecast").alias(
            "rmsle"
        )
        metrics_df = df.select(*GROUP, "values.*").groupBy(*GROUP).agg(*metric_exprs)
        with_counts_df = metrics_df.join(
            self.published.read_table(_SIZES_TABLE), list(GROUP)
        )
        return with_counts_df.selectExpr(
            *GROUP, "scored_rows", "count - scored_rows AS waiting_rows", "rmsle"
        )

    def result(self) -> DataFrame:
        return self.summary.read()
