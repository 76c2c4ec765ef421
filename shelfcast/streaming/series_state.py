"""Maintain current lag features per series, so a forecast can run at any time without scanning the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, sort_array, struct

from shelfcast.functions.lag_inputs import LAG_FEATURES, build_lag_features
from shelfcast.operators.lags import get_recent_rows
from shelfcast.panel import ROW_ORDER, SERIES_KEYS
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.location import Location
from shelfcast.sources.ranged_table import UpsertTable, ranges_of
from shelfcast.streaming.job import MicroBatchJob

STORES_PER_RANGE = 64


class SeriesStateJob(MicroBatchJob):
    """Consume a ``daily_sales`` stream and upsert the state of the series that each batch changes.

    Only the most recent rows of a series are retained, with their dates and ids, so a late-arriving row is either
    merged in order or too old to affect the features. Rows are pruned map-side before the shuffle, which a per-key
    state function would not do for a hot key.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        store_buckets = ranges_of(
            "store_nbr", STORES_PER_RANGE, get_shuffle_partitions(folder.spark)
        )
        self.state = UpsertTable(folder / "state", SERIES_KEYS, store_buckets)

    def process(self, batch_df: DataFrame, batch_tag: str) -> None:
        sales_df = batch_df.select(*SERIES_KEYS, *ROW_ORDER, "sales")
        counts_df = batch_df.groupBy(*SERIES_KEYS).agg(count("*").alias("rows_seen"))
        if self.state.exists():
            existing_df = self.state.read(near=batch_df).join(
                counts_df, list(SERIES_KEYS), "left_semi"
            )
            sales_df = sales_df.unionByName(
                existing_df.select(*SERIES_KEYS, inline("recent"))
            )
            combined_counts_df = counts_df.unionByName(
                existing_df.select(*counts_df.columns)
            )
            counts_df = combined_counts_df.groupBy(*SERIES_KEYS).agg(
                F.sum("rows_seen").alias("rows_seen")
            )
        recent_df = (
            get_recent_rows(sales_df)
            .groupBy(*SERIES_KEYS)
            .agg(
                F.max("date").alias("last_date"),
                sort_array(collect_list(struct(*ROW_ORDER, "sales"))).alias("recent"),
            )
        )
        self.state.upsert(
            counts_df.join(recent_df, list(SERIES_KEYS)).withColumns(
                build_lag_features(col("recent.sales"))
            ),
            batch_tag,
        )

    def recent_history(self) -> DataFrame:
        """Return the retained rows, which yield the same recursive forecast as the full history."""
        return self.state.read().select(*SERIES_KEYS, inline("recent"))

    def result(self) -> DataFrame:
        return self.state.read().select(
            *SERIES_KEYS, "rows_seen", "last_date", *LAG_FEATURES
        )
