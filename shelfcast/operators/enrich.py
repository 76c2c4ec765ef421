"""Enrich dated rows with store attributes, oil price, a holiday flag and calendar parts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, first, last

from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.windows import full_partition_frame, cumulative_frame

OIL_PRICE = "dcoilwtico"


def filter_observed_events(events: DataFrame) -> DataFrame:
    """Keep events that were not transferred to another date. Rows with a null ``transferred`` flag are dropped."""
    return events.filter("NOT transferred")


def get_holiday_dates(events: DataFrame) -> DataFrame:
    """Return one row per date with an observed event of any locale, with ``is_holiday`` set to 1."""
    return (
        filter_observed_events(events).selectExpr("date", "1Y AS is_holiday").distinct()
    )


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left join a table that has at most one row per date.

    Such a table grows by at most 366 rows a year regardless of data volume, so it is safe to broadcast.
    """
    calendar_cols = [name for name in calendar.columns if name != "date"]
    return df.join(broadcast(calendar), "date", "left").select(
        *df.columns, *calendar_cols
    )


def with_holiday_flag(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add an ``is_holiday`` flag (1 or 0) that is the same for every store."""
    return join_calendar(df, get_holiday_dates(events)).fillna(0, "is_holiday")


def with_store_attributes(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join the columns of ``stores``, which are null for unmatched stores.

    There is no broadcast hint because the table grows with the number of stores. Spark broadcasts it while it is small.
    """
    store_cols = [name for name in stores.columns if name != "store_nbr"]
    return df.join(stores, "store_nbr", "left").select(*df.columns, *store_cols)


def forward_backward_fill(calendar: DataFrame, column: str = OIL_PRICE) -> DataFrame:
    """Forward-fill nulls by date, and backfill leading nulls with the first non-null value.

    Only use this on tables with one row per date, since the window is unpartitioned.
    """
    date_window = Window.orderBy("date")
    last_value = last(column, ignorenulls=True).over(cumulative_frame(date_window))
    first_value = first(column, ignorenulls=True).over(
        full_partition_frame(date_window)
    )
    return calendar.withColumn(column, coalesce(last_value, first_value))


def get_oil_prices_by_date(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Return the oil price for each distinct date in ``df``.

    Gaps are filled within ``oil`` first, and then across the dates in ``df``. This is not an as-of join:
    a price on a date missing from ``df`` is not carried forward, so data that starts on a weekend gets
    Monday's price.
    """
    return forward_backward_fill(
        join_calendar(df.select("date").distinct(), forward_backward_fill(oil))
    )


@dataclass(frozen=True)
class EnrichmentTables:
    """Lookup tables that provide the store and date attributes of sales rows."""

    stores: DataFrame
    oil: DataFrame
    events: DataFrame

    def by_date(self, df: DataFrame) -> DataFrame:
        """Compute the oil price, holiday flag and calendar parts once per distinct date in ``df``."""
        return with_holiday_flag(
            get_oil_prices_by_date(df, self.oil), self.events
        ).withColumns(calendar_parts())

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add the store attributes and all ``by_date`` columns without dropping or duplicating rows."""
        return join_calendar(with_store_attributes(df, self.stores), self.by_date(df))
