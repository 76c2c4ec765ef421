"""Access to the tables in a job's input folder."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import nan_to_null
from shelfcast.sources.commits import require_latest_commit
from shelfcast.sources.counted_writes import Counts
from shelfcast.sources.csv_tables import read_csv
from shelfcast.sources.location import Location
from shelfcast.sources.prepared_history import (
    MONTH_COLUMN,
    PreparedHistory,
    split_by_date,
)
from shelfcast.sources.run_log import RunLog
from shelfcast.sources.schemas import EXPORT_FILES, SCHEMAS, get_schema_ddl
from shelfcast.sources.stored_table import StoredTable


class Dataset:
    """Lazy, typed readers for the tables in one folder. Only the tables that a job uses need to exist.

    Tables are resolved in this order: ``<name>.parquet``, ``<name>.csv``, the table's file name in a raw export,
    and finally the stored table ``<name>`` written by a job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = Location(spark, data_dir)

    def has(self, name: str) -> bool:
        """Return whether the table exists in any supported format."""
        return self._find(name) is not None

    def raw(self, name: str) -> DataFrame:
        """Read the table without normalizing its values."""
        source = self._require(name)
        if source.path.endswith(".parquet"):
            return source.spark.read.schema(get_schema_ddl(name)).parquet(source.path)
        if source.path.endswith(".csv"):
            return read_csv(source, SCHEMAS[name])
        return self.stored(name)

    def stored(self, name: str) -> DataFrame:
        """Read the stored table written by a job, ignoring any source files alongside it."""
        if name == "daily_sales":
            return PreparedHistory.load(self.folder / name).read()
        table = (
            RunLog(self.folder)
            if name == "run_log"
            else StoredTable(self.folder / name)
        )
        return table.read().select(*SCHEMAS[name])

    def table(self, name: str) -> DataFrame:
        """Read the table with NaN replaced by null, as the operators expect."""
        return replace_nan_with_null(self.raw(name))

    def signature(self, *names: str) -> str:
        """Return a fingerprint of the tables' files, used to distinguish a restart from a run on new data."""
        return "; ".join(self._require(name).signature() for name in names)

    def recorded_counts(self, name: str) -> Counts:
        """Return the row and null counts recorded when the table was loaded, without scanning data."""
        return require_latest_commit(self.folder / name).counts()

    def split_history(self, start: date) -> tuple[DataFrame, DataFrame]:
        """Split the history into rows before and from ``start``, pruning month partitions if it is prepared."""
        return tuple(
            df.drop(MONTH_COLUMN) for df in split_by_date(self.history_to_split, start)
        )

    @cached_property
    def history_to_split(self) -> DataFrame:
        """The history for operators that split by date. Prepared history keeps its month column for pruning."""
        return (
            replace_nan_with_null(self.prepared_history.with_months())
            if self.prepared_history
            else self.history
        )

    @cached_property
    def prepared_history(self) -> PreparedHistory | None:
        """The partitioned, bucketed history written by a load, or None if the source is a Parquet or CSV input."""
        source = self._require("daily_sales")
        return PreparedHistory.load(source) if source.name == "daily_sales" else None

    @cached_property
    def history(self) -> DataFrame:
        """Daily sales by store and family."""
        return self.table("daily_sales")

    @cached_property
    def requests(self) -> DataFrame:
        """The rows to forecast."""
        return self.table("forecast_requests")

    @cached_property
    def stores(self) -> DataFrame:
        """Store attributes, one row per listed store."""
        return self.table("stores")

    @cached_property
    def oil(self) -> DataFrame:
        """Oil prices, with gaps left unfilled."""
        return self.table("oil_prices")

    @cached_property
    def events(self) -> DataFrame:
        """Holidays and other events."""
        return self.table("holiday_events")

    @cached_property
    def updates(self) -> DataFrame:
        """Update messages that insert or correct history rows."""
        return self.table("sales_updates")

    def _find(self, name: str) -> Location | None:
        candidates = (
            self.folder / file_name for file_name in _candidate_file_names(name)
        )
        return next((source for source in candidates if source.exists()), None)

    def _require(self, name: str) -> Location:
        if source := self._find(name):
            return source
        raise FileNotFoundError(
            f"{self.folder} holds none of {', '.join(_candidate_file_names(name))}"
        )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def _candidate_file_names(table_name: str) -> list[str]:
    csv_name = f"{table_name}.csv"
    return list(
        dict.fromkeys(
            [
                f"{table_name}.parquet",
                csv_name,
                EXPORT_FILES.get(table_name, csv_name),
                table_name,
            ]
        )
    )
