"""The sales history, written once in a read-optimized layout.

Rows are partitioned by month, so a holdout scans only the months it covers. Each partition is bucketed by series and
sorted by date, so per-series windows and joins need no shuffle. A series too large for one task would skew its
bucket, so oversized series are stored separately in unbucketed files that can be split across any number of tasks.
"""

from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, year

from shelfcast.panel import ROW_ORDER, SERIES_KEYS
from shelfcast.sources.bucketed_table import BucketedTable, choose_bucket_count
from shelfcast.sources.commits import Commit, require_latest_commit, new_commit
from shelfcast.sources.counted_writes import write_with_counts
from shelfcast.sources.location import Location

MONTH_COLUMN = "year_month"

_REGULAR_SERIES_TABLE = BucketedTable(
    "ordinary", SERIES_KEYS, ROW_ORDER, partition_by=[MONTH_COLUMN]
)
_OVERSIZED, _SERIES = "oversized", "series"


def split_by_date(df: DataFrame, start: date | None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``start`` and rows on or after it. Both are empty if ``start`` is None.

    Spark can't prune month partitions from a date predicate, so this also filters on ``MONTH_COLUMN`` when present.
    """
    is_before = col("date") < start
    is_on_or_after = col("date") >= start
    if start and MONTH_COLUMN in df.columns:
        month = col(MONTH_COLUMN)
        start_month = 100 * start.year + start.month
        is_before &= month < start_month if start.day == 1 else month <= start_month
        is_on_or_after &= month >= start_month
    return df.filter(is_before), df.filter(is_on_or_after)


@dataclass(frozen=True)
class HistoryPart:
    """A subset of complete series, with their rows in ``stored`` and each series' row ``count`` in ``sizes``."""

    stored: DataFrame
    sizes: DataFrame

    def read(self) -> DataFrame:
        return self.stored.drop(MONTH_COLUMN)

    def split(self, start: date) -> tuple[DataFrame, DataFrame]:
        """Split into rows before ``start`` and rows on or after it, pruning month partitions for each."""
        return tuple(df.drop(MONTH_COLUMN) for df in split_by_date(self.stored, start))


@dataclass(frozen=True)
class PreparedHistory:
    """A committed snapshot of the history. It stays readable during and after a load that replaces it."""

    commit: Commit

    @classmethod
    def write(
        cls,
        history: DataFrame,
        root: Location,
        max_series_rows: int,
        source: str | None = None,
    ) -> Self:
        """Replace the table under ``root`` with ``history``, recording row and null counts during the write."""
        with new_commit(root, source=source) as commit:
            is_oversized = (col("count") > max_series_rows).alias("is_oversized")
            commit.write_table(
                _SERIES, history.groupBy(*SERIES_KEYS).count().select("*", is_oversized)
            )
            series = commit.read_table(_SERIES)
            n_rows = dict(series.groupBy("is_oversized").sum("count").collect())

            df, counts = (
                history.withColumn(MONTH_COLUMN, 100 * year("date") + F.month("date")),
                [],
            )
            if True in n_rows:
                # Wrap the join key in a struct to make the comparison null-safe.
                join_key = struct(*SERIES_KEYS).alias("_series")
                keyed_df = df.select("*", join_key)
                oversized_keys = series.filter("is_oversized").select(join_key)
                oversized_df, df = (
                    keyed_df.join(oversized_keys, "_series", how).drop("_series")
                    for how in ("semi", "anti")
                )
                rebalanced_df = oversized_df.hint("rebalance", MONTH_COLUMN)
                counts.append(
                    write_with_counts(
                        rebalanced_df,
                        lambda observed_df: commit.write_table(
                            _OVERSIZED, observed_df, [MONTH_COLUMN]
                        ),
                    )
                )
            total = sum(
                counts,
                _REGULAR_SERIES_TABLE.write(
                    commit, df, choose_bucket_count(root.spark, n_rows.get(False, 0))
                ),
            )
            del total.nulls[MONTH_COLUMN]
            commit.manifest["counts"] = asdict(total)
        return cls(commit)

    @classmethod
    def load(cls, root: Location) -> Self:
        """Load the latest history committed under ``root`` by any session."""
        return cls(require_latest_commit(root))

    def parts(self) -> list[HistoryPart]:
        """Return the bucketed series, followed by the oversized series if there are any."""
        series = self.commit.read_table(_SERIES)
        parts = [
            HistoryPart(
                _REGULAR_SERIES_TABLE.read(self.commit),
                series.filter("NOT is_oversized"),
            )
        ]
        if self.commit.has_table(_OVERSIZED):
            parts.append(
                HistoryPart(
                    self.commit.read_table(_OVERSIZED), series.filter("is_oversized")
                )
            )
        return parts

    def read(self) -> DataFrame:
        """Return all rows, without the partition column."""
        return self.with_months().drop(MONTH_COLUMN)

    def with_months(self) -> DataFrame:
        """Return all rows including ``MONTH_COLUMN``, for operators that call ``split_by_date``."""
        return reduce(DataFrame.unionByName, (part.stored for part in self.parts()))

    def split(self, start: date) -> tuple[DataFrame, DataFrame]:
        """Apply ``HistoryPart.split`` to every part and union the corresponding results."""
        splits = zip(*(part.split(start) for part in self.parts()), strict=True)
        return tuple(reduce(DataFrame.unionByName, dfs) for dfs in splits)
