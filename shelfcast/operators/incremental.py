"""Incremental refresh of stored tables and models from update messages.

Each refresh records the applied version of each id in the same commit as its result. Refreshes are therefore
idempotent and safe to interrupt, and messages can arrive in any order and in any batches. The base rows are never
rewritten or shuffled; see ``CorrectedTable``.

Each refresh also records its ``source``, such as a signature of the export's files. If the source changes, the
state is rebuilt from the new export, because corrections can't be reverted against rows that were never loaded.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from shelfcast.operators.holdout import split_holdout
from shelfcast.operators.joins import union_all
from shelfcast.operators.lags import get_rows_since, with_lag_features
from shelfcast.operators.mean_models import MeanModel
from shelfcast.operators.recursion import LagModel, forecast_demand
from shelfcast.operators.updates import (
    UPDATE_VERSION_COLUMNS,
    apply_updates,
    with_null_version,
    effective_changes,
)
from shelfcast.operators.uploads import LINE_VERSION_COLUMNS, UploadStore
from shelfcast.panel import SALES_COLUMNS, SERIES_KEYS
from shelfcast.sources.commits import has_tag, is_built_from, require_latest_commit
from shelfcast.sources.corrected_table import CorrectedTable
from shelfcast.sources.id_sieve import anti_join_ids
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

_VALUES = tuple(name for name in SALES_COLUMNS if name != "id")
_LAG_SOURCE = ("id", "date", *SERIES_KEYS, "sales", *UPDATE_VERSION_COLUMNS)


class StoredHistory:
    """The sales history with updates merged in."""

    def __init__(self, root: Location, export: DataFrame, source: str | None = None):
        """Open the table under ``root``, initializing it from ``export`` if needed."""
        self.table = CorrectedTable(root, source)
        if not self.table.is_started():
            self.table.start(with_null_version(export))

    def merge(self, updates: DataFrame) -> None:
        """Upsert by id. Messages take precedence over the export, so only previously applied messages are read."""
        _, corrections = self.table.both(near=updates)
        self.table.correct(
            effective_changes(corrections, updates).select(*corrections.columns)
        )

    def read(self) -> DataFrame:
        """Return the current rows, with a ``change`` column comparing each to the export."""
        exported, corrected = (
            df.select("id", struct(*_VALUES).alias(name))
            for name, df in zip(
                ("exported", "corrected"), self.table.both(), strict=True
            )
        )
        change_type = (
            when(isnull("exported"), "inserted")
            .when(col("corrected") != col("exported"), "updated")
            .otherwise("unchanged")
        )
        merged = exported.join(corrected, "id", "full").withColumn(
            "row", coalesce("corrected", "exported")
        )
        return merged.select("id", "row.*", change_type.alias("change"))


class ReportedHistory:
    """The sales history with messages and upload lines merged in. For the same id, upload lines take precedence."""

    # Nulls sort first, which gives the version order: export < message < upload line.
    _VERSION = (*LINE_VERSION_COLUMNS, *UPDATE_VERSION_COLUMNS)

    def __init__(self, root: Location, export: DataFrame, source: str | None = None):
        """Open the table under ``root``, initializing it from ``export`` if needed."""
        self.table = CorrectedTable(root, source, bucketed=False)
        if not self.table.is_started():
            null_line_version = (
                "timestamp(NULL) AS arrived_at",
                "bigint(NULL) AS file_id",
                "int(NULL) AS line_no",
            )
            self.table.start(
                with_null_version(export).selectExpr("*", *null_line_version)
            )

    def merge(self, updates: DataFrame, uploads: UploadStore) -> None:
        """Upsert by id the records that are newer than the stored row. Already merged upload lines are not read."""
        last_merged_version = require_latest_commit(self.table.root).manifest.get(
            "uploads_version", 0
        )
        current_version = uploads.version()
        incoming = union_all(
            [updates, uploads.accepted(after=last_merged_version)]
        ).select(*SALES_COLUMNS, *self._VERSION)
        _, corrections = self.table.both(near=incoming)
        self.table.correct(
            effective_changes(corrections, incoming, self._VERSION).drop("previous"),
            uploads_version=current_version,
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read().select(*SALES_COLUMNS)


class StoredLags:
    """Lag features that are refreshed incrementally as the history is corrected."""

    def __init__(self, root: Location, export: DataFrame, source: str | None = None):
        """Open the table under ``root``, initializing it with the lag features of ``export`` if needed."""
        self.table = CorrectedTable(root, source, bucketed=False)
        if not self.table.is_started():
            self.table.start(
                with_null_version(with_lag_features(export.drop("onpromotion")))
            )

    def refresh(self, updates: DataFrame, tag: str | None = None) -> DataFrame:
        """Recompute each affected series from its earliest affected date onward, and return those rows.

        An update affects both the new and the previous series and date of its row. Rows more than a few weeks
        before the affected date are shuffled only if the series has too few rows in those weeks.
        Passing the same ``tag`` as the last refresh returns that refresh's rows again.
        """
        if has_tag(self.table.root, tag):
            return self.table.last_batch()
        series_date_keys = [*SERIES_KEYS, "date"]
        changes = materialize(
            effective_changes(
                self.table.find(updates),
                updates.select(*_LAG_SOURCE),
                previous=series_date_keys,
            )
        )
        replacements = changes.filter("previous IS NOT NULL")
        previous_keys = replacements.select("previous.*").select(*series_date_keys)
        start_dates = materialize(
            changes.select(*series_date_keys)
            .union(previous_keys)
            .groupBy(*SERIES_KEYS)
            .agg(F.min("date").alias("since"))
        )

        unchanged = anti_join_ids(
            self.table.read().select(*_LAG_SOURCE), replacements.select("id")
        )
        input_rows = get_rows_since(
            unchanged.unionByName(changes.drop("previous")), start_dates
        )
        return self.table.correct(
            with_lag_features(input_rows).filter("date >= since").drop("since"), tag=tag
        )


class StoredForecast:
    """A recursive forecast that is revised as actuals come in. Revisions never change ``original_sales``."""

    def __init__(
        self,
        root: Location,
        history: DataFrame,
        requests: DataFrame,
        model: LagModel,
        source: str,
    ):
        """Open the table under ``root``, initializing it with a forecast from ``history`` alone if needed.

        ``source`` must also change when the requests do, because a new request affects later lags in its series.
        """
        self.table = CorrectedTable(root, source)
        self.history = history
        self.requests = requests
        self.model = model
        if not self.table.is_started():
            original = forecast_demand(history, requests, model)
            columns = (
                "id",
                "date",
                "forecast_sales AS original_sales",
                "forecast_sales",
            )
            self.table.start(materialize(original.selectExpr(*columns)))

    def revise(self, updates: DataFrame, run_time: datetime) -> None:
        """Reforecast from the UTC date of ``run_time`` onward, using only updates reported before ``run_time``."""
        if run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        run_date = run_time.astimezone(UTC).date()
        known_history, _ = split_holdout(
            apply_updates(self.history, updates.filter(col("reported_at") < run_time)),
            run_date,
        )
        _, remaining_requests = split_holdout(self.requests, run_date)
        revised = forecast_demand(known_history, remaining_requests, self.model).select(
            "id", "forecast_sales"
        )
        originals, _ = self.table.both()
        self.table.correct(originals.drop("forecast_sales").join(revised, "id"))


def refresh_saved_means(
    root: Location, export: DataFrame, updates: DataFrame, source: str | None = None
) -> MeanModel:
    """Update and save the mean model under ``root``, fitting it first unless it was built from ``source``.

    New rows are added to the sums and the rows they replace are subtracted. Replaced rows are looked up in a copy of
    the history stored with the model. Only the ranges for the affected stores and the chain-wide range are rewritten.
    """
    history_table = CorrectedTable(root, source, bucketed=False)
    if not history_table.is_started():
        model = (
            MeanModel.load(root)
            if is_built_from(root, source)
            else MeanModel.fit(export)
        )
        history_table.start(with_null_version(export), beside=model)
    previous_commit = require_latest_commit(root)
    changes = materialize(
        effective_changes(history_table.find(updates), updates, previous=_VALUES)
    )
    if not changes.isEmpty():
        added = changes.drop("previous")
        removed = changes.filter("previous IS NOT NULL").select("previous.*")
        with history_table.correcting(added) as commit:
            MeanModel.update(previous_commit, commit, added, removed)
    return MeanModel.load(root)
