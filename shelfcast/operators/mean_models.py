"""Forecasts based on mean historical sales per group, with fallback to progressively coarser groups."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, zeroifnull

from shelfcast.functions.banded_sums import band_of, gather_bands, in_band_units
from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.group_totals import (
    MeanFallback,
    GroupTotals,
    Levels,
    get_level_keys,
    build_level_table,
    aggregate_cells,
)
from shelfcast.operators.joins import lookup
from shelfcast.operators.ordered import exact_percentiles
from shelfcast.panel import SERIES_KEYS
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.commits import Commit, Storable
from shelfcast.sources.ranged_table import RangedTable, ranges_of
from shelfcast.sources.scratch import materialize

# Grouping levels of the two standard models, finest first.
BASELINE_LEVELS: Levels = (SERIES_KEYS, ("family",), ("store_nbr",), ())
HIERARCHY_LEVELS: Levels = (
    (*SERIES_KEYS, "dayofweek", "onpromotion"),
    (*SERIES_KEYS, "dayofweek"),
    SERIES_KEYS,
    ("family", "dayofweek"),
    ("dayofweek",),
    (),
)
MEAN_MODELS: Mapping[str, Levels] = {
    "hierarchical_mean": HIERARCHY_LEVELS,
    "baseline": BASELINE_LEVELS,
}

# Store numbers per range partition of a saved model. Levels that span all stores get a separate partition.
STORES_PER_RANGE = 64


def get_distinct_levels(models: Mapping[str, Levels]) -> Levels:
    """Return the deduplicated grouping levels of all ``models``."""
    return tuple(
        dict.fromkeys(tuple(level) for levels in models.values() for level in levels)
    )


def with_mean_forecasts(
    history: DataFrame, requests: DataFrame, models: Mapping[str, Levels]
) -> DataFrame:
    """Add one forecast column per model, named after it. The models share one scan of ``history``."""
    forecasts = {
        name: MeanFallback(levels).forecast() for name, levels in models.items()
    }
    return GroupTotals.fit(history, get_distinct_levels(models)).apply(
        requests, forecasts
    )


def with_mean_forecast(
    history: DataFrame, requests: DataFrame, levels: Levels = HIERARCHY_LEVELS
) -> DataFrame:
    """Add each request's forecast as ``sales``. It is null only if ``history`` has no sales at all."""
    return with_mean_forecasts(history, requests, {"sales": levels})


def with_smoothed_forecast(
    history: DataFrame, requests: DataFrame, prior_weight: float = 10.0
) -> DataFrame:
    """Add ``sales``, the series' weekday mean shrunk toward the baseline, and that mean's ``support``.

    The baseline counts as ``prior_weight`` pseudo-observations, so its influence decreases as support grows.
    """
    if prior_weight <= 0:
        raise ValueError("prior_weight must be positive")
    weekday = MeanFallback([(*SERIES_KEYS, "dayofweek")])
    prior = MeanFallback(BASELINE_LEVELS)
    support = weekday.support()
    smoothed_mean = (
        zeroifnull(weekday.mean()) * support + prior_weight * prior.mean()
    ) / (support + prior_weight)
    totals = GroupTotals.fit(history, [*weekday.levels, *prior.levels])
    return totals.apply(
        requests, {"support": support, "sales": clip_at_zero(smoothed_mean)}
    )


def with_capped_forecast(
    history: DataFrame, requests: DataFrame, percentile: int = 99
) -> DataFrame:
    """Add ``cap``, the series' sales at ``percentile``, and ``sales``, the hierarchical forecast from capped sales."""
    caps = materialize(
        exact_percentiles(history, SERIES_KEYS, "sales", {"cap": percentile})
    )
    capped = lookup(history, caps, SERIES_KEYS).withColumn(
        "sales", expr("IF(sales > cap, cap, sales)")
    )
    return lookup(with_mean_forecast(capped, requests), caps, SERIES_KEYS)


@dataclass(frozen=True)
class MeanModel(Storable):
    """A fitted mean model for scoring and incremental updates. It stores banded sums so rows can be subtracted."""

    levels: Levels
    table: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, levels: Levels = HIERARCHY_LEVELS) -> Self:
        """Fit the model lazily. Call ``save`` before scoring with it."""
        return cls._from_cells(_aggregate_banded_cells(history, levels), levels)

    @classmethod
    def fit_each(
        cls, history: DataFrame, models: Mapping[str, Levels]
    ) -> dict[str, Self]:
        """Fit several models with a single scan of ``history``."""
        cells = materialize(
            _aggregate_banded_cells(history, get_distinct_levels(models))
        )
        return {name: cls._from_cells(cells, levels) for name, levels in models.items()}

    def means(self) -> DataFrame:
        """Return one row per level and group, with its count and its mean before clipping at zero."""
        keys = get_level_keys(self.levels)
        return self.table.selectExpr(
            "level", *keys, "sales_count", "sales_total / sales_count AS mean_sales"
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add the forecast as ``sales``, the ``level`` used and its ``support``. Also accepts streaming DataFrames."""
        fallback = MeanFallback(self.levels)
        output_columns = {
            "level": fallback.level(),
            "support": fallback.support(),
            "sales": fallback.forecast(),
        }
        return GroupTotals.from_level_table(self.table, self.levels).apply(
            requests, output_columns
        )

    @classmethod
    def update(
        cls,
        previous_commit: Commit,
        commit: Commit,
        added: DataFrame,
        removed: DataFrame,
    ) -> None:
        """Update a saved model as if it had been fitted with the ``added`` rows and without the ``removed`` rows.

        Only the affected groups are read and re-aggregated.
        """
        levels = cls._saved_levels(previous_commit)
        means_table = _get_means_table(levels)
        negated_measures = {name: -col(name) for name in ("sales_count", "sales_total")}
        cells = _aggregate_banded_cells(added, levels).unionByName(
            _aggregate_banded_cells(removed, levels).withColumns(negated_measures)
        )
        deltas = materialize(build_level_table(cells, _add_band_key(levels)))
        affected_groups = deltas.select(*means_table.key).distinct()
        existing = lookup(
            means_table.read(previous_commit, near=deltas),
            affected_groups,
            means_table.key,
            "left_semi",
        )
        combined = deltas.unionByName(
            existing.select(*means_table.key, inline("bands"))
        )
        bands = combined.groupBy(*means_table.key, "band").agg(
            *(F.sum(name).alias(name) for name in negated_measures)
        )
        commit.manifest["levels"] = levels
        means_table.upsert(
            previous_commit, commit, materialize(gather_bands(bands, means_table.key))
        )

    def write(self, commit: Commit) -> None:
        commit.manifest["levels"] = self.levels
        store_expr = (
            "store_nbr"
            if "store_nbr" in get_level_keys(self.levels)
            else "bigint(NULL)"
        )
        ranges = ranges_of(
            store_expr, STORES_PER_RANGE, get_shuffle_partitions(commit.root.spark)
        )
        _get_means_table(self.levels).write(commit, self.table, ranges)

    @classmethod
    def read(cls, commit: Commit) -> Self:
        levels = cls._saved_levels(commit)
        return cls(
            levels, _get_means_table(levels).read(commit).filter("sales_count > 0")
        )

    @staticmethod
    def _saved_levels(commit: Commit) -> Levels:
        return tuple(map(tuple, commit.manifest["levels"]))

    @classmethod
    def _from_cells(cls, cells: DataFrame, levels: Levels) -> Self:
        return cls(
            levels,
            gather_bands(
                build_level_table(cells, _add_band_key(levels)),
                _get_means_table(levels).key,
            ),
        )


def _add_band_key(levels: Levels) -> Levels:
    return [(*level, "band") for level in levels]


def _aggregate_banded_cells(df: DataFrame, levels: Levels) -> DataFrame:
    banded = df.dropna(subset="sales").withColumn("band", band_of(col("sales")))
    return aggregate_cells(
        banded, _add_band_key(levels), {"sales": in_band_units(col("sales"))}
    )


def _get_means_table(levels: Levels) -> RangedTable:
    return RangedTable("means", key=["level", *get_level_keys(levels)])
