"""Sales sums and counts at multiple grouping levels, used by all mean models and encodings.

The history is scanned once and aggregated into *cells*, grouped by the union of all levels' keys. Each level is
rolled up from the cells' sums and counts, which weights rows equally and avoids averaging averages.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, grouping_id, lit

from shelfcast.functions.dates import day_of_week
from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.joins import lookup
from shelfcast.sources.scratch import materialize

# The grouping keys of one aggregation level. An empty tuple is the global aggregate.
Level = tuple[str, ...]
Levels = Sequence[Level]

_AGGREGATE_SUFFIXES = ("total", "count")
_STATISTIC_TEMPLATES = {"mean": "{0}_total / {0}_count", "support": "{0}_count"}
_DAYS_OF_WEEK = range(7)


def get_level_keys(levels: Iterable[Level]) -> Level:
    """Return the distinct grouping keys across ``levels``, in order of first appearance."""
    return tuple(dict.fromkeys(key for level in levels for key in level))


def aggregate_cells(
    df: DataFrame, levels: Levels, measures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute ``<measure>_total`` and ``<measure>_count`` per cell, ignoring nulls. The default measure is sales."""
    aggregates = []
    for name, value in (measures or {"sales": col("sales")}).items():
        aggregates += [
            F.sum(value).alias(f"{name}_total"),
            count(value).alias(f"{name}_count"),
        ]
    return (
        _with_weekday_if_needed(df, levels)
        .groupBy(*get_level_keys(levels))
        .agg(*aggregates)
    )


def build_level_table(cells_df: DataFrame, levels: Levels) -> DataFrame:
    """Roll up all levels into a single table for storage, with a 1-based ``level``, the keys, counts and totals.

    Keys that a level doesn't use are null. Groups with a null in one of the level's own keys are dropped.
    """
    if len({frozenset(level) for level in levels}) < len(levels):
        raise ValueError(f"a level is listed twice in {levels}")
    keys = get_level_keys(levels)
    agg_cols = [
        name
        for name in cells_df.columns
        if name.endswith(tuple(f"_{suffix}" for suffix in _AGGREGATE_SUFFIXES))
        and name not in keys
    ]
    # grouping_id() has one bit per key, set when the key is rolled up. The first key is the most significant bit.
    grouping_ids = [
        sum(2**bit for bit, key in enumerate(reversed(keys)) if key not in level)
        for level in levels
    ]
    levels_df = cells_df.groupingSets([list(level) for level in levels], *keys).agg(
        array_position(lit(grouping_ids), grouping_id()).cast("int").alias("level"),
        *(F.sum(name).alias(name) for name in agg_cols),
    )
    when_clauses = " ".join(
        f"WHEN {level_id} THEN {_keys_not_null_sql(level)}"
        for level_id, level in enumerate(levels, 1)
    )
    return levels_df.filter(f"CASE level {when_clauses} END").select(
        "level", *keys, *agg_cols
    )


@dataclass(frozen=True)
class MeanFallback:
    """Builds column expressions for ``GroupTotals.apply`` that use the first level with a non-null mean.

    ``measure`` is the index of a fitted measure, or the name of a column that holds the index for each row.
    """

    levels: Levels
    measure: int | str = 0

    def mean(self) -> Column:
        """Return the mean of the first matching level, or null if no level matches."""
        return _coalesce_exprs(self._per_level("mean"))

    def forecast(self) -> Column:
        """Return the mean clipped at zero. A negative mean yields 0 rather than falling back to the next level."""
        return clip_at_zero(self.mean())

    def support(self) -> Column:
        """Return the number of observations in the mean, or 0 if no level matches."""
        return _coalesce_exprs([*self._per_level("support"), "0"])

    def level(self) -> Column:
        """Return the 1-based index of the first matching level."""
        return _coalesce_exprs(
            f"IF({mean} IS NULL, NULL, {n})"
            for n, mean in enumerate(self._per_level("mean"), 1)
        )

    def _per_level(self, statistic: str) -> list[str]:
        return [
            f"get({_statistic_column_name(statistic, level)}, {self.measure})"
            for level in self.levels
        ]


@dataclass(frozen=True)
class GroupTotals:
    """One table of sums and counts per level. Tables are never collected to the driver or assumed to be small.

    ``by_weekday`` maps a level to the finer level that adds ``dayofweek`` to its keys. The finer level is pivoted
    into per-weekday columns of the coarser level's table, so one join serves both.
    """

    tables: Mapping[Level, DataFrame]
    measures: Sequence[str] = ("sales",)
    by_weekday: Mapping[Level, Level] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        levels: Levels,
        measures: Mapping[str, Column] | None = None,
        keep: bool = False,
    ) -> Self:
        """Aggregate ``df`` at every level. Spark reuses shared shuffles within a query.

        ``keep`` materializes the cells, which helps if several queries use them or many levels roll up from them.
        """
        cells_df = aggregate_cells(df, levels, measures)
        return cls.from_cells(
            materialize(cells_df) if keep else cells_df,
            levels,
            tuple(measures or ["sales"]),
        )

    @classmethod
    def from_cells(
        cls, cells_df: DataFrame, levels: Levels, measures: Sequence[str] = ("sales",)
    ) -> Self:
        """Roll up each level from the nearest finer-grained level."""
        levels, agg_cols = [tuple(level) for level in levels], [
            f"{m}_{suffix}" for m in measures for suffix in _AGGREGATE_SUFFIXES
        ]
        weekday_levels = {
            tuple(key for key in level if key != "dayofweek"): level
            for level in levels
            if "dayofweek" in level
        }
        by_weekday = {
            coarser: level
            for coarser, level in weekday_levels.items()
            if coarser and coarser in levels
        }
        sums = [F.sum(name).alias(name) for name in agg_cols]
        weekday_sums = [
            F.expr(f"sum(IF(dayofweek = {d}, {n}, NULL)) AS day{d}_{n}")
            for d in _DAYS_OF_WEEK
            for n in agg_cols
        ]

        rollups = {frozenset(get_level_keys(levels)): cells_df}
        tables = {}
        for level in sorted(
            set(levels) - set(by_weekday.values()), key=lambda keys: (-len(keys), keys)
        ):
            if level in by_weekday or frozenset(level) not in rollups:
                source_keys = min(
                    (
                        finer
                        for finer in rollups
                        if finer.issuperset(by_weekday.get(level, level))
                    ),
                    key=len,
                )
                rollups[frozenset(level)] = (
                    rollups[source_keys]
                    .groupBy(*level)
                    .agg(*sums, *weekday_sums * (level in by_weekday))
                )
            tables[level] = rollups[frozenset(level)]
        return cls(tables, measures, by_weekday)

    @classmethod
    def from_level_table(cls, levels_df: DataFrame, levels: Levels) -> Self:
        """Create an instance from the stored output of ``build_level_table``."""
        return cls(
            {
                tuple(level): levels_df.filter(f"level = {level_id}")
                for level_id, level in enumerate(levels, 1)
            }
        )

    def apply(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Join ``df`` to every level's table and add ``columns``, which are built with ``MeanFallback``."""
        passthrough_cols = [name for name in df.columns if name not in columns]
        joined_df = _with_weekday_if_needed(
            df, [*self.tables, *self.by_weekday.values()]
        )
        for level, level_df in self.tables.items():
            stat_exprs = {
                _statistic_column_name(statistic, level): self._statistic(
                    statistic, level
                )
                for statistic in _STATISTIC_TEMPLATES
            }
            weekday_exprs = self._weeks(level) if level in self.by_weekday else {}
            stats_df = level_df.selectExpr(
                *level,
                *(
                    f"{expr} AS {name}"
                    for name, expr in (stat_exprs | weekday_exprs).items()
                ),
            )
            joined_df = lookup(joined_df, stats_df, level).withColumns(
                {name: get(name, "dayofweek") for name in weekday_exprs}
            )
        return joined_df.select(
            *passthrough_cols, *(column.alias(name) for name, column in columns.items())
        )

    def _statistic(self, statistic: str, level: Level, prefix: str = "") -> str:
        """Build a SQL expression for an array of means or counts, with one element per measure.

        Empty groups and groups with null keys are set to null rather than filtered out. A filter would be pushed
        down to the scan, which would prevent the level from sharing that scan with the other levels.
        """
        template = _STATISTIC_TEMPLATES[statistic]
        names = [prefix + measure for measure in self.measures]
        elements = (
            f"IF({name}_count > 0 AND {_keys_not_null_sql(level)}, {template.format(name)}, NULL)"
            for name in names
        )
        return f"array({', '.join(elements)})"

    def _weeks(self, level: Level) -> dict[str, str]:
        """Build a SQL array indexed by weekday for each statistic of the level pivoted into ``level``."""
        weekday_exprs = {
            name: [self._statistic(name, level, f"day{day}_") for day in _DAYS_OF_WEEK]
            for name in _STATISTIC_TEMPLATES
        }
        return {
            _statistic_column_name(
                name, self.by_weekday[level]
            ): f"array({', '.join(exprs)})"
            for name, exprs in weekday_exprs.items()
        }


def _with_weekday_if_needed(df: DataFrame, levels: Iterable[Level]) -> DataFrame:
    needs_weekday = (
        "dayofweek" in get_level_keys(levels) and "dayofweek" not in df.columns
    )
    return df.withColumn("dayofweek", day_of_week()) if needs_weekday else df


def _coalesce_exprs(exprs: Iterable[str]) -> Column:
    return F.expr(f"coalesce({', '.join(exprs)})")


def _keys_not_null_sql(level: Level) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in level) or "true"


def _statistic_column_name(statistic: str, level: Level) -> str:
    return "__".join(("", statistic, *level))
