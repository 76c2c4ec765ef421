"""Holdout evaluation and backtesting for mean models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from shelfcast.functions.metrics import rmsle
from shelfcast.functions.values import from_log_scale, is_promoted, to_log_scale
from shelfcast.operators.enrich import with_holiday_flag
from shelfcast.operators.group_totals import (
    MeanFallback,
    GroupTotals,
    Levels,
    aggregate_cells,
)
from shelfcast.operators.joins import lookup, union_all
from shelfcast.operators.mean_models import (
    HIERARCHY_LEVELS,
    MEAN_MODELS,
    get_distinct_levels,
    with_mean_forecasts,
)
from shelfcast.panel import HOLDOUT_START, SERIES_KEYS
from shelfcast.session import create_literal_df
from shelfcast.sources.prepared_history import split_by_date
from shelfcast.sources.scratch import materialize

# Indices of the two measures fitted by ``HoldoutAndRefit``.
_BEFORE_HOLDOUT, _ALL_ROWS = range(2)


def split_holdout(
    df: DataFrame, start: date = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split into rows before ``start`` and rows on or after it. Each side reads only its own month partitions."""
    return split_by_date(df, start)


def holdout_forecasts(
    history_df: DataFrame,
    models: Mapping[str, Levels] = MEAN_MODELS,
    start: date = HOLDOUT_START,
) -> DataFrame:
    """Return the holdout rows with non-null sales, with one forecast column per model fitted before ``start``."""
    train_df, holdout_df = split_holdout(history_df, start)
    return with_mean_forecasts(train_df, holdout_df.dropna(subset="sales"), models)


@dataclass(frozen=True)
class HoldoutAndRefit:
    """Mean models fitted twice in one scan: on pre-holdout rows for evaluation, and on all rows for forecasting."""

    models: Mapping[str, Levels]
    totals: GroupTotals
    holdout: DataFrame

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        models: Mapping[str, Levels],
        start: date = HOLDOUT_START,
    ) -> Self:
        measures = {
            "earlier": when(col("date") < start, col("sales")),
            "sales": col("sales"),
        }
        totals = GroupTotals.fit(
            history_df, get_distinct_levels(models), measures, keep=True
        )
        _, holdout_df = split_holdout(history_df, start)
        return cls(models, totals, holdout_df.dropna(subset="sales"))

    def holdout_forecasts(self) -> DataFrame:
        """Return the holdout rows with non-null sales, with one forecast column per model from the pre-holdout fit."""
        return self._forecast(self.holdout, measure=_BEFORE_HOLDOUT)

    def forecasts(self, requests_df: DataFrame) -> DataFrame:
        """Add one forecast column per model to ``requests_df``, using the fit on all rows."""
        return self._forecast(requests_df, measure=_ALL_ROWS)

    def _forecast(self, df: DataFrame, measure: int) -> DataFrame:
        forecast_cols = {
            name: MeanFallback(levels, measure).forecast()
            for name, levels in self.models.items()
        }
        return self.totals.apply(df, forecast_cols)


def score_by_id(forecast_df: DataFrame, actuals_df: DataFrame) -> float:
    """Compute the RMSLE between two DataFrames of ``id`` and ``sales``, which must match one-to-one with no nulls."""
    pairs_df = (
        union_all(
            [
                forecast_df.selectExpr("id", "sales AS forecast"),
                actuals_df.select("id", "sales"),
            ]
        )
        .groupBy("id")
        .agg(
            count("*").alias("rows"),
            F.max("forecast").alias("forecast"),
            F.max("sales").alias("sales"),
        )
    )
    invalid_count_expr = expr(
        "count_if(rows != 2 OR forecast IS NULL OR sales IS NULL)"
    )
    score, invalid_count = pairs_df.agg(rmsle("forecast"), invalid_count_expr).first()
    if invalid_count or score is None:
        raise ValueError(
            f"each id needs exactly one forecast and one actual; {invalid_count or 'all'} ids fall short"
        )
    return score


def score_models(
    forecasts_df: DataFrame, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``scored_rows`` and ``rmsle`` per ``model`` and group, given one forecast column per model."""
    return _unpivot_scores(_aggregate_scores_wide(forecasts_df, models, by), models, by)


def compare_models(
    history_df: DataFrame,
    models: Mapping[str, Levels] = MEAN_MODELS,
    start: date = HOLDOUT_START,
) -> DataFrame:
    """Return each model's holdout RMSLE, with row counts that reconcile to ``history_df``.

    Holdout rows are also counted independently of the forecasts, and the query fails if the counts differ.
    Otherwise, a row dropped or duplicated by a join would silently distort the score.
    """
    in_holdout = col("date") >= start
    levels = get_distinct_levels(models)
    count_conditions = {
        "history_rows": ~in_holdout,
        "holdout_rows": in_holdout & isnotnull("sales"),
        "skipped_rows": in_holdout & isnull("sales"),
    }
    measures = {
        "sales": when(~in_holdout, col("sales")),
        **{name: when(condition, 1) for name, condition in count_conditions.items()},
    }
    cells_df = materialize(
        aggregate_cells(history_df, levels, measures).drop(
            *(f"{name}_total" for name in count_conditions)
        )
    )
    counts_df = cells_df.agg(
        struct(
            *(
                zeroifnull(F.sum(f"{name}_count")).alias(name)
                for name in count_conditions
            )
        ).alias("counts")
    )
    forecast_cols = {
        name: MeanFallback(levels).forecast() for name, levels in models.items()
    }
    holdout_df = split_holdout(history_df, start)[1].dropna(subset="sales")
    scores_df = score_models(
        GroupTotals.from_cells(cells_df, levels).apply(holdout_df, forecast_cols),
        list(models),
    )
    mismatch_error_sql = (
        "raise_error('holdout rows and forecasts are not paired one to one')"
    )
    return lookup(scores_df, counts_df, ()).selectExpr(
        "model",
        "counts.history_rows",
        f"IF(scored_rows = counts.holdout_rows, scored_rows, {mismatch_error_sql}) AS scored_rows",
        "counts.skipped_rows",
        "rmsle",
    )


def backtest(
    history_df: DataFrame,
    models: Mapping[str, Levels] = MEAN_MODELS,
    last_start: date = HOLDOUT_START,
    n_folds: int = 6,
    fold_days: int = 15,
) -> DataFrame:
    """Run an expanding-window backtest over consecutive holdouts and return scores per ``fold_start`` and model.

    Each fold is a separate measure in the same aggregation, so all folds share one fit and one set of joins.
    """
    fold_starts = [last_start - timedelta(fold * fold_days) for fold in range(n_folds)]
    last_day = last_start + timedelta(fold_days - 1)
    measures = {
        f"fold{n}": when(col("date") < start, col("sales"))
        for n, start in enumerate(fold_starts)
    }
    backtest_df, _ = split_holdout(
        split_holdout(history_df, fold_starts[-1])[1], last_day + timedelta(1)
    )
    fold = floor(datediff(lit(last_day), "date") / fold_days).cast("int")
    holdout_df = backtest_df.dropna(subset="sales").withColumn("fold", fold)
    forecast_cols = {
        name: MeanFallback(levels, measure="fold").forecast()
        for name, levels in models.items()
    }
    train_df, _ = split_holdout(history_df, last_start)
    scored_df = GroupTotals.fit(train_df, get_distinct_levels(models), measures).apply(
        holdout_df, forecast_cols
    )
    scores_df = _aggregate_scores_wide(scored_df, list(models), ["fold"])

    all_folds_df = create_literal_df(
        history_df.sparkSession,
        posexplode(lit(fold_starts)).alias("fold", "fold_start"),
    )
    fold_scores_df = all_folds_df.join(scores_df, "fold", "left").fillna(
        0, "scored_rows"
    )
    return _unpivot_scores(fold_scores_df, list(models), ["fold_start"])


def ablate_hierarchy(
    history_df: DataFrame, events_df: DataFrame, start: date = HOLDOUT_START
) -> DataFrame:
    """Return holdout scores for the hierarchical mean model and four variants that each change one component."""
    finest, *coarser = HIERARCHY_LEVELS
    variants = {
        "full": HIERARCHY_LEVELS,
        "no_promotion": coarser,
        "promotion_flag": [(*SERIES_KEYS, "dayofweek", "promoted"), *coarser],
        # "promoted" derives from the promotion count and adds no groups. Including it gives this level the cells' grain.
        "with_holiday": [(*finest, "promoted", "is_holiday"), *coarser],
    }
    measures = {"sales": col("sales"), "log": to_log_scale("sales")}
    forecast_cols = {
        name: MeanFallback(levels).forecast() for name, levels in variants.items()
    }
    forecast_cols["log_means"] = from_log_scale(
        MeanFallback(HIERARCHY_LEVELS, list(measures).index("log")).mean()
    )

    train_df, holdout_df = split_holdout(
        with_holiday_flag(history_df, events_df).withColumn("promoted", is_promoted()),
        start,
    )
    totals = GroupTotals.fit(
        train_df, get_distinct_levels(variants), measures, keep=True
    )
    scores_df = score_models(
        totals.apply(holdout_df.dropna(subset="sales"), forecast_cols),
        list(forecast_cols),
    )
    return scores_df.withColumnRenamed("model", "variant")


def _aggregate_scores_wide(
    forecasts_df: DataFrame, models: Sequence[str], by: Sequence[str]
) -> DataFrame:
    score_cols = (rmsle(model).alias(model) for model in models)
    return forecasts_df.groupBy(*by).agg(count("*").alias("scored_rows"), *score_cols)


def _unpivot_scores(
    scores_df: DataFrame, models: Sequence[str], by: Sequence[str]
) -> DataFrame:
    unpivoted_df = scores_df.unpivot(
        [*by, "scored_rows"], list(models), "model", "rmsle"
    )
    return unpivoted_df.select(*by, "model", "scored_rows", "rmsle")
