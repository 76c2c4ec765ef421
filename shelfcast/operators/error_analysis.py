"""Holdout error analysis: error breakdowns, model selection, blending and prediction intervals.

``scored_df`` arguments contain the actual ``sales`` and one or more forecast columns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    lit,
    row_number,
    struct,
    var_pop,
    when,
)

from shelfcast.functions.metrics import log_error, rmsle, root_mean_square
from shelfcast.functions.values import (
    clip_at_zero,
    from_log_scale,
    is_promoted,
    to_log_scale,
)
from shelfcast.operators.joins import lookup
from shelfcast.operators.ordered import exact_percentiles
from shelfcast.panel import SERIES_KEYS
from shelfcast.sources.scratch import materialize

# Log-scale differences between forecasts within this tolerance are treated as rounding error.
_FORECAST_TOLERANCE = 1e-9


def compute_error_breakdown(scored_df: DataFrame, forecast_col: str) -> DataFrame:
    """Compute RMSLE and bias overall and by family, store, date and promotion flag in a single aggregation."""
    dimensions = ["family", "store_nbr", "date", "promoted"]
    errors_df = scored_df.withColumns(
        {"promoted": is_promoted().cast("int"), "error": log_error(forecast_col)}
    )
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in dimensions
    )
    metrics_df = errors_df.groupingSets(
        [[], *([name] for name in dimensions)], *dimensions
    ).agg(
        expr(f"CASE {when_clauses} ELSE 'all' END AS dimension"),
        count("*").alias("scored_rows"),
        root_mean_square("error").alias("rmsle"),
        avg("error").alias("bias"),
    )
    member = coalesce(*(col(name).cast("string") for name in dimensions), lit("all"))
    return metrics_df.select(
        "dimension", member.alias("member"), "scored_rows", "rmsle", "bias"
    )


def rank_worst_series(
    scored_df: DataFrame, forecast_col: str, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` stores in each family with the largest sum of squared errors.

    Sums are rounded to six decimals for ranking so that floating-point summation order cannot break ties.
    """
    errors_df = (
        scored_df.withColumn("error", log_error(forecast_col))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("error").alias("scored_rows"),
            expr("sum(error * error) AS squared_error"),
        )
        .filter("scored_rows > 0")
    )
    rank_window = Window.partitionBy("family").orderBy(
        F.round("squared_error", 6).desc(), "store_nbr"
    )
    ranked_df = errors_df.withColumn(
        "error_rank", row_number().over(rank_window)
    ).filter(col("error_rank") <= top_n)
    return ranked_df.select(
        "family", "error_rank", "store_nbr", "scored_rows", "squared_error"
    )


def select_model_per_series(
    scored_df: DataFrame, default: str, challenger: str, margin: float = 1e-6
) -> DataFrame:
    """Score both models per series and set ``model`` to the challenger if it lowers RMSLE by more than ``margin``."""
    scores_df = scored_df.groupBy(*SERIES_KEYS).agg(
        *(rmsle(name).alias(f"{name}_rmsle") for name in (default, challenger))
    )
    improvement = col(f"{default}_rmsle") - col(f"{challenger}_rmsle")
    return scores_df.withColumn(
        "model", when(improvement > margin, challenger).otherwise(default)
    )


def fit_blend_weights(
    scored_df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Return the optimal ``weight`` of ``first_col`` in a log-scale blend, and the blend's RMSLE, per family.

    The blend's error is linear in the weight, so least squares has a closed-form solution, and the RMSLE
    follows from means and variances without a second pass. The weight is 1 where the models agree.
    """
    errors_df = scored_df.withColumns(
        {
            "error": log_error(second_col),
            "gap": to_log_scale(first_col) - to_log_scale(second_col),
        }
    )
    weight_sql = "greatest(0D, least(1D, -sum(error * gap) / sum(gap * gap)))"
    moments_df = errors_df.groupBy("family").agg(
        count("gap").alias("scored_rows"),
        expr(f"IF(max(abs(gap)) > {_FORECAST_TOLERANCE}, {weight_sql}, 1D) AS weight"),
        avg("error").alias("mean_error"),
        avg("gap").alias("mean_gap"),
        var_pop("error").alias("error_variance"),
        var_pop("gap").alias("gap_variance"),
        covar_pop("error", "gap").alias("covariance"),
    )
    bias_sql = "mean_error + weight * mean_gap"
    variance_sql = "greatest(0D, error_variance + 2 * weight * covariance + weight * weight * gap_variance)"
    rmsle_sql = f"sqrt(pow({bias_sql}, 2) + {variance_sql}) AS rmsle"
    return moments_df.filter("scored_rows > 0").selectExpr(
        "family", "scored_rows", "weight", rmsle_sql
    )


def blend_forecasts(
    forecasts_df: DataFrame, weights_df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Add each family's ``weight`` from ``fit_blend_weights`` (default 1) and the blended forecast as ``sales``."""
    weighted_df = lookup(
        forecasts_df, weights_df.select("family", "weight"), ["family"]
    ).fillna(1.0, "weight")
    log_blend = col("weight") * to_log_scale(first_col) + (
        1 - col("weight")
    ) * to_log_scale(second_col)
    return weighted_df.withColumn("sales", from_log_scale(log_blend))


def with_prediction_intervals(
    forecasts_df: DataFrame,
    scored_df: DataFrame,
    forecast_col: str,
    low_percent: int = 10,
    high_percent: int = 90,
) -> DataFrame:
    """Add ``lower_sales`` and ``upper_sales`` to ``forecasts_df``.

    The bounds scale 1 + forecast by percentiles of (1 + actual) / (1 + forecast) over the same family's
    rows in ``scored_df``. Families with no scored rows fall back to the global percentiles.
    """
    ratio = (1 + clip_at_zero("sales")) / (1 + col(forecast_col))
    ratios_df = materialize(scored_df.select("id", "family", ratio.alias("ratio")))
    # Emit each ratio twice: once for its family and once for the global group, keyed by a null family.
    exploded_df = ratios_df.withColumn("family", expr("explode(array(family, NULL))"))
    percents = {"lower": low_percent, "upper": high_percent}
    percentiles_df = exact_percentiles(exploded_df, ["family"], "ratio", percents)
    spreads_df = materialize(
        percentiles_df.select("family", struct(*percents).alias("spread"))
    )

    spread = coalesce(
        "spread", spreads_df.filter("family IS NULL").select("spread").scalar()
    )
    bounds = {
        f"{side}_sales": clip_at_zero((1 + col(forecast_col)) * spread[side] - 1)
        for side in percents
    }
    return (
        lookup(forecasts_df, spreads_df, ["family"]).withColumns(bounds).drop("spread")
    )
