"""A log-scale linear model over the four lag features, as a lightweight alternative to the tree model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import combinations_with_replacement
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, greatest, lit, sqrt

from shelfcast.functions.lag_inputs import LAG_FEATURES
from shelfcast.functions.values import to_log_scale
from shelfcast.operators.joins import lookup
from shelfcast.operators.lags import with_lag_features
from shelfcast.panel import TRAINING_START
from shelfcast.sources.commits import Commit, Storable
from shelfcast.sources.scratch import materialize

WEIGHT_COLUMNS = tuple(name.replace("sales_", "weight_") for name in LAG_FEATURES)

# Weights for lag 1, lag 7, lag 14 and the rolling mean, used when there are no fitted coefficients.
DEFAULT_WEIGHTS = (0.4, 0.3, 0.1, 0.2)

_COEFFICIENTS_COLUMN = "_coefficients"


@dataclass(frozen=True)
class LogLinearScorer(Storable):
    """ln(1 + forecast) = intercept + the weighted sum of ln(1 + lag feature).

    Families listed in ``by_family`` use their own coefficients; all others use ``weights``.
    """

    weights: Sequence[float] = DEFAULT_WEIGHTS
    by_family: DataFrame | None = None

    @classmethod
    def fit(
        cls, history: DataFrame, start: date = TRAINING_START, penalty: float = 1.0
    ) -> Self:
        """Fit a ridge regression per family on the rows from ``start`` onward that have all lag features.

        A single aggregation reduces each family to its means and cross products, regardless of its size. The
        intercept is not penalised, and a positive ``penalty`` makes the solution unique.
        """
        if penalty <= 0:
            raise ValueError("penalty must be positive")
        columns = [*LAG_FEATURES, "sales"]
        log_columns = [
            to_log_scale(name).alias(f"v{index}") for index, name in enumerate(columns)
        ]
        index_pairs = combinations_with_replacement(range(len(columns)), 2)
        moments = (
            with_lag_features(history)
            .filter(col("date") >= start)
            .dropna(subset=columns)
            .select("family", *log_columns)
            .groupBy("family")
            .agg(
                count("*").alias("training_rows"),
                *(expr(f"avg(v{i}) AS mean{i}") for i in range(len(columns))),
                *(
                    expr(
                        f"covar_pop(v{i}, v{j}) * count(*) AS {_matrix_entry_name(i, j)}"
                    )
                    for i, j in index_pairs
                ),
            )
        )
        return cls(by_family=_solve_ridge(moments, penalty))

    def stored(self) -> Self:
        """Return the scorer with its coefficients materialized, so it can be reused without being saved."""
        return (
            self
            if self.by_family is None
            else replace(self, by_family=materialize(self.by_family))
        )

    def with_coefficients(self, df: DataFrame) -> DataFrame:
        """Add the coefficients column required by ``log_forecast``."""
        defaults = lit([0.0, *map(float, self.weights)])
        if self.by_family is None:
            return df.withColumn(_COEFFICIENTS_COLUMN, defaults)
        fitted = self.by_family.select(
            "family", array("intercept", *WEIGHT_COLUMNS).alias(_COEFFICIENTS_COLUMN)
        )
        return lookup(df, fitted, ["family"]).withColumn(
            _COEFFICIENTS_COLUMN, coalesce(_COEFFICIENTS_COLUMN, defaults)
        )

    @staticmethod
    def log_forecast(features: Sequence[Column | str] = LAG_FEATURES) -> Column:
        """Return the log-scale prediction for the four lag ``features``. Requires ``with_coefficients``."""
        coefficients = col(_COEFFICIENTS_COLUMN)
        terms = (
            coefficients[index] * to_log_scale(feature)
            for index, feature in enumerate(features, 1)
        )
        return sum(terms, coefficients[0])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the log-scale ``prediction``."""
        return (
            self.with_coefficients(df)
            .withColumn("prediction", self.log_forecast())
            .drop(_COEFFICIENTS_COLUMN)
        )

    def write(self, commit: Commit) -> None:
        commit.manifest["default_weights"] = self.weights
        if self.by_family is not None:
            commit.write_table("coefficients", self.by_family)

    @classmethod
    def read(cls, commit: Commit) -> Self:
        by_family = (
            commit.read_table("coefficients")
            if commit.has_table("coefficients")
            else None
        )
        return cls(tuple(commit.manifest["default_weights"]), by_family)


# Uses the default weights for every family, so it needs no fitting.
FIXED_SCORER = LogLinearScorer()


def _solve_ridge(moments: DataFrame, penalty: float) -> DataFrame:
    """Solve each row's normal equations by Gaussian elimination, one projection per step.

    The matrix is symmetric positive definite, so only its upper triangle is needed and no pivot is zero.
    The last row and column hold the target; their diagonal entry ends up as the penalised sum of squared errors.
    """
    target_index = len(WEIGHT_COLUMNS)
    system = moments.withColumns(
        {
            _matrix_entry_name(i, i): col(_matrix_entry_name(i, i)) + penalty
            for i in range(target_index)
        }
    )
    for k in range(target_index):
        remaining_pairs = combinations_with_replacement(
            range(k + 1, target_index + 1), 2
        )
        system = system.withColumns(
            {
                _matrix_entry_name(i, j): expr(
                    f"{_matrix_entry_name(i, j)} - {_matrix_entry_name(k, i)} * {_matrix_entry_name(k, j)} / {_matrix_entry_name(k, k)}"
                )
                for i, j in remaining_pairs
            }
        )
    for k in reversed(range(target_index)):
        solved_terms = "".join(
            f" - {_matrix_entry_name(k, j)} * {WEIGHT_COLUMNS[j]}"
            for j in range(k + 1, target_index)
        )
        system = system.withColumn(
            WEIGHT_COLUMNS[k],
            expr(
                f"({_matrix_entry_name(k, target_index)}{solved_terms}) / {_matrix_entry_name(k, k)}"
            ),
        )

    weighted_feature_means = sum(
        col(weight) * col(f"mean{i}") for i, weight in enumerate(WEIGHT_COLUMNS)
    )
    sum_squared_errors = col(
        _matrix_entry_name(target_index, target_index)
    ) - penalty * sum(F.pow(w, 2) for w in WEIGHT_COLUMNS)
    return system.select(
        "family",
        "training_rows",
        (col(f"mean{target_index}") - weighted_feature_means).alias("intercept"),
        *WEIGHT_COLUMNS,
        sqrt(greatest(sum_squared_errors, lit(0.0)) / col("training_rows")).alias(
            "rmse"
        ),
    )


def _matrix_entry_name(row: int, column: int) -> str:
    return f"m{row}_{column}"
