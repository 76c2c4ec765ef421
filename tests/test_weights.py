"""Compare fitted weights with NumPy and pandas reference implementations on row-level data."""

import numpy as np
import pytest

from shelfcast.functions.lag_inputs import LAG_FEATURES
from shelfcast.operators.effects import fit_sales_factors
from shelfcast.plans import features_sql
from shelfcast.plans.weights import linear_lag_model, store_family_effects
from tests.comparison import assert_same_rows, run_sql
from tests.tables import august, create_df


@pytest.fixture(params=["sample_dir", "awkward_dir", "no_history_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_lag_weights_match_ridge_regression(spark, data_dir):
    features_pdf = (
        run_sql(
            f"FROM ({features_sql.LAG_FEATURES}) WHERE date >= '2016-01-01'", data_dir
        )
        .df()
        .dropna()
    )
    expected = []
    for family, group in features_pdf.groupby("family"):
        log_values = np.log1p(group[[*LAG_FEATURES, "sales"]].clip(lower=0).to_numpy())
        design = np.column_stack([np.ones(len(log_values)), log_values[:, :4]])
        target = log_values[:, 4]
        # Apply the L2 penalty as four pseudo-observations, each shrinking one weight toward 0.
        weights = np.linalg.lstsq(
            np.vstack([design, np.eye(5)[1:]]), np.append(target, np.zeros(4))
        )[0]
        expected.append(
            (
                family,
                len(log_values),
                *weights,
                np.sqrt(np.mean((design @ weights - target) ** 2)),
            )
        )
    assert_same_rows(linear_lag_model(spark, data_dir), expected)


def test_factors_match_ten_row_level_backfitting_iterations(spark, data_dir):
    pdf = run_sql(
        "SELECT *, isodow(date) - 1 AS dayofweek FROM daily_sales WHERE NOT isnan(sales)",
        data_dir,
    ).df()
    target = np.log1p(pdf["sales"].clip(lower=0))
    effects = dict.fromkeys(["family", "store_nbr", "dayofweek"], 0.0)
    for dim in list(effects) * 10:
        other_effects = sum(
            effect for other_dim, effect in effects.items() if other_dim != dim
        )
        effects[dim] = (
            (target - target.mean() - other_effects).groupby(pdf[dim]).transform("mean")
        )

    expected = [("overall", "all", len(pdf), np.exp(target.mean()))] if len(pdf) else []
    for dim, effect in effects.items():
        expected += [
            (dim, str(key), len(group), np.exp(group.iloc[0]))
            for key, group in effect.groupby(pdf[dim])
        ]
    assert_same_rows(store_family_effects(spark, data_dir), expected)


def test_factors_recover_level_of_unseen_store_family_pair(spark):
    levels = {
        (store, family): store * base
        for store in (1, 2, 3)
        for family, base in {"A": 2, "B": 5, "C": 7}.items()
    }
    held_out = levels.pop((3, "C"))
    history = [
        (row_id, august(7), *key, level - 1.0, 0)
        for row_id, (key, level) in enumerate(levels.items())
    ]
    factors = {
        row.member: row.factor
        for row in fit_sales_factors(
            create_df(spark, "daily_sales", history), 5
        ).collect()
    }
    assert factors["all"] * factors["3"] * factors["C"] * factors["0"] == pytest.approx(
        held_out, rel=1e-4
    )
