"""Tests that sketch-based estimates stay within their error bounds, including on inputs that force compression."""

import numpy as np
import pytest

from shelfcast.plans.exploration import approx_panel_profile, approx_sales_quantiles
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def many_series_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("many_series")
    spark.range(400_000).selectExpr(
        "id",
        "date_add(DATE '2016-11-20', int(id % 91)) AS date",
        "id DIV 7 AS store_nbr",
        "string(id % 3) AS family",
        "round(exp(randn(1) * 2) - 0.5, 2) AS sales",
        "0 AS onpromotion",
    ).coalesce(1).toPandas().to_parquet(
        input_dir / "daily_sales.parquet", row_group_size=50_000
    )
    return str(input_dir)


@pytest.fixture(params=["awkward_dir", "many_series_dir", "no_history_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_use_stored_summaries(
    spark, data_dir, folder
):
    exact_counts_sql = """
        SELECT coalesce(month, year, 'all'), count(*), min(date), max(date), count(DISTINCT store_nbr),
               count(DISTINCT (store_nbr, family)),
               count(DISTINCT (store_nbr, family)) FILTER (sales > 0 AND NOT isnan(sales))
        FROM (SELECT *, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS month FROM daily_sales)
        GROUP BY ROLLUP (year, month)
    """
    profile_df = approx_panel_profile(spark, data_dir, folder.path)
    assert all(folder.path in file for file in profile_df.inputFiles())
    for actual, expected in zip(
        sorted(profile_df.collect()),
        sorted(run_sql(exact_counts_sql, data_dir).fetchall()),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    sorted_sales_sql = "SELECT family, list(sales ORDER BY sales) FROM daily_sales WHERE NOT isnan(sales) GROUP BY family"
    sales_by_family = dict(run_sql(sorted_sales_sql, data_dir).fetchall())
    rows = approx_sales_quantiles(spark, data_dir).collect()
    assert sorted(row.family for row in rows) == sorted(sales_by_family)
    for row in rows:
        values = sales_by_family[row.family]
        assert row[1:4] == (len(values), values.count(0), values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )
