"""Brute-force reference implementations used to verify the library's optimized computations."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import groupby
from statistics import fmean

from pyspark.sql import Row


def rmsle(pairs: Iterable[tuple[float, float]]) -> float:
    return math.sqrt(
        fmean((math.log1p(max(a, 0)) - math.log1p(max(b, 0))) ** 2 for a, b in pairs)
    )


def reference_recursive_forecast(
    history: Iterable[Row],
    requests: Iterable[Row],
    predict: Callable[[Row, tuple], float],
) -> list[tuple]:
    """Return each request's id, four lag features and forecast, appending each forecast to its series' history."""
    sales_by_series = defaultdict(list)
    for row in sorted(history, key=lambda row: (row.date, row.id)):
        sales_by_series[row.store_nbr, row.family].append(row.sales)

    results = []
    sorted_requests = sorted(
        requests, key=lambda row: (row.store_nbr, row.family, row.date, row.id)
    )
    for (store, family, _), daily_requests in groupby(
        sorted_requests, lambda row: (row.store_nbr, row.family, row.date)
    ):
        sales = sales_by_series[store, family]
        available_lags = [
            max(offset for offset in (0, 1, 7, 14) if offset <= min(lag, len(sales)))
            for lag in (1, 7, 14)
        ]
        last_week = sales[-7:] or [0.0]
        features = (
            *(sales[-offset] if offset else 0.0 for offset in available_lags),
            None if None in last_week else fmean(last_week),
        )
        for request in daily_requests:
            sales.append(predict(request, features))
            results.append((request.id, *features, sales[-1]))
    return results


def reference_boosting_outputs(
    rows, settings, l1: float = 0.1, l2: float = 1.0
) -> list[float]:
    """Compute final predictions from the rows' ``label``, ``leaves`` and ``sampled``, and assert tree size limits."""
    predictions = [math.fsum(row.label for row in rows) / len(rows)] * len(rows)
    for tree in range(settings.trees):
        residuals = {row.leaves[tree]: [] for row in rows}
        for row, prediction in zip(rows, predictions):
            if row.sampled[tree]:
                residuals[row.leaves[tree]].append(row.label - prediction)
        assert (
            len(residuals) <= 2**settings.max_depth
            and min(map(len, residuals.values())) >= settings.min_leaf_rows
        )
        residual_sums = {
            leaf: math.fsum(leaf_residuals)
            for leaf, leaf_residuals in residuals.items()
        }
        thresholded_sums = {
            leaf: total - min(max(total, -l1), l1)
            for leaf, total in residual_sums.items()
        }
        leaf_values = {
            leaf: total / (len(residuals[leaf]) + l2)
            for leaf, total in thresholded_sums.items()
        }
        predictions = [
            prediction + settings.learning_rate * leaf_values[row.leaves[tree]]
            for row, prediction in zip(rows, predictions)
        ]
    return predictions
