"""Tests that histogram-based trees match MLlib when no sampling is used and are independent of partitioning."""

import math
import pickle
import random
import threading
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from shelfcast.operators import histogram_trees
from shelfcast.sources.location import Location
from tests.brute_force import rmsle
from tests.tables import create_df, settings

DISABLE_MLLIB_CONF = {histogram_trees.MLLIB_LIMIT_SETTING: "0"}
FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture
def as_if_large(spark):
    """Force every fit over the MLlib size limit, and fail if an MLlib estimator is used."""
    with (
        settings(spark, DISABLE_MLLIB_CONF),
        mock.patch.object(GBTRegressor, "fit", side_effect=AssertionError),
        mock.patch.object(DecisionTreeRegressor, "fit", side_effect=AssertionError),
    ):
        yield


def patch_min_task_rows():
    return mock.patch.object(histogram_trees, "_MIN_TASK_ROWS", 400)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    feature_values = [
        (rng.randrange(20), rng.choice([None, -1, 0, 7]), rng.randrange(300) / 8)
        for _ in range(1200)
    ]
    labelled_rows = [
        (n, a, b, c, a % 7 + (b or 3) * (c > 9) + rng.random())
        for n, (a, b, c) in enumerate(feature_values)
    ]
    invalid_rows = [(-1, 1, 0, 1.0, math.inf), (-2, 1, 0, math.nan, None)]
    return create_df(
        spark,
        "id bigint, a int, b int, c double, label double",
        labelled_rows + invalid_rows,
    )


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> Location:
    return Location(spark, tmp_path_factory.mktemp("large"))


@pytest.mark.parametrize("bin_type", [np.uint8, np.uint16])
def test_pickled_blocks_are_compressed_and_round_trip(bin_type):
    keys = np.arange(10_000)
    bins = np.array([keys // 400, keys % 400 // 2] * 12).astype(bin_type)
    block = histogram_trees._Block(bins, keys, keys / 7, keys % 5 > 0)
    serialized = pickle.dumps(block)
    assert len(serialized) < 20 * len(keys)
    assert (
        all(map(np.array_equal, pickle.loads(serialized), block))
        and pickle.loads(serialized).bins.dtype == bin_type
    )
