"""Tests that ordered operators match a plain Python reference, whether or not groups are split into slices."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, spark_partition_id

from shelfcast.operators.ordered import (
    GROUP_LIMIT_SETTING,
    exact_percentiles,
    get_last_n_rows,
    with_running_count,
    with_running_max,
    with_trailing_window,
)
from tests.comparison import assert_same_rows
from tests.tables import create_df, settings

GROUP_SIZES = {"large": 300, None: 40, "medium": 15, "small": 3, "single": 1}


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    rng, ids = random.Random(3), itertools.count()
    choices = [None, 0.0, 0.0, 0.0, *map(float, range(-3, 40))]
    return [
        [(key, next(ids), rng.choice(choices)) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    ]


@pytest.fixture
def rows(spark, groups, either_group_size):
    return create_df(
        spark, "key string, id bigint, value double", itertools.chain(*groups)
    ).repartition(5)


@pytest.mark.parametrize("reach", [1, 4, 25])
def test_trailing_window_spans_multiple_slices(rows, groups, reach):
    result_df = with_trailing_window(
        rows,
        ["key"],
        ["id"],
        reach,
        lambda window: {"back": lag("value", reach).over(window)},
    )
    expected = [
        (*row, group[n - reach][2] if n >= reach else None)
        for group in groups
        for n, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)


def test_running_count(rows, groups):
    expected = []
    for group in groups:
        counts = list(itertools.accumulate(int(value == 0) for _, _, value in group))
        expected += [
            (*row, count, counts[-1]) for row, count in zip(group, counts, strict=True)
        ]
    assert_same_rows(
        with_running_count(rows, ["key"], ["id"], "zeros", col("value") == 0), expected
    )


def test_running_max(rows, groups):
    def max_non_null(group_rows):
        return max(
            (value for _, _, value in group_rows if value is not None), default=None
        )

    expected = [
        (*row, max_non_null(group[:n]), max_non_null(group))
        for group in groups
        for n, row in enumerate(group, 1)
    ]
    assert_same_rows(with_running_max(rows, ["key"], ["id"], "peak", "value"), expected)


def test_exact_percentiles_use_nearest_rank(rows, groups):
    percentiles = {"low": 10, "middle": 50, "high": 99}
    expected = []
    for group in groups:
        if values := sorted(value for _, _, value in group if value is not None):
            expected.append(
                (
                    group[0][0],
                    *(
                        values[math.ceil(len(values) * p / 100) - 1]
                        for p in percentiles.values()
                    ),
                )
            )
    assert_same_rows(exact_percentiles(rows, ["key"], "value", percentiles), expected)


def test_get_last_n_rows(rows, groups):
    assert_same_rows(
        get_last_n_rows(rows, ["key"], ["id"], 4),
        [row for group in groups for row in group[-4:]],
    )


def test_skewed_group_is_split_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn("key", expr("IF(id % 10 = 0, id, -1)"))
    with settings(
        spark,
        {
            GROUP_LIMIT_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = with_trailing_window(
            skewed_df,
            ["key"],
            ["id"],
            1,
            lambda window: {"back": lag("id").over(window)},
        )
        partition_counts_df = result_df.groupBy(spark_partition_id()).count()
        assert partition_counts_df.agg(
            F.sum("count"), F.max("count") < 10_000
        ).first() == (30_000, True)
