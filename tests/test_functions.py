"""Tests for column expressions, with expected values computed by hand or by Python's standard library."""

import csv
import io
import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfcast.functions.csv_text import parse_strictly, split_fields
from shelfcast.functions.dates import (
    calendar_parts,
    utc_date,
    utc_hour_start,
    format_utc_timestamp,
)
from shelfcast.functions.lag_inputs import build_lag_features
from shelfcast.functions.metrics import correlation, rmsle
from shelfcast.functions.values import clip_at_zero, is_finite
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import create_df


def test_calendar_parts_use_iso_week_and_calendar_year(spark):
    expected = [
        (date(2013, 12, 30), 2013, 12, 30, 0, 1, 0),
        (date(2016, 1, 1), 2016, 1, 1, 4, 53, 0),
        (date(2016, 2, 29), 2016, 2, 29, 0, 9, 0),
        (date(2017, 1, 1), 2017, 1, 1, 6, 52, 1),
    ]
    dates_df = create_df(spark, "date date", [row[:1] for row in expected])
    assert_same_rows(dates_df.withColumns(calendar_parts()), expected)


def test_utc_functions_ignore_session_time_zone_and_dst(spark):
    timestamps = [
        datetime(2017, 9, 1, 0, 0, 0, 999_999, UTC),
        datetime(2017, 3, 12, 2, 30, tzinfo=UTC),
        datetime(2017, 11, 5, 4, 45, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    timestamps_df = create_df(
        spark, "at timestamp", [(ts,) for ts in [*timestamps, None]]
    )
    expected = [
        (
            f"{ts:%Y%m%dT%H%M%SZ}",
            ts.date(),
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]
    assert_same_rows(
        timestamps_df.select(
            format_utc_timestamp("at"), utc_date("at"), utc_hour_start("at")
        ),
        [*expected, (None,) * 3],
    )


def test_clip_at_zero_preserves_null_and_is_finite_never_returns_null(spark):
    values_df = create_df(
        spark,
        "v double",
        [(-2.0,), (3.0,), (None,), (math.nan,), (math.inf,), (-math.inf,)],
    )
    expected = [
        (0.0, True),
        (3.0, True),
        (None, False),
        (None, False),
        (math.inf, False),
        (0.0, False),
    ]
    assert_same_rows(values_df.select(clip_at_zero("v"), is_finite("v")), expected)


def test_rmsle_clips_both_inputs_at_zero_and_skips_incomplete_pairs(spark):
    pairs = [
        (-5.0, 0.0),
        (0.0, math.e - 1),
        (0.0, -3.0),
        (7.0, 7.0),
        (None, 9.0),
        (9.0, None),
    ]
    assert create_df(spark, "forecast double, sales double", pairs).agg(
        rmsle("forecast")
    ).first()[0] == pytest.approx(0.5)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 6), (2, 4), (3, 2), (None, 50)], -1.0),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (9, None)], None),
        ([(1, 2)], None),
        ([], None),
    ],
)
def test_correlation_requires_nonzero_variance_in_complete_pairs(
    spark, pairs, expected
):
    assert_same_rows(
        create_df(spark, "x double, y double", pairs).agg(correlation("x", "y")),
        [(expected,)],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, 0, 0, 0)),
        (range(1, 4), (3, 3, 3, 2)),
        (range(1, 8), (7, 1, 1, 4)),
        (range(1, 15), (14, 8, 1, 11)),
        ([None, 2, 3, 4, 5, 6, 7], (7, None, None, None)),
    ],
)
def test_lag_features_fall_back_for_short_history_but_propagate_nulls(
    spark, values, expected
):
    history_col = lit(list(values)).cast("array<double>")
    assert collect_rows(
        spark.range(1).select().withColumns(build_lag_features(history_col))
    ) == [expected]


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a", \\\t\u2028'), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines_df = create_df(
        spark, "line string", [(line,) for line in buffer.getvalue().split("\n")[:-1]]
    )
    assert collect_rows(lines_df.select(split_fields(col("line")))) == [
        (record,) for record in records
    ]


def test_split_fields_returns_null_for_malformed_quoting_and_handles_long_fields(spark):
    # Synthetic lines with deliberately malformed quoting.
    malformed_lines = ['a"b', '"a"b', '"a', '"a""', ' "a"', 'a,"b" ']
    lines_df = create_df(
        spark,
        "line string",
        [(line,) for line in [*malformed_lines, '"' + 'x""' * 100_000 + '",']],
    )
    assert collect_rows(lines_df.select(split_fields(col("line")))) == [
        *[(None,)] * len(malformed_lines),
        (['x"' * 100_000, ""],),
    ]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "int",
            {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
            [" 7", "7\r", "7.0", "2147483648", "+"],
        ),
        (
            "double",
            {"1e3": 1000.0, "-.5": -0.5, "5.": 5.0},
            ["1d", "0x1p3", "Infinity", "1e999", ".", "1e"],
        ),
        (
            "date",
            {"2016-02-29": date(2016, 2, 29)},
            ["2017-02-29", "2017-9-1", "2017", "0000-01-01", "2017-09-01T"],
        ),
    ],
)
def test_strict_parsing_returns_null_for_padded_or_invalid_values(
    spark, data_type, readable, unreadable
):
    expected = [*readable.items(), *((text, None) for text in unreadable)]
    texts_df = create_df(spark, "text string", [row[:1] for row in expected])
    assert_same_rows(
        texts_df.withColumn("value", parse_strictly(col("text"), data_type)), expected
    )
