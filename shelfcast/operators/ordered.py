"""Ordered per-group computations that stay parallel under data skew.

A window function sorts each group in a single task, which adaptive query execution can't split. Groups
above a row limit are therefore range-partitioned into consecutive slices. The window runs per slice, and
a small second pass propagates state across slice boundaries. Other groups use a regular window.
Both strategies return exactly the same rows; the limit only selects which one a group uses.

``order_by`` must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from shelfcast.functions.windows import full_partition_frame, cumulative_frame
from shelfcast.operators.joins import lookup
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.shelfcast.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Group sizes are estimated by sampling. A group at the limit yields about this many rows, for an error of about 15%.
_PROBE_ROWS = 50
_SLICE_COLUMN = "_slice"


def get_group_limit(spark: SparkSession) -> int:
    """Return the configured maximum number of rows of one group to process in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_last_n_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows of each group.

    Spark applies the limit in every task before the shuffle, so skewed groups need no slicing.
    """
    descending_window = Window.partitionBy(*keys).orderBy(
        *(desc(name) for name in order_by)
    )
    ranked = df.withColumn("_from_end", row_number().over(descending_window))
    return ranked.filter(col("_from_end") <= n).drop("_from_end")


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the new window columns from ``build_columns(window)``, which may look back at most ``lookback`` rows.

    Pass each group's ``count`` as ``sizes`` to skip the scan that estimates group sizes.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    unsliced, sliced = _slice_large_groups(df, keys, order_by, sizes)
    result = unsliced.withColumns(build_columns(group_window))
    if sliced is None:
        return result

    # Only the first rows of a slice (head) depend on other slices, and only on the last rows (tail) of earlier ones.
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    boundary_flags = {
        "_head": lag(_SLICE_COLUMN, lookback).over(slice_window).isNull(),
        "_tail": lead(_SLICE_COLUMN, lookback).over(slice_window).isNull(),
    }
    slice_results = materialize(
        sliced.withColumns({**build_columns(slice_window), **boundary_flags})
    )
    head_rows = (
        slice_results.filter("_head OR _tail")
        .withColumns(build_columns(group_window))
        .filter("_head")
    )
    return result.unionByName(
        slice_results.filter("NOT _head")
        .unionByName(head_rows)
        .drop(_SLICE_COLUMN, *boundary_flags)
    )


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    where: Column | None = None,
) -> DataFrame:
    """Add ``name``, the running count of rows that satisfy ``where``, and ``<name>_final``, the group total.

    Without a condition, these are the 1-based row number and the group size.
    """
    flagged = df.withColumn(
        name, lit(1) if where is None else when(where, 1).otherwise(0)
    )
    return _with_running_aggregate(
        flagged,
        keys,
        order_by,
        name,
        F.sum,
        lambda slice_count, carry: slice_count + zeroifnull(carry),
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    value_col: str,
) -> DataFrame:
    """Add ``name``, the running maximum of ``value_col``, and ``<name>_final``, the group maximum."""
    return _with_running_aggregate(
        df.withColumn(name, col(value_col)), keys, order_by, name, F.max, greatest
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    id_col: str = "id",
) -> DataFrame:
    """Return one row per group that has non-null values, with a column for each of ``percentiles``.

    Uses the nearest-rank method: among n non-null values in ascending order, percentile p is at the 1-based
    position ceil(n * p / 100). ``id_col`` breaks ties, so that a long run of equal values can be sliced too.
    """

    def percentile_expr(percentile: int) -> Column:
        return expr(
            f"max(IF(_position = (_position_final * {percentile} + 99) DIV 100, `{value_col}`, NULL))"
        )

    non_null = df.select(*keys, value_col, id_col).filter(col(value_col).isNotNull())
    ranked = with_running_count(non_null, keys, [value_col, id_col], "_position")
    return ranked.groupBy(*keys).agg(
        *(
            percentile_expr(percentile).alias(name)
            for name, percentile in percentiles.items()
        )
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace the column ``name`` with its running aggregate, which must be non-decreasing."""
    final_name = f"{name}_final"

    def running_aggregate(*partition_keys: str) -> Column:
        return aggregate(name).over(
            cumulative_frame(Window.partitionBy(*partition_keys).orderBy(*order_by))
        )

    group_window = Window.partitionBy(*keys)
    unsliced, sliced = _slice_large_groups(df, keys, order_by)
    result = unsliced.withColumns(
        {
            name: running_aggregate(*keys),
            final_name: aggregate(name).over(
                full_partition_frame(group_window.orderBy(*order_by))
            ),
        }
    )
    if sliced is None:
        return result

    slice_results = materialize(
        sliced.withColumn(name, running_aggregate(*keys, _SLICE_COLUMN))
    )
    preceding_slices = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates = materialize(
        slice_results.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.max(name).alias(name))
        .withColumns(
            {
                "_carry": aggregate(name).over(preceding_slices),
                final_name: aggregate(name).over(group_window),
            }
        )
        .drop(name)
    )
    combined = lookup(
        slice_results, prefix_aggregates, [*keys, _SLICE_COLUMN]
    ).withColumn(name, combine(col(name), col("_carry")))
    return result.unionByName(combined.drop(_SLICE_COLUMN, "_carry"))


def _slice_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into the rows of groups within the limit and the rows of large groups, if any, with a slice id.

    Spark recomputes range partition bounds in every job, so the sliced rows must be consumed by a single job.
    """
    spark = df.sparkSession
    limit = get_group_limit(spark)
    if sizes is None:
        sample_fraction = min(1.0, _PROBE_ROWS / limit)
        sizes = (
            df.select(*keys)
            .sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .agg((count("*") / sample_fraction).alias("count"))
        )
    large_groups = sizes.filter(col("count") > limit).select(*keys)
    if large_groups.isEmpty():
        return df, None

    # The semi join and the anti join must see the same groups, or rows would be dropped or duplicated.
    large_groups = materialize(large_groups)
    num_slices = get_shuffle_partitions(spark)
    sliced = (
        lookup(df, large_groups, keys, "left_semi")
        .repartitionByRange(num_slices, *keys, *order_by)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
        # A window over slices would otherwise hash-partition them, giving some tasks several and others none.
        .repartitionById(num_slices, _SLICE_COLUMN)
    )
    return lookup(df, large_groups, keys, "left_anti"), sliced
