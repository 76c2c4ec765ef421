"""Join and union helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per join key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts the lookup table if it is small, and shuffles otherwise.
    The null-safe condition matters for the query plan even if keys are never null. Spark infers no
    filters from it, so lookups built on the same aggregate can still reuse its shuffle. The join also
    gets its own shuffles, which adaptive query execution (AQE) needs in order to split a skewed key.

    If ``keys`` is empty, ``lookup_df`` must have at most one row and is attached as a scalar subquery.
    """
    if not keys:
        return df.withColumns(
            {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
