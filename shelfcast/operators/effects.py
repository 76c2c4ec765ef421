"""Multiplicative family, store and weekday effects on sales, fitted by backfitting on the log scale.

The history is scanned once and aggregated to one row per series, with a count ``n<d>`` and a sum ``total<d>``
for each weekday d. All iterations run on that table, and effects are never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, broadcast, col, expr, lit

from shelfcast.functions.values import to_log_scale
from shelfcast.operators.group_totals import aggregate_cells
from shelfcast.operators.joins import lookup, union_all
from shelfcast.panel import SERIES_KEYS
from shelfcast.sources.scratch import materialize

_DAYS_OF_WEEK = range(7)
_MAX_BROADCAST_BYTES = 10 * 1024 * 1024


def fit_sales_factors(history: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Fit one ``factor`` per ``kind`` and ``member``, such that their product estimates 1 + sales.

    Each iteration updates the family, store and weekday effects in turn, each as the mean residual given the
    other effects. The result of each iteration is materialized to keep the query plan from growing.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    series = materialize(_aggregate_by_weekday(history))
    can_broadcast = _estimate_family_table_bytes(series) <= _MAX_BROADCAST_BYTES
    overall = series.selectExpr(
        "'all' AS overall", "sum(n) AS n", "try_divide(sum(total), sum(n)) AS effect"
    )
    overall_effect = overall.select("effect").scalar()

    # ``other`` holds the store effect when updating families, and the family effect when updating stores.
    # ``week`` is the array of weekday effects, each including the overall effect.
    effect_aggs = [
        expr(
            f"sum(total - n * other - ({_format_per_weekday('n{0} * week[{0}]', ' + ')})) / sum(n) AS effect"
        ),
        expr("sum(n) AS n"),
    ]
    # Pre-aggregate these per store, so the weekday update only needs to sum over the store table.
    weekday_aggs = [expr(f"sum(n{day}) AS n{day}") for day in _DAYS_OF_WEEK]
    weekday_aggs += [
        expr(f"sum(total{day} - n{day} * other) AS rest{day}") for day in _DAYS_OF_WEEK
    ]
    weekday_effects_sql = _format_per_weekday(
        "zeroifnull(try_divide(sum(rest{0} - n{0} * effect), sum(n{0})))"
    )

    weekday_effects = array_repeat(overall_effect, len(_DAYS_OF_WEEK))
    with_store_effects = series.withColumn("other", lit(0.0))
    for _ in range(n_iterations):
        families = (
            with_store_effects.withColumn("week", weekday_effects)
            .groupBy("family")
            .agg(*effect_aggs)
        )
        with_family_effects = _join_effects(
            series, broadcast(families) if can_broadcast else families, "family"
        )
        stores = materialize(
            with_family_effects.withColumn("week", weekday_effects)
            .groupBy("store_nbr")
            .agg(*effect_aggs, *weekday_aggs)
        )
        with_store_effects = _join_effects(series, stores, "store_nbr")
        weekday_effects = stores.selectExpr(f"array({weekday_effects_sql})").scalar()

    weekdays = (
        stores.selectExpr(
            f"array({_format_per_weekday('sum(n{0})')}) AS n",
            f"array({weekday_effects_sql}) AS effect",
        )
        .selectExpr("posexplode(arrays_zip(n, effect)) AS (dayofweek, day)")
        .select(
            "dayofweek", "day.n", (col("day.effect") - overall_effect).alias("effect")
        )
    )
    effects_by_kind = {
        "overall": overall,
        "family": families,
        "store_nbr": stores,
        "dayofweek": weekdays,
    }
    return union_all(
        effects.filter("n > 0").selectExpr(
            f"'{kind}' AS kind",
            f"string({kind}) AS member",
            "n AS sales_count",
            "exp(effect) AS factor",
        )
        for kind, effects in effects_by_kind.items()
    )


def _aggregate_by_weekday(history: DataFrame) -> DataFrame:
    weekday_totals = aggregate_cells(
        history.dropna(subset="sales"),
        [(*SERIES_KEYS, "dayofweek")],
        {"log": to_log_scale("sales")},
    )
    agg_exprs = ["sum(log_count) AS n", "sum(log_total) AS total"]
    for day in _DAYS_OF_WEEK:
        agg_exprs.append(f"sum(IF(dayofweek = {day}, log_count, 0)) AS n{day}")
        agg_exprs.append(f"sum(IF(dayofweek = {day}, log_total, 0)) AS total{day}")
    return weekday_totals.groupBy(*SERIES_KEYS).agg(*map(expr, agg_exprs))


def _estimate_family_table_bytes(series: DataFrame) -> int:
    """Estimate the size of the family effects table. Spark would only know it after an extra shuffle per iteration."""
    return (
        series.select("family")
        .distinct()
        .selectExpr("zeroifnull(sum(octet_length(family) + 32))")
        .first()[0]
    )


def _join_effects(series: DataFrame, effects: DataFrame, join_key: str) -> DataFrame:
    return lookup(series, effects.selectExpr(join_key, "effect AS other"), [join_key])


def _format_per_weekday(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(day) for day in _DAYS_OF_WEEK)
