"""Views of the run log. ``cv_rmsle`` is a run's holdout score, ``lb_rmsle`` its later score on the horizon."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, regr_count

from shelfcast.functions.dates import format_utc_timestamp
from shelfcast.functions.metrics import correlation
from shelfcast.operators.joins import lookup


def filter_comparable_runs(runs: DataFrame) -> DataFrame:
    """Return the name and scores of runs that have both scores, for plotting one against the other."""
    return runs.dropna(subset=["cv_rmsle", "lb_rmsle"]).select(
        "run_name", "cv_rmsle", "lb_rmsle"
    )


def compute_score_agreement(runs: DataFrame) -> DataFrame:
    """Summarize each model's agreement between the two scores and its best holdout run (the earliest if tied)."""
    best_run_expr = (
        "min(struct(cv_rmsle, timestamp, run_name)) FILTER (WHERE cv_rmsle IS NOT NULL)"
    )
    return runs.groupBy("model").agg(
        count("*").alias("runs"),
        regr_count("cv_rmsle", "lb_rmsle").alias("paired_runs"),
        expr("avg(lb_rmsle - cv_rmsle) AS mean_gap"),
        correlation("cv_rmsle", "lb_rmsle").alias("correlation"),
        expr(f"({best_run_expr}).run_name AS best_run"),
        F.min("cv_rmsle").alias("best_cv_rmsle"),
    )


def merge_scores(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Upsert ``lb_rmsle`` from the ``rmsle`` in ``scores``, which has one row per ``submission_path``.

    A scored file with no matching run is inserted as a new record. ``change`` holds each record's change type.
    """
    merged = runs.withColumn("logged", lit(True)).join(
        scores.select("submission_path", "rmsle"), "submission_path", "full"
    )
    change_type = expr(
        "CASE WHEN logged IS NULL THEN 'inserted' WHEN rmsle IS NULL THEN 'kept' ELSE 'scored' END"
    )
    updated = merged.withColumns(
        {"lb_rmsle": coalesce("rmsle", "lb_rmsle"), "change": change_type}
    )
    return updated.select(*dict.fromkeys([*runs.columns, "change"]))


def with_updated_scores(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Inner join ``runs`` to ``files`` on ``submission_path``, updating ``accepted``, ``lb_rows`` and ``lb_rmsle``.

    A run keeps its previous ``lb_rmsle`` unless at least one row of its file has been scored.
    """
    file_results = files.selectExpr(
        "submission_path",
        "accepted",
        "zeroifnull(lb_rows) AS lb_rows",
        "lb_rmsle AS _score",
    )
    scored = lookup(
        runs.drop("accepted", "lb_rows"), file_results, ["submission_path"], "inner"
    )
    return scored.withColumn(
        "lb_rmsle", expr("IF(lb_rows > 0, _score, lb_rmsle)")
    ).drop("_score")


def with_run_stamp(runs: DataFrame) -> DataFrame:
    """Replace ``timestamp`` with ``run_stamp``, formatted as in forecast file names."""
    return runs.select(format_utc_timestamp("timestamp").alias("run_stamp"), "*").drop(
        "timestamp"
    )
