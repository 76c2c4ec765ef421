"""Validation and scoring of forecast submissions, given as rows of ``submission_path``, ``id`` and ``sales``."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.metrics import log_error, root_mean_square
from shelfcast.functions.values import is_finite
from shelfcast.operators.joins import lookup, union_all
from shelfcast.sources.scratch import materialize

SUBMISSION_PATH_COLUMN = "submission_path"

_NUM_BUCKETS = 16_384


@dataclass(frozen=True)
class SubmissionValidator:
    """Validates submission files against a template of expected ids. ``tallies`` holds counts per file and id."""

    tallies: DataFrame
    template: DataFrame

    @classmethod
    def of(cls, submissions: DataFrame, template: DataFrame) -> Self:
        has_finite_sales = is_finite("sales")
        id_counts = submissions.groupBy(SUBMISSION_PATH_COLUMN, "id").agg(
            count("*").alias("rows"),
            count_if(~has_finite_sales).alias("bad"),
            count_if(has_finite_sales & (col("sales") < 0)).alias("negative"),
        )
        return cls(
            id_counts.join(template.selectExpr("id", "true AS known"), "id", "left"),
            template,
        )

    def stored(self) -> Self:
        """Return a copy with ``tallies`` materialized, for callers that need more than ``verdicts``."""
        return type(self)(materialize(self.tallies), self.template)

    def verdicts(self) -> DataFrame:
        """Return error counts and an ``accepted`` flag per file. Negative values are allowed: scoring clips them."""
        file_counts = self.tallies.groupBy(SUBMISSION_PATH_COLUMN).agg(
            F.sum("rows").alias("row_count"),
            count("known").alias("known_ids"),
            expr("count_if(known IS NULL) AS unknown_ids"),
            expr("count_if(rows > 1) AS repeated_ids"),
            F.sum("bad").alias("bad_values"),
            F.sum("negative").alias("negative_values"),
        )
        return lookup(
            file_counts, self.template.selectExpr("count(*) AS expected_rows"), ()
        ).selectExpr(
            SUBMISSION_PATH_COLUMN,
            "row_count",
            "expected_rows",
            "expected_rows - known_ids AS missing_ids",
            "unknown_ids",
            "repeated_ids",
            "bad_values",
            "negative_values",
            "known_ids = expected_rows AND unknown_ids + repeated_ids + bad_values = 0 AS accepted",
        )

    def offending_ids(self, validation_results: DataFrame) -> DataFrame:
        """Return the validation failures, one row per file, id and ``reason``."""
        reasons = expr(
            "explode(array_compact(array(IF(known IS NULL, 'unknown_id', NULL), "
            "IF(rows > 1, 'repeated_id', NULL), IF(bad > 0, 'bad_value', NULL)))) AS reason"
        )
        invalid_ids = self.tallies.filter(
            "known IS NULL OR rows > 1 OR bad > 0"
        ).select(SUBMISSION_PATH_COLUMN, "id", reasons)
        missing_ids = self._missing_ids(
            validation_results.filter("missing_ids > 0").select(SUBMISSION_PATH_COLUMN)
        )
        return invalid_ids.unionByName(
            missing_ids.withColumn("reason", lit("missing_id"))
        )

    def _missing_ids(self, incomplete_files: DataFrame) -> DataFrame:
        """Find missing ids by comparing counts per hash bucket, then comparing ids only in mismatched buckets."""
        bucket = pmod(xxhash64("id"), lit(_NUM_BUCKETS)).alias("bucket")
        expected_ids = self.template.select("id", bucket)
        submitted_ids = self.tallies.filter("known").select(
            SUBMISSION_PATH_COLUMN, "id", bucket
        )
        incomplete_buckets = (
            incomplete_files.selectExpr(
                SUBMISSION_PATH_COLUMN,
                f"explode(sequence(0L, {_NUM_BUCKETS - 1}L)) AS bucket",
            )
            .join(expected_ids.groupBy("bucket").count(), "bucket")
            .join(
                submitted_ids.groupBy(SUBMISSION_PATH_COLUMN, "bucket").count(),
                [SUBMISSION_PATH_COLUMN, "bucket", "count"],
                "left_anti",
            )
        )
        candidates = expected_ids.join(incomplete_buckets, "bucket").select(
            SUBMISSION_PATH_COLUMN, "id"
        )
        return candidates.join(
            submitted_ids, [SUBMISSION_PATH_COLUMN, "id"], "left_anti"
        )


def score_submissions(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute each file's ``rmsle`` against ``actuals`` (one row per id), over rows where both values are finite."""
    return (
        lookup(submissions, _filter_finite_actuals(actuals), ["id"])
        .withColumn("error", _log_error_if_finite())
        .groupBy(SUBMISSION_PATH_COLUMN)
        .agg(
            count("error").alias("scored_rows"),
            expr("count(*) - count(error) AS skipped_rows"),
            root_mean_square("error").alias("rmsle"),
        )
    )


def validate_and_score(
    files: DataFrame, submissions: DataFrame, template: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Return ``forecast_rows``, ``accepted``, ``lb_rows`` and ``lb_rmsle`` for each of ``files``, even empty ones.

    Rejected files get no score. Applies the same rules as ``SubmissionValidator`` and ``score_submissions``, but
    reads and shuffles ``submissions`` only once for both, with a numeric surrogate key in place of each row's path.
    """
    file_keys = materialize(
        files.select(SUBMISSION_PATH_COLUMN)
        .distinct()
        .withColumn("file_no", monotonically_increasing_id())
    )
    reference_rows = union_all(
        [template.selectExpr("id", "true AS known"), _filter_finite_actuals(actuals)]
    )
    reference_by_id = materialize(
        reference_rows.groupBy("id").agg(
            count("known").alias("listed"), F.max("actual").alias("actual")
        )
    )
    joined = (
        submissions.join(broadcast(file_keys), SUBMISSION_PATH_COLUMN)
        .drop(SUBMISSION_PATH_COLUMN)
        .join(reference_by_id, "id", "left")
    )
    id_stats = (
        joined.withColumn("error", _log_error_if_finite())
        .groupBy("file_no", "id")
        .agg(
            count("*").alias("rows"),
            zeroifnull(F.max("listed")).alias("listed"),
            bool_and(is_finite("sales")).alias("finite"),
            count("error").alias("scored_rows"),
            expr("sum(error * error) AS squares"),
        )
    )
    file_stats = id_stats.groupBy("file_no").agg(
        expr("sum(rows * greatest(listed, 1)) AS row_count"),
        F.sum("listed").alias("known_ids"),
        expr("count_if(listed = 0 OR rows > 1 OR NOT finite) AS flawed_ids"),
        F.sum("scored_rows").alias("scored_rows"),
        expr("sqrt(try_divide(sum(squares), sum(scored_rows))) AS rmsle"),
    )
    results = files.join(
        file_keys.join(file_stats, "file_no"), SUBMISSION_PATH_COLUMN, "left"
    )
    is_accepted = expr(
        "zeroifnull(known_ids) = expected_rows AND zeroifnull(flawed_ids) = 0"
    )
    results = lookup(
        results, template.selectExpr("count(*) AS expected_rows"), ()
    ).withColumn("accepted", is_accepted)
    return results.selectExpr(
        SUBMISSION_PATH_COLUMN,
        "zeroifnull(row_count) AS forecast_rows",
        "accepted",
        "IF(accepted, zeroifnull(scored_rows), 0) AS lb_rows",
        "IF(accepted, rmsle, NULL) AS lb_rmsle",
    )


def _filter_finite_actuals(actuals: DataFrame) -> DataFrame:
    return actuals.filter(is_finite("sales")).selectExpr("id", "sales AS actual")


def _log_error_if_finite() -> Column:
    return when(is_finite("sales"), log_error("sales", "actual"))
