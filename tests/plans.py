"""Helpers for inspecting executed Spark plans and their metrics."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def _get_indent_depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    lines, initial_plan_depth = [], None
    for line in execution.executedPlan().toString().splitlines():
        if (
            initial_plan_depth is not None
            and _get_indent_depth(line) >= initial_plan_depth
        ):
            continue
        initial_plan_depth = (
            _get_indent_depth(line) if "== Initial Plan ==" in line else None
        )
        lines.append(line)
    return "\n".join(lines)


def get_operators_after_scans(plan: str, path_part: str) -> list[list[str]]:
    """Return the downstream operator names for each file scan whose path contains ``path_part``."""
    operator_chains, ancestors = [], []
    for line in plan.splitlines():
        ancestors = [
            ancestor
            for ancestor in ancestors
            if _get_indent_depth(ancestor) < _get_indent_depth(line)
        ]
        if "FileScan" in line and path_part in line:
            operator_chains.append(
                [
                    re.search("[A-Z][A-Za-z]+", ancestor)[0]
                    for ancestor in reversed(ancestors)
                ]
            )
        ancestors.append(line)
    assert operator_chains, f"nothing scans {path_part} in\n{plan}"
    return operator_chains


def count_scanned_files(df: DataFrame) -> int:
    """Return the number of files a simple scan reads after partition pruning."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numFiles").value()
        for i in range(leaves.size())
    )


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    record_counts = []
    sc.addJobTag(job_tag)
    try:
        yield record_counts
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    tracked_stage_ids = (
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    )
    record_counts += (
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )
    assert any(record_counts), "no shuffle was recorded"
