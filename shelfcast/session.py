"""SparkSession configuration and helpers."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and memory usage, not results.
DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales data compresses to a few bytes per row, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Keep one quantile sketch per family in memory instead of falling back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # List a batch of small uploaded files with a few tasks instead of one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Streaming queries keep state per id. Store it on disk instead of the heap, and checkpoint only per-batch changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each Arrow batch sent to Python is buffered off-heap several times, which adds up at the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Clean up checkpoints from tree model training once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Batch and streaming jobs repeat their query plans, so raise the codegen cache above its default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # There are no session-specific JARs. With isolation enabled, codegen makes a remote call for each class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_literal_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a DataFrame from literals or generators over them. Unlike ``createDataFrame``, starts no Python worker."""
    return spark.range(1, numPartitions=1).select(*columns)


def create_df_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of strings and numbers using ``create_literal_df``."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return create_literal_df(
        spark, inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Call ``job`` on each item in a thread pool, so that independent Spark jobs run concurrently.

    The threads inherit the caller's job group, tags and context. The first failure cancels pending calls
    and is raised once the running calls have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables with ``run_concurrently`` and return their results in order."""
    return run_concurrently(spark, operator.call, jobs)
