"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 4 << 20

_JOB_FOLDER: ContextVar[Location | None] = ContextVar("job_folder", default=None)


def get_application_folder(spark: SparkSession) -> Location:
    """Return this application's folder under the shared scratch root. It is deleted when the application exits."""
    return _create_session_folder(spark, _get_shared_scratch_root(spark))


def new_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a unique path accessible to all executors, scoped to the application or enclosing ``materialize_job``."""
    return (
        _JOB_FOLDER.get() or get_application_folder(spark)
    ) / f"{purpose}-{uuid.uuid4().hex[:12]}"


def get_persistent_folder(spark: SparkSession, purpose: str) -> Location:
    """Return a shared folder for small, optional metadata that later applications can reuse."""
    return Location(spark, _get_shared_scratch_root(spark)) / f"shelfcast-{purpose}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, or a new scratch folder if it is None."""
    return (
        new_scratch_folder(spark, "output")
        if output_dir is None
        else Location(spark, output_dir)
    )


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch table so it is computed only once, and return a scan of that table.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also has accurate
    size statistics, which Spark uses to decide whether to broadcast it in a join.
    """
    return _materialize_as_parquet(
        frame, new_scratch_folder(frame.sparkSession, "table"), partition_by
    )


def materialize_evenly(frame: DataFrame, table: Location | None = None) -> DataFrame:
    """Materialize many narrow rows in small row groups to balance scan tasks, at the new path ``table`` if given.

    Spark splits files by size, but each row group goes to a single task, which holds all of it in memory. With
    Parquet's default of 128 MB, some tasks get several million rows while others get none.
    """
    table = table or new_scratch_folder(frame.sparkSession, "table")
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(table.path)
    return table.spark.read.schema(frame.schema).parquet(table.path)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job``, then delete the intermediate scratch tables it created."""
    result_folder = new_scratch_folder(spark, "table")
    job_folder = new_scratch_folder(spark, "job")
    token = _JOB_FOLDER.set(job_folder)
    try:
        return _materialize_as_parquet(job(), result_folder)
    finally:
        _JOB_FOLDER.reset(token)
        job_folder.file_system.delete(job_folder.hadoop_path, True)


def _materialize_as_parquet(
    frame: DataFrame, table: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    frame.write.partitionBy(*partition_by).parquet(table.path)
    return table.spark.read.schema(frame.schema).parquet(table.path)


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable reliable checkpoints in the shared folder so MLlib can truncate lineage during long fits."""
    root = _get_shared_scratch_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


@cache
def _create_session_folder(spark: SparkSession, root: str) -> Location:
    folder = Location(spark, root) / f"shelfcast-{uuid.uuid4().hex}"
    folder.file_system.mkdirs(folder.hadoop_path)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder
