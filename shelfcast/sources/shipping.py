"""Distribute this package to the executors for tasks that run its array code."""

import io
import threading
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.sources.scratch import get_application_folder

_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on executors, once per session. No-op if it came as a ``--py-files`` zip."""
    with _DISTRIBUTION_LOCK:
        _add_package_zip(spark)


@cache
def _add_package_zip(spark: SparkSession) -> None:
    package_root = Path(__file__).parents[1]
    if not package_root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_root.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_root.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = get_application_folder(spark)
    zip_location = folder / f"{folder.name}.zip"
    zip_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(
        zip_location.file_system.makeQualified(zip_location.hadoop_path).toString()
    )
