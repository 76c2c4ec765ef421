"""Write-once, hash-bucketed tables that avoid a shuffle in joins and windows on their bucket keys.

Spark only reads bucketing metadata from its catalog, so each table is registered as an external table. If a
session's catalog lacks the table, it is registered again from the commit manifest.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.commits import Commit
from shelfcast.sources.counted_writes import Counts, write_with_counts

# Each bucket is read by a single task. MAX_BUCKETS is Spark's default limit on the bucket count.
MIN_BUCKET_ROWS = 20_000
MAX_BUCKET_ROWS = 20_000_000
MAX_BUCKETS = 100_000


def choose_bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, adjusted so that buckets are neither too small nor too large."""
    parallelism = min(
        get_shuffle_partitions(spark), math.ceil(n_rows / MIN_BUCKET_ROWS)
    )
    return min(max(1, parallelism, math.ceil(n_rows / MAX_BUCKET_ROWS)), MAX_BUCKETS)


@dataclass(frozen=True)
class BucketedTable:
    """A commit's table ``name``, bucketed by ``keys``. Each file is sorted by ``keys`` and then by ``order``."""

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def write(self, commit: Commit, df: DataFrame, n_buckets: int) -> Counts:
        """Write ``df`` with a single shuffle, producing one file per bucket and partition."""
        commit.describe(
            self.name,
            df.schema,
            [{"path": f"{commit.folder.name}/{self.name}"}],
            buckets=n_buckets,
        )
        path = self._path(commit)

        def save_table(repartitioned_df: DataFrame) -> None:
            writer = repartitioned_df.write.bucketBy(n_buckets, *self.keys).sortBy(
                *self.keys, *self.order
            )
            writer.saveAsTable(
                _catalog_table_name(path),
                "parquet",
                partitionBy=list(self.partition_by),
                path=path,
            )

        return write_with_counts(df.repartition(n_buckets, *self.keys), save_table)

    def n_buckets(self, commit: Commit) -> int:
        return commit.layout(self.name)["buckets"]

    def read(self, commit: Commit) -> DataFrame:
        """Read the table through the catalog, so that Spark knows it is hash-partitioned by the bucket keys."""
        spark = commit.root.spark
        name = _catalog_table_name(self._path(commit))
        if not spark.catalog.tableExists(name):
            spark.sql(self._declaration(commit, name))
            if self.partition_by:
                spark.catalog.recoverPartitions(name)
        return spark.table(name).select(*commit.schema(self.name).names)

    def _path(self, commit: Commit) -> str:
        (part,) = commit.manifest["parts"][self.name]
        return (commit.root / part["path"]).qualified_path

    def _declaration(self, commit: Commit, name: str) -> str:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        location = self._path(commit).replace("\\", r"\\").replace("'", r"\'")
        return f"""
            CREATE TABLE IF NOT EXISTS {name} ({commit.schema(self.name).toNullable().toDDL()}) USING parquet
            {partition_clause} CLUSTERED BY ({", ".join(self.keys)}) SORTED BY ({", ".join([*self.keys, *self.order])})
            INTO {self.n_buckets(commit)} BUCKETS LOCATION '{location}'
        """


def _catalog_table_name(path: str) -> str:
    return f"shelfcast_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
