"""Helpers for running this package's array code in Spark tasks, on size-bounded chunks of a partition."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import batch_ranges_by_size
from shelfcast.sources.shipping import distribute_package

Batches = Iterator[pa.RecordBatch]

# Array code uses about 20x its input size in memory, so each task processes this much text at a time.
CHUNK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 32
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Group by ``keys`` and stream each group's batches through ``func``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[..., Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` with one batch per side for every key present in both. Groups must be bounded in size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        sides = [
            pa.concat_batches(side.to_batches())
            for side in (left_group, right_group)
            if len(side)
        ]
        return pa.Table.from_batches(
            list(func(*sides)) if len(sides) == 2 else [], arrow_schema
        )

    distribute_package(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(apply, schema)


def derive_columns(
    df: DataFrame,
    input_col: str,
    derive: Callable[[pa.Array], Iterable],
    added_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``input_col`` with the columns in ``added_schema``, computed by calling ``derive`` on each chunk."""
    schema = StructType([*df.drop(input_col).schema, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, input_col, chunk_bytes):
            yield pa.record_batch(
                [*chunk.drop_columns(input_col).columns, *derive(chunk[input_col])],
                schema=arrow_schema,
            )

    return map_batches(df, process_batches, schema)


def iter_chunks(
    batches: Batches, column: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Slice batches evenly into about ``chunk_bytes`` of ``column`` (binary or id lists). Values are never split."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            sizes = (
                pc.list_value_length(values).to_numpy()
                * values.type.value_type.byte_width
            )
        else:
            sizes = pc.binary_length(values).to_numpy()
        sizes = sizes.astype("int64") + ROW_OVERHEAD_BYTES
        n_chunks = max(1, round(sizes.sum() / chunk_bytes))
        for start, stop in batch_ranges_by_size(sizes, sizes.sum() // n_chunks + 1):
            yield batch.slice(start, stop - start)


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to limit its session's Arrow batches to one chunk, unless a batch size is already configured.

    Each batch is copied several times off-heap on its way to Python, which is costly at Spark's default of 64 MB.
    The setting is not restored afterwards, because the job's result is evaluated lazily. Use this on top-level jobs
    only: operators never modify the session.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
            spark.conf.set(BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)
        return job(spark, *args, **kwargs)

    return wrapper
