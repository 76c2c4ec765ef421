"""Helpers for building small test inputs and injecting job failures."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.location import Location
from shelfcast.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def august(day: int) -> date:
    """Return the given day of August 2017. Day 0 is 31 July, and the 7th is a Monday."""
    return date(2017, 7, 31) + timedelta(day)


def august_at(day: int, hour: float = 0) -> datetime:
    return datetime(2017, 7, 31, tzinfo=UTC) + timedelta(days=day, hours=hour)


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """``schema`` is the name of an input table, or columns such as "id bigint, name string"."""
    columns = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each input table as a Parquet file in ``folder`` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_series_rows(
    sales: Iterable[float | None], store: int = 1, family: str = "A", first_day: int = 1
) -> list[tuple]:
    """Build sales history rows for one series on consecutive days."""
    return [
        (store * 1000 + day, august(day), store, family, value, 0)
        for day, value in enumerate(sales, first_day)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | None]) -> Iterator[None]:
    """Temporarily override Spark session configuration. A value of None unsets the key."""

    def apply_conf(conf: Mapping[str, str | None]) -> None:
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)


@contextmanager
def stopped_before_publishing(path_part: str) -> Iterator[None]:
    """Inject and expect a failure between the data and manifest writes of a commit whose path contains ``path_part``."""
    original_write_text = Location.write_text

    def fail_on_matching_path(location: Location, text: str) -> None:
        if path_part in location.path:
            raise RuntimeError("stopped on purpose")
        original_write_text(location, text)

    with mock.patch.object(
        Location, "write_text", fail_on_matching_path
    ), pytest.raises(Exception, match="stopped on purpose"):
        yield
