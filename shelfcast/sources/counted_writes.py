"""Row and null count metrics collected during a write, avoiding an extra scan of the output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, count, count_if, isnull


@dataclass(frozen=True)
class Counts:
    """The number of rows written and the null count for each column."""

    rows: int
    nulls: dict[str, int]

    def __add__(self, other: "Counts") -> "Counts":
        return Counts(
            self.rows + other.rows,
            {name: n + other.nulls[name] for name, n in self.nulls.items()},
        )


def write_with_counts(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> Counts:
    """Write ``df`` with ``write_fn``, collecting counts in the write tasks. ``write_fn`` must not transform it."""
    observation = Observation()
    null_counts = array(*(count_if(isnull(f"`{name}`")) for name in df.columns))
    write_fn(
        df.observe(observation, count("*").alias("rows"), null_counts.alias("nulls"))
    )
    metrics = observation.get
    return Counts(metrics["rows"], dict(zip(df.columns, metrics["nulls"], strict=True)))
