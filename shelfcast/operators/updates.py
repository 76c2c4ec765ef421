"""Full-row upserts to the sales history. Update messages may be duplicated, late or out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from shelfcast.operators.joins import union_all
from shelfcast.operators.ordered import get_last_n_rows

# Sort key for updates with the same id; the highest value is the latest.
UPDATE_VERSION_COLUMNS = ("reported_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id."""
    return get_last_n_rows(updates, ["id"], UPDATE_VERSION_COLUMNS)


def upsert_by_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` into ``target`` by id. ``source`` must have one row per id."""
    return union_all([target.join(source.select("id"), "id", "left_anti"), source])


def apply_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each id into ``history``."""
    return upsert_by_id(history, get_latest_updates(updates).select(*history.columns))


def with_null_version(history: DataFrame) -> DataFrame:
    """Add null version columns, so that each row sorts before any update."""
    return history.selectExpr(
        "*", "timestamp(NULL) AS reported_at", "bigint(NULL) AS update_id"
    )


def effective_changes(
    stored: DataFrame,
    incoming: DataFrame,
    version: Sequence[str] = UPDATE_VERSION_COLUMNS,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Return the latest ``incoming`` row per id, unless ``stored`` already has that version or a newer one.

    The ``previous`` struct holds the version and the requested columns of the stored row being replaced, and
    is null for a new id. ``stored`` is first filtered to the incoming ids with a semi join, so a small batch
    doesn't shuffle the whole table.
    """
    previous_struct = struct(struct(*version).alias("version"), *previous).alias(
        "previous"
    )
    matched_rows = stored.join(
        incoming.select("id").distinct(), "id", "left_semi"
    ).select("id", previous_struct)
    joined = get_last_n_rows(incoming, ["id"], version).join(matched_rows, "id", "left")
    return joined.filter(
        isnull("previous") | (struct(*version) > col("previous.version"))
    )
