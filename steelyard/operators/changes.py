"""Change data capture (CDC) for weighings corrected at the source after ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    first,
    inline,
    isnull,
    max_by,
    struct,
    when,
)

from steelyard.operators.joins import near_ids
from steelyard.sources.schemas import WEIGHINGS


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the `after` image of each weighing's latest change, or null for a delete."""
    after = when(~col("is_deleted"), struct(*WEIGHINGS.columns))
    return changes.groupBy("weighing_id").agg(max_by(after, "change_id").alias("after"))


def effective_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the `latest_changes` that modify `history`, with a `before` image and an `action`.

    `copies` is the number of rows for the weighing in `history`; it is null for inserts.
    """
    first_values = [
        first(name).alias(name) for name in WEIGHINGS.columns if name != "weighing_id"
    ]
    existing = (
        near_ids(history, changes, "weighing_id")
        .groupBy("weighing_id")
        .agg(
            struct("weighing_id", *first_values).alias("before"),
            count("*").alias("copies"),
        )
    )
    before, after = col("before"), col("after")
    action = when(before.isNull(), "inserted").when(after.isNull(), "deleted")
    return (
        changes.join(existing, "weighing_id", "left")
        .filter(~before.eqNullSafe(after))
        .select(
            "weighing_id",
            before,
            after,
            action.otherwise("updated").alias("action"),
            "copies",
        )
    )


def get_affected_rows(changes: DataFrame) -> DataFrame:
    """Return each change's before and after images as rows; a date change affects both dates."""
    return changes.select(inline(array_compact(array("before", "after"))))


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge `effective_changes` into `history`, duplicates included. It must hold the old rows."""
    merged_row = when(isnull("action"), struct(*WEIGHINGS.columns)).otherwise(
        col("after")
    )
    existing = history.join(changes, "weighing_id", "left").select(
        merged_row.alias("after")
    )
    inserted = changes.filter(col("before").isNull()).select("after")
    return existing.union(inserted).filter(col("after").isNotNull()).select("after.*")


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, with `old_` and `new_` values.

    Keys may contain nulls. If a key is missing from a snapshot, that side's values are null.
    """
    value_cols = [name for name in old.columns if name not in key_cols]
    row, sides = struct(*value_cols), ("old", "new")
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}") for name in value_cols for side in sides
    ]
    return (
        old.select(*key_cols, row.alias("old"))
        .unionByName(new.select(*key_cols, row.alias("new")), allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*[F.max(side).alias(side) for side in sides])
        .filter(~col("old").eqNullSafe(col("new")))
        .select(*key_cols, *diff_cols)
    )
