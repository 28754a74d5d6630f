"""Version history (SCD Type 2) of weighings, built from the original rows and the change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from steelyard.operators.joins import summary_join
from steelyard.operators.ordering import Ordering, max_fold, least, sum_fold
from steelyard.sources.schemas import WEIGHINGS
from steelyard.workspace import materialize

VALUE_COLUMNS = tuple(name for name in WEIGHINGS.columns if name != "weighing_id")
ORIGINAL = "original"


def weighing_versions(weighings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per weighing and `version_no`, with the change ids that opened and closed it.

    No-op changes do not create a version. A deleted version has null values and inherits the
    previous version's `report_date`. Duplicates count once. Only changed weighings are sorted.
    """
    state = struct(*VALUE_COLUMNS)
    null_change_id = lit(None).cast("bigint").alias("from_change_id")
    changed_ids = changes.select("weighing_id", lit(True).alias("changed")).distinct()
    originals = summary_join(weighings, changed_ids, ["weighing_id"], "left")
    changed, unchanged = (
        originals.filter(condition).select(
            "weighing_id", null_change_id, state.alias("state")
        )
        for condition in (col("changed"), isnull("changed"))
    )
    change_states = changes.select(
        "weighing_id", "change_id", when(~col("is_deleted"), state)
    )
    unchanged_versions = unchanged.withColumns(
        {"version_no": lit(1), "version_kind": lit(ORIGINAL)}
    )
    versions = _assign_version_numbers(
        materialize(changed.union(change_states), "states")
    )
    return versions.unionByName(
        unchanged_versions.distinct(), allowMissingColumns=True
    ).select(
        *(
            "weighing_id",
            "version_no",
            "version_kind",
            "from_change_id",
            "to_change_id",
            "state.*",
        ),
        coalesce("state.dt_created", "time_before").cast("date").alias("report_date"),
    )


def _assign_version_numbers(states: DataFrame) -> DataFrame:
    """Number the states that differ from their predecessor. A null state means no row exists."""
    ordering = Ordering.fit(states, ["weighing_id"], ["from_change_id"])
    previous_state = col("previous.state")
    version_kind = (
        when(isnull("from_change_id"), ORIGINAL)
        .when(isnull("state"), "deleted")
        .when(isnull(previous_state), "inserted")
        .otherwise("updated")
    )
    versions = (
        ordering.running(
            states, before={"previous": max_fold(struct("from_change_id", "state"))}
        )
        .filter(~previous_state.eqNullSafe(col("state")))
        .withColumns(
            {"version_kind": version_kind, "time_before": previous_state.dt_created}
        )
        .drop("previous")
    )
    return ordering.running(
        materialize(versions, "versions"),
        before={"earlier": sum_fold(lit(1))},
        after={"to_change_id": least(col("from_change_id"))},
    ).withColumn("version_no", (zeroifnull("earlier") + 1).cast("int"))
