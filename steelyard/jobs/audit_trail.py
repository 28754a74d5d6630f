"""Audit trail that stores every version of each weighing, including those later corrected."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from steelyard.jobs.intake import untaken_rows
from steelyard.operators.joins import near_ids
from steelyard.operators.versions import ORIGINAL, VALUE_COLUMNS, weighing_versions
from steelyard.sinks.folder import FolderTable, FolderTarget
from steelyard.sources import Source
from steelyard.sources.schemas import WEIGHING_CHANGES, WEIGHINGS, Table
from steelyard.workspace import materialize

# Both tables are sorted so that lookups by `weighing_id` can skip unrelated Parquet pages.
VERSIONS = Table(
    "weighing_versions",
    {
        "weighing_id": "bigint",
        "version_no": "int",
        "version_kind": "string",
        "from_change_id": "bigint",
        "to_change_id": "bigint",
        **{name: WEIGHINGS.columns[name] for name in VALUE_COLUMNS},
        "report_date": "date",
    },
    sorted_by=("weighing_id",),
)
INGESTED_CHANGES = replace(
    WEIGHING_CHANGES, name="taken_changes", sorted_by=("weighing_id",)
)


def keep_audit_trail(source: Source, target: FolderTarget) -> DataFrame:
    """Ingest new weighings and changes, and return the updated audit trail."""
    with (
        untaken_rows(source, WEIGHINGS, target, VERSIONS) as weighings,
        untaken_rows(source, WEIGHING_CHANGES, target, INGESTED_CHANGES) as changes,
    ):
        return update_versions(weighings, changes, target)


def update_versions(
    weighings: DataFrame, changes: DataFrame, target: FolderTarget
) -> DataFrame:
    """Merge a batch of `weighings` and `changes`, and return the updated audit trail.

    A no-op change may take effect once an earlier change arrives, so all changes are retained and
    used to recompute the versions of this batch's weighings. Batches may be replayed, overlap or
    arrive late. Only the date partitions containing those versions are rewritten.
    """
    changes_table = target.table(INGESTED_CHANGES)
    versions_table = target.table(VERSIONS)
    versions_table.recover()
    is_first_load = not (changes_table.partitions() or versions_table.partitions())
    changes_table.append_new(changes, ["change_id"])
    if is_first_load:
        # There are no stale versions, and all ingested changes belong to this batch.
        versions_table.replace(weighing_versions(weighings, changes_table.read()))
    else:
        _replace_versions(versions_table, changes_table, weighings, changes)
    return versions_table.read().drop("report_date")


def _replace_versions(
    versions_table: FolderTable,
    changes_table: FolderTable,
    weighings: DataFrame,
    changes: DataFrame,
) -> None:
    """Replace the versions for the batch's weighing ids, using one lookup across both tables."""
    batch_ids = weighings.select("weighing_id").union(changes.select("weighing_id"))
    ids = materialize(batch_ids.distinct(), "loaded-ids")
    history = versions_table.read().unionByName(
        changes_table.read(), allowMissingColumns=True
    )
    matched = near_ids(history, ids, "weighing_id").join(ids, "weighing_id", "semi")
    related = materialize(matched, "related")

    is_version = isnotnull("version_no")
    stale_versions = related.filter(is_version).select(*VERSIONS.columns)
    originals = stale_versions.filter(col("version_kind") == ORIGINAL).select(
        *WEIGHINGS.columns
    )
    versions = weighing_versions(
        originals.unionByName(weighings), related.filter(~is_version)
    )
    new_versions = materialize(versions, "renewed")
    versions_table.revise(
        VERSIONS.partitions_of(stale_versions.unionByName(new_versions)),
        lambda existing: existing.join(ids, "weighing_id", "anti").unionByName(
            new_versions
        ),
    )
