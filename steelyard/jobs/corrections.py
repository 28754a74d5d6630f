"""Jobs that apply source corrections to target tables, rewriting only affected date partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from steelyard.functions.readings import on_scale
from steelyard.jobs.partners import twin_tallies
from steelyard.operators.agreement import agreement_with_partners, element_days
from steelyard.operators.changes import (
    apply_changes,
    diff_snapshots,
    effective_changes,
    latest_changes,
    get_affected_rows,
)
from steelyard.operators.joins import near_ids
from steelyard.operators.modes import daily_mode_share
from steelyard.plant import TWIN_SCALES
from steelyard.sinks import PartitionedTable, Target
from steelyard.sinks.folder import FolderTarget
from steelyard.sinks.tables import AGREEMENT, MODE_SHARE
from steelyard.sources import Source
from steelyard.sources.schemas import WEIGHING_CHANGES, WEIGHINGS
from steelyard.workspace import materialize


def merge_changes(source: Source, target: FolderTarget) -> DataFrame:
    """Merge inserts, updates and deletes into the history table and return the effective changes.

    Every run reads the full change log, so delivery order does not matter. Changes that are
    already merged are no-ops and trigger no writes.

    Insert-only partitions are appended to, not rewritten. The append runs last, so a weighing is
    never in two partitions, and the next run inserts any rows that an interrupted run missed.
    """
    changes = source.read(WEIGHING_CHANGES)
    history = target.table(WEIGHINGS)
    history.recover()
    net_changes = _get_effective_changes(history.read(), changes)
    # Duplicates of a weighing move with it, which requires rewriting the destination partition.
    rewrite_changes = net_changes.withColumn(
        "after", when(col("copies") > 1, col("after"))
    )
    dates = WEIGHINGS.partitions_of(get_affected_rows(rewrite_changes))
    is_rewritten = WEIGHINGS.partition().isin(dates).eqNullSafe(True)
    if dates:
        history.revise(
            dates,
            lambda existing: apply_changes(existing, net_changes).filter(is_rewritten),
        )
    history.append(
        net_changes.filter(isnotnull("after")).select("after.*").filter(~is_rewritten)
    )
    return net_changes.drop("copies")


def restate_mode_share(source: Source, target: Target) -> DataFrame:
    """Restate the published mode shares and return the old and new values of changed metrics.

    Affected dates are recomputed rather than adjusted incrementally, so the job is idempotent.
    As in the daily load, duplicate weighings are all counted, and a change applies to each.
    """
    net_changes = _get_effective_changes(
        source.read(WEIGHINGS), source.read(WEIGHING_CHANGES)
    )
    dates = WEIGHINGS.partitions_of(get_affected_rows(net_changes))
    corrected = apply_changes(source.read_dates(WEIGHINGS, dates), net_changes)
    key_cols = ["report_date", "scale_no", "mode_code"]
    diff = _restate(
        target.table(MODE_SHARE), daily_mode_share(corrected), dates, key_cols
    )
    column_renames = {"old_total_day": "old_total", "new_total_day": "new_total"}
    return diff.fillna(0, list(column_renames)).withColumnsRenamed(column_renames)


def restate_agreement(source: Source, target: Target) -> DataFrame:
    """Restate the published twin-scale agreement and return old and new values for changed dates.

    Weighings are matched across dates, so a correction on the second scale also affects every date
    its element was weighed on the first. Only corrected dates are reaggregated; the rest reuse the
    daily load's aggregates. Duplicate weighings are all counted, and a change applies to each.
    """
    net_changes = _get_effective_changes(
        source.read(WEIGHINGS), source.read(WEIGHING_CHANGES)
    )
    affected_rows = get_affected_rows(net_changes)
    date_col = col("report_date")
    corrected_dates = WEIGHINGS.partitions_of(affected_rows)
    corrected = apply_changes(
        source.read_dates(WEIGHINGS, corrected_dates), net_changes
    )
    unchanged_aggs = twin_tallies(source, target, reused=True).filter(
        ~date_col.isin(corrected_dates)
    )
    all_aggs = unchanged_aggs.unionByName(
        materialize(element_days(corrected), "corrected-tallies")
    )

    second_scale_ids = (
        affected_rows.filter(on_scale(TWIN_SCALES.second))
        .select("element_id")
        .distinct()
    )
    first_scale_aggs = near_ids(unchanged_aggs, second_scale_ids, "element_id").filter(
        col("first_rows") > 0
    )
    dependent_dates = AGREEMENT.partitions_of(
        first_scale_aggs.join(second_scale_ids, "element_id", "semi")
    )
    dates = sorted({*corrected_dates, *dependent_dates})
    affected_aggs = all_aggs.filter(date_col.isin(dates))
    restated = agreement_with_partners(
        affected_aggs, near_ids(all_aggs, affected_aggs, "element_id")
    )
    return _restate(target.table(AGREEMENT), restated, dates, ["report_date"])


def _restate(
    table: PartitionedTable,
    corrected: DataFrame,
    dates: Sequence[date],
    key_cols: Sequence[str],
) -> DataFrame:
    old_snapshot = materialize(table.read(dates), "published")
    table.replace(corrected, dates)
    return diff_snapshots(old_snapshot, table.read(dates), key_cols)


def _get_effective_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    latest = materialize(latest_changes(changes), "latest-changes")
    return materialize(effective_changes(history, latest), "effective-changes")
