"""Streaming monitors for scale health and item flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from steelyard.functions.clock import DAY, MINUTE, interval, slot_start
from steelyard.functions.readings import (
    is_regular,
    on_scale,
    on_twin_scales,
    time_ordered_struct,
)
from steelyard.operators.sessions import activity_cells, activity_sessions
from steelyard.plant import TWIN_SCALES
from steelyard.sinks.folder import FolderTable, FolderTarget
from steelyard.sources.schemas import Table
from steelyard.streaming.batches import start_foreach_batch
from steelyard.workspace import cached

SCALE_STATUS = Table(
    "scale_status",
    {
        "scale_no": "int",
        "last_weighing_id": "bigint",
        "last_seen": "timestamp_ntz",
        "last_mode": "int",
        "last_tarra": "double",
        "tarra_seen": "timestamp_ntz",
    },
    split_by="scale_no",
)
ACTIVITY_SESSIONS = Table(
    "activity_sessions",
    {
        "scale_no": "int",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "weighing_count": "bigint",
        "mode_3_count": "bigint",
        "idle_before_ms": "bigint",
    },
    split_by="started_at",
)
ACTIVITY_CELLS = Table(
    "activity_cells",
    {
        "scale_no": "int",
        "cell": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "weighing_count": "bigint",
        "mode_3_count": "bigint",
    },
    split_by="started_at",
)
UNMATCHED_WEIGHINGS = Table(
    "unpartnered_weighings",
    {"weighing_id": "bigint", "element_id": "bigint", "dt_created": "timestamp_ntz"},
    split_by="dt_created",
    hourly=True,
)
# Time ranges, per element and minute, in which weighings on the first twin scale have a match.
MATCHED_SPANS = Table(
    "partnered_spans",
    {
        "element_id": "bigint",
        "minute": "timestamp_ntz",
        "cleared_from": "timestamp_ntz",
        "cleared_to": "timestamp_ntz",
    },
    split_by="minute",
    hourly=True,
)


def keep_scale_status(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain each scale's latest weighing and regular tare by event time, not arrival order."""
    table = target.table(SCALE_STATUS)
    latest_weighing = F.max(time_ordered_struct("mode_code"))
    latest_tare = F.max(
        when(is_regular() & isnotnull("tarra"), time_ordered_struct("tarra"))
    )
    status_df = weighings.groupBy("scale_no").agg(
        latest_weighing["weighing_id"].alias("last_weighing_id"),
        latest_weighing["dt_created"].alias("last_seen"),
        latest_weighing["mode_code"].alias("last_mode"),
        latest_tare["tarra"].alias("last_tarra"),
        latest_tare["dt_created"].alias("tarra_seen"),
    )
    return start_foreach_batch(table, status_df, table.replace, every, "update")


def keep_activity_sessions(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain each scale's activity sessions and the idle gaps between them.

    The state is one cell per scale and 10-minute window. A late row can merge sessions and shorten
    the gap before the next one, so sessions near the updated cells are recomputed. Only the date
    partitions that changed are rewritten.
    """
    table = target.table(ACTIVITY_SESSIONS)
    cells_table = target.table(ACTIVITY_CELLS)
    columns = list(ACTIVITY_SESSIONS.columns)

    def write_batch(updates_df: DataFrame) -> None:
        table.recover()
        if updates_df.isEmpty():
            return
        cells_table.upsert(updates_df, ["scale_no", "cell"])
        with cached(
            _get_affected_sessions(updates_df, cells_table).select(*columns)
        ) as recomputed_df:
            spans_df = recomputed_df.select("scale_no", "started_at", "ended_at").toDF(
                "scale", "from", "to"
            )
            is_replaced = expr(
                "scale_no = scale AND started_at BETWEEN `from` AND `to`"
            )
            date_range = sequence(col("from").cast("date"), col("to").cast("date"))
            spanned_dates = [
                day
                for (day,) in spans_df.select(explode(date_range)).distinct().collect()
            ]
            combined_df = (
                table.read(spanned_dates)
                .join(spans_df, is_replaced, "semi")
                .unionByName(recomputed_df)
            )
            diff_df = combined_df.groupBy(*columns).count().filter(col("count") == 1)
            changed_dates = ACTIVITY_SESSIONS.partitions_of(diff_df)
            new_df = recomputed_df.filter(
                ACTIVITY_SESSIONS.partition().isin(changed_dates)
            )
            table.revise(
                changed_dates,
                lambda df: df.join(spans_df, is_replaced, "anti").unionByName(new_df),
            )

    return start_foreach_batch(
        table, activity_cells(weighings), write_batch, every, "update"
    )


def _get_affected_sessions(
    updates_df: DataFrame, cells_table: FolderTable
) -> DataFrame:
    """Return each session that contains an updated cell, plus the session that follows it.

    Sessions are built from the cells in nearby date partitions. A scale's first and last sessions
    may be truncated by that range, so the margin doubles until neither is affected or no further
    partitions remain.
    """
    dates = ACTIVITY_CELLS.partitions_of(updates_df)
    partitions = cells_table.partitions()
    change_flags_df = updates_df.select("scale_no", "cell", lit(True).alias("changed"))
    scale_window, margin = Window.partitionBy("scale_no").orderBy("started_at"), 2 * DAY
    while True:
        nearby_dates = [
            day
            for day in partitions
            if str(dates[0] - margin) <= day <= str(dates[-1] + margin)
        ]
        flagged_df = cells_table.read(nearby_dates).join(
            change_flags_df, ["scale_no", "cell"], "left"
        )
        is_first = isnull(lag("started_at").over(scale_window)) & lit(
            nearby_dates[0] != partitions[0]
        )
        is_last = isnull(lead("started_at").over(scale_window)) & lit(
            nearby_dates[-1] != partitions[-1]
        )
        sessions_df = (
            activity_sessions(flagged_df, further=[F.max("changed").alias("changed")])
            .withColumn("unsure", is_first | is_last)
            .withColumn("wanted", col("changed") | lag("changed").over(scale_window))
            .filter("wanted")
        )
        if sessions_df.filter("unsure").isEmpty():
            return sessions_df
        margin *= 2


def keep_unpartnered_alerts(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Maintain alerts for first-scale weighings with no second-scale match within a minute.

    An alert is raised as soon as its weighing arrives and cleared whenever a match arrives. Each
    batch reads and rewrites only the affected hourly partitions.
    """
    alerts_table = target.table(UNMATCHED_WEIGHINGS)
    spans_table = target.table(MATCHED_SPANS)
    event_time = col("dt_created")

    def write_batch(batch_df: DataFrame) -> None:
        minutes_df = batch_df.select(
            _explode_with_previous_minute(slot_start(event_time, MINUTE))
        )
        hours = MATCHED_SPANS.partitions_of(minutes_df)
        new_spans_df = batch_df.filter(on_scale(TWIN_SCALES.second)).select(
            "element_id",
            _explode_with_previous_minute(slot_start(event_time, MINUTE)),
            (event_time - interval(MINUTE)).alias("cleared_from"),
            event_time.alias("cleared_to"),
        )
        spans_table.revise(hours, lambda df: _merge_spans(df.unionByName(new_spans_df)))
        spans_df = spans_table.read(hours)
        new_alerts_df = batch_df.filter(on_scale(TWIN_SCALES.first)).drop("scale_no")

        def get_open_alerts(existing_df: DataFrame) -> DataFrame:
            pending_df = existing_df.unionByName(new_alerts_df).distinct()
            join_conditions = [
                pending_df.element_id == spans_df.element_id,
                slot_start(event_time, MINUTE) == spans_df.minute,
                event_time.between(spans_df.cleared_from, spans_df.cleared_to),
            ]
            return pending_df.join(spans_df, join_conditions, "anti")

        alerts_table.revise(hours, get_open_alerts)

    twin_df = weighings.filter(on_twin_scales(TWIN_SCALES) & isnotnull("element_id"))
    return start_foreach_batch(
        alerts_table,
        twin_df.select("scale_no", *UNMATCHED_WEIGHINGS.columns),
        write_batch,
        every,
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge an element's spans that end in the same minute, for that minute and the one before."""
    return spans_df.groupBy(
        "element_id", "minute", slot_start(col("cleared_to"), MINUTE)
    ).agg(
        F.min("cleared_from").alias("cleared_from"),
        F.max("cleared_to").alias("cleared_to"),
    )


def _explode_with_previous_minute(minute: Column) -> Column:
    return explode(array(minute, minute - interval(MINUTE))).alias("minute")
