"""Ingest streaming weighings into the history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from steelyard.sinks.folder import FolderTarget
from steelyard.sources.schemas import WEIGHINGS
from steelyard.streaming.batches import start_foreach_batch


def keep_history(
    weighings: DataFrame, target: FolderTarget, every: str | None = None
) -> StreamingQuery:
    """Store each weighing exactly once, no matter how late its duplicates arrive.

    Duplicates share a date, so each batch is deduplicated against the ids in its date partitions.
    This avoids unbounded streaming state and makes batch replays idempotent.
    """
    history_table = target.table(WEIGHINGS)
    return start_foreach_batch(
        history_table,
        weighings,
        lambda df: history_table.append_new(df, ["weighing_id"]),
        every,
    )
