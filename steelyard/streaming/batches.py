"""Start foreachBatch streaming queries that update target tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from steelyard.sinks.folder import FolderTable
from steelyard.workspace import cached


def start_foreach_batch(
    table: FolderTable,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch`, which must be idempotent, on each micro-batch of `stream_df`.

    `every` is the trigger interval, such as "1 minute". If unset, the query processes all
    available data and stops. The checkpoint is stored under `table`, so a restart resumes from it.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if output_mode == "append":
            write_batch(batch_df)
            return
        # Cache the aggregated batch so that each action does not reprocess the state store.
        with cached(batch_df.repartition(*batch_df.columns)) as aggregated_df:
            write_batch(aggregated_df)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(table.path / "_stream"))
        .foreachBatch(process_batch)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()
