"""Jobs that process the maintenance service log."""

from pyspark.sql import DataFrame

from steelyard.operators.service import exposed_items
from steelyard.sinks.folder import FolderTarget
from steelyard.sources import Source
from steelyard.sources.schemas import SERVICE_EVENTS, WEIGHINGS, Table

EXPOSED_ITEMS = Table(
    "fault_exposed_items",
    {
        "element_id": "bigint",
        "scale_no": "int",
        "exposed_count": "bigint",
        "first_event_id": "bigint",
        "reported_weight": "decimal(10,2)",
        "sound_weight": "decimal(10,2)",
    },
    split_by="scale_no",
)


def list_exposed_items(source: Source, target: FolderTarget) -> DataFrame:
    """Overwrite and return the table of items weighed during a logged fault."""
    table = target.table(EXPOSED_ITEMS)
    items = exposed_items(source.read(WEIGHINGS), source.read(SERVICE_EVENTS))
    table.replace(items, table.partitions())
    return table.read()
