"""Helpers for building small source tables from rows."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from steelyard.sources import schemas

SOURCE_TABLES = (
    schemas.WEIGHINGS,
    schemas.CARCASSES,
    schemas.LIVE_EXPORT,
    schemas.TARE_BOARD,
    schemas.WEIGHING_CHANGES,
    schemas.WEIGHING_DUMPS,
    schemas.SERVICE_EVENTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(timestamp: str | datetime) -> datetime:
    """Parse a string like '04-14 08:00' as a datetime in 2021. Return datetimes unchanged."""
    return (
        datetime.fromisoformat(f"2021-{timestamp}")
        if isinstance(timestamp, str)
        else timestamp
    )


def make_weighing(
    weighing_id, element, scale, timestamp, weight=100, mode=3, tare=10.0
) -> tuple:
    weight = None if weight is None else Decimal(str(weight))
    return (weighing_id, element, scale, mode, weight, tare, at(timestamp))


def make_arrow_table(table: schemas.Table, rows) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def make_dataframe(spark, rows, table: schemas.Table = schemas.WEIGHINGS):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def append_table_file(folder, table: schemas.Table, rows) -> Path:
    """Append a Parquet file to a table via atomic rename, so streams never read a partial file."""
    path = Path(folder) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), path / f".{name}")
    return (path / f".{name}").rename(path / name)


def write_tables(folder, **rows) -> str:
    """Write every source table, leaving it empty unless rows are passed under its name."""
    for table in SOURCE_TABLES:
        append_table_file(folder, table, rows.get(table.name, ()))
    return str(folder)
