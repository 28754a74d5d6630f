"""Data sources for the plant's tables: Parquet folders, SQL databases and text files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from steelyard.functions.clock import Period
from steelyard.sources.schemas import Table


class Source(Protocol):
    """A storage backend for source tables."""

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Read the table's declared columns, optionally filtered to rows created in `period`.

        Raises `SourceError` if the table or a column is missing, or a column has the wrong type.
        """

    def read_dates(self, table: Table, dates: Collection[date]) -> DataFrame:
        """Like `read`, but filter to `dates`, which need not be consecutive."""


@dataclass(frozen=True)
class RoutingSource:
    """Routes reads by table name through `elsewhere` (e.g. to the live system), else to `main`."""

    main: Source
    elsewhere: Mapping[str, Source]

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        return resolve_source(self, table).read(table, period)

    def read_dates(self, table: Table, dates: Collection[date]) -> DataFrame:
        return resolve_source(self, table).read_dates(table, dates)


def resolve_source(source: Source, table: Table) -> Source:
    """Return the underlying folder or database source for `table`."""
    if isinstance(source, RoutingSource):
        return resolve_source(source.elsewhere.get(table.name, source.main), table)
    return source
