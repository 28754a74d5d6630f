"""JDBC access to SQL databases."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from steelyard.functions.clock import Period
from steelyard.sources.schemas import SourceError, Table

SETTINGS_PREFIX = "spark.steelyard.database"
JDBC_FETCH_SIZE = 10_000


class DatabaseNotConfiguredError(LookupError):
    """Raised when the session has no configuration for the requested database."""


@dataclass(frozen=True)
class Dialect:
    """SQL templates for quoted identifiers, timestamp-to-string casts and timestamp literals.

    `no_waiting` enables non-locking reads on databases where readers take locks. `text_type`
    overrides Spark's column type for unbounded strings where that type cannot be compared.
    """

    name: str = '"{}"'
    time_as_text: str = "CAST({} AS CHAR(29))"
    time_literal: str = "CAST('{}' AS TIMESTAMP)"
    no_waiting: str | None = None
    text_type: str | None = None

    def quote(self, name: str) -> str:
        return self.name.format(name)

    def literal(self, value: date | datetime) -> str:
        if isinstance(value, datetime):
            return self.time_literal.format(value.isoformat(" "))
        return f"CAST('{value.isoformat()}' AS DATE)"


_MYSQL = Dialect(name="`{}`", time_literal="CAST('{}' AS DATETIME(6))")
_DIALECTS = {
    "mysql": _MYSQL,
    "mariadb": _MYSQL,
    "sqlserver": Dialect(
        name="[{}]",
        time_as_text="CONVERT(VARCHAR(27), {}, 121)",
        time_literal="CAST('{}' AS DATETIME2)",
        no_waiting="SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED",
    ),
    "derby": Dialect(
        no_waiting="SET ISOLATION READ UNCOMMITTED", text_type="VARCHAR(32672)"
    ),
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, with optional overrides for table and column names.

    `names` maps `<table>` to a table or view, and `<table>.<column>` to a column. `options` are
    passed to Spark's JDBC reader and writer. `connections` limits concurrent connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> Database:
        """Build a `Database` from the session config under `spark.steelyard.database.<name>`.

        Recognised keys are `url`, `connections` and `name.<table>[.<column>]`. Any other key, such
        as `user` or `password`, is treated as a JDBC option.
        """
        prefix = f"{SETTINGS_PREFIX}.{name}."
        settings = _get_settings_by_prefix(spark.conf.getAll, prefix)
        if "url" not in settings:
            raise DatabaseNotConfiguredError(f"{prefix}url is not set")
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        options = {
            key: value for key, value in settings.items() if not key.startswith("name.")
        }
        return cls(
            url, options, _get_settings_by_prefix(settings, "name."), connections
        )

    @property
    def dialect(self) -> Dialect:
        return _DIALECTS.get(self.url.split(":")[1], Dialect())

    @property
    def properties(self) -> dict[str, str]:
        batch_size = str(JDBC_FETCH_SIZE)
        defaults = {"fetchsize": batch_size, "batchsize": batch_size}
        return {**defaults, **self.options}

    def table_name(self, table: Table) -> str:
        return self.names.get(table.name, table.name)

    def column_name(self, table: Table, column: str) -> str:
        return self.names.get(f"{table.name}.{column}", column)

    def execute(self, spark: SparkSession, statements: Sequence[str | tuple]) -> None:
        """Execute `statements` in a single transaction, rolling back if any of them fails.

        Pass a parameterised statement as a tuple of the SQL followed by its bind values.
        """
        java = spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                sql, *params = [statement] if isinstance(statement, str) else statement
                prepared = connection.prepareStatement(sql)
                for index, value in enumerate(params, 1):
                    prepared.setObject(index, value)
                prepared.executeUpdate()
                prepared.close()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class DatabaseSource:
    """Reads source tables over JDBC, partitioned into one time range per connection.

    Unless `waits` is set, reads neither block writers nor are blocked by them, and so may return
    uncommitted rows (dirty reads).
    """

    def __init__(self, spark: SparkSession, database: Database, waits: bool = False):
        self.spark = spark
        self.database = database
        self._properties = database.properties
        if not waits and database.dialect.no_waiting:
            self._properties.setdefault(
                "sessionInitStatement", database.dialect.no_waiting
            )

    def read(self, table: Table, period: Period | None = None) -> DataFrame:
        """Validate and read the table, pushing `period` and later filters down to the database."""
        dialect = self.database.dialect
        columns = self.checked_columns(table)
        # JDBC converts timestamps via the JVM time zone. Strings preserve the wall-clock time.
        exprs = {
            name: dialect.time_as_text.format(column) if table.is_time(name) else column
            for name, column in columns.items()
        }
        exprs["split_value"] = columns[table.split_by]
        select_list = ", ".join(
            f"{expr} AS {dialect.quote(name)}" for name, expr in exprs.items()
        )
        query = f"SELECT {select_list} FROM {self.database.table_name(table)}"

        split_col = dialect.quote("split_value")
        predicates = [
            f"{split_col} >= {dialect.literal(start)} AND {split_col} < {dialect.literal(end)}"
            for start, end in pairwise(
                self._slice_edges(table, columns[table.split_by], period)
            )
        ]
        return self._query(query, predicates).select(*table.typed_columns())

    def read_dates(self, table: Table, dates: Collection[date]) -> DataFrame:
        """Validate the table and read `dates`, querying the range from earliest to latest."""
        if not dates:
            return table.no_rows(self.spark)
        df = self.read(table, Period.of_days(min(dates), max(dates)))
        return df.filter(col(table.split_by).cast("date").isin(list(dates)))

    def select(
        self, table: Table, template: str, period: Period, **params: int
    ) -> DataFrame:
        """Validate the table and push a templated query down to the database.

        `template` may contain the placeholders `{table}`, `{start}` and `{end}` (the bounds of
        `period`), and one for each declared column and each key in `params`.
        """
        literal = self.database.dialect.literal
        table_name = self.database.table_name(table)
        bounds = {"start": literal(period.start), "end": literal(period.end)}
        return self._query(
            template.format(
                table=table_name, **self.checked_columns(table), **bounds, **params
            )
        )

    def checked_columns(self, table: Table) -> dict[str, str]:
        """Validate the schema and map each declared column to its quoted database identifier."""
        try:
            schema = self._query(
                f"SELECT * FROM {self.database.table_name(table)}"
            ).schema
        except (Py4JJavaError, PySparkException) as error:
            reason = getattr(error, "java_exception", error)
            raise SourceError(f"table {table.name} cannot be read: {reason}") from error
        fields_by_name = {column.name.lower(): column for column in schema}
        matched = {
            name: column
            for name in table.columns
            if (
                column := fields_by_name.get(
                    self.database.column_name(table, name).lower()
                )
            )
        }
        table.check(
            StructType([StructField(n, c.dataType) for n, c in matched.items()])
        )
        return {
            name: self.database.dialect.quote(column.name)
            for name, column in matched.items()
        }

    def _slice_edges(self, table: Table, column: str, period: Period | None) -> list:
        if not table.is_time(table.split_by):
            return [period.first_date, period.end_date] if period else []
        period = period or self._stored_period(table, column)
        if period is None:
            return []
        count = self.database.connections
        return [
            period.start + (period.end - period.start) * n // count
            for n in range(count + 1)
        ]

    def _stored_period(self, table: Table, column: str) -> Period | None:
        as_text = self.database.dialect.time_as_text.format
        bounds_df = self._query(
            f"SELECT {as_text(f'MIN({column})')} AS earliest, {as_text(f'MAX({column})')} AS latest"
            f" FROM {self.database.table_name(table)}"
        )
        first, last = bounds_df.select(
            *[col(c).cast("date") for c in bounds_df.columns]
        ).first()
        return Period.of_days(first, last) if first else None

    def _query(self, query: str, predicates: Sequence[str] = ()) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            f"({query}) wanted",
            predicates=list(predicates) or None,
            properties=self._properties,
        )


def _get_settings_by_prefix(settings: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
