"""Source table schemas and schema validation."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, translate
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SourceError(Exception):
    """Raised when a source table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their Spark types, and partition column (`split_by`).

    A timestamp column partitions the table by date, or by hour if `hourly` is set. `sorted_by`
    gives the sort order within files. With `whole_seconds`, timestamps are truncated to seconds
    when written to a database.
    """

    name: str
    columns: Mapping[str, str]
    split_by: str = "report_date"
    hourly: bool = False
    sorted_by: tuple[str, ...] = ()
    whole_seconds: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def typed_columns(self) -> list[Column]:
        """Return the declared columns in order, each cast to its declared type."""
        return [
            col(name).cast(dtype).alias(name) for name, dtype in self.columns.items()
        ]

    def is_time(self, column: str) -> bool:
        return self.columns[column] == "timestamp_ntz"

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        value = col(self.split_by)
        if self.hourly:
            return translate(
                substring(value.cast("string"), 1, len("yyyy-mm-dd hh")), " ", "T"
            )
        return value.cast("date") if self.is_time(self.split_by) else value

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted partition values in `df`, collecting only one row per partition."""
        return sorted(
            row[0] for row in df.select(self.partition()).distinct().collect()
        )

    def one_row(self, spark: SparkSession, **values: object) -> DataFrame:
        """Create a single-row DataFrame with the given values and nulls in all other columns."""
        literals = [
            lit(None if values.get(n) is None else str(values[n])) for n in self.columns
        ]
        df = spark.range(0, 1, 1, 1).select(*literals).toDF(*self.columns)
        return df.select(*self.typed_columns())

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return self.one_row(spark).filter(lit(False))

    def check(self, schema: StructType) -> None:
        """Raise `SourceError` unless `schema` has every declared column with a compatible type.

        Column names are case-insensitive, and extra columns are allowed.
        """
        actual_types = {field.name.lower(): field.dataType for field in schema}
        errors = []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                errors.append(f"column {name} is missing")
            elif not _is_safe_cast(actual_types[name], DataType.fromDDL(dtype)):
                errors.append(
                    f"column {name} is {actual_types[name].simpleString()}, not {dtype}"
                )
        if errors:
            raise SourceError(f"table {self.name}: {'; '.join(errors)}")


def _is_safe_cast(actual: DataType, declared: DataType) -> bool:
    """Return whether casting from `actual` to `declared` preserves the meaning of a value."""
    if isinstance(declared, (IntegralType, DecimalType)):
        is_exact_numeric = isinstance(actual, (IntegralType, DecimalType))
        return is_exact_numeric and getattr(actual, "scale", 0) <= getattr(
            declared, "scale", 0
        )
    if isinstance(declared, DoubleType):
        # Most databases can store NaN and infinity only as strings.
        return isinstance(actual, (NumericType, StringType))
    if isinstance(declared, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual == declared


# One row per scale reading. Rows with the same weighing_id are exact duplicates.
WEIGHINGS = Table(
    "weighings",
    {
        "weighing_id": "bigint",
        "element_id": "bigint",
        "scale_no": "int",
        "mode_code": "int",
        "netto_weight": "decimal(10,2)",
        "tarra": "double",
        "dt_created": "timestamp_ntz",
    },
    split_by="dt_created",
)

# One row per exported carcass record. A null matrix_karkas means the matrix code is missing.
CARCASSES = Table(
    "carcasses",
    {"element_id": "bigint", "matrix_karkas": "string", "dt_created": "timestamp_ntz"},
    split_by="dt_created",
)

# Carcass count (aantal) per code flag, from the live system.
LIVE_EXPORT = Table(
    "live_export",
    {"matrix_karkas": "int", "aantal": "bigint"},
    split_by="matrix_karkas",
)

# The tare readings on the dashboard.
TARE_BOARD = Table(
    "tare_board",
    {
        "weighing_id": "bigint",
        "scale_no": "int",
        "tarra": "double",
        "dt_created": "timestamp_ntz",
    },
    split_by="dt_created",
    whole_seconds=True,
)

# Change log of weighing corrections, each with the full after-image. A higher change_id is newer.
WEIGHING_CHANGES = Table(
    "weighing_changes",
    {"change_id": "bigint", "is_deleted": "boolean", **WEIGHINGS.columns},
    split_by="dt_created",
)

# Raw text dumps of weighings, one row per line.
WEIGHING_DUMPS = Table(
    "weighing_dumps",
    {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
    split_by="file_name",
)

# Maintenance log: one row per scale fault or routine visit. fault_kind is null for routine visits.
SERVICE_EVENTS = Table(
    "service_events",
    {
        "event_id": "bigint",
        "scale_no": "int",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "fault_kind": "string",
    },
    split_by="started_at",
)
