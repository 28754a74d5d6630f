"""Parse weighings from text: one record per line, with seven semicolon-delimited fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    lower,
    size,
    split,
    trim,
    when,
)

from steelyard.functions.readings import is_finite
from steelyard.sources.schemas import WEIGHINGS

STATUS_OK = "ok"
REQUIRED_FIELDS = ("weighing_id", "scale_no", "dt_created")

# Required format for each data type. Spark's casts alone are too permissive.
_INTEGER_PATTERN = "-?[0-9]+"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "decimal(10,2)": _INTEGER_PATTERN + r"(\.[0-9]{1,2})?",
    "double": _INTEGER_PATTERN + r"(\.[0-9]+)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?",
}


def parse_weighing_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `raw_line` into a `line_status` and, if it is 'ok', the weighing columns.

    Invalid lines get the first applicable status out of 'blank', 'header', 'field_count',
    'bad_value' and 'missing_value'. Malformed input never fails the query.
    """
    line = col("raw_line")
    # Limit the split: one extra field is enough to detect a line with too many fields.
    split_df = lines_df.withColumn(
        "fields", split(line, ";", len(WEIGHINGS.columns) + 1)
    )
    fields_df = split_df.withColumns(
        {
            f"{name}_text": _extract_field(index)
            for index, name in enumerate(WEIGHINGS.columns)
        }
    )
    parsed_df = fields_df.withColumns(
        {
            name: _parse_value(col(f"{name}_text"), dtype)
            for name, dtype in WEIGHINGS.columns.items()
        }
    )
    invalid_flags = [
        isnotnull(f"{name}_text") & isnull(name) for name in WEIGHINGS.columns
    ]
    missing_flags = [isnull(name) for name in REQUIRED_FIELDS]
    status = (
        when(line.isNull() | (trim(line) == ""), "blank")
        .when(col("weighing_id_text") == "weighing_id", "header")
        .when(size("fields") != len(WEIGHINGS.columns), "field_count")
        .when(greatest(*invalid_flags), "bad_value")
        .when(greatest(*missing_flags), "missing_value")
        .otherwise(STATUS_OK)
    )
    is_valid = col("line_status") == STATUS_OK
    return parsed_df.withColumn("line_status", status).select(
        *lines_df.columns,
        "line_status",
        *[when(is_valid, col(name)).alias(name) for name in WEIGHINGS.columns],
    )


def _extract_field(index: int) -> Column:
    """Return the trimmed field, or null if it is empty or 'NULL' (case-insensitive)."""
    text = trim(get("fields", index))
    return when(~lower(text).isin("", "null"), text)


def _parse_value(text: Column, dtype: str) -> Column:
    """Cast `text` to `dtype`, returning null if it is malformed or overflows the type."""
    value = when(text.rlike(rf"\A{_TYPE_PATTERNS[dtype]}\z"), text.try_cast(dtype))
    return when(is_finite(value), value) if dtype == "double" else value
