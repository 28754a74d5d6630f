"""Predicates and column expressions for the matrix code of a carcass record."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, translate, trim, when


def lacks_code() -> Column:
    """Check for a null code. Empty strings and placeholders are scanner output, so not missing."""
    return col("matrix_karkas").isNull()


def latest_code_agg() -> Column:
    """Aggregate to the `dt_created` and `matrix_karkas` of the latest record with a non-null code.

    Timestamp ties are broken by taking the greatest code.
    """
    return F.max(when(~lacks_code(), struct("dt_created", "matrix_karkas")))


def clean_code(code: Column) -> Column:
    """Normalize a code by trimming spaces and uppercasing ASCII letters.

    `upper` is not used because it would also merge codes that differ in non-ASCII letters.
    """
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)


def code_class(code: Column) -> Column:
    """Classify a code's scan quality as missing, blank, garbled, untidy or plain."""
    return (
        when(code.isNull(), "missing")
        .when(trim(code) == "", "blank")
        .when(code.rlike(r"[^\x20-\x7E]"), "garbled")
        .when((trim(code) != code) | code.rlike("[a-z]"), "untidy")
        .otherwise("plain")
    )
