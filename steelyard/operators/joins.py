"""Efficient joins for large tables, including those with heavily skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from steelyard.operators.ordering import Ordering, max_fold, least
from steelyard.operators.skew import (
    SAMPLES_PER_BLOCK,
    sample_for_boundaries,
    estimate_row_count,
)
from steelyard.session import get_shuffle_partitions
from steelyard.workspace import materialize

# Maximum number of rows to broadcast: tens of megabytes for numeric columns.
MAX_BROADCAST_ROWS = 500_000

# Candidate range widths (2**bits ids) for covering a set of ids, finest first.
RANGE_BITS = (0, 8, 16, 24, 32)

# Maximum number of range predicates to push down to a scan.
FILTER_RANGES = 64

_SALT_COL = "_salt"


def near_ids(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Prefilter `rows` before a shuffle, keeping at least those whose integer `key` is in `wanted`.

    There may be too many ids to broadcast, but sequentially assigned ids cluster in few ranges.
    The finest ranges within each limit are used: a few dozen as a pushdown filter for page
    skipping, and many more in a broadcast semi join. If no range width fits, all rows are kept.
    """
    estimates = [approx_count_distinct(shiftright(key, bits)) for bits in RANGE_BITS]
    range_counts = dict(zip(RANGE_BITS, wanted.agg(*estimates).first()))
    coarse_bits, fine_bits = (
        next(
            (bits for bits, count in range_counts.items() if count <= max_ranges), None
        )
        for max_ranges in (min(FILTER_RANGES, max_broadcast_rows), max_broadcast_rows)
    )

    def get_ranges(bits: int) -> DataFrame:
        return wanted.select(shiftright(key, bits).alias("_range")).dropna().distinct()

    if coarse_bits is not None:
        bounds = [
            (n << coarse_bits, (n + 1 << coarse_bits) - 1)
            for (n,) in get_ranges(coarse_bits).collect()
        ]
        predicates = [col(key).between(lower, upper) for lower, upper in bounds]
        rows = rows.filter(reduce(operator.or_, predicates, lit(False)))
    if fine_bits != coarse_bits:
        in_range = shiftright(key, fine_bits) == col("_range")
        rows = rows.join(broadcast(get_ranges(fine_bits)), in_range, "semi")
    return rows


def summary_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Materialize `summary`, which has one numeric row per key, and join `rows` to it."""
    return size_aware_join(
        rows, materialize(summary, "summary"), keys, how, max_broadcast_rows
    )


def size_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner or left join `rows` to a materialized `lookup` with one numeric row per key.

    Counts `lookup` and broadcasts it if small enough; otherwise falls back to `lookup_join`.
    """
    if lookup.count() <= max_broadcast_rows:
        return rows.join(broadcast(lookup), list(keys), how)
    return lookup_join(rows, lookup, keys, how)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` to a `lookup` with one row per key, salting hot keys.

    Spark's skew join handling does not apply when an input or the next step aggregates on the
    join key, which is the usual case here. Instead, keys with enough rows to fill a block are
    salted, and their lookup rows are replicated for each salt value.
    """
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    key_counts = sample_for_boundaries(rows).groupBy(key_hash).count()
    hot_hashes = [
        row[0] for row in key_counts.filter(col("count") > SAMPLES_PER_BLOCK).collect()
    ]
    if not hot_hashes:
        return rows.join(lookup, list(keys), how)
    num_salts = when(
        key_hash.isin(hot_hashes), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # Unlike a random salt, this one is deterministic across task retries.
    salted = rows.withColumn(
        _SALT_COL, pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated = lookup.withColumn(_SALT_COL, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def as_of_join(
    rows: DataFrame,
    keys: Sequence[str],
    is_event: Column,
    earlier: Sequence[str | Column],
    later: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Match each distinct non-event row to the nearest events with the same key, by `dt_created`.

    The `earlier` column is a struct of the timestamp and `earlier` fields of the last event at or
    before the row, with ties going to the greatest struct. The `later` column likewise holds the
    first event after the row, with ties going to the smallest. Each is null if no event matches.

    `rows` holds both sides, which are sorted together rather than paired, so the work is linear.
    """

    def build_event(fields: Sequence[str | Column]) -> Column:
        return when(is_event, struct("dt_created", *fields))

    # Events sort first within a timestamp. The remaining columns break any other ties.
    tiebreakers = [name for name in rows.columns if name not in (*keys, "dt_created")]
    flagged = rows.withColumn("asks", ~is_event)
    ordering = Ordering.fit(
        flagged, keys, ["dt_created", "asks", *tiebreakers], estimate_row_count(rows)
    )
    matched = ordering.running(
        flagged,
        before={"earlier": max_fold(build_event(earlier))},
        after=None if later is None else {"later": least(build_event(later))},
    )
    return matched.filter("asks").drop("asks")
