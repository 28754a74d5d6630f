"""Running aggregates over ordered rows that spread each large key across multiple tasks.

A window over `partitionBy("scale_no")` sorts a scale's whole history in a single task. An
`Ordering` instead range-partitions the rows into blocks of similar size. A window runs within each
block, and the key's other blocks contribute through a table with one partial aggregate per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    inline,
    lit,
    rank,
    row_number,
    shiftleft,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from steelyard.operators.skew import SAMPLES_PER_BLOCK, sample_for_boundaries

_BLOCK_COL = "_block"
_POSITION_COL = "_position"
_OUTSIDE_COL = "_outside"
_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` that ignores nulls and supports merging two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_fold(value: Column) -> Fold:
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def least(value: Column) -> Fold:
    return Fold(value, F.min, F.least)


def max_fold(value: Column) -> Fold:
    return Fold(value, F.max, greatest)


@dataclass(frozen=True)
class Ordering:
    """A sort order on the `by` columns within each `keys` group, with block boundaries as JSON.

    Keys must be non-null, and rows that are equal in all these columns must be exact duplicates.
    """

    keys: Sequence[str]
    by: Sequence[str]
    cuts: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
        size: int | None = None,
    ) -> Ordering:
        """Sample boundaries that split `df` about evenly. An estimated `size` avoids a count."""
        samples = sort_array(collect_list(struct(*keys, *by)))
        boundaries = F.filter(samples, lambda _, index: index % SAMPLES_PER_BLOCK == 0)
        boundaries_json = transform(
            boundaries, lambda boundary: to_json(boundary, _EXACT_JSON)
        )
        return cls(
            keys, by, sample_for_boundaries(df, size).agg(boundaries_json).first()[0]
        )

    def running(
        self,
        df: DataFrame,
        before: Mapping[str, Fold] | None = None,
        after: Mapping[str, Fold] | None = None,
    ) -> DataFrame:
        """Add a column per fold, aggregating the key's rows strictly `before` or `after` each row.

        Rows are deduplicated before aggregation, which usually needs no extra shuffle.
        """
        specs = [
            _DirectedFold(name, fold, asc) for name, fold in (before or {}).items()
        ]
        specs += [
            _DirectedFold(name, fold, desc) for name, fold in (after or {}).items()
        ]
        partition_cols = [*self.keys, _BLOCK_COL]
        blocks_df = self._with_block(self._prepared(df))
        # Sorting by all scalar columns gives both branches below the same input, so they share one
        # scan and one shuffle. Binary and nested columns are large, so keep them out of the second.
        scalar_cols = [
            name for name, dtype in df.dtypes if dtype != "binary" and "<" not in dtype
        ]
        sort_cols = dict.fromkeys(
            [*self.by, *(name for name in scalar_cols if name not in self.keys)]
        )
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(specs[0].direction, sort_cols)
        )
        is_first = row_number().over(window) == rank().over(window)
        deduped = blocks_df.withColumn("_is_first_copy", is_first).filter(
            "_is_first_copy"
        )

        within_block = deduped.withColumns(
            {s.name: s.so_far(s.fold.value, partition_cols, self.by) for s in specs}
        )
        cross_block = self._other_blocks(deduped, specs)
        return within_block.join(broadcast(cross_block), partition_cols, "left").select(
            *df.columns,
            *[
                s.fold.combine(col(s.name), col(_OUTSIDE_COL)[s.name]).alias(s.name)
                for s in specs
            ],
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        # Boundaries cannot split duplicates. If they fill a block, deduplicate on the map side.
        if len(set(self.cuts)) < len(self.cuts):
            df = df.distinct()
        # The joins imply this filter for one branch. Applying it to both enables shuffle reuse.
        for key in self.keys:
            df = df.filter(col(key).isNotNull())
        return df

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add a block id, the number of boundaries at or before the row, by bitwise binary search."""
        schema = df.select(*self.keys, *self.by).schema.toNullable()
        sort_key = struct(*self.keys, *self.by).cast(schema)
        df = df.withColumns({_POSITION_COL: sort_key, _BLOCK_COL: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = _array_literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)], schema)
            in_upper_half = (
                get(midpoints, _BLOCK_COL) <= col(_POSITION_COL)
            ).eqNullSafe(True)
            df = df.withColumn(
                _BLOCK_COL,
                shiftleft(_BLOCK_COL, 1).bitwiseOR(in_upper_half.cast("int")),
            )
        return df.drop(_POSITION_COL)

    def _other_blocks(self, df: DataFrame, specs: Sequence[_DirectedFold]) -> DataFrame:
        """For each key and block, aggregate the key's preceding blocks in each fold's direction.

        Only keys containing a boundary span multiple blocks, and a block overlaps at most two such
        keys. The result therefore has at most two rows per block, regardless of key cardinality.
        """
        if self.keys:
            keys = array_distinct(
                _array_literal(self.cuts, df.select(*self.keys).schema)
            )
            boundary_keys = df.sparkSession.range(0, 1, 1, 1).select(inline(keys))
            df = df.join(broadcast(boundary_keys), list(self.keys))
        block_aggs = df.groupBy(*self.keys, _BLOCK_COL).agg(
            *[spec.fold.aggregate(spec.fold.value).alias(spec.name) for spec in specs]
        )
        running_aggs = [
            s.so_far(col(s.name), self.keys, [_BLOCK_COL]).alias(s.name) for s in specs
        ]
        return block_aggs.select(
            *self.keys, _BLOCK_COL, struct(*running_aggs).alias(_OUTSIDE_COL)
        )


@dataclass(frozen=True)
class _DirectedFold:
    """A fold with its output column name and sort direction."""

    name: str
    fold: Fold
    direction: Callable[[str], Column]

    def so_far(
        self, value: Column, partition_cols: Sequence[str], by: Sequence[str]
    ) -> Column:
        """Aggregate `value` over the partition's preceding rows, in this fold's sort direction."""
        window = Window.partitionBy(*partition_cols).orderBy(*map(self.direction, by))
        return self.fold.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _array_literal(boundaries: Sequence[str], schema: StructType) -> Column:
    """Convert JSON boundaries to an array of structs, which Spark parses once during planning."""
    return from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(schema), _EXACT_JSON)
