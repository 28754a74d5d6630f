"""Sampling and row count estimation for partitioning skewed data evenly."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from steelyard.paths import HadoopPath
from steelyard.session import get_shuffle_partitions

# Work is split into blocks that are hash-partitioned, so several per task balance the load.
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 32_768
SAMPLES_PER_BLOCK = 20

MAX_SAMPLED_FOOTERS = 16

# Target rows per task for high-cardinality aggregations, where nearly every key may be unique.
GROUPED_PER_TASK = 500_000


def num_grouping_partitions(size: int) -> int:
    """Return the number of partitions needed to group `size` rows with bounded memory per task."""
    return max(1, math.ceil(size / GROUPED_PER_TASK))


def sample_for_boundaries(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Sample about `SAMPLES_PER_BLOCK` rows per block, regardless of the input size.

    Triggers a count unless an approximate `size` is given. The sample only affects partitioning,
    never query results.
    """
    num_blocks = min(
        BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_BLOCKS
    )
    return rows.sample(
        min(1.0, num_blocks * SAMPLES_PER_BLOCK / (size or rows.count() or 1)), seed=0
    )


def estimate_row_count(rows: DataFrame) -> int | None:
    """Estimate the row count of the Parquet input files of `rows` from a sample of their footers."""
    files = sorted(path for path in rows.inputFiles() if path.endswith(".parquet"))
    if not files:
        return None
    sampled_files = files[:: math.ceil(len(files) / MAX_SAMPLED_FOOTERS)]
    counts = [
        HadoopPath(rows.sparkSession, unquote(path)).parquet_rows()
        for path in sampled_files
    ]
    return sum(counts) * len(files) // len(sampled_files)
