"""Detect change points in tare levels, which indicate hook changes and re-zeroing."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from steelyard.operators.tare import hourly_median_tare
from steelyard.plant import REPORTED_SCALES

# Costs within this tolerance are treated as equal.
COST_RESOLUTION = 1e-10

_SEGMENTS_SCHEMA = (
    "scale_no int, segment_no int, first_hour timestamp_ntz, last_hour timestamp_ntz, "
    "hour_count bigint, tare_level double"
)


def segment_tare_levels(
    weighings: DataFrame, penalty: float = 0.25, scales: Sequence[int] = REPORTED_SCALES
) -> DataFrame:
    """Compute the minimum-cost segmentation of each scale's hourly median tares.

    The cost is the sum of squared deviations from the segment means plus `penalty` per segment.
    Each scale is processed in one task, which receives only its hourly series (8,760 rows a year).
    """

    def segment_scale(hourly: pd.DataFrame) -> pd.DataFrame:
        hourly = hourly.sort_values("hour_start", ignore_index=True)
        scale = hourly.scale_no[0]
        hours = hourly.hour_start
        values = hourly.median_tarra.to_numpy()
        return pd.DataFrame(
            (
                scale,
                segment_no,
                hours[start],
                hours[end - 1],
                end - start,
                values[start:end].mean(),
            )
            for segment_no, (start, end) in enumerate(
                pairwise(find_optimal_boundaries(values, penalty)), 1
            )
        )

    medians = hourly_median_tare(weighings, scales)
    return medians.groupBy("scale_no").applyInPandas(segment_scale, _SEGMENTS_SCHEMA)


def find_optimal_boundaries(values: np.ndarray, penalty: float) -> list[int]:
    """Return the minimum-cost segment boundaries, from 0 to `len(values)`.

    Uses dynamic programming with pruning. Ties favour fewer segments, then earlier boundaries.
    """
    n = len(values)
    cost = np.zeros(n + 1)
    segment_count = np.zeros(n + 1)
    next_boundary = np.zeros(n, dtype=int)
    max_end = n
    for start in reversed(range(n)):
        ends = np.arange(start + 1, max_end + 1)
        shifted = values[start:max_end] - values[start]
        total_costs = (
            np.cumsum(shifted**2)
            - np.cumsum(shifted) ** 2 / (ends - start)
            + cost[ends]
        )
        min_cost = np.nanmin(total_costs)
        tied_ends = ends[total_costs <= min_cost + COST_RESOLUTION]
        next_boundary[start] = tied_ends[np.argmin(segment_count[tied_ends])]
        cost[start], segment_count[start] = (
            min_cost + penalty,
            segment_count[next_boundary[start]] + 1,
        )
        # Prune: an end more than `penalty` above the minimum is suboptimal for all earlier starts.
        max_end = ends[total_costs <= cost[start] + COST_RESOLUTION][-1]

    boundaries = [0]
    while boundaries[-1] < n:
        boundaries.append(int(next_boundary[boundaries[-1]]))
    return boundaries
