"""Exact similarity join for documents with too many index candidates to enumerate as pairs.

Prefix and positional filtering (Xiao et al., 2008) first prunes documents that cannot match one in
another component, such as those that only share a passage. The rest are partitioned into regions
that no edge crosses. Within a region, documents outside the largest component are compared with
all of its documents, in blocks of bounded size. Only edges between components are emitted.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from steelyard.operators.components import connected_components
from steelyard.operators.joins import summary_join
from steelyard.workspace import materialize

# Approximate block size in shingles, or in rows when the documents are short.
BLOCK_SHINGLES = 1 << 19
BLOCK_ROWS = 1024

SHINGLES_PER_PRODUCT = 2048


def link_dense_components(docs: DataFrame, threshold_pct: int) -> DataFrame:
    """Return component pairs `a`, `b` with documents of Jaccard similarity >= `threshold_pct`.

    `docs` has one row per `vertex`, with its current `component` and its distinct `shingles`.
    """
    sized_docs = docs.withColumn("size", F.size("shingles").cast("bigint"))
    regions = connected_components(_build_prefix_edges(sized_docs, threshold_pct)).toDF(
        "vertex", "region"
    )
    region_docs = materialize(sized_docs.join(regions, "vertex"), "regions")
    load = F.sum(col("size") + BLOCK_SHINGLES // BLOCK_ROWS).alias("load")
    block_plans = (
        region_docs.groupBy("region", "component")
        .agg(load)
        .groupBy("region")
        .agg(
            max_by("component", "load").alias("main"),
            ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("outer"),
            ceil(F.sum("load") / BLOCK_SHINGLES).alias("whole"),
        )
    )
    candidates = summary_join(
        region_docs, block_plans.filter(col("outer") > 0), ["region"]
    )
    return (
        _group_by_block_pair(
            candidates.filter(col("component") != col("main")), own="outer", met="whole"
        )
        .cogroup(_group_by_block_pair(candidates, own="whole", met="outer"))
        .applyInArrow(
            lambda left, right: _link_block_pair(left, right, threshold_pct),
            "a bigint, b bigint",
        )
    )


def _build_prefix_edges(docs: DataFrame, threshold_pct: int) -> DataFrame:
    """Build edges that transitively connect every candidate pair from different components.

    Such a pair can only share shingles that occur in multiple components. In ascending document
    frequency order, its first shared shingle must leave enough shingles on both sides to meet the
    threshold. Each shingle of a document therefore has a `reach`: the size of the largest match
    for which it could be the first shared shingle. The size of the smaller document must not
    exceed either document's `reach`.
    """
    postings = docs.select(
        "vertex", "component", "size", explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") != F.max("component")
    doc_freqs = postings.groupBy("shingle").agg(
        when(spans_components, count("*")).alias("holders")
    )
    frequency_window = Window.partitionBy("vertex").orderBy(desc("holders"), "shingle")
    remaining = col("remaining").cast("bigint")
    size = col("size")
    prefixes = materialize(
        summary_join(postings, doc_freqs.dropna(), ["shingle"])
        .withColumn("remaining", row_number().over(frequency_window))
        .filter(100 * remaining >= threshold_pct * size)
        .withColumn(
            "reach", floor(remaining * (100 + threshold_pct) / threshold_pct) - size
        )
        .select("shingle", "size", "reach", "vertex"),
        "prefixes",
    )
    hubs = (
        prefixes.filter(size <= col("reach"))
        .groupBy("shingle")
        .agg(F.min("size").alias("smallest"), F.min("vertex").alias("b"))
    )
    return (
        summary_join(prefixes, hubs, ["shingle"])
        .filter(
            (col("smallest") <= least("size", "reach")) & (col("vertex") != col("b"))
        )
        .select(col("vertex").alias("a"), "b")
        .distinct()
    )


def _group_by_block_pair(rows: DataFrame, own: str, met: str) -> GroupedData:
    """Hash-partition `rows` into `own` blocks and replicate them to the other side's `met` blocks."""
    block_ids = {
        own: pmod(xxhash64("vertex"), col(own)),
        met: explode(sequence(lit(0), col(met) - 1)),
    }
    # Re-alias the columns to avoid ambiguous references between the two sides of the cogroup.
    return (
        rows.toDF(*rows.columns)
        .withColumns(block_ids)
        .groupBy("region", "outer", "whole")
    )


def _link_block_pair(left: pa.Table, right: pa.Table, threshold_pct: int) -> pa.Table:
    """Find component edges between two blocks, using matrix products for intersection sizes."""
    shingle_sets = [block["shingles"].combine_chunks() for block in (left, right)]
    shared_shingles = np.intersect1d(
        *[side.flatten().to_numpy() for side in shingle_sets]
    )
    coordinates = [
        (
            pc.list_parent_indices(side).to_numpy(),
            pc.index_in(side.flatten(), pa.array(shared_shingles))
            .fill_null(-1)
            .to_numpy(),
        )
        for side in shingle_sets
    ]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_shingles), SHINGLES_PER_PRODUCT):
        width = min(SHINGLES_PER_PRODUCT, len(shared_shingles) - start)
        incidence_matrices = [
            np.zeros((len(side), width), np.float32) for side in shingle_sets
        ]
        for matrix, (rows, columns) in zip(incidence_matrices, coordinates):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence_matrices[0] @ incidence_matrices[1].T).astype(np.int32)

    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    left_rows, right_rows = np.nonzero(
        (100 + threshold_pct) * overlaps >= threshold_pct * size_sums
    )
    edges = pa.table(
        {
            "a": left["component"].take(left_rows),
            "b": right["component"].take(right_rows),
        }
    )
    cross_component_edges = edges.filter(pc.field("a") != pc.field("b"))
    return cross_component_edges.group_by(["a", "b"], use_threads=False).aggregate([])
