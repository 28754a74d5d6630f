"""Near-duplicate document detection using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest" (2005). The steps are:

1. Convert each text to a set of word shingles, keeping one representative per distinct set.
2. In each tree, label every document with a few MinHash digits and sort the labels. Descend each
   root bucket until at most `leaf_size` documents share a prefix. Documents in the same leaf are
   candidate pairs, as are those adjacent in sort order, which share the longest prefixes.
3. Verify candidates against their full shingle sets and compute connected components.
4. Not all pairs are compared in dense buckets that had to be split, so `link_dense_components`
   finds every remaining edge between their components.

An edge is therefore missed only if its documents share no root in any tree. With the defaults, that
probability is five in a million at the similarity threshold, and far lower above it. Labels are
range-partitioned so that a large group is spread across tasks, and each document has a bounded
number of candidates per tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    inline,
    min_by,
    size,
    xxhash64,
)

from steelyard.llm.crowds import link_dense_components
from steelyard.llm.texts import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    to_struct_array,
    make_text_udf,
)
from steelyard.operators.components import connected_components
from steelyard.operators.joins import summary_join
from steelyard.workspace import materialize, materialize_with_cleanup

# A label is two 64-bit integers of four MinHash digits each: the root, which candidates must share,
# and the branch below it.
LABEL_DIGITS = 4
DIGIT_BITS = 16

SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, labels array<struct<root: bigint, branch: bigint>>"

# Number of Arrow batches of sorted labels that a task processes at a time.
BATCHES_PER_CHUNK = 32


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest settings. `percent` is the minimum Jaccard similarity for near duplicates."""

    shingle_words: int = 5
    percent: int = 75
    trees: int = 32
    leaf_size: int = 8
    seed: int = 0


def find_near_duplicate_groups(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Group near duplicates, returning `n_shingles`, `component_id` and `kept` per `doc_id`.

    `text` is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle width yields one shingle. A null or blank text yields none and matches nothing.

    The minimum id in each group is its `component_id` and is marked `kept`. Rows with a null id are
    dropped, and duplicate ids are resolved to the text with the smallest hash. Other columns are
    ignored. Empty input returns an empty result.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    return materialize_with_cleanup(
        docs.sparkSession,
        partial(_build_duplicate_groups, texts, forest),
        "near-duplicates",
    )


def _build_duplicate_groups(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    sketches = _sketch_documents(texts, forest)
    candidates = _find_candidate_pairs(
        sketches.filter(col("doc_id") == col("vertex")), forest
    )
    shingle_sets = _get_candidate_shingles(texts, candidates, forest)
    initial_components = connected_components(
        _verify_pairs(candidates, shingle_sets, forest.percent)
    )

    dense_vertices = candidates.filter(col("b").isNull()).select(
        col("a").alias("vertex")
    )
    current_component = coalesce("component", "vertex")
    dense_components = dense_vertices.join(
        initial_components, "vertex", "left"
    ).withColumn("component", current_component)
    extra_edges = link_dense_components(
        dense_components.join(shingle_sets, "vertex"), forest.percent
    )
    components = connected_components(
        initial_components.toDF("a", "b").unionByName(extra_edges)
    )

    min_ids = components.groupBy("component").agg(F.min("vertex").alias("least"))
    vertex_min_ids = summary_join(components, min_ids, ["component"]).select(
        "vertex", "least"
    )
    component_id = coalesce("least", "vertex")
    return summary_join(
        sketches.drop("labels"), vertex_min_ids, ["vertex"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (col("doc_id") == component_id).alias("kept"),
    )


def _deduplicate_by_doc_id(texts: DataFrame, column: str) -> DataFrame:
    return texts.groupBy("doc_id").agg(min_by(column, xxhash64("text")).alias(column))


def _sketch_documents(texts: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each document's `n_shingles`, `labels` and `vertex` (min id with equal shingles)."""
    sketch_udf = make_text_udf(partial(_compute_sketches, forest=forest), SKETCH_SCHEMA)
    deduplicated = _deduplicate_by_doc_id(
        texts.withColumn("sketch", sketch_udf("text")), "sketch"
    )
    sketches = materialize(deduplicated.select("doc_id", "sketch.*"), "sketches")
    exact_duplicates = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return summary_join(sketches, exact_duplicates, ["fingerprint"], "left").select(
        "doc_id", "n_shingles", "labels", coalesce("original", "doc_id").alias("vertex")
    )


def _find_candidate_pairs(
    representatives: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return candidate pairs `a` < `b`, plus a row with null `b` per document in a dense bucket."""
    sort_keys = ["root", "branch", "vertex"]
    pairs = (
        representatives.filter(col("n_shingles") > 0)
        .select("vertex", inline("labels"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_scan_sorted_labels, leaf_size=forest.leaf_size),
            "a bigint, b bigint",
        )
    )
    return materialize(pairs.distinct(), "candidates")


def _get_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return the full set of `shingles` for each `vertex` in `candidates`."""
    candidate_ids = candidates.select(
        explode(array("a", "b")).alias("doc_id")
    ).distinct()
    shingles_udf = make_text_udf(
        partial(_compute_shingle_sets, width=forest.shingle_words), "array<bigint>"
    )
    candidate_texts = _deduplicate_by_doc_id(
        summary_join(texts, candidate_ids, ["doc_id"]), "text"
    )
    shingle_sets = candidate_texts.select(
        col("doc_id").alias("vertex"), shingles_udf("text").alias("shingles")
    )
    return materialize(shingle_sets, "shingle-sets")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    joined = pairs.join(shingle_sets.toDF("b", "of_b"), "b").join(
        shingle_sets.toDF("a", "of_a"), "a"
    )
    overlap = size(array_intersect("of_a", "of_b")).cast("bigint")
    total_size = size("of_a").cast("bigint") + size("of_b")
    return joined.filter(
        (100 + threshold_percent) * overlap >= threshold_percent * total_size
    ).select("a", "b")


def _compute_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = lengths_to_offsets(words.per_text + width)
    stream = np.zeros(starts[-1], np.uint64)
    stream[concat_ranges(starts[:-1], words.per_text)] = word_hashes[words.codes]
    hashes = mix_hash64(stream)
    for shift in range(1, width):
        hashes = mix_hash64(hashes[:-1] + stream[shift:])

    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    shingles = hashes[concat_ranges(starts[:-1], counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = shingles != np.roll(shingles, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return to_list_array(shingles[is_new], lengths_to_offsets(is_new)[offsets])


def _compute_sketches(texts: pa.Array, forest: LSHForestConfig) -> pa.StructArray:
    shingle_sets = _compute_shingle_sets(texts, forest.shingle_words)
    shingles = shingle_sets.values.to_numpy()
    offsets = shingle_sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)

    # Multiplying by an odd number permutes the 32-bit integers.
    multipliers = (
        np.random.default_rng(forest.seed).integers(
            2**32, size=forest.trees * 2 * LABEL_DIGITS
        )
        | 1
    )
    values = (shingles >> 32).astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts)
        for multiplier in multipliers.astype(np.uint32)
    ]
    digits = np.zeros((len(texts), len(multipliers)), np.uint16)
    digits[sizes > 0] = np.transpose(min_hashes)
    roots, branches = digits.view(np.int64).reshape(-1, 2).T
    # Salt the roots per tree so that all trees can share a single sort.
    tree_salts = mix_hash64(np.arange(forest.trees, dtype=np.uint64)).view(np.int64)
    labels = to_struct_array(
        root=roots + np.tile(tree_salts, len(texts)), branch=branches
    )

    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return to_struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(fingerprints, pa.binary()),
        labels=to_list_array(labels, np.arange(len(texts) + 1) * forest.trees),
    )


def _scan_sorted_labels(
    batches: Iterator[pa.RecordBatch], leaf_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs and dense-bucket documents for each chunk of sorted labels."""
    while buffered := list(islice(batches, BATCHES_PER_CHUNK)):
        chunk = pa.Table.from_batches(buffered)
        ids, roots, branches = (
            chunk[name].to_numpy() for name in ("vertex", "root", "branch")
        )
        # Number of leading branch digits shared with the previous label, or -1 if the roots differ.
        differences = (branches[1:] ^ branches[:-1]).view(np.uint64)
        shared_digits = sum(
            differences >> np.uint64(DIGIT_BITS * n) == 0 for n in range(LABEL_DIGITS)
        )
        prefix_lengths = np.append(
            -1, np.where(roots[1:] == roots[:-1], shared_digits, -1)
        )

        # Assign each row to the shallowest node within `leaf_size`, identified by its first row.
        leaves = np.arange(len(ids))
        for depth in reversed(range(LABEL_DIGITS + 1)):
            starts = np.flatnonzero(prefix_lengths < depth)
            sizes = np.diff(starts, append=len(ids))
            fits_in_leaf = np.repeat(sizes <= leaf_size, sizes)
            leaves = np.where(fits_in_leaf, np.repeat(starts, sizes), leaves)
        for lag in range(1, max(leaf_size, 2)):
            is_candidate = (
                prefix_lengths[1:] >= 0 if lag == 1 else leaves[lag:] == leaves[:-lag]
            )
            left_ids = ids[:-lag][is_candidate]
            right_ids = ids[lag:][is_candidate]
            yield pa.record_batch(
                {
                    "a": np.minimum(left_ids, right_ids),
                    "b": np.maximum(left_ids, right_ids),
                }
            )

        # Treat the first and last root buckets as dense, since they may continue in another chunk.
        dense_ids = np.unique(
            ids[~fits_in_leaf | (roots == roots[0]) | (roots == roots[-1])]
        )
        yield pa.record_batch(
            {"a": dense_ids, "b": pa.nulls(len(dense_ids), pa.int64())}
        )
