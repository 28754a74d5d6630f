"""Utilities for processing texts within a task as size-bounded slices and flat arrays.

Slices contain whole texts, so task memory scales with the longest text rather than the row count.
Operations that need several per-character arrays process long texts in chunks via `stretches`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024

# Sized so that a slice of typical texts fits in one chunk.
STRETCH_CHARACTERS = SLICE_BYTES * 5 // 4

# Several copies of each Arrow batch are held off-heap. Spark's default size is eight times this.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

# An odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to `BATCH_BYTES`, unless the session already configures one."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_row_slices(
    sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most `SLICE_ROWS` rows and about `slice_bytes` bytes each."""
    slice_ids = (
        lengths_to_offsets(sizes + slice_bytes // SLICE_ROWS)[:-1] // slice_bytes
    )
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return starmap(slice, pairwise([0, *boundaries.tolist(), len(sizes)]))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (
        texts[rows]
        for rows in iter_row_slices(pc.binary_length(texts).to_numpy(), slice_bytes)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column."""
    configure_arrow_batch_size(SparkSession.active())

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(part) for part in iter_text_slices(texts, slice_bytes)]
        )

    # Mark as nondeterministic so Spark doesn't evaluate it for a filter and again for the output.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert to a list of strings, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the concatenated texts and the text index of each code point."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return chars, lengths_to_parent_indices(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def stretches(
    texts: Sequence[str], size: int, overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `code_points` output in chunks of `size` characters plus the following `overlap`."""
    joined = "".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    for start in range(0, len(joined), size):
        end = start + size + overlap
        chars = np.frombuffer(joined[start:end].encode("utf-32-le"), np.uint32)
        yield chars, lengths_to_parent_indices(np.diff(offsets.clip(start, end)))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace, dictionary-encoded to process each distinct word once."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        split = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(split.values, "")
        encoded = split.values.filter(non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(split).filter(non_empty).to_numpy()
        word_counts = np.bincount(row_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
