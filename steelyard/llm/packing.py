"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's tokens are feature-hashed into a vector and projected to a few dimensions. Its
Hilbert index in that space is the sort key, so documents with similar tokens end up near each
other. The sorted documents are concatenated into one stream and split into fixed-length sequences.

Texts are tokenized once and their token ids are shuffled once, range-partitioned by key. Skewed
keys are safe because `Ordering` also partitions by document id.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from steelyard.llm.learning import sigmoid
from steelyard.llm.texts import (
    WorkerSingleton,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_row_slices,
    mix_hash64,
    to_struct_array,
    make_text_udf,
)
from steelyard.llm.tokenizing import ENCODING_SLICE_BYTES, broadcast_encoder
from steelyard.operators.ordering import Ordering, sum_fold
from steelyard.workspace import materialize

HASHED_DIMENSIONS = 512
CURVE_DIMENSIONS = 4
BITS_PER_DIMENSION = 15

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, curve_key bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), append `end_id` to each and split at sequence boundaries.

    Returns one row per piece. A piece holds `length` of its document's `doc_tokens` tokens,
    beginning at `start`, and is placed at `offset` in sequence `sequence_id`. `ids` stores the
    token ids as little-endian uint32. Sequences are numbered from 0, and all but the last are full.

    A null or empty text yields only `end_id`, and a long one spans sequences. Ties on the sort key
    are broken by `doc_id`, nulls first. Rows are deduplicated on id and text. Other columns are
    ignored. Empty input returns an empty result.
    """
    max_token_id = max(
        end_id, *Tokenizer.from_file(str(tokenizer_file)).get_vocab().values()
    )
    id_type = np.min_scalar_type(max_token_id)
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    encode_udf = make_text_udf(
        partial(_encode, encoder=encoder, end_id=end_id, id_type=id_type, seed=seed),
        "curve_key bigint, doc_tokens bigint, ids binary",
        ENCODING_SLICE_BYTES,
    )
    encoded = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("text_hash"),
        encode_udf("text").alias("encoded"),
    )
    materialized = materialize(
        encoded.select("doc_id", "text_hash", "encoded.*"), "token-ids"
    )
    ordering = Ordering.fit(materialized, [], by=["curve_key", "doc_id", "text_hash"])
    with_positions = ordering.running(
        materialized, before={"position": sum_fold(col("doc_tokens"))}
    )
    return with_positions.mapInArrow(
        partial(_split_at_sequence_boundaries, size=sequence_length, id_type=id_type),
        PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, unpadded `length` and padded `ids`.

    A sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded = rpad("ids", 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = bit_count("length") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of integer coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits now form the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _compute_curve_keys(ids: np.ndarray, lengths: np.ndarray, seed: int) -> np.ndarray:
    hashes = mix_hash64(np.arange(int(ids.max()) + 1, dtype=np.uint64)) >> np.uint64(40)
    buckets = (hashes % HASHED_DIMENSIONS).astype(np.int32)
    counts = np.bincount(
        lengths_to_parent_indices(lengths) * HASHED_DIMENSIONS + buckets[ids],
        minlength=len(lengths) * HASHED_DIMENSIONS,
    )
    unit_vectors = np.sqrt(counts.reshape(len(lengths), -1) / lengths[:, None])
    directions = np.random.default_rng(seed).normal(
        size=(CURVE_DIMENSIONS, HASHED_DIMENSIONS)
    )
    # Sum row by row so that a document's key does not depend on the other rows in its slice.
    points = np.column_stack(
        [(unit_vectors * direction).sum(axis=1) for direction in directions]
    )
    cells = sigmoid(points) * (2**BITS_PER_DIMENSION - 1)
    return hilbert_keys(cells, BITS_PER_DIMENSION)


def _as_binary(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _encode(
    texts: pa.Array, encoder: WorkerSingleton, end_id: int, id_type: np.dtype, seed: int
) -> pa.StructArray:
    encoded = encoder.get().encode(texts)
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy().astype(id_type), offsets[1:], end_id)
    lengths = np.diff(offsets).astype(np.int64) + 1
    return to_struct_array(
        curve_key=_compute_curve_keys(ids, lengths, seed),
        doc_tokens=lengths,
        ids=_as_binary(ids, lengths),
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], size: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents wherever their positions in the token stream cross a multiple of `size`."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["doc_tokens"].to_numpy()):
            docs = batch[row_slice]
            token_counts = docs["doc_tokens"].to_numpy()
            starts = docs["position"].fill_null(0).to_numpy()
            ends = starts + token_counts
            piece_counts = (ends - 1) // size - starts // size + 1
            doc_indices = lengths_to_parent_indices(piece_counts)
            sequence_ids = concat_ranges(starts // size, piece_counts)
            positions = np.maximum(starts[doc_indices], sequence_ids * size)
            lengths = (
                np.minimum(ends[doc_indices], (sequence_ids + 1) * size) - positions
            )
            ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": positions - starts[doc_indices],
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": positions - sequence_ids * size,
                    "curve_key": docs["curve_key"].take(doc_indices),
                    "ids": _as_binary(ids.astype("<u4"), lengths),
                }
            )
