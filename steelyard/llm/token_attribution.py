"""Count tokens per field or section of a document by encoding the whole document once.

Encoding sections separately gives wrong counts, since tokens can cross section boundaries. Instead,
each token's character span is interval-joined with the section spans, and a configurable rule
assigns a token that overlaps several sections to exactly one. Section counts therefore always sum
to the document total. Both sides of the join are sorted within a row, so no shuffle is needed.
"""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
)

from steelyard.llm.texts import (
    WorkerSingleton,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_row_slices,
    to_string_list,
)

# Pre-tokenization pattern for byte-level BPE. `(?:\s{256})*` does not affect matches; it keeps
# the regex engine's stack small on very long runs of whitespace.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"

# A token that overlaps several sections is assigned to the one containing its first character, its
# last character, or most of its characters (ties go to the earliest section).
CROSSING_RULES = ("first", "last", "most")

COUNTS_SCHEMA = (
    "doc_id bigint, section_no bigint, section string, start bigint, end bigint, "
    "n_tokens bigint, n_crossing bigint, doc_tokens bigint"
)


def field_sections(fields: Mapping[str, Column], separator: str = "\n") -> Column:
    """Build document sections from named fields, appending `separator` to each non-null field."""
    terminated = {name: concat(text, lit(separator)) for name, text in fields.items()}
    return array(
        *[_section_struct(lit(name), text) for name, text in terminated.items()]
    )


def prose_sections(text: Column) -> Column:
    """Split text into a `lead` section (the first sentence) and one `paragraph` per later line."""
    lead = regexp_extract(text, r"^[^\n]*?(?:[.!?] +|\n|\z)", 0)
    lines = regexp_extract_all(substr(text, length(lead) + 1), lit(r"[^\n]+\n*|\n+"), 0)
    paragraphs = transform(lines, lambda line: _section_struct(lit("paragraph"), line))
    return concat(array(_section_struct(lit("lead"), lead)), paragraphs)


def attribute_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_file: str | Path,
    crossing_rule: str = "most",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row of token counts per section, using the byte-level vocabulary in `ranks_file`.

    `sections` is an array of (`name`, `text`) structs whose texts concatenate to form the document.
    A section spans `start` to `end`, in code points. It is assigned `n_tokens` of the `doc_tokens`,
    of which `n_crossing` also overlap another section. A token that contains part of a character
    spans that whole character.

    Null text is treated as empty, and empty sections get no tokens. A row with null or no sections
    yields one empty, unnamed section. `doc_id` is passed through, so it may be null or duplicated;
    other columns are ignored.
    """
    if crossing_rule not in CROSSING_RULES:
        raise ValueError(f"the crossing rule must be one of {CROSSING_RULES}")
    ranks = Path(ranks_file).read_bytes()
    vocabulary = WorkerSingleton(docs.sparkSession, _Vocabulary, ranks, split_pattern)
    fallback = array(_section_struct(lit(None).cast("string"), lit("")))
    return (
        docs.select(col("doc_id").cast("bigint"), sections.alias("sections"))
        .withColumn(
            "sections", when(size("sections") > 0, col("sections")).otherwise(fallback)
        )
        .mapInArrow(
            partial(_count_section_tokens, vocabulary=vocabulary, rule=crossing_rule),
            COUNTS_SCHEMA,
        )
    )


def _section_struct(name: Column, text: Column) -> Column:
    return struct(name.alias("name"), text.alias("text"))


class _Vocabulary:
    def __init__(self, ranks_data: bytes, split_pattern: str):
        lines = map(bytes.split, ranks_data.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        # Per token ID: how many characters start in the token, and whether it starts mid-character.
        self._begun, self._inside = np.zeros((2, max(ranks.values()) + 1), np.int64)
        for token, rank in ranks.items():
            is_continuation = [byte >> 6 == 0b10 for byte in token]
            self._begun[rank], self._inside[rank] = is_continuation.count(False), any(
                is_continuation[:1]
            )

    def spans(self, documents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets in the concatenated `documents`."""
        encode = partial(self._encoding.encode_to_numpy, disallowed_special=())
        ids = np.concatenate([encode(document) for document in documents])
        offsets = lengths_to_offsets(self._begun[ids])
        return offsets[:-1] - self._inside[ids], offsets[1:]


def _count_section_tokens(
    batches: Iterator[pa.RecordBatch], vocabulary: WorkerSingleton, rule: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sections = batch["sections"]
        sizes = pc.binary_length(sections.values.field("text")).fill_null(0).to_numpy()
        for rows in iter_row_slices(
            np.diff(lengths_to_offsets(sizes)[sections.offsets.to_numpy()])
        ):
            yield _count(batch[rows], vocabulary.get(), rule)


def _count(docs: pa.RecordBatch, vocabulary: _Vocabulary, rule: str) -> pa.RecordBatch:
    sections = docs["sections"].flatten()
    texts = to_string_list(sections.field("text").fill_null(""))
    n_sections = docs["sections"].value_lengths().to_numpy()
    doc_offsets = lengths_to_offsets(n_sections)
    doc_idx = lengths_to_parent_indices(n_sections)
    boundaries = lengths_to_offsets([len(text) for text in texts])

    starts, ends = vocabulary.spans(
        ["".join(texts[a:b]) for a, b in zip(doc_offsets, doc_offsets[1:])]
    )
    token_sections, crossing = _assign_tokens_to_sections(
        starts, ends, boundaries, rule
    )
    token_counts = np.bincount(token_sections, minlength=len(texts))
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "section_no": np.arange(len(texts)) - doc_offsets[doc_idx],
            "section": sections.field("name"),
            "start": boundaries[:-1] - boundaries[doc_offsets[doc_idx]],
            "end": boundaries[1:] - boundaries[doc_offsets[doc_idx]],
            "n_tokens": token_counts,
            "n_crossing": np.bincount(token_sections[crossing], minlength=len(texts)),
            "doc_tokens": np.add.reduceat(token_counts, doc_offsets[:-1])[doc_idx],
        }
    )


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section and the indices of boundary-crossing tokens (interval join)."""
    assigned = np.searchsorted(boundaries, starts, "right") - 1
    crossing = np.flatnonzero(ends > boundaries[assigned + 1])
    counts = np.searchsorted(boundaries, ends[crossing]) - assigned[crossing]
    token = np.repeat(crossing, counts)
    section = concat_ranges(assigned[crossing], counts)
    overlap_start = np.maximum(starts[token], boundaries[section])
    overlap = np.minimum(ends[token], boundaries[section + 1]) - overlap_start
    sort_key = {"first": section, "last": -section, "most": -overlap}[rule]
    assigned[crossing] = section[np.lexsort((sort_key, token))][
        lengths_to_offsets(counts)[:-1]
    ]
    return assigned, crossing
