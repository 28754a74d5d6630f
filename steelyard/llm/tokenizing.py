"""Tokenize whole texts with a `tokenizers` file, encoding each distinct word only once."""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from steelyard.llm.texts import (
    WorkerSingleton,
    Words,
    to_list_array,
    lengths_to_offsets,
    to_string_list,
    make_text_udf,
)

# Larger slices contain more duplicates of each word, so deduplication saves more work.
ENCODING_SLICE_BYTES = 4 << 20

# Words per worker in the token ID cache (about 100 MB). Words over the length limit are not cached.
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 40
WORDS_PER_CALL = 5_000

# For words made of Latin letters and trailing punctuation, the two parts are looked up separately.
# The dotted capital I is excluded because its lowercase form ends in a combining mark.
LATIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-įı-ſ]+$"
TRAILING_PUNCTUATION = '!"#$%&)*,-.:;?]'

PROBE_WORDS = ("The", "dog's", "Über,", "naïve?!", "3.14", "(end).")


def resolve_vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Encoder:
    """Produces the same token IDs as `Tokenizer.encode(text, add_special_tokens=False)`.

    If the tokenizer drops whitespace, lowercases, and splits letters from punctuation, texts are
    encoded word by word using a cache. Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        probe = pa.array(
            [separator.join(PROBE_WORDS) for separator in (" ", "\n", " \t\r\n")]
        )
        self._works_by_word = self._by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_word(texts) if self._works_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [
            encode(text, add_special_tokens=False).ids for text in to_string_list(texts)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        parts = _split_trailing_punctuation(words.distinct).dictionary_encode()
        part_tokens = self._look_up(to_string_list(parts.dictionary)).take(
            parts.indices
        )
        word_tokens = to_list_array(
            part_tokens.values, part_tokens.offsets.to_numpy()[::2]
        ).take(words.codes)
        return to_list_array(
            word_tokens.values,
            word_tokens.offsets.to_numpy()[lengths_to_offsets(words.per_text)],
        )

    def _look_up(self, words: Sequence[str]) -> pa.ListArray:
        encoded = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + WORDS_PER_CALL]
            if len(self._remembered) > REMEMBERED_WORDS:
                self._remembered.clear()
            for i, ids in zip(
                batch_indices, self._encode_words([words[i] for i in batch_indices])
            ):
                encoded[i] = ids
                if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                    self._remembered[words[i]] = ids
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return to_list_array(
            np.frombuffer(b"".join(encoded), np.uint32), lengths_to_offsets(sizes // 4)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32).tobytes()
        offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        return [ids[start:end] for start, end in zip(offsets, offsets[1:])]


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its ASCII-lowercased stem and its trailing punctuation.

    A word whose stem is not all Latin letters is returned unchanged, followed by an empty string.
    """
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    is_latin = pc.match_substring_regex(stems, LATIN_LETTERS)
    normalized = pc.if_else(is_latin, pc.ascii_lower(words), words)
    stem_sizes = pc.if_else(
        is_latin, pc.binary_length(stems), pc.binary_length(words)
    ).to_numpy()
    lengths = np.column_stack(
        [stem_sizes, pc.binary_length(words).to_numpy() - stem_sizes]
    ).ravel()
    offsets = pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32))
    return pa.StringArray.from_buffers(len(lengths), offsets, normalized.buffers()[2])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | Path
) -> WorkerSingleton:
    """Create a per-worker `Encoder`. The file is read on the driver, so executors don't need it."""
    return WorkerSingleton(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def token_count(text: Column | str, tokenizer_file: str | Path) -> Column:
    """Return the number of tokens in the whole text, or 0 for null."""
    encoder = broadcast_encoder(SparkSession.active(), tokenizer_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return encoder.get().encode(texts).value_lengths().cast(pa.int64())

    return make_text_udf(count_tokens, "bigint", ENCODING_SLICE_BYTES)(text)
