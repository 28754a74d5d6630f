"""Text statistics computed with built-in Spark functions only, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def text_statistics(docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return `passthrough_cols` and these counts over each row's full `text` (all 0 for null).

    - `n_words`, `n_distinct_words` and `word_chars` (the number of code points in words)
    - `n_symbols`, `n_capitals`, `n_digits` and `n_exclamations` (`!` and `?`)
    - `n_lines` (non-blank lines) and `n_dup_lines` (those that duplicate an earlier line)
    - `n_repeat_words`: words covered by a trigram that occurs more than once

    Spark computes only the counts that are used.
    """
    text = coalesce("text", lit(""))
    df = docs.select(
        struct(*passthrough_cols).alias("carried"),
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    df = df.withColumn("keys", _sorted_trigram_keys(col("words")))
    df = df.withColumn("windows", _find_repeat_candidates(col("words"), col("keys")))
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
        "n_exclamations": regexp_count("text", lit("[!?]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return df.select(
        "carried.*", *[n.cast("bigint").alias(name) for name, n in counts.items()]
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, treating 0 / 0 as 0."""
    return col(numerator) / greatest(denominator, lit(1))


def _trigram_at(words: Column, pos: Column) -> list[Column]:
    return [get(words, pos + offset) for offset in range(3)]


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high 32 bits and the position in the low."""

    def build_key(_: Column, pos: Column) -> Column:
        return shiftleft(F.hash(*_trigram_at(words, pos)).cast("bigint"), 32) + pos

    return sort_array(transform(F.slice(words, 3, size(words)), build_key))


def _find_repeat_candidates(words: Column, keys: Column) -> Column:
    """Return the text (`window`) and position (`at`) of trigrams with duplicate hashes, sorted.

    Only these few candidates are compared as strings. Sorting makes equal trigrams adjacent.
    """

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        prev_hash, next_hash = (
            shiftright(get(keys, index + step), 32) for step in (-1, 1)
        )
        return (shiftright(key, 32) == prev_hash) | (shiftright(key, 32) == next_hash)

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *_trigram_at(words, pos)).alias("window"), pos.alias("at")
        )

    return sort_array(transform(F.filter(keys, has_duplicate_hash), decode_key))


def _count_repeated_words(trigrams: Column) -> Column:
    def get_word_positions(pair: Column) -> Column:
        return array(
            *[pair[side]["at"] + i for side in ("one", "next") for i in range(3)]
        )

    next_trigrams = F.slice(trigrams, 2, size(trigrams))
    pairs = arrays_zip(trigrams.alias("one"), next_trigrams.alias("next"))
    duplicates = F.filter(
        pairs, lambda pair: pair["one"]["window"] == pair["next"]["window"]
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))
