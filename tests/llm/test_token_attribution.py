"""Test per-section token counts against offsets from the Hugging Face `tokenizers` library."""

import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from steelyard.llm.token_attribution import (
    CROSSING_RULES,
    attribute_tokens,
    field_sections,
    prose_sections,
)
from steelyard.llm.tokenizing import resolve_vocabulary_file
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import doc, documents, make_numbered_documents, prose

BPE_RANKS_FILE = resolve_vocabulary_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_file("byte_bpe_50k.json"))
    )
    hf_tokenizer.post_processor, hf_tokenizer.encode_special_tokens = None, True
    return hf_tokenizer


def reference_token_counts(tokenizer, parts: list[str], rule: str) -> list[tuple]:
    section_by_char = [index for index, part in enumerate(parts) for _ in part]
    spans = tokenizer.encode("".join(parts), add_special_tokens=False).offsets
    token_counts = [0] * len(parts)
    crossing_counts = [0] * len(parts)
    for start, end in spans:
        sections = section_by_char[start:end]
        assigned_section = {
            "first": sections[0],
            "last": sections[-1],
            "most": max(sections, key=sections.count),
        }[rule]
        token_counts[assigned_section] += 1
        crossing_counts[assigned_section] += sections[0] != sections[-1]
    boundaries = [0, *accumulate(map(len, parts))]
    return [
        (n, *boundaries[n : n + 2], token_counts[n], crossing_counts[n], len(spans))
        for n in range(len(parts))
    ]


@pytest.mark.parametrize("rule", CROSSING_RULES)
def test_counts_match_character_level_reference(spark, tokenizer, rule):
    rng = random.Random(0)
    fragments = [
        "the",
        " inter",
        "nation",
        "al",
        " ",
        "\n",
        "é",
        "\U0001f416",
        "日本",
        "'s",
        " " * 300,
    ]
    split_texts = []
    for _ in range(150):
        text = "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(30)))
        boundaries = sorted([0, len(text), *rng.choices(range(len(text) + 1), k=12)])
        split_texts.append([text[a:b] for a, b in zip(boundaries, boundaries[1:])])
    sections = [
        [{"name": "part", "text": part} for part in parts] for parts in split_texts
    ]
    docs = spark.createDataFrame(
        pa.table({"doc_id": range(len(split_texts)), "parts": sections})
    )

    counts = attribute_tokens(docs.coalesce(2), col("parts"), BPE_RANKS_FILE, rule)
    expected = [
        (n, *row)
        for n, parts in enumerate(split_texts)
        for row in reference_token_counts(tokenizer, parts, rule)
    ]
    assert collect_sorted_rows(counts.drop("section")) == expected
    assert sum(row[-2] for row in expected) > 100
    assert "Exchange" not in get_physical_plan(counts)


def test_prose_is_split_into_lead_and_paragraphs(spark):
    docs = make_numbered_documents(spark, ["One. Two three\n\nfour"])
    counts = attribute_tokens(docs, prose_sections(col("text")), BPE_RANKS_FILE)
    assert [row[2:] for row in collect_sorted_rows(counts)] == [
        ("lead", 0, 5, 2, 0, 7),
        ("paragraph", 5, 16, 4, 1, 7),
        ("paragraph", 16, 20, 1, 0, 7),
    ]


def test_field_sections_preserve_names_and_treat_null_as_empty(spark):
    fields = field_sections({"title": col("lang"), "body": col("text")})
    counts = attribute_tokens(
        documents(spark, [doc(1, "one two", None)]), fields, BPE_RANKS_FILE
    )
    assert [(row[2], row[5]) for row in collect_sorted_rows(counts)] == [
        ("title", 0),
        ("body", 3),
    ]


def test_edge_case_rows(spark, tokenizer):
    long_text = prose(1, 200_000)
    rows = [
        doc(1, None),
        doc(2, ""),
        doc(3, long_text),
        doc(None, "a"),
        doc(4, "a"),
        doc(4, "a"),
    ]
    docs = documents(spark, [*rows, doc(5, " " * 1_200_000 + "a")])
    counts = attribute_tokens(docs, prose_sections(col("text")), BPE_RANKS_FILE)
    totals = dict(collect_sorted_rows(counts.groupBy("doc_id").sum("n_tokens")))
    assert totals == {
        None: 1,
        1: 0,
        2: 0,
        3: len(tokenizer.encode(long_text)),
        4: 2,
        5: 1_200_000,
    }

    no_sections = F.slice(prose_sections(col("text")), 1, 0)
    counts = attribute_tokens(documents(spark, rows[:2]), no_sections, BPE_RANKS_FILE)
    assert collect_sorted_rows(counts) == [(n, 0, None, 0, 0, 0, 0, 0) for n in (1, 2)]
    assert (
        collect_sorted_rows(
            attribute_tokens(documents(spark, []), no_sections, BPE_RANKS_FILE)
        )
        == []
    )
