"""Test lossless sequence packing, the word-by-word encoder, and Hilbert curve ordering."""

import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from steelyard.llm import recipe, tokenizing
from steelyard.llm.packing import hilbert_keys, pack_documents, assemble_sequences
from steelyard.llm.tokenizing import Encoder, resolve_vocabulary_file
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, doc, documents, make_numbered_documents, prose


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


@pytest.mark.parametrize("name", [recipe.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    rng = random.Random(0)
    fragments = [*"aAJsStİſÉßΣ1.,!?'\"<|>)-_   \n\t\x00\x1c\x85\xa0 ̸́̌\U0001f416"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "The", "ing", "日本"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(6000)]
    tokenizer_json = resolve_vocabulary_file(name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    for batch in (texts, texts[:100], [""], ["\xa0"], ["ab" * 20_000]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_each_token_is_packed_exactly_once_and_sequences_are_full(spark):
    texts = {n: prose(n, n) for n in range(60)} | dict.fromkeys(
        range(100, 200), "all the same"
    )
    texts |= {60: None, 61: " ", 62: prose(62, 50_000, "de"), None: "no id"}
    rows = [doc(doc_id, text, None, None) for doc_id, text in texts.items()]
    vocab_file = resolve_vocabulary_file(recipe.TOKENIZER)
    packed = pack_documents(
        documents(spark, rows + rows[:30]), vocab_file, end_id=2, sequence_length=100
    )

    stream, ids_by_doc = [], defaultdict(list)
    pieces = packed.toArrow().sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )
    for piece in pieces.to_pylist():
        ids = unpack_token_ids(piece["ids"])
        assert (piece["sequence_id"], piece["offset"]) == divmod(len(stream), 100)
        assert (piece["start"], piece["length"]) == (
            len(ids_by_doc[piece["doc_id"]]),
            len(ids),
        )
        assert 0 < len(ids) <= 100 - piece["offset"]
        ids_by_doc[piece["doc_id"]] += ids
        stream += ids
    encode = Tokenizer.from_file(str(vocab_file)).encode
    assert ids_by_doc == {n: [*encode(text or "").ids, 2] for n, text in texts.items()}
    assert all(
        row["doc_tokens"] == len(ids_by_doc[row["doc_id"]])
        for row in pieces.to_pylist()
    )
    assert pieces["curve_key"].to_pylist() == sorted(pieces["curve_key"].to_pylist())
    assert [n for n in ids_by_doc if n in range(100, 200)] == list(range(100, 200))


def test_sequence_is_padded_only_if_length_is_not_a_power_of_two(spark):
    for size, expected_last in ((5, [320, 2]), (4, [320, 320, 2, 9])):
        packed = pack_documents(
            make_numbered_documents(spark, ["a " * 6]),
            resolve_vocabulary_file(recipe.TOKENIZER),
            2,
            size,
        )
        sequences = collect_sorted_rows(
            assemble_sequences(packed, pad_id=9, sequence_length=size)
        )
        assert [unpack_token_ids(row[2]) for row in sequences] == [
            [320] * size,
            expected_last,
        ]


def test_similar_documents_are_packed_adjacently(spark):
    texts = [prose(n, 400, list(SYLLABLES)[n % 3]) for n in range(300)]
    first_pieces = recipe.pieces(make_numbered_documents(spark, texts)).filter(
        "start = 0"
    )
    languages = [
        row[-1] % 3
        for row in collect_sorted_rows(
            first_pieces.select("sequence_id", "offset", "doc_id")
        )
    ]
    assert sum(left == right for left, right in pairwise(languages)) > 0.7 * len(
        languages
    )


def test_empty_input(spark):
    assert collect_sorted_rows(recipe.pieces(documents(spark, []))) == []


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
