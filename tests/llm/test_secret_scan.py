"""Test the combined automaton against Python's `re`. All credentials here are fake test data."""

import random
import re

import numpy as np
import pytest

from steelyard.llm import queries
from steelyard.llm.automaton import Automaton
from steelyard.llm.secret_scan import BASE_RULES, SecretScanner
from steelyard.plans import load_reference_sql
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    by_id,
    doc,
    documents,
    make_numbered_documents,
    prose,
    collect_sql_rows,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_spans(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def test_spans_match_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    query = queries.secret_spans
    assert collect_sorted_rows(query(spark, folder)) == collect_sql_rows(
        folder, load_reference_sql(query)
    )


def test_base_rule_spans_match_individual_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "API_key",
        "apikey",
        "ſecret",
        " = ",
        *"=:'\"",
    ]
    fragments += [
        "AKIA",
        "X7" * 4,
        "0f" * 6,
        "abc",
        "é",
        "\U0001f416",
        "\n",
        "token=",
        "secret:",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        "0" * 12,
        "0" * 12,
        "token=" + "z" * 300_000,
    ]
    texts += [prose(1, 300_000, "de") + " AKIA" + "0" * 16]
    spans = SecretScanner(BASE_RULES).spans("text").alias("spans")
    actual = by_id(make_numbered_documents(spark, texts).select("doc_id", spans))
    assert [actual[n]["spans"] for n in range(len(texts))] == list(
        map(plain_spans, texts)
    )


def test_detects_known_secret_formats(spark):
    dashes = "-" * 5
    examples = {
        "private_key": f"{dashes}BEGIN EC PRIVATE KEY{dashes}\nXX\n{dashes}END EC PRIVATE KEY{dashes}",
        "repository_token": "ghp_" + "X" * 36,
        "chat_token": "xoxb-" + "1-X" * 8,
        "payment_key": "sk_live_" + "X" * 24,
        "web_token": ".".join(["eyJ" + "X" * 12] * 3),
        "bearer": "Bearer " + "X1" * 12,
        "url_password": "://someone:made-up@",
    }
    texts = [f"ü {example} ü" for example in examples.values()]
    docs = make_numbered_documents(
        spark, [*texts, "Bearer of good news, ghp_short, https://host.invalid:80/a@b"]
    )
    actual = by_id(docs.select("doc_id", SecretScanner().spans("text").alias("spans")))
    expected = [
        [{"kind": kind, "start": 2, "end": 2 + len(x)}] for kind, x in examples.items()
    ]
    assert [actual[n]["spans"] for n in range(len(texts) + 1)] == [*expected, []]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    secret = f"é token='{'0f' * 20}' and AKIA{'X' * 16}"
    rows = [
        doc(None, secret),
        doc(None, secret),
        doc(1, None),
        doc(2, ""),
        doc(3, prose(1)),
    ]
    redacted = SecretScanner().redacted("text", "#")
    assert collect_sorted_rows(documents(spark, rows).select("doc_id", redacted)) == [
        *[(None, "é #' and #")] * 2,
        *[row[:2] for row in rows[2:]],
    ]
    assert collect_sorted_rows(documents(spark, []).select(redacted)) == []


def test_single_pass_finds_match_starts_for_all_patterns():
    patterns = ["a(b|cd)*e", "(?i:B){2,3}[^a]", "(ab?)+c", r"\d.?a", "(a|b?)(c*|d)e{2}"]
    data = "".join(random.Random(0).choices("aabbcdeB1\n", k=20_000)).encode()
    automaton = Automaton.compile(patterns, finds_starts=True)
    start_masks = automaton.accepts[
        automaton.states(np.frombuffer(data, np.uint8)[::-1])[::-1]
    ]
    for pattern, mask in zip(patterns, start_masks.T):
        starts = [
            match.start() for match in re.finditer(f"(?={pattern})".encode(), data)
        ]
        assert np.flatnonzero(mask).tolist() == starts != []


def test_automaton_is_minimal():
    assert len(Automaton.compile(["(a|b)*abb"]).transitions) == 4 + 1
    assert len(Automaton.compile(["aa*|a+a|ba*"]).transitions) == 2 + 1


@pytest.mark.parametrize("pattern", ["a*", "^a", "a(?=b)", r"(a)\1", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.compile([pattern])
