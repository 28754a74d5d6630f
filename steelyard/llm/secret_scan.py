"""Detect and redact credentials, with all rules compiled into one deterministic automaton.

A single backward pass over the bytes finds the match start offsets for all rules, at a cost that is
independent of the number of rules. Forward matching then runs only from those offsets. There is no
shuffle, and rows are scanned independently, so duplicate rows and other columns have no effect.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, when

from steelyard.llm.automaton import SEPARATOR, Automaton
from steelyard.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    to_string_list,
    to_struct_array,
    make_text_udf,
)


@dataclass(frozen=True)
class Rule:
    """A detection rule: leftmost-longest, non-overlapping matches of `pattern` on UTF-8 bytes.

    A match is dropped if it is shorter than `min_length` or does not contain the pattern `holding`.
    Prefer these fields for length constraints, since counted repetition multiplies the DFA states.
    """

    kind: str
    pattern: str
    min_length: int = 1
    holding: bytes = b""


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        holding=rb"""^[^:=]*[:=] *["']?[^ "']{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z]+ )?PRIVATE KEY-----"
        r"([A-Za-z0-9+/=\s]+-----END ([A-Z]+ )?PRIVATE KEY-----)?",
    ),
    Rule("repository_token", r"gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/=-]+", 27, holding=rb"[0-9]"),
    Rule("url_password", r"://[\w.%-]+:[^\s:/@]+@"),
)


class SecretScanner:
    """Column functions that scan whole texts for all `rules` at once."""

    def __init__(self, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES):
        patterns = [rule.pattern for rule in rules]
        self._rules = tuple(rules)
        self._starts = Automaton.compile(patterns, finds_starts=True)
        self._matches = Automaton.compile(patterns)

    def spans(self, text: Column | str) -> Column:
        """Return an array of matches: `kind`, `start` and exclusive `end`, in 0-based code points.

        Spans are ordered by start, then by rule. Spans from different rules may overlap. Null or
        empty text yields an empty array.
        """
        return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        return make_text_udf(self._spans, return_type)(text)

    def redacted(self, text: Column | str, replacement: str = "[REDACTED]") -> Column:
        """Replace each secret with `replacement`, merging overlapping spans. Null stays null."""

        def redact(texts: pa.Array) -> pa.Array:
            rows = zip(to_string_list(texts), self._spans(texts).to_pylist())
            return pa.array(
                [replacement.join(_outside(*row)) for row in rows], pa.string()
            )

        return when(isnotnull(text), make_text_udf(redact, "string")(text))

    def _spans(self, texts: pa.Array) -> pa.ListArray:
        data = bytes([SEPARATOR]).join(texts.cast(pa.binary()).to_pylist())
        byte_values = np.frombuffer(data, np.uint8)
        states = self._starts.states(byte_values[::-1])[::-1]
        candidates = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        matches = sorted(
            (start, rule_id, end)
            for rule_id, is_start in enumerate(
                self._starts.accepts[states[candidates]].T
            )
            for start, end in self._leftmost(
                data, candidates[is_start].tolist(), rule_id
            )
        )
        starts, rule_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T

        continuation_bytes = np.flatnonzero(byte_values >> 6 == 0b10)
        starts, ends = (
            pos - np.searchsorted(continuation_bytes, pos) for pos in (starts, ends)
        )
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_starts = text_offsets[np.searchsorted(text_offsets, starts, "right") - 1]
        kinds = pa.array([rule.kind for rule in self._rules]).take(rule_ids)
        spans = to_struct_array(
            kind=kinds, start=starts - text_starts, end=ends - text_starts
        )
        return to_list_array(spans, np.searchsorted(starts, text_offsets))

    def _leftmost(
        self, data: bytes, starts: list[int], rule_id: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a rule's non-overlapping matches. A rejected match still consumes its bytes."""
        rule, end = self._rules[rule_id], 0
        for start in starts:
            if start >= end:
                end = self._matches.longest_match(data, start, rule_id)
                if end - start >= rule.min_length and re.search(
                    rule.holding, data[start:end]
                ):
                    yield start, end


def _outside(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the substrings of `text` before, between and after the ranges covered by `spans`."""
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            yield text[cursor : span["start"]]
        cursor = max(cursor, span["end"])
    yield text[cursor:]
