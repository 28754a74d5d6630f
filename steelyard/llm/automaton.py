"""Compile multiple regular expressions into one minimal byte-level DFA."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts in one scan.
SEPARATOR = 0xFF

LANE_BYTES = 500
MAX_STATES = 50_000


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over bytes, with start state 0.

    `transitions[state, byte]` is the next state; `accepts[state, pattern]` indicates a match.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str], finds_starts: bool = False) -> Automaton:
        """Build a DFA that accepts full matches of `patterns`.

        With `finds_starts`, the DFA expects reversed input and accepts wherever a match starts.
        Anchors, lookarounds, backreferences and lazy quantifiers raise a `ValueError`.
        """
        nfa = _GlushkovAutomaton(patterns, backwards=finds_starts)
        byte_classes, byte_to_class = np.unique(nfa.bytes, axis=1, return_inverse=True)
        class_positions = [
            frozenset(np.flatnonzero(column).tolist()) for column in byte_classes.T
        ]
        always_active = frozenset({0} if finds_starts else ())

        # Subset construction: each DFA state is the set of NFA positions that may be active.
        subsets, transitions = [frozenset({0})], []
        state_ids = {subsets[0]: 0}
        for subset in subsets:
            reachable = frozenset().union(
                *(nfa.follow[position] for position in subset)
            )
            targets = [
                reachable & positions | always_active for positions in class_positions
            ]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; count fewer repeats"
                )
            transitions.append([state_ids[target] for target in targets])
        accepts = [[bool(subset & last) for last in nfa.last] for subset in subsets]
        class_table, accepts = _minimise_dfa(np.array(transitions), np.array(accepts))
        return cls(
            np.ascontiguousarray(class_table[:, byte_to_class.ravel()], np.int32),
            accepts,
        )

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte of `data`.

        The input is split into fixed-size lanes for a vectorised scan, each from the start state.
        If the previous lane ends in a different state, the lane is rescanned from that state until
        the two scans converge.
        """
        padded = np.pad(data, (0, -len(data) % LANE_BYTES), constant_values=SEPARATOR)
        steps = padded.reshape(-1, LANE_BYTES).T.astype(np.int32, order="C")
        table, state = self.transitions.ravel(), 0
        for step in steps:
            step[:] = state = table.take(step + (state << 8))
        states = steps.T.ravel()

        rescan_offsets = (np.flatnonzero(steps[-1, :-1]) + 1) * LANE_BYTES
        state_buf = states.data
        byte_buf = padded.data
        table_buf = table.data
        for i in rescan_offsets.tolist():
            while i < len(data) and state_buf[i] != (
                state := table_buf[state_buf[i - 1] << 8 | byte_buf[i]]
            ):
                state_buf[i] = state
                i += 1
        return states[: len(data)]

    def longest_match(self, data: bytes, start: int, pattern_index: int) -> int:
        """Return the end offset of the given pattern's longest match beginning at `start`."""
        transitions = self.transitions.data
        accepts = self.accepts.data
        state = 0
        end = start
        dead_state = transitions[0, SEPARATOR]
        for i in range(start, len(data)):
            state = transitions[state, data[i]]
            if state == dead_state:
                break
            if accepts[state, pattern_index]:
                end = i + 1
        return end


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    signatures, num_classes = accepts, 0
    while True:
        _, first_indices, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        # Number classes by their first member so that the start state stays in class 0.
        representatives = np.sort(first_indices)
        classes = np.searchsorted(representatives, first_indices)[classes.ravel()]
        if len(representatives) == num_classes:
            return classes[transitions[representatives]], accepts[representatives]
        signatures = np.column_stack([classes, classes[transitions]])
        num_classes = len(representatives)


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it can match the empty string."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _GlushkovAutomaton:
    """A Glushkov NFA with one position per byte set in the patterns, plus start position 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.bytes = [np.zeros(256, bool)]
        self.follow: list[set[int]] = [set()]
        self.last: list[frozenset[int]] = []
        self._backwards = backwards
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            fragment = self._sequence(parsed, parsed.state.flags)
            if fragment.optional:
                raise ValueError(f"the pattern {pattern!r} matches the empty text")
            self.follow[0] |= fragment.first
            self.last.append(fragment.last)

    def _sequence(self, nodes: Iterable[tuple], flags: int) -> _Fragment:
        fragments = [self._part(node, flags) for node in nodes]
        return reduce(
            self._then, fragments[::-1] if self._backwards else fragments, _Fragment()
        )

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in left.last:
            self.follow[position] |= right.first
        return _Fragment(
            left.optional and right.optional,
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
        )

    def _part(self, node: tuple, flags: int) -> _Fragment:
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                matched = b"".join(byte_regex.findall(bytes(range(SEPARATOR))))
                position = frozenset({len(self.bytes)})
                self.bytes.append(np.isin(np.arange(256), list(matched)))
                self.follow.append(set())
                return _Fragment(False, position, position)
            case (_parser.SUBPATTERN, (_, added_flags, removed_flags, nodes)):
                return self._sequence(nodes, (flags | added_flags) & ~removed_flags)
            case (_parser.BRANCH, (_, branches)):
                optional, first, last = zip(
                    *(self._sequence(nodes, flags) for nodes in branches)
                )
                return _Fragment(
                    any(optional), frozenset().union(*first), frozenset().union(*last)
                )
            case (_parser.MAX_REPEAT, (min_count, max_count, nodes)):
                is_unbounded = max_count == _parser.MAXREPEAT
                count = max(min_count, 1) if is_unbounded else max_count
                copies = [self._sequence(nodes, flags) for _ in range(count)]
                if is_unbounded:
                    self._then(copies[-1], copies[-1])
                copies[min_count:] = [
                    copy._replace(optional=True) for copy in copies[min_count:]
                ]
                return reduce(self._then, copies, _Fragment())
        raise ValueError(f"{node[0]} cannot be part of a deterministic automaton")
