"""Compile byte-level regular expressions to minimal DFAs stored as transition tables."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit the texts in a shared buffer.
SEPARATOR = 0xFF

_ATOM_PATTERN = (
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\[dDsSwWtnrfv\W]|[^\\^$\[{]"
)
_TOKEN_RE = re.compile(rf"\(\?i?:|\{{\d+(?:,\d*)?\}}|{_ATOM_PATTERN}", re.DOTALL)
_QUANTIFIERS = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}
_MAX_STATES = 100_000
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, where ``transitions[state, classes[byte]]`` is the next state.

    ``outcomes[accepts[state]]`` is a bitmask of the patterns that match in that state. Outcome 0 means no match.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    outcomes: tuple[int, ...]

    @classmethod
    def anchored(cls, pattern: str) -> "Automaton":
        """Build a DFA that accepts when the entire input read so far matches ``pattern``."""
        return (
            _GlushkovNFA([pattern], backwards=False)
            .determinised(anywhere=False)
            .minimised()
        )

    @classmethod
    def of_starts(cls, patterns: Sequence[str]) -> "Automaton":
        """Build a reverse DFA that, run backwards over a text, accepts wherever a match of a pattern starts."""
        return (
            _GlushkovNFA(patterns, backwards=True)
            .determinised(anywhere=True)
            .minimised()
        )

    def minimised(self) -> "Automaton":
        """Return the equivalent minimal DFA, computed by partition refinement (Moore's algorithm)."""
        block_ids = _factorize_rows(self.accepts[:, None])
        num_blocks = 0
        while num_blocks <= block_ids.max():
            num_blocks = block_ids.max() + 1
            block_ids = _factorize_rows(
                np.column_stack([block_ids, block_ids[self.transitions]])
            )
        representatives = np.unique(block_ids, return_index=True)[1]
        return Automaton(
            self.classes,
            block_ids[self.transitions[representatives]],
            self.accepts[representatives],
            self.outcomes,
        )

    def scan(self, data: np.ndarray, num_lanes: int = 4096) -> np.ndarray:
        """Return the run-length encoded accepting positions in ``data`` as starts, lengths and outcome IDs.

        The input is scanned in windows of ``num_lanes`` lanes, carrying the state from one window to the next, so
        working memory does not grow with the input length.
        """
        state = 0
        runs = [np.empty((3, 0), np.int64)]
        window_size = num_lanes * _LANE_BYTES
        for offset in range(0, len(data), window_size):
            positions, outcome_ids, state = self._scan_window(
                data[offset : offset + window_size], state
            )
            run_starts = np.flatnonzero(
                (np.diff(positions, prepend=-2) > 1)
                | (np.diff(outcome_ids, prepend=0) != 0)
            )
            runs.append(
                [
                    offset + positions[run_starts],
                    np.diff(run_starts, append=len(positions)),
                    outcome_ids[run_starts],
                ]
            )
        return np.concatenate(runs, axis=1)

    def _scan_window(
        self, data: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Scan one window from ``state`` and return the accepting positions, their outcome IDs and the final state.

        The bytes are split into lanes that advance in lockstep, all but the first speculatively from the start state.
        Each of those is then rescanned from the previous lane's actual end state until the two scans converge,
        usually within a word.
        """
        num_classes = self.transitions.shape[1]
        num_lanes = -(-len(data) // _LANE_BYTES)
        padded = (
            data.tobytes()
            .ljust(num_lanes * _LANE_BYTES, bytes([SEPARATOR]))
            .translate(self.classes.tobytes())
        )
        symbols = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(num_lanes, _LANE_BYTES).T
        )
        # Store each state as its row offset, so that a transition costs one addition and one lookup.
        table = (self.transitions * num_classes).astype(np.int32).ravel()
        states = np.empty(symbols.shape, np.int32)
        current = np.zeros(num_lanes, np.int32)
        current[0] = state * num_classes
        for step in range(_LANE_BYTES):
            current = table.take(current + symbols[step], out=states[step], mode="clip")
        states_view = memoryview(states)
        table_view = memoryview(table)
        for lane in range(1, num_lanes):
            state = states_view[-1, lane - 1]
            for step in range(_LANE_BYTES):
                state = table_view[state + padded[lane * _LANE_BYTES + step]]
                if state == states_view[step, lane]:
                    break
                states_view[step, lane] = state
        steps, lane_ids = np.nonzero(
            np.repeat(self.accepts > 0, num_classes).take(states)
        )
        order = np.argsort(lane_ids, kind="stable")
        steps, lane_ids = steps[order], lane_ids[order]
        return (
            lane_ids * _LANE_BYTES + steps,
            self.accepts[states[steps, lane_ids] // num_classes],
            states_view[-1, -1] // num_classes,
        )

    def ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of all matches beginning at ``start``, longest first. Buffers one byte per position."""
        table, accepting, dead_state = self._by_byte
        is_end, state = bytearray(accepting[:1]), 0
        for byte in memoryview(data)[start:]:
            if (state := table[state][byte]) == dead_state:
                break
            is_end.append(accepting[state])
        length = len(is_end)
        while (length := is_end.rfind(True, 0, length)) >= 0:
            yield start + length

    @cached_property
    def _by_byte(self) -> tuple[list[list[int]], list[bool], int]:
        table = self.transitions[:, self.classes].tolist()
        return table, (self.accepts > 0).tolist(), table[0][SEPARATOR]


@dataclass(frozen=True)
class _Fragment:
    """A subexpression: bitsets of its first and last positions, and whether it matches the empty string."""

    first: int = 0
    last: int = 0
    optional: bool = True


class _GlushkovNFA:
    """A Glushkov NFA, with one state per character position in ``patterns``.

    Supports ASCII ``re`` syntax except for anchors, lookarounds, backreferences and lazy quantifiers.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self._backwards = backwards
        self._readers = [0] * 256
        self._follow: list[int] = []
        self._patterns = [self._whole(pattern) for pattern in patterns]

    def determinised(self, anywhere: bool) -> Automaton:
        """Build a DFA by subset construction. Bytes matched by the same positions share a byte class and column."""
        class_masks = list(dict.fromkeys(self._readers))
        first = reduce(or_, (pattern.first for pattern in self._patterns), 0)
        start = first, sum(
            pattern.optional << i for i, pattern in enumerate(self._patterns)
        )
        states = [start]
        state_ids = {start: 0}
        target_ids = {}
        transitions = []
        for candidates, _ in states:
            for matched in {
                candidates & mask for mask in class_masks
            } - target_ids.keys():
                follow_set = reduce(
                    or_,
                    (self._follow[position] for position in _bits(matched)),
                    first * anywhere,
                )
                state = follow_set, sum(
                    bool(matched & pattern.last) << i
                    for i, pattern in enumerate(self._patterns)
                )
                if state_ids.setdefault(state, len(states)) == len(states):
                    states.append(state)
                target_ids[matched] = state_ids[state]
            transitions.append([target_ids[candidates & mask] for mask in class_masks])
            if len(states) > _MAX_STATES:
                raise ValueError(
                    "the patterns need too many states; replace counted repeats by a least length"
                )
        classes = np.array(
            [class_masks.index(mask) for mask in self._readers], np.uint8
        )
        outcomes = {0: 0}
        accepts = [
            outcomes.setdefault(pattern_mask, len(outcomes))
            for _, pattern_mask in states
        ]
        return Automaton(
            classes, np.array(transitions), np.array(accepts), tuple(outcomes)
        )

    def _whole(self, pattern: str) -> _Fragment:
        tokens = _TOKEN_RE.findall(pattern)
        re.compile(pattern)
        if "".join(tokens) != pattern or not pattern.isascii():
            raise ValueError(f"unsupported syntax in {pattern!r}")
        return self._choice([*tokens, ")"], 0)[0]

    def _choice(self, tokens: list[str], index: int) -> tuple[_Fragment, int]:
        """Parse the alternation at ``index`` and return it with the index after its closing parenthesis."""
        sequence = _Fragment()
        while tokens[index] not in ("|", ")"):
            fragment, index = self._repeat(tokens, index)
            sequence = (
                self._joined(fragment, sequence)
                if self._backwards
                else self._joined(sequence, fragment)
            )
        if tokens[index] == ")":
            return sequence, index + 1
        rest, index = self._choice(tokens, index + 1)
        return (
            _Fragment(
                sequence.first | rest.first,
                sequence.last | rest.last,
                sequence.optional or rest.optional,
            ),
            index,
        )

    def _repeat(self, tokens: list[str], index: int) -> tuple[_Fragment, int]:
        """Parse an atom and its optional quantifier. Counted repetition is expanded into copies of the atom."""
        atom, next_index = self._atom(tokens, index)
        quantifier = _QUANTIFIERS.get(tokens[next_index], tokens[next_index])
        if quantifier[0] != "{":
            return atom, next_index
        bounds = quantifier[1:-1].split(",")
        min_repeats = int(bounds[0])
        num_copies = int(bounds[-1] or max(1, int(bounds[0])))
        copies = [
            self._atom(tokens, index)[0] if i else atom for i in range(num_copies)
        ]
        if not bounds[-1]:
            self._joined(copies[-1], copies[-1])
        copies[min_repeats:] = [
            _Fragment(copy.first, copy.last) for copy in copies[min_repeats:]
        ]
        return reduce(self._joined, copies, _Fragment()), next_index + 1

    def _atom(self, tokens: list[str], index: int) -> tuple[_Fragment, int]:
        token = tokens[index]
        if token in _QUANTIFIERS or token[0] == "{":
            raise ValueError(f"unsupported syntax in {''.join(tokens[:-1])!r}")
        if token == "(?i:":
            tokens = [tok if tok[0] in "()|?*+{" else f"(?i){tok}" for tok in tokens]
        if token in ("(", "(?:", "(?i:"):
            return self._choice(tokens, index + 1)
        position_bit = 1 << len(self._follow)
        self._follow.append(0)
        for byte in b"".join(re.findall(token.encode(), bytes(range(SEPARATOR)))):
            self._readers[byte] |= position_bit
        return _Fragment(position_bit, position_bit, False), index + 1

    def _joined(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in _bits(left.last):
            self._follow[position] |= right.first
        first = left.first | right.first * left.optional
        last = right.last | left.last * right.optional
        return _Fragment(first, last, left.optional and right.optional)


def _bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield (position := bitset.bit_length() - 1)
        bitset ^= 1 << position


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Return an integer ID per row, shared by equal rows and assigned in order of first appearance."""
    row_ids = {}
    return np.array([row_ids.setdefault(row.tobytes(), len(row_ids)) for row in rows])
