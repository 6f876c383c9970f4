"""Detect credentials in text by compiling all rules into one deterministic automaton that scans each byte once."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cotaste.llm.automata import SEPARATOR, Automaton
from cotaste.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    iter_text_batches,
    to_utf8_buffer,
)
from cotaste.llm.tables import TEXTS_SCHEMA
from cotaste.schemas import enforce_schema

_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one ``kind`` of secret: its ``pattern`` and the required context ``before`` and ``after`` it.

    Matches are leftmost and non-overlapping, and the three parts are matched greedily in order. A match whose secret
    is shorter than ``min_chars`` characters consumes its text but is not reported. Patterns are ASCII and run on
    UTF-8 bytes, so only a repeated negated class or dot matches non-ASCII characters.

    The reported span covers only the secret, or all three parts if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    before: str = ""
    after: str = ""
    whole_match: bool = False


# Secrets identified by their context or character set.
GENERIC_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        """(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----((-?[\w\s+/=:,\\])*-----END [A-Z ]*KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]*", 30),
    SecretRule("bearer", r"[\w.~+/-]*[0-9][\w.~+/-]*=*", 20, before="(?i:bearer) +"),
    SecretRule("url_password", r"[^\s/@]+", 3, before=r"://[\w.%+-]*:", after="@"),
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", 40),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", "[sr]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[\w-]+", 39),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES
# Reported spans include an assignment's keyword, whereas redaction masks only the value.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
    *FORMAT_RULES,
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the ``spans`` (kind, start, end) of the secrets in each row of ``docs`` (doc_id, text).

    Offsets are 0-based code point indices with an exclusive end. Spans are sorted by start, then by the order of
    ``rules``; spans from different rules may overlap. Texts are scanned in full, and no shuffle is needed.

    Null or empty text has no spans, and null ids are preserved. Each row is scanned independently, including
    duplicates. Extra columns are ignored, and empty input returns an empty result.
    """
    scanner = _get_scanner(tuple(rules))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": scanner.spans(texts)}
            )

    return enforce_schema(docs, TEXTS_SCHEMA, "docs").mapInArrow(
        scan_batches, f"doc_id long, {_SPANS_SCHEMA}"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "<{}>"
) -> DataFrame:
    """Like ``find_secrets``, but also return ``text`` with each secret replaced by ``mask`` formatted with its kind.

    Overlapping spans are merged into one mask that uses the first span's kind. Null text stays null.
    """
    scanner = _get_scanner(tuple(rules))

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            spans = scanner.spans(texts)
            masked = [
                text and _mask_spans(text, doc_spans, mask)
                for text, doc_spans in zip(batch["text"].tolist(), spans.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(masked, pa.string()),
                    "spans": spans,
                }
            )

    return enforce_schema(docs, TEXTS_SCHEMA, "docs").mapInArrow(
        redact_batches, f"doc_id long, text string, {_SPANS_SCHEMA}"
    )


class SecretScanner:
    """Scanner compiled from ``rules``. One backward pass of the combined automaton finds all match start offsets.

    Small per-rule automata then run forward from those offsets only, to find where each part of the match ends.
    """

    def __init__(self, rules: Sequence[SecretRule]):
        rule_patterns = [(rule.before, rule.pattern, rule.after) for rule in rules]
        self._rules = rules
        self._parts = [
            [Automaton.anchored(pattern) for pattern in patterns]
            for patterns in rule_patterns
        ]
        if any(secret.accepts[0] for _, secret, _ in self._parts):
            raise ValueError("the pattern of a secret must not match the empty text")
        self._starts = Automaton.of_starts(
            ["({})({})({})".format(*patterns) for patterns in rule_patterns]
        )
        self._met = [
            np.array(
                [bitmask >> rule_index & 1 for bitmask in self._starts.outcomes], bool
            )
            for rule_index in range(len(rules))
        ]

    def spans(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the sorted secret spans of each text."""
        data, offsets = to_utf8_buffer(texts)
        data, offsets = np.insert(data, offsets[1:], SEPARATOR), offsets + np.arange(
            len(offsets)
        )
        starts, rule_indices, *other_offsets = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 5).T
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        continuation_offsets = np.flatnonzero(data >> 6 == 2)
        text_starts, starts, ends, secret_starts, secret_ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (offsets[text_indices], starts, *other_offsets)
        )
        is_long_enough = (
            secret_ends - secret_starts
            >= np.array([rule.min_chars for rule in self._rules])[rule_indices]
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [kinds, starts - text_starts, ends - text_starts], ["kind", "start", "end"]
        )
        return to_list_array(
            sizes_to_offsets(
                np.bincount(text_indices[is_long_enough], minlength=len(texts))
            ),
            spans.filter(is_long_enough),
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (span start, rule index, span end, secret start, secret end) for each match, with offsets in bytes."""
        reverse_offsets, run_lengths, outcome_ids = self._starts.scan(data[::-1])[
            :, ::-1
        ]
        run_ends = len(data) - reverse_offsets
        content = data.tobytes()
        for rule_index, (before, secret, after) in enumerate(self._parts):
            matches_rule = self._met[rule_index][outcome_ids]
            cursor = 0
            for run_end, run_length in zip(
                run_ends[matches_rule].tolist(), run_lengths[matches_rule].tolist()
            ):
                while cursor < run_end:
                    match_start = max(cursor, run_end - run_length)
                    start, end, cursor = next(
                        (start, end, match_end)
                        for start in before.ends(content, match_start)
                        for end in secret.ends(content, start)
                        for match_end in after.ends(content, end)
                    )
                    span_start, span_end = (
                        (match_start, cursor)
                        if self._rules[rule_index].whole_match
                        else (start, end)
                    )
                    yield span_start, rule_index, span_end, start, end


@lru_cache(maxsize=8)
def _get_scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def _mask_spans(text: str, spans: list[dict], mask: str) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], mask.format(span["kind"])]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])
