"""Classify document quality with interpretable rules on text statistics. All corpus processing uses SQL functions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.llm.decision_lists import Rule, first_match_sql, learn_rules
from cotaste.llm.tables import (
    LABELS_SCHEMA,
    TEXTS_SCHEMA,
    WORD_PATTERN,
    clean_binary_labels,
    stash_columns,
    restore_columns,
)
from cotaste.schemas import enforce_schema

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_FAILED_EXPR = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features available to rule conditions.
FEATURE_EXPRS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_per_word": "n_punctuation / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}

_CHAR_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_punctuation": "[.,;:!?]",
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``FEATURE_EXPRS`` and ``base_failed`` columns to ``docs``, computed from ``text``.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the lines that contain a word and duplicate
    an earlier line. ``n_repeat_words`` counts the words in any repeated trigram, including its first occurrence.
    A null text is treated as empty. A text of n words takes O(n log n) time, however repetitive it is.
    """
    tokenized_df = stash_columns(docs, "coalesce(text, '') AS text").selectExpr(
        "*",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr(),
        **{
            name: f"regexp_count(text, r'{pattern}')"
            for name, pattern in _CHAR_COUNT_PATTERNS.items()
        },
    }
    # A SQL generator function stops the optimizer from copying these expensive expressions into every filter on them.
    fields = ", ".join(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items())
    counts_df = tokenized_df.selectExpr("*", f"inline(array(struct({fields})))")
    feature_exprs = (f"{sql} AS {name}" for name, sql in FEATURE_EXPRS.items())
    features_df = counts_df.selectExpr(
        "*", *feature_exprs, f"{BASE_FAILED_EXPR} AS base_failed"
    )
    return restore_columns(
        features_df, docs.columns, *COUNT_COLUMNS, *FEATURE_EXPRS, "base_failed"
    )


def _repeated_words_expr() -> str:
    """Build a SQL expression that counts the ``words`` covered by a repeated trigram.

    Each trigram is packed into an integer, with its hash in the high bits and its position in the low bits, so sorting
    makes equal trigrams adjacent. Only trigrams with a duplicate hash are then sorted as strings, which rules out hash
    collisions and keeps the count exact.
    """
    position_bits = "length(bin(size(words)))"
    packed_key = (
        "shiftleft(xxhash64(words[at], words[at + 1], words[at + 2]), width) + at"
    )
    sorted_keys = (
        f"sort_array(transform(sequence(0, size(words) - 3), at -> {packed_key}))"
    )
    candidates = _adjacent_duplicates_expr(sorted_keys, "shiftright({}, width)")
    positions = f"transform({candidates}, key -> int(key & (shiftleft(1L, width) - 1)))"
    trigrams = f"sort_array(transform({positions}, at -> struct(concat_ws(' ', slice(words, at + 1, 3)) AS run, at AS at)))"
    duplicates = _adjacent_duplicates_expr(trigrams, "{}.run")
    covered_positions = f"flatten(transform({duplicates}, one -> array(one.at, one.at + 1, one.at + 2)))"
    return f"IF(size(words) < 3, 0, {_let('width', position_bits, f'size(array_distinct({covered_positions}))')})"


def _adjacent_duplicates_expr(sorted_array: str, key_template: str) -> str:
    """Build a SQL expression that keeps the elements of ``sorted_array`` with the same key as an adjacent element."""
    current_key, prev_key, next_key = (
        key_template.format(value)
        for value in ("item", "get(items, i - 1)", "get(items, i + 1)")
    )
    return _let(
        "items",
        sorted_array,
        f"filter(items, (item, i) -> {current_key} IN ({prev_key}, {next_key}))",
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.7,
    max_rules: int = 16,
) -> list[Rule]:
    """Learn rules that reject the ``docs`` (doc_id, text) whose ``label`` in ``labels`` is 0 rather than 1.

    Training samples at most ``max_examples`` labelled documents by id hash, and uses only those that pass the base
    checks. Null and conflicting labels are ignored. No rules are returned if no example is labelled 0.
    """
    texts_df = enforce_schema(docs, TEXTS_SCHEMA, "docs")
    matched_labels = clean_binary_labels(
        enforce_schema(labels, LABELS_SCHEMA, "labels")
    ).join(texts_df.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples_df = compute_text_statistics(
        texts_df.join(F.broadcast(sampled_labels), "doc_id")
    ).where("NOT base_failed")
    deduplicated_df = examples_df.selectExpr(
        "xxhash64(doc_id) AS draw", "label", *FEATURE_EXPRS
    ).distinct()
    rows = (
        deduplicated_df.orderBy(*deduplicated_df.columns).limit(max_examples).collect()
    )
    features = np.array(
        [tuple(row[2:]) for row in rows], [(name, float) for name in FEATURE_EXPRS]
    )
    return learn_rules(
        features,
        np.array([row.label == 0 for row in rows], bool),
        min_precision,
        max_rules,
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``compute_text_statistics`` columns, ``rejected_by`` (the first matching rule) and ``kept`` to ``docs``.

    A document is kept unless it fails the base checks (under 50 words, or mostly repeated trigrams) or matches a rule,
    so null and empty texts are rejected. Rows are evaluated independently, including duplicates. The new columns
    overwrite any with the same name, and empty input returns an empty result.
    """
    evaluated_df = compute_text_statistics(docs).withColumn(
        "rejected_by", F.expr(first_match_sql(rules))
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )
