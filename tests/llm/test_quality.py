"""Tests for text statistics against a Python reference, and for the rules learned from them. Junk text is synthetic."""

import math
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from cotaste.llm.decision_lists import Condition, Rule, learn_rules
from cotaste.llm.quality import (
    COUNT_COLUMNS,
    FEATURE_EXPRS,
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from cotaste.llm.queries import HELD_OUT_FILTER, document_quality, read_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows, table

LABEL_SCHEMA = "doc_id bigint, label int"


def compute_reference_statistics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
        not base_failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000),
        "la " * 50_000,
        "a b\na b\r\n \n \na b\n#*$%&|<>",
    ]
    texts += [
        " ".join(words)
        for words in (
            distinct_words[:49],
            distinct_words[:50],
            distinct_words[:45] + distinct_words[:15],
        )
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 60))) for _ in range(200)]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[4])]
    result_df = apply_quality_rules(
        add_conflicting_columns(
            table(spark, docs, TEXT_SCHEMA), "words", "n_words", "kept", "width"
        ),
        [],
    )
    actual = rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "words")
    )
    assert Counter(actual) == Counter(
        (doc_id, *compute_reference_statistics(text), "extra") for doc_id, text in docs
    )


def test_filter_on_kept_tokenises_once_and_uses_no_python_udfs(spark):
    rule = Rule(
        (
            Condition("symbols_per_word", True, 0.5),
            Condition("mean_word_length", False, 3.0),
        )
    )
    plan = get_physical_plan(
        apply_quality_rules(
            spark.range(3).selectExpr("string(id) AS text"), [rule]
        ).where("kept")
    )
    assert plan.count(r"\S+, 0)") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_learned_rules_reject_unseen_junk_despite_label_noise(spark):
    rng = random.Random(2)
    transforms = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace("a", "4"),
    ]
    docs = [
        (doc_id, transforms[doc_id % 6](generate_text(rng, 80)))
        for doc_id in range(900)
    ]
    labels = [
        (doc_id, int((doc_id % 6 < 3) != (rng.random() < 0.05)))
        for doc_id in range(600)
    ]
    labels += [(0, 0), (0, 1), (None, 0), (700, None), (5000, 0), labels[1]]
    rules = learn_quality_rules(
        table(spark, docs, TEXT_SCHEMA),
        table(spark, labels, LABEL_SCHEMA),
        max_examples=500,
    )
    predictions = rows(
        apply_quality_rules(table(spark, docs[600:], TEXT_SCHEMA), rules).select(
            "doc_id", "kept", "rejected_by"
        )
    )
    assert (
        np.mean([kept == (doc_id % 6 < 3) for doc_id, kept, _ in predictions]) >= 0.98
    )
    assert {reason for _, kept, reason in predictions if not kept} <= {
        rule.sql for rule in rules
    }


def test_sequential_covering_learns_conjunction_and_no_rules_from_noise():
    rng = np.random.default_rng(3)
    examples = np.array(
        [tuple(row) for row in rng.random((3000, 3))], [(name, float) for name in "xyz"]
    )
    rules = learn_rules(
        examples, (examples["x"] > 0.6) & (examples["y"] <= 0.3), 0.7, 16
    )
    actual = sorted(
        (condition.feature, condition.above, round(condition.threshold, 2))
        for condition in rules[0].conditions
    )
    assert actual == [("x", True, 0.6), ("y", False, 0.3)]
    assert learn_rules(examples, rng.random(3000) < 0.1, 0.7, 16) == []


def test_empty_input_returns_no_rules_and_no_rows(spark):
    empty_df = table(spark, [], TEXT_SCHEMA)
    assert (
        learn_quality_rules(empty_df, table(spark, [], LABEL_SCHEMA))
        == rows(apply_quality_rules(empty_df, []))
        == []
    )


def compute_brute_force_rule_coverage(examples, is_positive):
    """Return the example indices covered by each rule, evaluating every threshold of every feature from scratch."""

    def generate_splits(grow_mask):
        base_rate = np.mean(is_positive[grow_mask])
        for feature, above in product(examples.dtype.names, (True, False)):
            values = examples[feature][grow_mask]
            for value, next_value in pairwise(sorted(set(values), reverse=above)):
                gap = abs(value - next_value)
                split_mask = (
                    examples[feature]
                    > round((value + next_value) / 2, 1 - math.floor(math.log10(gap)))
                ) == above
                covered_labels = is_positive[grow_mask & split_mask]
                yield covered_labels.sum() * np.log2(
                    max(covered_labels.sum(), 0.5) / len(covered_labels) / base_rate
                ), gap / values.std(), split_mask

    uncovered = np.ones(len(is_positive), bool)
    coverage = []
    while is_positive[uncovered].any():
        prune_mask = np.zeros_like(uncovered)
        for label in (True, False):
            prune_mask[np.flatnonzero(uncovered & (is_positive == label))[1::3]] = True
        rule_masks = [uncovered]
        while (
            0 < is_positive[rule_masks[-1] & ~prune_mask].mean() < 1
            and len(rule_masks) <= 4
        ):
            gain, _, split_mask = max(
                generate_splits(rule_masks[-1] & ~prune_mask),
                key=lambda split: split[:2],
            )
            if gain <= 0:
                break
            rule_masks.append(rule_masks[-1] & split_mask)
        best_mask = max(
            [uncovered & False, *rule_masks[1:]],
            key=lambda mask: (2 * is_positive[mask & prune_mask] - 1).sum(),
        )
        if (is_positive[best_mask].sum() + 1) / (best_mask.sum() + 2) < 0.7:
            break
        coverage.append(set(np.flatnonzero(best_mask)))
        uncovered = uncovered & ~best_mask
    return coverage


@pytest.mark.parametrize("seed", range(5))
def test_rule_coverage_matches_brute_force_threshold_search(seed):
    rng = np.random.default_rng(seed)
    examples = np.array(
        [tuple(row) for row in rng.random((300, 3))], [(name, float) for name in "xyz"]
    )
    is_positive = (
        (examples["x"] > 0.6) & (examples["y"] < 0.5)
        | (examples["z"] < 0.1)
        | (rng.random(300) < 0.03)
    )
    uncovered, coverage = set(range(300)), []
    for rule in learn_rules(examples, is_positive, 0.7, 16):
        coverage.append(
            {
                i
                for i in uncovered
                if all(condition.holds(examples[i]) for condition in rule.conditions)
            }
        )
        uncovered -= coverage[-1]
    assert len(coverage) >= 2 and coverage == compute_brute_force_rule_coverage(
        examples, is_positive
    )


def test_document_quality_query_rejects_labelled_documents_covered_by_brute_force_rules(
    spark, medium_dir
):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels_df = read_labels(spark, medium_dir, "quality")
    stats_df = compute_text_statistics(
        docs_df.join(labels_df.dropna(), "doc_id")
    ).where("NOT base_failed")
    labelled_rows = rows(
        stats_df.selectExpr("xxhash64(doc_id)", "doc_id", "label = 0", *FEATURE_EXPRS)
    )
    examples = np.array(
        [row[3:] for row in labelled_rows], [(name, float) for name in FEATURE_EXPRS]
    )
    covered = set().union(
        *compute_brute_force_rule_coverage(
            examples, np.array([row[2] for row in labelled_rows])
        )
    )
    kept_by_id = dict(
        rows(document_quality(spark, medium_dir).select("doc_id", "kept"))
    )
    assert (
        covered
        and {i for i, row in enumerate(labelled_rows) if not kept_by_id[row[1]]}
        == covered
    )


def test_rules_agree_with_held_out_labels(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels_df = read_labels(spark, medium_dir, "quality")
    rules = learn_quality_rules(docs_df, labels_df.where(f"NOT {HELD_OUT_FILTER}"))
    result_df = apply_quality_rules(
        docs_df.join(labels_df.dropna(), "doc_id").where(HELD_OUT_FILTER), rules
    ).where("NOT base_failed")
    predictions = rows(result_df.selectExpr("label = 1", "kept"))
    assert (
        not all(is_good for is_good, _ in predictions)
        and np.mean([is_good == kept for is_good, kept in predictions]) >= 0.98
    )
