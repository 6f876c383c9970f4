"""Tests for source mixing: apportionment, per-source targets and sampling."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cotaste.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    plan_mix,
    allocate_sainte_lague,
)
from cotaste.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows, table

SOURCED_TEXT_SCHEMA = f"{TEXT_SCHEMA}, source string"


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(1)
    sources = ["big"] * 600 + ["Zed"] * 4 + ["é"] * 150 + [None] * 200
    records = [(generate_text(rng, rng.randint(5, 120)), source) for source in sources]
    records += [
        (text, "big") for text in [*EDGE_CASE_TEXTS, generate_text(rng, 20_000)]
    ] + [("", "void")]
    return [
        *((doc_id, *doc) for doc_id, doc in enumerate(records)),
        (5, *records[5]),
        (None, *records[6]),
    ]


def apportion_sequentially(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party]) / (2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=6).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_sequential_highest_quotient_allocation(votes, seats):
    assert allocate_sainte_lague(votes, seats) == apportion_sequentially(votes, seats)


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert allocate_capped_targets(
        [5, 2, 1, 1, 0], [10, 30, 500, 500, 500], Fraction(100)
    ) == [10, 30, 30, 30, 0]
    assert allocate_capped_targets([1, 1], [10, 0], Fraction(100)) == [10, 0]


def test_sources_meet_targets_regardless_of_partitioning(spark, cramped, docs):
    docs_df = add_conflicting_columns(
        table(cramped, docs, SOURCED_TEXT_SCHEMA), "size", "taken", "shard", "party"
    )
    plan = plan_mix(docs_df, [5, 2, 1], shard_docs=50).toArrow()
    assert plan.column_names[-5:] == [
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
    ]
    assert set(plan["shard"].to_pylist()) == {"extra"} and len(plan) == len(docs)
    sizes, sampled_words = Counter(), Counter()
    for row in plan.to_pylist():
        assert (
            row["size"] == len(split_words(row["text"]))
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        assert abs(row["copies"] * row["size"] - row["taken"]) < max(1, row["size"])
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]

    remaining = sizes.total() - 3 * sizes["Zed"]
    targets = {
        "Zed": 3 * sizes["Zed"],
        "big": remaining * 2 / 9,
        "void": 0,
        "é": remaining * 5 / 9,
        None: remaining * 2 / 9,
    }
    assert targets["é"] > 3 * sizes["é"]
    targets |= {
        "é": 3 * sizes["é"],
        **dict.fromkeys(["big", None], (remaining - 3 * sizes["é"]) / 2),
    }
    for row in plan.to_pylist():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert dict(sampled_words) == pytest.approx(targets, rel=0.002)

    repartitioned_plan = plan_mix(
        table(spark, docs[::-1], SOURCED_TEXT_SCHEMA).repartition(3),
        [5, 2, 1],
        shard_docs=50,
    )
    assert rows(repartitioned_plan) == rows(plan.select(repartitioned_plan.columns))


def test_named_weights_upsample_and_downsample_whole_documents(spark, docs):
    mixed = rows(
        mix_sources(
            table(spark, docs, SOURCED_TEXT_SCHEMA),
            {"Zed": 100, None: 1},
            share=0.1,
            max_repeats=2,
        )
    )
    assert Counter(row for row in mixed if row[2] == "Zed") == {
        doc: 2 for doc in docs if doc[2] == "Zed"
    }
    assert {row[2] for row in mixed} == {"Zed", None} and set(mixed) <= set(docs)
    word_counts = [
        sum(len(split_words(row[1])) for row in corpus) for corpus in (mixed, docs)
    ]
    assert word_counts[0] == pytest.approx(0.1 * word_counts[1], abs=120)


def test_empty_input_returns_no_rows(spark):
    assert rows(plan_mix(table(spark, [], SOURCED_TEXT_SCHEMA), [1])) == []


def test_text_column_is_pruned_before_shuffle_when_not_selected(spark, docs):
    plan = (
        plan_mix(table(spark, docs, SOURCED_TEXT_SCHEMA), [1])
        .select("doc_id", "taken")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    assert "string" not in plan.schema().catalogString()


def compute_reference_word_counts(docs_df, targets, shard_docs):
    """Count each document's words and middle-word occurrences in the blocks sampled from its shard.

    Spark is only used to compute the seeded hashes.
    """
    hashed_docs = rows(
        docs_df.selectExpr("xxhash64(0, doc_id, text)", "doc_id", "text", "source")
    )
    sources = sorted(targets, key=lambda source: (source is None, source))
    block_size = max(1, int(min(filter(None, targets.values())) // 1000))
    block_quotas = allocate_sainte_lague(
        [Fraction(targets[source]) for source in sources],
        round(sum(targets.values()) / block_size),
    )
    shards_df = table(
        docs_df.sparkSession,
        [(p, s) for p in range(len(sources)) for s in range(20)],
        "party int, shard long",
    )
    shard_hashes = {
        row[:2]: row[2]
        for row in rows(shards_df.selectExpr("*", "xxhash64(0, party, shard)"))
    }
    sampled_words, copies = Counter(), Counter()
    for source_index, source in enumerate(sources):
        source_docs, words_by_shard = [
            row for row in hashed_docs if row[3] == source
        ], defaultdict(list)
        n_shards = -(-len(source_docs) // shard_docs)
        for doc_hash, doc_id, text, _ in source_docs:
            size = len(split_words(text))
            words_by_shard[doc_hash % n_shards] += [
                (doc_id, i == size // 2) for i in range(size)
            ]
        for shard, quota in enumerate(
            apportion_sequentially(
                [len(words_by_shard[shard]) for shard in range(n_shards)],
                block_quotas[source_index],
            )
        ):
            shard_words = words_by_shard[shard]
            start = (
                shard_hashes[source_index, shard]
                % max(1, len(shard_words) // block_size)
                * block_size
            )
            for doc_id, is_middle in islice(
                cycle(shard_words),
                start,
                start + min(quota * block_size, 3 * len(shard_words)),
            ):
                sampled_words[doc_id] += 1
                copies[doc_id] += is_middle
    return sorted(
        (row[1], sampled_words[row[1]], copies[row[1]]) for row in hashed_docs
    )


def test_sampled_blocks_match_reference_circular_scan_of_each_shard(
    spark, docs, sample_dir
):
    synthetic_df = table(spark, docs[:-2], SOURCED_TEXT_SCHEMA)
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    cases = [
        (synthetic_df, plan_mix(synthetic_df, [5, 2, 1], shard_docs=50), 50),
        (sample_df, source_mix(spark, sample_dir), 8192),
    ]
    for docs_df, plan, shard_docs in cases:
        actual = plan.toArrow()
        expected = compute_reference_word_counts(
            docs_df, dict(rows(actual.select(["source", "target"]))), shard_docs
        )
        assert rows(actual.select(["doc_id", "taken", "copies"])) == expected
