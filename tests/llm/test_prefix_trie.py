"""Tests for the prefix trie against a reference trie built turn by turn. All conversations are synthetic."""

import random

import pytest

from cotaste.llm.prefix_trie import build_prefix_trie, compute_terminal_digests
from cotaste.llm.queries import conversation_prefixes
from tests.llm.corpus import add_conflicting_columns
from tests.llm.plain_trees import sha256, build_trie_rows
from tests.support import rows, table

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
    "digest",
]


def collect_trie_rows(trie):
    return rows(
        trie.nodes.join(compute_terminal_digests(trie.ends), "node", "left")
        .fillna(sha256(), "digest")
        .select(NODE_COLUMNS)
    )


def build_message_rows(conversations):
    messages = [
        (conv_id, 3 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return messages[::-1]


@pytest.mark.parametrize(
    ("session", "band", "longest"), [("spark", 16, 2100), ("cramped", 4, 63)]
)
def test_aggregates_match_reference_trie_with_deep_and_skewed_branches(
    request, session, band, longest
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    turns = [("user", "ab"), ("use", "rab"), ("bot", "é🙂"), ("", "")]
    conversations = {1000: rng.choices(turns, k=longest)}
    for conv_id in rng.sample(range(-99, 99), 40):
        base_turns = rng.choice(list(conversations.values()))
        conversations[conv_id] = base_turns[
            : rng.randint(0, len(base_turns))
        ] + rng.choices(turns, k=rng.randint(1, 9))
    conversations |= {7 * i: [turns[0], turns[2]] for i in range(200, 900)} | {
        100: [],
        101: conversations[1000],
    }
    messages_df = add_conflicting_columns(
        table(spark, build_message_rows(conversations), MESSAGE_SCHEMA),
        "position",
        "depth",
        "node",
        "size",
    )
    conv_ids_df = table(spark, [(100,), (100,), (101,), (None,)], "conv_id bigint")
    assert collect_trie_rows(
        build_prefix_trie(messages_df, conv_ids_df, band=band)
    ) == build_trie_rows(conversations)


def test_handles_nulls_duplicate_turns_and_long_messages(spark):
    long_text = "wörd " * 100_000
    messages = [
        (1, 5, "b", long_text),
        (1, None, None, None),
        (1, 5, "a", "x"),
        (1, 5, "a", "x"),
        (None, 0, "a", "x"),
    ]
    messages += [
        (2, 0, "", ""),
        (2, 1, "a", "x"),
        (2, 2, "a", "x"),
        (2, 3, "b", long_text),
    ]
    turns = [("", ""), ("a", "x"), ("a", "x"), ("b", long_text)]
    assert collect_trie_rows(
        build_prefix_trie(table(spark, messages, MESSAGE_SCHEMA))
    ) == build_trie_rows({1: turns, 2: turns})


def test_conversation_prefixes_query_matches_reference_trie(spark, sample_dir):
    conversations = {}
    for conv_id, _, role, text in rows(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ):
        conversations.setdefault(conv_id, []).append((role, text))
    nodes_df = conversation_prefixes(spark, sample_dir).select(NODE_COLUMNS[:-1])
    assert rows(nodes_df) == [row[:-1] for row in build_trie_rows(conversations)]


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_rows(build_prefix_trie(table(spark, [], MESSAGE_SCHEMA))) == []
