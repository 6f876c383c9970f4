"""Tests for linking quotations to their source messages. All messages are synthetic."""

import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from cotaste.llm.quotations import build_conversations, link_quotations
from tests.llm.corpus import get_physical_plan, generate_text, add_conflicting_columns
from tests.llm.plain_threads import link_thread_messages
from tests.support import rows, table

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

THREAD = [
    (1, 10, "ann", "Where shall we meet tomorrow? I would prefer the old harbour."),
    (
        1,
        20,
        "bo",
        "On Monday, Ann wrote:\n\n> where shall we\n> MEET tomorrow?\n\nAt the station, by the clock.",
    ),
    (
        1,
        30,
        "cy",
        "The harbour is closed.\r\n\r\n> I would prefer the old harbour.\r\n",
    ),
    (
        1,
        40,
        "ann",
        "> Ann wrote:\n> > Where shall we meet tomorrow?\n>\n> At the station, by the clock.\nFine, 3 > 2.",
    ),
    (
        1,
        50,
        "bo",
        "> Nobody in this thread ever wrote that.\n> That comes only later on.\nShe wrote:\nsee you",
    ),
    (1, 60, "cy", "That comes only later on."),
    (2, 10, "di", "> Where shall we meet tomorrow?\nWrong thread."),
]


def collect_reply_chains(conversations_df):
    return sorted(
        (row.conv_id or 0, [message.turn for message in row.messages])
        for row in conversations_df.collect()
    )


def test_links_replies_to_quoted_messages_and_strips_quotations(spark):
    linked_df = link_quotations(
        add_conflicting_columns(
            table(spark, THREAD[::-1], MESSAGE_SCHEMA), "position", "parent", "lines"
        )
    )
    assert [
        (text, parent, [quote[:2] for quote in quotes])
        for *_, text, _, parent, quotes, _ in rows(linked_df)
    ] == [
        (THREAD[0][3], None, []),
        ("At the station, by the clock.", 1, [(1, 1)]),
        ("The harbour is closed.", 1, [(1, 1)]),
        ("Fine, 3 > 2.", 2, [(1, 2), (2, 1)]),
        ("She wrote:\nsee you", 4, []),
        ("That comes only later on.", 5, []),
        ("Wrong thread.", None, []),
    ]
    conversations_df = build_conversations(linked_df)
    assert collect_reply_chains(conversations_df) == [
        (1, [10, 20, 40, 50, 60]),
        (1, [30]),
        (2, [10]),
    ]
    side_branch_df = conversations_df.where("branch = 3").select(
        "replies_to", "n_messages", "text"
    )
    assert rows(side_branch_df) == [(1, 1, "<|cy|>\nThe harbour is closed.<|end|>")]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(conversations_df))


@pytest.mark.parametrize("short_thread", [256, 300])
def test_reconstructs_long_thread_with_rewrapped_nested_quotations(
    cramped, short_thread
):
    rng = random.Random(1)
    bodies = [
        f"Message number {turn} says {generate_text(rng, 12).replace('.', '')}."
        for turn in range(300)
    ]
    parents = [
        None,
        *(
            turn - 1 if rng.random() < 0.93 else rng.randrange(turn)
            for turn in range(1, 300)
        ),
    ]

    def format_quotation(turn, depth):
        if turn is None or depth > 3:
            return ""
        prefix = "> " * depth
        return (
            format_quotation(parents[turn], depth + 1)
            + textwrap.indent(textwrap.fill(bodies[turn], 30), prefix)
            + "\n"
        )

    messages = [
        (7, turn, "user", format_quotation(parents[turn], 1) + bodies[turn])
        for turn in range(300)
    ]
    linked_df = link_quotations(
        table(cramped, messages, MESSAGE_SCHEMA), short_thread=short_thread
    )
    assert rows(linked_df.selectExpr("turn", "text", "parent - 1")) == list(
        zip(range(300), bodies, parents)
    )

    chains_by_leaf = {}
    for turn, parent in enumerate(parents):
        chains_by_leaf[turn] = [*chains_by_leaf.pop(parent, []), turn]
    expected_chunks = [
        (7, chain[start : start + 8])
        for chain in chains_by_leaf.values()
        for start in range(0, len(chain), 8)
    ]
    assert collect_reply_chains(
        build_conversations(linked_df, max_messages=8)
    ) == sorted(expected_chunks)


@pytest.mark.parametrize("short_thread", [256, 2])
def test_links_very_short_quotations(spark, short_thread):
    # Synthetic messages, each paired with the position of its expected parent.
    thread = [
        ("Shall we paint the fence on Sunday? Why not? It needs it.", None),
        ("Why not?", 1),
        ("Yes. Do it.", 2),
        ("brush\ntape\nladder", 3),
        ("👍", 4),
        ("Red? I have some of that left over. Thanks.", 5),
        ("Count me in as well.", 6),
        ("> > Shall we paint the fence on Sunday?\n> Why not?\nIt may rain.", 2),
        ("> Yes. Do\n> it.\nI will.", 3),
        ("> tape\n> ladder\nI have those.", 4),
        ("> 👍\nGood.", 5),
        ("> Red?\nGreen.", 6),
        (
            "> The shop is closed until further notice. Thanks.\nThat was on their door.",
            12,
        ),
    ]
    messages_df = table(
        spark,
        [(1, turn, "user", text) for turn, (text, _) in enumerate(thread)],
        MESSAGE_SCHEMA,
    )
    linked_df = link_quotations(messages_df, short_thread=short_thread)
    assert rows(linked_df.select("turn", "parent")) == [
        (turn, parent) for turn, (_, parent) in enumerate(thread)
    ]


def test_short_and_long_thread_paths_give_same_result(spark):
    null_id_messages = [(None, *message[1:]) for message in THREAD]
    messages_df = table(
        spark,
        [*THREAD, *THREAD[:2], *null_id_messages, (None, None, None, None)],
        MESSAGE_SCHEMA,
    )
    short_only_df, mixed_df = (
        build_conversations(link_quotations(messages_df, short_thread=limit))
        for limit in (100, 2)
    )
    assert rows(mixed_df) == rows(short_only_df)


def test_short_threads_are_shuffled_once(spark):
    conversations_df = build_conversations(
        link_quotations(table(spark, THREAD, MESSAGE_SCHEMA).repartition(3))
    )
    assert get_physical_plan(conversations_df).count("hashpartitioning") == 1


@pytest.mark.parametrize(
    ("short_thread", "kinds"), [(100, 1), (0, 1), (2, 2)], ids=["short", "long", "both"]
)
def test_texts_are_scanned_once_per_thread_kind_present(spark, short_thread, kinds):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: udf_calls.add(1) or text, "string")
    messages_df = table(spark, THREAD, MESSAGE_SCHEMA).withColumn(
        "text", counting_udf("text")
    )
    conversations_df = build_conversations(
        link_quotations(messages_df, short_thread=short_thread)
    )
    assert sum(
        len(turns) for _, turns in collect_reply_chains(conversations_df)
    ) == len(THREAD)
    assert udf_calls.value == kinds * len(THREAD)


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "word " * 100_000
    messages = [(None, 1, None, None), (None, None, "b", ""), (None, 0, "a", long_text)]
    messages += [(3, 1, "b", "x"), (3, 1, "a", "> y"), (3, 1, "b", "x")]
    conversations_df = build_conversations(
        link_quotations(table(spark, messages, MESSAGE_SCHEMA)), template="%s:%s"
    )
    assert rows(conversations_df.select("conv_id", "text")) == [
        (None, f"a:{long_text}\nunknown:\nb:"),
        (3, "a:\nb:x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(build_conversations(link_quotations(table(spark, [], MESSAGE_SCHEMA))))
        == []
    )


def generate_thread(rng):
    """Generate messages that quote earlier, later or unmatched text, varying the wrapping, case and punctuation."""
    common_phrases = ["Thanks.", "Why not?", "👍", generate_text(rng, 9, "cc")]
    texts = []
    for _ in range(rng.randint(1, 25)):
        blocks = []
        for _ in range(rng.randint(1, 3)):
            lines = rng.choice(
                [
                    *texts[-6:],
                    *texts[-2:],
                    rng.choice(common_phrases),
                    generate_text(rng, 8),
                ]
            ).split("\n")
            quote = "\n".join(lines[rng.randrange(len(lines)) :][: rng.randint(1, 6)])
            quote = rng.choice(
                [
                    quote,
                    quote,
                    quote.upper(),
                    quote.replace(",", " -"),
                    textwrap.fill(quote, 25),
                ]
            )
            attribution = rng.choice(["", "Ann wrote:\n", "On Monday, Bo wrote:\n\n"])
            blocks += [
                attribution + "> " + quote.replace("\n", rng.choice(["\n> ", "\n>"]))
            ] * (rng.random() < 0.7)
            blocks += [
                rng.choice(
                    [
                        rng.choice(common_phrases),
                        generate_text(rng, 30, "cc"),
                        generate_text(rng, 5),
                        "",
                    ]
                )
            ]
        texts.append("\n".join(blocks))
    return texts


@pytest.mark.parametrize("short_thread", [256, 10])
def test_links_match_brute_force_reference(spark, short_thread):
    rng = random.Random(2)
    threads = [generate_thread(rng) for _ in range(40)]
    messages = [
        (conv_id, turn, "user", text)
        for conv_id, thread in enumerate(threads)
        for turn, text in enumerate(thread)
    ]
    linked_df = link_quotations(
        table(spark, messages, MESSAGE_SCHEMA), short_thread=short_thread
    )
    expected = [link for texts in threads for link in link_thread_messages(texts)]
    assert [
        row[2:]
        for row in rows(linked_df.select("conv_id", "turn", "text", "parent", "quotes"))
    ] == expected
    assert sum(len(quotes) > 1 for _, _, quotes in expected) > 50
