"""Turning threads whose messages quote each other into linear conversations without quotes, by SQL functions only.

Threads are counted first. The short ones are shuffled once, by thread, and every later step runs where they land.
The long ones are spread over all tasks by message and by passage. Both ways give the same rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.frames import union_by_name, aggregate_by
from cotaste.llm.tables import MESSAGES_SCHEMA
from cotaste.scaling.joins import single_pass_join, lookup_join
from cotaste.scaling.ranking import with_position
from cotaste.scaling.staging import stage, staging_scope
from cotaste.schemas import enforce_schema

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>"
SHORT_THREAD_MAX_ROWS = 256

# The marks that open a quoted line, one > for each level, and the line that introduces a quotation.
_QUOTE_PREFIX_PATTERN = r"r'^[> \t]*'"
_ATTRIBUTION_PATTERN = (
    r"r'(?i)\b(wrote|writes|schrieb|a écrit|escribió)\b[^.!?]{0,80}:\s*$'"
)

# A join key under which the messages without a conv_id meet too.
_THREAD_KEY_EXPR = "coalesce(string(conv_id), '') AS thread"
_MESSAGE_KEYS = ["conv_id", "position"]

# One row for a parsed message itself, one for each passage that it wrote (depth 0) and one for each that it quotes.
_ENTRIES_EXPR = """inline(concat(
    array(struct(NULL AS depth, NULL AS passage, NULL AS chars, NULL AS needed, struct(turn, role, text) AS message)),
    transform(written, one -> struct(0 AS depth, one AS passage, 0 AS chars, 0 AS needed, NULL AS message)),
    transform(quoted, one -> struct(
        one.depth AS depth, one.passage AS passage, one.chars AS chars, one.needed AS needed, NULL AS message))
))"""


def link_quotations(
    messages: DataFrame, min_chars: int = 12, short_thread: int = SHORT_THREAD_MAX_ROWS
) -> DataFrame:
    """``messages`` (conv_id, turn, role, text) without their quotations, each linked to the one it replies to.

    Lines that start with ``>`` are quoted, one level for each mark; they go, with the "… wrote:" line before them.
    Their passages (the whole, its lines, and its sentences however they were wrapped) are reduced to lower-case
    letters and digits and hashed, however short; a text of symbols alone is hashed by those. A passage's original is
    the first message of the thread that wrote it, which must come before the quotation. A quotation is known if its
    passages with an original add up to all of it or to ``min_chars``, so a stray "Thanks." in a text from elsewhere
    makes no link.

    ``position`` numbers a thread's messages by turn, from 1. ``quotes`` lists the originals as (depth, source, chars),
    and ``parent`` is the position of the one quoted most at the shallowest level, the latest on a tie. A passage that
    several messages wrote counts that much less. A message that quotes nothing known replies to the one before it.
    ``spread`` marks the threads of more than ``short_thread`` rows, a limit that changes no other column. The texts
    are read once, or twice if there are threads on both sides of it.

    Equal rows count once. Messages with the same turn follow each other in the order of role and content hash, and
    null turns come last. A null ``conv_id`` is a thread of its own, a null text is empty, and a long one is read
    whole. Other columns are ignored, and no rows give no rows.
    """
    short, long = split_threads_by_size(
        enforce_schema(messages, MESSAGES_SCHEMA, "messages"), short_thread
    )
    routes = (short, _link_within_partitions, False), (long, _link_with_shuffle, True)
    taken = [
        (threads, link, F.lit(spread))
        for threads, link, spread in routes
        if threads is not None
    ]
    return union_by_name(
        *(
            link(_parse_messages(threads, min_chars)).withColumn("spread", spread)
            for threads, link, spread in taken
        )
    )


def build_conversations(
    linked: DataFrame, max_messages: int = 256, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """The result of ``link_quotations`` as conversations, in which each message replies to the one before it.

    A message's first reply continues its conversation, and each later one starts a new ``branch``, so every message
    appears once. A branch is named by the position of its first message, and ``replies_to`` is that message's parent.
    A long branch continues in further ``part`` rows of ``max_messages`` each, so no row or task holds a long thread.
    ``messages`` lists (position, turn, role, text, quotes), and ``text`` renders role and text of each by ``template``.
    A null role is rendered as ``unknown``.
    """
    parts = (
        aggregate_by(
            placed.selectExpr("*", f"int(step DIV {max_messages}) AS part"),
            ["conv_id", "branch", "part"],
            replies_to="min_by(parent, position)",
            messages="sort_array(collect_list(struct(position, turn, role, text, quotes)))",
        )
        for placed in (
            _assign_branches_locally(linked.where("NOT spread")),
            _assign_branches_by_doubling(linked.where("spread")),
        )
    )
    unknown = F.lit("unknown")
    rendered = F.transform(
        "messages",
        lambda one: F.format_string(template, F.nvl(one.role, unknown), one.text),
    )
    return union_by_name(*parts).withColumns(
        {"n_messages": F.size("messages"), "text": F.array_join(rendered, "\n")}
    )


def split_threads_by_size(
    messages: DataFrame, limit: int = SHORT_THREAD_MAX_ROWS
) -> tuple[DataFrame | None, DataFrame | None]:
    """The ``messages`` of the threads with at most ``limit`` rows, and those of the others.

    If one side has all the messages, the other is None, so that nothing reads them again only to find no row.
    """
    keyed = messages.selectExpr("*", _THREAD_KEY_EXPR)
    lengths = aggregate_by(keyed, "thread", length="count(*)")
    long = stage(lengths, keep=f"length > {limit}", threads="count(*)").select("thread")
    if not long.rows:
        return messages, None
    if long.rows == long.measures["threads"]:
        return None, messages
    return tuple(
        lookup_join(keyed, long, "thread", how, rescan=True).drop("thread")
        for how in ("left_anti", "left_semi")
    )


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Each message with its own ``text``, the hashes of what is ``written`` there, and its ``quoted`` passages.

    Lines get their depth, attributions go, and consecutive lines of one depth form runs. A run is normalised once,
    down to its letters, digits, line feeds and sentence ends, and then cut at either of the last two. The whole run
    is hashed apart from its pieces, so that a message which is just the quotation outvotes one which contains it.
    """
    line = f"struct(regexp_count(regexp_extract(raw, {_QUOTE_PREFIX_PATTERN}, 0), '>') AS depth, raw AS body)"
    deeper = "coalesce(get(lines, i + {}).depth > line.depth, false)".format
    before_quote = (
        rf"{deeper(1)} OR {deeper(2)} AND lines[i + 1].body NOT RLIKE r'[^>\s]'"
    )
    introduces = f"({before_quote}) AND contains(line.body, ':') AND line.body RLIKE {_ATTRIBUTION_PATTERN}"
    run = r"""struct(
        lines[start].depth AS depth,
        array_join(slice(lines, start + 1, coalesce(get(starts, i + 1), size(lines)) - start).body, '\n') AS body)"""
    compact = "replace(replace(replace(lower(run.body), ' '), '!', '.'), '?', '.')"
    plain = rf"regexp_replace({compact}, r'[^\p{{L}}\p{{N}}.\n]', '')"
    cuts = r"struct(split(replace(plain, '.'), '\n') AS lines, split(replace(plain, '\n'), r'\.') AS sentences)"
    whole = r"IF(array_max(cut.lines) = '', regexp_replace(run.body, r'[>\s]', ''), array_join(cut.lines, ''))"
    whole_and_parts = (
        f"concat(array({whole}), array_distinct(concat(cut.lines, cut.sentences)))"
    )
    pieces = f"transform(transform(array({plain}), plain -> {cuts}), cut -> {whole_and_parts})"
    passages = f"""transform({pieces}, pieces -> transform(pieces, (key, i) -> struct(
        run.depth AS depth, xxhash64(conv_id, i = 0, key) AS passage, length(key) AS chars,
        length(substring(pieces[0], 1, {min_chars})) AS needed)))[0]"""
    all_passages = (
        f"filter(flatten(transform(runs, run -> {passages})), one -> one.chars > 0)"
    )
    own = r"array_join(filter(runs, run -> run.depth = 0).body, '\n')"
    keys = ["conv_id", "turn", "role", "edition"]
    return (
        messages.selectExpr("*", "xxhash64(coalesce(text, '')) AS edition")
        .selectExpr(
            *keys,
            rf"transform(split(coalesce(text, ''), '\n'), raw -> {line}) AS lines",
        )
        .selectExpr(*keys, f"filter(lines, (line, i) -> NOT ({introduces})) AS lines")
        .selectExpr(
            "*",
            "filter(sequence(0, size(lines) - 1), i -> NOT lines[i].depth <=> get(lines, i - 1).depth) AS starts",
        )
        .selectExpr(*keys, f"transform(starts, (start, i) -> {run}) AS runs")
        .selectExpr("*", f"{all_passages} AS passages")
        .selectExpr(
            *keys,
            rf"btrim({own}, IF(exists(runs, run -> run.depth > 0), '\r\n', '')) AS text",
            "array_distinct(filter(passages, one -> one.depth = 0).passage) AS written",
            "filter(passages, one -> one.depth > 0) AS quoted",
        )
    )


def _link_within_partitions(parsed: DataFrame) -> DataFrame:
    """The linked messages of short threads, from the ``source`` and the number of ``writers`` of each passage.

    Both sides of the join lie in the same task already, so sorting them together by passage is all that it takes.
    """
    by_turn = "OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, edition)"
    numbered = parsed.selectExpr(
        "*",
        f"bigint(dense_rank() {by_turn}) AS position",
        f"rank() {by_turn} < row_number() {by_turn} AS repeated",
    )
    entries = numbered.where("NOT repeated").selectExpr(
        "conv_id", "position", _ENTRIES_EXPR
    )
    by_passage = "OVER (PARTITION BY conv_id, passage)"
    source = f"min(IF(depth = 0, position, NULL)) {by_passage} AS source"
    return _resolve_parents(
        entries.selectExpr("*", source, f"sum(int(depth = 0)) {by_passage} AS writers")
    )


def _link_with_shuffle(parsed: DataFrame) -> DataFrame:
    """As ``_linked_in_place``, for threads of any length.

    The messages are parsed once and stored, and only their keys are sorted. A text meets its votes in one shuffle.
    """
    with staging_scope() as scope:
        stored = stage(
            parsed.selectExpr(
                "*", _THREAD_KEY_EXPR, "monotonically_increasing_id() AS copy"
            )
        ).frame
        distinct = aggregate_by(
            stored, ["thread", "turn", "role", "edition"], copy="min(copy)"
        )
        serial = with_position(
            distinct, "thread", F.asc_nulls_last("turn"), "role", "edition"
        )
        started = lookup_join(
            serial,
            aggregate_by(serial, "thread", before="min(position) - 1"),
            "thread",
            rescan=True,
        )
        numbered = single_pass_join(
            stored, started.selectExpr("copy", "position - before AS position"), "copy"
        )
        written = numbered.selectExpr("position", "explode(written) AS passage")
        originals = aggregate_by(
            written, "passage", source="min(position)", writers="count(*)"
        )
        quoted = lookup_join(
            numbered.selectExpr(*_MESSAGE_KEYS, "inline(quoted)"),
            originals,
            "passage",
            rescan=True,
        )
        entries = union_by_name(
            quoted,
            numbered.selectExpr(*_MESSAGE_KEYS, "struct(turn, role, text) AS message"),
        )
        return scope.keep(
            stage(_resolve_parents(entries.repartition(*_MESSAGE_KEYS)))
        ).frame


def _resolve_parents(entries: DataFrame) -> DataFrame:
    """One row per message, in which its matched passages have voted for its ``parent``."""
    votes = aggregate_by(
        entries.where("message IS NOT NULL OR depth > 0 AND source < position"),
        [*_MESSAGE_KEYS, "depth", "source"],
        chars="sum(chars DIV writers)",
        matched="sum(chars)",
        needed="min(needed)",
        message="first(message)",
    )
    by_level = "OVER (PARTITION BY conv_id, position, depth)"
    weighed = votes.selectExpr(
        "*", f"sum(matched) {by_level} >= min(needed) {by_level} AS known"
    )
    links = aggregate_by(
        weighed.where("known OR message IS NOT NULL"),
        _MESSAGE_KEYS,
        message="first(message, true)",
        quotes="sort_array(collect_list(struct(depth, source, chars)) FILTER (WHERE source IS NOT NULL))",
        quoted="max_by(source, struct(-depth, chars, source))",
    )
    parent = "coalesce(quoted, nullif(position - 1, 0)) AS parent"
    return links.selectExpr("conv_id", "message.*", "position", parent, "quotes")


def _assign_branches_locally(linked: DataFrame) -> DataFrame:
    """The messages of short threads, each with its ``branch`` and its ``step`` along it, in one walk per thread."""
    message = "struct(position, parent, turn, role, text, quotes)"
    threads = aggregate_by(
        linked, "conv_id", rows=f"sort_array(collect_list({message}))"
    )
    place = """IF(array_position(parents, parent) = size(known) + 1,
        struct(known[int(parent) - 1].branch AS branch, known[int(parent) - 1].step + 1 AS step),
        struct(size(known) + 1L AS branch, 0L AS step))"""
    none = "CAST(array() AS array<struct<branch bigint, step bigint>>)"
    places = (
        f"aggregate(parents, {none}, (known, parent) -> concat(known, array({place})))"
    )
    return (
        threads.selectExpr("*", "rows.parent AS parents")
        .selectExpr(
            "conv_id", f"inline(arrays_zip(rows, {places})) AS (message, place)"
        )
        .select("conv_id", "message.*", "place.*")
    )


def _assign_branches_by_doubling(linked: DataFrame) -> DataFrame:
    """As ``_branches_in_place``, for threads of any length, by pointer doubling.

    A message points some steps up its branch and learns in each pass where the message there points. The passes
    number the logarithm of the longest branch, and a message takes part only until it has reached the top.
    """
    keyed = linked.selectExpr("*", _THREAD_KEY_EXPR)
    keys = ["thread", "position"]
    replies = stage(keyed.select(*keys, "parent"))
    if not replies.rows:
        return keyed.selectExpr("*", "position AS branch", "0L AS step")
    first_replies = aggregate_by(
        replies.frame.where("parent IS NOT NULL"),
        ["thread", "parent"],
        position="min(position)",
    )
    pointers = (
        replies.frame.select(*keys)
        .join(first_replies, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(parent, position) AS branch",
            "bigint(parent IS NOT NULL) AS step",
            "parent IS NULL AS done",
        )
    )
    finished = []
    while True:
        current = stage(pointers, climbing="count_if(NOT done)")
        finished.append(current.frame.where("done"))
        if not current.measures["climbing"]:
            return keyed.join(union_by_name(*finished), keys)
        above = union_by_name(*finished[:-1], current.frame).toDF(
            "thread", "branch", "further", "more", "done"
        )
        pointers = (
            current.frame.where("NOT done")
            .drop("done")
            .join(above, ["thread", "branch"])
            .selectExpr(*keys, "further AS branch", "step + more AS step", "done")
        )
