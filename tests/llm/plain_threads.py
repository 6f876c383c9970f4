"""Pure-Python reference for quote linking that compares every quoted passage with every message in its thread."""

import re
from collections import Counter, defaultdict
from itertools import groupby

_ATTRIBUTION = re.compile(
    r"(?i)\b(wrote|writes|schrieb|a écrit|escribió)\b[^.!?]{0,80}:\s*$"
)


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Group consecutive lines by quote depth, dropping attribution lines that introduce a deeper quote."""
    lines = [
        (re.match(r"[> \t]*", line)[0].count(">"), line) for line in text.split("\n")
    ]

    def is_attribution(index):
        next_lines = lines[index + 1 : index + 3]
        if next_lines and next_lines[0][1].strip("> \t\r"):
            next_lines = next_lines[:1]
        return any(
            depth > lines[index][0] for depth, _ in next_lines
        ) and _ATTRIBUTION.search(lines[index][1])

    content_lines = [
        line for index, line in enumerate(lines) if not is_attribution(index)
    ]
    return [
        (depth, "\n".join(line for _, line in group))
        for depth, group in groupby(content_lines, lambda line: line[0])
    ]


def extract_passages(block: str) -> set[tuple[str, str]]:
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    segments = {
        ("piece", normalize(segment))
        for segment in [*block.split("\n"), *re.split("[.!?]", block)]
    }
    return {
        passage
        for passage in {
            ("whole", normalize(block) or re.sub(r"[>\s]", "", block)),
            *segments,
        }
        if passage[1]
    }


def link_thread_messages(texts: list[str], min_chars: int = 12) -> list[tuple]:
    """Return each message's unquoted text, parent position and quotes as (depth, source, chars), in thread order."""
    messages = [split_quote_blocks(text) for text in texts]
    unquoted_passages = [
        {
            passage
            for depth, block in blocks
            if not depth
            for passage in extract_passages(block)
        }
        for blocks in messages
    ]
    results = []
    for position, blocks in enumerate(messages, 1):
        votes, matched_chars, required_chars = (
            Counter(),
            Counter(),
            defaultdict(lambda: min_chars),
        )
        for depth, block in blocks:
            for passage in extract_passages(block) if depth else ():
                sources = [
                    source
                    for source, passages in enumerate(unquoted_passages, 1)
                    if passage in passages
                ]
                if sources and sources[0] < position:
                    votes[depth, sources[0]] += len(passage[1]) // len(sources)
                    matched_chars[depth] += len(passage[1])
                    required_chars[depth] = min(
                        required_chars[depth],
                        len(dict(extract_passages(block))["whole"]),
                    )
        quotes = tuple(
            sorted(
                (*link, chars)
                for link, chars in votes.items()
                if matched_chars[link[0]] >= required_chars[link[0]]
            )
        )
        parent = (
            max(quotes, key=lambda quote: (-quote[0], quote[2], quote[1]))[1]
            if quotes
            else position - 1
        )
        unquoted_text = "\n".join(block for depth, block in blocks if not depth)
        results.append(
            (
                (
                    unquoted_text.strip("\r\n")
                    if any(depth for depth, _ in blocks)
                    else unquoted_text
                ),
                parent or None,
                quotes,
            )
        )
    return results
