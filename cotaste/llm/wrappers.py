"""Wrapper induction: union-free regular expressions over the tags and text nodes of a site's pages.

An expression is a sequence of parts, each an element with its own child sequence, a group, or a text node. Any part
may be optional or repeated, but there is no alternation. A single page is itself an expression, and aligning two gives
one that matches both: a part present in only one becomes optional, and a text node that differs becomes a slot.
"""

import json
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter

import xxhash

# Label prefixes for text nodes and groups. Any other label denotes an element.
TEXT_MARKER = "#"
GROUP_MARKER = "("

_MAX_DIGESTS = 16
_GET_COUNTS = attrgetter("pages", "uses", "chars", "link_chars", "digests")


@dataclass(slots=True, eq=False)
class Part:
    """A node of an expression tree, with the number of ``pages`` and occurrences (``uses``) it matched.

    A text node also tracks its character count (``chars``), the count inside links (``link_chars``), and the smallest
    hashes of its values (``digests``). ``blocks`` is set only for single-page trees and holds (index, text) pairs,
    indexed in document order.
    """

    label: str
    children: list["Part"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 0
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    digests: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    def walk(self) -> list["Part"]:
        """Return this part and all its descendants in breadth-first order."""
        parts = [self]
        for part in parts:
            parts.extend(part.children)
        return parts

    @property
    def is_fixed(self) -> bool:
        """Whether this text node appeared on multiple pages, always with the same value."""
        return len(self.digests) == 1 < self.pages

    @property
    def variety(self) -> float:
        """The estimated number of distinct values per page containing this text node; near 0 for fixed text."""
        is_exact = len(self.digests) < _MAX_DIGESTS
        return min(
            1.0,
            (
                len(self.digests)
                if is_exact
                else (_MAX_DIGESTS - 1) * 2**32 / self.digests[-1]
            )
            / self.pages,
        )

    def shape(self) -> int:
        """Hash the distinct labels in this subtree, so that pages with the same structure get the same value."""
        return zlib.crc32(
            " ".join(sorted({part.label for part in self.walk()})).encode()
        )

    def pattern(self) -> str:
        """Render the expression as a readable string, with ``#text`` for a slot and ``#fixed`` for constant text."""
        tokens, stack = [], [self]
        while stack:
            part = stack.pop()
            if isinstance(part, str):
                tokens.append(part)
                continue
            inner = [token for child in part.children for token in (" ", child)][1:]
            if part.label[0] == TEXT_MARKER:
                inner = ["#fixed" if part.is_fixed else "#text"]
            elif part.label[0] != GROUP_MARKER:
                inner = [f"<{part.label}> ", *inner, " </>"]
            quantifier = ["", "?", "+", "*"][part.optional + 2 * part.repeated]
            stack += reversed(["(", *inner, f"){quantifier}"] if quantifier else inner)
        return "".join(tokens)

    def to_json(self) -> str:
        """Serialize the parts in ``walk`` order with their child counts, so that deep trees need no nested JSON."""
        rows = [
            (
                part.label,
                len(part.children),
                +part.optional,
                +part.repeated,
                *_GET_COUNTS(part),
            )
            for part in self.walk()
        ]
        return json.dumps(rows, separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> "Part":
        rows = json.loads(text)
        parts = [Part(label, [], *fields) for label, _, *fields in rows]
        descendants = islice(parts, 1, None)
        for part, fields in zip(parts, rows):
            part.children = list(islice(descendants, fields[1]))
        return parts[0]


def fingerprint(*labels: str) -> str:
    """Return a short hash of ``labels``, which keeps composite labels at a fixed length."""
    return xxhash.xxh3_64_hexdigest(" ".join(labels).encode())


def group_label(parts: list[Part]) -> str:
    return GROUP_MARKER + fingerprint(*_get_labels(parts))


def mark_single_page(root: Part) -> Part:
    """Initialize the page counts and digests of the folded tree ``root`` as a single page."""
    for part in root.walk():
        part.pages = 1
        if part.blocks:
            part.digests = [
                zlib.crc32("\n".join([text for _, text in part.blocks]).encode())
            ]
    return root


def fold_repeats(parts: list[Part]) -> list[Part]:
    """Collapse each tandem repeat in ``parts``, of any length, into one repeated part or group."""
    folder = _RepeatFolder()
    for part in parts:
        folder.add([part])
    return [_merged(run) for run in folder.runs]


class _RepeatFolder:
    """Maintains a sequence of runs (consecutive parts with the same label) that contains no tandem repeats.

    If the last n runs repeat the n before them, then the label suffix whose length is the largest power of two <= n
    last occurred exactly n runs earlier. Indexing the positions of these suffixes finds every repeat in O(log n) steps.
    """

    def __init__(self):
        self.runs: list[list[Part]] = []
        self._endings: list[list[int]] = []
        self._numbers: dict[str | tuple[int, int], int] = {}
        self._seen: dict[int, list[int]] = defaultdict(list)
        self._groups_due: dict[int, list[int]] = defaultdict(list)

    def add(self, run: list[Part]) -> None:
        if self.runs and self.runs[-1][0].label == run[0].label:
            self.runs[-1] += run
            return
        self._push(run)
        last = len(self.runs) - 1
        candidate_lengths = {last - index for index in self._groups_due.get(last, ())}
        for power, suffix_id in enumerate(self._endings[-1]):
            candidate_lengths.update(
                last - index
                for index in self._seen[suffix_id][-2:-1]
                if last - index < 2 << power
            )
        for length in sorted(candidate_lengths):
            if self._fold_last(length):
                break

    def _fold_last(self, length: int) -> bool:
        """Fold the last ``length`` runs into a group if they repeat the preceding runs or group; return True if so."""
        heads = [run[0] for run in self.runs[-2 * length :]]
        if _get_labels(heads[:-length]) == _get_labels(heads[-length:]):
            second = self._pop_group(length)
            first = self._pop_group(length)
            self.add([first, second])
        elif heads[-length - 1].label == group_label(heads[-length:]):
            occurrence = self._pop_group(length)
            self.runs[-1].append(occurrence)
        else:
            return False
        return True

    def _push(self, run: list[Part]) -> None:
        index = len(self.runs)
        suffix_ids = [self._numbers.setdefault(run[0].label, len(self._numbers))]
        for power in range((index + 1).bit_length() - 1):
            halves = self._endings[index - (1 << power)][power], suffix_ids[power]
            suffix_ids.append(self._numbers.setdefault(halves, len(self._numbers)))
        for suffix_id in suffix_ids:
            self._seen[suffix_id].append(index)
        if run[0].label[0] == GROUP_MARKER:
            self._groups_due[index + len(run[0].children)].append(index)
        self.runs.append(run)
        self._endings.append(suffix_ids)

    def _pop_group(self, length: int) -> Part:
        parts = []
        for _ in range(length):
            run = self.runs.pop()
            for suffix_id in self._endings.pop():
                self._seen[suffix_id].pop()
            if run[0].label[0] == GROUP_MARKER:
                self._groups_due[len(self.runs) + len(run[0].children)].pop()
            parts.append(_merged(run))
        return _make_group(parts[::-1])


def _merged(run: list[Part]) -> Part:
    """Merge a run into one part. Divide and conquer keeps this O(n log n) even if every part adds new children."""
    if len(run) == 1:
        return run[0]
    merged = generalise(_merged(run[: len(run) // 2]), _merged(run[len(run) // 2 :]))
    merged.repeated = True
    return merged


def generalise(wrapper: Part, sample: Part) -> Part:
    """Extend ``wrapper`` in place to also match ``sample``, and return it. ``sample`` must not be reused afterwards."""
    pairs = [(wrapper, sample)]
    for part, other in pairs:
        part.optional |= other.optional
        part.repeated |= other.repeated
        part.pages += other.pages
        part.uses += other.uses
        if part.label[0] == TEXT_MARKER:
            part.chars += other.chars
            part.link_chars += other.link_chars
            part.digests = sorted({*part.digests, *other.digests})[:_MAX_DIGESTS]
            part.blocks += other.blocks
            continue
        left = _group_matching_runs(part.children, other.children)
        right = _group_matching_runs(other.children, part.children)
        part.children = []
        for wrapper_child, sample_child in _align_parts(left, right):
            part.children.append(wrapper_child or sample_child)
            if wrapper_child and sample_child:
                pairs.append((wrapper_child, sample_child))
            else:
                part.children[-1].optional = True
    return wrapper


def match(wrapper: Part, page: Part) -> dict[Part, Part]:
    """Map each part of ``page`` to the matching part of ``wrapper``, omitting unmatched parts."""
    pairs = [(page, wrapper)]
    for page_part, wrapper_part in pairs:
        page_part.children = _group_matching_runs(
            page_part.children, wrapper_part.children
        )
        pairs += (
            (right, left)
            for left, right in _align_parts(wrapper_part.children, page_part.children)
            if left and right
        )
    return dict(pairs)


def prune_rare_parts(wrapper: Part, max_rarity: int) -> None:
    """Drop parts found on fewer than 1 in ``max_rarity`` of the wrapper's pages; those pages supply them themselves.

    This bounds the wrapper at ``max_rarity`` times the part count of an average page, for any number of pages.
    """
    for part in wrapper.walk():
        part.children = [
            child
            for child in part.children
            if child.pages * max_rarity >= wrapper.pages
        ]


def _get_labels(parts: list[Part]) -> list[str]:
    return [part.label for part in parts]


def _make_group(parts: list[Part]) -> Part:
    pages = max(part.pages for part in parts)
    uses = min(part.uses for part in parts)
    return Part(group_label(parts), parts, pages=pages, uses=uses)


def _group_matching_runs(parts: list[Part], others: list[Part]) -> list[Part]:
    """Group each contiguous slice of ``parts`` that matches one occurrence of a group in ``others``."""
    for group in {
        other.label: other
        for other in others
        if other.label[0] == GROUP_MARKER and other.children
    }.values():
        child_labels = _get_labels(group.children)
        regrouped = []
        for part in parts:
            regrouped.append(part)
            if (
                part.label == child_labels[-1]
                and _get_labels(regrouped[-len(child_labels) :]) == child_labels
            ):
                regrouped[-len(child_labels) :] = [
                    _make_group(regrouped[-len(child_labels) :])
                ]
        parts = regrouped
    return parts


def _align_parts(
    left: list[Part], right: list[Part]
) -> Iterator[tuple[Part | None, Part | None]]:
    """Greedily align two sequences by label. On a mismatch, advance the side that reaches the other's label sooner."""
    if _get_labels(left) == _get_labels(right):
        yield from zip(left, right)
        return
    positions_by_side = [defaultdict(list), defaultdict(list)]
    for label_positions, parts in zip(positions_by_side, (left, right)):
        for position, part in enumerate(parts):
            label_positions[part.label].append(position)

    def distance_to_label(side: int, start: int, label: str) -> float:
        positions = positions_by_side[side][label]
        return (
            positions[index] - start
            if (index := bisect_left(positions, start)) < len(positions)
            else float("inf")
        )

    i = j = 0
    while i < len(left) and j < len(right):
        if left[i].label == right[j].label:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif distance_to_label(0, i, right[j].label) <= distance_to_label(
            1, j, left[i].label
        ):
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
    yield from ((part, None) for part in left[i:])
    yield from ((None, part) for part in right[j:])
