"""Lenient HTML parser that reduces a page to block elements and text, collapsing repeated structures."""

import html
import re
from collections import Counter
from collections.abc import Set

from cotaste.llm.wrappers import (
    GROUP_MARKER,
    TEXT_MARKER,
    Part,
    mark_single_page,
    fingerprint,
    fold_repeats,
    group_label,
)

# A label starts with BOILERPLATE_MARKER if the element is hidden or its tag or role identifies it as boilerplate.
# It starts with HINT_MARKER if only its id or a class suggests boilerplate.
BOILERPLATE_MARKER = "!"
HINT_MARKER = "?"
# Label prefixes for unnamed containers. A hash of the first child's label is appended to tell them apart.
ANONYMOUS_LABEL_PREFIXES = ("div:", "td:")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements: those that hold prose, followed by those that only contain other blocks.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address caption summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_CONTAINER_TAGS = frozenset(
    "div section article main center table thead tbody tfoot tr td th details fieldset hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_BREAK_TAGS = frozenset({"br", "hr", "body"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr html".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in roles, ids and classes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored
    subscribe widget""".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|svg|iframe|select|button)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAYBE_HIDDEN_RE = re.compile("hidden|none", re.IGNORECASE)
# Classes that describe an element's topic or state rather than its purpose.
_QUALIFIER_RE = re.compile(r"(?<!\S)(?:tag|category|has|with|no|is)[-_]\S*")
# Used to truncate numeric character references. Eight digits already exceed the Unicode range, and Python refuses to
# parse integers with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_TAG_RE = re.compile(r"[!?]?([#(]|\w*)")


def get_tag(part: Part) -> str:
    """Return the tag from a part's label, or the marker if the part is a text node or a group."""
    return _TAG_RE.match(part.label)[1]


def collect_names(root: Part) -> set[str]:
    """Return the labels under ``root`` that include an element name (from a class, id or role)."""
    return {part.label for part in root.walk() if "." in part.label}


def anonymize_elements(root: Part, names: Set[str]) -> None:
    """Replace ``names`` with a wildcard in place, so those elements match any anonymized element with the same tag."""
    for part in reversed(root.walk() if names else []):
        if part.label in names:
            part.label = f"{part.label.partition('.')[0]}.*"
        elif part.label[0] == GROUP_MARKER:
            part.label = group_label(part.children)
        elif part.label.startswith(ANONYMOUS_LABEL_PREFIXES):
            part.label = _anonymous_label(part)


def read_page(source: str) -> Part:
    """Parse HTML into a template that matches only this page, unwrapping inline tags and dropping empty elements."""
    parser = _PageParser()
    tokens = _TOKEN_RE.split(source)
    parser.text(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.finish()


class _PageParser:
    """Parser state: the stack of open elements and a buffer for the current text block."""

    def __init__(self):
        self._tags, self._open = [""], [Part("page")]
        self._pieces: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False
        self._open_tags = Counter()
        # Tag of the enclosing hidden inline element, that tag's nesting depth, and the stack depth where it opened.
        self._hidden_by = ""
        self._hidden_depth = 0
        self._hidden_in = 0

    def text(self, text: str) -> None:
        if not self._hidden_depth:
            self._pieces.append(
                html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._link_chars += len(text) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._tags[-1] == "p"
                or self._tags[-1] in HEADING_TAGS
                or self._tags[-1] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._tags.append(tag)
            self._open_tags[tag] += 1
            self._open.append(Part(_build_label(tag, attributes)))
        elif self._hidden_depth:
            self._hidden_depth += tag == self._hidden_by
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif (
            attributes
            and tag not in _VOID_TAGS
            and _MAYBE_HIDDEN_RE.search(attributes)
            and _is_hidden(_parse_attributes(attributes))
        ):
            self._hidden_by, self._hidden_depth, self._hidden_in = (
                tag,
                1,
                len(self._tags),
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._in_link = False
            if self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif self._hidden_depth:
            self._hidden_depth -= tag == self._hidden_by
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Part:
        self._end_block()
        while len(self._open) > 1:
            self._close()
        self._open[0].children = fold_repeats(self._open[0].children)
        return mark_single_page(self._open[0])

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                # Link-only text gets its own label, so that a menu and a content list never share a template slot.
                label = TEXT_MARKER + "link" * (link_chars == len(text))
                block = Part(
                    label,
                    chars=len(text),
                    link_chars=link_chars,
                    blocks=[(self._blocks, text)],
                )
                self._open[-1].children.append(block)
                self._blocks += 1
            self._pieces, self._link_chars = [], 0

    def _close(self) -> str:
        element, tag = self._open.pop(), self._tags.pop()
        self._open_tags[tag] -= 1
        if len(self._tags) < self._hidden_in:
            self._hidden_depth = 0
        if element.children:
            if f"{element.label}:" in ANONYMOUS_LABEL_PREFIXES:
                element.label = _anonymous_label(element)
            if len(element.children) > 1:
                element.children = fold_repeats(element.children)
            self._open[-1].children.append(element)
        return tag


def _anonymous_label(container: Part) -> str:
    first_child = container.children[0]
    while first_child.label[0] == GROUP_MARKER:
        first_child = first_child.children[0]
    return f"{get_tag(container)}:{fingerprint(first_child.label)}"


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and its first class, id or role. Digits are stripped, as they usually vary by page."""
    if not attributes:
        return BOILERPLATE_MARKER * (tag in _BOILERPLATE_TAGS) + tag
    attrs = _parse_attributes(attributes)
    names = _QUALIFIER_RE.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    words = [word.lower() for word in _NAME_WORD_RE.findall(names)]
    name_suffix = (
        "." + "-".join(_NAME_WORD_RE.findall(names.split()[0])) if words else ""
    )
    if (
        tag in _BOILERPLATE_TAGS
        or _is_hidden(attrs)
        or attrs.get("role", "").lower() in _BOILERPLATE_KEYWORDS
    ):
        return BOILERPLATE_MARKER + tag + name_suffix
    return (
        HINT_MARKER
        * (tag not in HEADING_TAGS and not _BOILERPLATE_KEYWORDS.isdisjoint(words))
        + tag
        + name_suffix
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))
    )
