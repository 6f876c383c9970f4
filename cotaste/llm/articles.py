"""Article extraction: select a page's main-content text nodes using the statistics in its site's wrapper."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

from cotaste.llm.markup import (
    BOILERPLATE_MARKER,
    HEADING_TAGS,
    HINT_MARKER,
    ANONYMOUS_LABEL_PREFIXES,
    PROSE_TAGS,
    anonymize_elements,
    collect_names,
    get_tag,
)
from cotaste.llm.wrappers import GROUP_MARKER, TEXT_MARKER, Part, match

# Score multiplier for a container that is marked up as an article or starts at a headline.
_DECLARED_WEIGHT = 4
# Score divisor for each enclosing boilerplate hint, and the minimum text length that overrides such a hint.
_HINT_WEIGHT = 4
_MIN_CONTENT_CHARS = 100
# A text node is template text if its diversity is at most this fraction of the article's,
# and a menu if its link density exceeds the second threshold.
_TEMPLATE_DIVERSITY_THRESHOLD = 0.25
_MENU_LINK_DENSITY = 0.7
# Bare text in its own container among paragraphs is an insert if it is shorter than this fraction of their length.
_INSERT_RATIO_THRESHOLD = 0.25


def article_text(page: Part, wrapper: Part) -> str:
    """Extract the article in ``page``, one text block per line. ``page`` may be mutated and must not be reused.

    The article is the container whose paragraphs have the most non-link text that varies across pages, plus its
    continuation containers, or else the enclosing ``article`` element. Boilerplate, template text, menus and inserts
    are removed, and a headline just outside the article is included. An id or class that suggests boilerplate is
    only a hint: it is overridden if the element contains the site's highest-scoring text.
    """
    return SiteExtractor(wrapper).article_text(page)


@dataclass(slots=True)
class _NodeContext:
    """A node's position in the tree.

    ``element`` is the nearest ancestor element. ``box`` and ``article`` are the nearest container and ``article``
    element, including the node itself. ``path`` is a hash of the labels from the root to the node, and ``hints``
    counts the boilerplate hints among them. ``vouched`` is true if the path has an ``article`` or ``main`` element
    at or below the innermost hint.
    """

    tag: str
    parent: Part | None
    element: Part
    box: Part
    article: Part | None = None
    path: int = 0
    in_furniture: bool = False
    hints: int = 0
    vouched: bool = False


class _Outline:
    """The context and matching wrapper node of each node under ``root``. Unmatched nodes use their own statistics."""

    def __init__(
        self, root: Part, matches: dict[Part, Part], original_labels: dict[Part, str]
    ):
        self.root = root
        self.parts = root.walk()
        self.known = {node: matches.get(node, node) for node in self.parts}
        self.places = {root: _NodeContext(get_tag(root), None, root, root)}
        for parent in self.parts:
            for node in parent.children:
                self.places[node] = self._place(
                    node, parent, original_labels.get(node, node.label)
                )

    def _place(self, node: Part, parent: Part, label: str) -> _NodeContext:
        parent_ctx = self.places[parent]
        tag = get_tag(node)
        has_hint = label[0] == HINT_MARKER
        is_paragraph = tag in PROSE_TAGS or tag in (TEXT_MARKER, GROUP_MARKER)
        is_paragraph |= self.known[node].repeated and all(
            child.label[0] == TEXT_MARKER for child in node.children
        )
        return _NodeContext(
            tag,
            parent,
            element=parent_ctx.element if parent_ctx.tag == GROUP_MARKER else parent,
            box=parent_ctx.box if is_paragraph else node,
            article=node if tag == "article" else parent_ctx.article,
            path=(
                parent_ctx.path
                if tag == GROUP_MARKER
                else hash((parent_ctx.path, label))
            ),
            in_furniture=parent_ctx.in_furniture or label[0] == BOILERPLATE_MARKER,
            hints=parent_ctx.hints + has_hint,
            vouched=tag in ("article", "main") or (parent_ctx.vouched and not has_hint),
        )

    def holder(self, node: Part) -> str:
        """Return the tag of the element that encloses a text node."""
        return self.places[self.places[node].element].tag

    @cached_property
    def worths(self) -> dict[Part, float]:
        """Each container's score as an article candidate, based on its varying non-link text per occurrence.

        A container under a boilerplate hint is included only if its markup indicates an article or its text is long.
        If it occurs on only one page, where variation cannot be measured, long text also requires a heading.
        """
        content_chars = Counter()
        headings = defaultdict(set)
        for node in self.parts:
            ctx, stats = self.places[node], self.known[node]
            if ctx.tag == TEXT_MARKER and not ctx.in_furniture and not stats.is_fixed:
                content_chars[ctx.box] += (
                    stats.variety
                    * (stats.chars - stats.link_chars)
                    / self.known[ctx.box].uses
                )
                headings[ctx.box] |= HEADING_TAGS & {self.holder(node)}
        scores = {}
        for container, chars in content_chars.items():
            ctx = self.places[container]
            markup_signals = ctx.vouched + ("h1" in headings[container])
            has_content = chars >= _MIN_CONTENT_CHARS and (
                self.known[container].pages > 1 or headings[container]
            )
            if markup_signals or has_content or not ctx.hints:
                scores[container] = (
                    chars * _DECLARED_WEIGHT**markup_signals * _HINT_WEIGHT**-ctx.hints
                )
        return scores


class SiteExtractor(_Outline):
    """Article extractor that indexes a site's ``wrapper`` once for reuse across its pages."""

    def __init__(self, wrapper: Part):
        super().__init__(wrapper, {}, {})
        self._names = collect_names(wrapper)

    def article_text(self, page: Part) -> str:
        original_labels = {}
        if unknown_names := collect_names(page) - self._names:
            original_labels = {node: node.label for node in page.walk()}
            anonymize_elements(page, unknown_names)
        return _PageExtractor(
            page, match(self.root, page), original_labels, self
        ).article()


class _PageExtractor(_Outline):
    """Article extractor for a single page that has been matched against the wrapper of its ``site``."""

    def __init__(
        self,
        root: Part,
        matches: dict[Part, Part],
        original_labels: dict[Part, str],
        site: SiteExtractor,
    ):
        super().__init__(root, matches, original_labels)
        self._titles = [
            node for node in self.parts if node.blocks and self.holder(node) == "h1"
        ]
        self._title_places = sorted(
            position for title in self._titles for position, _ in title.blocks
        )
        self._overruled = self._around_the_page() | self._around_the_best_box(site)

    def article(self) -> str:
        weights = {node: self._weight(node) for node in self._slots(self.root)}
        if not any(weights.values()):
            return ""
        contents = defaultdict(list)
        for node in weights:
            contents[self.places[node].box].append(node)
        body = max(
            contents,
            key=lambda container: sum(map(weights.get, contents[container]))
            * self._standing(container, contents[container]),
        )
        main_node = max(contents[body], key=weights.get)
        body_ctx = self.places[body]
        sections = {
            container
            for container in contents
            if container is body or self._continues(container, body)
        }

        candidates = [
            node
            for region in ([body_ctx.article] if body_ctx.article else sections)
            for node in self._slots(region)
        ]
        if not body_ctx.article and (
            len(sections) > 1 or self.known[body].uses > self.known[body].pages
        ):
            candidates += [
                node
                for node in contents[self.places[body_ctx.parent].box]
                if self.holder(node) in PROSE_TAGS
            ]
        selected = [
            node
            for node in candidates
            if node is main_node or not self._is_template(node, main_node)
            if self.places[node].box in sections or not self._is_insert(node, main_node)
        ]
        blocks = [block for node in selected for block in node.blocks]
        if set(self._titles).isdisjoint(selected):
            blocks += self._headline(
                body_ctx.article or body, main_node.blocks[0], set(weights)
            )
        return "\n".join([text for _, text in sorted(blocks)])

    def _slots(self, subtree: Part) -> list[Part]:
        """Return the text nodes in ``subtree``, skipping boilerplate."""
        nodes = [subtree]
        for node in nodes:
            nodes += (
                child
                for child in node.children
                if child.label[0] not in (BOILERPLATE_MARKER, HINT_MARKER)
                or child in self._overruled
            )
        return [node for node in nodes if node.blocks]

    def _around_the_page(self) -> set[Part]:
        """Return the elements that wrap the main content regardless of their label, e.g. a form around the body."""
        subtree_chars = Counter()
        subtree_tags = defaultdict(set)
        for node in reversed(self.parts):
            ctx = self.places[node]
            subtree_chars[node] += node.chars
            subtree_chars[ctx.parent] += subtree_chars[node]
            if ctx.tag in ("main", "h1", "p"):
                subtree_tags[node].add(ctx.tag)
            if node in subtree_tags:
                subtree_tags[ctx.parent] |= subtree_tags[node]
        candidates = (
            node
            for node, tags in subtree_tags.items()
            if "main" in tags or {"h1", "p"} <= tags
        )
        return {
            node
            for node in candidates
            if 2 * subtree_chars[node] > subtree_chars[self.root]
        }

    def _around_the_best_box(self, site: SiteExtractor) -> set[Part]:
        """Return the page's top-scoring container and its ancestors.

        The result is empty if the site usually has a higher-scoring container on the same pages.
        """
        if not any(ctx.hints for ctx in self.places.values()) or not self.worths:
            return set()
        best = max(self.worths, key=self.worths.get)
        pages_without_best = site.root.pages - self.known[best].pages
        competing_scores = (
            score
            for container, score in site.worths.items()
            if container is not self.known[best]
            and container.pages > pages_without_best
        )
        if max(competing_scores, default=0) > site.worths.get(
            self.known[best], self.worths[best]
        ):
            return set()
        ancestors = [best]
        while parent := self.places[ancestors[-1]].parent:
            ancestors.append(parent)
        return set(ancestors)

    def _weight(self, node: Part) -> float:
        """Return the geometric mean of a node's non-link length on this page and site-wide, scaled by diversity."""
        stats = self.known[node]
        return stats.variety * math.sqrt(
            (node.chars - node.link_chars)
            * (stats.chars - stats.link_chars)
            / stats.pages
        )

    def _continues(self, container: Part, body: Part) -> bool:
        """Return whether ``container`` is named and has the same path as ``body``, e.g. text resuming after an ad."""
        return self.places[container].path == self.places[
            body
        ].path and not container.label.startswith(ANONYMOUS_LABEL_PREFIXES)

    def _standing(self, container: Part, text_nodes: list[Part]) -> float:
        """Return a container's score multiplier.

        Repeated records, such as reader comments, are divided by their mean number of occurrences per page.
        """
        in_article = self.places[container].article is not None
        start = min(min(node.blocks)[0] for node in text_nodes)
        titles_before = bisect_right(self._title_places, start)
        title_proximity = (
            1 / max(1, start - self._title_places[titles_before - 1])
            if titles_before
            else 0
        )
        return (
            _DECLARED_WEIGHT ** (in_article + title_proximity)
            * self.known[container].pages
            / self.known[container].uses
        )

    def _is_template(self, node: Part, main_node: Part) -> bool:
        stats = self.known[node]
        main_stats = self.known[main_node]
        tag = self.holder(node)
        if tag in HEADING_TAGS:
            return False
        is_frequent = 5 * stats.pages >= main_stats.pages
        is_static = (
            stats.is_fixed
            and len(main_stats.digests) > 1
            and stats.pages >= main_stats.pages
        )
        if is_static or (
            is_frequent
            and stats.variety <= _TEMPLATE_DIVERSITY_THRESHOLD * main_stats.variety
        ):
            return True
        return stats.link_chars > _MENU_LINK_DENSITY * stats.chars and (
            tag != "p" or (is_frequent and stats.pages > 2)
        )

    def _is_insert(self, node: Part, main_node: Part) -> bool:
        stats = self.known[node]
        main_stats = self.known[main_node]
        is_short = (
            stats.chars / stats.uses
            < _INSERT_RATIO_THRESHOLD * main_stats.chars / main_stats.pages
        )
        return is_short and self.holder(node) == "div" and self.holder(main_node) == "p"

    def _headline(
        self, region: Part, first_block: tuple[int, str], content_nodes: set[Part]
    ) -> list[tuple[int, str]]:
        """Return the last ``h1`` block before the article text, if any, excluding the site name.

        The heading must vary across pages, be inside ``region``, or occur on only one page and outside boilerplate.
        """
        local_nodes = {
            *region.walk(),
            *(node for node in content_nodes if self.known[node].pages == 1),
        }
        titles = (
            node
            for node in self._titles
            if len(self.known[node].digests) > 1 or node in local_nodes
        )
        return sorted(
            block for node in titles for block in node.blocks if block < first_block
        )[-1:]
