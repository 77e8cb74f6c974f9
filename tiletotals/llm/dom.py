"""Parse HTML into a tree of block elements and text blocks, and extract per-node features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

ROOT, TEXT = "#page", "#text"

# The HTML elements that start a new block of text.
BLOCK_TAGS = (
    f"{TEXT} {ROOT} main article section div header footer nav aside form dialog menu h1 h2 h3"
    " h4 h5 h6 p pre blockquote ul ol li dl dt dd table thead tbody tfoot tr td th caption figure"
    " figcaption address details summary fieldset legend hgroup center"
).split()
TAG_NUMBERS = {tag: number for number, tag in enumerate(BLOCK_TAGS)}

# Elements whose content is not rendered as text, and semantic elements that mark boilerplate.
NON_TEXT_TAGS = set(
    "script style title template noscript svg iframe object canvas video audio select textarea"
    " button".split()
)
BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}

# The open elements that each start tag implicitly closes, in addition to <p>.
CELL_TAGS = {"td", "th"}
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", *CELL_TAGS},
}
IMPLIED_END_TAGS |= dict.fromkeys(CELL_TAGS, CELL_TAGS)

# Keywords in class names, ids and roles that usually indicate boilerplate or main content.
BOILERPLATE_NAME_PATTERN = re.compile(
    "comment|repl(?:y|ies)|discuss|disqus|sidebar|widget|menu|navi|navbar|breadcrumb|footer"
    "|masthead|cookie|consent|gdpr|notice|banner|popup|modal|alert|advert|sponsor|promo|share"
    "|social|related|recommend|newsletter|subscri|signup|login|pagination|complementary"
    "|contentinfo|hidden|(?<![a-z])(?:ads?|nav|side|aside|foot|tags|legal)(?![a-z])"
)
CONTENT_NAME_PATTERN = re.compile(
    "article|content|main|post|story|entry|body|text|prose"
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

IN_ARTICLE = 1
NAMED_CONTENT = 2
IN_HEADER = 4
IN_FURNITURE = 8
NAMED_FURNITURE = 16
IN_SERIES = 32

N_FEATURES = 17
# The first two features are the node's tag and its parent's tag.
N_TAG_FEATURES = 2
VALUES_PER_FEATURE = 64


@dataclass(slots=True)
class Node:
    """An element or a block of text. `parent` is an earlier node's index, or -1 for the root."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    n_chars: int = 0
    n_linked: int = 0
    n_children: int = 0


class _TreeBuilder(HTMLParser):
    """Lenient HTML parser that closes unclosed elements and ignores unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.nodes, self.title = [Node(-1, 0, ROOT)], ""
        self._open, self._n_open = [0], Counter()
        self._unshown: list[str] = []
        self._link_depth: int | None = None
        self._pieces: list[str] = []
        self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in NON_TEXT_TAGS:
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag == "a":
            self._link_depth = len(self._open)
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in TAG_NUMBERS:
            self.end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.nodes[self._open[-1]].tag
            ) == "p" or current_tag in tags_to_close:
                self._close()
            self.nodes.append(
                Node(
                    self._open[-1],
                    len(self._open),
                    tag,
                    _extract_attribute_names(dict(attrs)),
                )
            )
            self._open.append(len(self.nodes) - 1)
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("head", "body"):
            self._unshown.clear()
        if self._unshown:
            if tag in self._unshown:
                while self._unshown.pop() != tag:
                    pass
        elif tag == "a":
            self._link_depth = None
        elif tag in TAG_NUMBERS:
            self.end_block()
            while self._n_open[tag] and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pieces.append(data)
            self._n_linked += len(data) if self._link_depth else 0
        elif self._unshown == ["title"]:
            self.title += data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse '<![...' as a comment, as browsers do. The base implementation may raise."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            char_counts = len(text), min(self._n_linked, len(text))
            self.nodes.append(
                Node(self._open[-1], len(self._open), TEXT, "", text, *char_counts)
            )
        self._pieces, self._n_linked = [], 0

    def _close(self) -> str:
        if self._link_depth == len(self._open):
            self._link_depth = None
        tag = self.nodes[self._open.pop()].tag
        self._n_open[tag] -= 1
        return tag


def parse(html: str) -> tuple[list[Node], str]:
    """Parse a page and return its nodes, in document order with subtree sizes, and its title."""
    builder = _TreeBuilder()
    # Very long numeric references can exceed Python's int parsing limit and are invalid anyway.
    builder.feed(re.sub(r"&#\d{100,};?", "�", html))
    builder.close()
    builder.end_block()
    for node in builder.nodes[:0:-1]:
        parent = builder.nodes[node.parent]
        parent.n_chars += node.n_chars
        parent.n_linked += node.n_linked
        parent.n_children += 1
    return builder.nodes, " ".join(builder.title.split())


def extract_features(nodes: list[Node], title: str) -> list[tuple[int, ...]]:
    """Return `N_FEATURES` integer features per node, each less than `VALUES_PER_FEATURE`."""
    headline = _find_headline(nodes, title)
    headline_positions = _get_relative_positions(nodes, headline)
    contexts = _classify_contexts(nodes, _get_ancestors(nodes, headline))
    main_text_positions = _get_relative_positions(
        nodes, _find_main_text_element(nodes, contexts)
    )
    page_non_link_chars = nodes[0].n_chars - nodes[0].n_linked + 1
    features = []
    for node, context, headline_pos, main_text_pos in zip(
        nodes, contexts, headline_positions, main_text_positions
    ):
        parent = nodes[max(node.parent, 0)]
        is_text = node.tag == TEXT
        features.append(
            (
                TAG_NUMBERS[node.tag],
                TAG_NUMBERS[parent.tag],
                2 * min(node.n_chars.bit_length(), 9) + is_text,
                2 * (5 * node.n_linked // (node.n_chars + 1)) + is_text,
                5 * parent.n_linked // (parent.n_chars + 1),
                8 * (node.n_chars - node.n_linked) // page_non_link_chars,
                min(node.n_children, 4),
                headline_pos,
                main_text_pos,
                8 * headline_pos + main_text_pos,
                context,
                *(context >> bit & 1 for bit in range(6)),
            )
        )
    return features


def _classify_contexts(nodes: list[Node], headline_ancestors: set[int]) -> list[int]:
    """Return a bitmask of context flags per node, including those inherited from its ancestors.

    Elements that wrap the headline or the whole page are never flagged as boilerplate.
    """
    sibling_counts = Counter(
        (node.parent, node.tag, node.names) for node in nodes if node.n_children > 1
    )
    contexts = []
    for index, node in enumerate(nodes):
        context = contexts[node.parent] if index else 0
        if node.tag != TEXT:
            context |= IN_ARTICLE * (node.tag in ("article", "main"))
            context |= IN_HEADER * (node.tag == "header")
            context |= NAMED_CONTENT * bool(
                node.names and CONTENT_NAME_PATTERN.search(node.names)
            )
            if index not in headline_ancestors and node.n_chars < nodes[0].n_chars:
                context |= NAMED_FURNITURE * bool(
                    node.names and BOILERPLATE_NAME_PATTERN.search(node.names)
                )
                in_series = (
                    node.n_children > 1
                    and sibling_counts[node.parent, node.tag, node.names] > 1
                )
                context |= IN_SERIES * in_series
                context |= IN_FURNITURE * (node.tag in BOILERPLATE_TAGS)
        contexts.append(context)
    return contexts


def _extract_attribute_names(attributes: dict[str, str | None]) -> str:
    """Return an element's class, id and role, stripping digits and modifiers like 'has-sidebar'."""
    if not attributes:
        return ""
    names = [attributes.get(name) or "" for name in ("class", "id", "role")]
    if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        names.append("hidden")
    return re.sub(r"\d+|\b(?:has|with|no)[-_]\S+", "", " ".join(names).lower()).strip()


def _find_headline(nodes: list[Node], title: str) -> int | None:
    """Find the longest non-link block matching the title (headings first), else the longest h1."""

    def score_candidate(index: int) -> tuple:
        node = nodes[index]
        tag = nodes[nodes[index].parent].tag
        is_heading = tag in ("h1", "h2")
        matches_title = (is_heading or node.n_chars > 15) and node.text[:30] in title
        is_eligible = (matches_title or tag == "h1") and (
            is_heading or not node.n_linked
        )
        return is_eligible, matches_title, " " in node.text, is_heading, node.n_chars

    best = max(
        (index for index, node in enumerate(nodes) if node.text),
        key=score_candidate,
        default=None,
    )
    return best if best is not None and score_candidate(best)[0] else None


def _find_main_text_element(nodes: list[Node], contexts: list[int]) -> int | None:
    """Find the element with the most non-link text in its own paragraphs, excluding boilerplate."""
    non_link_chars = Counter()
    for node, context in zip(nodes, contexts):
        if node.text and not context & (IN_FURNITURE | NAMED_FURNITURE):
            parent = nodes[node.parent]
            is_paragraph = parent.tag == "p" or parent.n_children == 1
            container = max(parent.parent, 0) if is_paragraph else node.parent
            non_link_chars[container] += node.n_chars - node.n_linked
    return max(non_link_chars, key=non_link_chars.get, default=None)


def _get_ancestors(nodes: list[Node], index: int | None) -> set[int]:
    ancestors = set()
    while index is not None and index >= 0:
        ancestors.add(index)
        index = nodes[index].parent
    return ancestors


def _get_relative_positions(nodes: list[Node], target: int | None) -> list[int]:
    """Encode each node's position relative to the target node.

    The code is 0 if there is no target, and 1 for the target, its ancestors and its descendants.
    Other nodes get 2, 4 or 6 by the distance from the target to their lowest common ancestor,
    ignoring single-child wrappers, plus 1 if they follow the target in document order.
    """
    if target is None:
        return [0] * len(nodes)
    ancestor_distances, distance = {}, 0
    for index in sorted(_get_ancestors(nodes, target) - {target}, reverse=True):
        distance += nodes[index].n_children > 1
        ancestor_distances[index] = min(distance, 3)
    positions = []
    for index, node in enumerate(nodes):
        if index == target or index in ancestor_distances:
            positions.append(1)
        elif node.parent in ancestor_distances:
            positions.append(2 * ancestor_distances[node.parent] + (index > target))
        else:
            positions.append(positions[node.parent])
    return positions
