"""Parse HTML pages into flat arrays of DOM nodes and extract per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

from thawline.llm import arrays

# Keywords that identify an element's semantic role when found in its tag name or its class, id or role attribute.
ROLE_WORDS = {
    "article": "article main post entry story",
    "content": "content text body prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs",
    "header": "header masthead topbar logo branding",
    "footer": "footer foot copyright colophon legal contentinfo",
    "sidebar": "aside sidebar side widget widgets rail complementary",
    "notice": "dialog cookie cookies consent notice alert popup modal gdpr disclaimer paywall",
    "advert": "ad ads advert advertisement advertising banner sponsor sponsored promo",
    "form": "form button select label fieldset search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion responses",
    "links": "related share sharing social tags recommended popular trending",
    "hidden": "hidden",
}
_ROLE_BITS = {
    word: 1 << bit
    for bit, words in enumerate(ROLE_WORDS.values())
    for word in words.split()
}
ARTICLE = _ROLE_BITS["article"]
CONTENT = _ROLE_BITS["content"]
BOILERPLATE = (1 << len(ROLE_WORDS)) - 1 - ARTICLE - CONTENT

# Block-level elements, grouped by node kind. All other tags are treated as inline.
TEXT, TITLE, HEADING, PARAGRAPH, ITEM, LIST, BOX = range(7)
_BLOCKS = {
    TITLE: "h1",
    HEADING: "h2 h3 h4 h5 h6",
    PARAGRAPH: "p pre",
    ITEM: "li dt dd td th figcaption caption",
    LIST: "ul ol dl table tr blockquote figure",
    BOX: "div section article main nav aside header footer form fieldset dialog menu address details center button",
}
_KINDS = {tag: kind for kind, tags in _BLOCKS.items() for tag in tags.split()}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|select|noscript|iframe|svg|template)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?][^>]*+>?)""",
    re.I | re.S | re.X,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_WORD_PATTERN = re.compile(r"\b(?:has|with|no)[-_]\w+|[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:[\s=/]|$)|aria-hidden=["']?true|display:\s*none""", re.I
)


class Nodes(NamedTuple):
    """Block elements and their text nodes, in document order. ``end`` is the exclusive end index of a node's subtree.

    A page's root is its own ``parent``. ``above`` is the combined role bitmask of all ancestors. ``nearest`` is the role
    bitmask of the closest node (self or ancestor) that is marked as article or boilerplate.
    """

    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    roles: np.ndarray
    above: np.ndarray
    nearest: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    tags: np.ndarray
    texts: list[str]

    def join_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return one string per page, joining the text nodes selected by ``keep_mask`` with newlines."""
        selected_texts = np.array(self.texts, object)[keep_mask[self.kind == TEXT]]
        page_starts = arrays.lengths_to_offsets(keep_mask & (self.kind == TEXT))[
            np.flatnonzero(self.depth == 0)
        ]
        return [
            "\n".join(blocks) for blocks in np.split(selected_texts, page_starts[1:])
        ]


def _role_bitmask(tag: str, attributes: str) -> int:
    words = [tag]
    if attributes:
        words += _NAME_WORD_PATTERN.findall(
            " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        words += ["hidden"] * bool(_HIDDEN_PATTERN.search(attributes))
    return sum({_ROLE_BITS.get(word.lower(), 0) for word in words})


class _TreeBuilder:
    """Lenient DOM builder that, like a browser, tolerates unclosed paragraphs and items, and unmatched end tags."""

    def __init__(self):
        self.rows = []
        self.texts = []
        self._stack = []
        self._n_open = Counter()

    def _add(
        self, kind: int, roles: int = 0, sizes: tuple[int, int, int] = (0, 0, 1)
    ) -> None:
        _, _, depth, _, parent_roles, ancestor_roles, nearest_roles, *_ = self.rows[
            parent := self._stack[-1][1]
        ]
        nearest_roles = roles if roles & (ARTICLE | BOILERPLATE) else nearest_roles
        self.rows.append(
            [
                parent,
                len(self.rows) + 1,
                depth + 1,
                kind,
                roles,
                parent_roles | ancestor_roles,
                nearest_roles,
                *sizes,
            ]
        )

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node_idx = self._stack.pop()
            self._n_open[closed_tag] -= 1
            self.rows[node_idx][1] = len(self.rows)

    def _open(self, tag: str, roles: int) -> None:
        current_kind = _KINDS.get(self._stack[-1][0])
        kind = _KINDS[tag]
        if (
            current_kind in (TITLE, HEADING, PARAGRAPH)
            and tag != "button"
            or current_kind == kind == ITEM
        ):
            self._close(self._stack[-1][0])
        self._add(kind, roles)
        self._stack.append((tag, len(self.rows) - 1))
        self._n_open[tag] += 1

    def add_page(self, html: str) -> None:
        self._stack.append(("", len(self.rows)))
        self.rows.append([len(self.rows), 0, 0, BOX, 0, 0, 0, 0, 0, 1])
        parts, link_chars, in_link = [], 0, False
        tokens = iter(
            [*_MARKUP_PATTERN.split(html.removeprefix("\ufeff")), None, "", "hr", ""]
        )
        for text, _, closing_slash, tag, attributes in zip(*[tokens] * 5):
            parts.append(unescape(text))
            link_chars += len(text) * in_link
            if (tag := (tag or "").lower()) == "a":
                in_link = not closing_slash
            elif tag in _KINDS or tag in ("br", "hr"):
                if block_text := " ".join("".join(parts).split()):
                    self._add(
                        TEXT,
                        sizes=(
                            len(block_text),
                            min(link_chars, len(block_text)),
                            len(parts) - 1,
                        ),
                    )
                    self.texts.append(block_text)
                parts, link_chars = [], 0
                if closing_slash and self._n_open[tag]:
                    self._close(tag)
                elif not closing_slash and tag in _KINDS:
                    self._open(tag, _role_bitmask(tag, attributes))
        self._close("")


def parse(pages: Iterable[str | None]) -> Nodes:
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html or "")
    return Nodes(*np.array(builder.rows).T.copy(), builder.texts)


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    prefix_sums = arrays.lengths_to_offsets(values)
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def extract_features(nodes: Nodes) -> np.ndarray:
    """Return an ``(n_features, n_nodes)`` matrix. No feature uses the words of the text, so all are language-independent."""
    parent = nodes.parent
    kind = nodes.kind
    is_root = nodes.depth == 0
    root = np.flatnonzero(is_root)[np.cumsum(is_root) - 1]

    def sum_over_children(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * ~is_root, len(parent))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    chars, blocks, titles = (
        subtree_sums(nodes, values)
        for values in (nodes.chars, kind == TEXT, kind == TITLE)
    )
    chars_before = arrays.lengths_to_offsets(nodes.chars)[:-1]
    titles_before = arrays.lengths_to_offsets(kind == TITLE)[:-1]
    subtree_features = [
        kind,
        chars,
        blocks,
        titles,
        safe_divide(chars, chars[root]),
        safe_divide(chars, subtree_sums(nodes, nodes.tags)),
        safe_divide(subtree_sums(nodes, nodes.link_chars), chars),
        subtree_sums(nodes, nodes.roles & (ARTICLE | BOILERPLATE) == ARTICLE),
        sum_over_children(kind == PARAGRAPH),
        sum_over_children(kind == TITLE),
    ]
    element_idx = np.where(kind == TEXT, parent, np.arange(len(kind)))
    sibling_features = [
        sum_over_children(np.ones(len(kind)))[parent],
        safe_divide(chars, chars[parent]),
        safe_divide(chars_before - chars_before[parent], chars[parent]),
        *(values[parent] for values in subtree_features),
    ]
    position_features = [
        kind == TEXT,
        nodes.depth,
        safe_divide(chars_before - chars_before[root], chars[root]),
        titles_before - titles_before[root],
    ]
    role_masks = [
        BOILERPLATE,
        BOILERPLATE - _ROLE_BITS["header"],
        *(1 << bit for bit in range(len(ROLE_WORDS))),
    ]
    role_flags = [
        roles & mask > 0
        for roles in (nodes.roles | nodes.above, nodes.nearest)
        for mask in role_masks
    ]
    own_role_flags = [nodes.roles & mask > 0 for mask in (ARTICLE, BOILERPLATE)]
    return np.array(
        [
            *(
                values[element_idx]
                for values in subtree_features + sibling_features + own_role_flags
            ),
            *position_features,
            *role_flags,
        ],
        np.float32,
    )
