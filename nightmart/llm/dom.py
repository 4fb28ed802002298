"""Fault-tolerant HTML parsing into trees of block elements and text blocks.

A batch of pages is stored as one array-backed forest with nodes in document order. Each subtree is
a contiguous range of nodes, so subtree and path sums reduce to prefix sums. Runs on the executors.
"""

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from nightmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tags for each node kind. Any other non-inline tag maps to the generic "box" kind.
TAGS_BY_KIND = {
    "box": "",
    "text": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "inset": "blockquote pre figure figcaption details summary",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset",
    "furniture": "nav menu aside footer dialog",
}
# Keywords in class, id and role attributes, grouped by the page region they usually indicate.
WORDS_BY_HINT = {
    "content": "article body content entry main post prose story text",
    "header": "brand head header logo masthead top topbar",
    "side": "aside rail secondary side sidebar widget widgets",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "advert": "ad ads adsbygoogle adsense adslot advert advertisement advertising adverts banner "
    "promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "comment": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses thread",
    "extra": "complementary more newsletter popular recommended related search share sharing "
    "signup social subscribe tags teaser trending",
    "copyright": "",
}
KIND_IDS = {name: i for i, name in enumerate(TAGS_BY_KIND)}
HINT_FLAGS = {name: 1 << i for i, name in enumerate(WORDS_BY_HINT)}

_KIND_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: HINT_FLAGS[name]
    for name, words in WORDS_BY_HINT.items()
    for word in words.split()
}

# HTML tag categories: inline elements, void elements, raw text elements, form controls, and
# elements with no readable content.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_CONTROLS = frozenset("button input select textarea".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
# Start tag -> (open tags that it implicitly closes, container tags that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HASH_LIKE_PATTERN = re.compile(r"\b[A-Za-z]*+\d++[A-Za-z]\w*+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_PUNCTUATION = ".,;!?。，"


class DomForest(NamedTuple):
    """Parallel arrays with one entry per node. Counts exclude the node's descendants."""

    page: np.ndarray
    parent: np.ndarray
    """Parent node index. A page's root is its own parent."""
    end: np.ndarray
    """Exclusive end index of the node's subtree."""
    kind: np.ndarray
    hints: np.ndarray
    look: np.ndarray
    """Hash of the element's tag and class attribute."""
    chars: np.ndarray
    link_chars: np.ndarray
    marks: np.ndarray
    controls: np.ndarray
    texts: list[str]
    """Content of the text nodes only, in document order."""

    @property
    def is_root(self) -> np.ndarray:
        return self.parent == np.arange(len(self.parent))

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def along_path(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` over each node and its ancestors."""
        deltas = np.append(values, 0).astype(np.int64)
        np.subtract.at(deltas, self.end, deltas[:-1].copy())
        return np.cumsum(deltas[:-1])


def parse_pages(pages: Iterable[str | None]) -> DomForest:
    """Parse one or more HTML pages into a forest. Every page gets a root node, even if empty."""
    builder = _DomBuilder()
    for page_idx, page in enumerate(pages):
        builder.read(page_idx, page or "")
    return DomForest(*np.array(builder.nodes, np.int64).T.copy(), builder.texts)


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements."""

    tag: str
    node: int
    """Node that receives this element's text: its own, or the enclosing block's if inline."""
    block_level: int
    in_link: bool = False
    unread: bool = False
    hints: int = 0


class _DomBuilder:
    """Linear-time HTML tree builder that follows browser rules for closing elements."""

    _END, _CONTROLS = DomForest._fields.index("end"), DomForest._fields.index(
        "controls"
    )

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.page = 0
        self.stack: list[_OpenElement] = []
        self.levels: dict[str, list[int]] = defaultdict(lambda: [-1])
        self.pending: list[tuple[str, _OpenElement]] = []
        self.after_break = False

    def read(self, page_idx: int, page: str) -> None:
        self.page = page_idx
        self._push(
            _OpenElement("", self._add_node(len(self.nodes), KIND_IDS["box"]), 0)
        )
        pos = 0
        while markup := _MARKUP_PATTERN.search(page, pos):
            self._text(page[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if closing:
                self._end_tag(tag)
                continue
            self.nodes[self.stack[-1].node][self._CONTROLS] += tag in _CONTROLS
            if tag in _RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE).search(
                    page, pos
                )
                pos = end_tag.end() if end_tag else len(page)
            else:
                self._start_tag(tag, attributes)
        self._text(page[pos:])
        self._close_from(0)

    def _text(self, text: str) -> None:
        if text and not self.stack[-1].unread:
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
            self.pending.append((text, self.stack[-1]))
            self.after_break = self.after_break and text.isspace()

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and attributes.endswith("/")):
            # A single <br> is whitespace. Two in a row separate paragraphs, as <hr> does.
            if tag == "hr":
                self._end_paragraph()
            elif tag == "br" and self.after_break:
                self._end_block()
            elif tag == "br":
                self._text(" ")
                self.after_break = True
            return
        hints, classes, is_link, hidden = _parse_attributes(attributes)
        _, node, level, in_link, skip_text, parent_hints = self.stack[-1]
        if (
            tag in _INLINE_TAGS
            or tag in _SKIPPED_TAGS
            or (skip_text and level < len(self.stack) - 1)
        ):
            skip_text = skip_text or hidden or tag in _SKIPPED_TAGS
            self._push(
                _OpenElement(
                    tag,
                    node,
                    level,
                    in_link or is_link,
                    skip_text,
                    parent_hints | hints,
                )
            )
            return
        self._end_paragraph()
        if tag in _IMPLICIT_CLOSE_RULES:
            close_level, scope_level = (
                max(self.levels[name][-1] for name in names)
                for names in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_level > scope_level:
                self._close_from(close_level)
        parent = self.stack[-1]
        tag_class_hash = zlib.crc32(f"{tag} {classes}".encode())
        node = self._add_node(
            parent.node, _KIND_BY_TAG.get(tag, KIND_IDS["box"]), hints, tag_class_hash
        )
        self._push(
            _OpenElement(
                tag, node, len(self.stack), parent.in_link, parent.unread or hidden
            )
        )

    def _end_tag(self, tag: str) -> None:
        level = self.levels[tag][-1]
        if level > (self.stack[-1].block_level if tag in _INLINE_TAGS else 0):
            self._close_from(level)
        elif tag == "p":
            self._end_block()

    def _end_paragraph(self) -> None:
        self._end_block()
        if self.stack[self.stack[-1].block_level].tag == "p":
            self._close_from(self.stack[-1].block_level)

    def _push(self, element: _OpenElement) -> None:
        self.levels[element.tag].append(len(self.stack))
        self.stack.append(element)

    def _close_from(self, level: int) -> None:
        while len(self.stack) > level:
            if self.stack[-1].block_level == len(self.stack) - 1:
                self._end_block()
                self.nodes[self.stack[-1].node][self._END] = len(self.nodes)
            self.levels[self.stack.pop().tag].pop()

    def _end_block(self) -> None:
        """Flush any text buffered since the last block boundary into a text node."""
        if not self.pending:
            return
        runs, self.pending, self.after_break = self.pending, [], False
        if text := " ".join("".join(run for run, _ in runs).split()):
            hints, link_chars = -1, 0
            for run, element in runs:
                hints &= -1 if run.isspace() else element.hints
                link_chars += len(run.strip()) * element.in_link
            hints |= HINT_FLAGS["copyright"] * ("©" in text)
            counts = (
                len(text),
                min(link_chars, len(text)),
                sum(map(text.count, _PUNCTUATION)),
            )
            self._add_node(self.stack[-1].node, KIND_IDS["text"], hints, 0, counts)
            self.texts.append(text)

    def _add_node(
        self,
        parent: int,
        kind: int,
        hints: int = 0,
        tag_class_hash: int = 0,
        counts: tuple = (0, 0, 0),
    ) -> int:
        self.nodes.append(
            [
                self.page,
                parent,
                len(self.nodes) + 1,
                kind,
                hints,
                tag_class_hash,
                *counts,
                0,
            ]
        )
        return len(self.nodes) - 1


def _parse_attributes(attributes: str) -> tuple[int, str, bool, bool]:
    """Parse an element's attributes into (hint flags, class, is_link, is_hidden)."""
    if not attributes:
        return 0, "", False, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _HASH_LIKE_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hints = sum(
        {
            _HINT_BY_WORD.get(word.lower(), 0)
            for word in _NAME_WORD_PATTERN.findall(names)
        }
    )
    hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return hints, values.get("class", ""), "href" in values, hidden
