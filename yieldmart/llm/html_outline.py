"""Lenient single-pass HTML parser that builds a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML elements, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rt "
    "ruby s samp small span strike strong sub sup svg time tt u var".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param picture source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
PARAGRAPH_TAGS = frozenset("blockquote dd dl dt figcaption figure hgroup p pre".split())
HEADING_TAGS = frozenset("caption h1 h2 h3 h4 h5 h6 summary th thead".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class name keywords that suggest boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe widget".split()
)

# Log-odds penalties for boilerplate hints. A keyword within a longer name is ambiguous, as in
# "market-share", and even more so in an id, which is often generated from a heading.
OUTRIGHT, IN_CLASS, IN_ID = -4.0, -2.0, -0.75
# Markup can declare an element as the page's main content or, more specifically, its article.
UNDECLARED, MAIN, ARTICLE = range(3)


@dataclass(slots=True)
class Container:
    """A structural element. ``names`` holds the words in its class and id, excluding digits.

    ``hint`` is the boilerplate penalty derived from its markup. Its text blocks span the indices
    from ``first`` up to ``end``.
    """

    parent: int
    tag: str
    names: str = ""
    hint: float = 0.0
    declared: int = UNDECLARED
    in_article: bool = False
    is_hidden: bool = False
    first: int = 0
    end: int = 0


class Block(NamedTuple):
    """Text between two block boundaries, with entities decoded and whitespace collapsed."""

    container: int
    text: str
    link_chars: int
    is_paragraph: bool


class Outline:
    """A parsed page: ``containers`` in preorder (root at 0) and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        self.containers = [Container(-1, "")]
        self.blocks: list[Block] = []
        # Stack of open elements: (tag, container index, stack index of the innermost open block).
        self._open = [("", 0, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._link_chars = 0

        tokens = iter(_MARKUP_PATTERN.split(html))
        self._add_text(next(tokens).lstrip("\ufeff"))
        for _, closing_slash, tag, attributes, text in zip(*[tokens] * 5):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()
        for container in self.containers[:0:-1]:
            parent = self.containers[container.parent]
            parent.end = max(parent.end, container.end)

    def _add_text(self, text: str) -> None:
        if not self.containers[self._open[-1][1]].is_hidden:
            self._pending.append(_decode_entities(text) if "&" in text else text)
            if self._places["a"]:
                self._link_chars += len(text)

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                _, container_idx, block_depth = self._open[-1]
                link_chars = min(self._link_chars, len(text))
                tag = self._open[block_depth][0]
                self.blocks.append(
                    Block(container_idx, text, link_chars, tag in PARAGRAPH_TAGS)
                )
                self.containers[container_idx].end = len(self.blocks)
            self._pending, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self._end_block()
            if tag in ("br", "hr"):
                return
            while (open_block := self._open[self._open[-1][2]][0]) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(open_block)
        if attributes.endswith("/") and tag == "svg":
            return
        _, container_idx, open_block = self._open[-1]
        if (
            attributes
            or tag in _NON_TEXT_TAGS
            or not is_inline
            and tag not in PARAGRAPH_TAGS
        ):
            container = _build_container(
                tag, attributes, container_idx, self.containers[container_idx]
            )
            is_flagged = (
                container.hint
                or container.is_hidden > self.containers[container_idx].is_hidden
            )
            if (
                is_flagged
                or not is_inline
                and (container.names or tag not in PARAGRAPH_TAGS)
            ):
                self._end_block()
                container.first, container_idx = len(self.blocks), len(self.containers)
                self.containers.append(container)
        self._places[tag].append(len(self._open))
        self._open.append(
            (tag, container_idx, open_block if is_inline else len(self._open))
        )

    def _end(self, tag: str) -> None:
        open_depths = self._places[tag]
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self._end_block()
        if open_depths and is_inline and open_depths[-1] < self._open[-1][2]:
            # An inline end tag must not close block elements opened inside it.
            depth = open_depths.pop()
            self._open[depth] = ("", *self._open[depth][1:])
        elif open_depths:
            depth = open_depths[-1]
            if self._open[depth - 1][1] != self._open[-1][1]:
                self._end_block()
            for open_tag, _, _ in self._open[depth:]:
                if open_tag:
                    self._places[open_tag].pop()
            del self._open[depth:]


def _decode_entities(text: str) -> str:
    # No code point needs this many digits, and Python refuses to parse ints with thousands of them.
    return unescape(re.sub(r"&#\d{20,};?", "\ufffd", text))


def _build_container(
    tag: str, attributes: str, parent_idx: int, parent: Container
) -> Container:
    """Build a container, deriving its boilerplate penalty, role and visibility from the markup."""
    attr_map = {
        name.lower(): a or b or c
        for name, a, b, c in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attr_map.get("role")
    words = []
    penalty = 0.0
    if tag not in _INLINE_TAGS:
        weighted_names = [
            (name, IN_CLASS) for name in attr_map.get("class", "").split()
        ]
        if "id" in attr_map and tag not in HEADING_TAGS:
            weighted_names.append((attr_map["id"], IN_ID))
        for name, weight in weighted_names:
            name_words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            if not _BOILERPLATE_WORDS.isdisjoint(name_words):
                penalty = min(
                    penalty,
                    OUTRIGHT if _BOILERPLATE_WORDS.issuperset(name_words) else weight,
                )
            words += name_words
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        penalty = OUTRIGHT
    elif (tag == "header" or "header" in words) and not parent.in_article:
        penalty = min(penalty, IN_ID)
    declared = ARTICLE if "article" in (tag, role) else MAIN * ("main" in (tag, role))
    declared = declared if penalty > OUTRIGHT else UNDECLARED
    is_hidden = (
        "hidden" in attr_map
        or "style" in attr_map
        and bool(_HIDDEN_STYLE_PATTERN.search(attr_map["style"]))
    )
    return Container(
        parent_idx,
        tag,
        " ".join(words),
        penalty,
        declared,
        declared > UNDECLARED or parent.in_article,
        is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS,
    )
