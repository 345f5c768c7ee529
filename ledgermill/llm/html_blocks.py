"""A lenient HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest


def _tag_set(tag_names: str) -> frozenset[str]:
    return frozenset(tag_names.split())


# Standard HTML tags, grouped by parsing behaviour.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
TEXT_TAGS = HEADINGS | _tag_set("#text blockquote caption dd dt figcaption li p pre")
CONTROL_TAGS = _tag_set("audio button canvas object select svg template video")
_BLOCK_TAGS = TEXT_TAGS | _tag_set(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_DOCUMENT_TAGS = _tag_set("body head html")
_IMPLICITLY_CLOSED_BY = {
    "li": _tag_set("li"),
    "dd": _tag_set("dd dt"),
    "dt": _tag_set("dd dt"),
    "td": _tag_set("td th tr"),
    "th": _tag_set("td th tr"),
    "tr": _tag_set("tr"),
    "p": _BLOCK_TAGS,
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (iframe|noscript|script|style|textarea|title)(?![\w-]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_DIGITS = re.compile(r"\d+")


@dataclass(slots=True)
class Element:
    """A block element. Text directly inside a container becomes a ``#text`` element.

    Attributes:
        names: The class, id and role attribute values, with digits removed.
        key: Hash of the DOM path, shared by elements at the same layout position across pages.
        chars, link_chars: Total text length and link text length in this subtree.
        prose_chars: Maximum non-link text length of any single block in this subtree.
    """

    parent: int
    tag: str
    names: str
    key: int
    is_hidden: bool = False
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0


class Page:
    """A parsed page with ``elements`` (parents first) and ``blocks`` as ``(element index, text)``.

    Character references are decoded, and whitespace within a block is collapsed. Missing and
    unmatched end tags are tolerated, and nesting depth is unlimited.
    """

    def __init__(self, html: str):
        self.elements = [Element(-1, "body", "", 0)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("body", 0)]
        self._open_counts: Counter[str] = Counter()
        self._siblings: Counter[tuple] = Counter()
        self._pending: list[str] = []
        self._pending_link_chars = 0

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for slash, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            if text:
                self._add_text(text)
        self._finish_block()
        for element in self.elements[:0:-1]:
            parent = self.elements[element.parent]
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.prose_chars = max(parent.prose_chars, element.prose_chars)

    @property
    def _current(self) -> int:
        return self._open[-1][1]

    def _add_text(self, text: str) -> None:
        self._pending.append(
            unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        )
        if self._open_counts["a"]:
            self._pending_link_chars += len(self._pending[-1].strip())

    def _finish_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            index = self._current
            if self.elements[index].tag not in TEXT_TAGS:
                index = self._add_element("#text", "", False)
            self.blocks.append((index, text))
            element = self.elements[index]
            element.chars += len(text)
            element.link_chars += self._pending_link_chars
            element.prose_chars = max(
                element.prose_chars, len(text) - self._pending_link_chars
            )
        self._pending, self._pending_link_chars = [], 0

    def _add_element(self, tag: str, names: str, is_hidden: bool) -> int:
        """Add an element. Matching siblings are keyed by position, unless they are text tags."""
        parent, ordinal = self._current, 0
        if tag not in TEXT_TAGS:
            ordinal = self._siblings[parent, tag, names] = (
                self._siblings[parent, tag, names] + 1
            )
        key = (
            xxh3_64_intdigest(
                f"{tag} {names} {ordinal}".encode(), self.elements[parent].key
            )
            >> 1
        )
        self.elements.append(Element(parent, tag, names, key, is_hidden))
        return len(self.elements) - 1

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr"):
            self._pending.append(" ")
        is_self_closing = raw_attrs == "/" or raw_attrs.endswith((" /", '"/'))
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or is_self_closing:
            return
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag == "a" and "href" not in attrs:
            return
        style = attrs.get("style", "")
        is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(style))
        index = self._current
        if tag in _BLOCK_TAGS or tag in CONTROL_TAGS or is_hidden:
            self._finish_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self.elements[self._current].tag, ()
            ):
                self._end(self.elements[self._current].tag)
            names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
            index = self._add_element(tag, _DIGITS.sub("", names), is_hidden)
        self._open.append((tag, index))
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_counts[tag]:
            if tag in _BLOCK_TAGS or tag == "br":
                self._pending.append(" ")
            return
        depth = len(self._open) - 1
        while self._open[depth][0] != tag:
            depth -= 1
        if self._open[depth - 1][1] != self._current:
            self._finish_block()
        for closed_tag, _ in self._open[depth:]:
            self._open_counts[closed_tag] -= 1
        del self._open[depth:]
