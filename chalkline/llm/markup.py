"""A lenient HTML parser that extracts block-level elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

from chalkline.llm.furniture import BoilerplateHint, name_hint, names_advert

# HTML element categories: containers that group content, blocks that only separate text, and
# elements whose content is never rendered as text. Any other element is treated as inline.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = HEADINGS | {"p"}
_BLOCKS = (
    CONTAINERS
    | _PARAGRAPHS
    | frozenset(
        "address blockquote caption dd dl dt figcaption figure li ol pre summary table th tr ul".split()
    )
)
_NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript script select style svg template textarea title video".split()
)
# Inline elements that sites commonly hide or use for adverts.
_INLINE_TAGS = frozenset("a b em font i ins small span strong".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_LINE_BREAK = re.compile(r"\s*<br\b", re.IGNORECASE)
_NAME_ATTRIBUTES = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)|"[^"]*"|'[^']*'"""
)
_FRAGMENT_LINK = re.compile(r"""href\s*=\s*["']?#\w""", re.IGNORECASE)
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])[A-Z](?=[a-z])")
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b|\d{3,}")


@dataclass(slots=True)
class Element:
    """A block-level element. Its descendants follow it in ``Page.elements``, up to index ``end``.

    ``names`` holds its classes, id and role. ``role`` hashes the tag and first name of each element
    on its path, so equivalent elements share it across a host's pages. ``token`` also hashes each
    container's ordinal among those with the same path, to distinguish repeated containers.
    ``container`` is the index of the nearest enclosing element in ``CONTAINERS``, possibly itself.
    Its text is the blocks from ``first_block`` up to ``end_block``.
    """

    tag: str
    names: tuple[str, ...]
    role: int
    token: int
    parent: int
    container: int
    first_block: int
    end_block: int = 0
    end: int = 0


@dataclass(slots=True)
class Block:
    """A run of text in one element. ``token`` hashes the text and the element's role."""

    text: str
    element: int
    token: int
    unlinked_chars: int


class Page:
    """A page's ``elements`` and ``blocks`` in document order. The first element is the root."""

    def __init__(self, html: str, host: int) -> None:
        self.elements = [Element("body", (), host, host, 0, 0, 0)]
        self.blocks = []
        self._open = [0]
        self._n_open = Counter()
        self._n_on_path = Counter()
        self._runs, self._linked_chars = [], 0
        self._in_link, self._muted = False, []
        position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            tag = tag and tag.lower()
            if tag in _BLOCKS or tag and "-" in tag and _is_custom_boilerplate(tag):
                self._end_block()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag == "hr" or tag == "br" and _LINE_BREAK.match(html, position):
                self._end_block()
            elif (
                tag in _NON_CONTENT_TAGS
                and not closing
                and not attributes.endswith("/")
            ):
                end_tag = re.compile(rf"</{tag}(?![\w-])[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.end() if end_tag else len(html)
            elif tag:
                self._pass_inline(tag, bool(closing), attributes)
        self._add_text(html[position:])
        self._end_block()
        while self._open:
            self._pop()

    def _add_text(self, raw: str) -> None:
        if not self._muted:
            self._runs.append(_decode_entities(raw) if "&" in raw else raw)
            if self._in_link:
                self._linked_chars += len(" ".join(self._runs[-1].split()))

    def _pass_inline(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag == "a":
            # Headings often link to their own anchor, which does not indicate a menu or teaser.
            is_self_link = self.elements[
                self._open[-1]
            ].tag in HEADINGS and _FRAGMENT_LINK.search(attributes)
            self._in_link = (
                not is_closing and not is_self_link and "href" in attributes.lower()
            )
        if tag == "br":
            self._runs.append(" ")
        elif is_closing:
            if self._muted and tag == self._muted[-1]:
                self._muted.pop()
        elif tag in self._muted[-1:] or tag == "button":
            self._muted.append(tag)
        elif attributes and tag in _INLINE_TAGS and _is_hidden_or_advert(attributes):
            self._muted.append(tag)

    def _end_block(self) -> None:
        self._muted.clear()
        if not self._runs:
            return
        if text := " ".join("".join(self._runs).split()):
            element = self._open[-1]
            token = _hash_token(" " + text, self.elements[element].role)
            unlinked_chars = max(len(text) - self._linked_chars, 0)
            self.blocks.append(Block(text, element, token, unlinked_chars))
        self._runs, self._linked_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            innermost := self.elements[self._open[-1]].tag
        ) in _PARAGRAPHS or innermost in tags_to_close:
            self._pop()
        parent_index = self._open[-1]
        index = len(self.elements)
        names = _extract_names(attributes)
        if is_custom := tag not in _BLOCKS:
            names = (tag.partition("-")[2], *names)
        # Use only the first name: later ones often describe the topic and vary between pages.
        selector = " ".join([tag, *names[:1]])
        parent = self.elements[parent_index]
        role = _hash_token(selector, parent.role)
        token = _hash_token(selector, parent.token)
        container = parent.container
        if tag in CONTAINERS or is_custom:
            # Containers with the same path may serve different purposes, so include their ordinal.
            self._n_on_path[token] += 1
            token = _hash_token(str(self._n_on_path[token]), token)
            container = index
        self.elements.append(
            Element(tag, names, role, token, parent_index, container, len(self.blocks))
        )
        self._open.append(index)
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            self._pop()

    def _pop(self) -> None:
        element = self.elements[self._open.pop()]
        element.end, element.end_block = len(self.elements), len(self.blocks)
        self._n_open[element.tag] -= 1
        self._in_link = False


def _is_custom_boilerplate(tag: str) -> bool:
    """Return whether a custom element's name, such as ``app-comments``, suggests boilerplate."""
    return name_hint(tag.partition("-")[2]) == BoilerplateHint.NAMED


def _is_hidden_or_advert(attributes: str) -> bool:
    """Return whether the attributes mark an element as hidden or as an advert.

    Self-closing elements never match, since the text that follows does not belong to them.
    """
    if attributes.endswith(('"/', "'/", " /")):
        return False
    return bool(_HIDDEN.search(attributes.lower())) or any(
        map(names_advert, _extract_names(attributes))
    )


def _extract_names(attributes: str) -> tuple[str, ...]:
    if not attributes:
        return ()
    if not attributes.islower():
        attributes = _CAMEL_CASE_BOUNDARY.sub(r"-\g<0>", attributes).lower()
    names = " ".join(
        value.strip("\"'") for _, value in sorted(_NAME_ATTRIBUTES.findall(attributes))
    )
    return (
        *_SERIAL_NUMBER.sub("", names).split(),
        *["hidden"] * bool(_HIDDEN.search(attributes)),
    )


def _decode_entities(raw: str) -> str:
    # Python cannot parse integers with thousands of digits, which are invalid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "�", raw))


def _hash_token(text: str, parent_hash: int) -> int:
    return xxh3_64_intdigest(text.encode(), parent_hash % (1 << 64)) >> 1
