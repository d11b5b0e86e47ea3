"""Heuristics for detecting HTML boilerplate, such as menus and ads, from tags and attributes."""

from __future__ import annotations

import re
from enum import IntEnum

# Tags and class, id or role keywords that mark content outside the main article.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad advert advertisement advertising alert banner breadcrumb comment complementary consent "
    "contentinfo cookie dialog footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related reply share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Boilerplate keywords that are also used within article content.
_AMBIGUOUS_WORDS = frozenset("alert dialog menu reply social".split())
# Keywords that mark an ad even inline, where ``comment`` or ``menu`` may be documentation markup.
_ADVERT_WORDS = frozenset("ad advert advertisement advertising promo sponsored".split())
# Keywords that only describe an element's position or shape.
_LAYOUT_WORDS = frozenset(
    "area article bar block bottom box button container form global inline inner item left link "
    "list main outer page panel post primary reader right secondary section signup site slot "
    "thread top unit user wrap wrapper".split()
)
# Suffixes that identify part of a component, as in ``comment-body``.
_PART_WORDS = ("author", "body", "content", "meta", "text")
# Boilerplate heading keywords. The second set only applies to headings that start with a number.
_HEADING_WORDS = frozenset("advertisement comment related sponsored".split())
_COUNTED_WORDS = frozenset("reply response".split())

_COMPOUND_PATTERN = re.compile(
    rf"\b({'|'.join(_BOILERPLATE_WORDS)})s?({'|'.join(_LAYOUT_WORDS)})s?\b"
)


class BoilerplateHint(IntEnum):
    """How strongly a class, id or role indicates boilerplate.

    ``MENTIONED``: mixes boilerplate keywords with other words, as in ``related-work``.
    ``AMBIGUOUS``: indicates boilerplate except in the middle of an article, as in ``alert``.
    ``NAMED``: describes only boilerplate, as in ``related-posts``.
    """

    NONE = 0
    MENTIONED = 1
    AMBIGUOUS = 2
    NAMED = 3


def name_words(name: str) -> set[str]:
    """Tokenize a name, stripping plural endings and splitting compounds like ``commentlist``."""
    name = name.lower().replace("replies", "reply").replace("side-bar", "sidebar")
    name = _COMPOUND_PATTERN.sub(r"\1 \2", name)
    return {word.removesuffix("s") for word in re.findall(r"[^\W\d_]+", name)}


def name_hint(name: str) -> BoilerplateHint:
    """Classify how strongly a single class, id or role indicates boilerplate."""
    words = name_words(name)
    if not words & _BOILERPLATE_WORDS:
        return BoilerplateHint.NONE
    keywords = words - _LAYOUT_WORDS - set(filter(name.endswith, _PART_WORDS))
    if keywords - _BOILERPLATE_WORDS:
        return BoilerplateHint.MENTIONED
    return (
        BoilerplateHint.AMBIGUOUS
        if keywords <= _AMBIGUOUS_WORDS
        else BoilerplateHint.NAMED
    )


def names_advert(name: str) -> bool:
    """Return whether a single class, id or role exclusively describes an ad."""
    keywords = name_words(name) - _LAYOUT_WORDS - {"banner", "text"}
    return bool(keywords) and keywords <= _ADVERT_WORDS


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading is pure boilerplate, such as ``3 comments`` or ``Related posts``."""
    words = name_words(heading) - _LAYOUT_WORDS
    is_count = heading.split()[0].isdigit() and words <= _COUNTED_WORDS
    return bool(words) and (words <= _HEADING_WORDS or is_count)
