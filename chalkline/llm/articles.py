"""Main content extraction: find the article on a page using its host's template.

The template identifies the *core*, the slot with the most novel (page-specific) text. The article
is the largest subtree around the core that adds no boilerplate, plus any adjacent novel text. All
of its slots are kept. Repeated text inside it is classified by context: a recurring heading or a
shared paragraph among novel ones is content, while a container of fixed or low-novelty text, a list
of labelled records and a fixed closing line are boilerplate. Tags and element names are only hints
and cannot remove the core or its ancestors. The *story*, the smallest subtree containing both the
core and an ``h1``, resolves ambiguous cases: an alert inside it is content, and a teaser after it
is boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

from chalkline.llm.furniture import (
    BOILERPLATE_TAGS,
    BoilerplateHint,
    is_boilerplate_heading,
    name_hint,
    name_words,
)
from chalkline.llm.markup import CONTAINERS, HEADINGS, Block, Page

_LIST_TAGS = frozenset("dl ol ul".split())
_SUBHEADINGS = HEADINGS - {"h1"}
_MAIN_CONTENT_TAGS = ("article", "main")
_ATTRIBUTED_TAGS = ("blockquote", "figure")
_NEVER_ANCHORS = frozenset(["comment", "hidden"])
# Tags that can hold site notices. List items, cells, code and quotations repeat for other reasons.
_NOTICE_TAGS = CONTAINERS - {"td"} | {"address", "body", "p"}

# Typical lengths, in characters, of a label, a line and a paragraph.
_LABEL_CHARS = 20
_LINE_CHARS = 60
_PARAGRAPH_CHARS = 200
# Core score multipliers: a boost under a main content tag or title, and a penalty in boilerplate.
_FAVOUR, _SUSPICION = 3, 0.1
# Penalty per link character when extending the article across boilerplate such as a menu.
_LINK_COST = 10


class TemplatePart(NamedTuple):
    """Statistics for one token from ``deduce_templates``. Defaults describe an unknown token."""

    class_id: int | None = None
    parent_class: int | None = None
    n_pages: int = 1
    repeats: bool = False
    is_fixed: bool = False
    fresh_chars: float = 0.0
    novelty: float = 1.0


class _ArticleAnchors(NamedTuple):
    """Elements that are always kept, and thresholds for how often article text may repeat."""

    core: int
    spine: set[int]
    n_pages: int
    novelty: float


class PageAnalysis:
    """A page annotated with template statistics for its ``slots``, ``roles`` and ``texts``.

    Throughout this class, ``i`` indexes ``elements`` and ``pos`` indexes ``blocks``.
    """

    def __init__(self, page: Page, template: Mapping[int, TemplatePart]) -> None:
        unknown = TemplatePart()
        self.elements = page.elements
        self.blocks = page.blocks
        self.slots = [template.get(element.token, unknown) for element in page.elements]
        self.roles = [template.get(element.role, unknown) for element in page.elements]
        self.texts = [template.get(block.token, unknown) for block in page.blocks]
        self._tags = [page.elements[block.element].tag for block in page.blocks]
        self._chars = _prefix_sums(len(block.text) for block in page.blocks)
        self._unlinked = _prefix_sums(block.unlinked_chars for block in page.blocks)
        self._top_headings = _prefix_sums(tag == "h1" for tag in self._tags)
        self._announced = set(self._announced_blocks())
        self._mark = [0] * len(page.elements)
        for i, element in enumerate(page.elements):
            self._mark[i] = (
                i if element.tag in _MAIN_CONTENT_TAGS else self._mark[element.parent]
            )
        self._hints = [self._hint(i) for i in range(len(page.elements))]
        text_tags = zip(self.texts, self._tags, strict=True)
        self._labelled = {
            t.class_id for t, tag in text_tags if t.is_fixed and tag in _NOTICE_TAGS
        }

    def article(self) -> list[Block]:
        """Return the article's blocks in document order."""
        core = self._core()
        anchors = _ArticleAnchors(
            core, set(self._lineage(core)), 1, self.slots[core].novelty
        )
        is_boilerplate = self._site_blocks(anchors)
        span = self._span(core, is_boilerplate)
        headline = self._headline(core, span, is_boilerplate)
        if headline is not None:
            span = range(min(headline, span.start), span.stop)
        if (updated := self._with_revisions(anchors, headline)) != anchors:
            anchors, is_boilerplate = updated, self._site_blocks(updated)

        content = [
            pos
            for pos in span
            if not is_boilerplate[pos] and not self._is_site_name(pos)
        ]
        boilerplate_sums = _prefix_sums(is_boilerplate)
        content = [
            pos
            for pos in content
            if pos == headline or not self._heads_teasers(pos, boilerplate_sums)
        ]
        while content and self._is_sign_off(content[-1], anchors):
            content.pop()
        return [self.blocks[pos] for pos in content]

    def _core(self) -> int:
        """Return the slot with the most novel text, combining this page and the host average."""
        novel_chars, preceding_tags = {}, {}
        for pos, (block, text) in enumerate(zip(self.blocks, self.texts, strict=True)):
            if self._tags[pos] not in HEADINGS and pos not in self._announced:
                slot = self.elements[block.element].container
                preceding_tags.setdefault(slot, self._tags[pos - 1] if pos else None)
                # Give fixed text a small weight, for hosts whose pages all show the same article.
                weight = 0.02 if text.is_fixed else self.slots[slot].novelty
                novel_chars[slot] = (
                    novel_chars.get(slot, _LABEL_CHARS) + weight * block.unlinked_chars
                )

        confidence = [1.0] * len(self.elements)
        scores = {}
        for i, element in enumerate(self.elements):
            confidence[i] = confidence[element.parent] * (
                _SUSPICION if self._is_suspect(i) else 1
            )
            if element.container == i:
                chars = novel_chars.get(i, _LABEL_CHARS if self._mark[i] else 0)
                chars = chars + self.slots[i].fresh_chars
                has_title = preceding_tags.get(i) in ("h1", "h2")
                if confidence[i] == 1 or has_title or chars > _PARAGRAPH_CHARS:
                    scores[i] = (
                        chars
                        * confidence[i]
                        * _FAVOUR ** (has_title + bool(self._mark[i]))
                    )
        return max(scores, key=scores.get)

    def _span(self, core: int, is_boilerplate: list[bool]) -> range:
        """Return the block range of the article's subtree, extended to cover adjacent content."""
        if root := self._mark[core]:
            bounds = self._blocks_of(self._mark[self.elements[root].parent] or root)
        else:
            boilerplate_sums = _prefix_sums(is_boilerplate)
            bounds = self._blocks_of(0)
            ancestors = (i for i in self._lineage(core) if i or not core)
            root = min(
                i
                for i in ancestors
                if self._within(boilerplate_sums, i)
                == self._within(boilerplate_sums, core)
            )
        span = self._blocks_of(root)
        n_before = self._reach(
            reversed(range(bounds.start, span.start)), core, is_boilerplate
        )
        n_after = self._reach(range(span.stop, bounds.stop), core, is_boilerplate)
        return range(span.start - n_before, span.stop + n_after)

    def _reach(
        self, candidates: Iterable[int], core: int, is_boilerplate: list[bool]
    ) -> int:
        """Return how many candidate blocks to include to maximise novel text minus boilerplate."""

        def score_block(pos: int) -> int:
            block = self.blocks[pos]
            element = self.elements[self.blocks[pos].element]
            if is_boilerplate[pos]:
                return -block.unlinked_chars - _LINK_COST * (
                    len(block.text) - block.unlinked_chars
                )
            is_bare_text = element.container == block.element
            is_unrelated = is_bare_text and element.role != self.elements[core].role
            return (
                (not self.texts[pos].is_fixed) * block.unlinked_chars
                - is_unrelated * _LINE_CHARS
                + 1
            )

        score_sums = _prefix_sums(map(score_block, candidates))
        return score_sums.index(max(score_sums))

    def _headline(
        self, core: int, span: range, is_boilerplate: list[bool]
    ) -> int | None:
        """Return the headline's block index, or ``None`` if there is no headline.

        Prefer the first eligible ``h1`` in the span, then the last one before it, then an opening
        heading that is the only one of its level in the span.
        """

        def is_novel(pos: int) -> bool:
            return (
                self.roles[self.blocks[pos].element].n_pages > self.texts[pos].n_pages
            )

        stop = self.elements[core].end_block
        h1_positions = [
            pos
            for pos in range(stop)
            if self._tags[pos] == "h1" and not self._is_site_name(pos)
        ]
        for pos in h1_positions:
            if pos in span and (
                is_novel(pos) or not is_boilerplate[pos] or self._mark[core]
            ):
                return pos
        first_paragraph = next(
            (self.texts[pos] for pos in span if self._tags[pos] == "p"), TemplatePart()
        )
        for pos in reversed(h1_positions):
            text = self.texts[pos]
            is_revision = text.is_fixed and text.class_id == first_paragraph.class_id
            if (
                is_novel(pos)
                or not is_boilerplate[pos]
                and (is_revision or not text.is_fixed)
            ):
                return pos
        first = span.start + (bool(span) and self._is_site_name(span.start))
        tags = self._tags[first : span.stop]
        return (
            first if tags and tags[0] in HEADINGS and tags.count(tags[0]) == 1 else None
        )

    def _with_revisions(
        self, anchors: _ArticleAnchors, headline: int | None
    ) -> _ArticleAnchors:
        """Update the anchors to keep the headline's ancestors and allow for article revisions.

        Pages that share a headline or most of the core are treated as revisions of one article.
        """
        core, ancestors, n_pages, novelty = anchors
        fixed_blocks = (
            self.blocks[pos]
            for pos in self._blocks_of(core)
            if self.texts[pos].is_fixed
        )
        direct_blocks = (
            block
            for block in fixed_blocks
            if self.elements[block.element].container == core
        )
        if (
            sum(block.unlinked_chars for block in direct_blocks)
            > self.slots[core].fresh_chars
        ):
            n_pages = self.slots[core].n_pages
        if headline is not None:
            element = self.blocks[headline].element
            ancestors = ancestors | set(self._lineage(self.elements[element].parent))
            n_pages = max(n_pages, self.texts[headline].n_pages)
            novelty = min(novelty, self.roles[element].novelty)
        return _ArticleAnchors(core, ancestors, n_pages, novelty)

    def _site_blocks(self, anchors: _ArticleAnchors) -> list[bool]:
        """Return a per-block mask of boilerplate containers, template notices and bylines."""
        is_notice = [
            text.is_fixed and text.n_pages > anchors.n_pages and tag in _NOTICE_TAGS
            for text, tag in zip(self.texts, self._tags, strict=True)
        ]
        unlinked = [block.unlinked_chars for block in self.blocks]
        notice_sums = _prefix_sums(
            chars * is_notice[pos] for pos, chars in enumerate(unlinked)
        )
        low_novelty_sums = _prefix_sums(
            chars * self._is_stock(pos, anchors) for pos, chars in enumerate(unlinked)
        )
        anchor_roles = {self.elements[i].role for i in anchors.spine}
        is_excluded = [False] * len(self.elements)
        story = self._story(anchors.core)
        for i, element in enumerate(self.elements):
            is_excluded[i] = i not in anchors.spine and (
                is_excluded[element.parent]
                or self._is_box(
                    i, element.role in anchor_roles, notice_sums, low_novelty_sums
                )
                or self._is_doubted(i, element.role in anchor_roles, story)
                or element.role not in anchor_roles
                and self._is_comment(i, anchors)
                or self._is_side_column(i, anchors.core)
            )
        return [
            is_excluded[block.element]
            or is_notice[pos]
            and self._has_own_role(pos, anchors)
            or self._tags[pos] == "header"
            or pos in self._announced
            for pos, block in enumerate(self.blocks)
        ]

    def _story(self, core: int) -> int:
        """Walk up from the core to the first ``article``, element containing an ``h1``, or root."""
        return next(
            i
            for i in self._lineage(core)
            if not i
            or self.elements[i].tag == "article"
            or self._within(self._top_headings, i)
        )

    def _is_doubted(self, i: int, has_anchor_role: bool, story: int) -> bool:
        """Return whether an element is boilerplate based on its position relative to the story.

        This covers teasers after the story, and ambiguously named elements unless they are prose
        inside it.
        """
        element = self.elements[i]
        story_root = self.elements[story]
        has_heading = self._tags[element.first_block] in HEADINGS
        if self._hints[i] == BoilerplateHint.AMBIGUOUS:
            is_inside = (
                story_root.first_block
                < element.first_block
                < element.end_block
                < story_root.end_block
            )
            is_section = (
                has_heading and element.tag == "section" and story < i < story_root.end
            )
            is_prose = (
                self._within(self._unlinked, i) > _LINE_CHARS or element.tag == "p"
            )
            return not (story and is_prose and (is_inside or is_section))
        is_teaser = has_heading and not self.blocks[element.first_block].unlinked_chars
        return is_teaser and i >= story_root.end and not has_anchor_role

    def _announced_blocks(self) -> Iterator[int]:
        """Yield the blocks of boilerplate headings such as ``3 comments`` and their records.

        No wrapper element is required. A content heading with the same wording is not matched,
        because the text after it is a sibling or has a role used earlier on the page.
        """
        first_seen, stop = {}, 0
        for pos, block in enumerate(self.blocks):
            first_seen.setdefault(self.elements[block.element].role, pos)
        for pos, tag in enumerate(self._tags):
            if (
                pos >= stop
                and tag in _SUBHEADINGS
                and is_boilerplate_heading(self.blocks[pos].text)
            ):
                parent = self.elements[self.blocks[pos].element].parent
                stop = pos + 1
                while stop < self.elements[parent].end_block:
                    element = self.elements[self.blocks[stop].element]
                    if element.parent <= parent or first_seen[element.role] < pos:
                        break
                    stop += 1
                ends_section = (
                    stop == self.elements[parent].end_block
                    or self._tags[stop] in HEADINGS
                )
                if (
                    ends_section
                    and stop > pos + 1
                    and self._unlinked[pos] > _LINE_CHARS
                ):
                    yield from range(pos, stop)

    def _has_own_role(self, pos: int, anchors: _ArticleAnchors) -> bool:
        """Return whether a block has a low-novelty role and is not the label of a callout."""
        element = self.blocks[pos].element
        slot = self.elements[element].container
        is_label = slot not in anchors.spine and pos == self.elements[slot].first_block
        return 2 * self.roles[element].novelty <= anchors.novelty and not is_label

    def _is_stock(self, pos: int, anchors: _ArticleAnchors) -> bool:
        """Return whether a block is in a low-novelty slot, such as one that rotates a few ads."""
        slot = self.elements[self.blocks[pos].element].container
        is_data_cell = (
            self.elements[slot].tag == "td"
            and self._within(self._chars, slot) < _LINE_CHARS
        )
        is_exempt = is_data_cell or self._tags[pos] in HEADINGS
        return 2 * self.slots[slot].novelty <= anchors.novelty and not is_exempt

    def _is_box(
        self,
        i: int,
        has_anchor_role: bool,
        notice_sums: list[int],
        low_novelty_sums: list[int],
    ) -> bool:
        """Return whether an element is a teaser or consists mostly of links or template text.

        A ``NAMED`` boilerplate hint is decisive, and weaker hints lower the threshold.
        """
        element = self.elements[i]
        blocks = self._blocks_of(i)
        hint = self._hints[i]
        if hint == BoilerplateHint.NAMED or not blocks:
            return True
        if element.tag not in CONTAINERS and element.tag not in _LIST_TAGS:
            return False
        chars = self._within(self._chars, i)
        unlinked = self._within(self._unlinked, i)
        is_link_dense = 4 * unlinked < chars and element.tag != "td"
        if is_link_dense or 2 * self._within(notice_sums, i) > unlinked:
            return True
        has_heading = self._tags[blocks[0]] in HEADINGS
        if (
            element.tag == "article"
            and has_heading
            and not self.blocks[blocks[0]].unlinked_chars
        ):
            return True
        is_section = has_heading and (has_anchor_role or element.tag == "section")
        boilerplate_chars = self._within(notice_sums, i) + chars - unlinked
        is_confirmed = (
            hint >= BoilerplateHint.MENTIONED and 4 * boilerplate_chars > chars
        )
        return not is_section and (
            is_confirmed or 2 * self._within(low_novelty_sums, i) > unlinked
        )

    def _is_record(self, i: int) -> bool:
        """Return whether an element is the root of a template class that has a fixed label."""
        role = self.roles[i]
        return role.class_id in self._labelled and role.class_id != role.parent_class

    def _is_comment(self, i: int, anchors: _ArticleAnchors) -> bool:
        """Return whether an element is a user comment.

        A record after the core qualifies if it ends with its label or repeats in a separate list.
        Inside an ``article`` tag, records that only start with their label are questions or steps.
        """
        element = self.elements[i]
        if i < anchors.core or element.end == i + 1 or not self._is_record(i):
            return False
        is_step = self.texts[element.first_block].is_fixed and self._in_article(
            element.first_block
        )
        is_list_item = (
            self.roles[i].repeats
            and element.parent not in anchors.spine
            and not is_step
        )
        ends_with_label = (
            self.texts[element.end_block - 1].class_id == self.roles[i].class_id
        )
        return (is_list_item or ends_with_label) and self._has_fresh_text(i)

    def _is_side_column(self, i: int, core: int) -> bool:
        """Return whether an element is a sibling cell of a multi-block core in a table layout."""
        element = self.elements[i]
        core_element = self.elements[core]
        is_sibling_cell = (
            element.tag == core_element.tag == "td"
            and element.parent == core_element.parent
        )
        return is_sibling_cell and len(self._blocks_of(core)) > 1

    def _heads_teasers(self, pos: int, boilerplate_sums: list[int]) -> bool:
        """Return whether a subheading introduces a list of teasers.

        Everything after it in its parent must be boilerplate, starting with a linked heading.
        """
        stop = self.elements[self.elements[self.blocks[pos].element].parent].end_block
        if (
            self._tags[pos] not in _SUBHEADINGS
            or not 0
            < stop - pos - 1
            == boilerplate_sums[stop] - boilerplate_sums[pos + 1]
        ):
            return False
        return (
            self._tags[pos + 1] in HEADINGS and not self.blocks[pos + 1].unlinked_chars
        )

    def _is_sign_off(self, pos: int, anchors: _ArticleAnchors) -> bool:
        """Return whether a trailing block is a dangling fixed heading or a site-wide closing line.

        A closing line still counts as content if it follows a heading or is in an ``article`` tag.
        """
        text, tag = self.texts[pos], self._tags[pos]
        is_footer = (
            tag in _NOTICE_TAGS and text.n_pages >= self.slots[anchors.core].n_pages
        )
        is_footer = (
            is_footer
            and self._tags[pos - 1] not in HEADINGS
            and not self._in_article(pos)
        )
        return (
            text.is_fixed
            and text.n_pages > anchors.n_pages
            and (is_footer or tag in HEADINGS)
        )

    def _is_site_name(self, pos: int) -> bool:
        """Return whether a block is a fixed ``h1`` outside any article, just above the headline."""
        if (
            self._tags[pos] != "h1"
            or not self.texts[pos].is_fixed
            or pos + 1 == len(self.blocks)
        ):
            return False
        precedes_headline = (
            self._tags[pos + 1] in HEADINGS and not self.texts[pos + 1].is_fixed
        )
        return precedes_headline and not self._in_article(pos)

    def _in_article(self, pos: int) -> bool:
        return self.elements[self._mark[self.blocks[pos].element]].tag == "article"

    def _is_suspect(self, i: int) -> bool:
        element = self.elements[i]
        has_most_text = 2 * self._within(self._unlinked, i) > self._unlinked[-1]
        if element.tag == "form" and has_most_text and element.end > i + 1:
            return False
        return (
            self._hints[i] >= BoilerplateHint.AMBIGUOUS
            or self.roles[i].repeats
            and self._is_record(i)
        )

    def _hint(self, i: int) -> BoilerplateHint:
        element = self.elements[i]
        blocks = self._blocks_of(i)
        if (
            element.tag == "footer"
            and self.elements[element.parent].tag in _ATTRIBUTED_TAGS
        ):
            return BoilerplateHint.NONE
        if element.tag in BOILERPLATE_TAGS or element.tag == "form":
            return BoilerplateHint.NAMED
        if not i or not blocks or element.tag in HEADINGS:
            return BoilerplateHint.NONE
        words = set().union(*map(name_words, element.names))
        if element.tag == "header" or "header" in words:
            is_page_header = len(self._blocks_of(element.parent)) == len(self.blocks)
            return (
                BoilerplateHint.NAMED
                if is_page_header and not self._mark[i]
                else BoilerplateHint.MENTIONED
            )
        has_heading = self._tags[blocks[0]] in _SUBHEADINGS
        in_template = self.roles[i].class_id is not None
        if (
            in_template
            and has_heading
            and is_boilerplate_heading(self.blocks[blocks[0]].text)
        ):
            return BoilerplateHint.NAMED
        # A heading anchor absent from the host's other pages is author-defined, so ignore its name.
        is_page_specific = not in_template and self.roles[0].class_id is not None
        if (
            is_page_specific
            and has_heading
            and element.tag == "section"
            and not words & _NEVER_ANCHORS
        ):
            return BoilerplateHint.NONE
        return max(map(name_hint, element.names), default=BoilerplateHint.NONE)

    def _has_fresh_text(self, i: int) -> bool:
        return not all(self.texts[pos].is_fixed for pos in self._blocks_of(i))

    def _lineage(self, i: int) -> Iterator[int]:
        yield i
        while i:
            yield (i := self.elements[i].parent)

    def _blocks_of(self, i: int) -> range:
        return range(self.elements[i].first_block, self.elements[i].end_block)

    def _within(self, prefix_sums: list[int], i: int) -> int:
        return (
            prefix_sums[self.elements[i].end_block]
            - prefix_sums[self.elements[i].first_block]
        )


def _prefix_sums(values: Iterable[int]) -> list[int]:
    return list(accumulate(values, initial=0))
