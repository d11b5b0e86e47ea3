"""Per-host page template inference using equivalence classes (Arasu and Garcia-Molina, 2003).

A token is an element or text block together with its role: its DOM path and, for a container, its
position among similar containers. Its occurrence vector holds its count on each page of the host.
Tokens generated by the same part of a template have equal vectors and form an equivalence class.
Frequent, ordered and properly nested classes make up the template; the remaining text fills its slots.

Vectors are never collected. Each is hashed with a function that supports partial aggregation, so
the pages can be arbitrarily skewed across hosts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lower,
    regexp_extract,
    row_number,
    when,
    xxhash64,
)

from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.llm import arrays, frames, tasks
from chalkline.llm.markup import HEADINGS, Page

_NOT_TEXT = -1


@dataclass(slots=True)
class _Occurrence:
    """A token that occurs ``n`` times on a page, first spanning ``start`` to ``stop``.

    For a text token, ``slot`` is the slot it fills and ``chars`` is its prose length. For an
    element, ``filling`` is a hash of its text content, or 0 if it has none.
    """

    token: int
    parent: int
    start: int
    stop: int = 0
    slot: int = _NOT_TEXT
    chars: int = 0
    filling: int = 0
    n: int = 0


_FIELDS = [field.name for field in fields(_Occurrence)]


def with_host_hash(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url``, the HTML as ``text``, and the hashed ``host``.

    A page whose URL has no hostname is treated as its own host.
    """
    hostname = regexp_extract(
        lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)", 1
    )
    host_hash = when(hostname != "", xxhash64(hostname)).otherwise(xxhash64("html"))
    text = tasks.sanitize_text("html")
    return pages.select("page_id", "url", text.alias("text"), host_hash.alias("host"))


def deduce_templates(
    pages: DataFrame, min_pages: int = 2, min_support: float = 0.1
) -> DataFrame:
    """Infer templates and materialize one row per token in each host's frequent classes.

    A class is frequent if it occurs on at least ``min_pages`` distinct pages and a ``min_support``
    fraction of its host's pages, which caps a template at ``1 / min_support`` times the tokens of an
    average page. Each row has ``host``, ``token``, ``class_id``, the enclosing element's
    ``parent_class``, ``n_pages``, ``repeats`` (occurs more than once on a page) and ``is_fixed``
    (static template text). An element containing text is a slot: ``fresh_chars`` is its distinct,
    non-template prose length per page, and ``novelty`` is the ratio of its distinct to total values.
    """
    parsed = with_host_hash(pages).select(
        "host", xxhash64("host", "text").alias("page"), "text"
    )
    token_schema = ", ".join(f"{name} bigint" for name in _FIELDS)
    parsed = tasks.map_pieces(
        parsed, _tokenise, f"host long, page long, tokens array<struct<{token_schema}>>"
    )
    parsed = frames.materialize(parsed.dropDuplicates(["page"]), "page-tokens")
    occurrences = parsed.select("host", "page", inline("tokens"))

    vectors = occurrences.groupBy("token", "host", "parent").agg(
        *agg_columns(
            vector="bit_xor(xxhash64(page, n))",
            n_pages="count(*)",
            repeats="max(n) > 1",
        ),
        *agg_columns(slot="min(slot)", chars="max(chars)"),
    )
    vectors = frames.materialize(vectors, "occurrence-vectors")
    frequent_tokens = _find_frequent_classes(vectors, min_pages, min_support)
    token_classes = frequent_tokens.select("token", "class_id")
    class_occurrences = frames.look_up(
        occurrences, token_classes, ["token"], spread_by="page"
    )
    with_parents = frames.look_up(
        frequent_tokens,
        token_classes.toDF("parent", "parent_class"),
        ["parent"],
        spread_by="token",
    )
    template = frames.materialize(
        with_parents.join(_flag_fixed_tokens(class_occurrences), "token"), "classes"
    )
    return frames.materialize(
        _with_slots(template, vectors, class_occurrences), "templates"
    )


def _tokenise(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows, n_tokens = [], []
    for html, host in zip(
        pages["text"].to_pylist(), pages["host"].to_pylist(), strict=True
    ):
        occurrences = _collect_occurrences(Page(html, host))
        rows += map(attrgetter(*_FIELDS), occurrences)
        n_tokens.append(len(occurrences))
    tokens = tasks.to_struct_array(**dict(zip(_FIELDS, np.array(rows).T, strict=True)))
    tokens = arrays.list_array(tokens, arrays.lengths_to_offsets(n_tokens))
    yield pa.record_batch(
        {"host": pages["host"], "page": pages["page"], "tokens": tokens}
    )


def _collect_occurrences(page: Page) -> list[_Occurrence]:
    """Collect the page's distinct tokens. Text blocks get odd positions and tags get even ones."""
    occurrences: dict[int, _Occurrence] = {}

    def add_occurrence(token: int, *initial_values: int) -> None:
        if token not in occurrences:
            occurrences[token] = _Occurrence(token, *initial_values)
        occurrences[token].n += 1

    for element in page.elements:
        parent = page.elements[element.parent]
        span = 2 * element.first_block, 2 * element.end_block
        add_occurrence(element.role, parent.role, *span)
        if element is page.elements[element.container] and element is not parent:
            add_occurrence(element.token, page.elements[parent.container].token, *span)
    for block_idx, block in enumerate(page.blocks):
        element = page.elements[block.element]
        slot = page.elements[element.container].token
        chars = 0 if element.tag in HEADINGS else block.unlinked_chars
        add_occurrence(block.token, element.role, 2 * block_idx + 1, 0, slot, chars)
        for ancestor in {element.role, slot}:
            occurrences[ancestor].filling = (
                occurrences[ancestor].filling + block.token
            ) % (1 << 63)
    return list(occurrences.values())


def _find_frequent_classes(
    vectors: DataFrame, min_pages: int, min_support: float
) -> DataFrame:
    """Return the tokens in frequent classes. The host token, one per page, gives the page count."""
    candidates = vectors.where(col("n_pages") >= min_pages)
    host_counts = candidates.where("token = host").selectExpr(
        "host", "n_pages AS host_pages"
    )
    frequent = frames.look_up(candidates, host_counts, ["host"], spread_by="token")
    frequent = frequent.where(col("n_pages") >= min_support * col("host_pages"))
    class_id = alias_exprs(class_id="xxhash64(host, n_pages, vector)")
    return frames.materialize(frequent.selectExpr("*", *class_id), "frequent-tokens")


def _flag_fixed_tokens(class_occurrences: DataFrame) -> DataFrame:
    """Set ``is_fixed`` for frequent text tokens that are ordered and nested within their class.

    HTML already guarantees that element tags are ordered and nested. Text qualifies only if, on
    every page, it has the same rank among its class's tokens and lies inside an element of that
    class. Other text that happens to repeat, such as a quotation, is treated as content.
    """
    class_window = Window.partitionBy("page", "class_id").orderBy("start")
    class_occurrences = class_occurrences.withColumns(
        {
            "place": row_number().over(class_window),
            "reach": F.max("stop").over(class_window),
        }
    )
    is_nested = f"bool_and(slot != {_NOT_TEXT} AND start < reach)"
    is_fixed = f"{is_nested} AND min(place) = max(place)"
    return class_occurrences.groupBy("token").agg(*agg_columns(is_fixed=is_fixed))


def _with_slots(
    template: DataFrame, vectors: DataFrame, class_occurrences: DataFrame
) -> DataFrame:
    def sum_chars_by_slot(text_tokens: DataFrame, output_col: str) -> DataFrame:
        return text_tokens.groupBy(col("slot").alias("token")).agg(
            F.sum("chars").alias(output_col)
        )

    values_by_token = class_occurrences.where("filling != 0").groupBy("token")
    novelty_scores = values_by_token.agg(
        *agg_columns(novelty="count(DISTINCT filling) / count(*)")
    )
    return (
        template.join(
            sum_chars_by_slot(vectors.where(f"slot != {_NOT_TEXT}"), "all"),
            "token",
            "left",
        )
        .join(sum_chars_by_slot(template.where("is_fixed"), "fixed"), "token", "left")
        .join(novelty_scores, "token", "left")
        .selectExpr(
            *(
                "host",
                "token",
                "class_id",
                "parent_class",
                "n_pages",
                "repeats",
                "is_fixed",
            ),
            *alias_exprs(
                fresh_chars="(ifnull(all, 0) - ifnull(fixed, 0)) / host_pages"
            ),
            *alias_exprs(novelty="ifnull(novelty, 1)"),
        )
    )
