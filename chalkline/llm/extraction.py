"""Extract the main text of web pages from the article subtree of each host's template."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, length, struct

from chalkline.llm import frames, tasks
from chalkline.llm.articles import PageAnalysis, TemplatePart
from chalkline.llm.markup import Page
from chalkline.llm.templates import deduce_templates, with_host_hash


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null or empty ``html`` yields empty text. A page with a null ``url``, or the
    only page on its host, has no template and falls back to markup-based extraction. Duplicate rows
    are preserved but count once for template inference. Ties between slots go to the first. Empty
    input yields empty output, and other columns are ignored. Each page is parsed whole, using a few
    hundred bytes of memory per element and block. ``templates`` may be inferred from other pages.
    """
    templates = deduce_templates(pages) if templates is None else templates
    parts = collect_list(struct("token", *TemplatePart._fields)).alias("template")
    host_templates = templates.groupBy("host").agg(parts)
    keyed_pages = with_host_hash(pages)
    if frames.fits_broadcast(templates):
        keyed_pages = keyed_pages.join(broadcast(host_templates), "host", "left")
    else:
        keyed_pages = frames.join_skewed(
            keyed_pages, host_templates, ["host"], spread_by="url", how="left"
        )
    texts = tasks.map_pieces(
        keyed_pages, _extract_batch, keyed_pages.select("page_id", "url", "text").schema
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(page: Page, template: Mapping[int, TemplatePart]) -> str:
    """Extract a page's article text using its host's template parts, keyed by token."""
    return "\n\n".join(block.text for block in PageAnalysis(page, template).article())


def _extract_batch(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts, templates = [], {}
    for row, (html, host) in enumerate(
        zip(pages["text"].to_pylist(), pages["host"].to_pylist())
    ):
        if host not in templates:
            parts = pages["template"][row].as_py() or []
            templates[host] = {
                part.pop("token"): TemplatePart(**part) for part in parts
            }
        texts.append(extract_page_text(Page(html, host), templates[host]))
    yield pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
