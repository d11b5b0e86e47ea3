"""Combine all sheets into a long-format fact table with one row per student and graded item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.sql import literal, alias_exprs
from chalkline.gradebook import sheets
from chalkline.gradebook.assessments import counted_scores
from chalkline.gradebook.book import SCORE_KEY, STUDENT_KEY, Gradebook
from chalkline.gradebook.catalog import Catalog, tab_fields
from chalkline.gradebook.syllabus import SheetItem
from chalkline.operators.rows import union_by_name

FACT_KEY = (*STUDENT_KEY, "category", "item")


def assessment_scores(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each student's capped score per catalog tab, with term, category and ``item_ord``."""
    items = list(catalog)
    fields = tab_fields(items, "term", "category", "item_ord")
    return counted_scores(rows, items).selectExpr(*SCORE_KEY, *fields, "score")


def assessment_facts(book: Gradebook) -> DataFrame:
    """Return fact rows for capped quiz, test and exam scores."""
    items = list(book.catalog)
    category, term, quarter_no = tab_fields(items, "category", "term", "quarter_no")
    scores = counted_scores(book.assessment_rows, items)
    return scores.selectExpr(
        *STUDENT_KEY, category, "tab AS item", term, quarter_no, "score"
    )


def classwork_facts(book: Gradebook) -> DataFrame:
    """Return one fact row per classwork cell, including blank cells."""
    return _build_cell_facts(
        sheets.classwork_scores(book), "classwork", book.items("classwork")
    )


def homework_facts(book: Gradebook) -> DataFrame:
    """Return one fact row per first-term homework cell, including blank cells."""
    return _build_cell_facts(
        sheets.homework_scores(book), "homework", book.items("homework", term=1)
    )


def chapter_facts(book: Gradebook) -> DataFrame:
    """Return one fact row per chapter cell, scoring missing work as 0."""
    return _build_cell_facts(
        sheets.chapter_scores(book), "chapter", book.items("homework", term=2)
    )


def score_facts(book: Gradebook) -> DataFrame:
    """Union the facts for all score categories, without applying roster filters or drop rules."""
    builders = (assessment_facts, classwork_facts, homework_facts, chapter_facts)
    return union_by_name(build_facts(book) for build_facts in builders)


def _build_cell_facts(
    rows: DataFrame, category: str, items: Sequence[SheetItem]
) -> DataFrame:
    cells = sheets.deduplicate_student_rows(rows).selectExpr(
        *STUDENT_KEY, "posexplode(scores) AS (place, score)"
    )
    return cells.selectExpr(
        *STUDENT_KEY,
        *alias_exprs(
            category=literal(category),
            item=sheets.item_field(items, "column"),
            term=sheets.item_field(items, "term"),
            quarter_no=sheets.item_field(items, "quarter_no"),
        ),
        "score",
    )
