"""Convert wide coursework sheets to scores.

Each row's cells are packed into one array, ordered by a list of ``SheetItem``. This shuffles one
row per student instead of one per cell, and keeps query plans small regardless of column count.
Syllabus maximum points are applied after the shuffle, so Spark can reuse it across syllabi.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.scores import score_fraction, typed_number, zero_if_missing
from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, quoted
from chalkline.gradebook.book import (
    IS_SHEET_STUDENT,
    IS_TOTALS_ROW,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.gradebook.syllabus import SheetItem
from chalkline.operators.joins import join_salted
from chalkline.operators.rows import repartition_by_size, first_per_key, union_by_name
from chalkline.session import partitions_for_rows

# Approximate number of cells that use as much memory as one row of a narrow table.
_CELLS_PER_ROW = 16


def cells(items: Sequence[SheetItem], cell_type: str) -> str:
    """Build an expression that packs a sheet row's cells into an array of ``cell_type``."""
    return f"CAST({array(quoted(item.column) for item in items)} AS ARRAY<{cell_type}>)"


def parse_homework_points(items: Sequence[SheetItem]) -> str:
    """Build an expression that parses homework cells into numbers, with null for non-numeric cells."""
    return f"transform({cells(items, 'STRING')}, cell -> {typed_number('cell')})"


def item_field(
    items: Sequence[SheetItem], field: str, index_expr: str = "place"
) -> str:
    """Build an expression that looks up a ``SheetItem`` field by the zero-based ``index_expr``."""
    data_type = "STRING" if field in ("sheet_kind", "column", "header") else "INT"
    values_expr = literal([getattr(item, field) for item in items])
    return f"CAST({values_expr} AS ARRAY<{data_type}>)[{index_expr}]"


def index_array(indices: Iterable[int]) -> str:
    """Build an array literal of zero-based indices."""
    return f"CAST({literal(list(indices))} AS ARRAY<INT>)"


def scores_at(indices_expr: str, scores_expr: str = "scores") -> str:
    """Build an expression that selects the non-null scores at the given indices."""
    return f"array_compact(transform({indices_expr}, place -> {scores_expr}[place]))"


def sum_at(indices_expr: str) -> str:
    """Build an expression that sums ``scores`` at the given indices, or gives 0 if there are none."""
    return f"aggregate({indices_expr}, 0D, (total, place) -> total + coalesce(scores[place], 0D))"


def count_at(indices_expr: str) -> str:
    """Build an expression that counts the non-null ``scores`` at the given indices."""
    return f"aggregate({indices_expr}, 0, (n, place) -> IF(scores[place] IS NULL, n, n + 1))"


def deduplicate_student_rows(df: DataFrame) -> DataFrame:
    """Filter a sheet to student rows and keep each student's first row by ``row_no``."""
    return first_per_key(df.where(IS_SHEET_STUDENT), STUDENT_KEY, ["row_no"])


def possible_points(book: Gradebook) -> DataFrame:
    """Return the first-term homework ``possible`` array from each section's first totals row."""
    totals_df = book.sheet("homework").where(IS_TOTALS_ROW)
    possible_expr = parse_homework_points(book.items("homework", term=1))
    totals_df = totals_df.selectExpr(
        "section_id", "row_no", *alias_exprs(possible=possible_expr)
    )
    return first_per_key(totals_df, ["section_id"], ["row_no"]).drop("row_no")


def homework_points(book: Gradebook) -> DataFrame:
    """Join each student row's first-term homework ``points`` with the section's ``possible`` points.

    Spark estimates an array's size as a single element, so it could broadcast hundreds of megabytes
    of totals. Large sheets use a shuffle hash join instead, with the totals as the build side.
    """
    points_expr = parse_homework_points(book.items("homework", term=1))
    students_df = book.sheet("homework").where(IS_SHEET_STUDENT)
    students_df = students_df.selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(points=points_expr)
    )
    totals_df = possible_points(book)
    if (
        partitions_for_rows(
            students_df.sparkSession, _estimate_row_equivalents(book, "homework")
        )
        > 1
    ):
        totals_df = totals_df.hint("shuffle_hash")
    return join_salted(
        students_df, totals_df, ["section_id"], spread_by="row_no", how="left"
    )


def homework_scores(book: Gradebook) -> DataFrame:
    """Compute each student row's first-term homework ``scores`` as fractions of possible points."""
    scores_expr = f"zip_with(points, coalesce(possible, array()), (won, of) -> {score_fraction('won', 'of')})"
    return homework_points(book).selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(scores=scores_expr)
    )


def classwork_scores(book: Gradebook) -> DataFrame:
    """Compute each student row's classwork ``scores`` as fractions of the syllabus maximum."""
    scores_expr = _classwork_fractions(book, "classwork")
    return _classwork_points(book).selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(scores=scores_expr)
    )


def chapter_scores(book: Gradebook, *, counted_only: bool = False) -> DataFrame:
    """Compute each student row's chapter ``scores``, treating blank or non-numeric cells as 0.

    If ``counted_only`` is set, apply ``deduplicate_student_rows`` first.
    """
    points_expr = parse_homework_points(book.items("homework", term=2))
    points_df = book.sheet("homework").selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(points=points_expr)
    )
    points_df = (
        deduplicate_student_rows(points_df)
        if counted_only
        else points_df.where(IS_SHEET_STUDENT)
    )
    score_expr = score_fraction(
        zero_if_missing("won"), literal(book.syllabus.chapter_points)
    )
    return points_df.selectExpr(
        *STUDENT_KEY, "row_no", f"transform(points, won -> {score_expr}) AS scores"
    )


def classwork_cells(book: Gradebook, *fields: str) -> DataFrame:
    """Unpivot to one row per student and class day with the ``SheetItem`` fields and ``points``."""
    items = book.items("classwork")
    return _unpivot(
        book.sheet("classwork"), items, fields, points=cells(items, "DOUBLE")
    )


def homework_cells(book: Gradebook, *fields: str) -> DataFrame:
    """Unpivot to one row per student and first-term homework with ``fields``, ``points`` and ``possible``."""
    array_exprs = {"points": "points", "possible": "coalesce(possible, array())"}
    return _unpivot(
        homework_points(book), book.items("homework", term=1), fields, **array_exprs
    )


def chapter_cells(book: Gradebook, *fields: str) -> DataFrame:
    """Unpivot to one row per student and chapter with ``fields`` and the raw ``cell`` value."""
    items = book.items("homework", term=2)
    return _unpivot(book.sheet("homework"), items, fields, cell=cells(items, "STRING"))


def coursework_items(book: Gradebook) -> list[SheetItem]:
    """Return all first-term coursework items in the array order used by ``coursework_scores``."""
    return book.items("classwork") + book.items("homework", term=1)


def coursework_scores(book: Gradebook) -> DataFrame:
    """Return one row per student in either sheet, with all first-term coursework ``scores``.

    A single aggregation takes the student's first row from each sheet and concatenates the scores.
    """
    homework_df = homework_scores(book).withColumnRenamed("scores", "homework")
    combined_df = union_by_name([_classwork_points(book), homework_df])
    combined_df = repartition_by_size(
        combined_df,
        STUDENT_KEY,
        _estimate_row_equivalents(book, "classwork")
        + _estimate_row_equivalents(book, "homework"),
    )

    def build_first_row_agg(kind: str) -> str:
        null_array_expr = (
            f"array_repeat(CAST(NULL AS DOUBLE), {len(book.items(kind, term=1))})"
        )
        return f"coalesce(min_by({kind}, row_no) FILTER (WHERE {kind} IS NOT NULL), {null_array_expr})"

    scores_expr = f"concat({_classwork_fractions(book, build_first_row_agg('classwork'))}, {build_first_row_agg('homework')})"
    return combined_df.groupBy(*STUDENT_KEY).agg(*agg_columns(scores=scores_expr))


def _estimate_row_equivalents(book: Gradebook, kind: str) -> int:
    """Estimate the memory footprint of a sheet's first-term data as a number of narrow rows."""
    return book.n_rows(f"{kind}_sheets") * (
        1 + len(book.items(kind, term=1)) // _CELLS_PER_ROW
    )


def _classwork_points(book: Gradebook) -> DataFrame:
    students_df = book.sheet("classwork").where(IS_SHEET_STUDENT)
    items = book.items("classwork")
    return students_df.selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(classwork=cells(items, "DOUBLE"))
    )


def _classwork_fractions(book: Gradebook, points_expr: str) -> str:
    return f"transform({points_expr}, won -> {score_fraction('won', literal(book.syllabus.classwork_points))})"


def _unpivot(
    df: DataFrame, items: Sequence[SheetItem], fields: Sequence[str], **array_exprs: str
) -> DataFrame:
    students_df = deduplicate_student_rows(
        df.selectExpr(*STUDENT_KEY, "row_no", *alias_exprs(**array_exprs))
    )
    exploded_df = students_df.selectExpr(
        "*", f"explode({index_array(range(len(items)))}) AS place"
    )
    return exploded_df.selectExpr(
        *STUDENT_KEY,
        *alias_exprs(**{field: item_field(items, field) for field in fields}),
        *alias_exprs(**{name: f"get({name}, place)" for name in array_exprs}),
    )
