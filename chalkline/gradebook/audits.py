"""Data quality checks for sheet issues that would fail grading or silently distort grades."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import round_for_ranking
from chalkline.functions.scores import is_number, typed_number
from chalkline.functions.sql import (
    matching_labels,
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
    is_in,
)
from chalkline.functions.text import has_two_parts
from chalkline.gradebook import sheets
from chalkline.gradebook.assessments import unpivot_scores_expr, pivot_scores
from chalkline.gradebook.book import (
    IS_ASSESSED_STUDENT,
    IS_SHEET_STUDENT,
    IS_TOTALS_ROW,
    SCORE_KEY,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.gradebook.catalog import Catalog
from chalkline.gradebook.syllabus import MISSING_TOKENS, REVIEW_CYCLE, SheetItem
from chalkline.operators.joins import join_salted
from chalkline.operators.rows import (
    repartition_by_size,
    first_per_key,
    flag_duplicates,
    union_by_name,
)
from chalkline.sources.workspace import materialize_parquet

SHEET_KINDS = ("assessment", "classwork", "homework")
SHEET_ROW_KEY = ("section_id", "sheet_kind", "tab", "row_no")
ISSUE_KEY = (*SHEET_ROW_KEY, "issue")


def keyed_sheet_rows(book: Gradebook, kind: str) -> DataFrame:
    """Return the rows of one sheet kind with all ``SHEET_ROW_KEY`` columns present."""
    if kind == "assessment":
        return book.assessment_rows.selectExpr(
            "*", *alias_exprs(sheet_kind=literal(kind))
        )
    return book.sheet(kind).selectExpr(
        "*", *alias_exprs(sheet_kind=literal(kind), tab=literal(kind))
    )


def ignored_rows(
    book: Gradebook, sheet_kinds: Sequence[str] = SHEET_KINDS
) -> DataFrame:
    """Find rows excluded from grading: null names, and duplicates after a name's first row per tab."""
    return _find_issues(book, {kind: {} for kind in sheet_kinds})


def find_sheet_issues(book: Gradebook) -> DataFrame:
    """Validate all sheets and return one row per sheet row and issue."""
    is_known_tab = is_in("tab", [item.tab for item in book.catalog])
    is_irregular_name = f"NOT {has_two_parts('student_name')}"
    classwork_cells = sheets.cells(book.items("classwork"), "DOUBLE")
    homework_cells = sheets.cells(book.items("homework"), "STRING")
    is_negative = f"startswith(cell, '-') AND {typed_number('cell')} < 0"
    is_unparseable = f"cell != {literal(MISSING_TOKENS[1])} AND NOT {is_number('cell')}"

    def build_student_rules(is_student: str, **rules: str) -> dict[str, str]:
        rules["unsplittable_name"] = is_irregular_name
        return {
            issue: f"{is_student} AND {condition}" for issue, condition in rules.items()
        }

    rules_by_kind = {
        "assessment": {
            "unknown_tab": f"NOT {is_known_tab}",
            **build_student_rules(IS_ASSESSED_STUDENT, negative_score="score < 0"),
        },
        "classwork": build_student_rules(
            IS_SHEET_STUDENT, negative_score=f"array_min({classwork_cells}) < 0"
        ),
        "homework": build_student_rules(
            IS_SHEET_STUDENT,
            negative_score=f"exists({homework_cells}, cell -> {is_negative})",
            unreadable_cell=f"exists({homework_cells}, cell -> {is_unparseable})",
        ),
    }
    return _find_issues(book, rules_by_kind)


def unknown_tabs(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count rows per section and tab for tabs missing from the catalog, which are never graded."""
    unknown_df = df.where(f"NOT {is_in('tab', [item.tab for item in catalog])}")
    return unknown_df.groupBy("section_id", "tab").agg(
        *agg_columns(n_rows="count(DISTINCT row_no)")
    )


def homework_totals(book: Gradebook) -> DataFrame:
    """Count totals rows, conflicts, distinct review totals and unscorable cells per section."""
    items = book.items("homework", term=1)
    review_indices = [
        index for index, item in enumerate(items) if item.cycle_no == REVIEW_CYCLE
    ]
    review_totals = sheets.scores_at(sheets.index_array(review_indices), "possible")
    is_unscorable = (
        "(won, place) -> won IS NOT NULL AND coalesce(get(possible, place), 0) = 0"
    )

    totals_df = book.sheet("homework").where(IS_TOTALS_ROW)
    totals_rows_df = totals_df.selectExpr(
        "section_id", "row_no", "1 AS n_totals_rows"
    ).distinct()
    conflicts_df = (
        totals_df.selectExpr(
            "section_id",
            f"posexplode({sheets.parse_homework_points(items)}) (place, total)",
        )
        .groupBy("section_id", "place")
        .agg(*agg_columns(n_conflicts="IF(min(total) < max(total), 1, 0)"))
    )
    review_counts_df = sheets.possible_points(book).selectExpr(
        "section_id",
        *alias_exprs(n_review_totals=f"size(array_distinct({review_totals}))"),
    )
    students_df = sheets.homework_points(book).selectExpr(
        *STUDENT_KEY,
        "row_no",
        *alias_exprs(n_unscorable=f"size(filter(points, {is_unscorable}))"),
    )
    sections_df = book.sheet("homework").selectExpr("section_id")

    metric_dfs = [sections_df, totals_rows_df, conflicts_df, review_counts_df]
    combined_df = union_by_name(
        [*metric_dfs, first_per_key(students_df, STUDENT_KEY, ["row_no"])]
    )
    count_cols = ("n_totals_rows", "n_conflicts", "n_review_totals", "n_unscorable")
    agg_exprs = {col_name: f"coalesce(sum({col_name}), 0)" for col_name in count_cols}
    return combined_df.groupBy("section_id").agg(*agg_columns(**agg_exprs))


def profile_cells(homework_df: DataFrame, items: Sequence[SheetItem]) -> DataFrame:
    """Count null, numeric and unparseable student cells and sum the points per section and column."""
    cells_df = homework_df.selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(cells=sheets.cells(items, "STRING"))
    )
    return (
        sheets.deduplicate_student_rows(cells_df)
        .selectExpr("section_id", "posexplode(cells) AS (place, cell)")
        .selectExpr("*", *alias_exprs(points=typed_number("cell")))
        .groupBy("section_id", "place")
        .agg(
            *agg_columns(
                column_label=sheets.item_field(items, "header"),
                term=sheets.item_field(items, "term"),
                n_missing="count(*) - count(cell)",
                n_numbers="count(points)",
                n_unreadable="count(cell) - count(points)",
                points_sum="coalesce(sum(points), 0D)",
            )
        )
        .drop("place")
    )


def find_unreconciled_scores(book: Gradebook, tolerance: float = 0.005) -> DataFrame:
    """Find scores that do not reconcile with the raw points, such as a percentage entered as 85.

    The expected score is the points times the tab's ``Multiplier``, divided by its ``Total``.
    """
    join_keys = ["section_id", "tab"]
    known_tabs_df = book.assessment_rows.where(
        is_in("tab", [item.tab for item in book.catalog])
    )

    def build_points_expr(label: str) -> str:
        return f"min_by(points, row_no) FILTER (WHERE student_name = {literal(label)})"

    scales = known_tabs_df.where(f"NOT ({IS_ASSESSED_STUDENT})").groupBy(*join_keys)
    scales = scales.agg(
        *agg_columns(
            total=build_points_expr("Total"), multiplier=build_points_expr("Multiplier")
        )
    )
    scores = known_tabs_df.where(IS_ASSESSED_STUDENT).groupBy(*SCORE_KEY)
    scores = scores.agg(
        *agg_columns(points="min_by(points, row_no)", score="min_by(score, row_no)")
    )
    expected_score = "IF(total > 0, points * coalesce(multiplier, 1) / total, NULL)"
    is_mismatch = (
        f"{round_for_ranking('abs(score - expected_score)')} > {literal(tolerance)}"
    )
    issue_rules = {
        "score_missing": "points IS NOT NULL AND score IS NULL",
        "points_missing": "points IS NULL AND score IS NOT NULL",
        "no_full_marks": "points IS NOT NULL AND expected_score IS NULL",
        "no_multiplier": f"multiplier IS NULL AND {is_mismatch}",
        "mismatch": is_mismatch,
    }
    return (
        join_salted(scores, scales, join_keys, spread_by="student_name", how="left")
        .selectExpr("*", *alias_exprs(expected_score=expected_score))
        .selectExpr(
            *SCORE_KEY,
            *alias_exprs(issue=first_matching_label(issue_rules)),
            *("score", "expected_score", "coalesce(score > 1, false) AS is_capped"),
        )
        .where("issue IS NOT NULL")
    )


def roster_gaps(book: Gradebook) -> DataFrame:
    """Find off-roster students on each tab, and roster students with no row or a null score."""
    items = list(book.catalog)
    unpivot_expr = unpivot_scores_expr(
        items,
        "tab",
        is_listed=lambda item: item.listed,
        on_roster=lambda item: book.catalog.roster_tab(item).listed,
    )
    gap_rules = {
        "off_roster": "is_listed AND NOT on_roster",
        "absent": "on_roster AND NOT is_listed",
        "blank": "on_roster AND score IS NULL",
    }
    return (
        pivot_scores(book, items)
        .selectExpr(*STUDENT_KEY, unpivot_expr)
        .selectExpr(
            *SCORE_KEY, *alias_exprs(gap_kind=first_matching_label(gap_rules)), "score"
        )
        .where("gap_kind IS NOT NULL")
    )


def find_roster_changes(book: Gradebook) -> DataFrame:
    """Find students who are on only one term's roster and therefore get no year grade."""
    catalog = book.catalog
    in_term1 = catalog.first(1, "quiz").listed
    in_term2 = catalog.first(2, "quiz").listed

    def count_scores(term: int) -> str:
        return " + ".join(
            f"IF({item.score} IS NULL, 0L, 1L)" for item in catalog.of(term)
        )

    return (
        pivot_scores(book, list(catalog))
        .where(f"{in_term1} != {in_term2}")
        .selectExpr(
            *STUDENT_KEY,
            *alias_exprs(
                change_kind=f"IF({in_term1}, 'left', 'joined')",
                n_term1_scores=count_scores(1),
                n_term2_scores=count_scores(2),
            ),
        )
    )


def _find_issues(
    book: Gradebook, rules_by_kind: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Find null names, duplicate names and row-level rule violations in the given sheet kinds.

    Each table is scanned once, materializing only the row keys, names and row-level issues.
    """

    def apply_rules(kind: str) -> DataFrame:
        issue_labels = matching_labels(
            {"blank_name": "student_name IS NULL", **rules_by_kind[kind]}
        )
        issue_cols = alias_exprs(issues=f"nullif(concat_ws(' ', {issue_labels}), '')")
        return keyed_sheet_rows(book, kind).selectExpr(
            *SHEET_ROW_KEY, "student_name", *issue_cols
        )

    checked_df = materialize_parquet(
        union_by_name(map(apply_rules, rules_by_kind)), "sheet-rows"
    )
    dedup_keys = ["section_id", "sheet_kind", "tab", "student_name"]
    invalid_df = flag_duplicates(checked_df, dedup_keys, "row_no", "is_later").where(
        "is_later OR issues != ''"
    )
    issues_expr = (
        "split(concat_ws(' ', issues, IF(is_later, 'repeated_name', NULL)), ' ')"
    )
    issues_df = invalid_df.selectExpr(
        *SHEET_ROW_KEY, f"explode({issues_expr}) AS issue", "student_name"
    )
    return repartition_by_size(issues_df, SHEET_ROW_KEY, checked_df.count()).distinct()
