"""Second-term quiz corrections: recoverable points and which quizzes to correct."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.numeric import is_above, round_for_ranking
from chalkline.functions.sql import literal, agg_columns, alias_exprs
from chalkline.gradebook.assessments import unpivot_scores_expr, pivot_roster_scores
from chalkline.gradebook.book import STUDENT_KEY, Gradebook

_STUDENT_WINDOW = f"PARTITION BY {', '.join(STUDENT_KEY)}"


def revision_credit(book: Gradebook) -> DataFrame:
    """Rank each roster student's quizzes by the points a correction could recover."""
    students_df = book.with_listing(
        pivot_roster_scores(book, 2, "quiz"), "one_correction", "is_reduced"
    )
    unpivot_expr = unpivot_scores_expr(
        book.catalog.of(2, "quiz"), "tab", "item_ord", "quarter_no", "weight"
    )
    order_by = f"{round_for_ranking('points_back')} DESC NULLS LAST, item_ord"
    syllabus = book.syllabus
    points_back_expr = (
        f"weight * (1 - score) / {literal(syllabus.lost_points_per_point_back)}"
    )
    correction_limit_expr = (
        f"IF(is_reduced, {syllabus.reduced_corrections}, {syllabus.usual_corrections})"
    )
    return (
        students_df.selectExpr(*STUDENT_KEY, "is_reduced", unpivot_expr)
        .selectExpr("*", *alias_exprs(points_back=points_back_expr))
        .selectExpr(
            *STUDENT_KEY,
            "tab",
            "quarter_no",
            "score",
            "points_back",
            *alias_exprs(
                credit_rank=f"row_number() OVER ({_STUDENT_WINDOW} ORDER BY {order_by})",
                n_corrections=correction_limit_expr,
            ),
        )
    )


def revision_plan(credit_df: DataFrame, quarter_no: int) -> DataFrame:
    """Select a quarter's top corrections from ``revision_credit``, up to each student's limit."""
    return (
        credit_df.where(
            f"quarter_no = {int(quarter_no)} AND {is_above('points_back', '0')}"
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({_STUDENT_WINDOW} ORDER BY credit_rank) AS pick_no",
        )
        .where("pick_no <= n_corrections")
        .selectExpr(*STUDENT_KEY, "tab", "pick_no", "score", "points_back")
    )


def recoverable_points(credit_df: DataFrame) -> DataFrame:
    """Sum each student's recoverable points from ``revision_credit``, within their correction limit."""
    allowed_df = credit_df.where("credit_rank <= n_corrections")
    return allowed_df.groupBy(*STUDENT_KEY).agg(
        *agg_columns(points_back="sum(points_back)")
    )
