"""Term and year reports with per-category grades and weighted overall grades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.numeric import is_above
from chalkline.functions.scores import strict_mean, weighted_sum
from chalkline.functions.sql import (
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
)
from chalkline.functions.text import first_name, has_two_parts, last_name
from chalkline.gradebook import assessments, coursework
from chalkline.gradebook.assessments import TERM_PREFIX, TERM_QUARTERS
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.gradebook.policy import CURRENT_POLICY, Policy
from chalkline.operators.ordered import sum_before, with_running_aggregates
from chalkline.operators.reshape import relocate

TERM1_COLUMNS = (
    *("q1_cwhw", "q1_quiz", "q1_test", "q1_overall"),
    *("q2_cwhw", "q2_quiz", "q2_test", "q2_overall"),
    *("ytd_cwhw", "ytd_quiz", "ytd_test", "exam", "ytd_overall"),
)
TERM2_COLUMNS = (
    *("q3_cwhw", "q3_quiz", "q3_overall"),
    *("q4_cwhw", "q4_quiz", "q4_overall"),
    *("sem2_cwhw", "sem2_quiz", "macro_exam", "sem2_overall"),
)
EXAM_COLUMN = {1: "exam", 2: "macro_exam"}

# Maps first-term column names to their names in the year report.
YEAR_COLUMN_RENAMES = {
    "ytd_cwhw": "sem1_cwhw",
    "ytd_quiz": "sem1_quiz",
    "ytd_test": "sem1_test",
    "exam": "micro_exam",
    "ytd_overall": "sem1_overall",
}


def period_weights(
    term: int, period: str, policy: Policy = CURRENT_POLICY
) -> dict[str, float]:
    """Return the non-zero weights for a period's grade by report column, excluding the exam."""
    weights = policy.term1 if term == 1 else policy.term2
    column_weights = {
        "participation": weights.participation,
        f"{period}_cwhw": weights.coursework,
        f"{period}_quiz": weights.quiz,
        f"{period}_test": weights.test,
    }
    return {column: weight for column, weight in column_weights.items() if weight}


def term_weights(term: int, policy: Policy = CURRENT_POLICY) -> dict[str, float]:
    """Return the non-zero weights for a term's grade by report column, including the exam."""
    exam_weight = (policy.term1 if term == 1 else policy.term2).exam
    exam_entry = {EXAM_COLUMN[term]: exam_weight} if exam_weight else {}
    return period_weights(term, TERM_PREFIX[term], policy) | exam_entry


def overall_grades(term: int, policy: Policy = CURRENT_POLICY) -> dict[str, str]:
    """Build a term's overall grade expressions. Quarters have no exam, so their weights are rescaled."""
    quarters = [f"q{quarter}" for quarter in TERM_QUARTERS[term]]
    quarter_exprs = {
        f"{q}_overall": strict_mean(period_weights(term, q, policy)) for q in quarters
    }
    return quarter_exprs | {
        f"{TERM_PREFIX[term]}_overall": weighted_sum(term_weights(term, policy))
    }


def pivot_term_scores(book: Gradebook, term: int) -> DataFrame:
    """Pivot a term's assessment scores for its roster (the students listed on its first quiz)."""
    scores_df = assessments.pivot_scores(book, book.catalog.of(term))
    return scores_df.where(book.catalog.first(term, "quiz").listed)


def term1_assessment_exprs(
    book: Gradebook, policy: Policy = CURRENT_POLICY
) -> dict[str, str]:
    """Build expressions over ``pivot_term_scores`` for all first-term categories except coursework."""
    return {
        "participation": literal(float(policy.participation)),
        **assessments.term1_quiz_means(book.catalog, policy),
        **assessments.term1_test_means(book.catalog, policy),
        "exam": assessments.score_of(book.catalog.first(1, "exam"), policy),
    }


def term1_assessment_grades(
    book: Gradebook, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return the first-term roster with grades for all categories except coursework."""
    return pivot_term_scores(book, 1).selectExpr(
        *STUDENT_KEY, *alias_exprs(**term1_assessment_exprs(book, policy))
    )


def term1_categories(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the first-term roster with unweighted category grades."""
    assessments_df = term1_assessment_grades(book, policy)
    return assessments_df.join(
        coursework.term1_coursework(book, policy), list(STUDENT_KEY), "left"
    )


def term1_grades(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Build the first-term report. Overall grades that depend on a missing category are null."""
    grades_df = term1_categories(book, policy).selectExpr(
        "*", *alias_exprs(**overall_grades(1, policy))
    )
    return grades_df.selectExpr(*STUDENT_KEY, "participation", *TERM1_COLUMNS)


def term2_categories(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the second-term roster with category grades after exam replacement.

    The exam score replaces a lower Q4 coursework grade, unless the student is on the incomplete
    homework list. For eligible students, ``q4_cwhw`` and ``sem2_cwhw`` are null if the exam or Q4
    coursework is missing. ``outcome`` records which case applied; ``q4_before`` and ``sem2_before``
    hold the grades before replacement.
    """
    assessments_df = pivot_term_scores(book, 2).selectExpr(
        *STUDENT_KEY,
        *alias_exprs(
            participation=literal(float(policy.participation)),
            **assessments.term2_quiz_means(book.catalog, policy),
            macro_exam=assessments.score_of(book.catalog.first(2, "exam"), policy),
        ),
    )
    coursework_df = coursework.term2_coursework(book).selectExpr(
        *STUDENT_KEY,
        "q3_cwhw",
        *alias_exprs(q4_before="q4_cwhw", sem2_before="sem2_cwhw"),
    )
    students_df = assessments_df.join(coursework_df, list(STUDENT_KEY), "left")
    students_df = book.with_listing(students_df, "incomplete_homework", "is_excluded")

    outcome_conditions = {
        "excluded": "is_excluded",
        "undefined": "macro_exam IS NULL OR q4_before IS NULL",
        "replaced": is_above("macro_exam", "q4_before"),
    }
    quarters = [chapter.quarter_no for chapter in book.chapters()]
    sem2_replacement_expr = strict_mean(
        {"q3_cwhw": quarters.count(3), "macro_exam": quarters.count(4)}
    )

    def apply_replacement(original_expr: str, replacement_expr: str) -> str:
        return f"IF(outcome = 'replaced', {replacement_expr}, IF(outcome = 'undefined', NULL, {original_expr}))"

    return students_df.selectExpr(
        "*", *alias_exprs(outcome=first_matching_label(outcome_conditions, "kept"))
    ).selectExpr(
        "*",
        *alias_exprs(
            q4_cwhw=apply_replacement("q4_before", "macro_exam"),
            sem2_cwhw=apply_replacement("sem2_before", sem2_replacement_expr),
        ),
    )


def term2_grades(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute the second-term grades, without list numbering."""
    grades_df = term2_categories(book, policy).selectExpr(
        "*", *alias_exprs(**overall_grades(2, policy))
    )
    return grades_df.selectExpr(*STUDENT_KEY, "participation", *TERM2_COLUMNS)


def exam_replacements(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return each student's exam replacement outcome, with coursework grades before and after."""
    return term2_categories(book, policy).selectExpr(
        *STUDENT_KEY,
        "outcome",
        "macro_exam",
        "q4_before",
        "q4_cwhw AS q4_after",
        "sem2_before",
        "sem2_cwhw AS sem2_after",
    )


def rename_to_year_columns(term1: DataFrame) -> DataFrame:
    """Select the first-term grades using the year report's column names."""
    column_mapping = {
        YEAR_COLUMN_RENAMES.get(column, column): column for column in TERM1_COLUMNS
    }
    return term1.selectExpr(*STUDENT_KEY, *alias_exprs(**column_mapping))


def join_terms(term1: DataFrame, term2: DataFrame) -> DataFrame:
    """Left join second-term grades onto first-term grades and add the mean of both terms."""
    term2_grades_df = term2.selectExpr(*STUDENT_KEY, "participation", *TERM2_COLUMNS)
    return (
        rename_to_year_columns(term1)
        .join(term2_grades_df, list(STUDENT_KEY), "left")
        .selectExpr(
            *STUDENT_KEY,
            "participation",
            *(YEAR_COLUMN_RENAMES.get(column, column) for column in TERM1_COLUMNS),
            *TERM2_COLUMNS,
            *alias_exprs(
                ytd_overall=strict_mean({"sem1_overall": 1, "sem2_overall": 1})
            ),
        )
    )


def year_grades(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute the year's grades from the source sheets, without list numbering."""
    return join_terms(term1_grades(book, policy), term2_grades(book, policy))


def with_split_names(students_df: DataFrame) -> DataFrame:
    """Add ``first_name`` and ``last_name`` columns directly after ``student_name``."""
    name_exprs = {
        "first_name": first_name("student_name"),
        "last_name": last_name("student_name"),
    }
    return relocate(
        students_df.selectExpr("*", *alias_exprs(**name_exprs)),
        list(name_exprs),
        after="student_name",
    )


def in_list_order(grades: DataFrame, sliced: bool | None = None) -> DataFrame:
    """Split names and number the students in each section by last name, nulls last.

    ``sliced`` indicates whether any section is too large for one task; pass ``None`` if unknown.
    """
    split_names_df = with_split_names(grades)
    numbered_df = with_running_aggregates(
        split_names_df.selectExpr("*", "last_name IS NULL AS is_single_name"),
        ["section_id"],
        ["is_single_name", "last_name", "student_name"],
        sliced=sliced,
        n_ahead=sum_before("1"),
    )
    non_key_cols = [
        column for column in split_names_df.columns if column not in STUDENT_KEY
    ]
    return numbered_df.selectExpr(
        *STUDENT_KEY, "CAST(n_ahead + 1 AS INT) AS list_no", *non_key_cols
    )


def count_roster_rows(roster_df: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) per section and per irregular name. Section totals have a null name.

    A name is irregular if it does not split into exactly a first and a last name.
    """
    names_expr = f"IF(NOT {has_two_parts('student_name')}, array(NULL, student_name), array(NULL))"
    exploded_df = roster_df.selectExpr(
        "section_id", f"explode({names_expr}) AS student_name"
    )
    return exploded_df.groupBy(*STUDENT_KEY).agg(*agg_columns(n_rows="count(*)"))
