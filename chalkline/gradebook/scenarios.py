"""What-if analysis: provisional grades, exam targets, and policy and syllabus comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import is_above, is_below
from chalkline.functions.scores import skipping_mean, non_null_weight, weighted_sum
from chalkline.functions.sql import (
    matching_labels,
    array,
    first_matching_label,
    literal,
    alias_exprs,
)
from chalkline.gradebook import coursework, reports, revisions
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.gradebook.policy import CURRENT_POLICY, Policy, PolicyError
from chalkline.gradebook.syllabus import Syllabus
from chalkline.operators.rows import union_by_name


def provisional_grades(
    term1_df: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute each student's weighted mean over non-null categories and list the missing ones."""
    weights = reports.term_weights(1, policy)
    missing_expr = matching_labels({column: f"{column} IS NULL" for column in weights})
    return term1_df.selectExpr(
        *STUDENT_KEY,
        *alias_exprs(
            weight_present=non_null_weight(weights),
            provisional_overall=skipping_mean(weights),
            missing_parts=f"concat_ws(',', {missing_expr})",
        ),
    )


def exam_targets(
    term1_df: DataFrame,
    target_percents: Sequence[int] = (70, 80, 90),
    policy: Policy = CURRENT_POLICY,
) -> DataFrame:
    """Compute the exam score each student needs for each target, given their non-exam grades."""
    if not policy.term1.exam:
        raise PolicyError("the exam has no weight, so no exam score changes a grade")
    cap = policy.score_cap
    outlook_conditions = {
        "unknown": "banked IS NULL",
        "secured": f"NOT {is_above('needed', '0')}",
        "out_of_reach": "false" if cap is None else is_above("needed", literal(cap)),
    }
    pre_exam_total_expr = weighted_sum(reports.period_weights(1, "ytd", policy))
    required_score_expr = (
        f"(target_percent / 100D - banked) / {literal(policy.term1.exam)}"
    )
    return (
        term1_df.selectExpr(*STUDENT_KEY, *alias_exprs(banked=pre_exam_total_expr))
        .selectExpr(
            *STUDENT_KEY,
            f"explode({literal(list(target_percents))}) AS target_percent",
            "banked",
        )
        .selectExpr("*", *alias_exprs(needed=required_score_expr))
        .selectExpr(
            "*",
            *alias_exprs(
                outlook=first_matching_label(outlook_conditions, otherwise="reachable")
            ),
        )
        .selectExpr(
            "* EXCEPT (needed)",
            "CASE outlook WHEN 'secured' THEN 0D WHEN 'reachable' THEN needed END AS needed_score",
        )
    )


def compare_policies(
    book: Gradebook, baseline: Policy, alternatives: Sequence[Policy]
) -> DataFrame:
    """Compute each student's first-term grade under each policy and compare it to the baseline.

    The sheets are read and shuffled once; each policy only adds row-level expressions.
    """
    policies = [baseline, *alternatives]
    names = [policy.name for policy in policies]
    if len(set(names)) < len(names):
        raise PolicyError(f"policies to compare need different names: {names}")

    def build_overall_expr(policy: Policy) -> str:
        grade_exprs = reports.term1_assessment_exprs(book, policy)
        grade_exprs["ytd_cwhw"] = coursework.mean_after_drops("ytd", policy)
        weights = reports.term_weights(1, policy)
        return weighted_sum(
            {grade_exprs[column]: weight for column, weight in weights.items()}
        )

    movement_conditions = {
        "up": is_above("policy_overall", "overalls[0]"),
        "down": is_below("policy_overall", "overalls[0]"),
        "same": "policy_overall + overalls[0] IS NOT NULL",
    }
    return (
        reports.pivot_term_scores(book, 1)
        .join(coursework.aggregate_coursework(book), list(STUDENT_KEY), "left")
        .selectExpr(
            *STUDENT_KEY,
            *alias_exprs(overalls=array(map(build_overall_expr, policies))),
        )
        .selectExpr("*", "posexplode_outer(overalls) AS (place, policy_overall)")
        .selectExpr(
            *STUDENT_KEY,
            f"{literal(names)}[place] AS policy_name",
            "policy_overall",
            *alias_exprs(movement=first_matching_label(movement_conditions)),
        )
    )


def compare_syllabi(
    book: Gradebook, syllabi: Sequence[Syllabus], policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Compute the year's overall grades and recoverable correction points under each syllabus."""
    periods = ("q1", "q2", "sem1", "q3", "q4", "sem2", "ytd")

    def compute_grades(syllabus_book: Gradebook) -> DataFrame:
        recoverable_df = revisions.recoverable_points(
            revisions.revision_credit(syllabus_book)
        )
        grades_df = reports.year_grades(syllabus_book, policy).join(
            recoverable_df, list(STUDENT_KEY), "left"
        )
        return grades_df.selectExpr(
            *STUDENT_KEY,
            *alias_exprs(syllabus_name=literal(syllabus_book.syllabus.name)),
            *(f"{period}_overall" for period in periods),
            "points_back",
        )

    return union_by_name(compute_grades(book.under(syllabus)) for syllabus in syllabi)
