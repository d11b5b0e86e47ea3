"""Intermediate steps of the grading pipeline, exposed as queries for tracing a grade's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.scores import strict_mean_agg
from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.gradebook import assessments, coursework, facts, reports
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.jobs.reports import report_table
from chalkline.operators.reshape import pivot_means, relocate
from chalkline.sources.workspace import new_folder


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the first-term roster's participation and exam grades, which need no averaging."""
    gradebook = Gradebook.read(spark, folder)
    return reports.term1_assessment_grades(gradebook).select(
        *STUDENT_KEY, "participation", "exam"
    )


def align_to_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each first-term quiz score for students on the first quiz's roster, null if missing."""
    return assessments.roster_scores_long(
        Gradebook.read(spark, folder), 1, "quiz"
    ).drop("weight")


def partition_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Add each student's strict term mean and null-skipping quarter mean to first-term quiz scores."""
    partition_key = ", ".join(STUDENT_KEY)
    return align_to_roster(spark, folder).selectExpr(
        "*",
        *alias_exprs(
            term_mean=strict_mean_agg(
                "score", over=f"OVER (PARTITION BY {partition_key})"
            ),
            quarter_mean=f"avg(score) OVER (PARTITION BY {partition_key}, quarter_no)",
        ),
    )


def drop_if_below_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the first-term quiz scores that the first-quiz rule drops."""
    return assessments.flag_dropped_quizzes(Gradebook.read(spark, folder))


def weighted_item_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's weighted second-term quiz mean and total weight per quarter."""
    scores = assessments.roster_scores_long(Gradebook.read(spark, folder), 2, "quiz")
    aggregates = agg_columns(
        total_weight="sum(weight)", mean_score=strict_mean_agg("score", "weight")
    )
    return scores.groupBy(*STUDENT_KEY, "quarter_no").agg(*aggregates)


def mean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's test mean per quarter, or null if any of its tests is missing."""
    scores = assessments.roster_scores_long(Gradebook.read(spark, folder), 1, "test")
    aggregates = agg_columns(
        n_missing="count_if(score IS NULL)", mean_score=strict_mean_agg("score")
    )
    return scores.groupBy(*STUDENT_KEY, "quarter_no").agg(*aggregates)


def mean_skip_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each student's classwork mean per quarter before any drops, ignoring nulls."""
    by_quarter = facts.classwork_facts(Gradebook.read(spark, folder)).groupBy(
        *STUDENT_KEY, "quarter_no"
    )
    return by_quarter.agg(
        *agg_columns(n_scores="count(score)", mean_score="avg(score)")
    )


def pivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each student's unweighted quiz means by quarter, before roster alignment or drops."""
    quizzes = facts.assessment_facts(Gradebook.read(spark, folder)).where(
        "category = 'quiz'"
    )
    return pivot_means(
        quizzes,
        STUDENT_KEY,
        "score",
        by="quarter_no",
        choices=(1, 2, 3, 4),
        name="q{}_quiz",
    )


def rank_first(spark: SparkSession, folder: str) -> DataFrame:
    """Rank homework per student and cycle, with nulls last and ties broken by column order."""
    return coursework.rank_homework(Gradebook.read(spark, folder))


def count_stable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the students, school-wide, for whom another pass would drop no more scores."""
    return coursework.check_convergence(Gradebook.read(spark, folder))


def join_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Join all first-term category grades to the quiz roster, before weighting."""
    return reports.term1_categories(Gradebook.read(spark, folder))


def weighted_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-term grade with the five components of its weighted sum."""
    grades = reports.term1_grades(Gradebook.read(spark, folder))
    return grades.selectExpr(*STUDENT_KEY, *reports.term_weights(1), "ytd_overall")


def partial_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Q1 and Q2 grades, with the weights renormalised to exclude the exam."""
    grades = reports.term1_grades(Gradebook.read(spark, folder))
    return grades.selectExpr(*STUDENT_KEY, "q1_overall", "q2_overall")


def replace_if_better(spark: SparkSession, folder: str) -> DataFrame:
    """Return Q4 coursework grades before and after applying the exam replacement rule."""
    grades = reports.term2_categories(Gradebook.read(spark, folder))
    return grades.selectExpr(
        *STUDENT_KEY, "is_excluded", "macro_exam", "q4_before", "q4_cwhw"
    )


def blend_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return Q3 and Q4 coursework grades and their second-term mean, weighted by chapter count."""
    grades = reports.term2_categories(Gradebook.read(spark, folder))
    return grades.selectExpr(*STUDENT_KEY, "q3_cwhw", "q4_cwhw", "sem2_cwhw")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rename the first-term grade columns to match the year report's schema."""
    return reports.rename_to_year_columns(
        reports.term1_grades(Gradebook.read(spark, folder))
    )


def join_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Join second-term grades to first-term grades, excluding students new in the second term."""
    return reports.year_grades(Gradebook.read(spark, folder))


def relocate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return second-term grades with the overall grade columns moved after the student name."""
    grades = reports.term2_grades(Gradebook.read(spark, folder))
    return relocate(grades, list(reports.overall_grades(2)), after="student_name")


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each section's second-term roster, numbered and sorted by last name."""
    roster = assessments.pivot_roster_scores(Gradebook.read(spark, folder), 2, "quiz")
    return reports.in_list_order(roster.select(*STUDENT_KEY)).orderBy(
        "section_id", "list_no"
    )


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first-term grades by section and read them back."""
    table = report_table(spark, new_folder(spark, "report"), "term1")
    table.replace(reports.term1_grades(Gradebook.read(spark, folder)))
    return table.read()
