"""Summary statistics and section and school-wide rankings from the year's grades."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.numeric import round_for_ranking
from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, struct
from chalkline.gradebook.book import STUDENT_KEY
from chalkline.operators import ordered
from chalkline.operators.joins import join_hot_salted
from chalkline.operators.rows import top_per_key
from chalkline.sources.workspace import materialize

PERIODS = ("q1", "q2", "sem1", "q3", "q4", "sem2", "ytd")


def grade_summary(year_df: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of grades per section and period."""
    grades_expr = array(
        struct(period_label=literal(p), grade=f"{p}_overall") for p in PERIODS
    )
    group_cols = ["section_id", "period_label"]
    students_df = materialize(
        year_df.selectExpr("section_id", *(f"{p}_overall" for p in PERIODS))
    )
    distribution_df = ordered.distribution(
        students_df.selectExpr("section_id", f"inline({grades_expr})"),
        group_cols,
        "grade",
        sliced=ordered.has_large_group(students_df, ["section_id"]),
    )
    return distribution_df.groupBy(*group_cols).agg(
        *agg_columns(
            n_students="sum(n_rows)",
            n_graded="max(n_values)",
            mean_grade="try_divide(sum(grade * n_rows), max(n_values))",
            min_grade="min(grade)",
            p25=ordered.quantile("grade", 0.25),
            p50=ordered.quantile("grade", 0.5),
            p75=ordered.quantile("grade", 0.75),
            max_grade="max(grade)",
        )
    )


def ranks(year_df: DataFrame) -> DataFrame:
    """Rank graded students within their section and school-wide, handling ties like SQL ``RANK``.

    Ranks are computed as running counts over distinct grades. The whole school is treated as an
    extra group with a null ``section_id``, and is always sliced to avoid a single-task bottleneck.
    """
    graded_df = year_df.selectExpr(
        *STUDENT_KEY,
        "ytd_overall",
        *alias_exprs(grade=round_for_ranking("ytd_overall")),
    )
    graded_df = materialize(graded_df).where("grade IS NOT NULL")
    counts_df = (
        graded_df.selectExpr("explode(array(section_id, NULL)) AS section_id", "grade")
        .groupBy("section_id", "grade")
        .agg(*agg_columns(n_students="count(*)"))
    )
    running_counts_df = ordered.with_running_aggregates(
        counts_df,
        ["section_id"],
        ["grade"],
        sliced=True,
        n_higher=ordered.sum_after("n_students"),
        n_all=ordered.group_sum("n_students"),
    )
    section_ranks_df = running_counts_df.where("section_id IS NOT NULL").selectExpr(
        "section_id", "grade", "n_higher + 1 AS section_rank"
    )
    school_ranks_df = running_counts_df.where("section_id IS NULL").selectExpr(
        "grade",
        "n_higher + 1 AS overall_rank",
        "(n_all - n_higher) / n_all AS share_at_or_below",
    )
    student_key_sql = ", ".join(STUDENT_KEY)
    ranked_df = join_hot_salted(
        graded_df, section_ranks_df, ["section_id", "grade"], spread_by=student_key_sql
    )
    ranked_df = join_hot_salted(
        ranked_df, school_ranks_df, ["grade"], spread_by=student_key_sql
    )
    return ranked_df.selectExpr(
        *STUDENT_KEY, "ytd_overall", "section_rank", "overall_rank", "share_at_or_below"
    )


def steepest_declines(year_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` students per section with the largest quarter-over-quarter grade decline."""

    def build_decline_struct(quarter: int) -> str:
        previous_col = f"q{quarter - 1}_overall"
        current_col = f"q{quarter}_overall"
        return struct(
            size=round_for_ranking(f"{previous_col} - {current_col}"),
            earliness=str(-quarter),
            quarter_no=str(quarter),
            grade_before=previous_col,
            grade_after=current_col,
        )

    max_decline_expr = (
        f"array_max({array(build_decline_struct(quarter) for quarter in (2, 3, 4))})"
    )
    # The generator blocks predicate pushdown, which would duplicate the report's grade expressions.
    declines_df = year_df.selectExpr(
        *STUDENT_KEY, f"inline(array({max_decline_expr}))"
    ).where("size > 0")
    top_declines_df = top_per_key(
        declines_df, ["section_id"], ["size DESC", "student_name"], top_n, "fall_rank"
    )
    return top_declines_df.selectExpr(
        *STUDENT_KEY, "fall_rank", "quarter_no", "grade_before", "grade_after"
    )
