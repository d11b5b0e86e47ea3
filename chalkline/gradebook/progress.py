"""First-term coursework trends per student, computed before any scores are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chalkline.functions.numeric import array_sum
from chalkline.functions.sql import array, literal, agg_columns, alias_exprs
from chalkline.gradebook import sheets
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.gradebook.syllabus import REVIEW_CYCLE
from chalkline.operators.joins import join_salted
from chalkline.sources.workspace import materialize


def missing_work_streaks(book: Gradebook, min_days: int = 3) -> DataFrame:
    """Return each student's maximal streaks of at least ``min_days`` class days with no points.

    Days with no recorded points for the whole section are not class days and do not break a streak.
    """
    items = sorted(
        book.items("classwork"), key=lambda item: (item.cycle_no, item.day_no)
    )
    points_df = book.sheet("classwork").selectExpr(
        *STUDENT_KEY, "row_no", *alias_exprs(points=sheets.cells(items, "DOUBLE"))
    )
    students_df = sheets.deduplicate_student_rows(points_df)
    class_days_expr = array(
        f"IF(count(points[{idx}]) > 0, {idx}, NULL)" for idx in range(len(items))
    )
    class_days_df = students_df.groupBy("section_id").agg(
        *agg_columns(days=f"array_compact({class_days_expr})")
    )

    def build_streak_boundaries(offset_sign: str) -> str:
        is_boundary = f"is_missed AND get(missed, day {offset_sign} 1) IS NOT TRUE"
        return f"array_compact(transform(missed, (is_missed, day) -> IF({is_boundary}, day, NULL)))"

    return (
        join_salted(
            students_df,
            class_days_df,
            ["section_id"],
            spread_by="student_name",
            how="left",
        )
        .selectExpr(
            "*", "transform(days, place -> coalesce(points[place], 0) = 0) AS missed"
        )
        .selectExpr(
            *STUDENT_KEY,
            "days",
            *alias_exprs(
                first_day=build_streak_boundaries("-"),
                last_day=build_streak_boundaries("+"),
            ),
        )
        .selectExpr(*STUDENT_KEY, "days", "inline(arrays_zip(first_day, last_day))")
        .where(f"last_day - first_day + 1 >= {int(min_days)}")
        .selectExpr(
            *STUDENT_KEY,
            *alias_exprs(
                first_item=sheets.item_field(items, "column", "days[first_day]"),
                last_item=sheets.item_field(items, "column", "days[last_day]"),
                n_days="last_day - first_day + 1",
                is_open="last_day = size(days) - 1",
            ),
        )
    )


def progress_by_cycle(book: Gradebook) -> DataFrame:
    """Return the cycle mean, running mean and section mean for each student and cycle."""
    items = sheets.coursework_items(book)
    cycles = sorted({item.cycle_no for item in items} - {REVIEW_CYCLE})
    indices_by_cycle = [
        [idx for idx, item in enumerate(items) if item.cycle_no == c] for c in cycles
    ]
    cycle_stats_exprs = alias_exprs(
        counts=f"transform({literal(indices_by_cycle)}, cycle -> {sheets.count_at('cycle')})",
        totals=f"transform({literal(indices_by_cycle)}, cycle -> {sheets.sum_at('cycle')})",
    )
    students_df = materialize(
        sheets.coursework_scores(book).selectExpr(*STUDENT_KEY, *cycle_stats_exprs)
    )
    means_expr = array(
        f"try_divide(sum(totals[{c}]), sum(counts[{c}]))" for c in range(len(cycles))
    )
    section_means_df = students_df.groupBy("section_id").agg(
        *agg_columns(section_means=means_expr)
    )

    def build_running_sum(array_col: str) -> str:
        return array_sum(f"slice({array_col}, 1, place + 1)")

    return (
        join_salted(
            students_df, section_means_df, ["section_id"], spread_by="student_name"
        )
        .selectExpr("*", f"posexplode({literal(cycles)}) AS (place, cycle_no)")
        .selectExpr(
            *STUDENT_KEY,
            "cycle_no",
            *alias_exprs(
                n_scores="CAST(counts[place] AS BIGINT)",
                cycle_mean="try_divide(totals[place], counts[place])",
                running_mean=f"try_divide({build_running_sum('totals')}, {build_running_sum('counts')})",
                section_mean="section_means[place]",
            ),
        )
    )
