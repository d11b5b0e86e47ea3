"""Quiz, test and exam grades.

Grades are computed from a pivoted score table with one row per student and two columns per
assessment. A single aggregation pivots any number of tabs and deduplicates student names, so
roster checks, drop rules and means are all row-level expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from chalkline.functions.numeric import is_below
from chalkline.functions.scores import cap_score, skipping_mean, strict_mean
from chalkline.functions.sql import (
    array,
    first_matching_label,
    literal,
    agg_columns,
    alias_exprs,
    is_in,
    struct,
)
from chalkline.gradebook.book import (
    IS_ASSESSED_STUDENT,
    SCORE_KEY,
    STUDENT_KEY,
    Gradebook,
)
from chalkline.gradebook.catalog import Assessment, Catalog, tab_fields
from chalkline.gradebook.policy import CURRENT_POLICY, Policy, QuizDropRule
from chalkline.operators.rows import repartition_by_size

TERM_QUARTERS = {1: (1, 2), 2: (3, 4)}
TERM_PREFIX = {1: "ytd", 2: "sem2"}


def filter_student_rows(df: DataFrame, items: Sequence[Assessment]) -> DataFrame:
    """Filter to the student rows on the given assessments' tabs."""
    return df.where(
        f"{is_in('tab', [item.tab for item in items])} AND {IS_ASSESSED_STUDENT}"
    )


def counted_scores(
    df: DataFrame, items: Sequence[Assessment], policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Keep the first row per student and tab, with ``row_no``, ``raw_score`` and capped ``score``."""
    first_rows = repartition_by_size(filter_student_rows(df, items), SCORE_KEY).groupBy(
        *SCORE_KEY
    )
    first_rows = first_rows.agg(
        *agg_columns(row_no="min(row_no)", raw_score="min_by(score, row_no)")
    )
    return first_rows.selectExpr(
        "*", *alias_exprs(score=cap_score("raw_score", policy.score_cap))
    )


def pivot_scores(book: Gradebook, items: Sequence[Assessment]) -> DataFrame:
    """Pivot the given tabs to one row per student, with ``score`` and ``row_no`` columns per tab."""
    agg_exprs = {}
    for item in items:
        agg_exprs[item.score] = (
            f"min_by(score, row_no) FILTER (WHERE slot = {item.slot})"
        )
        agg_exprs[item.row_no] = f"min(row_no) FILTER (WHERE slot = {item.slot})"
    scores_df = filter_student_rows(book.assessment_rows, items).selectExpr(
        "*", *tab_fields(items, "slot")
    )
    repartitioned_df = repartition_by_size(
        scores_df, STUDENT_KEY, book.n_rows("assessment_rows")
    )
    return repartitioned_df.groupBy(*STUDENT_KEY).agg(*agg_columns(**agg_exprs))


def roster_rows(book: Gradebook, term: int) -> DataFrame:
    """Return the term's report roster: the students on its first quiz, including duplicates."""
    return filter_student_rows(
        book.assessment_rows, [book.catalog.first(term, "quiz")]
    ).select(*STUDENT_KEY)


def pivot_roster_scores(book: Gradebook, term: int, category: str) -> DataFrame:
    """Pivot a category's scores for the term, keeping only students on its first tab."""
    scores_df = pivot_scores(book, book.catalog.of(term, category))
    return scores_df.where(book.catalog.first(term, category).listed)


def score_of(item: Assessment, policy: Policy = CURRENT_POLICY) -> str:
    """Build the score expression for ``item`` with the policy's cap applied."""
    return cap_score(item.score, policy.score_cap)


def unpivot_scores_expr(
    items: Sequence[Assessment], *fields: str, **extra_cols: Callable[[Assessment], str]
) -> str:
    """Build a SQL generator that unpivots scores to one row per assessment, including nulls.

    Each row has the capped ``score``, the catalog's ``fields`` and one column per function in
    ``extra_cols``.
    """
    score_structs = [
        struct(
            **{field: item.constant(field) for field in fields},
            score=score_of(item),
            **{name: build_expr(item) for name, build_expr in extra_cols.items()},
        )
        for item in items
    ]
    return f"inline({array(score_structs)})"


def roster_scores_long(book: Gradebook, term: int, category: str) -> DataFrame:
    """Unpivot ``pivot_roster_scores`` to one row per student and assessment, including nulls."""
    unpivot_expr = unpivot_scores_expr(
        book.catalog.of(term, category), "tab", "quarter_no", "weight"
    )
    return pivot_roster_scores(book, term, category).selectExpr(
        *STUDENT_KEY, unpivot_expr
    )


def is_first_quiz_dropped(catalog: Catalog, policy: Policy = CURRENT_POLICY) -> str:
    """Check whether the policy drops the student's first quiz of the year; never null."""
    if policy.first_quiz_drop is QuizDropRule.NEVER:
        return "false"
    first_score = score_of(catalog.first(1, "quiz"), policy)
    quiz_weights = {
        score_of(item, policy): item.weight for item in catalog.of(1, "quiz")
    }
    if policy.first_quiz_drop is QuizDropRule.LOW:
        return f"({is_below(first_score, skipping_mean(quiz_weights))} IS TRUE)"
    return f"({is_below(first_score, strict_mean(quiz_weights))} IS NOT FALSE)"


def term1_quiz_means(
    catalog: Catalog, policy: Policy = CURRENT_POLICY
) -> dict[str, str]:
    """Build first-term quiz mean expressions, ignoring null scores and a dropped first quiz."""
    scores = {item: score_of(item, policy) for item in catalog.of(1, "quiz")}
    first_quiz = catalog.first(1, "quiz")
    scores[first_quiz] = (
        f"IF({is_first_quiz_dropped(catalog, policy)}, NULL, {scores[first_quiz]})"
    )
    return _period_means(scores, skipping_mean, 1, "quiz")


def term1_test_means(
    catalog: Catalog, policy: Policy = CURRENT_POLICY
) -> dict[str, str]:
    """Build first-term test mean expressions; null for students not listed on the first test."""
    scores = {item: score_of(item, policy) for item in catalog.of(1, "test")}
    mean_func = skipping_mean if policy.skip_missing_tests else strict_mean
    on_roster = catalog.first(1, "test").listed
    means = _period_means(scores, mean_func, 1, "test")
    return {name: f"IF({on_roster}, {expr}, NULL)" for name, expr in means.items()}


def term2_quiz_means(
    catalog: Catalog, policy: Policy = CURRENT_POLICY
) -> dict[str, str]:
    """Build catalog-weighted second-term quiz means; null if any quiz in the period is missing."""
    scores = {item: score_of(item, policy) for item in catalog.of(2, "quiz")}
    return _period_means(scores, strict_mean, 2, "quiz")


def term1_quiz(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute each student's first-term quiz grade, for the term and by quarter."""
    means = term1_quiz_means(book.catalog, policy)
    return pivot_roster_scores(book, 1, "quiz").selectExpr(
        *STUDENT_KEY, *alias_exprs(**means)
    )


def term1_test(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute each student's first-term test grade, for the term and by quarter."""
    means = term1_test_means(book.catalog, policy)
    return pivot_roster_scores(book, 1, "test").selectExpr(
        *STUDENT_KEY, *alias_exprs(**means)
    )


def term2_quiz(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Compute each student's second-term quiz grade, for the term and by quarter."""
    means = term2_quiz_means(book.catalog, policy)
    return pivot_roster_scores(book, 2, "quiz").selectExpr(
        *STUDENT_KEY, *alias_exprs(**means)
    )


def flag_dropped_quizzes(book: Gradebook, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return one row per roster student and first-term quiz, with an ``is_dropped`` flag."""
    first_quiz = book.catalog.first(1, "quiz")
    drop_condition = is_first_quiz_dropped(book.catalog, policy)
    unpivot_expr = unpivot_scores_expr(
        book.catalog.of(1, "quiz"),
        "tab",
        is_dropped=lambda q: drop_condition if q == first_quiz else "false",
    )
    return pivot_roster_scores(book, 1, "quiz").selectExpr(*STUDENT_KEY, unpivot_expr)


def compare_quiz_drop_rules(book: Gradebook) -> DataFrame:
    """Report why each first quiz was dropped or kept, and the quiz grade under each drop rule."""
    catalog = book.catalog
    never_drop = Policy(first_quiz_drop=QuizDropRule.NEVER)
    drop_if_low = Policy(first_quiz_drop=QuizDropRule.LOW)
    drop_reasons = {
        "blank": f"{catalog.first(1, 'quiz').score} IS NULL",
        "low": is_first_quiz_dropped(catalog, drop_if_low),
        "forced": is_first_quiz_dropped(catalog, CURRENT_POLICY),
    }
    return pivot_roster_scores(book, 1, "quiz").selectExpr(
        *STUDENT_KEY,
        *alias_exprs(
            drop_reason=first_matching_label(drop_reasons, otherwise="kept"),
            plain_mean=term1_quiz_means(catalog, never_drop)["ytd_quiz"],
            policy_mean=term1_quiz_means(catalog, CURRENT_POLICY)["ytd_quiz"],
            lenient_mean=term1_quiz_means(catalog, drop_if_low)["ytd_quiz"],
        ),
    )


def period_rollup(book: Gradebook) -> DataFrame:
    """Compute each student's mean by quarter, term and year, both ignoring and propagating nulls.

    Each period averages its assessments directly rather than the means of its sub-periods.
    """
    items = [item for item in book.catalog if item.quarter_no is not None]
    periods = {"year": items}
    for term, quarters in TERM_QUARTERS.items():
        periods[f"term{term}"] = [item for item in items if item.term == term]
        periods |= {
            f"q{q}": [item for item in items if item.quarter_no == q] for q in quarters
        }

    def build_period_struct(label: str, period_items: Sequence[Assessment]) -> str:
        return struct(
            period_label=literal(label),
            n_items=f"{len(period_items)}L",
            n_scored=" + ".join(
                ["0L", *(f"IF({item.score} IS NULL, 0, 1)" for item in period_items)]
            ),
            mean_skipping=skipping_mean(
                {score_of(item): item.weight for item in period_items}
            ),
        )

    period_structs = array(
        build_period_struct(label, period_items)
        for label, period_items in periods.items()
    )
    return (
        pivot_scores(book, items)
        .selectExpr(*STUDENT_KEY, f"inline({period_structs})")
        .selectExpr(
            "*", *alias_exprs(mean_strict="IF(n_scored = n_items, mean_skipping, NULL)")
        )
    )


def _period_means(
    scores: Mapping[Assessment, str],
    mean_func: Callable[[Mapping[str, float]], str],
    term: int,
    category: str,
) -> dict[str, str]:
    periods = {TERM_PREFIX[term]: list(scores)}
    for quarter in TERM_QUARTERS[term]:
        periods[f"q{quarter}"] = [item for item in scores if item.quarter_no == quarter]
    return {
        f"{period}_{category}": mean_func(
            {scores[item]: item.weight for item in period_items}
        )
        for period, period_items in periods.items()
    }
