"""Imputation of scores for assessments that students missed.

A score is modelled as the student's ability (``level``) plus an assessment offset (``ease``). A level
estimated from a few noisy scores is shrunk towards the school mean. The amount of shrinkage is
estimated from the data by comparing the within-student and between-student variances.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.scores import (
    clamp_score,
    skipping_mean,
    non_null_weight,
    zero_if_missing,
)
from chalkline.functions.sql import literal, agg_columns, alias_exprs
from chalkline.gradebook.assessments import unpivot_scores_expr, pivot_scores, score_of
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.gradebook.catalog import Assessment
from chalkline.models.evaluation import (
    is_held_out,
    write_holdout_metrics,
    root_mean_squared_error,
)
from chalkline.sources.workspace import materialize


def impute_scores(book: Gradebook, output_dir: str, min_scores: int = 5) -> DataFrame:
    """Impute the missing scores of every student with at least ``min_scores`` training scores.

    One score in ten is held out and also imputed; ``score`` holds its actual value, and is null otherwise.
    """
    items = list(book.catalog)

    def mask_holdout_score(item: Assessment) -> str:
        in_holdout = is_held_out(
            f"pmod({item.row_no}, 10) + {item.item_ord}", one_in=10
        )
        return f"IF({in_holdout}, NULL, {score_of(item)})"

    weights = {_visible_column(item): 1 for item in items}
    students = materialize(
        pivot_scores(book, items)
        .selectExpr(
            *STUDENT_KEY,
            *(item.score for item in items),
            *alias_exprs(
                **{_visible_column(item): mask_holdout_score(item) for item in items}
            ),
        )
        .selectExpr(
            "*",
            *alias_exprs(
                n_visible=non_null_weight(weights), mean=skipping_mean(weights)
            ),
        )
    )
    offsets = _compute_assessment_offsets(students, items)
    levels = _with_student_levels(students, offsets).where(
        f"n_visible >= {int(min_scores)}"
    )

    unpivot = unpivot_scores_expr(
        items, "tab", visible=_visible_column, ease=lambda item: literal(offsets[item])
    )
    imputed = (
        levels.selectExpr(*STUDENT_KEY, "mean", "level", unpivot)
        .where("visible IS NULL")
        .selectExpr("*", *alias_exprs(estimate=clamp_score("level + ease")))
    )
    write_holdout_metrics(
        imputed.where("score IS NOT NULL"),
        output_dir,
        "imputation",
        n_rows="count(*)",
        rmse=root_mean_squared_error("score", "estimate"),
        rmse_of_mean_plus_ease=root_mean_squared_error("score", "mean + ease"),
    )
    return imputed.selectExpr(*STUDENT_KEY, "tab", "score", "estimate")


def _visible_column(item: Assessment) -> str:
    return f"visible_{item.slot}"


def _compute_assessment_offsets(
    students: DataFrame, items: Sequence[Assessment]
) -> dict[Assessment, float]:
    """Return, per assessment, the average of each student's score minus that student's mean."""
    offset_exprs = [
        f"coalesce(avg({_visible_column(item)} - mean), 0D)" for item in items
    ]
    return dict(zip(items, students.selectExpr(*offset_exprs).first(), strict=True))


def _with_student_levels(
    students: DataFrame, offsets: dict[Assessment, float]
) -> DataFrame:
    adjusted = [
        f"({_visible_column(item)} - {literal(offset)})"
        for item, offset in offsets.items()
    ]
    residual_ss = " + ".join(
        zero_if_missing(f"pow({score} - own_level, 2)") for score in adjusted
    )
    students = students.selectExpr(
        "*", *alias_exprs(own_level=skipping_mean(dict.fromkeys(adjusted, 1)))
    )
    stats = (
        students.where("n_visible > 0")
        .agg(
            *agg_columns(
                level="coalesce(avg(own_level), 0D)",
                spread="coalesce(var_pop(own_level), 0D)",
                noise=f"coalesce(try_divide(sum({residual_ss}), sum(n_visible - 1)), 0D)",
                sampling="coalesce(avg(1 / n_visible), 0D)",
            )
        )
        .first()
    )
    between_var = literal(max(stats.spread - stats.noise * stats.sampling, 0.0))
    reliability = f"coalesce(try_divide({between_var}, {between_var} + {literal(stats.noise)} / n_visible), 1)"
    shrunk_level = (
        f"{literal(stats.level)} + {reliability} * (own_level - {literal(stats.level)})"
    )
    return students.where("n_visible > 0").selectExpr(
        "*", *alias_exprs(level=shrunk_level)
    )
