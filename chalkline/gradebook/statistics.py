"""Assessment score statistics across students and sections. No roster filter or drop rule applies."""

from __future__ import annotations

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import DataFrame

from chalkline.functions.numeric import round_for_ranking, snap_to_zero
from chalkline.functions.scores import skipping_mean, non_null_weight
from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, struct
from chalkline.gradebook.assessments import unpivot_scores_expr, pivot_scores, score_of
from chalkline.gradebook.book import STUDENT_KEY, Gradebook
from chalkline.operators import ordered


def compare_section_results(book: Gradebook) -> DataFrame:
    """Compare each section's mean per assessment with the overall mean and the other sections' mean."""
    section_stats = (
        _student_tab_scores(book)
        .groupBy("tab", "section_id")
        .agg(
            *agg_columns(
                n_students="count(*)",
                n_scores="count(score)",
                n_capped="count_if(raw_score > score)",
                total="coalesce(sum(score), 0D)",
            )
        )
    )
    # Sum the other sections directly: subtracting from the total loses precision with extreme scores.
    section_stats = ordered.with_running_aggregates(
        section_stats,
        ["tab"],
        ["section_id"],
        n_all=ordered.group_sum("n_scores"),
        total_all=ordered.group_sum("total"),
        total_before=ordered.sum_before("total"),
        total_after=ordered.sum_after("total"),
    )
    return section_stats.selectExpr(
        "tab",
        "section_id",
        "n_students",
        *alias_exprs(
            n_blank="n_students - n_scores",
            n_capped="n_capped",
            section_mean="try_divide(total, n_scores)",
            tab_mean="try_divide(total_all, n_all)",
            others_mean="try_divide(total_before + total_after, n_all - n_scores)",
        ),
    )


def find_outliers(
    book: Gradebook, min_peers: int = 3, min_distance: float = 0.3
) -> DataFrame:
    """Return scores far from the mean of the same student's other scores in the term."""
    items = list(book.catalog)
    unpivot_expr = unpivot_scores_expr(
        items, "tab", "term", slot=lambda item: literal(item.slot)
    )
    peer_weights = {
        f"IF(term = {i.term} AND slot != {i.slot}, {score_of(i)}, NULL)": 1
        for i in items
    }
    distance = "abs(score - peer_mean)"
    return (
        pivot_scores(book, items)
        .selectExpr("*", unpivot_expr)
        .selectExpr(
            *STUDENT_KEY,
            "tab",
            "score",
            *alias_exprs(
                n_peers=f"BIGINT({non_null_weight(peer_weights)})",
                peer_mean=skipping_mean(peer_weights),
            ),
        )
        .where(f"n_peers >= {min_peers} AND {distance} > {literal(min_distance)}")
        .where(f"{round_for_ranking(distance)} > {literal(min_distance)}")
        .selectExpr("*", "IF(score < peer_mean, 'low', 'high') AS outlier_kind")
    )


def assessment_correlations(book: Gradebook) -> DataFrame:
    """Compute the Pearson correlation of each assessment pair over the students who took both.

    With circular indexing, any two of n assessments are at most n // 2 positions apart. Each score
    therefore updates running moments against only the next n // 2, and only the moments are shuffled.
    """
    items = sorted(book.catalog, key=lambda item: item.tab)
    tabs = literal([item.tab for item in items])
    n_tabs = len(items)
    offsets = range(1, max(1, n_tabs // 2) + 1)
    paired_scores = {
        f"other_{offset}": f"scores[(place + {offset}) % {n_tabs}]"
        for offset in offsets
    }

    def build_correlation_expr(other: str) -> str:
        # Merged moments of constant scores are not exactly 0, so detect variance with min and max.
        pair_filter = f"FILTER (WHERE {other} IS NOT NULL)"
        has_variance = f"min(score) {pair_filter} < max(score) {pair_filter} AND min({other}) < max({other})"
        denominator = f"sqrt(regr_sxx(score, {other})) * sqrt(regr_syy(score, {other}))"
        return struct(
            n_students=f"count({other})",
            correlation=f"IF({has_variance}, try_divide(regr_sxy(score, {other}), {denominator}), NULL)",
        )

    correlations = (
        pivot_scores(book, items)
        .selectExpr(*alias_exprs(scores=array(map(score_of, items))))
        .selectExpr("scores", "posexplode_outer(scores) AS (place, score)")
        .where("score IS NOT NULL")
        .selectExpr("place", "score", *alias_exprs(**paired_scores))
        .groupBy("place")
        .agg(*agg_columns(ahead=array(map(build_correlation_expr, paired_scores))))
    )
    is_forward_pair = f"place_b - place_a <= {offsets[-1]}"
    pairs = (
        book.assessment_rows.sparkSession.range(n_tabs - 1, numPartitions=1)
        .selectExpr("CAST(id AS INT) AS place_a")
        .selectExpr("*", f"explode(sequence(place_a + 1, {n_tabs - 1})) AS place_b")
        .selectExpr(
            *alias_exprs(tab_a=f"{tabs}[place_a]", tab_b=f"{tabs}[place_b]"),
            f"IF({is_forward_pair}, place_a, place_b) AS place",
            f"IF({is_forward_pair}, place_b - place_a, place_a + {n_tabs} - place_b) AS step",
        )
    )
    return pairs.join(correlations, "place", "left").selectExpr(
        "tab_a",
        "tab_b",
        *alias_exprs(
            n_students="coalesce(ahead[step - 1].n_students, 0)",
            correlation=snap_to_zero("ahead[step - 1].correlation"),
        ),
    )


def percentiles(
    book: Gradebook,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Compute approximate score percentiles per assessment, with rank error within 1/``accuracy``."""
    fractions = literal([percent / 100 for percent in percents])
    return (
        _student_tab_scores(book)
        .groupBy("tab")
        .agg(
            *agg_columns(
                n_scores="count(score)",
                scores=f"percentile_approx(score, {fractions}, {int(accuracy)})",
            )
        )
        .selectExpr("tab", "n_scores", "posexplode(scores) AS (place, score)")
        .selectExpr(
            "tab",
            f"{literal(list(percents))}[place] AS percentile",
            "n_scores",
            "score",
        )
    )


def _student_tab_scores(book: Gradebook) -> DataFrame:
    """Return each student's score on each tab that lists them, shuffling one row per student."""
    items = list(book.catalog)
    unpivot_expr = unpivot_scores_expr(
        items, "tab", raw_score=attrgetter("score"), is_listed=attrgetter("listed")
    )
    return (
        pivot_scores(book, items)
        .selectExpr("section_id", unpivot_expr)
        .where("is_listed")
    )
