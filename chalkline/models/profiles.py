"""Performance profiles: k-means over each student's four first-term category grades.

Centroids are initialised from equal-sized bands of the overall grade rather than from random points,
so the profiles are deterministic and always fit at least as well as those bands. Each iteration is
one aggregation that returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from chalkline.functions.sql import array, literal, agg_columns, alias_exprs, recode
from chalkline.gradebook.book import STUDENT_KEY
from chalkline.operators import ordered
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize

FEATURES = ("ytd_cwhw", "ytd_quiz", "ytd_test", "exam")

Point = Sequence[float]

_SUMMARY_AGGREGATES = {
    "n_students": "count(*)",
    "mean_overall": "avg(ytd_overall)",
    # If all values are equal, use that value directly to avoid floating-point error in avg().
    **{
        name: f"IF(min({name}) = max({name}), min({name}), avg({name}))"
        for name in FEATURES
    },
}


def profile_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of profiles, each with its size and centroid."""
    return StoredTable(spark, f"{output_dir}/profiles", ["profile_no"])


def assign_profiles(
    term1: DataFrame, output_dir: str, n_profiles: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Return each fully graded student's profile and distance to its centroid.

    Profiles are numbered by ascending mean grade. Iteration stops once the fraction of students
    who would change cluster is at most ``tolerance``.
    """
    students = materialize(term1.selectExpr(*STUDENT_KEY, *FEATURES, "ytd_overall"))
    students = students.where("ytd_overall IS NOT NULL")
    centroids = _centroids(
        _summarise_clusters(_assign_grade_bands(students, n_profiles))
    )
    if not centroids:
        centroids = [[0.0] * len(FEATURES)]
    clusters = _reassign_clusters(students, centroids, centroids)
    while clusters:
        next_centroids = _add_farthest_seed(students, _centroids(clusters), n_profiles)
        next_clusters = _reassign_clusters(
            students, next_centroids, [centroids[row.place] for row in clusters]
        )
        n_moved = sum(row.n_moved for row in next_clusters)
        has_converged = n_moved <= tolerance * sum(row.n_students for row in clusters)
        if has_converged and len(next_centroids) == len(clusters):
            break
        centroids, clusters = next_centroids, next_clusters

    sorted_clusters = sorted(clusters, key=lambda row: (row.mean_overall, row.place))
    profile_numbers = {
        row.place: number for number, row in enumerate(sorted_clusters, start=1)
    }
    profile_no = (
        f"CAST({recode(_nearest_centroid_index(centroids), profile_numbers)} AS INT)"
    )
    assigned = students.selectExpr("*", *alias_exprs(profile_no=profile_no))
    profile_table(term1.sparkSession, output_dir).replace(
        assigned.groupBy("profile_no").agg(*agg_columns(**_SUMMARY_AGGREGATES))
    )
    distances = _squared_distances(_centroids(sorted_clusters) or centroids)
    return assigned.selectExpr(
        *STUDENT_KEY, "profile_no", f"sqrt({distances}[profile_no - 1]) AS distance"
    )


def _assign_grade_bands(students: DataFrame, n_bands: int) -> DataFrame:
    ranked = ordered.with_running_aggregates(
        students.selectExpr("*", "'all' AS cohort"),
        ["cohort"],
        ["ytd_overall", *STUDENT_KEY],
        sliced=True,
        n_lower=ordered.sum_before("1"),
        n_all=ordered.group_sum("1"),
    )
    return ranked.selectExpr("*", f"n_lower * {n_bands} DIV n_all AS place")


def _summarise_clusters(assigned: DataFrame, **extra_aggs: str) -> list[Row]:
    return sorted(
        assigned.groupBy("place")
        .agg(*agg_columns(**_SUMMARY_AGGREGATES, **extra_aggs))
        .collect()
    )


def _reassign_clusters(
    students: DataFrame, centroids: Sequence[Point], previous: Sequence[Point]
) -> list[Row]:
    """Summarise the clusters around ``centroids``, counting reassignments from the ``previous`` ones."""
    assigned = students.selectExpr(
        "*",
        *alias_exprs(
            place=_nearest_centroid_index(centroids),
            place_before=_nearest_centroid_index(previous),
        ),
    )
    return _summarise_clusters(assigned, n_moved="count_if(place != place_before)")


def _add_farthest_seed(
    students: DataFrame, centroids: list[Point], n_profiles: int
) -> list[Point]:
    """If there are too few centroids, add the point that is farthest from its nearest centroid."""
    if len(centroids) >= n_profiles:
        return centroids
    distance = f"array_min({_squared_distances(centroids)})"
    farthest = students.selectExpr(f"max({array([distance, *FEATURES])})").first()[0]
    return [*centroids, farthest[1:]] if farthest[0] > 0 else centroids


def _centroids(clusters: Sequence[Row]) -> list[Point]:
    return [[row[feature] for feature in FEATURES] for row in clusters]


def _squared_distances(points: Sequence[Point]) -> str:
    def squared_distance_expr(point: Point) -> str:
        pairs = zip(FEATURES, point, strict=True)
        return " + ".join(
            f"pow({feature} - {literal(value)}, 2)" for feature, value in pairs
        )

    return array(map(squared_distance_expr, points))


def _nearest_centroid_index(centroids: Sequence[Point]) -> str:
    distances = _squared_distances(centroids)
    return f"(array_position({distances}, array_min({distances})) - 1)"
