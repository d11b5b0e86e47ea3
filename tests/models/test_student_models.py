"""Evaluate grade models against simple baselines on holdout rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from chalkline.jobs import models
from chalkline.models import forecasts, profiles
from chalkline.models.evaluation import holdout_metrics_table
from tests.support.compare import expected_table
from tests.support.tables import make_df_with_schema

STUDENT_KEY = ["section_id", "student_name"]
REPORT_SCHEMA = (
    "section_id bigint, student_name string, ytd_cwhw double, ytd_quiz double, ytd_test double,"
    " exam double, ytd_overall double"
)


def rmse(actual, predicted) -> float:
    return np.sqrt(np.mean((actual - predicted) ** 2))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def read_holdout_metrics(spark, output, model_name) -> dict[str, float]:
    return dict(holdout_metrics_table(spark, output, model_name).read().collect())


def join_to_expected(
    expected: pd.DataFrame, result_df, join_keys=STUDENT_KEY
) -> pd.DataFrame:
    """Join the result to the expected rows, asserting that all keys match one-to-one."""
    actual = result_df.toArrow().to_pandas()
    joined = expected.merge(
        actual, on=join_keys, validate="1:1", suffixes=("", "_found")
    )
    assert len(joined) == len(expected) == len(actual)
    return joined


def test_exam_forecast_rmse_matches_least_squares_baseline(spark, medium_data, output):
    features = list(forecasts.EXAM_FEATURES)
    report = (
        expected_table(medium_data, "term1_report").to_pandas().dropna(subset=features)
    )
    students = join_to_expected(
        report, models.forecast_exams(spark, medium_data, output)
    ).assign(one=1.0)
    assert students.predicted_exam.between(0, 1).all()
    assert students.is_held_out.equals(students.section_id % 5 == 0)

    training, holdout = (
        rows for _, rows in students.dropna(subset="exam").groupby("is_held_out")
    )
    coefficients, *_ = np.linalg.lstsq(training[["one", *features]], training.exam)
    holdout_rmse = rmse(holdout.exam, holdout.predicted_exam)
    assert len(holdout) >= 100
    assert holdout_rmse <= 1.01 * rmse(
        holdout.exam, holdout[["one", *features]] @ coefficients
    )
    assert read_holdout_metrics(spark, output, "exam")["rmse"] == pytest.approx(
        holdout_rmse
    )


def test_training_excludes_holdout_and_needs_only_one_row(spark, output):
    rows = [
        (1, "Taught", 0.5, 0.5, 0.5, 0.6, 0.5),
        (5, "Held Out", 0.9, 0.8, 0.7, 0.1, 0.5),
    ]
    predictions_df = forecasts.forecast_exams(
        make_df_with_schema(spark, REPORT_SCHEMA, rows), output
    )
    assert [row.predicted_exam for row in predictions_df.collect()] == pytest.approx(
        [0.6, 0.6]
    )
    holdout_only_df = forecasts.forecast_exams(
        make_df_with_schema(spark, REPORT_SCHEMA, rows[1:]), output
    )
    assert holdout_only_df.head().predicted_exam is None


def test_saved_model_predicts_for_students_without_exam_scores(spark, output):
    training_rows = [
        (1, str(i), i % 2, i % 3, i / 10, 0.1 + i / 20, None) for i in range(10)
    ]
    forecasts.forecast_exams(
        make_df_with_schema(spark, REPORT_SCHEMA, training_rows), output
    )
    unlabelled_df = make_df_with_schema(
        spark, REPORT_SCHEMA, [(1, "Ada One", 1, 1, 0.6, None, None)]
    )
    predictions_df = forecasts.forecast_exams(
        unlabelled_df, f"{output}-later", model_from=output
    )
    assert predictions_df.head().predicted_exam == pytest.approx(0.4)


def test_risk_model_matches_first_quarter_auc_and_is_calibrated(
    spark, medium_data, output
):
    report = (
        expected_table(medium_data, "year_report")
        .to_pandas()
        .dropna(subset="q1_overall")
    )
    students = join_to_expected(
        report, models.forecast_risk(spark, medium_data, output)
    )
    assert students.risk.between(0, 1).all()
    assert students.ended_low.isna().equals(students.ytd_overall.isna())

    labelled = students.dropna(subset="ended_low").astype({"ended_low": bool})
    training, holdout = (rows for _, rows in labelled.groupby("is_held_out"))
    auc = area_under_roc(holdout.ended_low, holdout.risk)
    assert auc >= area_under_roc(holdout.ended_low, -holdout.q1_overall) - 0.02
    assert training.risk.mean() == pytest.approx(training.ended_low.mean(), abs=0.005)
    assert read_holdout_metrics(spark, output, "risk")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)


def test_risk_is_zero_without_positive_labels(spark, output):
    columns = ("q1_cwhw", "q1_quiz", "q1_test", "ytd_overall")
    grade_exprs = (f"0.8D + id / 100 AS {column}" for column in columns)
    report_df = spark.range(1, 7).selectExpr(
        "id AS section_id", "'Ada One' AS student_name", *grade_exprs
    )
    risks = [row.risk for row in forecasts.forecast_risk(report_df, output).collect()]
    assert risks == pytest.approx([0] * 6, abs=1e-9)


def test_imputation_beats_student_mean_plus_tab_offset_baseline(
    spark, either_data, output
):
    scores = (
        expected_table(either_data, "counted_scores").to_pandas().dropna(subset="score")
    )
    is_holdout = (scores.row_no + scores.item_ord) % 10 == 0
    training = scores[~is_holdout].pivot(
        index=STUDENT_KEY, columns="tab", values="score"
    )
    student_means = training.mean(axis=1)
    tab_offsets = training.sub(student_means, axis=0).mean()
    baseline = pd.DataFrame(
        np.add.outer(student_means.array, tab_offsets.array),
        training.index,
        training.columns,
    )
    missing = baseline.where(training.isna())[training.count(axis=1) >= 5]
    missing = (
        missing.melt(value_name="baseline", ignore_index=False).dropna().reset_index()
    )
    missing = missing.merge(scores[is_holdout], how="left")

    imputed = join_to_expected(
        missing, models.impute_scores(spark, either_data, output), [*STUDENT_KEY, "tab"]
    )
    assert imputed.estimate.between(0, 1).all()
    assert imputed.score_found.equals(imputed.score)
    holdout = imputed.dropna(subset="score")
    holdout_rmse = rmse(holdout.score, holdout.estimate)
    assert holdout_rmse <= rmse(holdout.score, holdout.baseline)
    assert read_holdout_metrics(spark, output, "imputation")["rmse"] == pytest.approx(
        holdout_rmse
    )


def test_profile_clusters_converge_with_lower_inertia_than_grade_quartiles(
    spark, either_data, output
):
    report = (
        expected_table(either_data, "term1_report")
        .to_pandas()
        .dropna(subset="ytd_overall")
    )
    students = join_to_expected(
        report, models.profile_students(spark, either_data, output)
    )
    points = students[list(profiles.FEATURES)]
    centroids = points.groupby(students.profile_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [1, 2, 3, 4]
    assert students.groupby("profile_no").ytd_overall.mean().is_monotonic_increasing
    assigned_distances = distances[np.arange(len(students)), students.profile_no - 1]
    assert students.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    quartiles = pd.qcut(students.ytd_overall.rank(method="first"), 4, labels=False)
    assert (
        np.sum(assigned_distances**2)
        <= ((points - points.groupby(quartiles).transform("mean")) ** 2).sum().sum()
    )
    saved_profiles_df = (
        profiles.profile_table(spark, output)
        .read()
        .select("profile_no", *profiles.FEATURES)
    )
    assert np.array(sorted(saved_profiles_df.collect()))[:, 1:] == pytest.approx(
        centroids.to_numpy()
    )


@pytest.mark.parametrize("rare_grades", [[0.9], [0.7, 0.8, 0.9]])
def test_assigns_one_profile_per_point_with_few_distinct_points(
    spark, output, rare_grades
):
    grades = [0.1] * 30 + rare_grades
    rows = [
        (section_id, "Ada One", *[grade] * 5) for section_id, grade in enumerate(grades)
    ]
    actual = sorted(
        profiles.assign_profiles(
            make_df_with_schema(spark, REPORT_SCHEMA, rows), output
        ).collect()
    )
    assert [row.profile_no for row in actual] == [1] * 30 + [2, 3, 4][
        : len(rare_grades)
    ]
    assert {row.distance for row in actual} == {0}
