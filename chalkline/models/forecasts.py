"""Forecasts of exam scores and the risk of a low year-end grade. The holdout split is by section.

If ``model_from`` is the output directory of an earlier run, its model is reused without retraining.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.numeric import NULL_DOUBLE, is_below
from chalkline.functions.scores import clamp_score, weighted_sum
from chalkline.functions.sql import literal, alias_exprs
from chalkline.gradebook.book import STUDENT_KEY
from chalkline.models.evaluation import (
    is_held_out,
    write_holdout_metrics,
    root_mean_squared_error,
)
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize

LOW_GRADE_THRESHOLD = 0.7

EXAM_FEATURES = ("ytd_cwhw", "ytd_quiz", "ytd_test")
RISK_FEATURES = ("q1_cwhw", "q1_quiz", "q1_test")

_INTERCEPT = "intercept"

# If all training labels are the same, the fitted log-odds are infinite; this cap is near certainty.
_MAX_LOG_ODDS = 30.0


def model_table(spark: SparkSession, output_dir: str, model_name: str) -> StoredTable:
    """Return a linear model's table: one ``coefficient`` per ``feature``, or empty if untrained."""
    return StoredTable(spark, f"{output_dir}/{model_name}_model", ["feature"])


def predicted_exam(model: StoredTable) -> str:
    """Return an expression for a stored model's predicted exam score, given a first-term report."""
    return clamp_score(_linear_score(model))


def low_grade_probability(model: StoredTable) -> str:
    """Return an expression for the probability of a low year-end grade, given first-quarter grades."""
    return f"1 / (1 + exp(-{_linear_score(model)}))"


def forecast_exams(
    term1: DataFrame, output_dir: str, model_from: str | None = None
) -> DataFrame:
    """Regress exam scores on term grades and predict them for all students with complete features."""
    students = term1.selectExpr(
        *STUDENT_KEY,
        *alias_exprs(is_held_out=is_held_out("section_id")),
        "exam",
        *EXAM_FEATURES,
    )
    students = materialize(students).dropna(subset=list(EXAM_FEATURES))
    labelled = students.where("exam IS NOT NULL")

    model = model_table(term1.sparkSession, model_from or output_dir, "exam")
    if not model_from:
        regression = LinearRegression(solver="normal")
        _train(
            regression, labelled.where("NOT is_held_out"), EXAM_FEATURES, "exam", model
        )

    prediction = predicted_exam(model)
    write_holdout_metrics(
        labelled.where("is_held_out"),
        output_dir,
        "exam",
        n_rows="count(*)",
        rmse=root_mean_squared_error("exam", prediction),
        rmse_of_test_grade=root_mean_squared_error("exam", "ytd_test"),
    )
    return students.selectExpr(
        *STUDENT_KEY, "is_held_out", "exam", *alias_exprs(predicted_exam=prediction)
    )


def forecast_risk(
    year_report: DataFrame, output_dir: str, model_from: str | None = None
) -> DataFrame:
    """Predict the risk of a low year-end grade by logistic regression on first-quarter grades."""
    students = year_report.selectExpr(
        *STUDENT_KEY,
        *alias_exprs(is_held_out=is_held_out("section_id")),
        *alias_exprs(ended_low=is_below("ytd_overall", literal(LOW_GRADE_THRESHOLD))),
        *RISK_FEATURES,
    )
    students = materialize(students).dropna(subset=list(RISK_FEATURES))
    labelled = students.where("ended_low IS NOT NULL")

    model = model_table(year_report.sparkSession, model_from or output_dir, "risk")
    if not model_from:
        regression = LogisticRegression(regParam=1e-4)
        _train(
            regression,
            labelled.where("NOT is_held_out"),
            RISK_FEATURES,
            "ended_low",
            model,
        )

    predictions = students.selectExpr(
        *STUDENT_KEY,
        "is_held_out",
        "ended_low",
        *alias_exprs(risk=low_grade_probability(model)),
    )
    holdout = (
        predictions.where("is_held_out")
        .selectExpr("risk", "double(ended_low) AS label")
        .dropna()
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(holdout)
    write_holdout_metrics(
        holdout,
        output_dir,
        "risk",
        n_rows="count(*)",
        share_ended_low="avg(label)",
        mean_risk="avg(risk)",
        area_under_roc=f"IF(min(label) < max(label), {literal(auc)}, NULL)",
    )
    return predictions


def _train(
    estimator: Estimator,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    model: StoredTable,
) -> None:
    coefficients = {}
    if not train_df.isEmpty():
        examples = train_df.selectExpr(*features, f"double({label}) AS label")
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        fitted = estimator.fit(assembler.transform(examples))
        coefficients = dict(zip(features, map(float, fitted.coefficients), strict=True))
        coefficients[_INTERCEPT] = _clamp_infinite_intercept(fitted.intercept)
    map_expr = f"map_from_arrays({literal([*coefficients])}, {literal([*coefficients.values()])})"
    explode_expr = (
        f"explode(CAST({map_expr} AS MAP<STRING, DOUBLE>)) AS (feature, coefficient)"
    )
    model.replace(
        train_df.sparkSession.range(1, numPartitions=1).selectExpr(explode_expr)
    )


def _clamp_infinite_intercept(intercept: float) -> float:
    return (
        intercept
        if math.isfinite(intercept)
        else math.copysign(_MAX_LOG_ODDS, intercept)
    )


def _linear_score(model: StoredTable) -> str:
    coefficients = {row.feature: row.coefficient for row in model.read().collect()}
    if not coefficients:
        return NULL_DOUBLE
    return f"({literal(coefficients.pop(_INTERCEPT))} + {weighted_sum(coefficients)})"
