"""Predictions and estimates from fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs import models
from chalkline.markets.links import infer_related_markets
from chalkline.models import demand
from chalkline.sources.tables import read_table
from chalkline.sources.workspace import new_folder


def predict_exam_score(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each student's first-term exam score from their work during the term."""
    return models.forecast_exams(spark, folder, new_folder(spark, "exam-model"))


def flag_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each student's risk of a year grade below 70 percent from first-quarter data."""
    return models.forecast_risk(spark, folder, new_folder(spark, "risk-model"))


def impute_missing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Impute a score for each assessment that a student missed."""
    return models.impute_scores(spark, folder, new_folder(spark, "imputation"))


def cluster_students(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster students into four performance profiles."""
    return models.profile_students(spark, folder, new_folder(spark, "profiles"))


def label_shock_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each headline by shock driver using a model trained on analyst labels."""
    return models.label_headlines(spark, folder, new_folder(spark, "headline-model"))


def fit_demand_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate demand elasticity per market, isolated from demand shifts using supply shocks."""
    observations_df = read_table(spark, folder, "market_observations")
    return demand.estimate_own_price_elasticities(
        observations_df, read_table(spark, folder, "market_shocks")
    )


def estimate_demand_system(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate own-price and cross-price elasticities of linked markets, with their uncertainty."""
    return demand.fit_demand_system(
        read_table(spark, folder, "market_observations"),
        read_table(spark, folder, "market_shocks"),
        read_table(spark, folder, "market_links"),
    )


def discover_related_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Infer three likely substitutes or complements per market without predefined links."""
    return infer_related_markets(read_table(spark, folder, "market_observations"))
