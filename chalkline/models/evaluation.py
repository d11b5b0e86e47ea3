"""Holdout splits and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.sql import literal, agg_columns
from chalkline.sources.store import StoredTable


def is_held_out(key: str, one_in: int = 5) -> str:
    """Return a predicate for holdout rows. It depends only on the key, so the split is deterministic."""
    return f"(pmod({key}, {one_in}) = 0)"


def root_mean_squared_error(actual: str, predicted: str) -> str:
    """Return an aggregate expression for the RMSE between two columns."""
    return f"sqrt(avg(pow(({actual}) - ({predicted}), 2)))"


def holdout_metrics_table(
    spark: SparkSession, output_dir: str, model_name: str
) -> StoredTable:
    """Return a model's holdout metrics table, with one ``value`` per ``measure``."""
    return StoredTable(spark, f"{output_dir}/{model_name}_held_out", ["measure"])


def write_holdout_metrics(
    holdout: DataFrame, output_dir: str, model_name: str, **aggregates: str
) -> None:
    """Compute the given aggregates over ``holdout`` and overwrite the model's metrics table."""
    pairs = ", ".join(f"{literal(name)}, CAST({name} AS DOUBLE)" for name in aggregates)
    metrics = holdout.agg(*agg_columns(**aggregates))
    metrics = metrics.selectExpr(
        f"stack({len(aggregates)}, {pairs}) AS (measure, value)"
    )
    holdout_metrics_table(holdout.sparkSession, output_dir, model_name).replace(metrics)
