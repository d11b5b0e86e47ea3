"""Jobs that publish market schedules, curves and clearing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.markets import clearing, curves, schedules
from chalkline.session import run_concurrently
from chalkline.sources.store import StoredTable
from chalkline.sources.tables import read_table


def publish_clearing_report(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Quarantine invalid points, and write the aggregated market schedules and the clearing report."""
    points = read_table(spark, source, "schedule_points", checked=True)
    schedule_table = StoredTable(
        spark, f"{output}/market_schedules", ["market_id", "price"]
    )
    quarantine = StoredTable(spark, f"{output}/invalid_points", ["point_id"])
    schedule, invalid_points = run_concurrently(
        spark,
        lambda: schedule_table.replace(schedules.aggregate_demand_and_supply(points)),
        lambda: quarantine.replace(schedules.invalid_points(points)),
    )
    report = StoredTable(spark, f"{output}/clearing_report", ["market_id"])
    return report.replace(clearing.clearing_report(schedule, invalid_points))


def sum_market_curves(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Quarantine invalid curves, and aggregate the valid ones into each market's demand and supply."""
    linear_curves = read_table(spark, source, "linear_curves")
    quarantine = StoredTable(spark, f"{output}/unusable_curves", ["curve_id"])
    quarantine.replace(curves.unusable_curves(linear_curves))
    return curves.market_curves(linear_curves)


def publish_ledger(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clear every market and write the settlement ledger of what each participant pays or receives."""
    points = read_table(spark, source, "schedule_points", checked=True)
    table = StoredTable(spark, f"{output}/ledger", schedules.PARTICIPANT_KEY)
    return table.replace(clearing.build_settlement_ledger(points))
