"""Market schedules, equilibria, elasticities and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.jobs.markets import (
    publish_clearing_report,
    publish_ledger,
    sum_market_curves,
)
from chalkline.markets import (
    clearing,
    curves,
    elasticity,
    links,
    observations,
    participants,
    revenue,
    schedules,
    shocks,
    spending,
)
from chalkline.sources.tables import read_table
from chalkline.sources.workspace import new_folder


def market_clearing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each market's clearing price, quantity and revenue, computed from raw schedules."""
    return publish_clearing_report(spark, folder, new_folder(spark, "clearing"))


def settle_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ledger of buyer payments and seller receipts at market-clearing prices."""
    return publish_ledger(spark, folder, new_folder(spark, "ledger"))


def market_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Sum buyer and seller quantities into each market's demand and supply schedule."""
    return schedules.build_market_schedule(read_table(spark, folder, "schedule_points"))


def audit_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each participant's schedule against the laws of demand and supply."""
    return schedules.check_monotonicity(read_table(spark, folder, "schedule_points"))


def mixed_grid_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Build market schedules for participants with different or incomplete price grids."""
    return schedules.mixed_grid_schedule(read_table(spark, folder, "schedule_points"))


def fit_linear_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear demand and supply curves to each market's schedule."""
    return schedules.fitted_lines(read_table(spark, folder, "schedule_points"))


def market_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each listed price as surplus, shortage or equilibrium, with its price pressure."""
    return clearing.classify_imbalance(
        schedules.aggregate_demand_and_supply(
            read_table(spark, folder, "schedule_points")
        )
    )


def schedule_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Find each market's lowest equilibrium price and the corresponding quantity."""
    return clearing.find_equilibria(
        schedules.aggregate_demand_and_supply(
            read_table(spark, folder, "schedule_points")
        )
    )


def add_segment_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each market's equilibrium before and after new buyers enter."""
    return clearing.compute_entry_effect(
        read_table(spark, folder, "schedule_points"), segment="entrant"
    )


def imbalance_at_new_price(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the surplus or shortage at each announced price."""
    schedule_df = schedules.aggregate_demand_and_supply(
        read_table(spark, folder, "schedule_points")
    )
    return clearing.interpolate_imbalance(
        schedule_df, read_table(spark, folder, "price_changes")
    )


def market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure buyer and seller concentration in each market."""
    return participants.compute_concentration(
        read_table(spark, folder, "schedule_points")
    )


def approx_market_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of buyers and sellers per market."""
    return participants.estimate_weekly_participants(
        read_table(spark, folder, "schedule_points")
    )


def market_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Sum individual linear curves into each market's demand and supply curves."""
    return sum_market_curves(spark, folder, new_folder(spark, "curves"))


def convert_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each linear curve in both direct and inverse form."""
    return curves.with_direct_and_inverse_forms(
        read_table(spark, folder, "linear_curves")
    )


def tabulate_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each linear curve at its market's listed prices."""
    points_df = read_table(spark, folder, "schedule_points")
    return curves.evaluate_curves(read_table(spark, folder, "linear_curves"), points_df)


def linear_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's equilibrium from its participants' linear curves."""
    return curves.equilibria(read_table(spark, folder, "linear_curves"))


def scale_segment_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each market's equilibrium before and after non-domestic demand rises by 50%."""
    curves_df = read_table(spark, folder, "linear_curves")
    return curves.compute_scaled_residual_effect(
        curves_df, known_segment="domestic", factor=1.5
    )


def nonnegative_equilibrium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each market's equilibrium with participant quantities floored at zero."""
    return curves.find_nonnegative_equilibria(
        read_table(spark, folder, "linear_curves")
    )


def linear_demand_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find the elasticity ranges of each market's linear demand and the range where it clears."""
    return curves.compute_elasticity_ranges(read_table(spark, folder, "linear_curves"))


def demand_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price elasticity of demand per market and price step."""
    return elasticity.compute_demand_elasticity(
        read_table(spark, folder, "schedule_points")
    )


def buyer_group_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price elasticity of demand per price step, by segment and by income bracket."""
    return elasticity.compute_buyer_group_elasticity(
        read_table(spark, folder, "schedule_points")
    )


def supply_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the signed price elasticity of supply per market and price step."""
    return elasticity.compute_supply_elasticity(
        read_table(spark, folder, "schedule_points")
    )


def income_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify goods as normal or inferior by the income elasticity of demand per buyer."""
    return elasticity.compute_income_elasticity(
        read_table(spark, folder, "schedule_points")
    )


def segment_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price sensitivity of each market's buyer segments."""
    return elasticity.compute_segment_sensitivity(
        read_table(spark, folder, "schedule_points")
    )


def project_quantity_change(spark: SparkSession, folder: str) -> DataFrame:
    """Project each price change's quantity effect and derive the elasticity its report implies."""
    return elasticity.project_quantity_changes(
        read_table(spark, folder, "price_changes")
    )


def revenue_response(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total revenue change and recommended price direction per demand step."""
    return revenue.compute_revenue_response(
        read_table(spark, folder, "schedule_points")
    )


def segment_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each buyer segment's optimal price with its market's optimal uniform price."""
    return revenue.find_optimal_segment_prices(
        read_table(spark, folder, "schedule_points")
    )


def percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple and midpoint percent changes between consecutive observations per market."""
    return observations.compute_percent_changes(
        read_table(spark, folder, "market_observations")
    )


def diagnose_market_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Infer which curve shifted from each month's change in price and quantity."""
    return observations.infer_curve_shifts(
        read_table(spark, folder, "market_observations")
    )


def cross_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify linked markets as substitutes or complements by monthly cross-price elasticity."""
    observations_df = read_table(spark, folder, "market_observations")
    return observations.compute_cross_price_elasticities(
        observations_df, read_table(spark, folder, "market_links")
    )


def elasticity_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the elasticity of sales 1, 3, 6 and 12 months after each price change."""
    observations_df = read_table(spark, folder, "market_observations")
    return observations.elasticity_by_horizon(
        observations_df, read_table(spark, folder, "price_changes")
    )


def classify_shocks(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each news event by the curve it shifts and the direction of the shift."""
    return shocks.classified(read_table(spark, folder, "market_shocks"))


def net_shock_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net direction in which each month's events move a market's price and quantity."""
    return shocks.compute_monthly_effects(read_table(spark, folder, "market_shocks"))


def shock_prediction_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the directional accuracy of event-based predictions for each market."""
    observations_df = read_table(spark, folder, "market_observations")
    return shocks.compute_prediction_accuracy(
        read_table(spark, folder, "market_shocks"), observations_df
    )


def shock_spillover(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate each month's price effects to directly linked markets."""
    shocks_df = read_table(spark, folder, "market_shocks")
    return links.compute_spillovers(
        shocks_df, read_table(spark, folder, "market_links")
    )


def shock_spending_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each market's monthly spending direction from its own and related markets' events."""
    table_names = ("market_shocks", "market_links", "schedule_points")
    return spending.predict_spending_effects(
        *(read_table(spark, folder, name) for name in table_names)
    )


def price_ripple(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate a price increase in each market to linked markets up to four hops away."""
    return links.propagate_price_effects(read_table(spark, folder, "market_links"))


def trace_move_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each observed move to the nearest explanatory event in the market link graph."""
    table_names = ("market_observations", "market_shocks", "market_links")
    return links.attribute_moves_to_events(
        *(read_table(spark, folder, name) for name in table_names)
    )


def substitute_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group markets into connected components over their substitute links."""
    return links.find_connected_markets(
        read_table(spark, folder, "market_links"), kinds=["substitute"]
    )
