"""Demand elasticities estimated from monthly observations.

Price and quantity are jointly determined, so OLS confounds the supply and demand curves. Events that
shift only supply move a market along its demand curve, and serve as instruments for price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from chalkline.functions.numeric import interpolate, safe_divide, snap_to_zero
from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.markets import links as market_links
from chalkline.markets import observations, shocks
from chalkline.markets.observations import MARKET_MONTH_KEY
from chalkline.models import demand_equation
from chalkline.operators.joins import find_hot_keys, join_hot_salted, join_salted
from chalkline.operators.rows import union_by_name
from chalkline.session import run_concurrently, shuffle_partitions
from chalkline.sources.workspace import materialize

DEMAND_LINKS = ("substitute", "complement")


def compute_log_changes(
    reports: DataFrame, events: DataFrame, how: str = "left"
) -> DataFrame:
    """Compute monthly changes in log price and log quantity, joined to each month's net shifts.

    ``supply_only`` sums the supply shifts of events with no demand shift. A ``full`` join also
    includes months that have only events.
    """
    month_pairs = observations.pair_consecutive_months(reports).where(
        "quantity > 0 AND before.quantity > 0"
    )
    shifts = (
        shocks.get_dated_shifts(events)
        .groupBy(*MARKET_MONTH_KEY)
        .agg(
            *agg_columns(
                demand="sum(demand_shift)",
                supply="sum(supply_shift)",
                supply_only="sum(supply_shift) FILTER (WHERE demand_shift IS NULL)",
            )
        )
    )
    return month_pairs.join(shifts, list(MARKET_MONTH_KEY), how).selectExpr(
        *MARKET_MONTH_KEY,
        "ln(price) - ln(before.price) AS price_step",
        "ln(quantity) - ln(before.quantity) AS quantity_step",
        *(
            f"coalesce({shift}, 0D) AS {shift}"
            for shift in ("demand", "supply", "supply_only")
        ),
    )


def estimate_own_price_elasticities(
    reports: DataFrame, events: DataFrame, min_steps: int = 12
) -> DataFrame:
    """Estimate each market's demand elasticity by OLS and with supply events as an instrument."""

    def elasticity_expr(instrument: str) -> str:
        covariances = [
            f"covar_pop({instrument}, {measure}_step)"
            for measure in ("quantity", "price")
        ]
        return snap_to_zero(safe_divide(f"-{covariances[0]}", covariances[1]))

    aggregates = agg_columns(
        n_steps="count(*)",
        naive_elasticity=elasticity_expr("price_step"),
        supply_led_elasticity=elasticity_expr("supply_only"),
    )
    estimates = (
        compute_log_changes(reports, events).groupBy("market_id").agg(*aggregates)
    )
    return estimates.where(f"n_steps >= {int(min_steps)}")


def fit_demand_system(
    reports: DataFrame,
    events: DataFrame,
    links: DataFrame,
    partners_per_task: int = 256,
) -> DataFrame:
    """Estimate signed own-price and cross-price elasticities for every group of linked markets.

    Each group has one demand equation per market, which jointly estimates the effects of its own
    price and the prices of all its substitutes and complements, controlling for trend, seasonality
    and demand events. Coefficients of unlinked prices are fixed at zero, so the equations are
    fitted in parallel regardless of group size. A market's partners are partitioned across tasks,
    ``partners_per_task`` on average, which does not affect the result.

    Returns one row per market and price; ``status`` gives the reason for a null ``elasticity``.
    The elasticity, its standard error and its 95% confidence interval use only that market's months.
    They are imprecise when the instruments are weak (a low ``first_stage_f``) or the market has
    more partners than months. Prefer ``shrunk_elasticity``: it shrinks less precise estimates
    further towards the mean of all markets, and equals that mean if the market has no evidence.
    ``group_elasticity`` pools the group's instrumented estimates for that ``relation``.
    """
    spark = reports.sparkSession

    def group_by_part(terms: DataFrame) -> GroupedData:
        partition_keys = ["market_id", "part"]
        return terms.repartition(shuffle_partitions(spark), *partition_keys).groupBy(
            *partition_keys
        )

    def fit_equations() -> DataFrame:
        own, partners = _build_equation_terms(
            _build_market_series(reports, events), links, partners_per_task
        )
        multipart = group_by_part(
            union_by_name([_replicate_across_parts(own), partners]).where("n_parts > 1")
        )
        moments = (
            multipart.applyInArrow(
                demand_equation.moments, demand_equation.MOMENTS_SCHEMA
            )
            .groupBy("market_id", "place")
            .agg(*agg_columns(moment="sum(moment)"))
            .groupBy("market_id")
            .agg(
                *agg_columns(
                    moments="sort_array(collect_list(struct(place, moment))).moment"
                )
            )
        )
        terms = union_by_name(
            [_replicate_across_parts(own.join(moments, "market_id", "left")), partners]
        )
        return materialize(
            group_by_part(terms).applyInArrow(
                demand_equation.fit, demand_equation.SCHEMA
            )
        )

    estimates, groups = run_concurrently(
        spark,
        fit_equations,
        lambda: market_links.find_connected_markets(links, DEMAND_LINKS),
    )
    with_group_ids = join_hot_salted(
        estimates, groups, ["market_id"], spread_by="related_market_id", how="left"
    ).selectExpr("coalesce(group_id, market_id) AS group_id", *estimates.columns)
    return _with_pooled_estimates(materialize(with_group_ids))


def _build_market_series(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Collect each market's ``months`` and fit its first-stage regression of price on events.

    The size of the collected array is bounded by the number of calendar months.
    """
    regr_args = "(price_step, push)"
    slope = safe_divide(f"regr_sxy{regr_args}", f"regr_sxx{regr_args}")
    explained_ss = f"coalesce({slope} * regr_sxy{regr_args}, 0)"
    variance = f"(abs(regr_syy{regr_args} - {explained_ss}) / greatest(count(price_step) - 2, 1))"
    month_struct = (
        "struct(period_no, price_step, quantity_step, demand, supply_only, push)"
    )
    changes = compute_log_changes(reports, events, how="full").selectExpr(
        "*", "demand - supply AS push"
    )
    series = changes.groupBy("market_id").agg(
        *agg_columns(
            months=f"collect_list({month_struct})",
            drift=f"regr_avgy{regr_args} - coalesce({slope}, 0) * regr_avgx{regr_args}",
            response=slope,
            variance=variance,
            f=f"IF({variance} > 1e-15, {explained_ss} / {variance}, NULL)",
        )
    )
    return materialize(series)


def _build_equation_terms(
    series: DataFrame, links: DataFrame, partners_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return each market's series with its ``n_parts``, and its partners' series with their ``part``."""
    directed_edges = """stack(2,
        market_id, related_market_id, true, related_market_id, market_id, link_kind != 'input'
    ) AS (market_id, partner_id, holds)"""
    min_kind, max_kind = (
        f"{agg}(nullif(link_kind, 'input'))" for agg in ("min", "max")
    )
    relation = f"IF({min_kind} < {max_kind}, 'disputed', {min_kind})"
    partners = materialize(
        market_links.get_valid_links(links)
        .selectExpr("link_kind", directed_edges)
        .where("holds")
        .groupBy("market_id", "partner_id")
        .agg(*agg_columns(relation=f"coalesce({relation}, 'input')"))
    )
    n_parts = f"INT(ceil(count(*) / {int(partners_per_task)}))"
    part_counts = partners.groupBy("market_id").agg(*agg_columns(n_parts=n_parts))
    own_terms = series.join(part_counts, "market_id", "full").selectExpr(
        "*", *alias_exprs(relation="'own'", partner_id="market_id")
    )
    partner_series = series.withColumnRenamed("market_id", "partner_id")
    bucketed = join_hot_salted(
        partners, part_counts, ["market_id"], spread_by="partner_id"
    )
    bucketed = bucketed.selectExpr(
        "*", "INT(pmod(xxhash64(partner_id), n_parts)) AS part"
    )
    hot_keys = find_hot_keys(partners, ["partner_id"])
    return own_terms, join_hot_salted(
        bucketed,
        partner_series,
        ["partner_id"],
        spread_by="market_id",
        how="left",
        hot=hot_keys,
    )


def _replicate_across_parts(own_terms: DataFrame) -> DataFrame:
    return own_terms.selectExpr(
        "*", "explode(sequence(0, coalesce(n_parts, 1) - 1)) AS part"
    )


def _with_pooled_estimates(estimates: DataFrame) -> DataFrame:
    """Add pooled and shrunk estimates using random-effects inverse-variance weights.

    The between-market variance is estimated per relation (DerSimonian and Laird, "Meta-Analysis in
    Clinical Trials", 1986). There are only four relations, so the per-relation tables are broadcast.
    """
    with_precision = estimates.selectExpr(
        "*",
        "IF(is_instrumented AND std_error > 0, pow(std_error, -2), NULL) AS precision",
    )
    total = "sum(precision)"
    cochran_q = f"sum(precision * pow(elasticity, 2)) - pow(sum(precision * elasticity), 2) / {total}"
    excess_q = f"{cochran_q} - (count(precision) - 1)"
    scale = f"{total} - sum(precision * precision) / {total}"
    between_variance = (
        f"IF(count(precision) > 1, greatest(0D, try_divide({excess_q}, {scale})), 0D)"
    )
    relation_variances = with_precision.groupBy("relation").agg(
        *agg_columns(spread=between_variance)
    )
    weighted = with_precision.join(
        relation_variances.hint("broadcast"), "relation"
    ).selectExpr("*", "1 / (1 / precision + spread) AS weight")

    def pool_estimates(prefix: str, *keys: str) -> DataFrame:
        mean = "sum(weight * elasticity) / sum(weight)"
        std_error = "pow(sum(weight), -0.5D)"
        aggregates = {f"{prefix}_elasticity": mean, f"{prefix}_std_error": std_error}
        return weighted.groupBy(*keys).agg(*agg_columns(**aggregates))

    group_keys = ["group_id", "relation"]
    reliability = "coalesce(spread * weight, 0D)"
    variance = f"(1 - {reliability}) * spread + pow((1 - {reliability}) * overall_std_error, 2)"
    shrunk = interpolate("overall_elasticity", "coalesce(elasticity, 0D)", reliability)
    return (
        join_salted(
            weighted,
            pool_estimates("group", *group_keys),
            group_keys,
            spread_by="market_id",
        )
        .join(pool_estimates("overall", "relation").hint("broadcast"), "relation")
        .selectExpr(
            *estimates.columns,
            *alias_exprs(
                shrunk_elasticity=shrunk, shrunk_std_error=f"sqrt({variance})"
            ),
            "group_elasticity",
            "group_std_error",
        )
    )
