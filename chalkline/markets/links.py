"""Graph analysis of related markets: substitutes, complements and inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.functions.sql import agg_columns, alias_exprs, is_in, recode
from chalkline.markets import observations, shocks
from chalkline.markets.observations import (
    MARKET_MONTH_KEY,
    PRICE_CHANGE,
    QUANTITY_CHANGE,
)
from chalkline.operators.graph import (
    connected_components,
    nearest_seeds,
    signed_reachability,
)
from chalkline.operators.joins import find_hot_keys, join_hot_salted, join_salted
from chalkline.operators.rows import union_by_name
from chalkline.operators.similarity import top_cosine_matches
from chalkline.sources.workspace import materialize

# Direction of a market's price and quantity change when the related good's price rises.
PRICE_RESPONSE = {"substitute": 1, "complement": -1, "input": 1}
QUANTITY_RESPONSE = {"substitute": 1, "complement": -1, "input": -1}
# Direction of each curve's shift when the related good's price rises.
CURVE_RESPONSE = {
    "demand": {"substitute": 1, "complement": -1},
    "supply": {"input": -1},
}


def get_valid_links(
    links: DataFrame, kinds: Sequence[str] = tuple(PRICE_RESPONSE)
) -> DataFrame:
    """Return links of the given kinds, excluding self-links."""
    return links.where(
        f"market_id != related_market_id AND {is_in('link_kind', kinds)}"
    )


def compute_spillovers(events: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the effect of each month's price moves on directly linked markets."""

    def build_net_effect_expr(responses: dict[str, int]) -> str:
        response = recode("link_kind", responses)
        signed_effects = f"lowest * {response}, highest * {response}"
        return shocks.net_effect_sql(
            f"min(least({signed_effects}))", f"max(greatest({signed_effects}))"
        )

    by_month = _get_active_links(events, links).groupBy(*MARKET_MONTH_KEY)
    return by_month.agg(
        *agg_columns(
            n_links="count(*)",
            price_effect=build_net_effect_expr(PRICE_RESPONSE),
            quantity_effect=build_net_effect_expr(QUANTITY_RESPONSE),
        )
    )


def compute_induced_shifts(events: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the monthly ``demand_shift`` or ``supply_shift`` each link induces in its market.

    An ambiguous price effect produces shifts in both directions.
    """
    shift_exprs = {
        f"{curve}_shift": f"move * {recode('link_kind', responses)}"
        for curve, responses in CURVE_RESPONSE.items()
    }
    moves = _get_active_links(events, links).selectExpr(
        "*", "explode(array(lowest, highest)) AS move"
    )
    return moves.selectExpr(*MARKET_MONTH_KEY, *alias_exprs(**shift_exprs))


def propagate_price_effects(links: DataFrame, max_hops: int = 4) -> DataFrame:
    """Propagate a price increase in each market to reachable markets along the shortest paths."""
    sign = recode("link_kind", PRICE_RESPONSE)
    edges = get_valid_links(links).selectExpr(
        *alias_exprs(source="related_market_id", target="market_id", sign=sign)
    )
    return signed_reachability(edges, max_hops).selectExpr(
        *alias_exprs(origin_market_id="origin", market_id="node"),
        "hops",
        *alias_exprs(price_effect=shocks.net_effect_sql("min_sign", "max_sign")),
    )


def attribute_moves_to_events(
    reports: DataFrame, events: DataFrame, links: DataFrame
) -> DataFrame:
    """Attribute each inferred monthly curve shift to the nearest event that could explain it.

    An event explains a move in the same market and month if the curve and direction match. That
    move in turn explains a linked market's move if it matches the link's expected response.
    ``hops`` is the number of links traversed. Ties are broken by the lowest ``shock_id``.
    """
    inferred_shifts = observations.infer_curve_shifts(reports).where(
        "price_move * quantity_move != 0"
    )
    moves = materialize(inferred_shifts)
    stack_expr = """stack(2,
        demand_shift, demand_shift, -supply_shift, supply_shift
    ) AS (price_move, quantity_move)"""
    move_key = [*MARKET_MONTH_KEY, "price_move", "quantity_move"]
    node_expr = "struct(market_id, period_no)"
    seeds = (
        shocks.get_dated_shifts(events)
        .selectExpr("shock_id", *MARKET_MONTH_KEY, stack_expr)
        .groupBy(*move_key)
        .agg(*agg_columns(shock_id="min(shock_id)"))
        .join(moves, move_key, "left_semi")
        .selectExpr(
            *alias_exprs(
                node=node_expr, seed="struct(shock_id, market_id AS origin_market_id)"
            )
        )
    )

    source_moves = moves.selectExpr(
        *alias_exprs(
            related_market_id="market_id", source=node_expr, cause="price_move"
        )
    )
    valid_links = get_valid_links(links).distinct()
    expected_moves = join_hot_salted(
        valid_links,
        source_moves,
        ["related_market_id"],
        spread_by="market_id",
        fans_out=True,
    ).selectExpr(
        *("source", "market_id", "source.period_no"),
        f"cause * {recode('link_kind', PRICE_RESPONSE)} AS price_move",
        f"cause * {recode('link_kind', QUANTITY_RESPONSE)} AS quantity_move",
    )
    hot_keys = find_hot_keys(valid_links, ["market_id"])
    matched_moves = join_hot_salted(
        expected_moves,
        moves,
        move_key,
        spread_by="source",
        how="left_semi",
        hot=hot_keys,
    )
    attributions = nearest_seeds(
        seeds,
        materialize(matched_moves.selectExpr("source", *alias_exprs(target=node_expr))),
    )
    attributions = attributions.selectExpr("node.*", "hops", "seed.*")
    return moves.select(*MARKET_MONTH_KEY, "diagnosis").join(
        attributions, list(MARKET_MONTH_KEY), "left"
    )


def find_connected_markets(links: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return every market in ``links`` with the ID and size of its connected component.

    Only links of the given ``kinds`` are edges. A component's ID is its lowest market ID.
    """
    edges = get_valid_links(links, kinds).selectExpr(
        "market_id AS a", "related_market_id AS b"
    )
    components = connected_components(edges).selectExpr(
        "node AS market_id", "component"
    )
    all_markets = links.selectExpr(
        "explode(array(market_id, related_market_id)) AS market_id"
    )
    members = (
        union_by_name([components, all_markets.where("market_id IS NOT NULL")])
        .groupBy("market_id")
        .agg(*agg_columns(group_id="coalesce(min(component), market_id)"))
    )
    sizes = components.groupBy("component").agg(*agg_columns(group_size="count(*)"))
    sizes = sizes.withColumnRenamed("component", "group_id")
    with_sizes = join_salted(
        members, sizes, ["group_id"], spread_by="market_id", how="left"
    )
    return with_sizes.selectExpr(
        "market_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def infer_related_markets(
    reports: DataFrame, per_market: int = 3, min_changes: int = 12
) -> DataFrame:
    """Find the other markets whose price changes best match each market's quantity changes.

    Matches use cosine ``similarity`` of either sign: positive suggests a substitute, negative a
    complement. Markets with fewer than ``min_changes`` changes in either price or quantity are
    excluded.
    """
    months_expr = (
        "sort_array(collect_list(struct(period_no, price_change, quantity_change)))"
    )
    n_changes_expr = (
        "least(count_if(price_change != 0), count_if(quantity_change != 0))"
    )
    vectors = (
        observations.pair_consecutive_months(reports)
        .selectExpr(
            *MARKET_MONTH_KEY,
            *alias_exprs(
                price_change=PRICE_CHANGE,
                quantity_change=f"coalesce({QUANTITY_CHANGE}, 0D)",
            ),
        )
        .groupBy("market_id")
        .agg(*agg_columns(months=months_expr, n_changes=n_changes_expr))
        .where(f"n_changes >= {max(1, min_changes)}")
        .selectExpr(
            *alias_exprs(id="market_id", dimensions="months.period_no"),
            *alias_exprs(query="months.quantity_change", target="months.price_change"),
        )
    )
    return top_cosine_matches(vectors, per_market).selectExpr(
        "id AS market_id",
        "match_rank",
        "match_id AS related_market_id",
        "cosine AS similarity",
    )


def _get_active_links(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per link and month in which the related market's price moves.

    ``lowest`` and ``highest`` bound the sign of the move. Events are aggregated to one row per
    market and month before the join with the links.
    """
    source_moves = (
        shocks.compute_monthly_effects(events)
        .where("price_effect != 'none'")
        .selectExpr(
            "market_id AS related_market_id",
            "period_no",
            "IF(price_effect = 'up', 1, -1) AS lowest",
            "IF(price_effect = 'down', -1, 1) AS highest",
        )
    )
    return join_hot_salted(
        get_valid_links(links).distinct(),
        source_moves,
        ["related_market_id"],
        spread_by="market_id",
    )
