"""Incrementally maintained tables over streams of schedule points, events and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from chalkline.functions.sql import agg_columns, alias_exprs
from chalkline.markets import clearing, shocks
from chalkline.markets.observations import (
    IS_VALID_REPORT,
    MARKET_MONTH_KEY,
    INVALID_REPORT_REASONS,
)
from chalkline.markets.schedules import IS_VALID_POINT, SIDE_SUMS
from chalkline.operators.ordered import has_large_group
from chalkline.operators.rows import union_by_name
from chalkline.sources.store import StoredTable
from chalkline.sources.workspace import materialize
from chalkline.streaming.runner import Flow, quarantine_flow, stage_stream, run_flows
from chalkline.streaming.state import updated_group_totals

OUTLOOK_DAYS = 28

# Bucket whole-cent prices into bands of width 100 so a typical price grid needs few state keys.
# Each band covers at most 10,000 distinct prices.
_PRICE_BAND = "IF(price = rint(100 * price) / 100, price - price % 100, price)"


def maintain_equilibria(
    points: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each market's clearing price, recomputing only the markets updated in a micro-batch.

    Points are pre-aggregated by price, so state holds one row per price rather than per point.
    A market with many distinct prices is split across tasks, both in state and during clearing.
    """
    spark = points.sparkSession
    market_key = ["market_id"]
    equilibria = StoredTable(
        spark, f"{output_dir}/equilibria", market_key, bucket_by=market_key
    )
    deduplicated_points = (
        points.where(IS_VALID_POINT)
        .selectExpr(
            "point_id", "market_id", "price", "side", "quantity", "submitted_at"
        )
        .dropDuplicates(["point_id"])
    )

    def upsert_equilibria(batch_df: DataFrame) -> None:
        updated_df = materialize(batch_df)
        cleared_df = clearing.find_equilibria(
            updated_df, sliced=has_large_group(updated_df, market_key)
        )
        latest_df = updated_df.groupBy("market_id").agg(
            *agg_columns(last_submitted_at="max(submitted_at)")
        )
        equilibria.upsert(cleared_df.join(latest_df, "market_id"))

    aggregates = SIDE_SUMS | {"submitted_at": "max(submitted_at)"}
    schedules = updated_group_totals(
        deduplicated_points, market_key, ["price"], spread_by=_PRICE_BAND, **aggregates
    )
    run_flows(output_dir, Flow("equilibria", schedules, upsert_equilibria), every=every)
    return equilibria.read()


def maintain_outlooks(
    events: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each market's net event effect over four-week sliding windows starting on Mondays."""
    spark = events.sparkSession
    key = ["market_id", "window_start"]
    outlooks = StoredTable(
        spark, f"{output_dir}/outlooks", key, bucket_by="window_start"
    )
    # Windows align to the Unix epoch, a Thursday, so a four-day offset starts them on Mondays.
    sliding_window = window(
        "occurred_at", f"{OUTLOOK_DAYS} days", "7 days", startTime="4 days"
    )
    effects = (
        events.selectExpr(
            "shock_id", "market_id", "occurred_at", *alias_exprs(**shocks.SHIFTS)
        )
        .where(
            "occurred_at IS NOT NULL AND coalesce(demand_shift, supply_shift) IS NOT NULL"
        )
        .dropDuplicates(["shock_id"])
        .groupBy("market_id", sliding_window)
        .agg(*agg_columns(n_events="count(*)", **shocks.net_effect_aggregates()))
        .selectExpr(
            "market_id",
            "CAST(window.start AS DATE) AS window_start",
            "n_events",
            "price_effect",
            "quantity_effect",
        )
    )
    run_flows(output_dir, Flow("outlooks", effects, outlooks.upsert), every=every)
    return outlooks.read()


def maintain_monthly_figures(
    reports: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest report per market and month, deleting the row if that report is invalid."""
    spark = reports.sparkSession
    figures = StoredTable(
        spark, f"{output_dir}/monthly_figures", MARKET_MONTH_KEY, bucket_by="period_no"
    )
    latest_reports = (
        reports.dropDuplicates(["report_id"])
        .groupBy(*MARKET_MONTH_KEY)
        .agg(
            *agg_columns(
                last="max(struct(reported_at, report_id, price, quantity))",
                n_reports="count(*)",
            )
        )
        .selectExpr(
            *MARKET_MONTH_KEY,
            "last.report_id",
            "last.price",
            "last.quantity",
            "last.price * last.quantity AS revenue",
            "n_reports",
            f"({IS_VALID_REPORT}) IS NOT TRUE AS is_void",
        )
    )
    run_flows(
        output_dir,
        Flow(
            "monthly_figures",
            latest_reports,
            lambda batch_df: figures.upsert(batch_df, delete_flag="is_void"),
        ),
        quarantine_flow(
            reports, INVALID_REPORT_REASONS, output_dir, "invalid_reports", "report_id"
        ),
        every=every,
    )
    return figures.read()


def maintain_first_reports(
    events: DataFrame, reports: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally match each event to the next report for the same market and month.

    A direct stream-stream join would match every event in a month to every report and could not
    update a match. Instead, reports are joined only to the dates on which their market has events.
    Each date has its own timeline in the state store, which reduces skew from busy markets, and a
    micro-batch recomputes matches for the dates it updated. Timelines use built-in aggregates since
    most hold only one or two entries: that date's entries and the first report after that date.
    """
    spark = events.sparkSession
    day_key = [*MARKET_MONTH_KEY, "event_date"]
    first_reports = StoredTable(
        spark,
        f"{output_dir}/first_reports",
        ["shock_id", "period_no"],
        bucket_by="period_no",
    )
    event_entries = shocks.build_event_entries(events).selectExpr(
        "*", "DATE(entered_at) AS event_date"
    )
    report_entries = (
        shocks.build_report_entries(reports)
        .join(event_entries.select(*day_key).dropDuplicates(), list(MARKET_MONTH_KEY))
        .where("DATE(entered_at) >= event_date")
    )
    staging_flow, entries = stage_stream(
        union_by_name([event_entries, report_entries]), output_dir, "timeline_entries"
    )
    entry_expr = "struct(entered_at, is_report, entry_id, price, quantity)"
    timelines = entries.groupBy(*day_key).agg(
        *agg_columns(
            own=f"collect_set(IF(DATE(entered_at) = event_date, {entry_expr}, NULL))",
            next_report=f"min(IF(DATE(entered_at) > event_date, {entry_expr}, NULL))",
        )
    )

    def upsert_matches(batch_df: DataFrame) -> None:
        updated_df = batch_df.selectExpr(
            *day_key, "inline(array_append(own, next_report))"
        )
        first_reports.upsert(
            shocks.first_reports(updated_df.where("is_report IS NOT NULL"), day_key)
        )

    matching_flow = Flow("timelines", timelines, upsert_matches)
    if every:
        run_flows(output_dir, staging_flow, matching_flow, every=every)
    else:
        run_flows(output_dir, staging_flow)
        run_flows(output_dir, matching_flow)
    return first_reports.read()
