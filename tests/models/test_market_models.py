"""Test market models against a simple baseline and the ground truth of a simulated economy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from chalkline.jobs import models
from chalkline.markets.shocks import DRIVERS
from chalkline.models import demand
from chalkline.models.evaluation import holdout_metrics_table
from tests.support.compare import assert_same_rows, rows_by_key
from tests.support.tables import as_rows, make_input_df

TRUE_ELASTICITY = {"own": -1.2, "substitute": 0.5, "complement": -0.4}
N_MARKETS = 120
N_QUIET_MARKETS = 10


def fit_naive_bayes(examples):
    """Fit naive Bayes on (headline, label) pairs and return a function that labels a headline."""
    word_counts = defaultdict(Counter)
    priors = Counter(label for _, label in examples)
    for headline, label in examples:
        word_counts[label].update(headline.lower().split())
    vocabulary = set().union(*word_counts.values())
    smoothed_totals = {
        label: counts.total() + len(vocabulary) for label, counts in word_counts.items()
    }

    def log_score(headline, label):
        known_words = [word for word in headline.lower().split() if word in vocabulary]
        log_likelihood = sum(
            math.log((word_counts[label][word] + 1) / smoothed_totals[label])
            for word in known_words
        )
        return math.log(priors[label]) + log_likelihood

    return lambda headline: max(priors, key=lambda label: log_score(headline, label))


def test_headline_accuracy_matches_naive_bayes_baseline(spark, either_data, output):
    events = {
        event["shock_id"]: (event["headline"], event["driver"])
        for event in pq.read_table(f"{either_data}/market_shocks.parquet").to_pylist()
        if event["headline"] is not None
    }
    labelled = {
        shock_id: event for shock_id, event in events.items() if event[1] in DRIVERS
    }
    baseline = fit_naive_bayes(
        [event for shock_id, event in labelled.items() if shock_id % 5]
    )
    holdout = {
        shock_id: event for shock_id, event in labelled.items() if shock_id % 5 == 0
    }

    predictions = rows_by_key(
        models.label_headlines(spark, either_data, output), "shock_id"
    )
    assert predictions.keys() == events.keys()
    assert {row.predicted_driver for row in predictions.values()} <= set(DRIVERS)
    text_label_pairs = {
        (events[key][0].lower(), row.predicted_driver)
        for key, row in predictions.items()
    }
    assert len(text_label_pairs) == len(dict(text_label_pairs))

    accuracy = np.mean(
        [
            predictions[key].predicted_driver == event[1]
            for key, event in holdout.items()
        ]
    )
    baseline_accuracy = np.mean(
        [baseline(text) == label for text, label in holdout.values()]
    )
    assert accuracy >= baseline_accuracy - 0.02
    metrics = dict(holdout_metrics_table(spark, output, "headline").read().collect())
    assert metrics == {"n_rows": len(holdout), "accuracy": pytest.approx(accuracy)}


def simulate_economy(
    spark, elasticities: np.ndarray, links: list[tuple], is_reported: np.ndarray
):
    """Simulate market tables where ``elasticities[m, r]`` is the elasticity of quantity m to price r.

    Unobserved demand shocks move price and quantity together, which biases a naive regression.
    The first ``N_QUIET_MARKETS`` markets have only one supply event, too few for a reliable estimate.
    """
    rng = np.random.default_rng(11)
    shape = is_reported.shape
    months = np.arange(1, shape[1] + 1)
    shifts = dict(
        zip(("taste", "technology"), rng.integers(-1, 2, (2, *shape)), strict=True)
    )
    shifts["technology"][:N_QUIET_MARKETS] = months == 9
    demand_shocks = 0.04 * shifts["taste"] + 0.05 * np.sin(months * np.pi / 6)
    demand_shocks = demand_shocks + rng.normal(0, 0.04, shape)
    log_price_changes = (
        demand_shocks / 2 - 0.08 * shifts["technology"] + rng.normal(0, 0.01, shape)
    )
    log_quantity_changes = demand_shocks + elasticities @ log_price_changes
    prices, quantities = np.exp(
        np.cumsum([log_price_changes, log_quantity_changes], axis=2)
    )

    reports, events = [], []
    for market, month in np.ndindex(shape):
        row = {"market_id": market, "report_id": len(reports), "period_no": month + 1}
        measures = {
            "price": prices[market, month],
            "quantity": quantities[market, month],
        }
        reports += [row | measures] if is_reported[market, month] else []
        row["occurred_at"] = datetime(2022 + month // 12, month % 12 + 1, 15)
        for driver, directions in shifts.items():
            event = {
                "shock_id": len(events),
                "direction": int(directions[market, month]),
            }
            events.append(row | event | {"driver": driver})
    short_series = [
        {
            "market_id": 999,
            "report_id": -month,
            "period_no": month,
            "price": month,
            "quantity": 1,
        }
        for month in (1, 2, 3)
    ]
    return (
        make_input_df(spark, "market_observations", reports + short_series),
        make_input_df(spark, "market_shocks", events),
        make_input_df(
            spark,
            "market_links",
            as_rows("market_id related_market_id link_kind", *links),
        ),
    )


def ring_links() -> list[tuple[int, int, str]]:
    """Link the markets in a ring, each with one substitute and one complement as neighbours."""
    markets = range(N_MARKETS)
    substitutes = [(m, m ^ 1, "substitute") for m in markets]
    return substitutes + [
        (m, (((m + 1) ^ 1) - 1) % N_MARKETS, "complement") for m in markets
    ]


def true_elasticities(links: list[tuple], spread: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    elasticities = np.zeros((N_MARKETS, N_MARKETS))
    for market, related, kind in [*links, *((m, m, "own") for m in range(N_MARKETS))]:
        elasticities[market, related] = rng.normal(TRUE_ELASTICITY[kind], spread)
    return elasticities


@pytest.fixture(scope="module")
def economy(spark):
    elasticities = true_elasticities(ring_links(), spread=0)
    return simulate_economy(
        spark, elasticities, ring_links(), np.ones((N_MARKETS, 48), bool)
    )


def test_demand_system_recovers_true_elasticities_with_calibrated_intervals(economy):
    fits = demand.fit_demand_system(*economy).toArrow().to_pandas()
    ring_fits = fits[fits.group_id == 0]
    isolated_fits = fits[fits.group_id != 0]
    assert list(isolated_fits.market_id) == [999]
    assert isolated_fits.elasticity.isna().all()

    assert ring_fits.relation.value_counts().to_dict() == dict.fromkeys(
        TRUE_ELASTICITY, N_MARKETS
    )
    assert ring_fits.is_instrumented.all()
    truth = ring_fits.relation.map(TRUE_ELASTICITY)
    assert 0.9 <= truth.between(ring_fits.ci_low, ring_fits.ci_high).mean() <= 0.99
    assert (ring_fits.elasticity - truth).abs().median() < 0.1
    assert (ring_fits.group_elasticity - truth).abs().max() < 0.05

    assert (ring_fits.shrunk_elasticity - truth).abs().max() < 0.15
    assert (ring_fits.elasticity - truth).abs().max() > 0.5
    own_price_fits = ring_fits[ring_fits.relation == "own"]
    weak_f_stat, strong_f_stat = own_price_fits.first_stage_f.groupby(
        own_price_fits.market_id >= N_QUIET_MARKETS
    ).median()
    f_stat_per_event = 0.08**2 / (0.02**2 + 0.01**2)
    assert [weak_f_stat, strong_f_stat] == pytest.approx(
        [1 + f_stat_per_event, 30 * f_stat_per_event], rel=0.25
    )


def test_estimates_elasticity_per_hub_partner_despite_missing_months(spark):
    hub, partners = N_MARKETS - 1, range(20, 80)
    hub_links = [
        (*pair, "substitute") for m in partners for pair in ((hub, m), (m, hub))
    ]
    links = ring_links() + hub_links
    elasticities = true_elasticities(links, spread=0.3)
    is_reported = np.random.default_rng(4).random((N_MARKETS, 48)) > 0.05
    is_reported[hub] = True
    tables = simulate_economy(
        spark, elasticities, [*links, (hub, 5000, "complement")], is_reported
    )
    result = demand.fit_demand_system(*tables, partners_per_task=8).toArrow()
    assert_same_rows(result, demand.fit_demand_system(*tables))

    fits = result.to_pandas().set_index(["market_id", "related_market_id"])
    assert fits.status[fits.elasticity.isna()].to_dict() == {
        (hub, 5000): "price_not_reported",
        **dict.fromkeys([(5000, hub), (5000, 5000), (999, 999)], "too_few_months"),
    }
    fits = fits[fits.status == "estimated"]
    fits = fits.assign(truth=[elasticities[pair] for pair in fits.index])
    assert len(fits) == len(links) + N_MARKETS
    assert 0.9 <= fits.truth.between(fits.ci_low, fits.ci_high).mean() <= 0.99
    # Excessive shrinkage would collapse the estimates to the mean for each link type.
    relation_means = fits.relation.map(TRUE_ELASTICITY)
    assert (fits.shrunk_elasticity - fits.truth).std() < 0.5 * (
        relation_means - fits.truth
    ).std()
    hub_fits = fits.loc[hub].loc[partners]
    assert hub_fits.shrunk_elasticity.corr(hub_fits.truth) > 0.5
    assert hub_fits.truth.between(hub_fits.ci_low, hub_fits.ci_high).mean() >= 0.9


def test_supply_events_remove_naive_regression_bias(economy):
    fits = demand.estimate_own_price_elasticities(*economy[:2]).toArrow().to_pandas()
    assert fits.supply_led_elasticity.median() == pytest.approx(1.2, abs=0.05)
    assert fits.naive_elasticity.median() < 1
