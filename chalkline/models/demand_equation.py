"""One market's demand equation, as a mixed model whose size depends only on the number of months.

Each monthly price change is decomposed into a fitted value, explained by news events, and a
residual. Both are regressors, and the fitted value's coefficient is the elasticity: the
control-function form of instrumental variables. While one price is estimated as a fixed effect, all
others are random effects, distributed around a mean for their relation type. They then enter only
through sums and a month-by-month Gram matrix, which tasks can aggregate over any number of partners.

When a partner has no report for a month, its price change is predicted from its events. The fitted
value enters as usual, and the unobserved residual increases that month's variance.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

# Serialize this module by value with the task closure, so executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMA = pa.schema(
    {
        "market_id": pa.int64(),
        "relation": pa.string(),
        "related_market_id": pa.int64(),
        "n_steps": pa.int64(),
        "status": pa.string(),
        "is_instrumented": pa.bool_(),
        "elasticity": pa.float64(),
        "std_error": pa.float64(),
        "ci_low": pa.float64(),
        "ci_high": pa.float64(),
        "first_stage_f": pa.float64(),
    }
)
SCHEMA = from_arrow_schema(_ARROW_SCHEMA)
MOMENTS_SCHEMA = "market_id bigint, place bigint, moment double"

MIN_RESIDUAL_DOF = 5

_RELATION_TYPES = ("substitute", "complement", "disputed")
_EPSILON = 1e-9
_NORMAL_975 = 1.959964

# Weakly informative prior variances of the own-price elasticity and of each relation type's mean.
_OWN_VARIANCE, _KIND_VARIANCE = 25.0, 0.5
# Grids searched per market: variance of partner coefficients around their mean, and noise variance.
_SCATTERS = np.array([0.05, 0.1, 0.2, 0.4, 0.8]) ** 2
_NOISE_VARIANCES = np.geomspace(1e-10, 10, 120)


def moments(terms: pa.Table) -> pa.Table:
    """Compute flattened partial moments for a subset of a market's partners, to sum by ``place``."""
    values = _Equation(terms).moments().ravel()
    market_ids = pa.repeat(terms["market_id"][0], len(values))
    return pa.table(
        {"market_id": market_ids, "place": np.arange(len(values)), "moment": values}
    )


def fit(terms: pa.Table) -> pa.Table:
    """Estimate the elasticity of each price in ``terms``, or report why it cannot be estimated.

    ``terms`` holds a market's ``own`` row and one ``part`` of its partners. If there are several
    parts, the own row carries their summed ``moments``, and only part 0 emits the own-price estimate.
    """
    equation = _Equation(terms)
    totals = terms["moments"][equation.own]
    local_moments = equation.moments()
    totals = (
        totals.values.to_numpy().reshape(local_moments.shape)
        if totals.is_valid
        else local_moments
    )
    slopes, std_errors = equation.solve(totals)

    n_steps = equation.is_reported.sum(axis=1)
    status = np.select(
        [equation.n_spare < MIN_RESIDUAL_DOF, n_steps == 0, np.isnan(std_errors)],
        ["too_few_months", "price_not_reported", "price_never_moved"],
        "estimated",
    )
    margins = std_errors * _t_quantile_975(max(equation.n_spare, MIN_RESIDUAL_DOF))
    stats = [slopes, std_errors, slopes - margins, slopes + margins, equation.strengths]
    columns = [
        *(terms[name] for name in ("market_id", "relation", "partner_id")),
        *(n_steps, status, equation.is_instrumented),
        *(
            pa.array(stat, mask=(status != "estimated") | ~np.isfinite(stat))
            for stat in stats
        ),
    ]
    output_relations = (
        [*_RELATION_TYPES, "own"] if terms["part"][0].as_py() == 0 else _RELATION_TYPES
    )
    return pa.table(columns, schema=_ARROW_SCHEMA).filter(
        np.isin(equation.relations, output_relations)
    )


class _Equation:
    """A market's price changes as term-by-month matrices: fitted (``led``) and residual (``rest``)."""

    def __init__(self, terms: pa.Table) -> None:
        self.relations = terms["relation"].to_numpy()
        self.own = int(np.flatnonzero(self.relations == "own")[0])
        series = terms["months"].combine_chunks()
        term_idx = series.value_parent_indices().to_numpy()
        entries = series.flatten()
        periods = entries.field("period_no").to_numpy()
        has_price_change = (
            entries.field("price_step").is_valid().to_numpy(zero_copy_only=False)
        )
        months = np.sort(periods[(term_idx == self.own) & has_price_change])
        in_sample = np.isin(periods, months)

        def pivot_by_month(name: str, fill_value: float) -> np.ndarray:
            matrix = np.full((len(terms), len(months)), fill_value)
            values = entries.field(name).to_numpy(zero_copy_only=False)
            matrix[term_idx[in_sample], np.searchsorted(months, periods[in_sample])] = (
                values[in_sample]
            )
            return matrix

        price_changes = pivot_by_month("price_step", np.nan)
        self.is_reported = ~np.isnan(price_changes)
        stage1 = {
            name: terms[name].to_numpy()
            for name in ("drift", "response", "variance", "f")
        }
        self.is_instrumented = np.abs(stage1["response"]) > _EPSILON
        self.strengths = stage1["f"].copy()
        intercept, slope, self._variances = (
            np.nan_to_num(stage1[name])[:, None]
            for name in ("drift", "response", "variance")
        )
        fitted = intercept + slope * pivot_by_month("push", 0.0)
        self.led = np.where(
            self.is_instrumented[:, None] | ~self.is_reported, fitted, price_changes
        )
        self.rest = np.where(self.is_reported, price_changes - self.led, 0)

        angle = 2 * np.pi * (months % 12) / 12
        demand, self._quantity, self._supply = (
            pivot_by_month(name, 0.0)[self.own]
            for name in ("demand", "quantity_step", "supply_only")
        )
        controls = np.column_stack(
            [np.ones(len(months)), np.sin(angle), np.cos(angle), demand]
        )
        left_vectors, singular_values, _ = np.linalg.svd(controls)
        self._uncontrolled = left_vectors[:, (singular_values > _EPSILON).sum() :]
        self.n_spare = self._uncontrolled.shape[1] - 2

    def moments(self) -> np.ndarray:
        """Stack input costs, unreported variance, two sums per relation type, and the Gram matrix."""
        is_partner = np.isin(self.relations, _RELATION_TYPES)
        costs = (self.led + self.rest)[self.relations == "input"].sum(axis=0)
        unreported_var = (self._variances * ~self.is_reported)[is_partner].sum(axis=0)
        masks = [self.relations == relation for relation in _RELATION_TYPES]
        sums = [
            component[mask].sum(axis=0)
            for mask in masks
            for component in (self.led, self.rest)
        ]
        components = np.concatenate([self.led[is_partner], self.rest[is_partner]])
        return np.vstack([costs, unreported_var, *sums, components.T @ components])

    def solve(self, total_moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's elasticity and standard error, or NaN, given all partners' moments."""
        if self.n_spare < MIN_RESIDUAL_DOF:
            return (np.full(len(self.relations), np.nan),) * 2
        basis = self._uncontrolled
        n_sums = 2 * len(_RELATION_TYPES)
        (costs, unreported_var), sums, gram = np.split(total_moments, [2, 2 + n_sums])
        quantity = self._quantity @ basis
        sums = sums @ basis
        gram = basis.T @ gram @ basis
        prices = np.stack([self.led, self.rest], axis=1) @ basis
        prices[self.own] = self._split_own_price(
            prices[self.own].sum(axis=0), costs @ basis
        )

        term_grams = prices.transpose(0, 2, 1) @ prices
        base_cov = _KIND_VARIANCE * (sums.T @ sums + (basis.T * unreported_var) @ basis)
        base_cov += _OWN_VARIANCE * term_grams[self.own]
        partner_var, noise_var = _estimate_variance_components(quantity, base_cov, gram)
        # Leave-one-out covariance per term: the total covariance minus that term's contribution.
        loo_cov = (
            base_cov
            + partner_var * gram
            + noise_var * np.eye(len(quantity))
            + np.zeros_like(term_grams)
        )
        loo_cov[self.own] -= _OWN_VARIANCE * term_grams[self.own]
        for relation, rel_sums in zip(
            _RELATION_TYPES, sums.reshape(len(_RELATION_TYPES), 2, -1), strict=True
        ):
            mask = self.relations == relation
            loo_sums = rel_sums - prices[mask]
            contribution = (
                rel_sums.T @ rel_sums - loo_sums.transpose(0, 2, 1) @ loo_sums
            )
            loo_cov[mask] -= (
                _KIND_VARIANCE * contribution + partner_var * term_grams[mask]
            )

        weighted = np.linalg.solve(loo_cov, prices.transpose(0, 2, 1))
        covariances = np.linalg.pinv(prices @ weighted, rcond=1e-12, hermitian=True)
        slopes, residual_slopes = np.einsum(
            "tij,tmj,m->it", covariances, weighted, quantity
        )
        fitted_ss, residual_ss = (prices**2).sum(axis=2).T
        fitted_ss[fitted_ss < _EPSILON**2] = np.nan
        # Correct for first-stage estimation error, which matters more the more the two slopes differ.
        first_stage_var = (
            (residual_slopes - slopes) ** 2 * residual_ss / self.n_spare / fitted_ss
        )
        return slopes, np.sqrt(np.abs(covariances[:, 0, 0]) + first_stage_var)

    def _split_own_price(self, price: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Decompose the market's own price into fitted values and residuals.

        Only supply shifters are valid instruments: the market's supply-only events and input costs.
        """
        instruments = np.column_stack([self._supply @ self._uncontrolled, costs])
        left_vectors, singular_values, _ = np.linalg.svd(
            instruments, full_matrices=False
        )
        basis = left_vectors[:, singular_values > _EPSILON]
        fitted = basis @ (basis.T @ price)
        self.is_instrumented[self.own], self.strengths[self.own] = (
            fitted @ fitted > _EPSILON**2,
            np.nan,
        )
        if not self.is_instrumented[self.own]:
            return np.stack([price, 0 * price])
        if (residual_ss := np.sum((price - fitted) ** 2)) > _EPSILON**2:
            rank = basis.shape[1]
            self.strengths[self.own] = (fitted @ fitted / rank) / (
                residual_ss / (len(price) - rank)
            )
        return np.stack([fitted, price - fitted])


def _estimate_variance_components(
    quantity: np.ndarray, base_cov: np.ndarray, gram: np.ndarray
) -> tuple[float, float]:
    """Find the maximum-likelihood partner coefficient variance and noise variance by grid search."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        base_cov + _SCATTERS[:, None, None] * gram
    )
    variances = np.maximum(eigenvalues, 0)[:, None, :] + _NOISE_VARIANCES[:, None]
    squared_projections = (quantity @ eigenvectors)[:, None, :] ** 2
    deviance = (np.log(variances) + squared_projections / variances).sum(axis=2)
    partner_var_idx, noise_var_idx = np.unravel_index(
        deviance.round(6).argmin(), deviance.shape
    )
    return _SCATTERS[partner_var_idx], _NOISE_VARIANCES[noise_var_idx]


def _t_quantile_975(dof: int) -> float:
    """Approximate the 97.5% quantile of Student's t with the Cornish-Fisher expansion."""
    z = _NORMAL_975
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
