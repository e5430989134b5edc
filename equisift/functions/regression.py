"""NumPy regression solvers that run inside Spark tasks.

Spark aggregates each stock's weekly observations into sums of products. This leaves a system of at
most seven equations per stock, which NumPy solves for a whole Arrow batch of stocks at once.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Regressors are collinear if a linear combination has variance below this, relative to their scale.
_COLLINEARITY_TOLERANCE = 1e-13
_PERFECT_FIT_TOLERANCE = 1e-12


def product_terms(n_variables: int) -> list[tuple[int, int]]:
    """Return the variable index pairs for the sums of products, in `least_squares` input order."""
    return [(i, j) for i in range(n_variables) for j in range(i, n_variables)]


def least_squares(
    sums: np.ndarray, is_constant: np.ndarray, n_factors: int
) -> dict[str, np.ndarray]:
    """Fit ordinary least squares (OLS) with an intercept, for one stock per row of `sums`.

    Each row holds the summed `product_terms` of the variables (1, factors..., return).
    `is_constant` flags stocks with constant returns; their slopes are exactly zero. All results
    are NaN for a stock with too few weekly observations or with collinear factors.

    Near-constant returns lose precision in these sums through catastrophic cancellation. Callers
    should center the returns on the stock's mean first, then add that mean back to the intercept.
    """
    n_variables = n_factors + 2
    rows, columns = np.triu_indices(n_variables)
    gram = np.empty((len(sums), n_variables, n_variables))
    gram[:, rows, columns] = gram[:, columns, rows] = sums
    identity = np.eye(n_factors)

    with np.errstate(all="ignore"):
        n = gram[:, 0, 0]
        means = gram[:, 0, 1:] / n[:, None]
        centered = gram[:, 1:, 1:] - gram[:, 1:, :1] * means[:, None, :]
        centered[is_constant, -1, :] = 0.0
        factor_means = means[:, :-1]
        sxx = centered[:, :-1, :-1]
        sxy = centered[:, -1, :-1]
        total_ss = np.maximum(centered[:, -1, -1], 0.0)

        norms = np.sqrt(np.einsum("sii->si", gram)[:, 1:-1])
        scaled = sxx / (norms[:, :, None] * norms[:, None, :])
        solvable = (
            (n >= n_variables)
            & np.isfinite(scaled).all(axis=(1, 2))
            & np.isfinite(total_ss)
        )
        scaled[~solvable] = identity
        solvable &= np.linalg.eigvalsh(scaled)[:, 0] > _COLLINEARITY_TOLERANCE

        inverse = np.linalg.inv(np.where(solvable[:, None, None], sxx, identity))
        betas = np.einsum("sij,sj->si", inverse, sxy)
        premium = (betas * factor_means).sum(axis=1)
        coefficients = np.column_stack([means[:, -1] - premium, betas])

        residual_ss = total_ss - (betas * sxy).sum(axis=1)
        residual_ss[residual_ss <= _PERFECT_FIT_TOLERANCE * total_ss] = 0.0
        residual_sd = np.sqrt(residual_ss / (n - n_factors - 1))
        alpha_variance = 1 / n + np.einsum(
            "si,sij,sj->s", factor_means, inverse, factor_means
        )
        variances = np.column_stack([alpha_variance, np.einsum("sii->si", inverse)])

        fit = {
            "coefficients": coefficients,
            "standard_errors": residual_sd[:, None] * np.sqrt(variances),
            "premium": premium,
            "volatility": np.sqrt(total_ss / (n - 1)),
            "r_squared": 1 - residual_ss / total_ss,
            "residual_sd": residual_sd,
        }
    for values in fit.values():
        values[~solvable] = np.nan
    return fit


def fit_huber(
    factors: np.ndarray, returns: np.ndarray, cutoff_in_sds: float
) -> tuple[float, float, np.ndarray] | None:
    """Minimize one stock's Huber loss, taking the better of a Newton and an IRLS step each time.

    An iteratively reweighted least squares (IRLS) step lowers the loss everywhere except at the
    minimum, so iteration stops only there. A Newton step reaches the minimum exactly once the
    outlier weeks are correctly identified.

    Returns the cutoff, the loss and the coefficients, or None if the OLS fit that determines
    the cutoff is undefined or has zero residuals.
    """
    design = np.column_stack([np.ones(len(returns)), factors])
    mean_return = returns.mean()
    returns = returns - mean_return
    variables = np.column_stack([design, returns])
    sums = (variables.T @ variables)[np.triu_indices(variables.shape[1])]
    ols_fit = least_squares(
        sums[None], np.array([np.ptp(returns) == 0]), factors.shape[1]
    )
    cutoff = cutoff_in_sds * ols_fit["residual_sd"][0]
    if not cutoff > 0:
        return None

    def huber_loss(params: np.ndarray) -> float:
        abs_residuals = np.abs(returns - design @ params)
        clipped = np.minimum(abs_residuals, cutoff)
        return (clipped * (abs_residuals - clipped / 2)).sum()

    def take_step(params: np.ndarray) -> np.ndarray:
        residuals = returns - design @ params
        weights = cutoff / np.maximum(np.abs(residuals), cutoff)
        neg_gradient = design.T @ (weights * residuals)
        hessians = (
            (design.T * row_weights) @ design for row_weights in (weights == 1, weights)
        )
        return min(
            (
                params + np.linalg.lstsq(hessian, neg_gradient)[0]
                for hessian in hessians
            ),
            key=huber_loss,
        )

    coefficients = ols_fit["coefficients"][0]
    while huber_loss(candidate := take_step(coefficients)) < huber_loss(coefficients):
        coefficients = candidate
    return (
        cutoff,
        huber_loss(coefficients),
        np.append(coefficients[0] + mean_return, coefficients[1:]),
    )


def bootstrap_sharpe_ratios(
    factors: np.ndarray, returns: np.ndarray, n_resamples: int, seed: int
) -> np.ndarray:
    """Return one stock's weekly Sharpe ratio (premium / volatility) per resample, NaN if undefined."""
    n = len(returns)
    sample_indices = np.random.default_rng(seed).integers(n, size=(n_resamples, n))
    flat_indices = (sample_indices + n * np.arange(n_resamples)[:, None]).ravel()
    counts = (
        np.bincount(flat_indices, minlength=sample_indices.size)
        .reshape(sample_indices.shape)
        .astype(float)
    )

    variables = np.column_stack([np.ones(n), factors, returns - np.median(returns)])
    rows, columns = np.triu_indices(variables.shape[1])
    sums = counts @ (variables[:, rows] * variables[:, columns])
    fit = least_squares(
        sums, np.ptp(returns[sample_indices], axis=1) == 0, factors.shape[1]
    )
    return fit["premium"] / np.where(fit["volatility"] > 0, fit["volatility"], np.nan)
