"""Fit a piecewise-linear trend with yearly seasonality to a single weekly time series.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), fitted here by penalised least
squares. Any observed week is a candidate changepoint, selected only if it improves an information
criterion, and cross-validation sets the smoothness of the seasonality. The linear terms are never
penalised, so the fit is at least as good as a straight line.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEKS_PER_YEAR = 365.25 / 7
SEASON_MIN_WEEKS = 104
HARMONICS = 10

# Candidate penalties on the curvature of the seasonal component, in ascending order.
SEASON_PENALTIES = (1e-3, 3e-2, 1.0, 5.0, 30.0, 1e3)

# Plain cross-validation tends to undersmooth, so degrees of freedom are inflated by this factor
# (Kim and Gu, "Smoothing Spline Gaussian Regression", 2004).
PARAMETER_WEIGHT = 1.4

# Minimum length of a linear segment, so a single outlier week can't create a changepoint.
MIN_POINTS_PER_SEGMENT = 8

# Parameters charged per changepoint: one for its magnitude and two for its location, which is the
# best of many candidates (Zhang and Siegmund, "A Modified Bayes Information Criterion", 2007).
PARAMETERS_PER_CHANGEPOINT = 3

# How noise scales with the level above the series minimum: constant, Poisson-like or proportional.
NOISE_EXPONENTS = (0.0, 0.5, 1.0)

# Changepoint selection downweights weeks over this many sigmas from their neighbours' median.
OUTLIER_SIGMAS = 3

# Target coverage of the prediction interval, and the corresponding normal z-score.
INTERVAL_COVERAGE = 0.8
INTERVAL_Z_SCORE = 1.2816


class TrendFit(NamedTuple):
    """Fitted components per requested week. ``turn`` is the change in ``slope`` from that week on."""

    trend: np.ndarray
    season: np.ndarray
    half_width: np.ndarray
    slope: np.ndarray
    turn: np.ndarray


def fit_series(weeks: np.ndarray, values: np.ndarray) -> TrendFit:
    """Fit ``values`` to the first ``len(values)`` of the ascending ``weeks`` and predict all weeks."""
    n = len(values)
    time = weeks - weeks[0]
    span = time[n - 1]
    median = np.median(values)
    scale = np.abs(values - median).max() or 1.0
    target = (values - median) / scale

    harmonics = np.arange(1, HARMONICS + 1 if span >= SEASON_MIN_WEEKS else 1)
    angles = 2 * np.pi * np.outer(time, harmonics) / WEEKS_PER_YEAR
    fourier_terms = np.column_stack([np.sin(angles), np.cos(angles)])
    base_design = np.column_stack([fourier_terms, np.ones_like(time), time / span])
    curvature = np.r_[harmonics**4, harmonics**4, 0, 0]

    base_fit = (
        base_design[:n]
        @ _select_inverse_by_gcv(base_design[:n], curvature, target)
        @ (base_design[:n].T @ target)
    )
    sample_weights = _robust_weights(target - base_fit, base_fit - target.min())
    hinges = np.maximum(time[:, None] - time[:n], 0) / span
    changepoints = _select_changepoints(
        base_design[:n], curvature, hinges[:n], target, sample_weights
    )
    design = np.column_stack([base_design, hinges[:, changepoints]])

    covariance = _select_inverse_by_gcv(
        design[:n], np.r_[curvature, 0 * changepoints], target
    )
    coefs = covariance @ (design[:n].T @ target)
    fourier_coefs, (_, slope), hinge_coefs = np.split(
        coefs, [fourier_terms.shape[1], base_design.shape[1]]
    )
    fitted = design @ coefs
    season = fourier_terms @ fourier_coefs
    slope_changes = (time[:, None] == time[changepoints]) @ hinge_coefs / span

    hat_matrix = design @ covariance @ design[:n].T
    residuals = (target - fitted[:n]) / np.sqrt(
        np.maximum(1 - hat_matrix.diagonal(), 1e-9)
    )
    noise_scale = _estimate_noise_scale(residuals, fitted - target.min())
    scaled_residuals = np.abs(residuals) / noise_scale[:n]
    empirical_quantile = np.quantile(scaled_residuals, INTERVAL_COVERAGE)
    # Forecast intervals add parameter uncertainty and future changepoints at the historical rate.
    # Small counts cluster on a few values, so the normal quantile is a floor for the empirical one.
    noise = noise_scale * max(
        empirical_quantile, INTERVAL_Z_SCORE * np.sqrt(np.mean(scaled_residuals**2))
    )
    horizon = np.maximum(time - span, 0)
    variance = np.where(
        horizon > 0,
        noise**2 + hat_matrix**2 @ noise[:n] ** 2,
        (noise_scale * empirical_quantile) ** 2,
    )
    trend_variance = (
        INTERVAL_Z_SCORE**2 * (slope_changes @ slope_changes) / span * horizon**3 / 3
    )
    return TrendFit(
        trend=median + scale * (fitted - season),
        season=scale * season,
        half_width=scale * np.sqrt(variance + trend_variance),
        slope=scale * (slope / span + np.cumsum(slope_changes)),
        turn=scale * slope_changes,
    )


def _estimate_noise_scale(residuals: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return the relative noise at each level, using the maximum-likelihood noise exponent."""
    n = len(residuals)
    mean_level = np.abs(levels[:n]).mean() or 1.0
    candidates = [
        np.maximum(levels / mean_level, 0.1) ** exponent for exponent in NOISE_EXPONENTS
    ]

    def loss(noise_scale: np.ndarray) -> float:
        return np.abs(residuals / noise_scale[:n]).mean() * np.exp(
            np.log(noise_scale[:n]).mean()
        )

    return min(candidates, key=loss)


def _robust_weights(residuals: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Return weights that equalise variance and damp isolated outliers, e.g. a partial last week."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(residuals, 3, "reflect"), 7
    )
    deviations = residuals - np.median(np.delete(windows, 3, axis=1), axis=1)
    noise_scale = _estimate_noise_scale(deviations, levels)
    scaled_deviations = np.abs(deviations) / noise_scale
    sigma = np.quantile(scaled_deviations, INTERVAL_COVERAGE) / INTERVAL_Z_SCORE
    threshold = max(OUTLIER_SIGMAS * sigma, scaled_deviations.mean(), 1e-12)
    return threshold / np.maximum(scaled_deviations, threshold) / noise_scale


def _select_changepoints(
    base_design: np.ndarray,
    curvature: np.ndarray,
    hinges: np.ndarray,
    target: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Greedily add changepoints while the criterion improves, re-optimising the existing ones."""
    n = len(target)
    # Penalise seasonality only lightly here, so changepoints don't absorb seasonal variation.
    base_design = np.vstack(
        [
            base_design * sample_weights[:, None],
            np.diag(np.sqrt(SEASON_PENALTIES[1] * curvature)),
        ]
    )
    columns = np.column_stack([hinges, target]) * sample_weights[:, None]
    columns = np.pad(columns, [(0, len(base_design) - n), (0, 0)])
    columns -= base_design @ np.linalg.lstsq(base_design, columns, rcond=None)[0]
    gram = columns.T @ columns
    positions = np.arange(n)

    def find_next_changepoint(existing: list[int]) -> tuple[int, float]:
        """Return the best position for one more changepoint and the resulting squared error."""
        coefs = np.linalg.solve(gram[np.ix_(existing, existing)], gram[existing])
        moments = gram[n] - gram[n, existing] @ coefs
        squared_norms = gram.diagonal() - (gram[existing] * coefs).sum(axis=0)
        errors = np.maximum(
            moments[n] - moments[:n] ** 2 / np.maximum(squared_norms[:n], 1e-12), 0
        )
        errors[
            (
                np.abs(positions[:, None] - [-1, *existing, n]) < MIN_POINTS_PER_SEGMENT
            ).any(1)
        ] = np.inf
        return int(errors.argmin()), errors.min()

    changepoints, error = [], gram[n, n]
    while error > 1e-12:
        position, new_error = find_next_changepoint(changepoints)
        proposed = [*changepoints, position]
        for _ in range(2 * len(changepoints) if np.isfinite(new_error) else 0):
            position, new_error = find_next_changepoint(proposed[1:])
            proposed = [*proposed[1:], position]
        if new_error > error * n ** (-PARAMETERS_PER_CHANGEPOINT / n):
            break
        changepoints, error = proposed, new_error
    return np.array(changepoints, dtype=int)


def _select_inverse_by_gcv(
    design: np.ndarray, curvature: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the inverse penalised Gram matrix with the best generalised cross-validation score."""
    gram = design.T @ design
    moments = design.T @ target

    def gcv_score(inverse: np.ndarray) -> float:
        residuals = target - design @ (inverse @ moments)
        residual_dof = len(target) - PARAMETER_WEIGHT * (inverse * gram).sum()
        return residuals @ residuals / residual_dof**2 if residual_dof > 0 else np.inf

    inverses = [
        np.linalg.inv(gram + np.diag(penalty * curvature))
        for penalty in SEASON_PENALTIES
    ]
    return min(inverses, key=gcv_score)
