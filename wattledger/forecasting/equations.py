"""NumPy routines for model fitting: build the normal equations per block, then solve their sum.

The design matrix columns are, in order: intercept, slope, one per changepoint, a sine and a cosine
per harmonic, temperature, and finally the target (energy).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wattledger.forecasting.spec import SEASON_NAMES, ModelSpec, Seasonality
from wattledger.functions.clock import DAY

# Stop iterating when the log posterior improves by less than this.
TOLERANCE = 1e-4
# Keeps the system nonsingular when the fit is perfect or a short history makes columns collinear.
JITTER = 1e-10


def compute_block_gram_matrix(
    points: pa.Table, days: pa.Table, spec: ModelSpec
) -> np.ndarray:
    """Compute the weighted Gram matrix for one block.

    ``points`` holds the reading count and mean energy for each second. ``days`` holds the matching
    days, each with its weather and the building's training summary.
    """
    summary = days.slice(0, 1).to_pylist()[0]
    points = points.sort_by("second")
    days = days.sort_by("day_number")
    seconds = points["second"].to_numpy()
    day_indices = np.searchsorted(days["day_number"], seconds // DAY)
    weights = (
        points["readings"].to_numpy() * days["weather_rows"].to_numpy()[day_indices]
    )

    scaled_time = (seconds - summary["first_second"]) / summary["seconds"]
    design = np.vstack(
        [
            np.ones(len(seconds)),
            np.maximum(scaled_time - _knots(spec)[:, None], 0),
            *_fourier_features(seconds, spec.waves(summary["training_dates"])),
            days["temperature_z"].to_numpy()[day_indices],
            (points["energy"].to_numpy() - summary["energy_mean"])
            / summary["energy_unit"],
        ]
    )
    return (design * weights) @ design.T


def _knots(spec: ModelSpec) -> np.ndarray:
    """Return the trend's origin and changepoints as fractions of the training history."""
    return np.linspace(0, spec.bend_range, spec.bends + 1)


def _fourier_features(
    seconds: np.ndarray, fourier_terms: list[tuple[Seasonality, int]]
) -> Iterator[np.ndarray]:
    """Yield each term's sine and cosine, using powers of the base phasor to avoid extra trig calls."""
    phasors = {}
    for season, harmonic in fourier_terms:
        if season not in phasors:
            phasors[season] = [
                np.exp(2j * np.pi * (seconds % season.period) / season.period)
            ]
        powers = phasors[season]
        while len(powers) < harmonic:
            powers.append(powers[-1] * powers[0])
        yield powers[harmonic - 1].imag
        yield powers[harmonic - 1].real


def solve(gram: np.ndarray, summary: dict, spec: ModelSpec) -> dict:
    """Fit a building's model from its summed block Gram matrices. Results are in kWh, days and degrees."""
    row_count = summary["training_rows"]
    energy_scale = summary["energy_unit"]
    # Blocks average rows that share a timestamp or day. That is exact for every Gram matrix entry
    # except these two sums of squares, which are taken from the training summary.
    gram[-2, -2] = row_count * (summary["temperature_std"] > 0)
    gram[-1, -1] = row_count * (summary["energy_std"] / energy_scale) ** 2

    changepoints = slice(2, 2 + spec.bends)
    history_days = summary["seconds"] / DAY
    fourier_terms = spec.waves(summary["training_dates"])
    penalties = np.zeros(len(gram) - 1)
    penalties[1] = spec.slope_damping / history_days**2
    # Scale the penalty so that spreading a slope across all changepoints does not reduce it.
    penalties[changepoints] = spec.bends * penalties[1]
    fourier_penalties = [
        season.damping + spec.roughness * (k * DAY / season.period) ** 4
        for season, k in fourier_terms
    ]
    penalties[changepoints.stop : -1] = np.repeat(fourier_penalties, 2)
    coefficients, squared_error, iterations, converged = _posterior_mode(
        gram, row_count * penalties, changepoints, spec
    )
    coefficients *= energy_scale
    slope = coefficients[1] / history_days
    slope_changes = coefficients[changepoints] / history_days
    # Assume future changepoints have the same rate r and Laplace scale b as past ones, which
    # gives the trend a variance of 2 * r * b^2 * h^3 / 3 after h days.
    drift = (
        2
        / 3
        * np.abs(slope_changes).sum() ** 2
        / max(len(slope_changes), 1)
        / history_days
    )
    seasonalities = {name: [] for name in SEASON_NAMES}
    for (season, harmonic), pair in zip(
        fourier_terms, coefficients[changepoints.stop : -1].reshape(-1, 2)
    ):
        seasonalities[season.name].append(
            (season.period, harmonic, np.hypot(*pair), np.arctan2(*pair))
        )
    return {
        "level": summary["energy_mean"] + coefficients[0],
        "slope": slope,
        "bends": list(zip(_knots(spec)[1:] * history_days, slope_changes)),
        **seasonalities,
        "temperature_coef": coefficients[-1] / (summary["temperature_std"] or 1.0),
        "rmse": energy_scale * np.sqrt(squared_error / row_count),
        "drift": drift,
        "iterations": iterations,
        "converged": converged,
    }


def _posterior_mode(
    gram: np.ndarray, penalties: np.ndarray, changepoints: slice, spec: ModelSpec
) -> tuple:
    """Return the MAP coefficients, sum of squared errors, iteration count and convergence flag.

    Each iteration solves a ridge regression in which each changepoint's Laplace prior is replaced by
    the Gaussian tangent to it at the current estimate, then updates the error variance.
    """
    row_count = gram[0, 0]
    xty = gram[:-1, -1]
    yty = gram[-1, -1]
    system = gram[:-1, :-1] + np.diag(penalties)
    identity = np.eye(len(xty))
    prior_scale = np.full(len(xty), spec.wave_prior, float)
    prior_scale[:2], prior_scale[changepoints], prior_scale[-1] = (
        spec.trend_prior,
        spec.bend_prior,
        spec.temperature_prior,
    )
    precision = prior_scale**-2
    precision[changepoints] = 0
    variance = max(yty / row_count, JITTER)
    cost = np.inf
    for iteration in range(1, spec.max_iterations + 1):
        scaled_system = (
            np.outer(prior_scale, prior_scale) * system
            + (variance + JITTER * row_count * prior_scale**2) * identity
        )
        coefficients = prior_scale * np.linalg.solve(scaled_system, prior_scale * xty)
        penalized_sse = max(yty - coefficients @ (2 * xty - system @ coefficients), 0.0)
        variance = max(
            2
            * penalized_sse
            / (
                row_count
                + np.hypot(row_count, 2 * penalized_sse**0.5 / spec.noise_prior)
            ),
            JITTER,
        )
        abs_changes = np.abs(coefficients[changepoints])
        prior_scale[changepoints] = np.sqrt(spec.bend_prior * abs_changes)

        fit_cost = (
            penalized_sse / variance
            + row_count * np.log(variance)
            + variance / spec.noise_prior**2
        )
        previous_cost = cost
        cost = (
            fit_cost + precision @ coefficients**2
        ) / 2 + abs_changes.sum() / spec.bend_prior
        if converged := bool(previous_cost - cost < TOLERANCE):
            break
    return (
        coefficients,
        max(penalized_sse - penalties @ coefficients**2, 0.0),
        iteration,
        converged,
    )
