"""Evaluate fitted models with Spark expressions."""

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.forecasting.spec import PREDICTION_INTERVAL_COVERAGE, SEASON_NAMES
from wattledger.functions import clock
from wattledger.functions.exact import clip_at_zero

COMPONENTS = ("trend", *SEASON_NAMES, "temperature_effect")


def _sum_array(array_column: str, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(array_column, F.lit(0.0), lambda acc, x: acc + term(x))


def _time_features() -> dict[str, Column]:
    """Return the day offsets and seasonal phase angles of ``ds``, to be computed once per row."""
    second = clock.seconds_since_origin("ds")
    periods = {name: F.get(name, 0)["period"] for name in SEASON_NAMES}
    return {
        "_day": (second - clock.seconds_since_origin("first_ds")) / clock.DAY,
        "_days_ahead": clip_at_zero(clock.seconds_between("last_ds", "ds")) / clock.DAY,
        **{
            f"_{name}_angle": math.tau * (second % period) / period
            for name, period in periods.items()
        },
    }


def _component_columns() -> dict[str, Column]:
    def sum_fourier_terms(name: str) -> Column:
        angle = F.col(f"_{name}_angle")
        return _sum_array(
            name,
            lambda term: term.amplitude * F.cos(term.harmonic * angle - term.phase),
        )

    day = F.col("_day")
    changepoint_effect = _sum_array(
        "bends", lambda cp: cp.change * F.greatest(day - cp.day, F.lit(0.0))
    )
    centered_temperature = F.col("temperature") - F.col("temperature_mean")
    return {
        "trend": F.col("level") + F.col("slope") * day + changepoint_effect,
        **{name: sum_fourier_terms(name) for name in SEASON_NAMES},
        "temperature_effect": F.col("temperature_coef") * centered_temperature,
    }


def evaluate(
    df: DataFrame, coverage: float = PREDICTION_INTERVAL_COVERAGE
) -> DataFrame:
    """Add predictions to rows that hold a fitted model, a timestamp ``ds`` and a ``temperature``.

    Adds the :data:`COMPONENTS` in kWh per reading, their sum ``yhat_unclipped``, and ``yhat`` with
    a prediction interval from ``yhat_lower`` to ``yhat_upper``. The last three are clipped at zero.
    """
    yhat = sum(F.col(name) for name in COMPONENTS)
    variance = F.col("rmse") ** 2 + F.col("drift") * F.col("_days_ahead") ** 3
    half_width = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(variance)
    forecast_columns = {
        "yhat_unclipped": yhat,
        "yhat": clip_at_zero(yhat),
        "yhat_lower": clip_at_zero(yhat - half_width),
        "yhat_upper": clip_at_zero(yhat + half_width),
    }
    time_columns = _time_features()
    return (
        df.withColumns(time_columns)
        .withColumns(_component_columns())
        .withColumns(forecast_columns)
        .drop(*time_columns)
    )


def filter_fitted_models(models: DataFrame) -> DataFrame:
    """Return the models that have fitted coefficients."""
    return models.filter(F.col("status") == "fitted")


def predict(
    models: DataFrame,
    features: DataFrame,
    coverage: float = PREDICTION_INTERVAL_COVERAGE,
) -> DataFrame:
    """Return the forecast and prediction interval for rows of building, ``ds`` and ``temperature``."""
    forecast = evaluate(
        features.join(filter_fitted_models(models), "building_id"), coverage
    )
    return forecast.select(
        "building_id", "ds", "temperature", "yhat", "yhat_lower", "yhat_upper"
    )


def predict_components(models: DataFrame, features: DataFrame) -> DataFrame:
    """Return the additive components of the unclipped forecast for ``features``."""
    components = evaluate(features.join(filter_fitted_models(models), "building_id"))
    return components.select("building_id", "ds", *COMPONENTS, "yhat_unclipped")
