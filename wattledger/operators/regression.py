"""Correlations and least-squares regressions of energy use, computed from streaming co-moments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.operators.weather import daily_temperatures

MIN_DAYS = 3
MIN_BUILDINGS = 4

# Two predictors are treated as collinear when their unshared variance fraction (1 - r^2) is at most this.
COLLINEARITY_TOLERANCE = 1e-12


def _correlation(x: Column, y: Column) -> Column:
    """Build a Pearson correlation aggregate. Unlike ``corr``, constant input gives null, not an error."""
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        exact.is_non_constant(x) & exact.is_non_constant(y),
        F.greatest(F.lit(-1.0), F.least(r, F.lit(1.0))),
    )


def temperature_sensitivity(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a linear regression of daily mean energy on daily temperature for each building."""
    daily = (
        filter_not_null(readings, "building_id", "energy_kwh")
        .groupBy("building_id", clock.calendar_date("reading_ts").alias("day"))
        .agg(exact.mean("energy_kwh").alias("mean_kwh"))
        .join(daily_temperatures(weather), ["building_id", "day"])
    )
    x, y = F.col("temperature"), F.col("mean_kwh")
    can_fit = (F.count("*") >= MIN_DAYS) & exact.is_non_constant(x)
    return daily.groupBy("building_id").agg(
        F.count("*").alias("n_days"),
        F.when(can_fit & exact.is_non_constant(y), F.regr_slope(y, x))
        .when(can_fit, 0.0)
        .alias("slope"),
        F.when(can_fit, F.regr_intercept(y, x)).alias("intercept"),
        F.when(can_fit, F.pow(_correlation(x, y), 2)).alias("r_squared"),
    )


def occupancy_regression(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Regress log mean energy on log floor area and occupancy across buildings.

    ``r_squared`` minus ``r_squared_area_only`` is the variance explained by occupancy after controlling
    for floor area. The fit is null with too few buildings, no unique solution or a constant response.
    """
    means = readings.groupBy("building_id").agg(
        exact.mean("energy_kwh").alias("mean_kwh")
    )
    valid_buildings = means.join(
        filter_not_null(buildings, "occupancy_rate"), "building_id"
    ).filter("floor_area_m2 > 0 AND mean_kwh > 0")
    y = F.log("mean_kwh")
    area = F.log("floor_area_m2")
    occupancy = F.col("occupancy_rate").cast("double")

    # Solve the two normal equations for the centred predictors using Cramer's rule.
    var_area = F.var_pop(area)
    var_occ = F.var_pop(occupancy)
    cov_area_occ = F.covar_pop(area, occupancy)
    cov_area_y = F.covar_pop(area, y)
    cov_occ_y = F.covar_pop(occupancy, y)
    determinant = var_area * var_occ - cov_area_occ * cov_area_occ
    area_coef = F.try_divide(
        cov_area_y * var_occ - cov_occ_y * cov_area_occ, determinant
    )
    occupancy_coef = F.try_divide(
        cov_occ_y * var_area - cov_area_y * cov_area_occ, determinant
    )
    fit = {
        "intercept": F.avg(y)
        - area_coef * F.avg(area)
        - occupancy_coef * F.avg(occupancy),
        "area_coef": area_coef,
        "occupancy_coef": occupancy_coef,
        "r_squared": F.try_divide(
            area_coef * cov_area_y + occupancy_coef * cov_occ_y, F.var_pop(y)
        ),
        "r_squared_area_only": F.pow(_correlation(area, y), 2),
    }
    is_full_rank = (
        exact.is_non_constant(area)
        & exact.is_non_constant(occupancy)
        & (determinant > COLLINEARITY_TOLERANCE * var_area * var_occ)
    )
    can_fit = (F.count("*") >= MIN_BUILDINGS) & exact.is_non_constant(y) & is_full_rank
    return valid_buildings.agg(
        F.count("*").alias("n_buildings"),
        *[F.when(can_fit, value).alias(name) for name, value in fit.items()],
    )
