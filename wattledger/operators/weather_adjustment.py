"""Weather-adjusted energy savings relative to a baseline period."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, alias_columns
from wattledger.functions import clock, exact
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.operators.regression import COLLINEARITY_TOLERANCE
from wattledger.operators.weather import daily_temperatures
from wattledger.sources.schemas import METER_KEYS

REPORT_START = date(2025, 1, 1)
MIN_BASELINE_DAYS = 14

# Buildings are assumed to heat below this temperature and cool above it.
BALANCE_POINT_CELSIUS = 18


def weather_adjusted_savings(
    readings: DataFrame,
    weather: DataFrame,
    report_start: date = REPORT_START,
    rates: Rates = FLAT_RATES,
) -> DataFrame:
    """Compute expected energy, actual energy and cost savings per building from ``report_start`` onward.

    Expected energy comes from a least-squares regression of daily baseline energy on a weekend
    indicator and heating and cooling degrees. Daily energy is extrapolated from each meter's mean,
    so missing readings do not count as savings. Energy and savings are null if there are too few
    baseline days, there are no reporting days, or the fit has no unique solution.
    """
    daily_usage = (
        filter_not_null(readings, "building_id", "energy_kwh")
        .groupBy(*METER_KEYS, clock.calendar_date("reading_ts").alias("day"))
        .agg(exact.mean("energy_kwh").alias("mean_kwh"))
        .groupBy("building_id", "day")
        .agg((F.sum("mean_kwh") * (clock.DAY // clock.QUARTER_HOUR)).alias("kwh"))
        .join(daily_temperatures(weather), ["building_id", "day"])
    )
    # Use integer hundredths of a degree so that a constant predictor has exactly zero variance.
    temperature_delta = F.round(
        100 * (F.col("temperature") - BALANCE_POINT_CELSIUS)
    ).cast("long")
    is_weekend = (F.weekday("day") >= 5).cast("long")
    predictors = [
        is_weekend,
        exact.clip_at_zero(-temperature_delta),
        exact.clip_at_zero(temperature_delta),
    ]
    stats = daily_usage.groupBy("building_id").agg(
        *alias_columns(
            _regression_aggregates(predictors, F.col("day") < F.lit(report_start))
        )
    )

    # Exclude a constant predictor by setting its diagonal entry to 1, which gives a coefficient of 0.
    indices = range(len(predictors))
    xtx = [[F.col(f"xx{min(i, j)}{max(i, j)}") for j in indices] for i in indices]
    xty = [F.when(xtx[i][i] > 0, F.col(f"xy{i}")).otherwise(0) for i in indices]
    for i in indices:
        xtx[i][i] = F.greatest(xtx[i][i], F.lit(1.0))
    determinant = _determinant(xtx)
    adjustment_numerator = sum(
        _determinant([*xtx[:i], xty, *xtx[i + 1 :]]) * F.col(f"shift{i}")
        for i in indices
    )
    expected_kwh = F.col("report_days") * F.col("mean_kwh") + F.try_divide(
        adjustment_numerator, determinant
    )
    is_full_rank = (
        determinant > COLLINEARITY_TOLERANCE * xtx[0][0] * xtx[1][1] * xtx[2][2]
    )
    is_valid = (
        is_full_rank
        & (F.col("baseline_days") >= MIN_BASELINE_DAYS)
        & (F.col("report_days") > 0)
    )
    return stats.select(
        "building_id",
        "baseline_days",
        "report_days",
        F.when(is_valid, expected_kwh).alias("expected_kwh"),
        F.when(is_valid, F.col("actual_kwh")).alias("actual_kwh"),
    ).withColumn(
        "saving_eur", rates.energy_cost(F.col("expected_kwh") - F.col("actual_kwh"))
    )


def _regression_aggregates(
    predictors: Sequence[Column], in_baseline: Column
) -> dict[str, Column]:
    """Build aggregates for the baseline's centred normal equations (scaled by day count) and reporting totals."""

    def baseline_only(value: Column) -> Column:
        return F.when(in_baseline, value)

    n_baseline = F.count_if(in_baseline)
    n_report = F.count_if(~in_baseline)
    kwh = F.col("kwh")
    agg_exprs = {
        "baseline_days": n_baseline,
        "report_days": n_report,
        "mean_kwh": F.avg(baseline_only(kwh)),
        "actual_kwh": F.sum(F.when(~in_baseline, kwh)),
    }
    for i, x in enumerate(predictors):
        agg_exprs[f"xy{i}"] = (
            F.covar_pop(baseline_only(x), kwh) * n_baseline * n_baseline
        )
        agg_exprs[f"shift{i}"] = F.sum(F.when(~in_baseline, x)) - n_report * F.avg(
            baseline_only(x)
        )
    for (i, x), (j, z) in combinations_with_replacement(enumerate(predictors), 2):
        agg_exprs[f"xx{i}{j}"] = (
            n_baseline * F.sum(baseline_only(x * z))
            - F.sum(baseline_only(x)) * F.sum(baseline_only(z))
        ).cast("double")
    return agg_exprs


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
