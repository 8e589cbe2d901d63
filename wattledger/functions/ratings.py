"""Load factor and forecast error metrics, with their rating thresholds."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.exact import ratio2

# Duration of one reading interval.
INTERVAL_HOURS = Decimal("0.25")

# Exclusive lower bound on the load factor for each rating.
LOAD_FACTOR_RATINGS = {"Efficient": Decimal("0.6"), "Average": Decimal("0.4")}
LOWEST_RATING = "Inefficient"

# Exclusive upper bound on the mean absolute percentage error (MAPE) for each grade.
FORECAST_GRADES = {"Excellent": 20, "Good": 40, "Acceptable": 60}
LOWEST_GRADE = "Needs improvement"

# Minimum MAPE denominator, to avoid division by zero when the actual value is zero.
MAPE_EPSILON = 2.0**-52


def energy_at_peak(
    max_kw: Column, reading_count: Column, interval_hours: Decimal = INTERVAL_HOURS
) -> Column:
    """Return the kWh that ``reading_count`` intervals would use at constant peak demand."""
    return (max_kw * reading_count * F.lit(interval_hours)).cast("decimal(30,6)")


def load_factor_percent(used_kwh: Column, at_peak_kwh: Column) -> Column:
    """Return the energy used as a rounded percentage of :func:`energy_at_peak`."""
    return ratio2(used_kwh * 100, at_peak_kwh)


def load_factor_rating(used_kwh: Column, at_peak_kwh: Column) -> Column:
    """Rate the unrounded load factor, defaulting to the lowest rating if it is undefined."""
    signed_kwh = F.when(at_peak_kwh > 0, used_kwh).when(at_peak_kwh < 0, -used_kwh)
    rating_cases = [
        F.when(signed_kwh > F.abs(at_peak_kwh) * F.lit(threshold), rating)
        for rating, threshold in LOAD_FACTOR_RATINGS.items()
    ]
    return F.coalesce(*rating_cases, F.lit(LOWEST_RATING))


def forecast_errors(actual: Column, forecast: Column) -> dict[str, Column]:
    """Return aggregate expressions for MAE, MAPE, RMSE and mean bias error (MBE)."""
    error = actual - forecast
    return {
        "mae": F.avg(F.abs(error)),
        "mape": 100
        * F.avg(F.abs(error) / F.greatest(F.abs(actual), F.lit(MAPE_EPSILON))),
        "rmse": F.sqrt(F.avg(error * error)),
        "mbe": F.avg(error),
    }


def forecast_grade(mape: Column) -> Column:
    """Grade a mean absolute percentage error, preserving nulls."""
    grade_cases = [
        F.when(mape < threshold, grade) for grade, threshold in FORECAST_GRADES.items()
    ]
    return F.coalesce(*grade_cases, F.when(mape.isNotNull(), LOWEST_GRADE))
