"""Profile the readings using shared aggregates, so that several reports avoid a rescan.

Each report takes :func:`aggregate_readings` output grouped by at least the keys it needs. A single
report computes only the aggregates it uses. A job reuses two sets across all reports: one by building
and one by the other keys. Grouping by all keys at once would produce hundreds of rows per building.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, alias_columns
from wattledger.functions import clock, exact
from wattledger.functions.exact import ratio2, round2
from wattledger.operators.quality import non_null_counts
from wattledger.scaling.ranking import rank_top_n

PORTFOLIO_KEYS = ("hour", "day_of_week", "quality_flag")
KEYS = ("building_id", *PORTFOLIO_KEYS)
BUILDING_TOTAL_COLUMNS = (
    "building_id",
    "row_count",
    "first_reading",
    "last_reading",
    "energy_kwh_values",
    "total_kwh",
    "max_kwh",
    "demand_kw_values",
    "demand_sum",
    "max_kw",
)
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def aggregate_readings(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute counts, min/max values and exact sums grouped by ``keys``, a subset of :data:`KEYS`."""
    is_complete_pair = F.isnotnull("temperature_celsius") & F.isnotnull("energy_kwh")
    x, y = (
        F.when(is_complete_pair, F.col(name))
        for name in ("temperature_celsius", "energy_kwh")
    )
    aggs = {
        **_period_aggregates(),
        "total_kwh": exact.total("energy_kwh"),
        "max_kwh": F.max("energy_kwh"),
        "demand_sum": exact.total("demand_kw"),
        "max_kw": F.max("demand_kw"),
        "n_pairs": F.count_if(is_complete_pair),
        "x": exact.total(x),
        "y": exact.total(y),
        "xx": F.sum(x * x),
        "xy": F.sum(x * y),
        "yy": F.sum(y * y),
    }
    time_parts = {"hour": F.hour("reading_ts"), "day_of_week": F.weekday("reading_ts")}
    return (
        readings.withColumns(time_parts)
        .groupBy(*keys)
        .agg(*non_null_counts(readings.columns), *alias_columns(aggs))
    )


def building_periods(readings: DataFrame) -> DataFrame:
    """Compute, per building, only the :func:`aggregate_readings` columns that :func:`reading_coverage` needs."""
    return readings.groupBy("building_id").agg(
        *non_null_counts([]), *alias_columns(_period_aggregates())
    )


def _period_aggregates() -> dict[str, Column]:
    return {"first_reading": F.min("reading_ts"), "last_reading": F.max("reading_ts")}


def reading_coverage(building_totals: DataFrame) -> DataFrame:
    """Return the time range covered, its length in whole days, and the building and reading counts."""
    first_ts = F.min("first_reading")
    last_ts = F.max("last_reading")
    whole_days = exact.integer_divide(
        clock.seconds_between(first_ts, last_ts), clock.DAY
    )
    return building_totals.agg(
        first_ts.alias("first_reading"),
        last_ts.alias("last_reading"),
        F.count_distinct("building_id").alias("total_buildings"),
        F.zeroifnull(F.sum("row_count")).alias("total_readings"),
        whole_days.cast("int").alias("total_days"),
    )


def quality_flag_counts(flag_totals: DataFrame) -> DataFrame:
    """Count readings per quality flag, most frequent first. Flags are compared as exact strings."""
    return (
        filter_not_null(flag_totals, "quality_flag")
        .groupBy("quality_flag")
        .agg(F.sum("row_count").alias("readings"))
        .orderBy(F.desc("readings"), "quality_flag")
    )


def building_energy_stats(building_totals: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top ``n`` buildings by consumption, with their energy and demand statistics."""
    stats = (
        filter_not_null(building_totals, "building_id")
        .groupBy("building_id")
        .agg(
            round2(F.zeroifnull(exact.total("total_kwh"))).alias("total_kwh"),
            ratio2(exact.total("total_kwh"), F.sum("energy_kwh_values")).alias(
                "avg_kwh"
            ),
            round2(F.max("max_kwh")).alias("max_kwh"),
            ratio2(exact.total("demand_sum"), F.sum("demand_kw_values")).alias(
                "avg_kw"
            ),
            round2(F.max("max_kw")).alias("max_kw"),
        )
    )
    return rank_top_n(stats, [F.desc("total_kwh"), "building_id"], n)


def hourly_profile(hourly_totals: DataFrame) -> DataFrame:
    """Compute mean energy per reading by hour of day and flag the peak hour (the earliest on ties)."""
    hourly_means = hourly_totals.groupBy("hour").agg(_mean_energy())
    peak_sort_key = F.when(
        F.col("avg_kwh").isNotNull(), F.struct(-F.col("avg_kwh"), "hour")
    )
    packed_profile = hourly_means.agg(
        F.sort_array(F.collect_list(F.struct("hour", "avg_kwh"))).alias("hours"),
        F.min_by("hour", peak_sort_key).alias("peak_hour"),
    )
    return packed_profile.select(F.inline("hours"), "peak_hour").select(
        "hour",
        "avg_kwh",
        F.col("hour").eqNullSafe(F.col("peak_hour")).alias("is_peak_hour"),
    )


def peak_hour(profile: DataFrame) -> DataFrame:
    """Return the peak row of an :func:`hourly_profile`, or no rows if all energy values are null."""
    return profile.filter("is_peak_hour").drop("is_peak_hour")


def weekday_profile(weekday_totals: DataFrame) -> DataFrame:
    """Compute mean energy per reading by day of week (0 = Monday)."""
    weekday_means = weekday_totals.groupBy("day_of_week").agg(_mean_energy())
    return weekday_means.select(
        "day_of_week",
        F.get(F.lit(DAY_NAMES), "day_of_week").alias("day_name"),
        "avg_kwh",
    )


def temperature_correlation(totals: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of outdoor temperature and energy over readings that have both.

    ``totals`` may be grouped by any keys. The correlation is null if either variable is constant.
    """
    n, x, y, xx, xy, yy = map(F.col, ("n_pairs", "x", "y", "xx", "xy", "yy"))
    sums = totals.agg(
        *[F.sum(name).alias(name) for name in ("n_pairs", "x", "y", "xx", "xy", "yy")]
    )
    ss_x = exact.sum_squared_deviations(n, x, xx)
    ss_y = exact.sum_squared_deviations(n, y, yy)
    ss_x_plus_y = exact.sum_squared_deviations(n, x + y, xx + 2 * xy + yy)
    r = F.try_divide(ss_x_plus_y - ss_x - ss_y, 2 * F.sqrt(ss_x * ss_y))
    correlation = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return sums.select(
        correlation.alias("correlation"), F.zeroifnull(n).alias("n_pairs")
    )


def _mean_energy() -> Column:
    """Compute mean energy as a single division of two integers, so that equal means compare equal."""
    total = F.sum(exact.to_thousandths("total_kwh"))
    count = F.sum("energy_kwh_values")
    return F.try_divide(total, count * 1000).alias("avg_kwh")
