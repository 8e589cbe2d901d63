"""Energy consumption by building and time period, and its drivers."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import (
    baseline,
    consumption,
    distributions,
    load_shapes,
    profile,
    regression,
    usage,
)
from wattledger.plans import sql
from wattledger.sources.tables import Tables


def top_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest consumers with their exact totals, for a bar chart."""
    return consumption.top_buildings(
        usage.aggregate_by_building(Tables(spark, data_dir).readings)
    )


TOP_BUILDINGS_SQL = """
SELECT building_id, sum(energy_kwh)::DECIMAL(18,3) AS total_kwh
FROM energy_readings WHERE building_id IS NOT NULL AND energy_kwh IS NOT NULL GROUP BY ALL
ORDER BY total_kwh DESC, building_id LIMIT 10
"""


def building_energy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest consumers with their mean and maximum energy and demand."""
    return profile.building_energy_stats(
        profile.aggregate_readings(Tables(spark, data_dir).readings, "building_id")
    )


BUILDING_ENERGY_STATS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_kwh DESC, building_id))::INT AS rank, *
FROM (
    SELECT building_id, {sql.round2("coalesce(sum(energy_kwh), 0)")} AS total_kwh,
           {sql.ratio2("sum(energy_kwh)", "count(energy_kwh)")} AS avg_kwh,
           {sql.round2("max(energy_kwh)")} AS max_kwh,
           {sql.ratio2("sum(demand_kw)", "count(demand_kw)")} AS avg_kw,
           {sql.round2("max(demand_kw)")} AS max_kw
    FROM energy_readings WHERE building_id IS NOT NULL GROUP BY building_id
)
ORDER BY rank LIMIT 10
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's mean energy by hour of day and flag the peak hour."""
    return profile.hourly_profile(
        profile.aggregate_readings(Tables(spark, data_dir).readings, "hour")
    )


HOURLY_PROFILE_SQL = f"""
SELECT *, avg_kwh IS NOT NULL AND row_number() OVER (ORDER BY avg_kwh DESC, hour) = 1 AS is_peak_hour
FROM (
    SELECT hour(reading_ts)::INT AS hour, {sql.mean("energy_kwh")} AS avg_kwh
    FROM energy_readings GROUP BY ALL
)
"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the highest mean energy, to guide load shifting."""
    return profile.peak_hour(hourly_profile(spark, data_dir))


PEAK_HOUR_SQL = f"SELECT hour, avg_kwh FROM ({HOURLY_PROFILE_SQL}) WHERE is_peak_hour"


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's mean energy by day of week."""
    return profile.weekday_profile(
        profile.aggregate_readings(Tables(spark, data_dir).readings, "day_of_week")
    )


WEEKDAY_PROFILE_SQL = f"""
SELECT (isodow(reading_ts) - 1)::INT AS day_of_week, dayname(reading_ts) AS day_name,
       {sql.mean("energy_kwh")} AS avg_kwh
FROM energy_readings GROUP BY ALL
"""


def energy_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy by building type, in descending order."""
    tables = Tables(spark, data_dir)
    return consumption.energy_by_building_type(
        usage.aggregate_by_building(tables.readings), tables.buildings
    )


ENERGY_BY_BUILDING_TYPE_SQL = f"""
SELECT building_type, {sql.round2("sum(energy_kwh)")} AS total_energy
FROM energy_readings JOIN buildings USING (building_id) GROUP BY ALL
ORDER BY total_energy DESC, building_type NULLS FIRST
"""


def occupancy_vs_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare occupancy with total energy to identify low-occupancy buildings with high consumption."""
    tables = Tables(spark, data_dir)
    return consumption.occupancy_vs_energy(
        usage.aggregate_by_building(tables.readings), tables.buildings
    )


OCCUPANCY_VS_ENERGY_SQL = f"""
SELECT building_id, building_name, occupancy_rate, {sql.round2("kwh")} AS total_energy
FROM {sql.METERED_BUILDINGS}
ORDER BY total_energy DESC, building_id
"""


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum energy by building and month."""
    tables = Tables(spark, data_dir)
    return consumption.monthly_consumption(
        usage.aggregate_by_month(tables.readings), tables.buildings
    )


MONTHLY_CONSUMPTION_SQL = f"""
SELECT building_id, building_name, year(reading_ts)::INT AS year, month(reading_ts)::INT AS month,
       strftime(reading_ts, '%Y-%m') AS month_year, {sql.round2("sum(energy_kwh)")} AS monthly_kwh
FROM energy_readings JOIN buildings USING (building_id) GROUP BY ALL
ORDER BY building_name, year, month, building_id
"""


def top_building_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly energy of the five largest consumers, for a trend chart."""
    tables = Tables(spark, data_dir)
    return consumption.top_building_trends(
        usage.aggregate_by_month(tables.readings), tables.buildings
    )


TOP_BUILDING_TRENDS_SQL = f"""
SELECT (dense_rank() OVER (ORDER BY total DESC, building_id))::INT AS rank, * EXCLUDE (total)
FROM (
    SELECT *, coalesce(sum(monthly_kwh) OVER (PARTITION BY building_id), 0) AS total
    FROM ({MONTHLY_CONSUMPTION_SQL})
)
QUALIFY rank <= 5
"""


def portfolio_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's contribution to the portfolio's monthly coincident peak."""
    return consumption.coincident_peaks(Tables(spark, data_dir).readings)


PORTFOLIO_COINCIDENT_PEAK_SQL = f"""
WITH meters AS (
    SELECT building_id, source, {sql.QUARTER_HOUR} AS peak_start, max(demand_kw) AS kw
    FROM energy_readings WHERE building_id IS NOT NULL AND demand_kw IS NOT NULL GROUP BY ALL
), quarters AS (
    SELECT date_trunc('month', peak_start)::DATE AS month_start, building_id, peak_start,
           (sum(sum(kw)) OVER (PARTITION BY peak_start))::DECIMAL(18,3) AS portfolio_kw,
           sum(kw)::DECIMAL(18,3) AS building_kw
    FROM meters GROUP BY building_id, peak_start
)
SELECT *, (100 * building_kw)::DOUBLE / nullif(portfolio_kw, 0)::DOUBLE AS share_pct FROM quarters
QUALIFY rank() OVER (PARTITION BY month_start ORDER BY portfolio_kw DESC, peak_start) = 1
"""


def temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between energy and outdoor temperature across the portfolio."""
    return profile.temperature_correlation(
        profile.aggregate_readings(Tables(spark, data_dir).readings)
    )


TEMPERATURE_CORRELATION_SQL = """
SELECT nullif(corr(temperature_celsius, energy_kwh), 'NaN') AS correlation, count(*) AS n_pairs
FROM energy_readings WHERE temperature_celsius IS NOT NULL AND energy_kwh IS NOT NULL
"""


def temperature_energy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of readings by temperature and energy, in bins of one degree by one kWh."""
    return distributions.temperature_energy_grid(Tables(spark, data_dir).readings)


TEMPERATURE_ENERGY_GRID_SQL = """
SELECT degrees::DECIMAL(18,2) AS temperature_lower, (degrees + 1)::DECIMAL(18,2) AS temperature_upper,
       kwh::DECIMAL(18,3) AS energy_lower, (kwh + 1)::DECIMAL(18,3) AS energy_upper, count(*) AS readings
FROM (SELECT floor(temperature_celsius) AS degrees, floor(energy_kwh) AS kwh FROM energy_readings)
WHERE degrees IS NOT NULL AND kwh IS NOT NULL GROUP BY degrees, kwh
"""


def temperature_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's change in kWh per reading for a one-degree temperature increase."""
    tables = Tables(spark, data_dir)
    return regression.temperature_sensitivity(tables.readings, tables.weather)


TEMPERATURE_SENSITIVITY_SQL = f"""
WITH days AS (
    SELECT building_id, reading_ts::DATE AS weather_date, {sql.mean("energy_kwh")} AS y
    FROM energy_readings WHERE energy_kwh IS NOT NULL GROUP BY ALL
), fits AS (
    SELECT building_id, count(*) AS n_days, n_days >= 3 AND min(degrees) < max(degrees) AS fits,
           regr_slope(y, degrees) AS slope, regr_intercept(y, degrees) AS intercept,
           if(min(y) < max(y), regr_r2(y, degrees), NULL) AS r_squared
    FROM days JOIN {sql.LATEST_TEMPERATURES} USING (building_id, weather_date) GROUP BY building_id
)
SELECT building_id, n_days, if(fits, slope, NULL) AS slope, if(fits, intercept, NULL) AS intercept,
       if(fits, r_squared, NULL) AS r_squared
FROM fits
"""


def occupancy_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log energy use on occupancy, controlling for floor area."""
    tables = Tables(spark, data_dir)
    return regression.occupancy_regression(tables.readings, tables.buildings)


OCCUPANCY_REGRESSION_SQL = """
WITH points AS (
    SELECT ln(kwh) AS y, ln(floor_area_m2) AS a, occupancy_rate::DOUBLE AS o
    FROM buildings JOIN (
        SELECT building_id, avg(energy_kwh) AS kwh FROM energy_readings GROUP BY ALL
    ) USING (building_id)
    WHERE kwh > 0 AND floor_area_m2 > 0 AND occupancy_rate IS NOT NULL
), fit AS (
    SELECT (corr(y, a) - corr(y, o) * corr(a, o)) / (1 - corr(a, o) ** 2) AS beta_a,
           (corr(y, o) - corr(y, a) * corr(a, o)) / (1 - corr(a, o) ** 2) AS beta_o,
           beta_a * stddev_pop(y) / stddev_pop(a) AS area_coef,
           beta_o * stddev_pop(y) / stddev_pop(o) AS occupancy_coef,
           avg(y) - area_coef * avg(a) - occupancy_coef * avg(o) AS intercept,
           beta_a * corr(y, a) + beta_o * corr(y, o) AS r_squared,
           corr(y, a) ** 2 AS r_squared_area_only
    FROM points HAVING count(*) >= 4 AND min(y) < max(y) AND corr(a, o) ** 2 < 1 - 1e-12
)
SELECT n_buildings, intercept, area_coef, occupancy_coef, r_squared, r_squared_area_only
FROM (SELECT count(*) AS n_buildings FROM points) LEFT JOIN fit ON true
"""


def robust_hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's baseline energy by hour of day, excluding outliers."""
    return baseline.robust_hourly_baseline(Tables(spark, data_dir).readings)


ROBUST_HOURLY_BASELINE_SQL = """
WITH RECURSIVE kept AS (
    SELECT building_id, hour(reading_ts)::INT AS hour, (1000 * energy_kwh)::DOUBLE AS wh, 0 AS pass
    FROM energy_readings WHERE building_id IS NOT NULL AND energy_kwh IS NOT NULL
    UNION ALL
    SELECT building_id, hour, wh, pass + 1 FROM kept JOIN (
        SELECT building_id, hour, quantile_cont(wh, 0.25) AS q1, quantile_cont(wh, 0.75) AS q3
        FROM kept GROUP BY building_id, hour
    ) USING (building_id, hour)
    WHERE pass < 10 AND wh BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
), passes AS (
    SELECT building_id, hour, pass, count(*) AS n, sum(wh) / (1000 * count(*)) AS kwh
    FROM kept GROUP BY ALL
)
SELECT building_id, hour, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept,
       max(n) - min(n) AS dropped, arg_max(kwh, pass) AS baseline_kwh
FROM passes GROUP BY ALL
"""


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings into four groups by daily load shape, regardless of size or declared type."""
    return load_shapes.cluster_shapes(
        load_shapes.compute_load_shapes(Tables(spark, data_dir).readings)
    )
