"""Efficiency KPIs, rankings and the executive summary."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import billing, efficiency, summary, usage
from wattledger.plans import sql
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.tables import Tables

BUILDING_KPIS = f"""(
    SELECT building_id, m.building_name, city, bills.building_id IS NOT NULL AS has_peaks,
           {sql.load_factor("kwh", "kw", "n")} AS load_factor_percent,
           {sql.ratio2("kwh", "floor_area_m2")} AS eui_kwh_per_m2,
           {sql.round2("kw")} AS peak_demand_kw,
           {sql.ratio2("100 * charge", "bill")} AS demand_percentage
    FROM {sql.METERED_BUILDINGS} m LEFT JOIN {sql.ALL_TIME_BILLS} bills USING (building_id)
)"""

AUDIT_CANDIDATES = f"""(
    SELECT * FROM {BUILDING_KPIS}, (VALUES
        (1, 'Energy Audit', eui_kwh_per_m2, -eui_kwh_per_m2),
        (2, 'Peak Demand Reduction', peak_demand_kw, -peak_demand_kw),
        (3, 'Load Factor Improvement', load_factor_percent, load_factor_percent)
    ) actions(priority, action_name, kpi_value, merit)
    WHERE kpi_value IS NOT NULL
)"""


def _building_kpis(tables: Tables) -> DataFrame:
    totals = usage.aggregate_by_building(tables.readings)
    return efficiency.building_kpis(totals, tables.peaks, tables.buildings)


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's load factor (average load relative to peak demand) and efficiency rating."""
    tables = Tables(spark, data_dir)
    return efficiency.load_factor(
        usage.aggregate_by_building(tables.readings), tables.buildings
    )


LOAD_FACTOR_SQL = f"""
SELECT building_id, building_name, {sql.round2("kwh")} AS total_kwh,
       {sql.round2("kw")} AS peak_demand, {sql.ratio2("kw_sum", "kw_count")} AS avg_demand,
       n AS total_intervals, round(n * 0.25)::BIGINT AS total_hours,
       {sql.load_factor("kwh", "kw", "n")} AS load_factor_percent,
       {sql.efficiency_rating("kwh", "kw", "n")} AS efficiency_rating
FROM {sql.METERED_BUILDINGS}
ORDER BY load_factor_percent, building_id
"""


def peak_demand_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's peak metered demand and the corresponding monthly demand charge."""
    tables = Tables(spark, data_dir)
    return efficiency.peak_demand_by_building(
        usage.aggregate_by_building(tables.readings), tables.buildings
    )


PEAK_DEMAND_BY_BUILDING_SQL = f"""
SELECT building_id, building_name, kw AS max_demand_kw, {sql.round2("kw")} AS peak_demand_kw,
       {sql.round2("15 * kw")} AS peak_demand_cost_eur
FROM {sql.METERED_BUILDINGS}
ORDER BY kw DESC, building_id
"""


def energy_use_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy per square metre (EUI) to compare buildings of different sizes."""
    tables = Tables(spark, data_dir)
    return efficiency.energy_use_intensity(
        usage.aggregate_by_building(tables.readings), tables.buildings
    )


ENERGY_USE_INTENSITY_SQL = f"""
SELECT building_id, building_name, building_type, floor_area_m2, {sql.round2("kwh")} AS total_kwh,
       {sql.ratio2("kwh", "floor_area_m2")} AS eui_kwh_per_m2
FROM {sql.METERED_BUILDINGS}
ORDER BY eui_kwh_per_m2 DESC, building_id
"""


def annual_energy_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EUI by building and year, annualized so that partial and full years are comparable."""
    tables = Tables(spark, data_dir)
    return efficiency.annual_energy_intensity(tables.readings, tables.buildings)


ANNUAL_ENERGY_INTENSITY_SQL = f"""
SELECT building_id, building_name, building_type, year, floor_area_m2, {sql.round2("kwh")} AS total_kwh,
       {sql.round2("hours")} AS covered_hours, {sql.ratio2("kwh", "floor_area_m2")} AS eui_kwh_per_m2,
       {sql.ratio2("kwh * 24 * dayofyear(make_date(year, 12, 31))", "floor_area_m2 * hours")}
           AS annualized_kwh_per_m2
FROM buildings JOIN (
    SELECT building_id, year(reading_ts)::INT AS year, sum(energy_kwh) AS kwh,
           0.25 * count(DISTINCT {sql.QUARTER_HOUR}) FILTER (energy_kwh IS NOT NULL) AS hours
    FROM energy_readings GROUP BY ALL
) USING (building_id)
ORDER BY annualized_kwh_per_m2 DESC, building_id, year
"""


def composite_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buildings by a weighted sum of their four KPIs."""
    return efficiency.composite_ranking(_building_kpis(Tables(spark, data_dir)))


COMPOSITE_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY composite_score, building_id) AS rank, *
FROM (
    SELECT * EXCLUDE (city, has_peaks), (
        0.3 * (load_factor_percent + eui_kwh_per_m2) + 0.2 * (peak_demand_kw + demand_percentage)
    )::DECIMAL(18,3) AS composite_score
    FROM {BUILDING_KPIS} WHERE has_peaks
)
ORDER BY rank
"""


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and average of each KPI, to benchmark individual buildings."""
    return efficiency.kpi_summary(_building_kpis(Tables(spark, data_dir)))


KPI_SUMMARY_SQL = f"WITH kpis AS {BUILDING_KPIS}\n" + sql.union(
    f"""SELECT '{label}' AS kpi, min({kpi}) AS minimum, max({kpi}) AS maximum,
        {sql.ratio2(f"sum({kpi})", f"count({kpi})")} AS average FROM kpis"""
    for label, kpi in efficiency.KPI_LABELS.items()
)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row portfolio summary for management."""
    tables = Tables(spark, data_dir)
    return summary.executive_summary(
        buildings=tables.buildings,
        readings=tables.readings,
        findings=tables.findings,
        forecasts=tables.forecasts,
        usage_years=checkpoint(usage.aggregate_by_year(tables.readings)),
        peak_years=billing.yearly_peaks(tables.peaks),
    )


EXECUTIVE_SUMMARY_SQL = f"""
WITH metered AS {sql.METERED_BUILDINGS}, bills AS {sql.YEARLY_BILLS},
largest AS (SELECT * FROM metered WHERE kwh IS NOT NULL ORDER BY kwh DESC, building_id LIMIT 1),
factors AS (SELECT {sql.load_factor("kwh", "kw", "n")} AS factor FROM metered),
latest AS (SELECT * FROM bills WHERE year = (SELECT max(year) FROM bills))
SELECT (SELECT count(*) FROM buildings) AS total_buildings,
       (SELECT count(*) FROM energy_readings) AS total_readings,
       (SELECT count(*) FROM anomalies) AS total_anomalies,
       (SELECT {sql.ratio2("sum(factor)", "count(factor)")} FROM factors) AS avg_load_factor_percent,
       (SELECT building_id FROM largest) AS top_building_id,
       (SELECT building_name FROM largest) AS top_building_name,
       (SELECT max(year) FROM latest) AS bill_year,
       (SELECT {sql.round2("sum(bill)")} FROM latest) AS total_annual_bill_eur,
       (SELECT {sql.round2("4 * sum(forecast_energy_kwh)")} FROM energy_forecasts) AS forecast_kwh
"""


def audit_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's audit targets: the worst-performing building on each of three KPIs."""
    tables = Tables(spark, data_dir)
    return efficiency.audit_priorities(
        usage.aggregate_by_building(tables.readings), tables.buildings
    )


AUDIT_PRIORITIES_SQL = f"""
SELECT city, priority, action_name, building_id, building_name, kpi_value
FROM {AUDIT_CANDIDATES} WHERE city IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, priority ORDER BY merit, building_id) = 1
"""


def portfolio_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three portfolio-wide audit targets."""
    tables = Tables(spark, data_dir)
    totals = usage.aggregate_by_building(tables.readings)
    return efficiency.audit_priorities(totals, tables.buildings, within=())


PORTFOLIO_PRIORITIES_SQL = f"""
SELECT priority, action_name, building_id, building_name, kpi_value FROM {AUDIT_CANDIDATES}
QUALIFY row_number() OVER (PARTITION BY priority ORDER BY merit, building_id) = 1
"""


def installed_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's peak utilization of installed capacity and its energy per occupant."""
    tables = Tables(spark, data_dir)
    totals = usage.aggregate_by_building(tables.readings)
    return efficiency.installed_capacity_utilization(
        totals, tables.buildings, tables.site_records
    )


INSTALLED_CAPACITY_USE_SQL = f"""
SELECT building_id, installed_kw, kw AS max_demand_kw,
       {sql.ratio2("100 * kw", "installed_kw")} AS capacity_use_percent,
       {sql.ratio2("kwh", "number_of_occupants")} AS kwh_per_occupant
FROM {sql.METERED_BUILDINGS} LEFT JOIN (
    SELECT building_id, number_of_occupants,
           (lighting_power_kw + equipment_power_kw + hvac_capacity_kw)::DECIMAL(18,3) AS installed_kw
    FROM building_metadata
    QUALIFY metadata_id = max(metadata_id) OVER (PARTITION BY building_id)
) USING (building_id)
"""
