"""Batch jobs that write sets of reports."""

from pyspark.sql import DataFrame, SparkSession

from wattledger import frames, jobs
from wattledger.plans import (
    billing,
    consumption,
    efficiency,
    extracts,
    findings,
    quality,
    sql,
)
from wattledger.sources.folders import create_scratch_folder


def business_questions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 15 standard reports on reliability, efficiency, cost and waste."""
    return jobs.business_questions.run(
        spark, data_dir, create_scratch_folder(spark, "business-questions")
    )


BUSINESS_REPORTS = {
    "table_row_counts": quality.TABLE_ROW_COUNTS_SQL,
    "orphaned_readings": quality.ORPHANED_READINGS_SQL,
    "reading_coverage": quality.READING_COVERAGE_SQL,
    "load_factor": efficiency.LOAD_FACTOR_SQL,
    "peak_demand_by_building": efficiency.PEAK_DEMAND_BY_BUILDING_SQL,
    "waste_events": findings.WASTE_EVENTS_SQL,
    "energy_by_building_type": consumption.ENERGY_BY_BUILDING_TYPE_SQL,
    "monthly_demand_charges": billing.MONTHLY_DEMAND_CHARGES_SQL,
    "annual_demand_charges": billing.ANNUAL_DEMAND_CHARGES_SQL,
    "demand_charge_yoy": billing.DEMAND_CHARGE_YOY_SQL,
    "annual_bill": billing.ANNUAL_BILL_SQL,
    "demand_share_annual": billing.DEMAND_SHARE_ANNUAL_SQL,
    "energy_use_intensity": efficiency.ENERGY_USE_INTENSITY_SQL,
    "occupancy_vs_energy": consumption.OCCUPANCY_VS_ENERGY_SQL,
    "waste_cost_projection": findings.WASTE_COST_PROJECTION_SQL,
}

BUSINESS_QUESTIONS_REPORT_SQL = sql.union(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({statement})"
    for name, statement in BUSINESS_REPORTS.items()
)


def readings_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full data profile of the readings, and return its summary metrics."""
    return jobs.exploration.run(
        spark, data_dir, create_scratch_folder(spark, "exploration")
    )


READINGS_EXPLORATION_SQL = f"""
SELECT total_readings, total_buildings, first_reading, last_reading, total_days,
       (SELECT sum(missing_count)::BIGINT FROM ({quality.MISSING_VALUES_SQL})) AS missing_cells,
       (SELECT outlier_count FROM ({quality.IQR_OUTLIERS_SQL}) WHERE column_name = 'energy_kwh')
           AS energy_outliers,
       (SELECT hour FROM ({consumption.PEAK_HOUR_SQL})) AS peak_hour,
       (SELECT avg_kwh FROM ({consumption.PEAK_HOUR_SQL})) AS peak_hour_kwh,
       (SELECT correlation FROM ({consumption.TEMPERATURE_CORRELATION_SQL})) AS correlation
FROM ({quality.READING_COVERAGE_SQL})
"""


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four summary metrics for the readings without writing a full profile."""
    return frames.combine_single_rows(
        quality.reading_coverage(spark, data_dir).select(
            "total_buildings", "total_readings"
        ),
        consumption.peak_hour(spark, data_dir).select("hour").toDF("peak_hour"),
        consumption.temperature_correlation(spark, data_dir).select("correlation"),
    )


EXPLORATION_SUMMARY_SQL = f"""
SELECT total_buildings, total_readings, peak_hour, correlation FROM ({READINGS_EXPLORATION_SQL})
"""


def kpi_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI and trend tables, and return the building ranking."""
    return jobs.kpi_analysis.run(
        spark, data_dir, create_scratch_folder(spark, "kpi-analysis")
    )


KPI_ANALYSIS_SQL = f"SELECT * FROM ({efficiency.COMPOSITE_RANKING_SQL})"


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight management reports and two chart datasets, and return the manifest."""
    return jobs.report_export.run(
        spark, data_dir, create_scratch_folder(spark, "report-export")
    )


MANAGEMENT_REPORTS = {
    "Executive Summary": "FROM range(8)",
    "Load Factor Ranking": efficiency.LOAD_FACTOR_SQL,
    "Peak Demand (Top 10)": billing.TOP_PEAK_EVENTS_SQL,
    "Anomaly Summary": findings.WASTE_EVENTS_SQL,
    "Annual Demand Charges": billing.ANNUAL_DEMAND_CHARGES_SQL,
    "Total Annual Bill": billing.ANNUAL_BILL_SQL,
    "Forecast Sample (48h)": (
        f"FROM ({extracts.RECENT_ACTUAL_AND_FORECAST_SQL}) WHERE series = 'forecast'"
    ),
    "Demand Charge %": billing.DEMAND_SHARE_ANNUAL_SQL,
}

REPORT_EXPORT_SQL = sql.union(
    f"""SELECT {position} AS position, '{title}' AS report, count(*) AS row_count,
        count(*) > 0 AS written FROM ({statement})"""
    for position, (title, statement) in enumerate(MANAGEMENT_REPORTS.items(), start=1)
)


def portfolio_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store, run all batch jobs on it sequentially, and return one row per completed job."""
    return jobs.portfolio_refresh.run(
        spark, data_dir, create_scratch_folder(spark, "portfolio-refresh")
    )
