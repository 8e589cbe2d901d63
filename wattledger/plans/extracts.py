"""Scans, samples and slices of the readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import extracts
from wattledger.sources.schemas import ALL_TABLES, MEASURES, READINGS
from wattledger.sources.tables import Tables


def table_scan(
    spark: SparkSession, data_dir: str, table: str = READINGS.name
) -> DataFrame:
    """Read a full table with its declared schema."""
    return Tables(spark, data_dir).read(ALL_TABLES[table])


TABLE_SCAN_SQL = "SELECT * FROM energy_readings"


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100,000 readings by ID as a deterministic sample for exploration."""
    return extracts.sample_readings(Tables(spark, data_dir).readings)


SAMPLE_READINGS_SQL = """
SELECT * EXCLUDE (created_at) FROM energy_readings
ORDER BY reading_id LIMIT 100000
"""


def balanced_readings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of up to 2,000 readings per building, with weights for estimating totals."""
    return extracts.stratified_sample(Tables(spark, data_dir).readings)


def series_slice(
    spark: SparkSession,
    data_dir: str,
    building_type: str = "Office",
    start: datetime = datetime(2024, 12, 23),
    end: datetime = datetime(2025, 1, 12),
) -> DataFrame:
    """Filter readings by building type and time range, and number them chronologically per building."""
    tables = Tables(spark, data_dir)
    readings_in_range = tables.read_between(READINGS, start, end)
    readings = readings_in_range.select(
        "reading_id", "building_id", "reading_ts", *MEASURES
    )
    selected_buildings = tables.buildings.filter(
        F.col("building_type") == building_type
    )
    series = extracts.series_slice(readings, READINGS, selected_buildings)
    return series.select("reading_id", "building_id", "seq", "reading_ts", *MEASURES)


SERIES_SLICE_SQL = """
SELECT reading_id, building_id,
       row_number() OVER (PARTITION BY building_id ORDER BY reading_ts, reading_id) AS seq,
       reading_ts, energy_kwh, demand_kw, temperature_celsius, humidity_percent
FROM energy_readings JOIN buildings USING (building_id)
WHERE building_type = 'Office' AND reading_ts BETWEEN '2024-12-23' AND '2025-01-12'
"""


def recent_actual_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's latest 48 readings and earliest 48 stored forecasts, for a chart."""
    tables = Tables(spark, data_dir)
    return extracts.actual_and_forecast_series(
        extracts.latest_readings(tables.readings, 48),
        extracts.earliest_forecasts(tables.forecasts),
    )


RECENT_ACTUAL_AND_FORECAST_SQL = """
SELECT building_id, 'actual' AS series, reading_id AS row_id, reading_ts AS ds,
       energy_kwh::DECIMAL(12,3) AS kwh
FROM energy_readings WHERE building_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY ds DESC, row_id DESC) <= 48
UNION ALL
SELECT building_id, 'forecast', forecast_id, forecast_timestamp AS ds, forecast_energy_kwh
FROM energy_forecasts WHERE building_id IS NOT NULL AND ds IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY ds, forecast_id) <= 48
"""
