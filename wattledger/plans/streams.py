"""Streaming jobs that replay the stored tables and run until all available data is processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.plans import loading, sql
from wattledger.sources.folders import create_scratch_folder
from wattledger.sources.schemas import FINDINGS, READINGS, UPLOADS, Table
from wattledger.sources.tables import Tables
from wattledger.streaming import alerts, ingest, monitors
from wattledger.streaming.sources import replay_table


def _replay_table(
    spark: SparkSession, data_dir: str, table: Table = READINGS
) -> DataFrame:
    return replay_table(
        Tables(spark, data_dir), table, create_scratch_folder(spark, "replay")
    )


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming meter uploads, and keep the latest one per meter and timestamp."""
    job = ingest.UploadIngest(
        spark, create_scratch_folder(spark, "upload-ingest"), Tables(spark, data_dir)
    )
    return job.catch_up(_replay_table(spark, data_dir, UPLOADS))


STREAM_UPLOAD_INGEST_SQL = f"SELECT * FROM {loading.WINNING_UPLOADS}"


def stream_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly energy totals for each building, deduplicating resent readings."""
    job = monitors.HourlyEnergyMonitor(
        spark, create_scratch_folder(spark, "hourly-energy")
    )
    return job.catch_up(_replay_table(spark, data_dir))


STREAM_HOURLY_ENERGY_SQL = """
SELECT building_id, date_trunc('hour', reading_ts) AS hour_start, count(*) AS readings,
       sum(energy_kwh)::DECIMAL(18,3) AS total_kwh, max(demand_kw) AS max_kw
FROM (SELECT DISTINCT building_id, source, reading_ts, energy_kwh, demand_kw FROM energy_readings)
WHERE building_id IS NOT NULL GROUP BY ALL
"""


def stream_demand_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each building's monthly peak demand, so its demand charge is known before billing."""
    job = monitors.DemandChargeMonitor(
        spark, create_scratch_folder(spark, "demand-charges")
    )
    return job.catch_up(_replay_table(spark, data_dir))


STREAM_DEMAND_CHARGES_SQL = f"""
SELECT building_id, date_trunc('month', reading_ts)::DATE AS month_start, demand_kw AS peak_kw,
       reading_ts AS peak_ts, {sql.round2("15 * demand_kw")} AS demand_charge_eur
FROM energy_readings WHERE building_id IS NOT NULL AND demand_kw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY building_id, month_start ORDER BY peak_kw DESC, peak_ts) = 1
"""


def stream_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each building's load factor over 7-day sliding windows to detect declines early."""
    job = monitors.SlidingLoadFactorMonitor(
        spark, create_scratch_folder(spark, "load-factor")
    )
    return job.catch_up(_replay_table(spark, data_dir))


STREAM_LOAD_FACTOR_SQL = f"""
SELECT building_id, window_start, readings,
       {sql.load_factor("kwh", "kw", "readings")} AS load_factor_percent,
       {sql.efficiency_rating("kwh", "kw", "readings")} AS efficiency_rating
FROM (
    SELECT building_id, reading_ts::DATE - to_days(back) AS window_start, count(*) AS readings,
           sum(energy_kwh) AS kwh, max(demand_kw) AS kw
    FROM energy_readings, range(7) days(back) WHERE building_id IS NOT NULL GROUP BY ALL
)
"""


def stream_silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each meter's latest reading, and flag meters that have stopped reporting."""
    job = monitors.SilentMeterMonitor(
        spark, create_scratch_folder(spark, "silent-meters")
    )
    return job.catch_up(_replay_table(spark, data_dir))


STREAM_SILENT_METERS_SQL = """
SELECT building_id, source, reading_id AS last_reading_id, reading_ts AS last_ts,
       energy_kwh AS last_kwh, reading_ts < max(reading_ts) OVER () - INTERVAL 24 HOUR AS is_silent
FROM energy_readings WHERE building_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY building_id, source ORDER BY reading_ts DESC, reading_id DESC
) = 1
"""


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming reading that deviates substantially from its stored forecast."""
    tables = Tables(spark, data_dir)
    job = alerts.ForecastAlerts(
        spark, create_scratch_folder(spark, "forecast-alerts"), lambda: tables.forecasts
    )
    return job.catch_up(_replay_table(spark, data_dir))


STREAM_FORECAST_ALERTS_SQL = """
SELECT reading_id, r.building_id, reading_ts, energy_kwh, total::DOUBLE / n AS forecasted,
       (energy_kwh * n - total)::DOUBLE / n AS error_kwh
FROM energy_readings r JOIN (
    SELECT building_id, date_trunc('hour', forecast_timestamp) AS hour_start, count(*) AS n,
           greatest(sum(forecast_energy_kwh), 0) AS total
    FROM energy_forecasts WHERE forecast_energy_kwh IS NOT NULL GROUP BY ALL
) f ON f.building_id = r.building_id AND hour_start = date_trunc('hour', reading_ts)
WHERE energy_kwh * n <> total AND abs(energy_kwh * n - total) >= 0.6 * abs(energy_kwh) * n
"""


def stream_finding_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the findings stream to the readings stream to measure the delay in detecting waste."""
    job = alerts.FindingEnricher(spark, create_scratch_folder(spark, "finding-context"))
    return job.catch_up(
        _replay_table(spark, data_dir, FINDINGS), _replay_table(spark, data_dir)
    )


STREAM_FINDING_CONTEXT_SQL = """
SELECT anomaly_id, reading_id, r.building_id, reading_ts, energy_kwh, cost_impact_eur,
       date_sub('second', reading_ts, detected_at) AS detection_delay_seconds
FROM anomalies JOIN energy_readings r USING (reading_id)
"""


def stream_anomaly_scores(
    spark: SparkSession, data_dir: str, live_from: datetime = datetime(2025, 1, 10)
) -> DataFrame:
    """Train anomaly detectors on readings before ``live_from``, and score the rest as they arrive."""
    is_live = F.col("reading_ts") >= clock.timestamp_literal(live_from)
    job = alerts.AnomalyScorer(spark, create_scratch_folder(spark, "anomaly-scores"))
    job.train(Tables(spark, data_dir).readings.filter(~is_live))
    return job.catch_up(_replay_table(spark, data_dir).filter(is_live))
