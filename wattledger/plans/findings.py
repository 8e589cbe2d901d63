"""Queries on staff-logged anomalies: frequency, timing and cost."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import findings
from wattledger.plans import sql
from wattledger.sources.tables import Tables

LABELLED = """(
    SELECT building_id, reading_id, reading_ts, energy_kwh, hour(reading_ts)::INT AS hour,
           (isodow(reading_ts) - 1)::INT AS day_of_week,
           EXISTS (FROM anomalies a WHERE a.reading_id = r.reading_id) AS logged
    FROM energy_readings r WHERE building_id IS NOT NULL
)"""


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return findings.label_logged_anomalies(tables.readings, tables.findings)


def anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each building's readings that have a logged anomaly."""
    return findings.anomaly_rate(_load_labelled_readings(spark, data_dir))


ANOMALY_RATE_SQL = f"""
SELECT building_id, count(*) AS total_readings, count(*) FILTER (NOT logged) AS normal_readings,
       count(*) FILTER (logged) AS anomalous_readings,
       100 * anomalous_readings / total_readings AS anomaly_rate_pct
FROM {LABELLED} GROUP BY building_id
"""


def anomaly_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each building's anomalous readings by hour of day and by day of week."""
    return findings.anomaly_timing(_load_labelled_readings(spark, data_dir))


ANOMALY_TIMING_SQL = sql.union(
    f"""SELECT building_id, '{dimension}' AS dimension, {dimension} AS bucket,
        count(*) AS anomalous_readings FROM {LABELLED} WHERE logged GROUP BY ALL"""
    for dimension in ("hour", "day_of_week")
)


def anomalies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by building and hour of day, to distinguish overnight usage from daytime spikes."""
    return findings.count_anomalies_by(_load_labelled_readings(spark, data_dir), "hour")


ANOMALIES_BY_HOUR_SQL = f"""
SELECT building_id, hour, count(*) AS count FROM {LABELLED} WHERE logged GROUP BY ALL
"""


def anomalies_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by building and day of week, to distinguish weekend waste from weekday faults."""
    return findings.count_anomalies_by(
        _load_labelled_readings(spark, data_dir), "day_of_week"
    )


ANOMALIES_BY_WEEKDAY_SQL = f"""
SELECT building_id, day_of_week, count(*) AS count FROM {LABELLED} WHERE logged GROUP BY ALL
"""


def anomaly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's first ten anomalous readings for manual review."""
    return findings.anomaly_sample(_load_labelled_readings(spark, data_dir))


ANOMALY_SAMPLE_SQL = f"""
SELECT * EXCLUDE (logged) FROM {LABELLED} WHERE logged
QUALIFY row_number() OVER (PARTITION BY building_id ORDER BY reading_ts, reading_id) <= 10
"""


def anomaly_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's latest 1,000 readings with an anomaly flag, for plotting."""
    tables = Tables(spark, data_dir)
    return findings.anomaly_overlay(tables.readings, tables.findings)


ANOMALY_OVERLAY_SQL = f"""
SELECT building_id, reading_id, reading_ts, energy_kwh, logged::INT AS is_anomaly FROM {LABELLED}
QUALIFY row_number() OVER (
    PARTITION BY building_id ORDER BY reading_ts DESC, reading_id DESC
) <= 1000
"""


def waste_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged waste events with their building names, for follow-up."""
    tables = Tables(spark, data_dir)
    return findings.waste_events(tables.findings, tables.buildings)


WASTE_EVENTS_SQL = """
SELECT anomaly_id, building_id, building_name, anomaly_type, severity, description,
       cost_impact_eur, status, detected_at
FROM anomalies JOIN buildings USING (building_id)
ORDER BY cost_impact_eur DESC NULLS FIRST, anomaly_id
"""


def waste_cost_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each building's logged waste cost to a full year and to the whole portfolio."""
    tables = Tables(spark, data_dir)
    return findings.waste_cost_projection(tables.findings, tables.buildings)


WASTE_COST_PROJECTION_SQL = f"""
SELECT building_id, building_name, count(*) AS anomaly_count,
       {sql.round2("sum(cost_impact_eur)")} AS total_cost_2years,
       {sql.ratio2("sum(cost_impact_eur) * 52", "2")} AS annual_projection_eur,
       {sql.ratio2("sum(cost_impact_eur) * 52 * 50", "2 * 3")} AS portfolio_projection_eur
FROM anomalies JOIN buildings USING (building_id) GROUP BY building_id, building_name
"""


def waste_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize findings into episodes by time gap, with total energy and cost per episode."""
    tables = Tables(spark, data_dir)
    return findings.waste_episodes(tables.readings, tables.findings)


WASTE_EPISODES_SQL = """
WITH logged AS (
    SELECT *, reading_ts - INTERVAL 60 MINUTE
              <= lag(reading_ts) OVER (PARTITION BY building_id ORDER BY reading_ts) AS follows
    FROM energy_readings JOIN (
        SELECT reading_id, count(*) AS n, sum(cost_impact_eur) AS cost FROM anomalies GROUP BY ALL
    ) USING (reading_id)
    WHERE building_id IS NOT NULL
), episodes AS (
    SELECT *, sum(if(follows, 0, 1)) OVER (PARTITION BY building_id ORDER BY reading_ts) AS episode
    FROM logged
)
SELECT building_id, min(reading_ts) AS start_ts, max(reading_ts) AS end_ts, count(*) AS readings,
       sum(n)::BIGINT AS findings, sum(energy_kwh)::DECIMAL(18,3) AS total_kwh,
       sum(cost)::DECIMAL(18,2) AS cost_eur
FROM episodes GROUP BY building_id, episode
"""
