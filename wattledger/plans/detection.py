"""Unsupervised anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from wattledger import jobs
from wattledger.detection import detector, features
from wattledger.operators import baseline, savings
from wattledger.sources.folders import create_scratch_folder
from wattledger.sources.tables import Tables


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's calendar fields and six detector features, standardized per building."""
    scaled_features = features.standardize(
        features.add_calendar_features(Tables(spark, data_dir).readings)
    )
    z_score_cols = [f"{name}_z" for name in features.FEATURES]
    return scaled_features.select(
        "reading_id", "building_id", "hour", "day_of_week", "month", *z_score_cols
    )


_Z_SCORES = ",\n".join(
    f"""if(min({name}) OVER building = max({name}) OVER building, 0 * {name},
        ({name} - avg({name}) OVER building) / stddev_pop({name}) OVER building) AS {name}_z"""
    for name in features.FEATURES
)

ANOMALY_FEATURES_SQL = f"""
SELECT reading_id, building_id, hour, day_of_week, month(reading_ts)::INT AS month, {_Z_SCORES}
FROM (
    SELECT *, hour(reading_ts)::INT AS hour, (isodow(reading_ts) - 1)::INT AS day_of_week
    FROM energy_readings WHERE building_id IS NOT NULL
)
WINDOW building AS (PARTITION BY building_id)
"""


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and label for every reading, without writing reports."""
    return detector.detect_anomalies(Tables(spark, data_dir).readings)


def anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most anomalous 1% of each building's readings and write the anomaly reports."""
    return jobs.anomaly_detection.run(
        spark, data_dir, create_scratch_folder(spark, "anomaly-detection")
    )


def detector_vs_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detected anomalies with staff-logged findings for each building."""
    tables = Tables(spark, data_dir)
    return detector.compare_with_findings(
        detector.detect_anomalies(tables.readings), tables.findings
    )


def detected_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify detected anomalies as above or below baseline and estimate the cost of excess energy."""
    readings = Tables(spark, data_dir).readings
    return savings.detected_waste(
        detector.detect_anomalies(readings), baseline.robust_hourly_baseline(readings)
    )
