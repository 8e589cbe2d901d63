"""Flag each building's most anomalous readings as possible waste, meter errors or faults."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.detection import detector, features
from wattledger.detection.detector import DEFAULT_SPEC, DetectorSpec
from wattledger.operators import findings, quality
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.reports import write_report, write_reports
from wattledger.sources.tables import Tables


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: DetectorSpec = DEFAULT_SPEC,
    building_ids: Collection[int] | None = None,
) -> DataFrame:
    """Write and return the labelled readings, and write anomaly rates, timing and a sample.

    The staff-maintained anomaly log is neither read nor modified. If ``building_ids`` is given,
    only those buildings are read.
    """
    readings = Tables(spark, input_dir, building_ids).readings
    building_sizes = checkpoint(detector.compute_building_sizes(readings, spec))
    labelled_readings = write_report(
        detector.detect_anomalies(readings, spec, building_sizes),
        f"{output_dir}/labelled_readings",
    )
    anomalies = checkpoint(labelled_readings.filter("anomaly = -1")).withColumn(
        "is_anomaly", F.lit(True)
    )
    feature_values = features.add_calendar_features(readings).select(*features.FEATURES)
    scored_counts = building_sizes.filter("complete_rows > 0").select(
        "building_id", F.col("complete_rows").alias("total_readings")
    )
    reports = {
        "missing_values": lambda: quality.missing_values(
            feature_values, building_sizes
        ),
        "anomaly_rate": lambda: findings.anomaly_rate_from_totals(
            anomalies, scored_counts
        ),
        "anomalies_by_hour": lambda: findings.count_anomalies_by(anomalies, "hour"),
        "anomalies_by_weekday": lambda: findings.count_anomalies_by(
            anomalies, "day_of_week"
        ),
        "anomaly_sample": lambda: findings.anomaly_sample(anomalies),
    }
    write_reports(spark, reports, output_dir)
    return labelled_readings
