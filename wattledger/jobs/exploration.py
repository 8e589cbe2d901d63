"""Profile data quality and usage patterns across all readings, without modifying them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.frames import combine_single_rows
from wattledger.operators import distributions, profile, quality
from wattledger.session import run_concurrently
from wattledger.sources.checkpoints import checkpoint, checkpoint_and_aggregate
from wattledger.sources.reports import write_reports
from wattledger.sources.schemas import MEASURES, READING_CONTENT_COLUMNS
from wattledger.sources.tables import Tables


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the profiling reports and return a single-row summary of their key metrics."""
    readings = Tables(spark, input_dir).readings.select(*READING_CONTENT_COLUMNS)

    def write_distribution_reports() -> dict[str, DataFrame]:
        counts, grid = distributions.value_counts_and_grid(readings, MEASURES)
        reports = {
            "statistics": lambda: distributions.describe(counts, MEASURES),
            "outliers": lambda: distributions.iqr_outliers(
                counts, distributions.OUTLIER_MEASURES
            ),
            "energy_histogram": lambda: distributions.histogram(counts, "energy_kwh"),
            "temperature_energy_grid": lambda: grid,
        }
        return write_reports(spark, reports, output_dir)

    def write_building_reports() -> dict[str, DataFrame]:
        totals = checkpoint(
            profile.aggregate_readings(readings, "building_id").select(
                *profile.BUILDING_TOTAL_COLUMNS
            )
        )
        reports = {
            "coverage": lambda: profile.reading_coverage(totals),
            "largest_consumers": lambda: profile.building_energy_stats(totals),
        }
        return write_reports(spark, reports, output_dir)

    def write_profile_reports() -> dict[str, DataFrame]:
        totals, row_count = checkpoint_and_aggregate(
            profile.aggregate_readings(readings, *profile.PORTFOLIO_KEYS),
            F.sum("row_count"),
        )
        reports = {
            "duplicate_rows": lambda: quality.duplicate_rows(
                readings, row_count=row_count
            ),
            "missing_values": lambda: quality.missing_values(readings, totals),
            "quality_flags": lambda: profile.quality_flag_counts(totals),
            "temperature_correlation": lambda: profile.temperature_correlation(totals),
            "hourly_profile": lambda: profile.hourly_profile(totals),
            "weekday_profile": lambda: profile.weekday_profile(totals),
        }
        return write_reports(spark, reports, output_dir)

    distribution_reports, building_reports, profile_reports = run_concurrently(
        spark, write_distribution_reports, write_building_reports, write_profile_reports
    )
    return _build_summary(distribution_reports | building_reports | profile_reports)


def _build_summary(written: dict[str, DataFrame]) -> DataFrame:
    period_columns = ("first_reading", "last_reading", "total_days")
    energy_outliers = written["outliers"].filter(F.col("column_name") == "energy_kwh")
    peak_hour = profile.peak_hour(written["hourly_profile"])
    return combine_single_rows(
        written["coverage"].select(
            "total_readings", "total_buildings", *period_columns
        ),
        written["missing_values"].agg(F.sum("missing_count").alias("missing_cells")),
        energy_outliers.select(F.col("outlier_count").alias("energy_outliers")),
        peak_hour.toDF("peak_hour", "peak_hour_kwh"),
        written["temperature_correlation"].select("correlation"),
    )
