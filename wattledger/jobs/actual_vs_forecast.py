"""Compare stored forecasts with actual meter readings by hour."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wattledger.forecasting import accuracy
from wattledger.sources.reports import write_report, write_reports
from wattledger.sources.tables import Tables


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    forecasts: DataFrame | None = None,
    building_ids: Collection[int] | None = None,
) -> DataFrame:
    """Write and return the hourly comparison, and write each building's forecast period and errors.

    ``forecasts`` overrides the table in ``input_dir``. If there are no forecasts, the reports are empty.
    If ``building_ids`` is given, only those buildings are read.
    """
    tables = Tables(spark, input_dir, building_ids)
    forecast = accuracy.to_forecast_schema(
        tables.forecasts if forecasts is None else tables.chosen(forecasts)
    )
    comparison = write_report(
        accuracy.hourly_comparison(forecast, tables.readings),
        f"{output_dir}/hourly_comparison",
    )
    reports = {
        "forecast_period": lambda: accuracy.forecast_period(forecast),
        "hourly_accuracy": lambda: accuracy.hourly_accuracy(comparison),
        "buildings_without_actuals": lambda: accuracy.buildings_without_actuals(
            comparison
        ),
    }
    write_reports(spark, reports, output_dir)
    return comparison
