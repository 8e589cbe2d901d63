"""Forecast every building's next 48 hours, store the forecasts, and evaluate them where possible."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.forecasting import accuracy, predict, store, training
from wattledger.forecasting.fit import fit_models
from wattledger.forecasting.spec import DEFAULT_SPEC, ModelSpec
from wattledger.operators.weather import daily_temperatures
from wattledger.session import run_concurrently
from wattledger.sources.checkpoints import checkpoint, checkpoint_and_aggregate
from wattledger.sources.reports import read_report, write_report, write_reports
from wattledger.sources.tables import Tables

logger = logging.getLogger(__name__)


def fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: ModelSpec = DEFAULT_SPEC,
    building_ids: Collection[int] | None = None,
) -> DataFrame:
    """Fit, write and return the models for ``building_ids`` (default: all) without forecasting."""
    tables = Tables(spark, input_dir, building_ids)
    days = checkpoint(
        training.training_days(tables.readings, daily_temperatures(tables.weather))
    )
    return _write_models(fit_models(tables.readings, days, spec), output_dir)


def read_models(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the models written by :func:`fit` or :func:`run`, to forecast without retraining."""
    return read_report(spark, f"{output_dir}/models")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: ModelSpec = DEFAULT_SPEC,
    building_ids: Collection[int] | None = None,
) -> DataFrame:
    """Write the forecasts with their models, components, summary and accuracy, and return the forecasts.

    A copy of the input forecasts table is also written to ``output_dir``, with the new forecasts
    replacing all earlier ones for the same buildings. Buildings with insufficient data are skipped.

    If ``building_ids`` is given, only those buildings are read and reported on, and only their rows
    are updated in an existing copy.
    """
    tables = Tables(spark, input_dir, building_ids)
    readings = tables.readings
    temperatures = daily_temperatures(tables.weather)
    days = checkpoint(training.aggregate_daily_readings(readings, temperatures))
    models, hours = prepare_models_and_horizon(
        readings, training.filter_usable_days(days), temperatures, output_dir, spec
    )
    forecast = write_report(predict.predict(models, hours), f"{output_dir}/forecast")
    reports = {
        "training_overview": lambda: training.training_overview(days),
        "forecast_components": lambda: predict.predict_components(models, hours),
        "forecast_summary": lambda: accuracy.forecast_summary(forecast),
        "forecast_accuracy": lambda: accuracy.forecast_accuracy(forecast, readings),
        "oversized_forecasts": lambda: store.find_overflow_rows(forecast),
    }
    run_concurrently(
        spark,
        lambda: publish(tables, forecast, output_dir),
        lambda: write_reports(spark, reports, output_dir),
    )
    return forecast


def prepare_models_and_horizon(
    readings: DataFrame,
    days: DataFrame,
    temperatures: DataFrame,
    output_dir: str,
    spec: ModelSpec,
) -> list[DataFrame]:
    """Fit and write the models for the buildings in ``days``, and build the hourly forecast horizon."""
    return run_concurrently(
        readings.sparkSession,
        lambda: _write_models(fit_models(readings, days, spec), output_dir),
        lambda: _validate_forecast_hours(
            training.forecast_hours(readings, days, temperatures)
        ),
    )


def publish(tables: Tables, forecast: DataFrame, output_dir: str) -> DataFrame:
    """Write ``forecast`` to the output copy of the forecasts table, and return all rows of that copy."""
    source = Tables(tables.spark, tables.folder).forecasts
    records = store.forecast_records(forecast)
    is_partial_run = tables.building_ids is not None
    return store.publish_forecasts(
        source, records, output_dir, datetime.now(), keep_stored=is_partial_run
    ).read()


def _write_models(models: DataFrame, output_dir: str) -> DataFrame:
    saved_models = write_report(models, f"{output_dir}/models")
    if unconverged_count := saved_models.filter("NOT converged").count():
        logger.warning(
            "%d models had not converged when their fit was stopped", unconverged_count
        )
    return saved_models


def _validate_forecast_hours(hours: DataFrame) -> DataFrame:
    hours, missing_count = checkpoint_and_aggregate(
        hours, F.count_if(F.isnull("temperature"))
    )
    if missing_count:
        raise ValueError(f"{missing_count} forecast hours have no temperature")
    return hours
