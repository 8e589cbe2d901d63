"""Retrain models and replace forecasts only for buildings with missing or inaccurate forecasts."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.forecasting import accuracy, predict, store, training
from wattledger.forecasting.spec import DEFAULT_SPEC, ModelSpec
from wattledger.frames import filter_not_null, labels
from wattledger.jobs import load_forecast
from wattledger.operators.weather import daily_temperatures
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.reports import write_report, write_reports
from wattledger.sources.tables import Tables

POOR_GRADE = "Needs improvement"


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    spec: ModelSpec = DEFAULT_SPEC,
    building_ids: Collection[int] | None = None,
) -> DataFrame:
    """Retrain models and return the output copy of the forecasts table with a ``reason`` column.

    Buildings are retrained if their forecasts are 'missing' or 'inaccurate'. If ``building_ids`` is
    given, only those are retrained ('requested'). Buildings that cannot be fitted are reported and,
    like all other buildings, retain their existing rows ('kept').
    """
    tables = Tables(spark, input_dir, building_ids)
    grades = accuracy.forecast_accuracy(
        accuracy.to_forecast_schema(tables.forecasts), tables.readings
    )
    to_retrain = write_report(
        _find_buildings_to_retrain(
            tables, write_report(grades, f"{output_dir}/grades")
        ),
        f"{output_dir}/due",
    )
    readings = join_lookup(
        tables.readings,
        to_retrain,
        ["building_id"],
        spread_by="reading_id",
        how="left_semi",
    )
    temperatures = daily_temperatures(tables.weather)
    days = checkpoint(training.training_days(readings, temperatures))
    models, hours = load_forecast.prepare_models_and_horizon(
        readings, days, temperatures, output_dir, spec
    )
    forecast = write_report(predict.predict(models, hours), f"{output_dir}/forecast")
    reports = {
        "not_refitted": lambda: to_retrain.join(
            predict.filter_fitted_models(models), "building_id", "left_anti"
        ),
        "oversized_forecasts": lambda: store.find_overflow_rows(forecast),
    }
    write_reports(spark, reports, output_dir)
    published = load_forecast.publish(tables, forecast, output_dir)
    retrained = to_retrain.join(
        predict.filter_fitted_models(models), "building_id", "left_semi"
    )
    with_reason = join_lookup(
        published, retrained, ["building_id"], spread_by="forecast_id", how="left"
    )
    return with_reason.fillna({"reason": "kept"})


def _find_buildings_to_retrain(tables: Tables, grades: DataFrame) -> DataFrame:
    if tables.building_ids is not None:
        requested = labels(
            tables.spark, "building_id", sorted(set(tables.building_ids))
        )
        return requested.select(
            F.col("building_id").cast("long"), F.lit("requested").alias("reason")
        )
    metered = (
        filter_not_null(tables.readings, "building_id").select("building_id").distinct()
    )
    reason = F.when(F.isnull("n"), "missing").when(
        F.col("grade") == POOR_GRADE, "inaccurate"
    )
    with_reason = metered.join(grades, "building_id", "left").select(
        "building_id", reason.alias("reason")
    )
    return filter_not_null(with_reason, "reason")
