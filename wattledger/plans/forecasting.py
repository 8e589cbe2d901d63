"""Load forecasting queries: training data, model fitting, prediction and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger import jobs
from wattledger.forecasting import accuracy, predict, store, training
from wattledger.forecasting.backtest import backtest
from wattledger.forecasting.fit import FIT_REPORT, fit_models
from wattledger.operators import weather
from wattledger.plans import sql
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.folders import create_scratch_folder
from wattledger.sources.tables import Tables


def _training_days(tables: Tables) -> DataFrame:
    return training.training_days(
        tables.readings, weather.daily_temperatures(tables.weather)
    )


def _prepare_forecast_inputs(tables: Tables) -> tuple[DataFrame, DataFrame]:
    training_days = checkpoint(_training_days(tables))
    temperatures = weather.daily_temperatures(tables.weather)
    forecast_hours = training.forecast_hours(
        tables.readings, training_days, temperatures
    )
    return fit_models(tables.readings, training_days), forecast_hours


def weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to daily temperatures on building and date, giving a model-agnostic training set."""
    tables = Tables(spark, data_dir)
    return weather.weather_join(tables.readings, tables.weather)


WEATHER_JOIN_SQL = """
SELECT reading_id, weather_id, r.building_id, reading_ts AS ds, energy_kwh AS y,
       temperature_avg AS temperature
FROM energy_readings r JOIN weather_data w
    ON w.building_id = r.building_id AND weather_date = reading_ts::DATE
"""

TRAINING_ROWS = f"""(
    SELECT *, max(ds) OVER (PARTITION BY building_id) AS last_ds
    FROM ({WEATHER_JOIN_SQL}) WHERE y IS NOT NULL AND temperature IS NOT NULL
)"""


def training_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training set size, date range and missing value counts for each building."""
    tables = Tables(spark, data_dir)
    temperatures = weather.daily_temperatures(tables.weather)
    return training.training_overview(
        training.aggregate_daily_readings(tables.readings, temperatures)
    )


TRAINING_OVERVIEW_SQL = f"""
SELECT * REPLACE (coalesce(training_rows, 0) AS training_rows) FROM (
    SELECT r.building_id, count(*) AS readings, count(*) - count(energy_kwh) AS missing_energy,
           count(*) - count(degrees) AS missing_temperature
    FROM energy_readings r LEFT JOIN {sql.LATEST_TEMPERATURES} w
        ON w.building_id = r.building_id AND weather_date = reading_ts::DATE
    WHERE r.building_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT building_id, count(*) AS training_rows, min(ds) AS first_ds, max(ds) AS last_ds
    FROM {TRAINING_ROWS} GROUP BY ALL
) USING (building_id)
"""


def training_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for energy and temperature in each building's training set."""
    tables = Tables(spark, data_dir)
    return training.training_statistics(tables.readings, tables.weather)


TRAINING_STATISTICS_SQL = f"""
SELECT building_id, column_name, count(v) AS value_count, count(*) - count(v) AS missing_count,
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (
    SELECT building_id, unnest(['y', 'temperature']) AS column_name, unnest([y, temperature])::DOUBLE AS v
    FROM ({WEATHER_JOIN_SQL})
)
GROUP BY ALL
"""


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the 48 hourly timestamps that follow each building's training data."""
    training_days = _training_days(Tables(spark, data_dir))
    return training.make_future_dataframe(
        training_days.groupBy("building_id").agg(F.max("last_ds").alias("last_ds"))
    )


FUTURE_FRAME_SQL = f"""
SELECT building_id, last_ds + to_hours(ahead) AS ds
FROM (SELECT DISTINCT building_id, last_ds FROM {TRAINING_ROWS}), range(1, 49) hours(ahead)
"""


def last_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's fallback temperature for forecast days without weather data."""
    tables = Tables(spark, data_dir)
    return training.last_day_temperature(tables.readings, _training_days(tables))


LAST_DAY_TEMPERATURE_SQL = f"""
SELECT building_id, last_ds, avg(temperature) AS last_day_temp
FROM {TRAINING_ROWS} WHERE ds >= last_ds - INTERVAL 24 HOUR GROUP BY ALL
"""


def future_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's 48 forecast hours with the temperature regressor and its source."""
    tables = Tables(spark, data_dir)
    temperatures = weather.daily_temperatures(tables.weather)
    return training.forecast_hours(
        tables.readings, _training_days(tables), temperatures
    )


FUTURE_REGRESSOR_SQL = f"""
SELECT f.building_id, ds, coalesce(degrees, last_day_temp) AS temperature, last_day_temp,
       degrees IS NOT NULL AS from_weather
FROM ({FUTURE_FRAME_SQL}) f JOIN ({LAST_DAY_TEMPERATURE_SQL}) USING (building_id)
LEFT JOIN {sql.LATEST_TEMPERATURES} w ON w.building_id = f.building_id AND weather_date = ds::DATE
"""


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a load model for each building, and return goodness-of-fit metrics."""
    models = jobs.load_forecast.fit(
        spark, data_dir, create_scratch_folder(spark, "forecast-fit")
    )
    return models.select(*FIT_REPORT)


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 48 hours per building with an 80% prediction interval, without updating stored forecasts."""
    return predict.predict(*_prepare_forecast_inputs(Tables(spark, data_dir)))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each forecast into trend, seasonal and temperature components."""
    return predict.predict_components(
        *_prepare_forecast_inputs(Tables(spark, data_dir))
    )


def history_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each building's history to isolate the trend from seasonal and temperature effects."""
    tables = Tables(spark, data_dir)
    training_days = checkpoint(_training_days(tables))
    return predict.predict_components(
        fit_models(tables.readings, training_days),
        training.expand_training_hours(training_days),
    )


def forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows that a forecast run would write."""
    return store.forecast_records(forecast_predict(spark, data_dir))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full forecast pipeline: fit, predict, replace the stored forecasts, and evaluate."""
    return jobs.load_forecast.run(
        spark, data_dir, create_scratch_folder(spark, "load-forecast")
    )


def forecast_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only buildings with missing or inaccurate forecasts, and return the stored forecasts."""
    forecasts = jobs.forecast_retraining.run(
        spark, data_dir, create_scratch_folder(spark, "forecast-retraining")
    )
    old_id = F.when(F.col("reason") == "kept", F.col("forecast_id")).alias(
        "old_forecast_id"
    )
    return forecasts.select(
        old_id,
        "building_id",
        "forecast_timestamp",
        "forecast_energy_kwh",
        "forecast_demand_kw",
        "reason",
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model against a mean baseline, holding out each building's last 48 hours."""
    tables = Tables(spark, data_dir)
    return backtest(tables.readings, tables.weather)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time range and value range of each building's stored forecasts."""
    return accuracy.forecast_summary(
        accuracy.to_forecast_schema(Tables(spark, data_dir).forecasts)
    )


FORECAST_SUMMARY_SQL = f"""
SELECT building_id, count(*) AS forecast_rows, min(forecast_timestamp) AS start_ts,
       max(forecast_timestamp) AS end_ts, min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       avg(kwh) AS avg_kwh
FROM (
    SELECT *, ({sql.at_least_zero("forecast_energy_kwh")})::DECIMAL(12,3) AS kwh FROM energy_forecasts
)
WHERE building_id IS NOT NULL GROUP BY ALL
"""


def forecast_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's first and last stored forecast timestamps, to identify expired forecasts."""
    return accuracy.forecast_period(
        accuracy.to_forecast_schema(Tables(spark, data_dir).forecasts)
    )


FORECAST_PERIOD_SQL = f"""
SELECT building_id, start_ts AS min_date, end_ts AS max_date FROM ({FORECAST_SUMMARY_SQL})
"""


def _forecast_vs_actual_sql(time_template: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT building_id, {time_template.format("forecast_timestamp")} AS time,
                   {sql.at_least_zero(sql.mean("forecast_energy_kwh"))} AS forecasted
            FROM energy_forecasts WHERE building_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
        ) LEFT JOIN (
            SELECT building_id, {time_template.format("reading_ts")} AS time, {sql.mean("energy_kwh")} AS actual
            FROM energy_readings GROUP BY ALL
        ) USING (building_id, time)
    )"""


def _error_metrics_sql(comparison_sql: str) -> str:
    return f"""(
        SELECT building_id, count(*) AS n, avg(abs(e)) AS mae,
               100 * avg(abs(e) / greatest(abs(actual), 2 ** -52)) AS mape,
               sqrt(avg(e * e)) AS rmse, avg(e) AS mbe
        FROM (SELECT *, actual - forecasted AS e FROM {comparison_sql}) WHERE e IS NOT NULL GROUP BY ALL
    )"""


def _accuracy_grade_sql(comparison_sql: str) -> str:
    return f"""
    WITH errors AS {_error_metrics_sql(comparison_sql)}
    SELECT building_id, coalesce(n, 0) AS n, mae, mape, rmse, mbe,
           CASE WHEN mape < 20 THEN 'Excellent' WHEN mape < 40 THEN 'Good'
                WHEN mape < 60 THEN 'Acceptable' WHEN mape >= 60 THEN 'Needs improvement' END AS grade
    FROM (SELECT DISTINCT building_id FROM energy_forecasts WHERE building_id IS NOT NULL)
    LEFT JOIN (SELECT building_id, n FROM errors) USING (building_id)
    LEFT JOIN (SELECT * EXCLUDE (n) FROM errors WHERE n >= 48) USING (building_id)
    """


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and a grade for each building's stored forecasts, joined on exact timestamp."""
    tables = Tables(spark, data_dir)
    return accuracy.forecast_accuracy(
        accuracy.to_forecast_schema(tables.forecasts), tables.readings
    )


FORECAST_ACCURACY_SQL = _accuracy_grade_sql(_forecast_vs_actual_sql("{}"))


def forecast_accuracy_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics and a grade, joining the first 48 forecast timestamps to readings by position."""
    tables = Tables(spark, data_dir)
    return accuracy.accuracy_by_position(
        accuracy.to_forecast_schema(tables.forecasts), tables.readings
    )


FORECAST_ACCURACY_BY_POSITION_SQL = _accuracy_grade_sql(f"""(
    SELECT * FROM (
        SELECT building_id, forecasted,
               row_number() OVER (PARTITION BY building_id ORDER BY time) AS position
        FROM {_forecast_vs_actual_sql("{}")}
    ) JOIN (
        SELECT building_id, energy_kwh::DOUBLE AS actual,
               row_number() OVER (PARTITION BY building_id ORDER BY reading_ts, reading_id) AS position
        FROM energy_readings JOIN ({FORECAST_PERIOD_SQL}) USING (building_id)
        WHERE energy_kwh IS NOT NULL AND reading_ts BETWEEN min_date AND max_date
    ) USING (building_id, position)
    WHERE position <= 48
)""")


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an hourly comparison of stored forecasts and metered energy."""
    return jobs.actual_vs_forecast.run(
        spark, data_dir, create_scratch_folder(spark, "actual-vs-forecast")
    )


ACTUAL_VS_FORECAST_SQL = f"""
SELECT building_id, time AS hour_start, forecasted, actual FROM {_forecast_vs_actual_sql("date_trunc('hour', {})")}
"""


def hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's forecast error on hourly means, so timestamps need not align to the hour."""
    tables = Tables(spark, data_dir)
    forecasts = accuracy.to_forecast_schema(tables.forecasts)
    return accuracy.hourly_accuracy(
        accuracy.hourly_comparison(forecasts, tables.readings)
    )


HOURLY_ACCURACY_SQL = f"SELECT building_id, n, mae, mape FROM {_error_metrics_sql(f'({ACTUAL_VS_FORECAST_SQL})')}"
