"""Aggregate daily weather and join weather data to the readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock
from wattledger.scaling.lookup import join_lookup


def daily_temperatures(weather: DataFrame) -> DataFrame:
    """Aggregate non-null temperatures to one row per building and ``day``.

    ``temperature`` comes from the latest record. The count and sums cover all of the day's records.
    """
    temperature = F.col("temperature_avg")
    return (
        filter_not_null(weather, "building_id", "weather_date", "temperature_avg")
        .groupBy("building_id", F.col("weather_date").alias("day"))
        .agg(
            F.max_by(temperature, "weather_id").cast("double").alias("temperature"),
            F.count("*").alias("weather_rows"),
            F.sum(temperature).alias("temperature_sum"),
            F.sum(temperature * temperature).alias("temperature_squares"),
        )
    )


def weather_join(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each reading to all weather rows for its building and date, returning a ``ds``/``y`` series.

    Using the reading's date as a join key allows an equi-join. A range join would evaluate every
    combination of a building's readings and weather rows.
    """
    valid_weather = filter_not_null(weather, "building_id", "weather_date").select(
        "weather_id", "building_id", "weather_date", "temperature_avg"
    )
    dated_readings = readings.withColumn(
        "weather_date", clock.calendar_date("reading_ts")
    )
    return join_lookup(
        dated_readings,
        valid_weather,
        ["building_id", "weather_date"],
        spread_by="reading_id",
    ).select(
        "reading_id",
        "weather_id",
        "building_id",
        F.col("reading_ts").alias("ds"),
        F.col("energy_kwh").alias("y"),
        F.col("temperature_avg").alias("temperature"),
    )
