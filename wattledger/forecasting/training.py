"""Prepare training data and prediction inputs for each building's model.

A training row is a reading with non-null energy, joined on building and date to a weather row with
a non-null temperature. That join is never materialized: daily aggregates of both sides suffice.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.forecasting.spec import HORIZON_HOURS
from wattledger.frames import filter_not_null, stack
from wattledger.functions import clock, exact
from wattledger.operators.distributions import describe_groups
from wattledger.scaling.lookup import join_lookup
from wattledger.session import shuffle_partitions
from wattledger.sources.checkpoints import checkpoint

DAY_KEY = ["building_id", "day"]


def aggregate_daily_readings(readings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Aggregate energy per building and ``day``, and left-join the daily temperature aggregates.

    ``temperatures`` is the result of :func:`wattledger.operators.weather.daily_temperatures`.
    The ``readings`` column counts non-null energy values, and ``most_times`` is an upper bound on
    their distinct seconds. Meters on the same schedule share minute and second values, so the bound
    stays small regardless of the number of meters.
    """
    energy = F.col("energy_kwh")
    measured_at = F.when(energy.isNotNull(), F.col("reading_ts"))

    def count_distinct_time_part(unit_seconds: int) -> Column:
        bit_position = (clock.time_bucket_index("reading_ts", unit_seconds) % 60).cast(
            "int"
        )
        return F.bit_count(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_position))
        )

    return (
        filter_not_null(readings, "building_id")
        .groupBy("building_id", clock.calendar_date("reading_ts").alias("day"))
        .agg(
            F.count("*").alias("all_readings"),
            F.count(energy).alias("readings"),
            F.min(measured_at).alias("first_ds"),
            F.max(measured_at).alias("last_ds"),
            exact.total(energy).alias("energy_sum"),
            F.sum(energy * energy).alias("energy_squares"),
            F.greatest(F.max(energy), -F.min(energy)).alias("energy_scale"),
            F.least(
                F.count(energy),
                24 * count_distinct_time_part(60) * count_distinct_time_part(1),
            ).alias("most_times"),
        )
        .join(temperatures, DAY_KEY, "left")
    )


def filter_usable_days(days: DataFrame) -> DataFrame:
    """Keep the days from :func:`aggregate_daily_readings` that have both energy and a temperature."""
    return filter_not_null(days, "weather_rows").filter("readings > 0")


def training_days(readings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Aggregate ``readings`` per building and day, then apply :func:`filter_usable_days`."""
    return filter_usable_days(
        aggregate_daily_readings(filter_not_null(readings, "energy_kwh"), temperatures)
    )


def training_summary(days: DataFrame) -> DataFrame:
    """Return the counts, time range, means and standard deviations of each building's training rows."""
    daily_row_count = F.col("readings") * F.col("weather_rows")
    row_count = F.sum(daily_row_count)

    def compute_moments(measure: str, weight_column: str) -> list[Column]:
        value_sum = F.sum(F.col(f"{measure}_sum") * F.col(weight_column))
        square_sum = F.sum(F.col(f"{measure}_squares") * F.col(weight_column))
        return [
            (value_sum.cast("double") / row_count).alias(f"{measure}_mean"),
            F.sqrt(
                exact.sum_squared_deviations(row_count, value_sum, square_sum)
                / row_count
            ).alias(f"{measure}_std"),
        ]

    return days.groupBy("building_id").agg(
        row_count.alias("training_rows"),
        F.count("*").alias("training_dates"),
        F.sum("readings").alias("reading_count"),
        F.max("readings").alias("most_readings"),
        F.max("most_times").alias("most_times"),
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
        *compute_moments("energy", "weather_rows"),
        F.max("energy_scale").cast("double").alias("energy_scale"),
        *compute_moments("temperature", "readings"),
    )


def training_overview(days: DataFrame) -> DataFrame:
    """Summarize each building's usable and missing data from :func:`aggregate_daily_readings`."""
    has_weather = F.isnotnull("weather_rows")
    return days.groupBy("building_id").agg(
        F.sum("all_readings").alias("readings"),
        (F.sum("all_readings") - F.sum("readings")).alias("missing_energy"),
        F.sum(F.when(has_weather, 0).otherwise(F.col("all_readings"))).alias(
            "missing_temperature"
        ),
        F.zeroifnull(F.sum(F.col("readings") * F.col("weather_rows"))).alias(
            "training_rows"
        ),
        F.min(F.when(has_weather, F.col("first_ds"))).alias("first_ds"),
        F.max(F.when(has_weather, F.col("last_ds"))).alias("last_ds"),
    )


def training_statistics(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute exact per-building statistics of energy ``y`` and ``temperature`` before dropping nulls.

    The statistics cover the join of readings and weather on building and date. Each side's values
    are weighted by the other side's row count for that day.
    """
    dated_weather = filter_not_null(
        weather, "building_id", "weather_date"
    ).withColumnRenamed("weather_date", "day")
    dated_readings = filter_not_null(readings, "building_id").withColumn(
        "day", clock.calendar_date("reading_ts")
    )
    weighted_dfs = {
        "y": join_lookup(
            dated_readings,
            dated_weather.groupBy(*DAY_KEY).count(),
            DAY_KEY,
            spread_by="reading_id",
        ),
        "temperature": dated_weather.join(
            dated_readings.groupBy(*DAY_KEY).count(), DAY_KEY
        ),
    }
    values = stack(
        df.select(
            "building_id",
            F.lit(name).alias("column_name"),
            F.col(measure).alias("value"),
            "count",
        )
        for (name, df), measure in zip(
            weighted_dfs.items(), ("energy_kwh", "temperature_avg")
        )
    )
    keys = ["building_id", "column_name"]
    return describe_groups(
        checkpoint(
            values.groupBy(*keys, "value").agg(F.sum("count").alias("frequency"))
        ),
        keys,
    )


def last_day_temperature(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Return each building's last training timestamp and the mean temperature of the 24 hours up to it."""
    last_ds = F.max("last_ds").over(Window.partitionBy("building_id")).alias("last_ds")
    latest_days = days.select(
        *DAY_KEY, last_ds, "weather_rows", "temperature_sum"
    ).filter(F.col("day") >= F.date_sub("last_ds", 1))
    dated_readings = filter_not_null(readings, "energy_kwh").withColumn(
        "day", clock.calendar_date("reading_ts")
    )
    mean_temperature = F.sum("temperature_sum").cast("double") / F.sum("weather_rows")
    return (
        join_lookup(dated_readings, latest_days, DAY_KEY, spread_by="reading_id")
        .filter(
            F.col("reading_ts") >= F.col("last_ds") - clock.seconds_interval(clock.DAY)
        )
        .groupBy("building_id", "last_ds")
        .agg(mean_temperature.alias("last_day_temp"))
    )


def make_future_dataframe(
    cutoffs: DataFrame, horizon_hours: int = HORIZON_HOURS
) -> DataFrame:
    """Explode each row's ``last_ds`` into the next ``horizon_hours`` hourly timestamps, as ``ds``."""
    exploded = cutoffs.withColumn(
        "_hour", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours)))
    )
    ds = F.col("last_ds") + clock.seconds_interval(F.col("_hour") * clock.HOUR)
    return exploded.withColumn("ds", ds).drop("last_ds", "_hour")


def future_regressor(future: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Join each future hour to its date's latest temperature, falling back to ``last_day_temp``."""
    return (
        future.withColumn("day", clock.calendar_date("ds"))
        .join(temperatures, DAY_KEY, "left")
        .select(
            "building_id",
            "ds",
            F.coalesce("temperature", "last_day_temp").alias("temperature"),
            "last_day_temp",
            F.col("temperature").isNotNull().alias("from_weather"),
        )
    )


def expand_training_hours(days: DataFrame) -> DataFrame:
    """Explode each training day into hourly rows with that day's temperature."""
    # The input is small but compute-heavy, so use all shuffle partitions instead of letting Spark choose.
    repartitioned = days.repartition(shuffle_partitions(days.sparkSession), *DAY_KEY)
    hours = repartitioned.withColumn(
        "_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    ds = F.col("day").cast("timestamp_ntz") + clock.seconds_interval(
        F.col("_hour") * clock.HOUR
    )
    return hours.select("building_id", ds.alias("ds"), "temperature")


def forecast_hours(
    readings: DataFrame,
    days: DataFrame,
    temperatures: DataFrame,
    horizon_hours: int = HORIZON_HOURS,
) -> DataFrame:
    """Return hourly timestamps and temperatures for the horizon after each building's training data."""
    return future_regressor(
        make_future_dataframe(last_day_temperature(readings, days), horizon_hours),
        temperatures,
    )
