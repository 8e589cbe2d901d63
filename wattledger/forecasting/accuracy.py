"""Evaluate forecasts against actual meter readings.

A ``forecast`` is any DataFrame with ``building_id``, ``ds`` and ``yhat``: new predictions, or stored
ones converted by :func:`to_forecast_schema`. Overlapping runs are averaged, then clipped at zero.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, alias_columns, stack
from wattledger.functions import clock, exact, ratings
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.ranking import top_n_per_group
from wattledger.scaling.sieve import bloom_prefilter
from wattledger.scaling.sums import sum_by_key
from wattledger.sources.checkpoints import checkpoint_and_aggregate

# Minimum number of points required to grade a forecast.
MIN_POINTS = 48

POINT_KEY = ("building_id", "time")


def to_forecast_schema(stored_df: DataFrame) -> DataFrame:
    """Map stored forecasts to the model's column names, dropping rows with no building ID."""
    return filter_not_null(stored_df, "building_id").select(
        "building_id",
        F.col("forecast_timestamp").alias("ds"),
        F.col("forecast_energy_kwh").alias("yhat"),
    )


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Summarize each building's forecast: row count, time range, and min, max and mean energy."""
    energy = exact.clip_at_zero("yhat")
    yhat_type = dict(forecast.dtypes)["yhat"]
    return forecast.groupBy("building_id").agg(
        F.count("*").alias("forecast_rows"),
        F.min("ds").alias("start_ts"),
        F.max("ds").alias("end_ts"),
        F.min(energy).cast(yhat_type).alias("min_kwh"),
        F.max(energy).cast(yhat_type).alias("max_kwh"),
        _unrounded_mean(energy).alias("avg_kwh"),
    )


def forecast_period(forecast: DataFrame) -> DataFrame:
    """Return the first and last forecast timestamp for each building."""
    return forecast.groupBy("building_id").agg(
        F.min("ds").alias("min_date"), F.max("ds").alias("max_date")
    )


def _unrounded_mean(value: Column) -> Column:
    """Compute the mean as a double, avoiding the rounding that ``avg`` applies to decimals."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def _forecast_terms(forecast: DataFrame, time_key: Column) -> DataFrame:
    """Return each forecast row's contribution to the sum and count for its building and time."""
    yhat_count = F.isnotnull("yhat").cast("int").alias("yhat_count")
    return filter_not_null(forecast, "ds").select(
        "building_id", time_key.alias("time"), "yhat", yhat_count
    )


def _forecast_from_sums() -> Column:
    """Compute the mean forecast from summed :func:`_forecast_terms`, clipped at zero."""
    mean = F.try_divide(F.col("yhat").cast("double"), "yhat_count")
    return exact.clip_at_zero(mean).alias("forecasted")


def _mean_forecast(forecast: DataFrame, time_key: Column) -> DataFrame:
    terms_df = _forecast_terms(forecast, time_key)
    return sum_by_key(terms_df, POINT_KEY, terms_df.count()).select(
        *POINT_KEY, _forecast_from_sums()
    )


def _align_with_actuals(
    terms_df: DataFrame, readings: DataFrame, time_key: Column
) -> DataFrame:
    """Return the mean forecast and mean actual for each key in ``terms_df`` (from :func:`_forecast_terms`).

    Both sides are unioned and aggregated to avoid the sort that a join would require.
    """
    terms_df, row_count = checkpoint_and_aggregate(terms_df, F.count("*"))
    valid_df = filter_not_null(readings, "building_id", "energy_kwh").withColumn(
        "time", time_key
    )
    # Drop unmatched readings at the scan, even when the forecasts are too large to broadcast.
    actuals_df = bloom_prefilter(valid_df, terms_df, POINT_KEY).select(
        *POINT_KEY,
        exact.to_thousandths("energy_kwh").alias("wh"),
        F.lit(1).alias("wh_count")
    )
    sums_df = sum_by_key(stack([terms_df, actuals_df]), POINT_KEY, row_count)
    actual = F.try_divide("wh", F.col("wh_count") * 1000).alias("actual")
    return filter_not_null(sums_df, "yhat_count").select(
        *POINT_KEY, _forecast_from_sums(), actual
    )


def hourly_comparison(forecast: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the mean forecast and mean actual energy for each building and clock hour with a forecast."""
    terms_df = _forecast_terms(forecast, clock.time_bucket_index("ds", clock.HOUR))
    return _align_with_actuals(
        terms_df, readings, clock.time_bucket_index("reading_ts", clock.HOUR)
    ).select(
        "building_id",
        clock.time_bucket_start("time", clock.HOUR).alias("hour_start"),
        "forecasted",
        "actual",
    )


def hourly_accuracy(comparison: DataFrame) -> DataFrame:
    """Compute per-building MAE and MAPE over the :func:`hourly_comparison` rows that have both values."""
    metrics = ratings.forecast_errors(F.col("actual"), F.col("forecasted"))
    return (
        filter_not_null(comparison, "actual", "forecasted")
        .groupBy("building_id")
        .agg(
            F.count("*").alias("n"),
            metrics["mae"].alias("mae"),
            metrics["mape"].alias("mape"),
        )
    )


def buildings_without_actuals(comparison: DataFrame) -> DataFrame:
    """Return the buildings in an :func:`hourly_comparison` that have no actuals yet."""
    return (
        comparison.groupBy("building_id")
        .agg(F.count("*").alias("forecast_hours"), F.count("actual").alias("checked"))
        .filter("checked = 0")
        .drop("checked")
    )


def _grade_buildings(
    pairs_df: DataFrame, forecast: DataFrame, min_points: int
) -> DataFrame:
    """Compute error metrics and a grade for every building in ``forecast``, even those with no actuals."""
    n = F.count(F.col("actual") - F.col("forecasted"))
    metrics = ratings.forecast_errors(F.col("actual"), F.col("forecasted"))
    reported_metrics = {
        name: F.when(n >= min_points, metric) for name, metric in metrics.items()
    }
    return (
        pairs_df.unionByName(forecast.select("building_id"), allowMissingColumns=True)
        .groupBy("building_id")
        .agg(n.alias("n"), *alias_columns(reported_metrics))
        .withColumn("grade", ratings.forecast_grade(F.col("mape")))
    )


def forecast_accuracy(
    forecast: DataFrame, readings: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Compute each building's error metrics and grade, matching readings on the exact forecast timestamp."""
    pairs_df = _align_with_actuals(
        _forecast_terms(forecast, F.col("ds")), readings, F.col("reading_ts")
    )
    return _grade_buildings(pairs_df, forecast, min_points)


def accuracy_by_position(
    forecast: DataFrame, readings: DataFrame, points: int = MIN_POINTS
) -> DataFrame:
    """Compute error metrics and a grade from the first ``points`` forecasts and readings in the period.

    Rows are joined on row number, regardless of timestamp. This suits meters that report hourly on
    their own schedule; otherwise, use :func:`forecast_accuracy`.
    """

    def rank_first_rows(df: DataFrame, order_by: list[str]) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy("building_id").orderBy(*order_by)
        )
        return top_n_per_group(df, ["building_id"], order_by, points).withColumn(
            "position", position
        )

    actuals_df = filter_not_null(readings, "energy_kwh").withColumn(
        "actual", F.col("energy_kwh").cast("double")
    )
    in_period_df = join_lookup(
        actuals_df, forecast_period(forecast), ["building_id"], spread_by="reading_id"
    ).filter("reading_ts BETWEEN min_date AND max_date")
    pairs_df = rank_first_rows(_mean_forecast(forecast, F.col("ds")), ["time"]).join(
        rank_first_rows(in_period_df, ["reading_ts", "reading_id"]),
        ["building_id", "position"],
    )
    return _grade_buildings(
        pairs_df.select("building_id", "forecasted", "actual"), forecast, points
    )
