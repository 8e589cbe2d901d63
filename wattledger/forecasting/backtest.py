"""Backtest the load model on a holdout period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.forecasting import predict, training
from wattledger.forecasting.fit import fit_models
from wattledger.forecasting.spec import DEFAULT_SPEC, HORIZON_HOURS, ModelSpec
from wattledger.frames import filter_not_null
from wattledger.functions import clock
from wattledger.operators.weather import daily_temperatures
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.schemas import READING_CORE_COLUMNS


def backtest(
    readings: DataFrame,
    weather: DataFrame,
    hours: int = HORIZON_HOURS,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Hold out each building's last ``hours`` of training rows, fit on the rest, and evaluate.

    ``baseline_mae`` is the error of always predicting the training mean, and ``band_coverage`` is
    the fraction of held-out rows inside the 80% prediction interval.
    """
    temperatures_df = daily_temperatures(weather)
    cutoffs_df = checkpoint(
        training.training_days(readings, temperatures_df)
        .groupBy("building_id")
        .agg(
            (F.max("last_ds") - clock.seconds_interval(hours * clock.HOUR)).alias(
                "cutoff"
            )
        )
    )
    valid_df = filter_not_null(readings, "energy_kwh").select(*READING_CORE_COLUMNS)
    with_cutoff_df = join_lookup(
        valid_df, cutoffs_df, ["building_id"], spread_by="reading_id"
    )
    train_df = with_cutoff_df.filter("reading_ts <= cutoff")
    holdout_df = with_cutoff_df.filter("reading_ts > cutoff")
    models_df = fit_models(
        train_df, checkpoint(training.training_days(train_df, temperatures_df)), spec
    )

    # Deduplicate each day's temperatures so that each is predicted once, then weight by the entry count.
    test_days_df = (
        filter_not_null(weather, "temperature_avg")
        .withColumnsRenamed({"weather_date": "day", "temperature_avg": "temperature"})
        .groupBy(*training.DAY_KEY, "temperature")
        .agg(F.count("*").alias("entries"))
        .join(
            predict.filter_fitted_models(models_df).join(cutoffs_df, "building_id"),
            "building_id",
        )
        .filter(F.col("day") >= clock.calendar_date("cutoff"))
    )
    test_df = holdout_df.drop("cutoff").withColumns(
        {"ds": F.col("reading_ts"), "day": clock.calendar_date("reading_ts")}
    )
    with_model_df = join_lookup(
        test_df, test_days_df, training.DAY_KEY, spread_by="reading_id"
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("entries")) / F.sum("entries")

    actual = F.col("energy_kwh").cast("double")
    error = actual - F.col("yhat")
    in_interval = actual.between(F.col("yhat_lower"), F.col("yhat_upper"))
    return (
        predict.evaluate(with_model_df)
        .groupBy("building_id", "cutoff", "training_rows")
        .agg(
            F.sum("entries").alias("test_rows"),
            weighted_mean(F.abs(actual - F.col("energy_mean"))).alias("baseline_mae"),
            weighted_mean(F.abs(error)).alias("mae"),
            F.sqrt(weighted_mean(error * error)).alias("rmse"),
            weighted_mean(error).alias("mbe"),
            weighted_mean(in_interval.cast("int")).alias("band_coverage"),
        )
    )
