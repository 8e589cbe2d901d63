"""Tests for the load model: synthetic signal recovery, fit optimality, and holdout accuracy."""

from datetime import timedelta

import numpy as np
import pytest

from tests.helpers import (
    START_TIME,
    assert_same_rows,
    make_dataframe,
    readings,
    read_latest_report,
    make_reading_series,
    collect_tuples,
    write_tables,
)
from wattledger.forecasting import accuracy, predict, store, training
from wattledger.forecasting.backtest import backtest
from wattledger.forecasting.fit import fit_models
from wattledger.forecasting.spec import ModelSpec
from wattledger.jobs import forecast_retraining, load_forecast
from wattledger.operators.weather import daily_temperatures, weather_join
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.schemas import FORECASTS, WEATHER
from wattledger.sources.tables import Tables

HOUR = timedelta(hours=1)
LONG, MESSY, ONE_TIME, CONSTANT, TWO_TIMES, NO_WEATHER, DAYTIME, ZEROS = range(1, 9)
TEMPERATURES = np.random.default_rng(0).normal(10, 5, 740).round(2)


def make_true_components(hours: np.ndarray) -> dict[str, np.ndarray]:
    days = hours / 24
    return {
        "trend": 20 + 0.01 * days - 0.02 * np.maximum(days - 400, 0),
        "yearly": 3 * np.sin(2 * np.pi * days / 365.25),
        "weekly": 2 * np.cos(2 * np.pi * days / 7),
        "daily": 4 * np.sin(2 * np.pi * days),
        "temperature_effect": -0.3 * (TEMPERATURES[days.astype(int)] - 10),
    }


def make_weather_rows(building_id, temperatures):
    dates = [
        (START_TIME + timedelta(days=day)).date() for day in range(len(temperatures))
    ]
    return [
        {"building_id": building_id, "weather_date": date, "temperature_avg": value}
        for date, value in zip(dates, temperatures)
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(1)

    def make_noisy_load(hours):
        return sum(make_true_components(np.arange(hours)).values()) + rng.normal(
            0, 0.5, hours
        )

    meters = [
        make_reading_series(LONG, make_noisy_load(730 * 24), step=HOUR),
        make_reading_series(MESSY, make_noisy_load(100 * 24), step=HOUR, source="a"),
        make_reading_series(
            MESSY, [None, *make_noisy_load(90 * 24) / 2], step=HOUR, source="b"
        ),
        make_reading_series(
            MESSY,
            make_noisy_load(30 * 24),
            START_TIME + timedelta(seconds=437),
            step=HOUR,
        ),
        make_reading_series(ONE_TIME, [1, 3], step=timedelta(0)),
        make_reading_series(CONSTANT, [2.5] * 2000),
        make_reading_series(TWO_TIMES, [9, -1]),
        make_reading_series(NO_WEATHER, make_noisy_load(100)),
        [
            row
            for row in make_reading_series(DAYTIME, make_noisy_load(500), step=HOUR)
            if 8 <= row["reading_ts"].hour < 16
        ],
        make_reading_series(ZEROS, [0] * 50),
        make_reading_series(None, make_noisy_load(100)),
    ]
    weather = make_weather_rows(LONG, TEMPERATURES) + make_weather_rows(
        MESSY, [None, *TEMPERATURES[1:20] + 3]
    )
    for building_id in (MESSY, ONE_TIME, CONSTANT, TWO_TIMES, DAYTIME, ZEROS):
        weather += make_weather_rows(building_id, TEMPERATURES[:95])
    data_dir = write_tables(
        tmp_path_factory.mktemp("forecasting"),
        energy_readings=[row for meter in meters for row in meter],
        weather_data=weather,
        energy_forecasts=[
            {"building_id": b, "model_name": "old"} for b in (LONG, ONE_TIME, None)
        ],
    )
    return Tables(spark, data_dir)


@pytest.fixture(scope="module")
def output_dir(spark, tables, tmp_path_factory):
    forecast_dir = str(tmp_path_factory.mktemp("forecasts"))
    load_forecast.run(spark, tables.folder, forecast_dir)
    return forecast_dir


@pytest.fixture(scope="module")
def models(spark, output_dir):
    return load_forecast.read_models(spark, output_dir)


def read_output(output_dir, name, building_id=None):
    report = read_latest_report(f"{output_dir}/{name}")
    return (
        report
        if building_id is None
        else report[report.building_id == building_id].sort_values("ds")
    )


def fit_and_forecast(spark, meters, spec=ModelSpec()):
    """Return the fitted model and the forecast for building 1."""
    readings_df = readings(spark, *meters)
    temperatures = daily_temperatures(
        make_dataframe(spark, WEATHER, make_weather_rows(1, TEMPERATURES))
    )
    training_days = checkpoint(training.training_days(readings_df, temperatures))
    model = checkpoint(fit_models(readings_df, training_days, spec))
    forecast = predict.predict(
        model, training.forecast_hours(readings_df, training_days, temperatures)
    )
    return model.first(), forecast.toPandas().sort_values("ds")


def test_recovers_all_synthetic_components(output_dir, models):
    model = models.where(models.building_id == LONG).first()
    assert model.temperature_coef == pytest.approx(-0.3, abs=0.005)
    assert model.rmse == pytest.approx(0.5, abs=0.02)
    components = read_output(output_dir, "forecast_components", LONG)
    for name, expected in make_true_components(np.arange(48) + 730 * 24).items():
        assert components[name].to_numpy() == pytest.approx(expected, abs=0.2), name


def test_historical_trend_recovers_changepoint(tables, models):
    training_days = training.training_days(
        tables.readings, daily_temperatures(tables.weather)
    )
    components = predict.predict_components(
        models,
        training.expand_training_hours(
            training_days.where(training_days.building_id == LONG)
        ),
    )
    trend = components.toPandas().sort_values("ds").trend.to_numpy()
    assert trend == pytest.approx(
        make_true_components(np.arange(730 * 24))["trend"], abs=0.2
    )


def test_components_sum_to_forecast_and_have_expected_shape(output_dir):
    components = read_output(output_dir, "forecast_components", MESSY)
    assert components[list(predict.COMPONENTS)].sum(axis=1).tolist() == pytest.approx(
        components.yhat_unclipped
    )
    assert components.daily[:24].tolist() == components.daily[24:].tolist()
    assert np.diff(components.trend, 2) == pytest.approx(0, abs=1e-9)
    assert (components.yearly == 0).all()


def test_fit_from_aggregates_is_optimal_on_raw_training_rows(tables, models):
    """Cover duplicate timestamps, duplicate or missing weather rows, and a multi-block history."""
    model_df = models.where(models.building_id == MESSY)
    training_df = (
        weather_join(tables.readings, tables.weather)
        .dropna()
        .join(model_df, "building_id")
    )
    predictions = (
        predict.evaluate(training_df)
        .select("ds", "y", "temperature", "yhat_unclipped")
        .toPandas()
    )
    y = predictions.y.astype(float)
    model = model_df.first()
    residuals = y - predictions.yhat_unclipped
    assert (model.training_rows, model.first_ds, model.last_ds) == (
        len(y),
        predictions.ds.min(),
        predictions.ds.max(),
    )
    assert model.energy_std == pytest.approx(y.std(ddof=0))
    assert model.rmse == pytest.approx(np.sqrt(np.mean(residuals**2)))
    days = (predictions.ds - START_TIME) / timedelta(days=1)
    for feature in (
        days,
        predictions.temperature.astype(float),
        np.sin(2 * np.pi * days),
    ):
        assert np.corrcoef(residuals, feature)[0, 1] == pytest.approx(0, abs=1e-4)


def test_fit_is_independent_of_row_order_and_other_buildings(tables, models):
    readings_df = tables.readings.where(f"building_id = {MESSY}").repartition(5)
    refit = fit_models(
        readings_df,
        training.training_days(readings_df, daily_temperatures(tables.weather)),
    )
    assert refit.collect() == models.where(models.building_id == MESSY).collect()


def test_sharding_preserves_model_and_prediction_interval(spark):
    """Use twelve meters with spikes, each with a different timestamp offset."""
    rng = np.random.default_rng(2)
    energies = sum(make_true_components(np.arange(480)).values()) + rng.normal(
        0, 0.5, (12, 480)
    )
    energies[rng.random(energies.shape) < 0.01] *= 6
    meters = [
        make_reading_series(1, kwh, START_TIME + n * HOUR / 13, HOUR)
        for n, kwh in enumerate(energies)
    ]
    (unsharded, unsharded_forecast), (sharded, sharded_forecast) = (
        fit_and_forecast(spark, meters, ModelSpec(shard_points=points))
        for points in (10**9, 100)
    )
    for name, value in unsharded.asDict().items():
        is_numeric = isinstance(value, float | list)
        assert (
            np.allclose(sharded[name], value, rtol=1e-6, atol=1e-7)
            if is_numeric
            else sharded[name] == value
        )
    for bound in ("yhat_lower", "yhat_upper"):
        assert sharded_forecast[bound].tolist() == pytest.approx(
            unsharded_forecast[bound].tolist()
        )


def test_extrapolates_linear_trend_from_thirteen_days(spark):
    _, forecast = fit_and_forecast(
        spark, [make_reading_series(1, 10 + np.arange(13 * 24) / 24, step=HOUR)]
    )
    assert forecast.yhat.to_numpy() == pytest.approx(23 + np.arange(48) / 24, abs=0.1)


def test_learns_daily_seasonality_from_daytime_readings_only(spark):
    signal = 20 + 8 * np.sin(2 * np.pi * np.arange(60 * 24) / 24)
    daytime_rows = [
        row
        for row in make_reading_series(1, signal, step=HOUR)
        if 8 <= row["reading_ts"].hour <= 18
    ]
    model, forecast = fit_and_forecast(spark, [daytime_rows])
    daytime_forecast = forecast[forecast.ds.dt.hour.between(8, 18)]
    assert model.rmse < 0.02 * model.energy_std
    assert daytime_forecast.yhat.to_numpy() == pytest.approx(
        signal[daytime_forecast.ds.dt.hour], abs=0.2
    )


def test_reports_non_convergence_at_max_iterations(
    spark, tables, models, tmp_path, caplog
):
    assert models.where("NOT converged").isEmpty()
    unconverged = load_forecast.fit(
        spark, tables.folder, str(tmp_path), ModelSpec(max_iterations=2), [LONG]
    )
    assert collect_tuples(unconverged, "building_id", "iterations", "converged") == [
        (LONG, 2, False)
    ]
    assert "1 models had not converged" in caplog.text


def test_sparse_histories_are_skipped_or_produce_finite_forecasts(output_dir, models):
    statuses = dict(collect_tuples(models, "building_id", "status"))
    assert statuses.pop(ONE_TIME) == "too_few_rows" and NO_WEATHER not in statuses
    forecast = read_output(output_dir, "forecast")
    assert forecast.building_id.value_counts().to_dict() == dict.fromkeys(statuses, 48)
    intervals = forecast[["yhat_lower", "yhat", "yhat_upper"]].to_numpy()
    assert (
        np.isfinite(intervals).all()
        and (intervals >= 0).all()
        and (np.diff(intervals) >= 0).all()
    )
    assert read_output(
        output_dir, "forecast", CONSTANT
    ).yhat_upper.to_numpy() == pytest.approx(2.5)
    assert models.where("rmse > 1.01 * energy_std + 0.001").isEmpty()


def test_forecast_is_plausible_for_unobserved_hours(output_dir):
    assert read_output(output_dir, "forecast", DAYTIME).yhat.between(10, 35).all()


def test_job_overwrites_only_forecasted_buildings_and_reports_accuracy(
    spark, tables, output_dir
):
    table = store.get_forecasts_table(spark, output_dir)
    before = table.read().drop("forecast_id", "created_at").toArrow()
    load_forecast.run(spark, tables.folder, output_dir)
    assert_same_rows(table.read().drop("forecast_id", "created_at").toArrow(), before)

    stored = table.read().toPandas()
    assert stored.forecast_id.is_unique
    assert sorted(stored.forecast_id[stored.model_name == "old"]) == [2, 3]
    new_forecasts = stored[stored.building_id == LONG].sort_values("forecast_timestamp")
    yhat = read_output(output_dir, "forecast", LONG).yhat.to_numpy()
    assert new_forecasts.forecast_energy_kwh.astype(float).tolist() == pytest.approx(
        yhat.round(2)
    )
    assert new_forecasts.forecast_demand_kw.astype(float).tolist() == pytest.approx(
        (0.8 * yhat).round(2)
    )
    assert new_forecasts.created_at.notna().all() and set(
        new_forecasts.forecast_horizon
    ) == {"48h"}
    assert read_output(
        output_dir, "forecast_accuracy"
    ).dropna().building_id.tolist() == [MESSY]


def test_reruns_ingest_new_forecasts_and_respect_building_filter(spark, tmp_path):
    def run_and_count_forecasts(
        name, kwh, existing_building_ids, job=load_forecast, **job_kwargs
    ):
        data_dir = write_tables(
            tmp_path / name,
            energy_readings=make_reading_series(1, [kwh] * 9)
            + make_reading_series(2, [kwh] * 9)
            + make_reading_series(3, [1]),
            weather_data=[
                row
                for building_id in (1, 2, 3)
                for row in make_weather_rows(building_id, [5])
            ],
            energy_forecasts=[
                {"building_id": b, "forecast_energy_kwh": 9}
                for b in existing_building_ids
            ],
        )
        job.run(spark, data_dir, str(tmp_path), **job_kwargs)
        stored = store.get_forecasts_table(spark, str(tmp_path)).read().toPandas()
        assert stored.forecast_id.is_unique
        return stored.groupby(["building_id", "forecast_energy_kwh"]).size().to_dict()

    assert run_and_count_forecasts("first", 1, [1, 3], building_ids=[1]) == {
        (1, 1): 48,
        (3, 9): 1,
    }
    assert run_and_count_forecasts("grown", 2, [1, 3, 7]) == {
        (1, 2): 48,
        (2, 2): 48,
        (3, 9): 1,
        (7, 9): 1,
    }
    counts = run_and_count_forecasts(
        "some", 4, [1, 3, 7], forecast_retraining, building_ids=[2, 3]
    )
    assert counts == {(1, 2): 48, (2, 4): 48, (3, 9): 1, (7, 9): 1}
    assert read_output(tmp_path, "not_refitted").to_numpy().tolist() == [
        [3, "requested"]
    ]


def test_overflowing_forecasts_are_capped_and_reported(spark):
    forecast = spark.sql(
        "SELECT 1 AS building_id, NULL AS ds, explode(array(2.5D, 1e12)) AS yhat"
    )
    records = collect_tuples(
        store.forecast_records(forecast), "forecast_energy_kwh", "forecast_demand_kw"
    )
    assert records == [(2.5, 2), (store.MAX_ENERGY, store.MAX_DEMAND)]
    assert collect_tuples(store.find_overflow_rows(forecast), "yhat") == [(1e12,)]


def test_training_statistics_match_hand_computed_values(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [1, None]),
        make_reading_series(1, [4], START_TIME + 24 * HOUR),
    )
    weather_df = make_dataframe(
        spark, WEATHER, make_weather_rows(1, [10, 16]) + make_weather_rows(1, [None])
    )
    assert sorted(
        collect_tuples(training.training_statistics(readings_df, weather_df))
    ) == [
        (1, "temperature", 3, 2, 12, pytest.approx(12**0.5), 10, 10, 10, 13, 16),
        (1, "y", 3, 2, 2, pytest.approx(3**0.5), 1, 1, 1, 2.5, 4),
    ]


def test_backtest_splits_holdout_and_error_is_near_noise_level(tables):
    scores = (
        backtest(tables.readings, tables.weather).toPandas().set_index("building_id")
    )
    assert sorted(scores.index) == [LONG, MESSY, CONSTANT, DAYTIME]
    long_history_scores = scores.loc[LONG]
    assert (long_history_scores.training_rows, long_history_scores.test_rows) == (
        728 * 24,
        48,
    )
    assert long_history_scores.cutoff == START_TIME + (728 * 24 - 1) * HOUR
    assert (
        long_history_scores.rmse < 0.6
        and 0.65 < long_history_scores.band_coverage < 0.95
    )


def test_model_beats_mean_baseline_on_portfolio(spark, medium_dir):
    portfolio = Tables(spark, medium_dir)
    scores = backtest(portfolio.readings, portfolio.weather).toPandas()
    assert (scores.mae <= 0.8 * scores.baseline_mae).mean() > 0.8
    assert 0.7 < scores.band_coverage.mean() < 0.95


def test_fallback_temperature_window_includes_both_endpoints(spark):
    readings_df = readings(spark, make_reading_series(1, [1] * 97))
    temperatures = daily_temperatures(
        make_dataframe(spark, WEATHER, make_weather_rows(1, [10, 20]))
    )
    hours = training.forecast_hours(
        readings_df, training.training_days(readings_df, temperatures), temperatures
    )
    counts = hours.groupBy("from_weather", "temperature").count()
    assert sorted(collect_tuples(counts)) == [
        (False, pytest.approx(980 / 97), 25),
        (True, 20, 23),
    ]


def test_error_metrics_match_hand_computed_values(spark):
    stored = [
        {
            "building_id": 1,
            "forecast_timestamp": START_TIME + i * HOUR,
            "forecast_energy_kwh": kwh,
        }
        for i, kwh in enumerate([1, 6, -1])
    ]
    forecast = accuracy.to_forecast_schema(make_dataframe(spark, FORECASTS, stored))
    actual = readings(spark, make_reading_series(1, [2, 3, 4, 5, 4]))
    assert collect_tuples(
        accuracy.forecast_accuracy(forecast, actual, min_points=2)
    ) == [(1, 2, 1.5, 50, pytest.approx(2.5**0.5), -0.5, "Acceptable")]
    assert collect_tuples(
        accuracy.accuracy_by_position(forecast, actual, points=2), "mae"
    ) == [(2,)]
    hourly = accuracy.hourly_comparison(forecast, actual).orderBy("hour_start")
    assert collect_tuples(hourly, "forecasted", "actual") == [
        (1, 3.5),
        (6, 4),
        (0, None),
    ]
    assert accuracy.buildings_without_actuals(hourly).isEmpty()
    hourly_without_actuals = accuracy.hourly_comparison(forecast, actual.limit(0))
    assert collect_tuples(
        accuracy.buildings_without_actuals(hourly_without_actuals)
    ) == [(1, 3)]
