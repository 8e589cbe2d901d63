"""Check that the model queries meet their quality thresholds on the sample tables.

Run with ``-s`` to print each rate and its allowed range. MODEL_CHECK_DATA lists the data directories.
"""

import os

import numpy as np
import pandas as pd
import pytest

from tests.helpers import run_sql
from wattledger.plans.catalog import QUERIES, get_query_sql
from wattledger.sources.schemas import MEASURES


@pytest.fixture(
    scope="module", params=os.environ.get("MODEL_CHECK_DATA", "sf0.01").split()
)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def run(spark, folder):
    return lambda name: QUERIES[name](spark, folder).toArrow().to_pandas()


@pytest.fixture(scope="module")
def readings(folder):
    df = pd.read_parquet(f"{folder}/energy_readings.parquet").dropna(
        subset="building_id"
    )
    return df.astype(dict.fromkeys(MEASURES, float)).set_index("reading_id")


@pytest.fixture(scope="module")
def training(folder):
    joined = run_sql(get_query_sql("weather_join"), folder).to_pandas()
    return joined.dropna().astype({"y": float})


def buildings_with_two_weeks(training: pd.DataFrame) -> pd.Index:
    day_counts = training.ds.dt.normalize().groupby(training.building_id).nunique()
    return day_counts.index[day_counts >= 14]


def assert_rate_between(label: str, flags, low: float, high: float = 1.0) -> None:
    if len(flags):
        print(
            f"\n{label}: {np.mean(flags):.3f} of {len(flags)}, allowed {low:.3f} to {high:.3f}"
        )
        assert low <= np.mean(flags) <= high


def flag_spikes(df: pd.DataFrame, history: pd.DataFrame) -> pd.Series:
    energy = history.groupby("building_id").energy_kwh
    return df.energy_kwh > df.building_id.map(energy.mean() + 4 * energy.std(ddof=0))


def test_anomaly_detection(run, readings):
    labels = run("anomaly_detection").set_index("reading_id", verify_integrity=True)
    complete = readings.dropna(subset=list(MEASURES))
    assert set(labels.index) == set(readings.index)
    assert set(labels.dropna(subset="anomaly").index) == set(complete.index)
    threshold = labels.groupby("building_id").score.transform("quantile", 0.99)
    assert ((labels.score > threshold) == (labels.anomaly == -1)).all()
    assert_rate_between(
        "spikes flagged",
        labels.anomaly[complete.index[flag_spikes(complete, complete)]] == -1,
        0.2,
    )


def test_detector_vs_findings(run):
    counts = run("detector_vs_findings")
    assert (counts.flagged <= np.ceil((counts.scored - 1) / 100)).all()
    assert_rate_between("flagged", [counts.flagged.sum() / counts.scored.sum()], 0.008)
    assert_rate_between(
        "logged and flagged", [counts.agreed.sum() / counts.logged.sum()], 0.1
    )


def test_stream_anomaly_scores(run, readings):
    labels = run("stream_anomaly_scores").set_index("reading_id", verify_integrity=True)
    assert set(labels.index) == set(readings.query("reading_ts >= '2025-01-10'").index)
    complete = readings.dropna(subset=list(MEASURES))
    history, streamed = (
        complete.query(f"reading_ts {op} '2025-01-10'") for op in ("<", ">=")
    )
    streamed = streamed[
        streamed.building_id.map(history.building_id.value_counts()) >= 256
    ]
    assert set(labels.index[labels.is_scored]) == set(streamed.index)
    assert_rate_between(
        "streamed and flagged", labels.anomaly[streamed.index] == -1, 0, 1 / 3
    )
    assert_rate_between(
        "streamed spikes flagged",
        labels.anomaly[streamed.index[flag_spikes(streamed, history)]] == -1,
        1 / 3,
    )


def test_forecast_fit(run, training):
    models = run("forecast_fit").set_index("building_id").sort_index()
    by_building = training.groupby("building_id")
    assert models.training_rows.to_dict() == by_building.size().to_dict()
    assert models.energy_std.to_numpy() == pytest.approx(
        by_building.y.std(ddof=0).to_numpy()
    )
    assert ((models.status == "fitted") == (by_building.ds.nunique() > 1)).all()
    fitted = models[models.status == "fitted"]
    assert (fitted.rmse <= 1.01 * fitted.energy_std + 0.001).all()
    assert (
        np.isfinite(fitted.temperature_coef).all()
        and fitted.iterations.between(1, 499).all()
    )
    non_constant = fitted.loc[buildings_with_two_weeks(training)].query(
        "energy_std > 0"
    )
    assert_rate_between(
        "rmse under 0.75 deviations",
        non_constant.rmse < 0.75 * non_constant.energy_std,
        0.51,
    )


def test_load_forecast(run, folder, training, readings):
    forecast = run("load_forecast")
    expected = run_sql(get_query_sql("future_regressor"), folder).to_pandas()
    merged = forecast.merge(expected, on=["building_id", "ds"], validate="1:1")
    assert (
        len(merged)
        == len(forecast)
        == 48 * (training.groupby("building_id").ds.nunique() > 1).sum()
    )
    assert merged.temperature_x.to_numpy() == pytest.approx(
        merged.temperature_y.to_numpy()
    )
    actual = readings.groupby(["building_id", "reading_ts"]).energy_kwh.mean()
    eval_df = forecast.join(actual, on=["building_id", "ds"], how="inner")
    eval_df = eval_df[eval_df.building_id.isin(buildings_with_two_weeks(training))]
    baseline = eval_df.building_id.map(training.groupby("building_id").y.mean())
    error_reduction = (
        (eval_df.energy_kwh - baseline).abs()
        - (eval_df.energy_kwh - eval_df.yhat).abs()
    ).groupby(eval_df.building_id)
    assert_rate_between(
        "better than the mean",
        error_reduction.mean()[error_reduction.size() >= 24] > 0,
        0.51,
    )


def test_forecast_components(run, training):
    components = run("forecast_components")
    daily = components.groupby(["building_id", components.ds.dt.hour]).daily.mean()
    actual_profile = training.groupby(["building_id", training.ds.dt.hour]).y.mean()
    non_constant_ids = [
        building
        for building in buildings_with_two_weeks(training)
        if actual_profile[building].std() > 0
    ]
    assert_rate_between(
        "daily wave follows the hours",
        [daily[b].corr(actual_profile[b]) > 0 for b in non_constant_ids],
        0.51,
    )


def test_forecast_backtest(run, training):
    scores = run("forecast_backtest").set_index("building_id").sort_index()
    cutoff = training.groupby("building_id").ds.transform("max") - pd.Timedelta(
        hours=48
    )
    train_df = training[training.ds <= cutoff]
    test_df = training[training.ds > cutoff]
    by_building = train_df.groupby("building_id")
    assert (
        scores.training_rows.to_dict()
        == by_building.size()[by_building.ds.nunique() > 1].to_dict()
    )
    baseline_errors = (
        (test_df.y - test_df.building_id.map(by_building.y.mean()))
        .abs()
        .groupby(test_df.building_id)
    )
    assert scores.test_rows.to_dict() == baseline_errors.size()[scores.index].to_dict()
    assert scores.baseline_mae.to_numpy() == pytest.approx(
        baseline_errors.mean()[scores.index].to_numpy()
    )
    long_history_scores = scores.loc[buildings_with_two_weeks(train_df)]
    assert_rate_between(
        "backtest beats the baseline",
        long_history_scores.mae <= 0.8 * long_history_scores.baseline_mae,
        0.51,
    )
    assert_rate_between("band coverage", long_history_scores.band_coverage, 0.6, 0.97)


def test_forecast_retraining(run, folder, training):
    stored = run("forecast_retraining")
    old_forecasts = pd.read_parquet(f"{folder}/energy_forecasts.parquet")
    grades = (
        run_sql(get_query_sql("forecast_accuracy"), folder)
        .to_pandas()
        .set_index("building_id")
        .grade
    )
    timestamp_counts = training.groupby("building_id").ds.nunique()
    retrain_reasons = {
        b: "missing"
        for b in timestamp_counts.index[timestamp_counts > 1]
        if b not in grades
    }
    retrain_reasons |= {
        b: "inaccurate"
        for b in timestamp_counts.index[timestamp_counts > 1]
        if grades.get(b) == "Needs improvement"
    }
    new_forecasts = stored[stored.old_forecast_id.isna()]
    assert new_forecasts.groupby(
        ["building_id", "reason"]
    ).size().to_dict() == dict.fromkeys(retrain_reasons.items(), 48)
    assert sorted(stored.old_forecast_id.dropna()) == sorted(
        old_forecasts.forecast_id[~old_forecasts.building_id.isin(retrain_reasons)]
    )
    energy = new_forecasts.forecast_energy_kwh.astype(float)
    forecast_profile = energy.groupby(
        [new_forecasts.building_id, new_forecasts.forecast_timestamp.dt.hour]
    ).mean()
    actual_profile = training.groupby(["building_id", training.ds.dt.hour]).y.mean()
    non_constant_ids = [
        b
        for b in buildings_with_two_weeks(training)
        if b in retrain_reasons and actual_profile[b].std() > 0
    ]
    assert (energy >= 0).all()
    assert_rate_between(
        "new forecasts follow the hours",
        [forecast_profile[b].corr(actual_profile[b]) > 0 for b in non_constant_ids],
        0.5,
    )
