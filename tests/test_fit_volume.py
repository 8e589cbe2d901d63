"""Test that model fitting scales by adding tasks while readings per task stay bounded."""

from datetime import date, timedelta

import pytest

from tests.helpers import make_reading_series, stages_run, write_tables
from wattledger.forecasting import fit
from wattledger.jobs import load_forecast


def test_readings_are_shuffled_once_into_tasks_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    weather_rows = [
        {
            "building_id": 1,
            "weather_date": date(2024, 1, 1) + timedelta(n),
            "temperature_avg": n % 5,
        }
        for n in range(21)
    ]
    reading_rows = 5 * make_reading_series(1, [n % 96 + n % 7 for n in range(2_000)])
    data_dir = write_tables(
        tmp_path / "input", energy_readings=reading_rows, weather_data=weather_rows
    )
    baseline_model = load_forecast.fit(spark, data_dir, str(tmp_path)).first()

    monkeypatch.setattr(fit, "TASK_READINGS", 1_000)
    monkeypatch.setattr(fit, "SHARD_READINGS", 1_000)
    with stages_run(spark) as stages:
        sharded_model = load_forecast.fit(spark, data_dir, str(tmp_path)).first()
    assert [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= 2_000
    ] == [10]
    assert sharded_model.training_rows == baseline_model.training_rows == 10_000
    assert (sharded_model.level, sharded_model.rmse) == pytest.approx(
        (baseline_model.level, baseline_model.rmse)
    )
