"""Test that readings outside the forecast times are filtered before the shuffle, even without broadcast joins."""

import pytest

from tests.helpers import (
    assert_same_rows,
    run_sql,
    make_reading_series,
    count_shuffled_rows,
    stages_run,
    write_tables,
)
from wattledger.plans.catalog import QUERIES, get_query_sql


@pytest.fixture
def long_history(tmp_path):
    forecasts = [
        {
            "building_id": 1,
            "forecast_timestamp": f"2024-0{month}-01 12:00",
            "forecast_energy_kwh": month,
        }
        for month in range(1, 10)
    ]
    return write_tables(
        tmp_path,
        energy_readings=make_reading_series(1, range(20_000)),
        energy_forecasts=forecasts,
    )


def assert_correct_with_bounded_shuffle(spark, query_name, data_dir):
    with stages_run(spark) as stages:
        result = QUERIES[query_name](spark, data_dir).toArrow()
    assert 0 < count_shuffled_rows(stages) < 1_000
    assert_same_rows(result, run_sql(get_query_sql(query_name), data_dir))


@pytest.mark.parametrize("name", ["hourly_accuracy", "forecast_accuracy"])
def test_accuracy_queries_filter_readings_before_shuffle(
    spark, as_if_large, long_history, name
):
    assert_correct_with_bounded_shuffle(spark, name, long_history)


def test_actual_vs_forecast_filters_readings_before_shuffle(
    spark, as_if_large, long_history
):
    assert_correct_with_bounded_shuffle(spark, "actual_vs_forecast", long_history)
