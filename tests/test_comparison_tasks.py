"""Test that forecast comparisons scale by adding tasks while rows per task stay bounded."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    START_TIME,
    assert_matches_sql,
    make_dataframe,
    readings,
    make_reading_series,
    settings,
    stages_run,
    collect_tuples,
)
from wattledger.forecasting import accuracy
from wattledger.functions import clock
from wattledger.plans.catalog import QUERIES, get_query_sql
from wattledger.scaling import sieve
from wattledger.sources.schemas import FORECASTS


def make_forecasts_and_readings(ids_df):
    """Build one forecast and one reading per ``id``; each block of 100 IDs is one building's hourly series."""
    ts = clock.timestamp_literal(START_TIME) + clock.seconds_interval(
        F.col("id") % 100 * clock.HOUR
    )
    df = ids_df.select(
        F.expr("id div 100"), ts, F.expr("CAST(id % 7 AS decimal(10,3))")
    )
    return df.toDF("building_id", "ds", "yhat"), df.toDF(
        "building_id", "reading_ts", "energy_kwh"
    )


def max_shuffle_rows_per_task(df) -> int:
    """Execute ``df`` and return the maximum number of shuffle records read by any task."""
    with stages_run(df.sparkSession) as stages:
        df.write.format("noop").mode("append").save()
    status_store = df.sparkSession.sparkContext._jsc.sc().statusStore()
    task_lists = [
        status_store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for stage in stages
    ]
    metrics = [
        tasks.apply(i).taskMetrics().get()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return max(
        task_metrics.shuffleReadMetrics().recordsRead() for task_metrics in metrics
    )


@pytest.mark.parametrize(
    "compare", [accuracy.hourly_comparison, accuracy.forecast_accuracy]
)
def test_doubling_forecasts_keeps_task_size_bounded(spark, compare):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline_max_rows, doubled_max_rows = [
            max_shuffle_rows_per_task(
                compare(*make_forecasts_and_readings(spark.range(num_rows)))
            )
            for num_rows in (400_000, 800_000)
        ]
    assert doubled_max_rows < 1.1 * baseline_max_rows


def test_duplicate_readings_are_not_all_shuffled_to_one_task(spark):
    duplicates_df = spark.range(320_000, numPartitions=32).select(
        F.lit(3).cast("long").alias("id")
    )
    comparison_df = accuracy.hourly_comparison(
        *make_forecasts_and_readings(duplicates_df)
    )
    assert max_shuffle_rows_per_task(comparison_df) < 320_000
    assert collect_tuples(comparison_df) == [(0, "2024-01-01 03:00:00", 3, 3)]


@pytest.mark.parametrize(
    "name",
    [
        "actual_vs_forecast",
        "hourly_accuracy",
        "forecast_accuracy",
        "forecast_accuracy_by_position",
    ],
)
def test_forecasts_split_across_tasks_match_reference_sql(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("wattledger.scaling.sums.TASK_KEYS", 20)
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_query_sql(name), odd_dir)


def test_saturated_filter_adds_no_hours_and_null_forecasts_are_retained(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 1)
    forecast_rows = [
        {
            "building_id": building_id,
            "forecast_timestamp": START_TIME,
            "forecast_energy_kwh": kwh,
        }
        for building_id, kwh in [(1, -2), (1, 5), *[(n, None) for n in range(1, 501)]]
    ]
    forecast_df = accuracy.to_forecast_schema(
        make_dataframe(spark, FORECASTS, forecast_rows)
    )
    readings_df = readings(
        spark,
        make_reading_series(1, [1, None, 2, 6, 9]),
        make_reading_series(2, [-4] * 8),
        make_reading_series(501, [7]),
    )
    comparison_df = accuracy.hourly_comparison(forecast_df, readings_df).orderBy(
        "building_id"
    )
    assert collect_tuples(comparison_df, "building_id", "forecasted", "actual") == [
        (1, 1.5, 3),
        (2, None, -4),
        *[(n, None, None) for n in range(3, 501)],
    ]
