"""Tests for sketches, sampling, baselines and clustering against brute-force results."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    assert_same_rows,
    readings,
    make_reading_series,
    collect_tuples,
)
from wattledger.operators import baseline, extracts, load_shapes
from wattledger.plans.catalog import QUERIES
from wattledger.sources.tables import Tables


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def tables(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def collect_query_rows(query_name: str, tables: Tables) -> list:
    return QUERIES[query_name](tables.spark, tables.folder).collect()


def is_within_rank_error(
    values: pd.Series, estimate: float, quantile: float, error: float
) -> bool:
    min_rank = (values < estimate).sum()
    max_rank = (values <= estimate).sum()
    return (
        min_rank <= (quantile + error) * len(values) + 1
        and max_rank >= (quantile - error) * len(values) - 1
    )


def test_approx_quantiles_are_within_rank_error(tables):
    readings_pdf = tables.readings.toPandas()
    actual = collect_query_rows("approx_reading_quantiles", tables)
    assert len(actual) == 20
    for column, percentile, count, estimate in actual:
        values = readings_pdf[column].dropna().astype(float)
        assert count == len(values)
        assert (
            is_within_rank_error(values, estimate, percentile / 100, 0.001)
            if count
            else estimate is None
        )


def test_outlier_counts_are_exact_for_approx_iqr_bounds(tables):
    readings_pdf = tables.readings.toPandas().dropna(
        subset=["building_id", "energy_kwh"]
    )
    actual = collect_query_rows("approx_building_outliers", tables)
    assert sorted(row.building_id for row in actual) == sorted(
        set(readings_pdf.building_id)
    )
    for row in actual:
        values = readings_pdf.energy_kwh[
            readings_pdf.building_id == row.building_id
        ].astype(float)
        assert row.value_count == len(values)
        assert is_within_rank_error(
            values, row.q1, 0.25, 0.005
        ) and is_within_rank_error(values, row.q3, 0.75, 0.005)
        assert row.upper_bound == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        assert (
            row.outlier_count
            == (~values.between(row.lower_bound, row.upper_bound)).sum()
        )


def test_approx_coverage_is_close_to_exact_distinct_counts(tables):
    readings_pdf = tables.readings.toPandas().dropna(subset="building_id")
    keys = ["building_id", "source", "reading_ts"]
    expected = {
        period: [
            len(group),
            *[len(group.drop_duplicates(keys[:num_keys])) for num_keys in (1, 2, 3)],
        ]
        for period_format in ("%Y-%m-%d", "%Y-%m", "all")
        for period, group in readings_pdf.groupby(
            pd.to_datetime(readings_pdf.reading_ts).dt.strftime(period_format)
        )
    }
    actual = collect_query_rows("approx_reading_coverage", tables)
    assert sorted(row.period_label for row in actual) == sorted(expected)
    for period, count, *distinct_counts in actual:
        assert count == expected[period][0]
        assert distinct_counts == pytest.approx(expected[period][1:], rel=0.05, abs=2)


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [1] * 5000),
        make_reading_series(2, [None] * 30),
        make_reading_series(None, [1]),
    )
    sample_df = extracts.stratified_sample(readings_df)
    counts_df = sample_df.groupBy("building_id", "weight").count()
    assert sorted(collect_tuples(counts_df)) == [(1, 2.5, 2000), (2, 1, 30)]
    assert sample_df.where("reading_id <= 2500").count() == pytest.approx(1000, abs=70)
    building_sample_df = extracts.stratified_sample(
        readings_df.where("building_id = 1").repartition(7)
    )
    assert_same_rows(
        building_sample_df.toArrow(), sample_df.where("building_id = 1").toArrow()
    )


def test_trimming_stops_at_convergence_or_max_passes(spark):
    readings_df = readings(
        spark, make_reading_series(1, [1, 2, 3, 4, 8, 1000], step=timedelta(days=1))
    )
    assert collect_tuples(baseline.robust_hourly_baseline(readings_df)) == [
        (1, 0, 2, 4, 2, 2.5)
    ]
    assert collect_tuples(
        baseline.robust_hourly_baseline(readings_df, max_passes=1)
    ) == [(1, 0, 1, 5, 1, 3.6)]


def test_baseline_is_unchanged_when_groups_exceed_task_limit(spark, odd_dir):
    readings_df = Tables(spark, odd_dir).readings
    distributed_df = baseline.robust_hourly_baseline(readings_df, values_per_task=12)
    assert_same_rows(
        distributed_df.toArrow(), baseline.robust_hourly_baseline(readings_df).toArrow()
    )


def make_daily_load_readings(spark, loads):
    hourly_series = [
        make_reading_series(i, load, step=timedelta(hours=1))
        for i, load in enumerate(loads, start=1)
    ]
    return readings(spark, *hourly_series)


def test_clustering_converges_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    peak_hours = rng.integers(0, 24, (120, 1))
    loads = (
        1
        + 5 * np.exp(-((np.arange(24) - peak_hours) ** 2) / 20)
        + rng.random((120, 24))
    ).round(3)
    readings_df = make_daily_load_readings(spark, loads)
    clustered_df = load_shapes.cluster_shapes(
        load_shapes.compute_load_shapes(readings_df)
    )
    clustered_pdf = clustered_df.toPandas().sort_values("building_id")

    shapes = loads / loads.mean(axis=1, keepdims=True)
    assignments = clustered_pdf.cluster_id.to_numpy() - 1
    centroids = np.array(
        [shapes[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert clustered_pdf.cluster_id.unique().tolist() == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) == assignments).all()
    assert clustered_pdf.distance.tolist() == pytest.approx(distances.min(axis=1))
    assert (clustered_pdf.peak_hour == loads.argmax(axis=1)).all()
    rerun_df = load_shapes.cluster_shapes(
        load_shapes.compute_load_shapes(readings_df.repartition(5)).repartition(3)
    )
    assert_same_rows(rerun_df.toArrow(), clustered_df.toArrow())


def test_proportional_loads_share_a_shape_and_invalid_loads_are_excluded(spark):
    ramp = [hour / 10 for hour in range(1, 25)]
    valid_loads = [ramp, [0.7] * 24, [3 * kwh for kwh in ramp], [0.1] * 24]
    invalid_loads = [[0] * 24, [0.1, 0.2, -0.3] * 8, [1] * 23 + [None]]
    clustered_df = load_shapes.cluster_shapes(
        load_shapes.compute_load_shapes(
            make_daily_load_readings(spark, valid_loads + invalid_loads)
        )
    )
    assert sorted(collect_tuples(clustered_df)) == [
        (1, 23, 1, 0),
        (2, 0, 2, 0),
        (3, 23, 1, 0),
        (4, 0, 2, 0),
    ]
    empty_df = load_shapes.cluster_shapes(
        load_shapes.compute_load_shapes(make_daily_load_readings(spark, invalid_loads))
    )
    assert empty_df.isEmpty() and empty_df.dtypes == clustered_df.dtypes
