"""Tests for isolation forests: injected anomalies, exact thresholds and independence from partitioning."""

import io
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    READING_INTERVAL,
    START_TIME,
    make_dataframe,
    readings,
    read_latest_report,
    make_reading_series,
    collect_tuples,
    write_tables,
)
from wattledger.detection import detector, features, forest
from wattledger.jobs import anomaly_detection
from wattledger.operators import baseline, savings
from wattledger.sources.reports import read_report
from wattledger.sources.schemas import FINDINGS
from wattledger.sources.tables import Tables

LARGE, SMALL, SINGLE, COPIES, INCOMPLETE = range(1, 6)
SPIKE_INDICES = [5, 9_000, 30_000]


def make_meter_readings(building_id: int, count: int) -> list[dict]:
    values = np.random.default_rng(building_id).normal(
        [5, 20, 10, 60], [1, 4, 3, 5], (count, 4)
    )
    values[[i for i in SPIKE_INDICES if i < count], :2] *= 4
    return [
        {
            "building_id": building_id,
            "reading_ts": START_TIME + i * READING_INTERVAL,
            **dict(zip(features.FEATURES, row)),
        }
        for i, row in enumerate(values)
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = (
        make_meter_readings(LARGE, 30_081)
        + make_meter_readings(SMALL, 101)
        + make_meter_readings(SINGLE, 1)
        + make_meter_readings(COPIES, 1) * 300
    )
    rows += (
        make_reading_series(INCOMPLETE, [1, 2])
        + make_reading_series(SMALL, [500])
        + make_reading_series(None, [1])
    )
    return Tables(
        spark, write_tables(tmp_path_factory.mktemp("detection"), energy_readings=rows)
    )


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("detected"))


@pytest.fixture(scope="module")
def detected(spark, tables, output_dir):
    labels_df = anomaly_detection.run(spark, tables.folder, output_dir)
    return labels_df.toPandas().set_index("reading_id").sort_index()


def test_flags_one_percent_including_all_spikes(detected):
    flagged_pdf = detected[(detected.building_id == LARGE) & (detected.anomaly == -1)]
    assert len(flagged_pdf) == 301
    assert {i + 1 for i in SPIKE_INDICES} <= set(flagged_pdf.index)


def test_labels_use_exact_percentile_per_building(detected):
    for _, scored_pdf in detected.dropna().groupby("building_id"):
        assert ((scored_pdf.score > 0) & (scored_pdf.score <= 1)).all()
        above_threshold = scored_pdf.score > np.percentile(scored_pdf.score, 99)
        assert (scored_pdf.anomaly == np.where(above_threshold, -1, 1)).all()


def test_edge_case_readings_are_retained_but_not_flagged(detected):
    assert len(detected) == 30_081 + 101 + 1 + 300 + 3
    unscored_pdf = detected[detected.score.isna()]
    assert sorted(unscored_pdf.building_id) == [SMALL, INCOMPLETE, INCOMPLETE]
    assert unscored_pdf.anomaly.isna().all()
    zero_variance_pdf = detected[detected.building_id.isin([SINGLE, COPIES])]
    assert set(zero_variance_pdf.score) == {0.5} and set(zero_variance_pdf.anomaly) == {
        1
    }


def test_scores_are_independent_of_order_sharding_other_buildings_and_incomplete_rows(
    as_if_large, tables, detected
):
    subset_df = tables.readings.where(
        f"building_id <= {SMALL} AND demand_kw IS NOT NULL"
    ).repartition(7)
    rerun_pdf = detector.detect_anomalies(
        subset_df, replace(detector.DEFAULT_SPEC, shard_rows=1_000)
    ).toPandas()
    rerun_pdf = rerun_pdf.set_index("reading_id").sort_index()
    assert len(rerun_pdf) == 30_081 + 101
    pd.testing.assert_frame_equal(
        rerun_pdf, detected.loc[rerun_pdf.index], check_exact=True, check_dtype=False
    )


def test_sampling_and_scaling_use_full_two_year_history(spark):
    readings_df = readings(spark, make_meter_readings(LARGE, 70_081))
    models_df = detector.train(
        readings_df, replace(detector.DEFAULT_SPEC, shard_rows=20_000)
    )
    scaler = np.load(io.BytesIO(models_df.first().forest))
    features_pdf = (
        features.add_calendar_features(readings_df)
        .select(*features.FEATURES)
        .toPandas()
        .astype(float)
    )
    assert scaler["mean"] == pytest.approx(features_pdf.mean().to_numpy(), rel=1e-12)
    assert scaler["std"] == pytest.approx(
        features_pdf.std(ddof=0).to_numpy(), rel=1e-12
    )
    assert len(np.unique(detector.DEFAULT_SPEC.draws(70_081))) == pytest.approx(
        21_470, abs=200
    )
    assert detector.detect_anomalies(readings_df).where("anomaly = -1").count() == 701


def test_labels_for_selected_buildings_match_full_run(
    spark, tables, detected, tmp_path
):
    selected_pdf = anomaly_detection.run(
        spark, tables.folder, str(tmp_path), building_ids=[SMALL]
    ).toPandas()
    pd.testing.assert_frame_equal(
        selected_pdf.set_index("reading_id").sort_index(),
        detected.query("building_id == @SMALL"),
    )


def test_waste_estimation_evaluates_detector_once(
    spark, as_if_large, tables, detected, output_dir
):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    labels_df = read_report(spark, f"{output_dir}/labelled_readings")
    baselines_df = labels_df.select(
        "building_id",
        F.hour("reading_ts").alias("hour"),
        F.lit(5).alias("baseline_kwh"),
    )
    savings.detected_waste(
        labels_df.mapInArrow(count_rows, labels_df.schema), baselines_df.distinct()
    ).collect()
    assert rows_evaluated.value == len(detected)


def test_job_reports_are_consistent_with_labels(detected, output_dir):
    flagged_pdf = detected[detected.anomaly == -1]
    for name in ("anomalies_by_hour", "anomalies_by_weekday"):
        assert read_latest_report(f"{output_dir}/{name}")["count"].sum() == len(
            flagged_pdf
        )
    rates_pdf = read_latest_report(f"{output_dir}/anomaly_rate").set_index(
        "building_id"
    )
    assert rates_pdf.loc[SMALL, ["total_readings", "anomalous_readings"]].tolist() == [
        101,
        1,
    ]
    sample_pdf = read_latest_report(f"{output_dir}/anomaly_sample")
    assert sorted(sample_pdf.reading_id) == sorted(
        flagged_pdf.groupby("building_id").head(10).index
    )


def test_anomaly_cost_is_relative_to_hourly_baseline(
    spark, tables, detected, output_dir
):
    labels_df = read_report(spark, f"{output_dir}/labelled_readings")
    waste_df = savings.detected_waste(
        labels_df, baseline.robust_hourly_baseline(tables.readings)
    )
    rows_by_id = {row.reading_id: row for row in waste_df.collect()}
    assert sorted(rows_by_id) == list(detected.index[detected.anomaly == -1])
    spike = rows_by_id[SPIKE_INDICES[0] + 1]
    assert spike.direction == "high"
    assert float(spike.cost_eur) == pytest.approx(
        0.12 * (float(spike.energy_kwh) - 5), abs=0.02
    )
    assert {row.cost_eur for row in rows_by_id.values() if row.direction == "low"} == {
        0
    }


def test_agreement_counts_each_scored_reading_once(spark):
    labels_df = spark.sql(
        """SELECT * FROM VALUES (1, 1, 0.9, -1), (2, 1, 0.8, -1), (3, 1, 0.4, 1),
        (4, 1, NULL, NULL), (5, 2, 0.5, 1) t(reading_id, building_id, score, anomaly)"""
    )
    findings_df = make_dataframe(
        spark,
        FINDINGS,
        [{"reading_id": reading_id} for reading_id in (1, 1, 4, 99, None)],
    )
    rows = sorted(
        collect_tuples(detector.compare_with_findings(labels_df, findings_df))
    )
    assert rows == [(1, 3, 1, 2, 1, 0.5, 1), (2, 1, 0, 0, 0, None, None)]


def test_detector_meets_minimum_recall_on_logged_findings(spark, medium_dir):
    portfolio = Tables(spark, medium_dir)
    totals = (
        detector.compare_with_findings(
            detector.detect_anomalies(portfolio.readings), portfolio.findings
        )
        .toPandas()
        .sum()
    )
    assert 0.008 < totals.flagged / totals.scored < 0.0105
    assert totals.agreed > 0.1 * totals.logged


def test_features_are_scaled_by_population_stddev(spark):
    readings_df = readings(
        spark, make_reading_series(1, [1, 2, 3, None]), make_reading_series(2, [7, 7])
    )
    scaled_df = features.standardize(readings_df, ["energy_kwh"]).orderBy("reading_id")
    expected = [-(1.5**0.5), 0, 1.5**0.5, None, 0, 0]
    assert [z for (z,) in collect_tuples(scaled_df, "energy_kwh_z")] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("size", [2, 5, 64])
def test_depths_match_naive_tree_traversal(size):
    rng = np.random.default_rng(size)
    samples = rng.integers(0, 4, (6, size, 3)).astype(np.float32)
    tree_arrays = forest.build_trees(samples, rng)

    def compute_path_length(point, tree):
        node_samples = samples[tree]
        node = tree
        level_offset = 0
        depth = 0
        while (
            depth < np.ceil(np.log2(size)) and len(np.unique(node_samples, axis=0)) > 1
        ):
            feature = tree_arrays["feature"][level_offset + node]
            threshold = tree_arrays["threshold"][level_offset + node]
            assert (
                node_samples[:, feature].min()
                <= threshold
                < node_samples[:, feature].max()
            )
            goes_right = point[feature] > threshold
            node_samples = node_samples[
                (node_samples[:, feature] > threshold) == goes_right
            ]
            node = 2 * node + goes_right
            level_offset = 2 * level_offset + len(samples)
            depth = depth + 1
        return depth + forest.expected_depth(np.array(len(node_samples)))

    points = rng.uniform(-1, 5, (20, 3)).astype(np.float32)
    path_lengths = np.array(
        [[compute_path_length(point, tree) for tree in range(6)] for point in points]
    )
    expected = path_lengths.mean(axis=1) / forest.expected_depth(np.array(size))
    assert forest.mean_relative_depth(points, **tree_arrays) == pytest.approx(
        expected, rel=1e-5
    )


def test_expected_depths_match_published_values():
    assert forest.expected_depth(np.array([0, 1, 2, 256])) == pytest.approx(
        [0, 0, 1, 10.2448], abs=1e-4
    )


def test_constant_feature_standardizes_to_zero_despite_rounded_mean(spark):
    readings_df = readings(
        spark,
        *[
            make_reading_series(building_id, [building_id / 1000] * 49)
            for building_id in range(1, 60)
        ],
    )
    scaled_df = features.standardize(readings_df.repartition(4), ["energy_kwh"])
    assert collect_tuples(scaled_df.select("energy_kwh_z").distinct()) == [(0,)]
