"""Tests for data quality checks and meter data cleaning against hand-computed results."""

import pytest

from tests.helpers import (
    READING_INTERVAL,
    START_TIME,
    assert_matches_sql,
    make_dataframe,
    readings,
    make_reading_series,
    collect_tuples,
    uploads,
    write_tables,
)
from wattledger.operators import (
    distributions,
    findings,
    meters,
    profile,
    quality,
    regression,
)
from wattledger.operators.uploads import validate
from wattledger.plans.catalog import QUERIES, get_query_sql
from wattledger.sources.schemas import BUILDINGS, FINDINGS, READINGS

ENERGY_COLUMNS = ["energy_kwh"]


def energy_value_counts(spark, energies):
    return distributions.value_counts(
        readings(spark, make_reading_series(1, energies)), ENERGY_COLUMNS
    )


def test_statistics_and_iqr_bounds_ignore_nulls(spark):
    counts = energy_value_counts(spark, [1, 2, 3, 4, 100, None])
    std = pytest.approx(43.6177, abs=1e-4)
    assert collect_tuples(distributions.describe(counts, ENERGY_COLUMNS)) == [
        (*ENERGY_COLUMNS, 5, 22, std, 1, 2, 3, 4, 100)
    ]
    assert collect_tuples(distributions.iqr_outliers(counts, ENERGY_COLUMNS)) == [
        (*ENERGY_COLUMNS, 1, -1, 7)
    ]


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    counts = energy_value_counts(spark, [-0.201, 0.1, 0.2, 0.3, 0.6])
    assert collect_tuples(distributions.iqr_outliers(counts, ENERGY_COLUMNS)) == [
        (*ENERGY_COLUMNS, 1, -0.2, 0.6)
    ]


@pytest.mark.parametrize(
    ("energies", "bins"),
    [
        ([0, 5, 10], [(1, 0, 5, 1), (2, 5, 10, 2)]),
        ([3, 3], [(1, 2.5, 3, 0), (2, 3, 3.5, 2)]),
    ],
)
def test_histogram_edges(spark, energies, bins):
    assert (
        collect_tuples(
            distributions.histogram(
                energy_value_counts(spark, energies), *ENERGY_COLUMNS, bins=2
            )
        )
        == bins
    )


def test_coverage_counts_elapsed_days_not_calendar_days(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [1], "2024-01-01 23:00"),
        make_reading_series(None, [1], "2024-01-03 01:00"),
    )
    coverage = profile.reading_coverage(
        profile.aggregate_readings(readings_df, "building_id")
    )
    assert collect_tuples(coverage, "total_days", "total_buildings") == [(1, 1)]


def test_counts_duplicates_for_each_key_set(spark):
    rows = [{"reading_id": 1}] * 3 + [
        {"reading_id": 2},
        {"reading_id": 3, "energy_kwh": 1},
    ]
    assert collect_tuples(quality.duplicate_rows(readings(spark, rows))) == [
        ("all_columns", 2, 40),
        ("without_id", 3, 60),
        ("meter_time", 4, 80),
    ]


@pytest.mark.parametrize(
    ("energies", "expected"), [([1, 2, 3, 9], 1.0), ([2, 2, 2, 9], None)]
)
def test_correlation_uses_complete_pairs_and_requires_nonzero_variance(
    spark, energies, expected
):
    pairs = zip([1, 2, 3, None], energies)
    readings_df = readings(
        spark, [{"temperature_celsius": x, "energy_kwh": y} for x, y in pairs]
    )
    assert collect_tuples(
        profile.temperature_correlation(profile.aggregate_readings(readings_df))
    ) == [(pytest.approx(expected), 3)]


@pytest.fixture(scope="module")
def faulty(spark):
    rows = [
        {"building_id": 1, "source": "é" * 50},
        {"building_id": None},
        {"building_id": 9, "source": "x" * 51},
        {"building_id": 9},
        {"reading_ts": None},
        {"reading_id": 6},
        {"reading_id": 6},
        {"reading_id": None},
    ]
    return {
        BUILDINGS: make_dataframe(spark, BUILDINGS, [{}]),
        READINGS: readings(spark, rows),
    }


def test_upload_lines_are_parsed_strictly(spark):
    # Synthetic test data with deliberately malformed lines.
    timestamp = "2024-02-29 23:59:59"
    cases = {
        f" {timestamp} , 1.0005 ,,-0.005,": ("loaded", 1.001, -0.01),
        f"{timestamp},{'0' * 60}1.{'0004' + '9' * 60},,999.994,": ("loaded", 1, 999.99),
        f"{timestamp},1,2,3": ("bad_shape", None, None),
        f"{timestamp},1,2,3,4,": ("bad_shape", None, None),
        None: ("bad_shape", None, None),
        "2023-02-29 00:00:00,x,,,": ("bad_time", None, None),
        "0000-01-01 00:00:00,,,,": ("bad_time", None, None),
        f"{timestamp}\n,,,,": ("bad_time", None, None),
        f"{timestamp},,,999.995,": ("bad_number", None, None),
        f"{timestamp},{'9' * 60},,,": ("bad_number", None, None),
        f"{timestamp},1.,,,": ("bad_number", None, None),
        f"{timestamp},\t1,,,": ("bad_number", None, None),
        f"{timestamp},,,,1\n": ("bad_number", None, None),
    }
    validated_df = validate(
        uploads(spark, *cases), make_dataframe(spark, BUILDINGS, [{}])
    ).orderBy("upload_id")
    assert collect_tuples(
        validated_df, "outcome", "energy_kwh", "temperature_celsius"
    ) == list(cases.values())


def test_detects_gaps_longer_than_fifteen_minutes(spark):
    timestamps = [
        "2024-01-01 23:50",
        "2024-01-02 00:05",
        "2024-01-02 00:20:00.000001",
        "2024-03-02 00:20",
    ]
    readings_df = readings(
        spark, *[make_reading_series(1, [None], timestamp) for timestamp in timestamps]
    )
    assert sorted(
        collect_tuples(
            meters.reading_gaps(readings_df), "last_before", "missing_intervals"
        )
    ) == [
        ("2024-01-02 00:05:00", 1),
        ("2024-01-02 00:20:00.000001", 60 * 96 - 1),
    ]


def test_stuck_meter_run_spans_days_but_breaks_at_correction(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [2] * 200, "2023-12-31 23:30"),
        make_reading_series(2, [2] * 7),
        make_reading_series(2, [None], "2024-01-01 00:45"),
        make_reading_series(3, [0] * 9),
    )
    assert collect_tuples(meters.stuck_meter_runs(readings_df)) == [
        (1, None, "2023-12-31 23:30:00", "2024-01-03 01:15:00", 200, 2)
    ]


@pytest.mark.parametrize("name", ["reading_gaps", "stuck_meter_runs", "regular_series"])
def test_short_runs_match_reference_sql_at_any_time_of_day(spark, tmp_path, name):
    """Start a meter at every quarter hour, with and without an off-grid reading inside its run."""
    rows = []
    for quarter in range(96):
        start = START_TIME + quarter * READING_INTERVAL
        for offset in range(5):
            meter = {"source": f"{quarter}/{offset}"}
            rows += make_reading_series(1, [1, 2, 2, 2, 2, 3], start, **meter)
            rows += make_reading_series(
                1, [None], start + (offset + 0.5) * READING_INTERVAL, **meter
            )
            rows += make_reading_series(
                1, [4], start + (6 + offset) * READING_INTERVAL, **meter
            )
    data_dir = write_tables(tmp_path, energy_readings=rows)
    assert_matches_sql(QUERIES[name](spark, data_dir), get_query_sql(name), data_dir)


def test_forward_fill_spans_gaps_of_any_length(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [5], "2024-01-01 23:40"),
        make_reading_series(1, [None], "2024-06-01 12:00"),
    )
    state_counts = (
        meters.regular_series(readings_df).groupBy("fill_state", "energy_kwh").count()
    )
    assert sorted(collect_tuples(state_counts)) == [
        ("empty", None, 94),
        ("filled", 5, 97),
        ("measured", 5, 1),
    ]


def test_gap_of_exactly_one_hour_does_not_split_waste_episode(spark):
    timestamps = ["2024-01-01 23:30", "2024-01-02 00:30", "2024-01-02 01:30:01"]
    readings_df = readings(
        spark, *[make_reading_series(1, [2], timestamp) for timestamp in timestamps]
    )
    findings_df = make_dataframe(
        spark, FINDINGS, [{"reading_id": i, "cost_impact_eur": 1} for i in (1, 1, 2, 3)]
    )
    assert sorted(
        collect_tuples(
            findings.waste_episodes(readings_df, findings_df).drop("building_id")
        )
    ) == [
        ("2024-01-01 23:30:00", "2024-01-02 00:30:00", 2, 3, 4, 3),
        ("2024-01-02 01:30:01", "2024-01-02 01:30:01", 1, 1, 2, 1),
    ]


@pytest.mark.parametrize("area", [101, 333.33, 777.77])
def test_occupancy_regression_is_null_when_floor_area_is_constant(
    spark, as_if_large, area
):
    building_ids = range(1, 50)
    buildings_df = make_dataframe(
        spark,
        BUILDINGS,
        [{"floor_area_m2": area, "occupancy_rate": n} for n in building_ids],
    )
    readings_df = readings(
        spark, *[make_reading_series(n, [n % 7 + 1]) for n in building_ids]
    )
    assert collect_tuples(
        regression.occupancy_regression(readings_df, buildings_df)
    ) == [(49, *[None] * 5)]
