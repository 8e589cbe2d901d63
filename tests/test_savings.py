"""Check peak events, annual intensity, weather-adjusted savings and the temperature grid against known values."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    READING_INTERVAL,
    START_TIME,
    make_dataframe,
    readings,
    make_reading_series,
    collect_tuples,
    write_tables,
)
from wattledger.jobs import peak_log
from wattledger.operators import billing, distributions, efficiency
from wattledger.operators.weather_adjustment import weather_adjusted_savings
from wattledger.sources.schemas import BUILDINGS, PEAKS, WEATHER
from wattledger.sources.tables import Tables

DAY = timedelta(days=1)


def make_demand_readings(start, demands_kw, **columns):
    return [
        {**row, "demand_kw": kw}
        for row, kw in zip(
            make_reading_series(1, [1] * len(demands_kw), start, **columns), demands_kw
        )
    ]


def test_peak_events_span_high_demand_intervals_and_sum_to_monthly_charge(
    spark, tmp_path
):
    rows = [
        *make_demand_readings(START_TIME, [9.5, 5, 9, 99, 9.1, None, 10]),
        *make_demand_readings(START_TIME + 3 * READING_INTERVAL, [6]),
        *make_demand_readings(START_TIME + 3 * READING_INTERVAL, [4], source="annex"),
        *make_demand_readings("2024-01-02 23:45", [8]),
        *make_demand_readings("2024-01-03 00:00", [12]),
        *make_demand_readings("2024-01-04 00:00", [0, -1]),
    ]
    folder = write_tables(tmp_path, energy_readings=rows)
    assert sorted(collect_tuples(peak_log.run(spark, folder, folder))) == [
        (1, "2024-01-01", "00:30:00", "01:15:00", 4, 10, 150),
        (1, "2024-01-02", "23:45:00", "00:00:00", 1, 8, 0),
        (1, "2024-01-03", "00:00:00", "00:15:00", 1, 12, 30),
    ]
    peaks_df = peak_log.read_metered_peaks(spark, folder)
    assert (
        dict(peaks_df.dtypes) == PEAKS.types and Tables(spark, folder).peaks.isEmpty()
    )
    assert sorted(collect_tuples(peaks_df.dropna(), "peak_id")) == [(1,), (2,), (3,)]
    assert collect_tuples(
        billing.monthly_demand_charges(peaks_df), "monthly_demand_charge_eur"
    ) == [(180,)]


def test_energy_intensity_is_annualized_from_covered_intervals(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [1, 2, None], "2023-12-31 23:45"),
        make_reading_series(1, [4], "2024-01-01 00:07"),
    )
    buildings_df = make_dataframe(spark, BUILDINGS, [{"floor_area_m2": 8}])
    columns = (
        "year",
        "total_kwh",
        "covered_hours",
        "eui_kwh_per_m2",
        "annualized_kwh_per_m2",
    )
    result = collect_tuples(
        efficiency.annual_energy_intensity(readings_df, buildings_df), *columns
    )
    assert result == [
        (2024, 6, 0.25, 0.75, 0.75 * 4 * 8784),
        (2023, 1, 0.25, 0.13, 0.125 * 4 * 8760),
    ]


def test_grid_bins_include_lower_bound_and_exclude_upper_bound(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [-0.001, 0, 0.499, 0.5, None], temperature_celsius=-0.5),
        make_reading_series(1, [1]),
    )
    grid_df = distributions.temperature_energy_grid(
        readings_df, Decimal(5), Decimal("0.5")
    )
    assert sorted(collect_tuples(grid_df)) == [
        (-5, 0, -0.5, 0, 1),
        (-5, 0, 0, 0.5, 2),
        (-5, 0, 0.5, 1, 1),
    ]


def test_prices_known_saving_and_returns_null_for_unreliable_fits(spark):
    """Building 2 has no cooling days, 3 is rank-deficient (only two temperatures), and 4 has a short baseline."""
    temperatures_by_building = {
        1: [5, 12, 25, 21, 9] * 6,
        2: [5, 12, 9] * 10,
        3: [10, 25] * 15,
        4: [None] * 7 + [5] * 23,
    }
    reading_rows, weather_rows = [], []
    for building_id, temperatures in temperatures_by_building.items():
        for day, temperature in enumerate(temperatures):
            timestamp = START_TIME + day * DAY
            temp_delta = (temperature or 0) - 18
            kwh = (
                10
                - 2 * (timestamp.weekday() >= 5)
                + max(-temp_delta / 2, temp_delta / 4)
                - (day >= 20)
            )
            reading_rows += make_reading_series(
                building_id, [kwh] * (1 + day % 3), timestamp
            )
            weather_rows.append(
                {
                    "building_id": building_id,
                    "weather_date": timestamp.date(),
                    "temperature_avg": temperature,
                }
            )
    result_df = weather_adjusted_savings(
        readings(spark, reading_rows),
        make_dataframe(spark, WEATHER, weather_rows),
        date(2024, 1, 21),
    )
    actual = sorted(
        collect_tuples(
            result_df, "building_id", "baseline_days", "report_days", "saving_eur"
        )
    )
    assert actual == [
        (1, 20, 10, 115.2),
        (2, 20, 10, 115.2),
        (3, 20, 10, None),
        (4, 13, 10, None),
    ]


def test_expected_energy_matches_numpy_least_squares(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    readings_pdf = (
        tables.readings.toPandas()
        .dropna(subset=["building_id", "energy_kwh"])
        .astype({"energy_kwh": float})
    )
    meter_days = readings_pdf.groupby(
        [
            "building_id",
            readings_pdf.reading_ts.dt.date.rename("weather_date"),
            "source",
        ],
        dropna=False,
    )
    weather_pdf = (
        tables.weather.toPandas()
        .sort_values("weather_id")
        .astype({"temperature_avg": float})
    )
    daily_kwh = 96 * meter_days.energy_kwh.mean().groupby(level=[0, 1]).sum()
    daily_pdf = pd.concat(
        [daily_kwh, weather_pdf.groupby(daily_kwh.index.names).temperature_avg.last()],
        axis=1,
    ).dropna()
    expected = {}
    for building_id, group in daily_pdf.reset_index().groupby("building_id"):
        temp_delta = group.temperature_avg - 18
        is_weekend = pd.to_datetime(group.weather_date).dt.weekday >= 5
        features = np.column_stack(
            [is_weekend, np.maximum(-temp_delta, 0), np.maximum(temp_delta, 0)]
        )
        is_baseline = (group.weather_date < date(2025, 1, 1)).to_numpy()
        expected[building_id] = None
        if 14 <= is_baseline.sum() < len(group):
            design_matrix = np.column_stack(
                [
                    np.ones(len(group)),
                    features[:, np.ptp(features[is_baseline], axis=0) > 0],
                ]
            )
            coefs, _, rank, _ = np.linalg.lstsq(
                design_matrix[is_baseline], group.energy_kwh[is_baseline]
            )
            expected[building_id] = (
                (design_matrix[~is_baseline] @ coefs).sum()
                if rank == len(coefs)
                else None
            )
    result_df = weather_adjusted_savings(tables.readings, tables.weather)
    assert any(expected.values()) and dict(
        collect_tuples(result_df, "building_id", "expected_kwh")
    ) == pytest.approx(expected)
