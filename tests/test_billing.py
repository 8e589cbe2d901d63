"""Tests for bills and KPIs against hand-calculated values."""

from decimal import Decimal

import pytest

from tests.helpers import make_dataframe, readings, make_reading_series, collect_tuples
from wattledger.operators import billing, efficiency, findings, savings, tariffs, usage
from wattledger.sources.schemas import BUILDINGS, FINDINGS, PEAKS, TARIFFS


@pytest.fixture(scope="module")
def buildings(spark):
    return make_dataframe(spark, BUILDINGS, [{"floor_area_m2": 100}] * 6)


@pytest.fixture(scope="module")
def peaks(spark):
    demand_by_date = {
        "2023-11-05": 10,
        "2023-11-20": 12,
        "2023-12-01": 8,
        "2024-01-10": 25,
    }
    rows = [
        {"building_id": 1, "peak_date": day, "demand_kw": kw}
        for day, kw in demand_by_date.items()
    ]
    return make_dataframe(spark, PEAKS, rows)


@pytest.fixture(scope="module")
def two_years(spark):
    return readings(
        spark,
        make_reading_series(1, [1000], "2023-06-01", demand_kw=6000),
        make_reading_series(1, [500], "2024-06-01"),
    )


def test_monthly_demand_charge_uses_highest_peak(peaks):
    assert sorted(collect_tuples(billing.monthly_demand_charges(peaks))) == [
        (1, "2023-11", 12, 180, 675),
        (1, "2023-12", 8, 120, 675),
        (1, "2024-01", 25, 375, 675),
    ]
    per_year_df = billing.monthly_demand_charges(peaks, per_year=True)
    assert sorted(collect_tuples(per_year_df, "annual_demand_charge_eur")) == [
        (300,),
        (300,),
        (375,),
    ]


def test_demand_charges_are_compared_year_over_year(peaks, buildings):
    yoy_df = billing.demand_charge_yoy(billing.yearly_peaks(peaks), buildings)
    assert collect_tuples(yoy_df) == [
        (1, "Depot", 2024, 375, 300, 25),
        (1, "Depot", 2023, 300, None, None),
    ]


def test_annual_bill_sums_energy_demand_and_fixed_fee(two_years, peaks, buildings):
    inputs = usage.aggregate_by_year(two_years), billing.yearly_peaks(peaks), buildings
    assert collect_tuples(
        billing.annual_bill(*inputs).drop("building_id", "building_name")
    ) == [
        (2024, 60, 375, 912.5, 1347.5),
        (2023, 120, 300, 912.5, 1332.5),
    ]
    shares_df = billing.demand_share_annual(*inputs)
    assert collect_tuples(shares_df, "demand_percentage_of_bill") == [
        (27.83,),
        (22.51,),
    ]
    custom_rates = billing.Rates(Decimal("0.2345"), Decimal(1), Decimal(0))
    bills_df = billing.annual_bill(*inputs, custom_rates)
    assert collect_tuples(bills_df, "total_annual_bill_eur") == [(254.5,), (142.25,)]


def test_ranking_counts_peak_and_fixed_fee_once(two_years, peaks, buildings):
    totals_df = usage.aggregate_by_building(two_years)
    shares_df = billing.demand_share_all_time(totals_df, peaks, buildings)
    assert collect_tuples(shares_df) == [(1, "Depot", 180, 375, 1467.5, 25.55)]
    ranking_df = efficiency.composite_ranking(
        efficiency.building_kpis(totals_df, peaks, buildings)
    )
    assert collect_tuples(ranking_df) == [(1, 1, "Depot", 50, 15, 6000, 25.55, 1224.61)]


def test_ratings_use_unrounded_load_factor(spark, buildings):
    loads = [[1, 1], [0.6, 0.6], [0.4, 0.4], [1, None], [0.6] * 99 + [0.601]]
    series = [
        make_reading_series(building_id, load, demand_kw=4)
        for building_id, load in enumerate(loads, start=1)
    ]
    totals_df = usage.aggregate_by_building(
        readings(spark, *series, make_reading_series(6, [1], demand_kw=0))
    )
    load_factors_df = efficiency.load_factor(totals_df, buildings)
    assert collect_tuples(
        load_factors_df, "building_id", "load_factor_percent", "efficiency_rating"
    ) == [
        (3, 40, "Inefficient"),
        (4, 50, "Average"),
        (2, 60, "Average"),
        (5, 60, "Efficient"),
        (1, 100, "Efficient"),
        (6, None, "Inefficient"),
    ]


def test_falls_back_to_older_tariff_when_newer_one_expires(spark):
    periods = [
        ("2024-01-02", None, 1),
        ("2024-01-03", "2024-01-03", 10),
        (None, None, 1000),
    ]
    rows = [
        {
            "building_id": 1,
            "effective_from": start,
            "effective_to": end,
            "price_per_kwh": price,
        }
        for start, end, price in periods
    ]
    readings_df = readings(
        spark, *[make_reading_series(1, [1], f"2024-01-0{day}") for day in (1, 2, 3, 4)]
    )
    costs_df = tariffs.tariff_energy_cost(
        readings_df, make_dataframe(spark, TARIFFS, rows)
    )
    assert collect_tuples(costs_df) == [(1, "2024-01-01", 4, 12.12, 0.48, 1)]


def test_waste_cost_projection_applies_planning_factors(spark, buildings):
    findings_df = make_dataframe(
        spark,
        FINDINGS,
        [{"building_id": 1, "cost_impact_eur": c} for c in (10, 20, None)],
    )
    assert collect_tuples(findings.waste_cost_projection(findings_df, buildings)) == [
        (1, "Depot", 3, 30, 780, 13000)
    ]


def test_peak_shaving_saves_charge_on_demand_above_threshold(spark):
    readings_df = readings(
        spark,
        make_reading_series(1, [1] * 100, demand_kw=4),
        make_reading_series(1, [1], demand_kw=14),
    )
    assert collect_tuples(savings.peak_shaving(readings_df)) == [
        (1, "2024-01-01", 4, 14, 1, 2.5, 150)
    ]
