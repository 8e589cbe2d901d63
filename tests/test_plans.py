"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    settings,
)
from wattledger.jobs.monthly_totals import pending_readings
from wattledger.plans.catalog import QUERIES, get_query_sql
from wattledger.sources.tables import Tables


def get_readings_scan_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the readings table."""
    scans = re.findall(
        r"energy_readings\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", plan
    )
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("load_factor", "building_id energy_kwh demand_kw"),
        ("peak_demand_by_building", "building_id demand_kw"),
        ("annual_bill", "building_id reading_ts energy_kwh"),
        ("top_building_trends", "building_id reading_ts energy_kwh"),
        ("kpi_summary", "building_id energy_kwh demand_kw"),
        ("audit_priorities", "building_id energy_kwh demand_kw"),
        ("hourly_profile", "reading_ts energy_kwh"),
        ("reading_gaps", "building_id source reading_ts"),
        ("regular_series", "reading_id building_id source reading_ts energy_kwh"),
        ("weather_join", "reading_id building_id reading_ts energy_kwh"),
        ("forecast_accuracy", "building_id reading_ts energy_kwh"),
    ],
)
def test_plan_has_one_pruned_scan_and_no_python_udf_or_nested_loop_join(
    spark, small_dir, name, columns
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert get_readings_scan_columns(plan) == [set(columns.split())]
    assert not re.search("Python|InArrow|InPandas|NestedLoop|Cartesian", plan)


def test_building_and_incremental_filters_are_pushed_down(spark, small_dir):
    assert "In(building_id, [17,31])" in get_physical_plan(
        Tables(spark, small_dir, [17, 31]).readings
    )
    pending = pending_readings(
        Tables(spark, small_dir).readings, "2025-01-01T00:00:00_70", None
    )
    assert (
        "Or(GreaterThan(reading_id,70),GreaterThanOrEqual(created_at,"
        in get_physical_plan(pending)
    )


def test_window_group_limit_is_applied_before_each_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["anomaly_overlay"](spark, small_dir))
    assert plan.count("row_number(), 1000, Partial") == 2


def test_single_shard_buildings_are_scored_with_one_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["isolation_forest"](spark, small_dir))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_features",
        "composite_ranking",
        "duplicate_rows",
        "future_regressor",
        "series_slice",
        "tariff_energy_cost",
        "top_peak_events",
        "waste_events",
        "weather_join",
    ],
)
def test_salted_join_for_large_lookups_matches_reference_sql(
    spark, as_if_large, odd_dir, name
):
    result = QUERIES[name](spark, odd_dir)
    assert re.search(r"SortMergeJoin\nLeft keys .*_lane", get_physical_plan(result))
    assert_matches_sql(result, get_query_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name", ["balanced_readings_sample", "recent_actual_and_forecast"]
)
def test_prefiltering_only_largest_buildings_preserves_result(spark, medium_dir, name):
    expected = QUERIES[name](spark, medium_dir).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(QUERIES[name](spark, medium_dir).toArrow(), expected)
