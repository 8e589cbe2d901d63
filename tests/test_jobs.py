"""End-to-end tests for batch job outputs and resume behavior."""

import os

import pandas as pd
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import (
    START_TIME,
    assert_same_rows,
    run_sql,
    make_reading_series,
    collect_tuples,
    write_tables,
)
from wattledger import cli, jobs
from wattledger.forecasting.store import MODEL_NAME, get_forecasts_table
from wattledger.plans import reporting
from wattledger.plans.catalog import QUERIES, get_query_sql
from wattledger.sources.reports import load, read_report
from wattledger.sources.schemas import COUNTED_TABLES, STORE_TABLES
from wattledger.sources.tables import Tables

# Maps each output table path to the query whose result it must match.
QUERY_BY_REPORT_PATH = {
    **{f"business_questions/{name}": name for name in reporting.BUSINESS_REPORTS},
    "exploration/missing_values": "missing_values",
    "exploration/duplicate_rows": "duplicate_rows",
    "exploration/statistics": "describe_numeric",
    "exploration/outliers": "iqr_outliers",
    "exploration/quality_flags": "quality_flag_counts",
    "exploration/energy_histogram": "energy_histogram",
    "exploration/largest_consumers": "building_energy_stats",
    "exploration/hourly_profile": "hourly_profile",
    "exploration/weekday_profile": "weekday_profile",
    "exploration/coverage": "reading_coverage",
    "exploration/temperature_correlation": "temperature_correlation",
    "exploration/temperature_energy_grid": "temperature_energy_grid",
    "load_forecast/training_overview": "training_overview",
    "kpi_analysis/energy_use_intensity": "energy_use_intensity",
    "kpi_analysis/peak_demand": "peak_demand_by_building",
    "kpi_analysis/load_factor": "load_factor",
    "kpi_analysis/demand_share": "demand_share_all_time",
    "kpi_analysis/monthly_consumption": "monthly_consumption",
    "kpi_analysis/top_building_trends": "top_building_trends",
    "kpi_analysis/kpi_summary": "kpi_summary",
    "actual_vs_forecast/hourly_comparison": "actual_vs_forecast",
    "actual_vs_forecast/forecast_period": "forecast_period",
    "actual_vs_forecast/hourly_accuracy": "hourly_accuracy",
}


def read_exported_report(spark, refresh_dir, title, arrow_schema):
    export_dir = jobs.report_export.get_latest_export_dir(
        spark, f"{refresh_dir}/report_export"
    )
    schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    return load(
        spark, f"{export_dir}/{jobs.report_export.folder_name(title)}", schema, "csv"
    ).toArrow()


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory):
    """Interrupt a refresh at its fifth job, resume it, and return its output directory and log."""
    refresh_dir = str(tmp_path_factory.mktemp("refresh"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs.anomaly_detection, "run", stop)
        jobs.portfolio_refresh.run(spark, odd_dir, refresh_dir)
    with pytest.MonkeyPatch.context() as patch:
        for completed_job in (
            jobs.store_load,
            jobs.business_questions,
            jobs.exploration,
            jobs.load_forecast,
        ):
            patch.setattr(completed_job, "run", stop)
        return refresh_dir, jobs.portfolio_refresh.run(spark, odd_dir, refresh_dir)


@pytest.fixture(scope="module")
def inputs(spark, refreshed, tmp_path_factory):
    """Snapshot the store before and after the forecast job as plain files for the reference SQL."""
    tables = Tables(spark, f"{refreshed[0]}/store").by_name(COUNTED_TABLES)
    rows_by_table = {
        name: table.toArrow().to_pylist() for name, table in tables.items()
    }
    forecasts = (
        get_forecasts_table(spark, f"{refreshed[0]}/load_forecast")
        .read()
        .toArrow()
        .to_pylist()
    )
    assert any(row["model_name"] == MODEL_NAME for row in forecasts)
    return {
        "before": write_tables(tmp_path_factory.mktemp("before"), **rows_by_table),
        "after": write_tables(
            tmp_path_factory.mktemp("after"),
            **rows_by_table | {"energy_forecasts": forecasts},
        ),
    }


def test_refresh_resumes_from_interrupted_job(refreshed):
    assert collect_tuples(refreshed[1], "refresh", "position") == [
        (1, position) for position in range(1, 9)
    ]


def test_rerun_after_completion_starts_new_refresh(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        jobs.portfolio_refresh, "_jobs", lambda *_: {"only": lambda _: spark.range(3)}
    )
    logs = [
        collect_tuples(jobs.portfolio_refresh.run(spark, "unused", str(tmp_path)))
        for _ in range(2)
    ]
    assert logs == [[(1, 1, "only", 3)], [(2, 1, "only", 3)]]


def test_second_refresh_compares_new_readings_and_forecasts(
    spark, tmp_path, monkeypatch
):
    get_all_jobs = jobs.portfolio_refresh._jobs
    job_names = ("store", "load_forecast", "actual_vs_forecast")
    monkeypatch.setattr(
        jobs.portfolio_refresh,
        "_jobs",
        lambda *args: {job: get_all_jobs(*args)[job] for job in job_names},
    )
    output_dir = str(tmp_path / "out")
    # Only building 1 is fitted. The others have one reading each, so they keep their input forecasts.
    for other_ids in ([2], [2, 3]):
        data_dir = write_tables(
            tmp_path / f"input{len(other_ids)}",
            buildings=[{"building_id": n} for n in [1, *other_ids]],
            energy_readings=make_reading_series(1, [1, 2, 3, 4])
            + [row for n in other_ids for row in make_reading_series(n, [n])],
            weather_data=[
                {
                    "building_id": 1,
                    "weather_date": START_TIME.date(),
                    "temperature_avg": 5,
                }
            ],
            energy_forecasts=[
                {
                    "building_id": n,
                    "forecast_timestamp": START_TIME,
                    "forecast_energy_kwh": 7,
                }
                for n in other_ids
            ],
        )
        jobs.portfolio_refresh.run(spark, data_dir, output_dir)
        stored_counts = (
            get_forecasts_table(spark, f"{output_dir}/load_forecast")
            .read()
            .groupBy("building_id")
            .count()
        )
        assert dict(stored_counts.collect()) == {1: 48} | dict.fromkeys(other_ids, 1)
        comparison = read_report(
            spark, f"{output_dir}/actual_vs_forecast/hourly_comparison"
        )
        assert {row.building_id for row in comparison.dropna().collect()} == set(
            other_ids
        )


@pytest.mark.parametrize("table", STORE_TABLES, ids=lambda table: table.name)
def test_every_raw_row_is_either_stored_or_quarantined(
    spark, odd_dir, refreshed, table
):
    stored_df = Tables(spark, f"{refreshed[0]}/store").read(table)
    quarantined_df = read_report(spark, f"{refreshed[0]}/store/quarantine/{table.name}")
    assert stored_df.where("created_at IS NULL").isEmpty()
    combined_df = stored_df.unionByName(quarantined_df.drop("reason")).drop(
        "created_at"
    )
    assert_same_rows(
        combined_df.toArrow(),
        Tables(spark, odd_dir).read(table).drop("created_at").toArrow(),
    )


@pytest.mark.parametrize("path", QUERY_BY_REPORT_PATH)
def test_output_tables_match_reference_sql(spark, refreshed, inputs, path):
    report_df = read_report(spark, f"{refreshed[0]}/{path}")
    data_dir = inputs["after" if path.startswith("actual_vs_forecast") else "before"]
    assert_same_rows(
        report_df.toArrow(),
        run_sql(get_query_sql(QUERY_BY_REPORT_PATH[path]), data_dir),
    )


@pytest.mark.parametrize(
    "title",
    [
        title
        for title in reporting.MANAGEMENT_REPORTS
        if title.split()[0] not in ("Executive", "Forecast")
    ],
)
def test_exported_reports_match_reference_sql_in_order(spark, refreshed, inputs, title):
    expected = run_sql(reporting.MANAGEMENT_REPORTS[title], inputs["after"])
    assert_same_rows(
        read_exported_report(spark, refreshed[0], title, expected.schema),
        expected,
        in_order=True,
    )


@pytest.mark.parametrize(
    ("chart", "query"),
    [
        ("forecast_chart", "recent_actual_and_forecast"),
        ("anomaly_chart", "anomaly_overlay"),
    ],
)
def test_exported_charts_match_reference_sql(spark, refreshed, inputs, chart, query):
    expected = run_sql(get_query_sql(query), inputs["after"])
    assert_same_rows(
        read_exported_report(spark, refreshed[0], chart, expected.schema), expected
    )


def test_new_export_supersedes_previous_and_omits_empty_reports(
    spark, refreshed, empty_dir, tmp_path
):
    (tmp_path / "v00000007").symlink_to(f"{refreshed[0]}/report_export/v00000001")
    (tmp_path / "v00000008").mkdir()
    assert jobs.report_export.get_latest_export_dir(spark, str(tmp_path)).endswith("7")
    assert {"forecast_chart", "anomaly_chart"} < set(os.listdir(tmp_path / "v00000007"))

    jobs.report_export.run(spark, empty_dir, str(tmp_path), file_format="parquet")
    export_dir = jobs.report_export.get_latest_export_dir(spark, str(tmp_path))
    assert export_dir.endswith("9") and sorted(os.listdir(export_dir)) == [
        "executive_summary",
        "manifest",
    ]
    summary = pd.read_parquet(f"{export_dir}/executive_summary")
    assert summary.iloc[0].tolist() == [1, "Total Buildings", "0"] and len(summary) == 8


@pytest.mark.parametrize(
    "name", ["load_forecast", "forecast_backtest", "anomaly_detection"]
)
def test_model_queries_handle_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_cli_list_query_job_and_stream_commands(
    spark, small_dir, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    cli.main(
        [
            "query",
            "load_factor",
            small_dir,
            "--where",
            "building_id = 4",
            "--output",
            f"{tmp_path}/one",
        ]
    )
    query_output = pd.read_parquet(tmp_path / "one")
    assert (
        "efficiency_rating" in query_output and query_output.building_id.tolist() == [4]
    )
    cli.main(["job", "actual_vs_forecast", small_dir, str(tmp_path / "job")])
    assert "forecasted" in capsys.readouterr().out
    expected = (
        read_report(spark, f"{tmp_path}/job/hourly_comparison")
        .where("building_id = 1")
        .toArrow()
    )
    cli.main(
        [
            "job",
            "actual_vs_forecast",
            small_dir,
            str(tmp_path / "job"),
            "--buildings",
            "1",
        ]
    )
    assert_same_rows(
        read_report(spark, f"{tmp_path}/job/hourly_comparison").toArrow(), expected
    )
    with pytest.raises(SystemExit):
        cli.main(
            ["job", "store_load", small_dir, str(tmp_path / "job"), "--buildings", "1"]
        )
    Tables(spark, small_dir).readings.write.parquet(str(tmp_path / "energy_readings"))
    cli.main(
        ["stream", "silent_meters", small_dir, str(tmp_path), str(tmp_path / "meters")]
    )
    assert "is_silent" in capsys.readouterr().out
