"""Tests for table storage: layout, atomic commits and reruns after a failure."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    make_reading_series,
    collect_tuples,
    write_tables,
)
from tests.odd_tables import make_edge_case_tables
from wattledger import jobs
from wattledger.forecasting import store
from wattledger.sources import folders
from wattledger.sources.commits import AppendTable, BufferedTable, MergeTable
from wattledger.sources.reports import load, read_report, save, write_report
from wattledger.sources.schemas import FINDINGS, FORECASTS, PEAKS, READINGS, WEATHER
from wattledger.sources.tables import Tables

NOW = datetime(2025, 1, 16)


def make_key_value_df(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} t(key, value)")


@pytest.fixture
def table(spark, tmp_path):
    merge_table = MergeTable(
        spark, str(tmp_path), "key int, value string", F.col("key") % 2, ["key"]
    )
    merge_table.load(make_key_value_df(spark, "(1, 'a'), (2, 'b'), (3, 'c')"))
    return merge_table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(["0"]).inputFiles()
    table.upsert(make_key_value_df(spark, "(3, 'new'), (5, 'e')"), ["key"])
    assert sorted(collect_tuples(table.read())) == [
        (1, "a"),
        (2, "b"),
        (3, "new"),
        (5, "e"),
    ]
    assert table.read(["0"]).inputFiles() == unaffected_files
    assert table.superseded() == [f"{table.path}/{table.commits()[0]}/part=1"]


def test_incomplete_commit_is_invisible_and_can_be_retried(spark, table):
    table.upsert(make_key_value_df(spark, "(1, 'half')"), ["key"], "day 1/2")
    Path(table.path, table.commits()[-1], folders.COMPLETE_MARKER).unlink()
    assert sorted(collect_tuples(table.read())) == [(1, "a"), (2, "b"), (3, "c")]
    table.upsert(make_key_value_df(spark, "(1, 'whole')"), ["key"], "day 1/2")
    table.upsert(make_key_value_df(spark, "(1, 'again')"), ["key"], "day 1/2")
    table.load(make_key_value_df(spark, "(1, 'reloaded')"))
    assert sorted(collect_tuples(table.read())) == [(1, "whole"), (2, "b"), (3, "c")]


def test_buffered_changes_are_visible_immediately_and_merged_in_bulk(spark, tmp_path):
    def sum_by_key(existing_df, new_df):
        return (
            existing_df.union(new_df).groupBy("key").agg(F.sum("value").alias("value"))
        )

    base_table = MergeTable(
        spark, str(tmp_path), "key int, value bigint", F.col("key"), ["key"]
    )
    buffered_table = BufferedTable(base_table, sum_by_key, capacity=2)
    snapshots = []
    for label in "aabbc":
        buffered_table.add(make_key_value_df(spark, "(1, 1L)"), label)
        snapshots.append(
            (buffered_table.read().first().value, len(base_table.commits()))
        )
    assert snapshots == [(1, 0), (1, 0), (2, 1), (2, 1), (3, 1)]


def test_appends_are_deduplicated_by_label_or_key(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "log"), "key int, value string")
    assert append_table.read().isEmpty()
    append_table.append(make_key_value_df(spark, "(1, 'a')"), "first")
    append_table.append(make_key_value_df(spark, "(1, 'a')"), "first")
    append_table.append_new(make_key_value_df(spark, "(1, 'other'), (2, 'b')"), "key")
    assert sorted(collect_tuples(append_table.read())) == [(1, "a"), (2, "b")]


def test_empty_forecast_batch_preserves_existing_rows(spark, tmp_path):
    forecasts_table = store.get_forecasts_table(spark, str(tmp_path))
    existing_df = make_dataframe(
        spark, FORECASTS, [{"building_id": 1}, {"building_id": None}]
    )
    forecasts_table.load(existing_df)
    store.replace_forecasts(forecasts_table, make_dataframe(spark, FORECASTS, []), NOW)
    assert_same_rows(forecasts_table.read().toArrow(), existing_df.toArrow())


@pytest.mark.parametrize(
    "job", [jobs.upload_ingest, jobs.readings_upsert, jobs.monthly_totals]
)
def test_incremental_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_result = job.run(spark, odd_dir, str(tmp_path)).toArrow()
    quarantine_table = jobs.upload_ingest.get_quarantine_table(spark, str(tmp_path))
    quarantined_count = quarantine_table.read().count()
    assert_same_rows(job.run(spark, odd_dir, str(tmp_path)).toArrow(), first_result)
    assert quarantine_table.read().count() == quarantined_count


def test_incremental_run_adds_only_new_readings(spark, tmp_path):
    rows, snapshots = [], []
    for kwh, created_at in [
        (1, None),
        (2, "2024-05-01 10:00"),
        (4, "2024-05-01 10:00:00.000001"),
    ]:
        rows += make_reading_series(1, [kwh], created_at=created_at)
        input_dir = write_tables(tmp_path / f"input-{kwh}", energy_readings=rows)
        snapshots += collect_tuples(
            jobs.monthly_totals.run(spark, input_dir, str(tmp_path)),
            "total_kwh",
            "merge_action",
        )
    assert snapshots == [(1, "kept"), (3, "updated"), (7, "updated")]


@pytest.mark.parametrize(
    "job", [jobs.readings_upsert, jobs.monthly_totals, jobs.peak_log]
)
def test_incremental_run_matches_full_refresh(spark, odd_dir, tmp_path, job):
    """New readings duplicate stored meters and timestamps, with a null, older or equal arrival time."""
    rows_by_table = make_edge_case_tables()
    initial_dir = write_tables(
        tmp_path / "earlier",
        **rows_by_table | {"energy_readings": rows_by_table["energy_readings"][:400]},
    )
    job.run(spark, initial_dir, f"{tmp_path}/twice")
    incremental_df, full_df = (
        job.run(spark, odd_dir, f"{tmp_path}/{name}") for name in ("twice", "once")
    )
    ignored_columns = ["merge_action"] if job is jobs.monthly_totals else []
    assert_same_rows(
        incremental_df.drop(*ignored_columns).toArrow(),
        full_df.drop(*ignored_columns).toArrow(),
    )


def test_forecasts_table_persists_partition_count_and_small_batch_rewrites_one(
    spark, tmp_path, monkeypatch
):
    source_df = make_dataframe(
        spark, FORECASTS, [{"building_id": building_id} for building_id in range(60)]
    )
    batch_df = source_df.where("building_id = 7").drop("forecast_id")
    output_dir = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(store, "ROWS_PER_PART", 2)
        store.publish_forecasts(source_df, batch_df.limit(0), output_dir, NOW)
    table = store.publish_forecasts(
        source_df, batch_df, output_dir, NOW, keep_stored=True
    )
    assert (table.layout(), len(table.superseded()), table.read().count()) == (
        "30",
        1,
        60,
    )
    rebuilt_table = store.publish_forecasts(
        source_df.limit(0), batch_df, output_dir, NOW
    )
    assert (rebuilt_table.layout(), rebuilt_table.read().count()) == ("1", 1)


def test_clustering_preserves_rows_and_enables_data_skipping(spark, odd_dir, tmp_path):
    raw_tables = Tables(spark, odd_dir)
    clustered_tables = Tables(spark, str(tmp_path))
    clustered_tables.write(
        WEATHER, make_dataframe(spark, WEATHER, [{"weather_date": "1999-01-01"}])
    )
    jobs.store_load.cluster(spark, raw_tables.folder, clustered_tables.folder)
    for table_spec in jobs.store_load.TIMED_TABLES:
        assert_same_rows(
            clustered_tables.read(table_spec).toArrow(),
            raw_tables.read(table_spec).toArrow(),
        )
    files = list(Path(clustered_tables.location(READINGS)).glob("*/*.parquet"))
    assert files
    for file in files:
        pdf = pd.read_parquet(file)
        assert pdf.equals(
            pdf.sort_values(["building_id", "reading_ts"], na_position="first")
        )

    range_args = READINGS, datetime(2024, 12, 23), datetime(2025, 1, 1, 1)
    assert_same_rows(
        clustered_tables.read_between(*range_args).toArrow(),
        raw_tables.read_between(*range_args).toArrow(),
    )
    plan = get_physical_plan(
        clustered_tables.read_between(*range_args).where("building_id = 2")
    )
    assert (
        "PartitionFilters: [isnotnull(stored_month" in plan
        and "EqualTo(building_id,2)" in plan
    )


def test_in_place_clustering_preserves_input_files(spark, odd_dir, tmp_path):
    tables = Tables(spark, str(tmp_path))
    Tables(spark, odd_dir).weather.write.parquet(tables.path(WEATHER))
    input_files = list(tmp_path.rglob("*"))
    expected = tables.weather.toArrow()
    jobs.store_load.cluster(spark, tables.folder, f"file:{tmp_path}/./", [WEATHER])
    assert all(file.exists() for file in input_files)
    assert_same_rows(tables.weather.toArrow(), expected)


def test_report_overwrite_is_atomic(spark, tmp_path):
    write_report(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_report(
            spark.range(2).where(F.raise_error("stopped").isNull()), str(tmp_path)
        )
    assert read_report(spark, str(tmp_path)).count() == 1
    write_report(spark.range(3), str(tmp_path))
    assert read_report(spark, str(tmp_path)).count() == 3


def test_reading_partially_written_table_raises(spark, tmp_path):
    (tmp_path / "buildings.parquet" / "v00000001").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="finished"):
        Tables(spark, str(tmp_path)).buildings.count()


def test_csv_round_trip_preserves_quotes_padding_and_line_breaks(
    spark, odd_dir, tmp_path
):
    findings_df = Tables(spark, odd_dir).findings
    save(findings_df, str(tmp_path / "log"), "csv")
    assert_same_rows(
        load(spark, str(tmp_path / "log"), findings_df.schema, "csv").toArrow(),
        findings_df.toArrow(),
    )


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = folders.create_scratch_folder(spark, "job")
    second = folders.create_scratch_folder(spark, "job")
    assert first != second and first.startswith(folders.get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
