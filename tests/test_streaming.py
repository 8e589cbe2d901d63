"""Streaming jobs match batch results regardless of micro-batch boundaries and recover from failures."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    run_sql,
    make_reading_series,
    collect_tuples,
)
from tests.odd_tables import make_edge_case_tables
from wattledger import cli
from wattledger.detection import detector
from wattledger.jobs.upload_ingest import get_quarantine_table
from wattledger.plans.catalog import get_query_sql
from wattledger.sources.commits import PartitionedLog
from wattledger.sources.schemas import FINDINGS, READINGS, UPLOADS
from wattledger.sources.tables import Tables
from wattledger.streaming import alerts, ingest, monitors
from wattledger.streaming.sources import read_parquet_stream, replay_table


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", [name for name in cli.STREAM_INPUTS if get_query_sql(f"stream_{name}")]
)
def test_stream_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path, name):
    input_tables = cli.STREAM_INPUTS[name]
    output_dir = tmp_path / "output"
    for split in (0, 1):
        for table in input_tables:
            rows = make_arrow_table(table, make_edge_case_tables()[table.name])
            shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
            (tmp_path / table.name).mkdir(exist_ok=True)
            pq.write_table(
                rows.take(shuffled_indices[split::2]),
                tmp_path / table.name / f"{split}.parquet",
            )
        job = cli.build_stream_job(name, Tables(spark, odd_dir), str(output_dir))
        result_df = job.catch_up(
            *[
                read_parquet_stream(spark, table, str(tmp_path / table.name))
                for table in input_tables
            ]
        )
        assert not result_df.isEmpty()
        remove_last_checkpoint_commit(output_dir)
    assert_matches_sql(result_df, get_query_sql(f"stream_{name}"), odd_dir)


def test_invalid_uploads_are_quarantined_once_with_reason(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    job = ingest.UploadIngest(spark, str(tmp_path), tables)
    stream = replay_table(tables, UPLOADS, str(tmp_path))
    job.catch_up(stream)
    remove_last_checkpoint_commit(tmp_path)
    job.catch_up(stream)
    expected = run_sql(get_query_sql("upload_ingest"), odd_dir).filter(
        pc.field("outcome") != "loaded"
    )
    quarantined_df = (
        get_quarantine_table(spark, str(tmp_path))
        .read()
        .selectExpr("upload_id", "reason AS outcome")
    )
    assert_same_rows(quarantined_df.toArrow(), expected.select(quarantined_df.columns))


def test_running_stream_updates_result_after_each_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job = monitors.HourlyEnergyMonitor(spark, str(tmp_path / "hours"))
    snapshots = []
    landing_dir.mkdir()
    query = job.start(read_parquet_stream(spark, READINGS, str(landing_dir)))
    try:
        for batch_index, kwh_values in enumerate([[1], [1, 2]]):
            pq.write_table(
                make_arrow_table(READINGS, make_reading_series(1, kwh_values)),
                landing_dir / ".partial",
            )
            (landing_dir / ".partial").rename(landing_dir / f"{batch_index}.parquet")
            query.processAllAvailable()
            snapshots += collect_tuples(job.result(), "readings", "total_kwh")
    finally:
        query.stop()
    assert snapshots == [(1, 1), (2, 3)]


def test_hourly_energy_recovers_from_crash_between_table_commits(
    spark, odd_dir, tmp_path
):
    job = monitors.HourlyEnergyMonitor(spark, str(tmp_path))
    stream = replay_table(Tables(spark, odd_dir), READINGS, str(tmp_path), batches=2)
    job.start(stream, availableNow=True).awaitTermination()
    Path(job.table.log.path, job.table.log.commits()[-1], "_SUCCESS").unlink()
    remove_last_checkpoint_commit(tmp_path)
    assert_matches_sql(
        job.catch_up(stream), get_query_sql("stream_hourly_energy"), odd_dir
    )


@pytest.mark.parametrize("stored", [False, True], ids=["one file", "monthly store"])
def test_replay_delivers_rows_exactly_once_across_batches(
    spark, odd_dir, tmp_path, stored
):
    tables = raw_tables = Tables(spark, odd_dir)
    if stored:
        tables = Tables(spark, str(tmp_path / "store"))
        tables.write(READINGS, raw_tables.readings)
    writer = replay_table(tables, READINGS, str(tmp_path / "work")).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(
        str(tmp_path / "copy"), checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert (tmp_path / "work").exists() != stored
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "copy")).toArrow(),
        raw_tables.readings.toArrow(),
    )


def test_replay_batch_count_scales_with_table_size(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    stream = replay_table(
        tables,
        READINGS,
        str(tmp_path),
        batch_bytes=Path(tables.path(READINGS)).stat().st_size // 6,
    )
    query = (
        stream.writeStream.format("noop")
        .trigger(availableNow=True)
        .start(checkpointLocation=f"{tmp_path}/c")
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        sum(batch_sizes) == tables.readings.count()
        and max(batch_sizes) <= sum(batch_sizes) / 6
    )


def test_small_late_batch_scans_only_affected_partitions(spark, tmp_path, monkeypatch):
    daily_rows = make_reading_series(1, [1] * 9, step=timedelta(days=1))
    history_df = make_dataframe(
        spark,
        READINGS,
        [{**row, "reading_id": n * 10**6} for n, row in enumerate(daily_rows)],
    )
    late_findings_df = make_dataframe(
        spark, FINDINGS, [{"reading_id": 0}, {"reading_id": 8 * 10**6}]
    )
    monitor = monitors.HourlyEnergyMonitor(spark, f"{tmp_path}/a")
    enricher = alerts.FindingEnricher(spark, f"{tmp_path}/b")
    monitor.write(monitor.transform(history_df), "first")
    enricher.write(enricher.transform(late_findings_df.limit(0), history_df), "first")

    scanned_folders = []
    original_scan = PartitionedLog._scan
    monkeypatch.setattr(
        PartitionedLog,
        "_scan",
        lambda log, folders: scanned_folders.extend(folders)
        or original_scan(log, folders),
    )
    monitor.write(monitor.transform(history_df.filter("reading_id = 2000000")), "late")
    enricher.write(enricher.transform(late_findings_df, history_df.limit(0)), "late")
    scanned_partitions = [
        folder.rpartition("=")[2] for folder in scanned_folders if "first" in folder
    ]
    assert scanned_partitions == ["2024-01-03", "0", "60"]
    assert (monitor.result().count(), enricher.result().count()) == (9, 2)


def test_streaming_scores_match_batch_detector(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    job = alerts.AnomalyScorer(spark, str(tmp_path))
    history_df = tables.readings.filter("building_id <> 1 OR reading_id % 50 = 0")
    stream = replay_table(tables, READINGS, str(tmp_path))
    job.train(history_df)
    job.catch_up(stream)
    remove_last_checkpoint_commit(tmp_path)
    job.train(history_df.limit(0))
    scores_df = job.catch_up(stream)

    assert (
        scores_df.count() == tables.readings.filter("building_id IS NOT NULL").count()
    )
    assert scores_df.filter("is_scored AND building_id = 1").isEmpty()
    assert scores_df.filter(
        "NOT is_scored AND coalesce(score, threshold, anomaly) IS NOT NULL"
    ).isEmpty()
    batch_scores_df = detector.detect_anomalies(history_df).filter("score IS NOT NULL")
    modelled_buildings_df = (
        batch_scores_df.groupBy("building_id").count().filter("count >= 256")
    )
    columns = ["reading_id", "score", "anomaly"]
    expected = (
        batch_scores_df.join(modelled_buildings_df, "building_id")
        .select(*columns)
        .toArrow()
    )
    assert expected.num_rows > 5000
    assert_same_rows(scores_df.filter("is_scored").select(*columns).toArrow(), expected)
