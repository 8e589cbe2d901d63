"""Command-line interface to list and run queries, batch jobs, streams and database extracts."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattledger import jobs
from wattledger.plans.catalog import QUERIES
from wattledger.session import build_session
from wattledger.sources.database import Database
from wattledger.sources.reports import FORMAT_OPTIONS, save
from wattledger.sources.schemas import FINDINGS, READINGS, UPLOADS
from wattledger.sources.tables import Tables
from wattledger.streaming import alerts, ingest, monitors
from wattledger.streaming.job import StreamJob
from wattledger.streaming.sources import read_parquet_stream

JOBS = {
    "store_load": jobs.store_load.run,
    "cluster": jobs.store_load.cluster,
    "upload_ingest": jobs.upload_ingest.run,
    "readings_upsert": jobs.readings_upsert.run,
    "monthly_totals": jobs.monthly_totals.run,
    "peak_log": jobs.peak_log.run,
    "business_questions": jobs.business_questions.run,
    "exploration": jobs.exploration.run,
    "forecast_fit": jobs.load_forecast.fit,
    "load_forecast": jobs.load_forecast.run,
    "forecast_retraining": jobs.forecast_retraining.run,
    "anomaly_detection": jobs.anomaly_detection.run,
    "report_export": jobs.report_export.run,
    "kpi_analysis": jobs.kpi_analysis.run,
    "actual_vs_forecast": jobs.actual_vs_forecast.run,
    "portfolio_refresh": jobs.portfolio_refresh.run,
}

JOBS_BY_BUILDING = [
    name
    for name, job in JOBS.items()
    if "building_ids" in inspect.signature(job).parameters
]

READING_MONITORS = {
    "hourly_energy": monitors.HourlyEnergyMonitor,
    "demand_charges": monitors.DemandChargeMonitor,
    "load_factor": monitors.SlidingLoadFactorMonitor,
    "silent_meters": monitors.SilentMeterMonitor,
}

# Source tables that each streaming job reads from the landing directory.
STREAM_INPUTS = {
    **dict.fromkeys(
        [*READING_MONITORS, "forecast_alerts", "anomaly_scores"], (READINGS,)
    ),
    "finding_context": (FINDINGS, READINGS),
    "upload_ingest": (UPLOADS,),
}


def build_stream_job(name: str, tables: Tables, output_dir: str) -> StreamJob:
    """Build the named streaming job, using ``tables`` for any static inputs or training data."""
    spark = tables.spark
    match name:
        case "upload_ingest":
            return ingest.UploadIngest(spark, output_dir, tables)
        case "forecast_alerts":
            return alerts.ForecastAlerts(spark, output_dir, lambda: tables.forecasts)
        case "finding_context":
            return alerts.FindingEnricher(spark, output_dir)
        case "anomaly_scores":
            job = alerts.AnomalyScorer(spark, output_dir)
            job.train(tables.readings)
            return job
    return READING_MONITORS[name](spark, output_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    result_df = QUERIES[args.name](spark, args.input_dir)
    if args.where:
        result_df = result_df.filter(args.where)
    if not args.output:
        return result_df
    save(result_df, args.output, args.format)
    return None


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_kwargs = {"building_ids": args.buildings} if args.buildings else {}
    return JOBS[args.name](spark, args.input_dir, args.output_dir, **job_kwargs)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = build_stream_job(args.name, Tables(spark, args.input_dir), args.output_dir)
    streams = [
        read_parquet_stream(
            spark, table, f"{args.landing_dir}/{table.name}", args.files_per_batch
        )
        for table in STREAM_INPUTS[args.name]
    ]
    if not args.every:
        return job.catch_up(*streams)
    job.start(*streams, processingTime=args.every).awaitTermination()
    return job.result()


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = json.loads(args.options.read_text()) if args.options else {}
    return jobs.database_extract.run(
        spark, Database(args.url, options), args.output_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wattledger", description="Building-energy analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what each is for")
    tables_help = "folder with a <table>.parquet for each table"

    query_parser = subparsers.add_parser(
        "query", help="show a query's first rows, or write all of them"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("input_dir", help=tables_help)
    query_parser.add_argument(
        "--where", help="an SQL condition on the result, such as 'building_id = 31'"
    )
    query_parser.add_argument("--output", help="a new folder for the whole result")
    query_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    query_parser.set_defaults(run=_run_query)

    job_parser = subparsers.add_parser("job", help="run a batch job")
    job_parser.add_argument("name", choices=JOBS)
    job_parser.add_argument("input_dir", help=tables_help)
    job_parser.add_argument("output_dir")
    buildings_help = f"read only these buildings; for {', '.join(JOBS_BY_BUILDING)}"
    job_parser.add_argument(
        "--buildings", type=int, nargs="+", metavar="ID", help=buildings_help
    )
    job_parser.set_defaults(run=_run_job)

    stream_parser = subparsers.add_parser(
        "stream", help="process files that have landed since the last run"
    )
    stream_parser.add_argument("name", choices=STREAM_INPUTS)
    stream_parser.add_argument("input_dir", help=tables_help)
    stream_parser.add_argument(
        "landing_dir", help="folder in whose <table>/ new Parquet files arrive"
    )
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(run=_run_stream)

    extract_parser = subparsers.add_parser(
        "extract", help="copy the tables out of a database"
    )
    extract_parser.add_argument("url", help="JDBC URL")
    extract_parser.add_argument("output_dir")
    extract_parser.add_argument(
        "--options", type=Path, help="JSON file of JDBC options, such as the login"
    )
    extract_parser.set_defaults(run=_run_extract)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "job" and args.buildings and args.name not in JOBS_BY_BUILDING:
        parser.error(f"{args.name} always covers all buildings")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    result_df = args.run(build_session(f"wattledger {args.command}"), args)
    if result_df is not None:
        result_df.show(truncate=40)
