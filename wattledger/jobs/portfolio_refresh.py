"""Run all batch jobs in order against one store, resuming an interrupted run if there is one."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.forecasting.store import get_forecasts_table
from wattledger.jobs import (
    actual_vs_forecast,
    anomaly_detection,
    business_questions,
    exploration,
    kpi_analysis,
    load_forecast,
    report_export,
    store_load,
)
from wattledger.sources.commits import AppendTable
from wattledger.sources.schemas import RECOMMENDATIONS
from wattledger.sources.tables import Tables

logger = logging.getLogger(__name__)

LOG_SCHEMA = "refresh int, position int, job string, result_rows bigint"


def _jobs(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, Callable]:
    """Map each job name to a callable that takes the job's output directory."""
    store_dir = f"{output_dir}/store"

    def load_store(job_dir: str) -> DataFrame:
        counts = store_load.run(spark, input_dir, job_dir)
        Tables(spark, job_dir).write(
            RECOMMENDATIONS, Tables(spark, input_dir).read(RECOMMENDATIONS)
        )
        return counts

    def read_forecasts() -> DataFrame:
        return get_forecasts_table(spark, f"{output_dir}/load_forecast").read()

    return {
        "store": load_store,
        "business_questions": lambda job_dir: business_questions.run(
            spark, store_dir, job_dir
        ),
        "exploration": lambda job_dir: exploration.run(spark, store_dir, job_dir),
        "load_forecast": lambda job_dir: load_forecast.run(spark, store_dir, job_dir),
        "anomaly_detection": lambda job_dir: anomaly_detection.run(
            spark, store_dir, job_dir
        ),
        "report_export": lambda job_dir: report_export.run(
            spark, store_dir, job_dir, read_forecasts()
        ),
        "kpi_analysis": lambda job_dir: kpi_analysis.run(spark, store_dir, job_dir),
        "actual_vs_forecast": lambda job_dir: actual_vs_forecast.run(
            spark, store_dir, job_dir, read_forecasts()
        ),
    }


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Resume the incomplete refresh or start a new one, and return its log.

    Each job writes to a subdirectory named after it and is logged on completion. Downstream jobs
    read the validated store, and those after the forecast job see the new forecasts.
    """
    jobs = _jobs(spark, input_dir, output_dir)
    refresh_log = AppendTable(spark, f"{output_dir}/refresh_log", LOG_SCHEMA)
    completed_refreshes, completed_jobs = divmod(len(refresh_log.commits()), len(jobs))
    refresh_id = completed_refreshes + 1
    for position, (name, job) in list(enumerate(jobs.items(), start=1))[
        completed_jobs:
    ]:
        logger.info(
            "Refresh %d, job %d of %d: %s", refresh_id, position, len(jobs), name
        )
        entry = job(f"{output_dir}/{name}").agg(
            F.lit(refresh_id).alias("refresh"),
            F.lit(position).alias("position"),
            F.lit(name).alias("job"),
            F.count("*").alias("result_rows"),
        )
        refresh_log.append(entry)
    return refresh_log.read().filter(F.col("refresh") == refresh_id).orderBy("position")
