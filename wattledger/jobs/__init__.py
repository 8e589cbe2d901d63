"""Batch jobs that read tables from an input directory and write results to an output directory.

Each exposes ``run(spark, input_dir, output_dir)``, which returns its main result as written.
All jobs are safe to rerun after an interruption.
"""

from wattledger.jobs import (
    actual_vs_forecast,
    anomaly_detection,
    business_questions,
    exploration,
    forecast_retraining,
    kpi_analysis,
    load_forecast,
    monthly_totals,
    peak_log,
    portfolio_refresh,
    readings_upsert,
    report_export,
    store_load,
    upload_ingest,
)

__all__ = [
    "actual_vs_forecast",
    "anomaly_detection",
    "business_questions",
    "exploration",
    "forecast_retraining",
    "kpi_analysis",
    "load_forecast",
    "monthly_totals",
    "peak_log",
    "portfolio_refresh",
    "readings_upsert",
    "report_export",
    "store_load",
    "upload_ingest",
]
