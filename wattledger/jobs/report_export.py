"""Export the eight management reports and the data for two charts.

Each run writes a new numbered version and commits it with a manifest. The latest version with a
manifest is the current export, so readers never see a mix of two runs or a stale report.
"""

import re
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.frames import make_struct
from wattledger.operators import billing, efficiency, extracts, findings, summary, usage
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.scaling.ranking import top_n_per_group
from wattledger.session import run_concurrently
from wattledger.sources import versions
from wattledger.sources.checkpoints import checkpoint, checkpoint_and_aggregate
from wattledger.sources.reports import load, save
from wattledger.sources.tables import Tables

MANIFEST = "manifest"

# Number of most recent readings per building shown in each chart.
FORECAST_CHART_READINGS = 48
ANOMALY_CHART_READINGS = 1_000

ReportBuilders = dict[str, Callable[[], DataFrame]]


def get_latest_export_dir(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest completed export, if any."""
    return versions.get_latest_version(spark, output_dir, MANIFEST)


def folder_name(title: str) -> str:
    """Convert a report title to its directory name within an export version."""
    return "_".join(re.findall(r"[a-z0-9]+", title.lower().replace("%", "share")))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    forecasts: DataFrame | None = None,
    file_format: str = "csv",
    rates: Rates = FLAT_RATES,
) -> DataFrame:
    """Write a new export version and return its manifest. Empty reports are listed but not written.

    If given, ``forecasts`` overrides the forecasts table in ``input_dir``.
    """
    tables = Tables(spark, input_dir)
    version_dir = versions.get_next_version_dir(spark, output_dir)
    reports, charts = _make_export_builders(
        tables, tables.forecasts if forecasts is None else forecasts, rates
    )
    builders = reports | charts

    def export_report(title: str) -> int:
        df, row_count = checkpoint_and_aggregate(builders[title](), F.count("*"))
        if row_count:
            save(df, f"{version_dir}/{folder_name(title)}", file_format)
        return row_count

    row_counts = run_concurrently(
        spark, *[partial(export_report, title) for title in builders]
    )
    manifest_entries = [
        make_struct(
            position=position,
            report=title,
            row_count=F.lit(count).cast("long"),
            written=count > 0,
        )
        for position, (title, count) in enumerate(zip(reports, row_counts), start=1)
    ]
    manifest = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*manifest_entries))
    )
    save(manifest, f"{version_dir}/{MANIFEST}")
    return load(spark, f"{version_dir}/{MANIFEST}", manifest.schema)


def _make_export_builders(
    tables: Tables, forecasts: DataFrame, rates: Rates
) -> tuple[ReportBuilders, ReportBuilders]:
    """Checkpoint the four shared inputs, and return the ordered report builders and the chart builders."""
    readings = tables.readings
    buildings = tables.buildings
    logged_findings = tables.findings
    usage_years, peak_years, forecast_sample, overlay = run_concurrently(
        tables.spark,
        lambda: checkpoint(usage.aggregate_by_year(readings)),
        lambda: checkpoint(billing.yearly_peaks(tables.peaks)),
        lambda: checkpoint(extracts.earliest_forecasts(forecasts)),
        lambda: checkpoint(
            findings.anomaly_overlay(readings, logged_findings, ANOMALY_CHART_READINGS)
        ),
    )
    order_cols = ["reading_ts", "reading_id"]

    def build_executive_summary() -> DataFrame:
        metrics = summary.executive_summary(
            buildings=buildings,
            readings=readings,
            findings=logged_findings,
            forecasts=forecasts,
            usage_years=usage_years,
            peak_years=peak_years,
            rates=rates,
        )
        return summary.summary_lines(metrics, datetime.now())

    def build_forecast_chart() -> DataFrame:
        latest = top_n_per_group(
            overlay,
            ["building_id"],
            order_cols,
            FORECAST_CHART_READINGS,
            descending=True,
        )
        series = extracts.actual_and_forecast_series(latest, forecast_sample)
        return series.orderBy("building_id", "series", "ds", "row_id")

    reports = {
        "Executive Summary": build_executive_summary,
        "Load Factor Ranking": lambda: efficiency.load_factor(
            usage.combine(usage_years), buildings
        ),
        "Peak Demand (Top 10)": lambda: billing.top_peak_events(
            tables.peaks, buildings, rates=rates
        ),
        "Anomaly Summary": lambda: findings.waste_events(logged_findings, buildings),
        "Annual Demand Charges": lambda: billing.annual_demand_charges(
            peak_years, buildings, rates
        ),
        "Total Annual Bill": lambda: billing.annual_bill(
            usage_years, peak_years, buildings, rates
        ),
        "Forecast Sample (48h)": lambda: forecast_sample.orderBy(
            "building_id", "forecast_timestamp", "forecast_id"
        ),
        "Demand Charge %": lambda: billing.demand_share_annual(
            usage_years, peak_years, buildings, rates
        ),
    }
    charts = {
        "Forecast Chart": build_forecast_chart,
        "Anomaly Chart": lambda: overlay.orderBy("building_id", *order_cols),
    }
    return reports, charts
