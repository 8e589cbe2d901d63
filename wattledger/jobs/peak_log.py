"""Derive a peaks table from meter readings, for billing when the utility does not supply one."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.operators.constraints import conform
from wattledger.operators.peaks import daily_peak_events
from wattledger.sources.reports import write_report
from wattledger.sources.schemas import PEAKS
from wattledger.sources.tables import Tables

FIGURES = ("energy_kwh", "demand_kw", "cost_impact_eur")


def run(
    spark: SparkSession, input_dir: str, output_dir: str, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Return every building's daily peak events, and write them for :func:`read_metered_peaks`.

    Each run recomputes all events, so late-arriving and corrected readings are included.
    """
    daily_peaks = daily_peak_events(Tables(spark, input_dir).readings, rates=rates)
    events = write_report(daily_peaks, f"{output_dir}/peak_events")
    cast_events = events.withColumns(
        {name: F.col(name).try_cast(PEAKS.types[name]) for name in FIGURES}
    )
    _get_peak_log_tables(spark, output_dir).write(
        PEAKS, conform(cast_events, PEAKS, datetime.now())
    )
    return events


def read_metered_peaks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the peak events in the peaks table schema expected by the billing operators.

    Values that overflow their column type are null here; the ``peak_events`` report has the full values.
    """
    return _get_peak_log_tables(spark, output_dir).peaks


def _get_peak_log_tables(spark: SparkSession, output_dir: str) -> Tables:
    # Use a separate directory so the log can never overwrite the utility's table.
    return Tables(spark, f"{output_dir}/peak_log")
