"""Generate fifteen standard business reports on reliability, efficiency, cost and waste."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import (
    billing,
    consumption,
    efficiency,
    findings,
    profile,
    quality,
    usage,
)
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.reports import write_reports
from wattledger.sources.schemas import COUNTED_TABLES
from wattledger.sources.tables import Tables


def run(
    spark: SparkSession, input_dir: str, output_dir: str, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Write each report to a separate table, and return their names and row counts."""
    tables = Tables(spark, input_dir)
    readings = tables.readings
    buildings = tables.buildings
    yearly_usage = checkpoint(usage.aggregate_by_year(readings))
    totals = usage.combine(yearly_usage)
    yearly_peaks = checkpoint(billing.yearly_peaks(tables.peaks))
    reports = {
        "table_row_counts": lambda: quality.table_row_counts(
            tables.by_name(COUNTED_TABLES)
        ),
        "orphaned_readings": lambda: quality.orphaned_readings(readings, buildings),
        "reading_coverage": lambda: profile.reading_coverage(
            profile.building_periods(readings)
        ),
        "load_factor": lambda: efficiency.load_factor(totals, buildings),
        "peak_demand_by_building": lambda: efficiency.peak_demand_by_building(
            totals, buildings, rates
        ),
        "waste_events": lambda: findings.waste_events(tables.findings, buildings),
        "energy_by_building_type": lambda: consumption.energy_by_building_type(
            totals, buildings
        ),
        "monthly_demand_charges": lambda: billing.monthly_demand_charges(
            tables.peaks, rates=rates
        ),
        "annual_demand_charges": lambda: billing.annual_demand_charges(
            yearly_peaks, buildings, rates
        ),
        "demand_charge_yoy": lambda: billing.demand_charge_yoy(
            yearly_peaks, buildings, rates
        ),
        "annual_bill": lambda: billing.annual_bill(
            yearly_usage, yearly_peaks, buildings, rates
        ),
        "demand_share_annual": lambda: billing.demand_share_annual(
            yearly_usage, yearly_peaks, buildings, rates
        ),
        "energy_use_intensity": lambda: efficiency.energy_use_intensity(
            totals, buildings
        ),
        "occupancy_vs_energy": lambda: consumption.occupancy_vs_energy(
            totals, buildings
        ),
        "waste_cost_projection": lambda: findings.waste_cost_projection(
            tables.findings, buildings
        ),
    }
    return quality.row_counts(write_reports(spark, reports, output_dir), "report")
