"""Compute the four efficiency KPIs, rank the buildings by them, and report monthly trends."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import billing, consumption, efficiency, usage
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.reports import write_reports
from wattledger.sources.tables import Tables


def run(
    spark: SparkSession, input_dir: str, output_dir: str, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Write eight tables from a single scan of the readings, and return the ranking."""
    tables = Tables(spark, input_dir)
    buildings, peaks = tables.buildings, tables.peaks
    monthly_usage = checkpoint(usage.aggregate_by_month(tables.readings))
    totals = usage.combine(monthly_usage)
    kpis = efficiency.building_kpis(totals, peaks, buildings, rates)
    reports = {
        "energy_use_intensity": lambda: efficiency.energy_use_intensity(
            totals, buildings
        ),
        "peak_demand": lambda: efficiency.peak_demand_by_building(
            totals, buildings, rates
        ),
        "load_factor": lambda: efficiency.load_factor(totals, buildings),
        "demand_share": lambda: billing.demand_share_all_time(
            totals, peaks, buildings, rates
        ),
        "ranking": lambda: efficiency.composite_ranking(kpis),
        "monthly_consumption": lambda: consumption.monthly_consumption(
            monthly_usage, buildings
        ),
        "top_building_trends": lambda: consumption.top_building_trends(
            monthly_usage, buildings
        ),
        "kpi_summary": lambda: efficiency.kpi_summary(kpis),
    }
    return write_reports(spark, reports, output_dir)["ranking"]
