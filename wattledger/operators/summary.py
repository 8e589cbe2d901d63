"""Portfolio-level summary metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import make_struct, combine_single_rows
from wattledger.functions import exact, ratings
from wattledger.operators import usage
from wattledger.operators.billing import FLAT_RATES, Rates, join_building_names
from wattledger.operators.efficiency import metered_kpi_columns

# Maps each executive summary label to its source column.
SUMMARY_LINES = {
    "Total Buildings": "total_buildings",
    "Total Energy Readings": "total_readings",
    "Total Anomalies Detected": "total_anomalies",
    "Average Load Factor (%)": "avg_load_factor_percent",
    "Highest Consumption Building": "top_building_name",
    "Total Annual Bill (€)": "total_annual_bill_eur",
    "Forecast Next 48h (kWh)": "forecast_kwh",
    "Report Generated": "generated_at",
}


def executive_summary(
    *,
    buildings: DataFrame,
    readings: DataFrame,
    findings: DataFrame,
    forecasts: DataFrame,
    usage_years: DataFrame,
    peak_years: DataFrame,
    rates: Rates = FLAT_RATES,
) -> DataFrame:
    """Return one row with row counts, mean load factor, top consumer, latest year's bills and forecast energy.

    ``usage_years`` is read twice and should be checkpointed. Stored forecasts hold the energy of one
    reading interval for each hour, so the forecast total is scaled up to full hours.
    """
    total_kwh = F.col("total_kwh")
    consumption_sort_key = F.when(
        total_kwh.isNotNull(), F.struct(-total_kwh, "building_id")
    )
    efficiency = join_building_names(usage.combine(usage_years), buildings).agg(
        exact.mean2(metered_kpi_columns()["load_factor_percent"]).alias(
            "avg_load_factor_percent"
        ),
        F.min_by("building_id", consumption_sort_key).alias("top_building_id"),
        F.min_by("building_name", consumption_sort_key).alias("top_building_name"),
    )
    latest_bills = (
        join_building_names(
            usage_years.join(peak_years, ["building_id", "year"]), buildings
        )
        .groupBy(F.col("year").alias("bill_year"))
        .agg(
            exact.round2(F.sum(rates.bill(total_kwh, "billed_kw"))).alias(
                "total_annual_bill_eur"
            )
        )
        .orderBy(F.desc("bill_year"))
        .limit(1)
    )
    forecast_kwh = exact.ratio2(
        F.sum("forecast_energy_kwh"), F.lit(ratings.INTERVAL_HOURS)
    )
    return combine_single_rows(
        buildings.agg(F.count("*").alias("total_buildings")),
        readings.agg(F.count("*").alias("total_readings")),
        findings.agg(F.count("*").alias("total_anomalies")),
        efficiency,
        latest_bills,
        forecasts.agg(forecast_kwh.alias("forecast_kwh")),
    )


def summary_lines(summary: DataFrame, now: datetime) -> DataFrame:
    """Unpivot an :func:`executive_summary` into report rows with a ``metric`` and a string ``value``."""
    lines = [
        make_struct(
            position=position, metric=metric, value=F.col(column_name).cast("string")
        )
        for position, (metric, column_name) in enumerate(SUMMARY_LINES.items(), start=1)
    ]
    timestamped = summary.withColumn("generated_at", F.lit(f"{now:%Y-%m-%d %H:%M}"))
    return timestamped.select(F.inline(F.array(*lines)))
