"""Energy consumption patterns by building and time period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.functions.clock import QUARTER_HOUR
from wattledger.functions.exact import round2
from wattledger.operators.billing import join_building_names
from wattledger.operators.meters import pack_quarter_hours
from wattledger.scaling.ranking import rank_top_n
from wattledger.sources.schemas import METER_KEYS


def top_buildings(usage: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` buildings by unrounded total energy."""
    totals = filter_not_null(usage, "total_kwh").select("building_id", "total_kwh")
    return totals.orderBy(F.desc("total_kwh"), "building_id").limit(n)


def energy_by_building_type(usage: DataFrame, buildings: DataFrame) -> DataFrame:
    """Sum energy per building type, largest first. Types are grouped by exact string match."""
    return (
        usage.join(buildings, "building_id")
        .groupBy("building_type")
        .agg(round2(F.sum("total_kwh")).alias("total_energy"))
        .orderBy(F.desc("total_energy"), "building_type")
    )


def occupancy_vs_energy(usage: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return each building's occupancy rate and total energy, largest consumer first."""
    total_energy = round2("total_kwh").alias("total_energy")
    return (
        usage.join(buildings, "building_id")
        .select("building_id", "building_name", "occupancy_rate", total_energy)
        .orderBy(F.desc("total_energy"), "building_id")
    )


def _labelled_months(monthly_usage: DataFrame) -> DataFrame:
    return monthly_usage.select(
        "building_id",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        clock.month_label("month_start").alias("month_year"),
        round2("total_kwh").alias("monthly_kwh"),
    )


def monthly_consumption(monthly_usage: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return energy per building and calendar month, ordered by building name and date."""
    monthly_totals = join_building_names(_labelled_months(monthly_usage), buildings)
    return monthly_totals.orderBy("building_name", "year", "month", "building_id")


def top_building_trends(
    monthly_usage: DataFrame, buildings: DataFrame, n: int = 5
) -> DataFrame:
    """Return monthly energy for the top ``n`` buildings by sum of rounded monthly totals.

    Monthly rows are collected into an array per building before ranking to avoid a second scan.
    """
    month_struct = F.struct("year", "month", "month_year", "monthly_kwh")
    histories = (
        _labelled_months(monthly_usage)
        .groupBy("building_id")
        .agg(
            F.zeroifnull(F.sum("monthly_kwh")).alias("total_kwh"),
            F.sort_array(F.collect_list(month_struct)).alias("months"),
        )
    )
    top_consumers = rank_top_n(
        join_building_names(histories, buildings),
        [F.desc("total_kwh"), "building_id"],
        n,
    )
    return top_consumers.select(
        "rank", "building_id", "building_name", F.inline("months")
    )


def coincident_peaks(readings: DataFrame) -> DataFrame:
    """Find each month's 15-minute interval of peak portfolio demand and each building's share.

    Uses the maximum demand per meter and interval to avoid double-counting duplicate readings.
    """
    valid_readings = filter_not_null(readings, "building_id", "demand_kw")
    interval_start = clock.time_bucket_start("slot", QUARTER_HOUR)
    peaks = (
        pack_quarter_hours(
            valid_readings,
            lambda in_interval: F.max(F.when(in_interval, F.col("demand_kw"))),
        )
        .select("first_slot", F.posexplode("values").alias("place", "value"))
        .filter("value IS NOT NULL")
        .groupBy((F.col("first_slot") + F.col("place")).alias("slot"))
        .agg(exact.total("value").alias("portfolio_kw"))
        .groupBy(clock.month_start(interval_start).alias("month_start"))
        .agg(
            F.max_by("slot", F.struct("portfolio_kw", -F.col("slot"))).alias("slot"),
            F.max("portfolio_kw").alias("portfolio_kw"),
        )
    )
    # Safe to broadcast: peaks has one row per calendar month, regardless of portfolio size.
    return (
        valid_readings.withColumn(
            "slot", clock.time_bucket_index("reading_ts", QUARTER_HOUR)
        )
        .join(F.broadcast(peaks), "slot")
        .groupBy(*peaks.columns, *METER_KEYS)
        .agg(F.max("demand_kw").alias("meter_kw"))
        .groupBy(*peaks.columns, "building_id")
        .agg(exact.total("meter_kw").alias("building_kw"))
        .select(
            "month_start",
            "building_id",
            interval_start.alias("peak_start"),
            "portfolio_kw",
            "building_kw",
        )
        .withColumn("share_pct", exact.percent("building_kw", "portfolio_kw"))
    )
