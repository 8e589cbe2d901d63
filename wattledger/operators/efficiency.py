"""Building efficiency KPIs and rankings.

``usage`` is always the output of :func:`wattledger.operators.usage.aggregate_by_building`. Only
registered buildings are reported, and buildings with the same name are reported separately.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import (
    aggregate_to_rows,
    filter_not_null,
    alias_columns,
    make_struct,
)
from wattledger.functions import clock, exact, ratings
from wattledger.functions.exact import mean2, ratio2, round2
from wattledger.operators.billing import (
    FLAT_RATES,
    Rates,
    all_time_peaks,
    join_building_names,
)
from wattledger.scaling.ranking import get_latest_rows, add_row_numbers

# The weight of each KPI in the composite score; a lower score ranks higher.
RANKING_WEIGHTS = {
    "load_factor_percent": Decimal("0.3"),
    "eui_kwh_per_m2": Decimal("0.3"),
    "peak_demand_kw": Decimal("0.2"),
    "demand_percentage": Decimal("0.2"),
}

# Maps display labels in the KPI summary to column names.
KPI_LABELS = {
    "EUI": "eui_kwh_per_m2",
    "Peak Demand": "peak_demand_kw",
    "Load Factor": "load_factor_percent",
    "Demand Charge %": "demand_percentage",
}

# (action, KPI used to select the target building, whether higher is worse), in priority order.
AUDIT_ACTIONS = (
    ("Energy Audit", "eui_kwh_per_m2", True),
    ("Peak Demand Reduction", "peak_demand_kw", True),
    ("Load Factor Improvement", "load_factor_percent", False),
)


def metered_kpi_columns() -> dict[str, Column]:
    """Return expressions for the three KPIs that depend only on usage totals and floor area."""
    kwh_at_peak = ratings.energy_at_peak(F.col("max_kw"), F.col("readings"))
    return {
        "load_factor_percent": ratings.load_factor_percent(
            F.col("total_kwh"), kwh_at_peak
        ),
        "eui_kwh_per_m2": ratio2("total_kwh", "floor_area_m2"),
        "peak_demand_kw": round2("max_kw"),
    }


def load_factor(
    usage: DataFrame,
    buildings: DataFrame,
    interval_hours: Decimal = ratings.INTERVAL_HOURS,
) -> DataFrame:
    """Compute each building's load factor and efficiency rating, lowest load factor first."""
    total_kwh = F.col("total_kwh")
    kwh_at_peak = ratings.energy_at_peak(
        F.col("max_kw"), F.col("readings"), interval_hours
    )
    load_factors = usage.select(
        "building_id",
        round2(total_kwh).alias("total_kwh"),
        round2("max_kw").alias("peak_demand"),
        ratio2("demand_sum", "demand_values").alias("avg_demand"),
        F.col("readings").alias("total_intervals"),
        F.round(F.col("readings") * F.lit(interval_hours))
        .cast("long")
        .alias("total_hours"),
        ratings.load_factor_percent(total_kwh, kwh_at_peak).alias(
            "load_factor_percent"
        ),
        ratings.load_factor_rating(total_kwh, kwh_at_peak).alias("efficiency_rating"),
    )
    return join_building_names(load_factors, buildings).orderBy(
        F.asc_nulls_last("load_factor_percent"), "building_id"
    )


def peak_demand_by_building(
    usage: DataFrame, buildings: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Return each building's maximum demand reading and its monthly charge, highest first."""
    peaks = usage.select(
        "building_id",
        F.col("max_kw").alias("max_demand_kw"),
        round2("max_kw").alias("peak_demand_kw"),
        rates.demand_charge("max_kw").alias("peak_demand_cost_eur"),
    )
    return join_building_names(peaks, buildings).orderBy(
        F.desc("max_demand_kw"), "building_id"
    )


def energy_use_intensity(usage: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute each building's all-time energy use per square metre (EUI), highest first."""
    return (
        usage.join(buildings, "building_id")
        .select(
            "building_id",
            "building_name",
            "building_type",
            "floor_area_m2",
            round2("total_kwh").alias("total_kwh"),
            ratio2("total_kwh", "floor_area_m2").alias("eui_kwh_per_m2"),
        )
        .orderBy(F.desc("eui_kwh_per_m2"), "building_id")
    )


def annual_energy_intensity(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Compute EUI per building and year, both as measured and annualized from the covered hours.

    Covered 15-minute intervals are encoded as one bitmask per half day, which allows partial
    aggregation across meters before the shuffle.
    """
    interval_index = F.when(
        F.isnotnull("energy_kwh"),
        clock.time_bucket_index("reading_ts", clock.QUARTER_HOUR),
    )
    interval_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (interval_index % 48).cast("int")
    )
    half_day = clock.DAY // 2
    annual_usage = (
        filter_not_null(readings, "building_id")
        .groupBy(
            "building_id", clock.time_bucket_index("reading_ts", half_day).alias("slot")
        )
        .agg(
            exact.total("energy_kwh").alias("kwh"),
            F.bit_count(F.bit_or(interval_mask)).alias("quarters"),
        )
        .groupBy(
            "building_id",
            F.year(clock.time_bucket_start("slot", half_day)).alias("year"),
        )
        .agg(
            exact.total("kwh").alias("kwh"),
            F.zeroifnull(F.sum("quarters")).cast("int").alias("quarters"),
        )
    )
    covered_hours = F.col("quarters") * F.lit(ratings.INTERVAL_HOURS)
    hours_in_year = 24 * F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    return (
        annual_usage.join(buildings, "building_id")
        .select(
            "building_id",
            "building_name",
            "building_type",
            "year",
            "floor_area_m2",
            round2("kwh").alias("total_kwh"),
            round2(covered_hours).alias("covered_hours"),
            ratio2("kwh", "floor_area_m2").alias("eui_kwh_per_m2"),
            ratio2(
                F.col("kwh") * hours_in_year, F.col("floor_area_m2") * covered_hours
            ).alias("annualized_kwh_per_m2"),
        )
        .orderBy(F.desc("annualized_kwh_per_m2"), "building_id", "year")
    )


def building_kpis(
    usage: DataFrame, peaks: DataFrame, buildings: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Compute all four rounded KPIs per building; ``has_peaks`` flags those with a recorded peak."""
    billed_peaks = all_time_peaks(peaks).withColumn("has_peaks", F.lit(True))
    return (
        usage.join(buildings, "building_id")
        .join(billed_peaks, "building_id", "left")
        .select(
            "building_id",
            "building_name",
            *alias_columns(metered_kpi_columns()),
            rates.demand_share("total_kwh", "billed_kw").alias("demand_percentage"),
            F.col("has_peaks").isNotNull().alias("has_peaks"),
        )
    )


def composite_ranking(
    kpis: DataFrame, weights: Mapping[str, Decimal] = RANKING_WEIGHTS
) -> DataFrame:
    """Rank buildings with peaks by the weighted sum of their :func:`building_kpis`, lowest first."""
    score = sum(F.col(kpi) * F.lit(weight) for kpi, weight in weights.items())
    scored = (
        kpis.filter("has_peaks")
        .drop("has_peaks")
        .withColumn("composite_score", score.cast("decimal(18,3)"))
    )
    order_by = [F.asc_nulls_last("composite_score"), "building_id"]
    return (
        add_row_numbers(scored, [], order_by, "rank")
        .select("rank", *scored.columns)
        .orderBy("rank")
    )


def kpi_summary(kpis: DataFrame) -> DataFrame:
    """Compute the minimum, maximum and unweighted mean of each KPI in :func:`building_kpis`."""
    summaries = [
        make_struct(
            kpi=label, minimum=F.min(kpi), maximum=F.max(kpi), average=mean2(kpi)
        )
        for label, kpi in KPI_LABELS.items()
    ]
    return aggregate_to_rows(kpis, summaries)


def audit_priorities(
    usage: DataFrame, buildings: DataFrame, within: Sequence[str] = ("city",)
) -> DataFrame:
    """Select the worst-performing building per audit action, grouped by the ``within`` columns.

    If ``within`` is empty, the whole portfolio is one group. Ties are broken by lowest building id.
    """
    kpis = metered_kpi_columns()
    actions = [
        make_struct(
            priority=priority,
            action_name=action,
            kpi_value=kpis[kpi],
            direction=-1 if higher_is_worse else 1,
        )
        for priority, (action, kpi, higher_is_worse) in enumerate(
            AUDIT_ACTIONS, start=1
        )
    ]
    sort_key = F.struct(F.col("kpi_value") * F.col("direction"), "building_id")
    worst_building = F.min_by(
        F.struct("building_id", "building_name", "kpi_value"), sort_key
    )
    candidates = usage.join(
        filter_not_null(buildings, "building_id", *within), "building_id"
    ).select(*within, "building_id", "building_name", F.inline(F.array(*actions)))
    return (
        filter_not_null(candidates, "kpi_value")
        .groupBy(*within, "priority", "action_name")
        .agg(worst_building.alias("target"))
        .select(*within, "priority", "action_name", "target.*")
    )


def installed_capacity_utilization(
    usage: DataFrame, buildings: DataFrame, site_records: DataFrame
) -> DataFrame:
    """Compute peak utilization of installed capacity and kWh per occupant from the latest site record."""
    installed_kw = (
        F.col("lighting_power_kw")
        + F.col("equipment_power_kw")
        + F.col("hvac_capacity_kw")
    )
    sites = site_records.select(
        "building_id",
        "metadata_id",
        "number_of_occupants",
        installed_kw.cast("decimal(18,3)").alias("installed_kw"),
    )
    return (
        usage.join(buildings, "building_id", "left_semi")
        .join(
            get_latest_rows(sites, ["building_id"], "metadata_id"),
            "building_id",
            "left",
        )
        .select(
            "building_id",
            "installed_kw",
            F.col("max_kw").alias("max_demand_kw"),
            ratio2(F.col("max_kw") * 100, "installed_kw").alias("capacity_use_percent"),
            ratio2("total_kwh", "number_of_occupants").alias("kwh_per_occupant"),
        )
    )
