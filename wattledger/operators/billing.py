"""Demand charges and electricity bills at flat rates."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import ColumnOrName, as_column, clock
from wattledger.functions.exact import ratio2, round2
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.ranking import rank_top_n


@dataclass(frozen=True)
class Rates:
    """Flat rates in EUR: ``energy`` per kWh, ``demand`` per kW of monthly peak, ``fixed`` per year."""

    energy: Decimal = Decimal("0.12")
    demand: Decimal = Decimal("15.00")
    fixed: Decimal = Decimal("912.50")

    def energy_cost(self, kwh: ColumnOrName) -> Column:
        return round2(as_column(kwh) * F.lit(self.energy))

    def demand_charge(self, kw: ColumnOrName) -> Column:
        return round2(as_column(kw) * F.lit(self.demand))

    def bill(self, kwh: ColumnOrName, kw: ColumnOrName) -> Column:
        """Return the sum of the rounded energy cost, the rounded demand charge and one fixed fee."""
        return round2(
            self.energy_cost(kwh) + self.demand_charge(kw) + F.lit(self.fixed)
        )

    def demand_share(self, kwh: ColumnOrName, kw: ColumnOrName) -> Column:
        """Return the demand charge as a percentage of :meth:`bill`."""
        return ratio2(self.demand_charge(kw) * 100, self.bill(kwh, kw))


FLAT_RATES = Rates()


def join_building_names(df: DataFrame, buildings: DataFrame) -> DataFrame:
    """Add ``building_name`` after ``building_id``, dropping rows for unregistered buildings."""
    return buildings.select("building_id", "building_name").join(df, "building_id")


def monthly_peaks(peaks: DataFrame) -> DataFrame:
    """Return the highest recorded peak per building and ``month_start`` as ``billed_kw``."""
    return (
        filter_not_null(peaks, "building_id", "peak_date")
        .groupBy("building_id", clock.month_start("peak_date").alias("month_start"))
        .agg(F.max("demand_kw").alias("billed_kw"))
    )


def yearly_peaks(peaks: DataFrame) -> DataFrame:
    """Return the sum of monthly peaks per building and ``year`` as ``billed_kw``."""
    return (
        monthly_peaks(peaks)
        .groupBy("building_id", F.year("month_start").alias("year"))
        .agg(
            F.count("*").cast("int").alias("months_with_peaks"),
            F.sum("billed_kw").alias("billed_kw"),
        )
    )


def all_time_peaks(peaks: DataFrame) -> DataFrame:
    """Return the highest recorded peak per building as ``billed_kw``, including undated peaks."""
    return peaks.groupBy("building_id").agg(F.max("demand_kw").alias("billed_kw"))


def top_peak_events(
    peaks: DataFrame, buildings: DataFrame, n: int = 10, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Return the ``n`` most expensive peak events across registered buildings."""
    building_names = buildings.select("building_id", "building_name")
    matched_peaks = join_lookup(
        filter_not_null(peaks, "demand_kw"),
        building_names,
        ["building_id"],
        spread_by="peak_id",
    )
    events = matched_peaks.select(
        "peak_id",
        "building_id",
        "building_name",
        "peak_date",
        "demand_kw",
        (F.col("demand_kw") * F.lit(rates.demand))
        .cast("decimal(18,3)")
        .alias("demand_charge_eur"),
    )
    return rank_top_n(events, [F.desc("demand_kw"), "peak_id"], n)


def monthly_demand_charges(
    peaks: DataFrame, per_year: bool = False, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Compute monthly demand charges alongside each building's total over all recorded months.

    If ``per_year`` is true, the total is computed per calendar year instead.
    """
    year_partition = [F.year("month_start")] if per_year else []
    total_kw = F.sum("billed_kw").over(
        Window.partitionBy("building_id", *year_partition)
    )
    return monthly_peaks(peaks).select(
        "building_id",
        clock.month_label("month_start").alias("month_year"),
        round2("billed_kw").alias("monthly_peak_kw"),
        rates.demand_charge("billed_kw").alias("monthly_demand_charge_eur"),
        rates.demand_charge(total_kw).alias("annual_demand_charge_eur"),
    )


def annual_demand_charges(
    annual_peaks: DataFrame, buildings: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Compute demand charges per building and year from :func:`yearly_peaks`, largest first."""
    charges = annual_peaks.select(
        "building_id",
        "year",
        "months_with_peaks",
        rates.demand_charge("billed_kw").alias("annual_demand_charge_eur"),
    )
    return join_building_names(charges, buildings).orderBy(
        F.desc("annual_demand_charge_eur"), "building_id", "year"
    )


def demand_charge_yoy(
    annual_peaks: DataFrame, buildings: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Compare each year's demand charge with that of the building's previous recorded year."""
    charge = F.col("annual_demand_charge_eur")
    previous_charge = F.col("previous_year")
    building_window = Window.partitionBy("building_id").orderBy("year")
    changes = (
        annual_peaks.withColumn(
            "annual_demand_charge_eur", rates.demand_charge("billed_kw")
        )
        .select(
            "building_id",
            "year",
            charge,
            F.lag(charge).over(building_window).alias("previous_year"),
        )
        .withColumn(
            "yoy_change_percent",
            ratio2((charge - previous_charge) * 100, previous_charge),
        )
    )
    return join_building_names(changes, buildings).orderBy(
        charge.desc(), "building_id", "year"
    )


def annual_bill(
    annual_usage: DataFrame,
    annual_peaks: DataFrame,
    buildings: DataFrame,
    rates: Rates = FLAT_RATES,
) -> DataFrame:
    """Compute the bill for each building and year with both readings and peaks, largest first.

    The fixed fee is not prorated for partial years.
    """
    bills = annual_usage.join(annual_peaks, ["building_id", "year"]).select(
        "building_id",
        "year",
        rates.energy_cost("total_kwh").alias("energy_cost_eur"),
        rates.demand_charge("billed_kw").alias("demand_charge_eur"),
        round2(F.lit(rates.fixed)).alias("fixed_fees_eur"),
        rates.bill("total_kwh", "billed_kw").alias("total_annual_bill_eur"),
    )
    return join_building_names(bills, buildings).orderBy(
        F.desc("total_annual_bill_eur"), "building_id", "year"
    )


def demand_share_annual(
    annual_usage: DataFrame,
    annual_peaks: DataFrame,
    buildings: DataFrame,
    rates: Rates = FLAT_RATES,
) -> DataFrame:
    """Compute demand charges as a percentage of each annual bill, largest share first."""
    join_keys = ["building_id", "year"]
    usage_with_peaks = annual_usage.join(annual_peaks, join_keys)
    return _demand_shares(
        usage_with_peaks, buildings, join_keys, "demand_percentage_of_bill", rates
    )


def demand_share_all_time(
    usage: DataFrame, peaks: DataFrame, buildings: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Compute the demand share for ranking from total energy, the all-time peak and one fixed fee."""
    usage_with_peaks = usage.join(all_time_peaks(peaks), "building_id")
    return _demand_shares(
        usage_with_peaks, buildings, ["building_id"], "demand_percentage", rates
    )


def _demand_shares(
    usage_with_peaks: DataFrame,
    buildings: DataFrame,
    keys: list[str],
    share_column: str,
    rates: Rates,
) -> DataFrame:
    shares = usage_with_peaks.select(
        *keys,
        rates.energy_cost("total_kwh").alias("energy_cost_eur"),
        rates.demand_charge("billed_kw").alias("demand_charge_eur"),
        rates.bill("total_kwh", "billed_kw").alias("total_bill_eur"),
        rates.demand_share("total_kwh", "billed_kw").alias(share_column),
    )
    return join_building_names(shares, buildings).orderBy(F.desc(share_column), *keys)


def peak_reconciliation(
    monthly_usage: DataFrame, peaks: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Reconcile monthly billed peaks with maximum metered demand and compute the cost difference."""
    billed_kw = F.col("billed_kw")
    metered_kw = F.col("metered_kw")
    metered_peaks = monthly_usage.select(
        "building_id", "month_start", F.col("max_kw").alias("metered_kw")
    )
    found_in = (
        F.when(billed_kw.isNull(), "readings_only")
        .when(metered_kw.isNull(), "peaks_only")
        .otherwise("both")
    )
    return (
        monthly_peaks(peaks)
        .join(metered_peaks, ["building_id", "month_start"], "full")
        .filter(billed_kw.isNotNull() | metered_kw.isNotNull())
        .withColumn("difference_eur", rates.demand_charge(billed_kw - metered_kw))
        .withColumn("found_in", found_in)
    )
