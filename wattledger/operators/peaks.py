"""Detect peak demand events from meter readings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.functions.clock import QUARTER_HOUR
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.scaling.ranking import get_latest_rows
from wattledger.sources.schemas import METER_KEYS

# An event continues while demand is at or above this fraction of the daily peak.
EVENT_THRESHOLD_RATIO = Decimal("0.9")


def daily_peak_events(
    readings: DataFrame,
    threshold_ratio: Decimal = EVENT_THRESHOLD_RATIO,
    rates: Rates = FLAT_RATES,
) -> DataFrame:
    """Return the contiguous quarter hours around the first peak for each building and date with a positive peak.

    A building's demand is the sum of each meter's latest reading in the quarter hour.
    ``cost_impact_eur`` is the amount the peak adds to the month-to-date demand charge.
    """
    slot = clock.time_bucket_index("reading_ts", QUARTER_HOUR).alias("slot")
    valid = filter_not_null(readings, "building_id", "demand_kw")
    deduplicated = get_latest_rows(
        valid.select(*METER_KEYS, slot, "reading_id", "energy_kwh", "demand_kw"),
        [*METER_KEYS, "slot"],
        "reading_id",
    )
    date = clock.calendar_date(clock.time_bucket_start("slot", QUARTER_HOUR))
    # After aggregation, rows per building and month are bounded, and all later steps reuse one shuffle.
    month_keys = ["building_id", "month"]
    day_keys = ["building_id", "month", "peak_date"]
    slot_totals = (
        deduplicated.groupBy("building_id", "slot")
        .agg(
            exact.total("demand_kw").alias("demand_kw"),
            exact.total("energy_kwh").alias("energy_kwh"),
        )
        .withColumns({"peak_date": date, "month": clock.month_start(date)})
        .repartition(*month_keys)
    )
    demand = F.col("demand_kw")
    day_window = Window.partitionBy(*day_keys)
    spans = (
        slot_totals.withColumn("peak_kw", F.max(demand).over(day_window))
        .filter(
            (F.col("peak_kw") > 0)
            & (demand >= F.col("peak_kw") * F.lit(threshold_ratio))
        )
        .withColumn(
            "stretch", F.col("slot") - F.row_number().over(day_window.orderBy("slot"))
        )
        .groupBy(*day_keys, "stretch")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            exact.total("energy_kwh").alias("energy_kwh"),
            F.max(demand).alias("demand_kw"),
        )
    )
    span_rank = F.row_number().over(day_window.orderBy(F.desc(demand), "first_slot"))
    preceding_days = (
        Window.partitionBy(*month_keys)
        .orderBy("peak_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    excess = exact.clip_at_zero(
        demand - F.zeroifnull(F.max(demand).over(preceding_days))
    )
    events = spans.withColumn("place", span_rank).filter("place = 1")
    return events.select(
        "building_id",
        "peak_date",
        _time_of_day(F.col("first_slot")).alias("peak_start_time"),
        _time_of_day(F.col("last_slot") + 1).alias("peak_end_time"),
        "energy_kwh",
        "demand_kw",
        rates.demand_charge(excess).alias("cost_impact_eur"),
    )


def _time_of_day(slot: Column) -> Column:
    return F.substring_index(
        clock.time_bucket_start(slot, QUARTER_HOUR).cast("string"), " ", -1
    )
