"""Estimate potential savings from peak shaving and from eliminating detected waste."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.functions.ratings import INTERVAL_HOURS
from wattledger.operators.billing import FLAT_RATES, Rates
from wattledger.operators.distributions import VALUE_BUCKET_WIDTH
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.quantiles import exact_quantiles
from wattledger.sources.checkpoints import checkpoint


def peak_shaving(
    readings: DataFrame, quantile: Decimal = Decimal("0.99"), rates: Rates = FLAT_RATES
) -> DataFrame:
    """Estimate the demand charge saved per building and month by capping demand at that group's ``quantile``.

    ``readings_over`` and ``shifted_kwh`` measure the load shifting required: the number of readings
    above ``limit_kw``, and an upper bound on the energy to shift.
    """
    keys = ["building_id", "month_start"]
    demand = F.col("value")
    demand_values = filter_not_null(readings, "building_id", "demand_kw").select(
        "reading_id",
        "building_id",
        clock.month_start("reading_ts").alias("month_start"),
        F.col("demand_kw").alias("value"),
        F.lit(1).alias("frequency"),
    )
    limits = exact_quantiles(
        demand_values, keys, {"limit_kw": quantile}, VALUE_BUCKET_WIDTH, "reading_id"
    )
    limits = limits.withColumn("limit_kw", F.col("limit_kw").cast("decimal(10,3)"))
    excess = exact.clip_at_zero(demand - F.col("limit_kw"))
    return (
        join_lookup(demand_values, limits, keys, spread_by="reading_id")
        .groupBy(*keys, "limit_kw")
        .agg(
            F.max(demand).alias("peak_kw"),
            F.count_if(excess > 0).alias("readings_over"),
            exact.round2(exact.total(excess) * F.lit(INTERVAL_HOURS)).alias(
                "shifted_kwh"
            ),
            rates.demand_charge(F.max(excess)).alias("saving_eur"),
        )
    )


def detected_waste(
    predictions: DataFrame, baselines: DataFrame, rates: Rates = FLAT_RATES
) -> DataFrame:
    """Compare each anomalous reading with its building's baseline energy for that hour of day.

    ``predictions`` is the anomaly detector's output and ``baselines`` is the robust hourly baseline.
    A 'high' reading is priced at its excess energy. A 'low' reading has zero cost and suggests a meter
    fault. A 'usual' reading matches the baseline and was flagged on its other features.
    """
    anomalies = checkpoint(predictions.filter("anomaly = -1")).withColumn(
        "hour", F.hour("reading_ts")
    )
    baseline_lookup = baselines.select(
        "building_id", "hour", F.col("baseline_kwh").cast("decimal(10,3)")
    )
    excess = F.col("energy_kwh") - F.col("baseline_kwh")
    return join_lookup(
        anomalies, baseline_lookup, ["building_id", "hour"], spread_by="reading_id"
    ).select(
        *predictions.drop("anomaly").columns,
        "baseline_kwh",
        excess.alias("excess_kwh"),
        F.when(excess > 0, "high")
        .when(excess < 0, "low")
        .otherwise("usual")
        .alias("direction"),
        rates.energy_cost(exact.clip_at_zero(excess)).alias("cost_eur"),
    )
