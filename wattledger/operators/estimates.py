"""Approximate profiling with mergeable sketches, avoiding the shuffle cost of exact results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import aggregate_to_rows, filter_not_null, make_struct
from wattledger.functions import clock
from wattledger.scaling import quantiles
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.schemas import MEASURES, METER_KEYS

PERCENTS = (1, 25, 50, 75, 99)

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
REGISTER_BITS = 15

COUNTED_KEYS = {
    "approx_buildings": ("building_id",),
    "approx_meters": METER_KEYS,
    "approx_intervals": (*METER_KEYS, "reading_ts"),
}


def _sketch_accuracy(rank_error: float) -> int:
    """Return the ``percentile_approx`` accuracy that limits the error to half of ``rank_error``."""
    return round(2 / rank_error)


def estimate_quantiles(
    readings: DataFrame,
    columns: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's percentiles with a relative rank error of at most ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        make_struct(
            column_name=name,
            value_count=F.count(name),
            estimates=F.percentile_approx(
                F.col(name).cast("double"), probabilities, _sketch_accuracy(rank_error)
            ),
        )
        for name in columns
    ]
    return (
        aggregate_to_rows(readings, sketches)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "percent"))
        .select(
            "column_name",
            "percent",
            "value_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def building_outliers(readings: DataFrame, rank_error: float = 0.005) -> DataFrame:
    """Estimate each building's energy IQR fences and return the exact count of values outside them."""
    valid_readings = filter_not_null(readings, "building_id", "energy_kwh")
    energy = F.col("energy_kwh").cast("double")
    quartiles = F.percentile_approx(energy, [0.25, 0.75], _sketch_accuracy(rank_error))
    bounds = (
        valid_readings.groupBy("building_id")
        .agg(
            F.count("*").alias("value_count"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
        .withColumns(quantiles.iqr_fences())
    )
    return (
        join_lookup(valid_readings, bounds, ["building_id"], spread_by="reading_id")
        .groupBy(*bounds.columns)
        .agg(F.count_if(~quantiles.inside_fences(energy)).alias("outlier_count"))
    )


def coverage_by_period(readings: DataFrame) -> DataFrame:
    """Estimate distinct building, meter and interval counts per day, per month and overall.

    Only daily sketches are built from the readings; they are merged for monthly and overall counts.
    """
    daily_sketches = (
        filter_not_null(readings, "building_id")
        .groupBy(clock.calendar_date("reading_ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            *[
                F.hll_sketch_agg(F.xxhash64(*key_columns), REGISTER_BITS).alias(name)
                for name, key_columns in COUNTED_KEYS.items()
            ],
        )
    )
    period_labels = F.array(
        F.col("day").cast("string"), clock.month_label("day"), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(
            F.sum("readings").alias("readings"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in COUNTED_KEYS
            ],
        )
    )
