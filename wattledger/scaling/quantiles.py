"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's distinct values in one task. This module first
builds a histogram to find the buckets containing the target positions, then sorts only those buckets.
"""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.scaling.lookup import join_lookup

QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}

# Values further than this many interquartile ranges outside the quartiles are outliers.
IQR_MULTIPLIER = Decimal("1.5")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, Decimal],
    bucket_width: float,
    spread_by: str = "value",
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in ``probabilities``.

    ``df`` must have non-null ``keys``, a non-null ``value`` and its ``frequency``. The quantile at p
    is interpolated linearly at position p * (n - 1), using decimal arithmetic for decimal values.
    A task processes at most one group's bucket counts or one bucket's distinct values.
    """
    bucketed_df = df.withColumn(
        "_bucket", F.floor(F.col("value").cast("double") / bucket_width)
    )
    positions = {
        name: (F.col("_total") - 1) * F.lit(p) for name, p in probabilities.items()
    }

    def contains_index(index: Column) -> Column:
        return (F.col("_before") <= index) & (index < F.col("_before") + F.col("_size"))

    def value_at(index: Column) -> Column:
        return F.max(F.when(contains_index(index), F.col("value")))

    def interpolate(position: Column) -> Column:
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position % 1)

    frequency_sum = F.sum("frequency").alias("_size")
    group_window = Window.partitionBy(*keys)
    bucket_filters = [
        contains_index(F.floor(pos)) | contains_index(F.ceil(pos))
        for pos in positions.values()
    ]
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(frequency_sum)
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .filter(reduce(operator.or_, bucket_filters))
        .drop("_size")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*keys, "_bucket").orderBy("value")
    )
    return (
        join_lookup(
            bucketed_df, target_buckets_df, [*keys, "_bucket"], spread_by=spread_by
        )
        .groupBy(*keys, "_bucket", "_before", "_total", "value")
        .agg(frequency_sum)
        .withColumn("_before", F.col("_before") + cumulative_count - F.col("_size"))
        .groupBy(*keys, "_total")
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
        .drop("_total")
    )


def iqr_fences(multiplier: Decimal = IQR_MULTIPLIER) -> dict[str, Column]:
    """Return the lower and upper outlier bounds, computed from the ``q1`` and ``q3`` columns."""
    margin = (F.col("q3") - F.col("q1")) * F.lit(multiplier)
    return {"lower_bound": F.col("q1") - margin, "upper_bound": F.col("q3") + margin}


def inside_fences(value: Column) -> Column:
    """Return whether ``value`` is within the bound columns from :func:`iqr_fences`, inclusive."""
    return value.between(F.col("lower_bound"), F.col("upper_bound"))
