"""Baseline energy use per building and hour of day, with iterative outlier removal."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import exact
from wattledger.operators.distributions import VALUE_BUCKET_WIDTH
from wattledger.scaling import quantiles
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.checkpoints import checkpoint, checkpoint_and_aggregate

GROUP_KEYS = ["building_id", "hour"]
SCHEMA = "building_id bigint, hour int, rounds int, kept bigint, dropped bigint, baseline_kwh double"


def robust_hourly_baseline(
    readings: DataFrame, max_passes: int = 10, values_per_task: int = 200_000
) -> DataFrame:
    """Compute mean energy per building and hour after trimming values outside the IQR fences.

    Trimming repeats until nothing is dropped, up to ``max_passes`` times; ``rounds`` counts the passes
    that dropped values. A group with at most ``values_per_task`` distinct values runs all its passes
    in one task. Larger groups use a distributed implementation that gives the same result.
    """
    values = filter_not_null(readings, "building_id", "energy_kwh").select(
        "reading_id",
        "building_id",
        F.hour("reading_ts").alias("hour"),
        F.col("energy_kwh").alias("value"),
    )
    max_distinct = F.least(
        F.count("*"), exact.to_thousandths(F.max("value") - F.min("value")) + 1
    )
    group_sizes = values.groupBy(*GROUP_KEYS).agg(max_distinct.alias("size"))
    large_groups, large_group_count = checkpoint_and_aggregate(
        group_sizes.filter(F.col("size") > values_per_task).select(*GROUP_KEYS),
        F.count("*"),
    )
    if not large_group_count:
        return _trim_within_tasks(_value_counts(values), max_passes)

    large_group_flags = large_groups.withColumn("is_large", F.lit(True))
    flagged_values = join_lookup(
        values, large_group_flags, GROUP_KEYS, spread_by="reading_id", how="left"
    )
    return _trim_within_tasks(
        _value_counts(flagged_values.filter("is_large IS NULL")), max_passes
    ).union(
        _trim_distributed(
            checkpoint(_value_counts(flagged_values.filter("is_large"))), max_passes
        )
    )


def _value_counts(values: DataFrame) -> DataFrame:
    return values.groupBy(*GROUP_KEYS, "value").agg(F.count("*").alias("frequency"))


def _trim_distributed(counts: DataFrame, max_passes: int) -> DataFrame:
    is_inlier = F.col("dropped_in").isNull()
    frequency = F.col("frequency")
    state = counts.withColumn("dropped_in", F.lit(None).cast("int"))
    for pass_number in range(1, max_passes + 1):
        bounds = quantiles.exact_quantiles(
            state.filter(is_inlier), GROUP_KEYS, quantiles.QUARTILES, VALUE_BUCKET_WIDTH
        ).withColumns(quantiles.iqr_fences())
        drop_pass = F.when(~quantiles.inside_fences(F.col("value")), pass_number)
        next_state = join_lookup(state, bounds, GROUP_KEYS, spread_by="value").select(
            *counts.columns, F.coalesce("dropped_in", drop_pass).alias("dropped_in")
        )
        state, last_drop_pass = checkpoint_and_aggregate(
            next_state, F.max("dropped_in")
        )
        if last_drop_pass != pass_number:
            break

    inlier_count = F.sum(F.when(is_inlier, frequency))
    inlier_sum = F.sum(F.when(is_inlier, exact.to_thousandths("value") * frequency))
    return state.groupBy(*GROUP_KEYS).agg(
        F.zeroifnull(F.max("dropped_in")).alias("rounds"),
        inlier_count.alias("kept"),
        (F.sum(frequency) - inlier_count).alias("dropped"),
        (inlier_sum / (inlier_count * 1000)).alias("baseline_kwh"),
    )


def _trim_within_tasks(counts: DataFrame, max_passes: int) -> DataFrame:
    entry = F.struct(exact.to_thousandths("value").alias("units"), "frequency")
    histograms = counts.groupBy(*GROUP_KEYS).agg(F.collect_list(entry).alias("entries"))

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_trim_groups(batch, max_passes) for batch in batches)

    return histograms.mapInArrow(trim_batches, SCHEMA)


def _trim_groups(groups: pa.RecordBatch, max_passes: int) -> pa.RecordBatch:
    """Trim outliers from a batch of groups using vectorised integer arithmetic.

    All groups share one sorted key array, separated by large offsets, and each group's inliers are the
    slice ``start:end``. Quartiles are multiples of 1/4 unit and fences of 1/8, so keys are scaled by 8.
    """
    group_sizes = groups["entries"].value_lengths().to_numpy()
    units, frequency = (
        column.to_numpy() for column in groups["entries"].flatten().flatten()
    )
    group_offsets = np.arange(len(group_sizes)) << 40
    sort_keys = np.repeat(group_offsets, group_sizes) + 8 * units
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    units = units[order]
    frequency = frequency[order]
    prefix_counts = np.append(0, np.cumsum(frequency))
    prefix_sums = np.append(0, np.cumsum(units * frequency))

    end = np.cumsum(group_sizes)
    start = end - group_sizes
    inlier_count = total_count = prefix_counts[end] - prefix_counts[start]
    rounds = np.zeros(len(group_sizes), np.int32)
    for _ in range(max_passes):
        rank, remainder = np.divmod(np.outer([1, 3], inlier_count - 1), 4)
        positions = prefix_counts[start] + np.stack([rank, rank + (remainder > 0)])
        lower, upper = units[np.searchsorted(prefix_counts, positions, "right") - 1]
        q1, q3 = 4 * lower + remainder * (upper - lower)
        start = np.maximum(
            start,
            np.searchsorted(sort_keys, group_offsets + 2 * q1 - 3 * (q3 - q1), "left"),
        )
        end = np.minimum(
            end,
            np.searchsorted(sort_keys, group_offsets + 2 * q3 + 3 * (q3 - q1), "right"),
        )
        inlier_count, prev_inlier_count = (
            prefix_counts[end] - prefix_counts[start],
            inlier_count,
        )
        rounds += inlier_count < prev_inlier_count

    return pa.record_batch(
        {
            "building_id": groups["building_id"],
            "hour": groups["hour"],
            "rounds": rounds,
            "kept": inlier_count,
            "dropped": total_count - inlier_count,
            "baseline_kwh": (prefix_sums[end] - prefix_sums[start])
            / (inlier_count * 1000),
        }
    )
