"""Deterministic range partitioning on a sort key.

Spark's built-in range partitioning samples randomly and evaluates its whole input to do so. This module
samples by key hash, so the boundaries are the same in every run and only the key columns are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wattledger.session import shuffle_partitions

# Limits the number of keys collected to the driver and embedded in the query plan.
MAX_RANGES = 1 << 16

# Oversampling and taking every n-th key as a boundary evens out the range sizes.
SAMPLES_PER_RANGE = 16

# Use enough overlapping ranges to hash evenly across partitions, but keep them large so few rows are replicated.
RANGES_PER_PARTITION = 16
MIN_RANGE_ROWS = 64


def assign_range_id(
    df: DataFrame, key: Column, row_count: int, num_ranges: int
) -> Column:
    """Split the struct ``key`` into about ``num_ranges`` equal-sized ranges and return the zero-based range id.

    Only the last range can be empty.
    """
    num_ranges = min(num_ranges, MAX_RANGES)
    if num_ranges <= 1:
        return F.lit(0)
    stride = max(row_count // (num_ranges * SAMPLES_PER_RANGE), 1)
    sample = _collect_sorted_json(
        df.select(key.alias("key")).filter(F.xxhash64("key") % stride == 0).distinct()
    )
    step = max(round(len(sample) / num_ranges), 1)
    upper_bounds = sample[step - 1 : -1 : step]
    bounds_array = _struct_array_literal(df, key, upper_bounds)
    search_offsets = F.lit(
        [1 << bit for bit in reversed(range(max(len(upper_bounds), 1).bit_length()))]
    )

    def bisect(low: Column, offset: Column) -> Column:
        return F.when(
            F.get(bounds_array, low + offset - 1) < key, low + offset
        ).otherwise(low)

    return F.aggregate(search_offsets, F.lit(0), bisect)


def repartition_by_range_id(
    df: DataFrame, range_id_col: str, num_ranges: int
) -> DataFrame:
    """Repartition using the result of :func:`assign_range_id` as the partition id.

    Hash partitioning would give some tasks several ranges and others none.
    """
    return df.repartitionById(min(max(num_ranges, 1), MAX_RANGES), range_id_col)


def add_overlapping_ranges(df: DataFrame, key: str) -> DataFrame:
    """Add a ``range`` id based on the struct column ``key``, and replicate boundary rows to adjacent ranges.

    A window partitioned by ``range`` and ordered by ``guest`` and ``key`` then gives every row its previous
    and next row in the global sort order. ``guest`` is -1 for replicas before a range, 1 for replicas after
    it and 0 for original rows. The order wraps around: the last row precedes the first.
    """
    row_count = df.count()
    num_ranges = min(
        RANGES_PER_PARTITION * shuffle_partitions(df.sparkSession),
        row_count // MIN_RANGE_ROWS,
    )
    with_range_id = df.withColumn(
        "home", assign_range_id(df, F.col(key), row_count, num_ranges)
    )
    min_max = F.struct(F.min(key).alias("low"), F.max(key).alias("high"))
    bounds_json = _collect_sorted_json(
        with_range_id.groupBy("home").agg(min_max.alias("key"))
    )
    bounds = F.get(_struct_array_literal(df, min_max, bounds_json), F.col("home"))

    def assign_range(offset: int) -> Column:
        target_range = F.pmod(F.col("home") - offset, F.lit(max(len(bounds_json), 1)))
        return F.struct(target_range.alias("range"), F.lit(offset).alias("guest"))

    is_first = F.col(key) == bounds["low"]
    is_last = F.col(key) == bounds["high"]
    targets = F.array_compact(
        F.array(
            assign_range(0),
            F.when(is_first, assign_range(1)),
            F.when(is_last, assign_range(-1)),
        )
    )
    return with_range_id.select(*df.columns, F.inline(targets))


def _collect_sorted_json(keys: DataFrame) -> list[str]:
    return keys.agg(
        F.transform(F.sort_array(F.collect_list("key")), lambda key: F.to_json(key))
    ).first()[0]


def _struct_array_literal(
    df: DataFrame, template_col: Column, json_values: Sequence[str]
) -> Column:
    """Build an array of structs from a single JSON literal, which is far cheaper than one literal per element."""
    element_type = df.select(template_col).schema[0].dataType
    return F.from_json(F.lit(f"[{','.join(json_values)}]"), ArrayType(element_type))
