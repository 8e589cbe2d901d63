"""Top-N selection and row numbering per group, without shuffling a whole group into one task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import ColumnOrName
from wattledger.scaling.lookup import join_lookup
from wattledger.session import broadcast_threshold, shuffle_partitions
from wattledger.sources.checkpoints import checkpoint, checkpoint_and_aggregate

# Enough salt buckets to spread the largest group, but few enough for their top rows to fit in one task.
TOP_N_BUCKETS = 1024

# Estimated broadcast size of one group's cutoff row.
LIMIT_BYTES = 64

# Each pass of the search for the n-th key collects counts for about 2^8 key ranges.
RANGE_BITS = 8

BUCKETS_PER_PARTITION = 8


def rank_top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the global top ``n`` rows, with a 1-based ``rank`` as the first column."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def smallest_n_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest values of the unique integer ``key``, for large ``n``.

    A plain sort and limit would send ``n`` rows from every partition to one task. Instead, counts
    per key range narrow the search for the n-th key until at most ``2 * n`` rows remain.
    """
    low, high, count_up_to_high = df.agg(F.min(key), F.max(key), F.count(key)).first()
    count_below_low = 0
    while count_up_to_high > 2 * n and low < high:
        shift = max((high - low).bit_length() - RANGE_BITS, 0)
        histogram_df = (
            df.filter(F.col(key).between(low, high))
            .groupBy(F.shiftright(key, shift))
            .count()
        )
        for prefix, size in sorted(histogram_df.collect()):
            low = prefix << shift
            high = ((prefix + 1) << shift) - 1
            count_up_to_high = count_below_low + size
            if count_up_to_high >= n:
                break
            count_below_low = count_up_to_high
    return df.filter(F.col(key) <= F.lit(high)).orderBy(key).limit(n)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n: int,
    descending: bool = False,
    heats: Column | int = TOP_N_BUCKETS,
) -> DataFrame:
    """Return each group's top ``n`` rows by ``order_by``, whose last column must be unique.

    Ranking runs in two stages: within each salt bucket, then across the buckets' top rows.
    ``heats`` is the number of salt buckets.
    """
    sort_cols = [F.desc(name) if descending else F.asc(name) for name in order_by]

    def select_top_n(
        candidates_df: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return (
            candidates_df.withColumn("_place", rank)
            .filter(F.col("_place") <= n)
            .drop("_place")
        )

    salt = F.pmod(F.xxhash64(order_by[-1]), F.lit(heats))
    return select_top_n(select_top_n(df, *keys, salt), *keys)


def prefilter_top_n(
    df: DataFrame, keys: Sequence[str], bucket: Column, n: int
) -> DataFrame:
    """Drop rows that cannot be in a large group's top ``n``, without shuffling ``df``.

    ``bucket`` is a coarse numeric value that increases with the sort order, such as a timestamp's day.
    Cumulative counts identify the bucket in which a group reaches ``n`` rows; later ones are dropped.
    ``group_rows`` holds a large group's original row count, and is null for unfiltered groups.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_band")
    ) - F.col("count")
    cutoffs_df, row_count = checkpoint_and_aggregate(
        df.groupBy(*keys, bucket.alias("_band"))
        .count()
        .withColumn("_before", preceding_count)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("_before") < n, F.col("_band"))).alias("_last_band"),
            F.sum("count").alias("group_rows"),
        ),
        F.sum("group_rows"),
    )
    # The broadcast is bounded: fewer than ``max_groups`` groups can each exceed 1 / max_groups of the rows.
    spark = df.sparkSession
    max_groups = max(
        broadcast_threshold(spark) // LIMIT_BYTES, 4 * shuffle_partitions(spark)
    )
    large_groups_df = F.broadcast(
        cutoffs_df.filter(F.col("group_rows") > (row_count or 0) // max_groups)
    )
    return (
        df.join(large_groups_df, list(keys), "left")
        .filter(F.isnull("group_rows") | (bucket <= F.col("_last_band")))
        .select(*df.columns, "group_rows")
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers by ``order_by`` within each group, or globally if ``keys`` is empty.

    After a distributed sort, a row's number is its position within its partition plus the group's
    row count in earlier partitions, so the only window processes one row per partition.
    Keys must not be null.
    """
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Break ties by input partition ID so that many identical rows can also span partitions.
    sorted_df = df.withColumn("_part", F.spark_partition_id()).orderBy(
        *keys, *order_by, "_part"
    )
    indexed_df = checkpoint(sorted_df.withColumns(position_cols))
    partition_stats_df = indexed_df.groupBy(*keys, "_part").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    last_row_number = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets_df = partition_stats_df.select(
        *keys, "_part", (last_row_number - F.col("_last_place")).alias("_shift")
    )
    joined_df = join_lookup(
        indexed_df, offsets_df, [*keys, "_part"], spread_by="_place"
    )
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
    )


def add_sequential_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive IDs from 1 in arbitrary order, without a global sort or checkpoint.

    Rows are numbered within hash buckets, offset by the row count of lower buckets. This evaluates
    ``df`` twice, so it must be deterministic. Hashing cannot spread identical rows, so if the bucket
    counts are heavily skewed, this falls back to :func:`add_row_numbers`.
    """
    num_buckets = BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*df.columns), F.lit(num_buckets)).cast("int")
    )
    bucket_sizes = np.zeros(num_buckets, np.int64)
    for bucket, size in bucketed_df.groupBy("_bucket").count().collect():
        bucket_sizes[bucket] = size
    if bucket_sizes.max() > 2 * BUCKETS_PER_PARTITION * (bucket_sizes.mean() + 1):
        return add_row_numbers(df, [], df.columns, output_col)
    row_number = F.row_number().over(Window.partitionBy("_bucket").orderBy(*df.columns))
    offset = F.get(F.lit(bucket_sizes.cumsum() - bucket_sizes), "_bucket")
    return bucketed_df.select(*df.columns, (offset + row_number).alias(output_col))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version: ColumnOrName
) -> DataFrame:
    """Return each group's row with the highest ``version``, which must be unique within the group.

    Uses an aggregate rather than a window, so partial aggregation deduplicates before the shuffle.
    """
    latest_values = [
        F.max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
