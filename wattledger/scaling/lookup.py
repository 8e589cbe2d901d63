"""Skew-aware lookup joins for large tables in which one key may hold most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wattledger.functions import ColumnOrName
from wattledger.functions.exact import uniform_hash
from wattledger.scaling.sieve import bloom_prefilter
from wattledger.session import broadcast_threshold, shuffle_partitions
from wattledger.sources.checkpoints import checkpoint_and_aggregate

# A key is hot when its row count exceeds the average shuffle partition size divided by this value.
SALT_BUCKETS_PER_PARTITION = 8

# Fraction of rows sampled to detect hot keys, which are frequent enough to show in a small sample.
SKEW_SAMPLE_FRACTION = 0.02


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys``; ``how`` is inner, left, left_semi or left_anti.

    The lookup is checkpointed and its size estimated. If it fits the session's broadcast threshold,
    it is broadcast and ``df`` is not shuffled. Otherwise a shuffle join is used, with hot keys salted
    by a hash of ``spread_by``. Adaptive query execution (AQE) cannot handle this skew, because it
    does not split a join whose other side comes directly from an aggregate. For inner and left_semi
    joins, a Bloom filter drops most unmatched rows before the shuffle.
    """
    lookup_df, lookup_bytes = checkpoint_and_aggregate(
        lookup_df, F.sum(_estimate_row_bytes(lookup_df.schema))
    )
    if not lookup_bytes:
        # limit(0) tells the optimizer that the lookup is empty, so it can eliminate the join.
        return df.join(lookup_df.limit(0), list(keys), how)
    if lookup_bytes <= broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    if how in ("inner", "left_semi"):
        df = bloom_prefilter(df, lookup_df, keys)
    hot_keys_df = F.broadcast(_find_hot_keys(df, keys, spread_by))

    def with_salt_bucket_count(side_df: DataFrame) -> DataFrame:
        join_condition = [F.col(key).eqNullSafe(F.col(f"_hot.{key}")) for key in keys]
        return (
            side_df.join(hot_keys_df, join_condition, "left")
            .fillna({"_lanes": 1})
            .drop("_hot")
        )

    salted_df = with_salt_bucket_count(df).withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), "_lanes")
    )
    replicated_df = with_salt_bucket_count(lookup_df).withColumn(
        "_lane", F.explode(F.expr("sequence(0, _lanes - 1)"))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [*keys, "_lane"], how)
        .drop("_lane")
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: ColumnOrName
) -> DataFrame:
    """Return the hot keys and their salt bucket counts. These affect partitioning, never results.

    Each hot key holds over ``1 / total_buckets`` of the sample, so there are fewer than ``total_buckets``.
    """
    total_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sample_df = df.filter(uniform_hash(spread_by, seed=0) <= SKEW_SAMPLE_FRACTION)
    counts_df = sample_df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    counts_df, row_count = checkpoint_and_aggregate(counts_df, F.sum("_rows"))
    rows_per_bucket = (row_count or 0) // total_buckets + 1
    return counts_df.filter(F.col("_rows") > rows_per_bucket).select(
        F.struct(*keys).alias("_hot"),
        F.ceil(F.col("_rows") / rows_per_bucket).alias("_lanes"),
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in memory: 8 bytes per column, plus variable-length values."""
    size = F.lit(8 * (len(schema) + 1))
    for column in schema:
        if isinstance(column.dataType, StringType | BinaryType):
            size += F.zeroifnull(F.octet_length(column.name))
        elif isinstance(column.dataType, ArrayType | MapType | StructType):
            size += F.zeroifnull(F.octet_length(F.to_json(column.name)))
    return size
