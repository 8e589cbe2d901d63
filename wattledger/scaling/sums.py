"""Sum over high-cardinality keys by scaling the number of tasks rather than their size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.session import shuffle_partitions

# Approximate maximum number of distinct keys aggregated per task.
TASK_KEYS = 100_000


def sum_by_key(df: DataFrame, keys: Sequence[str], key_count: int) -> DataFrame:
    """Sum all non-key columns by ``keys``; ``key_count`` is the estimated number of distinct keys.

    Adaptive query execution sizes a plain aggregate's tasks by compressed bytes, which puts millions
    of narrow rows into one hash table. When there are too many keys for one task, the partition
    count is therefore derived from ``key_count``. Partial sums are computed per key and input
    partition first, so that a hot key's rows are not all shuffled to one task.
    """
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    if key_count <= TASK_KEYS:
        return df.groupBy(*keys).agg(*sums)

    num_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(key_count / TASK_KEYS)
    )

    def repartition_and_sum(input_df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            input_df.repartition(num_partitions, *group_cols)
            .groupBy(*group_cols)
            .agg(*sums)
        )

    partial_sums_df = repartition_and_sum(
        df.withColumn("_lane", F.spark_partition_id()), *keys, "_lane"
    )
    return repartition_and_sum(partial_sums_df, *keys)
