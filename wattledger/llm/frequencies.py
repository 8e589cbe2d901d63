"""Select the most frequent entries from a table of counts without sorting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS_PER_DOUBLING = 4


def most_frequent(counts: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest counts in ``count_col``, which must be positive.

    Only whole log-scale buckets of counts are selected. If all rows fit, return ``counts`` itself.
    """
    bucket = F.floor(BUCKETS_PER_DOUBLING * F.log2(count_col))
    for bucket_id, size in sorted(
        counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        limit -= size
        if limit < 0:
            return counts.filter(bucket > bucket_id)
    return counts
