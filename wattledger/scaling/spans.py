"""Merge adjacent time spans (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Returns a column's value in the previous span.
LagAccessor = Callable[[str], Column]


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    should_merge: Callable[[LagAccessor], Column],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Merge each span with the previous one in its group wherever ``should_merge`` is true.

    Spans run from ``first_ts`` to ``last_ts`` and must not overlap. Any extra ``aggregates`` are
    computed per merged span. A group's spans are processed in one task, so callers should first
    pre-aggregate to a row count bounded by the number of calendar periods.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts")
    is_new_span = F.when(
        should_merge(lambda name: F.lag(name).over(window)), 0
    ).otherwise(1)
    span_id = F.sum(is_new_span).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans_df.withColumn("_span", span_id)
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *aggregates
        )
        .drop("_span")
    )
