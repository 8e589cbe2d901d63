"""Feature engineering for the anomaly detector's six features."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, alias_columns
from wattledger.functions import exact
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.schemas import MEASURES

FEATURES = (*MEASURES, "hour", "day_of_week")


def add_calendar_features(readings: DataFrame) -> DataFrame:
    """Drop readings with no building ID and add ``hour``, ``day_of_week`` (Monday = 0) and ``month``."""
    timestamp = F.col("reading_ts")
    calendar_columns = {
        "hour": F.hour(timestamp),
        "day_of_week": F.weekday(timestamp),
        "month": F.month(timestamp),
    }
    return filter_not_null(readings, "building_id").withColumns(calendar_columns)


def is_complete(columns: Sequence[str] = (*MEASURES, "reading_ts")) -> Column:
    """Return a predicate that is true when all ``columns`` (by default, the feature inputs) are non-null."""
    return reduce(operator.and_, [F.isnotnull(name) for name in columns])


def standardize(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a ``_z`` column with the per-building z-score of each feature.

    Uses the population standard deviation. A feature that is constant within a building gets 0.
    """
    aggregations, z_scores = {}, {}
    for name in features:
        value = F.col(name).cast("double")
        aggregations[f"_{name}_mean"] = F.avg(value)
        aggregations[f"_{name}_std"] = F.when(
            exact.is_non_constant(value), F.stddev_pop(value)
        )
        z = F.try_divide(value - F.col(f"_{name}_mean"), f"_{name}_std")
        z_scores[f"{name}_z"] = F.when(value.isNotNull(), F.zeroifnull(z))
    stats_df = df.groupBy("building_id").agg(*alias_columns(aggregations))
    joined_df = join_lookup(df, stats_df, ["building_id"], spread_by="reading_id")
    return joined_df.select(*df.columns, *alias_columns(z_scores))
