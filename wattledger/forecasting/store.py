"""Storage for the forecasts table, where each run replaces a building's previous forecasts."""

import math
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.forecasting.spec import HORIZON_HOURS
from wattledger.frames import filter_not_null
from wattledger.operators.constraints import conform
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.commits import CommitFolders, MergeTable
from wattledger.sources.schemas import FORECASTS

MODEL_NAME = "trend_waves_temperature"

# Stored demand is this multiple of the forecast energy per reading.
DEMAND_FACTOR = Decimal("0.8")

# The largest two-decimal values that fit in the table's energy and demand columns.
MAX_ENERGY = 999_999_999.99
MAX_DEMAND = 9_999_999.99

# Buildings are hashed into partitions of about this size, so updating a few rewrites little data.
ROWS_PER_PART = 500_000
MAX_PARTS = 16_384

# Fallback partition count for a table that does not record one.
DEFAULT_PARTS = 16


def forecast_records(forecast: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """Convert a forecast's ``ds`` and ``yhat`` to forecasts table rows, rounded to two decimals.

    Values that would overflow their column are capped at its maximum; see :func:`find_overflow_rows`.
    """

    def cap_and_cast(name: str, value: Column, max_value: float) -> Column:
        capped = F.when(value > max_value, max_value).otherwise(F.round(value, 2))
        return capped.cast(FORECASTS.types[name]).alias(name)

    energy = F.col("yhat")
    return forecast.select(
        "building_id",
        F.col("ds").alias("forecast_timestamp"),
        F.lit(f"{HORIZON_HOURS}h").alias("forecast_horizon"),
        cap_and_cast("forecast_energy_kwh", energy, MAX_ENERGY),
        cap_and_cast("forecast_demand_kw", energy * F.lit(DEMAND_FACTOR), MAX_DEMAND),
        F.lit(model_name).alias("model_name"),
    )


def find_overflow_rows(forecast: DataFrame) -> DataFrame:
    """Return the forecast rows whose values :func:`forecast_records` would cap."""
    return forecast.filter(F.col("yhat") * F.lit(DEMAND_FACTOR) > MAX_DEMAND)


def get_forecasts_table(
    spark: SparkSession, output_dir: str, parts: int | None = None
) -> MergeTable:
    """Return the forecasts table in ``output_dir``. ``parts`` defaults to its recorded partition count."""
    path = f"{output_dir}/{FORECASTS.name}"
    parts = parts or int(
        CommitFolders(spark, path, FORECASTS.schema).layout() or DEFAULT_PARTS
    )
    sort_columns = ("building_id", "forecast_timestamp", "forecast_id")
    return MergeTable(
        spark,
        path,
        FORECASTS.schema,
        F.pmod(F.xxhash64("building_id"), F.lit(parts)),
        sort_columns,
    )


def publish_forecasts(
    source: DataFrame,
    records: DataFrame,
    output_dir: str,
    now: datetime,
    *,
    keep_stored: bool = False,
) -> MergeTable:
    """Copy ``source`` to the table in ``output_dir``, replacing the rows of buildings in ``records``.

    With ``keep_stored``, an existing table is updated instead: other buildings keep their stored rows.
    """
    spark = source.sparkSession
    if keep_stored and (table := get_forecasts_table(spark, output_dir)).commits():
        replace_forecasts(table, records, now)
        return table
    batch = filter_not_null(records, "building_id")
    combined = source.unionByName(batch, allowMissingColumns=True)
    max_id, row_count = combined.agg(F.max("forecast_id"), F.count("*")).first()
    num_partitions = min(math.ceil((row_count or 1) / ROWS_PER_PART), MAX_PARTS)
    table = get_forecasts_table(spark, output_dir, num_partitions)
    table.replace(
        _replace_building_rows(source, batch, now, max_id), layout=str(num_partitions)
    )
    return table


def replace_forecasts(table: MergeTable, records: DataFrame, now: datetime) -> None:
    """Replace all rows in ``table`` for the buildings in ``records``.

    New rows get ids above the current maximum, and ``now`` as ``created_at``. The replacement is one
    atomic commit, so a failure leaves each building with either all its old rows or all its new ones.
    """
    max_id = table.read().agg(F.max("forecast_id")).first()[0]
    table.merge(
        filter_not_null(records, "building_id"),
        lambda existing, batch: _replace_building_rows(existing, batch, now, max_id),
    )


def _replace_building_rows(
    existing: DataFrame, batch: DataFrame, now: datetime, max_id: int | None
) -> DataFrame:
    batch_buildings = batch.select("building_id").distinct()
    unchanged_rows = join_lookup(
        existing,
        batch_buildings,
        ["building_id"],
        spread_by="forecast_id",
        how="left_anti",
    )
    return unchanged_rows.unionByName(conform(batch, FORECASTS, now, max_id or 0))
