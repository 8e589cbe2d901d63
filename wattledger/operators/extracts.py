"""Samples and subsets of readings for exploration, modelling and charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null
from wattledger.functions import clock, exact
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.ranking import (
    TOP_N_BUCKETS,
    top_n_per_group,
    prefilter_top_n,
    smallest_n_by_key,
    add_row_numbers,
)
from wattledger.sources.schemas import (
    READING_CONTENT_COLUMNS,
    READING_CORE_COLUMNS,
    Table,
)


def sample_readings(readings: DataFrame, n: int = 100_000) -> DataFrame:
    """Return the ``n`` readings with the lowest ids."""
    return smallest_n_by_key(readings.select(*READING_CONTENT_COLUMNS), "reading_id", n)


def stratified_sample(readings: DataFrame, n: int = 2_000, seed: int = 42) -> DataFrame:
    """Return a deterministic uniform sample of up to ``n`` readings per building.

    ``weight`` is the sampling weight: the building's reading count divided by its sample size.
    """
    valid_readings = filter_not_null(readings, "building_id").select(
        *READING_CORE_COLUMNS
    )
    sample_hash = exact.uniform_hash("reading_id", seed=seed)
    # Each hash bucket is 19% wider than the last, so large buildings retain only slightly over n rows.
    candidates = prefilter_top_n(
        valid_readings, ["building_id"], F.floor(4 * F.log2(sample_hash)), n
    )
    building_window = Window.partitionBy("building_id")
    group_size = F.coalesce("group_rows", F.count("*").over(building_window))
    row_number = F.row_number().over(building_window.orderBy(sample_hash, "reading_id"))
    return (
        candidates.withColumns(
            {"weight": group_size / F.least(group_size, F.lit(n)), "place": row_number}
        )
        .filter(F.col("place") <= n)
        .select(*READING_CORE_COLUMNS, "weight")
    )


def series_slice(df: DataFrame, table: Table, buildings: DataFrame) -> DataFrame:
    """Filter rows of ``table`` to ``buildings`` and add ``seq``, a time-ordered row number per building."""
    filtered = join_lookup(
        df,
        buildings.select("building_id"),
        ["building_id"],
        spread_by=table.key,
        how="left_semi",
    )
    return add_row_numbers(
        filtered, ["building_id"], [table.time_column, table.key], "seq"
    )


def latest_readings(readings: DataFrame, n: int) -> DataFrame:
    """Return the id, timestamp and energy of each building's latest ``n`` readings across all meters."""
    columns = ["building_id", "reading_id", "reading_ts", "energy_kwh"]
    valid_readings = filter_not_null(readings, "building_id").select(*columns)
    negated_epoch_day = -F.unix_date(clock.calendar_date("reading_ts"))
    candidates = prefilter_top_n(valid_readings, ["building_id"], negated_epoch_day, n)
    order_by = ["reading_ts", "reading_id"]
    num_buckets = F.when(
        F.col("group_rows") > TOP_N_BUCKETS * n, TOP_N_BUCKETS
    ).otherwise(1)
    return top_n_per_group(
        candidates, ["building_id"], order_by, n, descending=True, heats=num_buckets
    ).select(*columns)


def earliest_forecasts(forecasts: DataFrame, n: int = 48) -> DataFrame:
    """Return the id, timestamp and energy of each building's earliest ``n`` timestamped forecasts."""
    valid_forecasts = filter_not_null(
        forecasts, "building_id", "forecast_timestamp"
    ).select("building_id", "forecast_id", "forecast_timestamp", "forecast_energy_kwh")
    return top_n_per_group(
        valid_forecasts, ["building_id"], ["forecast_timestamp", "forecast_id"], n
    )


def actual_and_forecast_series(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union readings and stored forecasts into one time series per building for charting."""

    def to_series(
        df: DataFrame,
        series_name: str,
        id_column: str,
        time_column: str,
        energy_column: str,
    ) -> DataFrame:
        return df.select(
            "building_id",
            F.lit(series_name).alias("series"),
            F.col(id_column).alias("row_id"),
            F.col(time_column).alias("ds"),
            F.col(energy_column).cast("decimal(12,3)").alias("kwh"),
        )

    return to_series(
        readings, "actual", "reading_id", "reading_ts", "energy_kwh"
    ).union(
        to_series(
            forecasts,
            "forecast",
            "forecast_id",
            "forecast_timestamp",
            "forecast_energy_kwh",
        )
    )
