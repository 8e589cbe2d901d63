"""Exact descriptive statistics, outlier fences and histograms of meter values.

Meter values have low cardinality, so they are aggregated into :func:`value_counts` in a single
scan and all statistics are derived from those counts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import (
    filter_not_null,
    labels,
    alias_columns,
    empty_dataframe,
    make_struct,
    stack,
)
from wattledger.functions import exact
from wattledger.scaling import quantiles
from wattledger.sources.checkpoints import checkpoint

OUTLIER_MEASURES = ("energy_kwh", "demand_kw", "temperature_celsius")
DESCRIBED_QUANTILES = {
    "p25": Decimal("0.25"),
    "p50": Decimal("0.5"),
    "p75": Decimal("0.75"),
}

# Splits the decimal(10,3) range into at most 2,000,000 buckets of 10,000 possible values each.
VALUE_BUCKET_WIDTH = 10


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute and checkpoint the ``frequency`` of each non-null ``value`` per ``column_name``.

    The columns must be integers or decimals with a scale of at most three.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    grouped = filter_not_null(unpivoted, "value").groupBy("column_name", "value")
    return checkpoint(grouped.agg(F.count("*").alias("frequency")))


def grid_cell(
    temperature_step: Decimal = Decimal(1), energy_step: Decimal = Decimal(1)
) -> dict[str, Column]:
    """Return the edges of a reading's temperature-energy grid cell. Lower edges are inclusive."""
    edges = {}
    for axis, measure, step, data_type in (
        ("temperature", "temperature_celsius", temperature_step, "decimal(18,2)"),
        ("energy", "energy_kwh", energy_step, "decimal(18,3)"),
    ):
        scaled_value = exact.to_thousandths(measure)
        scaled_step = int(1000 * step)
        lower_edge = scaled_value - F.pmod(scaled_value, F.lit(scaled_step))
        edges[f"{axis}_lower"] = exact.from_thousandths(lower_edge).cast(data_type)
        edges[f"{axis}_upper"] = exact.from_thousandths(lower_edge + scaled_step).cast(
            data_type
        )
    return edges


def temperature_energy_grid(
    readings: DataFrame,
    temperature_step: Decimal = Decimal(1),
    energy_step: Decimal = Decimal(1),
) -> DataFrame:
    """Count the ``readings`` in each non-empty :func:`grid_cell`."""
    cells = filter_not_null(readings, "temperature_celsius", "energy_kwh").groupBy(
        *alias_columns(grid_cell(temperature_step, energy_step))
    )
    return cells.agg(F.count("*").alias("readings"))


def value_counts_and_grid(
    readings: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """:func:`value_counts` and the :func:`temperature_energy_grid` of whole units, from one scan."""
    temperature_bin, energy_bin = (
        F.floor(name).cast("int") for name in ("temperature_celsius", "energy_kwh")
    )
    structs = [
        make_struct(place=i, value=F.col(name), degrees=None, kwh=None)
        for i, name in enumerate(columns)
    ]
    structs.append(
        make_struct(
            place=len(columns), value=None, degrees=temperature_bin, kwh=energy_bin
        )
    )
    unpivoted = readings.select(F.inline(F.array(*structs)))
    counts = checkpoint(unpivoted.groupBy(*unpivoted.columns).count())
    column_name = F.get(F.lit(list(columns)), "place").alias("column_name")
    cells = filter_not_null(counts, "degrees", "kwh").select("degrees", "kwh", "count")
    cells = cells.toDF("temperature_celsius", "energy_kwh", "readings")
    return (
        filter_not_null(counts, "value").select(
            column_name, "value", F.col("count").alias("frequency")
        ),
        cells.select(*alias_columns(grid_cell()), "readings"),
    )


def _filter_by_column_name(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    return counts.filter(F.col("column_name").isin(*columns))


def describe(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column."""
    padded_counts = stack(
        [
            _filter_by_column_name(counts, columns),
            labels(counts.sparkSession, "column_name", columns),
        ]
    )
    return describe_groups(padded_counts, ["column_name"]).drop("missing_count")


def describe_groups(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`describe` statistics and null counts per group from ``value`` and ``frequency``."""
    value = F.col("value")
    frequency = F.col("frequency")
    n = F.sum(F.when(value.isNotNull(), frequency))
    value_sum = F.sum(value * frequency)
    squared_deviation_sum = exact.sum_squared_deviations(
        n, value_sum, F.sum(value * value * frequency)
    )
    moments = counts.groupBy(*keys).agg(
        F.zeroifnull(n).alias("value_count"),
        F.zeroifnull(F.sum(F.when(value.isNull(), frequency))).alias("missing_count"),
        (value_sum.cast("double") / n).alias("mean_value"),
        F.sqrt(F.try_divide(squared_deviation_sum, n - 1)).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles = quantiles.exact_quantiles(
        filter_not_null(counts, "value"), keys, DESCRIBED_QUANTILES, VALUE_BUCKET_WIDTH
    )
    stat_columns = [
        "mean_value",
        "std_value",
        "min_value",
        *DESCRIBED_QUANTILES,
        "max_value",
    ]
    return moments.join(quartiles, list(keys), "left").select(
        *keys,
        "value_count",
        "missing_count",
        *[F.col(name).cast("double") for name in stat_columns],
    )


def iqr_outliers(
    counts: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: Decimal = quantiles.IQR_MULTIPLIER,
) -> DataFrame:
    """Compute each column's IQR fences and count the values strictly outside them."""
    counts = _filter_by_column_name(counts, columns)
    bounds = quantiles.exact_quantiles(
        counts, ["column_name"], quantiles.QUARTILES, VALUE_BUCKET_WIDTH
    ).withColumns(quantiles.iqr_fences(iqr_multiplier))
    outlier_frequency = F.when(
        ~quantiles.inside_fences(F.col("value")), F.col("frequency")
    )
    # Safe to broadcast: bounds has one row per column.
    outliers = (
        counts.join(F.broadcast(bounds), "column_name")
        .groupBy("column_name", "lower_bound", "upper_bound")
        .agg(F.sum(outlier_frequency).alias("outlier_count"))
    )
    return (
        labels(counts.sparkSession, "column_name", columns)
        .join(outliers, "column_name", "left")
        .select(
            "column_name",
            F.zeroifnull("outlier_count").alias("outlier_count"),
            F.col("lower_bound").cast("double"),
            F.col("upper_bound").cast("double"),
        )
    )


def histogram(counts: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Compute a histogram with ``bins`` equal-width bins between the min and max of ``column``.

    Empty bins are included and the last bin's upper edge is inclusive. For a constant column, the
    range is padded by 0.5 on each side. The result is empty if the column has no non-null values.
    """
    scaled_counts = _filter_by_column_name(counts, [column]).select(
        exact.to_thousandths("value").alias("units"), "frequency"
    )
    low, high = scaled_counts.agg(F.min("units"), F.max("units")).first()
    if low is None:
        schema = "bin int, bin_lower double, bin_upper double, frequency bigint"
        return empty_dataframe(counts.sparkSession, schema)
    if low == high:
        low, high = low - 500, high + 500

    bin_index = F.least(
        exact.integer_divide((F.col("units") - low) * bins, high - low) + 1, F.lit(bins)
    )
    empty_bins = counts.sparkSession.range(1, bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    lower_edge = F.lit(low * bins) + (F.col("bin") - 1) * (high - low)
    return (
        scaled_counts.select(bin_index.alias("bin"), "frequency")
        .union(empty_bins)
        .groupBy("bin")
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            F.col("bin").cast("int"),
            (lower_edge / (1000 * bins)).alias("bin_lower"),
            ((lower_edge + (high - low)) / (1000 * bins)).alias("bin_upper"),
            "frequency",
        )
        .orderBy("bin")
    )
