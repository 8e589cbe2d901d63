"""Fit every building's load model in one job, without collecting any building's readings.

1. Readings are shuffled once, by building and 64-day block, with large blocks split into shards.
   They are then aggregated per second, which collapses duplicates and most multi-meter readings.
2. Each shard is reduced to a small Gram matrix: its contribution to the normal equations.
3. Each building's Gram matrices are summed and the resulting system is solved.

A task therefore holds a bounded number of points or matrices, regardless of the building's size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.forecasting.equations import compute_block_gram_matrix, solve
from wattledger.forecasting.spec import DEFAULT_SPEC, SEASON_NAMES, ModelSpec
from wattledger.forecasting.training import training_summary
from wattledger.frames import cogroup, filter_not_null
from wattledger.functions import clock, exact
from wattledger.functions.clock import DAY
from wattledger.scaling import shards
from wattledger.session import shuffle_partitions
from wattledger.sources.checkpoints import checkpoint_and_aggregate

BLOCK_DAYS = 64

# Approximate maximum number of readings per task and per shard, before aggregation.
TASK_READINGS = 750_000
SHARD_READINGS = 250_000

# The Gram matrix is symmetric, so each shard stores only its upper triangle.
SHARE_SCHEMA = "building_id bigint, block bigint, shard bigint, products binary"

_WAVES = (
    "array<struct<period: bigint, harmonic: int, amplitude: double, phase: double>>"
)

# The trend starts at ``level`` at ``first_ds`` and rises by ``slope`` per day. Each changepoint in
# ``bends`` adds its ``change`` to that slope from its ``day`` on. A reading h days after ``last_ds``
# has variance rmse^2 + drift * h^3. Each row holds all parameters needed to evaluate its model.
MODEL_SCHEMA = f"""
    building_id bigint, status string, training_rows bigint, training_dates bigint,
    first_ds timestamp_ntz, last_ds timestamp_ntz, energy_mean double, energy_std double,
    temperature_mean double, level double, slope double,
    bends array<struct<day: double, change: double>>,
    {", ".join(f"{name} {_WAVES}" for name in SEASON_NAMES)},
    temperature_coef double, rmse double, drift double, iterations int, converged boolean
"""

FIT_REPORT = (
    "building_id",
    "status",
    "training_rows",
    "first_ds",
    "last_ds",
    "energy_std",
    "temperature_coef",
    "rmse",
    "iterations",
)


def fit_models(
    readings: DataFrame, days: DataFrame, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one model row per building in ``days``, the checkpointed training days of ``readings``.

    A building with a single training timestamp gets the status 'too_few_rows' and no coefficients.
    A fit that was still improving at ``max_iterations`` is usable, but is not marked as ``converged``.
    """
    first_second = clock.seconds_since_origin("first_ds")
    last_second = clock.seconds_since_origin("last_ds")
    shards_per_day = F.greatest(
        F.col("most_times") / spec.shard_points, F.col("most_readings") / SHARD_READINGS
    )
    scaling_columns = {
        "first_second": first_second,
        "seconds": F.greatest(last_second - first_second, F.lit(1)),
        "energy_unit": F.coalesce(F.nullifzero("energy_scale"), F.lit(1.0)),
        "shards": F.ceil(BLOCK_DAYS * shards_per_day),
    }
    summaries, reading_count = checkpoint_and_aggregate(
        training_summary(days).withColumns(scaling_columns), F.sum("reading_count")
    )
    num_partitions = max(
        shuffle_partitions(days.sparkSession),
        math.ceil((reading_count or 0) / TASK_READINGS),
    )
    schema = StructType.fromDDL(MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_building_model(building_grams: pa.Table, summary_row: pa.Table) -> pa.Table:
        model = summary_row.to_pylist()[0] | {"status": "too_few_rows"}
        if model["first_ds"] < model["last_ds"]:
            sorted_grams = building_grams.sort_by(
                [("block", "ascending"), ("shard", "ascending")]
            ).to_pydict()
            upper_triangle = sum(
                np.frombuffer(packed) for packed in sorted_grams["products"]
            )
            model |= {
                "status": "fitted",
                **solve(_triangle_to_symmetric(upper_triangle), model, spec),
            }
        return pa.Table.from_pylist([model], arrow_schema)

    gram_matrices = _compute_block_gram_matrices(
        readings, days, summaries, spec, num_partitions
    )
    return cogroup(gram_matrices, summaries, ["building_id"]).applyInArrow(
        fit_building_model, schema
    )


def _triangle_to_symmetric(upper_triangle: np.ndarray) -> np.ndarray:
    upper_mask = ~np.tri(math.isqrt(2 * len(upper_triangle)), k=-1, dtype=bool)
    matrix = np.empty(upper_mask.shape)
    matrix[upper_mask] = matrix.T[upper_mask] = upper_triangle
    return matrix


def _compute_block_gram_matrices(
    readings: DataFrame,
    days: DataFrame,
    summaries: DataFrame,
    spec: ModelSpec,
    num_partitions: int,
) -> DataFrame:
    valid_readings = (
        filter_not_null(readings, "building_id", "energy_kwh")
        .select(
            "building_id",
            clock.seconds_since_origin("reading_ts").alias("second"),
            "energy_kwh",
        )
        .withColumn("block", exact.integer_divide(F.col("second"), BLOCK_DAYS * DAY))
    )
    weather = days.select(
        "building_id",
        clock.time_bucket_index("first_ds", DAY).alias("day_number"),
        "weather_rows",
        (F.col("temperature_sum").cast("double") / F.col("weather_rows")).alias(
            "temperature"
        ),
    )
    standardized = F.try_divide(
        F.col("temperature") - F.col("temperature_mean"), "temperature_std"
    )
    context = weather.join(summaries, "building_id").withColumns(
        {
            "block": exact.integer_divide(F.col("day_number"), BLOCK_DAYS),
            "temperature_z": F.zeroifnull(standardized),
        }
    )
    schema = StructType.fromDDL(SHARE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_shard_gram_matrix(
        keys: tuple, block_points: pa.Table, block_days: pa.Table
    ) -> pa.Table:
        has_weather = np.isin(
            block_points["second"].to_numpy() // DAY, block_days["day_number"]
        )
        if not has_weather.any():
            return arrow_schema.empty_table()
        gram_matrix = compute_block_gram_matrix(
            block_points.filter(has_weather), block_days, spec
        )
        upper_triangle = gram_matrix[~np.tri(len(gram_matrix), k=-1, dtype=bool)]
        return pa.table(
            [[value] for value in (*keys, upper_triangle.tobytes())],
            schema=arrow_schema,
        )

    partition_keys = ["building_id", "block", "shard"]
    points = (
        shards.assign_shards(
            valid_readings,
            summaries.select("building_id", "shards"),
            ["building_id"],
            by="second",
        )
        .select(*partition_keys, "second", "energy_kwh")
        .repartition(num_partitions, *partition_keys)
        .groupBy(*partition_keys, "second")
        .agg(F.count("*").alias("readings"), exact.mean("energy_kwh").alias("energy"))
    )
    cogrouped = shards.cogroup_with_context(
        points, context, ["building_id", "block"], num_partitions
    )
    return cogrouped.applyInArrow(compute_shard_gram_matrix, schema)
