"""Train and apply the per-building isolation forests across the cluster.

Each tree samples by row index from all of a building's complete readings, ordered by the hash of
the reading ID (``ticket``). Features are standardized with statistics over all of those readings.

Readings are partitioned into shards of bounded size. Most buildings fit into one shard and are trained,
scored and labelled in a single task. For larger buildings, each shard emits its partial sums and sampled
rows and is then scored with a copy of the forest. The threshold is an exact quantile across all shards.
"""

import json
import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattledger.detection import forest
from wattledger.detection.features import FEATURES, is_complete, add_calendar_features
from wattledger.frames import cogroup, filter_not_null
from wattledger.operators.findings import label_logged_anomalies
from wattledger.operators.quality import non_null_counts
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.quantiles import exact_quantiles
from wattledger.scaling.shards import assign_shards, shard_hash, cogroup_with_context
from wattledger.sources.checkpoints import checkpoint, checkpoint_and_aggregate
from wattledger.sources.schemas import MEASURES, READING_CORE_COLUMNS, READINGS

INPUT_COLUMNS = tuple(f"_{name}" for name in FEATURES)
PASSTHROUGH_COLUMNS = ("building_id", "reading_id", "reading_ts", *MEASURES)
MODEL_SCHEMA = "building_id bigint, forest binary, threshold double"
SAMPLE_SCHEMA = (
    "building_id bigint, shards bigint, shard bigint, points binary, sums string"
)
SCORED_SCHEMA = (
    f"{READINGS.schema_of(READING_CORE_COLUMNS)}, score double, threshold double"
)

# Scores are single precision, so a bucket of this width holds a bounded number of distinct values.
SCORE_BUCKET_WIDTH = 0.001


@dataclass(frozen=True)
class DetectorSpec:
    """Detector settings. ``contamination`` is the fraction of a building's readings to flag.

    ``shard_rows`` is the approximate maximum number of readings a Python worker holds in memory.
    It does not affect the results.
    """

    trees: int = 100
    sample_size: int = 256
    contamination: Decimal = Decimal("0.01")
    seed: int = 42
    shard_rows: int = 80_000

    def draws(self, complete_rows: int) -> np.ndarray:
        """Return each tree's sample indices for a building with ``complete_rows`` complete readings."""
        return forest.sample_row_indices(
            complete_rows, self.trees, self.sample_size, self.seed
        )


DEFAULT_SPEC = DetectorSpec()


def compute_building_sizes(
    readings: DataFrame, spec: DetectorSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each building's ``shards``, ``complete_rows`` and non-null count per feature."""
    return (
        add_calendar_features(readings)
        .groupBy("building_id")
        .agg(
            F.count_if(is_complete()).alias("complete_rows"), *non_null_counts(FEATURES)
        )
        .withColumn("shards", F.ceil(F.col("row_count") / spec.shard_rows))
    )


def detect_anomalies(
    readings: DataFrame,
    spec: DetectorSpec = DEFAULT_SPEC,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``score`` and ``anomaly`` (-1 if flagged, otherwise 1) to each reading with a building ID.

    Readings with a missing feature are excluded from training and get null in both columns. Pass the
    result of :func:`compute_building_sizes` as ``sizes`` to avoid an extra scan.
    """

    def fit_and_score(building: pa.Table) -> pa.Table:
        scores = _compute_scores(building, _fit_forest(building, spec))
        return _build_scored_table(building, scores, _compute_threshold(scores, spec))

    sharded_df = _assign_shards(
        readings, compute_building_sizes(readings, spec) if sizes is None else sizes
    )
    small_df = sharded_df.where("shards = 1")
    large_df = _materialize_large_buildings(sharded_df.where("shards > 1"))
    scored_df = checkpoint(
        _score_shards(large_df, _fit_across_shards(large_df, spec)).drop("threshold")
    )
    with_threshold_df = join_lookup(
        scored_df,
        _compute_thresholds(scored_df, spec),
        ["building_id"],
        spread_by="reading_id",
        how="left",
    )
    return (
        _group_by_building(small_df, *READING_CORE_COLUMNS)
        .applyInArrow(fit_and_score, SCORED_SCHEMA)
        .unionByName(with_threshold_df)
        .select(*READING_CORE_COLUMNS, "score", _anomaly_label())
    )


def train(readings: DataFrame, spec: DetectorSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit a ``forest`` and ``threshold`` for each building with at least ``sample_size`` complete readings."""

    def fit_building(building: pa.Table) -> pa.Table:
        forest_bytes = (
            _fit_forest(building, spec) if len(building) >= spec.sample_size else None
        )
        return _build_model_table(
            building,
            forest_bytes,
            _compute_threshold(_compute_scores(building, forest_bytes), spec),
        )

    complete_df = readings.where(is_complete())
    sharded_df = _assign_shards(complete_df, compute_building_sizes(complete_df, spec))
    small_df = sharded_df.where("shards = 1")
    large_df = _materialize_large_buildings(
        sharded_df.where(f"shards > 1 AND complete_rows >= {spec.sample_size}")
    )
    forests_df = checkpoint(_fit_across_shards(large_df, spec))
    thresholds_df = _compute_thresholds(
        checkpoint(_score_shards(large_df, forests_df)), spec
    )
    return (
        _group_by_building(small_df, "building_id", "reading_id")
        .applyInArrow(fit_building, MODEL_SCHEMA)
        .where("forest IS NOT NULL")
        .unionByName(
            forests_df.select("building_id", "forest").join(
                thresholds_df, "building_id"
            )
        )
    )


def apply(
    readings: DataFrame, models: DataFrame, spec: DetectorSpec = DEFAULT_SPEC
) -> DataFrame:
    """Score new readings with ``models`` from :func:`train`; ``is_scored`` marks rows that got a score."""
    sizes_df = checkpoint(compute_building_sizes(readings, spec))
    matched_models_df = join_lookup(
        models, sizes_df, ["building_id"], spread_by="building_id"
    )
    scored_df = _score_shards(_assign_shards(readings, sizes_df), matched_models_df)
    is_scored = F.col("score").isNotNull()
    return scored_df.select(
        "reading_id",
        "building_id",
        "reading_ts",
        is_scored.alias("is_scored"),
        "score",
        F.when(is_scored, F.col("threshold")).alias("threshold"),
        _anomaly_label(),
    )


def compare_with_findings(detections: DataFrame, findings: DataFrame) -> DataFrame:
    """Compute per-building precision and recall of :func:`detect_anomalies` against staff-logged findings."""
    is_logged = F.col("is_anomaly")
    is_flagged = F.col("anomaly") == -1
    return (
        label_logged_anomalies(filter_not_null(detections, "score"), findings)
        .groupBy("building_id")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_logged).alias("logged"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_logged & is_flagged).alias("agreed"),
        )
        .withColumn("precision", F.try_divide("agreed", "flagged"))
        .withColumn("recall", F.try_divide("agreed", "logged"))
    )


def _assign_shards(readings: DataFrame, sizes: DataFrame) -> DataFrame:
    valid_df = filter_not_null(readings, "building_id").select(*PASSTHROUGH_COLUMNS)
    return assign_shards(
        valid_df,
        sizes.select("building_id", "shards", "complete_rows"),
        ["building_id"],
        by="reading_id",
    )


def _materialize_large_buildings(large_df: DataFrame) -> DataFrame:
    """Checkpoint large buildings so that their three passes do not each rescan all other readings."""
    checkpointed_df, row_count = checkpoint_and_aggregate(large_df, F.count("*"))
    return checkpointed_df if row_count else checkpointed_df.limit(0)


def _repartition_with_features(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition by building before deriving features, since doubles compress far worse than decimals."""
    inputs = {
        input_name: F.col(name).cast("double")
        for name, input_name in zip(FEATURES, INPUT_COLUMNS)
    }
    repartitioned_df = df.select(*extra_keys, *PASSTHROUGH_COLUMNS).repartition(
        "building_id", *extra_keys
    )
    return add_calendar_features(repartitioned_df).withColumns(inputs)


def _group_by_building(df: DataFrame, *columns: str) -> GroupedData:
    """Group by building, adding the ``ticket`` hash after the shuffle because hashes do not compress."""
    row_hash = shard_hash("reading_id").alias("ticket")
    return (
        _repartition_with_features(df)
        .select(*columns, *INPUT_COLUMNS, row_hash)
        .groupBy("building_id")
    )


def _fit_across_shards(sharded_df: DataFrame, spec: DetectorSpec) -> DataFrame:
    """Fit a forest for each multi-shard building, leaving its threshold null."""

    def sample_shard(shard: pa.Table, shard_offset: pa.Table) -> pa.Table:
        points = _features_in_sample_order(shard)
        counts = shard_offset.to_pylist()[0]
        local_indices = (
            np.unique(spec.draws(counts["complete_rows"])) - counts["before"]
        )
        sampled_points = points[
            local_indices[(local_indices >= 0) & (local_indices < len(points))]
        ]
        result = shard_offset.select(["building_id", "shards", "shard"]).append_column(
            "points", [[sampled_points.tobytes()]]
        )
        return result.append_column(
            "sums", [[json.dumps(forest.power_sums(points).tolist())]]
        )

    def fit_building(shard_samples: pa.Table) -> pa.Table:
        partials = shard_samples.sort_by("shard").to_pydict()
        sums = sum(
            np.array(json.loads(sums_json), object) for sums_json in partials["sums"]
        )
        sampled_points = np.frombuffer(b"".join(partials["points"])).reshape(
            -1, len(INPUT_COLUMNS)
        )
        samples = sampled_points[
            np.unique(spec.draws(sums[0, 0]), return_inverse=True)[1]
        ]
        model = _build_model_table(
            shard_samples, forest.fit(samples, sums, spec.seed), None
        )
        return model.append_column("shards", shard_samples["shards"][:1])

    complete_df = sharded_df.where(is_complete())
    row_offset = F.sum("count").over(
        Window.partitionBy("building_id").orderBy("shard")
    ) - F.col("count")
    counts_df = complete_df.groupBy(
        "building_id", "shards", "complete_rows", "shard"
    ).count()
    offsets_df = counts_df.withColumn("before", row_offset)
    features_df = _repartition_with_features(complete_df, "shard").select(
        "building_id",
        "shard",
        "reading_id",
        shard_hash("reading_id").alias("ticket"),
        *INPUT_COLUMNS,
    )
    samples_df = cogroup(
        features_df, offsets_df, ["building_id", "shard"]
    ).applyInArrow(sample_shard, SAMPLE_SCHEMA)
    return samples_df.groupBy("building_id").applyInArrow(
        fit_building, f"{MODEL_SCHEMA}, shards bigint"
    )


def _score_shards(sharded_df: DataFrame, models: DataFrame) -> DataFrame:
    def score_shard(shard: pa.Table, model_row: pa.Table) -> pa.Table:
        model = model_row.to_pylist()[0] if model_row else {}
        return _build_scored_table(
            shard, _compute_scores(shard, model.get("forest")), model.get("threshold")
        )

    return cogroup_with_context(
        _repartition_with_features(sharded_df, "shard").select(
            *READING_CORE_COLUMNS, "shard", *INPUT_COLUMNS
        ),
        models.select("building_id", "shards", "forest", "threshold"),
        ["building_id"],
    ).applyInArrow(score_shard, SCORED_SCHEMA)


def _compute_thresholds(scored_df: DataFrame, spec: DetectorSpec) -> DataFrame:
    values_df = filter_not_null(scored_df, "score").withColumns(
        {"value": F.col("score"), "frequency": F.lit(1)}
    )
    quantiles = {"threshold": 1 - spec.contamination}
    return exact_quantiles(
        values_df, ["building_id"], quantiles, SCORE_BUCKET_WIDTH, "reading_id"
    )


def _anomaly_label() -> Column:
    exceeds_threshold = F.col("score") > F.col("threshold")
    return F.when(exceeds_threshold, -1).when(~exceeds_threshold, 1).alias("anomaly")


# The functions below run in Python workers, on one shard at a time.


def _build_feature_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix of the complete rows and the boolean mask that selects them."""
    matrix = np.column_stack([table[name].to_numpy() for name in INPUT_COLUMNS])
    complete_mask = ~np.isnan(matrix).any(axis=1)
    return matrix[complete_mask], complete_mask


def _features_in_sample_order(table: pa.Table) -> np.ndarray:
    points, complete_mask = _build_feature_matrix(table)
    return points[
        np.lexsort(
            [table[name].to_numpy()[complete_mask] for name in ("reading_id", "ticket")]
        )
    ]


def _fit_forest(building: pa.Table, spec: DetectorSpec) -> bytes | None:
    points = _features_in_sample_order(building)
    if not len(points):
        return None
    return forest.fit(
        points.take(spec.draws(len(points)), axis=0),
        forest.power_sums(points),
        spec.seed,
    )


def _compute_scores(table: pa.Table, forest_bytes: bytes | None) -> pa.Array:
    scores = np.full(len(table), np.nan)
    if forest_bytes:
        points, complete_mask = _build_feature_matrix(table)
        scores[complete_mask] = forest.score(points, forest_bytes)
    return pa.array(scores, from_pandas=True)


def _compute_threshold(scores: pa.Array, spec: DetectorSpec) -> float | None:
    sorted_scores = np.sort(scores.drop_null())
    if not len(sorted_scores):
        return None
    position = (len(sorted_scores) - 1) * (1 - spec.contamination)
    low = sorted_scores[math.floor(position)]
    high = sorted_scores[math.ceil(position)]
    return low + (high - low) * float(position % 1)


def _build_scored_table(
    table: pa.Table, scores: pa.Array, threshold: float | None
) -> pa.Table:
    thresholds = pa.repeat(pa.scalar(threshold, pa.float64()), len(table))
    scored_table = table.select(READING_CORE_COLUMNS).append_column("score", scores)
    return scored_table.append_column("threshold", thresholds)


def _build_model_table(
    table: pa.Table, forest_bytes: bytes | None, threshold: float | None
) -> pa.Table:
    return pa.table(
        {
            "building_id": table["building_id"][:1],
            "forest": pa.array([forest_bytes], pa.binary()),
            "threshold": pa.array([threshold], pa.float64()),
        }
    )
