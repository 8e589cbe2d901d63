"""Cluster buildings into peer groups by daily load shape.

Implements Lloyd's k-means with one Spark aggregation per iteration. Unlike MLlib, it uses hash-based
initialization and exact sums, so the clusters do not depend on how the data is partitioned.
"""

import json
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, empty_dataframe, make_struct
from wattledger.functions import exact
from wattledger.sources.checkpoints import checkpoint

HOURS = 24
SCHEMA = "building_id bigint, peak_hour int, cluster_id int, distance double"

# Number of iterations to run before selecting the best initialization.
TRIAL_STEPS = 2

# Shapes are rounded to this many decimals so that exactly proportional loads have equal shapes.
SHAPE_DECIMALS = 12

Centroids = list[list[float]]


class Clustering(NamedTuple):
    """The result of assigning each building to its nearest centroid in ``centres``.

    ``means`` and ``lowest_ids`` cover only the non-empty clusters. ``explained`` increases as
    the within-cluster sum of squares decreases.
    """

    centres: Centroids
    means: Centroids
    lowest_ids: list[int]
    explained: float
    moved_share: float


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Return each building's ``peak_hour`` and its 24 hourly mean energies, normalized by their mean.

    Buildings with a missing hour or a non-positive mean are excluded.
    """
    hourly = (
        filter_not_null(readings, "building_id", "energy_kwh")
        .groupBy("building_id", F.hour("reading_ts").alias("hour"))
        .agg(exact.mean("energy_kwh").alias("kwh"))
    )
    mean_kwh = F.round(
        F.aggregate("kwh", F.lit(0.0), lambda acc, x: acc + x) / HOURS, SHAPE_DECIMALS
    )
    shape = F.transform(
        "kwh", lambda kwh: F.round(kwh / F.col("level"), SHAPE_DECIMALS)
    )
    return (
        hourly.groupBy("building_id")
        .agg(
            F.min_by("hour", F.struct(-F.col("kwh"), "hour")).alias("peak_hour"),
            F.sort_array(F.collect_list(F.struct("hour", "kwh")))["kwh"].alias("kwh"),
        )
        .withColumn("level", mean_kwh)
        .filter((F.size("kwh") == HOURS) & (F.col("level") > 0))
        .select("building_id", "peak_hour", shape.alias("shape"))
    )


def cluster_shapes(
    shapes: DataFrame,
    k: int = 4,
    n_init: int = 8,
    tolerance: float = 0.001,
    seed: int = 42,
) -> DataFrame:
    """Group :func:`compute_load_shapes` output into ``k`` clusters, at most one per distinct shape.

    The first iterations of all ``n_init`` trials run in the same Spark jobs. The best trial is then
    refined until the fraction of buildings reassigned is at most ``tolerance``. Clusters are numbered
    from 1 in order of their lowest building id; ``distance`` is the Euclidean distance to the cluster mean.
    """
    shapes = checkpoint(shapes)
    trials = _init_centroids(shapes, [[]] * n_init, k, seed)
    if not (k := len(trials[0])):
        return empty_dataframe(shapes.sparkSession, SCHEMA)
    for _ in range(TRIAL_STEPS):
        clusterings = _run_kmeans_step(shapes, trials, trials)
        trials = [clustering.means for clustering in clusterings]

    best = max(clusterings, key=lambda clustering: clustering.explained)
    while True:
        # Reinitialize the centroid of any cluster that has become empty.
        (refined,) = _run_kmeans_step(
            shapes, [best.centres], _init_centroids(shapes, [best.means], k, seed)
        )
        if refined.moved_share <= tolerance and refined.centres == best.means:
            break
        best = refined

    cluster_index = _nearest_centroid([best.centres])
    cluster_ids = [
        sorted(best.lowest_ids).index(lowest_id) + 1 for lowest_id in best.lowest_ids
    ]
    return _replicate_per_trial(shapes, 1).select(
        "building_id",
        "peak_hour",
        F.get(F.lit(cluster_ids), cluster_index).alias("cluster_id"),
        F.sqrt(F.get(_squared_distances([best.means]), cluster_index)).alias(
            "distance"
        ),
    )


def _replicate_per_trial(shapes: DataFrame, n_trials: int) -> DataFrame:
    return shapes.withColumn(
        "trial", F.explode(F.sequence(F.lit(0), F.lit(n_trials - 1)))
    )


def _squared_distances(trials: list[Centroids]) -> Column:
    """Return the squared distance from a row's ``shape`` to each centroid of its ``trial``."""

    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("shape", centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    # Use a single literal so that new centroids do not change the plan structure or generated code.
    centroids = F.from_json(F.lit(json.dumps(trials)), "array<array<array<double>>>")
    return F.transform(F.get(centroids, "trial"), squared_distance_to)


def _nearest_centroid(trials: list[Centroids]) -> Column:
    indexed_distances = F.transform(
        _squared_distances(trials), lambda dist, i: make_struct(far=dist, number=i)
    )
    return F.array_min(indexed_distances)["number"]


def _init_centroids(
    shapes: DataFrame, trials: list[Centroids], k: int, seed: int
) -> list[Centroids]:
    """Extend each trial to at most ``k`` centroids, sampling shapes weighted by squared distance (k-means++)."""
    for n_centroids in range(len(trials[0]), k):
        weight = F.array_min(_squared_distances(trials)) if n_centroids else F.lit(1.0)
        sampling_key = -F.log(
            exact.uniform_hash("building_id", "trial", seed=seed + n_centroids)
        ) / F.col("weight")
        sampled = (
            _replicate_per_trial(shapes, len(trials))
            .withColumn("weight", weight)
            .filter("weight > 0")
            .groupBy("trial")
            .agg(F.min_by("shape", F.struct(sampling_key, "building_id")))
            .collect()
        )
        if not sampled:
            break
        trials = [[*trials[trial], shape] for trial, shape in sorted(sampled)]
    return trials


def _run_kmeans_step(
    shapes: DataFrame, previous: list[Centroids], trials: list[Centroids]
) -> list[Clustering]:
    """Run one k-means iteration per trial, counting reassignments relative to the ``previous`` centroids."""
    totals = (
        _replicate_per_trial(shapes, len(trials))
        .withColumn("cluster", _nearest_centroid(trials))
        .withColumn("moved", F.col("cluster") != _nearest_centroid(previous))
        .select("*", F.posexplode("shape").alias("hour", "value"))
        .groupBy("trial", "cluster", "hour")
        .agg(
            F.sum(F.col("value").cast(f"decimal(38,{SHAPE_DECIMALS})")).alias("total"),
            F.count("*").alias("size"),
            F.count_if("moved").alias("moved"),
            F.min("building_id").alias("lowest_id"),
        )
        .collect()
    )
    by_trial = groupby(sorted(totals), key=lambda row: row.trial)
    return [_build_clustering(trials[trial], list(rows)) for trial, rows in by_trial]


def _build_clustering(centroids: Centroids, totals: list[Row]) -> Clustering:
    clusters = list(batched(totals, HOURS))
    return Clustering(
        centres=centroids,
        means=[
            [float(row.total / row.size) for row in cluster] for cluster in clusters
        ],
        lowest_ids=[cluster[0].lowest_id for cluster in clusters],
        explained=float(sum(row.total**2 / row.size for row in totals)),
        moved_share=sum(row.moved for row in totals) / sum(row.size for row in totals),
    )
