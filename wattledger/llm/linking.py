"""Find the connected components formed by pairwise matches within groups of any size.

Pairs are never materialized. Each task processes a tile (a small group, or two blocks of a large one)
and emits only its spanning forest. Large groups take two passes. The first compares every block with
the group's first block, which takes linear time and connects most of a cluster of duplicates. The second
compares the members outside the largest component with all others, so that no match is missed.

A passage shared by many unrelated documents leaves many members outside the largest component. In that
case, a linear-time count first prunes those that share too few features with all other components combined.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.components import connected_components, with_roots
from wattledger.llm.storage import materialize, materialize_compact
from wattledger.llm.workers import make_udf, map_rows

# Builds a matcher from a tile's contents. The matcher maps a member index and candidate indices to a match mask.
Test = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Maps content to its distinct 64-bit features and the minimum overlap required for a match.
FeatureExtractor = Callable[[bytes], tuple[np.ndarray, int]]

# A member occupies one slot ("place") in a block, plus one for every this many bytes of content.
BYTES_PER_PLACE = 4096

# With up to this many blocks outside the largest component, comparing them all is cheaper than pruning.
FEW_BLOCKS = 4


def cluster_within_groups(
    members: DataFrame, test: Test, extractor: FeatureExtractor, block_places: int
) -> DataFrame:
    """Return the connected components of ``members``, which has ``group``, ``node`` and binary ``content``.

    Two nodes are connected if they share a group and pass ``test``. The output has the same format as
    :func:`connected_components` and does not depend on ``block_places``.
    """
    slots = 1 + F.floor(F.octet_length("content") / BYTES_PER_PLACE)
    members = materialize(members.withColumn("places", slots), "members")
    group_sizes = members.groupBy("group").agg(F.sum("places").alias("total"))
    large_groups = materialize_compact(
        group_sizes.filter(F.col("total") > 2 * block_places), "large-groups"
    )
    if not large_groups.count():
        return connected_components(
            _spanning_edges(members, F.lit(0), F.lit(1), F.lit(1), test)
        )

    def count_blocks(total_slots: Column) -> Column:
        return F.ceil(total_slots / block_places)

    def assign_block(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("group", "node"), blocks)

    blocks = F.coalesce(count_blocks(F.col("total")), F.lit(1))
    with_sizes = members.join(large_groups, "group", "left")
    roots = connected_components(
        _spanning_edges(with_sizes, assign_block(blocks), F.lit(1), blocks, test)
    )

    large_members = materialize(
        with_roots(members.join(large_groups, "group", "semi"), roots, "node"),
        "large-members",
    )
    largest_components, max_outside_slots = _find_largest_components(large_members)
    if max_outside_slots > FEW_BLOCKS * block_places:
        isolated = _find_isolated_nodes(
            large_members.join(largest_components, "group"), extractor
        )
        large_members = large_members.join(isolated, "node", "left_anti")
        largest_components, max_outside_slots = _find_largest_components(large_members)
    if not max_outside_slots:
        return roots
    n_outer = count_blocks(F.col("outside"))
    n_core = count_blocks(F.col("core.places"))
    block = F.when(
        F.col("root") == F.col("core.root"), n_outer + assign_block(n_core)
    ).otherwise(assign_block(n_outer))
    edges = _spanning_edges(
        large_members.join(largest_components, "group"),
        block,
        n_outer,
        n_outer + n_core,
        test,
    )
    return connected_components(roots.union(edges))


def _find_largest_components(members: DataFrame) -> tuple[DataFrame, int]:
    """Return each multi-component group's largest component and ``outside`` slot count, and the maximum count."""
    component_sizes = members.groupBy("group", "root").agg(
        F.sum("places").alias("places")
    )
    largest_components = component_sizes.groupBy("group").agg(
        F.max(F.struct("places", "root")).alias("core"),
        (F.sum("places") - F.max("places")).alias("outside"),
    )
    largest_components = materialize_compact(
        largest_components.filter("outside > 0"), "cores"
    )
    return largest_components, largest_components.agg(F.max("outside")).first()[0] or 0


def _find_isolated_nodes(members: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Return nodes outside the largest component that share too few features with all other components to match."""
    is_outsider = F.max(F.col("root") != F.col("core.root")).alias("is_outsider")
    nodes = materialize(
        members.groupBy("node", "root", "content").agg(is_outsider), "divided-members"
    )
    nodes = nodes.withColumn(
        "its", make_udf(extractor, "all array<long>, needed int")("content")
    )
    features = nodes.select(
        "node",
        "root",
        "is_outsider",
        "its.needed",
        F.explode("its.all").alias("feature"),
    )
    shared = (
        features.groupBy("feature")
        .agg((F.min("root") != F.max("root")).alias("bridges"))
        .filter("bridges")
    )
    flagged_features = features.filter("is_outsider").join(
        materialize(shared, "bridges"), "feature", "left"
    )
    node_flags = flagged_features.groupBy("node").agg(
        (F.count("bridges") < F.min("needed")).alias("isolated")
    )
    return materialize_compact(node_flags.filter("isolated").select("node"), "isolated")


def _spanning_edges(
    members: DataFrame,
    block: Column,
    leading_blocks: Column,
    blocks: Column,
    test: Test,
) -> DataFrame:
    """Compare each of a group's first ``leading_blocks`` with all its other blocks and return spanning edges."""
    partner_blocks = F.sequence(
        F.lit(0), F.when(block < leading_blocks, blocks).otherwise(leading_blocks) - 1
    )
    tile_keys = ["group", "first", "second"]
    partitioned = (
        members.withColumns(
            {"block": block, "blocks": blocks, "partner": F.explode(partner_blocks)}
        )
        .filter("partner != block OR blocks = 1")
        .select(
            "group",
            F.least("block", "partner"),
            F.greatest("block", "partner"),
            "node",
            "content",
        )
        .toDF(*tile_keys, "node", "content")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "node")
    )
    return map_rows(
        partitioned, partial(_build_spanning_forests, test), "node long, root long"
    )


def _build_spanning_forests(test: Test, rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
        *_, nodes, contents = zip(*tile_rows)
        matcher = test(contents)
        unvisited = np.arange(len(nodes))
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                is_match = matcher(frontier.pop(), unvisited)
                matched, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
                frontier += matched
                yield from ((nodes[member], nodes[root]) for member in matched)
