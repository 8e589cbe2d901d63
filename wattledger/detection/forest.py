"""Build and traverse isolation trees (Liu, Ting and Zhou, "Isolation Forest", 2008).

All trees are processed together, one level at a time. Node ``i`` of one level has children ``2i`` and
``2i + 1`` in the next, and tree ``i`` is rooted at node ``i``. An unsplit node has an infinite
threshold, so its rows always go to the left child and every traversal has the same length.
"""

import io

import numpy as np

# Rows are scored in chunks that fit in the CPU cache.
CHUNK_ROWS = 512

# The top levels are traversed in one step, using a 32-bit mask with one bit per node of the next level.
TOP_LEVELS = 5


def sample_row_indices(
    row_count: int, tree_count: int, sample_size: int, seed: int
) -> np.ndarray:
    """Sample row indices for each tree, without replacement, from a building's ``row_count`` rows."""
    rng = np.random.default_rng(seed)
    return np.array(
        [
            rng.choice(row_count, min(sample_size, row_count), replace=False)
            for _ in range(tree_count)
        ]
    )


def power_sums(points: np.ndarray) -> np.ndarray:
    """Return the count, sum and sum of squares of each feature in thousandths, as Python integers.

    Integer arithmetic is exact, so the totals do not depend on how a building's rows are partitioned.
    """
    high, low = np.divmod(np.rint(1000 * points.T).astype(np.int64), 1 << 17)

    def sum_exact(values: np.ndarray) -> np.ndarray:
        return values.sum(axis=1).astype(object)

    sum_squares = (
        (sum_exact(high * high) << 34)
        + (sum_exact(high * low) << 18)
        + sum_exact(low * low)
    )
    return np.array(
        [
            [len(points)] * len(high),
            (sum_exact(high) << 17) + sum_exact(low),
            sum_squares,
        ],
        object,
    )


def fit(samples: np.ndarray, sums: np.ndarray, seed: int) -> bytes:
    """Standardize the per-tree ``samples`` with the building-wide :func:`power_sums` and build the trees.

    Returns a serialized NumPy archive containing only the reachable nodes.
    """
    count, total, sum_squares = sums
    mean = (total / (1000 * count)).astype(float)
    std = np.sqrt(
        ((count * sum_squares - total**2) / (1000 * count) ** 2).astype(float)
    )
    std[std == 0] = 1
    samples = np.float32((samples - mean) / std)
    trees = build_trees(samples, np.random.default_rng(seed).spawn(1)[0])
    # NumPy reduces the first axis many times faster than a middle one.
    by_row = np.ascontiguousarray(samples.swapaxes(0, 1))
    extent = [by_row.min(axis=0).mean(axis=0), by_row.max(axis=0).mean(axis=0)]
    archive = io.BytesIO()
    np.savez(
        archive,
        mean=mean,
        std=std,
        extent=extent,
        sample_size=samples.shape[1],
        **_pack(**trees)
    )
    return archive.getvalue()


def score(points: np.ndarray, forest_bytes: bytes) -> np.ndarray:
    """Compute anomaly scores in (0, 1] with a forest from :func:`fit`. Shorter paths score higher.

    A tree cannot distinguish a point far outside its sample range from one on the boundary, so an
    unsampled spike would score like an ordinary high value. To correct for this, the path length is
    reduced to its expected value, given each split's probability of isolating the point had it been sampled.
    """
    model = dict(np.load(io.BytesIO(forest_bytes)))
    standardized = np.float32((points - model.pop("mean")) / model.pop("std"))
    (low, high), baseline_depth = model.pop("extent"), max(
        expected_depth(model.pop("sample_size")), 1
    )
    excess = np.float64(
        np.maximum(np.maximum(low - standardized, standardized - high), 0)
    )
    isolation_prob = (excess / (excess + (high - low) + 1e-3)).mean(axis=1) + 1e-12
    trees = _unpack_forest(**model) if "is_split" in model else model
    path_length = (
        -np.expm1(
            baseline_depth
            * mean_relative_depth(standardized, **trees)
            * np.log1p(-isolation_prob)
        )
        / isolation_prob
    )
    return np.float32(np.exp2(-path_length / baseline_depth))


def _pack(
    feature: np.ndarray, threshold: np.ndarray, depth: np.ndarray
) -> dict[str, np.ndarray]:
    """Compact the output of :func:`build_trees` by dropping padding nodes."""
    is_split = np.isfinite(threshold)
    splits = np.flatnonzero(is_split)
    leaves = _find_leaves(is_split, len(depth) - len(feature))
    return {
        "is_split": np.packbits(is_split),
        "node_count": np.array(len(feature)),
        "feature": feature[splits],
        "values": np.concatenate([threshold[splits], depth[leaves]]),
    }


def _unpack_forest(
    is_split: np.ndarray,
    node_count: np.ndarray,
    feature: np.ndarray,
    values: np.ndarray,
) -> dict:
    """Invert :func:`_pack`, relying on every tree having one more leaf than it has splits."""
    is_split = np.unpackbits(is_split)[:node_count].view(bool)
    tree_count = len(values) - 2 * len(feature)
    splits = np.flatnonzero(is_split)
    depth = np.zeros(node_count + tree_count, np.float32)
    features = np.zeros(node_count, np.int8)
    threshold = np.full(node_count, np.inf, np.float32)
    features[splits] = feature
    threshold[splits], depth[_find_leaves(is_split, tree_count)] = np.split(
        values, [len(splits)]
    )
    return {"feature": features, "threshold": threshold, "depth": depth}


def _find_leaves(is_split: np.ndarray, tree_count: int) -> np.ndarray:
    """Return the indices of the reachable leaf nodes below the last split level."""
    is_reachable = np.ones(tree_count, bool)
    level_offset = 0
    while level_offset < len(is_split):
        is_reachable = np.column_stack(
            [is_reachable, is_split[level_offset : 2 * level_offset + tree_count]]
        ).ravel()
        level_offset = 2 * level_offset + tree_count
    return np.flatnonzero(is_reachable)


def expected_depth(sizes: np.ndarray) -> np.ndarray:
    """Return the average path length needed to isolate one of ``sizes`` random points."""
    n = np.maximum(sizes, 3)
    return np.where(
        sizes > 2, 2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n), sizes == 2
    )


def build_trees(samples: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Build one tree per sample from ``samples``, an array of shape (trees, rows, features).

    Returns the ``feature`` and ``threshold`` of all nodes in level order, and each leaf's
    ``depth`` relative to the expected depth of a random point.
    """
    tree_count, sample_size, feature_count = samples.shape
    rows = samples.reshape(-1, feature_count)
    node = np.repeat(np.arange(tree_count), sample_size)
    features = []
    thresholds = []
    depth = np.zeros(tree_count)
    for _ in range(max(1, (sample_size - 1).bit_length())):
        node_sizes = np.bincount(node, minlength=len(depth))
        nonempty_nodes = np.flatnonzero(node_sizes > 0)
        group_ids = np.empty(len(depth), int)
        group_ids[nonempty_nodes] = np.arange(len(nonempty_nodes))
        priorities = rng.random((len(nonempty_nodes), feature_count))
        split_features, values, low, high = _choose_features(
            rows, group_ids.take(node), node_sizes[nonempty_nodes], priorities
        )
        split_values = np.minimum(
            np.float32(rng.uniform(low, high)), np.nextafter(high, low)
        )

        feature = np.zeros(len(depth), np.int8)
        threshold = np.full(len(depth), np.inf, np.float32)
        feature[nonempty_nodes], threshold[nonempty_nodes] = split_features * (
            low < high
        ), np.where(low < high, split_values, np.inf)
        features.append(feature)
        thresholds.append(threshold)
        node = 2 * node + (values > threshold.take(node))
        depth = np.repeat(depth + np.isfinite(threshold), 2)

    depth += expected_depth(np.bincount(node, minlength=len(depth)))
    relative_depth = (
        depth / expected_depth(np.array(sample_size))
        if sample_size > 1
        else np.ones(len(depth))
    )
    return {
        "feature": np.concatenate(features),
        "threshold": np.concatenate(thresholds),
        "depth": np.float32(relative_depth),
    }


def _choose_features(
    rows: np.ndarray,
    group_ids: np.ndarray,
    group_sizes: np.ndarray,
    priorities: np.ndarray,
) -> tuple:
    """Select the highest-priority non-constant feature for each group of rows.

    Also returns each row's value for that feature and each group's min and max, which are equal if all
    features are constant. Features are tried one at a time, since the first is usually non-constant.
    """
    feature_count = rows.shape[1]
    selected = priorities.argmax(axis=1)
    low, high = (
        np.full(len(priorities), limit, rows.dtype) for limit in (np.inf, -np.inf)
    )
    values = rows.take(
        np.arange(0, rows.size, feature_count) + selected.take(group_ids)
    )
    row_indices = np.arange(len(rows))
    candidate_values = values
    for remaining_features in reversed(range(feature_count)):
        np.minimum.at(low, group_ids, candidate_values)
        np.maximum.at(high, group_ids, candidate_values)
        is_constant = (low == high) & (group_sizes > 1)
        if not remaining_features or not is_constant.any():
            break
        retry_groups = np.flatnonzero(is_constant)
        retry_rows = np.flatnonzero(is_constant.take(group_ids))
        priorities[retry_groups, selected[retry_groups]] = -1
        selected[retry_groups], low[retry_groups], high[retry_groups] = (
            priorities[retry_groups].argmax(axis=1),
            np.inf,
            -np.inf,
        )
        row_indices = row_indices[retry_rows]
        group_ids = group_ids[retry_rows]
        values[row_indices] = candidate_values = rows.take(
            row_indices * feature_count + selected[group_ids]
        )
    return selected, values, low, high


def mean_relative_depth(
    points: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: np.ndarray
) -> np.ndarray:
    """Return each point's relative depth, averaged over the trees from :func:`build_trees`."""
    tree_count = len(depth) - len(feature)
    feature = feature.astype(int)
    means = np.empty(len(points))
    top_levels = min(TOP_LEVELS, (len(depth) // tree_count).bit_length() - 1)
    split_values, mask_tables = _build_reachable_node_masks(
        feature, threshold, tree_count, top_levels, points.shape[1]
    )
    for start in range(0, len(points), CHUNK_ROWS):
        chunk = points[start : start + CHUNK_ROWS]
        values = chunk.ravel()
        row_offsets = np.arange(len(chunk)) * chunk.shape[1]
        reachable_mask = np.full((len(chunk), tree_count), ~np.uint32(0))
        for column, sorted_splits, mask_table in zip(
            chunk.T, split_values, mask_tables
        ):
            reachable_mask &= mask_table.take(
                sorted_splits.searchsorted(column), axis=0
            )
        first_set_bit = np.bitwise_count(reachable_mask ^ (reachable_mask - 1))
        node = np.ascontiguousarray(first_set_bit.T, int)
        level_offset = tree_count * (2**top_levels - 1)
        node += (np.arange(tree_count)[:, None] << top_levels) - 1
        while level_offset < len(feature):
            # Indices are always in range; "wrap" only skips NumPy's bounds check.
            value_indices = feature[level_offset:].take(node, mode="wrap")
            value_indices += row_offsets
            goes_right = values.take(value_indices, mode="wrap") > threshold[
                level_offset:
            ].take(node, mode="wrap")
            node += node
            node += goes_right
            level_offset = 2 * level_offset + tree_count
        means[start : start + CHUNK_ROWS] = depth.take(node, mode="wrap").mean(
            axis=0, dtype=np.float64
        )
    return means


def _build_reachable_node_masks(
    feature: np.ndarray,
    threshold: np.ndarray,
    tree_count: int,
    levels: int,
    feature_count: int,
) -> tuple:
    """Return each feature's sorted split values in the top ``levels`` and its reachable-node bitmasks.

    A point above a split value cannot reach the left subtree. Row ``n`` of a feature's table holds one mask
    per tree, marking the nodes still reachable by a point above the lowest ``n`` split values. The point's
    node is the lowest bit set in the AND of all features' masks (Lucchese et al., "QuickScorer", 2015).
    """
    level = np.repeat(np.arange(levels), tree_count << np.arange(levels))
    tree, position = np.divmod(
        np.arange(len(level)) - tree_count * ((1 << level) - 1), 1 << level
    )
    child_width = 1 << (levels - level - 1)
    exclude_left_mask = ~(
        ((1 << child_width) - 1) << (2 * child_width * position)
    ).astype(np.uint32)
    splits = np.flatnonzero(np.isfinite(threshold[: len(level)]))
    splits = splits[threshold[splits].argsort()]
    split_values, mask_tables = [], []
    for column in range(feature_count):
        feature_splits = splits[feature[splits] == column]
        mask_table = np.full((len(feature_splits) + 1, tree_count), ~np.uint32(0))
        mask_table[np.arange(1, len(mask_table)), tree[feature_splits]] = (
            exclude_left_mask[feature_splits]
        )
        split_values.append(threshold[feature_splits])
        mask_tables.append(np.bitwise_and.accumulate(mask_table, out=mask_table))
    return split_values, mask_tables
