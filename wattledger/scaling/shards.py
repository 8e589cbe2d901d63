"""Split large groups into shards, for operations that load a group into a Python worker's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from wattledger.frames import cogroup
from wattledger.functions.exact import uniform_hash
from wattledger.scaling.lookup import join_lookup


def shard_hash(by: str) -> Column:
    """Hash ``by`` uniformly into (0, 1]. A group's shards cover consecutive hash ranges."""
    return uniform_hash(by, seed=1)


def assign_shards(
    df: DataFrame, shard_counts_df: DataFrame, keys: Sequence[str], *, by: str
) -> DataFrame:
    """Add each group's ``shards`` count from ``shard_counts_df`` and assign each row a ``shard``.

    Only groups with multiple shards are joined, so only they get the other ``shard_counts_df`` columns.
    There are few such groups, so the join normally avoids shuffling ``df``.
    """
    return (
        join_lookup(
            df, shard_counts_df.where("shards > 1"), keys, spread_by=by, how="left"
        )
        .fillna({"shards": 1})
        .withColumn("shard", F.ceil(shard_hash(by) * F.col("shards")) - 1)
    )


def cogroup_with_context(
    sharded_df: DataFrame,
    context_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> PandasCogroupedOps:
    """Cogroup each shard with a copy of its group's ``context_df`` rows, which must include ``shards``.

    If ``sharded_df`` is already hash-partitioned into ``num_partitions`` by its keys and shard,
    only the replicated context rows are shuffled.
    """
    replicated_df = context_df.withColumn(
        "shard", F.explode(F.expr("sequence(0, shards - 1)"))
    )
    if num_partitions:
        replicated_df = replicated_df.repartition(num_partitions, *keys, "shard")
    return cogroup(sharded_df, replicated_df, [*keys, "shard"])
