"""Reliable checkpoints: intermediate results that are computed once and survive executor loss."""

from pyspark.sql import Column, DataFrame, Observation

from wattledger.sources.folders import get_shared_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the cluster's shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, object]:
    """Run :func:`checkpoint` on ``df`` and evaluate one aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, aggregate.alias("measure")))
    return checkpointed_df, observation.get["measure"]
