"""Fold assignment and size-limited training samples for labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.workers import encode_utf8
from wattledger.scaling.ranking import smallest_n_by_key
from wattledger.sources.checkpoints import checkpoint


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def training_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``doc_id``, ``label`` and UTF-8 ``text``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Ids present in ``docs`` are sampled by hash, so
    the result is deterministic. Null ids and labels are skipped. Duplicate ids are resolved by taking
    the maximum label and the lexicographically greatest text.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    deduplicated = checkpoint(
        matched_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    sampled = smallest_n_by_key(
        deduplicated.withColumn("draw", F.xxhash64("doc_id")), "draw", max_examples
    )
    broadcast_labels = F.broadcast(sampled.drop("draw"))
    examples = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast_labels, "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
