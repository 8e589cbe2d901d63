"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names, and every stage accepts an empty DataFrame.

Usage: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from wattledger.llm.decontamination import remove_contamination
from wattledger.llm.minhash import drop_near_duplicates
from wattledger.llm.packing import pack_chunks
from wattledger.llm.quality import fit_quality
from wattledger.llm.queries import (
    DECISION_THRESHOLD,
    SEQUENCE_TOKENS,
    read_table,
    training_labels,
    training_chunks,
)
from wattledger.llm.toxicity import fit_toxicity
from wattledger.session import build_session
from wattledger.sources import versions
from wattledger.sources.folders import writer_with_success_marker, create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept; duplicate rows are all kept or all dropped."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir, "toxic"))
    return docs.filter(model.score("text") < DECISION_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null, empty and blank texts. Duplicate rows are all kept or all dropped."""
    model = fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score("text") >= DECISION_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, using the lowest id. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts stay null."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. Null texts count as empty."""
    return pack_chunks(training_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output as Parquet.

    ``output_dir`` defaults to a new directory under the shared scratch directory. Stages that already
    have output there are skipped so an interrupted run can resume; do not reuse it for another input.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not versions.get_latest_version(spark, path):
            writer_with_success_marker(stage(spark, docs, sf_dir)).parquet(
                versions.get_next_version_dir(spark, path)
            )
        docs = spark.read.parquet(versions.get_latest_version(spark, path))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), *sys.argv[1:])
