"""Streaming Parquet sources that use a table's declared schema."""

import math

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources import versions
from wattledger.sources.folders import writer_with_success_marker, stored_bytes
from wattledger.sources.schemas import Table
from wattledger.sources.tables import Tables

FILES_PER_BATCH = 4
BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    source_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``source_dir``."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(*table.columns)


def replay_table(
    tables: Tables,
    table: Table,
    staging_dir: str,
    batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay an entire stored table as a stream to backfill a job.

    Produces roughly ``batches`` micro-batches, or more if needed to keep each to about ``batch_bytes``.
    The table's files are streamed directly if there are enough of them. Otherwise, since a file cannot
    span batches, the rows are first copied unchanged into smaller files under ``staging_dir``.
    """
    spark = tables.spark
    source_dir = tables.location(table)
    df = tables.read(table)
    batches = max(batches, math.ceil(stored_bytes(spark, source_dir) / batch_bytes))
    if len(df.inputFiles()) < max(batches, 2):
        staging_tables = Tables(spark, staging_dir)
        if not versions.get_latest_version(spark, staging_tables.path(table)):
            rows_per_file = math.ceil(df.count() / (FILES_PER_BATCH * batches))
            writer = writer_with_success_marker(df).option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet(
                versions.get_next_version_dir(spark, staging_tables.path(table))
            )
        source_dir = staging_tables.location(table)
        df = staging_tables.read(table)
    files_per_batch = len(df.inputFiles()) / batches
    # With only a few files, rounding up could produce fewer batches than requested.
    return read_parquet_stream(
        spark,
        table,
        source_dir,
        (
            math.ceil(files_per_batch)
            if files_per_batch >= batches
            else int(files_per_batch)
        ),
    )
