"""Ingest raw meter uploads as typed readings, and quarantine those that fail validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.frames import stack
from wattledger.operators import uploads
from wattledger.operators.constraints import as_declared
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.commits import AppendTable
from wattledger.sources.schemas import METER_KEYS, READINGS
from wattledger.sources.tables import Tables

# An upload's reading id is its upload id with this bit flipped, to avoid collisions with bulk-loaded ids.
UPLOAD_BIT = 1 << 62


def get_quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the quarantine table: one row per rejected upload, with its payload and rejection reason."""
    return AppendTable(spark, f"{output_dir}/quarantine", uploads.QUARANTINE_SCHEMA)


def get_ingested_readings_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of readings ingested from uploads; ``created_at`` is when the upload was received."""
    return AppendTable(spark, f"{output_dir}/readings", READINGS.schema)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Ingest new uploads, and return the outcome of every upload processed so far."""
    tables = Tables(spark, input_dir)
    validated = checkpoint(uploads.validate(tables.uploads, tables.buildings))
    new_readings = uploads.filter_accepted(validated).withColumns(
        {
            "reading_id": F.col("upload_id").bitwiseXOR(UPLOAD_BIT),
            "created_at": F.col("received_at"),
        }
    )
    readings_table = get_ingested_readings_table(spark, output_dir)
    quarantine_table = get_quarantine_table(spark, output_dir)
    readings_table.append_new(as_declared(new_readings, READINGS), "reading_id")
    quarantine_table.append_new(uploads.filter_rejected(validated), "upload_id")

    successes = readings_table.read().withColumns(
        {
            "upload_id": F.col("reading_id").bitwiseXOR(UPLOAD_BIT),
            "outcome": F.lit("loaded"),
        }
    )
    # A quarantined upload can be loaded by a later run, once its building has been registered.
    failures = quarantine_table.read().join(successes, "upload_id", "left_anti")
    outcomes = stack([successes, failures.withColumnRenamed("reason", "outcome")])
    return outcomes.select("upload_id", *METER_KEYS, "outcome", *uploads.FIELDS)
