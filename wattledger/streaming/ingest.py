"""Streaming ingestion of raw meter uploads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattledger.jobs.readings_upsert import (
    KEY,
    current_readings,
    merge_uploads,
    validate_uploads,
)
from wattledger.sources.commits import BufferedTable
from wattledger.sources.schemas import MEASURES
from wattledger.sources.tables import Tables
from wattledger.streaming.job import StreamJob


@dataclass(frozen=True)
class UploadIngest(StreamJob):
    """Upsert valid uploads into the current readings, and quarantine each invalid one once.

    Buildings are reloaded from ``tables`` for every batch, so new ones are picked up without a restart.
    """

    tables: Tables

    @property
    def table(self) -> BufferedTable:
        return BufferedTable(
            current_readings(self.spark, self.output_dir), merge_uploads
        )

    def transform(self, uploads_df: DataFrame) -> DataFrame:
        return uploads_df

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.table.add(
            validate_uploads(batch_df, self.tables.buildings, self.output_dir), label
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*KEY, "upload_id", *MEASURES)
