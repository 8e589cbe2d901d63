"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.commits import AppendTable, BufferedTable, MergeTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output_dir``.

    Restarting with the same directory resumes from the checkpoint. Spark may then replay the last
    micro-batch with the same label, which is safe because writes are idempotent. Labels derive from
    checkpointed batch IDs, so to start over, use a new ``output_dir``, not just a new checkpoint.
    """

    spark: SparkSession
    output_dir: str

    @property
    @abstractmethod
    def table(self) -> AppendTable | BufferedTable | MergeTable:
        """The output table."""

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations and select the required input columns."""

    @abstractmethod
    def write(self, batch_df: DataFrame, label: str) -> None:
        """Update the table with one micro-batch of new or changed rows from :meth:`transform`."""

    def result(self) -> DataFrame:
        """Return the results as of the last batch. Safe to call while the job is running."""
        return self.table.read()

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start the job. ``trigger`` options are passed to Spark, e.g. ``processingTime="5 minutes"``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(
                lambda batch_df, batch_id: self.write(batch_df, f"batch-{batch_id}")
            )
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(*streams, availableNow=True).awaitTermination()
        if isinstance(self.table, BufferedTable):
            self.table.settle()
        return self.result()
