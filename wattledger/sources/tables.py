"""Read and write the declared tables as Parquet datasets in a single folder."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions import clock
from wattledger.sources import schemas, versions
from wattledger.sources.folders import COMPRESSION, writer_with_success_marker
from wattledger.sources.schemas import Table

# Partition column for stored tables with a time column. Holds the first day of the month.
STORED_MONTH = "stored_month"


@dataclass(frozen=True)
class Tables:
    """The tables in ``folder``, each a file or directory named ``<table>.parquet``.

    Tables written by this class are versioned, and reads resolve to the latest complete version.
    Unversioned tables are read directly, so every job can run on raw input or the validated store.

    If ``building_ids`` is set, a filter on those buildings is pushed down to the scan.
    """

    spark: SparkSession
    folder: str
    building_ids: Collection[int] | None = None

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def location(self, table: Table) -> str:
        """Return the path to the table's current data."""
        return versions.resolve_read_path(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema."""
        return self._scan(table).drop(STORED_MONTH)

    def by_name(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Load each table with :meth:`read` and return the DataFrames keyed by table name."""
        return {table.name: self.read(table) for table in tables}

    def read_between(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning month partitions if present."""
        df = self._scan(table)
        start_ts = clock.timestamp_literal(start)
        end_ts = clock.timestamp_literal(end)
        if STORED_MONTH in df.columns:
            partition_filter = F.col(STORED_MONTH).between(
                clock.month_start(start_ts), clock.month_start(end_ts)
            )
            df = df.filter(partition_filter).drop(STORED_MONTH)
        return df.filter(F.col(table.time_column).between(start_ts, end_ts))

    def write(self, table: Table, df: DataFrame) -> None:
        """Replace the contents of ``table`` by writing ``df`` as a new version.

        Tables with a time column are partitioned by month and sorted by building and time, so time
        filters prune partitions and building filters skip row groups. The table key is the last
        sort column, so even rows with the same building and timestamp can be split across tasks.
        """
        writer = writer_with_success_marker(df)
        if table.time_column:
            with_month_df = df.withColumn(
                STORED_MONTH, clock.month_start(table.time_column)
            )
            sort_columns = (STORED_MONTH, "building_id", table.time_column, table.key)
            clustered_df = with_month_df.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
            writer = writer_with_success_marker(clustered_df).partitionBy(STORED_MONTH)
        writer.parquet(
            versions.get_next_version_dir(self.spark, self.path(table)),
            compression=COMPRESSION,
        )

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to ``building_ids``, if set."""
        if self.building_ids is None:
            return df
        return df.filter(F.col("building_id").isin(list(self.building_ids)))

    def _scan(self, table: Table) -> DataFrame:
        return self.chosen(
            self.spark.read.schema(table.schema).parquet(self.location(table))
        )

    @property
    def buildings(self) -> DataFrame:
        return self.read(schemas.BUILDINGS)

    @property
    def readings(self) -> DataFrame:
        return self.read(schemas.READINGS)

    @property
    def tariffs(self) -> DataFrame:
        return self.read(schemas.TARIFFS)

    @property
    def peaks(self) -> DataFrame:
        return self.read(schemas.PEAKS)

    @property
    def weather(self) -> DataFrame:
        return self.read(schemas.WEATHER)

    @property
    def site_records(self) -> DataFrame:
        return self.read(schemas.SITE_RECORDS)

    @property
    def forecasts(self) -> DataFrame:
        return self.read(schemas.FORECASTS)

    @property
    def findings(self) -> DataFrame:
        return self.read(schemas.FINDINGS)

    @property
    def uploads(self) -> DataFrame:
        return self.read(schemas.UPLOADS)
