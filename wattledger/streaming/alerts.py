"""Streaming jobs that append forecast alerts, anomaly scores and enriched findings."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.detection import detector
from wattledger.frames import filter_not_null, stack
from wattledger.functions import clock, exact
from wattledger.scaling.lookup import join_lookup
from wattledger.sources import versions
from wattledger.sources.commits import AppendTable, PartitionedLog
from wattledger.sources.reports import read_report, write_report
from wattledger.sources.schemas import (
    FINDINGS,
    MEASURES,
    READING_CORE_COLUMNS,
    READINGS,
)
from wattledger.streaming.job import StreamJob

ESSENTIALS_SCHEMA = READINGS.schema_of(READING_CORE_COLUMNS)


@dataclass(frozen=True)
class ForecastAlerts(StreamJob):
    """Alert when a reading differs from its hourly forecast by at least ``tolerance`` times the reading.

    The forecast is the mean of the stored forecasts for that hour, clipped at zero. ``forecasts`` is
    called for every micro-batch, so new forecast runs are picked up without a restart. Only the days
    present in the batch are read.
    """

    forecasts: Callable[[], DataFrame]
    tolerance: Decimal = Decimal("0.6")

    @property
    def table(self) -> AppendTable:
        schema = f"{ESSENTIALS_SCHEMA}, forecasted double, error_kwh double"
        return AppendTable(self.spark, f"{self.output_dir}/alerts", schema)

    def transform(self, readings_df: DataFrame) -> DataFrame:
        hour = clock.time_bucket_index("reading_ts", clock.HOUR).alias("hour")
        return filter_not_null(readings_df, "building_id", "energy_kwh").select(
            *READING_CORE_COLUMNS, hour
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        hour = clock.time_bucket_index("forecast_timestamp", clock.HOUR).alias("hour")
        days = batch_df.agg(
            F.collect_set(clock.time_bucket_index("reading_ts", clock.DAY))
        ).first()[0] or [0]
        start, end = (
            clock.time_bucket_start(F.lit(day).cast("long"), clock.DAY)
            for day in (min(days), max(days) + 1)
        )
        hourly_forecasts_df = (
            filter_not_null(self.forecasts(), "building_id", "forecast_energy_kwh")
            .filter(F.col("forecast_timestamp").between(start, end))
            .filter(clock.time_bucket_index("forecast_timestamp", clock.DAY).isin(days))
            .groupBy("building_id", hour)
            .agg(
                F.count("*").alias("runs"),
                exact.clip_at_zero(exact.total("forecast_energy_kwh")).alias(
                    "forecast_sum"
                ),
            )
        )
        # Both sides are multiplied by the number of runs, which keeps the comparison exact.
        actual_sum = (F.col("energy_kwh") * F.col("runs")).cast("decimal(28,3)")
        error_sum = actual_sum - F.col("forecast_sum")
        should_alert = (error_sum != 0) & (
            F.abs(error_sum) >= F.abs(actual_sum) * F.lit(self.tolerance)
        )
        joined_df = join_lookup(
            batch_df,
            hourly_forecasts_df,
            ["building_id", "hour"],
            spread_by="reading_id",
        )
        alerts_df = joined_df.filter(should_alert).select(
            *READING_CORE_COLUMNS,
            (F.col("forecast_sum").cast("double") / F.col("runs")).alias("forecasted"),
            (error_sum.cast("double") / F.col("runs")).alias("error_kwh"),
        )
        self.table.append(alerts_df, label)


@dataclass(frozen=True)
class AnomalyScorer(StreamJob):
    """Score and label each incoming reading using the models saved by :meth:`train`."""

    spec: detector.DetectorSpec = detector.DEFAULT_SPEC

    @property
    def table(self) -> AppendTable:
        schema = """reading_id bigint, building_id bigint, reading_ts timestamp_ntz,
            is_scored boolean, score double, threshold double, anomaly int"""
        return AppendTable(self.spark, f"{self.output_dir}/scores", schema)

    @property
    def models_dir(self) -> str:
        return f"{self.output_dir}/models"

    def train(self, history_df: DataFrame) -> None:
        """Train models on ``history_df`` and save them, unless saved models already exist."""
        if not versions.get_latest_version(self.spark, self.models_dir):
            write_report(detector.train(history_df, self.spec), self.models_dir)

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.select("reading_id", "building_id", "reading_ts", *MEASURES)

    def write(self, batch_df: DataFrame, label: str) -> None:
        models_df = read_report(self.spark, self.models_dir)
        self.table.append(detector.apply(batch_df, models_df, self.spec), label)


class FindingEnricher(StreamJob):
    """Join each logged finding to its reading and compute the detection delay.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every
    reading in executor state indefinitely. Instead, both inputs are logged to Parquet, partitioned
    by join side and reading ID range. Each batch reads only the other side's matching partitions.
    """

    LOGGED = ("anomaly_id", "cost_impact_eur", "detected_at")

    # Each range covers 2^18 IDs. Ranges are bucketed modulo RANGES to bound the partition count.
    RANGE_BITS, RANGES = 18, 4096

    @property
    def table(self) -> AppendTable:
        schema = f"""anomaly_id bigint, {ESSENTIALS_SCHEMA}, cost_impact_eur decimal(12,2),
            detection_delay_seconds bigint"""
        return AppendTable(self.spark, f"{self.output_dir}/matches", schema)

    @property
    def arrivals(self) -> PartitionedLog:
        """The log of all findings and readings received. Readings have a null ``anomaly_id``."""
        schema = f"{ESSENTIALS_SCHEMA}, {FINDINGS.schema_of(self.LOGGED)}"
        partition_expr = self._part(F.isnotnull("anomaly_id"))
        return PartitionedLog(
            self.spark, f"{self.output_dir}/arrivals", schema, partition_expr
        )

    def _part(self, is_finding: Column) -> Column:
        id_bucket = F.pmod(
            F.shiftright("reading_id", self.RANGE_BITS), F.lit(self.RANGES)
        )
        return 2 * id_bucket + is_finding.cast("int")

    def transform(self, findings_df: DataFrame, readings_df: DataFrame) -> DataFrame:
        valid_findings_df = filter_not_null(findings_df, "reading_id").select(
            "reading_id", *self.LOGGED
        )
        return stack([readings_df.select(*READING_CORE_COLUMNS), valid_findings_df])

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.arrivals.append(batch_df, label)
        *prior_commits, latest_commit = self.arrivals.commits()
        new_df = self.arrivals.read(commits=[latest_commit])

        is_finding = F.isnotnull("anomaly_id")
        reading_id = F.col("reading_id")
        ids_by_side = [F.when(is_finding, reading_id), F.when(~is_finding, reading_id)]
        other_side_partitions = F.collect_set(self._part(~is_finding).cast("string"))
        partitions, *id_bounds = new_df.agg(
            other_side_partitions,
            *[agg(ids) for ids in ids_by_side for agg in (F.min, F.max)],
        ).first()
        in_findings_range = reading_id.between(*id_bounds[:2])
        in_readings_range = reading_id.between(*id_bounds[2:])
        prior_df = self.arrivals.read(partitions, prior_commits).filter(
            (~is_finding & in_findings_range) | (is_finding & in_readings_range)
        )

        combined_df = stack([prior_df, new_df.withColumn("is_new", F.lit(True))])
        readings_df = combined_df.filter(~is_finding).select(
            *READING_CORE_COLUMNS, "is_new"
        )
        findings_df = combined_df.filter(is_finding).select(
            "reading_id", *self.LOGGED, F.col("is_new").alias("is_new_finding")
        )
        joined_df = join_lookup(
            readings_df, findings_df, ["reading_id"], spread_by="reading_id"
        )
        new_matches_df = joined_df.filter("is_new OR is_new_finding")
        delay = clock.seconds_between("reading_ts", "detected_at").alias(
            "detection_delay_seconds"
        )
        enriched_df = new_matches_df.select(
            "anomaly_id", *READING_CORE_COLUMNS, "cost_impact_eur", delay
        )
        self.table.append(enriched_df, label)
