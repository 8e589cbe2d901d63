"""Streaming aggregates per meter, month, week and hour.

State with one row per meter, or per building and month, is kept in Spark's state store and mirrored
to the output table. Those batches are upserted even on replay, because Spark only commits a batch's
state if the batch is consumed. State that would grow with every day or reading is kept only in tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.frames import filter_not_null, stack
from wattledger.functions import clock, ratings
from wattledger.operators import usage
from wattledger.operators.billing import FLAT_RATES
from wattledger.scaling.lookup import join_lookup
from wattledger.sources.checkpoints import checkpoint_and_aggregate
from wattledger.sources.commits import BufferedTable, MergeTable, PartitionedLog
from wattledger.sources.schemas import METER_KEYS, READINGS
from wattledger.streaming.job import StreamJob

WINDOW_DAYS = 7
SILENCE_THRESHOLD = clock.DAY

TOTALS_COLUMNS = ("readings", "total_kwh", "max_kw")
TOTALS_SCHEMA = "readings bigint, total_kwh decimal(18,3), max_kw decimal(10,3)"


class SilentMeterMonitor(StreamJob):
    """Track each meter's latest reading and flag meters that have stopped reporting."""

    @property
    def table(self) -> MergeTable:
        schema = """building_id bigint, source string, last_reading_id bigint,
            last_ts timestamp_ntz, last_kwh decimal(10,3)"""
        partition_expr = F.pmod(F.xxhash64(*METER_KEYS), F.lit(8))
        return MergeTable(
            self.spark, f"{self.output_dir}/meters", schema, partition_expr, METER_KEYS
        )

    def transform(self, readings_df: DataFrame) -> DataFrame:
        reading = F.struct(
            F.col("reading_ts").alias("last_ts"),
            F.col("reading_id").alias("last_reading_id"),
            F.col("energy_kwh").alias("last_kwh"),
        )
        grouped_by_meter = filter_not_null(readings_df, "building_id").groupBy(
            *METER_KEYS
        )
        return grouped_by_meter.agg(F.max(reading).alias("latest")).select(
            *METER_KEYS, "latest.*"
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, METER_KEYS)

    def result(self) -> DataFrame:
        """Return all meters, flagging as silent those over a day behind the latest reading overall.

        The flag is computed at read time because it can change without new data from that meter.
        """
        meters_df = self.table.read()
        latest_ts = meters_df.agg(F.max("last_ts")).scalar()
        is_silent = F.col("last_ts") < latest_ts - clock.seconds_interval(
            SILENCE_THRESHOLD
        )
        return meters_df.withColumn("is_silent", is_silent)


class DemandChargeMonitor(StreamJob):
    """Track each building's monthly peak demand, when it first occurred, and the demand charge."""

    KEY = ("building_id", "month_start")

    @property
    def table(self) -> MergeTable:
        schema = """building_id bigint, month_start date, peak_kw decimal(10,3),
            peak_ts timestamp_ntz, demand_charge_eur decimal(18,2)"""
        path = f"{self.output_dir}/monthly_peaks"
        return MergeTable(self.spark, path, schema, F.col("month_start"), self.KEY)

    def transform(self, readings_df: DataFrame) -> DataFrame:
        peak_sort_key = F.struct(-F.col("demand_kw"), "reading_ts")
        return (
            filter_not_null(readings_df, "building_id", "demand_kw")
            .groupBy(
                "building_id", clock.month_start("reading_ts").alias("month_start")
            )
            .agg(
                F.max("demand_kw").alias("peak_kw"),
                F.min_by("reading_ts", peak_sort_key).alias("peak_ts"),
            )
            .withColumn("demand_charge_eur", FLAT_RATES.demand_charge("peak_kw"))
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df, self.KEY)


class SlidingLoadFactorMonitor(StreamJob):
    """Track each building's load factor over seven-day sliding windows starting at each midnight."""

    KEY = ("building_id", "window_start")

    @property
    def table(self) -> BufferedTable:
        schema = f"""building_id bigint, window_start timestamp_ntz, {TOTALS_SCHEMA},
            load_factor_percent decimal(18,2), efficiency_rating string"""
        path = f"{self.output_dir}/windows"
        month = clock.month_start("window_start")
        return BufferedTable(
            MergeTable(self.spark, path, schema, month, self.KEY), self._add_up
        )

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return readings_df.select(
            "building_id", "reading_ts", "energy_kwh", "demand_kw"
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        # Pre-aggregate by day to avoid exploding every reading into its seven windows.
        daily_df = usage.aggregate_by_building(
            batch_df, clock.calendar_date("reading_ts").alias("day")
        )
        exploded_df = daily_df.withColumn(
            "days_back", F.explode(F.lit(list(range(WINDOW_DAYS))))
        )
        window_start = (
            F.date_sub("day", "days_back").cast("timestamp_ntz").alias("window_start")
        )
        self.table.add(
            exploded_df.select("building_id", window_start, *TOTALS_COLUMNS), label
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("total_kwh", "max_kw")

    @staticmethod
    def _add_up(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        total_kwh = F.col("total_kwh")
        kwh_at_peak = ratings.energy_at_peak(F.col("max_kw"), F.col("readings"))
        return usage.combine(
            existing_df.unionByName(updates_df), "window_start"
        ).withColumns(
            {
                "load_factor_percent": ratings.load_factor_percent(
                    total_kwh, kwh_at_peak
                ),
                "efficiency_rating": ratings.load_factor_rating(total_kwh, kwh_at_peak),
            }
        )


class HourlyEnergyMonitor(StreamJob):
    """Aggregate deduplicated readings into energy totals per building and clock hour.

    A deduplication log, partitioned by day, records each distinct reading under the batch it first
    arrived in. Each batch reads only the partitions for its own days. Hourly totals are then computed
    from the log, so a failure between the two writes causes no data loss.
    """

    KEY = ("building_id", "hour_start")
    IDENTITY = (*METER_KEYS, "reading_ts", "energy_kwh", "demand_kw")

    @property
    def table(self) -> BufferedTable:
        schema = f"building_id bigint, hour_start timestamp_ntz, {TOTALS_SCHEMA}"
        path = f"{self.output_dir}/hours"
        month = clock.month_start("hour_start")
        return BufferedTable(
            MergeTable(self.spark, path, schema, month, self.KEY),
            lambda existing_df, updates_df: usage.combine(
                existing_df.unionByName(updates_df), "hour_start"
            ),
        )

    @property
    def seen(self) -> PartitionedLog:
        schema = f"{READINGS.schema_of(self.IDENTITY)}, day date"
        return PartitionedLog(
            self.spark, f"{self.output_dir}/distinct_readings", schema, F.col("day")
        )

    def transform(self, readings_df: DataFrame) -> DataFrame:
        day = clock.calendar_date("reading_ts").alias("day")
        return filter_not_null(readings_df, "building_id").select(*self.IDENTITY, day)

    def write(self, batch_df: DataFrame, label: str) -> None:
        join_keys = ["building_id", "day"]
        batch_keys_df, days = checkpoint_and_aggregate(
            batch_df.select(*join_keys).distinct(),
            F.collect_set(F.col("day").cast("string")),
        )
        seen_df = self.seen.read(days)
        prior_df = join_lookup(
            seen_df,
            batch_keys_df,
            join_keys,
            spread_by=F.struct(*self.IDENTITY),
            how="left_semi",
        )
        combined_df = stack([batch_df, prior_df.withColumn("known", F.lit(True))])
        deduplicated_df = combined_df.groupBy(*batch_df.columns).agg(
            F.max("known").alias("known")
        )
        self.seen.append(deduplicated_df.filter("known IS NULL").drop("known"), label)

        hour = clock.time_bucket_index("reading_ts", clock.HOUR).alias("hour")
        hourly_df = usage.aggregate_by_building(
            self.seen.read(commits=self.seen.commits(label)), hour
        )
        hour_start = clock.time_bucket_start("hour", clock.HOUR).alias("hour_start")
        self.table.add(
            hourly_df.select("building_id", hour_start, *TOTALS_COLUMNS), label
        )
