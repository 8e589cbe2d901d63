"""Incrementally update monthly consumption totals from new and late-arriving readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions import clock, exact
from wattledger.operators import usage
from wattledger.sources.commits import MergeTable
from wattledger.sources.tables import Tables

KEY = ("building_id", "month_start")
SCHEMA = """building_id bigint, month_start date, readings bigint, total_kwh decimal(18,3),
    max_kw decimal(10,3), merge_action string"""


def get_totals_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of totals per building and month. A merge rewrites only the affected months.

    ``merge_action`` records whether a row is unchanged since the initial load ('kept'), was created
    by a later merge ('inserted'), or has been incremented ('updated').
    """
    return MergeTable(
        spark, f"{output_dir}/monthly_totals", SCHEMA, F.col("month_start"), KEY
    )


def _aggregate_totals(readings: DataFrame, merge_action: str) -> DataFrame:
    totals = usage.aggregate_by_month(readings).select(
        *KEY, "readings", "total_kwh", "max_kw"
    )
    return totals.withColumn("merge_action", F.lit(merge_action))


def _merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    merge_action = F.when(F.count("*") > 1, "updated").otherwise(F.max("merge_action"))
    return (
        stored.unionByName(new)
        .groupBy(*KEY)
        .agg(
            F.sum("readings").alias("readings"),
            exact.total("total_kwh").alias("total_kwh"),
            F.max("max_kw").alias("max_kw"),
            merge_action.alias("merge_action"),
        )
    )


def pending_readings(
    readings: DataFrame, watermark: str | None, until: datetime | None
) -> DataFrame:
    """Return the readings not covered by ``watermark``, excluding those created at or after ``until``.

    A watermark is a commit label holding a timestamp and a reading id. It covers the readings up to
    that id whose ``created_at`` is null or earlier than that timestamp.
    """
    created_at = F.col("created_at")
    if until:
        readings = readings.filter(
            created_at.isNull() | (created_at < clock.timestamp_literal(until))
        )
    if watermark:
        watermark_ts, last_id = _parse_watermark(watermark)
        readings = readings.filter(
            (F.col("reading_id") > last_id)
            | (created_at >= clock.timestamp_literal(watermark_ts))
        )
    return readings


def _parse_watermark(label: str) -> tuple[datetime, int]:
    timestamp, last_id = label.split("_")
    return datetime.fromisoformat(timestamp), int(last_id)


def run(
    spark: SparkSession, input_dir: str, output_dir: str, until: datetime | None = None
) -> DataFrame:
    """Merge the readings added since the last run, and return the stored totals.

    Readings with ``created_at`` at or after ``until`` are deferred to a later run. Each commit is
    labelled with a watermark (timestamp and serial id), so every reading is counted exactly once,
    even if its ``created_at`` is null or backdated.
    """
    table = get_totals_table(spark, output_dir)
    watermark = table.last_label()
    watermark_ts, last_id = (
        _parse_watermark(watermark) if watermark else (clock.ORIGIN, -(2**63))
    )
    pending = pending_readings(
        Tables(spark, input_dir).readings, watermark, until and max(until, watermark_ts)
    )
    max_created_at, max_id = pending.agg(
        F.max("created_at"), F.max("reading_id")
    ).first()
    if max_id is not None:
        watermark_ts = max(
            watermark_ts, (max_created_at or clock.ORIGIN) + datetime.resolution
        )
        last_id = max(last_id, max_id)
    new_watermark = f"{watermark_ts.isoformat()}_{last_id}"
    if watermark:
        table.merge(
            _aggregate_totals(pending, "inserted"), _merge_totals, new_watermark
        )
    else:
        table.load(_aggregate_totals(pending, "kept"), new_watermark)
    return table.read()
