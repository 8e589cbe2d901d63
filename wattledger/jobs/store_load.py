"""Load the raw tables into a validated store, quarantining rows that violate a constraint."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.frames import labels, stack
from wattledger.functions import clock
from wattledger.operators import constraints
from wattledger.operators.constraints import REJECTION_REASONS
from wattledger.session import run_concurrently
from wattledger.sources.reports import write_report
from wattledger.sources.schemas import STORE_TABLES, Table
from wattledger.sources.tables import Tables

TIMED_TABLES = tuple(table for table in STORE_TABLES if table.time_column)


def run(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Write the store and its ``quarantine``, and return each table's row counts by outcome.

    Foreign keys are validated against the stored parent tables, so rejecting a building also rejects
    its readings. Every table is fully overwritten, so rerun the job to recover from an interruption.
    """
    load_table = partial(
        _load_table, Tables(spark, input_dir), Tables(spark, store_dir), datetime.now()
    )
    outcomes = [labels(spark, "table_name", [table.name for table in STORE_TABLES])]
    for _, table_group in groupby(STORE_TABLES, key=lambda table: table.parents):
        outcomes += run_concurrently(
            spark, *[partial(load_table, table) for table in table_group]
        )

    outcome = F.col("outcome")
    missing_created_at = F.col("undated")
    unfilled_count = F.count_if(missing_created_at & (outcome != "read"))
    return (
        stack(outcomes)
        .groupBy("table_name")
        .agg(
            F.count_if(outcome == "read").alias("rows_read"),
            F.count_if(outcome == "loaded").alias("rows_loaded"),
            *[
                F.count_if(outcome == reason).alias(reason)
                for reason in REJECTION_REASONS
            ],
            (
                F.count_if(missing_created_at & (outcome == "read")) - unfilled_count
            ).alias("created_at_filled"),
        )
    )


def _load_table(raw: Tables, store: Tables, now: datetime, table: Table) -> DataFrame:
    """Load one table and return an outcome row per input row and per row read back after writing."""
    source = raw.read(table)
    parents = {parent: store.read(parent) for parent in table.parents}
    validated = constraints.with_rejection_reason(source, table, parents)
    valid = validated.filter("reason IS NULL")
    invalid = validated.filter("reason IS NOT NULL")
    store.write(table, constraints.with_created_at(valid.drop("reason"), now))
    rejected = write_report(invalid, f"{store.folder}/quarantine/{table.name}")

    table_name = F.lit(table.name).alias("table_name")
    missing_created_at = F.isnull("created_at").alias("undated")
    outcomes = [
        (source, "read"),
        (store.read(table), "loaded"),
        (rejected, F.col("reason")),
    ]
    return stack(
        df.select(table_name, F.lit(outcome).alias("outcome"), missing_created_at)
        for df, outcome in outcomes
    )


def cluster(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    tables: Iterable[Table] = TIMED_TABLES,
) -> DataFrame:
    """Cluster ``tables`` for lookups by building and time, without validating or changing any rows.

    Returns statistics per table and month; rows without a date are grouped under 'unknown'.
    """
    raw = Tables(spark, input_dir)
    store = Tables(spark, store_dir)

    def copy_table(table: Table) -> DataFrame:
        store.write(table, raw.read(table))
        return store.read(table).select(
            F.lit(table.name).alias("table_name"),
            clock.month_start(table.time_column).alias("month_year"),
            "building_id",
            F.col(table.key).alias("id"),
        )

    return (
        stack(
            run_concurrently(spark, *[partial(copy_table, table) for table in tables])
        )
        .groupBy("table_name", "month_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("building_id").alias("building_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .withColumn(
            "month_year", F.coalesce(clock.month_label("month_year"), F.lit("unknown"))
        )
    )
