"""Data quality checks: row counts, missing values and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.frames import aggregate_to_rows, labels, make_struct, stack
from wattledger.functions import clock, exact
from wattledger.scaling.lookup import join_lookup
from wattledger.scaling.sieve import bloom_prefilter
from wattledger.sources.checkpoints import checkpoint
from wattledger.sources.schemas import METER_KEYS, READING_CONTENT_COLUMNS

# Key columns on which two readings must match to be duplicates, from strictest to loosest.
DUPLICATE_KEY_SETS = {
    "all_columns": READING_CONTENT_COLUMNS,
    "without_id": tuple(
        name for name in READING_CONTENT_COLUMNS if name != "reading_id"
    ),
    "meter_time": (*METER_KEYS, "reading_ts"),
}


def row_counts(dataframes: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, including empty ones, with its name in ``label_col``."""
    names = labels(
        next(iter(dataframes.values())).sparkSession, label_col, list(dataframes)
    )
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), F.lit(1).alias("present"))
        for name, df in dataframes.items()
    ]
    return (
        stack([*labelled_dfs, names])
        .groupBy(label_col)
        .agg(F.count("present").alias("row_count"))
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, largest first."""
    return row_counts(tables, "table_name").orderBy(F.desc("row_count"), "table_name")


def orphaned_readings(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Count readings whose ``building_id`` is null or has no match in ``buildings``."""
    return (
        readings.groupBy("building_id")
        .count()
        .join(buildings, "building_id", "left_anti")
        .agg(F.zeroifnull(F.sum("count")).alias("orphaned_readings"))
    )


def schema_overview(df: DataFrame) -> DataFrame:
    """Return each column's position and data type, with the table's row and column counts."""
    columns = [
        make_struct(
            position=position, column_name=name, data_type=dtype, row_count=F.count("*")
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return aggregate_to_rows(df, columns).withColumn(
        "column_count", F.lit(len(columns))
    )


def non_null_counts(columns: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for ``row_count`` and each column's non-null count, ``<name>_values``."""
    return [
        F.count("*").alias("row_count"),
        *[F.count(name).alias(f"{name}_values") for name in columns],
    ]


def missing_values(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each column's data type, null count and null percentage.

    To avoid scanning ``df``, pass its precomputed :func:`non_null_counts`, at any grain, as ``counts``.
    """
    row_count = F.zeroifnull(F.sum("row_count"))
    columns = [
        make_struct(
            position=position,
            column_name=name,
            data_type=dtype,
            row_count=row_count,
            missing_count=row_count - F.zeroifnull(F.sum(f"{name}_values")),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    counts = df.agg(*non_null_counts(df.columns)) if counts is None else counts
    missing_pct = exact.percent("missing_count", "row_count")
    return aggregate_to_rows(counts, columns).withColumn("missing_pct", missing_pct)


def duplicate_rows(
    readings: DataFrame,
    key_sets: Mapping[str, Sequence[str]] = DUPLICATE_KEY_SETS,
    row_count: int | None = None,
) -> DataFrame:
    """Return the count and percentage of duplicate readings per key set, excluding first occurrences.

    The key sets must share at least one column. Duplicates always have the same hash of the shared
    columns, so only those hashes are shuffled, and the few candidate rows are then compared in full.
    Pass ``row_count`` to avoid counting the readings.
    """
    key_cols = [
        name
        for name in readings.columns
        if any(name in keys for keys in key_sets.values())
    ]
    shared_keys = [
        name for name in key_cols if all(name in keys for keys in key_sets.values())
    ]
    prefiltered = (
        _filter_duplicate_candidates(readings, shared_keys)
        if "reading_ts" in shared_keys
        else readings
    )
    hashed = prefiltered.withColumn("_hash", F.xxhash64(*shared_keys))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates = join_lookup(
        hashed, duplicate_hashes, ["_hash"], spread_by="reading_id", how="left_semi"
    )

    def count_duplicates(keys: Sequence[str]) -> Column:
        return F.count("*") - F.count_distinct(F.struct(*keys))

    counts = [
        make_struct(basis=name, duplicate_count=count_duplicates(keys))
        for name, keys in key_sets.items()
    ]
    total = (
        readings.agg(F.count("*")).scalar() if row_count is None else F.lit(row_count)
    )
    duplicate_pct = exact.percent("duplicate_count", total)
    return aggregate_to_rows(candidates, counts).withColumn(
        "duplicate_pct", duplicate_pct
    )


def _filter_duplicate_candidates(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter out buckets of 64 quarter hours that cannot contain duplicates on ``keys``.

    Each bucket is shuffled as one bitmask row with a bit per quarter hour. A bucket has no duplicates
    if its number of set bits equals its number of readings.
    """
    slot = clock.time_bucket_index("reading_ts", clock.QUARTER_HOUR)
    non_time_keys = [name for name in keys if name != "reading_ts"]
    bucketed = readings.withColumn(
        "_stretch", F.xxhash64(*non_time_keys, F.shiftright(slot, 6))
    )
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
    )
    collision_count = F.count("*") - F.zeroifnull(F.bit_count(F.bit_or(slot_bit)))
    candidate_buckets = (
        bucketed.groupBy("_stretch")
        .agg(collision_count.alias("surplus"))
        .filter("surplus > 0")
    )
    return bloom_prefilter(
        bucketed, checkpoint(candidate_buckets.select("_stretch")), ["_stretch"]
    ).drop("_stretch")
