"""Data quality checks for completeness and plausibility."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import (
    constraints,
    distributions,
    estimates,
    meters,
    profile,
    quality,
)
from wattledger.operators.distributions import OUTLIER_MEASURES
from wattledger.plans import sql
from wattledger.sources.schemas import (
    COUNTED_TABLES,
    MEASURES,
    READING_CONTENT_COLUMNS,
    READINGS,
    STORE_TABLES,
    Table,
)
from wattledger.sources.tables import Tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table, as a first check that a load is complete."""
    return quality.table_row_counts(Tables(spark, data_dir).by_name(COUNTED_TABLES))


TABLE_ROW_COUNTS_SQL = (
    sql.union(
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
        for table in COUNTED_TABLES
    )
    + "\nORDER BY row_count DESC, table_name"
)


def orphaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings with no matching building, which per-building reports exclude."""
    tables = Tables(spark, data_dir)
    return quality.orphaned_readings(tables.readings, tables.buildings)


ORPHANED_READINGS_SQL = """
SELECT count(*) AS orphaned_readings FROM energy_readings ANTI JOIN buildings USING (building_id)
"""


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, building count and row count of the readings."""
    return profile.reading_coverage(
        profile.building_periods(Tables(spark, data_dir).readings)
    )


READING_COVERAGE_SQL = """
SELECT min(reading_ts) AS first_reading, max(reading_ts) AS last_reading,
       count(DISTINCT building_id) AS total_buildings, count(*) AS total_readings,
       date_sub('day', first_reading, last_reading)::INT AS total_days
FROM energy_readings
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that violate each primary key, foreign key, not-null and max-length constraint."""
    tables = Tables(spark, data_dir)
    return constraints.constraint_violations(
        {table: tables.read(table) for table in STORE_TABLES}
    )


def _rule_counts(table: Table):
    yield table.key, "primary_key", f"count(*) - count(DISTINCT {table.key})"
    for column in table.required:
        yield column, "not_null", f"count(*) - count({column})"
    for column, limit in table.max_lengths.items():
        yield column, "max_length", f"count(*) FILTER (length({column}) > {limit})"
    for parent in table.parents:
        is_orphan = f"{parent.key} NOT IN (SELECT {parent.key} FROM {parent.name})"
        yield parent.key, "foreign_key", f"count({parent.key}) FILTER ({is_orphan})"


CONSTRAINT_VIOLATIONS_SQL = sql.union(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
        {count_expr} AS violations FROM {table.name}"""
    for table in STORE_TABLES
    for column, rule, count_expr in _rule_counts(table)
)


def schema_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema, row count and column count of the readings, without scanning column values."""
    return quality.schema_overview(Tables(spark, data_dir).readings)


SCHEMA_OVERVIEW_SQL = sql.union(
    f"""SELECT {position} AS position, '{name}' AS column_name, '{data_type}' AS data_type,
        count(*) AS row_count, {len(READINGS.columns)} AS column_count FROM energy_readings"""
    for position, (name, data_type) in enumerate(READINGS.types.items(), start=1)
)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each content column of the readings."""
    return quality.missing_values(
        Tables(spark, data_dir).readings.select(*READING_CONTENT_COLUMNS)
    )


MISSING_VALUES_SQL = sql.union(
    f"""SELECT {position} AS position, '{name}' AS column_name,
        '{READINGS.types[name]}' AS data_type, count(*) AS row_count,
        count(*) - count({name}) AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_pct FROM energy_readings"""
    for position, name in enumerate(READING_CONTENT_COLUMNS, start=1)
)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, resent readings, and readings with the same meter and timestamp."""
    return quality.duplicate_rows(Tables(spark, data_dir).readings)


DUPLICATE_ROWS_SQL = sql.union(
    f"""SELECT '{basis}' AS basis,
        count(*) - count(DISTINCT row({", ".join(key_columns)})) AS duplicate_count,
        100 * duplicate_count / nullif(count(*), 0) AS duplicate_pct FROM energy_readings"""
    for basis, key_columns in quality.DUPLICATE_KEY_SETS.items()
)


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by meter-reported quality flag."""
    return profile.quality_flag_counts(
        profile.aggregate_readings(Tables(spark, data_dir).readings, "quality_flag")
    )


QUALITY_FLAG_COUNTS_SQL = """
SELECT quality_flag, count(*) AS readings
FROM energy_readings WHERE quality_flag IS NOT NULL GROUP BY ALL
ORDER BY readings DESC, quality_flag
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the four measure columns."""
    counts = distributions.value_counts(Tables(spark, data_dir).readings, MEASURES)
    return distributions.describe(counts, MEASURES)


DESCRIBE_NUMERIC_SQL = sql.union(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg({name}) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {name}, {name}::DOUBLE AS x FROM energy_readings)"""
    for name in MEASURES
)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count energy, demand and temperature outliers using the 1.5 * IQR rule."""
    counts = distributions.value_counts(
        Tables(spark, data_dir).readings, OUTLIER_MEASURES
    )
    return distributions.iqr_outliers(counts, OUTLIER_MEASURES)


IQR_OUTLIERS_SQL = sql.union(
    f"""(WITH units AS (SELECT (1000 * {name})::DOUBLE AS x FROM energy_readings),
        fences AS (
            SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
                   q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM units
        )
        SELECT '{name}' AS column_name,
               (SELECT count(*) FROM units WHERE x < low OR x > high) AS outlier_count,
               low / 1000 AS lower_bound, high / 1000 AS upper_bound FROM fences)"""
    for name in OUTLIER_MEASURES
)


def energy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of energy per reading."""
    counts = distributions.value_counts(
        Tables(spark, data_dir).readings, ["energy_kwh"]
    )
    return distributions.histogram(counts, "energy_kwh")


ENERGY_HISTOGRAM_SQL = """
WITH units AS (SELECT (1000 * energy_kwh)::BIGINT AS wh FROM energy_readings),
span AS (
    SELECT if(min(wh) = max(wh), 500, 0) AS pad, min(wh) - pad AS low, max(wh) + pad AS high
    FROM units HAVING count(wh) > 0
), bins AS (
    SELECT bin::INT AS bin, 50 * low + (bin - 1) * (high - low) AS lower, lower + high - low AS upper
    FROM span, range(1, 51) numbers(bin)
)
SELECT bin, lower / 50000 AS bin_lower, upper / 50000 AS bin_upper, count(wh) AS frequency
FROM bins LEFT JOIN units ON 50 * wh >= lower AND 50 * wh < upper + (bin = 50)::INT
GROUP BY ALL
ORDER BY bin
"""


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of the four measure columns in one pass using sketches."""
    return estimates.estimate_quantiles(Tables(spark, data_dir).readings)


def approx_building_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use per-building bounds to detect energy outliers that portfolio-wide bounds would miss."""
    return estimates.building_outliers(Tables(spark, data_dir).readings)


def approx_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct building, meter and interval counts per period, to help detect outages."""
    return estimates.coverage_by_period(Tables(spark, data_dir).readings)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gaps in each meter's readings."""
    return meters.reading_gaps(Tables(spark, data_dir).readings)


READING_GAPS_SQL = """
SELECT *, ceil(date_sub('microsecond', last_before, first_after) / 900e6)::BIGINT - 1
          AS missing_intervals
FROM (
    SELECT building_id, source,
           lag(reading_ts) OVER (PARTITION BY building_id, source ORDER BY reading_ts) AS last_before,
           reading_ts AS first_after
    FROM energy_readings WHERE building_id IS NOT NULL
)
WHERE first_after > last_before + INTERVAL 15 MINUTE
"""


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least four consecutive readings in which a meter repeats the same nonzero value."""
    return meters.stuck_meter_runs(Tables(spark, data_dir).readings)


STUCK_METER_RUNS_SQL = """
WITH latest AS (
    SELECT * FROM energy_readings WHERE building_id IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY building_id, source, reading_ts)
), steps AS (
    SELECT *, energy_kwh = lag(energy_kwh) OVER meter
              AND reading_ts = lag(reading_ts) OVER meter + INTERVAL 15 MINUTE AS repeats
    FROM latest WINDOW meter AS (PARTITION BY building_id, source ORDER BY reading_ts)
), runs AS (
    SELECT *, sum(if(repeats, 0, 1)) OVER (PARTITION BY building_id, source ORDER BY reading_ts) AS run
    FROM steps
)
SELECT building_id, source, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
       count(*) AS readings, energy_kwh
FROM runs WHERE energy_kwh <> 0
GROUP BY building_id, source, run, energy_kwh HAVING count(*) >= 4
"""


def regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter to 15-minute intervals and forward-fill, for tools that need a regular series."""
    return meters.regular_series(Tables(spark, data_dir).readings)


REGULAR_SERIES_SQL = f"""
WITH grid AS (
    SELECT building_id, source, day + to_minutes(15 * quarter) AS slot_start
    FROM (
        SELECT DISTINCT building_id, source, reading_ts::DATE AS day
        FROM energy_readings WHERE building_id IS NOT NULL
    ), range(96) quarters(quarter)
), measured AS (
    SELECT building_id, source, {sql.QUARTER_HOUR} AS slot_start,
           arg_max(energy_kwh, reading_id) AS kwh
    FROM energy_readings WHERE energy_kwh IS NOT NULL GROUP BY ALL
)
SELECT g.*, last(kwh IGNORE NULLS) OVER (
           PARTITION BY g.building_id, g.source ORDER BY g.slot_start
       ) AS energy_kwh,
       CASE WHEN kwh IS NOT NULL THEN 'measured' WHEN energy_kwh IS NOT NULL THEN 'filled'
            ELSE 'empty' END AS fill_state
FROM grid g LEFT JOIN measured m ON m.building_id = g.building_id
    AND m.source IS NOT DISTINCT FROM g.source AND m.slot_start = g.slot_start
"""
