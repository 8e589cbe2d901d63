"""Ingestion, upserts and incremental refreshes for the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger import jobs
from wattledger.plans import sql
from wattledger.sources.folders import create_scratch_folder
from wattledger.sources.schemas import MEASURES, READINGS, STORE_TABLES, Table


def energy_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the raw tables into the store, and return loaded and rejected row counts."""
    counts = jobs.store_load.run(spark, data_dir, create_scratch_folder(spark, "store"))
    return counts.drop("missing_value", "repeated_key")


def _validation_cte(table: Table) -> str:
    length_checks = [
        f"length({column}) > {limit}" for column, limit in table.max_lengths.items()
    ]
    foreign_key_checks = [
        f"""WHEN {parent.key} IS NOT NULL AND {parent.key} NOT IN (
            SELECT {parent.key} FROM judged_{parent.name} WHERE reason IS NULL
        ) THEN 'unknown_{parent.key.removesuffix("_id")}'""" for parent in table.parents
    ]
    return f"""judged_{table.name} AS (
        SELECT *, CASE WHEN {" OR ".join(length_checks) or "false"} THEN 'too_long'
            {" ".join(foreign_key_checks)} END AS reason
        FROM {table.name}
    )"""


ENERGY_STORE_LOAD_SQL = f"WITH {', '.join(map(_validation_cte, STORE_TABLES))}\n" + sql.union(
    f"""SELECT '{table.name}' AS table_name, count(*) AS rows_read,
        count(*) FILTER (reason IS NULL) AS rows_loaded,
        count(*) FILTER (reason = 'too_long') AS too_long,
        count(*) FILTER (reason = 'unknown_building') AS unknown_building,
        count(*) FILTER (reason = 'unknown_reading') AS unknown_reading,
        count(*) FILTER (reason IS NULL AND created_at IS NULL) AS created_at_filled
        FROM judged_{table.name}""" for table in STORE_TABLES
)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings, peaks and weather clustered for fast lookups, and return counts per month."""
    return jobs.store_load.cluster(
        spark, data_dir, create_scratch_folder(spark, "clustered")
    )


WRITE_CLUSTERED_SQL = sql.union(
    f"""SELECT '{table.name}' AS table_name,
        coalesce(strftime({table.time_column}, '%Y-%m'), 'unknown') AS month_year,
        count(*) AS row_count, count(DISTINCT building_id) AS building_count,
        min({table.key}) AS min_id, max({table.key}) AS max_id FROM {table.name} GROUP BY ALL"""
    for table in STORE_TABLES
    if table.time_column
)


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw meter uploads, load them as readings, and return each upload's outcome."""
    return jobs.upload_ingest.run(
        spark, data_dir, create_scratch_folder(spark, "upload-ingest")
    )


_NUMBERS = ", ".join(
    f"""if(regexp_full_match(f[{field_index}], '-?[0-9]+([.][0-9]+)?'),
        try_cast(f[{field_index}] AS {READINGS.types[name]}), NULL) AS {name}"""
    for field_index, name in enumerate(MEASURES, start=2)
)
_UNREADABLE = " OR ".join(
    f"({name} IS NULL AND f[{field_index}] <> '')"
    for field_index, name in enumerate(MEASURES, start=2)
)

UPLOAD_INGEST_SQL = f"""
WITH split AS (
    SELECT DISTINCT *, [trim(piece, ' ') FOR piece IN string_split(payload, ',')] AS f
    FROM meter_uploads
), parsed AS (
    SELECT *, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS reading_ts, {_NUMBERS} FROM split
), judged AS (
    SELECT *, CASE
        WHEN len(f) IS DISTINCT FROM 5 THEN 'bad_shape'
        WHEN reading_ts::VARCHAR IS DISTINCT FROM f[1] THEN 'bad_time'
        WHEN {_UNREADABLE} THEN 'bad_number'
        WHEN building_id IN (SELECT building_id FROM buildings) THEN 'loaded'
        ELSE 'unknown_building' END AS outcome
    FROM parsed
)
SELECT upload_id, building_id, source, outcome,
       {", ".join(f"if(outcome = 'loaded', {c}, NULL) AS {c}" for c in ("reading_ts", *MEASURES))}
FROM judged
"""

WINNING_UPLOADS = f"""(
    SELECT building_id, source, reading_ts, upload_id, {", ".join(MEASURES)}
    FROM ({UPLOAD_INGEST_SQL}) WHERE outcome = 'loaded'
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY building_id, source, reading_ts)
)"""


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into a copy of the readings, keeping one row per meter and timestamp."""
    return jobs.readings_upsert.run(
        spark, data_dir, create_scratch_folder(spark, "readings-upsert")
    )


READINGS_UPSERT_SQL = f"""
SELECT building_id, source, reading_ts, {", ".join(MEASURES)},
       max(reading_id) OVER rivals AS stored_reading_id,
       CASE WHEN upload_id IS NULL THEN 'kept' WHEN stored_reading_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM (FROM energy_readings UNION ALL BY NAME FROM {WINNING_UPLOADS})
WINDOW rivals AS (PARTITION BY building_id, source, reading_ts)
QUALIFY row_number() OVER (rivals ORDER BY upload_id DESC, reading_id DESC) = 1
"""


def monthly_totals_refresh(
    spark: SparkSession, data_dir: str, last_run: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Write monthly totals as of ``last_run``, then incrementally merge readings that arrived since."""
    output_dir = create_scratch_folder(spark, "monthly-totals")
    jobs.monthly_totals.run(spark, data_dir, output_dir, until=last_run)
    return jobs.monthly_totals.run(spark, data_dir, output_dir)


MONTHLY_TOTALS_REFRESH_SQL = """
SELECT building_id, date_trunc('month', reading_ts)::DATE AS month_start, count(*) AS readings,
       sum(energy_kwh)::DECIMAL(18,3) AS total_kwh, max(demand_kw) AS max_kw,
       CASE count(*) FILTER (created_at >= '2025-01-01')
           WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
FROM energy_readings WHERE building_id IS NOT NULL GROUP BY building_id, month_start
"""
