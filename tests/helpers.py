"""Helpers for building small test tables and comparing results against reference SQL."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.schemas import ALL_TABLES, READINGS, UPLOADS, Table

START_TIME = datetime(2024, 1, 1)
READING_INTERVAL = timedelta(minutes=15)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
COLUMN_DEFAULTS = {
    "building_name": "Depot",
    "reading_ts": START_TIME,
    "received_at": START_TIME,
}


def _make_arrow_array(dtype: str, values: list) -> pa.Array:
    if dtype.startswith("decimal"):
        precision, scale = map(int, dtype[8:-1].split(","))
        decimals = [
            None if v is None else round(Decimal(str(v)), scale) for v in values
        ]
        return pa.array(decimals, pa.decimal128(precision, scale))
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        dtype, str
    )
    return pa.array(
        [parse(v) if isinstance(v, str) else v for v in values], ARROW_TYPES[dtype]
    )


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema. Ids start at 1; other omitted values use a default or null."""
    filled_rows = [
        {**COLUMN_DEFAULTS, table.key: row_id, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    assert {name for row in rows for name in row} <= set(table.columns)
    return pa.table(
        {
            name: _make_arrow_array(dtype, [row.get(name) for row in filled_rows])
            for name, dtype in table.types.items()
        }
    )


def make_dataframe(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def make_reading_series(
    building_id, kwh_values, start=START_TIME, step=READING_INTERVAL, **columns
) -> list[dict]:
    """Return one reading per energy value, spaced ``step`` apart."""
    start_ts = datetime.fromisoformat(start) if isinstance(start, str) else start
    return [
        {
            "building_id": building_id,
            "reading_ts": start_ts + i * step,
            "energy_kwh": kwh,
            **columns,
        }
        for i, kwh in enumerate(kwh_values)
    ]


def readings(spark: SparkSession, *reading_series: list[dict]) -> DataFrame:
    """Combine :func:`make_reading_series` results into one readings DataFrame."""
    return make_dataframe(
        spark, READINGS, [row for series in reading_series for row in series]
    )


def uploads(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Build an uploads DataFrame for building 1 with one row per payload."""
    return make_dataframe(
        spark, UPLOADS, [{"building_id": 1, "payload": payload} for payload in payloads]
    )


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    assert set(rows_by_table) <= set(ALL_TABLES)
    for name, table in ALL_TABLES.items():
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order, with decimals as floats and dates and timestamps as strings for readability."""

    def normalize_value(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    rows = df.select(*columns or ["*"]).collect()
    return [tuple(normalize_value(value) for value in row) for row in rows]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages += [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(stages: list) -> int:
    """Return the total shuffle write records for the stages captured by :func:`stages_run`."""
    return sum(stage.shuffleWriteRecords() for stage in stages)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ALL_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, in_order: bool = False
) -> None:
    """Assert that column names, types and values match, within a tolerance for floats."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    if not in_order:
        floats_last = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in floats_last]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            both_floats = all(isinstance(value, float) for value in pair)
            is_match = (
                math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else pair[0] == pair[1]
            )
            assert is_match, (
                name,
                actual.slice(row_index, 1).to_pylist(),
                expected.slice(row_index, 1).to_pylist(),
            )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` matches the SQL result, including row order if the statement ends in an ORDER BY."""
    in_order = statement.strip().splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(df.toArrow(), run_sql(statement, data_dir), in_order)


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def read_latest_report(path: str) -> pd.DataFrame:
    """Read the latest successfully written version of a report without Spark."""
    return pd.read_parquet(max(Path(path).glob("*/_SUCCESS")).parent)
