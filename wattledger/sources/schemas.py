"""Schemas and constraints for the portfolio's tables."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key.

    ``varchar(n)`` columns are read as plain strings, so that overlong values can be reported
    instead of failing the scan, and ``time`` columns are strings in ``HH:mm:ss`` format. ``aliases``
    maps a column to its legacy name in older exports. Tables with a ``time_column`` use a storage
    layout optimized for lookups by building and time.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    time_column: str | None = None
    aliases: dict[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def max_lengths(self) -> dict[str, int]:
        matches = {
            name: re.match(r"varchar\((\d+)\)", dtype)
            for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def types(self) -> dict[str, str]:
        string_cols = [
            name
            for name, dtype in self.columns.items()
            if dtype == "time" or "varchar" in dtype
        ]
        return self.columns | dict.fromkeys(string_cols, "string")

    @property
    def schema(self) -> str:
        return self.schema_of(self.columns)

    def schema_of(self, columns: Iterable[str]) -> str:
        """Return the DDL schema string for the given columns."""
        return ", ".join(f"{name} {self.types[name]}" for name in columns)

    @property
    def parents(self) -> list["Table"]:
        """The parent tables referenced by this table's foreign keys."""
        candidates = (BUILDINGS, READINGS)
        return [
            table
            for table in candidates
            if table is not self and table.key in self.columns
        ]


BUILDINGS = Table(
    "buildings",
    {
        "building_id": "bigint",
        "building_name": "varchar(100)",
        "address": "varchar(200)",
        "city": "varchar(50)",
        "state": "varchar(50)",
        "country": "varchar(50)",
        "building_type": "varchar(50)",
        "floor_area_m2": "decimal(10,2)",
        "construction_year": "int",
        "occupancy_rate": "decimal(5,2)",
        "hvac_type": "varchar(50)",
        "created_at": "timestamp_ntz",
    },
    required=("building_name",),
)

READINGS = Table(
    "energy_readings",
    {
        "reading_id": "bigint",
        "building_id": "bigint",
        "reading_ts": "timestamp_ntz",
        "energy_kwh": "decimal(10,3)",
        "demand_kw": "decimal(10,3)",
        "temperature_celsius": "decimal(5,2)",
        "humidity_percent": "decimal(5,2)",
        "is_peak_flag": "boolean",
        "quality_flag": "string",
        "source": "varchar(50)",
        "created_at": "timestamp_ntz",
    },
    required=("reading_ts",),
    time_column="reading_ts",
    aliases={
        "reading_ts": "timestamp",
        "temperature_celsius": "temperature",
        "humidity_percent": "humidity",
    },
)

TARIFFS = Table(
    "energy_tariffs",
    {
        "tariff_id": "bigint",
        "building_id": "bigint",
        "tariff_name": "varchar(100)",
        "effective_from": "date",
        "effective_to": "date",
        "price_per_kwh": "decimal(10,4)",
        "peak_price_per_kwh": "decimal(10,4)",
        "offpeak_price_per_kwh": "decimal(10,4)",
        "daily_fixed_fee": "decimal(10,2)",
        "demand_charge_per_kwh": "decimal(10,2)",
        "currency": "varchar(3)",
        "created_at": "timestamp_ntz",
    },
)

PEAKS = Table(
    "peak_demand",
    {
        "peak_id": "bigint",
        "building_id": "bigint",
        "peak_date": "date",
        "peak_start_time": "time",
        "peak_end_time": "time",
        "energy_kwh": "decimal(12,3)",
        "demand_kw": "decimal(10,3)",
        "cost_impact_eur": "decimal(12,2)",
        "created_at": "timestamp_ntz",
    },
    time_column="peak_date",
)

WEATHER = Table(
    "weather_data",
    {
        "weather_id": "bigint",
        "building_id": "bigint",
        "weather_date": "date",
        "temperature_avg": "decimal(5,2)",
        "temperature_min": "decimal(5,2)",
        "temperature_max": "decimal(5,2)",
        "humidity_avg": "decimal(5,2)",
        "precipitation": "decimal(10,2)",
        "wind_speed": "decimal(5,2)",
        "weather_condition": "varchar(50)",
        "created_at": "timestamp_ntz",
    },
    time_column="weather_date",
)

SITE_RECORDS = Table(
    "building_metadata",
    {
        "metadata_id": "bigint",
        "building_id": "bigint",
        "occupancy_type": "varchar(50)",
        "occupancy_hours_per_day": "decimal(5,2)",
        "number_of_occupants": "int",
        "lighting_type": "varchar(50)",
        "lighting_power_kw": "decimal(10,3)",
        "equipment_power_kw": "decimal(10,3)",
        "hvac_type": "varchar(50)",
        "hvac_capacity_kw": "decimal(10,3)",
        "notes": "string",
        "created_at": "timestamp_ntz",
    },
)

FORECASTS = Table(
    "energy_forecasts",
    {
        "forecast_id": "bigint",
        "building_id": "bigint",
        "forecast_timestamp": "timestamp_ntz",
        "forecast_horizon": "varchar(20)",
        "forecast_energy_kwh": "decimal(12,3)",
        "forecast_demand_kw": "decimal(10,3)",
        "model_name": "varchar(50)",
        "created_at": "timestamp_ntz",
    },
)

FINDINGS = Table(
    "anomalies",
    {
        "anomaly_id": "bigint",
        "building_id": "bigint",
        "reading_id": "bigint",
        "anomaly_type": "string",
        "severity": "string",
        "description": "string",
        "detected_at": "timestamp_ntz",
        "status": "varchar(20)",
        "cost_impact_eur": "decimal(12,2)",
        "created_at": "timestamp_ntz",
    },
)

RECOMMENDATIONS = Table(
    "recommendations",
    {
        "recommendation_id": "bigint",
        "building_id": "bigint",
        "priority": "string",
        "advice": "string",
        "created_at": "timestamp_ntz",
    },
)

UPLOADS = Table(
    "meter_uploads",
    {
        "upload_id": "bigint",
        "building_id": "bigint",
        "source": "string",
        "payload": "string",
        "received_at": "timestamp_ntz",
    },
)

# Tables with enforced constraints, in dependency order (parents first).
STORE_TABLES = (
    BUILDINGS,
    READINGS,
    TARIFFS,
    PEAKS,
    WEATHER,
    SITE_RECORDS,
    FORECASTS,
    FINDINGS,
)
COUNTED_TABLES = (*STORE_TABLES, RECOMMENDATIONS)
ALL_TABLES = {table.name: table for table in (*COUNTED_TABLES, UPLOADS)}

# A meter is identified by its building and a nullable source label.
METER_KEYS = ("building_id", "source")
MEASURES = ("energy_kwh", "demand_kw", "temperature_celsius", "humidity_percent")
# All reading columns except the ingestion timestamp.
READING_CONTENT_COLUMNS = tuple(
    name for name in READINGS.columns if name != "created_at"
)
# Columns included in reading-level reports.
READING_CORE_COLUMNS = ("reading_id", "building_id", "reading_ts", "energy_kwh")
