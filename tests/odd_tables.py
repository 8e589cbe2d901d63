"""A small synthetic building portfolio with a high density of edge cases.

Values are sampled from short lists, so ties, duplicates, zeros and nulls are common.
"""

import random
from datetime import date, datetime, timedelta

from tests.helpers import READING_INTERVAL

# Series start just before year boundaries, a daylight-saving gap, and dates that queries treat specially.
START_TIMES = [
    datetime(2023, 12, 31, 21),
    datetime(2024, 3, 31, 0, 30),
    datetime(2024, 12, 22, 22),
    datetime(2024, 12, 31, 22, 7, 17, 500000),
    datetime(2025, 1, 11, 22),
]
BUILDING_IDS = [1, 1, 1, 2, 3, 4, 5, 6, 7, 99, None]
SOURCES = ["main", "main", "Main", "main ", "", None, "é" * 51]
ENERGIES = [None, 0, 0.005, 0.125, 1, 1, 1.005, 2.5, 3.333, -0.125, 40]
TEXTS = [None, "", "good", "Good", 'a, "b"\nc ', "x" * 21]

# Synthetic lines and fields, deliberately malformed.
TIMESTAMP_STRINGS = [
    "2025-02-30 00:00:00",
    "2025-01-15 24:00:00",
    "2025-01-15T00:00:00",
    "2025-1-5 00:00:00",
    "",
]
NUMERIC_STRINGS = [
    "",
    " 1.5 ",
    "-0.0",
    "0.0005",
    "-2.345",
    "999.994",
    "999.995",
    "1e2",
    "+1",
    ".5",
    "１",
]
MALFORMED_LINES = [
    None,
    "",
    "time,kwh,kw,temp,rh",
    "1;2;3;4;5",
    ",,,,",
    ",,,,,",
    "9," * 500,
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]

    ingestion_times = [
        None,
        datetime(2024, 6, 1),
        datetime(2025, 1, 1),
        datetime(2025, 1, 9),
    ]
    readings = []
    for meter in generate_rows(45, building_id=BUILDING_IDS, source=SOURCES):
        ts, energy = rng.choice(START_TIMES), rng.choice(ENERGIES)
        for row in generate_rows(
            rng.choice([1, 12, 30]),
            demand_kw=[None, 0, 4, 4, 10.005, -1],
            temperature_celsius=[None, -99, 5, 5.25, 20, 21],
            humidity_percent=[None, 50, 60, 127.5],
            is_peak_flag=[None, True, False],
            quality_flag=TEXTS,
            created_at=ingestion_times,
        ):
            ts += READING_INTERVAL * rng.choice([1] * 12 + [0, 0, 0.5, 2, 4, 5, 100])
            energy = rng.choice([energy, energy, rng.choice(ENERGIES)])
            reading = {**row, **meter, "reading_ts": ts, "energy_kwh": energy}
            readings += [reading] * rng.choice([1] * 9 + [3])
    hours = [START_TIMES[2] + timedelta(hours=hour) for hour in range(60)]
    readings += [
        {"building_id": 2, "reading_ts": hour, "energy_kwh": rng.choice([1, 2, 3])}
        for hour in hours
    ]
    readings += generate_rows(3, building_id=[8], reading_ts=START_TIMES)
    readings += generate_rows(
        3, building_id=[9], reading_ts=START_TIMES, energy_kwh=[0], demand_kw=[0]
    )
    rng.shuffle(readings)

    timestamps = [reading["reading_ts"] for reading in readings]
    days = sorted(
        {ts.date() + timedelta(days=offset) for ts in timestamps for offset in (0, 1)}
    )
    prices = [None, 0.1, 0.2345]
    valid_timestamps = [f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps[:25]] + [
        " 2024-03-31 02:30:00 "
    ]
    payloads = MALFORMED_LINES + [
        ",".join(
            [
                rng.choice(valid_timestamps + TIMESTAMP_STRINGS),
                *rng.choices(NUMERIC_STRINGS[:6] * 6 + NUMERIC_STRINGS, k=4),
            ]
        )
        for _ in range(300)
    ]
    uploads = generate_rows(
        600, building_id=BUILDING_IDS, source=SOURCES, payload=payloads
    )
    uploads = [
        {**upload, "upload_id": upload_id}
        for upload_id, upload in enumerate(uploads, start=1)
    ]
    uploads += rng.sample(uploads, 60)
    rng.shuffle(uploads)

    return {
        "buildings": generate_rows(
            10,
            building_name=["Depot", "Depot", ' Hall, "East" ', "Ünï"],
            address=[None] * 7 + ["😀" * 200, "y" * 201],
            city=["Ashby", "Ashby", "ashby", None],
            building_type=["Office", "Office", "office", "Retail", None],
            floor_area_m2=[None, 0, 8, 100, 250.5, 1000, 4000],
            occupancy_rate=[None, 20, 50, 75.5, 90, 100],
            created_at=ingestion_times,
        ),
        "energy_readings": readings,
        "meter_uploads": uploads,
        "peak_demand": generate_rows(
            90,
            building_id=[*BUILDING_IDS[2:], 8, 10],
            peak_date=[*days, None, date(2021, 5, 1), date(2023, 2, 1)],
            demand_kw=[None, 0, 4, 10.005, 10.005, 33.333],
        ),
        "weather_data": generate_rows(
            220,
            building_id=BUILDING_IDS,
            weather_date=[*days, None],
            temperature_avg=[None, -3.5, 0, 7.25, 18],
        ),
        "energy_forecasts": generate_rows(
            400,
            building_id=[*BUILDING_IDS, 10],
            forecast_timestamp=[*timestamps[:150], None, None],
            forecast_energy_kwh=[*ENERGIES, 0.4, 1.6],
            forecast_horizon=TEXTS,
        )
        + [
            {"building_id": 2, "forecast_timestamp": hour, "forecast_energy_kwh": 2}
            for hour in hours
        ],
        "anomalies": generate_rows(
            400,
            building_id=BUILDING_IDS,
            reading_id=[*range(1, len(readings), 2), None, -1],
            description=TEXTS,
            status=TEXTS,
            detected_at=[*timestamps[:20], None],
            cost_impact_eur=[None, 0, 0.01, 12.5, 12.5, -3],
        ),
        "energy_tariffs": generate_rows(
            60,
            building_id=BUILDING_IDS,
            effective_from=[*days[::3], None, date(1900, 1, 1)],
            effective_to=[*days[::2], None, date(9999, 12, 31)],
            price_per_kwh=prices,
            peak_price_per_kwh=prices,
            offpeak_price_per_kwh=prices,
            currency=["EUR", "Euro", None],
        ),
        "building_metadata": generate_rows(
            14,
            building_id=BUILDING_IDS,
            number_of_occupants=[None, 0, 8, 30],
            lighting_power_kw=[None, 0, 1, 2, 3],
            equipment_power_kw=[0, 5],
            hvac_capacity_kw=[0, 10],
        ),
        "recommendations": generate_rows(3, building_id=BUILDING_IDS, advice=TEXTS),
    }
