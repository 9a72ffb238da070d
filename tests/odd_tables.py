"""Small weather tables covering data quality edge cases. All rows, including the corrupted text, are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "date,precip,temp_max,temp_min,wind,weather"

_ID = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_MEASUREMENT_FIELDS = {
    "precip": _REAL,
    "temp_max": _REAL,
    "temp_min": _REAL,
    "wind": _REAL,
}
_DAY_FIELDS = {"obs_date": pa.date32(), **_MEASUREMENT_FIELDS, "weather": _TEXT}

SCHEMAS = {
    "observations": {
        "obs_id": _ID,
        "location_id": _ID,
        "station_id": _ID,
        **_DAY_FIELDS,
    },
    "incoming_readings": {
        "reading_id": _ID,
        "location_id": _ID,
        "station_id": _ID,
        "received_at": _INSTANT,
        **_DAY_FIELDS,
    },
    "csv_lines": {
        "line_id": _ID,
        "file_name": _TEXT,
        "line_no": pa.int32(),
        "raw_line": _TEXT,
    },
    "forecast_log": {
        "forecast_id": _ID,
        "case_id": _ID,
        "provider": _TEXT,
        "location_id": _ID,
        "issued_at": _INSTANT,
        "predicted": _TEXT,
        "observed": _TEXT,
    },
    "mast_days": {
        "mast_row_id": _ID,
        "obs_date": pa.date32(),
        **_MEASUREMENT_FIELDS,
        "gust": pa.float32(),
        "wind_dir": pa.int16(),
        "humidity": pa.int32(),
        "dew_point": _REAL,
        "pressure": pa.decimal128(6, 1),
        "cloud_oktas": pa.int16(),
        "sunshine_min": pa.int32(),
        "radiation": pa.int64(),
        "visibility_m": pa.int32(),
        "snow_depth": _REAL,
        "gauge_height": _REAL,
        "clock_hz": _REAL,
        "weather": _TEXT,
    },
    "hourly_profiles": {
        "profile_id": _ID,
        "station_id": _ID,
        "hourly_temp": pa.list_(_REAL),
        "weather": _TEXT,
    },
    "locations": {"location_id": _ID, "location_name": _TEXT, "climate": _TEXT},
}

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CLASSES = ["Sun", "sun ", "", "kiša", "it's \\ `odd`", "ﬁne", "\U0001f327"]

EDGE_CASE_DAYS = [
    (None, 0.0, 10.0, 2.0, 3.0, "sun"),
    (date(2020, 3, 1), None, 10.0, 2.0, 3.0, "sun"),
    (date(2020, 3, 1), 10.0, None, 2.0, 3.0, "sun"),
    (date(2020, 3, 2), nan, 10.0, 2.0, 3.0, "sun"),
    (date(2021, 3, 9), nan, 10.0, 2.0, 3.0, "sun"),
    (date(2020, 3, 3), 0.0, 10.0, 2.0, inf, "fog"),
    (date(2020, 3, 3), 0.0, -inf, 2.0, 3.0, "fog"),
    (date(2020, 3, 4), 0.0, 10.0, 2.0, 3.0, None),
    (date(2020, 4, 1), -0.0, 12.0, -0.0, 3.0, "sun"),
    (date(2022, 4, 30), 0.0, 12.0, 0.0, 3.0, "sun"),
    (date(2020, 5, 1), 99.99, 9999.9, 9999.9, 999.9, "hail"),
    (date(2020, 5, 2), -1.0, 35.0, -10.0, 2.0, "rain"),
    (date(2020, 5, 3), 0.0, -10.0, -12.0, 31.0, "sun"),
    (date(2020, 5, 4), 0.0, 180.0, 9.0, 2.0, "sun"),
    (date(2020, 5, 5), 0.0, 15.0, -90.0, 2.0, "sun"),
    (None, None, None, None, None, None),
    *(
        (date(2020, 6, 1), 0.1 * i, 18.0, 9.0, 2.5, name)
        for i, name in enumerate(EDGE_CASE_CLASSES)
    ),
]

EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    ",,,,,",
    "2020-01-01,1,2,3,4",
    "2020-01-01,1,2,3,4,sun,extra",
    '"2020-01-02","1.5","2","3","4","rain, then ""sun"""',
    '2020-01-03,1,2,3,4,"unclosed',
    '2020-01-03,1,2,3,4,""',
    "2020-01-04, 1.5 ,+2.,.5,4e-1, Sun ",
    "2020-01-05,NA,T,NaN,1e999,fog",
    "2020-01-06,1f,0x1,inf,1_0,fog",
    "2020-02-30,1,2,3,4,sun",
    "07/01/2020,1,2,3,4,sun",
    "2020-1-7,1,2,3,4,sun",
    "2020-01-08,-0,2,3,4,kiša",
    "2021-01-09,0.0,2,3,4,kiša",
]


def make_typical_days(rng: random.Random, n: int, year: int = 2020) -> list[tuple]:
    """Generate daily records whose weather class is mostly determined by their measurements."""
    days = []
    for _ in range(n):
        precip = rng.choice([0.0, round(rng.uniform(0.1, 12), 1)])
        temp_max = round(rng.gauss(12, 8), 1)
        wind = round(rng.uniform(0, 7), 1)
        wet_class = "snow" if temp_max < 3 else "rain"
        dry_class = "fog" if wind < 1.5 else "sun"
        weather = (
            "drizzle" if rng.random() < 0.04 else wet_class if precip else dry_class
        )
        obs_date = date(year, 1, 1) + timedelta(rng.randrange(365))
        days.append(
            (
                obs_date,
                precip,
                temp_max,
                round(temp_max - rng.uniform(2, 9), 1),
                wind,
                weather,
            )
        )
    return days


def _make_observations(rng: random.Random) -> list[tuple]:
    days = [*make_typical_days(rng, 420), *EDGE_CASE_DAYS]
    days += rng.sample(days, 40)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, 99, None]), rng.randrange(3), *day) for day in days
    ]
    # Location 4 has a single row, location 5 has a single class, and location 6 has no complete rows.
    rows += [(4, 7, *make_typical_days(rng, 1)[0]), (6, 9, *EDGE_CASE_DAYS[0])]
    rows += [(5, 8, *day[:-1], "sun") for day in make_typical_days(rng, 15)]
    return [
        (obs_id, *row)
        for obs_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _make_readings(rng: random.Random) -> list[tuple]:
    unseen_class_day = (date(2024, 2, 2), 0.0, 30.0, 9.0, 6.0, "dust")
    days = [
        *make_typical_days(rng, 150, 2024),
        *make_typical_days(rng, 40),
        *EDGE_CASE_DAYS,
        unseen_class_day,
    ]
    days += [
        (day[0], *correction[1:])
        for day, correction in zip(rng.sample(days, 60), make_typical_days(rng, 60))
    ]
    # Use few distinct timestamps so that corrections tie on received_at. The timestamps straddle midnight UTC.
    timestamps = [
        datetime(2024, month, 1, tzinfo=UTC) - timedelta(microseconds=i)
        for month in (3, 7)
        for i in (0, 1)
    ]
    rows = [
        (i, rng.choice([1, 2, None]), rng.randrange(2), rng.choice(timestamps), *day)
        for i, day in enumerate(days)
    ]
    rows += [*rng.sample(rows, 40), *[rows[3]] * 100]
    return rng.sample(rows, len(rows))


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    valid_lines = [",".join(map(str, day)) for day in make_typical_days(rng, 300)]
    files = {
        "plain.csv": [
            HEADER,
            *valid_lines,
            *valid_lines[:10],
            "2020-05-01,99.99,9999.9,9999.9,999.9,hail",
        ],
        "dirty.csv": [HEADER, *EDGE_CASE_LINES],
        "only_header.csv": [HEADER],
        "capitals.csv": [HEADER.upper(), *valid_lines[:3]],
        "no_header.csv": valid_lines[3:6],
        "blank_first.csv": ["", HEADER, valid_lines[6]],
        "quoted.csv": [
            '"date","a,b","weather"',
            '"2020-01-01","7","sun"',
            '"2020-01-02"," -8 ",""',
        ],
        "types.csv": [
            "weather,small,large,huge,none",
            f"sun,{2**31 - 1},{2**31},{2**63},",
            "fog,-1,1,1,",
        ],
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    rows += [("starts_late.csv", 3, HEADER), ("starts_late.csv", 5, valid_lines[7])]
    return [(line_id, *row) for line_id, row in enumerate(rng.sample(rows, len(rows)))]


def _make_forecasts(rng: random.Random) -> list[tuple]:
    timestamps = [
        None,
        *(
            datetime(2024, 2, 1, tzinfo=UTC) + timedelta(hours=hours)
            for hours in (-1, 0, 30)
        ),
    ]
    rows = [
        (
            forecast_id,
            rng.randrange(60),
            rng.choice(["alpha", "Alpha", "beta", "ﬁrst", "\U0001f327"]),
            rng.choice([1, 1, 2, 3, 99, None]),
            rng.choice(timestamps),
            rng.choice(["sun", "sun", "rain", "Sun", "", "never observed", None]),
            rng.choice(["sun", "sun", "rain", "fog", "", None]),
        )
        for forecast_id in range(300)
    ]
    rows += [
        *rng.sample(rows, 50),
        (900, 900, "alone", 1, None, "sun", "sun"),
        (901, 1, "mute", 1, None, None, "sun"),
    ]
    return rng.sample(rows, len(rows))


def _make_mast_days(rng: random.Random) -> list[tuple]:
    def make_sensor_values() -> list:
        values = [
            rng.choice([nan, *(round(rng.uniform(1, 9), 1) for _ in range(30))]),
            rng.randrange(360),
            255 if rng.random() < 0.01 else rng.randrange(40, 100),
            round(rng.gauss(4, 3), 1),
            Decimal(0 if rng.random() < 0.01 else rng.randrange(9900, 10300)) / 10,
            rng.randrange(9),
            rng.randrange(600),
            rng.randrange(2**34),
            rng.randrange(20_000),
            0.0,
            0.1,
            1e9 + rng.randrange(64) / 4,
        ]
        return [None if rng.random() < 0.005 else value for value in values]

    rows = [
        (*day[:-1], *make_sensor_values(), day[-1])
        for day in [*make_typical_days(rng, 300), *EDGE_CASE_DAYS]
    ]
    return [(row_id, *row) for row_id, row in enumerate([*rows, *rows[:20]])]


def _make_profiles(rng: random.Random) -> list[tuple]:
    complete_profiles = [
        [7.0, *(rng.gauss(10, 5) for _ in range(23))] for _ in range(20)
    ]
    edge_case_profiles = [
        [*complete_profiles[0][:-1], value]
        for value in (None, nan, inf, 1 / 2048, 3 / 2048)
    ]
    profiles = [
        *complete_profiles,
        complete_profiles[0],
        *edge_case_profiles,
        None,
        [],
        [1.0],
        [1.0] * 25,
        [None] * 24,
    ]
    return [
        (i, 1, values, rng.choice(["sun", None])) for i, values in enumerate(profiles)
    ]


def build() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "observations": _make_observations(rng),
        "incoming_readings": _make_readings(rng),
        "csv_lines": _make_csv_lines(rng),
        "forecast_log": _make_forecasts(rng),
        "mast_days": _make_mast_days(rng),
        "hourly_profiles": _make_profiles(rng),
        "locations": [
            (1, "Niš", "temperate"),
            (2, "Niš", None),
            (3, "Oslo", "cold"),
            (50, "Unused", "dry"),
        ],
    }


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    schema = pa.schema(SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table_name, rows in tables.items():
        write_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)
