"""A small synthetic test dataset with deliberately malformed and boundary values in every column.

The data is skewed: a third of the rows share one key, address or point. It includes coordinates at a pole and on
the date line, timestamps in a daylight-saving gap and before 1970, values exactly at each limit, and many ties.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from emberlake import schemas
from emberlake.sources import datasets
from tests.building import make_staged_rows

TEXTS = [
    "B1",
    "b1",
    "B1 ",
    "07",
    "7",
    "É",
    "É",
    "～",
    "🔥",
    "a,b",
    'say "hi"',
    "back\\slash",
    "$1",
    " ",
]
ADDRESSES = [
    *(
        "12 Oak St",
        "12  oak st",
        " 12 Oak St",
        "12 ",
        "12",
        "12A Oak St",
        "１２ Oak St",
        "12\tOak St",
        "straße 1",
    ),
    *(
        "Oak St/Elm St",
        "elm st / OAK ST",
        "100 1/2 Main",
        "/",
        "//",
        " ",
        "9 " + "x" * 198,
        "9 " + "🔥" * 100,
    ),
]
NUMBERS = [
    *(
        "0",
        "3",
        "-2.9",
        "2.9",
        "+7",
        " 6\t",
        "5.",
        ".5",
        "1e3",
        "1E-2",
        "007",
        "0.005",
        "999.995",
        "-0",
        "3000000000",
    ),
    *(
        "1e999",
        "1e19",
        "2,400",
        "15f",
        "1d",
        "inf",
        "Infinity",
        "0x10",
        "1_0",
        "２",
        " 5",
        ".",
        "-",
        "e5",
        "1 2",
    ),
]
TIMES = [
    *(
        "2023-03-12",
        "2023-03-12T02:30:00",
        "2023-03-12 02:30:00.750",
        "2023-03-12T03:30:00",
        "2023-11-05 01:30:00",
    ),
    *(
        "3/12/2023",
        "2023/3/12 2:30:00",
        "03/12/2023 12:05:00 AM",
        "2023/03/12 12:05:00 PM",
        "3/2/2023 4:30:01 PM",
    ),
    *(
        "1969-12-31 23:59:59.999999",
        "1500-01-01",
        "1582-10-10",
        "9998-12-31",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
    ),
    *(
        "2023-03-12T24:00:00",
        "2023-03-12 10:00:60",
        "2023-03-12T10:00",
        "2023-3-12",
        "2023",
        " 2023-03-12",
    ),
    "13/1/2023",
    *(
        "3/12/2023 0:30:00 AM",
        "3/12/2023 13:00:00 PM",
        "3/12/2023 1:00:00 pm",
        "2023-03-12T10:00:00Z",
        "3/12/23",
    ),
]
POINTS = [
    *(
        "POINT (1 2)",
        "POINT(1 2 3)",
        "x(1e1  -2)",
        "POINT (1 2",
        "( .5\t5.)",
        "(1 2(3)",
        "(1 2)",
        "(999.9999995 0)",
    ),
    *(
        "POINT (1)",
        "POINT EMPTY",
        "POLYGON((1 2))",
        "(1d 2)",
        "(1 2d)",
        "(1, 2)",
        "(1e999 2)",
        "(nan 2)",
    ),
    *(") (1 2)", "1 2"),
]
IDENTIFIERS = [
    "007",
    "7",
    "7.0",
    "007.0",
    "7.00",
    "0",
    "00.0",
    "-7",
    "+7",
    "7 ",
    "T-1",
    "t-1",
    "9223372036854775808",
]
ACTIONS = [
    "Vent",
    "Vent ",
    "vent",
    "Hose",
    "Tow",
    "\t",
    "　",
    "​",
    "y" * 200,
    "y" * 201,
]
MISSING = [None, "", "NA", "#N/A N/A", "-1.#QNAN", "None"]

# Coordinate clusters as (centre, spread), both in degrees of latitude and longitude.
COORDINATE_REGIONS = [
    ((33.2, -41.5), (0.002, 0.002)),
    ((-0.0005, 179.9995), (0.001, 0.002)),
    ((89.9995, 0), (0.0005, 180)),
]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (None, None),
    (33.2, None),
    (332.0, 1.0),
    (0.0, -0.0020005),
    (999.9999995, 0.0),
]
BASE_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 10),
    datetime(2021, 12, 31, 23, 50),
    datetime(1969, 12, 31, 23, 45),
]
LOSSES = [
    0.0,
    -0.0,
    -125.0,
    -1000.0,
    0.005,
    1.005,
    2.675,
    999.99,
    1000.0,
    9999.99,
    1e4,
    9999999999.994,
    9999999999.995,
]


def _generate_raw_row(rng: random.Random) -> dict:
    values_by_field = {
        **dict.fromkeys(schemas.EXTRACT_FIELDS, TEXTS),
        **dict.fromkeys(
            [*schemas.AMOUNT_FIELDS.values(), *schemas.COUNT_FIELDS.values()],
            NUMBERS + ["1"] * 30,
        ),
        **dict.fromkeys(schemas.ACTION_FIELDS, ACTIONS[:-1] * 3 + ACTIONS),
        **dict.fromkeys(["incident_date", "alarm_dttm"], TIMES + TIMES[:10] * 3),
        "address": ADDRESSES + ADDRESSES[:1] * 8,
        "point": POINTS,
        "call_number": IDENTIFIERS,
        "call_type": [*TEXTS, "z" * 100, "z" * 101],
        "incident_number": rng.choice(
            [["PENDING"], IDENTIFIERS, *[[str(rng.randrange(900))]] * 2]
        ),
    }
    return {
        field: rng.choice(MISSING if rng.random() < 0.08 else values)
        for field, values in values_by_field.items()
    }


def _generate_extract(rng: random.Random) -> list[dict]:
    rows = [_generate_raw_row(rng) for _ in range(500)]
    rows += rng.sample(rows, 40)
    return [
        {**row, "line_no": line_no}
        for row, line_no in zip(rows, rng.sample(range(-50, 5000), len(rows)))
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    payloads = [_generate_raw_row(rng) for _ in range(300)]
    payloads += rng.choices(payloads, k=100)
    start = datetime(2023, 3, 12, 2, 30, 0, 500_000)
    rows = [
        {
            **row,
            "delivery_id": delivery_id,
            "delivered_at": start + timedelta(hours=rng.choice([0, 1, 24, 25, 900])),
        }
        for row, delivery_id in zip(
            payloads, rng.sample(range(-50, 5000), len(payloads))
        )
    ]
    return rows + rng.sample(rows, 30) + rows[:1] * 150


def _format_csv_line(cells, always_quote: bool = False) -> str:
    def format_field(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if always_quote or set(cell) & set('",')
            else cell
        )

    return ",".join(format_field(cell or "") for cell in cells)


def _generate_export_lines(rng: random.Random) -> list[dict]:
    full_header = list(schemas.LOAD_HEADERS)
    headers = {
        "a.csv": full_header,
        "B 100%+é=1.csv": full_header[::-1],
        "_coordinates.csv": [
            "Incident Number",
            "latitude",
            "longitude",
            "block",
            "Incident Date",
        ],
        "2026/half.csv": [
            "latitude",
            "Incident Number",
            "Alarm DtTm",
            "Address",
            "Address",
            "address",
            "",
        ],
        "001": ["Incident Number"],
        "keyless.csv": ["incident number", "Address"],
    }
    files = {
        "only-header.csv": [_format_csv_line(full_header)],
        "blank.csv": ["", "1"],
        "broken.csv": ['Incident Number,"x', "1"],
    }
    for name, header in headers.items():
        rows = (
            {
                **_generate_raw_row(rng),
                **{h: rng.choice(NUMBERS) for h in schemas.FALLBACK_HEADERS},
            }
            for _ in range(50)
        )
        lines = [
            _format_csv_line(
                (row.get(schemas.field_name(h)) for h in header), rng.random() < 0.2
            )
            for row in rows
        ]
        lines += [
            "",
            " ",
            "901",
            '902,a"b',
            '903,"open',
            '904,"a"b',
            "905" + "," * 30,
            '""',
            _format_csv_line(header),
        ]
        rng.shuffle(lines)
        files[name] = [
            rng.choice(["", "\N{BYTE ORDER MARK}"])
            + _format_csv_line(header, name == "a.csv"),
            *lines,
        ]
    return [
        {
            "file_name": name,
            "line_no": line_index * 1000 + file_index,
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]


def _generate_coordinates(rng: random.Random) -> tuple:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_COORDINATES)
    if rng.random() < 0.35:
        return COORDINATE_REGIONS[0][0]
    centre, spread = rng.choice(COORDINATE_REGIONS)
    latitude, longitude = (
        round(mid + rng.uniform(-delta, delta), 7) for mid, delta in zip(centre, spread)
    )
    return latitude, longitude - 360 if longitude > 180 else longitude


def _generate_staged_row(rng: random.Random) -> dict:
    latitude, longitude = _generate_coordinates(rng)
    offset = timedelta(
        days=rng.choice([0, 0, 0, 0, 1, 7, 30, 365]),
        seconds=rng.choice([0, 0.5, 1, 300, 600, 1201]),
    )
    return {
        **{
            name: rng.choice([None, None, "", *TEXTS])
            for name in (*schemas.TEXT_FIELDS, "block", "street")
        },
        **{
            name: rng.choice([0] * 40 + [1, 2, 3, -1, 2**31 - 1, -(2**31), 2**31])
            for name in schemas.COUNT_FIELDS
        },
        "call_number": rng.choice(
            [None, "", *[str(rng.randrange(900))] * 20, "c" * 21]
        ),
        "incident_datetime": (
            None if rng.random() < 0.1 else rng.choice(BASE_TIMESTAMPS) + offset
        ),
        "address": rng.choice([None, "", *ADDRESSES, *ADDRESSES[:1] * 8]),
        "zip_code": rng.choice(
            [None, "00123", "00124", "🔥" * 10] * 5 + ["1234567890 "]
        ),
        "actions_taken": rng.choices(
            ACTIONS[:-1] * 3 + ACTIONS + [""], k=rng.choice([0, 1, 2, 3, 5])
        ),
        "latitude": latitude,
        "longitude": longitude,
        "property_loss": rng.choice([rng.choice(LOSSES), rng.randrange(4000) / 4]),
        "acres_burned": rng.choice([0.0] * 20 + [0.125, 999999.994, 999999.995]),
    }


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    edge_case_keys = [
        "007",
        "-5",
        "-0",
        "+5",
        "5 ",
        "T-1",
        "～",
        "🔥",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    rows = [_generate_staged_row(rng) for _ in range(700)]
    return make_staged_rows(
        rows
        + [{**_generate_staged_row(rng), schemas.KEY: key} for key in edge_case_keys]
    )


def _generate_facts(rng: random.Random) -> list[dict]:
    foreign_keys = [dimension.id for dimension in schemas.DIMENSIONS]
    return [
        {
            **{name: rng.choice([None, 3, 3, 6, 9, 12, 1000]) for name in foreign_keys},
            **{
                name: rng.choice([None, 0, 0, 1, 2**31 - 1])
                for name in schemas.COUNT_FIELDS
            },
            "incident_id": incident_id,
            "date_time_key": rng.choice(
                [None, date(2021, 3, 14), date(2021, 12, 31), date(1500, 1, 1)]
            ),
            "property_loss_amount": rng.choice(
                [None, *map(Decimal, ["0.00", "1.01", "2.68", "9999999999.99"])]
            ),
        }
        for incident_id in rng.sample(range(-10, 1000), 400)
    ]


def _generate_incident_times(rng: random.Random, staged_rows: list[dict]) -> list[dict]:
    def generate_time(row: dict) -> datetime | None:
        seconds = rng.choice(
            [None, -1, 0, 0.000001, 299.5, 300, 300.5, 600, 3000, 86_400, 86_400.5]
        )
        return (
            None
            if seconds is None
            else (row["incident_datetime"] or BASE_TIMESTAMPS[0])
            + timedelta(seconds=seconds)
        )

    sample = rng.sample(staged_rows[:700], 600)
    return [
        {
            "incident_id": int(row[schemas.KEY]),
            "arrived_at": generate_time(row),
            "closed_at": generate_time(row),
        }
        for row in sample
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables of the dataset. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    names = {
        schemas.LOCATIONS: ["", *ADDRESSES[::2], "Gone St"],
        schemas.ACTIONS: ACTIONS[::2],
    }
    dimensions = {
        table: [
            {d.id: 3 * index, d.name: name}
            for index, name in enumerate(names.get(d, TEXTS[::2]), start=1)
        ]
        for d, table in datasets.DIMENSION_TABLES.items()
    }
    tables = {
        datasets.EXTRACT: _generate_extract(rng),
        datasets.FEED: _generate_feed(rng),
        datasets.EXTRACT_LINES: _generate_export_lines(rng),
        datasets.STAGED: _generate_staged_rows(rng),
        datasets.FACTS: _generate_facts(rng),
        **dimensions,
    }
    return {
        **tables,
        datasets.TIMES: _generate_incident_times(rng, tables[datasets.STAGED]),
    }
