"""Helpers for building small test input tables. All advertisements, texts and phone numbers are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casalens.schema import EXPORT_SCHEMA, SUPPORT_SCHEMA, TABLE_SCHEMAS

NAN = float("nan")
FEED_START = datetime(2024, 3, 1, tzinfo=UTC)
HEADER = ",".join(EXPORT_SCHEMA)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_SOURCE_SCHEMAS = TABLE_SCHEMAS | {"support_listings": SUPPORT_SCHEMA}


def make_advertisement(number: int, **overrides) -> dict:
    """Build an apartment export row that passes every row-level rule, with id and price derived from `number`."""
    return (
        dict.fromkeys(EXPORT_SCHEMA)
        | {
            "id": f"ad-{number}",
            "ad_type": "Propiedad",
            "title": "Apartamento en venta",
        }
        | {
            "start_date": "2023-05-01",
            "end_date": "2023-05-31",
            "created_on": "2023-05-01",
        }
        | {
            "lat": 4.6,
            "lon": -74.1,
            "l1": "Colombia",
            "l2": "Centro",
            "l3": "Bogotá D.C",
            "l4": "Norte",
        }
        | {
            "bedrooms": 2.0,
            "bathrooms": 1.0,
            "surface_total": 80.0,
            "price": 2e8 + 1000 * number,
        }
        | {"currency": "COP", "property_type": "Apartamento", "operation_type": "Venta"}
        | overrides
    )


def make_listing(row_no: int, **overrides) -> dict:
    return {"row_no": row_no} | make_advertisement(row_no, **overrides)


def update(update_id: int, hour: int = 0, days_late: int = 0, **overrides) -> dict:
    """Build an update for an active advertisement, with an event time `hour` hours after `FEED_START`."""
    changed_at = FEED_START + timedelta(hours=hour)
    export_date = changed_at.date() + timedelta(days=1 + days_late)
    advertisement = make_advertisement(
        update_id, **({"end_date": "9999-12-31"} | overrides)
    )
    return {
        "update_id": update_id,
        "changed_at": changed_at,
        "export_date": export_date,
    } | advertisement


def make_request(request_id: int, **overrides) -> dict:
    defaults = {
        "l3": "Bogotá D.C",
        "property_type": "Apartamento",
        "area": 80.0,
        "bedrooms": 2.0,
        "bathrooms": 1.0,
    }
    return {"request_id": request_id, "requested_at": FEED_START} | defaults | overrides


def to_csv_line(values, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize `values` as one CSV record using `csv.writer`, without the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_export_records(records: list[str | None]) -> list[dict]:
    """Build `export_records` rows from CSV records, assigned round-robin to three files."""
    return [
        {"record_no": i, "file_name": f"{i % 3}.csv", "record": text}
        for i, text in enumerate(records)
    ]


def append_source_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Append `rows` to a table in `source_dir` as a new Parquet part file."""
    path = source_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: _ARROW_TYPES[sql_type]
            for name, sql_type in _SOURCE_SCHEMAS[table].items()
        }
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_source(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables to `source_dir` and return its path. Omitted tables are written empty."""
    for table in _SOURCE_SCHEMAS:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


_BAD_DATES = [
    None,
    "",
    "2023-07",
    "2023-02-30",
    "0000-01-01",
    " 2023-05-01",
    "2023-05-01\n",
    "14/06/2023",
]
_DIRTY_VALUES = {
    "start_date": _BAD_DATES,
    "end_date": [*_BAD_DATES, "9999", "2020-01-01"],
    "created_on": [None],
    "lat": [None, NAN, -4.3, 13.5, 51.5, -0.0],
    "lon": [None, NAN, -79.1, -66.8, 0.0],
    "l1": [None, "Ecuador", "colombia"],
    "l2": [None, "Sin dato"],
    "l3": [
        None,
        "",
        "Sin dato",
        "Otras",
        "*",
        "Cali ",
        "Bogotá D.C",
        "O'Higgins \\ ${spark.master}",
        'a,"b"\n',
    ],
    "l4": [None, "", "Sin dato", " Sur"],
    "rooms": [NAN, 1.0, 2.0, 12.0],
    "bedrooms": [None, NAN, 0.0, 1.0, 10.0, 11.0],
    "bathrooms": [None, NAN, 0.0, 2.5, 10.0, 14.0],
    "surface_total": [None, None, NAN, -5.0, 19.99, 20.0, 1000.0, 1000.5],
    "surface_covered": [NAN, 30.0, 70.25, 5000.0],
    "price": [None, NAN, 0.0, -1.0, 3e7, 5e9, 9e9],
    "currency": [None, "USD", "cop"],
    "price_period": ["Mensual", "mensual", ""],
    "title": [None, "", "NA", "Casa de 95", "Lote de 1.200 m2"],
    "description": [
        "m2 con patio",
        "Llame al 300\xa0555 0100",
        'Son 72 M² y "algo" más,\r\ncon \\ y 🏠',
        "15000 m2 o 85,50 m2 y luego 64 Metros Cuadrados",
        "relleno " * 4000 + "45 mts2 3005550199",
    ],
    "property_type": [None, "Lote", "casa"],
    "operation_type": [None, "Arriendo", "Venta "],
}


def _make_dirty_advertisement(rng: random.Random) -> dict:
    """Generate plausible low-cardinality values, so that ties are common, and replace a few with dirty values."""
    area = float(rng.randrange(50, 110, 5))
    month = rng.choice([1, 2, 3, 5, 12])
    values = {
        "id": (
            "hot"
            if rng.random() < 0.2
            else f"{rng.choice(['ad', 'AD'])}-{rng.randrange(2500)}"
        ),
        "start_date": f"2023-{month:02d}-{rng.randint(1, 28):02d}",
        "end_date": rng.choice(
            ["9999-12-31", "2023-07-15", "2023-08-28", "2023-12-20", "2024-02-29"]
        ),
        "l3": rng.choice(["Bogotá D.C"] * 3 + ["Cali", f"Pueblo {rng.randrange(30)}"]),
        "l4": rng.choice(["Norte", "Sur", "Centro", None]),
        "bedrooms": float(rng.choice([2, 2, 2, 3, 4])),
        "bathrooms": float(rng.randint(1, 3)),
        "surface_total": area,
        "price": area * rng.randrange(20, 60) * 1e5,
        "property_type": rng.choice(["Apartamento", "Apartamento", "Casa"]),
    }
    if rng.random() < 0.15:
        values |= {
            "l3": None,
            "l4": None,
            "bedrooms": 2.0,
            "bathrooms": 1.0,
            "surface_total": 60.0,
            "price": 2e8,
        }
    return values | {
        column: rng.choice(choices)
        for column, choices in _DIRTY_VALUES.items()
        if rng.random() < 0.06
    }


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all input tables with dirty values, duplicate rows and skew from one hot id and one hot property."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(
            rows + rows[::9] + rows[:1] * 20, len(rows) + len(rows[::9]) + 20
        )

    ads = add_duplicates(
        [make_advertisement(0, **_make_dirty_advertisement(rng)) for _ in range(1100)]
    )
    updates = [
        update(
            3 * i,
            rng.randrange(120),
            rng.choice([0, 0, 1, 9]),
            **_make_dirty_advertisement(rng),
        )
        | rng.choice(
            [
                {},
                {"end_date": "9999-12-31"},
                {"id": "hot", "price": rng.choice([1e8, 1e8, 1e8, NAN])},
            ]
        )
        for i in range(400)
    ]
    feed_only_updates = [update(3 * i + 1, 100 - i, price=123e6) for i in range(12)]
    request_choices = {
        "l3": [
            "Bogotá D.C",
            "Bogotá D.C",
            "Cali",
            "Pueblo 3",
            "Ninguna",
            "Sin dato",
            None,
        ],
        "property_type": ["Apartamento"] * 6 + ["Casa", "Casa", "Lote", None],
        "area": [
            20.0,
            50.0,
            52.5,
            60.0,
            72.5,
            80.0,
            81.0,
            99.0,
            105.0,
            1000.0,
            19.0,
            NAN,
            None,
        ],
        "bedrooms": [2.0] * 6 + [3.0, 4.0, 10.0, 0.0, NAN],
        "asking_price": [None, NAN, 0.0, 1e8, 3e8, 9e8],
    }
    support_choices = {
        "zone": ["Alta", "Baja", None],
        "area": [20.0, 45.0, 90.0, 1000.0, 0.0, NAN, None],
        "price": [3e7, 2e8, 4e8, 5e9, 0.0, NAN, None],
        "stratum": [1, 4, 110, None],
        "age_years": [0, 30, -1, None],
    }
    valid_lines = [
        to_csv_line(row.values(), rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for row in ads[:150]
    ]
    malformed_lines = [
        None,
        "",
        HEADER,
        "\ufeff" + HEADER,
        valid_lines[0][:40],
        valid_lines[1] + ",extra",
        '"' + valid_lines[2],
    ]

    def sample_row(choices: dict[str, list]) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    return {
        "listings": [
            row | {"row_no": row_no}
            for row, row_no in zip(ads, rng.sample(range(9000), len(ads)))
        ],
        "listing_updates": add_duplicates(updates + feed_only_updates),
        "price_requests": add_duplicates(
            [make_request(i, **sample_row(request_choices)) for i in range(250)]
        ),
        "support_listings": [sample_row(support_choices) for _ in range(200)],
        "export_records": make_export_records(valid_lines + malformed_lines),
        "column_roles": [
            {"column_name": name, "role": "predictor"}
            for name in ("l3", "L3", "stratum")
        ],
    }
