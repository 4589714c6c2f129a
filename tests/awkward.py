"""Generate small input tables with a high density of edge cases.

All names, addresses and phone numbers are synthetic, and the malformed values are deliberate.
Values are sampled from small pools, so ties, duplicates and shared keys are frequent.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.rules import DIMENSION_START, NO_DELIVERY_SENTINEL, OPEN_END
from tests.support import create_arrow_table

ORDER_HISTORY = (
    StructType(list(schemas.PURCHASE_ORDERS))
    .add("is_current", schemas.INT)
    .add("effective_ts", schemas.TIME)
    .add("expiry_ts", schemas.TIME)
)
ORDER_LOOKUPS = (
    StructType()
    .add("lookup_id", schemas.LONG)
    .add("purchase_order_id", schemas.TEXT)
    .add("as_of_ts", schemas.TIME)
)
TABLE_SCHEMAS = {
    "order_lines": schemas.ORDER_LINES,
    "export_records": schemas.EXPORT_RECORDS,
    "purchase_orders": schemas.PURCHASE_ORDERS,
    "order_extract": schemas.PURCHASE_ORDERS,
    "order_history": ORDER_HISTORY,
    "order_changes": schemas.ORDER_CHANGES,
    "order_lookups": ORDER_LOOKUPS,
}

ONE_MICROSECOND = timedelta(microseconds=1)

# 02:30 on these days doesn't exist in the time zone of the test session.
DST_GAP_TIMES = [datetime(2021, 3, 14, 2, 30), datetime(2022, 3, 13, 2, 30)]

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "NaN",
    "NaT",
    "NAN",
    "null",
    "\\N",
    'a|"b",\\\r\nc',
    "é",
    "é",
]
EDGE_CASE_STRINGS += ["～", "\U0001f600"]
STATUSES = [
    None,
    "",
    "delivered",
    "delivered",
    "DELIVERED",
    "canceled",
    "pending",
    "shipped",
]
CITIES = [None, "", "Alpha", "Alpha", "alpha", "Beta"]
AMOUNTS = [None, 0, -1, -28000, 3500, 49999, 50000, 155000, 9_000_000_000]
PHONES = [None, 7, 912345678, 912345678, 912345678, 1234567890, 84912345678]
TIMESTAMP_STRINGS = [
    None,
    "",
    "NaT",
    "31 Jan 2021 10:00",
    "01 Feb 2021 09:00",
    "14 Mar 2021 02:30",
]
TIMESTAMP_STRINGS += [
    "29 FEB 2020 23:59",
    "05 jun 2022 00:00",
    "31 Feb 2019 10:15",
    "7 Mar 2019 10:15",
]
TIMESTAMP_STRINGS += [
    "07 March 2019 10:15",
    "07 Mar 2019 24:00",
    "07 Mar 2019 10:15 ",
    "07 Mar 2019",
]
TIMESTAMP_STRINGS += [
    "07 Mar 2019 10:60",
    "00 Mar 2019 10:15",
    "07 Xyz 2019 10:15",
    "01 Jan 0000 00:00",
]
TIMESTAMPS = [
    None,
    NO_DELIVERY_SENTINEL,
    *DST_GAP_TIMES,
    datetime(2020, 2, 29),
    datetime(2021, 1, 31, 23, 59),
]
TIMESTAMPS += [
    DIMENSION_START - ONE_MICROSECOND,
    DIMENSION_START,
    DIMENSION_START + ONE_MICROSECOND,
    datetime(2023, 10, 1),
]
TIMESTAMPS += [datetime(2022, 3, 10) + timedelta(hours=12 * step) for step in range(16)]
NUMERIC_STRINGS = [
    "155000.0",
    "1.5",
    "007",
    "free",
    "nan",
    " 5",
    "+5",
    "1e3",
    "9" * 19,
    "5\n",
    "-0",
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables."""
    rng = random.Random(seed)
    orders = [_random_order(rng, order_number) for order_number in range(150)]
    extract = [dict(order, **_random_order_update(rng)) for order in orders[30:]]
    extract += [_random_order(rng, order_number) for order_number in range(150, 170)]
    return {
        "order_lines": _add_duplicates(
            rng, [_random_order_line(rng) for _ in range(400)] + [{}]
        ),
        "export_records": _records(rng),
        "purchase_orders": orders,
        "order_extract": _add_duplicates(rng, extract),
        "order_history": _add_duplicates(
            rng, [_random_history_row(rng) for _ in range(600)]
        ),
        "order_changes": _add_duplicates(
            rng, [_random_order_change(rng, change_id) for change_id in range(600)]
        ),
        "order_lookups": [
            {
                "lookup_id": lookup_id,
                "purchase_order_id": _random_order_key(rng),
                "as_of_ts": rng.choice(TIMESTAMPS),
            }
            for lookup_id in range(200)
        ],
    }


def csv_record(fields: list) -> str:
    """Serialize fields as a single CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    return rng.sample(rows, len(rows))


def _random_order_key(rng: random.Random) -> str | None:
    """Return a random, occasionally null order key. One hot key gets a third of the samples."""
    if rng.random() < 0.03:
        return None
    return f"order-{40 if rng.random() < 1 / 3 else rng.randrange(0, 180, 3)}"


def _random_row(rng: random.Random, schema: StructType) -> dict:
    values_by_type = {
        schemas.TEXT: EDGE_CASE_STRINGS,
        schemas.LONG: AMOUNTS,
        schemas.INT: [None, 1, 2022],
        schemas.TIME: TIMESTAMPS,
        schemas.DATE: [ts and ts.date() for ts in TIMESTAMPS],
    }
    row = {field.name: rng.choice(values_by_type[field.dataType]) for field in schema}
    return row | {
        "status": rng.choice(STATUSES),
        "refund_status": rng.choice([None, "", "", ""]),
        "city": rng.choice(CITIES),
        "payment_method": rng.choice([None, "", "COD"]),
    }


def _random_order_line(rng: random.Random) -> dict:
    timestamps = {
        c: rng.choice(TIMESTAMP_STRINGS)
        for c in ("create_time", "update_time", "delivered_date")
    }
    keys = {
        "order_number": rng.choice([None, *range(90)]),
        "billing_phone": rng.choice(PHONES),
    }
    return _random_row(rng, schemas.ORDER_LINES) | timestamps | keys


def _random_order(rng: random.Random, order_number: int) -> dict:
    email = f"buyer{rng.randrange(70)}@shop.example"
    return _random_row(rng, schemas.PURCHASE_ORDERS) | {
        "purchase_order_id": f"order-{order_number}",
        "source_order_id": rng.randrange(30, 150),
        "customer_unified_key": rng.choice([*PHONES, None, *[rng.randrange(60)] * 5]),
        "phone": rng.choice([None, "0912345678", "84912345678"]),
        "email": rng.choice([None, "", "none", email, f" {email.upper()} "]),
        "shipping_method": rng.choice([None, "standard"]),
        "street": rng.choice([None, None, None, ""]),
        "district": rng.choice([None, "One", "One", "One"]),
        "ward": None,
    }


def _random_order_update(rng: random.Random) -> dict:
    new_values = _random_order(rng, 0)
    return {
        c: new_values[c]
        for c in rng.sample(list(new_values)[2:], rng.choice([0, 0, 1, 6]))
    }


def _random_history_row(rng: random.Random) -> dict:
    return _random_order(rng, 0) | {
        "purchase_order_id": _random_order_key(rng) or f"order-{rng.randrange(170)}",
        "is_current": rng.choice([0, 0, 1]),
        "effective_ts": rng.choice(TIMESTAMPS[2:]),
        "expiry_ts": rng.choice([*TIMESTAMPS[2:], *[OPEN_END] * 8]),
    }


def _random_order_change(rng: random.Random, change_id: int) -> dict:
    return _random_row(rng, schemas.ORDER_CHANGES) | {
        "change_id": change_id,
        "purchase_order_id": _random_order_key(rng),
        "received_at": rng.choice(TIMESTAMPS[1:]),
        "batch_no": rng.choice([0, 2, 7]),
        "status": rng.choice(
            [None, "pending", "pending", "pending", "delivered", "canceled"]
        ),
        "city": rng.choice([None, "", *["Alpha"] * 6]),
    }


def _records(rng: random.Random) -> list[dict]:
    def generate_record() -> str:
        order_line = _random_order_line(rng) | {
            "unit_price": rng.choice(NUMERIC_STRINGS)
        }
        fields = [order_line[name] for name in schemas.ORDER_LINES.names]
        return csv_record(rng.choice([[], fields[:-1], [*fields, ""], *[fields] * 9]))

    header = ",".join(schemas.ORDER_LINES.names)
    data_records = [generate_record() for _ in range(60)]
    files = {
        "b.csv": enumerate([header, *data_records]),
        "a-with-gaps.csv": zip(range(0, 1000, 3), [header.upper(), *data_records]),
        "reversed.csv": enumerate([header, *reversed(data_records)]),
        "shorter.csv": enumerate([header, *data_records[:-1]]),
        "headless.csv": enumerate(data_records, start=1),
        "header-only.csv": [(0, header)],
        "header-only-again.csv": [(0, header)],
    }
    rows = [
        (file_name, *record)
        for file_name, records in files.items()
        for record in records
    ]
    columns = schemas.EXPORT_RECORDS.names
    return [
        dict(zip(columns, (n, *row)))
        for n, row in enumerate(rng.sample(rows, len(rows)))
    ]
