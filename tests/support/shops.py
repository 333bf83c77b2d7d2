import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import schemas
from tillhouse.sources.shop import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

# All names and addresses here are synthetic, as are their data quality issues.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        "00123",
        "17.0",
        "#1",
        "'",
        '"',
        "\\",
        '\\"',
        "a,b",
        'say "hi"',
        " padded ",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "tab\t",
        "<a&b>",
        "_x0041_",
        "bell\x07",
        "Ñu 🏠",
        "～",
        "x" * 300,
    ),
]
FIRST_NAMES = [
    "Ana",
    "ANA",
    "Anna",
    "Aña",
    " ana",
    "An",
    "Naa",
    "Bo",
    "Bo  Ana",
    "Bo\tAna",
    "🏠na",
    "",
]
LAST_NAMES = ["Lee", "Le", "lee ", "Ana Lee", "Lea", ""]
FILE_NAMES = [
    "a.csv",
    "A.CSV",
    "DONE",
    ".csv",
    "b.",
    "x y.v1.json",
    "product_supplier.xls.bak",
    "product_category.xls",
]


def write_shop(folder: Path, **tables: list[tuple]) -> str:
    """Write all shop tables as Parquet files. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in (TABLES | {"landing_files": schemas.LANDING_FILE}).items():
        schema = pa.schema(
            {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate small shop tables with nulls, ties, duplicates, hot keys, 64-bit IDs and boundary timestamps."""
    rng = random.Random(seed)
    # DST transitions: 2024-03-10 02:30 does not exist in New York, and 2023-11-05 01:30 occurs twice.
    base_times = [
        "2023-11-05 01:30",
        "2023-12-31 23:55",
        "2024-03-10 02:30",
        "2024-04-01 00:00",
        "2024-06-01 00:00",
    ]
    offsets = [
        timedelta(minutes=minutes)
        for minutes in (0, 0, 1, 5, 10, 30, 60, 90, 24 * 60, 7 * 24 * 60)
    ]
    jitters = [timedelta(microseconds=micros) for micros in (0, 0, 0, -1, 1, 999_000)]

    def pick(values, null_rate=0.08):
        return None if rng.random() < null_rate else rng.choice(values)

    def make_skewed_key(count):
        return (
            1 if rng.random() < 0.3 else pick([*range(-1, count), 2**62 + 1, 2**62 + 2])
        )

    def make_load_time():
        return datetime.fromisoformat(rng.choice(base_times)) + rng.choice(
            offsets[-3:] + offsets[:1]
        )

    def make_event_time():
        timestamp = (
            datetime.fromisoformat(rng.choice(base_times))
            + rng.choice(offsets)
            + rng.choice(jitters)
        )
        return pick([timestamp])

    def make_table(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def make_customer():
        address = pick(EDGE_CASE_TEXTS + [f"{number} Elm St" for number in range(60)])
        zip_code = pick(["", " 01", "01", *map(str, range(12))])
        return (
            make_skewed_key(80),
            pick(FIRST_NAMES),
            pick(LAST_NAMES),
            address,
            pick(["F", "f", ""]),
            zip_code,
            make_load_time(),
        )

    def make_order():
        status = pick(
            ["PAID", "paid ", " Cancelled", "CANCELLED", "", "é" * 256, "🏠", "～"]
        )
        return (
            pick([*range(100), 2**62 + 1]),
            make_skewed_key(30),
            status,
            make_event_time(),
            make_load_time(),
        )

    def make_order_item():
        return (
            pick(range(900)),
            make_skewed_key(105),
            make_skewed_key(24),
            pick([-7, 0, 1, 2, 3, 7, 99]),
            pick(range(9), 0.5),
            make_load_time(),
        )

    def make_login_attempt():
        attempted_at = (
            pick([datetime(1969, 12, 31, 23, 59, 59, 500_000)], 0.97)
            or make_event_time()
        )
        return (
            pick(range(60)),
            make_skewed_key(8),
            pick([True, False, False, False]),
            attempted_at,
            make_load_time(),
        )

    def make_product():
        price = pick(
            [
                Decimal(text)
                for text in ("0.00", "-5.00", "0.01", "2.50", "2.50", "9999999.99")
            ]
        )
        return (
            pick(range(22)),
            pick(EDGE_CASE_TEXTS),
            price,
            pick(range(5)),
            pick(range(9)),
        )

    def make_payment():
        value = pick([0.0, -0.0, -1.5, 0.1, 0.1, 7.25, 1e6, float("nan"), float("inf")])
        order_id = pick(["", "A", *(f"{number:x}" for number in range(50))])
        return (
            order_id,
            pick([-1, 0, 1, 1, 1, 2, 4]),
            pick(["card", " Card", "", "cash"]),
            pick([0, 1]),
            value,
        )

    return {
        "customers": make_table(220, make_customer),
        "customer_orders": make_table(160, make_order),
        "order_items": make_table(700, make_order_item),
        "login_attempts": make_table(900, make_login_attempt),
        "products": make_table(36, make_product),
        "product_categories": make_table(
            9, lambda: (pick(range(4)), pick(["Toys", "toys", "Toys ", ""], 0.3))
        ),
        "suppliers": make_table(
            14, lambda: (pick(range(8)), pick(["Acorn", "Birch", ""], 0.3))
        ),
        "coupons": make_table(
            12, lambda: (pick(range(8)), pick([0, 15, 33, 100, 125], 0.2))
        ),
        "order_payments": make_table(120, make_payment),
        "landing_files": [
            (name, make_load_time(), name.encode()[:3]) for name in FILE_NAMES
        ]
        + [("empty.avro", make_load_time(), b"")],
    }
