"""Compare the ingestion jobs against a reference implementation on the full sample delivery."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests.support.plain_readers import (
    DECIMAL_PATTERN,
    ReferenceDelivery,
    number,
    read_sheet_cells,
    whole,
)
from tests.support.rows import sql_rows
from tillhouse import schemas
from tillhouse.jobs import discover_jobs

JOBS = discover_jobs()


def text(value):
    return value or None


def unchanged(value):
    return value


def cents(value):
    return (
        None
        if number(value) is None
        else Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def from_millis(value):
    try:
        return datetime(1970, 1, 1) + timedelta(milliseconds=whole(value))
    except (TypeError, OverflowError):
        return None


def typed(records, **converters):
    return [
        tuple(convert(record.get(name)) for name, convert in converters.items())
        for record in records
    ]


CUSTOMER_CONVERTERS = {"id": whole, **dict.fromkeys(schemas.CUSTOMER_DETAILS, text)}
ORDER_CONVERTERS = {
    "id": whole,
    "customer_id": whole,
    "status": unchanged,
    "created_at": unchanged,
}
ORDER_LINE_CONVERTERS = dict.fromkeys(schemas.ORDER_LINE, whole)
LOGIN_CONVERTERS = {
    "id": whole,
    "customer_id": whole,
    "login_successful": lambda flag: flag if isinstance(flag, bool) else None,
    "attempted_at": from_millis,
}
PRODUCT_CONVERTERS = {
    "id": whole,
    "name": text,
    "price": cents,
    "category_id": whole,
    "supplier_id": whole,
}
ID_NAME_CONVERTERS = {"id": whole, "name": text}
CHECKED_CONVERTERS = {"checked": {"True": True, "False": False}.get}


def logins(delivery, leading_chars=b"[{"):
    file_names = {
        file.name
        for file in delivery.files
        if file.content.lstrip()[:1] in leading_chars
    }
    records = [
        record
        for record in delivery.records("login_attempts_*.json")
        if record["file_name"] in file_names
    ]
    return [
        {"login_successful": record.get("login_success")} | record for record in records
    ]


def get_feeds(delivery):
    products = [
        row
        for row in delivery.records("*product*.xls*")
        if "product_category" not in row["file_name"]
    ]
    return {
        "discount_data": (
            delivery.records("coupons*.json"),
            dict.fromkeys(schemas.COUPON, whole),
        ),
        "customers": (delivery.records("customer_*.csv"), CUSTOMER_CONVERTERS),
        "login_attempts_history": (logins(delivery), LOGIN_CONVERTERS),
        "order_item": (delivery.records("order_item_*.avro"), ORDER_LINE_CONVERTERS),
        "orders": (delivery.records("order_*.parquet"), ORDER_CONVERTERS),
        "product": (products, PRODUCT_CONVERTERS),
        "product_categories": (
            delivery.records("*product_category*.xls*"),
            ID_NAME_CONVERTERS,
        ),
        "supplier": (delivery.records("*supplier*.xls*"), ID_NAME_CONVERTERS),
    }


def loaded(delivery, table, **extra_converters):
    records, converters = get_feeds(delivery)[table]
    return typed(records, **converters, **extra_converters)


def catalog(delivery):
    for product_id, name, price, *foreign_keys in loaded(delivery, "product"):
        yield "product", product_id, name, (
            None if price is None else float(price)
        ), *foreign_keys
    for table in ("product_categories", "supplier"):
        yield from ((table, *row, None, None, None) for row in loaded(delivery, table))


def manifest(delivery):
    for table, pattern in sql_rows("FROM dataset_manifest", delivery.folder):
        files = delivery.named(pattern)
        if pattern.endswith(".txt") or not files:
            yield table, "unsupported" if files else "missing", len(files), None, None
        else:
            columns = {name for file in files for name in file.columns or ()}
            yield table, "loaded", len(files), len(delivery.records(pattern)), ",".join(
                sorted(columns)
            )


def expected_json_as_csv(delivery):
    def format_cell(value):
        return (
            ""
            if value is None
            else (
                whole(value)
                if isinstance(value, float) and value.is_integer()
                else value
            )
        )

    for file in delivery.named("*.json"):
        for record in file.records:
            yield file.name[:-5], "|".join(
                f"{name}={format_cell(record.get(name))}"
                for name in sorted(file.columns)
            )


def expected_csv_schemas(delivery):
    patterns = {
        "bigint": r"[+-]?\d{1,18}",
        "double": DECIMAL_PATTERN,
        "boolean": "(?i)true|false",
        "string": "(?s).*",
    }
    for file in delivery.named("*.csv"):
        for column_no, name in enumerate(file.columns or (), 1):
            cells = [record[name] for record in file.records if record.get(name)]
            dtypes = (
                dtype
                for dtype, regex in patterns.items()
                if all(re.fullmatch(regex, cell) for cell in cells)
            )
            zero_padded_count = sum(
                cell.isdigit() and cell[0] == "0" and len(cell) > 1 for cell in cells
            )
            yield file.name, column_no, name, next(dtypes) if cells else None, len(
                cells
            ), zero_padded_count


def expected_workbook_cells(delivery):
    cell_types = {str: "text", bool: "boolean", date: "date", float: "number"}
    for file in delivery.files:
        if ".xls" in file.name.lower() and b"PK\x05\x06" in file.content:
            cells = read_sheet_cells(file.content)
            for (row, column), value in cells.items():
                text_value = (
                    json.dumps(value) if isinstance(value, bool) else str(value)
                )
                value_fields = (
                    (None, value) if isinstance(value, float) else (text_value, None)
                )
                if row > 1:
                    yield file.name, row, column, cells.get((1, column)), cell_types[
                        type(value)
                    ], *value_fields


def is_supported(file):
    return file.name.endswith((".csv", ".json", ".avro", ".parquet", ".xls", ".xlsx"))


def expected_file_audit(delivery):
    first_name_by_content = {}
    for file in sorted(delivery.files, key=lambda file: (file.arrived_at, file.name)):
        duplicate_of = first_name_by_content.get(file.content) if file.content else None
        first_name_by_content.setdefault(file.content, file.name)
        if not is_supported(file):
            yield file.name, "unsupported", None, None, duplicate_of
        elif file.columns is None:
            yield file.name, (
                "unreadable" if file.content else "empty"
            ), None, None, duplicate_of
        else:
            yield file.name, "ok", len(file.records) + file.rejected, ",".join(
                sorted(file.columns)
            ), duplicate_of


def expected_lost_values(delivery):
    files_by_value = defaultdict(list)
    for table, (records, converters) in get_feeds(delivery).items():
        for record in records:
            for name, convert in converters.items():
                if record.get(name) not in (None, "") and convert(record[name]) is None:
                    files_by_value[table, name, str(record[name])].append(
                        record["file_name"]
                    )
    return [
        (*key, len(file_names), len(set(file_names)))
        for key, file_names in files_by_value.items()
    ]


def expected_login_periods(delivery):
    for file in delivery.named("login_attempts_*.json"):
        raw_values = [
            record["attempted_at"]
            for record in file.records
            if record.get("attempted_at") is not None
        ]
        timestamps = list(filter(None, map(from_millis, raw_values)))
        if file.records:
            yield file.name, len(file.records), min(timestamps), max(timestamps), len(
                raw_values
            ) - len(timestamps)


def expected_all_orders(delivery):
    extras = {**CHECKED_CONVERTERS, "channel": unchanged, "file_name": unchanged}
    converters = ORDER_CONVERTERS | {
        "status": text,
        "created_at": lambda ts: datetime.fromisoformat(ts) if ts else None,
    }
    return loaded(delivery, "orders", **extras) + typed(
        delivery.records("order_export_*.csv"), **converters, **extras
    )


def expected_merged_orders(delivery):
    def get_latest_by_id(rows):
        ranked = sorted(
            rows,
            key=lambda row: [
                (value is not None, value) for value in (row[4], *row[1:4])
            ],
        )
        return {row[0]: row[1:4] for row in ranked if row[0] is not None}

    arrival_times = {file.name: file.arrived_at for file in delivery.files}
    existing = get_latest_by_id(sql_rows("FROM customer_orders", delivery.folder))
    incoming = get_latest_by_id(loaded(delivery, "orders", file_name=arrival_times.get))
    for key in existing.keys() | incoming.keys():
        before, update = existing.get(key, (None,) * 3), incoming.get(key, (None,) * 3)
        after = tuple(
            old_value if new_value is None else new_value
            for old_value, new_value in zip(before, update)
        )
        yield key, *after, (
            "inserted"
            if key not in existing
            else "kept" if after == before else "updated"
        )


def customer_changes(delivery):
    def group_values_by_id(rows):
        values = defaultdict(lambda: defaultdict(set))
        for key, *details in rows:
            for name, value in zip(schemas.CUSTOMER_DETAILS, details):
                values[key][name].add(value or None)
        return values

    query = "FROM customers QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY id)"
    old = group_values_by_id(sql_rows(query, delivery.folder))
    new = group_values_by_id(loaded(delivery, "customers"))
    for key in (old.keys() | new.keys()) - {None}:
        if key not in old or key not in new:
            yield key, "added" if key in new else "removed", None
        elif changed_columns := [
            name
            for name in schemas.CUSTOMER_DETAILS
            if old[key][name] != new[key][name]
        ]:
            yield key, "changed", ",".join(changed_columns)


def as_int32(value):
    return whole(value) if -(2**31) <= (whole(value) or 0) < 2**31 else None


def as_float32(value):
    return None if number(value) is None else float(np.float32(value))


RAW_CUSTOMER_CONVERTERS = dict.fromkeys(schemas.CUSTOMER, unchanged)
ORDER_EXPORT_CONVERTERS = ORDER_CONVERTERS | {"status": text, "created_at": text}
PAYMENT_CONVERTERS = dict(
    zip(schemas.PAYMENT, (text, as_int32, text, as_int32, as_float32))
)


@pytest.fixture(scope="module")
def delivery(spark, sample_shop, tmp_path_factory):
    return ReferenceDelivery(spark, sample_shop, tmp_path_factory.mktemp("loaded"))


def test_scan_by_extension_finds_every_record_with_its_columns(spark, delivery):
    actual_rows = JOBS["scan_by_extension"](spark, delivery.folder).collect()
    files = [file for file in delivery.files if is_supported(file) and file.records]
    assert Counter(
        (row.file_name, frozenset(json.loads(row.record))) for row in actual_rows
    ) == {(file.name, frozenset(file.columns)): len(file.records) for file in files}
