"""Schemas of the shop's tables, as ``{column name: Spark type}``."""

from collections.abc import Mapping

Columns = Mapping[str, str]

CUSTOMER = {
    "id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "address": "string",
    "gender": "string",
    "zip_code": "string",
}
ORDER = {
    "id": "bigint",
    "customer_id": "bigint",
    "status": "string",
    "created_at": "timestamp_ntz",
}
ORDER_LINE = {
    "id": "bigint",
    "order_id": "bigint",
    "product_id": "bigint",
    "amount": "bigint",
    "coupon_id": "bigint",
}
LOGIN = {
    "id": "bigint",
    "customer_id": "bigint",
    "login_successful": "boolean",
    "attempted_at": "timestamp_ntz",
}
PRODUCT = {
    "id": "bigint",
    "name": "string",
    "price": "decimal(12,2)",
    "category_id": "bigint",
    "supplier_id": "bigint",
}
CATEGORY = {"id": "bigint", "name": "string"}
SUPPLIER = {"id": "bigint", "name": "string"}
COUPON = {"id": "bigint", "discount_percent": "bigint"}
PAYMENT = {
    "order_id": "string",
    "payment_sequential": "int",
    "payment_type": "string",
    "payment_installments": "int",
    "payment_value": "float",
}
MANIFEST = {"table_name": "string", "file_pattern": "string"}
LANDING_FILE = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "content": "binary",
}

# Incrementally loaded tables also record which load ingested each row.
LOAD_METADATA = {"loaded_at": "timestamp_ntz"}

# Metadata columns added by the warehouse. A source column with a conflicting name gets a numeric suffix.
RESERVED_NAMES = ("file_name", "loaded_at", "commit_no", "_removed")

CUSTOMER_DETAILS = [name for name in CUSTOMER if name != "id"]
ORDER_DETAILS = [name for name in ORDER if name != "id"]


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks, since names from source files may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
