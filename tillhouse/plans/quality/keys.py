"""Read-only audits of declared primary key, string length and foreign key constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import coalesce_zero, total
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import semi_join_null_safe, union_all, union_labelled
from tillhouse.operators.versions import copies
from tillhouse.session import materialize
from tillhouse.sources.shop import Shop
from tillhouse.steps import run_each

# Tables that declare id as their primary key, mapped to their maximum string lengths.
CONSTRAINTS = {
    "customers": {
        "first_name": 100,
        "last_name": 100,
        "address": 20,
        "gender": 200,
        "zip_code": 200,
    },
    "customer_orders": {"status": 255},
    "coupons": {},
    "login_attempts": {},
}
# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    ("order_items", "order_id", "customer_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "coupon_id", "coupons"),
    ("products", "category_id", "product_categories"),
    ("products", "supplier_id", "suppliers"),
    ("customer_orders", "customer_id", "customers"),
    ("login_attempts", "customer_id", "customers"),
)
TABLES_WITH_IDS = sorted(
    {table for child, _, parent in FOREIGN_KEYS for table in (child, parent)}
)


def constraint_violations(df: DataFrame, max_lengths: dict[str, int]) -> DataFrame:
    """Count violations per rule: null ids, duplicate ids and each string length limit."""
    rules = [
        ("id", "null_key", count_if(col("id").isNull())),
        ("id", "repeated_key", count("id") - count_distinct("id")),
        *[
            (name, "too_long", count_if(length(name) > limit))
            for name, limit in max_lengths.items()
        ],
    ]
    results = [
        struct(
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            violations.alias("violations"),
        )
        for name, rule, violations in rules
    ]
    summary = df.agg(array(*results).alias("results"), count("*").alias("rows_checked"))
    return summary.select(inline("results"), "rows_checked")


def foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame
) -> DataFrame:
    """Return one row counting child rows whose ``column`` is null, orphaned or matches multiple parent rows."""
    is_orphan = col(column).isNotNull() & col("parents").isNull()

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return (
        child.groupBy(column)
        .count()
        .join(copies(parent, column, "parents"), column, "left")
        .agg(
            total("count").alias("child_rows"),
            count_rows_where(col(column).isNull()).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
            count_rows_where(col("parents") > 1).alias("ambiguous_rows"),
        )
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, number of distinct versions and conflicting columns."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    value_columns = df.drop("id").columns
    # Duplicates are rare, so find them from the id column alone before comparing full rows.
    duplicate_ids = materialize(copies(df, "id", "copies").filter(col("copies") > 1))
    return (
        semi_join_null_safe(df, duplicate_ids, "id")
        .groupBy("id", *value_columns)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("versions"),
            concat_matching_names(
                {name: has_conflict(name) for name in value_columns}
            ).alias("differing_columns"),
        )
    )


def constraint_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count violations of primary key and string length constraints, which are not enforced at load time."""
    shop = Shop.at(spark, source)
    return union_labelled(
        {
            table: constraint_violations(shop[table], max_lengths)
            for table, max_lengths in CONSTRAINTS.items()
        },
        "table_name",
    )


def referential_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count null, orphaned and ambiguous references for every foreign key."""
    shop = Shop.at(spark, source)
    return union_all(
        foreign_key_violations(shop[child], column, shop[parent]).select(
            lit(child).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in FOREIGN_KEYS
    )


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """List all duplicate ids, distinguishing exact duplicates (one version) from conflicting records."""
    shop = Shop.at(spark, source)
    reports = run_each(
        spark,
        lambda table: find_duplicate_ids(shop[table].drop("loaded_at")),
        TABLES_WITH_IDS,
    )
    return union_labelled(dict(zip(TABLES_WITH_IDS, reports)), "table_name")


def payment_sequence_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report orders with invalid, duplicate or missing payment sequence numbers (expected: 1, 2, 3, ...)."""
    sequence_number = when(col("payment_sequential") >= 1, col("payment_sequential"))
    return (
        Shop.at(spark, source)["order_payments"]
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            count("*").alias("payments"),
            (count("*") - count(sequence_number)).alias("bad_numbers"),
            (count(sequence_number) - count_distinct(sequence_number)).alias(
                "repeated_numbers"
            ),
            (
                coalesce_zero(F.max(sequence_number)) - count_distinct(sequence_number)
            ).alias("missing_numbers"),
        )
        .filter(greatest("bad_numbers", "repeated_numbers", "missing_numbers") > 0)
    )
