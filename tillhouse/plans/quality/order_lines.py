"""Validate order lines and measure the impact of missing and duplicate ids on the marts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillhouse import schemas
from tillhouse.functions.money import coalesce_zero, total
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import lookup
from tillhouse.operators.versions import copies
from tillhouse.session import cached
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop


def validate_order_lines(shop: Shop) -> DataFrame:
    """Return each order line once with ``reasons``, a comma-separated list of failed checks (empty if valid)."""
    lines = shop["order_items"]
    joined = lookup(
        lines, copies(lines, "id", "line_rows").filter(col("line_rows") > 1), "id"
    )
    joined = lookup(
        joined, copies(shop["customer_orders"], "order_id", "order_rows"), "order_id"
    )
    joined = lookup(
        joined, copies(shop["products"], "product_id", "product_rows"), "product_id"
    )
    joined = lookup(
        joined, copies(shop["coupons"], "coupon_id", "coupon_rows"), "coupon_id"
    )
    failure_conditions = {
        "null_id": col("id").isNull(),
        "repeated_id": col("line_rows").isNotNull(),
        "unknown_order": col("order_rows").isNull(),
        "unknown_product": col("product_rows").isNull(),
        "unknown_coupon": col("coupon_id").isNotNull() & col("coupon_rows").isNull(),
        "bad_amount": coalesce_zero("amount") < 1,
    }
    return joined.select(
        *lines.columns, concat_matching_names(failure_conditions).alias("reasons")
    )


def quarantine_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split the order lines into ``order_items_accepted`` and ``order_items_quarantine``; return the latter.

    Both tables are overwritten, but only if their combined row count matches the source.
    """
    shop = Shop.at(spark, source)
    warehouse = Warehouse(spark, target)
    with cached(validate_order_lines(shop)) as checked_lines:
        accepted, quarantine = warehouse.stage_together(
            {
                "order_items_accepted": checked_lines.filter(col("reasons") == "").drop(
                    "reasons"
                ),
                "order_items_quarantine": checked_lines.filter(col("reasons") != ""),
            }
        )
    written = accepted.read().count() + quarantine.read().count()
    expected = shop["order_items"].count()
    if written != expected:
        raise RuntimeError(f"{written} order lines were written in place of {expected}")
    accepted.commit()
    quarantine.commit()
    return quarantine.read().select(*schemas.ORDER_LINE, "reasons")


def _reconcile_mart(mart: str, n_matches: Column) -> Column:
    """Build a struct of reconciliation totals for one mart from each order line's number of join matches."""
    measures = {"lines": lit(1), "units": col("amount")}
    weights = {
        "source": lit(1),
        "lost": when(n_matches == 0, 1),
        "extra": when(n_matches > 1, n_matches - 1),
    }
    metrics = [
        total(measures[name] * weights[kind]).alias(f"{kind}_{name}")
        for name in measures
        for kind in weights
    ]
    return struct(lit(mart).alias("mart"), *metrics)


def mart_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines and units each mart drops due to missing ids or overcounts due to duplicate ids.

    A mart's total equals source - lost + extra. Join matches are derived from row counts per id, without
    running the marts' actual joins.
    """
    shop = Shop.at(spark, source)
    products = lookup(
        shop["products"],
        copies(shop["suppliers"], "supplier_id", "suppliers"),
        "supplier_id",
    )
    products = lookup(
        products,
        copies(shop["product_categories"], "category_id", "categories"),
        "category_id",
    )
    product_matches = products.groupBy(col("id").alias("product_id")).agg(
        F.sum("suppliers").alias("suppliers"), F.sum("categories").alias("categories")
    )
    lines = lookup(
        shop["order_items"],
        copies(shop["customer_orders"], "order_id", "orders"),
        "order_id",
    )
    lines = lookup(lines, copies(shop["coupons"], "coupon_id", "coupons"), "coupon_id")
    mart_totals = array(
        _reconcile_mart("order_dimension", coalesce_zero("orders")),
        _reconcile_mart(
            "dim_supplier", coalesce_zero(col("orders") * col("suppliers"))
        ),
        _reconcile_mart(
            "product_order_summary",
            coalesce_zero("categories") * coalesce("coupons", lit(1)),
        ),
    )
    return (
        lookup(lines, product_matches, "product_id")
        .agg(mart_totals.alias("marts"))
        .select(inline("marts"))
    )
