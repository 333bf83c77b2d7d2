"""Erasure of long-inactive customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import lookup, not_among
from tillhouse.session import materialize, short_lived_steps
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop, get_warehouse_table_name

# Account ID column per table. Customers are purged last so that a rerun can still identify the dormant accounts.
ACCOUNT_ID_COLUMNS = {
    "customer_orders": "customer_id",
    "login_attempts": "customer_id",
    "customers": "id",
}


def dormant_accounts(shop: Shop, cutoff: str) -> DataFrame:
    """Return each ``account`` loaded before ``cutoff`` that has had no orders or successful logins since."""
    cutoff_ts = timestamp_literal(cutoff)
    existing_df = (
        shop["customers"]
        .filter(col("loaded_at") < cutoff_ts)
        .select(col("id").alias("account"))
        .dropna()
    )
    orders_df = shop["customer_orders"].filter(col("created_at") >= cutoff_ts)
    logins_df = shop["login_attempts"].filter(
        col("login_successful") & (col("attempted_at") >= cutoff_ts)
    )
    active_df = (
        orders_df.select("customer_id")
        .union(logins_df.select("customer_id"))
        .toDF("account")
    )
    return not_among(existing_df.distinct(), active_df, "account")


def purge_dormant(warehouse: Warehouse, cutoff: str) -> list[str]:
    """Delete dormant accounts and their logins from a warehouse. Their orders are kept with a null ``customer_id``.

    Tables with no matching rows are not rewritten, so an interrupted purge can be resumed by rerunning it. Returns
    the directories of older versions that must still be deleted to complete the erasure (see ``Table.release``).
    """
    paths_to_delete = []
    with short_lived_steps(warehouse.spark):
        dormant_df = materialize(
            dormant_accounts(Shop.at(warehouse.spark, warehouse.location), cutoff)
        )
        for table_name, id_column in ACCOUNT_ID_COLUMNS.items():
            version = warehouse.table(get_warehouse_table_name(table_name)).current()
            table = warehouse.table(
                get_warehouse_table_name(table_name), version.key, version.partition_by
            )
            flagged_df = lookup(
                version.read(),
                dormant_df.toDF(id_column).withColumn("_is_dormant", lit(True)),
                id_column,
            )
            if not flagged_df.filter("_is_dormant").isEmpty():
                is_retained = col("_is_dormant").isNull()
                unlinked_df = flagged_df.withColumn(
                    id_column, when(is_retained, col(id_column))
                )
                purged_df = (
                    unlinked_df
                    if table_name == "customer_orders"
                    else flagged_df.filter(is_retained)
                )
                table.stage(purged_df.drop("_is_dormant"), version.mark).commit()
            paths_to_delete += table.release()
    return paths_to_delete
