"""Customer change tracking: current state (SCD Type 1), history (SCD Type 2) and extract diffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lag,
    lead,
    posexplode,
    row_number,
    some,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.text import concat_matching_names, null_if_empty
from tillhouse.operators.asof import latest_at_or_before
from tillhouse.operators.joins import (
    semi_join_null_safe,
    lookup,
    union_all,
    union_labelled,
)
from tillhouse.plans.changes.batches import (
    get_consumed_counts,
    load_periods,
    quarantine_null_ids,
)
from tillhouse.plans.ingest import feeds
from tillhouse.schemas import CUSTOMER_DETAILS
from tillhouse.sinks.warehouse import TOMBSTONE_COLUMN, Bookmark, Table, Warehouse
from tillhouse.sources.landing import open_landing
from tillhouse.sources.shop import Shop

CURRENT_SCHEMA = (
    schemas.CUSTOMER | schemas.LOAD_METADATA | {"first_loaded_at": "timestamp_ntz"}
)
HISTORY_SCHEMA = {
    "id": "bigint",
    "version": "int",
    **{name: schemas.CUSTOMER[name] for name in CUSTOMER_DETAILS},
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}


def current_table(warehouse: Warehouse) -> Table:
    return warehouse.table("customers_current", key=["id"]).create(CURRENT_SCHEMA)


def history_table(warehouse: Warehouse) -> Table:
    return warehouse.table("customer_history", key=["id", "version"]).create(
        HISTORY_SCHEMA
    )


def merge_customers(
    batch: DataFrame, warehouse: Warehouse, bookmark: Bookmark = None
) -> None:
    """Upsert a batch into ``customers_current``. The merge is idempotent and independent of batch order."""
    table = current_table(warehouse)
    quarantine_null_ids(batch, warehouse, table.name)
    incoming = batch.filter(col("id").isNotNull()).withColumn(
        "first_loaded_at", col("loaded_at")
    )
    existing = semi_join_null_safe(table.read(), incoming, "id")
    merged = (
        incoming.unionByName(existing)
        .groupBy("id")
        .agg(
            F.max(struct("loaded_at", *CUSTOMER_DETAILS)).alias("winner"),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
    )
    table.upsert(merged.select("id", "winner.*", "first_loaded_at"), bookmark)


def extend_history(
    batch: DataFrame, warehouse: Warehouse, bookmark: Bookmark = None
) -> None:
    """Apply newer loads to ``customer_history``, opening a version for each change and closing the previous one.

    Rows no newer than their id's current version are ignored, so replaying a load is safe.
    """
    table = history_table(warehouse)
    table.upsert(
        _next_versions(
            semi_join_null_safe(table.read().filter("is_current"), batch, "id"), batch
        ),
        bookmark,
    )


def rewrite_history(
    customers: DataFrame, warehouse: Warehouse, bookmark: Bookmark = None
) -> None:
    """Rebuild history after a late-arriving load. ``customers`` must contain every row for the affected ids."""
    table = history_table(warehouse)
    existing = semi_join_null_safe(table.read(), customers, "id")
    versions = _next_versions(existing.limit(0), customers).join(
        existing.select(*table.key), table.key, "full"
    )
    table.upsert(
        versions.withColumn(TOMBSTONE_COLUMN, col("is_current").isNull()), bookmark
    )


def _next_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the new versions that a batch opens and the ``current`` versions that it closes."""
    details = struct(*CUSTOMER_DETAILS)
    incoming = (
        batch.filter(col("id").isNotNull())
        .groupBy("id", col("loaded_at").alias("valid_from"))
        .agg(F.max(details).alias("details"))
    )
    current = current.select(
        "id",
        "valid_from",
        details.alias("details"),
        col("version").alias("stored_version"),
    )
    # The batch is already deduplicated to one row per id and load, which bounds the window partition size.
    history_window = Window.partitionBy("id").orderBy("valid_from")
    is_stored = col("stored_version").isNotNull()
    stored_valid_from = F.max(when(is_stored, col("valid_from"))).over(
        Window.partitionBy("id")
    )
    version = coalesce_zero(
        F.max("stored_version").over(history_window) - 1
    ) + row_number().over(history_window)
    versions = (
        union_all([current, incoming])
        .withColumn("is_old", ~is_stored & (col("valid_from") <= stored_valid_from))
        .filter(~col("is_old").eqNullSafe(True))
        .withColumn(
            "is_same", col("details").eqNullSafe(lag("details").over(history_window))
        )
        .filter(~col("is_same"))
        .withColumns(
            {"version": version, "valid_to": lead("valid_from").over(history_window)}
        )
        .withColumn("is_current", col("valid_to").isNull())
        .filter(~(is_stored & col("is_current")))
    )
    return versions.select(
        "id", "version", "details.*", "valid_from", "valid_to", "is_current"
    )


def diff_extract(customers: DataFrame, extract: DataFrame) -> DataFrame:
    """Compare a full extract with each id's latest load and return the added, removed and changed ids."""
    latest_loads = customers.groupBy("id").agg(F.max("loaded_at").alias("loaded_at"))
    snapshots = {
        "old": lookup(customers, latest_loads, "id", "loaded_at", how="left_semi"),
        "new": extract,
    }
    cells = posexplode(array(*map(null_if_empty, CUSTOMER_DETAILS))).alias(
        "column_no", "value"
    )
    is_old, is_new = col("is_old"), col("is_new")
    values = (
        union_labelled(
            {side: df.select("id", cells) for side, df in snapshots.items()}, "side"
        )
        .filter(col("id").isNotNull())
        .groupBy("id", "column_no", "value")
        .agg(
            some(col("side") == "old").alias("is_old"),
            some(col("side") == "new").alias("is_new"),
        )
    )
    differs = {
        name: some((col("column_no") == column_no) & (is_old != is_new))
        for column_no, name in enumerate(CUSTOMER_DETAILS)
    }
    change = (
        when(~some(is_old), "added")
        .when(~some(is_new), "removed")
        .when(some(is_old != is_new), "changed")
    )
    return (
        values.groupBy("id")
        .agg(
            change.alias("change"),
            when(change == "changed", concat_matching_names(differs)).alias(
                "changed_columns"
            ),
        )
        .filter(col("change").isNotNull())
    )


def upsert_customers(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert unprocessed loads to maintain one current row per customer."""
    customers = Shop.at(spark, source)["customers"]
    warehouse = Warehouse(spark, target)
    table = current_table(warehouse)
    for period in load_periods([customers], batches, get_consumed_counts(table)):
        merge_customers(
            period.of(customers), warehouse, get_consumed_counts(table) | period.tally
        )
    return table.read()


def customer_history(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain the SCD Type 2 history: one row per customer version, with its validity period."""
    customers = Shop.at(spark, source)["customers"]
    warehouse = Warehouse(spark, target)
    table = history_table(warehouse)
    for period in load_periods([customers], batches, get_consumed_counts(table)):
        batch = period.of(customers)
        load_counts = get_consumed_counts(table) | period.tally
        if period.is_late:
            rewrite_history(
                semi_join_null_safe(customers, batch, "id"), warehouse, load_counts
            )
        else:
            extend_history(batch, warehouse, load_counts)
    return table.read()


def customer_extract_diff(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the customers added, removed or changed by the delivered extract to ``customer_changes``."""
    extract = feeds.CUSTOMERS.read(open_landing(spark, source)).declared_rows()
    changes = diff_extract(Shop.at(spark, source)["customers"], extract)
    return Warehouse(spark, target).table("customer_changes").replace(changes).read()


def orders_with_customer_asof(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each order row to the latest customer address loaded at or before the order time."""
    shop = Shop.at(spark, source)
    orders = shop["customer_orders"].select(
        col("id").alias("order_id"), "customer_id", "created_at"
    )
    customer_loads = shop["customers"].withColumnsRenamed(
        {"id": "customer_id", "loaded_at": "known_since"}
    )
    addresses = customer_loads.groupBy("customer_id", "known_since").agg(
        F.max(struct("address", "zip_code")).alias("known")
    )
    orders_asof = latest_at_or_before(
        orders, "created_at", customer_loads, "known_since", "customer_id"
    )
    return lookup(orders_asof, addresses, "customer_id", "known_since").select(
        *orders.columns, "known.*", "known_since"
    )
