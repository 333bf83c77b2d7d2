"""Streaming tables built from orders and order lines."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.money import total
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.joins import semi_join_null_safe, union_all, union_labelled
from tillhouse.schemas import ORDER_DETAILS
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.shop import Shop
from tillhouse.streaming.ledger import unseen
from tillhouse.streaming.live import NUM_BATCHES, LiveTable

JOIN_WINDOW = timedelta(days=7)
CLOSED = "closed"
ORDER_STATE_SCHEMA = schemas.ORDER | schemas.LOAD_METADATA | {"statuses_seen": "int"}
JOIN_BUFFER_SCHEMA = (
    {"role": "string"} | schemas.ORDER | schemas.ORDER_LINE | schemas.LOAD_METADATA
)
JOINED_LINE_SCHEMA = {
    "order_id": "bigint",
    **{name: schemas.ORDER[name] for name in ORDER_DETAILS},
    **dict.fromkeys(("order_item_id", "product_id", "amount", "coupon_id"), "bigint"),
    "matched": "boolean",
}


class LiveOrderStatus(LiveTable):
    """Upserts the latest record for each order, regardless of arrival order, and counts its distinct statuses."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live_orders", key=["id"]).create(
            ORDER_STATE_SCHEMA
        )
        self._statuses = warehouse.table("live_orders_statuses").create(
            {"id": "bigint", "status": "string"}
        )
        self._quarantine = warehouse.table("live_orders_quarantine").create(
            schemas.ORDER | schemas.LOAD_METADATA
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        valid_df = batch_df.filter(col("id").isNotNull())
        # IDs increase over time, so filtering on the batch's ID range lets the scans skip most files in both tables.
        in_id_range = col("id").between(*valid_df.agg(F.min("id"), F.max("id")).first())
        stored_orders_df = self.table.read(in_id_range)
        stored_statuses_df = self._statuses.read(in_id_range)
        new_statuses_df = materialize(
            unseen(
                valid_df.select("id", "status").dropna(),
                stored_statuses_df,
                "id",
                "status",
            ).distinct()
        )
        partial_dfs = [
            semi_join_null_safe(stored_orders_df, valid_df, "id"),
            valid_df,
            new_statuses_df.select("id", lit(1).alias("statuses_seen")),
        ]
        merged_df = (
            union_all(partial_dfs)
            .groupBy("id")
            .agg(
                F.max(struct("loaded_at", *ORDER_DETAILS)).alias("winner"),
                total("statuses_seen").cast("int").alias("statuses_seen"),
            )
        )
        # Write the orders first, so a retry after a partial failure still treats the statuses as new.
        self.table.upsert(merged_df.select("id", "winner.*", "statuses_seen"), number)
        self._statuses.append(new_statuses_df, number).fold()
        self._quarantine.append(batch_df.filter(col("id").isNull()), number).fold()


class LiveOrderLines(LiveTable):
    """Joins each order line to the matching order records loaded within a week of it.

    Spark's built-in stream-stream join would keep all lines for one order ID in a single state partition, and
    could not flush the remaining lines when a stream ends. Instead, rows that can still match are buffered in the
    ``waiting`` table with the role 'order' or 'line', and expired rows are evicted a week's worth at a time.
    The few lines with no matching order yet are also stored in the ``unmatched`` table.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("live_order_dimension").create(JOINED_LINE_SCHEMA)
        self.waiting = warehouse.table("live_order_dimension_waiting").create(
            JOIN_BUFFER_SCHEMA
        )
        self.unmatched = warehouse.table("live_order_dimension_unmatched").create(
            JOIN_BUFFER_SCHEMA
        )

    def follow(self, orders: DataFrame, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming join. Each stream must arrive in ``loaded_at`` order; one may lag behind the other."""
        return super().follow(
            union_labelled({"order": orders, "line": lines}, "role"), **trigger
        )

    def apply(self, batch_df: DataFrame, number: int) -> None:
        self.table.take_back(CLOSED)
        buffered_df = self.waiting.read()
        combined_df = buffered_df.unionByName(batch_df)
        orders_df = _filter_by_role(combined_df, "order")
        time_bounds = (
            combined_df.groupBy("role")
            .agg(F.min("loaded_at"), F.max("loaded_at"))
            .collect()
        )
        watermarks = {role: latest for role, _, latest in time_bounds}
        unmatched_df = materialize(
            _find_unmatched_lines(
                self.unmatched.read().unionByName(_filter_by_role(batch_df, "line")),
                orders_df,
            )
        )
        output_dfs = [
            _join_lines_to_orders(
                _filter_by_role(buffered_df, "line"), _filter_by_role(batch_df, "order")
            ),
            _join_lines_to_orders(_filter_by_role(batch_df, "line"), orders_df),
            _select_output_columns(
                unmatched_df.filter(_is_expired(watermarks.get("order"))), matched=False
            ),
        ]
        # Write the output first, so a retry after a partial failure still has the buffered rows it needs.
        self.table.append(union_all(output_dfs), number).fold()
        self.unmatched.replace(
            unmatched_df.filter(~_is_expired(watermarks.get("order"))), number
        )
        if len(watermarks) == 2 and any(
            min(watermarks.values()) - oldest > 2 * JOIN_WINDOW
            for _, oldest, _ in time_bounds
        ):
            unexpired_orders_df = orders_df.filter(
                col("id").isNotNull() & ~_is_expired(watermarks["line"])
            )
            unexpired_lines_df = _filter_by_role(combined_df, "line").filter(
                ~_is_expired(watermarks["order"])
            )
            self.waiting.replace(
                unexpired_orders_df.union(unexpired_lines_df).hint("rebalance"), number
            )
        else:
            self.waiting.append(batch_df, number).fold()

    def close(self) -> "LiveOrderLines":
        """Provisionally flush lines that have no order yet to the output, flagged as unmatched.

        The lines also remain buffered. If another batch arrives, it rolls back this write first.
        """
        self.table.append(
            _select_output_columns(self.unmatched.read(), matched=False), CLOSED
        )
        return self


def _filter_by_role(df: DataFrame, role: str) -> DataFrame:
    return df.filter(col("role") == role)


def _is_expired(watermark: datetime | None) -> Column:
    """Check whether ``watermark``, the other stream's latest load time, is past the end of a row's join window."""
    return (
        lit(False)
        if watermark is None
        else timestamp_literal(watermark.isoformat()) - col("loaded_at")
        > lit(JOIN_WINDOW)
    )


def _prepare_orders_for_join(orders: DataFrame, *detail_cols: str) -> DataFrame:
    return orders.select(
        col("id").alias("partner_id"),
        col("loaded_at").alias("partner_loaded_at"),
        *detail_cols
    )


def _join_condition() -> Column:
    in_join_window = F.abs(col("loaded_at") - col("partner_loaded_at")) <= lit(
        JOIN_WINDOW
    )
    return (col("order_id") == col("partner_id")) & in_join_window


def _join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return _select_output_columns(
        lines.drop(*ORDER_DETAILS).join(
            _prepare_orders_for_join(orders, *ORDER_DETAILS), _join_condition()
        ),
        matched=True,
    )


def _find_unmatched_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return lines.join(
        _prepare_orders_for_join(orders).distinct(), _join_condition(), "left_anti"
    )


def _select_output_columns(lines: DataFrame, matched: bool) -> DataFrame:
    return lines.withColumns(
        {"order_item_id": col("id"), "matched": lit(matched)}
    ).select(*JOINED_LINE_SCHEMA)


def stream_order_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally update each order's current state from the stream of new and resent orders."""
    orders_df = Shop.at(spark, source)["customer_orders"]
    return (
        LiveOrderStatus(Warehouse(spark, target))
        .replay(orders_df, batches=batches)
        .read()
    )


def stream_order_dimension(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
    more_to_come: bool = False,
) -> DataFrame:
    """Join the order and order line streams, and flag lines with no matching order within a week.

    Lines still pending at the end are output as unmatched until a later run finds their order. If
    ``more_to_come`` is set, they are omitted for now.
    """
    shop = Shop.at(spark, source)
    order_dimension = LiveOrderLines(Warehouse(spark, target))
    order_dimension.replay(
        shop["customer_orders"], shop["order_items"], batches=batches
    )
    return (order_dimension if more_to_come else order_dimension.close()).read()
