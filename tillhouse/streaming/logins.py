"""Streaming tables built from login attempts. Resent rows are deduplicated, and late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exists, explode, lit, some

from tillhouse import schemas
from tillhouse.functions.times import month_of, window_start
from tillhouse.operators.joins import semi_join_null_safe, lookup
from tillhouse.plans.logins import activity
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import TOMBSTONE_COLUMN, Warehouse
from tillhouse.sources.shop import Shop
from tillhouse.streaming.ledger import DeduplicatedTable, collect_partition_months
from tillhouse.streaming.live import NUM_BATCHES, LiveTable

SESSION_SCHEMA = {
    "customer_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    **dict.fromkeys(activity.SESSION_COUNTS, "bigint"),
}
SESSION_PARTITION_COLUMNS = {
    "first_month": "session_start",
    "last_month": "session_end",
}
ALERT_SCHEMA = {
    "customer_id": "bigint",
    "window_start": "timestamp_ntz",
    "failures": "bigint",
    "last_failure_at": "timestamp_ntz",
}
ALERT_WINDOW = timedelta(minutes=10)
ALERT_SLIDE = timedelta(minutes=5)
ALERT_FAILURE_THRESHOLD = 5


def _get_attempts_table(
    warehouse: Warehouse, name: str, columns: schemas.Columns = schemas.LOGIN
) -> DeduplicatedTable:
    return DeduplicatedTable(
        warehouse, name, columns, keys=list(schemas.LOGIN), time="attempted_at"
    )


class LiveAttempts(LiveTable):
    """Appends deduplicated login attempts, each with the time it was first loaded."""

    def __init__(self, warehouse: Warehouse):
        columns = schemas.LOGIN | {"first_loaded_at": "timestamp_ntz"}
        self._ledger = _get_attempts_table(warehouse, "live_login_attempts", columns)
        self.table = self._ledger.table

    def apply(self, batch_df: DataFrame, number: int) -> None:
        first_loaded_at = F.min("loaded_at").alias("first_loaded_at")
        self._ledger.add(
            self._ledger.unseen(batch_df).groupBy(*schemas.LOGIN).agg(first_loaded_at),
            number,
        )

    def read(self) -> DataFrame:
        return self._ledger.read()


class LiveSessions(LiveTable):
    """Sessionizes each batch's new attempts, extending or merging stored sessions within the session gap.

    Sessions are partitioned by start and end month, so a batch reads only those that overlap its own months.
    """

    def __init__(self, warehouse: Warehouse):
        key_cols = [*SESSION_PARTITION_COLUMNS, "customer_id", "session_start"]
        self.table = warehouse.table(
            "live_login_sessions", key_cols, SESSION_PARTITION_COLUMNS
        )
        self.table.create(
            SESSION_SCHEMA | dict.fromkeys(SESSION_PARTITION_COLUMNS, "date")
        )
        self._ledger = _get_attempts_table(warehouse, "live_login_sessions_attempts")

    def apply(self, batch_df: DataFrame, number: int) -> None:
        new_attempts_df = materialize(activity.attempts(self._ledger.unseen(batch_df)))
        gap = lit(activity.SESSION_GAP)
        event_time = col("attempted_at")
        key_cols = self.table.key
        months = lit(
            collect_partition_months(
                new_attempts_df, event_time - gap, event_time + gap
            )
        ).cast("array<date>")
        sessions_df = self.table.read(
            exists(
                months,
                lambda month: month.between(*map(col, SESSION_PARTITION_COLUMNS)),
            )
        )
        time_bounds_df = new_attempts_df.groupBy("customer_id").agg(
            F.min(event_time).alias("earliest"), F.max(event_time).alias("latest")
        )
        affected_df = materialize(
            lookup(sessions_df, time_bounds_df, "customer_id", how="inner")
            .filter(col("earliest") - col("session_end") <= gap)
            .filter(col("session_start") - col("latest") <= gap)
        )
        merged_df = activity.sessionize(
            affected_df.select(*SESSION_SCHEMA).unionByName(
                activity.attempt_spans(new_attempts_df)
            )
        )
        merged_df = merged_df.select(
            *SESSION_SCHEMA,
            *[
                month_of(time_col).alias(name)
                for name, time_col in SESSION_PARTITION_COLUMNS.items()
            ]
        )
        changes_df = merged_df.join(affected_df.select(*key_cols), key_cols, "full")
        # Write the sessions first, so a retry after a partial failure still treats the attempts as new.
        self.table.upsert(
            changes_df.withColumn(TOMBSTONE_COLUMN, col("attempts").isNull()), number
        )
        self._ledger.add(new_attempts_df, number)

    def read(self) -> DataFrame:
        return self.table.read().select(*SESSION_SCHEMA)


class LiveAlerts(LiveTable):
    """Recomputes each sliding window that has a new failed login, and upserts those that reach the alert threshold."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table(
            "live_login_alerts", key=["customer_id", "window_start"]
        ).create(ALERT_SCHEMA)
        self._ledger = _get_attempts_table(warehouse, "live_login_alerts_failures")

    def apply(self, batch_df: DataFrame, number: int) -> None:
        new_failures_df = materialize(
            activity.attempts(
                self._ledger.unseen(batch_df.filter(~col("login_successful")))
            )
        )
        event_time = col("attempted_at")
        window_duration = lit(ALERT_WINDOW)
        stored_failures_df = semi_join_null_safe(
            self._ledger.in_months_of(
                new_failures_df,
                event_time - window_duration,
                event_time + window_duration,
            ),
            new_failures_df,
            "customer_id",
        )
        alerts_df = (
            _explode_windows(
                stored_failures_df.unionByName(
                    new_failures_df.withColumn("is_fresh", lit(True)),
                    allowMissingColumns=True,
                )
            )
            .groupBy(*self.table.key)
            .agg(
                count("*").alias("failures"),
                F.max(event_time).alias("last_failure_at"),
                some("is_fresh").alias("has_grown"),
            )
            .filter(col("has_grown") & (col("failures") >= ALERT_FAILURE_THRESHOLD))
        )
        # Write the alerts first, so a retry after a partial failure still treats the failed logins as new.
        self.table.upsert(alerts_df.select(*ALERT_SCHEMA), number)
        self._ledger.add(new_failures_df, number)


def _explode_windows(failures: DataFrame) -> DataFrame:
    """Explode each failed login into one row per sliding window that contains it."""
    last_window_start = window_start(col("attempted_at"), ALERT_SLIDE)
    window_starts = [
        last_window_start - lit(ALERT_SLIDE * offset)
        for offset in range(ALERT_WINDOW // ALERT_SLIDE)
    ]
    return failures.withColumn("window_start", explode(array(*window_starts)))


def stream_dedup_logins(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Deduplicate the login feed, which resends rows, into a table with one row per attempt."""
    logins_df = Shop.at(spark, source)["login_attempts"]
    return (
        LiveAttempts(Warehouse(spark, target)).replay(logins_df, batches=batches).read()
    )


def stream_login_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Incrementally sessionize the login stream, merging sessions connected by a late-arriving attempt."""
    logins_df = Shop.at(spark, source)["login_attempts"]
    return (
        LiveSessions(Warehouse(spark, target)).replay(logins_df, batches=batches).read()
    )


def stream_failed_login_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Raise an alert for five or more failed logins to one account within a sliding ten-minute window."""
    logins_df = Shop.at(spark, source)["login_attempts"]
    return (
        LiveAlerts(Warehouse(spark, target)).replay(logins_df, batches=batches).read()
    )
