from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support.faults import Stopped, create_failing_df, stopping_before_commit
from tests.support.rows import assert_same_rows
from tillhouse.session import materialize
from tillhouse.sinks import warehouse as tables
from tillhouse.sinks.warehouse import TOMBSTONE_COLUMN


def test_create_makes_empty_table_only_if_missing(spark, warehouse):
    table = warehouse.table("t").create({"id": "bigint"})
    assert table.read().dtypes == [("id", "bigint")] and table.read().isEmpty()
    assert_same_rows(
        table.append(spark.range(2)).create({"other": "string"}).read(), [(0,), (1,)]
    )


def test_replace_overwrites_rows_and_schema_but_preserves_earlier_snapshot(
    spark, warehouse
):
    table = warehouse.table("t").replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select(concat(lit("n"), "id").alias("name")))
    assert_same_rows(table.read(), [("n0",), ("n1",)])
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert [Path(folder).name for folder in table.superseded()] == ["commit_no=1"]


def test_failed_replace_preserves_table_and_allows_retry(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(1))
    with pytest.raises(Exception, match="midway"):
        table.replace(create_failing_df(spark))
    assert_same_rows(table.read(), [(0,)])
    assert_same_rows(table.replace(spark.range(5, 6)).read(), [(5,)])


def test_uncommitted_table_is_treated_as_missing(spark, warehouse):
    table = warehouse.table("t")
    with stopping_before_commit("t"), pytest.raises(Stopped):
        table.replace(spark.range(9))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_same_rows(table.store(lambda: spark.range(1)).read(), [(0,)])


def test_store_overwrites_existing_table_only_on_refresh(spark, warehouse):
    table = warehouse.table("t").store(lambda: spark.range(1))
    assert table.store(lambda: spark.range(2)).read().count() == 1
    assert table.store(lambda: spark.range(2), refresh=True).read().count() == 2


def test_replace_together_commits_nothing_if_any_write_fails(spark, warehouse):
    warehouse.replace_together({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="midway"):
        warehouse.replace_together({"a": spark.range(7), "b": create_failing_df(spark)})
    assert warehouse.table("a").read().count() == 1


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("t")
    for batch_id in (0, 0, 1, 1, None):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 3


def test_writes_reject_mismatched_schema_or_key(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))
    with pytest.raises(ValueError, match="another key"):
        warehouse.table("t", key=["id"]).upsert(spark.range(1))


def test_upsert_inserts_updates_and_deletes_before_and_after_compaction(
    spark, warehouse
):
    table, expected_state = warehouse.table("t", key=["id"]), {}
    batches = [
        [(1, "a", None), (None, "b", None), (2, "c", False), (9, None, True)],
        [(None, "d", None), (1, None, True)],
        [(1, "e", False), (3, None, None)],
        [(2, None, True)],
        [(3, "f", None)],
    ]
    for batch in batches:
        table.upsert(
            spark.createDataFrame(
                batch, f"id bigint, name string, {TOMBSTONE_COLUMN} boolean"
            )
        )
        if batch is batches[-2]:
            warehouse.table("t").compact()
        expected_state |= {key: (name, is_deleted) for key, name, is_deleted in batch}
        expected_rows = [
            (key, name)
            for key, (name, is_deleted) in expected_state.items()
            if not is_deleted
        ]
        assert_same_rows(warehouse.table("t").read(), expected_rows)
    assert len(table.current().parts) == 2


def test_auto_compaction_of_small_upserts_preserves_tombstones(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    table = warehouse.table("t", key=["id"]).replace(spark.range(50_000))
    for key in range(6):
        table.upsert(
            spark.range(key, key + 1, 1, 1).withColumn(
                TOMBSTONE_COLUMN, lit(key % 2 == 0)
            ),
            mark=key,
        )
    assert (
        len(table.current().parts) <= 3
        and table.current().parts[0] == 1
        and table.has(5)
    )
    assert_same_rows(table.read(col("id") < 7), [(1,), (3,), (5,), (6,)])


def test_published_table_shows_latest_commit_in_other_sessions(spark, warehouse):
    table = warehouse.table("t").append(spark.range(2)).append(spark.range(3))
    reader_session = spark.newSession()
    table.publish("dashboards")
    assert reader_session.table("dashboards.t").count() == 5
    with pytest.raises(Exception, match="midway"):
        table.replace(create_failing_df(spark))
    assert reader_session.table("dashboards.t").count() == 5
    table.replace(spark.range(1).toDF("other"))
    assert reader_session.table("dashboards.t").first().asDict() == {"other": 0}


@pytest.mark.parametrize("name", ["../t", "a/b", "", ".."])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()[5:]
    ) in file
