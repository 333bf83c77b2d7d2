"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tillhouse.operators.joins import lookup, not_among
from tillhouse.operators.versions import copies
from tillhouse.plans.ingest import feeds
from tillhouse.plans.sales.catalog import (
    coupon_effectiveness,
    top_products_per_category,
)
from tillhouse.sources import csv_files
from tillhouse.sources.landing import open_landing


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def skew_spark(spark):
    """Return a session with AQE thresholds low enough to trigger skew handling on a few megabytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    return session


@pytest.mark.parametrize("join", [lookup, not_among])
@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_triggers_skew_join(skew_spark, join, hot_key):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    skewed_df = skew_spark.range(0, 300_000, 1, 8).select(
        join_key.alias("key"), xxhash64("id").alias("value")
    )
    joined_df = join(skewed_df, copies(skew_spark.range(5000), "key", "copies"), "key")
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        joined_df.agg(*map(F.max, joined_df.columns))
    )


def test_ranking_applies_window_group_limit_before_shuffle(strained_spark, tiny_shop):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_final_plan(top_products_per_category(strained_spark, tiny_shop)),
    )


@pytest.mark.parametrize(
    "feed, parser",
    [(feeds.CUSTOMERS, csv_files.SLICE_PATTERN), (feeds.LOGINS, "ArrayType(MapType")],
)
def test_text_files_are_parsed_once_in_jvm(spark, tiny_shop, feed, parser):
    plan = get_final_plan(feed.read(open_landing(spark, tiny_shop)).declared_rows())
    assert plan.count(parser) == 1 and not re.search("Python|Arrow", plan)
    assert "StringStartsWith(file_name" in plan


@pytest.mark.parametrize("feed", [feeds.ORDERS, feeds.ORDER_LINES])
def test_typed_files_use_native_scan_without_python_or_shuffle(spark, tiny_shop, feed):
    plan = get_final_plan(feed.read(open_landing(spark, tiny_shop)).rows("file_name"))
    assert f"FileScan {feed.reader}" in plan and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_coupon_report_does_not_rescan_order_lines_for_baseline(spark, tiny_shop):
    assert "amount" not in get_final_plan(coupon_effectiveness(spark, tiny_shop))
