"""Stored versions, layouts, schema checks, the order status merge and SQL reports."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelens.plans import reports, sales
from tablelens.sources.schemas import ORDER_LINES
from tablelens.sources.tables import (
    SchemaMismatch,
    ensure_bucketed,
    ensure_clustered,
    load_declared,
    load_known,
)
from tests.conftest import data_dir


def scratch():
    return tempfile.mkdtemp(prefix="tablelens-test-")


def test_declared_load_fails_on_type_mismatch(spark):
    src = load_known(spark, data_dir("sf0.001"), "order_lines")
    bad = os.path.join(scratch(), "order_lines.parquet")
    src.withColumn("sales", F.col("sales").cast("string")).write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="sales"):
        load_declared(spark, bad, ORDER_LINES)


def test_declared_load_passes_extra_columns_through(spark):
    src = load_known(spark, data_dir("sf0.001"), "order_lines")
    extra = os.path.join(scratch(), "order_lines.parquet")
    src.withColumn("note", F.lit("x")).write.parquet(extra)
    df = load_declared(spark, extra, ORDER_LINES)
    assert df.columns[-1] == "note" and df.columns[:-1] == [f.name for f in ORDER_LINES.fields]


def test_bucketed_layouts_join_without_a_shuffle(spark):
    loc = data_dir("sf0.001")
    root = scratch()
    a = ensure_bucketed(load_known(spark, loc, "app_data"), "t_apps", ["id"], 4, location=root)
    b = ensure_bucketed(
        load_known(spark, loc, "app_privacy_labels"), "t_privacy", ["app_table_id"], 4, location=root
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = a.join(b, a["id"] == b["app_table_id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    files = [f for f in a.inputFiles()]
    # Rows without a key are spread over the tasks, which gives each one file more at most.
    assert 0 < len(files) < 8


def test_bucketed_layout_writes_one_file_per_bucket(spark):
    df = spark.range(0, 5000).selectExpr("id % 50 AS k", "id AS v").repartition(16)
    laid = ensure_bucketed(df, "t_spread", ["k"], 5, location=scratch())
    assert len(laid.inputFiles()) <= 5
    assert laid.count() == 5000


def test_sorted_layout_keeps_rows(spark):
    genres = load_known(spark, data_dir("odd"), "app_genre")
    laid = ensure_clustered(genres, "t_genres", ["genre_code"], location=scratch())
    assert laid.exceptAll(genres).isEmpty() and genres.exceptAll(laid).isEmpty()


def test_report_functions_bind_arguments_as_values(spark):
    o = load_known(spark, data_dir("sf0.01"), "order_lines")
    reports.register_reports(spark, o)
    reports.register_reports(spark, o)
    assert reports.call_subcategory_analysis(spark, "x' OR '1'='1").count() == 0
    via_sql = reports.call_category_statistics(spark, "Technology")
    direct = sales.category_statistics(o, "Technology")
    assert via_sql.exceptAll(direct).isEmpty() and direct.exceptAll(via_sql).isEmpty()
    plan = via_sql._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Technology)]" in plan


def test_clustered_layout_spreads_a_hot_value_over_files(spark):
    df = spark.range(0, 20000).selectExpr("CASE WHEN id % 10 = 0 THEN id ELSE 0 END AS price", "id")
    # Data this small would be coalesced into one partition by adaptive execution, which
    # is right for small data; switch that off to see how the rows are spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        laid = ensure_clustered(df, "t_hot", ["price"], location=scratch())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    per_file = laid.groupBy(F.input_file_name().alias("f")).agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi")
    ).collect()
    assert sum(r.n for r in per_file) == 20000
    assert max(r.n for r in per_file) < 10000
    # files are sorted ranges: their price ranges overlap at most at a shared end value
    spans = sorted((r.lo, r.hi) for r in per_file)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
