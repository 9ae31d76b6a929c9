"""Streaming jobs over files landing in batches, with stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablelens.sources.tables import load_known
from tablelens.streaming import orders as streams
from tests.conftest import data_dir


def _land_in_batches(spark, parts=3):
    """Write the odd order lines into a landing folder in ``parts`` files by arrival time."""
    lines = load_known(spark, data_dir("odd"), "order_lines")
    ranked = lines.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "row_id")))
    landing = tempfile.mkdtemp(prefix="tablelens-landing-")
    return lines, ranked, landing


def _write_part(ranked, landing, i):
    out = os.path.join(landing, f"part-{i}")
    ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
    for name in os.listdir(out):
        if name.endswith(".parquet"):
            os.rename(os.path.join(out, name), os.path.join(landing, f"batch-{i}.parquet"))


def test_ingest_resumes_without_loss_or_double_counting(spark):
    lines, ranked, landing = _land_in_batches(spark)
    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    for i in (1, 2, 3):
        _write_part(ranked, landing, i)
        streams.ingest(streams.order_line_stream(spark, landing), table, checkpoint).awaitTermination()
    streams.ingest(streams.order_line_stream(spark, landing), table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    expected = lines.distinct()
    assert got.count() == lines.select("row_id").distinct().count()
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


# A window far wider than the data's arrival span must give the exact results.
@pytest.mark.parametrize("window", [None, "36500 days"])
def test_daily_revenue_matches_a_batch_over_distinct_lines(spark, window):
    lines, ranked, landing = _land_in_batches(spark)
    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    for i in (1, 2, 3):
        _write_part(ranked, landing, i)
        for q in streams.daily_revenue(
            streams.order_line_stream(spark, landing), f"{work}/tables", f"{work}/checkpoint",
            replay_window=window,
        ):
            q.awaitTermination()
    got = streams.read_daily_revenue(spark, f"{work}/tables")
    distinct = lines.distinct()
    expected = distinct.groupBy("order_date", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("sales").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.mark.parametrize("window", [None, "36500 days"])
def test_late_lines_are_routed_once(spark, window):
    lines, ranked, landing = _land_in_batches(spark, parts=2)
    work = tempfile.mkdtemp(prefix="tablelens-stream-")
    for i in (1, 2):
        _write_part(ranked, landing, i)
        streams.route_late_lines(
            streams.order_line_stream(spark, landing), f"{work}/table", f"{work}/checkpoint",
            replay_window=window,
        ).awaitTermination()
    got = spark.read.parquet(f"{work}/table")
    delay = F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    expected = lines.where(delay > 30).select("row_id").distinct()
    assert got.count() == expected.count()
    assert got.select("row_id").exceptAll(expected).isEmpty()
    assert got.where(F.col("delay_days") <= 30).isEmpty()


def _land_rows(spark, landing, name, rows):
    """Write made-up order lines, given as (row_id, loaded_at), as one landing file."""
    from tablelens.sources.schemas import ORDER_LINES

    names = ORDER_LINES.fieldNames()
    data = [tuple({"row_id": rid, "loaded_at": at}.get(n) for n in names) for rid, at in rows]
    out = os.path.join(landing, f"_{name}")
    spark.createDataFrame(data, ORDER_LINES).coalesce(1).write.parquet(out)
    for f in os.listdir(out):
        if f.endswith(".parquet"):
            os.rename(os.path.join(out, f), os.path.join(landing, f"{name}.parquet"))


def test_replay_window_bounds_state_and_default_drops_every_replay(spark):
    import datetime

    t = datetime.datetime
    batches = [
        [(1, t(2023, 1, 1)), (2, t(2023, 1, 1))],
        [(3, t(2023, 3, 1))],  # arrivals move on by more than the window
        [(4, t(2023, 3, 2))],  # a batch in which row ids 1 and 2 expire
        [(1, t(2023, 3, 3)), (3, t(2023, 3, 3))],  # replays: 1 has expired, 3 has not
    ]
    landing = tempfile.mkdtemp(prefix="tablelens-landing-")
    bounded, exact = tempfile.mkdtemp(prefix="tablelens-stream-"), tempfile.mkdtemp(prefix="tablelens-stream-")
    for i, rows in enumerate(batches):
        _land_rows(spark, landing, f"batch-{i}", rows)
        stream = streams.order_line_stream(spark, landing)
        streams.ingest(stream, f"{bounded}/t", f"{bounded}/c", replay_window="7 days").awaitTermination()
        stream = streams.order_line_stream(spark, landing)
        streams.ingest(stream, f"{exact}/t", f"{exact}/c").awaitTermination()
    got = sorted(r.row_id for r in spark.read.parquet(f"{bounded}/t").collect())
    assert got == [1, 1, 2, 3, 4]
    assert sorted(r.row_id for r in spark.read.parquet(f"{exact}/t").collect()) == [1, 2, 3, 4]
